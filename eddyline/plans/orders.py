"""Jobs over raw order lines and the generated order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.plans.lines import _int_sql
from eddyline.session import scratch_path
from eddyline.sources.lines import millis_to_ts, parsed_orders, rejected_orders
from eddyline.sources.tables import order_feed, order_lines, stored_stream
from eddyline.streaming.jobs import ingest


def _ingested(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return ingest(stored_stream(spark, folder, "order_lines"), parsed_orders, rejected_orders,
                  scratch_path(spark, "order-lines"))


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table that a stream of the raw lines appends to: valid lines, typed, with event time."""
    return _ingested(spark, folder)[0]


def order_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of the same stream: every raw order line that does not parse."""
    return _ingested(spark, folder)[1]


def order_window_money_5s(spark: SparkSession, folder: str) -> DataFrame:
    """Money per user in 5 s event-time windows, with the window's first order."""
    orders = parsed_orders(order_lines(spark, folder))
    w = F.window("rt", "5 seconds")
    return orders.groupBy("user_id", w.alias("w")).agg(
        F.min_by("order_id", "line_id").alias("first_order_id"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("money").cast("bigint")).alias("money_sum")
    ).select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "first_order_id", "orders", "money_sum")


def order_user_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and money per user and UTC day, lines resent by the gateway ignored.

    A resend repeats an earlier line character for character, so keeping one
    line per distinct value drops every resend; all fields derive from it.
    """
    distinct_lines = order_lines(spark, folder).groupBy("value").agg(F.min("line_id").alias("line_id"))
    orders = parsed_orders(distinct_lines)
    w = F.window("rt", "1 day")
    return orders.groupBy("user_id", w.start.alias("day_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("money").cast("bigint")).alias("money_sum"))


def _stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored order once: rows with equal seq are whole copies from a retrying writer."""
    return order_feed(spark, folder).dropDuplicates(["seq"])


def order_feed_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, money and first/last creation time per user over the generated feed."""
    return _stored_orders(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("money").cast("bigint")).alias("money_sum"),
        F.min("created_ms").alias("first_ms"), F.max("created_ms").alias("last_ms"))


def order_feed_window_money_5s(spark: SparkSession, folder: str) -> DataFrame:
    """Money per user in 5 s windows of millisecond creation time."""
    orders = _stored_orders(spark, folder).withColumn("rt", millis_to_ts(F.col("created_ms")))
    w = F.window("rt", "5 seconds")
    return orders.groupBy("user_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("money").cast("bigint")).alias("money_sum")
    ).select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "orders", "money_sum")


PARSED_ORDER_LINES_SQL = f"""
SELECT line_id, value, f[1] AS order_id, u AS user_id, m AS money, t AS ts,
       len(f) >= 4 AND u IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL AS valid
FROM (SELECT *, {_int_sql('f[2]', 'INTEGER')} AS u, {_int_sql('f[3]', 'INTEGER')} AS m, {_int_sql('f[4]')} AS t
      FROM (SELECT *, string_split(value, ',') AS f FROM order_lines))
"""

INGEST_ORDER_LINES_SQL = f"""
SELECT line_id, order_id, user_id, money, ts, make_timestamp(ts * 1000000) AS rt
FROM ({PARSED_ORDER_LINES_SQL}) WHERE valid
"""

ORDER_LINE_REJECTS_SQL = f"SELECT line_id, value FROM ({PARSED_ORDER_LINES_SQL}) WHERE NOT valid"

ORDER_WINDOW_MONEY_5S_SQL = f"""
SELECT user_id, make_timestamp((ts - ((ts % 5) + 5) % 5) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 5) + 5) % 5 + 5) * 1000000) AS window_end,
       arg_min(order_id, line_id) AS first_order_id, COUNT(*) AS orders, CAST(SUM(money) AS BIGINT) AS money_sum
FROM ({PARSED_ORDER_LINES_SQL}) WHERE valid GROUP BY 1, 2, 3
"""

ORDER_USER_DAILY_TOTALS_SQL = f"""
SELECT user_id, make_timestamp((ts - ((ts % 86400) + 86400) % 86400) * 1000000) AS day_start,
       COUNT(*) AS orders, CAST(SUM(money) AS BIGINT) AS money_sum
FROM (SELECT * FROM ({PARSED_ORDER_LINES_SQL}) WHERE valid
      QUALIFY row_number() OVER (PARTITION BY value ORDER BY line_id) = 1)
GROUP BY 1, 2
"""

ORDER_FEED_USER_TOTALS_SQL = """
SELECT user_id, COUNT(*) AS orders, CAST(SUM(money) AS BIGINT) AS money_sum,
       MIN(created_ms) AS first_ms, MAX(created_ms) AS last_ms
FROM (SELECT DISTINCT * FROM order_feed) GROUP BY user_id
"""

ORDER_FEED_WINDOW_MONEY_5S_SQL = """
SELECT user_id, make_timestamp((created_ms - ((created_ms % 5000) + 5000) % 5000) * 1000) AS window_start,
       make_timestamp((created_ms - ((created_ms % 5000) + 5000) % 5000 + 5000) * 1000) AS window_end,
       COUNT(*) AS orders, CAST(SUM(money) AS BIGINT) AS money_sum
FROM (SELECT DISTINCT * FROM order_feed) GROUP BY 1, 2, 3
"""

_ORDER_CLASSES_SQL = f"""
SELECT *, CASE WHEN m IS NULL THEN 'on_time' WHEN m - 3 >= ws + 65 THEN 'too_late'
               WHEN m - 3 >= ws + 5 THEN 'late' ELSE 'on_time' END AS late_class
FROM (SELECT *, ts - ((ts % 5) + 5) % 5 AS ws,
             MAX(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM ({PARSED_ORDER_LINES_SQL}) WHERE valid)
"""

ORDER_TOO_LATE_ROWS_SQL = f"""
SELECT line_id, order_id, user_id, money, ts, make_timestamp(ws * 1000000) AS window_start
FROM ({_ORDER_CLASSES_SQL}) WHERE late_class = 'too_late'
"""

ORDER_LATE_ALLOWED_TOTALS_SQL = f"""
WITH c AS ({_ORDER_CLASSES_SQL}),
on_time AS (SELECT user_id, ws, SUM(money) AS s FROM c WHERE late_class = 'on_time' GROUP BY user_id, ws),
late AS (SELECT user_id, ws, row_number() OVER w AS emission, SUM(money) OVER (w ROWS UNBOUNDED PRECEDING) AS s
         FROM c WHERE late_class = 'late' WINDOW w AS (PARTITION BY user_id, ws ORDER BY line_id))
SELECT user_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       CAST(0 AS INTEGER) AS emission, CAST(s AS BIGINT) AS money_total FROM on_time
UNION ALL
SELECT l.user_id, make_timestamp(l.ws * 1000000), make_timestamp((l.ws + 5) * 1000000),
       CAST(l.emission AS INTEGER), CAST(COALESCE(o.s, 0) + l.s AS BIGINT)
FROM late l LEFT JOIN on_time o ON o.user_id = l.user_id AND o.ws = l.ws
"""
