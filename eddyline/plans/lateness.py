"""Jobs on watermarks and late data over the reading and order feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import lateness as late
from eddyline.operators import windows as win
from eddyline.operators.ordered import BUCKET, with_filled_buckets
from eddyline.session import written
from eddyline.sources.lines import parsed_orders, seconds_to_ts
from eddyline.sources.tables import order_feed, order_lines, readings


def sensor_watermark_bounded(spark: SparkSession, folder: str, delay: int = 2) -> DataFrame:
    """The shared watermark in force at each reading, with 2 s of tolerated disorder."""
    wm = late.bounded_watermark(readings(spark, folder), "seq", "ts", delay, "_wm")
    return wm.select("seq", seconds_to_ts(F.col("_wm")).alias("watermark"),
                     F.coalesce(F.col("ts") <= F.col("_wm"), F.lit(False)).alias("behind"))


SENSOR_WATERMARK_BOUNDED_SQL = """
SELECT seq, make_timestamp((m - 2) * 1000000) AS watermark, COALESCE(ts <= m - 2, FALSE) AS behind
FROM (SELECT seq, ts, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM sensor_readings)
"""


def sensor_watermark_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """The no-delay watermark of a source assumed ascending, and the readings that break it."""
    wm = late.bounded_watermark(readings(spark, folder), "seq", "ts", 0, "_wm")
    return wm.select("seq", seconds_to_ts(F.col("_wm")).alias("watermark"),
                     F.coalesce(F.col("ts") < F.col("_wm"), F.lit(False)).alias("goes_back"))


SENSOR_WATERMARK_ASCENDING_SQL = """
SELECT seq, make_timestamp(m * 1000000) AS watermark, COALESCE(ts < m, FALSE) AS goes_back
FROM (SELECT seq, ts, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM sensor_readings)
"""


def order_feed_watermark_custom(spark: SparkSession, folder: str, delay_ms: int = 3000) -> DataFrame:
    """Greatest order time seen minus 3000 ms, none before the first order."""
    orders = with_filled_buckets(order_feed(spark, folder), "seq").dropDuplicates(["seq"])
    wm = late.bounded_watermark(orders, "seq", "created_ms", delay_ms, "watermark_ms")
    return wm.select("seq", "watermark_ms",
                     F.coalesce(F.col("created_ms") <= F.col("watermark_ms"), F.lit(False)).alias("late"))


ORDER_FEED_WATERMARK_CUSTOM_SQL = """
SELECT seq, m - 3000 AS watermark_ms, COALESCE(created_ms <= m - 3000, FALSE) AS late
FROM (SELECT seq, created_ms, MAX(created_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM (SELECT DISTINCT seq, created_ms FROM order_feed))
"""


def _classes_sql(table: str, order: str, event: str, size: int, delay: int, lateness: int, where: str = "") -> str:
    return f"""
SELECT *, CASE WHEN m IS NULL THEN 'on_time'
               WHEN m - {delay} >= ws + {size} + {lateness} THEN 'too_late'
               WHEN m - {delay} >= ws + {size} THEN 'late' ELSE 'on_time' END AS late_class
FROM (SELECT *, {event} - (({event} % {size}) + {size}) % {size} AS ws,
             MAX({event}) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM {table} {where})
"""


def sensor_lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    """on_time / late / too_late for 15 s windows, 10 s delay, 60 s allowed lateness."""
    c = late.lateness_classes(readings(spark, folder), "seq", "ts", 15, 10, 60)
    return c.select("seq", "sensor_id", seconds_to_ts(F.col("_ws")).alias("window_start"), "late_class")


SENSOR_LATENESS_CLASSES_SQL = f"""
SELECT seq, sensor_id, make_timestamp(ws * 1000000) AS window_start, late_class
FROM ({_classes_sql('sensor_readings', 'seq', 'ts', 15, 10, 60)})
"""


def lateness_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """How many readings of each shard are on time, late or too late."""
    c = late.lateness_classes(readings(spark, folder), "seq", "ts", 15, 10, 60)
    return c.groupBy("shard", "late_class").agg(F.count(F.lit(1)).alias("rows"))


LATENESS_BY_SHARD_SQL = f"""
SELECT shard, late_class, COUNT(*) AS rows
FROM ({_classes_sql('sensor_readings', 'seq', 'ts', 15, 10, 60)}) GROUP BY shard, late_class
"""


def sensor_late_drop_10s(spark: SparkSession, folder: str) -> DataFrame:
    """10 s window count and mean when readings of closed windows are dropped (2 s delay)."""
    c = late.lateness_classes(readings(spark, folder), "seq", "ts", 10, 2, 0)
    kept = c.where(F.col("late_class") == late.ON_TIME).withColumn("rt", seconds_to_ts(F.col("ts")))
    return win.window_stats(kept, "sensor_id", "rt", "10 seconds")


SENSOR_LATE_DROP_10S_SQL = f"""
SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM ({_classes_sql('sensor_readings', 'seq', 'ts', 10, 2, 0)}) WHERE late_class = 'on_time'
GROUP BY sensor_id, ws
"""


def _order_classes(spark: SparkSession, folder: str) -> DataFrame:
    # Buckets are cut on the stored lines, so sizing them counts the table
    # instead of parsing every line twice; parsing only removes rows.
    lines = with_filled_buckets(order_lines(spark, folder), "line_id")
    return late.lateness_classes(parsed_orders(lines, keep=(BUCKET,)), "line_id", "ts", 5, 3, 60)


def order_late_allowed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Money per user and 5 s window with one minute of lateness; a corrected total per late order."""
    sums = late.late_allowed_sums(_order_classes(spark, folder), "user_id", "money", "line_id")
    return sums.select("user_id", seconds_to_ts(F.col("_ws")).alias("window_start"),
                       seconds_to_ts(F.col("_ws") + 5).alias("window_end"), "emission", "money_total")


def order_too_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Side output: parsed orders beyond the window's one-minute allowance."""
    c = _order_classes(spark, folder).where(F.col("late_class") == late.TOO_LATE)
    return written(c.select("line_id", "order_id", "user_id", "money", "ts",
                            seconds_to_ts(F.col("_ws")).alias("window_start")), "too-late-orders")


def _reading_classes(spark: SparkSession, folder: str) -> DataFrame:
    present = readings(spark, folder).where(F.col("temperature").isNotNull())
    return late.lateness_classes(present, "seq", "ts", 15, 10, 60)


def sensor_coldest_late_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest reading per sensor and 15 s window, re-emitted for each late reading."""
    res = late.late_allowed_min_by(_reading_classes(spark, folder), "sensor_id", "temperature", "seq",
                                   ("seq", "ts", "temperature"))
    return res.select("sensor_id", seconds_to_ts(F.col("_ws")).alias("window_start"), "emission",
                      "seq", "ts", "temperature")


def sensor_late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the coldest-reading job: readings beyond the allowance."""
    c = _reading_classes(spark, folder).where(F.col("late_class") == late.TOO_LATE)
    return written(c.select("seq", "sensor_id", "ts", "temperature"), "too-late-readings")


SENSOR_LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, sensor_id, ts, temperature
FROM ({_classes_sql('sensor_readings', 'seq', 'ts', 15, 10, 60, 'WHERE temperature IS NOT NULL')})
WHERE late_class = 'too_late'
"""

SENSOR_COLDEST_LATE_ALLOWED_SQL = f"""
WITH c AS ({_classes_sql('sensor_readings', 'seq', 'ts', 15, 10, 60, 'WHERE temperature IS NOT NULL')}),
on_time AS (SELECT sensor_id, ws, arg_min(seq, (temperature, seq)) AS seq FROM c
            WHERE late_class = 'on_time' GROUP BY sensor_id, ws),
late AS (SELECT sensor_id, ws, seq AS late_seq,
                row_number() OVER (PARTITION BY sensor_id, ws ORDER BY seq) AS emission FROM c
         WHERE late_class = 'late'),
cand AS (SELECT l.sensor_id, l.ws, l.emission, c.seq, c.temperature FROM late l JOIN c
           ON c.sensor_id = l.sensor_id AND c.ws = l.ws AND c.late_class <> 'too_late' AND c.seq <= l.late_seq),
best AS (SELECT sensor_id, ws, emission, arg_min(seq, (temperature, seq)) AS seq FROM cand
         GROUP BY sensor_id, ws, emission
         UNION ALL SELECT sensor_id, ws, 0 AS emission, seq FROM on_time)
SELECT b.sensor_id, make_timestamp(b.ws * 1000000) AS window_start, CAST(b.emission AS INTEGER) AS emission,
       r.seq, r.ts, r.temperature
FROM best b JOIN sensor_readings r ON r.seq = b.seq
"""
