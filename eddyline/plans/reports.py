"""Reports that bring several feeds together: clean readings, restated days, top users, feed quality, fleet status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.functions.text import plain_id
from eddyline.plans.lines import PARSED_READING_LINES_SQL
from eddyline.plans.orders import PARSED_ORDER_LINES_SQL
from eddyline.session import written
from eddyline.sources.lines import (millis_to_ts, parsed_orders, parsed_readings, rejected_readings, seconds_to_ts,
                                    tagged_orders, tagged_readings)
from eddyline.sources.tables import order_feed, order_lines, reading_lines, readings, sensor_target

PUBLISHED_AFTER = 60  # seconds from the end of a day to its published report


def _day(time: Column) -> Column:
    return F.window(time, "1 day").start


def readings_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct measurement of the message bus and the raw lines, ids spelled alike.

    Writes the clean table, and the lines that do not parse to a quarantine table beside it.
    """
    lines = reading_lines(spark, folder)
    written(rejected_readings(lines), "reading-quarantine")
    bus = readings(spark, folder).where(F.abs("temperature") < float("inf")).select(
        "sensor_id", "ts", "temperature", F.col("ingest_time").alias("seen"), F.lit(1).alias("bus"), F.lit(0).alias("line"))
    parsed = parsed_readings(lines, keep=("received_at",)).select(
        F.col("id").alias("sensor_id"), "ts", "temperature", F.col("received_at").alias("seen"),
        F.lit(0).alias("bus"), F.lit(1).alias("line"))
    unsigned_zero = F.when(F.col("temperature") == 0, F.lit(0.0)).otherwise(F.col("temperature"))
    measured = bus.unionByName(parsed).withColumns({"sensor_id": plain_id("sensor_id"), "temperature": unsigned_zero})
    clean = measured.where(F.col("sensor_id") != "").groupBy("sensor_id", "ts", "temperature").agg(
        F.min("seen").alias("first_seen"), F.sum("bus").alias("bus_rows"), F.sum("line").alias("line_rows"))
    return written(clean, "clean-readings")


READINGS_CLEAN_TABLE_SQL = f"""
WITH m AS (
  SELECT sensor_id AS id, ts, temperature AS t, ingest_time AS seen, 1 AS bus, 0 AS line
  FROM sensor_readings WHERE isfinite(temperature)
  UNION ALL SELECT id, ts, t3, received_at, 0, 1 FROM (
    SELECT p.*, l.received_at FROM ({PARSED_READING_LINES_SQL}) p JOIN reading_lines l USING (line_id)) WHERE valid),
c AS (SELECT *, trim(id, ' ') AS bare FROM m),
u AS (SELECT *, translate(CASE WHEN length(bare) >= 2 AND starts_with(bare, '"') AND ends_with(bare, '"')
                               THEN substr(bare, 2, length(bare) - 2) ELSE bare END,
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id FROM c)
SELECT sensor_id, ts, t + 0.0 AS temperature, MIN(seen) AS first_seen, CAST(SUM(bus) AS BIGINT) AS bus_rows,
       CAST(SUM(line) AS BIGINT) AS line_rows
FROM u WHERE sensor_id <> '' GROUP BY 1, 2, 3
"""


def sensor_daily_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sensor reports that readings changed which arrived after publication, before and after."""
    once = readings(spark, folder).groupBy("sensor_id", "ts", "temperature", "shard").agg(
        F.min_by("ingest_time", "seq").alias("arrived"))
    day = F.window(seconds_to_ts(F.col("ts")), "1 day")
    in_time = F.col("arrived") < F.col("day.end") + F.make_dt_interval(secs=F.lit(PUBLISHED_AFTER))
    reports = once.withColumn("day", day).withColumn("in_time", in_time).groupBy(
        "sensor_id", F.col("day.start").alias("day_start")).agg(
        F.count_if("in_time").alias("published_cnt"), F.count(F.lit(1)).alias("final_cnt"),
        F.avg(F.when(F.col("in_time"), F.col("temperature"))).alias("published_avg"), F.avg("temperature").alias("final_avg"))
    return reports.where("final_cnt > published_cnt")


SENSOR_DAILY_RESTATEMENT_SQL = """
WITH once AS (SELECT *, ts - ((ts % 86400) + 86400) % 86400 AS d FROM sensor_readings
              QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, temperature, shard ORDER BY seq) = 1),
t AS (SELECT *, epoch_us(ingest_time) < (d + 86460) * 1000000 AS in_time FROM once)
SELECT sensor_id, make_timestamp(d * 1000000) AS day_start, COUNT(*) FILTER (in_time) AS published_cnt,
       COUNT(*) AS final_cnt, AVG(temperature) FILTER (in_time) AS published_avg, AVG(temperature) AS final_avg
FROM t GROUP BY sensor_id, d HAVING COUNT(*) > COUNT(*) FILTER (in_time)
"""


def order_top_users_daily(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """The users who spend most on each day, over the raw order lines and the generated feed."""
    first_sent = order_lines(spark, folder).groupBy("value").agg(F.min("line_id").alias("line_id"))
    lines = parsed_orders(first_sent).select("user_id", "money", "rt")
    feed = order_feed(spark, folder).dropDuplicates(["seq"]).select(
        "user_id", "money", millis_to_ts(F.col("created_ms")).alias("rt"))
    users = lines.unionByName(feed).groupBy(_day(F.col("rt")).alias("day_start"), "user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("money").cast("bigint")).alias("money_sum"))
    ranked = users.withColumn("place", F.row_number().over(
        Window.partitionBy("day_start").orderBy(F.desc("money_sum"), "user_id")))
    return ranked.where(F.col("place") <= places).select("day_start", "place", "user_id", "orders", "money_sum")


ORDER_TOP_USERS_DAILY_SQL = f"""
WITH o AS (
  SELECT user_id, money, ts * 1000 AS ms FROM (SELECT * FROM ({PARSED_ORDER_LINES_SQL}) WHERE valid
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY line_id) = 1)
  UNION ALL SELECT user_id, money, created_ms FROM (SELECT DISTINCT * FROM order_feed)),
u AS (SELECT make_timestamp((ms - ((ms % 86400000) + 86400000) % 86400000) * 1000) AS day_start, user_id,
             COUNT(*) AS orders, CAST(SUM(money) AS BIGINT) AS money_sum FROM o GROUP BY 1, 2)
SELECT day_start, CAST(row_number() OVER (PARTITION BY day_start ORDER BY money_sum DESC, user_id) AS INTEGER) AS place,
       user_id, orders, money_sum FROM u QUALIFY place <= 10
"""


def _quality(tagged: DataFrame, feed: str) -> DataFrame:
    """Lines received, rejected and resent per source and day.

    Resends are the valid lines less the first of each text, so no line is joined with its copies.
    """
    sent = tagged.select("line_id", "value", "valid", "source_name", _day(F.col("received_at")).alias("day_start"))
    received = sent.groupBy("source_name", "day_start").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("rejected"), F.count_if("valid").alias("resent"))
    firsts = sent.where("valid").groupBy("value").agg(
        F.min_by(F.struct("source_name", "day_start"), "line_id").alias("first")).groupBy("first").agg(
        (-F.count(F.lit(1))).alias("resent")).select(
        "first.*", F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("rejected"), "resent")
    return received.unionByName(firsts).groupBy(F.lit(feed).alias("feed"), "source_name", "day_start").agg(
        *[F.sum(c).alias(c) for c in ("lines", "rejected", "resent")])


def feed_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Lines received, rejected and resent per feed, source and day."""
    return _quality(tagged_readings(reading_lines(spark, folder)), "readings").unionByName(
        _quality(tagged_orders(order_lines(spark, folder)), "orders"))


def _feed_quality_sql(feed: str, table: str, parsed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, source_name, date_trunc('day', received_at) AS day_start, COUNT(*) AS lines,
       COUNT(*) FILTER (NOT valid) AS rejected, COUNT(*) FILTER (valid AND n > 1) AS resent
FROM (SELECT l.*, p.valid, row_number() OVER (PARTITION BY l.value ORDER BY l.line_id) AS n
      FROM {table} l JOIN (SELECT line_id, valid FROM ({parsed})) p USING (line_id)) GROUP BY 1, 2, 3
"""


FEED_QUALITY_DAILY_SQL = (_feed_quality_sql("readings", "reading_lines", PARSED_READING_LINES_SQL) + "UNION ALL"
                          + _feed_quality_sql("orders", "order_lines", PARSED_ORDER_LINES_SQL))


def sensor_fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors of the relational table and of the readings: new, active or silent, with their latest values."""
    latest = F.max_by(F.struct("ts", "temperature"), F.struct("ts", -F.col("seq")))
    seen = readings(spark, folder).groupBy(F.col("sensor_id").alias("id")).agg(
        F.count(F.lit(1)).alias("readings"), latest.alias("last"))
    known = sensor_target(spark, folder).select(
        "id", F.col("times").alias("known_times"), F.col("temperature").alias("known_temperature"), F.lit(True).alias("known"))
    status = F.when(F.col("known").isNull(), "new").when(F.col("readings").isNull(), "silent").otherwise("active")
    return seen.join(known, "id", "full").select(
        "id", status.alias("status"), F.coalesce("readings", F.lit(0)).alias("readings"), F.col("last.ts").alias("last_ts"),
        F.col("last.temperature").alias("last_temperature"), "known_times", "known_temperature")


SENSOR_FLEET_STATUS_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY sensor_id) AS n FROM sensor_readings
           QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, seq) = 1)
SELECT COALESCE(r.sensor_id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'new' WHEN r.sensor_id IS NULL THEN 'silent' ELSE 'active' END AS status,
       COALESCE(r.n, 0) AS readings, r.ts AS last_ts, r.temperature AS last_temperature,
       t.times AS known_times, t.temperature AS known_temperature
FROM r FULL JOIN sensor_target t ON r.sensor_id = t.id
"""
