"""Jobs over the typed reading feed: projections, routing, keyed and windowed aggregates.

Each job takes the session and the folder holding the feeds and returns the
result DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables named like the feeds; the tests run them on DuckDB as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import aggregates as agg
from eddyline.operators import projection as proj
from eddyline.operators import windows as win
from eddyline.session import scratch_path, written
from eddyline.sinks.files import write_labelled
from eddyline.sources.lines import seconds_to_ts
from eddyline.sources.tables import readings

READINGS_VIEW = "sensor"


def _rt(df: DataFrame) -> DataFrame:
    return df.withColumn("rt", seconds_to_ts(F.col("ts")))


# ---------------------------------------------------------------- projections

def project_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(sensor id, 1) pairs: the input of per-sensor counting."""
    return proj.project_pairs(readings(spark, folder))


PROJECT_PAIRS_SQL = "SELECT seq, sensor_id, CAST(1 AS INTEGER) AS one FROM sensor_readings"


def reading_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading printed as its record text."""
    return proj.reading_as_text(readings(spark, folder))


READING_AS_TEXT_SQL = """
SELECT seq, 'SensorReading{id=''' || sensor_id || ''', timestamp=' || CAST(ts AS VARCHAR)
       || ', temperature=' || COALESCE(CAST(temperature AS VARCHAR), 'null') || '}' AS text
FROM sensor_readings
"""


def split_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged high (above 30) or low, each branch written to a folder of its own."""
    return written(proj.split_by_threshold(readings(spark, folder), 30.0).select(
        "seq", "sensor_id", "temperature", "branch"), "threshold", by="branch")


SPLIT_BY_THRESHOLD_SQL = """
SELECT seq, sensor_id, temperature,
       CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS branch
FROM sensor_readings
"""


def connect_high_normal(spark: SparkSession, folder: str) -> DataFrame:
    """The high and low branches merged back, each with its own shape."""
    return proj.connect_branches(proj.split_by_threshold(readings(spark, folder), 30.0))


CONNECT_HIGH_NORMAL_SQL = """
SELECT seq, sensor_id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'high' ELSE 'normal' END AS status
FROM sensor_readings
"""


def labelled_output(spark: SparkSession, folder: str, label: str = "readings") -> DataFrame:
    """Readings written to a file sink under a fixed label, which lets several outputs share it."""
    path = scratch_path(spark, "labelled")
    write_labelled(readings(spark, folder).select("seq", "sensor_id", "ts", "temperature"), label, path)
    return spark.read.parquet(path)


LABELLED_OUTPUT_SQL = "SELECT seq, sensor_id, ts, temperature, 'readings' AS label FROM sensor_readings"


def sensor_select_where(spark: SparkSession, folder: str, columns: str = "id, temperature",
                        predicate: str = "id = 'sensor_1'") -> DataFrame:
    """One sensor's id and temperature, with the column list and predicate given as text."""
    return proj.select_where(proj.as_reading_table(readings(spark, folder)), columns, predicate)


SENSOR_SELECT_WHERE_SQL = "SELECT sensor_id AS id, temperature FROM sensor_readings WHERE sensor_id = 'sensor_1'"


def sensor_sql_view(spark: SparkSession, folder: str, sensor: str = "sensor_2") -> DataFrame:
    """SQL over the named view ``sensor`` (id, timestamp, temperature)."""
    proj.as_reading_table(readings(spark, folder)).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(f"SELECT id, temperature FROM {READINGS_VIEW} WHERE id = :sensor", args={"sensor": sensor})


SENSOR_SQL_VIEW_SQL = "SELECT sensor_id AS id, temperature FROM sensor_readings WHERE sensor_id = 'sensor_2'"


def stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as a table with renamed fields and an event-time attribute."""
    return proj.stream_to_table(readings(spark, folder))


STREAM_TO_TABLE_SQL = """
SELECT seq, sensor_id AS id, ts, temperature AS temp, make_timestamp(ts * 1000000) AS rt FROM sensor_readings
"""


def sensor_time_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Event time, processing time and the 10-second window of each reading."""
    return proj.time_attributes(readings(spark, folder), "10 seconds")


SENSOR_TIME_ATTRIBUTES_SQL = """
SELECT seq, make_timestamp(ts * 1000000) AS rt, timezone('UTC', ingest_time) AS pt,
       make_timestamp((ts - ((ts % 10) + 10) % 10) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 10) + 10) % 10 + 10) * 1000000) AS window_end
FROM sensor_readings
"""


# ---------------------------------------------------------------- keyed aggregates

def reading_count_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Final number of readings per sensor id."""
    return agg.count_per_key(readings(spark, folder), "sensor_id", "ct")


READING_COUNT_PER_ID_SQL = "SELECT sensor_id, COUNT(*) AS ct FROM sensor_readings GROUP BY sensor_id"


def sensor_keyed_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: highest temperature and the event time of the latest arrival."""
    return agg.keyed_reduce(readings(spark, folder), emit="final")


SENSOR_KEYED_REDUCE_SQL = """
SELECT sensor_id, MAX(temperature) AS max_temp, arg_max(ts, seq) AS last_ts
FROM sensor_readings GROUP BY sensor_id
"""


def sensor_latest_by_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the reading with the greatest event time (ties: smallest seq)."""
    return agg.latest_by_time(readings(spark, folder))


SENSOR_LATEST_BY_TS_SQL = """
SELECT sensor_id, seq, ts, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, seq ASC) AS rn FROM sensor_readings)
WHERE rn = 1
"""


def reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without redelivered copies, first arrival kept."""
    return agg.first_arrivals(readings(spark, folder)).select("seq", "sensor_id", "ts", "temperature")


READING_DEDUP_SQL = """
SELECT MIN(seq) AS seq, sensor_id, ts, temperature
FROM sensor_readings GROUP BY sensor_id, ts, temperature, shard
"""


def sensor_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, min, max and mean temperature per sensor."""
    return agg.daily_stats(readings(spark, folder))


SENSOR_DAILY_STATS_SQL = """
SELECT sensor_id, make_timestamp((ts - ((ts % 86400) + 86400) % 86400) * 1000000) AS day_start,
       COUNT(*) AS cnt, MIN(temperature) AS min_temp, MAX(temperature) AS max_temp,
       AVG(temperature) AS avg_temp
FROM sensor_readings GROUP BY 1, 2
"""


def shard_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source shard: the skew a rebalance removes."""
    return agg.count_per_key(readings(spark, folder), "shard", "rows")


SHARD_HISTOGRAM_SQL = "SELECT shard, COUNT(*) AS rows FROM sensor_readings GROUP BY shard"


# ---------------------------------------------------------------- time windows

def sensor_window_stats_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean temperature per sensor and 10-second event-time window (table expressions)."""
    return win.window_stats(_rt(readings(spark, folder)), "sensor_id", "rt", "10 seconds")


WINDOW_STATS_10S_SPARK_SQL = """
SELECT sensor_id, window.start AS window_start, window.end AS window_end,
       COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM {view}
GROUP BY sensor_id, window(timestamp_seconds(ts), '10 seconds')
"""


def sensor_window_stats_10s_sql(spark: SparkSession, folder: str, view: str = "sensor_readings_view") -> DataFrame:
    """The same statistics as SQL over a named view of the readings."""
    readings(spark, folder).createOrReplaceTempView(view)
    return spark.sql(WINDOW_STATS_10S_SPARK_SQL.format(view=view))


SENSOR_WINDOW_STATS_10S_SQL = """
SELECT sensor_id, make_timestamp((ts - ((ts % 10) + 10) % 10) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 10) + 10) % 10 + 10) * 1000000) AS window_end,
       COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sensor_window_count_15s(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in 15-second event-time windows."""
    return win.window_count(_rt(readings(spark, folder)), "sensor_id", "rt", "15 seconds")


SENSOR_WINDOW_COUNT_15S_SQL = """
SELECT sensor_id, make_timestamp((ts - ((ts % 15) + 15) % 15) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 15) + 15) % 15 + 15) * 1000000) AS window_end, COUNT(*) AS cnt
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sensor_window_sum_15s(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature sum per sensor and 15-second window; first arrival's seq and ts."""
    return win.window_sum_first(_rt(readings(spark, folder)), "sensor_id", "rt", "15 seconds")


SENSOR_WINDOW_SUM_15S_SQL = """
SELECT sensor_id, make_timestamp((ts - ((ts % 15) + 15) % 15) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 15) + 15) % 15 + 15) * 1000000) AS window_end,
       MIN(seq) AS first_seq, arg_min(ts, seq) AS first_ts, SUM(temperature) AS temp_sum
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sensor_window_coldest_15s(spark: SparkSession, folder: str) -> DataFrame:
    """The coldest whole reading per sensor and 15-second window (ties: smallest seq)."""
    return win.window_min_by(_rt(readings(spark, folder)), "sensor_id", "rt", "15 seconds")


SENSOR_WINDOW_COLDEST_15S_SQL = """
SELECT sensor_id, window_start, seq, ts, temperature FROM (
  SELECT *, make_timestamp((ts - ((ts % 15) + 15) % 15) * 1000000) AS window_start,
         row_number() OVER (PARTITION BY sensor_id, ts - ((ts % 15) + 15) % 15
                            ORDER BY temperature, seq) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE rn = 1
"""


def sensor_window_rows_15s(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the bounds of its 15-second window."""
    r = _rt(readings(spark, folder))
    return win.window_rows(r, "rt", "15 seconds").select(
        "seq", "sensor_id", "ts", "temperature", "window_start", "window_end")


SENSOR_WINDOW_ROWS_15S_SQL = """
SELECT seq, sensor_id, ts, temperature,
       make_timestamp((ts - ((ts % 15) + 15) % 15) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 15) + 15) % 15 + 15) * 1000000) AS window_end
FROM sensor_readings
"""


def sensor_proctime_count_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in 10-second windows of arrival time."""
    return win.window_count(readings(spark, folder), "sensor_id", "ingest_time", "10 seconds")


_PT_US = "epoch_us(ingest_time)"
SENSOR_PROCTIME_COUNT_10S_SQL = f"""
SELECT sensor_id, make_timestamp({_PT_US} - (({_PT_US} % 10000000) + 10000000) % 10000000) AS window_start,
       make_timestamp({_PT_US} - (({_PT_US} % 10000000) + 10000000) % 10000000 + 10000000) AS window_end,
       COUNT(*) AS cnt
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sensor_proctime_sum_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature sum per sensor in 10-second arrival-time windows; ts of the first arrival."""
    return win.window_sum_first(readings(spark, folder), "sensor_id", "ingest_time", "10 seconds",
                                first_cols={"first_ts": "ts"})


SENSOR_PROCTIME_SUM_10S_SQL = f"""
SELECT sensor_id, make_timestamp({_PT_US} - (({_PT_US} % 10000000) + 10000000) % 10000000) AS window_start,
       make_timestamp({_PT_US} - (({_PT_US} % 10000000) + 10000000) % 10000000 + 10000000) AS window_end,
       arg_min(ts, seq) AS first_ts, SUM(temperature) AS temp_sum
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sensor_sessions_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time sessions per sensor with a one-minute gap."""
    return win.sessions(_rt(readings(spark, folder)), "sensor_id", "rt", "60 seconds")


SENSOR_SESSIONS_1M_SQL = """
WITH o AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) <= 60 THEN 0 ELSE 1 END AS brk
  FROM sensor_readings),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, make_timestamp(MIN(ts) * 1000000) AS session_start,
       make_timestamp((MAX(ts) + 60) * 1000000) AS session_end, COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM s GROUP BY sensor_id, sid
"""


# ---------------------------------------------------------------- count windows and row frames

def sensor_count_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """At every second reading of a sensor, sum and count over its last ten readings."""
    return win.count_window_sliding(readings(spark, folder), 10, 2)


SENSOR_COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM sensor_readings),
f AS (SELECT sensor_id, n, seq,
        COUNT(*) OVER w AS rows_in_window, SUM(temperature) OVER w AS temp_sum,
        COUNT(temperature) OVER w AS temp_count
      FROM n WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT sensor_id, n, seq, rows_in_window, temp_sum, temp_count FROM f WHERE n % 2 = 0
"""


def sensor_count_window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """One result per full group of ten consecutive readings of a sensor."""
    return win.count_window_tumbling(readings(spark, folder), 10)


SENSOR_COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM sensor_readings)
SELECT sensor_id, (n - 1) // 10 + 1 AS g, arg_max(seq, n) AS last_seq, SUM(temperature) AS temp_sum,
       COUNT(temperature) AS temp_count
FROM n GROUP BY sensor_id, (n - 1) // 10 + 1 HAVING COUNT(*) = 10
"""


def sensor_over_rows_3(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean over each reading and the two before it, in event-time order."""
    return win.over_rows(readings(spark, folder), 2)


SENSOR_OVER_ROWS_3_SQL = """
SELECT seq, sensor_id, make_timestamp(ts * 1000000) AS rt, COUNT(*) OVER w AS cnt, AVG(temperature) OVER w AS avg_temp
FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
