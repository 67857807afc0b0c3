"""Jobs with per-key state in arrival order: running values, alerts, timers, changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddyline.operators import aggregates as agg
from eddyline.operators import state as st
from eddyline.sources.tables import readings


def sensor_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling number of readings per sensor after each reading."""
    return agg.running_count(readings(spark, folder), "sensor_id").select("seq", "sensor_id", "running_count")


SENSOR_RUNNING_COUNT_SQL = """
SELECT seq, sensor_id, COUNT(*) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM sensor_readings
"""


def shard_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of readings per source shard."""
    return agg.running_count(readings(spark, folder), "shard").select("seq", "shard", "running_count")


SHARD_RUNNING_COUNT_SQL = """
SELECT seq, shard, COUNT(*) OVER (PARTITION BY shard ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM sensor_readings
"""


def sensor_running_max_ts(spark: SparkSession, folder: str) -> DataFrame:
    """For each reading, the greatest event time its sensor has shown so far."""
    return agg.running_max(readings(spark, folder), "ts", out="max_ts").select("seq", "sensor_id", "max_ts")


SENSOR_RUNNING_MAX_TS_SQL = """
SELECT seq, sensor_id, MAX(ts) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_ts
FROM sensor_readings
"""


def sensor_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw-then-add changelog of the reading count per sensor."""
    return agg.count_changelog(readings(spark, folder))


SENSOR_COUNT_CHANGELOG_SQL = """
WITH k AS (SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k FROM sensor_readings)
SELECT seq, sensor_id, TRUE AS is_add, k AS ct FROM k
UNION ALL
SELECT seq, sensor_id, FALSE AS is_add, k - 1 AS ct FROM k WHERE k > 1
"""


def sensor_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive readings of a sensor that differ by more than 10 degrees."""
    return st.jump_alerts(readings(spark, folder), 10.0)


SENSOR_JUMP_ALERTS_SQL = """
SELECT seq, sensor_id, temperature, prev_temperature FROM (
  SELECT seq, sensor_id, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - prev_temperature) > 10
"""


def temperature_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute change from the previous reading and the larger of the two."""
    return agg.temperature_delta(readings(spark, folder))


TEMPERATURE_DELTA_SQL = """
SELECT seq, sensor_id, abs(temperature - prev) AS abs_delta,
       CASE WHEN prev IS NOT NULL THEN greatest(temperature, prev) END AS larger
FROM (SELECT seq, sensor_id, temperature,
             lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev
      FROM sensor_readings WHERE temperature IS NOT NULL)
"""


def sensor_rise_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts when a sensor's temperature rises and does not fall within 10 s of arrival time."""
    return st.rise_alerts(readings(spark, folder), 10)


# The rise alert as a recursive walk over each sensor's readings in arrival
# order, carrying the previous temperature and the pending deadline (µs).
SENSOR_RISE_ALERTS_SQL = """
WITH RECURSIVE r AS (
  SELECT sensor_id, temperature AS t, epoch_us(ingest_time) AS c,
         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL),
w(sensor_id, rn, prev, deadline, fired_at, fired_t) AS (
  SELECT sensor_id, rn, t, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE) FROM r WHERE rn = 1
  UNION ALL
  SELECT r.sensor_id, r.rn, r.t,
         CASE WHEN w.deadline IS NOT NULL AND w.deadline < r.c
                THEN CASE WHEN r.t > w.prev THEN r.c + 10000000 END
              WHEN r.t > w.prev AND w.deadline IS NULL THEN r.c + 10000000
              WHEN r.t < w.prev THEN NULL
              ELSE w.deadline END,
         CASE WHEN w.deadline IS NOT NULL AND w.deadline < r.c THEN w.deadline END,
         CASE WHEN w.deadline IS NOT NULL AND w.deadline < r.c THEN w.prev END
  FROM w JOIN r ON r.sensor_id = w.sensor_id AND r.rn = w.rn + 1)
SELECT sensor_id, make_timestamp(fired_at) AS fired_at, fired_t AS temperature FROM w WHERE fired_at IS NOT NULL
UNION ALL
SELECT w.sensor_id, make_timestamp(w.deadline), w.prev
FROM w JOIN (SELECT sensor_id, MAX(rn) AS last_rn FROM r GROUP BY sensor_id) e
  ON e.sensor_id = w.sensor_id AND e.last_rn = w.rn
WHERE w.deadline IS NOT NULL
"""


def sensor_delayed_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's id length, and a per-sensor timer five seconds after each arrival."""
    return st.delayed_timers(readings(spark, folder), 5)


SENSOR_DELAYED_TIMER_SQL = """
SELECT 'row' AS kind, sensor_id, seq,
       CAST(length(sensor_id) + length(regexp_replace(sensor_id, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER)
         AS id_length,
       CAST(NULL AS TIMESTAMP) AS fire_at
FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, sensor_id, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS INTEGER) AS id_length,
       timezone('UTC', ingest_time) + INTERVAL 5 SECOND AS fire_at
FROM sensor_readings
"""


def sensor_keyed_reduce_each(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed reduce's state after every reading."""
    return agg.keyed_reduce(readings(spark, folder), emit="each")


SENSOR_KEYED_REDUCE_EACH_SQL = """
SELECT seq, sensor_id, MAX(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_temp,
       ts AS last_ts
FROM sensor_readings
"""
