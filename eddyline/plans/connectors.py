"""Jobs that prepare rows for relational, key-value, topic and CSV sinks.

Each job returns exactly the rows its sink receives; the writers in
``eddyline.sinks`` deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.projection import as_reading_table
from eddyline.session import scratch_path
from eddyline.sinks import jdbc, kafka, keyvalue
from eddyline.sinks.files import write_csv_table
from eddyline.sources.tables import readings, sensor_target

CSV_SOURCE_VIEW = "sensor_csv_source"


def sensor_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """One relational row per reading, the time as text."""
    return jdbc.as_jdbc_rows(readings(spark, folder))


SENSOR_JDBC_APPEND_SQL = "SELECT sensor_id AS id, CAST(ts AS VARCHAR) AS times, temperature FROM sensor_readings"


def sensor_jdbc_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor table after merging the latest reading per id (temperature present)."""
    present = readings(spark, folder).where(F.col("temperature").isNotNull())
    winners = jdbc.latest_per_id(present, "sensor_id", "seq", "ts", "temperature")
    return jdbc.merged_table(sensor_target(spark, folder), winners)


SENSOR_JDBC_UPSERT_SQL = """
WITH w AS (SELECT sensor_id AS id, CAST(arg_max(ts, seq) AS VARCHAR) AS times, arg_max(temperature, seq) AS temperature
           FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id)
SELECT id, times, temperature FROM w
UNION ALL
SELECT t.id, t.times, t.temperature FROM sensor_target t WHERE t.id NOT IN (SELECT id FROM w)
"""


def sensor_redis_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash fields: each sensor's latest temperature as text, the last arrival winning."""
    return keyvalue.latest_fields(readings(spark, folder))


SENSOR_REDIS_LATEST_SQL = """
SELECT sensor_id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
"""


def sensor_kafka_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages id,millis,temperature for readings with a temperature."""
    return kafka.reading_messages(readings(spark, folder))


SENSOR_KAFKA_PUBLISH_SQL = """
SELECT seq, sensor_id || ',' || CAST(ts * 1000 AS VARCHAR) || ',' || CAST(temperature AS VARCHAR) AS value
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def sensor_csv_export(spark: SparkSession, folder: str, sensor: str = "sensor_6") -> DataFrame:
    """One sensor's (id, temp) from the declared-schema table, inserted by position into a CSV table."""
    as_reading_table(readings(spark, folder)).withColumnRenamed("temperature", "temp") \
        .createOrReplaceTempView(CSV_SOURCE_VIEW)
    picked = spark.table(CSV_SOURCE_VIEW).where(F.col("id") == sensor).select("id", "temp")
    path = scratch_path(spark, "sensor-csv")
    write_csv_table(picked, path)
    return spark.read.schema("id string, temperature double").csv(path)


SENSOR_CSV_EXPORT_SQL = "SELECT sensor_id AS id, temperature FROM sensor_readings WHERE sensor_id = 'sensor_6'"

