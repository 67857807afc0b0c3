"""Reading the stored feeds.

Each feed is one Parquet dataset under a folder given by the caller. Reads are
lazy, so Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("sensor_readings", "reading_lines", "order_lines", "order_feed", "text_lines",
         "sensor_target")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same dataset as a stream, which picks up files as they are added to it.

    A dataset may be one file or a folder of files. Spark streams a plain path only if it
    is a folder, but takes both where the path is a pattern.
    """
    schema = read_table(spark, folder, name).schema
    return spark.readStream.schema(schema).parquet(f"{table_path(folder, name)[:-1]}[t]")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sensor readings: seq, sensor_id, ts, temperature, ingest_time, shard."""
    return read_table(spark, folder, "sensor_readings")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def sensor_target(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_target")
