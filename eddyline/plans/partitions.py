"""Jobs that redistribute rows and report where they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import aggregates as agg
from eddyline.operators import partitioning as part
from eddyline.sources.tables import readings
from eddyline.sources.values import sequence_table

SHUFFLE_SEED = 42


def partition_rebalance(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Rows per partition after a round-robin rebalance of the skewed readings."""
    return part.rows_per_partition(part.rebalance(readings(spark, folder).select("seq"), n), n)


def partition_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Per sensor: its readings and the number of partitions they landed in (always 1)."""
    placed = part.with_partition_id(part.by_key(readings(spark, folder).select("sensor_id"), n, "sensor_id"))
    return placed.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("partition_id").cast("int").alias("partitions"))


def partition_shuffle(spark: SparkSession, folder: str, n: int = 8, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Each reading's pseudo-random partition, fixed by its seq and the seed."""
    return part.shuffle(readings(spark, folder).select("seq"), n, seed, "seq").select("seq", "partition_id")


def partition_rescale(spark: SparkSession, folder: str, source: int = 8, target: int = 2) -> DataFrame:
    """Rows per partition after shrinking 8 partitions to 2 without a full exchange."""
    spread = part.rebalance(readings(spark, folder).select("seq"), source)
    return part.rows_per_partition(part.rescale(spread, target), target)


def partition_global(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sensor counts gathered into one partition."""
    counts = agg.count_per_key(readings(spark, folder), "sensor_id", "ct")
    return part.rows_per_partition(part.gather(counts), 1)


def sequence_filter_rebalance(spark: SparkSession, folder: str, threshold: int = 10, tasks: int = 8) -> DataFrame:
    """0..n (n = number of readings), values above 10, rebalanced over 8 tasks: rows per task."""
    n = readings(spark, folder).count()
    kept = sequence_table(spark, 0, n).where(F.col("id") > threshold)
    return part.rows_per_partition(part.rebalance(kept, tasks), tasks, out="task")


def source_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Integers 0..n with both ends included, n = the number of readings."""
    return sequence_table(spark, 0, readings(spark, folder).count())


PARTITION_GLOBAL_SQL = "SELECT CAST(0 AS INTEGER) AS partition_id, COUNT(DISTINCT sensor_id) AS rows FROM sensor_readings"
SOURCE_SEQUENCE_SQL = "SELECT range AS id FROM range(0, (SELECT COUNT(*) FROM sensor_readings) + 1)"
SEQUENCE_FILTER_TOTAL_SQL = "SELECT COUNT(*) - 10 FROM sensor_readings"
PARTITION_BY_KEY_SQL = """
SELECT sensor_id, COUNT(*) AS rows, CAST(1 AS INTEGER) AS partitions FROM sensor_readings GROUP BY sensor_id
"""
