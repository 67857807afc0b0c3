"""Physical redistribution of rows and the histograms that show its effect.

Each operator returns the redistributed DataFrame; ``rows_per_partition``
reports how many rows each partition holds, counting empty partitions too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION = "partition_id"


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` partitions, whatever the keys: removes skew."""
    return df.repartition(n)


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition so that all rows of a key share one partition."""
    return df.repartition(n, *keys)


def seeded_target(n: int, seed: int, *cols: str) -> Column:
    """A pseudo-random partition number in 0..n-1 that depends only on ``cols`` and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(n)).cast("int")


def shuffle(df: DataFrame, n: int, seed: int, *cols: str) -> DataFrame:
    """Spread rows at random over ``n`` partitions, the same way on every retry.

    The target is a hash of the row's own columns rather than a random draw,
    so a recomputed task sends every row where it went before.
    """
    return df.withColumn(PARTITION, seeded_target(n, seed, *cols)).repartitionById(n, PARTITION)


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Shrink to ``n`` partitions by merging neighbours, with no all-to-all exchange."""
    return df.coalesce(n)


def gather(df: DataFrame) -> DataFrame:
    """Gather every row in a single partition (for small, aggregated results)."""
    return df.repartition(1)


def with_partition_id(df: DataFrame, out: str = PARTITION) -> DataFrame:
    return df.withColumn(out, F.spark_partition_id())


def rows_per_partition(df: DataFrame, n: int, out: str = PARTITION) -> DataFrame:
    """Rows held by each partition 0..n-1 of ``df``, empty partitions included."""
    spark = df.sparkSession
    counts = df.select(F.spark_partition_id().alias(out)).groupBy(out).agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(n).select(F.col("id").cast("int").alias(out))
    # counts has one row per partition id, at most n rows: a proven bound.
    return ids.join(F.broadcast(counts), out, "left").select(out, F.coalesce("rows", F.lit(0)).alias("rows"))
