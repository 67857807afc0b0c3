"""Properties of operators whose exact output is left open: partitioning and generators."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddyline.operators.ordered import BUCKET, ROWS_PER_BUCKET, even_width, prefix_max_before, spread_tasks, with_filled_buckets
from eddyline.plans import partitions, udfs
from eddyline.sources import generators as gen


def test_rebalance_evens_out_rows(spark, odd):
    rows = {r.partition_id: r.rows for r in partitions.partition_rebalance(spark, odd).collect()}
    total = spark.read.parquet(f"{odd}/sensor_readings.parquet").count()
    assert sorted(rows) == list(range(8)) and sum(rows.values()) == total
    assert max(rows.values()) <= 1.01 * total / 8


def test_by_key_keeps_a_key_together(spark, odd):
    out = partitions.partition_by_key(spark, odd)
    assert out.where("partitions <> 1").count() == 0
    assert out.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{odd}/sensor_readings.parquet").count()


def test_shuffle_is_repeatable_and_balanced(spark, odd):
    a = partitions.partition_shuffle(spark, odd).toPandas().sort_values("seq").reset_index(drop=True)
    b = partitions.partition_shuffle(spark, odd).toPandas().sort_values("seq").reset_index(drop=True)
    assert a.equals(b)
    counts = a.partition_id.value_counts()
    assert set(counts.index) <= set(range(8)) and (abs(counts - len(a) / 8) <= 0.05 * len(a) / 8).all()


def test_rescale_and_global(spark, odd):
    total = spark.read.parquet(f"{odd}/sensor_readings.parquet").count()
    rescaled = partitions.partition_rescale(spark, odd).collect()
    assert [r.partition_id for r in rescaled] == [0, 1] and sum(r.rows for r in rescaled) == total
    g = partitions.partition_global(spark, odd).collect()
    assert len(g) == 1 and g[0].partition_id == 0


def test_sequence_filter_rebalance(spark, tiny):
    n = spark.read.parquet(f"{tiny}/sensor_readings.parquet").count()
    rows = {r.task: r.rows for r in partitions.sequence_filter_rebalance(spark, tiny).collect()}
    assert sorted(rows) == list(range(8)) and sum(rows.values()) == n - 10
    assert max(rows.values()) - min(rows.values()) <= 2 * spark.sparkContext.defaultParallelism


def test_generated_orders_are_repeatable_and_uniform(spark):
    a = gen.generate_orders(spark, 120_000, 7, 1_772_000_000_000)
    b = gen.generate_orders(spark, 120_000, 7, 1_772_000_000_000, partitions=3)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.count_distinct("order_id"), F.min("money"), F.max("money")).first()
    assert stats[0] == 120_000 and stats[1] == 0 and stats[2] == 100
    users = a.groupBy("user_id").count().toPandas()
    assert set(users.user_id) == {0, 1, 2} and (abs(users["count"] - 40_000) <= 4_000).all()
    money = a.groupBy("money").count().toPandas()
    assert len(money) == 101 and (abs(money["count"] - 120_000 / 101) <= 0.1 * 120_000 / 101).all()
    assert a.where(F.col("created_ms") != 1_772_000_000_000 + F.col("seq") * 1000).count() == 0


def _normal_ks(x: np.ndarray) -> float:
    x = np.sort((x - 0.0))
    cdf = np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in x])
    n = len(x)
    return float(max(np.max(np.arange(1, n + 1) / n - cdf), np.max(cdf - np.arange(0, n) / n)))


def test_generated_readings_walk_with_normal_steps(spark):
    df = gen.generate_readings(spark, 10, 12_000, 7, 1_772_000_000_000).toPandas()
    assert len(df) == 120_000 and df.sensor_id.nunique() == 10
    df = df.sort_values(["sensor_id", "tick"])
    steps = df.groupby("sensor_id").temperature.diff().dropna().to_numpy()
    # Kolmogorov-Smirnov at the 0.1% level: critical value 1.95 / sqrt(n).
    assert _normal_ks(steps) < 1.95 / math.sqrt(len(steps))
    starts = df[df.tick == 0].temperature.to_numpy()
    assert abs(starts.mean() - 60) < 3 * 20 and starts.std() > 0
    again = gen.generate_readings(spark, 10, 12_000, 7, 1_772_000_000_000).toPandas().sort_values(["sensor_id", "tick"])
    assert np.allclose(again.temperature.to_numpy(), df.temperature.to_numpy())


def test_generated_order_query_follows_the_feed(spark, tiny):
    feed = spark.read.parquet(f"{tiny}/order_feed.parquet")
    out = udfs.generate_orders(spark, tiny)
    assert out.count() == feed.count()
    assert out.agg(F.min("created_ms")).first()[0] == feed.agg(F.min("created_ms")).first()[0]


def test_hot_key_is_cut_into_bounded_chunks(spark):
    """A key with a third of all rows still reaches each window task in bucket-sized chunks."""
    from eddyline.operators.ordered import BUCKET, keyed_scan, with_buckets

    # Made-up feed: every third row belongs to one hot key, the rest to 500 others.
    feed = spark.range(0, 30_000).select(
        (F.col("id") * 7).alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("sensor_id"))
    bucketed = with_buckets(feed, "seq", width=2_000)
    chunks = bucketed.groupBy("sensor_id", BUCKET).count()
    assert chunks.agg(F.max("count")).first()[0] <= 1.5 * 2_000 / 3 + 50
    assert bucketed.select(BUCKET).distinct().count() >= 12
    counted = keyed_scan(bucketed, ["sensor_id"], ["seq"], running={"n": ("count", "*")})
    hot = counted.where("sensor_id = 'hot'").agg(F.max("n"), F.count(F.lit(1))).first()
    assert hot[0] == hot[1] == 10_000


def test_no_task_scans_a_sparsely_numbered_feed(spark):
    """Made-up arrival numbers with wide gaps, so that nearly every row has a bucket of its own."""
    gap = 1 << 36
    rows = spark.range(40_000).select((F.col("id") * gap - (1 << 50)).alias("seq"), F.pmod(F.col("id") * 7919, F.lit(30_011)).alias("ts"))
    scanned = prefix_max_before(rows, "seq", "ts", "m")
    greatest, expected = None, []
    for number in range(40_000):
        expected.append(greatest)
        greatest = max(number * 7919 % 30_011, -1 if greatest is None else greatest)
    assert [r.m for r in scanned.orderBy("seq").collect()] == expected
    plan = [line.lstrip(" :+-|") for line in scanned._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    # A window over everything is one task, so what it reads must be summed up by range of ranges before.
    whole = [k for k, line in enumerate(plan) if line.startswith("Window [") and re.search(r"\], \[_arrival_bucket#\d+L? ASC NULLS FIRST\]$", line)
             and line.count("], [") == 1]
    assert whole and all("shiftright(" in plan[k + 1] + plan[k + 2] for k in whole)


def test_wide_gaps_give_wide_buckets():
    assert even_width(0, 10 ** 15, 1_000_000) == 10 ** 14
    assert even_width(1, 1_000_000, 1_000_000) == even_width(None, None, 0) == ROWS_PER_BUCKET


def test_a_long_feed_is_dealt_out_without_sorting_it_first():
    assert spread_tasks(38_000_000, 1_000_000, 48) == 48
    assert spread_tasks(150_000_000, 1_000_000, 48) == 150
    assert spread_tasks(230_000_000, 1_000_000, 48) == 200  # one part more, and all rows of a task are sorted in memory
    assert spread_tasks(5_000_000_000, 1_000_000, 48) == 1_000
    assert spread_tasks(230_000_000, 1_000_000, 600) == 200


@pytest.mark.parametrize("crowded", [0, 3_000])
def test_buckets_of_the_shared_maximum_are_few_and_bounded(spark, crowded):
    """Far fewer buckets than rows where numbers have gaps, and none too full where they have none."""
    # Made-up arrival numbers: 20,000 far apart, one stray, and some that follow each other.
    apart = spark.range(20_000).select((F.col("id") * (1 << 36)).alias("seq"))
    rows = apart.union(spark.range(1, crowded + 1)).union(spark.range(1 << 60, (1 << 60) + 1)).withColumn("ts", F.pmod(F.hash("seq"), F.lit(30_011)))
    spark.conf.set("spark.eddyline.rowsPerBucket", "1000")
    try:
        filled = [r["count"] for r in with_filled_buckets(rows, "seq").groupBy(BUCKET).count().collect()]
        scanned = prefix_max_before(rows, "seq", "ts", "m").orderBy("seq").collect()
        narrow = prefix_max_before(rows, "seq", "ts", "m", width=1_000).orderBy("seq").collect()
    finally:
        spark.conf.unset("spark.eddyline.rowsPerBucket")
    assert max(filled) <= 1_000 and (crowded or len(filled) < 2_000)
    greatest = None
    for row in scanned:
        assert row.m == greatest
        greatest = max(row.ts, row.ts if greatest is None else greatest)
    assert narrow == scanned
