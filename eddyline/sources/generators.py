"""Repeatable synthetic feeds: orders and sensor series.

Every value is a pure function of (seed, row number), derived from
``xxhash64``, so a batch run, a streaming run over a rate source and a retried
task all produce the same rows. Nothing sleeps or draws from a global RNG.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.ordered import keyed_scan

TWO_53 = float(2 ** 53)
SCALE = 1_000_000_000


def _uniform(seed: int, stream: int, *cols: Column) -> Column:
    """A uniform double in (0, 1) from a hash of the seed, a stream number and ``cols``."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def _normal(seed: int, stream: int, *cols: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = _uniform(seed, stream, *cols)
    u2 = _uniform(seed, stream + 1, *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def order_columns(seq: Column, seed: int, start_ms: int, step_ms: int = 1000) -> list[Column]:
    """Columns of generated order ``seq``: id, user 0-2, money 0-100, creation time."""
    h1 = F.xxhash64(F.lit(seed), F.lit(11), seq)
    h2 = F.xxhash64(F.lit(seed), F.lit(12), seq)
    order_id = F.concat_ws("-", F.lower(F.hex(h1)), F.lower(F.hex(h2)), seq.cast("string"))
    return [
        seq.cast("bigint").alias("seq"),
        order_id.alias("order_id"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit(1), seq), F.lit(3)).cast("int").alias("user_id"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit(2), seq), F.lit(101)).cast("int").alias("money"),
        (F.lit(start_ms) + seq * F.lit(step_ms)).cast("bigint").alias("created_ms"),
    ]


def generate_orders(spark: SparkSession, n: int, seed: int, start_ms: int, step_ms: int = 1000,
                    partitions: int | None = None) -> DataFrame:
    """``n`` generated orders; the order id is unique because it ends with the row number."""
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return base.select(*order_columns(F.col("id"), seed, start_ms, step_ms))


def generate_orders_stream(spark: SparkSession, seed: int, start_ms: int, rows_per_second: int = 1,
                           step_ms: int = 1000) -> DataFrame:
    """The same orders as an unbounded stream over the rate source (row i is order i)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(*order_columns(F.col("value"), seed, start_ms, step_ms))


def generate_readings(spark: SparkSession, sensors: int, ticks: int, seed: int, start_ms: int,
                      tick_ms: int = 1000, mean: float = 60.0, sd: float = 20.0) -> DataFrame:
    """Sensor series sensor_1..sensor_k: a normal start, then unit Gaussian steps per tick.

    The value at tick j is the start draw plus the sum of the steps 1..j, a
    per-sensor running sum computed with the skew-safe keyed scan.
    """
    grid = spark.range(0, sensors * ticks).select(
        (F.col("id") / F.lit(ticks)).cast("bigint").alias("_s"),
        F.pmod(F.col("id"), F.lit(ticks)).alias("tick"))
    sensor_id = F.concat(F.lit("sensor_"), (F.col("_s") + 1).cast("string"))
    draw = F.when(F.col("tick") == 0, F.lit(mean) + F.lit(sd) * _normal(seed, 100, F.col("_s"), F.col("tick"))) \
        .otherwise(_normal(seed, 200, F.col("_s"), F.col("tick")))
    # Whole numbers add up to the same sum in any order.
    steps = grid.select(sensor_id.alias("sensor_id"), "tick", F.round(draw * SCALE).cast("bigint").alias("_step"))
    walked = keyed_scan(steps, ["sensor_id"], ["tick"], running={"_sum": ("sum", "_step")})
    walked = walked.withColumn("temperature", F.col("_sum") / SCALE)
    return walked.select("sensor_id", "tick", (F.lit(start_ms) + F.col("tick") * F.lit(tick_ms)).alias("ts_ms"),
                         "temperature")


def readings_as_lines(readings: DataFrame) -> DataFrame:
    """Generated readings as text lines ``id,millis,temperature`` for a line stream."""
    return readings.select(F.concat_ws(",", "sensor_id", F.col("ts_ms").cast("string"),
                                       F.col("temperature").cast("string")).alias("value"))
