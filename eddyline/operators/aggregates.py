"""Keyed aggregates: final and rolling counts, reduces, latest rows, dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.functions.text import java_tokens
from eddyline.operators.ordered import keyed_scan
from eddyline.sources.lines import seconds_to_ts


def count_per_key(df: DataFrame, key: str = "sensor_id", out: str = "ct") -> DataFrame:
    """Final number of rows per key (partial counts are combined map-side)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def running_count(df: DataFrame, key: str | Sequence[str] = "sensor_id", order: str = "seq",
                  out: str = "running_count") -> DataFrame:
    """Rows of the same key up to and including this one, in arrival order."""
    keys = [key] if isinstance(key, str) else list(key)
    return keyed_scan(df, keys, [order], running={out: ("count", "*")})


def running_max(df: DataFrame, col: str, key: str = "sensor_id", order: str = "seq",
                out: str = "running_max") -> DataFrame:
    """Greatest ``col`` of the key so far, in arrival order (per-key value state)."""
    return keyed_scan(df, [key], [order], running={out: ("max", col)})


def keyed_reduce(readings: DataFrame, emit: str = "final") -> DataFrame:
    """Highest temperature so far and the timestamp of the latest arrival, per sensor.

    ``emit="final"`` gives one row per sensor; ``emit="each"`` gives the state
    after every reading.
    """
    if emit == "final":
        return readings.groupBy("sensor_id").agg(
            F.max("temperature").alias("max_temp"), F.max_by("ts", "seq").alias("last_ts"))
    scanned = keyed_scan(readings, ["sensor_id"], ["seq"], running={"max_temp": ("max", "temperature")})
    return scanned.select("seq", "sensor_id", "max_temp", F.col("ts").alias("last_ts"))


def latest_by_time(readings: DataFrame) -> DataFrame:
    """The whole reading with the greatest event time per sensor; ties go to the smallest seq."""
    best = F.max_by(F.struct("seq", "ts", "temperature"), F.struct("ts", (-F.col("seq")).alias("neg_seq")))
    return readings.groupBy("sensor_id").agg(best.alias("r")).select(
        "sensor_id", "r.seq", "r.ts", "r.temperature")


def first_arrivals(readings: DataFrame, identity: Sequence[str] = ("sensor_id", "ts", "temperature", "shard"),
                   order: str = "seq") -> DataFrame:
    """Drop redelivered copies, keeping the first arrival of each group of copies.

    Copies agree on every ``identity`` column (nulls compare equal), so the
    group key already carries the whole row and one aggregate suffices.
    """
    return readings.groupBy(*identity).agg(F.min(order).alias(order))


def daily_stats(readings: DataFrame, time_col: str = "ts") -> DataFrame:
    """Per sensor and UTC day: readings, min, max and mean temperature."""
    w = F.window(seconds_to_ts(F.col(time_col)), "1 day")
    return readings.groupBy("sensor_id", w.start.alias("day_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp"))


def word_tokens(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per token (line_id, pos from 1, word) with the JVM single-space split."""
    return lines.select(id_col, F.posexplode(java_tokens(value_col)).alias("pos", "word")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Final count per distinct token over all lines."""
    words = lines.select(F.explode(java_tokens(value_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(lines: DataFrame) -> DataFrame:
    """Per token occurrence, the number of occurrences of that word so far."""
    tokens = word_tokens(lines)
    return keyed_scan(tokens, ["word"], ["line_id", "pos"], running={"cnt": ("count", "*")}) \
        .select("line_id", "pos", "word", "cnt")


def count_changelog(readings: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Retract/add changelog of the running count per key.

    The k-th row of a key withdraws count k - 1 (when k > 1) and adds count k.
    """
    counted = running_count(readings, key, out="_k")
    events = F.when(F.col("_k") > 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    out = counted.select("seq", key, "_k", F.explode(events).alias("is_add"))
    return out.select("seq", key, "is_add",
                      F.when(F.col("is_add"), F.col("_k")).otherwise(F.col("_k") - 1).alias("ct"))


def temperature_delta(readings: DataFrame) -> DataFrame:
    """Absolute change from the sensor's previous reading and the larger of the two."""
    present = readings.where(F.col("temperature").isNotNull())
    scanned = keyed_scan(present, ["sensor_id"], ["seq"], previous={"_prev": "temperature"})
    return scanned.select(
        "seq", "sensor_id",
        F.abs(F.col("temperature") - F.col("_prev")).alias("abs_delta"),
        F.when(F.col("_prev").isNotNull(), F.greatest("temperature", "_prev")).alias("larger"))
