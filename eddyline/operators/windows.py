"""Time windows (tumbling, session), count windows and row frames.

Time windows are half-open and aligned to the epoch. They are built with
``F.window`` / ``F.session_window`` on a timestamp column, so the same
functions run on tables and, after ``withWatermark``, on streams. Count
windows and row frames are defined by a per-key row number, which is computed
with the skew-safe scan of ``operators.ordered``; each frame then becomes a
small group aggregated with a hash aggregate instead of a window over a
whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.operators.ordered import DAY_SECONDS, keyed_scan, with_buckets


def _ts(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_stats(df: DataFrame, key: str, time_col: Column | str, size: str,
                 value: str = "temperature") -> DataFrame:
    """Per key and tumbling window: cnt (all rows) and avg_temp (non-null values)."""
    w = F.window(_ts(time_col), size)
    return df.groupBy(key, w.alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp")
    ).select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "cnt", "avg_temp")


def window_count(df: DataFrame, key: str, time_col: Column | str, size: str) -> DataFrame:
    """Rows per key and tumbling window, with the window bounds."""
    w = F.window(_ts(time_col), size)
    return df.groupBy(key, w.alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def window_sum_first(df: DataFrame, key: str, time_col: Column | str, size: str,
                     value: str = "temperature", order: str = "seq",
                     first_cols: dict[str, str] | None = None, out: str = "temp_sum") -> DataFrame:
    """Sum of ``value`` per key and window; other fields from the window's first arrival."""
    first_cols = first_cols or {"first_seq": order, "first_ts": "ts"}
    w = F.window(_ts(time_col), size)
    aggs = [F.min_by(F.col(c), F.col(order)).alias(o) for o, c in first_cols.items()]
    agg_df = df.groupBy(key, w.alias("w")).agg(*aggs, F.sum(value).alias(out))
    return agg_df.select(key, F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), *first_cols.keys(), out)


def window_min_by(df: DataFrame, key: str, time_col: Column | str, size: str,
                  value: str = "temperature", order: str = "seq",
                  carry: tuple[str, ...] = ("seq", "ts", "temperature")) -> DataFrame:
    """The whole row with the lowest ``value`` per key and window; ties to the smallest order."""
    w = F.window(_ts(time_col), size)
    rows = df.where(F.col(value).isNotNull())
    best = F.min(F.struct(F.col(value).alias("_v"), F.col(order).alias("_o"), *[F.col(c) for c in carry]))
    return rows.groupBy(key, w.alias("w")).agg(best.alias("b")).select(
        key, F.col("w.start").alias("window_start"), *[F.col(f"b.{c}").alias(c) for c in carry])


def window_rows(df: DataFrame, time_col: Column | str, size: str) -> DataFrame:
    """Every row with the bounds of the tumbling window holding it."""
    w = F.window(_ts(time_col), size)
    return df.select("*", w.start.alias("window_start"), w.end.alias("window_end"))


def sessions(df: DataFrame, key: str, time_col: Column | str, gap: str,
             value: str = "temperature") -> DataFrame:
    """Event-time sessions per key: rows at most ``gap`` apart share a session.

    session_end is the last event time plus the gap. On a stream this is
    Spark's ``session_window``. On a table, whose hot keys that would put in
    single tasks, the rows of a key are first aggregated by time slots as long
    as the gap: rows of one slot always share a session, so only the slots are
    put in order.
    """
    if df.isStreaming:
        s = F.session_window(_ts(time_col), gap)
        return df.groupBy(key, s.alias("s")).agg(
            F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp")
        ).select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                 "cnt", "avg_temp")
    gap_micros = F.expr(f"unix_micros(timestamp_seconds(0) + INTERVAL {gap})")  # folded to a constant
    timed = df.select(key, F.unix_micros(_ts(time_col)).alias("_t"), value)
    slot = F.call_function("div", F.col("_t") - F.pmod("_t", gap_micros), gap_micros)
    slots = timed.where("_t IS NOT NULL").groupBy(key, slot.alias("_slot")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_rows"),
        F.sum(value).alias("_sum"), F.count(value).alias("_values"))
    after = keyed_scan(slots, [key], ["_slot"], previous={"_before": "_last"}, keep_bucket=True)
    opens = F.when(F.col("_before").isNull() | (F.col("_first") - F.col("_before") > gap_micros), F.col("_first"))
    marked = keyed_scan(after.withColumn("_open", opens), [key], ["_slot"], running={"_session": ("max", "_open")})
    return marked.groupBy(key, "_session").agg(
        F.max("_last").alias("_last"), F.sum("_rows").alias("cnt"), F.try_divide(F.sum("_sum"), F.sum("_values")).alias("avg_temp")
    ).select(key, F.timestamp_micros("_session").alias("session_start"),
             F.timestamp_micros(F.col("_last") + gap_micros).alias("session_end"), "cnt", "avg_temp")


def count_window_tumbling(df: DataFrame, size: int = 10, key: str = "sensor_id",
                          order: str = "seq", value: str = "temperature") -> DataFrame:
    """One result per full group of ``size`` consecutive rows of a key.

    Group g holds rows size*(g-1)+1 .. size*g; a short tail never fires.
    """
    n = keyed_scan(with_buckets(df, order), [key], [order], running={"_n": ("count", "*")})
    g = ((F.col("_n") - 1) / F.lit(size)).cast("bigint") + 1
    grouped = n.groupBy(key, g.alias("g")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max_by(order, "_n").alias("last_seq"),
        F.sum(value).alias("temp_sum"), F.count(value).alias("temp_count"))
    return grouped.where(F.col("_rows") == size).select(key, "g", "last_seq", "temp_sum", "temp_count")


FRAME_BLOCK = 100_000


def _frames(numbered: DataFrame, key: str, preceding: int, aggregates: dict[str, Column]) -> DataFrame:
    """``aggregates`` over each row and up to ``preceding`` rows of its key before it, by the row number ``_n``.

    A key's rows are cut into blocks. The last rows of a block are also copied to the
    start of the next, so that its first frames are whole.
    """
    block = F.floor((F.col("_n") - 1) / FRAME_BLOCK)
    next_too = F.when((F.col("_n") - 1) % FRAME_BLOCK >= FRAME_BLOCK - preceding, F.array(block, block + 1))
    placed = numbered.withColumn("_block", F.explode(F.coalesce(next_too, F.array(block))))
    frame = Window.partitionBy(key, "_block").orderBy("_n").rowsBetween(-preceding, 0)
    framed = placed.withColumns({name: what.over(frame) for name, what in aggregates.items()})
    return framed.where(F.col("_block") == block).drop("_block")


def count_window_sliding(df: DataFrame, size: int = 10, slide: int = 2, key: str = "sensor_id",
                         order: str = "seq", value: str = "temperature") -> DataFrame:
    """At every ``slide``-th row n of a key, aggregates over rows max(1, n-size+1)..n.

    The window fires before it is full and a tail shorter than the slide never fires.
    """
    n = keyed_scan(df.select(key, order, value), [key], [order], running={"_n": ("count", "*")})
    framed = _frames(n, key, size - 1, {
        "rows_in_window": F.count(F.lit(1)), "temp_sum": F.sum(value), "temp_count": F.count(value)})
    return framed.where(F.col("_n") % slide == 0).select(
        key, F.col("_n").alias("n"), order, "rows_in_window", "temp_sum", "temp_count")


def over_rows(df: DataFrame, preceding: int = 2, key: str = "sensor_id",
              order: tuple[str, ...] = ("ts", "seq"), value: str = "temperature") -> DataFrame:
    """Count and mean of ``value`` over each row and up to ``preceding`` rows before it, in ``order``."""
    n = keyed_scan(df, [key], list(order), running={"_n": ("count", "*")}, width=DAY_SECONDS)
    framed = _frames(n, key, preceding, {"cnt": F.count(F.lit(1)), "avg_temp": F.avg(value)})
    return framed.select("seq", key, F.timestamp_seconds("ts").alias("rt"), "cnt", "avg_temp")
