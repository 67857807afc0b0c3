"""Shared watermarks and late-data handling for event-time windows.

The watermark is assigned before keying, so one watermark is shared by every
key. For a row, M is the greatest event time among rows that arrived before
it; with delay d the watermark in force is M - d. Given the end E of the row's
tumbling window and an allowed lateness L, the row is

* ``too_late`` when M - d >= E + L (its window is gone; side output),
* ``late`` when M - d >= E (its window has fired; it emits a correction),
* ``on_time`` otherwise, and always for the first row.

This is the deterministic case of a watermark that advances after every row.
M comes from ``prefix_max_before``, a bucketed scan over arrival order, so no
step gathers the feed into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.operators.ordered import prefix_max_before

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def shared_max_before(df: DataFrame, order: str, event: str, out: str = "_m") -> DataFrame:
    """Greatest ``event`` among rows with a smaller ``order``, over all keys."""
    return prefix_max_before(df, order, event, out)


def bounded_watermark(df: DataFrame, order: str, event: str, delay: int, out: str = "watermark") -> DataFrame:
    """The watermark M - delay in force when each row arrived (null for the first)."""
    m = shared_max_before(df, order, event)
    return m.withColumn(out, F.col("_m") - F.lit(delay)).drop("_m")


def window_start_of(event: str, size: int):
    """Start of the epoch-aligned tumbling window of an integral event time."""
    return F.col(event) - F.pmod(F.col(event), F.lit(size))


def lateness_classes(df: DataFrame, order: str, event: str, size: int, delay: int,
                     lateness: int, out: str = "late_class", seed_max: int | None = None) -> DataFrame:
    """Tag each row on_time, late or too_late for tumbling windows of ``size``.

    ``event`` is an integral event time in some unit and ``size``, ``delay``
    and ``lateness`` are in that unit. Adds ``_ws`` (window start, same unit).
    ``seed_max`` is the greatest event time seen before ``df`` (for a stream,
    the high-water mark of earlier micro-batches).
    """
    m = shared_max_before(df, order, event)
    if seed_max is not None:
        m = m.withColumn("_m", F.greatest(F.col("_m"), F.lit(seed_max)))
    ws = window_start_of(event, size)
    end = ws + F.lit(size)
    wm = F.col("_m") - F.lit(delay)
    cls = (F.when(F.col("_m").isNull(), F.lit(ON_TIME))
           .when(wm >= end + F.lit(lateness), F.lit(TOO_LATE))
           .when(wm >= end, F.lit(LATE))
           .otherwise(F.lit(ON_TIME)))
    return m.withColumn("_ws", ws).withColumn(out, cls).drop("_m")


def _emissions(classed: DataFrame, key: str, order: str, cls: str, fold, value: Column) -> DataFrame:
    """``fold`` of ``value`` for every result a key's window emits: key, _ws, emission, _result.

    Emission 0 folds the on-time rows, if there are any; the k-th late row by
    ``order`` emits k and adds itself. One aggregate folds the on-time rows and
    collects only the late ones, which are then unfolded where they are.
    """
    late = F.sort_array(F.collect_list(F.when(F.col(cls) == LATE, F.struct(F.col(order).alias("_o"), value.alias("_v")))))
    windows = classed.where(F.col(cls) != TOO_LATE).groupBy(key, "_ws").agg(
        fold(F.when(F.col(cls) == ON_TIME, value)).alias("_on"), late.alias("_late"))
    first = F.when(F.col("_on").isNull(), F.array()).otherwise(
        F.array(F.struct(F.lit(0).alias("emission"), F.col("_on").alias("_v"))))
    corrections = F.transform("_late", lambda row, k: F.struct((k + 1).alias("emission"), row["_v"].alias("_v")))
    results = windows.select(key, "_ws", F.inline(F.concat(first, corrections)))
    earlier = Window.partitionBy(key, "_ws").orderBy("emission").rowsBetween(Window.unboundedPreceding, 0)
    return results.select(key, "_ws", "emission", fold("_v").over(earlier).alias("_result"))


def late_allowed_sums(classed: DataFrame, key: str, value: str, order: str,
                      out: str = "money_total", cls: str = "late_class") -> DataFrame:
    """Window results with allowed lateness: one on-time result, then one per late row.

    Per key and window: emission 0 sums the on-time rows (only if there are
    any); the k-th late row by ``order`` gives emission k with the sum of the
    on-time rows and the first k late rows. too_late rows count nowhere.
    Output: key, _ws, emission, ``out``.
    """
    return _emissions(classed, key, order, cls, F.sum, F.col(value).cast("bigint")).withColumnRenamed("_result", out)


def late_allowed_min_by(classed: DataFrame, key: str, value: str, order: str,
                        carry: tuple[str, ...], cls: str = "late_class") -> DataFrame:
    """Like ``late_allowed_sums`` but each emission is the row with the lowest ``value``.

    Ties go to the smallest ``order``. Output: key, _ws, emission and ``carry``.
    """
    row = F.struct(F.col(value).alias("_value"), F.col(order).alias("_order"), *carry)
    return _emissions(classed, key, order, cls, F.min, row).select(
        key, "_ws", "emission", *[F.col(f"_result.{c}").alias(c) for c in carry])
