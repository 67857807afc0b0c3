"""User-defined functions: scalar, mergeable aggregate, window function, lifecycle.

Built-in expressions come first. Python runs only where user logic must,
always over Arrow batches (pandas), never one row per call.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddyline.functions.text import java_string_hash, string_hash_sql
from eddyline.session import ship_library


# ---------------------------------------------------------------- scalar

def register_string_hash(spark: SparkSession, name: str = "string_hash", factor: int = 23) -> Callable[[Column], Column]:
    """Register the JVM string hash times ``factor`` as a SQL function ``name(s)``.

    The body is a SQL expression, so calls stay in the JVM. Returns the same
    function for DataFrame expressions.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {string_hash_sql('s', factor)}")
    return lambda c: java_string_hash(c, factor)


# ---------------------------------------------------------------- aggregate

@dataclass
class MergeableAggregate:
    """A user aggregate with an explicit accumulator.

    ``add`` folds a pandas frame of rows into accumulator columns per group
    (vectorised, one call per Arrow batch). ``merge`` names, per accumulator
    column, the built-in aggregate that combines partial accumulators (sum,
    min or max). ``result`` turns the merged accumulator into output columns.
    Partials are computed map-side and merged by Spark, so the result does not
    depend on how rows are split.
    """
    accumulator: StructType
    add: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    merge: dict[str, str]
    result: Callable[[], list[Column]]


def aggregate_with(df: DataFrame, keys: Sequence[str], agg: MergeableAggregate) -> DataFrame:
    keys = list(keys)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    partial_schema = StructType([*key_fields, *agg.accumulator.fields])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield agg.add(pdf, keys)[partial_schema.fieldNames()]

    ship_library(df.sparkSession)
    merged = df.mapInPandas(partials, partial_schema).groupBy(*keys).agg(
        *[getattr(F, fn)(c).alias(c) for c, fn in agg.merge.items()])
    return merged.select(*keys, *agg.result())


def mean_accumulator(value: str = "temperature") -> MergeableAggregate:
    """Sum and count accumulator with its mean: temp_sum, cnt, avg_temp."""
    acc = StructType.fromDDL("temp_sum double, temp_n bigint, cnt bigint")

    def add(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        g = pdf.groupby(keys, dropna=False, sort=False)[value]
        out = pd.DataFrame({
            "temp_sum": g.sum(min_count=1),
            "temp_n": g.count().astype("int64"),
            "cnt": g.size().astype("int64"),
        }).reset_index()
        return out

    return MergeableAggregate(
        accumulator=acc, add=add, merge={"temp_sum": "sum", "temp_n": "sum", "cnt": "sum"},
        result=lambda: [F.col("temp_sum"), F.col("cnt"),
                        F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n")).alias("avg_temp")])


@dataclass
class Aggregate:
    """A caller's aggregate with an accumulator of any type that can be pickled.

    ``empty`` makes an accumulator, ``add`` returns one with more rows in it (each column an
    array), ``merge`` returns two as one, and ``result`` turns one into output values.
    The outcome may not depend on how rows are split or in which order parts are merged.
    """

    empty: Callable[[], object]
    add: Callable[[object, dict[str, np.ndarray]], object]
    merge: Callable[[object, object], object]
    result: Callable[[object], tuple]


MERGED_TOGETHER = 64  # tasks whose accumulators of one key are merged in the first round


def aggregate_by(df: DataFrame, key: str, columns: list[str], aggregate: Aggregate, schema: str) -> DataFrame:
    """One row for each ``key``, with what ``aggregate`` makes of its rows.

    Every task adds its own rows of a key to accumulators. These are merged in two rounds,
    first those of up to 64 tasks, so that no task gets the rows of a frequent key and few get
    its accumulators. ``schema`` names the values of ``result``.
    """
    ship_library(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    parts = f"{key} {key_type}, _round int, _held binary"

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = {c: batch[c].to_numpy() for c in columns}
            held = [(k, pickle.dumps(aggregate.add(aggregate.empty(), {c: v[rows] for c, v in values.items()})))
                    for k, rows in batch.groupby(key, dropna=False, sort=False).indices.items()]
            yield pd.DataFrame({key: [k for k, _ in held], "_round": batch["_round"].iloc[0] if held else [], "_held": [h for _, h in held]})

    def merged(rows: pd.DataFrame) -> object:
        return reduce(aggregate.merge, map(pickle.loads, rows["_held"]))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: rows[key].iloc[:1], "_round": rows["_round"].iloc[:1], "_held": [pickle.dumps(merged(rows))]})

    names = StructType.fromDDL(schema).fieldNames()

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(rows[key].iloc[0], *aggregate.result(merged(rows)))], columns=[key, *names])

    task = F.floor(F.spark_partition_id() / MERGED_TOGETHER).cast("int").alias("_round")
    held = df.select(key, *[c for c in columns if c != key], task).mapInPandas(add, parts)
    return held.groupBy(key, "_round").applyInPandas(merge, parts).groupBy(key).applyInPandas(finish, f"{key} {key_type}, {schema}")


def median_of(column: str) -> Aggregate:
    """Number and median of a column's finite values; the accumulator holds how often each value occurs."""
    def add(counts: dict[float, int], rows: dict[str, np.ndarray]) -> dict[float, int]:
        values = rows[column].astype(float)
        return merge(counts, dict(zip(*(x.tolist() for x in np.unique(values[np.isfinite(values)], return_counts=True)))))

    def merge(one: dict[float, int], other: dict[float, int]) -> dict[float, int]:
        return {value: one.get(value, 0) + other.get(value, 0) for value in one.keys() | other.keys()}

    def result(counts: dict[float, int]) -> tuple[int, float | None]:
        if not counts:
            return 0, None
        values = sorted(counts)
        upto = np.cumsum([counts[v] for v in values])
        low, high = (values[np.searchsorted(upto, place, side="right")] for place in ((upto[-1] - 1) // 2, upto[-1] // 2))
        return int(upto[-1]), (low + high) / 2

    return Aggregate(dict, add, merge, result)


# ---------------------------------------------------------------- table function

def register_table_function(spark: SparkSession, name: str, function: Callable[[str], list[tuple]], schema: str) -> None:
    """Let SQL call ``function`` for each row: ``FROM lines, LATERAL name(lines.value)``.

    The rows of the list it returns, none included, take the row's place in the join.
    """
    class Rows:
        def eval(self, value: str) -> Iterator[tuple]:
            yield from function(value)

    ship_library(spark)
    spark.udtf.register(name, F.udtf(Rows, returnType=schema))


# ---------------------------------------------------------------- window function

def apply_per_window(df: DataFrame, key: str, time_col: Column, size: str,
                     fn: Callable[[tuple, dict[str, np.ndarray]], list[tuple]], schema: StructType | str) -> DataFrame:
    """Apply ``fn(key_and_window, rows)`` to all rows of one key and one window.

    ``rows`` maps each column name to a numpy array holding the group's values
    (cheap views, no per-group frame); ``fn`` returns a list of output tuples in
    the order of ``schema``. The key tuple holds (key, window_start, window_end). Rows are clustered by
    key and window and sorted inside each partition, so one pass over Arrow
    batches hands each group to ``fn`` in turn; a group is bounded by the
    window size, and a group split across batches is stitched back together.
    """
    w = F.window(time_col, size)
    group = [key, "window_start", "window_end"]
    framed = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    ordered = framed.repartition(key, "window_start").sortWithinPartitions(*group)
    spark_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    names = spark_schema.fieldNames()

    def emit(groups) -> Iterator[pd.DataFrame]:
        rows = [r for k, g in groups for r in fn(k, g)]
        if rows:
            yield pd.DataFrame.from_records(rows, columns=names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if not len(pdf):
                continue
            keys = pdf[key].to_numpy()
            starts = pdf["window_start"].to_numpy()
            # Group boundaries of the sorted batch; the last group may continue.
            change = np.flatnonzero((keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1])) + 1
            bounds = [0, *change.tolist(), len(pdf)]
            pending = pdf.iloc[bounds[-2]:]
            cols = {c: pdf[c].to_numpy() for c in pdf.columns}
            groups = ((tuple(cols[c][a] for c in group), {c: v[a:b] for c, v in cols.items()})
                      for a, b in zip(bounds[:-2], bounds[1:-1]))
            yield from emit(groups)
        if pending is not None and len(pending):
            cols = {c: pending[c].to_numpy() for c in pending.columns}
            yield from emit([(tuple(cols[c][0] for c in group), cols)])

    ship_library(df.sparkSession)
    return ordered.mapInPandas(run, spark_schema)


def window_summary(key_and_window: tuple, rows: dict[str, np.ndarray]) -> list[tuple]:
    """Rows, first and last arrival of one key's window, as one output row."""
    key, start, end = key_and_window
    seqs = rows["seq"]
    return [(key, start, end, len(seqs), int(seqs.min()), int(seqs.max()))]


# ---------------------------------------------------------------- lifecycle

class RowFunction:
    """A row function with a per-task resource: ``open``, ``apply`` per batch, ``close``."""

    def open(self) -> None:
        pass

    def apply(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def flat_map(df: DataFrame, function: Callable[..., list[tuple]], columns: list[str], schema: str,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Every tuple of the list that ``function`` returns for each row, as a row of its own.

    ``function`` takes the values of ``columns`` and returns zero, one or many tuples of
    ``schema`` (such as "word string, one int"). ``keep`` names columns carried along.
    """
    ship_library(df.sparkSession)
    fields = ", ".join("{}: {}".format(*f.split(None, 1)) for f in schema.split(", "))
    rows = F.udf(function, f"array<struct<{fields}>>", useArrow=True)
    return df.select(*keep, F.inline(rows(*columns)))


def map_with_lifecycle(df: DataFrame, make: Callable[[], RowFunction], schema: StructType | str) -> DataFrame:
    """Run a ``RowFunction``: opened once per task, closed after its last batch even on failure."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make()
        fn.open()
        try:
            for pdf in batches:
                yield fn.apply(pdf)
        finally:
            fn.close()

    ship_library(df.sparkSession)
    return df.mapInPandas(run, schema)


class FahrenheitConverter(RowFunction):
    """Converts temperatures with a per-task conversion table opened once.

    The table stands for any costly resource (a model, a connection): it is
    built in ``open`` and released in ``close``; ``opened`` and ``closed``
    count the calls so tests can check the lifecycle.
    """
    opened = 0
    closed = 0

    def open(self) -> None:
        self.scale, self.offset = 9.0 / 5.0, 32.0
        FahrenheitConverter.opened += 1

    def apply(self, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "sensor_id": batch["sensor_id"],
                             "fahrenheit": batch["temperature"] * self.scale + self.offset})

    def close(self) -> None:
        FahrenheitConverter.closed += 1
        self.scale = self.offset = None
