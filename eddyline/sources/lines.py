"""Parsing raw reading and order lines, with a quarantine for bad lines.

A reading line is ``id,time,temperature`` and an order line is
``order_id,user_id,money,time``. Both are split at every comma; extra fields
are ignored, the first field is kept exactly as written (quotes, spaces, case,
empty), and numeric fields must be well formed (see ``functions.parsing``).
Every line lands either in the parsed output or in the rejects, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions.parsing import (DECIMAL_PATTERN, INTEGER_PATTERN, field, split_fields, strict_double,
                                        strict_integer, trim_pad)

# Largest epoch milliseconds a Spark timestamp holds (microseconds in a long).
MAX_EPOCH_MS = 9_223_372_036_854_775
MAX_EPOCH_S = MAX_EPOCH_MS // 1000


def millis_to_ts(ms: Column) -> Column:
    return F.when(F.abs(ms) <= MAX_EPOCH_MS, F.timestamp_millis(ms))


def seconds_to_ts(s: Column) -> Column:
    return F.when(F.abs(s) <= MAX_EPOCH_S, F.timestamp_seconds(s))


def floor_seconds(ms: Column) -> Column:
    """Whole epoch seconds of epoch milliseconds, rounded down."""
    return F.call_function("div", ms - F.pmod(ms, F.lit(1000)), F.lit(1000))


def parse_reading_line(value: Column, millis: Column | bool = False) -> Column:
    """A struct (valid, id, event_ms, ts, temperature, rt) for one raw reading line.

    ``millis`` says whether the time field is epoch milliseconds; it can be a
    per-row boolean column, such as ``channel = 'kafka'``.
    """
    fields = split_fields(value)
    raw_time = strict_integer(field(fields, 2), "bigint")
    temperature = strict_double(field(fields, 3))
    is_ms = millis if isinstance(millis, Column) else F.lit(bool(millis))
    event_ms = F.when(is_ms, raw_time).otherwise(F.try_multiply(raw_time, F.lit(1000)))
    ts = F.when(is_ms, floor_seconds(raw_time)).otherwise(raw_time)
    valid = (F.size(fields) >= 3) & raw_time.isNotNull() & temperature.isNotNull()
    return F.struct(
        valid.alias("valid"),
        field(fields, 1).alias("id"),
        event_ms.alias("event_ms"),
        ts.alias("ts"),
        temperature.alias("temperature"),
        millis_to_ts(event_ms).alias("rt"),
    )


def _trimmed_fields(lines: DataFrame, count: int) -> DataFrame:
    """Add ``_n`` (number of fields), ``_f1`` (raw) and ``_t2``.. (padding stripped).

    Splitting once into columns keeps each field's text computed a single time
    and the generated code small, instead of repeating the split inside every
    validity test and cast.
    """
    fields = split_fields(F.col("value"))
    return lines.select("*", F.size(fields).alias("_n"), field(fields, 1).alias("_f1"),
                        *[trim_pad(field(fields, k)).alias(f"_t{k}") for k in range(2, count + 1)])


def _reading_columns(lines: DataFrame) -> DataFrame:
    """Parsed reading columns plus ``_valid``, computed in two narrow projections."""
    f = _trimmed_fields(lines, 3)
    is_ms = F.col("channel") == "kafka"
    raw_time = F.when(F.col("_t2").rlike(INTEGER_PATTERN), F.col("_t2").try_cast("bigint"))
    d = F.col("_t3").try_cast("double")
    temperature = F.when(F.col("_t3").rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)
    typed = f.select("*", raw_time.alias("_time"), temperature.alias("temperature"))
    event_ms = F.when(is_ms, F.col("_time")).otherwise(F.try_multiply(F.col("_time"), F.lit(1000)))
    return typed.select(
        "*", ((F.col("_n") >= 3) & F.col("_time").isNotNull() & F.col("temperature").isNotNull()).alias("_valid"),
        F.col("_f1").alias("id"), event_ms.alias("event_ms"),
        F.when(is_ms, floor_seconds(F.col("_time"))).otherwise(F.col("_time")).alias("ts"),
        millis_to_ts(event_ms).alias("rt"))


def tagged_readings(lines: DataFrame) -> DataFrame:
    """Every raw reading line as it is, with ``valid``: whether it parses."""
    return _reading_columns(lines).select(*[lines[c] for c in lines.columns], F.col("_valid").alias("valid"))


def parsed_readings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid reading lines: line_id, id, event_ms, ts, temperature, rt.

    Seconds on ``socket`` and ``file`` channels, milliseconds on ``kafka``.
    Repeated lines are kept; every valid line gives one row. ``keep`` names
    input columns carried through unchanged (such as an arrival bucket).
    """
    return _reading_columns(lines).where("_valid").select(
        "line_id", "id", "event_ms", "ts", "temperature", "rt", *keep)


def rejected_readings(lines: DataFrame) -> DataFrame:
    """Reading lines that do not parse: line_id, channel, value unchanged."""
    return _reading_columns(lines).where(~F.col("_valid")).select("line_id", "channel", "value")


def parse_order_line(value: Column) -> Column:
    """A struct (valid, order_id, user_id, money, ts, rt) for one raw order line."""
    fields = split_fields(value)
    user_id = strict_integer(field(fields, 2), "int")
    money = strict_integer(field(fields, 3), "int")
    ts = strict_integer(field(fields, 4), "bigint")
    valid = (F.size(fields) >= 4) & user_id.isNotNull() & money.isNotNull() & ts.isNotNull()
    return F.struct(
        valid.alias("valid"),
        field(fields, 1).alias("order_id"),
        user_id.alias("user_id"),
        money.alias("money"),
        ts.alias("ts"),
        seconds_to_ts(ts).alias("rt"),
    )


def _order_columns(lines: DataFrame) -> DataFrame:
    """Parsed order columns plus ``_valid``, computed in two narrow projections."""
    f = _trimmed_fields(lines, 4)

    def integer(c: str, t: str):
        return F.when(F.col(c).rlike(INTEGER_PATTERN), F.col(c).try_cast(t))

    typed = f.select("*", integer("_t2", "int").alias("user_id"), integer("_t3", "int").alias("money"),
                     integer("_t4", "bigint").alias("ts"))
    valid = (F.col("_n") >= 4) & F.col("user_id").isNotNull() & F.col("money").isNotNull() & F.col("ts").isNotNull()
    return typed.select("*", valid.alias("_valid"), F.col("_f1").alias("order_id"),
                        seconds_to_ts(F.col("ts")).alias("rt"))


def tagged_orders(lines: DataFrame) -> DataFrame:
    """Every raw order line as it is, with ``valid``: whether it parses."""
    return _order_columns(lines).select(*[lines[c] for c in lines.columns], F.col("_valid").alias("valid"))


def parsed_orders(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid order lines: line_id, order_id, user_id, money, ts, rt (and the ``keep`` columns)."""
    return _order_columns(lines).where("_valid").select(
        "line_id", "order_id", "user_id", "money", "ts", "rt", *keep)


def rejected_orders(lines: DataFrame) -> DataFrame:
    """Order lines that do not parse: line_id and value unchanged."""
    return _order_columns(lines).where(~F.col("_valid")).select("line_id", "value")


def split_cast_fields(lines: DataFrame) -> DataFrame:
    """line_id, f2 (field 2 as a 64-bit integer) and f3 (field 3 as a finite double)."""
    fields = split_fields(F.col("value"))
    return lines.select(
        "line_id",
        strict_integer(field(fields, 2), "bigint").alias("f2"),
        strict_double(field(fields, 3)).alias("f3"),
    )
