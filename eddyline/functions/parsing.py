"""Strict field parsing for comma-separated lines, as column expressions.

Lines are split at every comma and never unquoted, so a quote is an ordinary
character and an empty first field is an empty id. Numeric fields accept
surrounding spaces, tabs and carriage returns and nothing else: a fraction,
a letter, ``NaN``, ``Infinity`` or an out-of-range value makes the field null.
Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around numeric fields.
PAD = " \t\r"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """All fields of a line, keeping empty ones (``a,,b,`` gives four)."""
    return F.split(_col(line), sep, -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a split line, null when absent."""
    return F.get(fields, position - 1)


def trim_pad(c: Column) -> Column:
    """Strip spaces, tabs and carriage returns at both ends."""
    return F.trim(c, F.lit(PAD))


def strict_integer(c: Column, type_name: str = "bigint") -> Column:
    """An optional sign and digits as ``type_name``; null if malformed or out of range."""
    t = trim_pad(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def strict_double(c: Column) -> Column:
    """A finite decimal number (sign, digits, point, exponent) as a double, else null."""
    t = trim_pad(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def field_as_long(line: Column | str, position: int) -> Column:
    return strict_integer(field(split_fields(line), position), "bigint")


def field_as_double(line: Column | str, position: int) -> Column:
    return strict_double(field(split_fields(line), position))
