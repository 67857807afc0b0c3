"""String functions with JVM string semantics.

Records in these feeds are produced and printed by JVM services, which measure
strings in UTF-16 code units, split words with a rule that drops trailing
empty tokens, hash strings with a 31-based polynomial over those units and
print doubles as their shortest round-trip text. Spark's own
``length``, ``split``, ``hash`` and casts differ in each case, so these
expressions rebuild the JVM behaviour from built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_tokens(line: Column | str) -> Column:
    """Tokens of a line split at single spaces, trailing empty tokens dropped.

    An empty line gives one empty token and a line of only spaces gives none;
    tabs and every other character stay inside tokens.
    """
    c = _col(line)
    stripped = F.rtrim(c)  # rtrim removes trailing spaces only
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond the BMP counts twice."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def utf16_units(s: Column | str) -> Column:
    """The UTF-16 code units of a string as an array of integers."""
    hexed = F.hex(F.encode(_col(s), "UTF-16BE"))
    groups = F.regexp_extract_all(hexed, F.lit("([0-9A-F]{4})"), 1)
    return F.transform(groups, lambda g: F.conv(g, 16, 10).cast("bigint"))


def java_string_hash(s: Column | str, factor: int = 1) -> Column:
    """``String.hashCode()`` times ``factor``, wrapped to a signed 32-bit int.

    h = u1*31^(n-1) + ... + un over UTF-16 units, reduced modulo 2^32 at each
    step so that no intermediate overflows.
    """
    h = F.aggregate(utf16_units(s), F.lit(0).cast("bigint"),
                    lambda acc, u: F.pmod(acc * 31 + u, F.lit(TWO_32)))
    scaled = F.pmod(h * F.lit(factor % TWO_32), F.lit(TWO_32))
    return F.when(scaled >= TWO_31, scaled - TWO_32).otherwise(scaled).cast("int")


def string_hash_sql(arg: str, factor: int) -> str:
    """The same hash as a SQL expression over ``arg``, for SQL function bodies."""
    return (
        "CAST(CASE WHEN pmod(h * {f}, {m}) >= {half} THEN pmod(h * {f}, {m}) - {m} "
        "ELSE pmod(h * {f}, {m}) END AS INT)"
    ).format(f=factor % TWO_32, m=TWO_32, half=TWO_31).replace(
        "h", "aggregate(transform(regexp_extract_all(hex(encode({a}, 'UTF-16BE')), "
             "'([0-9A-F]{{4}})', 1), g -> CAST(conv(g, 16, 10) AS BIGINT)), "
             "CAST(0 AS BIGINT), (acc, u) -> pmod(acc * 31 + u, {m}))".format(a=arg, m=TWO_32))


def java_double_text(x: Column | str) -> Column:
    """A double as the shortest text that reads back to it, always with a point.

    Spark prints doubles like the JVM (``30.0``, ``-4.5``); magnitudes the JVM
    prints in exponent form (``1.0E7``, ``1.0E-4``) are rewritten in positional
    form so the text never carries an exponent. Null stays null.
    """
    s = _col(x).cast("string")
    parts = F.split(s, "E")
    mant = parts.getItem(0)
    exp = parts.getItem(1).cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mant, r"[-.]", "")
    ndig = F.length(digits)
    int_len = exp + 1  # the mantissa has exactly one digit before its point
    frac_big = F.regexp_replace(F.substr(digits, int_len + 1, F.greatest(ndig - int_len, F.lit(0))), "0+$", "")
    big = F.concat(
        F.substr(digits, F.lit(1), F.least(int_len, ndig)),
        F.repeat(F.lit("0"), F.greatest(int_len - ndig, F.lit(0))),
        F.lit("."),
        F.when(frac_big == "", F.lit("0")).otherwise(frac_big),
    )
    small_digits = F.regexp_replace(digits, "0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1),
                     F.when(small_digits == "", F.lit("0")).otherwise(small_digits))
    positional = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(F.isnan(_col(x)) | (F.abs(_col(x)) == float("inf")), s) \
        .when(F.contains(s, F.lit("E")), positional).otherwise(s)


def plain_id(c: Column | str) -> Column:
    """An id without spaces around it, without one pair of double quotes around the rest, and with A-Z in lower case."""
    bare = F.trim(_col(c))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_replace(bare, '(?s)^"(.*)"$', "$1"), upper, upper.lower())
