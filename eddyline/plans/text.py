"""Jobs over lines of label and word files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.text import utf16_length
from eddyline.operators import aggregates as agg
from eddyline.operators.udf import register_string_hash
from eddyline.session import scratch_path
from eddyline.sources.files import nonempty_lines
from eddyline.sources.tables import stored_stream, text_lines
from eddyline.sources.values import values_table
from eddyline.streaming.jobs import count_words


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each line (single-space split, trailing empties dropped)."""
    return agg.word_tokens(text_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every token over all lines."""
    return agg.word_count(text_lines(spark, folder))


def word_count_batch_or_stream(spark: SparkSession, folder: str, stream: bool = True) -> DataFrame:
    """The same final counts from a stream of the lines or from their table; the job follows its input."""
    lines = stored_stream(spark, folder, "text_lines") if stream else text_lines(spark, folder)
    return count_words(lines, scratch_path(spark, "word-count"))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Per token occurrence, the word's count so far in line and position order."""
    return agg.word_count_running(text_lines(spark, folder))


def text_nonempty_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least one character; space-only lines are kept."""
    return nonempty_lines(text_lines(spark, folder)).select("line_id", "file_name", "line_no", "value")


def text_line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-16 length and emptiness of every line."""
    return text_lines(spark, folder).select(
        "line_id", utf16_length("value").alias("utf16_length"), (F.col("value") == "").alias("is_empty"))


def string_hash_udf(spark: SparkSession, folder: str, name: str = "string_hash", factor: int = 23) -> DataFrame:
    """The registered hash function applied to every line, through SQL."""
    register_string_hash(spark, name, factor)
    text_lines(spark, folder).createOrReplaceTempView("text_lines_view")
    return spark.sql(f"SELECT line_id, {name}(value) AS value_hash FROM text_lines_view")


def source_values(spark: SparkSession, folder: str) -> DataFrame:
    """A value table built from the lines' values (projected in place, not via the driver)."""
    return values_table(spark, text_lines(spark, folder), "value string", column="value")


SOURCE_VALUES_SQL = "SELECT value FROM text_lines"

_TOKENS = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(value, ' '), ' ') END")

WORD_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word
FROM (SELECT line_id, {_TOKENS} AS toks FROM text_lines)
"""

WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS cnt FROM ({WORD_TOKENS_SQL}) GROUP BY word"

WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, pos, word, COUNT(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM ({WORD_TOKENS_SQL})
"""

TEXT_NONEMPTY_LINES_SQL = "SELECT line_id, file_name, line_no, value FROM text_lines WHERE length(value) > 0"

TEXT_LINE_LENGTHS_SQL = """
SELECT line_id,
       CAST(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER)
         AS utf16_length,
       value = '' AS is_empty
FROM text_lines
"""

GZIP_FILE_LINES_SQL = "SELECT file_name, value FROM text_lines WHERE file_name LIKE '%.gz'"

# The 31-based string hash over UTF-16 code units, times 23, as a signed 32-bit int:
# code points above U+FFFF become a surrogate pair before the fold.
STRING_HASH_UDF_SQL = """
WITH u AS (
  SELECT line_id, flatten(list_transform(range(1, length(value) + 1), lambda i:
           CASE WHEN unicode(substring(value, i, 1)) < 65536 THEN [unicode(substring(value, i, 1))]
                ELSE [55296 + ((unicode(substring(value, i, 1)) - 65536) >> 10),
                      56320 + ((unicode(substring(value, i, 1)) - 65536) & 1023)] END)) AS units
  FROM text_lines),
h AS (
  SELECT line_id, CASE WHEN len(units) = 0 THEN 0
                       ELSE list_reduce(list_transform(units, lambda x: CAST(x AS BIGINT)),
                                        lambda acc, x: (acc * 31 + x) % 4294967296) END AS h
  FROM u)
SELECT line_id, CAST(CASE WHEN (h * 23) % 4294967296 >= 2147483648 THEN (h * 23) % 4294967296 - 4294967296
                          ELSE (h * 23) % 4294967296 END AS INTEGER) AS value_hash
FROM h
"""
