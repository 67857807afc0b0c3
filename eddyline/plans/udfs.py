"""Jobs built on user-defined functions and the synthetic generators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import udf
from eddyline.plans.text import WORD_TOKENS_SQL
from eddyline.session import scratch_path
from eddyline.sources import generators as gen
from eddyline.sources.lines import seconds_to_ts
from eddyline.sources.tables import order_feed, readings, stored_stream, text_lines
from eddyline.streaming.runner import drain, use_rocksdb_state
from eddyline.streaming.stateful import quiet_bursts_stream

WINDOW_SUMMARY_SCHEMA = ("sensor_id string, window_start timestamp, window_end timestamp, n_rows bigint, "
                         "first_seq bigint, last_seq bigint")
GENERATOR_SEED = 7


def sensor_avg_accumulator(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable sum/count accumulator per sensor and 10 s arrival-time window, with the mean."""
    w = F.window("ingest_time", "10 seconds")
    framed = readings(spark, folder).select("sensor_id", w.start.alias("window_start"), "temperature")
    return udf.aggregate_with(framed, ["sensor_id", "window_start"], udf.mean_accumulator("temperature"))


_PT_US = "epoch_us(ingest_time)"
SENSOR_AVG_ACCUMULATOR_SQL = f"""
SELECT sensor_id, make_timestamp({_PT_US} - (({_PT_US} % 10000000) + 10000000) % 10000000) AS window_start,
       SUM(temperature) AS temp_sum, COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM sensor_readings GROUP BY 1, 2
"""


def sensor_window_udf_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A user function over each sensor's 15 s window: rows, first and last seq."""
    r = readings(spark, folder).select("sensor_id", "seq", seconds_to_ts(F.col("ts")).alias("rt"))
    return udf.apply_per_window(r, "sensor_id", F.col("rt"), "15 seconds", udf.window_summary,
                                WINDOW_SUMMARY_SCHEMA)


SENSOR_WINDOW_UDF_SUMMARY_SQL = """
SELECT sensor_id, make_timestamp((ts - ((ts % 15) + 15) % 15) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 15) + 15) % 15 + 15) * 1000000) AS window_end,
       COUNT(*) AS n_rows, MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM sensor_readings GROUP BY 1, 2, 3
"""


def udf_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Fahrenheit temperatures from a row function whose resource opens once per task."""
    r = readings(spark, folder).select("seq", "sensor_id", "temperature")
    return udf.map_with_lifecycle(r, udf.FahrenheitConverter, "seq bigint, sensor_id string, fahrenheit double")


UDF_LIFECYCLE_SQL = "SELECT seq, sensor_id, temperature * 9.0 / 5.0 + 32.0 AS fahrenheit FROM sensor_readings"


def line_words(value: str) -> list[tuple[str, int]]:
    """(word, 1) for each word of a line split at single spaces, without the empty words at its end."""
    return [(word, 1) for word in value.rstrip(" ").split(" ")] if value.strip(" ") or not value else []


def udf_flat_map(spark: SparkSession, folder: str,
                 function: Callable[[str], list[tuple[str, int]]] = line_words) -> DataFrame:
    """The (word, one) pairs that ``function`` returns for each text line."""
    return udf.flat_map(text_lines(spark, folder), function, ["value"], "word string, one int", keep=("line_id",))


UDF_FLAT_MAP_SQL = f"SELECT line_id, word, CAST(1 AS INTEGER) AS one FROM ({WORD_TOKENS_SQL})"


def sensor_median_accumulator(spark: SparkSession, folder: str) -> DataFrame:
    """Finite temperatures and their median per sensor, by an aggregate with an accumulator of its own."""
    return udf.aggregate_by(readings(spark, folder), "sensor_id", ["temperature"], udf.median_of("temperature"), "cnt bigint, median_temp double")


SENSOR_MEDIAN_ACCUMULATOR_SQL = """
SELECT sensor_id, COUNT(*) FILTER (WHERE isfinite(temperature)) AS cnt, MEDIAN(temperature) FILTER (WHERE isfinite(temperature)) AS median_temp
FROM sensor_readings GROUP BY sensor_id
"""


def words_only(value: str) -> list[tuple[str]]:
    return [(word,) for word, _ in line_words(value)]


def label_word_index(spark: SparkSession, folder: str, function: Callable[[str], list[tuple[str]]] = words_only) -> DataFrame:
    """For each word and file its occurrences and first line; SQL calls ``function`` to take the lines apart."""
    udf.register_table_function(spark, "words_of", function, "word string")
    text_lines(spark, folder).createOrReplaceTempView("indexed_lines")
    return spark.sql("SELECT word, file_name, COUNT(*) AS cnt, MIN(line_no) AS first_line "
                     "FROM indexed_lines, LATERAL words_of(indexed_lines.value) GROUP BY word, file_name")


LABEL_WORD_INDEX_SQL = f"""
SELECT word, file_name, COUNT(*) AS cnt, MIN(line_no) AS first_line
FROM ({WORD_TOKENS_SQL}) JOIN text_lines USING (line_id) GROUP BY word, file_name
"""


def udf_keyed_process(spark: SparkSession, folder: str, quiet_seconds: int = 60) -> DataFrame:
    """Bursts of readings per sensor, emitted by a timer once the sensor has been quiet for a minute.

    Runs as a stream over the stored readings, so bursts that are not over by its end stay in its state.
    """
    path = scratch_path(spark, "quiet-bursts")
    use_rocksdb_state(spark)
    bursts = quiet_bursts_stream(stored_stream(spark, folder, "sensor_readings"), quiet_seconds)
    drain(bursts, f"{path}/table", f"{path}/progress")
    return spark.read.schema(bursts.schema).parquet(f"{path}/table")


UDF_KEYED_PROCESS_SQL = """
WITH g AS (SELECT sensor_id, seq, epoch_us(ingest_time) AS c,
                  CASE WHEN epoch_us(ingest_time) - lag(epoch_us(ingest_time)) OVER (PARTITION BY sensor_id ORDER BY seq)
                            <= 60000000 THEN 0 ELSE 1 END AS brk FROM sensor_readings),
b AS (SELECT *, SUM(brk) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS bid FROM g)
SELECT sensor_id, make_timestamp(MIN(c)) AS burst_start, make_timestamp(MAX(c)) AS burst_end,
       make_timestamp(MAX(c) + 60000000) AS fired_at, COUNT(*) AS readings
FROM b GROUP BY sensor_id, bid
HAVING MAX(c) + 60000000 <= (SELECT MAX(epoch_us(ingest_time)) // 1000 * 1000 FROM sensor_readings)
"""


def generate_orders(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """As many synthetic orders as the stored feed, starting at its first creation time."""
    stats = order_feed(spark, folder).agg(F.count(F.lit(1)).alias("n"), F.min("created_ms").alias("start")).first()
    return gen.generate_orders(spark, int(stats["n"]), seed, int(stats["start"] or 0))


def generate_readings(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED, sensors: int = 10) -> DataFrame:
    """Ten synthetic random-walk sensors, one tick per ten stored readings."""
    stats = readings(spark, folder).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("start")).first()
    ticks = max(1, int(stats["n"]) // sensors)
    return gen.generate_readings(spark, sensors, ticks, seed, int(stats["start"] or 0) * 1000)
