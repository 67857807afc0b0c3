"""Stateless reshaping, routing and labelling of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.functions.text import java_double_text
from eddyline.sources.lines import seconds_to_ts


def as_reading_table(readings: DataFrame) -> DataFrame:
    """The reading feed seen as the table (id, timestamp, temperature)."""
    return readings.select(F.col("sensor_id").alias("id"), F.col("ts").alias("timestamp"),
                           "temperature")


def project_pairs(readings: DataFrame, key: str = "sensor_id") -> DataFrame:
    """(seq, key, one = 1): the input of per-key counting."""
    return readings.select("seq", key, F.lit(1).cast("int").alias("one"))


def reading_as_text(readings: DataFrame) -> DataFrame:
    """Each reading rendered as its record text ``SensorReading{id='..', ...}``."""
    t = F.coalesce(java_double_text("temperature"), F.lit("null"))
    text = F.concat(F.lit("SensorReading{id='"), F.col("sensor_id"), F.lit("', timestamp="),
                    F.col("ts").cast("string"), F.lit(", temperature="), t, F.lit("}"))
    return readings.select("seq", text.alias("text"))


def split_by_threshold(readings: DataFrame, threshold: float = 30.0, col: str = "temperature",
                       high: str = "high", low: str = "low", out: str = "branch") -> DataFrame:
    """Tag each row ``high`` when ``col`` is strictly above the threshold, else ``low``.

    A null value is ``low``; the tags partition the input.
    """
    return readings.withColumn(
        out, F.when(F.col(col) > F.lit(threshold), F.lit(high)).otherwise(F.lit(low)))


def branch(tagged: DataFrame, name: str, out: str = "branch") -> DataFrame:
    """One branch of a tagged stream, delivered as its own output."""
    return tagged.where(F.col(out) == name)


def connect_branches(tagged: DataFrame, high_label: str = "high", low_label: str = "normal",
                     out: str = "branch") -> DataFrame:
    """Map the two branches of a tagged stream to one shape, in a single read.

    High rows keep their temperature; low rows carry only the id and a status,
    so their temperature is null.
    """
    high = F.col(out) == "high"
    return tagged.select("seq", "sensor_id", F.when(high, F.col("temperature").cast("double")).alias("temperature"),
                         F.when(high, F.lit(high_label)).otherwise(F.lit(low_label)).alias("status"))


def label_rows(df: DataFrame, label: str = "readings", out: str = "label") -> DataFrame:
    """Emit every row under a fixed label so several outputs can share one sink."""
    return df.withColumn(out, F.lit(label))


def select_where(table: DataFrame, columns: str, predicate: str) -> DataFrame:
    """Select a column list and filter by a predicate, both given as SQL text."""
    return table.sparkSession.sql(f"SELECT {columns} FROM {{rows}} WHERE {predicate}", rows=table)


def stream_to_table(readings: DataFrame) -> DataFrame:
    """Readings with renamed fields and an event-time attribute ``rt``."""
    return readings.select("seq", F.col("sensor_id").alias("id"), "ts",
                           F.col("temperature").alias("temp"), seconds_to_ts(F.col("ts")).alias("rt"))


def time_attributes(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Event time ``rt``, processing time ``pt`` and the bounds of rt's tumbling window."""
    rt = seconds_to_ts(F.col("ts"))
    w = F.window(rt, size)
    return readings.select("seq", rt.alias("rt"), F.col("ingest_time").alias("pt"),
                           w.start.alias("window_start"), w.end.alias("window_end"))
