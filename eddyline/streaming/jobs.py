"""Streaming jobs: windowed statistics, line ingest with quarantine, word counts, dedup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eddyline.operators import aggregates as agg
from eddyline.operators import windows as win
from eddyline.sources import lines as ln


def window_stats_stream(readings: DataFrame, size: str = "10 seconds", delay: str = "5 days",
                        key: str = "sensor_id") -> DataFrame:
    """Per key and tumbling window: count and mean temperature, emitted when the window closes.

    ``delay`` is the watermark delay; readings later than that are dropped, so
    it must cover the feed's worst lateness for the stream to equal the table.
    """
    timed = readings.withColumn("rt", ln.seconds_to_ts(F.col("ts"))).withWatermark("rt", delay)
    return win.window_stats(timed, key, "rt", size)


def ingest_batch(accept: Callable[[DataFrame], DataFrame], reject: Callable[[DataFrame], DataFrame], path: str):
    """``foreachBatch`` function: accepted and rejected lines, each to its own table below ``path``.

    A batch overwrites its own folder, so one that is replayed writes nothing twice.
    """
    def apply(lines: DataFrame, batch_id: int) -> None:
        for table, rows in (("accepted", accept(lines)), ("rejected", reject(lines))):
            rows.write.mode("overwrite").parquet(f"{path}/{table}/batch_id={batch_id}")

    return apply


def ingest(lines: DataFrame, accept: Callable[[DataFrame], DataFrame], reject: Callable[[DataFrame], DataFrame],
           path: str) -> tuple[DataFrame, DataFrame]:
    """Append the lines available on a stream to two tables below ``path``: what ``accept`` makes of them, and the rejects.

    Called again with the same ``path``, it goes on after the last line it has written.
    """
    from eddyline.streaming.runner import drain_batches

    spark, read = lines.sparkSession, lines.sparkSession.read
    for table, make in (("accepted", accept), ("rejected", reject)):  # so that a stream without lines has its tables too
        spark.createDataFrame([], make(lines).schema).write.mode("overwrite").parquet(f"{path}/{table}/batch_id=-1")
    drain_batches(lines, ingest_batch(accept, reject, path), f"{path}/progress")
    return tuple(read.schema(make(lines).schema).parquet(f"{path}/{table}").drop("batch_id")
                 for table, make in (("accepted", accept), ("rejected", reject)))


def word_count_any(lines: DataFrame) -> DataFrame:
    """The same word count for a table or a stream: the operator does not care which."""
    return agg.word_count(lines)


def dedup_stream(readings: DataFrame, delay: str = "5 days") -> DataFrame:
    """First arrival of each group of copies on a stream.

    The copy identity includes the event time, so with a watermark the state of
    a group is dropped once no further copy can arrive.
    """
    timed = readings.withColumn("rt", ln.seconds_to_ts(F.col("ts"))).withWatermark("rt", delay)
    return timed.groupBy("sensor_id", "ts", "temperature", "shard", "rt").agg(F.min("seq").alias("seq")) \
        .select("seq", "sensor_id", "ts", "temperature")


def run_window_stats(spark, landing: str, out: str, checkpoint: str, schema, size: str = "10 seconds",
                     delay: str = "5 days", max_files_per_trigger: int = 1, partitions: int | None = None):
    """Drain the reading files in ``landing`` through the windowed statistics into ``out``.

    Calling it again with the same checkpoint after more files land continues
    where the previous run stopped; closed windows are appended exactly once.
    """
    from eddyline.sources.files import line_stream
    from eddyline.streaming.runner import drain

    stream = line_stream(spark, landing, schema, fmt="parquet", max_files_per_trigger=max_files_per_trigger)
    drain(window_stats_stream(stream, size, delay), out, checkpoint, partitions=partitions)
    return spark.read.parquet(out)


def count_words(lines: DataFrame, path: str) -> DataFrame:
    """Final word counts of a table of lines, or of a stream of them once it has drained.

    A stream's counts go to a table below ``path``; each micro-batch adds the counts so far, and
    the last one holds the result.
    """
    from eddyline.streaming.runner import drain_batches

    counts = word_count_any(lines)
    if not lines.isStreaming:
        return counts

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/counts/batch_id={batch_id}")

    spark = lines.sparkSession
    spark.createDataFrame([], counts.schema).write.mode("overwrite").parquet(f"{path}/counts/batch_id=-1")
    drain_batches(counts, keep, f"{path}/progress", output_mode="complete")
    written = spark.read.schema(StructType([*counts.schema, StructField("batch_id", LongType())])).parquet(f"{path}/counts")
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).drop("batch_id")


def window_rows_stream(readings: DataFrame, size: str = "15 seconds", delay: str = "5 days") -> DataFrame:
    """Every reading with its window bounds, released only when the window closes.

    Rows are held in the window's state (a window of one key is small) and
    emitted together once the watermark passes the window end.
    """
    timed = readings.withColumn("rt", ln.seconds_to_ts(F.col("ts"))).withWatermark("rt", delay)
    held = timed.groupBy("sensor_id", F.window("rt", size).alias("w")).agg(
        F.collect_list(F.struct("seq", "ts", "temperature")).alias("rows"))
    return held.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       F.explode("rows").alias("r")).select(
        "r.seq", "sensor_id", "r.ts", "r.temperature", "window_start", "window_end")


def lines_window_stats_stream(lines: DataFrame, size: str = "10 seconds", delay: str = "5 days") -> DataFrame:
    """Raw reading lines parsed on the fly, then count and mean per id and window."""
    parsed = ln.parsed_readings(lines).withWatermark("rt", delay)
    return win.window_stats(parsed, "id", "rt", size)


def lines_jump_alerts_stream(lines: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Raw reading lines parsed on the fly, then jump alerts per id in line order."""
    from eddyline.streaming.stateful import jump_alerts_stream

    return jump_alerts_stream(ln.parsed_readings(lines), threshold, key="id", order="line_id") \
        .select("line_id", "id", "temperature", "prev_temperature")
