"""Exact lateness classes on a stream.

Spark's own watermark advances between micro-batches, so rows of one batch do
not see each other. For the per-row rule of ``operators.lateness`` each
micro-batch is classified with the batch operator, seeded with the high-water
mark (greatest event time) of all earlier batches. The high-water mark after
each batch is saved under its batch id, and every output is written to the
batch's own folder, so replaying a batch after a restart rewrites the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.operators import lateness as late


def _previous_mark(spark, marks: str, batch_id: int):
    if batch_id == 0:
        return None
    # Spark reads the marks, so they may lie in any store; a missing one must not pass for a fresh start.
    row = spark.read.parquet(marks).where(F.col("batch_id") == batch_id - 1).select("mark").first()
    if row is None:
        raise ValueError(f"{marks} has no mark of batch {batch_id - 1}")
    return row["mark"]


def classify_batches(classified: str, marks: str, order: str, event: str, size: int, delay: int,
                     lateness: int):
    """``foreachBatch`` function writing each batch's rows with their lateness class."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _previous_mark(spark, marks, batch_id)
        classes = late.lateness_classes(batch, order, event, size, delay, lateness, seed_max=before)
        classes.write.mode("overwrite").parquet(os.path.join(classified, f"batch_id={batch_id}"))
        mark = batch.agg(F.max(event)).first()[0]
        mark = before if mark is None else (mark if before is None else max(mark, before))
        spark.createDataFrame([(mark,)], "mark bigint").write.mode("overwrite").parquet(
            os.path.join(marks, f"batch_id={batch_id}"))

    return apply


def late_totals_from_classified(spark, classified: str, key: str, value: str, order: str) -> DataFrame:
    """Window results with allowed lateness from the classified micro-batches.

    Every emission is identified by (key, window, emission number), all
    derived from the rows' arrival order, so recomputing after a restart or a
    replayed batch yields the same rows, never a second copy.
    """
    rows = spark.read.parquet(classified).drop("batch_id")
    return late.late_allowed_sums(rows, key, value, order)
