"""Landing folders: files that a file stream picks up in arrival order.

A file stream reads new files in modification-time order. ``land_in_order``
writes a table as numbered Parquet files cut at ranges of its arrival column
and stamps their modification times in that order, so a replay feeds rows to
the stream in the order they arrived.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.operators.ordered import BUCKET


def land_in_order(df: DataFrame, order: str, folder: str, files: int, fmt: str = "parquet",
                  first_time: float | None = None, columns: list[str] | None = None) -> list[str]:
    """Write ``df`` into ``files`` files of consecutive ``order`` ranges; returns their paths in order.

    Each range is written by its own Spark job (no data passes through the
    driver) and renamed to a sortable name; modification times rise with the range.
    ``columns`` selects what is written (a text file takes one string column).
    Times default to consecutive seconds ending just before now, so files that
    land later sort after these, and none is old enough for the stream's
    maximum file age to skip it.
    """
    if first_time is None:
        first_time = time.time() - files - 2
    first, last = df.agg(F.min(order), F.max(order)).first()
    first, last = first or 0, last or 0
    bucketed = df.withColumn(BUCKET, F.floor((F.col(order) - first) / max(1, -(-(last - first + 1) // files))))
    n_buckets = bucketed.agg(F.max(BUCKET)).first()[0]
    paths = []
    os.makedirs(folder, exist_ok=True)
    for b in range(0 if n_buckets is None else n_buckets + 1):
        part = bucketed.where(F.col(BUCKET) == b).drop(BUCKET).orderBy(order).coalesce(1)
        if columns:
            part = part.select(*columns)
        tmp = os.path.join(folder, f"_writing-{b:05d}")
        part.write.mode("overwrite").format(fmt).save(tmp)
        written = [f for f in os.listdir(tmp) if f.startswith("part-")]
        for i, name in enumerate(sorted(written)):
            final = os.path.join(folder, f"{b:05d}-{i:03d}.{'txt' if fmt == 'text' else fmt}")
            os.replace(os.path.join(tmp, name), final)
            os.utime(final, (first_time + b, first_time + b))
            paths.append(final)
    return paths
