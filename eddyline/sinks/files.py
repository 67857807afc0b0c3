"""File and console sinks for labelled outputs and CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eddyline.operators.projection import label_rows


def write_labelled(df: DataFrame, label: str, path: str | None = None, checkpoint: str | None = None,
                   fmt: str = "parquet") -> StreamingQuery | None:
    """Write rows under ``label``: to the console when no path is given, else to files.

    Several outputs can share one sink because each row carries its label. A
    stream needs a checkpoint when written to files.
    """
    labelled = label_rows(df, label)
    if df.isStreaming:
        writer = labelled.writeStream.outputMode("append")
        if path is None:
            return writer.format("console").option("truncate", "false").start()
        return writer.format(fmt).option("path", path).option("checkpointLocation", checkpoint).start()
    if path is None:
        labelled.show(truncate=False)
        return None
    labelled.write.mode("append").format(fmt).save(path)
    return None


def write_csv_table(rows: DataFrame, path: str) -> None:
    """Insert rows into a headerless CSV table; columns are matched by position."""
    rows.write.mode("append").option("header", "false").csv(path)
