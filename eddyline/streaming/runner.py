"""Starting, draining and restarting streaming queries."""

from __future__ import annotations

import time
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB, which per-key stateful processors require."""
    for k, v in STATE_STORE_CONF.items():
        spark.conf.set(k, v)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start queries with ``n`` state partitions (fixed in the checkpoint at first start).

    Each micro-batch runs one task per state partition, so a small feed wants
    few and a large one many; a restarted query keeps its original count.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def drain(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
          fmt: str = "parquet", partition_by: list[str] | None = None,
          partitions: int | None = None) -> StreamingQuery:
    """Process everything available now into a file sink, then stop.

    The sink and the checkpoint together give exactly-once output: a query
    restarted from the same checkpoint resumes after the last committed batch.
    ``partitions`` sets the state partitions of a new query.
    """
    writer = (stream.writeStream.format(fmt).outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(stream.sparkSession, partitions):
        query = writer.start()
        query.awaitTermination()
    return query


def drain_batches(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append",
                  partitions: int | None = None) -> StreamingQuery:
    """Process everything available now through ``foreachBatch(fn)``, then stop."""
    with state_partitions(stream.sparkSession, partitions):
        query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                 .foreachBatch(fn).trigger(availableNow=True).start())
        query.awaitTermination()
    return query


def drain_clock(stream: DataFrame, path: str, checkpoint: str, size_seconds: int, partitions: int | None = None) -> StreamingQuery:
    """Process everything available now into a file sink, and stop once the real clock has closed the last window of ``size_seconds``.

    A stream that waits for the clock has more to write after its last row, so it runs on until a
    micro-batch has begun after the end of that window.
    """
    with state_partitions(stream.sparkSession, partitions):
        query = (stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
                 .trigger(processingTime="1 second").start())
    last = None
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress and not progress["numInputRows"]:  # a micro-batch that found no more rows
                last = last or time.time() // size_seconds * size_seconds + size_seconds
                if datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00")).timestamp() > last:
                    break
            query.awaitTermination(1)
        if query.exception():
            raise query.exception()
    finally:
        query.stop()
    return query

