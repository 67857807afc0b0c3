"""Streams whose results do not depend on where micro-batches begin and end.

Spark moves its own watermark only between micro-batches, so rows of one batch do not see
each other. Here every micro-batch is instead folded into a saved state by ordinary, skew-safe
DataFrame jobs: a step takes the batch and the state before it, and returns the state after it
and the rows that are now certain. Rows, state and progress are written under the batch's
number, so a batch that is replayed after a failure overwrites what it wrote before, and no
batch is read again once it is done. Batches must bring rows in arrival order.

A state is written whole for each micro-batch. It should hold what is pending, or a few values
for each key, not the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.streaming.runner import drain_batches

Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, dict[str, DataFrame]]]


@dataclass
class Fold:
    """A step, the schema of its state, and the schemas of the tables it appends to.

    Once a state has rows it must never become empty again.
    """

    step: Step
    state: str
    tables: dict[str, str]

    def apply(self, path: str, tasks: int | None = None) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` function that keeps everything below ``path``."""
        def fold(batch: DataFrame, batch_id: int) -> None:
            if tasks:  # the session of a batch keeps the number with which the stream first began
                batch.sparkSession.conf.set("spark.sql.shuffle.partitions", str(tasks))
            slot = (batch_id - 1) % 2 if batch_id else "none"  # not the one that this batch writes
            before = self._states(batch.sparkSession, path, slot).where(F.col("_batch") == batch_id - 1).drop("_batch")
            after, tables = self.step(batch, before)
            for name, rows in tables.items():
                rows.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
            # Only the last two states are kept: the one that a replay starts from and its result.
            after.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{path}/state/{batch_id % 2}")

        return fold

    def run(self, stream: DataFrame, path: str, tasks: int | None = None) -> None:
        """Fold in what the stream has now, and stop. The next call goes on from there.

        The state is a table, so each call may shuffle over another number of ``tasks``.
        """
        spark = stream.sparkSession
        for name, schema in {**self.tables, "state": f"{self.state}, _batch bigint"}.items():  # for a stream that has nothing yet
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(
                f"{path}/state/none" if name == "state" else f"{path}/{name}/batch_id=-1")
        drain_batches(stream, self.apply(path, tasks), f"{path}/progress")

    def table(self, spark: SparkSession, path: str, name: str) -> DataFrame:
        """All rows that the batches have appended to a table."""
        columns = spark.createDataFrame([], self.tables[name]).columns
        return spark.read.schema(f"{self.tables[name]}, batch_id bigint").parquet(f"{path}/{name}").select(*columns)

    def last_state(self, spark: SparkSession, path: str) -> DataFrame:
        """The state after the last batch: what still waits when the input has ended."""
        states = self._states(spark, path)
        last = states.agg(F.max("_batch")).first()[0]
        return states.where(F.col("_batch") == (-1 if last is None else last)).drop("_batch")

    def _states(self, spark: SparkSession, path: str, slot: int | str = "") -> DataFrame:
        return spark.read.schema(f"{self.state}, _batch bigint").option("recursiveFileLookup", "true").parquet(f"{path}/state/{slot}")
