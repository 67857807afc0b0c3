"""Relational sinks: appends and last-arrival-wins merges by id.

Rows are written in parallel by Spark's JDBC writer. An upsert first reduces
the batch to one winning row per id (``max_by`` over arrival order, map-side
combined), writes the winners to a staging table, then applies one ``MERGE``
inside the database, so the target is touched by a single statement and a
replayed batch leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types for the target: strings as variable-length text.
TARGET_COLUMN_TYPES = "id VARCHAR(4096), times VARCHAR(32)"


def latest_per_id(rows: DataFrame, id_col: str, order: str, ts_col: str, value: str) -> DataFrame:
    """One row per id from the row with the greatest ``order``: (id, times, temperature).

    There is no check on event time, so an older reading that arrives later wins.
    """
    winner = F.max_by(F.struct(F.col(ts_col).cast("string").alias("times"), F.col(value).alias("temperature")),
                      F.col(order))
    return rows.groupBy(F.col(id_col).alias("id")).agg(winner.alias("w")).select(
        "id", "w.times", "w.temperature")


def merged_table(target: DataFrame, winners: DataFrame) -> DataFrame:
    """The target table after merging ``winners``: updated ids, new ids, untouched ids."""
    new = winners.select("id", F.struct("times", "temperature").alias("_new"))
    old = target.select("id", F.struct("times", "temperature").alias("_old"))
    return old.join(new, "id", "full").select("id", F.coalesce("_new", "_old").alias("_row")).select("id", "_row.*")


def as_jdbc_rows(readings: DataFrame) -> DataFrame:
    """One row per reading, the time bound as text: (id, times, temperature)."""
    return readings.select(F.col("sensor_id").alias("id"), F.col("ts").cast("string").alias("times"),
                           "temperature")


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Insert every row; string columns are declared as variable-length text."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("createTableColumnTypes", TARGET_COLUMN_TYPES)
       .options(**(properties or {})).mode("append").save())


def _execute(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> int:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return stmt.executeUpdate(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


# Spark's JDBC writer creates quoted lower-case column names, so the merge quotes them too.
# SQL compares VARCHAR with blank padding ('a ' = 'a'); the length test keeps ids exact.
MERGE_SQL = (
    'MERGE INTO {target} t USING {staging} s ON t."id" = s."id" AND LENGTH(t."id") = LENGTH(s."id") '
    'WHEN MATCHED THEN UPDATE SET "times" = s."times", "temperature" = s."temperature" '
    'WHEN NOT MATCHED THEN INSERT ("id", "times", "temperature") VALUES (s."id", s."times", s."temperature")'
)


def upsert(winners: DataFrame, url: str, target: str, staging: str,
           properties: dict[str, str] | None = None) -> None:
    """Merge one winning row per id into ``target`` through a staging table.

    The staging table is overwritten in parallel, then one MERGE statement
    (standard SQL, as in Derby and most warehouses) updates matched ids and
    inserts the rest. Replaying the same winners leaves the target unchanged.
    """
    (winners.select("id", "times", "temperature").write.format("jdbc")
        .option("url", url).option("dbtable", staging)
        .option("createTableColumnTypes", TARGET_COLUMN_TYPES).option("truncate", "true")
        .options(**(properties or {})).mode("overwrite").save())
    _execute(winners.sparkSession, url, MERGE_SQL.format(target=target, staging=staging), properties)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**(properties or {})).load()


def append_stream_batch(url: str, table: str, properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function appending each micro-batch exactly once.

    Rows carry their ``batch_id``. A batch replayed after a restart first
    deletes the rows it wrote before, so the table never holds a batch twice.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            _execute(spark, url, f'DELETE FROM {table} WHERE "batch_id" = {int(batch_id)}', properties)
        except Exception as err:  # the table does not exist before the first batch
            if "does not exist" not in str(err).lower() and "not found" not in str(err).lower():
                raise
        append(batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), url, table, properties)

    return apply


def upsert_stream_batch(url: str, target: str, staging: str, id_col: str, order: str, ts_col: str,
                        value: str, properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function applying each micro-batch as one merge, in arrival order."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners = latest_per_id(batch, id_col, order, ts_col, value)
        upsert(winners, url, target, staging, properties)

    return apply
