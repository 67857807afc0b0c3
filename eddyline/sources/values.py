"""Tables from caller-supplied values and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def values_table(spark: SparkSession, values: Iterable | DataFrame, schema: StructType | str = "value string",
                 column: str | None = None) -> DataFrame:
    """A table with one row per supplied value, duplicates and order-free.

    ``values`` is either a Python iterable (small, caller-held lists) or a
    DataFrame column that already lives on the cluster, which is projected in
    place instead of passing through the driver.
    """
    if isinstance(values, DataFrame):
        st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        name = st.fieldNames()[0]
        return values.select(F.col(column or name).cast(st.fields[0].dataType).alias(name))
    rows = [v if isinstance(v, (tuple, list)) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)


def sequence_table(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Consecutive integers ``start``..``end``, both included; empty when end < start."""
    if end < start:
        return spark.range(0).select(F.col("id"))
    return spark.range(start, end + 1, 1, partitions) if partitions else spark.range(start, end + 1)
