"""Filters on columns that are costly to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows that meet the condition, whose columns are computed once.

    Spark moves a plain filter below the projections it depends on, and so repeats
    their work. It moves none below a column that it takes for non-deterministic.
    """
    return rows.withColumn("_held", F.when(F.monotonically_increasing_id() >= 0, condition)).where("_held").drop("_held")
