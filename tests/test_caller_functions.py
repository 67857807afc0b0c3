"""Aggregates and table functions that a caller supplies."""

import numpy as np
import pandas as pd

from eddyline.operators import udf
from eddyline.plans import udfs
from tests.frames import compare, duck


def test_median_does_not_depend_on_how_rows_are_split(spark, monkeypatch):
    """Invented values: a frequent key, an even and an odd number of values, and a key without any."""
    monkeypatch.setattr(udf, "MERGED_TOGETHER", 2)
    values = [("hot", float(i % 97)) for i in range(3000)] + [("even", 1.0), ("even", 2.0), ("none", None), ("none", float("nan")), (None, 5.0)]
    rows = spark.createDataFrame(values, "k string, v double")
    expected = pd.DataFrame(values, columns=["k", "v"]).groupby("k", dropna=False)["v"].agg(["count", "median"])
    for parts in (1, 7):
        found = udf.aggregate_by(rows.repartition(parts), "k", ["v"], udf.median_of("v"), "n bigint, m double").toPandas().set_index("k").rename({None: np.nan})
        assert len(found) == len(expected) and (found["n"] == expected["count"].reindex(found.index)).all()
        assert np.allclose(found["m"].astype(float), expected["median"].reindex(found.index), equal_nan=True)


def test_merge_keeps_any_accumulator(spark):
    """The two largest values of a key, in a list."""
    top = udf.Aggregate(list, lambda held, rows: sorted([*held, *rows["v"].tolist()])[-2:], lambda a, b: sorted([*a, *b])[-2:], lambda held: (held,))
    rows = spark.range(100).selectExpr("id % 3 AS k", "id AS v").repartition(6)
    found = udf.aggregate_by(rows, "k", ["v"], top, "top array<bigint>").collect()
    assert sorted((r.k, r.top) for r in found) == [(0, [96, 99]), (1, [94, 97]), (2, [95, 98])]


def test_sql_calls_a_table_function_for_each_row(spark, odd):
    udf.register_table_function(spark, "letters_of", lambda text: [(c,) for c in text or ""], "letter string")
    found = spark.sql("SELECT id, letter FROM VALUES (1, 'ab'), (2, ''), (3, NULL), (4, 'c') AS t(id, v), LATERAL letters_of(v)").collect()
    assert sorted(map(tuple, found)) == [(1, "a"), (1, "b"), (4, "c")]
    ok, message = compare(udfs.label_word_index(spark, odd), duck(odd).execute(udfs.LABEL_WORD_INDEX_SQL).df())
    assert ok, message
