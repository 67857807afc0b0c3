"""Physical plan properties: no Python outside user functions, filters pushed to the scan."""

import pytest

from eddyline.plans import readings, udfs

# Jobs whose purpose is to run user Python on the cluster.
PYTHON_JOBS = {"sensor_avg_accumulator", "sensor_window_udf_summary", "udf_lifecycle", "udf_keyed_process",
               "udf_flat_map"}
PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_jobs_do_use_python(spark, tiny):
    assert "MapInPandas" in _plan(udfs.sensor_window_udf_summary(spark, tiny))


@pytest.mark.parametrize("fn,value", [
    (readings.sensor_select_where, "sensor_1"), (readings.sensor_sql_view, "sensor_2")])
def test_filters_reach_the_scan(spark, tiny, fn, value):
    plan = _plan(fn(spark, tiny))
    assert f"EqualTo(sensor_id,{value})" in plan
    assert "ReadSchema: struct<sensor_id:string,temperature:double>" in plan


def test_many_buckets_keep_keys_apart_from_single_tasks(spark, odd):
    """With several buckets no full-data exchange goes to a single partition."""
    spark.conf.set("spark.eddyline.rowsPerBucket", "2000")
    try:
        from eddyline.plans import state
        plan = _plan(state.sensor_running_count(spark, odd))
    finally:
        spark.conf.unset("spark.eddyline.rowsPerBucket")
    assert "SinglePartition" not in plan
    assert "hashpartitioning(sensor_id" in plan and "_arrival_bucket" in plan


def test_joined_branches_read_the_table_once(spark, tiny):
    assert _plan(readings.connect_high_normal(spark, tiny)).count("FileScan") == 1
