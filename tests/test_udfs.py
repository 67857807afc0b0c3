"""User functions: lifecycle, mergeable accumulators and SQL registration."""

from pyspark.sql import functions as F

from eddyline.operators import udf
from eddyline.plans import udfs


def test_resource_opens_once_per_task(spark, tiny, tmp_path):
    log = str(tmp_path / "lifecycle.log")

    # Defined here so that workers receive the class by value.
    class CountingConverter(udf.FahrenheitConverter):
        """Records each open and close in a file so the test can count them across workers."""

        def open(self):
            super().open()
            with open(log, "a") as fh:
                fh.write("open\n")

        def close(self):
            with open(log, "a") as fh:
                fh.write("close\n")
            super().close()

    def make():
        return CountingConverter()

    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet").select("seq", "sensor_id", "temperature")
    df = readings.repartition(5)
    out = udf.map_with_lifecycle(df, make, "seq bigint, sensor_id string, fahrenheit double")
    assert out.count() == readings.count()
    events = open(log).read().split()
    assert events.count("open") == 5 and events.count("close") == 5


def test_accumulator_does_not_depend_on_splits(spark, odd):
    a = udfs.sensor_avg_accumulator(spark, odd)
    w = F.window("ingest_time", "10 seconds")
    framed = spark.read.parquet(f"{odd}/sensor_readings.parquet").repartition(13).select(
        "sensor_id", w.start.alias("window_start"), "temperature")
    b = udf.aggregate_with(framed, ["sensor_id", "window_start"], udf.mean_accumulator("temperature"))
    diff = a.alias("a").join(b.alias("b"), ["sensor_id", "window_start"], "full").where(
        "a.cnt IS NULL OR b.cnt IS NULL OR a.cnt <> b.cnt OR abs(coalesce(a.temp_sum, 0) - coalesce(b.temp_sum, 0)) > 1e-9")
    assert diff.count() == 0


def test_hash_function_is_callable_from_sql(spark):
    udf.register_string_hash(spark, "eddy_hash", 23)
    assert spark.sql("SELECT eddy_hash('sensor_1'), eddy_hash('')").first() == (-1036124876, 0)
