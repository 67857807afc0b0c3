"""Sources whose live endpoints are out of reach: rate streams, topic records, replays, labelled sinks."""

import time

from pyspark.sql import functions as F

from eddyline.sinks.files import write_labelled
from eddyline.sources import generators as gen
from eddyline.sources.files import csv_record_fields, line_stream
from eddyline.sources.lines import parse_reading_line
from tests.landing import land_in_order


def test_order_stream_matches_batch_rows(spark):
    stream = gen.generate_orders_stream(spark, seed=7, start_ms=1_772_000_000_000, rows_per_second=200)
    query = stream.writeStream.format("memory").queryName("generated_orders").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("generated_orders").count() < 50:
            time.sleep(1)
    finally:
        query.stop()
    got = spark.table("generated_orders")
    n = got.count()
    assert n >= 50
    batch = gen.generate_orders(spark, got.agg(F.max("seq")).first()[0] + 1, 7, 1_772_000_000_000)
    assert got.exceptAll(batch).count() == 0


def test_generated_readings_replay_as_lines(spark, tmp_path):
    readings = gen.generate_readings(spark, 10, 30, 7, 1_772_000_000_000)
    lines = gen.readings_as_lines(readings).withColumn("order", F.monotonically_increasing_id())
    landing = str(tmp_path / "landing")
    land_in_order(lines, "order", landing, 3, fmt="text", columns=["value"])
    stream = line_stream(spark, landing, "value string", fmt="text")
    parsed = stream.select(parse_reading_line(F.col("value"), millis=True).alias("p")).select("p.*")
    query = parsed.writeStream.format("memory").queryName("replayed").trigger(availableNow=True).start()
    query.awaitTermination()
    back = spark.table("replayed")
    assert back.where(~F.col("valid")).count() == 0
    expected = readings.select(F.col("sensor_id").alias("id"), F.col("ts_ms").alias("event_ms"), "temperature")
    assert back.select("id", "event_ms", "temperature").exceptAll(expected).count() == 0
    assert back.count() == 300


def test_labelled_rows_written_to_files(spark, tiny, tmp_path):
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet").select("seq", "sensor_id", "ts", "temperature")
    path = str(tmp_path / "labelled")
    write_labelled(readings, "readings", path)
    write_labelled(readings.where("temperature > 30"), "high", path)
    back = spark.read.parquet(path)
    counts = {r.label: r["count"] for r in back.groupBy("label").count().collect()}
    assert counts == {"readings": readings.count(), "high": readings.where("temperature > 30").count()}


def test_csv_files_read_with_declared_schema(spark, tmp_path):
    from eddyline.sources.files import read_csv_table

    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up landing file: good records, a quoted id, padding, and bad records.
    (folder / "part-0.csv").write_text(
        'sensor_1,1772410141,55.6\n"sensor_2",1772410142,1e1\nsensor_3, 1772410143 ,7.5\n'
        "sensor_4,notatime,1.0\nsensor_5,1772410144\nsensor_6,1772410145,NaN\n")
    table = read_csv_table(spark, str(folder), "landed_readings")
    rows = sorted(tuple(r) for r in spark.sql("SELECT id, timestamp, temp FROM landed_readings").collect())
    assert rows == [("sensor_1", 1772410141, 55.6), ("sensor_2", 1772410142, 10.0), ("sensor_3", 1772410143, 7.5)]
    assert table.schema.simpleString() == "struct<id:string,timestamp:bigint,temp:double>"


def test_quoted_ids_hold_commas(spark):
    lines = spark.createDataFrame([(1, '"a,b",5,1.5'), (2, '"",6, 2 '), (3, 'c,7'), (4, 'd,8,x'), (5, 'e,9,3,more'), (6, "")],
                                  "line_id long, value string")
    got = csv_record_fields(lines).select("line_id", "id", "timestamp", "temp").orderBy("line_id").collect()
    assert [tuple(r) for r in got] == [(1, "a,b", 5, 1.5), (2, None, 6, 2.0), (5, "e", 9, 3.0)]
