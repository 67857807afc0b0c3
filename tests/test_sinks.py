"""Sinks checked by reading back what they wrote."""

import uuid

from pyspark.sql import functions as F

from eddyline.plans import connectors
from eddyline.sinks import jdbc, keyvalue
from eddyline.sinks.files import write_csv_table


def _derby_url() -> str:
    # An embedded in-memory database inside the Spark JVM: no server, no port.
    return f"jdbc:derby:memory:eddyline_{uuid.uuid4().hex};create=true"


def test_jdbc_append_then_read_back(spark, tiny):
    url = _derby_url()
    rows = connectors.sensor_jdbc_append(spark, tiny)
    jdbc.append(rows, url, "READINGS")
    back = jdbc.read_table(spark, url, "READINGS").toDF("id", "times", "temperature")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_jdbc_upsert_merges_and_is_idempotent(spark, tiny):
    url = _derby_url()
    target = spark.read.parquet(f"{tiny}/sensor_target.parquet")
    jdbc.append(target, url, "SENSOR")
    present = spark.read.parquet(f"{tiny}/sensor_readings.parquet").where(F.col("temperature").isNotNull())
    winners = jdbc.latest_per_id(present, "sensor_id", "seq", "ts", "temperature")
    for _ in range(2):  # a replayed batch leaves the table unchanged
        jdbc.upsert(winners, url, "SENSOR", "SENSOR_STAGING")
        back = jdbc.read_table(spark, url, "SENSOR").toDF("id", "times", "temperature")
        expected = connectors.sensor_jdbc_upsert(spark, tiny)
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_hash_sink_writes_latest_values(spark, tiny, tmp_path):
    fields = connectors.sensor_redis_latest(spark, tiny)
    folder = str(tmp_path / "hash")
    for _ in range(2):
        keyvalue.write_hash(fields, lambda: keyvalue.FileHashClient(folder))
    got = keyvalue.read_hash(folder)
    assert got == {r.field: r.value for r in fields.collect()}


def test_csv_export_round_trip(spark, tiny, tmp_path):
    rows = connectors.sensor_csv_export(spark, tiny)
    path = str(tmp_path / "csv")
    write_csv_table(rows, path)
    back = spark.read.schema("id string, temperature double").csv(path)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_kafka_messages_have_millis_and_no_key(spark, tiny):
    msgs = connectors.sensor_kafka_publish(spark, tiny)
    assert msgs.columns == ["seq", "value"]
    one = msgs.join(spark.read.parquet(f"{tiny}/sensor_readings.parquet"), "seq").first()
    assert one.value.split(",")[1] == str(one.ts * 1000)
