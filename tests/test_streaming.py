"""Streaming forms: same final rows as the batch operators, across a stop and restart."""

import datetime as dt
import os
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from eddyline.operators import aggregates as agg
from eddyline.operators import state as st
from eddyline.operators.windows import window_stats
from eddyline.sources import lines as ln
from eddyline.sources.files import line_stream
from eddyline.streaming import jobs, runner, stateful
from tests.landing import land_in_order
from tests.frames import compare


# A made-up reading far beyond the data closes every window and fires every timer.
END_READING = (2 ** 62, "__end__", 4_000_000_000, 0.0, dt.datetime(2100, 1, 1), 0)


def _same(a, b):
    ok, msg = compare(a, b.toPandas())
    assert ok, msg


def test_window_stats_stream_survives_restart(spark, tiny, tmp_path):
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    staged = str(tmp_path / "staged")
    paths = land_in_order(readings, "seq", staged, 6)
    os.makedirs(landing)
    for p in paths[:3]:
        os.replace(p, os.path.join(landing, os.path.basename(p)))

    def run():
        stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
        runner.drain(jobs.window_stats_stream(stream), out, ckpt)

    run()
    for p in paths[3:]:
        os.replace(p, os.path.join(landing, os.path.basename(p)))
    _land_end(spark, readings.schema, "seq", landing, END_READING)
    run()
    got = spark.read.parquet(out).where(F.col("sensor_id") != "__end__")
    expected = window_stats(readings.withColumn("rt", ln.seconds_to_ts(F.col("ts"))), "sensor_id", "rt", "10 seconds")
    _same(got.select(*expected.columns), expected)


def test_ingest_stream_quarantines_and_restarts(spark, tiny, tmp_path):
    lines = spark.read.parquet(f"{tiny}/reading_lines.parquet")
    landing = str(tmp_path / "landing")
    staged = str(tmp_path / "staged")
    paths = land_in_order(lines, "line_id", staged, 4)
    os.makedirs(landing)
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.replace(p, os.path.join(landing, os.path.basename(p)))
        stream = line_stream(spark, landing, lines.schema, fmt="parquet", max_files_per_trigger=1)
        parsed, rejected = jobs.ingest(stream, ln.parsed_readings, ln.rejected_readings, str(tmp_path / "tables"))
    _same(parsed, ln.parsed_readings(lines))
    _same(rejected, ln.rejected_readings(lines))


def test_jump_alerts_stream_matches_batch(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    land_in_order(readings, "seq", landing, 5)
    stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(stateful.jump_alerts_stream(stream), out, ckpt)
    _same(spark.read.parquet(out), st.jump_alerts(readings))


def test_running_count_stream_matches_batch(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    land_in_order(readings, "seq", landing, 4)
    stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(stateful.running_count_stream(stream, "shard"), out, ckpt)
    expected = agg.running_count(readings, "shard").select("seq", "shard", "running_count")
    _same(spark.read.parquet(out), expected)


def test_word_count_same_on_table_and_stream(spark, tiny, tmp_path):
    text = spark.read.parquet(f"{tiny}/text_lines.parquet")
    landing = str(tmp_path / "landing")
    land_in_order(text.select("line_id", "value"), "line_id", landing, 3)
    stream = line_stream(spark, landing, text.select("line_id", "value").schema, fmt="parquet")
    assert stream.isStreaming
    table = str(tmp_path / "counts")

    def keep_latest(batch, batch_id):
        batch.write.mode("overwrite").parquet(table)

    runner.drain_batches(jobs.word_count_any(stream), keep_latest, str(tmp_path / "ckpt"), output_mode="complete")
    _same(spark.read.parquet(table), jobs.word_count_any(text))


def _stream_of(spark, df, order, tmp_path, files=4):
    landing = str(tmp_path / "landing")
    land_in_order(df, order, landing, files)
    return line_stream(spark, landing, df.schema, fmt="parquet", max_files_per_trigger=1)


def test_running_max_and_per_arrival_reduce_streams(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    stream = _stream_of(spark, readings, "seq", tmp_path)
    out = stateful.running_stream(stream, ["sensor_id"], ["seq"],
                                  {"max_ts": ("max", "ts"), "max_temp": ("max", "temperature")}, carry=["ts"])
    runner.drain(out, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = spark.read.parquet(str(tmp_path / "out")).select("seq", "sensor_id", "max_ts", "max_temp")
    expected = agg.keyed_reduce(readings, emit="each").join(
        agg.running_max(readings, "ts", out="max_ts").select("seq", "max_ts"), "seq").select(
        "seq", "sensor_id", "max_ts", "max_temp")
    _same(got, expected)


def test_changelog_stream(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    out = stateful.changelog_stream(_stream_of(spark, readings, "seq", tmp_path))
    runner.drain(out, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    _same(spark.read.parquet(str(tmp_path / "out")), agg.count_changelog(readings))


def test_word_count_running_stream(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    tokens = agg.word_tokens(spark.read.parquet(f"{tiny}/text_lines.parquet"))
    out = stateful.running_stream(_stream_of(spark, tokens, "line_id", tmp_path), ["word"], ["line_id", "pos"],
                                  {"cnt": ("count", "*")})
    runner.drain(out, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = spark.read.parquet(str(tmp_path / "out")).select("line_id", "pos", "word", "cnt")
    _same(got, agg.word_count_running(spark.read.parquet(f"{tiny}/text_lines.parquet")))


def test_rise_alerts_stream_matches_batch(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing = str(tmp_path / "landing")
    _land_with_end(spark, readings, "seq", landing, 4, END_READING)
    stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(stateful.rise_alerts_stream(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = spark.read.parquet(str(tmp_path / "out")).where(F.col("sensor_id") != "__end__")
    _same(got, st.rise_alerts(readings, 10))


def test_rise_alerts_stream_keeps_pending_timers_over_a_restart(spark, tmp_path):
    """A rise before the stop alerts after the restart; a fall after the restart cancels another."""
    runner.use_rocksdb_state(spark)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    schema = "seq long, sensor_id string, temperature double, ingest_time timestamp"

    def land(rows):
        at = [(seq, sensor, t, base + dt.timedelta(seconds=s)) for seq, sensor, t, s in rows]
        spark.createDataFrame(at, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        stream = line_stream(spark, str(tmp_path / "landing"), schema, fmt="parquet")
        runner.drain(stateful.rise_alerts_stream(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))

    land([(1, "a", 1.0, 0), (2, "b", 1.0, 0), (3, "a", 2.0, 2), (4, "b", 2.0, 2)])
    land([(5, "b", 1.5, 8), (6, "c", 1.0, 30)])
    land([(7, "c", 1.0, 31)])
    got = spark.read.parquet(str(tmp_path / "out")).select("sensor_id", F.unix_seconds("fired_at"), "temperature").collect()
    assert [tuple(r) for r in got] == [("a", int(base.timestamp()) + 12, 2.0)]


def _land_end(spark, schema, order, landing, end_row):
    """Land the end row twice, in two later files.

    The first moves the watermark past the data; the second is a data batch
    that runs with that watermark, so closed windows and due timers are
    emitted without depending on a trailing empty micro-batch.
    """
    for i in range(2):
        tmp = landing + f"-end{i}"
        end = spark.createDataFrame([end_row], schema)
        land_in_order(end, order, tmp, 1, first_time=time.time() + 1 + i)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                os.replace(os.path.join(tmp, f), os.path.join(landing, f"zzzzz-end{i}.parquet"))


def _land_with_end(spark, df, order, landing, files, end_row):
    land_in_order(df, order, landing, files)
    _land_end(spark, df.schema, order, landing, end_row)




def test_count_window_stream(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    out = stateful.count_window_stream(_stream_of(spark, readings, "seq", tmp_path), 10, 2)
    runner.drain(out, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    from eddyline.operators.windows import count_window_sliding
    _same(spark.read.parquet(str(tmp_path / "out")), count_window_sliding(readings, 10, 2))


def test_window_rows_released_on_close(spark, tiny, tmp_path):
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing = str(tmp_path / "landing")
    _land_with_end(spark, readings, "seq", landing, 4, END_READING)
    stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(jobs.window_rows_stream(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    from eddyline.operators.windows import window_rows
    expected = window_rows(readings.withColumn("rt", ln.seconds_to_ts(F.col("ts"))), "rt", "15 seconds").select(
        "seq", "sensor_id", "ts", "temperature", "window_start", "window_end")
    _same(spark.read.parquet(str(tmp_path / "out")).where(F.col("sensor_id") != "__end__"), expected)


def test_busy_sensors_reach_the_burst_state_as_few_rows(spark, tmp_path):
    """Made-up readings: one sensor without a pause longer than a minute, one with many, out of order."""
    start, minute = dt.datetime(2026, 3, 2), dt.timedelta(minutes=1)
    rows = [("busy", start + k * dt.timedelta(seconds=1)) for k in range(20_000)]
    rows += [("calm", start + (k * 5 + k % 2) * minute) for k in range(40)] + [("calm", start + minute), ("calm", start + 7 * minute)]
    readings = spark.createDataFrame(rows + [("__end__", dt.datetime(2100, 1, 1))], "sensor_id string, ingest_time timestamp")
    parts = stateful.burst_parts(readings.where("sensor_id = 'busy'").coalesce(1), 60_000_000)
    assert parts.count() <= 4 and parts.agg(F.sum("readings")).first()[0] == 20_000

    runner.use_rocksdb_state(spark)
    landing = str(tmp_path / "landing")
    readings.repartition(5).write.parquet(landing)
    runner.drain(stateful.quiet_bursts_stream(spark.readStream.schema(readings.schema).parquet(landing)),
                 str(tmp_path / "out"), str(tmp_path / "ckpt"))
    expected = []
    for sensor, at in sorted(rows):
        if expected and expected[-1][0] == sensor and at - expected[-1][2] <= minute:
            expected[-1] = (sensor, expected[-1][1], at, at + minute, expected[-1][4] + 1)
        else:
            expected.append((sensor, at, at, at + minute, 1))
    found = spark.read.parquet(str(tmp_path / "out")).where("sensor_id <> '__end__'")
    assert sorted(map(tuple, found.collect())) == expected


def test_bursts_of_one_sensor_join_as_those_of_many():
    """Made-up bursts that touch, overlap, lie within one another or stand apart, in any order."""
    draw = np.random.default_rng(3)
    for size in (1, 2, 40):
        first = draw.integers(0, 400, size)
        rows = np.stack([first, first + draw.integers(0, 30, size), draw.integers(1, 5, size)], axis=1)
        table = pd.DataFrame(rows, columns=stateful.BURST_COLUMNS[1:]).assign(sensor_id="a")
        expected = stateful.join_bursts(table, 5)[stateful.BURST_COLUMNS[1:]].to_numpy()
        assert stateful.join_sensor_bursts(rows, 5).tolist() == expected.tolist()


def test_delayed_timer_stream(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing = str(tmp_path / "landing")
    _land_with_end(spark, readings, "seq", landing, 3, END_READING)
    stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(stateful.delayed_timer_stream(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = spark.read.parquet(str(tmp_path / "out")).where(F.col("sensor_id") != "__end__")
    _same(got, st.delayed_timers(readings, 5))


def test_lateness_classes_on_a_stream(spark, tiny, tmp_path):
    from eddyline.operators import lateness as late
    from eddyline.streaming.lateness import classify_batches
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    stream = _stream_of(spark, readings, "seq", tmp_path, files=5)
    classified, marks = str(tmp_path / "classified"), str(tmp_path / "marks")
    runner.drain_batches(stream, classify_batches(classified, marks, "seq", "ts", 15, 10, 60), str(tmp_path / "ck"))
    got = spark.read.parquet(classified).select("seq", "late_class")
    expected = late.lateness_classes(readings, "seq", "ts", 15, 10, 60).select("seq", "late_class")
    _same(got, expected)


def test_order_ingest_stream(spark, tiny, tmp_path):
    lines = spark.read.parquet(f"{tiny}/order_lines.parquet")
    stream = _stream_of(spark, lines, "line_id", tmp_path, files=3)
    parsed, rejected = jobs.ingest(stream, ln.parsed_orders, ln.rejected_orders, str(tmp_path / "tables"))
    _same(parsed, ln.parsed_orders(lines))
    _same(rejected, ln.rejected_orders(lines))


def test_jdbc_merge_per_micro_batch(spark, tiny, tmp_path):
    import uuid

    from eddyline.plans import connectors
    from eddyline.sinks import jdbc
    # An embedded in-memory database inside the Spark JVM: no server, no port.
    url = f"jdbc:derby:memory:stream_{uuid.uuid4().hex};create=true"
    jdbc.append(spark.read.parquet(f"{tiny}/sensor_target.parquet"), url, "SENSOR")
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    stream = _stream_of(spark, readings, "seq", tmp_path, files=3).where(F.col("temperature").isNotNull())
    runner.drain_batches(stream, jdbc.upsert_stream_batch(url, "SENSOR", "SENSOR_STAGING", "sensor_id", "seq", "ts",
                                                          "temperature"), str(tmp_path / "ckpt"))
    back = jdbc.read_table(spark, url, "SENSOR").toDF("id", "times", "temperature")
    _same(back, connectors.sensor_jdbc_upsert(spark, tiny))


def test_over_rows_stream_released_by_watermark(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing = str(tmp_path / "landing")
    _land_with_end(spark, readings, "seq", landing, 4, END_READING)
    stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(stateful.over_rows_stream(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    from eddyline.operators.windows import over_rows
    got = spark.read.parquet(str(tmp_path / "out")).where(F.col("sensor_id") != "__end__")
    _same(got, over_rows(readings, 2))


def test_dedup_stream_keeps_first_arrival(spark, tiny, tmp_path):
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    landing = str(tmp_path / "landing")
    _land_with_end(spark, readings, "seq", landing, 4, END_READING)
    stream = line_stream(spark, landing, readings.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(jobs.dedup_stream(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = spark.read.parquet(str(tmp_path / "out")).where(F.col("sensor_id") != "__end__")
    _same(got, agg.first_arrivals(readings).select("seq", "sensor_id", "ts", "temperature"))


def test_late_order_totals_on_a_stream(spark, tiny, tmp_path):
    from eddyline.operators import lateness as late
    from eddyline.streaming.lateness import classify_batches, late_totals_from_classified
    orders = ln.parsed_orders(spark.read.parquet(f"{tiny}/order_lines.parquet"))
    stream = _stream_of(spark, orders, "line_id", tmp_path, files=4)
    classified, marks = str(tmp_path / "classified"), str(tmp_path / "marks")
    runner.drain_batches(stream, classify_batches(classified, marks, "line_id", "ts", 5, 3, 60), str(tmp_path / "ck"))
    got = late_totals_from_classified(spark, classified, "user_id", "money", "line_id")
    expected = late.late_allowed_sums(late.lateness_classes(orders, "line_id", "ts", 5, 3, 60),
                                      "user_id", "money", "line_id")
    _same(got, expected)


def test_lines_jump_alerts_stream_with_restart(spark, tiny, tmp_path):
    runner.use_rocksdb_state(spark)
    lines = spark.read.parquet(f"{tiny}/reading_lines.parquet")
    staged, landing = str(tmp_path / "staged"), str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    paths = land_in_order(lines, "line_id", staged, 4)
    os.makedirs(landing)
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.replace(p, os.path.join(landing, os.path.basename(p)))
        stream = line_stream(spark, landing, lines.schema, fmt="parquet", max_files_per_trigger=1)
        runner.drain(jobs.lines_jump_alerts_stream(stream), out, ckpt)
    expected = st.jump_alerts(ln.parsed_readings(lines), 10.0, key="id", order="line_id").select(
        "line_id", "id", "temperature", "prev_temperature")
    _same(spark.read.parquet(out), expected)


def test_lines_window_stats_stream(spark, tiny, tmp_path):
    lines = spark.read.parquet(f"{tiny}/reading_lines.parquet")
    landing = str(tmp_path / "landing")
    # A made-up valid line far beyond the data closes every window.
    end = (2 ** 62, "file", "end", "__end__,4000000000,0.0", dt.datetime(2100, 1, 1))
    _land_with_end(spark, lines, "line_id", landing, 3, end)
    stream = line_stream(spark, landing, lines.schema, fmt="parquet", max_files_per_trigger=1)
    runner.drain(jobs.lines_window_stats_stream(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = spark.read.parquet(str(tmp_path / "out")).where(F.col("id") != "__end__")
    expected = window_stats(ln.parsed_readings(lines), "id", "rt", "10 seconds")
    _same(got, expected)


def test_hash_sink_per_micro_batch(spark, tiny, tmp_path):
    from eddyline.sinks import keyvalue
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    folder = str(tmp_path / "hash")
    stream = _stream_of(spark, readings, "seq", tmp_path, files=3)
    runner.drain_batches(stream, keyvalue.hash_stream_batch(lambda: keyvalue.FileHashClient(folder)),
                         str(tmp_path / "ckpt"))
    expected = {r.field: r.value for r in keyvalue.latest_fields(readings).collect()}
    assert keyvalue.read_hash(folder) == expected


def test_jdbc_append_per_micro_batch_is_exactly_once(spark, tiny, tmp_path):
    import uuid

    from eddyline.plans import connectors
    from eddyline.sinks import jdbc
    # An embedded in-memory database inside the Spark JVM: no server, no port.
    url = f"jdbc:derby:memory:append_{uuid.uuid4().hex};create=true"
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    write = jdbc.append_stream_batch(url, "READINGS")
    stream = _stream_of(spark, readings, "seq", tmp_path, files=3).select(
        F.col("sensor_id").alias("id"), F.col("ts").cast("string").alias("times"), "temperature")
    runner.drain_batches(stream, write, str(tmp_path / "ckpt"))
    # Replaying a batch, as after a failure before its commit, must not duplicate it.
    first = connectors.sensor_jdbc_append(spark, tiny).limit(5)
    write(first, 0)
    write(first, 0)
    back = jdbc.read_table(spark, url, "READINGS")
    assert back.where(F.col("batch_id") == 0).count() == 5
    rest = back.where(F.col("batch_id") > 0).drop("batch_id")
    assert rest.count() > 0 and rest.exceptAll(connectors.sensor_jdbc_append(spark, tiny)).count() == 0
