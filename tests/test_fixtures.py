"""Hand-worked edge cases: ties, window boundaries, late rows and string rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eddyline.functions.text import java_string_hash, java_tokens
from eddyline.operators import aggregates as agg
from eddyline.operators import lateness as late
from eddyline.operators import projection as proj
from eddyline.operators import state as st
from eddyline.operators import windows as win
from eddyline.sinks.jdbc import latest_per_id
from eddyline.sources.lines import parse_reading_line, seconds_to_ts

# Small made-up readings with ties, out-of-order times and a late row.
READINGS = [
    (1, "a", 4, 20.0), (2, "a", 1, 30.0), (3, "b", 5, 31.5), (4, "a", 10, 40.5), (5, "b", 12, 31.5),
    (6, "a", 9, 25.0), (7, "b", 12, 8.0), (8, "a", 18, 25.0), (9, "b", 14, 8.0), (10, "a", 78, 26.0),
    (11, "b", 13, 1.0),
]
SCHEMA = "seq bigint, sensor_id string, ts bigint, temperature double"


@pytest.fixture()
def readings(spark):
    return spark.createDataFrame(READINGS, SCHEMA)


def test_split_by_threshold_is_strict(readings):
    high = proj.branch(proj.split_by_threshold(readings, 30.0), "high")
    assert sorted(r.seq for r in high.collect()) == [3, 4, 5]


def test_keyed_reduce_takes_last_arrival_time(readings):
    got = {r.sensor_id: (r.last_ts, r.max_temp) for r in agg.keyed_reduce(readings).collect()}
    assert got == {"a": (78, 40.5), "b": (13, 31.5)}


def test_latest_by_time_breaks_ties_by_first_arrival(spark, readings):
    got = {r.sensor_id: r.seq for r in agg.latest_by_time(readings).collect()}
    assert got == {"a": 10, "b": 9}
    first7 = readings.where("seq <= 7")
    assert {r.sensor_id: r.seq for r in agg.latest_by_time(first7).collect()}["b"] == 5


def test_last_write_wins_without_time_check(readings):
    got = {r.id: (r.times, r.temperature) for r in latest_per_id(readings, "sensor_id", "seq", "ts", "temperature").collect()}
    assert got == {"a": ("78", 26.0), "b": ("13", 1.0)}


def test_tumbling_window_stats(readings):
    rows = win.window_stats(readings.withColumn("rt", seconds_to_ts(F.col("ts"))), "sensor_id", "rt", "10 seconds")
    got = sorted((r.sensor_id, int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.cnt, r.avg_temp)
                 for r in rows.collect())
    assert got == [("a", 10, 3, 25.0), ("a", 20, 2, 32.75), ("a", 80, 1, 26.0), ("b", 10, 1, 31.5),
                   ("b", 20, 4, 12.125)]


def test_window_min_by_ties_to_first_arrival(readings):
    timed = readings.withColumn("rt", seconds_to_ts(F.col("ts")))
    assert sorted(r.seq for r in win.window_min_by(timed, "sensor_id", "rt", "15 seconds").collect()) == [1, 8, 10, 11]
    first9 = timed.where("seq <= 9")
    got = {r.sensor_id: r.seq for r in win.window_min_by(first9, "sensor_id", "rt", "15 seconds").collect()
           if r.sensor_id == "b"}
    assert got == {"b": 7}


@pytest.mark.parametrize("rows_per_bucket", ["1000000", "2"])
def test_over_rows_means(spark, readings, rows_per_bucket):
    spark.conf.set("spark.eddyline.rowsPerBucket", rows_per_bucket)
    try:
        got = {r.seq: round(r.avg_temp, 4) for r in win.over_rows(readings, 2).collect()}
    finally:
        spark.conf.unset("spark.eddyline.rowsPerBucket")
    expected = [25.0, 30.0, 31.5, 28.5, 31.5, 25.0, 23.6667, 30.1667, 5.6667, 30.5, 13.5]
    assert [got[s] for s in range(1, 12)] == expected


@pytest.mark.parametrize("size,expected", [
    (10, {"a": [50.0, 115.5, 166.5], "b": [63.0, 79.0]}),
    (3, {"a": [50.0, 95.5, 76.0], "b": [63.0, 47.5]}),
])
def test_count_window_sliding(readings, size, expected):
    rows = win.count_window_sliding(readings, size, 2).orderBy("sensor_id", "n").collect()
    got = {}
    for r in rows:
        got.setdefault(r.sensor_id, []).append(r.temp_sum)
    assert got == expected


def test_jump_alerts_are_strict(readings):
    got = sorted((r.sensor_id, r.temperature, r.prev_temperature) for r in st.jump_alerts(readings, 10.0).collect())
    assert got == [("a", 25.0, 40.5), ("a", 40.5, 30.0), ("b", 8.0, 31.5)]


def test_late_drop_uses_the_shared_watermark(readings):
    classes = late.lateness_classes(readings, "seq", "ts", 10, 2, 0)
    dropped = sorted(r.seq for r in classes.where(F.col("late_class") != late.ON_TIME).collect())
    assert dropped == [6, 11]


def test_late_and_too_late_readings(readings):
    classes = {r.seq: r.late_class for r in late.lateness_classes(readings, "seq", "ts", 15, 3, 60).collect()}
    assert classes[9] == late.LATE and classes[11] == late.TOO_LATE
    assert sum(1 for c in classes.values() if c == late.ON_TIME) == 9


# Made-up orders: on-time, late and too-late rows for 5 s windows.
ORDERS = [
    (1, "o1", 1, 10, 1), (2, "o2", 2, 7, 3), (3, "o3", 1, 20, 4), (4, "o4", 1, 5, 8), (5, "o5", 1, 30, 2),
    (6, "o6", 3, 9, 0), (7, "o7", 2, 1, 67), (8, "o8", 1, 2, 4), (9, "o9", 2, 4, 68), (10, "o10", 1, 50, 3),
]


def test_late_orders_emit_corrections(spark):
    orders = spark.createDataFrame(ORDERS, "line_id bigint, order_id string, user_id int, money int, ts bigint")
    classed = late.lateness_classes(orders, "line_id", "ts", 5, 3, 60)
    classes = {r.line_id: r.late_class for r in classed.collect()}
    assert [classes[i] for i in range(1, 11)] == ["on_time"] * 4 + ["late", "late", "on_time", "late", "on_time",
                                                                     "too_late"]
    sums = late.late_allowed_sums(classed, "user_id", "money", "line_id")
    got = sorted((r.user_id, r._ws, r.emission, r.money_total) for r in sums.collect())
    assert got == [(1, 0, 0, 30), (1, 0, 1, 60), (1, 0, 2, 62), (1, 5, 0, 5), (2, 0, 0, 7), (2, 65, 0, 5),
                   (3, 0, 1, 9)]


# Made-up (clock, temperature) series per case and the alerts each must raise.
RISE_CASES = [
    ([(0, 1), (2, 2), (6, 3), (13, 4)], [(12, 3), (23, 4)]),
    ([(0, 1), (2, 2), (5, 2)], [(12, 2)]),
    ([(0, 1), (2, 2), (8, 1.5)], []),
    ([(0, 1), (2, 2), (12, 1)], []),
    ([(0, 1), (2, 2), (13, 1)], [(12, 2)]),
    ([(0, 9)], []),
]


@pytest.mark.parametrize("inputs,alerts", RISE_CASES)
def test_rise_step_model(inputs, alerts):
    state, fired = {}, []
    for clock, temp in inputs:
        fired += st.rise_step(state, float(temp), clock, 10)
    fired += st.rise_flush(state)
    assert [(w, float(t)) for w, t in fired] == [(w, float(t)) for w, t in alerts]


def test_rise_alerts_distributed(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, expected, seq = [], [], 0
    for case, (inputs, alerts) in enumerate(RISE_CASES):
        key = f"case{case}"
        for clock, temp in inputs:
            seq += 1
            rows.append((seq, key, float(temp), base + dt.timedelta(seconds=clock)))
        expected += [(key, base + dt.timedelta(seconds=w), float(t)) for w, t in alerts]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, temperature double, ingest_time timestamp")
    got = sorted((r.sensor_id, r.fired_at.replace(tzinfo=dt.timezone.utc), r.temperature)
                 for r in st.rise_alerts(df, 10).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("line,tokens", [
    ("a b", ["a", "b"]), (" a  b  ", ["", "a", "", "b"]), ("", [""]), (" ", []), ("a\tb", ["a\tb"]),
])
def test_tokens(spark, line, tokens):
    assert spark.createDataFrame([(line,)], "v string").select(java_tokens("v")).first()[0] == tokens


@pytest.mark.parametrize("text,value", [
    ("sensor_1", -1036124876), ("sensor_10", -2055098980), ("", 0), ("a", 2231), ("温度", 20664603),
    ("\U0001F600", 40776677),
])
def test_string_hash(spark, text, value):
    assert spark.createDataFrame([(text,)], "v string").select(java_string_hash("v", 23)).first()[0] == value


def java_hash_model(s: str, factor: int) -> int:
    """The JVM string hash computed directly over UTF-16 units."""
    units = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) % 2 ** 32
    h = (h * factor) % 2 ** 32
    return h - 2 ** 32 if h >= 2 ** 31 else h


def test_registered_hash_matches_model_on_text_lines(spark, odd):
    from eddyline.plans import text
    got = text.string_hash_udf(spark, odd).toPandas()
    values = spark.read.parquet(f"{odd}/text_lines.parquet").select("line_id", "value").toPandas()
    expected = dict(zip(values.line_id, (java_hash_model(v, 23) for v in values.value)))
    assert all(expected[i] == h for i, h in zip(got.line_id, got.value_hash))
    assert len(got) == len(values)


@pytest.mark.parametrize("line,parsed", [
    ("a,1,2.5,z", ("a", 1, 2.5)), ('"a",1,2', ('"a"', 1, 2.0)), (",1,2", ("", 1, 2.0)),
    ("a,1", None), ("a,x,2", None), ("a,1.5,2", None),
])
def test_reading_line_parse(spark, line, parsed):
    r = spark.createDataFrame([(line,)], "value string").select(parse_reading_line(F.col("value")).alias("p")).first().p
    assert (None if not r.valid else (r.id, r.ts, r.temperature)) == parsed


@pytest.mark.parametrize("rows_per_bucket", [None, "2000"])
def test_rise_alerts_equal_sequential_model(spark, odd, rows_per_bucket):
    """The segmented, distributed rise alert equals one sequential pass per sensor."""
    import duckdb

    pdf = duckdb.sql(f"""SELECT sensor_id, seq, temperature, epoch_us(ingest_time) AS c
                         FROM '{odd}/sensor_readings.parquet' WHERE temperature IS NOT NULL
                         ORDER BY sensor_id, seq""").df()
    expected = []
    for sid, g in pdf.groupby("sensor_id", sort=False):
        state = {}
        for t, c in zip(g.temperature, g.c):
            expected += [(sid, w, float(x)) for w, x in st.rise_step(state, float(t), int(c), 10_000_000)]
        expected += [(sid, w, float(x)) for w, x in st.rise_flush(state)]
    readings = spark.read.parquet(f"{odd}/sensor_readings.parquet")
    if rows_per_bucket:
        spark.conf.set("spark.eddyline.rowsPerBucket", rows_per_bucket)
    try:
        got = st.rise_alerts(readings, 10).select(
            "sensor_id", F.unix_micros("fired_at").alias("w"), "temperature").collect()
    finally:
        spark.conf.unset("spark.eddyline.rowsPerBucket")
    assert sorted((r.sensor_id, r.w, r.temperature) for r in got) == sorted(expected)
