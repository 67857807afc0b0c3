"""Exact streams give the rows of an unbroken table, however their input is cut and whenever they stop."""

import pytest
from pyspark.sql import functions as F

from eddyline.operators.state import rise_alerts
from eddyline.plans.orders import ORDER_LATE_ALLOWED_TOTALS_SQL
from eddyline.streaming import exact
from tests.frames import compare, duck, scale_folder

FRAMES_SQL = """
WITH m AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM sensor_readings)
SELECT seq, sensor_id, make_timestamp(ts * 1000000) AS rt, COUNT(*) OVER w AS cnt, AVG(temperature) OVER w AS avg_temp
FROM m WHERE m IS NULL OR ts > m - 2 WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS 2 PRECEDING)
"""


def run_in_parts(rows, order, cuts, folder, live):
    """Let ``rows`` arrive up to each cut in turn; the stream stops after each and is started again."""
    spark, last = rows.sparkSession, None
    for cut in [*cuts, None]:
        part = rows if last is None else rows.where(F.col(order) > last)
        part = part if cut is None else part.where(F.col(order) <= cut)
        part.repartition(2).write.mode("append").parquet(f"{folder}/landing")
        found, last = live(spark.readStream.schema(rows.schema).parquet(f"{folder}/landing"), f"{folder}/run"), cut
    return found


def _cuts(rows, order, parts):
    at = sorted(r[0] for r in rows.select(order).collect())
    return [at[len(at) * k // parts] for k in range(1, parts)]


@pytest.mark.parametrize("table, parts", [("sf0.001", 1), ("sf0.001", 4), ("odd", 3)])
def test_row_frames(spark, tmp_path, table, parts):
    readings = spark.read.parquet(f"{scale_folder(table)}/sensor_readings.parquet")
    found = run_in_parts(readings, "seq", _cuts(readings, "seq", parts), str(tmp_path), exact.live_over_rows)
    ok, message = compare(found, duck(scale_folder(table)).execute(FRAMES_SQL).df())
    assert ok, message


def test_rise_alerts_in_parts(spark, tiny, tmp_path):
    readings = spark.read.parquet(f"{tiny}/sensor_readings.parquet")
    found = run_in_parts(readings, "seq", _cuts(readings, "seq", 4), str(tmp_path), exact.live_rise_alerts)
    assert found.select("rise_seq").distinct().count() == found.count()
    ok, message = compare(found.drop("rise_seq"), rise_alerts(readings).toPandas())
    assert ok, message


def test_reading_at_the_deadline_comes_before_the_alert(spark, tmp_path):
    """Invented readings: the fall that cancels the first alert, exactly at its deadline, arrives after a stop."""
    rows = [(1, "a", 20.0, 0), (2, "a", 21.0, 5), (3, "b", 1.0, 15), (4, "a", 19.0, 15), (5, "a", 22.0, 20), (6, "b", 1.0, 30), (7, "a", 18.0, 31)]
    readings = spark.createDataFrame(rows, "seq long, sensor_id string, temperature double, s int").select(
        "seq", "sensor_id", "temperature", F.timestamp_seconds("s").alias("ingest_time"))
    for cuts in ([], [3], [1, 2, 3, 4, 5, 6]):
        found = run_in_parts(readings, "seq", cuts, str(tmp_path / str(len(cuts))), exact.live_rise_alerts)
        assert [(r.rise_seq, r.fired_at.second, r.temperature) for r in found.collect()] == [(5, 30, 22.0)]


@pytest.mark.parametrize("table, parts", [("sf0.001", 4), ("odd", 2)])
def test_late_totals_in_parts(spark, tmp_path, table, parts):
    lines = spark.read.parquet(f"{scale_folder(table)}/order_lines.parquet")
    found = run_in_parts(lines, "line_id", _cuts(lines, "line_id", parts), str(tmp_path), exact.live_late_totals)
    ok, message = compare(found, duck(scale_folder(table)).execute(ORDER_LATE_ALLOWED_TOTALS_SQL).df())
    assert ok, message


def test_replayed_batch_changes_nothing(spark, tiny, tmp_path):
    lines = spark.read.parquet(f"{tiny}/order_lines.parquet")
    fold, path = exact._late_totals_fold(5, 3, 60), str(tmp_path)
    spark.createDataFrame([], f"{fold.state}, _batch bigint").write.parquet(f"{path}/state/none")
    apply, (cut,) = fold.apply(path), _cuts(lines, "line_id", 2)
    for batch, batch_id in ((F.col("line_id") <= cut, 0), (F.col("line_id") > cut, 1)):
        apply(lines.where(batch), batch_id)
        before = sorted(map(tuple, fold.table(spark, path, "totals").collect())), sorted(map(str, fold.last_state(spark, path).collect()))
        apply(lines.where(batch), batch_id)
        assert before == (sorted(map(tuple, fold.table(spark, path, "totals").collect())), sorted(map(str, fold.last_state(spark, path).collect())))


CHANGES_SQL = """
WITH n AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM sensor_readings),
o AS (SELECT *, COUNT(*) OVER w AS cnt, AVG(temperature) OVER w AS avg_temp FROM n WINDOW w AS (PARTITION BY sensor_id, ws ORDER BY seq)),
p AS (SELECT *, lag(cnt) OVER w AS old_cnt, lag(avg_temp) OVER w AS old_avg FROM o WINDOW w AS (PARTITION BY sensor_id, ws ORDER BY seq))
SELECT seq, sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end, is_add,
       CASE WHEN is_add THEN cnt ELSE old_cnt END AS cnt, CASE WHEN is_add THEN avg_temp ELSE old_avg END AS avg_temp
FROM p, (VALUES (true), (false)) AS v(is_add) WHERE is_add OR old_cnt IS NOT NULL
"""


@pytest.mark.parametrize("table, parts", [("sf0.001", 4), ("odd", 2)])
def test_window_changes_in_parts(spark, tmp_path, table, parts):
    readings = spark.read.parquet(f"{scale_folder(table)}/sensor_readings.parquet")
    found = run_in_parts(readings, "seq", _cuts(readings, "seq", parts), str(tmp_path), exact.live_window_changes)
    ok, message = compare(found, duck(scale_folder(table)).execute(CHANGES_SQL).df())
    assert ok, message


def test_unchanged_result_gives_no_change_and_withdrawals_repeat_additions(spark, tmp_path):
    """Invented readings: a greatest value that some rows leave as it is, also after a stop, and a group without a key."""
    rows = spark.createDataFrame([(1, "a", 5.0), (2, "a", 3.0), (3, None, 1.0), (4, "a", 5.0), (5, "a", 7.0), (6, None, 2.0)],
                                 "seq long, sensor_id string, temperature double")
    found = run_in_parts(rows, "seq", [2, 4], str(tmp_path), lambda stream, path: exact.live_changes(
        stream, path, ["sensor_id"], "seq", {"top": ("max", "temperature")}, lambda at: [F.col(f"{at}top").alias("top")]))
    assert sorted((r.seq, r.is_add, r.sensor_id, r.top) for r in found.collect()) == [
        (1, True, "a", 5.0), (3, True, None, 1.0), (5, False, "a", 5.0), (5, True, "a", 7.0), (6, False, None, 1.0), (6, True, None, 2.0)]
