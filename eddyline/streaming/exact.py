"""Row frames, rise and jump alerts, late totals and changelogs on streams, row for row those of an unbroken table.

Each function reads what a stream has, appends the certain results below ``path``, and returns
them together with what the end of the input would release. Called again with the same path, it
goes on with the rows that have arrived since; so a stop loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.operators import lateness as late
from eddyline.operators.ordered import BUCKET, even_width, with_buckets, with_filled_buckets
from eddyline.operators.state import fired_rises, fold_rises, jump_alerts, placed_moves
from eddyline.operators.windows import over_rows
from eddyline.sources import lines as ln
from eddyline.streaming.folds import Fold

BEFORE_ALL = -2 ** 62  # arrival number of what the state brings into a batch


def _greatest(rows: DataFrame, column: str, known: int | None = None) -> int | None:
    found = rows.agg(F.max(column)).first()[0]
    return max((x for x in (found, known) if x is not None), default=None)


# ---------------------------------------------------------------- row frames

READING = "sensor_id string, seq bigint, ts bigint, temperature double"


def _frames_fold(preceding: int, delay: int) -> Fold:
    def step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        seen = _greatest(state, "mark")
        mark = _greatest(batch, "ts", seen)
        known = F.greatest("_m", F.lit(seen).cast("bigint"))
        timed = late.shared_max_before(batch.select("sensor_id", "seq", "ts", "temperature"), "seq", "ts")
        arrived = timed.where(known.isNull() | (F.col("ts") > known - delay)).drop("_m")
        rows = arrived.union(state.where("seq IS NOT NULL").drop("mark"))
        passed = F.lit(None if mark is None else mark - delay).cast("bigint")
        due = rows.where(F.col("ts") <= passed)
        framed = over_rows(due, preceding)
        if seen is not None:  # the rest was in the state only to begin the frames
            framed = framed.where(F.col("rt") > F.timestamp_seconds(F.lit(seen - delay)))
        latest = Window.partitionBy("sensor_id").orderBy(F.desc("ts"), F.desc("seq"))
        tail = due.withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") <= preceding).drop("_nth")
        kept = rows.where(F.col("ts") > passed).union(tail).withColumn("mark", F.lit(None).cast("bigint"))
        feed = batch.sparkSession.createDataFrame([(None, None, None, None, mark)], f"{READING}, mark bigint")
        return kept.union(feed), {"frames": framed}

    return Fold(step, f"{READING}, mark bigint", {"frames": "seq bigint, sensor_id string, rt timestamp, cnt bigint, avg_temp double"})


def live_over_rows(readings: DataFrame, path: str, preceding: int = 2, delay: int = 2) -> DataFrame:
    """Count and mean over each reading and up to ``preceding`` before it in event time, released once the watermark passes it.

    The watermark is shared by all sensors and moves with every reading: ``delay`` seconds behind
    the greatest event time so far. A reading at or behind the one it meets is late and left out.
    """
    fold, spark = _frames_fold(preceding, delay), readings.sparkSession
    fold.run(readings, path)
    waiting = fold.last_state(spark, path)
    mark = _greatest(waiting, "mark")
    rest = over_rows(waiting.where("seq IS NOT NULL").drop("mark"), preceding)
    rest = rest.where(F.col("rt") > F.timestamp_seconds(F.lit(0 if mark is None else mark - delay)))
    return fold.table(spark, path, "frames").union(rest)


# ---------------------------------------------------------------- alerts

ALERT = "rise_seq bigint, sensor_id string, fired_at timestamp, temperature double"


def _rises_fold(horizon: int) -> Fold:
    def step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        rows = batch.where("temperature IS NOT NULL").select(
            "sensor_id", "seq", F.col("temperature").alias("_value"), F.unix_micros("ingest_time").alias("_clock"))
        known = state.select("sensor_id", F.lit(BEFORE_ALL).cast("bigint").alias("seq"), F.col("temperature").alias("_value"),
                             F.lit(None).cast("bigint").alias("_clock"))
        # Of the range between the tenths at both ends, which strays do not stretch.
        now, count, ends = rows.agg(F.max("_clock"), F.count("*"), F.percentile_approx("seq", [0.1, 0.9], 1000)).first()
        low, high = ends or (0, 0)
        rows = with_buckets(rows.union(known), "seq", even_width(low, high, count * 8 // 10))
        pending = state.where("deadline IS NOT NULL").select("sensor_id", F.lit(0).cast("bigint").alias("_run"), F.struct(
            "deadline", F.col("rise_seq").alias("rise"), F.col("temperature").alias("latest")).alias("_pending"))
        folded = fold_rises(placed_moves(rows, "sensor_id", "seq").join(pending, ["sensor_id", "_run"], "full"), horizon)
        # No later reading can have an earlier clock than the last one, so older deadlines are certain now.
        certain = F.coalesce(F.col("_fell"), F.lit(now).cast("bigint"))
        alerts = fired_rises(folded, "sensor_id", F.coalesce(F.col("_end.deadline") < certain, F.lit(False)))
        open_rises = folded.where(F.col("_fell").isNull() & ~F.coalesce(F.col("_end.deadline") < certain, F.lit(False))).select(
            "sensor_id", "_end.deadline", F.col("_end.rise").alias("rise_seq"))
        latest = rows.groupBy("sensor_id").agg(F.max_by("_value", "seq").alias("temperature"))
        return latest.join(open_rises, "sensor_id", "left"), {"alerts": alerts}

    return Fold(step, "sensor_id string, temperature double, deadline bigint, rise_seq bigint", {"alerts": ALERT})


def live_rise_alerts(readings: DataFrame, path: str, horizon_seconds: int = 10) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall within the horizon of arrival time.

    A deadline is a timer in the state. It fires once a reading of any sensor has a later clock,
    so a reading exactly at the deadline comes first, in whichever micro-batch it arrives.
    """
    fold, spark = _rises_fold(horizon_seconds * 1_000_000), readings.sparkSession
    fold.run(readings, path)
    rest = fold.last_state(spark, path).where("deadline IS NOT NULL").select(
        "rise_seq", "sensor_id", F.timestamp_micros("deadline").alias("fired_at"), "temperature")
    return fold.table(spark, path, "alerts").union(rest)


def _jumps_fold(threshold: float) -> Fold:
    def step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        rows = ln.parsed_readings(batch).select("line_id", "id", "temperature").union(
            state.select(F.lit(BEFORE_ALL).cast("bigint"), "id", "temperature"))
        alerts = jump_alerts(rows, threshold, key="id", order="line_id")
        latest = rows.groupBy("id").agg(F.max_by("temperature", "line_id").alias("temperature"))
        return latest, {"alerts": alerts, "rejected": ln.rejected_readings(batch)}

    return Fold(step, "id string, temperature double", {
        "alerts": "line_id bigint, id string, temperature double, prev_temperature double",
        "rejected": "line_id bigint, channel string, value string"})


def live_jump_alerts(lines: DataFrame, path: str, threshold: float = 10.0) -> DataFrame:
    """Parse raw reading lines and alert when an id's temperature differs from its last one by more than ``threshold``.

    Lines that do not parse go to the table ``rejected`` below ``path``.
    """
    fold = _jumps_fold(threshold)
    fold.run(lines, path)
    return fold.table(lines.sparkSession, path, "alerts")


# ---------------------------------------------------------------- running values

def _sum_up(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    new = batch.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("max_ts"))
    return new.union(state).groupBy("sensor_id").agg(F.sum("cnt").alias("cnt"), F.max("max_ts").alias("max_ts")), {}


SENSOR_TOTALS = Fold(_sum_up, "sensor_id string, cnt bigint, max_ts bigint", {})


def live_sensor_totals(readings: DataFrame, path: str, tasks: int | None = None) -> DataFrame:
    """Readings and greatest event time per sensor so far; each call may go on with another number of ``tasks``."""
    SENSOR_TOTALS.run(readings, path, tasks)
    return SENSOR_TOTALS.last_state(readings.sparkSession, path)


# ---------------------------------------------------------------- changelogs of grouped results

MERGE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _changes_fold(rows: DataFrame, keys: list[str], order: str, running: dict[str, tuple[str, str]],
                  result: Callable[[str], list[Column]]) -> Fold:
    """``rows`` gives the column types only."""
    def single(op: str, column: str) -> Column:
        """What one row adds to an accumulator."""
        present = F.lit(True) if column == "*" else F.col(column).isNotNull()
        return present.cast("bigint") if op == "count" else F.col(column)

    folds = {"row_no": ("count", "*"), **running}
    accumulators = rows.groupBy(*keys).agg(*[MERGE[op](single(op, c)).alias(name) for name, (op, c) in folds.items()])
    result_type = rows.sparkSession.createDataFrame([], accumulators.schema).select(*result(""))

    def step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        # What a group has so far goes before its new rows, as one row that brings the accumulators.
        new = batch.select(*keys, F.col(order).alias("_order"), *[single(op, c).alias(name) for name, (op, c) in folds.items()])
        both = new.unionByName(state.withColumn("_order", F.lit(None).cast(new.schema["_order"].dataType)))
        group = Window.partitionBy(*keys).orderBy(F.col("_order").asc_nulls_first())
        so_far = group.rowsBetween(Window.unboundedPreceding, 0)
        folded = both.select(*keys, "_order", F.lead(F.lit(True)).over(group).isNull().alias("_last"), *[
            MERGE[op](name).over(so_far).cast(accumulators.schema[name].dataType).alias(name) for name, (op, _) in folds.items()])
        seen = folded.withColumns({f"was_{name}": F.lag(name).over(group) for name in folds}).where("_order IS NOT NULL")

        def change(is_add: bool, value: Column) -> Column:
            return F.struct(F.lit(is_add).alias("is_add"), value.alias("_result"))

        now, old = F.struct(*result("")), F.struct(*result("was_"))
        changes = F.when(F.col("was_row_no").isNull(), F.array(change(True, now))).when(
            ~old.eqNullSafe(now), F.array(change(False, old), change(True, now)))
        changed = seen.select(F.col("_order").alias(order), *keys, F.inline(changes)).select(order, *keys, "is_add", "_result.*")
        return folded.where("_last").select(*accumulators.columns), {"changes": changed}

    ordered = f"`{order}` {rows.schema[order].dataType.simpleString()}"
    return Fold(step, _ddl(accumulators), {"changes": f"{ordered}, {_ddl(rows.select(*keys))}, is_add boolean, {_ddl(result_type)}"})


def live_changes(rows: DataFrame, path: str, keys: list[str], order: str, running: dict[str, tuple[str, str]],
                 result: Callable[[str], list[Column]]) -> DataFrame:
    """Changes of any grouped result: each row withdraws its group's old result and adds the new one.

    ``running`` names the accumulators of a group as in ``operators.ordered.keyed_scan``; ``result``
    gives the result's columns from them, whose names begin with its argument. A row that leaves the
    result as it was gives nothing. Added rows, less the withdrawn ones, are always the result of
    all rows so far. ``order`` tells the rows of a group apart and is never null.
    """
    fold = _changes_fold(rows, keys, order, running, result)
    fold.run(rows, path)
    return fold.table(rows.sparkSession, path, "changes")


def live_window_changes(readings: DataFrame, path: str, size_seconds: int = 10) -> DataFrame:
    """Changelog of the number of readings and the mean temperature per sensor and event-time window."""
    start = F.col("ts") - F.pmod("ts", F.lit(size_seconds))
    rows = readings.select("seq", "sensor_id", start.alias("slot"), "temperature")
    changes = live_changes(
        rows, path, ["sensor_id", "slot"], "seq",
        {"cnt": ("count", "*"), "total": ("sum", "temperature"), "values": ("count", "temperature")},
        lambda at: [F.col(f"{at}cnt").alias("cnt"), F.try_divide(f"{at}total", f"{at}values").alias("avg_temp")])
    return changes.select("seq", "sensor_id", F.timestamp_seconds("slot").alias("window_start"),
                          F.timestamp_seconds(F.col("slot") + size_seconds).alias("window_end"), "is_add", "cnt", "avg_temp")


# ---------------------------------------------------------------- totals with late corrections

TOTALS = "user_id int, window_start timestamp, window_end timestamp, emission int, money_total bigint"


def _totals(rows: DataFrame, size: int) -> DataFrame:
    return rows.select("user_id", F.timestamp_seconds("_ws").alias("window_start"), F.timestamp_seconds(F.col("_ws") + size).alias("window_end"),
                       F.col("emission").cast("int").alias("emission"), "money_total")


def _late_totals_fold(size: int, delay: int, lateness: int) -> Fold:
    def step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        orders = ln.parsed_orders(with_filled_buckets(batch, "line_id"), keep=(BUCKET,))
        seen = _greatest(state, "mark")
        mark = _greatest(orders, "ts", seen)
        classed = late.lateness_classes(orders, "line_id", "ts", size, delay, lateness, seed_max=seen)
        emitted = late.late_allowed_sums(classed, "user_id", "money", "line_id")
        known = state.where("mark IS NULL").select("user_id", "_ws", F.col("on_time").alias("_on"), F.col("total").alias("_total"), F.col("late").alias("_late"))
        corrections = emitted.where("emission > 0").join(known, ["user_id", "_ws"], "left").select(
            "user_id", "_ws", (F.col("emission") + F.coalesce("_late", F.lit(0))).alias("emission"),
            (F.col("money_total") + F.coalesce("_total", F.lit(0))).alias("money_total"))
        sums = emitted.groupBy("user_id", "_ws").agg(
            F.max(F.when(F.col("emission") == 0, F.col("money_total"))).alias("on_time"),
            F.max_by("money_total", "emission").alias("total"), F.max("emission").alias("late"))
        both = sums.join(known, ["user_id", "_ws"], "full").select(
            "user_id", "_ws", F.when(F.col("on_time").isNull(), F.col("_on")).otherwise(F.col("on_time") + F.coalesce("_on", F.lit(0))).alias("on_time"),
            *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("total", "late")])
        end = F.col("_ws") + size

        def passed(feed: int | None, by: int = 0):
            return F.coalesce(F.lit(feed).cast("bigint") - delay >= end + by, F.lit(False))

        closed = both.where(passed(mark) & ~passed(seen) & F.col("on_time").isNotNull()).select(
            "user_id", "_ws", F.lit(0).alias("emission"), F.col("on_time").alias("money_total"))
        kept = both.where(~passed(mark, lateness)).withColumn("mark", F.lit(None).cast("bigint"))
        feed = batch.sparkSession.createDataFrame([(None, None, None, None, None, mark)], LATE_STATE)
        too_late = classed.where(F.col("late_class") == late.TOO_LATE).select("line_id", "order_id", "user_id", "money", "ts")
        return kept.union(feed), {"totals": _totals(closed.unionByName(corrections), size), "too_late": too_late, "rejected": ln.rejected_orders(batch)}

    return Fold(step, LATE_STATE, {
        "totals": TOTALS, "too_late": "line_id bigint, order_id string, user_id int, money int, ts bigint",
        "rejected": "line_id bigint, value string"})


LATE_STATE = "user_id int, _ws bigint, on_time bigint, total bigint, late int, mark bigint"


def live_late_totals(lines: DataFrame, path: str, size: int = 5, delay: int = 3, lateness: int = 60) -> DataFrame:
    """Money per user and window of raw order lines: one result when the window closes, and a corrected one for each late order.

    The state holds the sums and the number of results of the windows that late orders may still
    correct. Orders beyond ``lateness`` seconds go to the table ``too_late`` below ``path``, lines
    that do not parse to ``rejected``.
    """
    fold, spark = _late_totals_fold(size, delay, lateness), lines.sparkSession
    fold.run(lines, path)
    state = fold.last_state(spark, path)
    mark = _greatest(state, "mark")
    still_open = state.where("mark IS NULL AND on_time IS NOT NULL")
    if mark is not None:
        still_open = still_open.where(F.lit(mark) - delay < F.col("_ws") + size)
    rest = still_open.select("user_id", "_ws", F.lit(0).alias("emission"), F.col("on_time").alias("money_total"))
    return fold.table(spark, path, "totals").union(_totals(rest, size))
