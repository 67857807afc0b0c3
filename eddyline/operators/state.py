"""Per-key state in arrival order: alerts on jumps and rises, and delayed timers.

State that folds with window functions (previous value, running count, running
max) uses the skew-safe scan of ``operators.ordered``. ``rise_step`` is the rise
alert one reading at a time, as the stream form applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions.text import utf16_length
from eddyline.operators.ordered import keyed_scan


def jump_alerts(df: DataFrame, threshold: float = 10.0, key: str = "sensor_id", order: str = "seq",
                value: str = "temperature") -> DataFrame:
    """Rows whose value differs from the key's previous value by strictly more than ``threshold``.

    Rows with a null value are ignored; a key's first row never alerts and
    every row becomes the previous one for the next.
    """
    present = df.where(F.col(value).isNotNull())
    scanned = keyed_scan(present, [key], [order], previous={"prev_temperature": value})
    return scanned.where(F.abs(F.col(value) - F.col("prev_temperature")) > F.lit(threshold)) \
        .select(order, key, value, "prev_temperature")


def delayed_timers(df: DataFrame, delay_seconds: int = 5, key: str = "sensor_id",
                   clock: str = "ingest_time") -> DataFrame:
    """Each row's id length, plus one timer per distinct (key, clock + delay)."""
    rows = df.select(F.lit("row").alias("kind"), key, "seq", utf16_length(key).alias("id_length"),
                     F.lit(None).cast("timestamp").alias("fire_at"))
    fire_at = F.col(clock) + F.make_dt_interval(secs=F.lit(delay_seconds))
    timers = df.select(key, fire_at.alias("fire_at")).distinct().select(
        F.lit("timer").alias("kind"), key, F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("int").alias("id_length"), "fire_at")
    return rows.unionByName(timers)


# ---------------------------------------------------------------- rise alert

def rise_step(state: dict, temperature: float, clock: int, horizon: int) -> list[tuple[int, float]]:
    """Advance the rise-alert state by one reading; return the alerts it fires.

    State: ``prev`` (last temperature or None) and ``deadline`` (or None). A
    pending deadline earlier than the reading's clock fires first, emitting the
    latest temperature before it. Then a rise with no deadline sets one at
    clock + horizon, a fall cancels it, and anything else changes nothing.
    """
    fired = []
    deadline = state.get("deadline")
    if deadline is not None and deadline < clock:
        fired.append((deadline, state["prev"]))
        deadline = None
    prev = state.get("prev")
    if prev is not None:
        if temperature > prev and deadline is None:
            deadline = clock + horizon
        elif temperature < prev:
            deadline = None
    state["prev"] = temperature
    state["deadline"] = deadline
    return fired


def rise_flush(state: dict) -> list[tuple[int, float]]:
    """Fire the deadline still pending when input ends."""
    if state.get("deadline") is not None:
        out = [(state["deadline"], state["prev"])]
        state["deadline"] = None
        return out
    return []


def placed_moves(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The rises of each key between two falls: key, _run (falls before), _fell (clock of the fall that ends the run) and _rises.

    ``rows`` has the key, the order, _value and _clock. Rows that repeat the value before them change nothing.
    """
    before = keyed_scan(rows, [key], [order], previous={"_before": "_value"}, keep_bucket=True)
    moved = before.where("_value <> _before").withColumn("_fall", (F.col("_value") < F.col("_before")).cast("int"))
    placed = keyed_scan(moved, [key], [order], running={"_falls": ("sum", "_fall")})
    rise = F.struct(F.col(order).alias("_order"), "_clock", "_value")
    return placed.groupBy(key, (F.col("_falls") - F.col("_fall")).alias("_run")).agg(
        F.max(F.when(F.col("_fall") == 1, F.col("_clock"))).alias("_fell"),
        F.sort_array(F.collect_list(F.when(F.col("_fall") == 0, rise))).alias("_rises"))


def _fire(state: Column, due: Column) -> Column:
    alert = F.struct(state["deadline"].alias("at"), state["rise"].alias("rise"), state["latest"].alias("latest"))
    return F.when(due, F.concat(state["fired"], F.array(alert))).otherwise(state["fired"])


def fold_rises(runs: DataFrame, horizon: int) -> DataFrame:
    """Add ``_end``: the deadline still pending after a run's rises, and the alerts fired by then.

    ``_pending``, if there is one, is the deadline that a run begins with.
    """
    pending = "_pending.{}" if "_pending" in runs.columns else "NULL"
    start = F.expr("named_struct(" + ", ".join(
        f"'{name}', CAST({pending.format(name)} AS {kind})" for name, kind in (("deadline", "BIGINT"), ("rise", "BIGINT"), ("latest", "DOUBLE"))
    ) + ", 'fired', CAST(array() AS ARRAY<STRUCT<at: BIGINT, rise: BIGINT, latest: DOUBLE>>))")

    def step(state: Column, reading: Column) -> Column:
        due = F.coalesce(state["deadline"] < reading["_clock"], F.lit(False))
        new = due | state["deadline"].isNull()
        return F.struct(F.when(new, reading["_clock"] + horizon).otherwise(state["deadline"]).alias("deadline"),
                        F.when(new, reading["_order"]).otherwise(state["rise"]).alias("rise"),
                        reading["_value"].alias("latest"), _fire(state, due).alias("fired"))

    return runs.withColumn("_end", F.aggregate(F.coalesce("_rises", F.array()), start, step))


def fired_rises(folded: DataFrame, key: str, due: Column) -> DataFrame:
    """All alerts of folded runs, their last deadline's too where it is ``due``: rise_seq, key, fired_at, temperature."""
    return folded.select(key, F.inline(_fire(F.col("_end"), due))).select(
        F.col("rise").alias("rise_seq"), key, F.timestamp_micros("at").alias("fired_at"), F.col("latest").alias("temperature"))


def rise_alerts(df: DataFrame, horizon_seconds: int = 10, key: str = "sensor_id", order: str = "seq",
                clock: str = "ingest_time", value: str = "temperature") -> DataFrame:
    """Alert when a key's value rises and does not fall within the horizon of clock time.

    ``clock`` never decreases in ``order``. A fall always clears the deadline, so the
    readings up to and with each fall form a run of their own. In a run only the rises and
    the clock of the fall matter: between rises the value stays. The rises of a run are
    collected and folded in order; a run is as long as a key's values keep from falling.
    """
    present = df.where(F.col(value).isNotNull()).select(
        key, order, F.col(value).alias("_value"), F.unix_micros(clock).alias("_clock"))
    folded = fold_rises(placed_moves(present, key, order).where(F.size("_rises") > 0), horizon_seconds * 1_000_000)
    due = F.col("_fell").isNull() | (F.col("_end.deadline") < F.col("_fell"))
    return fired_rises(folded, key, due).select(key, "fired_at", F.col("temperature").alias(value))
