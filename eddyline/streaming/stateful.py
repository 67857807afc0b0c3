"""Per-key stateful processors for streams (``transformWithStateInPandas``).

Rows of a key reach ``handleInputRows`` in chunks and unsorted, so each
processor gathers the key's rows of the micro-batch and sorts them by arrival
order before folding them into its state. State lives in the checkpointed
state store, so a restarted query continues where it stopped.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType

from eddyline.operators import state as batch_state
from eddyline.operators.state import rise_flush, rise_step
from eddyline.session import ship_library

# Spark also runs a Python process beside the driver for these processors, which
# the archive for the executors does not reach: their code travels with them.
for _module in (sys.modules[__name__], batch_state):
    cloudpickle.register_pickle_by_value(_module)

JUMP_OUTPUT = StructType([
    StructField("seq", LongType()), StructField("sensor_id", StringType()),
    StructField("temperature", DoubleType()), StructField("prev_temperature", DoubleType())])


def _sorted_rows(rows: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    frames = [r for r in rows if len(r)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")


class JumpAlertProcessor(StatefulProcessor):
    """Keeps the previous temperature per sensor; emits readings that jump past a threshold."""

    def __init__(self, threshold: float = 10.0):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.prev = handle.getValueState("prev", StructType([StructField("t", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _sorted_rows(rows, "seq")
        if batch.empty:
            return
        prev = self.prev.get()[0] if self.prev.exists() else None
        out = []
        for seq, t in zip(batch["seq"].to_numpy(), batch["temperature"].to_numpy()):
            if t is None or pd.isna(t):
                continue
            if prev is not None and abs(t - prev) > self.threshold:
                out.append((int(seq), key[0], float(t), float(prev)))
            prev = float(t)
        if prev is not None:
            self.prev.update((prev,))
        if out:
            yield pd.DataFrame.from_records(out, columns=JUMP_OUTPUT.fieldNames())

    def close(self) -> None:
        pass


class RunningCountProcessor(StatefulProcessor):
    """Counts rows per key across micro-batches and emits the running count per row."""

    def __init__(self, key: str, order: str = "seq"):
        self.key, self.order = key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _sorted_rows(rows, self.order)
        if batch.empty:
            return
        start = self.count.get()[0] if self.count.exists() else 0
        counts = start + pd.RangeIndex(1, len(batch) + 1).to_numpy()
        self.count.update((int(counts[-1]),))
        yield pd.DataFrame({self.order: batch[self.order].to_numpy(), self.key: key[0],
                            "running_count": counts.astype("int64")})

    def close(self) -> None:
        pass


def jump_alerts_stream(readings: DataFrame, threshold: float = 10.0, key: str = "sensor_id",
                       order: str = "seq") -> DataFrame:
    """Jump alerts on a stream; the previous temperature per key is state.

    ``key`` and ``order`` name the id and arrival columns (``id`` and
    ``line_id`` for parsed raw lines); the output keeps those names.
    """
    ship_library(readings.sparkSession)
    rows = readings.select(readings[order].alias("seq"), readings[key].alias("sensor_id"), "temperature")
    alerts = rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=JumpAlertProcessor(threshold), outputStructType=JUMP_OUTPUT,
        outputMode="Append", timeMode="None")
    return alerts.withColumnRenamed("seq", order).withColumnRenamed("sensor_id", key) \
        if (order, key) != ("seq", "sensor_id") else alerts


def running_count_stream(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Running count per key on a stream, one output row per input row."""
    ship_library(df.sparkSession)
    key_type = df.schema[key].dataType
    schema = StructType([StructField(order, LongType()), StructField(key, key_type),
                         StructField("running_count", LongType())])
    return df.select(order, key).groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningCountProcessor(key, order), outputStructType=schema,
        outputMode="Append", timeMode="None")


# ---------------------------------------------------------------- running aggregates

_FOLD = {
    "count": lambda acc, v: (acc or 0) + 1,
    "sum": lambda acc, v: acc if v is None else (v if acc is None else acc + v),
    "max": lambda acc, v: acc if v is None else (v if acc is None else max(acc, v)),
    "min": lambda acc, v: acc if v is None else (v if acc is None else min(acc, v)),
}


def _clean(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


class RunningAggregateProcessor(StatefulProcessor):
    """Running aggregates per key across micro-batches, one output row per input row.

    ``running`` maps an output to (op, column) as in ``operators.ordered.keyed_scan``;
    the accumulators are the state, so a restart continues the fold.
    """

    def __init__(self, keys: list[str], order: list[str], running: dict[str, tuple[str, str]],
                 carry: list[str], out_types: dict[str, object]):
        self.keys, self.order, self.running, self.carry = keys, order, running, carry
        self.out_types = out_types

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = [StructField(o, self.out_types[o]) for o in self.running]
        self.acc = handle.getValueState("acc", StructType(fields))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _sorted_rows(rows, self.order)
        if batch.empty:
            return
        accs = list(self.acc.get()) if self.acc.exists() else [None] * len(self.running)
        cols = {c: batch[c].to_numpy() for c in batch.columns}
        outs = {o: [] for o in self.running}
        for i in range(len(batch)):
            for j, (o, (op, c)) in enumerate(self.running.items()):
                accs[j] = _FOLD[op](accs[j], None if c == "*" else _clean(cols[c][i]))
                outs[o].append(accs[j])
        self.acc.update(tuple(accs))
        frame = {c: batch[c].to_numpy() for c in self.carry}
        frame.update(outs)
        yield pd.DataFrame({c: pd.array(v, "Int64") if isinstance(self.out_types.get(c), LongType) else v
                            for c, v in frame.items()})

    def close(self) -> None:
        pass


def running_stream(df: DataFrame, keys: list[str], order: list[str], running: dict[str, tuple[str, str]],
                   carry: list[str] | None = None) -> DataFrame:
    """Per-key running aggregates on a stream (the streaming form of ``keyed_scan``).

    Order across micro-batches is the arrival order of the source; inside a
    batch each key's rows are sorted by ``order``.
    Spark hands columns whose names begin with an underscore to the processor under other names.
    """
    ship_library(df.sparkSession)
    carry = list(dict.fromkeys([*(carry or []), *order, *keys]))
    types = {}
    for o, (op, c) in running.items():
        types[o] = LongType() if op == "count" else df.schema[c].dataType
    needed = list(dict.fromkeys([*carry, *[c for _, c in running.values() if c != "*"]]))
    schema = StructType([df.schema[c] for c in carry] + [StructField(o, t) for o, t in types.items()])
    return df.select(*needed).groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=RunningAggregateProcessor(keys, order, running, carry, types),
        outputStructType=schema, outputMode="Append", timeMode="None")


def changelog_stream(df: DataFrame, key: str = "sensor_id", order: str = "seq") -> DataFrame:
    """Withdraw-then-add rows of the running count per key, on a stream."""
    from pyspark.sql import functions as F

    counted = running_stream(df, [key], [order], {"_k": ("count", "*")})
    events = F.when(F.col("_k") > 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    out = counted.select(order, key, "_k", F.explode(events).alias("is_add"))
    return out.select(order, key, "is_add", F.when(F.col("is_add"), F.col("_k")).otherwise(F.col("_k") - 1).alias("ct"))


# ---------------------------------------------------------------- windows of the real clock

class LiveWindowProcessor(StatefulProcessor):
    """Counts and sums a key's rows in windows of the real clock; a timer closes each window, also of a key without further rows."""

    def __init__(self, size_ms: int):
        self.size = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState("windows", StructType([StructField("end", LongType())]), StructType([
            StructField("cnt", LongType()), StructField("total", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        end = (now - now % self.size + self.size,)
        cnt, total = self.windows.getValue(end) if self.windows.containsKey(end) else (0, None)
        for batch in rows:
            values = batch["temperature"].dropna()
            cnt += len(batch)
            total = total if values.empty else (total or 0.0) + float(values.sum())
        self.windows.updateValue(end, (cnt, total))
        self.handle.registerTimer(end[0])
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = (expiredTimerInfo.getExpiryTimeInMs(),)
        if self.windows.containsKey(end):
            cnt, total = self.windows.getValue(end)
            self.windows.removeKey(end)
            yield pd.DataFrame({"sensor_id": [key[0]], "end_ms": [end[0]], "cnt": [cnt], "temp_sum": pd.array([total], "Float64")})

    def close(self) -> None:
        pass


def live_windows_stream(readings: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Readings and their sum per sensor and window of the time at which the stream handles them."""
    from pyspark.sql import functions as F

    ship_library(readings.sparkSession)
    closed = readings.select("sensor_id", "temperature").groupBy("sensor_id").transformWithStateInPandas(
        LiveWindowProcessor(size_seconds * 1000), "sensor_id string, end_ms long, cnt long, temp_sum double", "Append", "ProcessingTime")
    end = F.timestamp_millis("end_ms")
    return closed.select("sensor_id", (end - F.make_dt_interval(secs=F.lit(size_seconds))).alias("window_start"), end.alias("window_end"), "cnt", "temp_sum")


# ---------------------------------------------------------------- timers

def _next_milli(micros: int) -> int:
    """Timers are in milliseconds: the first one that is not before ``micros``."""
    return -(-micros // 1000)


class RiseAlertProcessor(StatefulProcessor):
    """Keeps the latest temperature and the pending deadline per sensor; a timer fires what no reading ends."""

    def __init__(self, horizon: int):
        self.horizon = horizon

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.alert = handle.getValueState("alert", StructType([
            StructField("prev", DoubleType()), StructField("deadline", LongType())]))

    def _state(self) -> dict:
        return dict(zip(("prev", "deadline"), self.alert.get())) if self.alert.exists() else {}

    def _fired(self, key, state: dict, fired: list) -> Iterator[pd.DataFrame]:
        self.alert.update((state["prev"], state["deadline"]))
        if fired:
            yield pd.DataFrame([(key[0], *alert) for alert in fired], columns=["sensor_id", "fired_us", "temperature"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch, state, fired = _sorted_rows(rows, "seq"), self._state(), []
        for temperature, clock in zip(batch["temperature"].tolist(), batch["clock_us"].tolist()):
            fired += rise_step(state, temperature, clock, self.horizon)
        if state["deadline"] is not None:
            self.handle.registerTimer(_next_milli(state["deadline"]))
        yield from self._fired(key, state, fired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state = self._state()
        if state["deadline"] is not None and _next_milli(state["deadline"]) <= expiredTimerInfo.getExpiryTimeInMs():
            yield from self._fired(key, state, rise_flush(state))

    def close(self) -> None:
        pass


def rise_alerts_stream(readings: DataFrame, horizon_seconds: int = 10) -> DataFrame:
    """Rise alerts on a stream: per-sensor state and timers on the arrival clock."""
    from pyspark.sql import functions as F

    ship_library(readings.sparkSession)
    rows = readings.where(F.col("temperature").isNotNull()).select(
        "sensor_id", "seq", "temperature", "ingest_time", F.unix_micros("ingest_time").alias("clock_us"))
    fired = rows.withWatermark("ingest_time", "0 seconds").groupBy("sensor_id").transformWithStateInPandas(
        RiseAlertProcessor(horizon_seconds * 1_000_000), "sensor_id string, fired_us long, temperature double",
        "Append", "EventTime")
    return fired.select("sensor_id", F.timestamp_micros("fired_us").alias("fired_at"), "temperature")


# ---------------------------------------------------------------- count windows

class CountWindowProcessor(StatefulProcessor):
    """Count windows per key: at every ``slide``-th row, sum and count of the last ``size`` values.

    State is the row count and the last ``size`` values, so it stays bounded
    whatever the key's volume.
    """

    def __init__(self, size: int, slide: int, key: str, order: str, value: str):
        self.size, self.slide, self.key, self.order, self.value = size, slide, key, order, value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("window", StructType([
            StructField("n", LongType()), StructField("values", BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _sorted_rows(rows, self.order)
        if batch.empty:
            return
        n, values = (self.state.get()[0], pickle.loads(self.state.get()[1])) if self.state.exists() else (0, [])
        out = []
        for seq, v in zip(batch[self.order].to_numpy(), batch[self.value].to_numpy()):
            n += 1
            values = (values + [_clean(v)])[-self.size:]
            if n % self.slide == 0:
                present = [x for x in values if x is not None]
                out.append((key[0], n, int(seq), len(values), float(sum(present)) if present else None, len(present)))
        self.state.update((n, pickle.dumps(values)))
        if out:
            yield pd.DataFrame.from_records(out, columns=["sensor_id", "n", "seq", "rows_in_window", "temp_sum",
                                                          "temp_count"])

    def close(self) -> None:
        pass


COUNT_WINDOW_OUTPUT = StructType([
    StructField("sensor_id", StringType()), StructField("n", LongType()), StructField("seq", LongType()),
    StructField("rows_in_window", LongType()), StructField("temp_sum", DoubleType()),
    StructField("temp_count", LongType())])


def count_window_stream(readings: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """Sliding (or, with slide = size, tumbling) count windows per sensor on a stream."""
    ship_library(readings.sparkSession)
    return readings.select("sensor_id", "seq", "temperature").groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=CountWindowProcessor(size, slide, "sensor_id", "seq", "temperature"),
        outputStructType=COUNT_WINDOW_OUTPUT, outputMode="Append", timeMode="None")


# ---------------------------------------------------------------- delayed timer

class DelayedTimerProcessor(StatefulProcessor):
    """Emits each reading's id length and, ``delay`` after each arrival, a timer row."""

    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending", StructType([StructField("milli", LongType())]),
                                          StructType([StructField("times", BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            due: dict[int, set[int]] = {}
            for clock in batch["clock_us"].tolist():
                due.setdefault(_next_milli(clock + self.delay), set()).add(clock + self.delay)
            for milli, times in due.items():
                if self.pending.containsKey((milli,)):
                    times |= pickle.loads(self.pending.getValue((milli,))[0])
                self.pending.updateValue((milli,), (pickle.dumps(times),))
                self.handle.registerTimer(milli)
            yield pd.DataFrame({"kind": "row", "sensor_id": key[0], "seq": batch["seq"].astype("Int64"),
                                "id_length": batch["id_length"].astype("Int64"), "fire_us": pd.array([None] * len(batch), "Int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        milli = (expiredTimerInfo.getExpiryTimeInMs(),)
        if self.pending.containsKey(milli):
            times = sorted(pickle.loads(self.pending.getValue(milli)[0]))
            self.pending.removeKey(milli)
            none = pd.array([None] * len(times), "Int64")
            yield pd.DataFrame({"kind": "timer", "sensor_id": key[0], "seq": none, "id_length": none, "fire_us": times})

    def close(self) -> None:
        pass


def delayed_timer_stream(readings: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Row and timer events of the delayed timer on a stream (one timer per arrival time)."""
    from pyspark.sql import functions as F

    from eddyline.functions.text import utf16_length

    rows = readings.select("sensor_id", "seq", "ingest_time", F.unix_micros("ingest_time").alias("clock_us"),
                           utf16_length("sensor_id").alias("id_length"))
    ship_library(readings.sparkSession)
    out = rows.withWatermark("ingest_time", "0 seconds").groupBy("sensor_id").transformWithStateInPandas(
        DelayedTimerProcessor(delay_seconds * 1_000_000),
        "kind string, sensor_id string, seq long, id_length long, fire_us long", "Append", "EventTime")
    return out.select("kind", "sensor_id", "seq", F.col("id_length").cast("int").alias("id_length"),
                      F.timestamp_micros("fire_us").alias("fire_at"))


# ---------------------------------------------------------------- quiet bursts

BURST_COLUMNS = ["sensor_id", "first_us", "last_us", "readings"]


def join_bursts(bursts: pd.DataFrame, quiet: int) -> pd.DataFrame:
    """Bursts of the same sensor as one where the later begins at most ``quiet`` after the earlier ends; ordered by start."""
    sensor = pd.Series(pd.factorize(bursts["sensor_id"], use_na_sentinel=False)[0], bursts.index)
    bursts = bursts.assign(sensor=sensor).sort_values(["sensor", "first_us"], ignore_index=True)
    ended = bursts.groupby("sensor")["last_us"].cummax().shift(fill_value=0)
    opens = (bursts["sensor"] != bursts["sensor"].shift()) | (bursts["first_us"] > ended + quiet)
    joined = bursts.groupby(opens.cumsum()).agg({"first_us": "min", "last_us": "max", "readings": "sum"})
    return joined.assign(sensor_id=bursts["sensor_id"][opens].to_numpy())[BURST_COLUMNS]


def burst_parts(readings: DataFrame, quiet: int) -> DataFrame:
    """The readings joined to bursts as far as each task can tell from the rows it reads, so that few rows are left of a busy sensor."""
    from pyspark.sql import functions as F

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield join_bursts(batch, quiet)

    clock = F.unix_micros("ingest_time")
    single = readings.where("ingest_time IS NOT NULL").select(
        "sensor_id", clock.alias("first_us"), clock.alias("last_us"), F.lit(1).cast("long").alias("readings"))
    return single.mapInPandas(joined, "sensor_id string, first_us long, last_us long, readings long")


def join_sensor_bursts(bursts: np.ndarray, quiet: int) -> np.ndarray:
    """``join_bursts`` for the rows (first, last, readings) of one sensor, without the fixed cost of pandas, which most sensors would not repay."""
    bursts = bursts[np.argsort(bursts[:, 0], kind="stable")]
    ended = np.maximum.accumulate(bursts[:, 1])
    opens = np.flatnonzero(np.concatenate([[True], bursts[1:, 0] > ended[:-1] + quiet]))
    return np.stack([bursts[opens, 0], np.maximum.reduceat(bursts[:, 1], opens), np.add.reduceat(bursts[:, 2], opens)], axis=1)


class QuietBurstProcessor(StatefulProcessor):
    """Joins parts of bursts per sensor; a timer emits a burst once its sensor has been quiet.

    Holds the bursts of a micro-batch, not its readings.
    """

    def __init__(self, quiet: int):
        self.quiet = quiet

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.burst = handle.getValueState("burst", StructType([
            StructField("first", LongType()), StructField("last", LongType()), StructField("n", LongType())]))

    def _ended(self, key, bursts: np.ndarray) -> pd.DataFrame:
        first, last, readings = bursts.T
        return pd.DataFrame({"sensor_id": [key[0]] * len(bursts), "first_us": first, "last_us": last,
                             "fired_us": last + self.quiet, "readings": readings})

    def _open(self) -> np.ndarray:
        """The burst that is not over yet, or no row."""
        burst = self.burst.get()
        return np.array([] if burst is None else burst, np.int64).reshape(-1, 3)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bursts = self._open()
        for part in rows:
            if len(part):
                new = np.stack([part[c].to_numpy(np.int64) for c in BURST_COLUMNS[1:]], axis=1)
                bursts = join_sensor_bursts(np.concatenate([bursts, new]), self.quiet)
        last = tuple(bursts[-1].tolist())
        self.burst.update(last)
        self.handle.registerTimer(_next_milli(last[1] + self.quiet))
        if len(bursts) > 1:
            yield self._ended(key, bursts[:-1])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        burst = self._open()
        if len(burst) and _next_milli(int(burst[0, 1]) + self.quiet) <= expiredTimerInfo.getExpiryTimeInMs():
            self.burst.clear()
            yield self._ended(key, burst)

    def close(self) -> None:
        pass


def quiet_bursts_stream(readings: DataFrame, quiet_seconds: int = 60) -> DataFrame:
    """Bursts of readings per sensor, each emitted when no reading has followed for ``quiet_seconds``.

    A reading behind the watermark is dropped, unless it arrives in one burst with a reading that is not.
    """
    from pyspark.sql import functions as F

    ship_library(readings.sparkSession)
    quiet = quiet_seconds * 1_000_000
    parts = burst_parts(readings, quiet).withColumn("ingest_time", F.timestamp_micros("last_us"))
    out = parts.withWatermark("ingest_time", "0 seconds").groupBy("sensor_id").transformWithStateInPandas(
        QuietBurstProcessor(quiet),
        "sensor_id string, first_us long, last_us long, fired_us long, readings long", "Append", "EventTime")
    return out.select("sensor_id", F.timestamp_micros("first_us").alias("burst_start"),
                      F.timestamp_micros("last_us").alias("burst_end"),
                      F.timestamp_micros("fired_us").alias("fired_at"), "readings")


# ---------------------------------------------------------------- row frames in event-time order

class OverRowsProcessor(StatefulProcessor):
    """Count and mean over each reading and the ``preceding`` readings before it, in event-time order.

    Rows wait in a map state keyed by event time until the watermark passes
    that time; the timer of each time then releases its rows in seq order, and
    the last ``preceding`` released values form the frame of the next row.
    Only the rows still inside the watermark delay are held, each read once.
    A row behind the watermark on arrival is dropped by the stream, so the
    delay must cover the feed's lateness.
    """

    def __init__(self, preceding: int = 2):
        self.preceding = preceding

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", StructType([StructField("ts", LongType())]),
                                          StructType([StructField("rows", BinaryType())]))
        self.tail = handle.getValueState("tail", StructType([StructField("b", BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[int, list] = {}
        for pdf in rows:
            for ts, seq, t in zip(pdf["ts"].to_numpy(), pdf["seq"].to_numpy(), pdf["temperature"].to_numpy()):
                arrived.setdefault(int(ts), []).append((int(seq), _clean(t)))
        for ts, new in arrived.items():
            held = pickle.loads(self.waiting.getValue((ts,))[0]) if self.waiting.containsKey((ts,)) else []
            if not held:
                self.handle.registerTimer(ts * 1000)
            self.waiting.updateValue((ts,), (pickle.dumps(held + new),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ts = expiredTimerInfo.getExpiryTimeInMs() // 1000
        if not self.waiting.containsKey((ts,)):
            return
        due = sorted(pickle.loads(self.waiting.getValue((ts,))[0]))
        self.waiting.removeKey((ts,))
        tail = pickle.loads(self.tail.get()[0]) if self.tail.exists() else []
        out = []
        for seq, t in due:
            frame = (tail + [t])[-(self.preceding + 1):]
            present = [x for x in frame if x is not None]
            out.append((seq, key[0], ts, len(frame), sum(present) / len(present) if present else None))
            tail = frame[-self.preceding:] if self.preceding else []
        self.tail.update((pickle.dumps(tail),))
        yield pd.DataFrame.from_records(out, columns=["seq", "sensor_id", "ts", "cnt", "avg_temp"])

    def close(self) -> None:
        pass


def over_rows_stream(readings: DataFrame, preceding: int = 2, delay: str = "5 days") -> DataFrame:
    """Row-frame count and mean per sensor, each row emitted once the watermark passes it."""
    from pyspark.sql import functions as F

    ship_library(readings.sparkSession)
    timed = readings.select("sensor_id", "seq", "ts", "temperature", F.timestamp_seconds("ts").alias("rt")) \
        .withWatermark("rt", delay)
    schema = StructType([StructField("seq", LongType()), StructField("sensor_id", StringType()),
                         StructField("ts", LongType()), StructField("cnt", LongType()),
                         StructField("avg_temp", DoubleType())])
    out = timed.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=OverRowsProcessor(preceding), outputStructType=schema,
        outputMode="Append", timeMode="EventTime")
    return out.select("seq", "sensor_id", F.timestamp_seconds("ts").alias("rt"), "cnt", "avg_temp")
