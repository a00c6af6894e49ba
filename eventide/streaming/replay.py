"""Ordered per-key replay for stateful stream operators.

Spark hands a stateful operator each key's new rows in arrival chunks, not
in event-time order.  :class:`OrderedReplay` buffers them in list state and
releases them in ``(ts, kind, seq)`` order once the watermark has passed
them, feeding each to a small per-key *fold*.  A fold keeps its own state
(a dict saved as JSON) and may schedule future events (a close, a deadline)
that are released in order with the rows; a timer due at ``T`` sorts before
rows stamped ``T`` by giving it a smaller ``kind``.  The result does not
depend on how the input was cut into micro-batches as long as rows are at
most the watermark delay out of order.

The buffer holds chunks: one JSON list of ``[ts_us, kind, seq, payload]``
rows per arrival batch (one state entry per chunk, not per row).  Only
rows inside the watermark delay are buffered, so state per key is bounded
by the key's rate times the delay.
"""

from __future__ import annotations

import heapq
import json
from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.streaming.runner import END_FLAG

BUFFER_SCHEMA = "chunk string"
FOLD_SCHEMA = "json string"


def _to_micros(s: pd.Series) -> np.ndarray:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype("int64").to_numpy()
    return s.astype("int64").to_numpy()


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if f != f else f
    if isinstance(v, pd.Timestamp):
        return int(v.value // 1000)
    return v


class Fold:
    """Per-key logic over events in order.  Subclasses set ``columns`` (the
    output columns, timestamps given as epoch microseconds and listed in
    ``time_columns``) and implement ``on_event``."""

    columns: Sequence[str] = ()
    time_columns: Sequence[str] = ()

    def initial(self) -> dict:
        return {}

    def on_event(self, key, state: dict, event: dict, emit: Callable, schedule: Callable) -> None:
        raise NotImplementedError


class OrderedReplay(StatefulProcessor):
    """Release each key's buffered events in order as the watermark passes."""

    def __init__(self, fold: Fold, ts_col: str, kind_col: str, seq_col: str,
                 payload_cols: Sequence[str]):
        self.fold = fold
        self.ts_col, self.kind_col, self.seq_col = ts_col, kind_col, seq_col
        self.payload_cols = list(payload_cols)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", BUFFER_SCHEMA)
        self.state = handle.getValueState("fold", FOLD_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        earliest = None
        for pdf in rows:
            if END_FLAG in pdf.columns:
                pdf = pdf[~pdf[END_FLAG].fillna(False).astype(bool)]
            # end-of-input rows carry only a time; they move the watermark
            pdf = pdf[pdf[self.kind_col].notna()]
            if pdf.empty:
                continue
            ts = _to_micros(pdf[self.ts_col])
            kinds = pdf[self.kind_col].astype("int64").to_numpy()
            seqs = pdf[self.seq_col].fillna(-1).astype("int64").to_numpy()
            payload = pdf[self.payload_cols]
            records = [[int(ts[i]), int(kinds[i]), int(seqs[i]), [_plain(v) for v in row]]
                       for i, row in enumerate(payload.itertuples(index=False, name=None))]
            self.buffer.appendValue((json.dumps(records),))
            low = int(ts.min())
            earliest = low if earliest is None else min(earliest, low)
        if earliest is not None:
            self.handle.registerTimer(earliest // 1000)
        out = self._release(key, timerValues.getCurrentWatermarkInMs())
        if out is not None:
            yield out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        out = self._release(key, timerValues.getCurrentWatermarkInMs())
        if out is not None:
            yield out

    def _release(self, key, watermark_ms: int):
        if watermark_ms is None or watermark_ms < 0:
            return None
        limit_us = watermark_ms * 1000 + 999
        chunks = list(self.buffer.get()) if self.buffer.exists() else []
        pending = [r for chunk in chunks for r in json.loads(chunk[0])]
        ready = [(r[0], r[1], r[2], json.dumps(r[3])) for r in pending if r[0] <= limit_us]
        if not ready:
            return None
        rest = [r for r in pending if r[0] > limit_us]
        heapq.heapify(ready)
        state = json.loads(self.state.get()[0]) if self.state.exists() else self.fold.initial()
        emitted = []
        names = self.payload_cols

        def schedule(ts_us: int, kind: int, payload: dict) -> None:
            values = [payload.get(n) for n in names]
            if ts_us <= limit_us:
                heapq.heappush(ready, (int(ts_us), int(kind), -1, json.dumps(values)))
            else:
                rest.append([int(ts_us), int(kind), -1, values])
                self.handle.registerTimer(int(ts_us) // 1000)

        key_value = key[0] if isinstance(key, tuple) and len(key) == 1 else key
        while ready:
            ts_us, kind, seq, body = heapq.heappop(ready)
            event = dict(zip(names, json.loads(body)))
            event.update({"_ts": ts_us, "_kind": kind, "_seq": None if seq < 0 else seq})
            self.fold.on_event(key_value, state, event, emitted.append, schedule)
        self.state.update((json.dumps(state),))
        if rest:
            self.buffer.put([(json.dumps(rest),)])
            self.handle.registerTimer(min(r[0] for r in rest) // 1000)
        else:
            self.buffer.clear()
        if not emitted:
            return None
        frame = pd.DataFrame(emitted, columns=list(self.fold.columns))
        for c in self.fold.time_columns:
            frame[c] = pd.to_datetime(frame[c], unit="us", utc=True)
        return frame

    def close(self) -> None:
        pass


class RunningExtremes(Fold):
    """Per reading, the key's lowest and highest value so far."""
    columns = ("seq", "sensor_id", "ts", "min_temperature", "max_temperature")
    time_columns = ("ts",)

    def on_event(self, key, state, event, emit, schedule):
        t = event["temperature"]
        state["min"] = t if state.get("min") is None else min(state["min"], t)
        state["max"] = t if state.get("max") is None else max(state["max"], t)
        emit((event["_seq"], key, event["_ts"], state["min"], state["max"]))


class RisingAlert(Fold):
    """A rise arms a deadline ``hold`` later unless one is recorded, a fall
    clears it; a due deadline fires (once) before rows at or after it."""
    columns = ("sensor_id", "alert_ts", "armed_seq")
    time_columns = ("alert_ts",)
    TICK, READING = 0, 1

    def __init__(self, hold_us: int):
        self.hold_us = hold_us

    def on_event(self, key, state, event, emit, schedule):
        deadline = state.get("deadline")
        if deadline is not None and not state.get("fired") and deadline <= event["_ts"]:
            emit((key, deadline, state["armed_seq"]))
            state["fired"] = True
        if event["_kind"] == self.TICK:
            return
        t, prev = event["temperature"], state.get("prev")
        if prev is not None and t > prev and state.get("deadline") is None:
            state.update(deadline=event["_ts"] + self.hold_us, armed_seq=event["_seq"], fired=False)
            schedule(state["deadline"], self.TICK, {})
        elif prev is not None and t < prev:
            state.update(deadline=None, armed_seq=None, fired=False)
        state["prev"] = t


class FailedLogins(Fold):
    """``steps`` adjacent failures of one user within ``span``."""
    columns = ("user_id", "first_seq", "first_ts", "last_ts", "ip1", "ip2", "ip3")
    time_columns = ("first_ts", "last_ts")

    def __init__(self, span_us: int, steps: int = 3):
        self.span_us, self.steps = span_us, steps

    def on_event(self, key, state, event, emit, schedule):
        recent = state.get("recent", []) + [[event["_seq"], event["_ts"], event["event_type"],
                                             event["ip"]]]
        recent = recent[-self.steps:]
        if (len(recent) == self.steps and all(r[2] == "fail" for r in recent)
                and recent[-1][1] - recent[0][1] < self.span_us):
            emit((key, recent[0][0], recent[0][1], recent[-1][1], *[r[3] for r in recent]))
        state["recent"] = recent[-(self.steps - 1):]


class Gate(Fold):
    """Controls open the key's gate and schedule a close; readings pass
    while it is open.  Closes sort before opens, opens before readings."""
    columns = ("seq", "sensor_id", "ts", "temperature")
    time_columns = ("ts",)
    CLOSE, OPEN, READING = 0, 1, 2

    def on_event(self, key, state, event, emit, schedule):
        kind = event["_kind"]
        if kind == self.OPEN:
            state["open"] = True
            schedule(event["_ts"] + int(event["duration_ms"]) * 1000, self.CLOSE, {})
        elif kind == self.CLOSE:
            state["open"] = False
        elif state.get("open"):
            emit((event["_seq"], key, event["_ts"], event["temperature"]))


class LatestLevel(Fold):
    """Control rows set a shared level; readings alert while it is ``alert_level``."""
    columns = ("seq", "sensor_id", "ts", "temperature")
    time_columns = ("ts",)
    CONTROL, READING = 0, 1

    def __init__(self, default: str, alert_level: str):
        self.default, self.alert_level = default, alert_level

    def on_event(self, key, state, event, emit, schedule):
        if event["_kind"] == self.CONTROL:
            state["level"] = event["level"]
        elif state.get("level", self.default) == self.alert_level:
            emit((event["_seq"], event["sensor_id"], event["_ts"], event["temperature"]))


class PaymentTimeout(Fold):
    """Each distinct create waits ``within`` for a pay of the same order;
    the deadline sorts before a pay at the same instant (too late)."""
    columns = ("order_id", "user_id", "created_ts", "timeout_ts")
    time_columns = ("created_ts", "timeout_ts")
    DEADLINE, CREATE, PAY = 0, 1, 2

    def __init__(self, within_us: int):
        self.within_us = within_us

    def on_event(self, key, state, event, emit, schedule):
        kind = event["_kind"]
        pending = state.setdefault("pending", {})
        if kind == self.CREATE:
            ident = f'{event["user_id"]}\x00{event["_ts"]}'
            seen = state.setdefault("seen", [])
            if ident in seen:
                return
            seen.append(ident)
            pending[ident] = [event["user_id"], event["_ts"], False]
            schedule(event["_ts"] + self.within_us, self.DEADLINE, {"user_id": ident})
        elif kind == self.PAY:
            for entry in pending.values():
                if entry[1] <= event["_ts"] < entry[1] + self.within_us:
                    entry[2] = True
        else:
            entry = pending.pop(event["user_id"], None)
            if entry is not None and not entry[2]:
                emit((key, entry[0], entry[1], entry[1] + self.within_us))


class ArrivalCounter(StatefulProcessor):
    """Per key and window, count kept rows in arrival (``seq``) order and
    emit the count after every absorbed late row (``status`` 2); on-time
    rows (``status`` 1) only count.  Needs no timers, so late rows are
    never dropped by the engine."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frames = [pdf for pdf in rows if not pdf.empty]
        if not frames:
            return
        batch = pd.concat(frames).sort_values("seq")
        total = self.total.get()[0] if self.total.exists() else 0
        out = []
        for status in batch["status"].tolist():
            total += 1
            if status == 2:
                out.append((key[0], key[1], total, total > 1))
        self.total.update((total,))
        if out:
            frame = pd.DataFrame(out, columns=["key", "window_start", "rows", "is_update"])
            frame["window_start"] = pd.to_datetime(frame["window_start"], utc=True)
            yield frame

    def close(self) -> None:
        pass
