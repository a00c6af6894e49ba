"""Caller-supplied logic where no built-in expression can say it.

Python runs over Arrow batches (pandas), never row by row through the
JVM, and always inside Spark tasks:

* :func:`map_rows` - a vectorised scalar function or predicate.
* :func:`flat_map_rows` - zero or more output rows per input row.
* :func:`keyed_reduce` - an associative reduce per key in time order,
  emitting the accumulator after every row; keys are cut into time buckets
  so a hot key is reduced by many tasks.
* :func:`window_aggregate` - create / add / merge / result per key and
  window, with partial accumulators built before the shuffle.
* :func:`window_apply` - a function over all rows of a key's window.
* :func:`keyed_process` / :func:`co_process` - a per-key handler with its
  own state and event-time timers over time-ordered rows of one or two
  inputs, run as a checkpointed stream so state stays bounded.
"""

from __future__ import annotations

import pickle
from functools import reduce
from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from eventide.operators import scan
from eventide.streaming import jobs
from eventide.streaming.replay import Fold
from eventide.streaming.runner import StreamFolders


def map_rows(fn: Callable[..., pd.Series], return_type) -> Callable[..., Column]:
    """Wrap ``fn(*series) -> series`` as a vectorised column function usable
    in ``select`` and ``where``."""
    return F.pandas_udf(fn, returnType=return_type)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply ``fn`` to batches of rows; it returns any number of rows per input row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def keyed_reduce(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value_cols: Sequence[str],
                 reduce_fn: Callable[[tuple, tuple], tuple], acc_schema: str,
                 target_rows: int = 1_000_000) -> DataFrame:
    """Fold each key's rows in ``(ts, seq)`` order with an associative
    ``reduce_fn(acc, row) -> acc`` over the ``value_cols`` tuple and emit
    the accumulator after every row: ``keys, ts, seq`` and the accumulator
    fields of ``acc_schema``.

    Each ``(key, time bucket)`` is folded by one task, the buckets' totals
    are folded per key in bucket order (a small table), and every row's
    accumulator is the carry-in reduced with its local accumulator, which
    equals the sequential fold because the reduce is associative.
    """
    keys = list(keys)
    acc_fields = [f.name for f in T.StructType.fromDDL(acc_schema).fields]
    bucket = scan.bucket_column(scan.auto_time_bucket(df, keys, ts, target_rows))
    rows = df.select(*keys, ts, seq, *value_cols, bucket.alias("_bucket"))
    key_types = {k: dict(df.dtypes)[k] for k in keys}
    local_schema = ", ".join([*(f"{k} {key_types[k]}" for k in keys), f"{ts} timestamp",
                              f"{seq} bigint", "_bucket bigint", acc_schema])

    def fold_local(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([ts, seq])
        acc, out = None, []
        for row in pdf[list(value_cols)].itertuples(index=False, name=None):
            acc = row if acc is None else reduce_fn(acc, row)
            out.append(acc)
        res = pdf[[*keys, ts, seq, "_bucket"]].reset_index(drop=True)
        return pd.concat([res, pd.DataFrame(out, columns=acc_fields)], axis=1)

    local = rows.groupBy(*keys, "_bucket").applyInPandas(fold_local, local_schema)
    totals_schema = ", ".join([*(f"{k} {key_types[k]}" for k in keys), "_bucket bigint",
                               "_carry binary"])

    def bucket_totals(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([ts, seq])
        acc = None
        for row in pdf[acc_fields].itertuples(index=False, name=None):
            acc = row
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] for k in keys},
                             "_bucket": [pdf["_bucket"].iloc[0]], "_carry": [pickle.dumps(acc)]})

    totals = local.groupBy(*keys, "_bucket").applyInPandas(bucket_totals, totals_schema)

    def carry_in(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket")
        acc, carries = None, []
        for blob in pdf["_carry"]:
            carries.append(None if acc is None else pickle.dumps(acc))
            total = pickle.loads(blob)
            acc = total if acc is None else reduce_fn(acc, total)
        out = pdf[[*keys, "_bucket"]].reset_index(drop=True)
        out["_carry"] = carries
        return out

    carried = totals.groupBy(*keys).applyInPandas(carry_in, totals_schema)

    def apply_carry(pdf: pd.DataFrame) -> pd.DataFrame:
        blob = pdf["_carry"].iloc[0]
        res = pdf[[*keys, ts, seq]].reset_index(drop=True)
        if blob is None:
            return pd.concat([res, pdf[acc_fields].reset_index(drop=True)], axis=1)
        carry = pickle.loads(blob)
        accs = [reduce_fn(carry, row) for row in pdf[acc_fields].itertuples(index=False, name=None)]
        return pd.concat([res, pd.DataFrame(accs, columns=acc_fields)], axis=1)

    out_schema = ", ".join([*(f"{k} {key_types[k]}" for k in keys), f"{ts} timestamp",
                            f"{seq} bigint", acc_schema])
    joined = local.join(carried, on=[*keys, "_bucket"], how="left")
    return joined.groupBy(*keys, "_bucket").applyInPandas(apply_carry, out_schema)


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                     create: Callable[[], object], add: Callable[[object, tuple], object],
                     merge: Callable[[object, object], object], result: Callable[[object], object],
                     value_cols: Sequence[str], result_type: str,
                     max_groups_in_memory: int = 100_000) -> DataFrame:
    """Aggregate each key's tumbling window with an accumulator.

    Every task first folds its own rows into one accumulator per key and
    window (``create``, ``add``); only those partial accumulators are
    shuffled and combined with ``merge``, and ``result`` finishes them, for
    many windows in each Python call.
    Returns ``keys, window_start, window_end, result``.
    """
    keys = list(keys)
    key_schema = "".join(f"{k} {dict(df.dtypes)[k]}, " for k in keys) + "_start bigint, _end bigint"
    group_cols = [*keys, "_start", "_end"]
    win = F.window(F.col(ts), size)
    # window bounds as microseconds, which Python groups by faster than by timestamps
    rows = df.select(*keys, win.alias("_window"), *value_cols).select(
        *keys, F.unix_micros("_window.start").alias("_start"), F.unix_micros("_window.end").alias("_end"),
        *value_cols)

    def emit(accs: dict) -> pd.DataFrame:
        return pd.DataFrame([(*gk, pickle.dumps(acc)) for gk, acc in accs.items()],
                            columns=[*group_cols, "_acc"])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # one accumulator per group seen by this task; flushed when the task
        # has seen many groups, so memory stays bounded (merge is associative)
        accs = {}
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                gk, values = row[:len(group_cols)], row[len(group_cols):]
                acc = accs.get(gk)
                accs[gk] = add(create() if acc is None else acc, values)
            if len(accs) >= max_groups_in_memory:
                yield emit(accs)
                accs = {}
        if accs:
            yield emit(accs)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [result(reduce(merge, map(pickle.loads, parts))) for parts in pdf.pop("_accs")]
            yield pdf.assign(result=pd.Series(results, dtype=object).infer_objects())

    partial = rows.mapInPandas(partials, f"{key_schema}, _acc binary")
    gathered = partial.groupBy(*group_cols).agg(F.collect_list("_acc").alias("_accs"))
    return gathered.mapInPandas(finish, f"{key_schema}, result {result_type}").select(
        *keys, F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros("_end").alias("window_end"), "result")


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                 fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame | list[tuple]],
                 schema: str) -> DataFrame:
    """Run ``fn(key, window_start, window_end, rows)`` over all rows of each
    key's tumbling window, in time order.  It returns a DataFrame, or a list of
    tuples in the order of ``schema``, which takes less time where windows are
    small.  The window's rows are held together, which is what such a function
    asks for; prefer :func:`window_aggregate` when an accumulator can say it."""
    group_cols = [*keys, "window_start", "window_end"]
    win = F.window(F.col(ts), size)
    rows = df.withColumn("_window", win).withColumns(
        {"window_start": F.col("_window.start"), "window_end": F.col("_window.end")}).drop("_window")
    # sorted by window, so that Python gets many windows at once and cuts them apart
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*group_cols).orderBy(ts)))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[tuple, pd.DataFrame]]]:
        # the last window of a batch may go on in the next one
        group, held = None, []
        for pdf in batches:
            starts = np.flatnonzero(pdf.pop("_place") == 1)
            groups = list(zip(*(pdf[c].iloc[starts] for c in group_cols)))
            edges = [*starts.tolist(), len(pdf)]
            if edges[0]:
                held.append(pdf.iloc[:edges[0]])
            if groups:
                done = [(group, pd.concat(held))] if held else []
                yield done + [(g, pdf.iloc[a:b]) for g, a, b in zip(groups[:-1], edges, edges[1:])]
                group, held = groups[-1], [pdf.iloc[edges[-2]:]]
        if held:
            yield [(group, pd.concat(held))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in windows(batches):
            frames, tuples = [], []
            for (*key, start, end), part in found:
                part.index = pd.RangeIndex(len(part))
                out = fn(tuple(key), start, end, part)
                if isinstance(out, pd.DataFrame):
                    frames.append(out)
                else:
                    tuples.extend(out)
            if tuples:
                yield pd.DataFrame(tuples, dtype=object).infer_objects()
            frames = [frame for frame in frames if len(frame)]
            if frames:
                yield pd.concat(frames, ignore_index=True)

    return placed.mapInPandas(run, schema)


def keyed_process(spark: SparkSession, events: DataFrame | Sequence[DataFrame], folders: StreamFolders,
                  keys: Sequence[str], fold: Fold, payload_cols: Sequence[str],
                  out_schema: str, delay: str = "10 minutes") -> DataFrame:
    """Run a per-key handler (a :class:`~eventide.streaming.replay.Fold`
    with its own state and scheduled events) over rows in ``(ts, kind,
    seq)`` order.  ``events`` is a stream of rows with ``ts``, ``kind`` and
    ``seq``; it is run as a checkpointed job, so a key's rows are handled
    incrementally with bounded state instead of being gathered in one
    task."""
    return jobs.keyed_replay(spark, events, folders, list(keys), fold, payload_cols,
                             out_schema, delay)


def co_process(spark: SparkSession, first: DataFrame, second: DataFrame, folders: StreamFolders,
               keys: Sequence[str], fold: Fold, payload_cols: Sequence[str], out_schema: str,
               delay: str = "10 minutes") -> DataFrame:
    """Run one handler over two keyed inputs sharing per-key state and
    timers: the inputs (streams with ``ts, kind, seq``; ``kind`` tells them
    apart and orders rows at one instant) are processed as one, at the pace of
    the slower one."""
    return keyed_process(spark, [first, second], folders, keys, fold, payload_cols, out_schema, delay)


def with_processing_time(df: DataFrame, column: str = "processing_ts") -> DataFrame:
    """Stamp every row with the wall-clock time at which it is processed,
    for processing-time windows."""
    return df.withColumn(column, F.current_timestamp())
