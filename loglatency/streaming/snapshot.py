"""Live host snapshot: every second, each host seen in the last ten seconds
with its request count and exact integer mean elapsed time.

Spark's window aggregation only emits when data arrives, and hosts never
leave its state by themselves.  This job keeps, per host, one bucket per
arrival second (count and exact sum) in ``applyInPandasWithState`` state with
a processing-time timeout, so it wakes up every tick even without new
records, reports the trailing window for every second since its previous
report, and drops a host once it has been idle for a whole window.

The clock is injectable: production uses the batch's processing time;
tests and replays pass a fixed or simulated clock.  Records that come after
their second was reported make the job report it again, so a replay over any
number of batches ends with the same rows; the latest batch's row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglatency.operators.windows import DEFAULT_WINDOW_SECONDS
from loglatency.streaming.runner import (
    AVAILABLE_NOW,
    batch_folder_sink,
    latest_rows,
    prepare_output,
    read_batches,
    start_stream,
)

SNAPSHOT_SCHEMA = "as_of BIGINT, host STRING, n_requests BIGINT, avg_elapsed BIGINT"
STATE_SCHEMA = "seconds ARRAY<BIGINT>, counts ARRAY<BIGINT>, sums ARRAY<DECIMAL(38,0)>, last_emitted BIGINT"


def snapshot_state_function(
    clock: Callable[[GroupState], int] | None = None,
    length: int = DEFAULT_WINDOW_SECONDS,
    tick_ms: int = 1000,
    delay: int = 0,
    corrected: int = 0,
) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The per-host state function.

    ``clock(state)`` returns the latest epoch second that has ended; by default
    the one before the batch's processing time, less ``delay`` seconds for records
    that are still on their way.  Input frames carry per-second partial sums: ``second``,
    ``n`` and ``total`` (see :func:`per_second_combiner`).  Seconds up to
    ``corrected`` before the clock's are reported again when late records change
    them, and sums are kept for as long.
    """
    if clock is None:
        def clock(state: GroupState) -> int:
            return state.getCurrentProcessingTimeMs() // 1000 - 1 - delay

    # Everything the Python workers run is defined in here, so it travels
    # with the function itself and executors need not import this package.
    def trunc_div(total: int, count: int) -> int:
        q = abs(total) // count
        return q if total >= 0 else -q

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        host = key[0]
        buckets: dict[int, list] = {}
        last_emitted = None
        if state.exists:
            seconds, counts, sums, last_emitted = state.get
            for s, n, t in zip(seconds, counts, sums):
                buckets[int(s)] = [int(n), int(t)]
        changed = set()
        for frame in frames:
            for sec, n, total in zip(frame["second"].tolist(), frame["n"].tolist(), frame["total"].tolist()):
                b = buckets.setdefault(int(sec), [0, 0])
                b[0] += int(n)
                b[1] += int(total)
                changed.add(int(sec))
        now = int(clock(state))
        oldest = now - corrected
        first = oldest if last_emitted is None else int(last_emitted) + 1
        # Every second since the previous report, and every changed one, at which some bucket is in the window.
        due = {a for b in buckets for a in range(max(b, first), min(b + length - 1, now) + 1)}
        due |= {a for b in changed for a in range(max(b, oldest), min(b + length - 1, now) + 1)}
        rows = []
        for as_of in sorted(due):
            held = [buckets[sec] for sec in range(as_of - length + 1, as_of + 1) if sec in buckets]
            n, t = sum(b[0] for b in held), sum(b[1] for b in held)
            rows.append((as_of, host, n, trunc_div(t, n)))
        # Buckets that can no longer fall in a window ending at or after the oldest second.
        buckets = {sec: b for sec, b in buckets.items() if sec > oldest - length}
        if buckets:
            ordered = sorted(buckets)
            state.update((
                ordered,
                [buckets[s][0] for s in ordered],
                [Decimal(buckets[s][1]) for s in ordered],
                now if last_emitted is None else max(now, int(last_emitted)),
            ))
            state.setTimeoutDuration(tick_ms)
        else:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=["as_of", "host", "n_requests", "avg_elapsed"])

    return step


PARTIAL_SCHEMA = "host STRING, second BIGINT, n BIGINT, total DECIMAL(38,0)"


def per_second_combiner() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function summing each partition's records per
    (host, second), with exact Python-integer sums, before the shuffle by host."""

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if frame.empty:
                continue
            grouped = frame.assign(elapsed=frame["elapsed"].astype(object)).groupby(
                ["host", "second"], dropna=False, sort=False)["elapsed"]
            out = grouped.agg(["count", "sum"]).reset_index()
            yield pd.DataFrame({
                "host": out["host"],
                "second": out["second"].astype("int64"),
                "n": out["count"].astype("int64"),
                "total": [Decimal(int(v)) for v in out["sum"]],
            })

    return combine


def snapshot_stream(timings: DataFrame, ts_col: str = "arrival_ts", clock=None,
                    length: int = DEFAULT_WINDOW_SECONDS, delay: int = 0, corrected: int = 0) -> DataFrame:
    """Streaming snapshot rows ``as_of, host, n_requests, avg_elapsed``.

    A second is reported ``delay`` seconds after it has ended, and again when
    records reach it up to ``corrected`` seconds later.

    Records are first summed per (host, second) inside each partition
    (``mapInPandas``), so a hot host sends at most one partial row per second
    and partition through the shuffle; the state function then folds those
    partials into at most ``length`` buckets per host.
    """
    seconds = timings.select("host", F.unix_seconds(F.col(ts_col)).alias("second"), "elapsed")
    partials = seconds.mapInPandas(per_second_combiner(), PARTIAL_SCHEMA)
    return partials.groupBy("host").applyInPandasWithState(
        snapshot_state_function(clock, length, delay=delay, corrected=corrected),
        SNAPSHOT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def live_snapshot_job(timings: DataFrame, checkpoint: str, output: str, ts_col: str = "arrival_ts",
                      clock=None, trigger: str = "1 second", delay: int = 0, corrected: int = 0) -> StreamingQuery:
    """Runs the live snapshot, writing each tick's rows to ``<output>/batch_id=N``.

    With a processing-time ``trigger`` Spark runs a micro-batch every tick even
    without new records, which fires the hosts' timeouts.  A replay with
    ``trigger="available_now"`` reads what is there and stops: its no-data
    batches are turned off, or pending timeouts would keep it running.
    """
    spark = timings.sparkSession
    rows = snapshot_stream(timings, ts_col, clock, delay=delay, corrected=corrected)
    prepare_output(spark, output, rows.schema)
    if trigger != AVAILABLE_NOW:
        return start_stream(rows, checkpoint, batch_folder_sink(output), "append", trigger)
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return start_stream(rows, checkpoint, batch_folder_sink(output), "append", trigger)
    finally:
        spark.conf.set(key, previous)


def read_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """``as_of, host, n_requests, avg_elapsed`` of every second reported, as corrected last."""
    return latest_rows(read_batches(spark, output), ["as_of", "host"])


def read_snapshot(spark: SparkSession, output: str, as_of: int | None = None) -> DataFrame:
    """``host, n_requests, avg_elapsed`` at ``as_of`` (default: the latest second reported)."""
    if as_of is None:
        as_of = spark.read.parquet(output).agg(F.max("as_of")).first()[0]
    return read_snapshots(spark, output).where(F.col("as_of") == F.lit(as_of)).select("host", "n_requests", "avg_elapsed")


__all__ = ["live_snapshot_job", "read_snapshot", "read_snapshots", "snapshot_state_function", "snapshot_stream"]
