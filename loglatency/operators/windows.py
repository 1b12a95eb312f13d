"""Arrival seconds and time windows.

Windows are ``[w, w + length)`` for every ``w`` that is a whole multiple of
``slide`` seconds since the epoch; with the defaults (10 s, sliding by 1 s) a
record arriving in second ``s`` is in the ten windows starting ``s - 9`` to
``s``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglatency.operators.metrics import host_latency_columns

DEFAULT_WINDOW_SECONDS = 10
DEFAULT_SLIDE_SECONDS = 1


def arrival_second(ts: Column) -> Column:
    """Whole epoch second (UTC) holding ``ts``."""
    return F.unix_seconds(ts)


def window_starts(second: Column, length: int, slide: int) -> Column:
    """Array of the epoch seconds at which the windows holding ``second`` start."""
    if length <= 0 or slide <= 0:
        raise ValueError("window length and slide must be positive")
    if slide > length:
        # the same rule as Spark's streaming window(), so batch and stream accept the same windows
        raise ValueError("the slide must not exceed the window length")
    last = second - F.pmod(second, F.lit(slide))
    first = last - F.lit(((length - 1) // slide) * slide)
    # Drop starts whose window ends at or before the second.
    starts = F.sequence(first, last, F.lit(slide).cast("bigint"))
    return F.filter(starts, lambda w: w + length > second)


def windowed_latency(
    timings: DataFrame,
    second_col: str = "second",
    host_col: str = "host",
    length: int = DEFAULT_WINDOW_SECONDS,
    slide: int = DEFAULT_SLIDE_SECONDS,
) -> DataFrame:
    """Batch sliding-window latency: ``window_start, host, n_requests, avg_elapsed``.

    Records are first summed per (second, host), which Spark pre-aggregates in
    each task, so a hot host is spread over its seconds rather than sent to one
    task.  Only those per-second sums are fanned out to their windows and
    summed again: the fan-out multiplies small partial rows, never raw records.
    """
    per_second = timings.groupBy(F.col(second_col).alias("second"), F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("elapsed").cast("decimal(38,0)")).alias("s"),
    )
    fanned = per_second.select(
        F.explode(window_starts(F.col("second"), length, slide)).alias("w"), "host", "n", "s"
    )
    sums = fanned.groupBy("w", "host").agg(
        F.sum("n").alias("n_requests"), F.sum("s").alias("sum_elapsed")
    )
    return host_latency_columns(
        sums.withColumn("window_start", F.timestamp_seconds("w")), ["window_start", "host"]
    )


def streaming_windowed_sums(
    timings: DataFrame,
    ts_col: str,
    host_col: str = "host",
    length: int = DEFAULT_WINDOW_SECONDS,
    slide: int = DEFAULT_SLIDE_SECONDS,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Streaming sliding-window sums per (window, host), kept in state.

    ``ts_col`` should already be truncated to the second.  Without a
    ``watermark_delay`` every record counts however late and window state is
    never evicted; with one, state older than the watermark is dropped and so
    are records that arrive behind it.
    """
    if watermark_delay:
        timings = timings.withWatermark(ts_col, watermark_delay)
    win = F.window(F.col(ts_col), f"{length} seconds", f"{slide} seconds")
    return timings.groupBy(win.alias("window"), F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("elapsed").cast("decimal(38,0)")).alias("sum_elapsed"),
    )


def window_rows(sums: DataFrame) -> DataFrame:
    """``window_start, host, n_requests, avg_elapsed`` from :func:`streaming_windowed_sums`."""
    return host_latency_columns(
        sums.select(F.col("window.start").alias("window_start"), "host", "n_requests", "sum_elapsed"),
        ["window_start", "host"],
    )
