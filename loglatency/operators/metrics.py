"""Aggregations: slow-call share and exact integer mean elapsed time.

All of them are ordinary ``groupBy().agg()`` calls, so Spark aggregates
partially before the shuffle; a hot application or host is pre-summed in each
task and never gathered whole into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOW_THRESHOLD = 250

# Exact sums: a DECIMAL(38,0) sum of 64-bit values cannot overflow for fewer
# than 10^19 records.
EXACT_SUM_TYPE = "decimal(38,0)"


def slow_call_counts(calls: DataFrame, keys: list[str], threshold: float = DEFAULT_SLOW_THRESHOLD) -> DataFrame:
    """Per group: ``n_calls`` and ``n_slow``, calls whose 32-bit duration is
    strictly above ``threshold``.  A NULL duration is a call that is not slow."""
    slow = F.col("duration").cast("float") > F.lit(threshold).cast("float")
    return calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.coalesce(slow, F.lit(False))).alias("n_slow"),
    )


def slow_ratio(n_slow: Column, n_calls: Column) -> Column:
    """``n_slow / n_calls`` divided in 32-bit float, as a FLOAT."""
    return (n_slow.cast("float") / n_calls.cast("float")).cast("float")


def slow_call_report_columns(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Report columns ``keys..., slow_ratio, n_calls`` from :func:`slow_call_counts`."""
    return counts.select(
        *keys,
        slow_ratio(F.col("n_slow"), F.col("n_calls")).alias("slow_ratio"),
        F.col("n_calls").cast("bigint").alias("n_calls"),
    )


def latency_sums(timings: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Per group: ``n_requests`` and the exact ``sum_elapsed``."""
    return timings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("elapsed").cast(EXACT_SUM_TYPE)).alias("sum_elapsed"),
    )


def mean_toward_zero(total: str, count: str) -> Column:
    """Exact ``total / count`` truncated toward zero (-7 and 0 give -3), as BIGINT.

    Integral division of the exact sum; a rounded quotient is never truncated.
    Takes column names.
    """
    return F.expr(f"CAST(`{total}` AS {EXACT_SUM_TYPE}) div `{count}`")


def host_latency_columns(sums: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., n_requests, avg_elapsed`` from :func:`latency_sums` output."""
    return sums.select(
        *keys,
        F.col("n_requests").cast("bigint").alias("n_requests"),
        mean_toward_zero("sum_elapsed", "n_requests").alias("avg_elapsed"),
    )
