"""Where slow calls concentrate, over all combinations of a call's attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.operators.metrics import slow_call_counts
from loglatency.plans.slow_calls import call_records
from loglatency.session import configure_session
from loglatency.sources.tables import read_table

ATTRIBUTES = ["collector", "service", "application", "api_name"]


def slow_call_drivers(calls: DataFrame, least_percent: int = 1) -> DataFrame:
    """Groups of calls with one to four attributes in common that hold at least
    ``least_percent`` of all slow calls; the attributes left open are null.

    ``times_as_slow`` compares the group's share of slow calls with that of all
    other calls.  Calls are counted once by all attributes; only these counts
    are then combined.
    """
    counts = slow_call_counts(calls, ATTRIBUTES).checkpoint()
    groups = counts.cube(*ATTRIBUTES).agg(
        F.grouping_id().alias("open"), F.sum("n_calls").alias("n_calls"), F.sum("n_slow").alias("n_slow"))
    # A null attribute that isn't open belongs to no value, so it makes no group.
    valued = F.lit(True)
    for bit, name in enumerate(reversed(ATTRIBUTES)):
        valued &= (F.col("open").bitwiseAND(1 << bit) > 0) | F.col(name).isNotNull()
    everything = counts.agg(F.struct(F.sum("n_calls").alias("calls"), F.sum("n_slow").alias("slow"))).scalar()
    share = F.col("n_slow") / F.col("n_calls")
    others = (F.col("all.slow") - F.col("n_slow")) / F.nullif(F.col("all.calls") - F.col("n_calls"), F.lit(0))
    return groups.where(valued & (F.col("open") < (1 << len(ATTRIBUTES)) - 1) & (F.col("n_slow") > 0)).withColumn("all", everything).where(
        F.col("n_slow") * 100 >= F.col("all.slow") * least_percent).select(
        *ATTRIBUTES, "n_calls", "n_slow", share.alias("slow_share"), (share / F.nullif(others, F.lit(0.0))).alias("times_as_slow"))


def slow_call_drivers_query(spark: SparkSession, root: str) -> DataFrame:
    """What slow calls of the whole API log archive have in common."""
    configure_session(spark)
    return slow_call_drivers(call_records(read_table(spark, root, "api_log_lines")))
