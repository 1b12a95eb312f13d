"""When a host's latency level shifted for good.

A host's records are cut where the elapsed times before and after differ most in
rank (the Pettitt test), as long as the difference can't be chance, and the parts
are treated likewise.  All hosts and periods take each step together.  Only counts
per second and per elapsed time are ever put in order, so a busy host costs no
more than the seconds and different values it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.operators.quantiles import range_number
from loglatency.operators.running import running_total
from loglatency.operators.windows import arrival_second
from loglatency.plans.requests import LIVE_TOPIC, kafka_timings
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.tables import read_table

CHANCE = 0.01
PERIOD = ["host", "period"]


def latency_levels(timings: DataFrame, ts_col: str = "arrival_ts", chance: float = CHANCE) -> DataFrame:
    """``host, started_at, ended_at, n_requests, median_elapsed`` of each period
    of steady latency of ``timings`` (host, elapsed and ``ts_col``)."""
    spark = timings.sparkSession
    path = new_work_dir(spark, "latency-levels")
    open_periods = timings.groupBy("host", arrival_second(F.col(ts_col)).alias("second"), "elapsed").agg(
        F.count(F.lit(1)).alias("n")).withColumn("period", F.lit(-(1 << 62))).checkpoint()
    while True:
        decided = _best_cuts(open_periods, chance).checkpoint()
        decided.where("cut IS NULL").select(
            "host", F.timestamp_seconds("first").alias("started_at"), F.timestamp_seconds("last").alias("ended_at"),
            F.col("total").alias("n_requests"), "median_elapsed").write.mode("append").parquet(path)
        cuts = decided.where("cut IS NOT NULL").select(*PERIOD, "cut")
        if cuts.isEmpty():
            return spark.read.parquet(path)
        # The later part is named by the cut before it.
        open_periods = open_periods.join(cuts, PERIOD).withColumn(
            "period", F.when(F.col("second") <= F.col("cut"), F.col("period")).otherwise(F.col("cut"))).drop("cut").checkpoint()


def _best_cuts(records: DataFrame, chance: float) -> DataFrame:
    """Each period's size, bounds and median, and the second after which it is cut, or null.

    Of all pairs of a record before and one after a cut, those with the higher
    time after it minus those with the lower are the sum, over the records
    before, of how many of the period are higher minus how many are lower.
    """
    periods = records.groupBy(*PERIOD).agg(
        F.sum("n").alias("total"), F.min("second").alias("first"), F.max("second").alias("last"))
    values = records.groupBy(*PERIOD, "elapsed").agg(F.sum("n").alias("n")).withColumn("range", range_number(F.col("elapsed")))
    ranked = running_total(values, PERIOD, "range", "elapsed", {"n": "upto"}).join(periods, PERIOD)
    middle = F.expr("(total + 1) div 2")
    medians = ranked.where((F.col("upto") >= middle) & (F.col("upto") - F.col("n") < middle)).select(
        *PERIOD, F.col("elapsed").alias("median_elapsed"))
    tilts = ranked.select(*PERIOD, "elapsed", (F.col("total") - 2 * F.col("upto") + F.col("n")).alias("tilt"))
    seconds = records.join(tilts, [*PERIOD, "elapsed"]).groupBy(*PERIOD, "second").agg(
        F.sum(F.col("n") * F.col("tilt")).alias("tilt")).withColumn("hour", F.expr("second div 3600"))
    balance = F.abs(F.col("balance"))
    best = running_total(seconds, PERIOD, "hour", "second", {"tilt": "balance"}).join(periods, PERIOD).where("second < last").groupBy(
        *PERIOD).agg(F.max(F.struct(balance.alias("k"), (-F.col("second")).alias("earliest"))).alias("best"))
    n, k = F.col("total").cast("double"), F.col("best.k").cast("double")
    unlikely = 2 * F.exp(-6 * k * k / (n * n * n + n * n)) < chance
    return periods.join(medians, PERIOD).join(best, PERIOD, "left").withColumn(
        "cut", F.when(unlikely, -F.col("best.earliest"))).drop("best")


def host_latency_levels_query(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady latency of every host on the live topic."""
    configure_session(spark)
    return latency_levels(kafka_timings(read_table(spark, root, "request_messages"), topic=LIVE_TOPIC))
