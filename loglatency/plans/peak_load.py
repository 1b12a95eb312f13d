"""How many requests a host had in progress at once, to size it by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.operators.running import running_total
from loglatency.plans.requests import LIVE_TOPIC, kafka_timings
from loglatency.session import configure_session
from loglatency.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds
LONGEST = 10**15  # milliseconds; a longer request began before any other


def host_peak_load(timings: DataFrame) -> DataFrame:
    """Per hour and host with an arrival (arrival_ts, host, elapsed): the most
    requests in progress at one moment, and the first such moment.

    A request is in progress for the ``elapsed`` milliseconds before its arrival,
    the moment of arrival not included.  A busy host is split by hours.
    """
    arrival = F.unix_micros("arrival_ts")

    def hour_of(at: Column) -> Column:
        return at - F.pmod(at, F.lit(HOUR))

    def moment(at: Column, change: int, arrived: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(arrived).alias("arrived"))

    # Each record also marks the start of its hour, where requests begun before may already run.
    begun = arrival - F.least("elapsed", F.lit(LONGEST)) * 1000
    marks = F.when(F.col("elapsed") > 0, F.array(moment(hour_of(arrival), 0, 1), moment(begun, 1, 0), moment(arrival, -1, 0))).otherwise(
        F.array(moment(hour_of(arrival), 0, 1)))
    moments = timings.select("host", F.inline(marks)).groupBy("host", "at").agg(
        F.sum("change").alias("change"), F.sum("arrived").alias("arrived")).withColumn("hour", hour_of(F.col("at")))
    hours = running_total(moments, ["host"], "hour", "at", {"change": "open"}).groupBy("host", "hour").agg(
        F.sum("arrived").alias("n_requests"), F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak"))
    return hours.where("n_requests > 0").select(
        F.timestamp_micros("hour").alias("hour"), "host", "n_requests",
        F.col("peak.open").alias("peak_requests"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))


def host_peak_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Peak load per host and hour on the live topic."""
    configure_session(spark)
    return host_peak_load(kafka_timings(read_table(spark, root, "request_messages"), topic=LIVE_TOPIC))
