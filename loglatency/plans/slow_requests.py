"""Slow requests beside how their host was doing: one slow request, or a slow host?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglatency.operators.metrics import DEFAULT_SLOW_THRESHOLD
from loglatency.plans.host_latency import sliding_host_latency
from loglatency.plans.requests import LIVE_TOPIC, kafka_timings, shard_timings
from loglatency.session import configure_session
from loglatency.sources.tables import read_table


def slow_request_context(timings: DataFrame, minutes: DataFrame, threshold: int = DEFAULT_SLOW_THRESHOLD) -> DataFrame:
    """Each record of ``timings`` above ``threshold``, once, with the latest of its
    host's ``minutes`` (window_start, host, n_requests, avg_elapsed) that had ended.

    Which minute is the latest depends on the record's own minute only.  So it is
    looked up once for each host and minute, and a busy host's records never meet
    in one task.
    """
    slow = timings.where(F.col("elapsed") > threshold).distinct().withColumn("at", F.expr("unix_seconds(arrival_ts) div 60 - 1"))
    known = minutes.select("host", F.expr("unix_seconds(window_start) div 60").alias("at"), F.struct(
        F.col("window_start").alias("minute_start"), F.col("n_requests").alias("minute_requests"),
        F.col("avg_elapsed").alias("minute_avg_elapsed")).alias("minute"))
    asked = slow.select("host", "at").distinct().withColumn("minute", F.lit(None).cast(known.schema["minute"].dataType))
    latest = F.last("minute", ignorenulls=True).over(Window.partitionBy("host").orderBy("at"))
    found = known.unionAll(asked).groupBy("host", "at").agg(F.max("minute").alias("minute")).select(
        "host", "at", latest.alias("minute"))
    return slow.join(found, ["host", "at"], "left").select(
        "shard_id", "sequence_number", "arrival_ts", "host", "elapsed", "minute.*")


def slow_request_context_query(spark: SparkSession, root: str) -> DataFrame:
    """Slow requests of the shard stream with their host's last full minute on the live topic."""
    configure_session(spark)
    messages = kafka_timings(read_table(spark, root, "request_messages"), topic=LIVE_TOPIC)
    return slow_request_context(shard_timings(read_table(spark, root, "request_shard_records")),
                                sliding_host_latency(messages, "arrival_ts", length=60, slide=60))
