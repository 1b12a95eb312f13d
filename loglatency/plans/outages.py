"""Outages: stretches of time in which several hosts were slow at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglatency.operators.running import running_total
from loglatency.plans.request_analysis import slow_host_incidents_query


def host_outages(incidents: DataFrame, min_hosts: int = 2) -> DataFrame:
    """Stretches in which incidents (host, started_at, ended_at) of at least
    ``min_hosts`` hosts are open at every moment; the end is not included.

    Only moments at which the number of open incidents changes are looked at.
    Outages are numbered along the way, so an incident finds those it overlaps
    by the numbers at its own start and end, without comparing intervals.
    """
    begun = Window.partitionBy("host").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(begun.rowsBetween(Window.unboundedPreceding, -1))
    own = incidents.select("host", "started_at", "ended_at", (F.col("started_at") > reached).cast("int").alias("apart"))
    spans = own.withColumn("number", F.sum(F.coalesce("apart", F.lit(0))).over(begun.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "host", "number").agg(F.unix_micros(F.min("started_at")).alias("start"), F.unix_micros(F.max("ended_at")).alias("end")).checkpoint()

    changes = spans.select(F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))).groupBy("at").agg(
        F.sum("change").alias("change")).withColumn("hour", F.expr("at div 3600000000"))
    opened = running_total(changes, [], "hour", "at", {"change": "open"})
    before = F.col("open") - F.col("change")
    moments = running_total(
        opened.withColumn("begins", ((F.col("open") >= min_hosts) & (before < min_hosts)).cast("int")).withColumn(
            "lasts", F.col("open") >= min_hosts).withColumn("ends", ~F.col("lasts") & (before >= min_hosts)),
        [], "hour", "at", {"begins": "outage"})

    outages = moments.where("lasts OR ends").groupBy("outage").agg(
        F.min("at").alias("started"), F.max(F.when(F.col("ends"), F.col("at"))).alias("ended"), F.max("open").alias("peak_hosts"))
    at_start = moments.select(F.col("at").alias("start"), (F.col("outage") - F.col("lasts").cast("int") + 1).alias("first"))
    at_end = moments.select(F.col("at").alias("end"), (F.col("outage") - F.col("begins")).alias("last"))
    hosts = spans.join(at_start, "start").join(at_end, "end").where("first <= last").select(
        "host", F.explode(F.sequence("first", "last")).alias("outage")).groupBy("outage").agg(
        F.array_sort(F.collect_set("host")).alias("hosts"))
    return outages.join(hosts, "outage").select(
        F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        F.size("hosts").cast("long").alias("n_hosts"), F.col("peak_hosts").cast("long").alias("peak_hosts"), "hosts")


def host_outages_query(spark: SparkSession, root: str) -> DataFrame:
    """When several hosts on the live topic were slow at the same time."""
    return host_outages(slow_host_incidents_query(spark, root))
