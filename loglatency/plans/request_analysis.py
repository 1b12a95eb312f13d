"""Analyses over request records: when hosts were slow, and one history of all
requests whichever way they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.functions.fields import json_string_field
from loglatency.operators.errors import keep_rows
from loglatency.operators.metrics import DEFAULT_SLOW_THRESHOLD, latency_sums, mean_toward_zero
from loglatency.operators.requests import parse_request_text, validate_requests
from loglatency.operators.windows import DEFAULT_WINDOW_SECONDS, arrival_second, window_starts
from loglatency.plans.requests import LIVE_TOPIC, kafka_timings
from loglatency.session import configure_session
from loglatency.sources.messages import message_payloads, shard_payloads
from loglatency.sources.tables import read_table

# Columns of the request history and the keys of the record that they come from.
REQUEST_FIELDS = {"uri": "request-uri", "method": "request-method", "status": "status", "remote_addr": "remote-addr"}


def slow_host_incidents(timings: DataFrame, ts_col: str = "arrival_ts", threshold: int = DEFAULT_SLOW_THRESHOLD,
                        length: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Longest runs of slow windows per host.

    Windows of ``length`` seconds start every second; one is slow when its mean
    elapsed time is above ``threshold``.  ``n_requests`` counts each request of
    the incident once: those of every window's first second, and all of the
    last window's.  Requests are summed per second first, so what one host
    brings together is a row per second at most.
    """
    seconds = timings.select(arrival_second(F.col(ts_col)).alias("second"), "host", "elapsed")
    fanned = latency_sums(seconds, ["second", "host"]).select(
        F.explode(window_starts(F.col("second"), length, 1)).alias("start"), "second", "host", "n_requests", "sum_elapsed")
    windows = fanned.groupBy("start", "host").agg(
        F.sum("n_requests").alias("n_requests"), F.sum("sum_elapsed").alias("sum_elapsed"),
        F.sum(F.when(F.col("second") == F.col("start"), F.col("n_requests")).otherwise(0)).alias("n_first"))
    slow = windows.withColumn("avg_elapsed", mean_toward_zero("sum_elapsed", "n_requests")).where(
        F.col("avg_elapsed") > threshold).withColumn("at", F.timestamp_seconds("start"))
    # Starts one second apart are in one session, starts two seconds apart are not.
    runs = slow.groupBy(F.session_window("at", "1500 milliseconds"), "host").agg(
        F.min("at").alias("started_at"), F.timestamp_seconds(F.max("start") + length).alias("ended_at"),
        F.count(F.lit(1)).alias("n_windows"),
        (F.sum("n_first") - F.max_by("n_first", "start") + F.max_by("n_requests", "start")).alias("n_requests"),
        F.max("avg_elapsed").alias("peak_avg_elapsed"))
    return runs.drop("session_window").select(
        "host", "started_at", "ended_at", "n_windows", "n_requests", "peak_avg_elapsed")


def request_history(messages: DataFrame, records: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per request over all three transports.

    Records with the same ``x-request-id`` are one request, described by the one
    that arrived first (of several, by the text that sorts first); a record
    without that id is a request of its own.
    """
    texts = message_payloads(messages).select("arrival_ts", "text").unionAll(
        shard_payloads(records).select("arrival_ts", "text")).unionAll(
        landed.select("modified_at", "value"))
    obj = F.col("obj")
    parsed = parse_request_text(texts).withColumns(
        {"request_id": json_string_field(obj, "x-request-id")}
        | {name: json_string_field(obj, key) for name, key in REQUEST_FIELDS.items()})
    kept = keep_rows(validate_requests(parsed), "drop")
    columns = ["arrival_ts", "host", *REQUEST_FIELDS, "elapsed"]
    own = F.when(F.col("request_id").isNull(), F.monotonically_increasing_id())
    first = kept.groupBy("request_id", own.alias("own")).agg(
        F.min(F.struct("arrival_ts", "text", *columns[1:])).alias("first"), F.count(F.lit(1)).alias("n_records"))
    return first.select("request_id", *[F.col("first")[c].alias(c) for c in columns], "n_records")


def write_request_history(history: DataFrame, output: str) -> None:
    """The history as a new table partitioned by arrival day, in even files."""
    history.withColumn("day", F.to_date("arrival_ts")).hint("rebalance", "day").write.mode("errorifexists").partitionBy(
        "day").parquet(output)


def slow_host_incidents_query(spark: SparkSession, root: str) -> DataFrame:
    """When each host on the live topic was slow without a break."""
    configure_session(spark)
    return slow_host_incidents(kafka_timings(read_table(spark, root, "request_messages"), topic=LIVE_TOPIC))


def request_history_query(spark: SparkSession, root: str) -> DataFrame:
    """All requests of the topics, the shard stream and the landed files, each once."""
    configure_session(spark)
    return request_history(*[read_table(spark, root, name) for name in (
        "request_messages", "request_shard_records", "request_log_files")])
