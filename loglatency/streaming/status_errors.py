"""Share of requests that a host answered with a server error, over sliding
windows of a shard stream.  Windows and output folders are as for host latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglatency.functions.fields import json_string_field
from loglatency.operators.errors import keep_rows
from loglatency.operators.requests import parse_request_text, validate_requests
from loglatency.operators.windows import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.messages import shard_payloads
from loglatency.sources.tables import stream_table
from loglatency.streaming.runner import (
    AVAILABLE_NOW,
    batch_folder_sink,
    latest_rows,
    prepare_output,
    read_batches,
    start_stream,
)

SERVER_ERROR = r"^5[0-9]{2}\z"


def requests_with_errors(payloads: DataFrame, on_error: str = "drop") -> DataFrame:
    """``second, host, elapsed, failed`` of each kept record of ``payloads``
    (arrival_ts, text).  A server error has the JSON string ``status`` of three
    digits, the first a 5."""
    parsed = parse_request_text(payloads).withColumn(
        "failed", F.coalesce(json_string_field(F.col("obj"), "status").rlike(SERVER_ERROR), F.lit(False)))
    return keep_rows(validate_requests(parsed), on_error, describe=F.col("text")).select(
        F.date_trunc("second", "arrival_ts").alias("second"), "host", "elapsed", "failed")


def status_errors_job(records: DataFrame, checkpoint: str, output: str, on_error: str = "drop",
                      length: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS,
                      watermark_delay: str | None = None, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Counts requests and server errors per window and host.

    Without ``watermark_delay`` every record counts, however late.
    """
    kept = requests_with_errors(shard_payloads(records), on_error)
    if watermark_delay:
        kept = kept.withWatermark("second", watermark_delay)
    counts = kept.groupBy(F.window("second", f"{length} seconds", f"{slide} seconds"), "host").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if("failed").alias("n_errors"))
    rows = counts.select(F.col("window.start").alias("window_start"), "host", "n_requests", "n_errors")
    prepare_output(records.sparkSession, output, rows.schema)
    return start_stream(rows, checkpoint, batch_folder_sink(output), "update", trigger)


def read_status_errors(spark: SparkSession, output: str) -> DataFrame:
    """The final window rows, with ``error_share``."""
    latest = latest_rows(read_batches(spark, output), ["window_start", "host"])
    return latest.select("window_start", "host", "n_requests", "n_errors",
                         (F.col("n_errors") / F.col("n_requests")).alias("error_share"))


def status_errors_query(spark: SparkSession, root: str) -> DataFrame:
    """Server errors per window and host, streaming the shard records to their end."""
    configure_session(spark)
    work = new_work_dir(spark, "status_errors")
    status_errors_job(stream_table(spark, root, "request_shard_records"), f"{work}/checkpoint", f"{work}/windows")
    return read_status_errors(spark, f"{work}/windows")
