"""One live view of a message topic and a shard stream: requests, server errors
and mean elapsed time of both, side by side per window and host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglatency.operators.metrics import EXACT_SUM_TYPE
from loglatency.operators.windows import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from loglatency.plans.requests import LIVE_TOPIC
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.messages import message_payloads, shard_payloads
from loglatency.sources.tables import stream_table
from loglatency.streaming.runner import (
    AVAILABLE_NOW,
    batch_folder_sink,
    latest_rows,
    prepare_output,
    read_batches,
    start_stream,
)
from loglatency.streaming.status_errors import requests_with_errors

SIDES = ("topic", "stream")


def host_health_job(messages: DataFrame, records: DataFrame, checkpoint: str, output: str, topic: str = LIVE_TOPIC,
                    length: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS,
                    watermark_delay: str | None = None, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Counts both streams in one aggregation, whose checkpoint holds the
    positions of both.

    The streams are put together, not joined: a host that only one of them has
    gets its row at once, and neither waits for the other.  Without
    ``watermark_delay`` every record counts, however late.
    """
    both = requests_with_errors(message_payloads(messages, topic)).withColumn("side", F.lit("topic")).unionByName(
        requests_with_errors(shard_payloads(records)).withColumn("side", F.lit("stream")))
    if watermark_delay:
        both = both.withWatermark("second", watermark_delay)
    figures = []
    for side in SIDES:
        own = F.col("side") == side
        figures += [F.count_if(own).alias(f"{side}_requests"), F.count_if(own & F.col("failed")).alias(f"{side}_errors"),
                    F.sum(F.when(own, F.col("elapsed").cast(EXACT_SUM_TYPE))).alias(f"{side}_elapsed")]
    windows = both.groupBy(F.window("second", f"{length} seconds", f"{slide} seconds"), "host").agg(*figures)
    rows = windows.select(F.col("window.start").alias("window_start"), "host", *[
        column for side in SIDES for column in (
            f"{side}_requests", f"{side}_errors",
            F.expr(f"CAST({side}_elapsed AS {EXACT_SUM_TYPE}) div nullif({side}_requests, 0)").alias(f"{side}_avg_elapsed"))])
    prepare_output(messages.sparkSession, output, rows.schema)
    return start_stream(rows, checkpoint, batch_folder_sink(output), "update", trigger)


def read_host_health(spark: SparkSession, output: str) -> DataFrame:
    """The final window rows."""
    return latest_rows(read_batches(spark, output), ["window_start", "host"])


def live_host_health_query(spark: SparkSession, root: str) -> DataFrame:
    """Health of every host per window, streaming topic and shard records to their end."""
    configure_session(spark)
    work = new_work_dir(spark, "host_health")
    host_health_job(stream_table(spark, root, "request_messages"), stream_table(spark, root, "request_shard_records"),
                    f"{work}/checkpoint", f"{work}/windows")
    return read_host_health(spark, f"{work}/windows")
