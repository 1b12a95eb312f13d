"""Live median and 99th percentile of the elapsed time per host and window.

Each window's state is a quantile sketch (KLL), which merges and stays small
however many records come.  Up to ``SKETCH_SIZE`` records it holds all of them, so
the percentiles are exact; beyond, a percentile may be off by about a thousandth
of the records' number of places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglatency.operators.windows import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from loglatency.plans.requests import LIVE_TOPIC, kafka_timings
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.tables import stream_table
from loglatency.streaming.runner import (
    AVAILABLE_NOW,
    batch_folder_sink,
    latest_rows,
    prepare_output,
    read_batches,
    start_stream,
)

SKETCH_SIZE = 4096


def latency_percentiles_job(timings: DataFrame, checkpoint: str, output: str, ts_col: str = "arrival_ts",
                            length: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS,
                            watermark_delay: str | None = None, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Percentiles over a stream of timings (host, elapsed and ``ts_col``)."""
    seconds = timings.select(F.date_trunc("second", ts_col).alias("second"), "host", "elapsed")
    if watermark_delay:
        seconds = seconds.withWatermark("second", watermark_delay)
    sketches = seconds.groupBy(F.window("second", f"{length} seconds", f"{slide} seconds"), "host").agg(
        F.count(F.lit(1)).alias("n_requests"), F.kll_sketch_agg_bigint("elapsed", SKETCH_SIZE).alias("sketch"))
    rows = sketches.select(
        F.col("window.start").alias("window_start"), "host", "n_requests",
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("median_elapsed"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.99)).alias("p99_elapsed"))
    prepare_output(timings.sparkSession, output, rows.schema)
    return start_stream(rows, checkpoint, batch_folder_sink(output), "update", trigger)


def host_latency_percentiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles per host and window, streaming the live topic to its end."""
    configure_session(spark)
    work = new_work_dir(spark, "latency_percentiles")
    latency_percentiles_job(kafka_timings(stream_table(spark, root, "request_messages"), topic=LIVE_TOPIC),
                            f"{work}/checkpoint", f"{work}/windows")
    return latest_rows(read_batches(spark, f"{work}/windows"), ["window_start", "host"])
