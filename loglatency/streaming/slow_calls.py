"""The slow-call report kept up to date as new log files arrive.

Running counts per (application, api_name) live in the stream's state; each
batch writes the groups it changed.  Counts are sums, so the result does not
depend on how lines are split into batches or in which order files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglatency.operators.api_lines import api_calls, path_segment
from loglatency.operators.metrics import DEFAULT_SLOW_THRESHOLD, slow_call_counts, slow_call_report_columns
from loglatency.plans.slow_calls import DEFAULT_SERVICE, REPORT_KEYS
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.files import watch_folder
from loglatency.sources.tables import stream_table
from loglatency.streaming.runner import (
    AVAILABLE_NOW,
    batch_folder_sink,
    latest_rows,
    prepare_output,
    read_batches,
    start_stream,
)


def running_counts(lines: DataFrame, service: str = DEFAULT_SERVICE,
                   threshold: float = DEFAULT_SLOW_THRESHOLD, on_error: str = "drop") -> DataFrame:
    """Streaming ``application, api_name, n_calls, n_slow`` over lines of ``service`` (any day)."""
    scoped = lines.where(path_segment(F.col("path"), 3) == service)
    return slow_call_counts(api_calls(scoped, on_error), REPORT_KEYS, threshold)


def running_report_job(lines: DataFrame, checkpoint: str, output: str, service: str = DEFAULT_SERVICE,
                       threshold: float = DEFAULT_SLOW_THRESHOLD, on_error: str = "drop",
                       trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Runs the running report over a stream of ``path, value`` lines."""
    counts = running_counts(lines, service, threshold, on_error)
    prepare_output(lines.sparkSession, output, counts.schema)
    return start_stream(counts, checkpoint, batch_folder_sink(output), "update", trigger)


def watch_log_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``*.log`` files below ``folder`` as a stream of ``path, value`` lines,
    with paths relative to the folder."""
    landed = watch_folder(spark, folder, max_files_per_trigger=max_files_per_trigger, file_pattern="*.log")
    return landed.select("path", "value")


def running_report_from_folder(spark: SparkSession, folder: str, checkpoint: str, output: str,
                               **kw) -> StreamingQuery:
    """Watches ``folder`` for new log files and keeps the running report."""
    return running_report_job(watch_log_folder(spark, folder), checkpoint, output, **kw)


def read_running_report(spark: SparkSession, output: str) -> DataFrame:
    """``application, api_name, slow_ratio, n_calls`` after the last batch."""
    return slow_call_report_columns(latest_rows(read_batches(spark, output), REPORT_KEYS), REPORT_KEYS)


def running_report_query(spark: SparkSession, root: str) -> DataFrame:
    """The running report after streaming the API log lines to their end."""
    configure_session(spark)
    work = new_work_dir(spark, "running_report")
    running_report_job(stream_table(spark, root, "api_log_lines"), f"{work}/checkpoint", f"{work}/report")
    return read_running_report(spark, f"{work}/report")
