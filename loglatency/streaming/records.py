"""Typed request timings as a stream, with a quarantine for error records.

Each micro-batch writes its kept records to ``<output>/batch_id=N`` and its
error records, with their reason, to ``<quarantine>/batch_id=N``; a replayed
batch rewrites both.  The batch is validated once and kept in memory while
both writes run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglatency.operators.requests import parse_request_text, validate_requests
from loglatency.sources.files import watch_folder
from loglatency.sources.messages import message_texts, shard_payloads
from loglatency.streaming.runner import AVAILABLE_NOW, prepare_output, start_stream


def _run(validated: DataFrame, kept_cols: list[str], error_cols: list[str], checkpoint: str, output: str,
         quarantine: str, trigger: str) -> StreamingQuery:
    spark = validated.sparkSession
    prepare_output(spark, output, validated.select(*kept_cols).schema)
    prepare_output(spark, quarantine, validated.select(*error_cols).schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("outcome") == "keep").select(*kept_cols).write.mode("overwrite").parquet(
                f"{output}/batch_id={batch_id}")
            batch.where(F.col("outcome") == "error").select(*error_cols).write.mode("overwrite").parquet(
                f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start_stream(validated, checkpoint, sink, "append", trigger)


def message_timings_job(messages: DataFrame, checkpoint: str, output: str, quarantine: str,
                        trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Topic messages (message source schema) to typed timings and a quarantine."""
    validated = validate_requests(parse_request_text(message_texts(messages)))
    return _run(validated, ["topic", "partition", "offset", "arrival_ts", "host", "elapsed"],
                ["topic", "partition", "offset", "text", "reason"], checkpoint, output, quarantine, trigger)


def shard_timings_job(records: DataFrame, checkpoint: str, output: str, quarantine: str,
                      trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Shard-stream records to typed timings (one per delivery) and a quarantine."""
    validated = validate_requests(parse_request_text(shard_payloads(records)))
    return _run(validated, ["shard_id", "sequence_number", "arrival_ts", "host", "elapsed"],
                ["shard_id", "sequence_number", "text", "reason"], checkpoint, output, quarantine, trigger)


def landed_timings_job(spark: SparkSession, folder: str, checkpoint: str, output: str, quarantine: str,
                       trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """New files of a watched folder to typed timings (one per kept line) and a quarantine."""
    validated = validate_requests(parse_request_text(watch_folder(spark, folder), "value"), "value")
    return _run(validated, ["path", "modified_at", "host", "elapsed"], ["path", "value", "reason"],
                checkpoint, output, quarantine, trigger)
