"""Stream positions: how far each topic partition, shard and folder has been read.

Each job is a streaming aggregation whose per-batch changes go to
``<output>/batch_id=N``; the position after the last batch is, per key, the
row written last.  The source's own checkpoint stores the same positions
with every committed batch, which is what a restart resumes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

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


# What the position queries return, stated as plain SQL over the raw tables
# (DuckDB dialect); the tests compare the streaming jobs with these.
KAFKA_PROGRESS_SQL = """
SELECT topic, "partition",
       MIN("offset") AS first_offset,
       MAX("offset") + 1 AS next_offset,
       COUNT(*) AS n_messages
FROM request_messages
GROUP BY topic, "partition"
"""

SHARD_PROGRESS_SQL = """
SELECT shard_id,
       arg_max(sequence_number, lpad(ltrim(sequence_number, '0'), 128, '0')) AS last_sequence_number,
       COUNT(DISTINCT sequence_number) AS n_records,
       COUNT(*) AS n_deliveries,
       MAX(arrival_ts) AS last_arrival_ts
FROM request_shard_records
GROUP BY shard_id
"""

DIRECTORY_PROGRESS_SQL = """
SELECT path, MAX(modified_at) AS modified_at, COUNT(*) AS n_lines
FROM request_log_files
GROUP BY path
"""


def _run(rows: DataFrame, checkpoint: str, output: str, trigger: str) -> StreamingQuery:
    prepare_output(rows.sparkSession, output, rows.schema)
    return start_stream(rows, checkpoint, batch_folder_sink(output), "update", trigger)


def _numeric_key(digits):
    """Sort key comparing decimal digit strings as non-negative integers."""
    trimmed = F.regexp_replace(digits, "^0+(?=.)", "")
    return F.struct(F.length(trimmed).alias("n"), trimmed.alias("d"))


def kafka_positions(messages: DataFrame, checkpoint: str, output: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Per (topic, partition): first offset, largest offset and messages read.
    State is one row per partition."""
    rows = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    return _run(rows, checkpoint, output, trigger)


def read_kafka_positions(spark: SparkSession, output: str) -> DataFrame:
    """``topic, partition, first_offset, next_offset, n_messages`` after the last batch."""
    latest = latest_rows(read_batches(spark, output), ["topic", "partition"])
    return latest.select(
        "topic", "partition", "first_offset",
        (F.col("last_offset") + 1).alias("next_offset"), "n_messages",
    )


def shard_positions(
    records: DataFrame, checkpoint: str, output: str, trigger: str = AVAILABLE_NOW,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Deliveries per record (shard_id, sequence_number), kept in state so a
    repeated delivery is recognised in any later batch.

    ``watermark_delay`` bounds that state by arrival time: a record seen again
    after the watermark passed would then count as new.
    """
    if watermark_delay:
        records = records.withWatermark("arrival_ts", watermark_delay)
    rows = records.groupBy("shard_id", "sequence_number").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max("arrival_ts").alias("arrival_ts"),
    )
    return _run(rows, checkpoint, output, trigger)


def read_shard_positions(spark: SparkSession, output: str) -> DataFrame:
    """``shard_id, last_sequence_number, n_records, n_deliveries, last_arrival_ts``."""
    records = latest_rows(read_batches(spark, output), ["shard_id", "sequence_number"])
    summary = records.groupBy("shard_id").agg(
        F.max_by("sequence_number", _numeric_key(F.col("sequence_number"))).alias("last_sequence_number"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("n_deliveries").cast("bigint").alias("n_deliveries"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )
    return summary


def folder_intake(landed: DataFrame, checkpoint: str, output: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Per file taken in: its modification time and number of lines."""
    rows = landed.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("n_lines")
    )
    return _run(rows, checkpoint, output, trigger)


def read_folder_intake(spark: SparkSession, output: str) -> DataFrame:
    """``path, modified_at, n_lines`` for every file taken in."""
    return latest_rows(read_batches(spark, output), ["path"]).select("path", "modified_at", "n_lines")


def folder_intake_job(spark: SparkSession, folder: str, checkpoint: str, output: str,
                      trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Watches ``folder`` and records every file taken in."""
    return folder_intake(watch_folder(spark, folder), checkpoint, output, trigger)


def directory_lines(spark: SparkSession, folder: str, checkpoint: str, output: str) -> DataFrame:
    """Streams the lines of new files in ``folder`` and returns every line taken in."""
    return landed_lines(watch_folder(spark, folder), checkpoint, output)


def landed_lines(landed: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Streams lines of landed files (``path, modified_at, value``) into batch
    folders and returns every line taken in."""
    spark = landed.sparkSession
    prepare_output(spark, output, landed.schema)
    start_stream(landed, checkpoint, batch_folder_sink(output), "append")
    return read_batches(spark, output).drop("batch_id")


# ------------------------------------------------------- entry points over tables


def kafka_progress_query(spark: SparkSession, root: str) -> DataFrame:
    """Position per topic partition after streaming both topics to their end."""
    configure_session(spark)
    work = new_work_dir(spark, "kafka_progress")
    kafka_positions(stream_table(spark, root, "request_messages"), f"{work}/checkpoint", f"{work}/positions")
    return read_kafka_positions(spark, f"{work}/positions")


def shard_progress_query(spark: SparkSession, root: str) -> DataFrame:
    """Position per shard after streaming the shard records to their end."""
    configure_session(spark)
    work = new_work_dir(spark, "shard_progress")
    shard_positions(stream_table(spark, root, "request_shard_records"), f"{work}/checkpoint", f"{work}/positions")
    return read_shard_positions(spark, f"{work}/positions")


def directory_progress_query(spark: SparkSession, root: str) -> DataFrame:
    """Every landed request file taken in: when it landed and its number of lines."""
    configure_session(spark)
    work = new_work_dir(spark, "directory_progress")
    folder_intake(stream_table(spark, root, "request_log_files"), f"{work}/checkpoint", f"{work}/intake")
    return read_folder_intake(spark, f"{work}/intake")


def landed_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the landed request files, as a stream takes them in."""
    configure_session(spark)
    work = new_work_dir(spark, "landed_lines")
    return landed_lines(stream_table(spark, root, "request_log_files"), f"{work}/checkpoint", f"{work}/lines")
