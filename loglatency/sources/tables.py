"""Raw inputs kept as Parquet tables, one ``<name>.parquet`` under a root folder.

Each table holds a source's rows in that source's own schema, so the jobs read
it exactly as they would read the live source:

* ``api_log_lines``         - lines of API log files with their path;
* ``request_messages``      - message-topic records (the Kafka source schema);
* ``request_shard_records`` - shard-stream records;
* ``request_log_files``     - lines of files landing in a watched folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglatency.sources.files import ANY_AGE

API_LOG_LINES_SCHEMA = "path STRING, value STRING"
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
SHARD_RECORD_SCHEMA = (
    "data BINARY, stream_name STRING, shard_id STRING, partition_key STRING, "
    "sequence_number STRING, arrival_ts TIMESTAMP"
)
LANDED_LINES_SCHEMA = "path STRING, modified_at TIMESTAMP, value STRING"

SCHEMAS = {
    "api_log_lines": API_LOG_LINES_SCHEMA,
    "request_messages": MESSAGE_SCHEMA,
    "request_shard_records": SHARD_RECORD_SCHEMA,
    "request_log_files": LANDED_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream: its file, or its part files, arrive as new input.

    The schema is fixed up front (a stream never infers it).  The path is given
    as a pattern that only the table matches: a pattern reads a single file and
    a folder of part files alike.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(root, name)[:-1] + "[t]")
