"""Readers for the raw inputs, in batch and as streams."""

from loglatency.sources.files import read_log_files, watch_folder
from loglatency.sources.messages import kafka_stream, message_payloads, shard_payloads, shard_stream
from loglatency.sources.tables import (
    API_LOG_LINES_SCHEMA,
    LANDED_LINES_SCHEMA,
    MESSAGE_SCHEMA,
    SHARD_RECORD_SCHEMA,
    read_table,
    stream_table,
)

__all__ = [
    "API_LOG_LINES_SCHEMA",
    "LANDED_LINES_SCHEMA",
    "MESSAGE_SCHEMA",
    "SHARD_RECORD_SCHEMA",
    "kafka_stream",
    "message_payloads",
    "read_log_files",
    "read_table",
    "shard_payloads",
    "shard_stream",
    "stream_table",
    "watch_folder",
]
