"""Message topics and shard streams, reduced to payload text.

Both transports deliver binary payloads.  The text of a payload is its bytes
decoded as UTF-8, each invalid sequence becoming U+FFFD, with nothing trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.functions.fields import decode_utf8


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One topic as a stream in the message source schema.

    ``starting_offsets="latest"`` ignores the backlog on the first start only;
    a restart resumes from the offsets in its checkpoint.  Needs the Kafka
    connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


# Column names a shard-stream connector commonly uses, mapped to the record
# schema the jobs read (``request_shard_records``).
SHARD_CONNECTOR_COLUMNS = {
    "data": "data",
    "streamName": "stream_name",
    "shardId": "shard_id",
    "partitionKey": "partition_key",
    "sequenceNumber": "sequence_number",
    "approximateArrivalTimestamp": "arrival_ts",
}


def shard_stream(
    spark: SparkSession,
    fmt: str,
    options: dict[str, str],
    columns: dict[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """A shard stream read with the connector ``fmt`` the deployment supplies,
    as rows in the shard record schema.

    ``columns`` maps the connector's column names to ``data, stream_name,
    shard_id, partition_key, sequence_number, arrival_ts`` (default: the
    common connector names); ``schema`` is for sources that need one given.
    Start position (for example the newest record
    on first start) and checkpointing of shard positions are the connector's
    options; a restart resumes from the query's checkpoint.
    """
    reader = spark.readStream.format(fmt)
    if schema:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    mapping = columns or SHARD_CONNECTOR_COLUMNS
    return raw.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def message_payloads(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages of ``topic`` (all topics when None) with a non-null payload, as
    ``topic, partition, offset, arrival_ts, text``; the key is dropped."""
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    return messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_ts"),
        decode_utf8(F.col("value")).alias("text"),
    )


def message_texts(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """All messages of ``topic`` (all when None) with ``text`` decoded; a NULL
    payload keeps a NULL text, so validation can report it."""
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    return messages.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_ts"),
        decode_utf8(F.col("value")).alias("text"),
    )


def shard_payloads(records: DataFrame) -> DataFrame:
    """Shard records as ``shard_id, sequence_number, arrival_ts, text``."""
    return records.select(
        "shard_id", "sequence_number", "arrival_ts", decode_utf8(F.col("data")).alias("text")
    )
