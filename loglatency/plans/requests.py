"""Request-timing records from the three transports: payload text, validation,
typed timings, URL hosts and quarantine.

* message topic: ``request_messages`` rows (the Kafka source schema);
* shard stream: ``request_shard_records`` rows;
* watched folder: ``request_log_files`` rows (``path, modified_at, value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.functions.fields import decode_utf8, json_string_field, url_host
from loglatency.functions.json import json_object
from loglatency.operators.errors import error_rows
from loglatency.operators.requests import URI_KEY, parse_request_text, request_timings, validate_requests
from loglatency.session import configure_session
from loglatency.sources.messages import message_payloads, message_texts, shard_payloads
from loglatency.sources.tables import read_table

LIVE_TOPIC = "edge-timings"


# ------------------------------------------------------------------ payload text


def kafka_message_text(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """``partition, offset, arrival_ts, text`` for each non-null message of ``topic``."""
    return message_payloads(messages, topic).select("partition", "offset", "arrival_ts", "text")


def shard_payload_text(records: DataFrame) -> DataFrame:
    """One row per distinct record (``shard_id, sequence_number``) with its
    ``arrival_ts``, decoded ``text`` and ``n_deliveries``.

    Deliveries of one record are identical, so they are counted first and each
    payload is decoded once.
    """
    distinct = _distinct_records(records)
    return distinct.select(
        "shard_id", "sequence_number", "arrival_ts", decode_utf8(F.col("data")).alias("text"), "n_deliveries"
    )


def _distinct_records(records: DataFrame) -> DataFrame:
    """Shard records with their number of deliveries.  Those of one record are
    identical, so grouping by all columns brings them together without a sort."""
    return records.groupBy("shard_id", "sequence_number", "arrival_ts", "data").agg(
        F.count(F.lit(1)).alias("n_deliveries"))


# -------------------------------------------------------------------- validation


def message_outcomes(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, outcome, reason`` for every message of every topic."""
    texts = message_texts(messages)
    return validate_requests(parse_request_text(texts)).select("topic", "partition", "offset", "outcome", "reason")


def shard_outcomes(records: DataFrame) -> DataFrame:
    """``shard_id, sequence_number, n_deliveries, outcome, reason`` per distinct record."""
    distinct = _distinct_records(records)
    texts = distinct.select("shard_id", "sequence_number", "n_deliveries", decode_utf8(F.col("data")).alias("text"))
    return validate_requests(parse_request_text(texts)).select(
        "shard_id", "sequence_number", "n_deliveries", "outcome", "reason"
    )


def landed_line_outcomes(landed: DataFrame) -> DataFrame:
    """``path, value, n_lines, outcome, reason`` per distinct line of landed files."""
    distinct = landed.groupBy("path", "value").agg(F.count(F.lit(1)).alias("n_lines"))
    return validate_requests(parse_request_text(distinct, "value"), "value").select(
        "path", "value", "n_lines", "outcome", "reason"
    )


# ----------------------------------------------------------------- typed timings


def kafka_timings(messages: DataFrame, on_error: str = "drop", topic: str | None = None) -> DataFrame:
    """``topic, partition, offset, arrival_ts, host, elapsed`` per kept message."""
    texts = message_payloads(messages, topic)
    return request_timings(texts, on_error).select("topic", "partition", "offset", "arrival_ts", "host", "elapsed")


def shard_timings(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """``shard_id, sequence_number, arrival_ts, host, elapsed`` per kept delivery."""
    return request_timings(shard_payloads(records), on_error).select(
        "shard_id", "sequence_number", "arrival_ts", "host", "elapsed"
    )


def landed_timings(landed: DataFrame, on_error: str = "drop") -> DataFrame:
    """``path, modified_at, host, elapsed`` per kept line of landed files."""
    return request_timings(landed, on_error, text_col="value").select("path", "modified_at", "host", "elapsed")


def uri_hosts(messages: DataFrame) -> DataFrame:
    """One row per distinct ``request-uri`` string in the messages of every
    topic: ``uri, valid, host, n_records``.  Only messages that are one JSON
    object whose ``request-uri`` is a JSON string take part."""
    texts = message_texts(messages).where(F.col("text").isNotNull())
    objs = texts.select(F.explode(F.array(json_object(F.col("text")))).alias("obj"))
    uris = objs.select(json_string_field(F.col("obj"), URI_KEY).alias("uri")).where(F.col("uri").isNotNull())
    counted = uris.groupBy("uri").agg(F.count(F.lit(1)).alias("n_records"))
    return counted.select(
        "uri", url_host(F.col("uri")).isNotNull().alias("valid"), url_host(F.col("uri")).alias("host"), "n_records"
    )


# ------------------------------------------------------------------ writing jobs


def _write_timings(timings: DataFrame, errors: DataFrame, output: str, quarantine: str) -> None:
    timings.write.mode("errorifexists").parquet(output)
    errors.write.mode("errorifexists").parquet(quarantine)


def write_message_timings(messages: DataFrame, output: str, quarantine: str) -> None:
    """Typed timings of every kept message, and error messages with their reason."""
    validated = validate_requests(parse_request_text(message_texts(messages)))
    kept = validated.where(F.col("outcome") == "keep").select(
        "topic", "partition", "offset", "arrival_ts", "host", "elapsed"
    )
    errors = error_rows(validated).select("topic", "partition", "offset", "text", "reason")
    _write_timings(kept, errors, output, quarantine)


def write_shard_timings(records: DataFrame, output: str, quarantine: str) -> None:
    """Typed timings of every kept shard delivery, and error records with their reason."""
    validated = validate_requests(parse_request_text(shard_payloads(records)))
    kept = validated.where(F.col("outcome") == "keep").select(
        "shard_id", "sequence_number", "arrival_ts", "host", "elapsed"
    )
    errors = error_rows(validated).select("shard_id", "sequence_number", "text", "reason")
    _write_timings(kept, errors, output, quarantine)


def write_landed_timings(landed: DataFrame, output: str, quarantine: str) -> None:
    """Typed timings of every kept landed line, and error lines with their reason."""
    validated = validate_requests(parse_request_text(landed, "value"), "value")
    kept = validated.where(F.col("outcome") == "keep").select("path", "modified_at", "host", "elapsed")
    errors = error_rows(validated).select("path", "value", "reason")
    _write_timings(kept, errors, output, quarantine)


def write_outcome_quarantine(outcomes: DataFrame, quarantine: str) -> DataFrame:
    """Writes the error rows of an outcome table with their reason; returns the outcomes."""
    error_rows(outcomes).write.mode("errorifexists").parquet(quarantine)
    return outcomes


# ------------------------------------------------------- entry points over tables


def kafka_message_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Payload text of each non-empty message on the live topic."""
    configure_session(spark)
    return kafka_message_text(read_table(spark, root, "request_messages"))


def shard_payload_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Payload text of each distinct shard record."""
    configure_session(spark)
    return shard_payload_text(read_table(spark, root, "request_shard_records"))


def request_outcomes_kafka_query(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every message on both topics."""
    configure_session(spark)
    return message_outcomes(read_table(spark, root, "request_messages"))


def request_outcomes_shards_query(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct shard record."""
    configure_session(spark)
    return shard_outcomes(read_table(spark, root, "request_shard_records"))


def request_outcomes_directory_query(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct line of the landed request log files."""
    configure_session(spark)
    return landed_line_outcomes(read_table(spark, root, "request_log_files"))


def request_timings_kafka_query(spark: SparkSession, root: str) -> DataFrame:
    """Typed timings of every kept message on both topics."""
    configure_session(spark)
    return kafka_timings(read_table(spark, root, "request_messages"))


def request_timings_shards_query(spark: SparkSession, root: str) -> DataFrame:
    """Typed timings of every kept shard delivery."""
    configure_session(spark)
    return shard_timings(read_table(spark, root, "request_shard_records"))


def request_timings_directory_query(spark: SparkSession, root: str) -> DataFrame:
    """Typed timings of every kept line of the landed request log files."""
    configure_session(spark)
    return landed_timings(read_table(spark, root, "request_log_files"))


def request_uri_hosts_query(spark: SparkSession, root: str) -> DataFrame:
    """Host (or invalid) of every distinct request URL on both topics."""
    configure_session(spark)
    return uri_hosts(read_table(spark, root, "request_messages"))


# ---------------------------------------------------------------- record quality


def request_reasons(messages: DataFrame, records: DataFrame, landed: DataFrame) -> DataFrame:
    """Data-quality summary across the three transports: per ``source``
    (``topic:<name>``, ``shards`` or ``folder``), outcome and reason, the
    number of records (every message, delivery and line counted)."""
    topics = validate_requests(parse_request_text(message_texts(messages))).select(
        F.concat(F.lit("topic:"), F.col("topic")).alias("source"), "outcome", "reason")
    shards = validate_requests(parse_request_text(shard_payloads(records))).select(
        F.lit("shards").alias("source"), "outcome", "reason")
    folder = validate_requests(parse_request_text(landed, "value"), "value").select(
        F.lit("folder").alias("source"), "outcome", "reason")
    return topics.unionByName(shards).unionByName(folder).groupBy("source", "outcome", "reason").agg(
        F.count(F.lit(1)).alias("n_records"))


def request_reasons_query(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and reason counts of request records per transport."""
    configure_session(spark)
    return request_reasons(read_table(spark, root, "request_messages"),
                           read_table(spark, root, "request_shard_records"),
                           read_table(spark, root, "request_log_files"))
