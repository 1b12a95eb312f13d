"""Each building block of the jobs, run on its own over the raw tables.

These small queries show what every operator does on real input, one
operator at a time: the scans and payload decoding, the record filters and
projections, the typed field readers, the aggregations and the time
operators.  Each takes ``(spark, root)`` with the tables stored as
``<root>/<table>.parquet`` and returns a DataFrame; the streaming ones run
their stream to the end under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.functions.fields import (
    decode_utf8,
    elapsed_from_text,
    json_float_field,
    json_string_field,
    strip_log_prefix,
    url_host,
)
from loglatency.functions.json import json_field_kind, json_object, parse_json_lenient
from loglatency.operators.api_lines import API_KEYS, api_calls, in_service_day
from loglatency.operators.metrics import latency_sums, mean_toward_zero, slow_call_counts, slow_ratio
from loglatency.operators.records import drop_empty_lines, project_api_calls, project_message_value, require_fields
from loglatency.operators.windows import arrival_second
from loglatency.plans.host_latency import sliding_host_latency
from loglatency.plans.requests import LIVE_TOPIC, kafka_timings, shard_timings
from loglatency.plans.slow_calls import DEFAULT_DAY, DEFAULT_SERVICE, report_lines, slow_call_report, write_report
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.messages import message_payloads, shard_payloads
from loglatency.sources.tables import read_table, stream_table
from loglatency.streaming.runner import batch_folder_sink, prepare_output, read_batches, start_stream
from loglatency.streaming.snapshot import live_snapshot_job, read_snapshot


def _lines(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, "api_log_lines")


def _objects(spark: SparkSession, root: str) -> DataFrame:
    """API lines with a ``{``, with ``obj``: the text from the brace as one JSON object (or NULL)."""
    lines = _lines(spark, root).where(F.instr("value", "{") > 0)
    return lines.select("path", "value", F.explode(F.array(json_object(strip_log_prefix(F.col("value"))))).alias("obj"))


def _live_messages(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, "request_messages").where(F.col("topic") == LIVE_TOPIC)


def _stream_to_rows(stream: DataFrame, name: str) -> DataFrame:
    """Runs a stateless stream to the end, appending each batch to a folder,
    and returns every row written."""
    spark = stream.sparkSession
    work = new_work_dir(spark, name)
    prepare_output(spark, f"{work}/rows", stream.schema)
    start_stream(stream, f"{work}/checkpoint", batch_folder_sink(f"{work}/rows"), "append")
    return read_batches(spark, f"{work}/rows").drop("batch_id")


# ------------------------------------------------------------ scans and sinks


def scan_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of one service's log files of one day, chosen by their path."""
    return _lines(spark, root).where(in_service_day(F.col("path"), DEFAULT_SERVICE, DEFAULT_DAY))


def ingest_kafka_records(spark: SparkSession, root: str) -> DataFrame:
    """The live topic read as a stream: key dropped, payload decoded, empty messages left out."""
    configure_session(spark)
    return _stream_to_rows(message_payloads(stream_table(spark, root, "request_messages"), LIVE_TOPIC),
                           "ingest_kafka_records")


def ingest_binary_records(spark: SparkSession, root: str) -> DataFrame:
    """The shard stream read as a stream, one decoded record per delivery."""
    configure_session(spark)
    return _stream_to_rows(shard_payloads(stream_table(spark, root, "request_shard_records")),
                           "ingest_binary_records")


def write_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """The slow-call report written to a report folder and a text folder; the text lines read back."""
    configure_session(spark)
    work = new_work_dir(spark, "write_batch_report")
    write_report(slow_call_report(read_table(spark, root, "api_log_lines")), f"{work}/report", f"{work}/text")
    return spark.read.text(f"{work}/text").withColumnRenamed("value", "line")


# ------------------------------------------------------ filters and projections


def drop_empty_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """API log lines of non-zero length (blank lines stay)."""
    return drop_empty_lines(_lines(spark, root))


def require_fields_query(spark: SparkSession, root: str) -> DataFrame:
    """API log lines whose object has application, api_name and duration (a null counts)."""
    return require_fields(_objects(spark, root), API_KEYS).select("path", "value")


def project_message_value_query(spark: SparkSession, root: str) -> DataFrame:
    """Live-topic messages reduced to payload text and timestamp."""
    return project_message_value(_live_messages(spark, root))


def project_api_calls_query(spark: SparkSession, root: str) -> DataFrame:
    """Objects of API log lines reduced to application, api_name and duration."""
    return project_api_calls(require_fields(_objects(spark, root), API_KEYS), text=strip_log_prefix(F.col("value")))


def project_request_timings_query(spark: SparkSession, root: str) -> DataFrame:
    """Live-topic records reduced to host and elapsed time (kept records)."""
    return kafka_timings(_live_messages(spark, root)).select("host", "elapsed")


# ------------------------------------------------------------------- aggregates


def count_calls_by_api(spark: SparkSession, root: str) -> DataFrame:
    """Kept calls per application and API over the whole archive."""
    return api_calls(_lines(spark, root)).groupBy("application", "api_name").agg(F.count(F.lit(1)).alias("n_calls"))


def count_slow_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls slower than 250 ms per application and API over the whole archive."""
    return slow_call_counts(api_calls(_lines(spark, root)), ["application", "api_name"]).select(
        "application", "api_name", "n_slow")


def slow_call_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Slow calls over all calls, as a 32-bit float, per application and API over the whole archive."""
    counts = slow_call_counts(api_calls(_lines(spark, root)), ["application", "api_name"])
    return counts.select("application", "api_name", slow_ratio(F.col("n_slow"), F.col("n_calls")).alias("slow_ratio"))


def count_requests_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Kept live-topic records per host."""
    return kafka_timings(_live_messages(spark, root)).groupBy("host").agg(F.count(F.lit(1)).alias("n_requests"))


def mean_elapsed_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Exact integer mean elapsed time per host on the live topic, truncated toward zero."""
    sums = latency_sums(kafka_timings(_live_messages(spark, root)), ["host"])
    return sums.select("host", mean_toward_zero("sum_elapsed", "n_requests").alias("avg_elapsed"))


# ------------------------------------------------------------- field readers


def strip_log_prefix_query(spark: SparkSession, root: str) -> DataFrame:
    """Each API log line with the text from its first ``{`` (NULL without one)."""
    return _lines(spark, root).select("path", "value", strip_log_prefix(F.col("value")).alias("json_text"))


def parse_json_lenient_query(spark: SparkSession, root: str) -> DataFrame:
    """Each live-topic payload as a JSON object, ``{}`` when it is not exactly one."""
    texts = message_payloads(_live_messages(spark, root))
    return texts.select("partition", "offset", F.to_json(parse_json_lenient(F.col("text"))).alias("json"))


def json_string_field_query(spark: SparkSession, root: str) -> DataFrame:
    """``request-uri`` of each live-topic object when it is a JSON string."""
    texts = message_payloads(_live_messages(spark, root))
    objs = texts.select("partition", "offset", F.explode(F.array(json_object(F.col("text")))).alias("obj"))
    return objs.select("partition", "offset", json_string_field(F.col("obj"), "request-uri").alias("request_uri"))


def json_float_field_query(spark: SparkSession, root: str) -> DataFrame:
    """``duration`` of each API line object when it is a JSON number (or null), as a 32-bit float."""
    objs = _objects(spark, root)
    kind = json_field_kind(F.col("obj"), "duration")
    numeric = kind.isin("BIGINT", "DOUBLE", "VOID") | kind.startswith("DECIMAL(")
    duration = json_float_field(F.col("obj"), "duration", strip_log_prefix(F.col("value")))
    return objs.where(numeric).select("path", "value", duration.alias("duration"))


def json_long_from_string_query(spark: SparkSession, root: str) -> DataFrame:
    """``timer-elapsed`` of each live-topic object: the 64-bit integer its string holds (NULL if none)."""
    texts = message_payloads(_live_messages(spark, root))
    objs = texts.select("partition", "offset", F.explode(F.array(json_object(F.col("text")))).alias("obj"))
    raw = json_string_field(F.col("obj"), "timer-elapsed")
    return objs.select("partition", "offset", raw.alias("elapsed_text"), elapsed_from_text(raw).alias("elapsed"))


def url_host_query(spark: SparkSession, root: str) -> DataFrame:
    """Host of each live-topic ``request-uri`` string (NULL when the URL is not accepted)."""
    uris = json_string_field_query(spark, root).where(F.col("request_uri").isNotNull())
    return uris.select("partition", "offset", "request_uri", url_host(F.col("request_uri")).alias("host"))


def decode_utf8_query(spark: SparkSession, root: str) -> DataFrame:
    """Each shard delivery's payload decoded as UTF-8 with replacement."""
    configure_session(spark)
    records = read_table(spark, root, "request_shard_records")
    return records.select("shard_id", "sequence_number", decode_utf8(F.col("data")).alias("text"))


def format_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The slow-call report rendered as ``((app,api),(ratio,n))`` lines."""
    configure_session(spark)
    return report_lines(slow_call_report(read_table(spark, root, "api_log_lines")))


# ------------------------------------------------------------------- time


def assign_arrival_second(spark: SparkSession, root: str) -> DataFrame:
    """Kept shard records with the whole UTC second they arrived in."""
    configure_session(spark)
    timings = shard_timings(read_table(spark, root, "request_shard_records"))
    return timings.select("shard_id", "sequence_number", "host", "elapsed",
                          arrival_second(F.col("arrival_ts")).alias("arrival_second"))


def sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second windows sliding by one second over the shard records, in batch."""
    configure_session(spark)
    return sliding_host_latency(shard_timings(read_table(spark, root, "request_shard_records")), "arrival_ts")


def trailing_window_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The live snapshot's state function run over the shard stream, its
    clock held at the latest arrival second: each host seen in the last ten
    seconds with its count and mean."""
    configure_session(spark)
    records = read_table(spark, root, "request_shard_records")
    work = new_work_dir(spark, "trailing_window_snapshot")
    as_of_table = f"{work}/as_of"
    records.select(F.max(arrival_second(F.col("arrival_ts"))).alias("as_of")).write.parquet(as_of_table)
    as_of = spark.read.parquet(as_of_table).first()["as_of"]
    timings = shard_timings(stream_table(spark, root, "request_shard_records"))
    live_snapshot_job(timings, f"{work}/checkpoint", f"{work}/snapshots",
                      clock=lambda state: as_of, trigger="available_now")
    return read_snapshot(spark, f"{work}/snapshots", as_of)
