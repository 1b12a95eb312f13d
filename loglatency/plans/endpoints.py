"""The busiest URL paths, found in bounded memory however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.functions.fields import json_string_field, url_path
from loglatency.operators.errors import keep_rows
from loglatency.operators.metrics import latency_sums, mean_toward_zero
from loglatency.operators.requests import URI_KEY, parse_request_text, validate_requests
from loglatency.plans.requests import LIVE_TOPIC
from loglatency.session import configure_session
from loglatency.sources.messages import message_payloads
from loglatency.sources.tables import read_table

PER_THOUSAND = 1
# A summary of this many counters misjudges no count by more than 3.5 / COUNTERS
# of all records, a small part of a thousandth.
COUNTERS = 65536
CANDIDATES = 2000


def busiest_endpoints(messages: DataFrame) -> DataFrame:
    """Host and path of every endpoint with a thousandth of all requests or more.

    A summary of fixed size tells which endpoints may be that busy, about a
    thousand at most; only their records are then counted exactly.
    """
    parsed = parse_request_text(message_payloads(messages, LIVE_TOPIC)).withColumn(
        "path", url_path(json_string_field(F.col("obj"), URI_KEY)))
    records = keep_rows(validate_requests(parsed), "drop").select("host", "path", "elapsed")
    # No host holds a line break, so the two parts can be told apart again.
    name = F.to_json(F.struct("host", "path"))
    summary = records.select(name.alias("name")).agg(
        F.expr(f"approx_top_k(name, {CANDIDATES}, {COUNTERS})").alias("top"), F.count(F.lit(1)).alias("total"))
    busy = summary.select("total", F.explode("top.item").alias("name"))
    return latency_sums(records.withColumn("name", name).join(F.broadcast(busy), "name"), ["host", "path", "total"]).where(
        F.col("n_requests") * 1000 >= F.col("total") * PER_THOUSAND).select(
        "host", "path", "n_requests", (F.col("n_requests") / F.col("total")).alias("share"),
        mean_toward_zero("sum_elapsed", "n_requests").alias("avg_elapsed"))


def busiest_endpoints_query(spark: SparkSession, root: str) -> DataFrame:
    """Busiest endpoints of the live topic."""
    configure_session(spark)
    return busiest_endpoints(read_table(spark, root, "request_messages"))
