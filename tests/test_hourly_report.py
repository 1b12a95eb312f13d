"""The hourly report against one pass over all files, and updates that fail half-way."""

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from loglatency.plans import hourly_report

UTC = dt.timezone.utc


def _said(text):
    said = bf.strict_object(text).get("@timestamp")
    if isinstance(said, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", said, re.ASCII):
        try:
            return dt.datetime.strptime(said, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=UTC)
        except ValueError:
            return None


def test_hourly_report(spark, table_dir):
    rows = collections.defaultdict(list)
    for r in spark.read.parquet(f"{table_dir}/request_log_files.parquet").collect():
        outcome, _, host, elapsed = bf.request_outcome(r.value)
        said = _said(r.value) if outcome == "keep" else None
        if said:
            run = (bf.epoch_second(r.modified_at) // 21600 + 1) * 21600
            rows[bf.epoch_second(said) // 3600 * 3600, host].append((elapsed, run))
    want = {key: (len(v), bf.trunc_div(sum(e for e, _ in v), len(v)), min(r for _, r in v), max(r for _, r in v)) for key, v in rows.items()}
    found = hourly_report.hourly_host_report_query(spark, table_dir)
    for column in ("hour", "published_at", "revised_at"):
        found = found.withColumn(column, F.unix_seconds(column))
    found = found.collect()
    assert len(found) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def _landed(spark, rows):
    """Made-up files, each with one record of the host "h" (path, landing hour, hour of the record, elapsed)."""
    line = '{"request-uri":"http://h/","timer-elapsed":"%d","@timestamp":"2014-04-28T%02d:30:00.000Z"}'
    return spark.createDataFrame([(path, 1398643200 + 3600 * landed, line % (elapsed, hour)) for path, landed, hour, elapsed in rows],
                                 "path STRING, modified_at LONG, value STRING").withColumn("modified_at", F.timestamp_seconds("modified_at"))
