"""Lag of record times behind the stream position, against plain Python."""

import collections
import datetime as dt
import re

import brute_force as bf
from loglatency.plans import record_lag

EPOCH = dt.datetime(1970, 1, 1)


def _micros(when):
    return (when.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)


def _record_time(value):
    text = (bf.strict_object(value) or {}).get("@timestamp")
    if isinstance(text, str) and re.fullmatch(r"[0-9-]{10}T[0-9:]{8}\.[0-9]{3}Z", text):
        try:
            return _micros(dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ"))
        except ValueError:
            pass
    return None


def test_late_record_report(spark, table_dir):
    read = lambda name: spark.read.parquet(f"{table_dir}/{name}.parquet").collect()
    parts = collections.defaultdict(list)
    for r in read("request_messages"):
        parts["topic:" + r.topic, r.partition].append((r.offset, _micros(r.timestamp)))
    for stream, shard, number, at in {(r.stream_name, r.shard_id, r.sequence_number, r.arrival_ts) for r in read("request_shard_records")}:
        parts["stream:" + stream, shard].append((int(number), _micros(at)))
    for r in read("request_log_files"):
        if _record_time(r.value) is not None:
            parts["folder", ""].append((_micros(r.modified_at), _record_time(r.value)))
    lags = collections.defaultdict(list)
    for (source, _), records in parts.items():
        latest = before = None
        position = None
        for at, time in sorted(records):
            if at != position:
                position, before = at, latest
            lags[source].append(max(0, before - time) if before is not None else 0)
            latest = time if latest is None else max(latest, time)
    want = set()
    for source, found in lags.items():
        found.sort()
        at = [found[-(-len(found) * p // 1000) - 1] for p in (990, 999, 1000)]
        want.add((source, len(found), sum(lag > 0 for lag in found), *at))
    assert {tuple(r) for r in record_lag.late_record_report_query(spark, table_dir).collect()} == want
