"""Host latency: batch windows, daily and snapshot views against plain Python."""

import datetime as dt

from pyspark.sql import functions as F

import brute_force as bf
from loglatency.plans import host_latency, requests
from test_requests import RECORDS, _messages



def _as_dict(df, key_cols):
    return {tuple(r[c] for c in key_cols): (r.n_requests, r.avg_elapsed) for r in df.collect()}







def _window_map(df):
    """{(epoch second of window_start, host): (n, avg)}; timestamps come back in local time."""
    out = {}
    for r in df.select(F.unix_seconds("window_start").alias("w"), "host", "n_requests", "avg_elapsed").collect():
        out[(r.w, r.host)] = (r.n_requests, r.avg_elapsed)
    return out


def test_hand_made_windows_exact(spark):
    msgs = _messages(spark, [(s, t) for s, t, _, _ in RECORDS])
    got = _window_map(host_latency.sliding_host_latency(requests.kafka_timings(msgs), "arrival_ts"))
    assert got[(-9, "a.example.com")] == (2, 12)
    assert got[(0, "A.example.com")] == (1, 7)
    assert got[(0, "a.example.com")] == (3, 15)
    assert got[(0, "b.example.com")] == (2, -3)
    assert got[(0, "my_host.example.com")] == (1, 1)
    assert got[(1, "a.example.com")] == (2, 60)
    assert len(got) == 50


def _shard_records(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/request_shard_records.parquet")
    recs = []
    for r in raw.collect():
        o = bf.request_outcome(bf.decode(r.data))
        if o[0] == "keep":
            recs.append((bf.epoch_second(r.arrival_ts), o[2], o[3]))
    return raw, recs


def test_shard_windows_match_plain_python(spark, table_dir):
    raw, recs = _shard_records(spark, table_dir)
    got = _window_map(host_latency.sliding_host_latency(requests.shard_timings(raw), "arrival_ts"))
    assert got == bf.windows(recs)
    assert sum(n for n, _ in got.values()) == 10 * len(recs)


def test_kafka_daily_tumbling_match_plain_python(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/request_messages.parquet")
    recs = []
    for r in raw.collect():
        if r.topic != "edge-timings":
            continue
        o = bf.request_outcome(bf.decode(r.value))
        if o[0] == "keep":
            recs.append((bf.epoch_second(r.timestamp), o[2], o[3]))
    timings = requests.kafka_timings(raw, topic="edge-timings")
    assert _window_map(host_latency.sliding_host_latency(timings, "arrival_ts")) == bf.windows(recs)
    assert _window_map(host_latency.sliding_host_latency(timings, "arrival_ts", 60, 60)) == bf.windows(recs, 60, 60)
    daily = {(str(r.day), r.host): (r.n_requests, r.avg_elapsed) for r in host_latency.daily_host_latency(timings).collect()}
    want = bf.grouped(((str(dt.datetime.fromtimestamp(s, dt.timezone.utc).date()), h), e) for s, h, e in recs)
    assert daily == want


def test_snapshot_equals_window_at_as_of(spark, table_dir):
    raw, recs = _shard_records(spark, table_dir)
    timings = requests.shard_timings(raw)
    as_of = max(s for s, _, _ in recs)
    snap = {r.host: (r.n_requests, r.avg_elapsed) for r in host_latency.host_snapshot(timings).collect()}
    windows = bf.windows(recs)
    assert snap == {h: v for (w, h), v in windows.items() if w == as_of - 9}
    earlier = as_of - 3600
    snap2 = {r.host: (r.n_requests, r.avg_elapsed) for r in host_latency.host_snapshot(timings, as_of=earlier).collect()}
    assert snap2 == {h: v for (w, h), v in windows.items() if w == earlier - 9}


def test_backfill_range_and_overwrite(spark, table_dir, tmp_path):
    raw = spark.read.parquet(f"{table_dir}/request_log_files.parquet")
    timings = requests.landed_timings(raw)
    recs = []
    for r in raw.collect():
        o = bf.request_outcome(r.value)
        if o[0] == "keep":
            recs.append((bf.epoch_second(r.modified_at), o[2], o[3]))
    full = host_latency.sliding_host_latency(timings, "modified_at")
    assert _window_map(full) == bf.windows(recs)
    lo, hi = sorted(s for s, _, _ in recs)[len(recs) // 3], sorted(s for s, _, _ in recs)[2 * len(recs) // 3]
    part = host_latency.sliding_host_latency(timings, "modified_at", from_second=lo, to_second=hi)
    assert _window_map(part) == bf.windows([x for x in recs if lo <= x[0] < hi])
    out = str(tmp_path / "history")
    host_latency.write_backfill(timings, "modified_at", out, 0, 2**40)
    assert _window_map(spark.read.parquet(out)) == _window_map(full)
    # rebuilding a range from the same records changes nothing, at its edges neither
    host_latency.write_backfill(timings, "modified_at", out, lo, hi)
    assert _window_map(spark.read.parquet(out)) == _window_map(full)
    # once the records of a range are gone, so are the windows only they were in
    left = timings.where((F.unix_seconds("modified_at") < lo) | (F.unix_seconds("modified_at") >= hi))
    host_latency.write_backfill(left, "modified_at", out, lo, hi)
    assert _window_map(spark.read.parquet(out)) == bf.windows([x for x in recs if not lo <= x[0] < hi])


def test_sums_beyond_64_bits_stay_exact(spark):
    big = 9223372036854775807
    rows = [(0, '{"request-uri":"http://h/","timer-elapsed":"%d"}' % v) for v in (big, big, -big + 1)]
    timings = requests.kafka_timings(_messages(spark, rows))
    got = _window_map(host_latency.sliding_host_latency(timings, "arrival_ts"))
    assert got[(0, "h")] == (3, bf.trunc_div(big + big - big + 1, 3))
    two = requests.kafka_timings(_messages(spark, rows[:2]))
    assert _window_map(host_latency.sliding_host_latency(two, "arrival_ts"))[(0, "h")] == (2, big)
    daily = host_latency.daily_host_latency(two).first()
    assert (daily.n_requests, daily.avg_elapsed) == (2, big)
