"""Outages, peak load, slow requests, health, percentiles, endpoints and latency
levels of hosts, each against plain Python over the same rows."""

import bisect
import collections
import math
import re

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from loglatency.plans import endpoints, latency_levels, outages, peak_load, request_analysis, slow_requests
from loglatency.streaming import host_health, percentiles


def _micros(ts):
    return bf.epoch_second(ts) * 10**6 + ts.microsecond


@pytest.fixture
def live(spark, table_dir):
    """(arrival in microseconds, host, elapsed, object) of kept live-topic records."""
    found = []
    for r in spark.read.parquet(f"{table_dir}/request_messages.parquet").where("topic = 'edge-timings'").collect():
        text = bf.decode(r.value)
        outcome, _, host, elapsed = bf.request_outcome(text)
        if outcome == "keep":
            found.append((_micros(r.timestamp), host, elapsed, bf.strict_object(text)))
    return found


@pytest.fixture
def shards(spark, table_dir):
    """(shard, sequence number, arrival in microseconds, host, elapsed, object) of kept deliveries."""
    found = []
    for r in spark.read.parquet(f"{table_dir}/request_shard_records.parquet").collect():
        text = bf.decode(r.data)
        outcome, _, host, elapsed = bf.request_outcome(text)
        if outcome == "keep":
            found.append((r.shard_id, r.sequence_number, _micros(r.arrival_ts), host, elapsed, bf.strict_object(text)))
    return found


def _in_seconds(df, *columns):
    return [tuple(r) for r in df.withColumns({c: F.unix_seconds(c) for c in columns}).collect()]


def _outages(incidents, min_hosts):
    """(start, end, hosts, peak) by looking at every second."""
    found, current = [], None
    for second in range(min(i[1] for i in incidents), max(i[2] for i in incidents) + 1):
        slow = {host for host, start, end in incidents if start <= second < end}
        if len(slow) >= min_hosts:
            current = current or [second, set(), 0]
            current[1] |= slow
            current[2] = max(current[2], len(slow))
        elif current:
            found.append((current[0], second, len(current[1]), current[2], sorted(current[1])))
            current = None
    return found


def test_outages_of_made_up_incidents(spark):
    incidents = [("a", 0, 10), ("a", 5, 20), ("b", 5, 12), ("c", 12, 15), ("a", 3600, 3610), ("b", 3601, 3605), ("c", 3605, 3700),
                 ("b", 3610, 3620), ("d", 3650, 3650 + 7200), ("e", 5000, 5001), ("f", 5001, 5003), ("g", 5004, 5005)]
    table = spark.createDataFrame(incidents, "host STRING, s LONG, e LONG").select(
        "host", F.timestamp_seconds("s").alias("started_at"), F.timestamp_seconds("e").alias("ended_at"))
    for min_hosts in (1, 2, 3):
        found = _in_seconds(outages.host_outages(table, min_hosts), "started_at", "ended_at")
        assert sorted(found) == _outages(incidents, min_hosts)
    assert outages.host_outages(table.limit(0)).collect() == []


def test_outages(spark, table_dir):
    incidents = _in_seconds(request_analysis.slow_host_incidents_query(spark, table_dir).select("host", "started_at", "ended_at"),
                            "started_at", "ended_at")
    busy = [i for i in incidents if i[1] < min(i[1] for i in incidents) + 20_000]
    found = _in_seconds(outages.host_outages_query(spark, table_dir), "started_at", "ended_at")
    end = max(i[2] for i in busy) - 100
    assert [f for f in sorted(found) if f[1] < end] == [o for o in _outages(busy, 2) if o[1] < end] and found


def test_peak_load(spark, table_dir, live):
    hour = 3_600_000_000
    by_host = collections.defaultdict(list)
    for arrival, host, elapsed, _ in live:
        by_host[host].append((arrival, elapsed))
    want = {}
    for host, records in by_host.items():
        for start, n in collections.Counter(a // hour * hour for a, _ in records).items():
            spans = [(a - 1000 * e, a) for a, e in records if e > 0 and a > start and a - 1000 * e < start + hour]
            moments = {start, *(b for b, _ in spans if b > start)}
            begins, ends = sorted(b for b, _ in spans), sorted(a for _, a in spans)
            peak = max((bisect.bisect_right(begins, m) - bisect.bisect_right(ends, m), -m) for m in moments)
            want[start, host] = n, peak[0], -peak[1]
    found = peak_load.host_peak_load_query(spark, table_dir).select(F.unix_micros("hour"), "host", "n_requests", "peak_requests", F.unix_micros("peak_at"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == want


def test_slow_request_context(spark, table_dir, live, shards):
    minutes = bf.windows([(a // 10**6, host, elapsed) for a, host, elapsed, _ in live], 60, 60)
    by_host = collections.defaultdict(list)
    for start, host in minutes:
        by_host[host].append(start)
    want = set()
    for shard, sequence, arrival, host, elapsed, _ in shards:
        if elapsed > 250:
            ended = [m for m in by_host[host] if (m + 60) * 10**6 <= arrival]
            want.add((shard, sequence, host, elapsed, *((max(ended), *minutes[max(ended), host]) if ended else (None,) * 3)))
    found = _in_seconds(slow_requests.slow_request_context_query(spark, table_dir).drop("arrival_ts"), "minute_start")
    assert len(found) == len(want) and set(found) == want


def test_host_health(spark, table_dir, live, shards):
    want = collections.defaultdict(lambda: [0, 0, 0] * 2)
    for side, records in enumerate(([(a, h, e, o) for a, h, e, o in live], [r[2:] for r in shards])):
        for arrival, host, elapsed, obj in records:
            status = obj.get("status")
            failed = isinstance(status, str) and re.fullmatch("5[0-9][0-9]", status, re.ASCII) is not None
            for start in range(arrival // 10**6 - 9, arrival // 10**6 + 1):
                row = want[start, host]
                row[3 * side] += 1
                row[3 * side + 1] += failed
                row[3 * side + 2] += elapsed
    for row in want.values():
        row[2], row[5] = (bf.trunc_div(t, n) if n else None for n, t in ((row[0], row[2]), (row[3], row[5])))
    found = _in_seconds(host_health.live_host_health_query(spark, table_dir), "window_start")
    assert len(found) == len(want) and {f[:2]: list(f[2:]) for f in found} == want


def test_latency_percentiles(spark, table_dir, live):
    windows = collections.defaultdict(list)
    for arrival, host, elapsed, _ in live:
        for start in range(arrival // 10**6 - 9, arrival // 10**6 + 1):
            windows[start, host].append(elapsed)
    want = {key: (len(v), sorted(v)[(len(v) + 1) // 2 - 1], sorted(v)[-(-99 * len(v) // 100) - 1]) for key, v in windows.items()}
    found = _in_seconds(percentiles.host_latency_percentiles_query(spark, table_dir), "window_start")
    assert {f[:2]: f[2:] for f in found} == want


def test_percentiles_of_many_records_are_close(spark, tmp_path):
    n = 200_000
    spark.range(n).select(F.lit("h").alias("host"), (F.col("id") * 7919 % n).alias("elapsed"), F.timestamp_seconds(F.lit(9)).alias("at")).repartition(
        8).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("host STRING, elapsed LONG, at TIMESTAMP").option("maxFilesPerTrigger", 3).parquet(f"{tmp_path}/in")
    percentiles.latency_percentiles_job(stream, f"{tmp_path}/ck", f"{tmp_path}/out", "at", length=10, slide=10)
    last = max(spark.read.parquet(f"{tmp_path}/out").collect(), key=lambda r: r.batch_id)
    assert last.n_requests == n and abs(last.median_elapsed - n / 2) < n / 200 and abs(last.p99_elapsed - 0.99 * n) < n / 200


def test_busiest_endpoints(spark, table_dir, live):
    counts = collections.defaultdict(lambda: [0, 0])
    for _, host, elapsed, obj in live:
        url = obj["request-uri"]
        url = url[next(i for i, c in enumerate(url) if c > " "):]
        while url[-1] <= " ":
            url = url[:-1]
        path = re.match(r"[^:]+://(?:[^/?#@]*@)?(?:\[[^\]]*\]|[^/?#:@]*)(?::[0-9]*)?([^?#]*)", url).group(1)
        counts[host, path][0] += 1
        counts[host, path][1] += elapsed
    want = {key: (n, n / len(live), bf.trunc_div(t, n)) for key, (n, t) in counts.items() if 1000 * n >= len(live)}
    found = endpoints.busiest_endpoints_query(spark, table_dir).collect()
    assert len(found) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def _levels(records):
    """(start, end, n, median) of each period of records (second, elapsed), by comparing all pairs."""
    records, n = sorted(records), len(records)
    seconds = [s for s, _ in records]
    best = (0, 0, None)
    balance = 0
    for i in range(n - 1):
        balance += sum((other > records[i][1]) - (other < records[i][1]) for _, other in records)
        if seconds[i] != seconds[i + 1] and (best[2] is None or abs(balance) > best[0]):
            best = abs(balance), -seconds[i], i + 1
    if best[2] and 2 * math.exp(-6 * best[0]**2 / (n**3 + n**2)) < 0.01:
        return _levels(records[:best[2]]) + _levels(records[best[2]:])
    return [(seconds[0], seconds[-1], n, sorted(e for _, e in records)[(n + 1) // 2 - 1])]


def test_latency_levels(spark, table_dir, live):
    by_host = collections.defaultdict(list)
    for arrival, host, elapsed, _ in live:
        by_host[host].append((arrival // 10**6, elapsed))
    want = {(host, *period) for host, records in by_host.items() for period in _levels(records)}
    found = _in_seconds(latency_levels.host_latency_levels_query(spark, table_dir), "started_at", "ended_at")
    assert len(found) == len(want) and set(found) == want
