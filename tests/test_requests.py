"""Request records: outcomes, typed timings, URL hosts and payload text."""

import collections

from pyspark.sql import functions as F

import brute_force as bf
from loglatency.plans import requests

# (arrival second, record, outcome, reason): hand-made records covering each rule.
RECORDS = [
    (0, '{"request-uri":"http://a.example.com/x","timer-elapsed":"10"}', "keep", None),
    (0, '{"request-uri":"https://u@a.example.com:8443/y?q=1","timer-elapsed":"15"}', "keep", None),
    (5, '{"request-uri":"http://b.example.com/","timer-elapsed":"-7"}', "keep", None),
    (5, '{"request-uri":"http://b.example.com/","timer-elapsed":"0"}', "keep", None),
    (5, '{"request-uri":"http://A.example.com/","timer-elapsed":"007"}', "keep", None),
    (5, '{"request-uri":"http://my_host.example.com/","timer-elapsed":"1"}', "keep", None),
    (9, '{"request-uri":"http://a.example.com/a b","timer-elapsed":"20"}', "keep", None),
    (10, '{"request-uri":"http://a.example.com/","timer-elapsed":"100"}', "keep", None),
    (5, "not json", "skip", "not_object"),
    (5, '[{"request-uri":"http://a.example.com/","timer-elapsed":"1"}]', "skip", "not_object"),
    (5, 'INFO {"request-uri":"http://a.example.com/","timer-elapsed":"1"}', "skip", "not_object"),
    (5, '{"request-uri":"http://a.example.com/"}', "skip", "missing_key"),
    (5, '{"request-uri":"http://a.example.com/","timer-elapsed":12}', "error", "elapsed_type"),
    (5, '{"request-uri":"http://a.example.com/","timer-elapsed":"12.5"}', "error", "elapsed_value"),
    (5, '{"request-uri":"http://a.example.com/","timer-elapsed":" 12 "}', "error", "elapsed_value"),
    (5, '{"request-uri":"/relative","timer-elapsed":"1"}', "error", "url"),
    (5, '{"request-uri":"foo://a.example.com/","timer-elapsed":"1"}', "error", "url"),
    (5, '{"request-uri":7,"timer-elapsed":"1"}', "error", "uri_type"),
    (5, '{"request-uri":null,"timer-elapsed":null}', "error", "uri_type"),
    (5, '{"request-uri":"http://a/","timer-elapsed":"1"} x', "skip", "not_object"),
]


def _messages(spark, rows):
    data = [
        (None, None if text is None else bytearray(text.encode()), "edge-timings", 0, i, sec, 0)
        for i, (sec, text) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, s BIGINT, timestampType INT")
    return df.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), "timestampType")


def test_outcomes_of_hand_made_records(spark):
    msgs = _messages(spark, [(s, t) for s, t, _, _ in RECORDS] + [(0, None)])
    got = {r.offset: (r.outcome, r.reason) for r in requests.message_outcomes(msgs).collect()}
    for i, (_, text, outcome, reason) in enumerate(RECORDS):
        assert got[i] == (outcome, reason), text
        assert bf.request_outcome(text)[:2] == (outcome, reason), text
    assert got[len(RECORDS)] == ("skip", "null_payload")
    timings = requests.kafka_timings(msgs).orderBy("offset").collect()
    assert [(r.host, r.elapsed) for r in timings] == [
        ("a.example.com", 10), ("a.example.com", 15), ("b.example.com", -7), ("b.example.com", 0),
        ("A.example.com", 7), ("my_host.example.com", 1), ("a.example.com", 20), ("a.example.com", 100),
    ]


def test_message_outcomes_and_timings_match_the_plain_rules(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/request_messages.parquet")
    rows = raw.collect()
    want = {(r.topic, r.partition, r.offset): bf.request_outcome(bf.decode(r.value)) for r in rows}
    got = requests.message_outcomes(raw).collect()
    assert len(got) == len(rows)
    for r in got:
        assert want[(r.topic, r.partition, r.offset)][:2] == (r.outcome, r.reason)
    timings = {(r.topic, r.partition, r.offset): (r.host, r.elapsed) for r in requests.kafka_timings(raw).collect()}
    assert timings == {k: v[2:] for k, v in want.items() if v[0] == "keep"}


def test_shard_outcomes_and_timings(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/request_shard_records.parquet")
    rows = raw.collect()
    deliveries = collections.Counter((r.shard_id, r.sequence_number) for r in rows)
    data = {(r.shard_id, r.sequence_number): r for r in rows}
    got = requests.shard_outcomes(raw).collect()
    assert len(got) == len(deliveries)
    for r in got:
        key = (r.shard_id, r.sequence_number)
        assert r.n_deliveries == deliveries[key]
        assert bf.request_outcome(bf.decode(data[key].data))[:2] == (r.outcome, r.reason)
    timings = collections.Counter((r.shard_id, r.sequence_number, r.host, r.elapsed) for r in requests.shard_timings(raw).collect())
    want = collections.Counter()
    for r in rows:
        o = bf.request_outcome(bf.decode(r.data))
        if o[0] == "keep":
            want[(r.shard_id, r.sequence_number, o[2], o[3])] += 1
    assert timings == want
    texts = {(r.shard_id, r.sequence_number): (r.text, r.n_deliveries) for r in requests.shard_payload_text(raw).collect()}
    assert texts == {k: (bf.decode(data[k].data), n) for k, n in deliveries.items()}


def test_landed_lines(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/request_log_files.parquet")
    rows = raw.collect()
    got = requests.landed_line_outcomes(raw).collect()
    assert sum(r.n_lines for r in got) == len(rows)
    for r in got:
        assert bf.request_outcome(r.value)[:2] == (r.outcome, r.reason)
    timings = collections.Counter((r.path, r.host, r.elapsed) for r in requests.landed_timings(raw).collect())
    want = collections.Counter()
    for r in rows:
        o = bf.request_outcome(r.value)
        if o[0] == "keep":
            want[(r.path, o[2], o[3])] += 1
    assert timings == want


def test_uri_hosts_and_message_text(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/request_messages.parquet")
    want = collections.Counter()
    for r in raw.collect():
        if r.value is None:
            continue
        obj = bf.strict_object(bf.decode(r.value))
        if obj is not None and isinstance(obj.get("request-uri"), str):
            want[obj["request-uri"]] += 1
    got = {r.uri: (r.valid, r.host, r.n_records) for r in requests.uri_hosts(raw).collect()}
    assert got == {u: (*bf.uri_host(u), n) for u, n in want.items()}
    texts = requests.kafka_message_text(raw).collect()
    live = [r for r in raw.collect() if r.topic == "edge-timings" and r.value is not None]
    assert {(r.partition, r.offset): r.text for r in texts} == {(r.partition, r.offset): bf.decode(r.value) for r in live}


def test_write_jobs(spark, tmp_path):
    from loglatency.plans import host_latency

    msgs = _messages(spark, [(s, t) for s, t, _, _ in RECORDS] + [(0, None)])
    requests.write_message_timings(msgs, str(tmp_path / "timings"), str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "timings")).count() == 8
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(r.reason for r in bad.collect()) == sorted(r for _, _, o, r in RECORDS if o == "error")
    outcomes = requests.write_outcome_quarantine(requests.message_outcomes(msgs), str(tmp_path / "q2"))
    assert outcomes.count() == len(RECORDS) + 1
    assert spark.read.parquet(str(tmp_path / "q2")).count() == bad.count()
    daily = host_latency.daily_host_latency(requests.kafka_timings(msgs))
    host_latency.write_daily_summary(daily, str(tmp_path / "daily"))
    assert (tmp_path / "daily" / "day=1970-01-01").is_dir()
    assert spark.read.parquet(str(tmp_path / "daily")).count() == daily.count()
