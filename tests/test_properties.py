"""Randomised checks: thousands of generated texts and records against the plain rules."""

import json
import random

from pyspark.sql import functions as F

import brute_force as bf
from loglatency.functions import json_object
from loglatency.plans import host_latency, requests

JUNK = ['{', '}', '[', ']', '"', ',', ':', ' ', '\t', 'x', '0', '\\', 'null', '{"a":1}', '[]', '"}"', '\n']


def _value(rng, depth=0):
    kind = rng.randrange(7 if depth < 3 else 4)
    if kind == 0:
        return rng.choice([None, True, False])
    if kind == 1:
        return rng.choice([0, -7, 250, 2 ** 63 - 1, 1.5, 250.000001, 1e3])
    if kind == 2:
        return rng.choice(["", "a}b", "q\"u", "[x]", "ü", "\\", "{"])
    if kind == 3:
        return rng.choice(["http://h/", "x"])
    if kind in (4, 5):
        return {rng.choice(["a", "b", "A", "c"]): _value(rng, depth + 1) for _ in range(rng.randrange(4))}
    return [_value(rng, depth + 1) for _ in range(rng.randrange(4))]


def _text(rng):
    body = json.dumps({"k": _value(rng)} if rng.random() < 0.8 else _value(rng), separators=rng.choice([(",", ":"), (", ", ": ")]))
    roll = rng.random()
    if roll < 0.35:
        body = body + "".join(rng.choice(JUNK) for _ in range(rng.randrange(1, 4)))
    elif roll < 0.45:
        body = body[: rng.randrange(len(body) + 1)]
    elif roll < 0.55:
        body = rng.choice([" ", "\t", "\n", "\r\n"]) + body + rng.choice(["", " ", "\n"])
    elif roll < 0.6:
        body = body.replace('"k"', '"k","k":1', 1) if '"k"' in body else body
    return body


def test_json_object_agrees_with_strict_parser_on_generated_texts(spark):
    rng = random.Random(20140428)
    texts = list({_text(rng) for _ in range(4000)})
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.ok for r in df.select("i", json_object(F.col("t")).isNotNull().alias("ok")).collect()}
    wrong = [texts[i] for i, ok in got.items() if ok != (bf.strict_object(texts[i]) is not None)]
    assert wrong == []
    assert 0.2 < sum(got.values()) / len(got) < 0.9


def test_generated_records_windows_and_laws(spark):
    rng = random.Random(7)
    hosts = ["a.x", "A.x", "b_y", "[::1]", ""]
    rows, recs = [], []
    for i in range(3000):
        second = rng.randrange(0, 120)
        host = rng.choice(hosts)
        el = rng.choice([rng.randrange(-50, 500), 2 ** 63 - 1, -(2 ** 63)])
        text = json.dumps({"request-uri": f"http://{host}:80/p", "timer-elapsed": str(el)})
        if rng.random() < 0.1:
            text = text + " x"
        rows.append((second, text))
        outcome = bf.request_outcome(text)
        if outcome[0] == "keep":
            recs.append((second, outcome[2], outcome[3]))
    data = [(None, bytearray(t.encode()), "edge-timings", 0, i, s, 0) for i, (s, t) in enumerate(rows)]
    msgs = spark.createDataFrame(
        data, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, s BIGINT, timestampType INT"
    ).select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), "timestampType")
    timings = requests.kafka_timings(msgs.repartition(7))
    windows = host_latency.sliding_host_latency(timings, "arrival_ts")
    got = {(r.w, r.host): (r.n_requests, r.avg_elapsed) for r in windows.select(
        F.unix_seconds("window_start").alias("w"), "host", "n_requests", "avg_elapsed").collect()}
    assert got == bf.windows(recs)
    assert sum(n for n, _ in got.values()) == 10 * len(recs)


def test_fan_out_matches_spark_window_for_other_lengths_and_slides(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(-50, 400), rng.choice(["a", "b"]), rng.randrange(-9, 99)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "second BIGINT, host STRING, elapsed BIGINT")
    from loglatency.operators.windows import windowed_latency

    import pytest

    with pytest.raises(ValueError):
        windowed_latency(df, length=10, slide=15)
    for length, slide in [(10, 1), (15, 10), (60, 60), (7, 3), (1, 1)]:
        ours = {(r.w, r.host): (r.n_requests, r.avg_elapsed) for r in windowed_latency(df, length=length, slide=slide)
                .select(F.unix_seconds("window_start").alias("w"), "host", "n_requests", "avg_elapsed").collect()}
        spark_windows = df.groupBy(F.window(F.timestamp_seconds("second"), f"{length} seconds", f"{slide} seconds"),
                                   "host").agg(F.count(F.lit(1)).alias("n"), F.sum("elapsed").alias("s"))
        theirs = {(r.w, r.host): (r.n, bf.trunc_div(r.s, r.n)) for r in spark_windows.select(
            F.unix_seconds("window.start").alias("w"), "host", "n", "s").collect()}
        assert ours == theirs, (length, slide)
