"""Column functions on small hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from loglatency.functions import (
    decode_utf8,
    elapsed_from_text,
    float_text,
    json_object,
    url_host,
    url_is_valid,
)

import brute_force as bf

JSON_CASES = [
    ('{"a":1}', True),
    ('  {"a":1}\t\r\n', True),
    ('{"a":1} x', False),
    ('{"a":1}}', False),
    ('{"a":1}]', False),
    ('{"a":1}][{}', False),
    ('{"a":1}, {"b":2}', False),
    ('{"a":1}{"b":2}', False),
    ('{"a":1} "}', False),
    ('{"a":1} "x" }', False),
    ('{"a":"}{"}', True),
    ('{"a":"\\"}"}', True),
    ('{"a":[{"b":[1,2]},{}]}', True),
    ('{"a":1', False),
    ('[{"a":1}]', False),
    ('"x"', False),
    ("{'a':1}", False),
    ('{"a":NaN}', False),
    ('{"a":01}', False),
    ('{"a":1,}', False),
    ('', False),
    ('{}', True),
    ('INFO {"a":1}', False),
    ('{"a":1} ', False),
]


def test_json_object_accepts_exactly_one_object(spark):
    df = spark.createDataFrame([(t,) for t, _ in JSON_CASES], "t STRING")
    got = [r.ok for r in df.select(json_object(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [ok for _, ok in JSON_CASES]
    # the independent rule agrees on every case
    assert [bf.strict_object(t) is not None for t, _ in JSON_CASES] == [ok for _, ok in JSON_CASES]


def test_repeated_and_escaped_keys(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',), ('{"\\u0061":"x"}',), ('{"A":1}',)], "t STRING")
    out = df.select(
        F.try_variant_get(json_object(F.col("t")), "$.a", "string").alias("a")
    ).collect()
    assert [r.a for r in out] == ["2", "x", None]


URL_CASES = [
    ("http://a.example.com/x", "a.example.com"),
    ("https://u@a.example.com:8443/y?q=1", "a.example.com"),
    ("http://A.example.com/", "A.example.com"),
    ("http://my_host.example.com/", "my_host.example.com"),
    ("http://a.example.com/a b", "a.example.com"),
    ("  HTTP://b.example.com  ", "b.example.com"),
    ("ftp://[::1]:21/x", "[::1]"),
    ("file:///etc/x", ""),
    ("http://host:80x/", None),
    ("http://hést/", "hést"),
    ("/relative", None),
    ("foo://a.example.com/", None),
    ("mailto:x@y", None),
    ("http://a.example.com#frag", "a.example.com"),
    ("http://a.example.com?q", "a.example.com"),
    ("http://u:p@h", "h"),
    ("http://h ", "h "),
]


def test_url_host(spark):
    df = spark.createDataFrame([(u,) for u, _ in URL_CASES], "u STRING")
    got = df.select(url_host(F.col("u")).alias("h"), url_is_valid(F.col("u")).alias("v")).collect()
    assert [r.h for r in got] == [h for _, h in URL_CASES]
    assert [r.v for r in got] == [h is not None for _, h in URL_CASES]
    assert [bf.uri_host(u)[1] for u, _ in URL_CASES] == [h for _, h in URL_CASES]


ELAPSED_CASES = [
    ("10", 10), ("+12", 12), ("0012", 12), ("-7", -7), ("12.5", None), (" 12 ", None), ("", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808), ("1e3", None), ("１", None), ("--1", None),
]


def test_elapsed_from_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in ELAPSED_CASES], "t STRING")
    got = [r.e for r in df.select(elapsed_from_text(F.col("t")).alias("e")).collect()]
    assert got == [e for _, e in ELAPSED_CASES]


@pytest.mark.parametrize(
    "raw",
    [b"a\xffb", b"\xe2\x82A", b"\xed\xa0\x80", b"\xc0\x80", b"\xf4\x90\x80\x80", b"\xf0\x9f\x98", "€ é".encode()],
)
def test_decode_utf8_matches_maximal_subpart_replacement(spark, raw):
    df = spark.createDataFrame([(bytearray(raw),)], "b BINARY")
    assert df.select(decode_utf8(F.col("b")).alias("t")).first().t == raw.decode("utf-8", "replace")


def test_float_text(spark):
    vals = [(0.0, "0.0"), (0.5, "0.5"), (1.0, "1.0"), (1 / 3, "0.33333334"), (1 / 1024, "9.765625E-4"), (0.001, "0.001")]
    df = spark.createDataFrame([(v,) for v, _ in vals], "v DOUBLE")
    got = [r.t for r in df.select(float_text(F.col("v")).alias("t")).collect()]
    assert got == [t for _, t in vals]


def test_record_operators(spark):
    from loglatency.functions import parse_json_lenient
    from loglatency.operators import records

    lines = spark.createDataFrame([("",), ("   ",), ('{"a":null,"b":1}',), ('{"b":1}',), ("[1]",)], "value STRING")
    assert records.drop_empty_lines(lines).count() == 4
    objs = lines.select(parse_json_lenient(F.col("value")).alias("obj"))
    assert records.require_fields(objs, ["a", "b"]).count() == 1
    assert objs.where(F.to_json("obj") == "{}").count() == 3
    calls = spark.createDataFrame([('{"application":"x","api_name":"y","duration":1.5}',)], "t STRING")
    row = records.project_api_calls(calls.select(json_object(F.col("t")).alias("obj"))).first()
    assert (row.application, row.api_name, row.duration) == ("x", "y", 1.5)
    req = spark.createDataFrame([('{"request-uri":"http://h:1/","timer-elapsed":"-3"}',)], "t STRING")
    row = records.project_request_timings(req.select(json_object(F.col("t")).alias("obj"))).first()
    assert (row.host, row.elapsed) == ("h", -3)
    msgs = spark.createDataFrame([(bytearray(b"k"), bytearray(b"a\xffb"))], "key BINARY, value BINARY").withColumn(
        "timestamp", F.current_timestamp())
    assert records.project_message_value(msgs).first().text == "a�b"
