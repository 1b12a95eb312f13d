"""The command-line jobs over files the test writes."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from loglatency.__main__ import main


def _write(path, lines, when=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(v + "\n" for v in lines), encoding="utf-8")
    if when is not None:
        ns = int(when.timestamp() * 1e9)
        os.utime(path, ns=(ns, ns))


def test_slow_call_report_command(spark, tmp_path):
    _write(tmp_path / "logs/c1/apid/2014-04-28/a.log",
           ['{"application":"a","api_name":"find","duration":300}', "", '{"application":"a","api_name":"find"}'])
    main(["slow-call-report", "--archive", str(tmp_path / "logs"), "--output", str(tmp_path / "out"),
          "--on-error", "drop"])
    row = spark.read.parquet(str(tmp_path / "out")).first()
    assert (row.application, row.api_name, row.slow_ratio, row.n_calls) == ("a", "find", 1.0, 1)


def test_backfill_command(spark, tmp_path):
    t = dt.datetime(2014, 4, 28, 10, 0, 0, tzinfo=dt.timezone.utc)
    rec = '{"request-uri":"http://h/x","timer-elapsed":"%d"}'
    _write(tmp_path / "in/c1/a.json", [rec % 10, rec % 20], t)
    _write(tmp_path / "in/c1/b.json", [rec % 30], t + dt.timedelta(seconds=100))
    s0 = int(t.timestamp())
    main(["host-latency-backfill", "--pattern", f"{tmp_path}/in/*/*.json", "--output", str(tmp_path / "hist"),
          "--from-second", str(s0), "--to-second", str(s0 + 50)])
    rows = spark.read.parquet(str(tmp_path / "hist")).select(
        F.unix_seconds("window_start").alias("w"), "host", "n_requests", "avg_elapsed").collect()
    assert sorted((r.w - s0, r.host, r.n_requests, r.avg_elapsed) for r in rows) == [
        (k, "h", 2, 15) for k in range(-9, 1)]


def test_log_files_with_invalid_utf8_are_repaired(spark, tmp_path):
    from loglatency.sources.files import read_log_files

    path = tmp_path / "logs/c1/apid/2014-04-28/a.log"
    path.parent.mkdir(parents=True)
    # made-up bytes: a valid line, then a line with an invalid byte inside a string
    path.write_bytes(b'{"application":"a","api_name":"f","duration":1}\n{"application":"b\xff","api_name":"f","duration":1}\n')
    values = [r.value for r in read_log_files(spark, str(tmp_path / "logs/*/*/*/*.log")).collect()]
    assert values[1] == '{"application":"b�","api_name":"f","duration":1}'


def test_shard_stream_command(spark, tmp_path):
    # A file source stands in for the connector: its columns have the connector's names.
    spark.sql("""SELECT encode('{"request-uri":"http://h/x","timer-elapsed":"7"}', 'UTF-8') AS data, 's' AS streamName,
                 'shard-0' AS shardId, 'k' AS partitionKey, '1' AS sequenceNumber,
                 explode(array(timestamp '2014-04-28 09:00:00', timestamp '2014-04-28 10:00:00')) AS approximateArrivalTimestamp
              """).write.parquet(str(tmp_path / "in"))
    spark.conf.set("spark.sql.streaming.schemaInference", "true")
    main(["host-latency-shards", "--format", "parquet", "--option", f"path={tmp_path}/in", "--checkpoint", str(tmp_path / "ck"),
          "--output", str(tmp_path / "out"), "--text-output", str(tmp_path / "text"), "--start-at", "2014-04-28T09:30:00",
          "--trigger", "available_now"])
    spark.conf.unset("spark.sql.streaming.schemaInference")
    lines = [r.value for r in spark.read.text(str(tmp_path / "text")).collect()]
    assert lines == ["h: 1, 7"] * 10


def test_shard_snapshot_command(spark, tmp_path):
    # One record for each second from now on, so that some are in the window whenever the stream starts.
    spark.sql("""SELECT encode('{"request-uri":"http://h/x","timer-elapsed":"7"}', 'UTF-8') AS data, 's' AS streamName,
                 'shard-0' AS shardId, 'k' AS partitionKey, '1' AS sequenceNumber,
                 explode(sequence(now() - interval 5 seconds, now() + interval 5 minutes, interval 1 second)) AS approximateArrivalTimestamp
              """).write.parquet(str(tmp_path / "in"))
    spark.conf.set("spark.sql.streaming.schemaInference", "true")
    main(["host-snapshot-shards", "--format", "parquet", "--option", f"path={tmp_path}/in", "--checkpoint", str(tmp_path / "ck"),
          "--output", str(tmp_path / "out"), "--delay", "2", "--trigger", "available_now"])
    spark.conf.unset("spark.sql.streaming.schemaInference")
    from loglatency.streaming.snapshot import read_snapshot

    row, = read_snapshot(spark, str(tmp_path / "out")).collect()
    assert (row.host, row.avg_elapsed) == ("h", 7) and 1 <= row.n_requests <= 10
