"""Streaming jobs: equal to batch, resumable, idempotent, and failing on purpose."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute_force as bf
from loglatency.plans import host_latency, requests
from loglatency.sources import files
from loglatency.sources.tables import SHARD_RECORD_SCHEMA, stream_table
from loglatency.streaming import progress, snapshot
from loglatency.streaming.runner import batch_folder_sink


def _window_map(df):
    return {(r.w, r.host): (r.n_requests, r.avg_elapsed)
            for r in df.select(F.unix_seconds("window_start").alias("w"), "host", "n_requests", "avg_elapsed").collect()}


def _split_table(spark, table_dir, name, out, parts=3, order="arrival_ts"):
    """The table split into ``parts`` Parquet files landing one after another
    in ``order``, for streams that read one file per batch."""
    import time

    df = spark.read.parquet(f"{table_dir}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(out)
        time.sleep(0.05)
    return out


def _land(folder, rel, lines, when):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(v + "\n" for v in lines))
    ns = int(when.timestamp() * 1e9)
    os.utime(path, ns=(ns, ns))


def _rec(host, el):
    return '{"request-uri":"http://%s/x","timer-elapsed":"%s"}' % (host, el)


def test_batch_sink_rewrites_a_replayed_batch(spark, tmp_path):
    sink = batch_folder_sink(str(tmp_path / "out"), "text")
    sink(spark.createDataFrame([("a",), ("b",)], "value STRING"), 7)
    sink(spark.createDataFrame([("c",)], "value STRING"), 7)
    assert [r.value for r in spark.read.text(str(tmp_path / "out" / "batch_id=7")).collect()] == ["c"]


def test_progress_streams(spark, table_dir, tmp_path):
    msgs = spark.read.parquet(f"{table_dir}/request_messages.parquet")
    stream = stream_table(spark, table_dir, "request_messages")
    progress.kafka_positions(stream, str(tmp_path / "ck"), str(tmp_path / "out"))
    got = {(r.topic, r.partition): (r.first_offset, r.next_offset, r.n_messages)
           for r in progress.read_kafka_positions(spark, str(tmp_path / "out")).collect()}
    want = {}
    for r in msgs.collect():
        lo, hi, n = want.get((r.topic, r.partition), (r.offset, r.offset, 0))
        want[(r.topic, r.partition)] = (min(lo, r.offset), max(hi, r.offset), n + 1)
    assert got == {k: (lo, hi + 1, n) for k, (lo, hi, n) in want.items()}
    shards = spark.read.parquet(f"{table_dir}/request_shard_records.parquet")
    stream = stream_table(spark, table_dir, "request_shard_records")
    progress.shard_positions(stream, str(tmp_path / "ck2"), str(tmp_path / "out2"))
    got = {r.shard_id: (r.last_sequence_number, r.n_records, r.n_deliveries, r.last_arrival_ts)
           for r in progress.read_shard_positions(spark, str(tmp_path / "out2")).collect()}
    want = {}
    for r in shards.collect():
        seqs, n, last = want.get(r.shard_id, (set(), 0, r.arrival_ts))
        seqs.add(r.sequence_number)
        want[r.shard_id] = (seqs, n + 1, max(last, r.arrival_ts))
    assert got == {k: (max(s, key=int), len(s), n, last) for k, (s, n, last) in want.items()}


class _FakeState:
    """Stands in for Spark's GroupState when calling the state function directly."""

    def __init__(self, value=None):
        self.value = value
        self.timeout = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def test_snapshot_state_function_ticks_and_forgets():
    import pandas as pd

    now = {"t": 100}
    fn = snapshot.snapshot_state_function(clock=lambda state: now["t"])
    state = _FakeState()
    records = pd.DataFrame({"host": ["h"] * 3, "second": [95, 100, 100], "elapsed": [-7, 0, 10]})
    partials = list(snapshot.per_second_combiner()(iter([records])))
    assert partials[0][["second", "n"]].values.tolist() == [[95, 1], [100, 2]]
    out = list(fn(("h",), iter(partials), state))
    assert out[0].values.tolist() == [[100, "h", 3, 1]]
    now["t"] = 103  # three ticks without data: every missed second is reported
    out = list(fn(("h",), iter([]), state))
    assert out[0].values.tolist() == [[101, "h", 3, 1], [102, "h", 3, 1], [103, "h", 3, 1]]
    now["t"] = 106  # the record of second 95 has left the window
    out = list(fn(("h",), iter([]), state))
    assert out[0].values.tolist() == [[104, "h", 3, 1], [105, "h", 2, 5], [106, "h", 2, 5]]
    now["t"] = 111  # idle for ten seconds: reported up to 109, then forgotten
    out = list(fn(("h",), iter([]), state))
    assert [r[0] for r in out[0].values.tolist()] == [107, 108, 109]
    assert not state.exists


def test_snapshot_stream_with_fixed_clock_equals_batch(spark, table_dir, tmp_path):
    src = f"{table_dir}/request_shard_records.parquet"
    raw = spark.read.parquet(src)
    as_of = raw.select(F.max(F.unix_seconds("arrival_ts"))).first()[0]
    stream = stream_table(spark, table_dir, "request_shard_records")
    snapshot.live_snapshot_job(requests.shard_timings(stream), str(tmp_path / "ck"), str(tmp_path / "out"),
                               clock=lambda state: as_of, trigger="available_now")
    got = {r.host: (r.n_requests, r.avg_elapsed) for r in snapshot.read_snapshot(spark, str(tmp_path / "out")).collect()}
    want = {r.host: (r.n_requests, r.avg_elapsed) for r in host_latency.host_snapshot(requests.shard_timings(raw)).collect()}
    assert got == want


def test_snapshots_replayed_in_three_batches_equal_the_windows(spark, table_dir, tmp_path):
    """Records come in any order, so every batch changes seconds reported before."""
    raw = spark.read.parquet(f"{table_dir}/request_shard_records.parquet")
    for part in range(3):
        raw.where(F.abs(F.hash("sequence_number")) % 3 == part).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/request_shard_records.parquet")
    last = raw.select(F.max(F.unix_seconds("arrival_ts"))).first()[0] + 9
    stream = stream_table(spark, str(tmp_path), "request_shard_records", max_files_per_trigger=1)
    snapshot.live_snapshot_job(requests.shard_timings(stream), str(tmp_path / "ck"), str(tmp_path / "out"),
                               clock=lambda state: last, trigger="available_now", corrected=10**9)
    assert spark.read.parquet(str(tmp_path / "out")).where("batch_id >= 0").select("batch_id").distinct().count() == 3
    found = snapshot.read_snapshots(spark, str(tmp_path / "out")).select(F.col("as_of") - 9, "host", "n_requests", "avg_elapsed")
    windows = host_latency.sliding_host_latency(requests.shard_timings(raw), "arrival_ts").withColumn(
        "window_start", F.unix_seconds("window_start"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, windows.collect()))


def _duckdb_rows(table_dir, sql, table):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_progress_queries_match_their_sql(spark, table_dir, tmp_path):
    stream = stream_table(spark, table_dir, "request_messages")
    progress.kafka_positions(stream, str(tmp_path / "k_ck"), str(tmp_path / "k_out"))
    got = sorted(tuple(r) for r in progress.read_kafka_positions(spark, str(tmp_path / "k_out")).collect())
    assert got == sorted(_duckdb_rows(table_dir, progress.KAFKA_PROGRESS_SQL, "request_messages"))
    stream = stream_table(spark, table_dir, "request_shard_records")
    progress.shard_positions(stream, str(tmp_path / "s_ck"), str(tmp_path / "s_out"))
    got = sorted(tuple(r) for r in progress.read_shard_positions(spark, str(tmp_path / "s_out")).collect())
    want = sorted(_duckdb_rows(table_dir, progress.SHARD_PROGRESS_SQL, "request_shard_records"))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    spark_utc = [_utc(g[4]) for g in got]
    assert spark_utc == [_utc(w[4]) for w in want]


def test_last_sequence_number_compares_as_integer(spark, tmp_path):
    t = dt.datetime(2014, 4, 28)
    # made-up sequence numbers of different lengths, one with leading zeros
    rows = [(bytearray(b"x"), "s", "shardId-0", "k", seq, t) for seq in ["9", "10", "0011", "10"]]
    spark.createDataFrame(rows, SHARD_RECORD_SCHEMA).write.parquet(str(tmp_path / "src"))
    stream = spark.readStream.schema(SHARD_RECORD_SCHEMA).parquet(str(tmp_path / "src"))
    progress.shard_positions(stream, str(tmp_path / "ck"), str(tmp_path / "out"))
    row = progress.read_shard_positions(spark, str(tmp_path / "out")).first()
    assert (row.last_sequence_number, row.n_records, row.n_deliveries) == ("0011", 3, 4)


def test_timings_streams_with_quarantine(spark, table_dir, tmp_path):
    import collections

    from loglatency.streaming import records as record_streams

    stream = stream_table(spark, table_dir, "request_shard_records")
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    record_streams.shard_timings_job(stream, str(tmp_path / "ck"), out, bad)
    raw = spark.read.parquet(f"{table_dir}/request_shard_records.parquet")
    got = collections.Counter(tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect())
    want = collections.Counter(tuple(r) for r in requests.shard_timings(raw).collect())
    assert got == want
    errors = collections.Counter(r.reason for r in spark.read.parquet(bad).collect())
    expected = collections.Counter(bf.request_outcome(bf.decode(r.data))[1] for r in raw.collect()
                                   if bf.request_outcome(bf.decode(r.data))[0] == "error")
    assert errors == expected
    msgs = stream_table(spark, table_dir, "request_messages")
    record_streams.message_timings_job(msgs, str(tmp_path / "ck2"), str(tmp_path / "out2"), str(tmp_path / "bad2"))
    raw = spark.read.parquet(f"{table_dir}/request_messages.parquet")
    assert spark.read.parquet(str(tmp_path / "out2")).count() == requests.kafka_timings(raw).count()


def test_landed_timings_stream(spark, tmp_path):
    folder = str(tmp_path / "in")
    t = dt.datetime(2014, 4, 28, 1, 0, tzinfo=dt.timezone.utc)
    _land(folder, "c1/a.json", [_rec("h1", 10), "INFO x", '{"request-uri":"/rel","timer-elapsed":"1"}'], t)
    from loglatency.streaming import records as record_streams

    record_streams.landed_timings_job(spark, folder, str(tmp_path / "ck"), str(tmp_path / "out"), str(tmp_path / "bad"))
    kept = [(r.path, r.host, r.elapsed) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert kept == [("c1/a.json", "h1", 10)]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["url"]


def test_directory_progress_matches_its_sql(spark, tmp_path):
    folder = str(tmp_path / "in")
    t = dt.datetime(2014, 4, 28, 3, 0, 0, tzinfo=dt.timezone.utc)
    files = {"c1/a.json": ["x", "", "x"], "c2/b.json": ["y"], "c2/b.copy.json": ["y"]}
    table = []
    for k, (rel, lines) in enumerate(files.items()):
        when = t + dt.timedelta(seconds=k)
        _land(folder, rel, lines, when)
        table += [(rel, when, v) for v in lines]
    spark.createDataFrame(table, "path STRING, modified_at TIMESTAMP, value STRING").write.parquet(
        str(tmp_path / "request_log_files.parquet"))
    progress.folder_intake_job(spark, folder, str(tmp_path / "ck"), str(tmp_path / "out"))
    got = sorted((r.path, _utc(r.modified_at), r.n_lines) for r in progress.read_folder_intake(spark, str(tmp_path / "out")).collect())
    want = sorted((p, _utc(m), n) for p, m, n in _duckdb_rows(str(tmp_path), progress.DIRECTORY_PROGRESS_SQL, "request_log_files"))
    assert got == want


@pytest.mark.parametrize("name", ["request_messages", "request_shard_records"])
def test_table_streams_read_part_files(spark, table_dir, tmp_path, name):
    table = spark.read.parquet(f"{table_dir}/{name}.parquet")
    table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for root in (table_dir, str(tmp_path)):
        query = (stream_table(spark, root, name).writeStream.format("memory").queryName("rows_read")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table("rows_read").count() == table.count()
        spark.catalog.dropTempView("rows_read")


def test_folder_watch_takes_old_and_oddly_named_files(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "c 1").mkdir(parents=True)
    now = dt.datetime.now().timestamp()

    def read(name, age_days):
        (folder / name).write_text("line")
        os.utime(folder / name, (now - 86400 * age_days,) * 2)
        query = (files.watch_folder(spark, str(folder)).writeStream.option("checkpointLocation", str(tmp_path / "ck"))
                 .trigger(availableNow=True).format("parquet").start(str(tmp_path / "out")))
        query.awaitTermination()
        return {r.path for r in spark.read.parquet(str(tmp_path / "out")).collect()}

    assert read("c 1/a%20é+b.json", 0) == {"c 1/a%20é+b.json"}
    assert read("old.json", 8) == {"c 1/a%20é+b.json", "old.json"}
