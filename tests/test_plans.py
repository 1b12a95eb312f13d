"""The plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from loglatency.plans import host_latency, requests
from loglatency.streaming.runner import latest_rows


def _plan(df):
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain("formatted")
    return shown.getvalue()


def test_daily_latency_reads_three_columns_of_one_topic(spark, table_dir):
    msgs = spark.read.parquet(f"{table_dir}/request_messages.parquet")
    plan = _plan(host_latency.daily_host_latency(requests.kafka_timings(msgs, topic="edge-timings")))
    assert "EqualTo(topic,edge-timings)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in plan
    assert plan.count("VariantExpressionEvalUtils.parseJson") == 1


def test_time_bounds_reach_the_scan(spark, table_dir):
    records = spark.read.parquet(f"{table_dir}/request_shard_records.parquet")
    snapshot = _plan(requests.shard_timings(host_latency.recent_rows(records, "arrival_ts")))
    history = _plan(host_latency.host_latency_backfill_query(spark, table_dir, 1398643200, 1398729600))
    for plan, column in ((snapshot, "arrival_ts"), (history, "modified_at")):
        pushed = plan[plan.index("PushedFilters"):]
        assert f"GreaterThanOrEqual({column}," in pushed and f"LessThan({column}," in pushed


def test_reading_back_streams_and_shards_needs_no_sort(spark, table_dir):
    batches = spark.createDataFrame([], "host STRING, n LONG, ts TIMESTAMP, batch_id INT")
    records = spark.read.parquet(f"{table_dir}/request_shard_records.parquet")
    for rows in (latest_rows(batches, ["host"]), requests.shard_payload_text(records)):
        assert "SortAggregate" not in _plan(rows)
