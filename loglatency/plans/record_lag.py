"""How far record times lag behind the stream position, per transport: the
figure to choose a streaming job's watermark delay by.

A record's lag is the latest time at any earlier position of its partition (or
shard, or folder), minus its own time.  One partition may hold most records, so
positions are cut into ranges of even size: each range needs only the latest
time of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglatency.operators.quantiles import exact_quantiles
from loglatency.operators.requests import parse_request_text, record_time
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.tables import read_table

PLACE = ["source", "part", "position"]


def _in_order(digits: Column) -> Column:
    """Sorts whole numbers of any length, given as decimal digits, by value."""
    significant = F.regexp_replace(digits.cast("string"), "^0+(?=.)", "")
    return F.struct(F.length(significant).alias("size"), significant.alias("digits"))


def positioned_records(messages: DataFrame, records: DataFrame, landed: DataFrame) -> DataFrame:
    """``source, part, position, time`` (microseconds) of every message, every
    distinct shard record, and every landed line whose object has a time."""
    topics = messages.select(
        F.concat(F.lit("topic:"), "topic").alias("source"), F.col("partition").cast("string").alias("part"),
        _in_order(F.col("offset")).alias("position"), F.unix_micros("timestamp").alias("time"))
    shards = records.select("stream_name", "shard_id", "sequence_number", "arrival_ts").distinct().select(
        F.concat(F.lit("stream:"), "stream_name"), "shard_id", _in_order(F.col("sequence_number")), F.unix_micros("arrival_ts"))
    lines = parse_request_text(landed, "value").select("modified_at", record_time(F.col("obj")).alias("said")).where("said IS NOT NULL").select(
        F.lit("folder"), F.lit(""),
        _in_order(F.unix_micros("modified_at") + F.lit(10**18)),  # no minus sign before 1970
        F.unix_micros("said"))
    return topics.unionAll(shards).unionAll(lines)


def latest_before(records: DataFrame) -> DataFrame:
    """For each position, ``before``: the latest time at any smaller one."""
    spark, path = records.sparkSession, new_work_dir(records.sparkSession, "positions")
    places = records.groupBy(*PLACE).agg(F.max("time").alias("latest"))
    # Written once, since ranges are drawn anew whenever they are computed.
    places.repartitionByRange(*PLACE).withColumn("range", F.spark_partition_id()).write.parquet(path)
    places = spark.read.parquet(path)
    part = Window.partitionBy("source", "part")
    earlier = (Window.unboundedPreceding, -1)
    ranges = places.groupBy("source", "part", "range").agg(F.max("latest").alias("latest")).select(
        "source", "part", "range", F.max("latest").over(part.orderBy("range").rowsBetween(*earlier)).alias("of_ranges"))
    within = Window.partitionBy("source", "part", "range").orderBy("position").rowsBetween(*earlier)
    return places.withColumn("of_places", F.max("latest").over(within)).join(ranges, ["source", "part", "range"]).select(
        *PLACE, F.greatest("of_ranges", "of_places").alias("before"))


def late_record_report(records: DataFrame) -> DataFrame:
    """Per source: records, late records, and the lag that 99%, 99.9% and all of
    them don't exceed (microseconds)."""
    lag = F.greatest(F.coalesce(F.col("before") - F.col("time"), F.lit(0)), F.lit(0))
    lags = records.join(latest_before(records), PLACE).select("source", lag.cast("long").alias("lag"))
    late = lags.groupBy("source").agg(F.count_if(F.col("lag") > 0).alias("n_late"))
    found = exact_quantiles(lags, ["source"], "lag", {"p99_lag_us": 990, "p999_lag_us": 999, "max_lag_us": 1000})
    return found.join(late, "source").select(
        "source", F.col("n_rows").alias("n_records"), "n_late", "p99_lag_us", "p999_lag_us", "max_lag_us")


def late_record_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Lag of the records of both topics, the shard stream and the landed files."""
    configure_session(spark)
    return late_record_report(positioned_records(*[read_table(spark, root, name) for name in (
        "request_messages", "request_shard_records", "request_log_files")]))
