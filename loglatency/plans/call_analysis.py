"""What stands behind the slow-call reports: duration percentiles, changes from
one day to the next, and the slowest calls with their log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglatency.functions.fields import json_string_field
from loglatency.operators.api_lines import parse_api_lines, validate_api_lines
from loglatency.operators.quantiles import exact_quantiles
from loglatency.plans.slow_calls import DAILY_KEYS, REPORT_KEYS, call_records, slow_call_report_daily
from loglatency.session import configure_session
from loglatency.sources.tables import read_table


def duration_percentiles(lines: DataFrame) -> DataFrame:
    """Per service, day, application and API: ``n_calls`` and the exact median
    and 99th percentile of the durations that are not null."""
    found = exact_quantiles(call_records(lines), DAILY_KEYS, "duration", {"median_duration": 500, "p99_duration": 990})
    return found.withColumnRenamed("n_rows", "n_calls")


def slow_call_changes(daily: DataFrame) -> DataFrame:
    """Compares each day of a daily slow-call report with the day before.

    Only days of a service that has calls on both are compared.  An API with
    calls on one of them has a count of 0 and no share on the other.
    """
    missing = F.lit(None).cast("float")
    today = daily.select(*DAILY_KEYS, "n_calls", F.lit(0).cast("long").alias("previous_n_calls"),
                         "slow_ratio", missing.alias("previous_slow_ratio"))
    day_before = daily.withColumn("day", F.date_add("day", 1)).select(
        *DAILY_KEYS, F.lit(0).cast("long").alias("n_calls"), F.col("n_calls").alias("previous_n_calls"),
        missing.alias("slow_ratio"), F.col("slow_ratio").alias("previous_slow_ratio"))
    values = ["n_calls", "previous_n_calls", "slow_ratio", "previous_slow_ratio"]
    paired = today.unionAll(day_before).where("day IS NOT NULL").groupBy(*DAILY_KEYS).agg(
        *[F.max(c).alias(c) for c in values])
    service_day = Window.partitionBy("service", "day")  # one row for each API
    return paired.select(
        *DAILY_KEYS, *values, (F.col("slow_ratio") - F.col("previous_slow_ratio")).alias("change"),
        F.max("n_calls").over(service_day).alias("now"), F.max("previous_n_calls").over(service_day).alias("then"),
    ).where("now > 0 AND then > 0").drop("now", "then")


def slowest_calls(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest calls of each application and API, with their line.

    A line repeated in its file is one call; calls without a duration have no
    rank.  Tied calls share a rank and are all listed.  Every task ranks its own
    calls before the shuffle, so a busy API sends few rows.
    """
    parsed = parse_api_lines(lines.select("path", "value").distinct())
    calls = validate_api_lines(parsed.withColumn("request_id", json_string_field(F.col("obj"), "request_id"))).where(
        "outcome = 'keep' AND duration IS NOT NULL")
    slowest_first = Window.partitionBy(*REPORT_KEYS).orderBy(F.desc("duration"))
    return calls.withColumn("rank", F.rank().over(slowest_first)).where(F.col("rank") <= k).select(
        *REPORT_KEYS, F.col("rank").cast("long").alias("rank"), "duration", "request_id", "path", "value")


def duration_percentiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Duration percentiles over the whole API log archive."""
    configure_session(spark)
    return duration_percentiles(read_table(spark, root, "api_log_lines"))


def slow_call_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """What got slower since the day before, over the whole API log archive."""
    configure_session(spark)
    return slow_call_changes(slow_call_report_daily(read_table(spark, root, "api_log_lines")))


def slowest_calls_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten slowest calls of each application and API in the archive."""
    configure_session(spark)
    return slowest_calls(read_table(spark, root, "api_log_lines"))
