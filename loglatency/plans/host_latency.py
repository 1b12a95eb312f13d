"""Host latency in batch: request count and exact integer mean elapsed time
per host, per sliding window, per day, or as a live snapshot at one second."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.functions.text import host_latency_line
from loglatency.operators.metrics import host_latency_columns, latency_sums
from loglatency.operators.windows import (
    DEFAULT_SLIDE_SECONDS,
    DEFAULT_WINDOW_SECONDS,
    arrival_second,
    windowed_latency,
)
from loglatency.plans.requests import LIVE_TOPIC, kafka_timings, landed_timings, shard_timings
from loglatency.session import configure_session
from loglatency.sources.tables import read_table

HOST_LATENCY_COLUMNS = ["window_start", "host", "n_requests", "avg_elapsed"]


def sliding_host_latency(
    timings: DataFrame,
    ts_col: str,
    length: int = DEFAULT_WINDOW_SECONDS,
    slide: int = DEFAULT_SLIDE_SECONDS,
    from_second: int | None = None,
    to_second: int | None = None,
) -> DataFrame:
    """Windowed rows ``window_start, host, n_requests, avg_elapsed`` over typed
    timings, with each record at the second of ``ts_col``.  ``from_second`` and
    ``to_second`` (epoch seconds) restrict the records to ``[from, to)``."""
    seconds = timings.select(arrival_second(F.col(ts_col)).alias("second"), "host", "elapsed")
    if from_second is not None:
        seconds = seconds.where(F.col("second") >= F.lit(from_second))
    if to_second is not None:
        seconds = seconds.where(F.col("second") < F.lit(to_second))
    return windowed_latency(seconds, length=length, slide=slide)


def daily_host_latency(timings: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """``day, host, n_requests, avg_elapsed`` with the UTC day of ``ts_col``."""
    sums = latency_sums(timings, [F.to_date(F.col(ts_col)).alias("day"), "host"])
    return host_latency_columns(sums, ["day", "host"])


def latest_second(timings: DataFrame, ts_col: str):
    """The latest arrival second in the timings (epoch seconds), computed on the cluster."""
    return timings.select(F.max(arrival_second(F.col(ts_col))).alias("as_of"))


def host_snapshot(timings: DataFrame, ts_col: str = "arrival_ts", as_of: int | None = None,
                  length: int = DEFAULT_WINDOW_SECONDS, arrivals: DataFrame | None = None) -> DataFrame:
    """``host, n_requests, avg_elapsed`` over records arriving in the ``length``
    seconds up to and including ``as_of``.

    Hosts idle during those seconds have no row.  Without ``as_of`` the view
    is taken at the latest arrival second of ``arrivals`` (the raw input, so
    unreadable records count too; default: the timings themselves).  That
    second is a one-row aggregate joined back as a broadcast of one row, not
    a value brought to the driver.
    """
    seconds = timings.select(arrival_second(F.col(ts_col)).alias("second"), "host", "elapsed")
    if as_of is None:
        bound = latest_second(arrivals if arrivals is not None else timings, ts_col)
    else:
        bound = timings.sparkSession.range(1).select(F.lit(as_of).cast("bigint").alias("as_of"))
    recent = seconds.join(F.broadcast(bound), (F.col("second") <= F.col("as_of"))
                          & (F.col("second") > F.col("as_of") - F.lit(length)))
    return host_latency_columns(latency_sums(recent, ["host"]), ["host"])


def recent_rows(rows: DataFrame, ts_col: str, as_of: int | None = None,
                length: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Raw rows whose arrival second lies in ``(as_of - length, as_of]``;
    ``as_of`` defaults to the latest arrival second of ``rows``.

    The latest second is found first, from that column alone.  The bounds then
    reach the scan, so a snapshot reads ten seconds of records, not the whole input.
    """
    if as_of is None:
        as_of = latest_second(rows, ts_col).first()["as_of"]
        if as_of is None:
            return rows.limit(0)
    ts = F.col(ts_col)
    return rows.where((ts >= F.timestamp_seconds(F.lit(as_of - length + 1))) & (ts < F.timestamp_seconds(F.lit(as_of + 1))))


def window_report_lines(windows: DataFrame) -> DataFrame:
    """``window_start, line`` with ``line = host: n_requests, avg_elapsed``."""
    return windows.select(
        "window_start", host_latency_line(F.col("host"), F.col("n_requests"), F.col("avg_elapsed")).alias("line")
    )


# ------------------------------------------------------------------ writing jobs


def write_daily_summary(summary: DataFrame, output: str) -> None:
    """The daily summary, partitioned by day, in a new output folder; rows are
    rebalanced on the day so each day's files are sized by adaptive execution."""
    summary.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(output)


def write_backfill(timings: DataFrame, ts_col: str, output: str, from_second: int, to_second: int,
                   length: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS) -> None:
    """Rebuild the windows that records of seconds ``[from, to)`` fall in.

    Windows at the edges also hold records from outside the range, so
    ``timings`` must have those of ``length - 1`` more seconds on either side.
    Only windows starting in ``[from - length + 1, to)`` are replaced; the others
    stay, and a range without records any more is left without rows.

    The table is partitioned by the window's UTC hour; only hours touching the
    range are rewritten.  Their other rows are read first and checkpointed to the
    shared checkpoint folder, so the overwrite never reads what it replaces.
    """
    spark = timings.sparkSession
    low, high = from_second - length + 1, to_second
    start = F.unix_seconds(F.col("window_start"))
    inside = (start >= low) & (start < high)
    rebuilt = sliding_host_latency(timings, ts_col, length, slide, low, to_second + length - 1).where(inside)
    hour = F.date_format(F.col("window_start"), "yyyy-MM-dd-HH").alias("window_hour")
    fresh = rebuilt.select(*HOST_LATENCY_COLUMNS, hour)
    try:
        existing = spark.read.parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    emptied = []
    if existing is not None:
        hours = existing.select(*HOST_LATENCY_COLUMNS, hour).where(
            F.floor(start / 3600).between((low // 3600), (high - 1) // 3600))
        fresh = fresh.unionByName(hours.where(~inside)).checkpoint()
        emptied = hours.select("window_hour").distinct().join(fresh, "window_hour", "left_anti").collect()
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_hour").parquet(output))
    for row in emptied:  # a dynamic overwrite leaves hours alone that it has no rows for
        fresh.limit(0).drop("window_hour").write.mode("overwrite").parquet(f"{output}/window_hour={row.window_hour}")


# ------------------------------------------------------- entry points over tables


def host_latency_daily_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily request count and mean elapsed time per host on the live topic."""
    configure_session(spark)
    return daily_host_latency(kafka_timings(read_table(spark, root, "request_messages"), topic=LIVE_TOPIC))


def host_latency_backfill_query(spark: SparkSession, root: str, from_second: int | None = None,
                                to_second: int | None = None) -> DataFrame:
    """Sliding-window history rebuilt in one batch from the landed request files."""
    configure_session(spark)
    landed = read_table(spark, root, "request_log_files")
    modified = F.col("modified_at")  # bounds on the stored column reach the scan
    if from_second is not None:
        landed = landed.where(modified >= F.timestamp_seconds(F.lit(from_second)))
    if to_second is not None:
        landed = landed.where(modified < F.timestamp_seconds(F.lit(to_second)))
    timings = landed_timings(landed)
    return sliding_host_latency(timings, "modified_at", from_second=from_second, to_second=to_second)


def live_host_snapshot_query(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Per host, the last ten seconds up to ``as_of`` (default: the latest second) of the shard stream."""
    configure_session(spark)
    records = recent_rows(read_table(spark, root, "request_shard_records"), "arrival_ts", as_of)
    return host_latency_columns(latency_sums(shard_timings(records), ["host"]), ["host"])
