"""Hourly latency report per host, kept up to date from newly landed files.

Each run takes in the files that landed before it and that no earlier run has
taken, adds their records to the hours they belong to, and publishes the report
and the list of files together.  Late files revise hours published before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.operators.errors import keep_rows
from loglatency.operators.metrics import latency_sums, mean_toward_zero
from loglatency.operators.requests import parse_request_text, record_time, validate_requests
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.tables import read_table
from loglatency.sources.versions import VersionedTables

RUN_EVERY = 6 * 3600  # seconds; runs are at whole multiples since the epoch, so at 00:00, 06:00, ...
KEYS = ["hour", "host"]


def hourly_sums(landed: DataFrame) -> DataFrame:
    """``hour, host, n_requests, sum_elapsed`` of kept lines whose record has a valid time."""
    timed = parse_request_text(landed, "value").withColumn("said", record_time(F.col("obj")))
    kept = keep_rows(validate_requests(timed, "value"), "drop").where("said IS NOT NULL")
    return latency_sums(kept.withColumn("hour", F.date_trunc("hour", "said")), KEYS)


def run_hourly_report(landed: DataFrame, tables: VersionedTables, run_at: int) -> bool:
    """One run at ``run_at`` (epoch seconds) over landed lines (path, modified_at, value).

    Returns whether there were new files.  A run that fails leaves the report as
    it was, and running it again counts nothing twice.
    """
    update, now = tables.update(), F.timestamp_seconds(F.lit(run_at))
    files = landed.where(F.col("modified_at") < now).select("path", "modified_at").distinct()
    taken = update.read("files")
    if taken is not None:
        files = files.join(taken, "path", "left_anti")
    files, days = update.write(files.withColumn("day", F.to_date("modified_at")), "files", add=True)
    if not days:
        return False
    # The scan skips what landed before the oldest new file.
    oldest = files.agg(F.min(F.unix_micros("modified_at"))).first()[0]
    lines = landed.where((F.col("modified_at") >= F.timestamp_micros(F.lit(oldest))) & (F.col("modified_at") < now)).join(
        files.select("path"), "path", "left_semi")
    added, days = update.write(hourly_sums(lines).withColumns(
        {"published_at": now, "revised_at": now, "day": F.to_date("hour")}))
    before = update.read("report", days)
    rows = (added if before is None else before.unionByName(added)).groupBy(*KEYS).agg(
        F.sum("n_requests").alias("n_requests"), F.sum("sum_elapsed").cast("decimal(38,0)").alias("sum_elapsed"),
        F.min("published_at").alias("published_at"), F.max("revised_at").alias("revised_at"))
    update.write(rows.withColumn("day", F.to_date("hour")), "report")
    update.publish()
    return True


def read_hourly_report(tables: VersionedTables) -> DataFrame:
    """The report as last published."""
    return tables.read("report").select(
        *KEYS, "n_requests", mean_toward_zero("sum_elapsed", "n_requests").alias("avg_elapsed"), "published_at", "revised_at")


def hourly_host_report_query(spark: SparkSession, root: str) -> DataFrame:
    """The report after every scheduled run from the first landed file to the last."""
    configure_session(spark)
    landed = read_table(spark, root, "request_log_files")
    tables = VersionedTables(spark, new_work_dir(spark, "hourly-report"))
    first, last = landed.agg(F.min(F.unix_seconds("modified_at")), F.max(F.unix_seconds("modified_at"))).first()
    for run in range(first // RUN_EVERY + 1, last // RUN_EVERY + 2):
        run_hourly_report(landed, tables, run * RUN_EVERY)
    return read_hourly_report(tables)
