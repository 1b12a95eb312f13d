"""Unreadable log lines grouped by what they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.operators.api_lines import log_path_parts, parse_api_lines, validate_api_lines
from loglatency.operators.errors import error_rows
from loglatency.session import configure_session, new_work_dir
from loglatency.sources.tables import read_table

WITH_DIGIT = "[A-Za-z]*[0-9][A-Za-z0-9]*"


def unreadable_line_patterns(lines: DataFrame, least_percent: int = 1) -> DataFrame:
    """Error lines (path, value) by reason and pattern.

    Runs of letters and digits with a digit in them become ``#``.  A word stays
    if ``least_percent`` of the lines have it at the same place, else it becomes
    ``*``.  All frequent words together are no longer than a hundred average
    lines (at one percent), so they are handed to every task.
    """
    errors = error_rows(validate_api_lines(parse_api_lines(lines.select("path", "value"))))
    words = F.filter(F.split(F.regexp_replace("value", WITH_DIGIT, "#"), "[ \t]+"), lambda word: word != "")
    # Lines that are alike up to their numbers are counted first, and written, since they are read three times.
    spark, path = lines.sparkSession, new_work_dir(lines.sparkSession, "unreadable-lines")
    errors.select("reason", "path", "value", words.alias("words")).groupBy("reason", "path", "words").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("example")).write.parquet(path)
    counted = spark.read.parquet(path)
    n_lines = counted.agg(F.sum("n")).scalar()
    frequent = counted.select("n", F.posexplode("words").alias("place", "word")).groupBy("place", "word").agg(F.sum("n").alias("n")).where(
        F.col("n") * 100 >= n_lines * least_percent).groupBy("place").agg(F.collect_list("word").alias("known"))
    by_place = frequent.agg(F.map_from_entries(F.collect_list(F.struct("place", "known")))).scalar()
    kept = F.transform("words", lambda word, place: F.when(F.array_contains(F.col("frequent")[place], word), word).otherwise("*"))
    day = log_path_parts(F.col("path"))[2]
    return (
        counted.withColumn("frequent", by_place).select("reason", "path", "n", "example", F.array_join(kept, " ").alias("pattern"))
        .groupBy("reason", "pattern", "path").agg(F.sum("n").alias("n"), F.min("example").alias("example"))
        .groupBy("reason", "pattern").agg(
            F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
            F.min("example").alias("example"))
    )


def unreadable_line_patterns_query(spark: SparkSession, root: str) -> DataFrame:
    """Patterns of the API log lines that the reports can't read."""
    configure_session(spark)
    return unreadable_line_patterns(read_table(spark, root, "api_log_lines"))
