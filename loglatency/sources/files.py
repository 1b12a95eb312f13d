"""Log files: a batch read by path pattern and a watched folder as a stream."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The file source forgets files older than this, counted from the newest one, and
# never reads them if they land late.  By default no file is too old.
ANY_AGE = "36500d"


def _file_path():
    """The file's path as it is written, without URL encoding."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _relative(file_path, folder: str):
    """``file_path`` relative to ``folder`` (scheme and folder prefix removed)."""
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", folder.rstrip("/"))
    marker = "/" + bare.lstrip("/") + "/"
    pos = F.instr(file_path, marker)
    return F.when(pos > 0, F.substr(file_path, pos + F.lit(len(marker)))).otherwise(file_path)


def read_log_files(spark: SparkSession, pattern: str, relative_to: str | None = None) -> DataFrame:
    """Lines of every file matching ``pattern`` (a Hadoop glob such as
    ``s3a://logs/*/apid/2014-04-28/*.log``) as ``path, value``.

    Lines are split on line feeds only and keep everything else, so blank lines
    come through as empty values; invalid UTF-8 bytes become U+FFFD.
    ``path`` is the file's full path, or its path below ``relative_to``.
    """
    lines = spark.read.option("lineSep", "\n").text(pattern)
    path = _file_path()
    if relative_to:
        path = _relative(path, relative_to)
    return lines.select(path.alias("path"), F.make_valid_utf8("value").alias("value"))


def read_landed_files(spark: SparkSession, pattern: str, relative_to: str | None = None) -> DataFrame:
    """Lines of archived files matching ``pattern`` as ``path, modified_at,
    value``, in batch: the same rows a folder watch would have streamed."""
    lines = spark.read.option("lineSep", "\n").text(pattern)
    path = _file_path()
    if relative_to:
        path = _relative(path, relative_to)
    return lines.select(
        path.alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"),
        F.make_valid_utf8("value").alias("value"),
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    relative_paths: bool = True,
    max_files_per_trigger: int | None = None,
    latest_start: str | None = None,
    max_file_age: str = ANY_AGE,
    file_pattern: str | None = None,
) -> DataFrame:
    """New files landing anywhere below ``folder``, as a stream of
    ``path, modified_at, value`` (one row per line, invalid UTF-8 replaced).

    Each file is taken in once; the stream's checkpoint records the files seen,
    so a restart skips them.  ``latest_start`` (a timestamp literal) ignores
    files modified before it, for a job that starts from the newest input.
    ``max_file_age`` lets the job forget files that are older than the newest
    one by more than this, which keeps its list of seen files short; such files
    are then never read if they land late.
    ``file_pattern`` (a glob on file names, e.g. ``*.log``) limits the files.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    lines = reader.load(folder)
    path = _file_path()
    if relative_paths:
        path = _relative(path, folder)
    out = lines.select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.make_valid_utf8("value").alias("value"),
    )
    if latest_start:
        out = out.where(F.col("modified_at") >= F.to_timestamp(F.lit(latest_start)))
    return out
