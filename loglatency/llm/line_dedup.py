"""Deleting runs of lines that already stand earlier in the corpus.

Winnowing over line hashes, with DataFrame functions only:

1. Every two neighbouring lines are hashed together.  Of every two such hashes
   in a row, the smaller is selected as a fingerprint, so any run of three
   lines has one, and the same run has the same one everywhere.
2. Each fingerprint is joined with the place where it first occurs.
3. The match is extended by the line before and by the line after.  Each of
   these runs of three lines has a first place of its own, since a common pair
   may first occur in other surroundings.  The next fingerprint carries the
   match on from there.
4. Every later copy is deleted; the first one stays.

A run of three lines or more that stood earlier thus goes as a whole, with the
blank lines inside it; shorter runs stay, and so do all other blank lines.  Lines
are compared without the white space around them, line ends of either kind
included.  First means the smaller doc_id, then the earlier line.  A null text has
no lines.  Rows without an id are left as they are.  Rows that repeat both id and
text are handled alike; other texts of one id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


WHITE_SPACE = " \t\r\x0b\x0c"


def _is_filled(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE)) != ""


def _runs(documents: DataFrame) -> DataFrame:
    """Each selected pair of lines with the line before and with the line after:
    doc_id, version (of the text), hash of the run, and its first and last line."""
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(
        F.trim(line, F.lit(WHITE_SPACE)).alias("text"), at.alias("at"))), lambda line: line["text"] != "")
    filled = documents.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), F.transform(
        lines, lambda line: F.struct(F.xxhash64(line["text"]).alias("hash"), line["at"].alias("at"))).alias("lines")).where(
        F.size("lines") > 2)
    pairs = filled.select(
        "doc_id", "version", "lines",
        F.transform(F.sequence(F.lit(1), F.size("lines") - 1),
                    lambda i: F.xxhash64(F.element_at("lines", i)["hash"], F.element_at("lines", i + 1)["hash"])).alias("pairs"))
    none, no_line = F.array(F.lit(None).cast("long")), F.array(F.lit(None).cast("struct<hash: bigint, at: int>"))
    placed = pairs.select("doc_id", "version", F.inline(F.arrays_zip(
        F.col("pairs").alias("pair"),
        F.concat(none, F.col("pairs")).alias("pair_before"),
        F.slice("pairs", F.lit(2), F.size("pairs")).alias("pair_after"),
        F.concat(no_line, F.col("lines")).alias("before"),
        F.col("lines").alias("first"),
        F.slice("lines", F.lit(2), F.size("lines")).alias("second"),
        F.slice("lines", F.lit(3), F.size("lines")).alias("after"))))
    selected = F.expr("pair < pair_after OR pair <= pair_before")

    def run(end: str, *hashed) -> Column:
        first, last = ("before", "second") if end == "before" else ("first", "after")
        return F.when(F.col(end).isNotNull(), F.struct(
            F.xxhash64(*hashed, F.lit(end)).alias("run"), F.col(first)["at"].alias("start"), F.col(last)["at"].alias("end")))

    runs = F.array(run("before", "before.hash", "pair"), run("after", "pair", "after.hash"))
    return placed.where(F.col("pair").isNotNull() & selected).select("doc_id", "version", F.explode(runs).alias("found")).where(
        "found IS NOT NULL").select("doc_id", "version", "found.*")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text and any other columns) with later copies of
    repeated runs deleted from ``text``; ``n_lines`` and ``n_removed`` are added,
    which don't count blank lines."""
    found = _runs(documents)
    place = F.struct("doc_id", "version", "start")
    first = found.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    again = found.join(first, "run").where(place > F.col("first"))
    removed = again.select("doc_id", "version", F.explode(F.sequence("start", "end")).alias("line")).groupBy(
        "doc_id", "version").agg(F.collect_set("line").alias("gone"))
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    marked = documents.select(own.alias("own"), F.col("doc_id"), F.xxhash64("text").alias("version")).join(
        removed, ["doc_id", "version"], "left").select("own", "gone", F.split("own.text", "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("own.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    n_removed = F.size(F.filter("gone", lambda i: _is_filled(F.get("lines", i))))
    n_lines = F.size(F.filter("lines", _is_filled))
    cut = marked.select("own", F.struct(
        text.alias("text"), F.when(F.col("lines").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(n_removed).cast("long").alias("n_removed")).alias("cut"))
    return cut.select(*[F.col("cut.text") if c == "text" else F.col("own")[c].alias(c)
                        for c in documents.columns if c not in ("n_lines", "n_removed")], "cut.n_lines", "cut.n_removed")


def deduplicated_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that stood earlier."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "n_lines", "n_removed", "text")
