"""Prepares a corpus of documents for training a language model.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns what it keeps; ``sf_dir`` holds the labels.  All but
the last return the columns of ``documents``: doc_id, text, lang, source and
n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.bpe import VOCABULARY, encode_and_decode
from loglatency.llm.line_dedup import remove_repeated_lines
from loglatency.llm.mixing import TARGETS, label_domains, mix
from loglatency.llm.ngram_join import near_duplicate_components
from loglatency.llm.quality import keep_quality
from loglatency.session import new_work_dir

MOST_USES = 4.0  # of one document, when domains are mixed


def _numbered(docs: DataFrame) -> tuple[DataFrame, list]:
    """``docs`` with all columns but id and text renamed to numbers, since an
    operator may add columns of any name, and the columns that undo it."""
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[F.col(c).alias(n) for c, n in names.items()]), [F.col(n).alias(c) for c, n in names.items()]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines that stood earlier, and documents that lose all their text."""
    numbered, named = _numbered(docs)
    cut = remove_repeated_lines(numbered).where("n_removed = 0 OR length(text) > 0")
    changed = cut.select(*named, (F.col("n_removed") > 0).alias("_changed"))
    return changed.withColumn("n_chars", F.when(F.col("_changed"), F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(
        *docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that repeat both id and text are one document; other texts of one id
    are documents of their own.  Documents without an id are compared like all
    others, and are kept only where no document with an id is in their group.
    """
    document = F.xxhash64("doc_id", "text")
    groups = near_duplicate_components(docs.select(document.alias("doc_id"), "text")).withColumnRenamed("doc_id", "document")
    ids = docs.select("doc_id", document.alias("document")).distinct()
    rank = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "document")
    first = groups.join(ids, "document").groupBy("component_id").agg(F.min(rank)["document"].alias("document"))
    return docs.select(F.struct("*").alias("own"), document.alias("document")).join(first, "document", "left_semi").dropDuplicates(
        ["document"]).select("own.*")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the domains towards their target shares of tokens.

    A document whose rate is below one half is kept with its rate as the
    chance; others are used as often as their rate, rounded.  Every row has a
    rate of its own, whether its id is null, repeated or neither.  None is used
    more than ``MOST_USES`` times, even if a rare domain then misses its target.
    """
    numbered, named = _numbered(docs)
    mixed = mix(numbered, label_domains(spark.read.parquet(f"{sf_dir}/labels.parquet")), TARGETS, tuple(numbered.columns), MOST_USES)
    drawn_by = F.coalesce("doc_id", F.xxhash64("text"))
    chance = F.pmod(F.xxhash64(drawn_by, F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    uses = F.when(F.col("rate") >= 0.5, F.round("rate").cast("int")).otherwise((chance < F.col("rate")).cast("int"))
    return mixed.withColumn("uses", uses).where("uses > 0").withColumn(
        "use", F.explode(F.sequence(F.lit(1), "uses"))).select(*named)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training; none for a text without words."""
    encoded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    numbers = F.when(F.col("n_tokens") > 0, F.split("ids", " ")).otherwise(F.array().cast("array<string>"))
    return encoded.select("doc_id", "n_tokens", numbers.cast("array<int>").alias("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; each stage's result is a Parquet table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
