"""Phrases against a plain count of every run of words."""

import collections
import re

import numpy as np
import pytest

from loglatency.llm.collocations import Summary, collocations, collocations_query

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, threshold=30, top=2000):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= threshold}
        covered = {p[i:i + size] for p, a in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                   if 100 * a >= 80 * count[p[i:i + size]]}
        best = []
        for phrase, a in phrases.items():
            if phrase not in covered:
                score, k = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


def test_phrases_of_the_tables(spark, table_dir):
    rows = spark.read.parquet(f"{table_dir}/documents.parquet").select("text", "lang").collect()
    assert sorted(tuple(r) for r in collocations_query(spark, table_dir).collect()) == expected(rows)


@pytest.mark.parametrize("top", [3, 2000])
def test_odd_texts(spark, top):
    rows = [("New  York\tcity, new york. NEW\nyork", "en"), ("new york city", "en"), ("new york city", None), ("", "en"),
            (None, "en"), (" \t\r\n.,", None), ("ÉTÉ été\xa0x été\xa0x", "fr"), ("été été\xa0x", "fr"), ("a a a a a", "de"),
            ("one two " * 3000, ""), ("x" * 50000 + " y " + "x" * 50000 + " y", "")] * 2
    texts = spark.createDataFrame([(*r, "extra") for r in rows], "text STRING, lang STRING, n STRING")
    found = collocations(texts, threshold=2, top=top).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, 2, top)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text STRING, lang STRING")).collect() == []


def test_summary_loses_no_frequent_key():
    rng = np.random.default_rng(5)
    keys = np.append(rng.integers(0, 400_000, 3_000_000), np.repeat(np.arange(500_000, 500_050), 30)).astype(np.uint32)
    keys = rng.permutation(keys)
    summary = Summary(len(keys), threshold=30)
    for part in np.array_split(keys, 40):
        summary.merge(*np.unique(part, return_counts=True))
    counted, counts = np.unique(keys, return_counts=True)
    survivors = summary.survivors()
    assert summary.lowered and len(survivors) <= summary.capacity
    assert set(counted[counts >= 30].tolist()) <= set(survivors.tolist())
