"""Pipeline stages on rows whose ids are null or repeated."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], SCHEMA)


def _kept(table):
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


def test_near_duplicates_without_or_with_repeated_ids(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(100)) for name in "abc")
    rows = [(1, a), (1, a), (1, b), (0, b + " more"), (None, c), (None, c), (None, a + " more"), (2, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, _table(spark, rows), "")
    assert _kept(kept) == sorted([(1, a), (0, b + " more"), (None, c), (2, "")], key=str)


def test_mixing_keeps_rows_without_or_with_repeated_ids(spark, tmp_path, monkeypatch):
    # With a single domain every row is used once
    monkeypatch.setattr(corpus_pipeline, "TARGETS", {"clean": 1.0})
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, "one"), (1, "one"), (1, "two words"), (None, "three"), (2, "four")]
    table = _table(spark, rows)
    mixed = corpus_pipeline.mix_domains(spark, table, str(tmp_path))
    assert mixed.columns == table.columns and _kept(mixed) == sorted(rows, key=str)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["document", "rate", "uses", "n_tokens", "n_removed", "own"]
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = _table(spark, [(1, "one two"), (2, "three")]).selectExpr("*", *(f"concat('own ', doc_id) AS {n}" for n in names))
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.mix_domains):
        assert sorted(map(tuple, stage(spark, table, str(tmp_path)).collect())) == sorted(map(tuple, table.collect()))


def test_encoding_texts_without_words(spark):
    table = spark.createDataFrame([(1, "one two"), (2, ""), (3, " \n"), (4, None)], "doc_id long, text string")
    encoded = {r.doc_id: (r.n_tokens, len(r.ids)) for r in corpus_pipeline.encode(spark, table, "").collect()}
    assert encoded == {1: (2, 2), 2: (0, 0), 3: (0, 0), 4: (0, 0)}
