"""Document operators against plain versions of their rules, on small rows."""

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pytest

from loglatency.llm import bpe, byte_repeats, line_dedup, mixing, ngram_join, quality, repeats, word_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages and odd rows."""
    rng = np.random.default_rng(5)
    names = ["w%d" % i for i in range(300)]

    def prose(n):
        return [names[i] for i in rng.integers(0, len(names), n)]

    passage, base = prose(60), prose(200)
    texts = [None, "", "  \n", "One two", "one TWO", " ".join(base), " ".join(base), " ".join(base[:190] + prose(5))]
    texts += [" ".join(prose(30) + passage + prose(30)) for _ in range(6)]
    texts += ["ab " * 200, "é" * 300, " ".join(prose(4000)), " ".join(base[:150] + prose(5) + base[150:])]
    return [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, " ".join(base), "x")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # "run" and "ranges" are also names that the operators use inside
    return spark.createDataFrame(rows, "doc_id long, text string, run string").selectExpr("*", "1 AS ranges").repartition(3)


@pytest.fixture(params=[repeats.CROWD, 1], ids=["compared", "crowded"])
def crowd(request, monkeypatch):
    """Runs a test with anchors compared in one task, and with all of them too crowded for that."""
    monkeypatch.setattr(repeats, "CROWD", request.param)


@pytest.mark.usefixtures("crowd")
def test_repeated_bytes(documents, rows):
    got = {r.doc_id: r for r in byte_repeats.remove_repeated_bytes(documents).collect()}
    assert len(got) == len(rows) and got[None].kept.decode() == rows[-1][1]
    seen = set()
    for doc_id, text, _ in rows[:-1]:
        data = (text or "").encode()
        starts = [k for k in range(len(data) - 49) if data[k:k + 50] in seen]
        gone = {i for k in starts for i in range(k, k + 50)}
        seen |= {data[k:k + 50] for k in range(len(data) - 49)}
        assert got[doc_id].kept == bytes(b for i, b in enumerate(data) if i not in gone)
        assert got[doc_id].n_bytes == len(data)


@pytest.mark.usefixtures("crowd")
def test_repeated_passages(documents, rows):
    got = {r.doc_id: r for r in word_repeats.remove_repeated_passages(documents).collect()}
    seen = set()
    for doc_id, text, _ in rows[:-1]:
        found, gone = WORD.findall(text or ""), set()
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        assert got[doc_id].kept == " ".join(w for i, w in enumerate(found) if i not in gone)
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(found), len(gone))


@pytest.mark.usefixtures("crowd")
def test_different_bytes_with_similar_hashes(spark):
    # Made-up texts of one window each, whose hashes agree in their upper 40 bits
    texts = ["the quick brown fox jumps over the lazy d " + end for end in ("03526302", "00373303")]
    got = byte_repeats.remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept.decode() for r in got} == dict(enumerate(texts))


@pytest.mark.usefixtures("crowd")
def test_different_words_with_similar_hashes(spark):
    # Made-up words whose hashes agree in their upper 32 bits
    texts = [" ".join([*("v%d" % i for i in range(19)), end]) for end in ("n386280", "n389139")]
    got = word_repeats.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == dict(enumerate(texts))


@pytest.mark.usefixtures("crowd")
def test_repeats_in_texts_that_share_an_id(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(1, a), (2, b), (2, a + " more"), (2, "short"), (2, None), (3, b), (3, b), (3, "x" * 49)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(1, a), (2, b), (2, "more"), (2, "short"), (2, ""), (3, ""), (3, ""), (3, "x" * 49)]
    for found in (byte_repeats.remove_repeated_bytes(table), word_repeats.remove_repeated_passages(table)):
        assert sorted((r.doc_id, r.kept if isinstance(r.kept, str) else r.kept.decode().strip()) for r in found.collect()) == sorted(left)


def test_crowded_anchors_read_the_texts_no_more_often(spark, monkeypatch):
    line = " ".join(f"word{i}" for i in range(30))
    texts = spark.createDataFrame([(i, f"start{i} {line} end{i}") for i in range(40)], "doc_id long, text string")

    def rows_read(most_runs):
        monkeypatch.setattr(repeats, "CROWD", most_runs)
        read = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        removed = {r.doc_id: r.n_removed for r in word_repeats.remove_repeated_passages(texts.mapInArrow(count, texts.schema)).collect()}
        assert removed == {i: 30 * (i > 0) for i in range(40)}
        return read.value

    assert rows_read(repeats.CROWD) == rows_read(1) > 0


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    # A chain of texts, each linked with the next only, compared in blocks of a few texts
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    monkeypatch.setattr(ngram_join, "SHARED", 1)
    words = ["v%d" % i for i in range(400)]
    rows = [(i, " ".join(words[i * 10:i * 10 + 100])) for i in range(30)] + [(99, " ".join(words[:50] + words[200:250]))]
    got = ngram_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {**dict.fromkeys(range(30), 0), 99: 99}


def test_short_texts_with_a_common_footer(spark):
    """Texts share a footer of shingles; it must neither link them nor hide the links of real near copies."""
    rng = np.random.default_rng(6)
    footer = " ".join(f"footer{i}" for i in range(12))
    own = [" ".join(f"w{k}" for k in rng.integers(0, 10**6, 30)) for _ in range(600)]
    rows = [(i, f"{text} {footer}") for i, text in enumerate(own)]
    rows += [(1000 + i, f"{text} changed {footer}") for i, text in enumerate(own[:100])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_components(table).collect()}
    assert got == {i: i % 1000 for i, _ in rows}
    sets = table.limit(600).mapInArrow(ngram_join.read_sets, ngram_join.SET_SCHEMA)
    common = ngram_join.most_common_shingles(sets)
    rows = sets.selectExpr("n_shingles", "inline(sketches)").mapInArrow(
        lambda batches: ngram_join.choose_segments(batches, common), "n_shingles long, keys array<long>, sampled int, bits binary")
    assert rows.selectExpr("explode(keys) AS key").groupBy("key").count().agg({"count": "max"}).first()[0] <= 2


def test_near_duplicates(documents, rows):
    sets, component = {}, {}
    for doc_id, text, _ in rows[:-1]:
        found = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1))} - {()}
        component[doc_id] = doc_id
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = {r.doc_id: r for r in ngram_join.near_duplicate_components(documents).collect()}
    assert {i: got[i].component_id for i in sets} == component
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}


def test_encoding_equals_the_tokenizers_library(documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    extra = ["Don't <|endoftext|> STOP''s 123 ΑΣ İx", "hahaha" * 40, "日本 🎉 \x1c a\x85b"]
    tokenizer = bpe.Tokenizer(open(path, encoding="utf-8").read())
    for text in extra:
        ids = library.encode(text, add_special_tokens=False).ids
        assert tokenizer.round_trip(text) == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
    got = {r.doc_id: r for r in bpe.encode_and_decode(documents, path).collect()}
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].ids == " ".join(map(str, ids)) and got[doc_id].n_tokens == len(ids)


def test_text_without_spaces_is_not_remembered():
    tokenizer = bpe.Tokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), encoding="utf-8").read())
    rng = np.random.default_rng(1)
    for _ in range(50):
        tokenizer.round_trip("".join(map(chr, rng.integers(0x4E00, 0x9F00, 1500))))
    assert not tokenizer.units and not tokenizer.chunks


def test_remembered_words_take_little_memory():
    """Every worker of an executor remembers words of its own."""
    description = open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), encoding="utf-8").read()
    rng = np.random.default_rng(2)
    words = ["".join(map(chr, rng.integers(97, 123, 9))) for _ in range(10_000)]
    tracemalloc.start()
    tokenizer = bpe.Tokenizer(description)
    vocabulary = tracemalloc.get_traced_memory()[0]
    for word in words:
        tokenizer.round_trip(word)
    remembered = tracemalloc.get_traced_memory()[0] - vocabulary
    tracemalloc.stop()
    assert len(tokenizer.chunks) == len(set(words))
    assert vocabulary < 40e6 and remembered < 800 * len(words)


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd", "k"), (2, "x\na\nb\nc\ny", "k"), (3, "a\n\n z ", "k"), (4, None, "k"), (5, "", "k"), (None, "a\nb\nc", "k")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\n\n z ", 4: None, 5: "", None: "a\nb\nc"}
    assert (got[2].n_lines, got[2].n_removed, got[2].lines) == (5, 3, "k")


def test_repeated_lines_against_every_run_of_three(spark):
    """Made-up texts of few different lines, with blank ones, spaces and both line ends."""
    rng = np.random.default_rng(8)
    texts = [rng.choice(["\n", "\r\n"]).join(
        "" if k < 0 else " " * (k % 2) + f"line {k}" for k in rng.integers(-2, 9, rng.integers(0, 12))) for _ in range(300)]
    seen, want = set(), {}
    for doc_id, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line.strip()]
        for a, b, c in zip(filled, filled[1:], filled[2:]):
            run = tuple(lines[i].strip() for i in (a, b, c))
            if run in seen:
                gone.update(range(a, c + 1))
            seen.add(run)
        want[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone), len(filled), len(gone & set(filled))
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got.collect()} == want
    assert sum(n for _, _, n in want.values()) > 100


def test_repeated_lines_whose_pairs_first_stood_elsewhere(spark):
    # Whichever pair of the run is its fingerprint, that pair alone stood earlier in other surroundings
    pairs = [(1, "q\na\nb\nr"), (2, "s\nb\nc\nt"), (3, "u\nc\nd\nv")]
    rows = [*pairs, (4, "a\nb\nc\nd"), (5, "x\na\nb\nc\nd\ny")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5] == "x\ny" and {i: got[i] for i, _ in pairs} == dict(pairs)


def test_repeated_lines_of_texts_that_share_an_id(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "k\nl\nm\nn"), (2, "k\nl\nm\nn")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "a\nb\nc"), (2, "d"), (2, "k\nl\nm\nn"), (2, "k\nl\nm\nn")]


def test_rates_are_the_best_ones(spark):
    """The fitted rates against many small steps on the same squared distance; one domain is rare, one unwanted."""
    rng = np.random.default_rng(2)
    lexicon = {name: [f"{name}{i}" for i in range(20)] for name in ("common", "rare", "unwanted")}
    names = ["common"] * 60 + ["rare"] * 4 + ["unwanted"] * 16
    rows = [(i, " ".join(rng.choice(lexicon[name], rng.integers(20, 60)))) for i, name in enumerate(names)] + [(None, None), (99, "")]
    labels = [(i, name) for i, name in enumerate(names) if i % 2]
    targets = {"common": 0.7, "rare": 0.3, "unwanted": 0.0}
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, domain string"), targets)
    found = found.toPandas()
    assert len(found) == len(rows)
    member, tokens, rate = np.stack(found.membership), found.n_tokens.to_numpy(), found.rate.to_numpy()
    total, target = tokens.sum(), np.array([0.7, 0.3, 0.0]) / 0.7 * (tokens @ member)[0]

    def distance(r):
        return ((r * tokens @ member - target)**2).sum() / total**2 + mixing.PULL * (tokens * (r - 1)**2).sum() / total

    best = np.ones(len(rows))
    for _ in range(20_000):
        best = np.maximum(best - 0.5 * (member @ (best * tokens @ member - target) / total + mixing.PULL * (best - 1)), 0)
    assert distance(rate) < distance(best) + 1e-4 and rate.min() >= 0 and rate.max() > 4
    share = rate * tokens @ member
    assert np.abs(share / share.sum() - [0.7, 0.3, 0.0]).max() < 0.03


def test_a_very_long_text(spark):
    """Two million characters beside a short copy of their end."""
    rng = np.random.default_rng(9)
    text = " ".join(f"w{i}" for i in rng.integers(0, 10**5, 300_000))
    table = spark.createDataFrame([(1, text), (2, text[-2000:]), (3, text)], "doc_id long, text string")
    kept = {r.doc_id: len(r.kept) for r in byte_repeats.remove_repeated_bytes(table).collect()}
    assert kept == {1: len(text), 2: 0, 3: 0}
    assert {r.doc_id: r.n_removed for r in word_repeats.remove_repeated_passages(table).collect()}[3] == 300_000
    assert {r.doc_id: r.component_id for r in ngram_join.near_duplicate_components(table).collect()} == {1: 1, 2: 2, 3: 1}


def test_empty_tables(documents):
    none = documents.limit(0)
    labels = none.selectExpr("doc_id", "1 AS quality", "0 AS toxic", "'clean' AS domain")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    assert bpe.encode_and_decode(none, path).count() == 0
    assert quality.score_quality(none, labels).count() == 0
    assert mixing.mix(none, labels, mixing.TARGETS).count() == 0
    assert byte_repeats.remove_repeated_bytes(none).count() == 0
    assert word_repeats.remove_repeated_passages(none).count() == 0
    assert ngram_join.near_duplicate_components(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_quality_and_mixing_learn_from_labels(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality.document_quality_query(spark, root).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97
    assert quality.score_quality(labels.selectExpr("doc_id", "'' AS text"), labels.limit(0)).where("score != 0.5").count() == 0
    mixed = mixing.mixed_documents_query(spark, root).toPandas()
    share = np.stack(mixed.membership) * (mixed.n_tokens * mixed.rate).to_numpy()[:, None]
    share = share.sum(axis=0) / share.sum()
    assert np.abs(share - np.array(list(mixing.TARGETS.values()))).max() < 0.03


def test_digests_are_of_the_kept_text(spark, data_dir):
    got = word_repeats.repeated_passages_query(spark, str(data_dir / "odd"))
    empty = hashlib.sha256(b"").hexdigest()
    assert {r.kept_sha256 for r in got.where("n_words = n_removed").collect()} == {empty}
