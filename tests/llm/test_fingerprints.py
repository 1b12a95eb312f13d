"""What fingerprints say about edited, reordered and unrelated texts."""

import random

from loglatency.llm.fingerprints import NUMBERS, fingerprint, likeness, numbered_runs, with_fingerprints


def _text(seed, words=800):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(words))


def test_likeness_falls_with_the_number_of_edits():
    text = _text(1)
    edited = [text[:len(text) - n] + _text(2)[:n] for n in (0, 100, 1000, 2500, 5599)]
    near = [likeness(fingerprint(text), fingerprint(other)) for other in edited]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.85 and near[3] > 0.05 and near[-1] < 0.03
    assert likeness(fingerprint(text), fingerprint(_text(3))) < 0.03


def test_order_counts():
    text = _text(1)
    words = text.split()
    moved = " ".join(words[400:] + words[:400])
    assert 0.3 < likeness(fingerprint(text), fingerprint(moved)) < 0.7  # as sets of runs they are nearly equal


def test_likeness_is_that_of_the_selected_runs():
    """The estimate against all pairs of runs that two texts have in the same order."""
    one, other = _text(1, 30), _text(1, 20) + _text(2, 10)
    a, b = numbered_runs(one).tolist(), numbered_runs(other).tolist()
    at = {run: i for i, run in enumerate(b)}
    shared = [at[run] for run in a if run in at]
    everything = len({*a, *b})
    in_order = sum(x < y for i, x in enumerate(shared) for y in shared[i + 1:])
    expected = in_order / (everything * (everything - 1) / 2)
    assert abs(likeness(fingerprint(one), fingerprint(other)) - expected) < 4 * (expected * (1 - expected) / NUMBERS) ** 0.5


def test_repeated_runs_count():
    assert likeness(fingerprint("ab " * 100), fingerprint("ab " * 1000)) < 0.2


def test_odd_texts(spark):
    rows = [(1, "a", "a"), (2, "", None), (3, "é" * 20, "é" * 21), (None, "🎈 ballon", "🎈 ballon"), (4, "long " * 400_000, "long " * 400_000)]
    texts = spark.createDataFrame(rows, "doc_id LONG, text STRING, fingerprint STRING")
    found = with_fingerprints(texts, {"text": "one", "fingerprint": "other"}).collect()
    assert [r.one == r.other for r in found] == [True, True, False, True, True]
    assert {len(r.one) for r in found} == {4 * NUMBERS}
    assert with_fingerprints(texts.limit(0), {"text": "one"}).collect() == []
