"""The filter never misses a hash, whatever its size."""

from types import SimpleNamespace

import numpy as np
import pytest

from loglatency.llm import hash_filter


@pytest.mark.parametrize("bits, passing", [(1 << 29, 0.03), (1 << 16, 0.9), (8, 1.0)])
def test_filter(monkeypatch, bits, passing):
    monkeypatch.setattr(hash_filter, "FILTER_BITS", bits)
    rng = np.random.default_rng(1)
    hashes, others = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (30_000, 100_000))
    part, key = hash_filter.split_hashes(hashes, 7)
    marked = {p: hash_filter.mark(key[part == p], 7) for p in range(6)}  # the last part has no bitmap
    found = hash_filter.HashFilter(SimpleNamespace(value=marked), 7)
    assert found.may_hold(hashes[part < 6]).all() and not found.may_hold(hashes[part == 6]).any()
    assert found.may_hold(others).mean() <= passing and 8 * sum(map(len, marked.values())) <= max(bits, 8 * 6)
