"""Groups that share a common shingle are compared without losing or inventing a pair."""

import numpy as np

from steelyard.llm import jaccard


def test_cells_find_every_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL", 16)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = [np.unique(np.r_[base[rng.permutation(100)[:100 - k % 25]], rng.integers(0, 2**63, k % 25, dtype=np.uint64)]) for k in range(60)]
    rows = [(7, i % 50, i, len(s), bytearray(jaccard.parity(s))) for i, s in enumerate(sets)]
    entries = spark.createDataFrame(rows, "shingle long, part long, key long, n long, bitmap binary")
    found = [tuple(r) for r in jaccard.crowded_pairs(entries, 80).collect()]
    similar = {(a, b) for a in range(60) for b in range(a + 1, 60) if a % 50 != b % 50
               and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    assert similar and similar <= set(found)
    assert len(found) == len(set(found)) and all(a < b and a % 50 != b % 50 for a, b in found)
