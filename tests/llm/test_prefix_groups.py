"""The similarity join against all pairs, on texts made up to share prefixes, sizes and single words."""

import numpy as np

from steelyard.llm import jaccard


def brute_force(rows):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    lowest = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(s), lowest[i]) for i, s in sets.items()}


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWDED", 4)
    monkeypatch.setattr(jaccard, "CELL", 8)
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(4000)])
    rows, base = [(0, None), (1, ""), (2, "one two"), (3, "One TWO"), (4, "one two three")], []
    for k in range(12):
        base.append(rng.choice(words, int(rng.integers(40, 160))))
        for copy in range(14):
            text = base[k].copy()
            text[rng.integers(0, len(text), int(rng.integers(0, 5)))] = rng.choice(words)
            if copy % 5 == 4:
                text = np.r_[text, rng.choice(words, 600)]  # shares shingles, but is far too long to link
            rows.append((len(rows), " ".join(text[rng.integers(0, 3):])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r[0]: (r[1], r[2]) for r in jaccard.similar_documents(docs).collect()}
    assert found == brute_force(rows)


def test_texts_that_share_an_id_are_told_apart(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "something else entirely, said in a few other words"), (1, text), (2, text + " end"), (3, None)],
                                 "doc_id long, text string")
    found = sorted(tuple(r) for r in jaccard.similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect())
    assert found == [(1, 5, 1), (1, 56, 1), (2, 57, 1), (3, 0, 3)]
