"""The dual-tree search against scores computed document by document."""

import math
import re
from collections import Counter

import numpy as np

from steelyard.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * c.total() * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if s > 0:
                scores.append((-s, doc is None, doc))
        out += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


# Made up for the test: common and rare words, repeated documents, odd texts, a null id.
rng = np.random.default_rng(5)
VOCABULARY = [f"Word{i}" for i in range(300)] + ["é", "naïve", "x2"]
CHANCE = 1 / np.arange(1, len(VOCABULARY) + 1)
DOCS = [(i, " ".join(rng.choice(VOCABULARY, rng.integers(1, 90), p=CHANCE / CHANCE.sum()))) for i in range(700)]
DOCS += [(i, DOCS[i - 700][1]) for i in range(700, 730)] + [(800, None), (801, ""), (802, "--- ..."), (803, "NAÏVE naïve,word7" * 900), (None, DOCS[0][1])]
ITEMS = [(i, " ".join(rng.choice(VOCABULARY, 12))) for i in range(90)] + [(90, None), (91, "?!"), (92, "word1 word1 WORD1"), (93, "nowhere"), (94, DOCS[3][1])]


def test_finds_exactly_the_best_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1) for i, t in DOCS], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame(ITEMS + ITEMS[:3], "item_id int, text string")
    want = brute_force(DOCS, ITEMS, 20)
    got = lambda: sorted((tuple(r) for r in lexical_search.search(docs, items).collect()), key=str)
    assert got() == want
    # Small blocks need several passes over the documents.
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 12000)
    assert got() == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs, items).count() == 1
