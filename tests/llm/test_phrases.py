"""Phrases against counts over every window of every text."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from steelyard.llm import phrases


def brute_force(docs, longest, least, covered, keep):
    f = defaultdict(Counter)
    for lang, text in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", low):
            w = re.findall("[^\x20\x09]+", piece)
            f[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    out = []
    for lang, c in f.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        rows = []
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            if 100 * inside[p] < covered * a:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:keep], 1)]
    return sorted(out)


# Made up for the test: words of uneven frequency, repeated passages, one word over and over, odd signs.
rng = np.random.default_rng(8)
WORDS = ["The", "of", "steel", "Élan", "x\x01y", "naïve"] + [f"w{i}" for i in range(60)]
CHANCE = 1 / np.arange(1, len(WORDS) + 1)
ENDS = [" ", "  ", "\t", ". ", ", ", "\n"]


def text(n):
    return "".join(w + e for w, e in zip(rng.choice(WORDS, n, p=CHANCE / CHANCE.sum()), rng.choice(ENDS, n, p=[.8, .04, .04, .04, .04, .04])))


PASSAGE = text(300)
DOCS = [(["en", "de", None][i % 3], text(80) + (PASSAGE if i % 5 == 0 else "")) for i in range(200)]
DOCS += [("en", None), ("en", ""), ("fr", " \t."), ("es", "no " * 9000), ("und", "a b " * 30)]


@pytest.mark.parametrize("longest, keep", [(3, 2000), (3, 7), (4, 2000)])
def test_phrases_equal_brute_force(spark, longest, keep):
    docs = spark.createDataFrame([(lang, t, "x") for lang, t in DOCS], "lang string, text string, n string").repartition(4)
    got = sorted(tuple(r) for r in phrases.collocations(docs, longest=longest, keep=keep).collect())
    assert got == brute_force(DOCS, longest, 10, 50, keep) and got


def test_every_phrase_starts_in_one_chunk():
    words = [b"w%d" % i for i in rng.integers(0, 9, 20000)]
    parts = list(phrases.chunked(words, 2))
    assert sum(n for _, n in parts) == len(words) and len(parts) > 100
    whole, split = Counter(zip(words, words[1:], words[2:])), Counter()
    for chunk, n in parts:
        w = chunk.split()
        split.update(list(zip(w, w[1:], w[2:]))[:n])
    assert split == whole


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
