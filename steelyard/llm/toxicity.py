"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

A bounded sample of labelled texts gives the terms that set toxic texts apart
(whole words and word beginnings), and the examples that contain any. Document
frequencies of these terms are counted over all documents. The examples form
an inverted index in blocks: for every term a block keeps its largest weight,
so a text visits blocks in order of the best cosine they could hold and stops
when no block can improve its nearest neighbours. The result is exact. The
neighbours' labels, weighted by cosine, are calibrated on the sample itself
with each example left out of its own vote.

Defined results: null and empty texts, and texts without any telling term, get
the score that such texts have in the sample; copies score alike; rows with a
null doc_id are scored too; other columns are kept as they are; an empty table
gives an empty result; without labels of both classes every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.texts import documents, held_out, slices
from steelyard.llm.voting import calibration, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)
BLOCK = 64


def text_terms(words: list[str]) -> Counter:
    """Terms of a text's words with their counts.

    A term is a whole word, or a word's beginning with a final ``*``; what
    occurs at least two or three times also counts as ``term#2``, ``term#3``,
    since inflected insults repeat a beginning that chance yields once.
    """
    found = Counter(words)
    for w, n in list(found.items()):
        for k in STEMS:
            if len(w) <= k:
                break
            found[w[:k] + "*"] += n
    for t, n in list(found.items()):
        for level in range(2, min(n, 3) + 1):
            found[f"{t}#{level}"] = 1
    return found


class TermFinder:
    """Finds the terms of a vocabulary in a text."""

    def __init__(self, terms: list[str]):
        self.index = {t: i for i, t in enumerate(terms)}
        self.starts = {re.split("[*#]", t)[0][:STEMS[0]] for t in terms}

    def find(self, text: str) -> Counter:
        starts, n, index = self.starts, STEMS[0], self.index
        near = [w for w in WORD.findall(text.lower()) if w[:n] in starts]
        return Counter({index[t]: k for t, k in text_terms(near).items() if t in index}) if near else Counter()


def telling_terms(texts: list[str], labels: np.ndarray, at_most: int) -> list[str]:
    """Terms that are clearly likelier in texts of label 1, strongest first."""
    words = [[w for w in WORD.findall(t.lower()) if len(w) >= 3] for t in texts]
    toxic: Counter = Counter()
    for found in (text_terms(w) for w, label in zip(words, labels) if label == 1):
        toxic.update(found.keys())
    toxic = Counter({t: k for t, k in toxic.items() if k >= 4})
    clean: Counter = Counter()
    for found in (text_terms(w) for w, label in zip(words, labels) if label == 0):
        clean.update(found.keys() & toxic.keys())
    n0, n1 = int((labels == 0).sum()), int((labels == 1).sum())
    odds = {t: math.log((k + 0.5) / (n1 + 1)) - math.log((clean[t] + 0.5) / (n0 + 1)) for t, k in toxic.items()}
    ranked = [(-o * math.sqrt(toxic[t]), t) for t, o in odds.items() if o > 2]
    return [t for _, t in sorted(ranked)[:at_most]]


class NearestExamples:
    """Exact nearest examples by TF-IDF cosine over a block-max inverted index, and their calibrated vote."""

    def __init__(self, terms: list[str], idf: np.ndarray, counts: list[Counter], labels: np.ndarray,
                 class_weights: tuple[float, float], k: int):
        self.finder, self.idf, self.k = TermFinder(terms), idf, k
        kept = [i for i, c in enumerate(counts) if c]
        self.labels = labels[kept]
        rows = np.zeros((-(-max(len(kept), 1) // BLOCK) * BLOCK, len(terms)), dtype=np.float32)
        for row, i in enumerate(kept):
            at, weights = self.vector(counts[i])
            rows[row, at] = weights
        # Block-wise, term by term: a query reads only the postings of its own terms.
        self.blocks = np.ascontiguousarray(rows.reshape(-1, BLOCK, len(terms)).transpose(0, 2, 1))
        self.block_max = np.ascontiguousarray(self.blocks.max(axis=2).T)
        weights = np.array(class_weights)[labels]
        none = np.array([not c for c in counts])
        self.without = float((weights * labels)[none].sum() / (weights[none].sum() + 1))
        votes = np.array([self.vote(*self.nearest(counts[i], skip=row)[:2]) for row, i in enumerate(kept)])
        self.steps = calibration(votes, self.labels, weights[kept]) if len(kept) else (np.zeros(1), np.zeros(1))

    def vector(self, hits: Counter) -> tuple[np.ndarray, np.ndarray]:
        at = np.fromiter(hits.keys(), dtype=np.int64, count=len(hits))
        w = (1 + np.log(np.fromiter(hits.values(), dtype=np.float64, count=len(hits)))) * self.idf[at]
        return at, (w / np.sqrt((w * w).sum())).astype(np.float32)

    def nearest(self, hits: Counter, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and rows of the k nearest examples."""
        at, w = self.vector(hits)
        bounds = w @ self.block_max[at]
        best, rows = np.zeros(0, dtype=np.float32), np.zeros(0, dtype=np.int64)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(best) == self.k and bounds[b] < best[-1]:
                break
            cosines = w @ self.blocks[b, at]
            if 0 <= skip - b * BLOCK < BLOCK:
                cosines[skip - b * BLOCK] = 0
            best, rows = np.r_[best, cosines], np.r_[rows, b * BLOCK + np.arange(BLOCK)]
            order = np.argsort(-best, kind="stable")[:self.k]
            best, rows = best[order], rows[order]
        return best, rows

    def vote(self, cosines: np.ndarray, rows: np.ndarray) -> float:
        """From -1 (near examples all clean) to 1 (all toxic); far neighbours pull towards 0."""
        near = cosines > 0
        return float((cosines[near] * (2 * self.labels[rows[near]] - 1)).sum() / self.k)

    def score(self, text: str) -> tuple[float, list[str]]:
        """Chance of label 1, and the terms it rests on."""
        hits = self.finder.find(text)
        if not hits:
            return self.without, []
        score = float(np.interp(self.vote(*self.nearest(hits)), *self.steps))
        names = list(self.finder.index)
        return score, [names[i] for i, _ in hits.most_common(5)]


def document_counts(docs: DataFrame, terms: list[str]) -> tuple[int, np.ndarray]:
    """Number of all documents, and of those that hold each term."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, n = TermFinder(terms), np.zeros(len(terms) + 1, dtype=np.int64)
        for part in slices(batches):
            n[-1] += len(part)
            for text in part["text"]:
                n[list(finder.find(text))] += 1
        yield pd.DataFrame({"term": np.arange(len(n)), "n": n})
    found = docs.select("text").mapInPandas(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(terms) + 1, dtype=np.int64)
    n[found["term"]] = found["n"]
    return int(n[-1]), n[:-1]


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, label: str = "toxic",
        per_class: int = 2000, terms: int = 1000, neighbours: int = 9) -> NearestExamples | None:
    """Learn from at most ``per_class`` labelled texts of each class; document frequencies come from all texts."""
    learn_from = F.lit(True) if learn_from is None else learn_from
    sample = labelled_sample(docs, labels, label, learn_from, per_class)
    y = sample["label"].to_numpy()
    if len(set(y)) < 2:
        return None
    totals = {r["label"]: r["n"] for r in labels.filter(learn_from).groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n")).collect()}
    vocabulary = telling_terms(list(sample["text"]), y, terms) or ["*"]
    total, counts = document_counts(docs, vocabulary)
    idf = np.log((1 + total) / (1 + counts)) + 1
    finder = TermFinder(vocabulary)
    weights = tuple(totals[c] / (y == c).sum() for c in (0, 1))
    return NearestExamples(vocabulary, idf, [finder.find(t) for t in sample["text"]], y, weights, neighbours)


def score(docs: DataFrame, model: NearestExamples | None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence`` (terms found) to documents.

    Python tasks return only these two, so the texts do not travel back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, evidence array<string>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = [model.score(t) if model and isinstance(t, str) else (model.without if model else 0.0, []) for t in texts]
        return pd.DataFrame({"toxicity": [s for s, _ in found], "evidence": [e for _, e in found]})
    kept = [c for c in docs.columns if c not in ("toxicity", "evidence")]
    # Not deterministic for Spark: a filter on the score would otherwise have every text judged twice.
    return docs.select(*kept, judged.asNondeterministic()("text").alias("_judged")).select(*kept, "_judged.toxicity", "_judged.evidence")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents of ``root``; one third of the labels is held out from learning."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held = held_out("doc_id", 3, 1)
    scored = score(docs.select("doc_id", "text"), fit(docs, labels, ~held))
    return scored.select("doc_id", held.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "evidence")
