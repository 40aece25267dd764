"""Text quality by a vote of the nearest labelled texts in a latent semantic space.

A text is described by hashed triples of character kinds and of letters, and by
how often words and lines repeat. A bounded labelled sample gives the weights
of these features and, by a singular value decomposition, a small latent space.
The labelled vectors are broadcast; every document's cosine with all of them is
computed exactly, block by block, and the labels of the nearest are weighted by
it and calibrated on the sample, each example left out of its own vote.

Defined results: null and empty texts are described by their emptiness and get
a score like any other; copies score alike; rows with a null doc_id are scored;
other columns are ignored; an empty table gives an empty result; without labels
of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.texts import documents, held_out, slices
from steelyard.llm.voting import calibration, labelled_sample

#: Kinds of bytes: control, line break, space, lower case, upper case, digit, sentence marks, other marks, beyond ASCII.
KINDS = np.full(256, 0, dtype=np.int64)
for kind, members in enumerate((b"\n", b" ", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-",
                                b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))), 1):
    KINDS[list(members)] = kind
SHAPES, LETTERS, EXTRA = 729, 1024, 24
FEATURES = SHAPES + LETTERS + EXTRA


def repeats(items: list) -> tuple[float, float]:
    """Share of items seen before, and share equal to the item just before."""
    if len(items) < 2:
        return 0.0, 0.0
    return 1 - len(set(items)) / len(items), sum(map(lambda a, b: a == b, items, items[1:])) / (len(items) - 1)


def features(text: str) -> np.ndarray:
    """Feature shares of a text; each group of features sums to about one."""
    out = np.zeros(FEATURES, dtype=np.float32)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(raw) >= 3:
        k = KINDS[raw]
        out[:SHAPES] = np.bincount(k[:-2] * 81 + k[1:-1] * 9 + k[2:], minlength=SHAPES) / (len(raw) - 2)
        b = raw.astype(np.int64)
        out[SHAPES:-EXTRA] = np.bincount((b[:-1] * 37 + b[1:] * 101) % LETTERS, minlength=LETTERS) / (len(raw) - 1)
    words = text.split()
    for at, (seen, same) in ((0, repeats(words)), (8, repeats(text.split("\n")))):
        out[-EXTRA + at + min(3, int(seen * 4))] = 1
        out[-EXTRA + at + 4 + min(3, int(same * 8))] = 1
    out[-EXTRA + 16 + min(7, int(np.log2(len(words) + 1)) // 2)] = 1
    return out


class LatentVotes:
    """Labelled texts in a latent space, and the calibrated vote of the nearest."""

    def __init__(self, texts: list[str], labels: np.ndarray, class_weights: tuple[float, float], size: int, k: int):
        counts = np.sqrt(np.stack([features(t) for t in texts]))
        self.k, self.sign = k, (2 * labels - 1).astype(np.float32)
        self.weights = (np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        self.weights[-EXTRA:] *= 0.3
        weighted = counts * self.weights
        self.mean = weighted.mean(axis=0)
        _, vectors = np.linalg.eigh((weighted - self.mean).T @ (weighted - self.mean))
        self.axes = np.ascontiguousarray(vectors[:, ::-1][:, :size], dtype=np.float32)
        self.examples = self.project(counts)
        votes = np.concatenate([self.votes(self.examples[i:i + 512], skip=i) for i in range(0, len(texts), 512)])
        self.steps = calibration(votes, labels, np.array(class_weights)[labels])

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts * self.weights - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def votes(self, latent: np.ndarray, skip: int | None = None) -> np.ndarray:
        """From -1 to 1: labels of the k nearest examples, weighted by cosine."""
        cosines = latent @ self.examples.T
        if skip is not None:
            cosines[np.arange(len(latent)), skip + np.arange(len(latent))] = -2
        k = min(self.k, cosines.shape[1] - 1)
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 4 + 1e-6
        return (weights * self.sign[near]).sum(axis=1) / weights.sum(axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        return np.interp(self.votes(self.project(np.sqrt(np.stack([features(t) for t in texts])))), *self.steps)


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, label: str = "quality",
        per_class: int = 2000, size: int = 48, neighbours: int = 15) -> LatentVotes | None:
    """Learn from at most ``per_class`` labelled texts of each class."""
    learn_from = F.lit(True) if learn_from is None else learn_from
    sample = labelled_sample(docs, labels, label, learn_from, per_class)
    y = sample["label"].to_numpy()
    if len(set(y)) < 2:
        return None
    totals = {r["label"]: r["n"] for r in labels.filter(learn_from).groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n")).collect()}
    return LatentVotes(list(sample["text"]), y, tuple(totals[c] / (y == c).sum() for c in (0, 1)), size, neighbours)


def score(docs: DataFrame, model: LatentVotes | None) -> DataFrame:
    """doc_id and ``quality`` (0 to 1, higher is better) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            scores = shared.value.scores(list(part["text"])) if shared.value else np.zeros(len(part))
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "quality": scores.astype(float)})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, quality double")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents of ``root``; a quarter of the labels is held out from learning."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held = held_out("doc_id", 4, 2)
    return score(docs, fit(docs, labels, ~held)).select(
        "doc_id", held.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))
