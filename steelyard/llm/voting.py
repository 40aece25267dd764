"""What the nearest-neighbour classifiers share: labelled samples and calibrated votes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, per_class: int) -> pd.DataFrame:
    """At most ``per_class`` labelled texts of each class, as columns text and label.

    The rows are chosen by a hash of their id, so they spread evenly over the
    table and every run takes the same ones. Only rows for which
    ``learn_from`` (over doc_id) holds can be chosen; rows without a label,
    and ids with more than one label row, count by their smallest label.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id IS NOT NULL AND label IN (0, 1)")
             .groupBy("doc_id").agg(F.min("label").alias("label")).filter(learn_from))
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toPandas().sort_values("doc_id").reset_index(drop=True)


def calibration(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of labels on votes: the points between which scores are interpolated.

    ``weights`` undo the sampling of the classes. One made-up example of each
    class at the ends keeps the scores off 0 and 1 and the steps rising.
    """
    order = np.argsort(votes, kind="stable")
    blocks: list[list[float]] = []
    for x, y, w in zip(np.r_[votes.min(), votes[order], votes.max()], np.r_[0, labels[order], 1], np.r_[1.0, weights[order], 1.0]):
        blocks.append([x * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    b = np.array(blocks)
    return b[:, 0] / b[:, 2], b[:, 1] / b[:, 2]
