"""Approximate nearest neighbours by collision counting on single projections.

Every vector is projected on random orthogonal axes, and each axis keeps its
projections as one sorted array. A query opens a window around its own
projection on every axis and widens all of them step by step (virtual
rehashing); a vector that falls into enough windows is verified by its exact
cosine. A query stops widening once k verified vectors lie inside the radius.

Windows are counted for many queries and vectors at once: an axis keeps bitmaps
of the vectors before evenly spaced places of its array, so a window is the
difference of two bitmaps, and bitmaps are added up bit by bit.

Vectors are dealt into blocks of bounded size, each with its own sorted arrays,
and query blocks visit all of them; the best of each block are merged. Work
grows with queries times vectors, memory does not.

Defined results: vectors without a direction (see ``usable_vectors``) take no
part; repeated rows count once; ties go to the smaller vec_id; a query with
fewer candidates than k gets all of them; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.llm.texts import written
from steelyard.llm.vectors import cosines, matrix, unit, usable_vectors

#: Vectors and queries in one task, and queries whose windows are counted together.
BLOCK, QUERIES, TOGETHER = 8192, 4096, 64
#: Most axes, and places per axis at which a window can begin or end.
AXES, PLACES = 64, 128


def _add_up(bitmaps: list[np.ndarray]) -> list[np.ndarray]:
    """How many of the bitmaps hold each bit, as binary digits, lowest first."""
    digits = []
    while bitmaps:
        carried = []
        while len(bitmaps) > 1:
            a, b = bitmaps.pop(), bitmaps.pop()
            c = bitmaps.pop() if bitmaps else np.zeros_like(a)
            either = a ^ b
            bitmaps.append(either ^ c)
            carried.append((a & b) | (either & c))
        digits.append(bitmaps[0])
        bitmaps = carried
    return digits


class SortedProjections:
    """One block of unit vectors with a sorted array per axis."""

    def __init__(self, units: np.ndarray, rotations: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        d, n = units.shape[1], len(units)
        self.units = units
        self.axes = np.concatenate([np.linalg.qr(rng.normal(size=(d, min(d, AXES))))[0] for _ in range(rotations)], axis=1)[:, :AXES]
        projected = units @ self.axes
        self.values = np.sort(projected, axis=0).T.copy()
        position = np.argsort(np.argsort(projected, axis=0), axis=0).T
        self.places = np.unique(np.linspace(0, n, PLACES + 1).astype(int))
        padded = np.full((len(position), -(-n // 64) * 64), n)
        padded[:, :n] = position
        self.before = np.stack([np.packbits(padded < p, axis=1).view(np.uint64) for p in self.places], axis=1)

    def collisions(self, centres: np.ndarray, reach: float) -> np.ndarray:
        """On how many axes each vector lies within ``reach`` of each query, windows rounded up to the next places."""
        windows = []
        for values, before, centre in zip(self.values, self.before, centres.T):
            low = np.searchsorted(self.places, np.searchsorted(values, centre - reach, side="left"), side="right") - 1
            high = np.searchsorted(self.places, np.searchsorted(values, centre + reach, side="right"), side="left")
            windows.append(before[high] ^ before[low])
        counts = np.zeros((len(centres), len(self.units)), dtype=np.uint8)
        for i, digit in enumerate(_add_up(windows)):
            counts += np.unpackbits(digit.view(np.uint8), axis=1, count=len(self.units)) << i
        return counts

    def search(self, queries: np.ndarray, k: int, threshold: float, own: np.ndarray) -> np.ndarray:
        """Cosines of the vectors verified for each query, -2 for all others. ``own`` marks pairs that cannot be neighbours."""
        scores = np.full(own.shape, -2.0)
        centres, open_ = queries @ self.axes, np.arange(len(queries))
        wanted = np.minimum(k, (~own).sum(axis=1))
        radius, scale = 0.4, 1 / np.sqrt(self.units.shape[1])
        while len(open_):
            # A vector at the radius falls within this distance on about 0.6 of the axes; none is further away than 2.
            met = self.collisions(centres[open_], 0.85 * radius * scale) >= threshold * self.axes.shape[1] if radius <= 2 else True
            at, found = np.nonzero(met & ~own[open_] & (scores[open_] == -2))
            for i in range(0, len(at), BLOCK):
                q, v = open_[at[i:i + BLOCK]], found[i:i + BLOCK]
                scores[q, v] = cosines(self.units[v], queries[q])
            inside = (scores[open_] >= 1 - radius ** 2 / 2).sum(axis=1)
            open_ = open_[(inside < wanted[open_]) & (radius <= 2)]
            radius *= 1.12
        return scores


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, rotations: int = 2,
                       threshold: float = 0.55) -> DataFrame:
    """The k nearest other vectors by cosine for every row that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score (the exact cosine).
    """
    usable = written(usable_vectors(vectors), "vectors")
    size, asked = usable.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, groups = max(1, -(-size // BLOCK)), max(1, -(-asked // QUERIES))
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows = usable.select("vec_id", "embedding", spread.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    queries = usable.filter(is_query).select("vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                             F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(queries) and len(rows):
            ids, asked = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            index, units = SortedProjections(unit(matrix(rows["embedding"])), rotations), unit(matrix(queries["embedding"]))
            for i in range(0, len(asked), TOGETHER):
                names = asked[i:i + TOGETHER]
                scores = index.search(units[i:i + TOGETHER], k, threshold, names[:, None] == ids)
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, [-min(k, len(ids))]]
                q, v = np.nonzero((scores >= least) & (scores > -2))
                best = pd.DataFrame({"query_id": names[q], "vec_id": ids[v], "score": scores[q, v]})
                out.append(best.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k))
        return pd.concat(out)
    found = queries.groupBy("block", "group").cogroup(rows.groupBy("block", "group")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding of ``root``."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
