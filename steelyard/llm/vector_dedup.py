"""Near-duplicate vectors by product quantisation with exact reranking.

Equal vectors are folded into one first. Coarse centroids, learned on a bounded
sample, deal the rest into inverted lists; residuals are coded per subspace. A
vector probes every list whose boundary is no farther from it than a linked
vector can be, so all close pairs on two sides of a boundary meet, and only
lists numbered after its own, so each pair meets once. One matrix product gives
the distances of many vectors to the coded ones; with the coding error added, no
close vector is dropped, and what is left is decided by exact cosine. There are
about as many lists as the root of the number of vectors, so that vectors without
clusters, which probe most lists, are not copied ever more often. Lists are cut into cells of bounded size, and a cell
returns one row per linked vector (its number of links and the smallest vector
of its cell's component), never all pairs.

Defined results: vectors without a direction (see ``usable_vectors``) link with
nothing and are kept; repeated rows count once; an empty table gives an empty
result.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.components import connected_components, local_components
from steelyard.llm.texts import written
from steelyard.llm.vectors import cosines, matrix, unit, usable_vectors

CELL = 8192


def coarse_lists(vectors: int) -> int:
    """How many inverted lists a number of vectors is dealt into."""
    return max(1, min(128, vectors // 1024, int(vectors ** 0.5 / 16)))


def centroids(rows: np.ndarray, k: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Lloyd's k-means."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        near = np.argmax(rows @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        n = np.bincount(near, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


class Quantiser:
    """Coarse lists and residual subspace codes, learned on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int, codes: int = 64):
        self.coarse = centroids(sample, lists)
        residual = sample - self.coarse[self.assign(sample)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        self.books = [centroids(residual[:, p], codes) for p in self.parts]

    @cached_property
    def half_norms(self) -> np.ndarray:
        return (self.coarse * self.coarse).sum(axis=1) / 2

    def assign(self, units: np.ndarray) -> np.ndarray:
        return np.argmax(units @ self.coarse.T - (self.coarse * self.coarse).sum(axis=1) / 2, axis=1)

    def probes(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Own list of every row, and which lists it probes: its own and later ones near it."""
        gains = units @ self.coarse.T - self.half_norms
        own = np.argmax(gains, axis=1)
        apart = np.sqrt(np.maximum(((self.coarse[:, None] - self.coarse[None]) ** 2).sum(axis=2), 1e-12))
        margin = (gains[np.arange(len(units)), own][:, None] - gains) / apart[own]
        later = np.arange(len(self.coarse))[None] > own[:, None]
        near = later & (margin <= reach)
        near[np.arange(len(units)), own] = True
        return own, near

    def coded(self, rows: np.ndarray, of: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of list ``of`` as their codes give them back, and how far each lies from that."""
        residual = rows - self.coarse[of]
        near = np.empty_like(residual)
        for part, book in zip(self.parts, self.books):
            near[:, part] = book[np.argmax(residual[:, part] @ book.T - (book * book).sum(axis=1) / 2, axis=1)]
        return near + self.coarse[of], np.sqrt(((residual - near) ** 2).sum(axis=1))


def close(queries: np.ndarray, coded: np.ndarray, error: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors and coded rows that may be within ``distance``, given each row's coding error."""
    least = (1 + (coded * coded).sum(axis=1) - (distance + error) ** 2) / 2 - 1e-4  # the last part covers single precision
    return np.nonzero(queries.astype(np.float32) @ coded.astype(np.float32).T >= least.astype(np.float32))


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, sample: int = 8192, subspaces: int = 16) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns vec_id, n_links, component_id and kept for every distinct row.
    """
    usable = usable_vectors(vectors).select("vec_id", "embedding", F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2"))
    usable = written(usable, "vectors")
    classes = written(usable.groupBy("h1", "h2").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("first_id"),
                                                     F.count("*").alias("copies")), "vector_classes")
    seen = classes.orderBy("h1").limit(sample).select("embedding").toPandas()
    all_rows = vectors.select("vec_id", "embedding").distinct()
    if not len(seen):
        return all_rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = classes.count()
    quantiser = Quantiser(unit(matrix(seen["embedding"])), coarse_lists(size), subspaces)
    shared = vectors.sparkSession.sparkContext.broadcast(quantiser)
    distance = float(np.sqrt(2 - 2 * cosine))

    def probe(batches):
        for batch in batches:
            own, near = shared.value.probes(unit(matrix(batch["embedding"])), distance + 1e-6)
            yield pd.DataFrame({"first_id": batch["first_id"], "copies": batch["copies"], "embedding": batch["embedding"],
                                "own": own, "lists": [np.flatnonzero(n) for n in near]})
    probed = written(classes.select("first_id", "copies", "embedding").mapInPandas(
        probe, "first_id long, copies long, embedding array<float>, own int, lists array<int>"), "probes")
    asked = probed.select("first_id", "copies", "embedding", "own", F.explode("lists").alias("list"))
    cells = (asked.groupBy("list").agg(F.ceil(F.count("*") / CELL).cast("int").alias("groups"),
                                       F.ceil(F.count_if(F.col("own") == F.col("list")) / CELL).cast("int").alias("blocks")))
    cells = F.broadcast(written(cells.filter("blocks > 0"), "cells"))  # one row per list, at most 128
    place = lambda n: F.pmod(F.xxhash64("first_id"), F.col(n)).cast("int")
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = asked.join(cells, "list").select("first_id", "copies", "embedding", "own", "list", place("groups").alias("group"), upto("blocks").alias("block"))
    members = probed.join(cells, F.col("own") == F.col("list")).select("first_id", "copies", "embedding", "list", upto("groups").alias("group"),
                                                                       place("blocks").alias("block")).toDF("first_id", "copies", "embedding", "list", "group", "block")

    def compare(key, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"id": [], "links": [], "label": []}, dtype="int64")
        if not len(queries) or not len(rows):
            return none
        a, b = unit(matrix(queries["embedding"])), unit(matrix(rows["embedding"]))
        ids_a, ids_b = queries["first_id"].to_numpy(), rows["first_id"].to_numpy()
        copies_a, copies_b = queries["copies"].to_numpy(), rows["copies"].to_numpy()
        inside = (queries["own"] == key[0]).to_numpy()
        coded, error = shared.value.coded(b, key[0])
        links_a, links_b, trees = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64), []
        for i in range(0, len(a), 256):
            x, y = close(a[i:i + 256], coded, error, distance)
            x += i
            once = ~inside[x] | (ids_a[x] < ids_b[y])
            x, y = x[once], y[once]
            linked = np.concatenate([cosines(a[x[j:j + 50_000]], b[y[j:j + 50_000]]) >= cosine for j in range(0, len(x), 50_000)] or [np.zeros(0, bool)])
            x, y = x[linked], y[linked]
            if len(x):
                np.add.at(links_a, x, copies_b[y])
                np.add.at(links_b, y, copies_a[x])
                trees.append(local_components(ids_a[x], ids_b[y]))
        if not trees:
            return none
        nodes, labels = local_components(*(np.concatenate(t) for t in zip(*trees)))
        links = np.zeros(len(nodes), dtype=np.int64)
        for ids, n in ((ids_a, links_a), (ids_b, links_b)):
            np.add.at(links, np.searchsorted(nodes, ids[n > 0]), n[n > 0])
        return pd.DataFrame({"id": nodes, "links": links, "label": labels})
    found = written(asked.groupBy("list", "group", "block").cogroup(members.groupBy("list", "group", "block"))
                    .applyInPandas(compare, "id long, links long, label long"), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    whole = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    per_class = written(classes.select("h1", "h2", "first_id", "copies")
                        .join(links, F.col("first_id") == links["id"], "left").drop("id")
                        .join(whole, F.col("first_id") == whole["id"], "left")
                        .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                F.coalesce("component_id", "first_id").alias("component_id")), "vector_components")
    rows = all_rows.select("vec_id", F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2")).join(per_class, ["h1", "h2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                       F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
