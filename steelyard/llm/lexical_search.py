"""Ranking all documents for many search items at once with a dual tree.

A first pass over the texts keeps, per document, its length and how often it
holds the items' terms; sums over that small table give the term weights. A
second pass ranks it. Inside each task documents and items both become
hierarchies whose nodes hold, per term, the largest value below them. A pair of
nodes bounds the score of every item and document under it, so where the bound
stays below the weakest kth score of the node's items the whole batch is left
out, without losing a result. Tasks return their best documents per item, and a
ranking over those is the answer.

Items are searched in blocks of bounded size, which is what tasks receive;
documents are never compared with each other and never collected.

Defined results: repeated item rows are searched once, and items without terms
return nothing; null and empty texts are never found; repeated documents are
ranked one by one, and a null doc_id comes last among equal scores; other
columns are ignored; empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steelyard.llm.texts import documents, slices, written

#: Bytes of a text with letters A-Z as a-z and every ASCII character but letters and digits as a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Children of a tree node, and steps from the single rows to the top nodes.
FAN, STEPS = 8, 3
#: Items times distinct terms searched at once, and documents times terms held by a task at once: 32 MB each.
BLOCK_CELLS = 4_000_000
#: The share of the length in a document's measure, in hundredths.
LENGTH_SHARE = 25


def terms(text: str) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple[object, dict[bytes, int]]]]:
    """Items as (item_id, terms with their counts), in blocks that a task can hold."""
    block, seen = [], set()
    for row in items.select("item_id", "text").filter("text IS NOT NULL").distinct().toLocalIterator():
        counts = Counter(terms(row["text"]))
        if block and (len(block) + 1) * len(seen | counts.keys()) > BLOCK_CELLS:
            yield block
            block, seen = [], set()
        if counts:
            block.append((row["item_id"], counts))
            seen |= counts.keys()
    if block:
        yield block


def term_table(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: doc_id, n (its terms), and numbers and counts of the vocabulary's terms in it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            out = []
            for doc_id, text in zip(rows["doc_id"].astype("Int64"), rows["text"]):
                words = terms(text)
                if words:
                    found = Counter(map(vocabulary.get, words))
                    found.pop(None, None)
                    out.append((doc_id, len(words), list(found), list(found.values())))
            yield pd.DataFrame(out, columns=["doc_id", "n", "terms", "counts"])
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n long, terms array<int>, counts array<int>")


def hierarchy(rows: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of groups of rows, of groups of those and so on; the rows themselves first."""
    levels = [rows]
    for _ in range(STEPS):
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
    return levels


def children(nodes: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the nodes' children, of which their level has ``count``."""
    below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
    return below[below < count]


class ItemTree:
    """Items of a block as a tree, with the best documents found so far for each."""

    def __init__(self, weights: list[tuple[np.ndarray, np.ndarray]], n_terms: int, k: int):
        rows = np.zeros((len(weights), n_terms))
        for i, (at, w) in enumerate(weights):
            rows[i, at] = w
        # Items with the same heaviest term stand together, so that their nodes stay tight.
        self.order = np.argsort(rows.argmax(axis=1), kind="stable")
        self.levels = []
        for level in hierarchy(rows[self.order]):
            columns = [np.flatnonzero(r) for r in level]
            self.levels.append([(c, r[c]) for c, r in zip(columns, level)])
        self.k = k
        self.floor = np.ones(len(weights), dtype=np.int64)
        none = np.zeros(0, dtype=np.int64)
        self.best = [(none, none)] * len(weights)

    def search(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Take in documents, given their ids and the impact of every term in each."""
        order = np.argsort(impacts.argmax(axis=1), kind="stable")
        self.ids, self.docs = ids[order], hierarchy(impacts[order])
        top = np.arange(len(self.docs[STEPS]))
        for node in range(len(self.levels[STEPS])):
            self.descend(STEPS, node, top)

    def descend(self, level: int, node: int, nodes: np.ndarray) -> None:
        """Follow the pairs of an item node and document nodes that can still hold a result."""
        columns, weights = self.levels[level][node]
        near = self.docs[level][np.ix_(nodes, columns)]
        size = FAN ** level
        # The margin covers rounding; the scores themselves are summed as integers.
        kept = near @ weights >= self.floor[node * size:(node + 1) * size].min() * (1 - 1e-9)
        if not kept.any():
            return
        if level == 0:
            self.add(node, nodes[kept], near[kept].astype(np.int64) @ weights.astype(np.int64))
            return
        below = children(nodes[kept], len(self.docs[level - 1]))
        for child in range(node * FAN, min((node + 1) * FAN, len(self.levels[level - 1]))):
            self.descend(level - 1, child, below)

    def add(self, item: int, found: np.ndarray, scores: np.ndarray) -> None:
        ids, best = self.best[item]
        ids, best = np.r_[ids, self.ids[found]], np.r_[best, scores]
        first = np.lexsort((ids, -best))[:self.k]
        first = first[best[first] > 0]
        self.best[item] = ids[first], best[first]
        if len(first) == self.k:
            self.floor[item] = best[first[-1]]


def search_block(docs: DataFrame, block: list[tuple[object, dict[bytes, int]]], k: int, item_type: T.DataType) -> DataFrame:
    """The k best documents per item and task: query (number in the block), item_id, doc_id, score."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, counts in block for t in counts))}
    table = written(term_table(docs, vocabulary), "term_counts")
    n_docs, n_terms = table.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["term"]: r["df"] for r in table.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
    weight = [int(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))]
    weights = [(np.array([vocabulary[t] for t in counts]), np.array([n * weight[vocabulary[t]] for t, n in counts.items()])) for _, counts in block]
    item_ids, width, no_id = [i for i, _ in block], len(vocabulary), np.iinfo(np.int64).max

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, step = ItemTree(weights, width, k), max(FAN, BLOCK_CELLS // width)
        for batch in batches:
            for begin in range(0, len(batch), step):
                rows = batch.iloc[begin:begin + step]
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * rows["n"].to_numpy() * n_docs // n_terms
                sizes = rows["terms"].map(len).to_numpy()
                at = np.repeat(np.arange(len(rows)), sizes)
                tf = np.concatenate(rows["counts"].to_numpy()).astype(np.int64)
                impacts = np.zeros((len(rows), width))
                impacts[at, np.concatenate(rows["terms"].to_numpy()).astype(np.int64)] = 1_000_000_000 * tf // (1000 * tf + 12 * length[at])
                tree.search(rows["doc_id"].astype("Int64").fillna(no_id).to_numpy(dtype=np.int64), impacts)
        sizes = [len(ids) for ids, _ in tree.best]
        query, ids = np.repeat(tree.order, sizes), np.concatenate([ids for ids, _ in tree.best])
        yield pd.DataFrame({"query": query, "item_id": pd.Series([item_ids[q] for q in query], dtype=object),
                            "doc_id": pd.Series(ids, dtype="Int64").mask(ids == no_id), "score": np.concatenate([s for _, s in tree.best])})
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item_id", item_type),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return table.mapInPandas(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents that score highest for every item: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts less the more
    often it stands in a document and the longer the document is.
    """
    item_type = items.schema["item_id"].dataType
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    schema = T.StructType([T.StructField("item_id", item_type), T.StructField("rank", T.IntegerType()),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        ranked = search_block(docs, block, k, item_type).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        out = out.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return out


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents of ``root`` that match each benchmark item best."""
    return search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
