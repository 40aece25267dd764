"""Near-duplicate texts by a grouped prefix join on word shingles.

Texts with the same shingle set count as one text. Under one global order of
shingles, two sets that are similar enough share a shingle among their first
few (their prefixes). Shingles that a noticeable share of all texts holds come
last in that order, so common passages rarely lead to a pair. Sets with the same
prefix and size form a group, and only groups enter the join. Those that share a
prefix shingle are compared by size with the one among them whose prefix is
shared most; pairs of groups that pass are expanded to their members, which
parity bitmaps and finally the shingles of both texts verify. Only what this
leaves in different components is then paired with each other, the likeliest
pair of every component first, since each link found spares many others. Where
many sets share one shingle, their bitmaps are compared in cells of bounded
size, and only pairs that may be similar become rows.

Defined results: null and empty texts have no shingles and link with nothing;
rows with a null doc_id are returned without links; other columns are ignored;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.components import connected_components
from steelyard.llm.hashing import mixed, shingles
from steelyard.llm.texts import documents, slices, written, written_as

#: Shingles held by at least this share of all texts come last. There are at most (shingles per text) / share of them.
COMMON = 0.001
#: A shingle that more sets share is compared in cells of about ``CELL`` sets instead of by a join.
CROWDED, CELL = 32, 1024
#: Bytes of the shortest bitmap; longer ones fold onto it.
SHORTEST = 128


def set_key(found: np.ndarray) -> int:
    """A 64-bit name of a shingle set; never the same for two different sets in practice."""
    return int(mixed(mixed(found + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))).astype(np.int64)[0])


def parity(found: np.ndarray) -> bytes:
    """A bitmap with at least as many bits as shingles; each shingle flips one."""
    bits = max(8 * SHORTEST, 1 << int(len(found)).bit_length())
    return np.packbits(np.bincount((found >> np.uint64(7)).astype(np.int64) & (bits - 1), minlength=bits).astype(np.uint8) & 1).tobytes()


def folded(bitmap: bytes, size: int) -> np.ndarray:
    """The bitmap of ``size`` bytes for the same set: the lowest bits of a hash name its place."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, dtype=np.uint8).reshape(-1, size), axis=0)


def fewest_differences(a: bytes, b: bytes) -> int:
    """A lower bound on the shingles that only one of two sets holds."""
    size = min(len(a), len(b))
    return int(np.bitwise_count(folded(a, size) ^ folded(b, size)).sum())


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n, key and a hash of every text; some rows also carry shingles that are common nearby."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, 2048):
            sets = [shingles(t, words) for t in part["text"]]
            out = pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "text_key": part["text_key"], "n": [len(s) for s in sets],
                                "key": [set_key(s) for s in sets], "common": None})
            seen, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= max(2, COMMON * len(sets))
            out.at[0, "common"] = [{"shingle": int(s), "times": int(t)} for s, t in zip(seen[often].astype(np.int64), times[often])]
            yield out
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        run, "doc_id long, text_key long, n long, key long, common array<struct<shingle:long,times:long>>")


def prefixes(docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """key, n, bitmap and group of the texts' sets, and each group's prefix once a task; a set can occur in several tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, met = shared.value, set()
        for part in slices(batches, 1024):
            out = []
            for text in part["text"]:
                found = shingles(text, words)
                n, key = len(found), set_key(found)
                if not n or key in met:
                    continue
                met.add(key)
                if len(last):
                    at = np.minimum(np.searchsorted(last, found), len(last) - 1)
                    found = found[np.argsort(last[at] == found, kind="stable")]
                prefix = found[:n - -(-percent * n // 100) + 1]
                group = set_key(np.r_[prefix, np.uint64(n)])
                out.append((key, n, parity(found), group, None if ("group", group) in met else prefix.astype(np.int64)))
                met.add(("group", group))
            yield pd.DataFrame(out, columns=["key", "n", "bitmap", "group", "prefix"])
    return docs.select(F.lit(0).alias("doc_id"), "text").mapInPandas(run, "key long, n long, bitmap binary, group long, prefix array<long>")


def crowded_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different parts that share a shingle and may be similar.

    ``entries`` has shingle, part, key, n and bitmap. The sets of a shingle are
    dealt into blocks, and every two blocks meet in one cell.
    """
    blocks = entries.groupBy("shingle").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
    dealt = entries.join(blocks, "shingle").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        bits = np.stack([folded(b, SHORTEST) for b in cell["bitmap"]]).view(np.uint64)
        key, n, part, block = (cell[c].to_numpy() for c in ("key", "n", "part", "block"))
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        if block.min() == block.max() and (cell["other"] != block).any():
            left = left[:0]  # the other block is empty
        found = []
        for i in range(0, len(left), 64):
            x, y = left[i:i + 64, None], right[None]
            differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=2, dtype=np.int64)
            apart = part[x] < part[y] if block.min() == block.max() else part[x] != part[y]
            apart &= 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
            at, to = np.nonzero(apart & ((100 + percent) * differ <= (100 - percent) * (n[x] + n[y])))
            found.append(np.stack([key[left[i + at]], key[right[to]]]))
        pairs = np.sort(np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1), axis=0)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})
    return dealt.groupBy("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        compare, "a long, b long")


def likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that their bitmaps don't rule out, with the share of shingles that surely differ."""
    def may_link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            # 100 * both >= percent * either, with the union and overlap written by sizes and differences.
            total = p["n_a"] + p["n_b"]
            differ = np.array([fewest_differences(a, b) for a, b in zip(p["bits_a"], p["bits_b"])], dtype=np.int64)
            yield p.assign(apart=differ / total).loc[(100 + percent) * differ <= (100 - percent) * total, ["a", "b", "apart"]]

    def side(name: str) -> DataFrame:
        return sets.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"), F.col("bitmap").alias(f"bits_{name}"))
    return written(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(may_link, "a long, b long, apart double"), "candidates")


@written_as("similar_pairs")
def similar_pairs(pairs: DataFrame, members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough, by the texts themselves."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            keep, last_a, last_b = [], (None, None), (None, None)
            for a, b in zip(p["text_a"], p["text_b"]):
                if last_a[0] != a:
                    last_a = (a, shingles(a, words))
                if last_b[0] != b:
                    last_b = (b, shingles(b, words))
                x, y = last_a[1], last_b[1]
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield p.loc[keep, ["a", "b"]]

    pairs = written(pairs.select("a", "b"), "asked_pairs")
    asked = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    texts = written(members.join(asked, "key").join(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), ["doc_id", "text_key"])
                    .dropDuplicates(["key"]).select("key", "text"), "candidate_texts")
    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").mapInPandas(link, "a long, b long")


@written_as("similar_documents")
def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``percent``/100.

    Returns doc_id, n_shingles and component_id for every row.
    """
    texts = written(shingle_sets(docs, words), "shingle_sets")
    total = texts.count()
    common = (texts.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.times").alias("times"))
              .filter(F.col("times") >= max(3, COMMON * total)).select("shingle").toPandas()["shingle"].to_numpy(dtype=np.int64).astype(np.uint64))
    found = written(prefixes(docs.filter("doc_id IS NOT NULL"), np.sort(common), words, percent), "prefixes")
    sets = written(found.groupBy("key").agg(F.first("n").alias("n"), F.first("bitmap").alias("bitmap"), F.first("group").alias("group")), "sets")
    members = written(texts.filter("n > 0 AND doc_id IS NOT NULL").groupBy("key").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
                      .select("key", "first.*"), "members")
    groups = written(sets.groupBy("group").agg(F.first("n").alias("n"), F.min("key").alias("head"), F.count("*").alias("sets")), "groups")

    # Groups that share a prefix shingle with another group.
    entries = found.select("group", F.explode("prefix").alias("shingle"))
    held = entries.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("times")).filter("low < high")
    several = written(entries.join(held.select("shingle", "times"), "shingle").distinct(), "shared_entries")
    # The text that near copies derive from shares most of its prefix with them, so it is the one to compare them with.
    weights = several.groupBy("group").agg(F.sum("times").alias("weight"))
    first = several.join(weights, "group").groupBy("shingle").agg(F.max(F.struct("weight", "group")).alias("top")).select("shingle", F.col("top.group").alias("first"))

    def by_size(pairs: DataFrame) -> DataFrame:
        return pairs.filter(F.lit(100) * F.least("n_a", "n_b") >= F.lit(percent) * F.greatest("n_a", "n_b"))
    near = several.join(first, "shingle").filter("group <> first").select("group", "first").distinct()
    near = by_size(near.join(groups.select("group", F.col("n").alias("n_a")), "group")
                   .join(groups.select(F.col("group").alias("first"), F.col("n").alias("n_b"), F.col("head").alias("b")), "first"))
    near = near.select("group", "b").unionByName(groups.filter("sets > 1").select("group", F.col("head").alias("b")))
    near = near.join(sets.select("group", F.col("key").alias("a")), "group").filter("a <> b").select("a", "b")
    links = similar_pairs(likely_pairs(near, sets, percent), members, docs, words, percent)

    # Sets that share a prefix shingle, or their whole prefix, but are not in one component yet.
    shared = several.select("shingle", "group").unionByName(groups.filter("sets > 1").select(F.col("group").alias("shingle"), "group"))
    parts = connected_components(links).withColumnRenamed("id", "key")
    placed = written(shared.join(sets.select("group", "key", "n"), "group").join(parts, "key", "left")
                     .select("shingle", "key", "n", F.coalesce("component_id", "key").alias("part")), "placed_entries")
    split = placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("times")).filter("low < high")
    split = written(placed.join(split.select("shingle", (F.col("times") > CROWDED).alias("crowded")), "shingle"), "split_entries")
    crowded = crowded_pairs(split.filter("crowded").join(sets.select("key", "bitmap"), "key"), percent)
    placed = split.filter("NOT crowded")
    other = placed.select("shingle", F.col("part").alias("part_b"), F.col("key").alias("b"), F.col("n").alias("n_b"))
    rest = by_size(placed.select("shingle", F.col("part").alias("part_a"), F.col("key").alias("a"), F.col("n").alias("n_a"))
                   .join(other, "shingle").filter("part_a < part_b"))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).unionByName(crowded).distinct()
    rest = likely_pairs(rest, sets, percent)
    for likeliest in (True, False):
        left = (rest.join(parts.toDF("a", "part_a"), "a", "left").join(parts.toDF("b", "part_b"), "b", "left")
                .withColumns({"part_a": F.coalesce("part_a", "a"), "part_b": F.coalesce("part_b", "b")}).filter("part_a <> part_b"))
        if likeliest:
            rest = left = written(left.select("a", "b", "apart", "part_a", "part_b"), "open_pairs")
            best = F.min(F.struct("apart", "a", "b")).alias("best")
            left = left.groupBy("part_a").agg(best).select("best.*").unionByName(left.groupBy("part_b").agg(best).select("best.*")).distinct()
            rest = rest.select("a", "b", "apart")
        links = links.unionByName(similar_pairs(left, members, docs, words, percent))
        parts = connected_components(links).withColumnRenamed("id", "key")

    placed = written(members.join(parts, "key", "left").select("key", "doc_id", F.coalesce("component_id", "key").alias("part")), "placed_members")
    lowest = placed.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    per_set = written(placed.join(lowest, "part").select("key", "component_id"), "set_components")
    return (texts.join(per_set, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents of ``root``."""
    return similar_documents(documents(spark, root))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without their near-duplicates: the smallest doc_id of every group stays.

    Rows that repeat both id and text become one; rows with a null doc_id stay.
    """
    groups = similar_documents(docs, words, percent).filter("doc_id = component_id").groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    groups = written(groups, "kept_documents")
    kept = docs.join(groups.filter("NOT repeated"), "doc_id", "left_semi").unionByName(docs.filter("doc_id IS NULL"))
    if groups.filter("repeated").isEmpty():
        return kept
    again = docs.join(groups.filter("repeated"), "doc_id", "left_semi").withColumn("text_key", F.xxhash64("text"))
    return kept.unionByName(again.dropDuplicates(["doc_id", "text_key"]).select(docs.columns))
