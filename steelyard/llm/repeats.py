"""Removal of long strings that occur more than once in a corpus.

A string is a run of ``length`` units: bytes, or words, which whitespace
separates and may differ in. Every string is named by its smallest hashed k-gram, its
anchor, which depends on the string alone. All strings of one anchor share the
bytes from the anchor to the end of the shortest of them (its core), and lie in
one stretch of text. So the corpus is refined in three steps, and each keeps
only what the one before could not settle:

1. cores that occur once hold no repeat;
2. a whole stretch that occurs again repeats with all its strings, and a core
   whose occurrences all lie in equal stretches is settled;
3. where stretches of one core differ, their single strings are counted, once
   per different stretch.

Counts are aggregated by hash, so neither copies nor common passages gather in
one task, and no text is compared with another.

Defined results: null texts count as empty; texts shorter than ``length`` units
lose nothing; copies lose everything from ``length`` units on; rows with a null
or repeated doc_id are treated like any other; other columns are kept, except
those the operator adds; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.hashing import GAPS, SubstringHashes
from steelyard.llm.texts import documents, written, written_as

#: Units of a k-gram, and k-grams among which an anchor is the smallest, for each unit of a string's length.
GRAM, WINDOW = 0.06, 0.4
#: Low bits of an anchor's key hold its position, so that the last of equal k-grams wins.
PLACE = np.uint64((1 << 28) - 1)


class Stretches:
    """The anchors of one text: ``low`` and ``high`` bound the starts of the strings that each one names."""

    def __init__(self, raw: np.ndarray, length: int, words: bool = False):
        self.hashes, self.length, self.units = SubstringHashes(raw), length, None
        n = len(raw)
        if words:
            gap = np.r_[True, GAPS[raw], True]
            self.units = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
            n = len(self.units[0])
            self.hashes = SubstringHashes(np.arange(n), self.hashes.of(*self.units))
        gram, self.window = max(1, round(GRAM * length)), max(1, round(WINDOW * length))
        starts = max(0, n - length + 1)
        if not starts:
            self.low = self.high = self.anchor = np.zeros(0, dtype=np.int64)
            return
        at = np.arange(n - gram + 1)
        keys = self.hashes.of(at, at + gram) & ~PLACE | PLACE - at.astype(np.uint64)
        # Smallest key in every window: minima from the left and from the right within blocks of its size.
        blocks = np.full(-(-len(keys) // self.window) * self.window, np.uint64(2**64 - 1))
        blocks[:len(keys)] = keys
        blocks = blocks.reshape(-1, self.window)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        smallest = np.minimum(back[:starts], ahead[self.window - 1:self.window - 1 + starts])
        self.low = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
        self.high = np.r_[self.low[1:], starts] - 1
        self.anchor = (PLACE - (smallest[self.low] & PLACE)).astype(np.int64)

    def cores(self) -> np.ndarray:
        return self.hashes.of(self.anchor, self.anchor + self.length - self.window + 1).astype(np.int64)

    def wholes(self) -> np.ndarray:
        return self.hashes.of(self.low, self.high + self.length).astype(np.int64)

    def in_bytes(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings that start from ``first`` to ``last`` begin and end in the text."""
        end = last + self.length
        return (first, end) if self.units is None else (self.units[0][first], self.units[1][end - 1])


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b"", dtype=np.uint8)


@written_as("repeated_places")
def repeated_strings(docs: DataFrame, length: int, words: bool = False) -> DataFrame:
    """Where repeated strings start: text_key, stretch and offsets.

    Empty offsets mean every string of the stretch; texts without repeats have no row.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").filter(
        F.octet_length("text") >= (2 * length - 1 if words else length))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Stretches(as_bytes(t), length, words) for t in batch.pop("text")]
            yield batch.assign(core=[s.cores() for s in found], whole=[s.wholes() for s in found])
    marks = written(keyed.mapInPandas(find, "doc_id long, text_key long, core array<long>, whole array<long>"), "stretches")
    each = marks.select("doc_id", "text_key", F.posexplode(F.arrays_zip("core", "whole")).alias("stretch", "m")).select(
        "doc_id", "text_key", "stretch", "m.core", "m.whole")
    cores = each.groupBy("core").agg(F.count("*").alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    cores = written(cores.filter("times > 1").select("core", (F.col("low") != F.col("high")).alias("differs")), "repeated_cores")
    open_ = written(each.join(cores, "core").drop("core"), "repeated_stretches")

    wholes = written(open_.filter("differs").groupBy("whole").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "stretch")).alias("first")), "differing_stretches")
    asked = written(wholes.select("whole", "times", "first.*").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("stretch", "whole", "times")).alias("asked")), "asked_stretches")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["asked"]):
                s = Stretches(as_bytes(text), length, words)
                stretch = np.array([w["stretch"] for w in wanted])
                n = s.high[stretch] - s.low[stretch] + 1
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = np.repeat(s.low[stretch], n) + offset
                yield pd.DataFrame({"string": s.hashes.of(start, start + length).astype(np.int64), "offset": offset,
                                    "whole": np.repeat([w["whole"] for w in wanted], n), "times": np.repeat([w["times"] for w in wanted], n)})
    singles = written(keyed.join(asked, ["doc_id", "text_key"]).select("text", "asked").mapInPandas(
        strings, "string long, offset int, whole long, times long"), "single_strings")
    again = singles.groupBy("string").agg(F.sum("times").alias("times")).filter("times > 1").select("string")
    offsets = written(singles.filter("times = 1").join(written(again, "repeated_strings"), "string")
                      .groupBy("whole").agg(F.collect_set("offset").alias("offsets")), "repeated_offsets")

    every = F.array().cast("array<int>")
    settled = open_.filter("NOT differs").select("text_key", "stretch", every.alias("offsets"))
    repeated = open_.filter("differs").join(wholes.filter("times > 1").select("whole"), "whole").select("text_key", "stretch", every.alias("offsets"))
    partly = open_.filter("differs").join(offsets, "whole").select("text_key", "stretch", "offsets")
    return settled.unionByName(repeated).unionByName(partly)


def without_repeats(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    With ``words``, passages of so many words that occur anywhere else are cut too.
    Adds kept_bytes (binary), n_bytes, n_removed and n_spans to the documents.
    """
    added = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    spots = repeated_strings(docs, length).withColumn("words", F.lit(False))
    if words:
        spots = spots.unionByName(repeated_strings(docs, words, True).withColumn("words", F.lit(True)))
    spots = written(spots.groupBy("text_key").agg(F.collect_set(F.struct("words", "stretch", "offsets")).alias("spots")), "repeats")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch.pop("repeat_spots")):
                raw = as_bytes(text)
                if found is None:
                    out.append((raw.tobytes(), len(raw), 0, 0))
                    continue
                edges = np.zeros(len(raw) + 1, dtype=np.int64)
                for by_words in {f["words"] for f in found}:
                    s = Stretches(raw, words if by_words else length, by_words)
                    own = [f for f in found if f["words"] == by_words]
                    whole = np.array([f["stretch"] for f in own if not len(f["offsets"])], dtype=np.int64)
                    single = np.concatenate([s.low[f["stretch"]] + np.array(f["offsets"], dtype=np.int64) for f in own])
                    start, end = s.in_bytes(np.r_[s.low[whole], single], np.r_[s.high[whole], single])
                    np.add.at(edges, start, 1)
                    np.add.at(edges, end, -1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
            yield batch.assign(**{c: [o[i] for o in out] for i, c in enumerate(added)})
    joined = docs.withColumn("repeat_key", F.xxhash64("text")).join(
        spots.select(F.col("text_key").alias("repeat_key"), F.col("spots").alias("repeat_spots")), "repeat_key", "left").drop("repeat_key")
    return joined.mapInPandas(cut, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema])
                              + ", kept_bytes binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document of ``root`` after removing repeated strings of 400 bytes."""
    return without_repeats(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
