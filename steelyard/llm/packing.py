"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

Only lengths matter to the packing, and there are at most as many lengths as a
sequence has tokens. Spark counts the pieces of each length; a bitset
subset-sum search then takes the longest piece left, finds the combination of
available lengths that leaves the least slack beside it, and removes that
combination as often as the counts allow. The result is a small table of
patterns. Each piece finds its place from its rank among the pieces of its
length, so no group of pieces ever meets in one task.

Defined results: a null or empty text is one piece holding only the closing id;
copies and rows with a null doc_id are packed like any other; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.llm.bpe import SPLIT_PATTERN, read_ranks
from steelyard.llm.texts import documents, slices, written

#: Strings that the vocabulary byte_bpe_50k keeps whole, with their ids.
WHOLE_STRINGS = {"<|endoftext|>": 50256}

_encoders: dict[tuple, Callable[[str], list[int]]] = {}


def encoder(path: str, whole_strings: dict[str, int] | None = None) -> Callable[[str], list[int]]:
    """The process's function from a text to its ids, for a vocabulary's rank file.

    ``whole_strings`` get their own id wherever a text holds them; without it
    they are split like any other text.
    """
    key = (path, *sorted((whole_strings or {}).items()))
    if key not in _encoders:
        import tiktoken
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens=whole_strings or {})
        _encoders[key] = partial(encoding.encode, allowed_special="all") if whole_strings else encoding.encode_ordinary
    return _encoders[key]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, whole_strings: dict[str, int] | None = None, end_id: int = 0) -> DataFrame:
    """Tokenise documents, close each with ``end_id`` and cut those longer than ``capacity``.

    ``ids`` holds a piece's token ids as little-endian 32-bit integers;
    ``part`` and ``place`` number the pieces of each length within the task
    that made them.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(ranks_path, whole_strings), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for rows in slices(batches):
            out = []
            for doc_id, text in zip(rows["doc_id"].astype("Int64"), rows["text"]):
                ids = np.array([*encode(text), end_id], dtype="<u4")
                total, start = len(ids), 0
                end = total % capacity or capacity
                while start < total:
                    n = end - start
                    out.append((doc_id, (start + capacity - 1) // capacity, start, n, ids[start:end].tobytes(), part, seen[n]))
                    seen[n] += 1
                    start, end = end, end + capacity
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids", "part", "place"])
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids binary, part int, place long")


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The multiset of available lengths that fills ``room`` best: bitset subset sums, then a walk back."""
    reach, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & full
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    at, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def bin_patterns(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Fill sequences by minimum bin slack until no piece is left.

    Returns one row per pattern and length: ``length``, ``first_place`` (rank
    at which the row's pieces start among those of the length), ``per_bin``,
    ``offset`` (of the first of them in the sequence), ``first_bin``. There are
    at most a few thousand patterns, since each uses up at least one length or
    leaves fewer pieces of it than one sequence takes.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used, rows, bins = np.zeros_like(left), [], 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(left[n]) // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            rows.append((n, used[n], k, offset, bins))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
        bins += times
    return pd.DataFrame(rows, columns=["length", "first_place", "per_bin", "offset", "first_bin"]).sort_values(["length", "first_place"])


def pack(docs: DataFrame, ranks_path: str, capacity: int = 2048, whole_strings: dict[str, int] | None = None) -> DataFrame:
    """Give every piece of every document its sequence and its place in it.

    Returns doc_id, piece, start, length, ids, sequence_id and offset. The ids of
    a sequence's pieces, joined in order of their offsets, are its tokens.
    """
    pieces = written(token_pieces(docs, ranks_path, capacity, whole_strings), "token_pieces")
    made = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    patterns = bin_patterns(counts, capacity)
    by_length = {n: g[["first_place", "per_bin", "offset", "first_bin"]].to_numpy(dtype=np.int64) for n, g in patterns.groupby("length")}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = made.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rank = (rows.pop("earlier") + rows.pop("place")).to_numpy()
            length = rows["length"].to_numpy()
            bins, offsets = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
            for n in np.unique(length).tolist():
                at = np.flatnonzero(length == n)
                found = by_length[n][np.searchsorted(by_length[n][:, 0], rank[at], side="right") - 1]
                nth = rank[at] - found[:, 0]
                bins[at] = found[:, 3] + nth // found[:, 1]
                offsets[at] = found[:, 2] + nth % found[:, 1] * n
            yield rows.assign(sequence_id=bins, offset=offsets, doc_id=rows["doc_id"].astype("Int64"))
    return (pieces.join(starts, ["part", "length"])
            .select("doc_id", "piece", "start", "length", "ids", "place", "earlier")
            .mapInPandas(place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Where all documents of ``root`` lie in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack(documents(spark, root), path, whole_strings=WHOLE_STRINGS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
