"""Counting a text's tokens by heap-and-linked-list byte-pair merging.

A word starts as a linked list of its bytes. A heap holds the adjacent pairs
that the vocabulary merges; the pair of the lowest rank, leftmost first, is
popped and its right symbol leaves the list, until the heap is empty. A word
then has as many tokens as it had bytes, less its merges, so no ids are made.
The work per word grows as n log n, also for words of millions of bytes.

Texts are counted where they lie: Spark moves no text, and each Python process
remembers the counts of words it has met.

Defined results: a null text counts as empty (no bytes, no tokens); copies and
rows with a null doc_id are counted like any other row; other columns of the
input are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.bpe import SPLIT_PATTERN
from steelyard.llm.texts import chunks, documents, slices

#: Counts of words, with and without their punctuation, kept per Python process. Beyond it the memory starts anew; results do not depend on it.
KNOWN_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from 256 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Token counts by the merges of a byte-level BPE vocabulary file (JSON)."""

    def __init__(self, path: str):
        import regex
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        self.byte_ids = [vocabulary[c] for c in byte_symbols()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {vocabulary[a] << 32 | vocabulary[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        whole = [t["content"] for t in spec.get("added_tokens", [])]
        self.whole = regex.compile("|".join(regex.escape(t) for t in sorted(whole, key=len, reverse=True))) if whole else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, int] = {}

    def merges(self, raw: bytes) -> int:
        """How often two neighbours of a word merge."""
        ids = [self.byte_ids[b] for b in raw]
        n, rank, done = len(ids), self.rank, 0
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r << 32 | i for i, r in enumerate(map(rank.get, [a << 32 | b for a, b in zip(ids, ids[1:])])) if r is not None]
        heapify(heap)
        while heap:
            code = heappop(heap)
            r, i = code >> 32, code & 0xFFFFFFFF
            j = after[i]
            # A pair is out of date once one of its symbols has merged with another neighbour.
            if j >= n or rank.get(ids[i] << 32 | ids[j]) != r:
                continue
            done += 1
            ids[i], ids[j] = self.merged[r], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                new = rank.get(ids[i] << 32 | ids[k])
                if new is not None:
                    heappush(heap, new << 32 | i)
            h = before[i]
            if h >= 0:
                new = rank.get(ids[h] << 32 | ids[i])
                if new is not None:
                    heappush(heap, new << 32 | h)
        return done

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        known, total = self.known, 0
        for chunk in chunks(text):
            n = known.get(chunk)
            if n is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                n = 0
                for word in self.split(chunk):
                    if word not in known:
                        raw = word.encode("utf-8", "surrogatepass")
                        known[word] = len(raw) - self.merges(raw)
                    n += known[word]
                known[chunk] = n
            total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; each special string of the vocabulary in it is one."""
        if self.whole is None:
            return self.plain(text)
        parts = self.whole.split(text)
        return sum(map(self.plain, parts)) + len(parts) - 1


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The process's counter for a vocabulary file; built once and kept between tasks."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The bytes and tokens of every text: doc_id, n_bytes, n_tokens."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(vocabulary_path).count
        for part in slices(batches):
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "n_bytes": part["n_bytes"], "n_tokens": [count(t) for t in part["text"]]})
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, vocabulary_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts of every document of ``root``, and which documents have more than ``limit`` tokens."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(documents(spark, root), path).withColumn("over_limit", F.col("n_tokens") > limit)
