"""Byte-level BPE encoding and decoding with recursive SQL inside each partition.

Every partition splits its texts into words and keeps the words it has not met
yet. DuckDB, running inside the task, holds one row per token position of those
words, joins neighbouring tokens with the merge table and contracts each word's
lowest-ranked pair, leftmost first, until no word changes. Ordered aggregation
gives each word's ids and its bytes back. Texts are then put together from
their words, so Spark moves no word and no token between machines.

Defined results: a null text counts as empty (no tokens, hashes of nothing);
copies and rows with a null doc_id are encoded like any other row; other
columns of the input are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.texts import chunks, documents, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Chunks of text (a word with its space and punctuation) kept per Python process. Of these, the half that was not met for longest makes room for new ones; results do not depend on it.
KNOWN_CHUNKS = 1_000_000
#: Bytes of new words handed to one recursive query, which bounds its memory.
QUERY_BYTES = 400_000

#: Words of more bytes contract every occurrence of their lowest pair in a step, since one at a time takes a step per token.
LONG_WORD = 200

#: One contraction per word and step: the leftmost pair of the lowest rank.
CONTRACT_ONE = """
    SELECT t.word, step + 1, t.pos - (t.pos > b.pos)::INT, CASE WHEN t.pos = b.pos THEN b.merged ELSE t.id END
    FROM tokens t JOIN (
        SELECT word, min(code) // 1048576 AS merged, min(code) % 1048576 AS pos
        FROM (SELECT l.word, m.merged * 1048576 + l.pos AS code
              FROM tokens l JOIN tokens r ON r.word = l.word AND r.pos = l.pos + 1
              JOIN merges m ON m.pair = l.id * 1048576 + r.id)
        GROUP BY word) b ON t.word = b.word AND t.pos <> b.pos + 1
"""

#: The same for long words: all occurrences of the lowest pair that do not overlap, from the left.
CONTRACT_ALL = """
    SELECT word, step + 1, pos, CASE WHEN takes THEN best ELSE id END
    FROM (
        SELECT *, coalesce(lag(takes) OVER (PARTITION BY word ORDER BY pos), false) AS taken
        FROM (
            SELECT *, coalesce(merged = best, false)
                      AND (id <> following OR (place - min(place) OVER (PARTITION BY word, merged, run)) % 2 = 0) AS takes
            FROM (
                SELECT *, place - row_number() OVER (PARTITION BY word, merged ORDER BY pos) AS run
                FROM (
                    SELECT p.*, m.merged, min(m.merged) OVER (PARTITION BY p.word) AS best
                    FROM (SELECT *, lead(id) OVER w AS following, row_number() OVER w AS place
                          FROM tokens WINDOW w AS (PARTITION BY word ORDER BY pos)) p
                    LEFT JOIN merges m ON m.pair = p.id * 1048576 + p.following)
                WHERE best IS NOT NULL)))
    WHERE NOT taken
"""

ENCODE_SQL = """
CREATE OR REPLACE TEMP TABLE coded AS
WITH RECURSIVE tokens(word, step, pos, id) AS (
    SELECT word, 0::BIGINT, pos, id FROM positions
    UNION ALL {contract}
)
SELECT t.word, t.pos, t.id
FROM tokens t JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) l ON l.word = t.word AND l.step = t.step
"""

DECODE_SQL = """
SELECT word, count(*) AS n, string_agg(hex, '' ORDER BY pos) AS decoded
FROM coded JOIN vocabulary USING (id) GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


class WordEncoder:
    """Encodes words with recursive SQL and remembers the words it has seen."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.tokens = {t: (r.to_bytes(4, "little"), t) for t, r in ranks.items()}
        merges = [((ranks[t[:i]] << 20) + ranks[t[i:]], r) for t, r in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        for name, frame in (("merges", pd.DataFrame(merges, columns=["pair", "merged"])),
                            ("vocabulary", pd.DataFrame([(r, t.hex()) for t, r in ranks.items()], columns=["id", "hex"]))):
            self.db.register("given", frame)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}

    def contract(self, words: list[str]) -> dict[str, tuple[bytes, bytes]]:
        """Encode and decode distinct words, a bounded number of bytes per query; a word that is a token needs none."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        out = {w: self.tokens[r] for w, r in zip(words, raw) if r in self.tokens}
        rest = [i for i, w in enumerate(words) if w not in out]
        for step, chosen in ((CONTRACT_ONE, [i for i in rest if len(raw[i]) <= LONG_WORD]),
                             (CONTRACT_ALL, [i for i in rest if len(raw[i]) > LONG_WORD])):
            begin = size = 0
            for end, i in enumerate(chosen, 1):
                size += len(raw[i])
                if size >= QUERY_BYTES or end == len(chosen):
                    part = chosen[begin:end]
                    out.update(zip([words[k] for k in part], self.run(step, [raw[k] for k in part])))
                    begin, size = end, 0
        return out

    def run(self, step: str, raw: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """One recursive query over the token positions of some words."""
        lengths = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        begins = np.repeat(np.cumsum(lengths) - lengths, lengths)
        positions = pd.DataFrame({"word": np.repeat(np.arange(len(raw)), lengths), "pos": np.arange(len(data)) - begins,
                                  "id": self.byte_ids[data]})
        self.db.register("positions", positions)
        self.db.execute(ENCODE_SQL.format(contract=step))
        self.db.unregister("positions")
        ids = self.db.execute("SELECT id FROM coded ORDER BY word, pos").fetchnumpy()["id"].astype("<u4").tobytes()
        at = 0
        for _, n, decoded in self.db.execute(DECODE_SQL).fetchall():
            yield ids[at:at + 4 * n], bytes.fromhex(decoded)
            at += 4 * n

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Per text its ids (little-endian 32-bit) and the bytes that they decode to."""
        split = [chunks(t) for t in texts]
        met = set().union(*split)
        new = met - self.known.keys()
        if len(self.known) + len(new) > KNOWN_CHUNKS // 2:
            self.known, self.older, new = {}, self.known, met
        again = new & self.older.keys()
        self.known.update((c, self.older[c]) for c in again)
        words = {c: self.split(c) for c in new - again}
        coded = self.contract(list(set().union(*words.values())))
        for c, ws in words.items():
            self.known[c] = coded[ws[0]] if len(ws) == 1 else (b"".join([coded[w][0] for w in ws]), b"".join([coded[w][1] for w in ws]))
        for parts in split:
            ids, decoded = zip(*map(self.known.__getitem__, parts))
            yield b"".join(ids), b"".join(decoded)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a rank file; built once and kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(read_ranks(path))
    return _encoders[path]


def encode_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns doc_id, n_tokens, ids (binary, little-endian unsigned 32-bit) and
    decoded (binary: the bytes the ids stand for).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(ranks_path)
        for part in slices(batches):
            out = list(enc.encode(part["text"]))
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "n_tokens": [len(a) // 4 for a, _ in out],
                                "ids": [a for a, _ in out], "decoded": [b for _, b in out]})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def document_token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document of ``root``."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_decode(documents(spark, root), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
