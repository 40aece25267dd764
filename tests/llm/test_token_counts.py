"""Token counts against the library that the vocabulary file belongs to."""

import os

import numpy as np
from tokenizers import Tokenizer

from steelyard.llm import token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made up for the test: odd spaces, a special string of the vocabulary, long words, repeated rows, a null id.
TEXTS = [(1, "plain words, it's 42!"), (2, None), (3, ""), (4, "a<|endoftext|>b <|endoftext|><|endoftext|> <|endof"), (5, " \t\n  x   　y "),
         (6, "ab" * 40000), (7, "é\U0001F600 ß漢字かな"), (7, "é\U0001F600 ß漢字かな"), (None, "no id"), (8, "word " * 1024), (9, " word" * 1025)]


def test_counts_equal_the_library(spark, monkeypatch):
    tokenizer = Tokenizer.from_file(PATH)
    rng = np.random.default_rng(3)
    letters = list("abcdefgh   .'\n") + ["é", "ж", "1"]
    rows = TEXTS + [(100 + i, "".join(rng.choice(letters, 60))) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_tokens string")
    want = sorted((str(i), len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, PATH).collect()) == want
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 3)
    count = token_counts.TokenCounter(PATH).count
    assert [count(t or "") for _, t in rows] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    assert token_counts.token_counts(docs.limit(0), PATH).count() == 0


def test_limit_is_exclusive(spark, scratch):
    spark.createDataFrame(TEXTS[-2:], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: (r["n_tokens"], r["over_limit"]) for r in token_counts.document_token_counts(spark, scratch, PATH).collect()}
    assert got[9] == (1025, True) and got[8][1] == (got[8][0] > 1024)
