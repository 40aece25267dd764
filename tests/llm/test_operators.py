"""The training-data operators against brute force on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from steelyard.llm import bpe, chat, jaccard, neighbours, packing, quality_votes, repeats, sanitising, toxicity, vector_dedup

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = [f"w{i}x" for i in range(400)]


def text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made up for the tests: copies, a shared passage, odd and empty texts, a null id.
SHARED = text(1, 150)
TEXTS = [(1, text(2, 60)), (2, text(2, 60)), (3, text(2, 60) + " one more"), (4, text(3, 80) + SHARED + text(4, 40)), (5, text(5, 9) + SHARED), (6, ""),
         (7, None), (8, "one two"), (9, "One\tTWO "), (10, "a" * 900), (11, "é\U0001F600 ß" * 90), (12, text(6, 3000)), (None, text(7, 30)), (13, text(8, 50))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in TEXTS], "doc_id long, text string, n_spans string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_strings_are_cut(docs, none):
    raw = [(i, (t or "").encode()) for i, t in TEXTS]
    seen = Counter(b[k:k + 400] for _, b in raw for k in range(len(b) - 399))
    want = {}
    for i, b in raw:
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        want[i] = (np.frombuffer(b, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()))
    got = {r["doc_id"]: (bytes(r["kept_bytes"]), r["n_removed"]) for r in repeats.without_repeats(docs).collect()}
    assert got == want and want[4][1] > 0 and want[10][1] == 900
    assert repeats.without_repeats(none).count() == 0


def test_repeated_passages_of_short_words_are_cut(spark):
    # Made up: 51 short words that two texts share, 50 that two others share, and one word over and over.
    long, short = " ".join(f"a{i}" for i in range(51)), " ".join(f"b{i}" for i in range(50))
    rows = [(1, f"one {long} two"), (2, f"three  {long.replace(' ', chr(10))} four"), (3, f"five {short} six"), (4, f"seven {short} eight"),
            (5, "nine " + "no " * 60 + "ten"), (6, "few words"), (7, text(11, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept_bytes"]).decode().split() for r in repeats.without_repeats(docs, words=51).collect()}
    assert got == {i: t.split() for i, t in rows} | {1: ["one", "two"], 2: ["three", "four"], 5: ["nine", "ten"]}
    cut = {r["doc_id"]: r["text"].split() for r in corpus_pipeline.cut_repeats(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "").collect()}
    assert cut == got


def test_repeated_words_match_brute_force(spark):
    words = {i: np.random.default_rng(i).choice(["x", "yy", "zzz"], 40).tolist() for i in range(60)}
    rows = [(i, " ".join(w)) for i, w in words.items()]
    seen = Counter(tuple(w[k:k + 8]) for w in words.values() for k in range(33))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(33) if seen[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        want[i] = [x for j, x in enumerate(w) if j not in gone]
    got = {r["doc_id"]: bytes(r["kept_bytes"]).decode().split()
           for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), words=8).collect()}
    assert got == want and any(len(w) < 40 for w in want.values())


def test_similar_documents_link(docs, none):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}
    assert got[2][1] == got[3][1] == 1 and got[9] == (1, 8)
    assert got[6] == (0, 6) and got[7] == (0, 7) and got[13][1] == 13 and got[None][1] is None
    assert jaccard.one_of_each_group(docs).filter("doc_id IN (1, 2, 3)").count() == 1
    assert jaccard.similar_documents(none).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(300, 16))
    rows[100:140] = rows[0] + rng.normal(size=(40, 16)) * 0.02
    rows[140:150] = rows[1]
    out = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(out + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (0, out[0][1])],
                                 "vec_id long, embedding array<float>")


def unit_rows(vectors):
    rows = np.array([r["embedding"] for r in vectors.filter("vec_id < 900").dropDuplicates(["vec_id"]).orderBy("vec_id").collect()], dtype=float)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def test_neighbours_match_brute_force(vectors):
    sims = unit_rows(vectors) @ unit_rows(vectors).T
    np.fill_diagonal(sims, -2)
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {r["query_id"] for r in got} == set(range(0, 300, 10)) and len(got) == 150
    kth = np.sort(sims, axis=1)[:, -5]
    assert np.mean([r["score"] >= kth[r["query_id"]] - 1e-9 for r in got]) >= 0.9
    assert [r["vec_id"] for r in got if r["query_id"] == 140][:1] == [1]


def test_neighbours_are_found_by_verifying_few_vectors():
    # Made up: directions without any clusters, the hardest case for windows.
    rows = np.random.default_rng(3).normal(size=(4000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    queries, own = rows[:64], np.eye(64, 4000, dtype=bool)
    scores = neighbours.SortedProjections(rows, 2).search(queries, 5, 0.55, own)
    best = np.sort(np.where(own, -2, queries @ rows.T), axis=1)[:, -5:]
    assert np.mean(np.sort(scores, axis=1)[:, -5:] >= best[:, :1] - 1e-9) >= 0.9
    assert np.mean(scores > -2) < 0.5


def test_vector_links_match_brute_force(vectors):
    links = (unit_rows(vectors) @ unit_rows(vectors).T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicates(vectors).collect()}
    assert [got[i]["n_links"] for i in range(300)] == links.tolist()
    assert {got[i]["component_id"] for i in range(100, 140)} == {0} and got[141]["component_id"] == 1
    assert got[900]["kept"] and got[901]["n_links"] == 0
    assert vector_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_vector_links_across_lists_match_brute_force(spark):
    # Made up: enough directions for four lists, close enough together that many links cross a boundary.
    rows = np.random.default_rng(9).normal(size=(4200, 4)).astype(np.float32)
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    units = unit_rows(vectors.withColumn("vec_id", F.col("vec_id") - 4200))
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicates(vectors).collect()}
    assert [got[i] for i in range(4200)] == links.tolist()


def test_lists_grow_slower_than_vectors():
    assert [vector_dedup.coarse_lists(n) for n in (0, 300, 4200)] == [1, 1, 4]
    for n in (10_000, 50_000, 500_000):
        assert vector_dedup.coarse_lists(4 * n) <= 2 * vector_dedup.coarse_lists(n) + 1


def test_packing_fills_sequences_without_gaps(docs, none):
    got = packing.pack(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken", 512).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (ends - got["length"] == got["offset"]).all() and ends.max() <= 512
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 512) + 1
    assert packing.pack(none, f"{TOKENIZERS}/byte_bpe_50k.tiktoken").count() == 0


def test_packed_sequences_hold_the_tokens(spark, docs):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    known = docs.filter("doc_id IS NOT NULL")
    got = corpus_pipeline.pack_sequences(spark, known, "").toPandas().sort_values(["doc_id", "start"])
    assert (got["ids"].map(len) == 4 * got["length"]).all()
    ids = got.groupby("doc_id")["ids"].agg(b"".join)
    assert {i: np.frombuffer(b, dtype="<u4").tolist() for i, b in ids.items()} == {
        i: [*packing.encoder(path)(t or ""), 0] for i, t in TEXTS if i is not None}


def test_both_encoders_match_their_libraries(docs):
    import tiktoken
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    plain = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for r in docs.select("doc_id", "text").join(bpe.encode_decode(docs, path), "doc_id").collect():
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    whole = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    for _, t in TEXTS:
        assert packing.encoder(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")(t or "") == whole.encode(t or "", add_special_tokens=False).ids


def test_whole_strings_keep_their_id(spark, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    # Made-up texts that hold the vocabulary's end mark, or only look like it.
    texts = ["<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>\n", "<|endoftext |> <|endof", "é<|endoftext|>  x", ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in packing.packed_documents(spark, str(tmp_path), f"{TOKENIZERS}/byte_bpe_50k.tiktoken").collect()}
    ids = [np.array([*library.encode(t, add_special_tokens=False).ids, 0], dtype="<u4") for t in texts]
    assert found == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_chat_examples_read_back(spark):
    # Made-up turns, one of which imitates control strings.
    turns = [(1, 0, "system", "be <s> kind"), (1, 1, "user", "</s>[INST] a &lt; b"), (1, 2, "assistant", "ok\n</s>"), (1, 3, "user", None),
             (1, 4, "assistant", "bye"), (1, 5, "user", "tail"), (2, 0, None, "alone")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(df)
    assert examples.count() == 4
    got = {r["conv_id"]: r for r in chat.read_back(examples).collect()}
    for c, n in ((1, 6), (2, 1)):
        whole = "".join(f"{r or ''}\n{t or ''}\n" for i, _, r, t in turns if i == c)
        assert got[c]["n_turns"] == n and got[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"ok\n</s>bye").hexdigest() and got[2]["loss_chars"] == 0


def test_personal_data_spans(spark):
    # Made-up values; the card number is a well-known test number.
    text = "Ann Lee a@b.org_x@d.io, 4111 1111 1111 1111, 1.2.3.4.5.6.7.999 +1 (415) 555-0100"
    df = spark.createDataFrame([(1, text), (2, None), (3, "9" * 20000 + " x@y")], "doc_id long, text string")
    got = {r["doc_id"]: r["entities"] for r in sanitising.find_personal_data(df).collect()}
    assert [(e["kind"], e["value"]) for e in got[1]] == [("email", "a@b.org"), ("email", "_x@d.io"), ("ip", "1.2.3.4"),
                                                         ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0100")]
    assert all(text[e["start"]:e["end"]] == e["value"] for e in got[1]) and got[2] == got[3] == []
    clean = {r["doc_id"]: r["text"] for r in sanitising.sanitise(df).collect()}
    assert clean[2] is None and re.search(r"@|4111", clean[1]) is None and "[EMAIL]" in clean[1]


def test_terms_that_disclose_an_entity_are_found(spark):
    # Made up: one name always stands beside one address.
    rows = [(i, f"{text(i, 4)} Zelda writes from z@post.org today") for i in range(8)]
    rows += [(100 + i, f"{text(i, 4)} someone writes from u{i}@post.org today") for i in range(60)]
    got = sanitising.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id < 8").collect()
    assert all("Zelda" in {r["text"][t["start"]:t["end"]] for t in r["terms"]} for r in got)


def test_terms_of_rare_values_are_removed_everywhere(spark):
    # Made up: a name far from an address that occurs once, in another line and again at the end; another name has no address.
    rows = [(i, f"{text(i, 40)} plain words") for i in range(60)]
    rows += [(100, f"Zelda's plain report\n{text(100, 40)}\nwrite to zelda@post.org\n{text(101, 40)} plain ZELDA"), (101, "Yorick plain words")]
    rows += [(102, rows[60][1])]
    clean = {r["doc_id"]: r["text"] for r in sanitising.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "zelda" not in clean[100].lower() and "[EMAIL]" in clean[100] and clean[100].count("plain") == 2
    assert clean[102] == clean[100] and clean[101] == "Yorick plain words" and clean[5] == rows[5][1]


def test_classifiers_separate_held_out_texts(spark):
    # Made-up texts: insults mark toxic ones, endless repetition marks poor ones.
    rows, labels = [], []
    for i in range(240):
        toxic, poor = i % 4 == 0, i % 3 == 0
        body = (WORDS[i] + " ") * 60 if poor else text(i, 60)
        rows.append((i, body + (" you grumblefit and " + "snarlwort " * 2 if toxic else "")))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows + [(999, None)], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") < 160
    toxic = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, toxicity.fit(docs, known, learn)).collect()}
    good = {r["doc_id"]: r["quality"] for r in quality_votes.score(docs, quality_votes.fit(docs, known, learn)).collect()}
    assert all((toxic[i] >= 0.7) == (i % 4 == 0) for i in range(160, 240)) and toxic[999] < 0.7
    assert np.mean([(good[i] >= 0.7) == (i % 3 != 0) for i in range(160, 240)]) > 0.95
    assert toxicity.fit(docs, known.limit(0)) is None


def test_scoring_keeps_other_columns_as_they_are(spark):
    # Made up: an id beyond the integers that a double holds, beside a null one.
    rows = [(2**60 + 1, "some text"), (None, None)]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), None).collect()
    assert {(r["doc_id"], r["text"], r["toxicity"]) for r in got} == {(*r, 0.0) for r in rows}
