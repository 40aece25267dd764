"""Mining phrases whose words belong together, from a prefix-free parse of the corpus.

Texts are cut into chunks where a window of words hashes to zero, so equal
passages are cut alike wherever they stand. Neighbouring chunks share that
window, which is one word shorter than the longest phrase: every phrase lies
whole inside a chunk, and it is counted in the chunk that it starts in before
the shared window, so once. The distinct chunks with their frequencies are the
dictionary; phrases are counted inside distinct chunks only, weighted by them.

A phrase cannot be more frequent than its parts. What is known to be rare is
therefore left out of the next longer count, by a bit table of fixed size. It may
let rare phrases through, which are then counted and dropped, but loses none.

Defined results: null and empty texts hold no words; a null language is
``und``; repeated documents count each time; doc_id and other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.llm.texts import documents, slices, written

#: Letters A-Z as a-z, and the characters that end a piece of text as line feeds.
PIECE_BYTES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: One window of words in so many starts a new chunk; a chunk without one ends after the larger number.
PERIOD, LONGEST_CHUNK = 16, 4096
#: Parts of a language's phrases that are ranked before all of them.
PARTS = 256
#: Slots of 64 bits in the table of frequent phrases; at most 8 MB are broadcast.
SLOTS = 1 << 19


def chunked(words: list[bytes], overlap: int) -> Iterator[tuple[bytes, int]]:
    """Chunks of a piece of text, each with the number of words that no later chunk holds."""
    begin = 0
    for i in range(1, len(words) - overlap):
        if crc32(b" ".join(words[i:i + overlap])) % PERIOD == 0 or i - begin == LONGEST_CHUNK:
            yield b" ".join(words[begin:i + overlap]), i - begin
            begin = i
    yield b" ".join(words[begin:]), len(words) - begin


def parse(docs: DataFrame, longest: int) -> DataFrame:
    """The dictionary of distinct chunks: lang, chunk, starts (words that phrases may start at), n (its frequency)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            seen: Counter = Counter()
            for lang, text in zip(rows["lang"], rows["text"]):
                for piece in text.encode("utf-8", "surrogatepass").translate(PIECE_BYTES).split(b"\n"):
                    words = piece.split()
                    if words:
                        seen.update([(lang, *c) for c in chunked(words, longest - 1)])
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["lang", "chunk", "starts", "n"])
    found = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInPandas(run, "lang string, chunk binary, starts int, n long")
    return found.groupBy("lang", F.col("chunk").cast("string").alias("chunk"), "starts").agg(F.sum("n").alias("n"))


def _bit(phrase: str) -> tuple[Column, Column]:
    """The slot of a phrase in the bit table, and its bit there."""
    h = F.expr(f"xxhash64(lang, {phrase})")
    return F.shiftrightunsigned(h, 6) % SLOTS, h.bitwiseAND(63).cast("int")


def frequent_bits(phrases: DataFrame) -> DataFrame:
    """A table of at most SLOTS rows with a bit set for every phrase."""
    slot, bit = _bit("phrase")
    return phrases.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))


def frequent_phrases(dictionary: DataFrame, size: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times or more: lang, phrase, a.

    ``shorter`` holds the frequent phrases of one word less.
    """
    ends = F.least(F.col("starts"), F.size("words") - (size - 1))
    part = lambda i, n: F.array_join(F.slice("words", i, n), " ")
    cut = [part(F.col("i"), size).alias("phrase")]
    if shorter is not None:
        cut += [part(F.col("i"), size - 1).alias("head"), part(F.col("i") + 1, size - 1).alias("tail")]
    found = (dictionary.withColumn("words", F.split("chunk", " ")).withColumn("ends", ends).filter("ends > 0")
             .select("lang", "n", "words", F.explode(F.sequence(F.lit(1), "ends")).alias("i")).select("lang", "n", *cut))
    if shorter is not None:
        bits = written(frequent_bits(shorter), "frequent_bits")
        for end in ("head", "tail"):
            slot, bit = _bit(end)
            found = (found.withColumn("at", slot).withColumn("bit", bit)
                     .join(F.broadcast(bits), F.expr("at = slot AND shiftright(bits, bit) & 1 = 1"), "left_semi"))
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)


def weakest_cuts(counts: DataFrame, longest: int) -> DataFrame:
    """Phrases of two words or more with their lowest-scoring cut: lang, phrase, size, a, l, r, score.

    A cut scores the share of the phrase among its first part's occurrences
    times that among the rest's, in millionths, rounded down.
    """
    words = F.split("phrase", " ")
    k = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = counts.filter("size > 1").select("lang", "phrase", "size", "a", k).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.lit(longest)), " ").alias("tail"))
    for end, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(end), F.col("a").alias(name)), ["lang", end])
    wide = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {wide['a']} * {wide['a']}) DIV ({wide['l']} * {wide['r']})")
    best = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, keep: int = 2000) -> DataFrame:
    """The ``keep`` best phrases of two to ``longest`` words per language.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts of its weakest cut), n (words of the language) and score. A phrase is
    left out if a longer one holds it in at least ``covered`` percent of its
    occurrences.
    """
    dictionary = written(parse(docs, longest), "phrase_chunks")
    sizes: list[DataFrame] = []
    for size in range(1, longest + 1):
        found = written(frequent_phrases(dictionary, size, least, sizes[-1] if sizes else None), "phrases")
        sizes.append(found)
    counts = reduce(DataFrame.unionByName, [df.withColumn("size", F.lit(size)) for size, df in enumerate(sizes, 1)])
    phrases = weakest_cuts(counts, longest)
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(
        F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: F.array_join(F.slice(words, i, s), " "))))
    longer = counts.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    left = phrases.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # Parts of a language are ranked first, so that one task never sees all its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    left = left.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= keep)
    best = Window.partitionBy("lang").orderBy(*order)
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("starts") * F.col("n")).alias("n"))
    return (left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best two- and three-word phrases of all documents of ``root``, per language."""
    return collocations(documents(spark, root))
