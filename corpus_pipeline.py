"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
that repeat across documents are cut, personal data is replaced, and what is
left is packed. Every stage reads what the one before wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm import jaccard, packing, repeats, sanitising, toxicity
from steelyard.llm.texts import documents, written_as


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose chance of being toxic is below 0.7, learned from the labels table."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).filter("toxicity < 0.7").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its word shingles."""
    return jaccard.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words, and strings of 400 bytes, that occur more than once.

    The bytes count where words are long or not separated; a character cut in half becomes U+FFFD.
    """
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept_bytes").cast("string"))).otherwise(F.col("text"))
    return repeats.without_repeats(docs, words=51).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and remove terms that disclose it."""
    return sanitising.sanitise(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written_as(name)(stage)(spark, docs, sf_dir)
    return docs
