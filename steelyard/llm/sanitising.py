"""Personal data: exact patterns, and terms that give protected values away.

Patterns find emails, IP addresses, card numbers and phone numbers. The values
found are the protected entities. Over all documents of the corpus, the
pointwise mutual information between a term and an entity, relative to the
entity's own information, says how much of it the term discloses. A pair seen
in few documents can reach a high share by chance, so there the term must also
point to the entity in at least half of its documents. Every occurrence of a
disclosing term is removed in the documents that hold the entity, and the
entities themselves are generalised to their kind. All of it is DataFrame
expressions.

Defined results: a null text has no spans and stays null when sanitised; copies
are treated alike and count once; rows with a null doc_id are kept; other columns are kept; an
empty table gives an empty result. Positions count characters (code points)
from 0, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.texts import documents, written, written_as

# Patterns start at the beginning of a run or where the last match ended, and never
# give characters back, so that long runs of digits or letters take linear time.
KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold before a pattern is tried on it.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
LETTER = r"[\p{L}\p{M}]"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit rule of card numbers, over a string of digits."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    n = F.length(digits(value))
    if kind == "ip":
        significant = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(significant, lambda p: F.when(F.length(p) <= 3, F.concat(F.lit("0"), p).cast("int") <= 255).otherwise(False))
    if kind == "card":
        return F.when(n.between(16, 19), passes_luhn(digits(value))).otherwise(False)
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def places(text: Column, pattern: Column) -> Column:
    """Matches of a pattern as an array of (start, end, value), in order.

    Splitting by the pattern gives the text between matches, so positions are
    running sums of lengths.
    """
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("before"))
    empty = F.array().cast("array<struct<start:int,value:string>>")
    placed = F.aggregate(
        F.filter(parts, lambda p: p["value"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda a, p: F.struct((a["at"] + F.length(p["before"]) + F.length(p["value"])).alias("at"),
                              F.concat(a["found"], F.array(F.struct((a["at"] + F.length(p["before"])).alias("start"), p["value"].alias("value")))).alias("found")),
        lambda a: a["found"])
    return F.transform(placed, lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))


def matches(text: Column, kind: str) -> Column:
    """Valid matches of one kind as an array of (kind, start, end, value), in order."""
    return F.transform(F.filter(places(text, F.lit(PATTERNS[kind])), lambda m: is_valid(kind, m["value"])), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def with_entities(docs: DataFrame) -> DataFrame:
    """Add ``entities``: all pattern matches by kind, then start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    found = [F.when(F.col("text").rlike(HINTS[k]), matches(F.col("text"), k)).otherwise(none) for k in KINDS]
    return docs.withColumn("entities", F.concat(*found))


@written_as("disclosing_terms")
def disclosing_terms(found: DataFrame, share: float = 0.5, support: int = 3) -> DataFrame:
    """The words of each document that disclose one of its entities: columns _row and words.

    A term discloses an entity if it gives at least ``share`` of the entity's
    information: log of how much likelier the entity is in documents with the
    term than in any, by the log of how rare the entity is. Pairs that fewer than
    ``support`` different documents hold count only if the entity is in at least
    half of the term's documents. Terms are words of letters in any case.
    """
    keys = found.select("_row", F.xxhash64("text").alias("text_key"))
    copied = written(keys.groupBy("text_key").agg(F.min("_row").alias("first"), F.count("*").alias("n")).filter("n > 1"), "copied_texts")
    later = written(keys.join(copied, "text_key").filter("_row > first").select("_row"), "later_copies")
    total = float(found.count() - later.count())
    word = F.lit(LETTER + "+")
    terms = found.join(later, "_row", "left_anti").select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), word, F.lit(0)))).alias("term"))
    terms = terms.groupBy(F.xxhash64("term").alias("term")).agg(F.count("*").alias("of_term"))

    holders = found.filter("size(entities) > 0")
    held = written(holders.select("_row", F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(
        F.transform("entities", lambda e: F.xxhash64(e["kind"], e["value"])))).alias("entity")), "held_entities")
    entities = written(held.join(later, "_row", "left_anti").groupBy("entity").agg(F.count("*").alias("of_entity")), "entity_counts")
    # What a term says of entities that only one text holds is the same for all of them, so they count as one.
    held = written(held.join(entities, "entity").select(
        "_row", "of_entity", F.when(F.col("of_entity") == 1, F.col("text_key")).otherwise(F.col("entity")).alias("entity")).distinct(), "entities_of_documents")

    # No term in more documents than this can disclose an entity that is in ``of_entity``.
    most = F.col("of_entity") * F.greatest(F.lit(2.0), F.pow(total / F.col("of_entity"), F.lit(1 - share)))
    widest = entities.agg(F.max(most)).first()[0] or 0.0
    terms = written(terms.filter(F.col("of_term") <= widest), "term_counts")
    words = written(holders.select("_row", F.explode(F.array_distinct(F.regexp_extract_all("text", word, F.lit(0)))).alias("word"))
                    .withColumn("term", F.xxhash64(F.lower("word"))), "words")
    words = written(words.join(terms, "term"), "rare_words")
    near = written(words.join(held, "_row").filter(F.col("of_term") <= most), "terms_beside_entities")
    pairs = near.join(later, "_row", "left_anti").select("_row", "entity", "term", "of_entity", "of_term").distinct().groupBy("entity", "term").agg(
        F.count("*").alias("both"), F.first("of_entity").alias("of_entity"), F.first("of_term").alias("of_term"))
    own = F.log(F.lit(total) / F.col("of_entity"))
    shown = F.log(F.col("both") * F.lit(total) / (F.col("of_entity") * F.col("of_term")))
    telling = written(pairs.filter((own > 0) & (shown >= share * own) & ((F.col("both") >= support) | (2 * F.col("both") >= F.col("of_term"))))
                      .select("entity", "term"), "telling_pairs")
    return near.join(telling, ["entity", "term"]).groupBy("_row").agg(F.collect_set("word").alias("words"))


def find_personal_data(docs: DataFrame, share: float = 0.5, support: int = 3) -> DataFrame:
    """Add ``entities`` and ``terms`` (spans of disclosing terms outside entities, in order) to documents."""
    found = written(with_entities(docs).withColumn("_row", F.monotonically_increasing_id()), "entities")
    telling = disclosing_terms(found, share, support)
    pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join("words", "|"), F.lit(f")(?!{LETTER})"))
    outside = F.filter(places(F.col("text"), pattern), lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    spans = F.transform(outside, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.join(telling, "_row", "left").withColumn("terms", F.when(F.col("words").isNotNull(), spans).otherwise(none)).drop("_row", "words")


def sanitise(docs: DataFrame, share: float = 0.5, support: int = 3) -> DataFrame:
    """Documents with entities replaced by their kind in brackets and disclosing terms removed."""
    columns = docs.columns
    found = find_personal_data(docs, share, support)
    marks = F.array_sort(F.concat(
        F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.concat(F.lit("["), F.upper(e["kind"]), F.lit("]")).alias("put"))),
        F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("").alias("put")))))
    # Overlapping marks: what starts first is put, later ones only move the end.
    done = F.aggregate(
        marks, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, m: F.struct(F.greatest(a["at"], m["end"]).alias("at"), F.when(m["start"] >= a["at"], F.concat(a["parts"], F.array(
            F.substring(F.col("text"), a["at"] + 1, m["start"] - a["at"]), m["put"]))).otherwise(a["parts"]).alias("parts")),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(marks) > 0, done).otherwise(F.col("text"))).select(columns)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and their digest for every document of ``root``."""
    found = find_personal_data(documents(spark, root).select("doc_id", "text"))
    listed = F.transform("entities", lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"]))
    terms = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    counts = [F.size(F.array_remove(F.transform("entities", lambda e: e["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.concat(listed, terms), ",").alias("spans"))
