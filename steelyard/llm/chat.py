"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply carries loss. Turns after the last reply (or a
conversation without one) form a last example that carries no loss, so that no
turn is lost. A turn is written ``<s>role``, a line break, the text, ``</s>``.
``&``, ``<`` and ``[`` inside roles and texts are written as ``&amp;``,
``&lt;`` and ``&#91;``, so a text can never open or close a turn, and reading
back restores it.

Defined results: turns are ordered by ``turn`` (nulls first), then role and
text; a null text or role counts as empty; repeated rows stay separate turns;
rows with a null conv_id form one conversation; other columns are ignored; an
empty table gives an empty result. A conversation is held as one row, and its
examples together grow with the square of its turns, as the method implies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Characters and their written form inside roles and texts; ``&`` comes first and is read back last.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")]
LINE_BREAK = "&#10;"


def escaped(c: Column) -> Column:
    for plain, written in ESCAPES:
        c = F.replace(c, F.lit(plain), F.lit(written))
    return c


def unescaped(c: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        c = F.replace(c, F.lit(written), F.lit(plain))
    return c


def training_examples(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One row per example: conv_id, example (from 0), text, loss_start, loss_length.

    Loss positions count characters from 0.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), F.replace(escaped(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"),
                                            escaped(text).alias("body")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    ends = F.filter(F.sequence(F.lit(1), F.size("rows")),
                    lambda i: (F.element_at("rows", i)["role"] == target_role) | (i == F.size("rows")))
    last = F.element_at("rows", F.col("end"))
    context = F.array_join(F.transform(F.slice("rows", F.lit(1), F.col("end") - 1),
                                       lambda r: F.concat(r["head"], r["body"], F.lit(CLOSE))), "")
    is_target = last["role"] == target_role
    return (grouped.select("conv_id", "rows", F.posexplode(ends).alias("example", "end"))
            .select("conv_id", "example", last.alias("last"), context.alias("context"), is_target.alias("is_target"))
            .select("conv_id", "example", F.concat("context", "last.head", "last.body", F.lit(CLOSE)).alias("text"),
                    (F.length("context") + F.length("last.head")).alias("loss_start"),
                    F.when(F.col("is_target"), F.length("last.body")).otherwise(0).alias("loss_length")))


def read_back(examples: DataFrame) -> DataFrame:
    """Restore conversations from their examples and digest them.

    The longest example holds every turn; the text under each example's loss
    gives the replies in order.
    """
    reply = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    written = F.split("whole", CLOSE, -1)
    turns = F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.substring(t, F.lit(len(OPEN) + 1), F.length(t)))
    restored = F.array_join(F.transform(turns, lambda t: F.concat(
        unescaped(F.replace(F.substring_index(t, "\n", 1), F.lit(LINE_BREAK), F.lit("\n"))), F.lit("\n"),
        unescaped(F.substring(t, F.instr(t, "\n") + 1, F.length(t))), F.lit("\n"))), "")
    return (examples.groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("whole"), F.array_sort(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .withColumn("loss", F.array_join("replies.reply", ""))
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(restored.cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    "formatted_chars"))
