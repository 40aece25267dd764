"""Shared pieces of command batches: caller and target lookups, guard chains.

A command row is (cmd_id, seq, ts, actor_id, command, target_id, args). The
static guards of a command (those that do not depend on earlier commands of
the batch) are evaluated with joins and one ``when`` chain; the first failing
guard names the rejection reason. The caller's permissions are checked as
an expression over the joined user and job rows, so the (user, job) pairs of
a whole tenant are never materialised for a command check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steelyard.functions.columns import parse_args


@dataclass
class Batch:
    """Outcome of a command batch: one verdict per command plus changed tables."""
    verdicts: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.outputs[name]


def with_args(cmds: DataFrame) -> DataFrame:
    """Add the parsed argument variant ``v``."""
    return cmds.withColumn("v", parse_args(F.col("args")))


def with_actor(cmds: DataFrame, users: DataFrame, prefix: str = "a_") -> DataFrame:
    """Attach the caller's user row: ``a_known``, ``a_bid``, ``a_role``, ``a_active``, ``a_name``."""
    u = users.select(F.col("id").alias("actor_id"), F.lit(True).alias(f"{prefix}known"),
                     F.col("business_id").alias(f"{prefix}bid"), F.col("role").alias(f"{prefix}role"),
                     F.coalesce(F.col("is_active"), F.lit(True)).alias(f"{prefix}active"))
    out = cmds.join(u, "actor_id", "left")
    return out.withColumn(f"{prefix}known", F.coalesce(F.col(f"{prefix}known"), F.lit(False)))


def with_job(cmds: DataFrame, jobs: DataFrame, on: str = "target_id", prefix: str = "j_",
             cols=("business_id", "technician_id", "created_by", "status", "current_stage",
                   "completed_at", "quoted_price", "product_type")) -> DataFrame:
    """Attach the job named by column ``on``: ``j_exists`` plus ``j_<col>`` columns."""
    j = jobs.select(F.col("id").alias(f"{prefix}id"), F.lit(True).alias(f"{prefix}exists"),
                    *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    out = cmds.join(j, cmds[on] == j[f"{prefix}id"], "left").drop(f"{prefix}id")
    return out.withColumn(f"{prefix}exists", F.coalesce(F.col(f"{prefix}exists"), F.lit(False)))


def can_manage(a: str = "a_", j: str = "j_") -> Column:
    """Caller manages the job: same tenant, active, and owner or the delegate who created it."""
    return F.coalesce(
        (F.col(f"{a}bid") == F.col(f"{j}business_id")) & F.col(f"{a}active")
        & ((F.col(f"{a}role") == "ops_manager")
           | ((F.col(f"{a}role") == "operations_manager") & (F.col(f"{j}created_by") == F.col("actor_id")))),
        F.lit(False))


def first_failure(*guards: tuple[str, Column]) -> Column:
    """Reason code of the first guard whose condition is not true; NULL when all pass.

    A guard condition that evaluates to NULL counts as failed.
    """
    expr = None
    for reason, ok in guards:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def verdict_columns(reason: Column) -> list[Column]:
    return [reason.alias("reason"), reason.isNull().alias("accepted")]
