"""Rework risk: score open jobs by the chance they will be sent to rework.

A naive Bayes model learned from finished jobs: the label is whether an NCR of
the job was approved; the features are the job's product type, finish,
technician and a size band of its material list. Each feature contributes
the log-likelihood ratio of its value, estimated with Laplace smoothing from
grouped counts, so training is a handful of aggregations and scoring is a
join per feature. No row is sampled or dropped.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.functions.columns import trim_spaces

OPEN_STATUSES = ("quoted", "approved", "in_production", "qc", "rework")
FINISHED_STATUSES = ("completed", "delivered")
FEATURES = ("product_type", "finish", "technician_id", "size_band")


def job_features(jobs: DataFrame, lines: DataFrame) -> DataFrame:
    n_lines = lines.dropDuplicates(["id"]).groupBy("job_id").agg(F.count("*").alias("_n"))
    # A missing value is a category of its own ("no technician"), not an unseen one.
    none = F.lit("(none)")
    j = jobs.select(F.col("id").alias("job_id"), "business_id", "status",
                    F.coalesce(F.lower(trim_spaces(F.col("product_type"))), none).alias("product_type"),
                    F.coalesce(F.lower(trim_spaces(F.col("finish"))), none).alias("finish"),
                    F.coalesce(F.col("technician_id"), none).alias("technician_id"))
    j = j.join(n_lines, "job_id", "left")
    band = (F.when(F.col("_n").isNull(), F.lit("none")).when(F.col("_n") <= 2, F.lit("small"))
            .when(F.col("_n") <= 5, F.lit("medium")).otherwise(F.lit("large")))
    return j.withColumn("size_band", band).drop("_n")


def rework_risk_scores(jobs: DataFrame, lines: DataFrame, reworked: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Score open jobs; ``reworked`` lists job_id of jobs with an approved NCR.

    Returns job_id, business_id, status, score (posterior probability of
    rework) and top_factor, the feature that raised the score most.
    """
    f = job_features(jobs, lines)
    lab = reworked.select("job_id").distinct().withColumn("label", F.lit(1))
    # Only finished jobs teach: an open one may still be sent to rework.
    past = (f.filter(F.col("status").isin(*FINISHED_STATUSES)).join(lab, "job_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0))))
    # Two class counts: a bounded, one-row aggregate brought to the driver as literals.
    row = past.agg(F.sum("label").alias("pos"), F.count("*").alias("n")).first()
    pos, neg = int(row["pos"] or 0), int(row["n"] or 0) - int(row["pos"] or 0)
    prior = math.log(pos + alpha) - math.log(neg + alpha)
    s = f.filter(F.col("status").isin(*OPEN_STATUSES))
    contribs = []
    for feat in FEATURES:
        counts = past.groupBy(feat).agg(F.sum("label").alias("_p"), F.sum(1 - F.col("label")).alias("_q"))
        s = s.join(counts.withColumnRenamed("_p", f"_p_{feat}").withColumnRenamed("_q", f"_q_{feat}"), feat, "left")
        llr = (F.log(F.coalesce(F.col(f"_p_{feat}"), F.lit(0)) + alpha) - F.lit(math.log(pos + 2 * alpha))) - \
              (F.log(F.coalesce(F.col(f"_q_{feat}"), F.lit(0)) + alpha) - F.lit(math.log(neg + 2 * alpha)))
        s = s.withColumn(f"_llr_{feat}", llr)
        contribs.append(feat)
    logit = reduce(lambda a, b: a + b, [F.col(f"_llr_{c}") for c in contribs], F.lit(prior))
    best = F.array_max(F.array(*[F.struct(F.col(f"_llr_{c}").alias("v"), F.lit(c).alias("f")) for c in contribs]))
    return s.select("job_id", "business_id", "status", (1 / (1 + F.exp(-logit))).alias("score"),
                    best["f"].alias("top_factor"))
