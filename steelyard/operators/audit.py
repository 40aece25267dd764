"""The uniform job audit log.

A creation event for every job, plus one event per audited accepted command
of the costing, workflow and billing batches, with the detail keys of each
action as a JSON object. Events carry their job's tenant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["id", "business_id", "job_id", "actor_id", "action", "details", "created_at"]


def creation_events(jobs: DataFrame) -> DataFrame:
    """job_created for every job of a snapshot: actor created_by, at created_at."""
    return jobs.select(F.col("id"), "business_id", F.col("id").alias("job_id"), F.col("created_by").alias("actor_id"),
                       F.lit("job_created").alias("action"), F.lit("{}").alias("details"), "created_at")


def job_audit_events(jobs: DataFrame, logs: list[DataFrame]) -> DataFrame:
    """Union the audit rows of several batches; business_id comes from the job."""
    events = reduce(lambda a, b: a.unionByName(b), [creation_events(jobs)] + [l.select(*AUDIT_COLUMNS) for l in logs])
    jb = jobs.select(F.col("id").alias("job_id"), F.col("business_id").alias("_jbid"))
    return (events.join(jb, "job_id", "left")
            .select(F.col("id").alias("event_id"), "job_id", F.coalesce("_jbid", "business_id").alias("business_id"),
                    "actor_id", "action", "details", "created_at"))
