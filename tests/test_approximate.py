"""Approximate and learned outputs against brute-force computations on the same tables."""

import math

import pandas as pd

from steelyard.operators import risk
from steelyard.plans import batch
from steelyard.sources.tables import Tables
from tests.helpers import commands, table


def test_lead_time_quantiles_lie_within_rank_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r["product_type"]: r for r in batch.job_lead_time_quantiles(spark, root).collect()}
    jobs = Tables(spark, root).jobs.select("product_type", "created_at", "completed_at").toPandas()
    jobs = jobs.dropna(subset=["completed_at", "created_at"])
    jobs = jobs[jobs.completed_at >= jobs.created_at]
    jobs["days"] = (jobs.completed_at - jobs.created_at).dt.total_seconds() / 86400
    jobs["product_type"] = jobs.product_type.str.strip(" ")
    assert set(got) == set(jobs.product_type)
    for pt, g in jobs.groupby("product_type"):
        vals = sorted(g.days)
        n = len(vals)
        assert got[pt]["n_jobs"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            lo = vals[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo - 1e-9 <= got[pt][col] <= hi + 1e-9


def test_distinct_callers_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {(r["business_id"], r["day"]): r["n_callers"] for r in batch.daily_active_callers(spark, root).collect()}
    t = Tables(spark, root)
    log = t.workshop_commands.select("actor_id", "ts").toPandas()
    users = t.users.select("id", "business_id").toPandas().rename(columns={"id": "actor_id"})
    log = log.merge(users, on="actor_id")
    log["day"] = log.ts.dt.date
    exact = log.groupby(["business_id", "day"]).actor_id.nunique()
    assert set(got) == set(exact.index)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_risk_scores_equal_a_pandas_naive_bayes(spark, small_dir):
    t = Tables(spark, small_dir)
    v = batch.job_state_from_log(spark, small_dir)
    reworked = v.filter((v["command"] == "approve_ncr") & v["accepted"]).select("job_id")
    got = {r["job_id"]: r["score"] for r in risk.rework_risk_scores(t.jobs, t.job_material_items, reworked).collect()}
    f = risk.job_features(t.jobs, t.job_material_items).toPandas()
    pos_jobs = {r["job_id"] for r in reworked.collect()}
    f["label"] = f.job_id.isin(pos_jobs).astype(int)
    past = f[f.status.isin(["completed", "delivered"])]
    pos, neg = int(past.label.sum()), int(len(past) - past.label.sum())
    out = f[f.status.isin(risk.OPEN_STATUSES)].copy()
    logit = pd.Series(math.log(pos + 1) - math.log(neg + 1), index=out.index)
    for feat in risk.FEATURES:
        key = past[feat].fillna("\0")
        counts = past.assign(k=key).groupby("k").label.agg(["sum", "count"])
        k = out[feat].fillna("\0")
        p = k.map(counts["sum"]).fillna(0)
        q = k.map(counts["count"] - counts["sum"]).fillna(0)
        logit += (p + 1).map(math.log) - math.log(pos + 2) - ((q + 1).map(math.log) - math.log(neg + 2))
    expect = dict(zip(out.job_id, 1 / (1 + (-logit).map(math.exp))))
    assert set(got) == set(expect)
    assert all(abs(got[j] - expect[j]) < 1e-9 for j in expect)


def test_open_jobs_do_not_teach(spark):
    # Made up: doors are reworked whenever they are finished; the open ones have no verdict yet.
    job = lambda i, product, status: {"id": f"{product}{i}", "business_id": "b1", "product_type": product, "status": status}
    jobs = table(spark, "jobs", [job(i, p, "completed") for i in range(10) for p in ("door", "gate")] + [job(i, "door", "qc") for i in range(10, 60)]
                 + [job(99, "gate", "qc")])
    reworked = spark.createDataFrame([(f"door{i}",) for i in range(10)], "job_id string")
    scores = {r["job_id"]: r["score"] for r in risk.rework_risk_scores(jobs, table(spark, "job_material_items", []), reworked).collect()}
    assert len(scores) == 51 and scores["door10"] > 0.8 and scores["gate99"] < 0.2
