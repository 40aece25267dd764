"""Runs write new snapshots and a marker; running again on the same folder repeats no effect."""

import glob
import tempfile

from steelyard.plans import runs


def test_repair_run_is_idempotent(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = runs.repair_backfill_run(spark, small_dir, out)
    assert first.count() > 0
    assert runs.repair_backfill_run(spark, small_dir, out).count() == 0


def test_costing_run_restarts_after_the_last_applied_seq(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = runs.costing_run(spark, small_dir, out)
    accepted = first.filter("accepted").count()
    assert accepted > 0 and first.select("cmd_id").distinct().count() == first.count()
    assert runs.costing_run(spark, small_dir, out).count() == 0


def test_billing_run_rerun_keeps_payments(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = sorted(map(tuple, runs.billing_run(spark, small_dir, out).collect()))
    b = sorted(map(tuple, runs.billing_run(spark, small_dir, out).collect()))
    assert a == b and len(a) > 0


def test_feed_is_written_as_one_file_per_tenant(spark, small_dir, scratch):
    runs.notification_feed_run(spark, small_dir, scratch)
    folders = glob.glob(f"{scratch}/feed/tenant=*")
    assert len(folders) > 1 and len(glob.glob(f"{scratch}/feed/tenant=*/*.parquet")) == len(folders)
