"""Deletions over the key graph, the written ledger and file lists, and rebuilt production rows."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from steelyard.operators import quality
from steelyard.plans import upkeep
from steelyard.sources.schemas import SCHEMAS
from tests.helpers import T0, rows, table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_deletion_run_matches_reference_sql(spark, data_root, scratch, scale):
    root = f"{data_root}/{scale}"
    con = duckdb.connect()
    for f in glob.glob(f"{root}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from '{f}'")
    got = rows(upkeep.deletion_run(spark, root, f"{scratch}/out"), "table_name", "row_id")
    assert [r for r in got if r[0] != "purchase_orders"] == sorted(con.execute(upkeep.DELETED_ROWS_SQL).fetchall())
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}")
    orders = {r["id"] for r in read("purchase_orders").collect()}
    assert {r["purchase_order_id"] for r in read("purchase_order_items").collect()} <= orders
    assert read("purchase_orders").filter("tax = 0").isEmpty() and orders.isdisjoint(i for n, i in got if n == "purchase_orders")
    jobs = spark.read.parquet(f"{root}/jobs.parquet")
    assert read("jobs").count() == jobs.count() - sum(n == "jobs" for n, _ in got)


def test_deleting_a_tenant_takes_all_levels_and_lists_what_still_refers_to_it(spark):
    tables = {
        "jobs": table(spark, "jobs", [{"id": "j1", "business_id": "b1"}, {"id": "j2", "business_id": "b2", "technician_id": "t1", "customer_id": "c2"}]),
        "users": table(spark, "users", [{"id": "t1", "business_id": "b1"}, {"id": "t2", "business_id": "b2"}]),
        "invoices": table(spark, "invoices", [{"id": "i1", "business_id": "b2", "job_id": "j1"}, {"id": "i2", "business_id": "b2", "job_id": "j2"}]),
        "purchase_orders": spark.createDataFrame([("p1", "b2", None, "t2"), ("p2", "b2", None, "t1")], "id string, business_id string, supplier_id string, created_by string"),
        "purchase_order_items": spark.createDataFrame([("l1", "p1", "x"), ("l2", "p2", "x")], "id string, purchase_order_id string, inventory_item_id string")}
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id string")
    deleted, kept, dangling = quality.delete_with_dependants(tables, {"businesses": ids("b1", "b1"), "purchase_orders": ids("p1", "unknown")})
    assert rows(deleted, "table_name", "row_id") == [("invoices", "i1"), ("jobs", "j1"), ("purchase_order_items", "l1"), ("purchase_orders", "p1"), ("users", "t1")]
    assert rows(dangling, "table_name", "row_id", "column_name", "missing_value") == [("jobs", "j2", "technician_id", "t1"), ("purchase_orders", "p2", "created_by", "t1")]
    assert {n: [r["id"] for r in df.collect()] for n, df in kept.items()} == {
        "jobs": ["j2"], "users": ["t2"], "invoices": ["i2"], "purchase_orders": ["p2"], "purchase_order_items": ["l2"]}


def test_the_latest_image_of_a_row_counts(spark):
    image = lambda i, job: (i, "b1", job, None, None, None, None)
    at = lambda hour: T0 + dt.timedelta(hours=hour)
    changes = spark.createDataFrame([
        ("c1", at(1), "u", "ncrs", "insert", None, image("n1", "j1")), ("c2", at(3), "u", "ncrs", "update", image("n1", "j1"), image("n1", "j3")),
        ("c3", at(2), "u", "ncrs", "update", image("n1", "j1"), image("n1", "j2")), ("c9", at(1), "u", "ncrs", "insert", None, image("n2", "j1")),
        ("c4", at(1), "u", "ncrs", "delete", image("n2", "j1"), None), ("c5", at(1), "u", "ncrs", "insert", None, image("n3", "j1")),
        ("c6", at(1), "u", "ncrs", "delete", image("n3", "j1"), None), ("c7", at(1), "u", "jobs", "insert", None, image("n4", None))],
        SCHEMAS["row_changes"])
    assert rows(quality.replay_changes(changes, "ncrs"), "table_name", "id", "job_id") == [("ncrs", "n1", "j3"), ("ncrs", "n2", "j1")]


def test_ledger_and_media_runs_write_what_they_set_apart(spark, data_root, scratch):
    root = f"{data_root}/odd"
    ledger = upkeep.monthly_ledger_run(spark, root, f"{scratch}/ledger")
    apart = spark.read.parquet(f"{scratch}/ledger/incomplete_entries")
    assert apart.filter("amount IS NOT NULL AND booked_at IS NOT NULL").isEmpty()
    entries = spark.read.parquet(f"{scratch}/ledger/entries")
    paid = sum(spark.read.parquet(f"{root}/{t}.parquet").filter("status = 'paid'").count() for t in ("invoices", "technician_payments"))
    assert entries.count() + apart.count() == paid and not ledger.isEmpty()
    problems = upkeep.media_reconciliation_run(spark, root, f"{scratch}/media")
    broken = spark.read.parquet(f"{scratch}/media/rows_without_file")
    assert broken.select("bucket_id", "object_name").distinct().count() == problems.filter("problem = 'missing'").count()
