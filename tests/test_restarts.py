"""A run over two slices of the log leaves the same tables as one over the whole log."""

import glob
import os
import shutil

import pandas as pd
import pyarrow.parquet as pq

from steelyard.plans import runs
from steelyard.plans.runs import RunInputs

TABLES = ("inventory_items", "material_requests", "purchase_orders", "purchase_order_items")


def test_purchasing_and_stock_continue_where_they_stopped(spark, small_dir, scratch):
    first = f"{scratch}/first"
    os.mkdir(first)
    for path in glob.glob(f"{small_dir}/*.parquet"):
        if not path.endswith("workshop_commands.parquet"):
            shutil.copy(path, first)
    log = pq.read_table(f"{small_dir}/workshop_commands.parquet").to_pandas()
    # Made up for the test: the log's accepted orders are received half way between the last commands, twice each.
    orders = log[log.command == "create_purchase_order"].drop_duplicates("cmd_id")
    receipts = orders.assign(command="receive_purchase_order", target_id=orders.cmd_id, args="{}")
    last = int(log.seq.max())
    parts = [receipts.assign(cmd_id=[f"r{k}-{i}" for i in range(len(receipts))], seq=range(last + 1 + k * 1000, last + 1 + k * 1000 + len(receipts)),
                             ingested_at=log.ingested_at.max()) for k in range(2)]
    whole = f"{scratch}/whole"
    shutil.copytree(first, whole)
    spark.createDataFrame(pd.concat([log, *parts])).write.parquet(f"{whole}/workshop_commands.parquet")
    cut = int(log.seq.median())
    spark.read.parquet(f"{whole}/workshop_commands.parquet").filter(f"seq <= {cut}").write.parquet(f"{first}/workshop_commands.parquet")
    one = runs.purchasing_stock_run(spark, whole, f"{scratch}/one")
    runs.purchasing_stock_run(spark, first, f"{scratch}/two")
    two = runs.purchasing_stock_run(spark, whole, f"{scratch}/two")
    content = lambda df: sorted(map(str, df.select("item_id", "qty_on_hand").collect()))
    assert content(one) == content(two)
    for name in TABLES:
        a, b = (RunInputs(spark, whole, f"{scratch}/{out}").table(name) for out in ("one", "two"))
        assert sorted(map(str, a.select(sorted(a.columns)).collect())) == sorted(map(str, b.select(sorted(a.columns)).collect())), name
    received = RunInputs(spark, whole, f"{scratch}/two").table("purchase_orders").groupBy("status").count().collect()
    assert {r["status"] for r in received} >= {"received"}
    moves = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/one/*/inventory_moves")
    assert moves.filter("business_id IS NULL OR created_by IS NULL OR created_at IS NULL").isEmpty() and not moves.filter("kind = 'receipt_line'").isEmpty()
