"""Whole-log properties: one verdict per command, stable under repartitioning, no cross-tenant rows."""

from pyspark.sql import functions as F
from steelyard.plans import batch
from steelyard.sources.tables import Tables


def _distinct_cmds(t, *kinds):
    return t.workshop_commands.filter(F.col("command").isin(*kinds)).select("cmd_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, batch.job_state_from_log(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, batch.job_state_from_log(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_viewers_only_see_their_own_tenant(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = batch.visible_job_records(spark, small_dir)
    viewers = t.users.select(F.col("id").alias("viewer_id"), F.col("business_id").alias("vb"))
    owners = (t.job_costing.select("id", "business_id").unionByName(t.invoices.select("id", "business_id"))
              .unionByName(t.job_material_items.select("id", "business_id")).withColumnRenamed("id", "row_id"))
    crossed = rows.join(viewers, "viewer_id").join(owners, "row_id").filter(F.col("vb") != F.col("business_id"))
    assert crossed.count() == 0


def test_visible_row_counts_equal_counting_the_grant_pairs(spark, data_root):
    from functools import reduce

    from steelyard.operators import access
    for scale in ("sf0.001", "odd"):
        t = Tables(spark, f"{data_root}/{scale}")
        names = ["jobs", "job_costing", "job_material_items", "invoices", "technician_quotes", "technician_payments",
                 "inventory_items", "suppliers", "customers", "material_requests"]
        fast = access.visible_row_counts(t.users, t.jobs, {n: t.table(n) for n in names})
        pairs = [access.visible_jobs(t.users, t.jobs).select("viewer_id", F.lit("jobs").alias("table_name"),
                                                           F.col("job_id").alias("row_id")),
                 access.visible_job_records(t.users, t.jobs, t.job_costing, t.job_material_items, t.invoices),
                 access.visible_labour_records(t.users, t.jobs, t.technician_quotes, t.technician_payments),
                 access.visible_department_rows(t.users, t.inventory_items, t.suppliers, t.customers,
                                                t.material_requests)]
        slow = (reduce(lambda a, b: a.unionByName(b), pairs).groupBy("viewer_id", "table_name")
                .agg(F.count_distinct("row_id").alias("rows_visible")))
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))
