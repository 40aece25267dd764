"""Periodic jobs over the snapshots: the money ledger, deletions and the file catalogue.

Each writes its tables to ``out``, by default a new folder in
``spark.checkpoint.dir``, and returns its result from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.operators import quality, stock
from steelyard.plans.batch import stored
from steelyard.sources.tables import Tables

AMOUNT = "decimal(28,6)"


def ledger_entries(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid invoices as income and paid technician payments as expenses, one entry each."""
    income = invoices.filter("status = 'paid'").select(
        "id", "business_id", F.col("created_at").alias("booked_at"), F.lit("income").alias("entry_type"), F.col("total").cast(AMOUNT).alias("amount"),
        F.concat(F.lit("Invoice for job "), "job_id").alias("description"))
    expense = payments.filter("status = 'paid'").select(
        "id", "business_id", F.col("paid_at").alias("booked_at"), F.lit("expense").alias("entry_type"), F.col("amount").cast(AMOUNT).alias("amount"),
        F.concat(F.lit("Technician payment for job "), "job_id").alias("description"))
    return income.unionByName(expense)


def monthly_ledger_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Income, expenses and running balance per tenant and month; entries without amount or date are set apart."""
    t = Tables(spark, root)
    entries = ledger_entries(t.invoices, t.technician_payments)
    complete = F.col("amount").isNotNull() & F.col("booked_at").isNotNull()
    kept = stored(spark, "monthly_ledger_run", out, {"entries": entries.filter(complete), "incomplete_entries": entries.filter(~complete)})["entries"]
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("entry_type") == kind, F.col("amount"))), F.lit(0)).cast(AMOUNT).alias(kind)
    months = kept.groupBy("business_id", F.trunc("booked_at", "month").alias("month")).agg(total("income"), total("expense"))
    # One row per tenant and month is left for the running balance.
    so_far = Window.partitionBy("business_id").orderBy("month")
    return months.withColumn("balance", F.sum(F.col("income") - F.col("expense")).over(so_far).cast("decimal(38,6)"))


DELETED_FROM = ("users", "customers", "jobs", "job_costing", "job_material_items", "technician_quotes", "invoices", "technician_payments",
                "inventory_items", "suppliers", "material_requests", "job_posts", "approval_requests")


def delete_tenants_and_orders(spark: SparkSession, t: Tables, businesses: DataFrame, untaxed_orders: bool, out: str | None) -> DataFrame:
    """Delete businesses, and purchase orders without tax, with all that belongs to them.

    Writes every table without the deleted rows, the deleted (table, row) pairs
    and ``dangling_references``: remaining rows that still name a deleted one.
    """
    po = stock.create_purchase_orders(t.commands("create_purchase_order"), t.users, t.suppliers, t.inventory_items)
    tables = {n: t.table(n) for n in DELETED_FROM} | {
        "purchase_orders": po["purchase_orders"].withColumnRenamed("order_id", "id"), "purchase_order_items": po["purchase_order_items"]}
    named = {"businesses": businesses}
    if untaxed_orders:
        named["purchase_orders"] = tables["purchase_orders"].filter("tax = 0")
    deleted, kept, dangling = quality.delete_with_dependants(tables, named)
    return stored(spark, "deletion_run", out, kept | {"deleted": deleted, "dangling_references": dangling})["deleted"]


def deletion_run(spark: SparkSession, root: str, out: str | None = None, owners_before: str = "2024-10-01") -> DataFrame:
    """Delete tenants that have had an owner since before a date (UTC), and orders without tax."""
    t = Tables(spark, root)
    old = t.users.filter((F.col("role") == "ops_manager") & (F.col("created_at") < F.lit(owners_before).cast("timestamp")))
    deleted = delete_tenants_and_orders(spark, t, old.select(F.col("business_id").alias("id")), True, out)
    return deleted.filter("table_name <> 'purchase_order_items'")


def media_reconciliation_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Files that no row refers to, and references whose file is missing, by bucket and exact name.

    Both sides are brought to one row per name before they meet. Also writes
    the rows whose file is missing.
    """
    t = Tables(spark, root)
    references = t.table("job_posts").filter("file_path IS NOT NULL").select(
        F.lit("job-photos").alias("bucket_id"), F.col("file_path").alias("object_name"), F.col("table_name"), F.col("id").alias("row_id")).unionByName(
        t.users.filter("profile_photo_path IS NOT NULL").select(
            F.lit("profile-photos").alias("bucket_id"), F.col("profile_photo_path").alias("object_name"), F.lit("users").alias("table_name"),
            F.col("id").alias("row_id")))
    files = (t.table("storage_objects").filter(F.col("bucket_id").isin("job-photos", "profile-photos"))
             .groupBy("bucket_id", F.col("name").alias("object_name")).agg(F.sum("size_bytes").alias("size_bytes")))
    name = ["bucket_id", "object_name"]
    written = stored(spark, "media_reconciliation_run", out, {
        "unused_files": files.join(references.select(name).distinct(), name, "left_anti"),
        "rows_without_file": references.join(files.select(name), name, "left_anti")})
    missing = written["rows_without_file"].select(name).distinct().withColumn("problem", F.lit("missing")).withColumn("size_bytes", F.lit(None).cast("long"))
    return written["unused_files"].withColumn("problem", F.lit("unused")).select(missing.columns).unionByName(missing)


# Ledger months and file problems in SQL.
MONTHLY_LEDGER_SQL = """
with e as (
  select business_id, created_at d, total i, 0 x from invoices where status = 'paid'
  union all select business_id, paid_at, 0, amount from technician_payments where status = 'paid'),
m as (
  select business_id, cast(date_trunc('month', d) as date) as month, sum(i) income, sum(x) expense
  from e where d is not null and i is not null and x is not null group by all)
select *, sum(income - expense) over (partition by business_id order by month) balance from m
"""
MEDIA_PROBLEMS_SQL = """
with r as (
  select distinct 'job-photos' bucket_id, file_path object_name from job_posts where file_path is not null
  union select 'profile-photos', profile_photo_path from users where profile_photo_path is not null),
o as (
  select bucket_id, name object_name, sum(size_bytes) size_bytes from storage_objects
  where bucket_id in ('job-photos', 'profile-photos') group by all)
select bucket_id, object_name, 'unused' problem, size_bytes from o where (bucket_id, object_name) not in (select (bucket_id, object_name) from r)
union all select bucket_id, object_name, 'missing', null from r where (bucket_id, object_name) not in (select (bucket_id, object_name) from o)
"""
DELETED_ROWS_SQL = """
with b as (select distinct business_id from users where role = 'ops_manager' and created_at < '2024-10-01'),
j as (select id from jobs where business_id in (from b))
select 'jobs' table_name, id row_id from j
union select 'users', id from users where business_id in (from b)
union select 'customers', id from customers where business_id in (from b)
union select 'inventory_items', id from inventory_items where business_id in (from b)
union select 'suppliers', id from suppliers where business_id in (from b)
union select 'job_costing', id from job_costing where business_id in (from b) or job_id in (from j)
union select 'job_material_items', id from job_material_items where business_id in (from b) or job_id in (from j)
union select 'technician_quotes', id from technician_quotes where business_id in (from b) or job_id in (from j)
union select 'invoices', id from invoices where business_id in (from b) or job_id in (from j)
union select 'technician_payments', id from technician_payments where business_id in (from b) or job_id in (from j)
union select 'material_requests', id from material_requests where business_id in (from b) or job_id in (from j)
union select 'job_posts', id from job_posts where business_id in (from b) or job_id in (from j)
union select 'approval_requests', id from approval_requests where business_id in (from b) or job_id in (from j)
"""
