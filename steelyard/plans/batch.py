"""Batch jobs over one folder of snapshot tables.

Each function takes a session and the folder holding the tables, wires the
operators together and returns the result. Reports are returned without being
run. Jobs that change tables write them first, as new snapshots, appended rows
and per-command verdicts under ``out`` (by default a new folder in
``spark.checkpoint.dir``), and their result is read from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.operators import (access, billing, costing, feeds, payables, quality, reports, risk, staff, stock,
                                 workflow)
from steelyard.operators.commands import Batch
from steelyard.session import run_folder
from steelyard.sources.buckets import merge_into_buckets, read_buckets
from steelyard.sources.sinks import write_table
from steelyard.sources.tables import Tables


def stored(spark: SparkSession, job: str, out: str | None, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table to ``<out>/<name>`` and read it back."""
    folder = out or run_folder(spark, job)
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}")
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}


def stored_batch(spark: SparkSession, job: str, out: str | None, batch: Batch) -> Batch:
    """Write the verdicts of a command batch and every table it changes."""
    tables = stored(spark, job, out, {"verdicts": batch.verdicts} | batch.outputs)
    return Batch(tables.pop("verdicts"), tables)


def technician_payables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    result = payables.technician_payables(t.jobs, t.invoices, t.technician_quotes, t.technician_payments)
    return stored(spark, "technician_payables", out, {"technician_payments": result})["technician_payments"]


def backfill_payables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payables.backfill_payables(t.jobs, t.invoices, t.technician_quotes,
                                      t.technician_payments)


def _snapshots(t: Tables, *names: str) -> dict[str, DataFrame]:
    return {n: t.table(n) for n in names}


WORKSHOP = ("users", "customers", "jobs", "job_costing", "job_material_items",
            "technician_quotes", "invoices", "technician_payments", "inventory_items",
            "suppliers", "material_requests")


def resolve_actors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.resolve_actors(t.workshop_commands, t.users)


def manageable_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.manageable_jobs(t.users, t.jobs)


def visible_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.visible_jobs(t.users, t.jobs)


def visible_job_records(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.visible_job_records(t.users, t.jobs, t.job_costing, t.job_material_items, t.invoices)


def visible_labour_records(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.visible_labour_records(t.users, t.jobs, t.technician_quotes, t.technician_payments)


def visible_department_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.visible_department_rows(t.users, t.inventory_items, t.suppliers, t.customers,
                                          t.material_requests)


def assignable_technicians(spark: SparkSession, root: str) -> DataFrame:
    return access.assignable_technicians(Tables(spark, root).users)


def profile_media_scope(spark: SparkSession, root: str) -> DataFrame:
    return access.profile_media_scope(Tables(spark, root).users)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.constraint_violations(_snapshots(t, *quality.constraint_rules()))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_snapshots(Tables(spark, root), *WORKSHOP))


def duplicate_staff_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_staff_ids(Tables(spark, root).users)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_snapshots(Tables(spark, root), *WORKSHOP))


def tenant_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.tenant_reference_audit(t.jobs, t.customers, t.users,
                                          {"job_costing": t.job_costing, "invoices": t.invoices})


def validate_material_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.validate_material_items(t.job_material_items, t.jobs)


def supplier_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.supplier_completeness(Tables(spark, root).suppliers)


def cascade_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete every cancelled job with its children; writes what is left of every table and returns the deleted rows."""
    t = Tables(spark, root)
    doomed = t.jobs.filter("status = 'cancelled'").select(t.jobs["id"].alias("job_id"))
    deleted, kept = quality.cascade_delete(t.jobs, _snapshots(t, *quality.JOB_CHILDREN), doomed)
    return stored(spark, "cascade_delete", out, kept | {"deleted": deleted})["deleted"]


def keyed_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge costing rows into the bucketed snapshot in ``out``, a new one by default, and return it."""
    folder = f"{out or run_folder(spark, 'keyed_upsert')}/job_costing"
    changes = Tables(spark, root).job_costing
    merge_into_buckets(changes, "job_id", folder, quality.merge_costing)
    merged = read_buckets(spark, folder)
    return quality.merge_costing(changes) if merged is None else merged.select(*quality.merge_costing(changes).columns)


def explode_material_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costing.explode_material_items(t.commands("save_job_costing", "create_job_itemised"))


def price_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costing.price_jobs(t.job_costing, t.job_material_items)


def create_jobs_flat(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = costing.create_jobs(t.commands("create_job"), t.users, t.customers, itemised=False, checkpoint=True)
    b = stored_batch(spark, "create_jobs_flat", out, b)
    return b.verdicts.select("cmd_id", "accepted", "job_id", "business_id", "status", "product_type", "quoted_price")


def create_jobs_itemised(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = costing.create_jobs(t.commands("create_job_itemised"), t.users, t.customers, itemised=True, checkpoint=True)
    b = stored_batch(spark, "create_jobs_itemised", out, b)
    return b.verdicts.select("cmd_id", "accepted", "job_id", "business_id", "n_lines", "quoted_price")


def recost_jobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = costing.recost_jobs(t.commands("save_job_costing"), t.users, t.jobs, t.job_costing,
                            t.job_material_items, checkpoint=True)
    b = stored_batch(spark, "recost_jobs", out, b)
    return b.verdicts.select("cmd_id", "job_id", "accepted", "selling_price", "final_quoted_price")


def advance_jobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = workflow.advance_jobs(t.commands("advance_job"), t.users, t.jobs)
    b = stored_batch(spark, "advance_jobs", out, b)
    return b.verdicts.select("cmd_id", "job_id", "accepted", "status_after")


def request_stage_approvals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = workflow.request_stage_approvals(t.commands("request_stage_approval"), t.users, t.jobs)
    b = stored_batch(spark, "request_stage_approvals", out, b)
    return b["job_stage_approval_requests"].drop("seq")


def approve_stages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply stage approvals; a job that they complete may make its technician's payment due."""
    t = Tables(spark, root)
    req = workflow.request_stage_approvals(t.commands("request_stage_approval"), t.users, t.jobs)
    b = workflow.approve_stages(t.commands("approve_stage_submission"), t.users, t.jobs,
                                req["job_stage_approval_requests"])
    approved = t.jobs.drop("completed_at").join(b["jobs_changed"].select(F.col("job_id").alias("id"), "completed_at"), "id")
    b.outputs["technician_payments"] = payables.technician_payables(approved, t.invoices, t.technician_quotes, t.technician_payments)
    return stored_batch(spark, "approve_stages", out, b)["jobs_changed"]


def request_ncrs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = workflow.request_ncrs(t.commands("request_ncr_approval"), t.users, t.jobs)
    b = stored_batch(spark, "request_ncrs", out, b)
    return b["ncr_approval_requests"].drop("seq", "business_id", "requested_by", "created_at")


def approve_ncrs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    req = workflow.request_ncrs(t.commands("request_ncr_approval"), t.users, t.jobs)
    b = workflow.approve_ncrs(t.commands("approve_ncr"), t.users, t.jobs, req["ncr_approval_requests"])
    b = stored_batch(spark, "approve_ncrs", out, b)
    return b.verdicts.select("cmd_id", "request_id", "accepted", "job_id", "stage_after")


def job_state_from_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    v = workflow.job_state_from_log(t.commands(*workflow.WORKFLOW_COMMANDS), t.users, t.jobs)
    return workflow.without_unknown_jobs(v).select("cmd_id", "command", "job_id", "accepted", "status_after", "stage_after")


def submit_labour_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = billing.submit_labour_quotes(t.commands("submit_technician_quote"), t.users, t.jobs, t.technician_quotes)
    b = stored_batch(spark, "submit_labour_quotes", out, b)
    return b["technician_quotes"].select("job_id", "technician_id", "proposed_amount", "agreed_amount", "status",
                                         "notes", "n_accepted")


def agree_labour_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = billing.agree_labour_quotes(t.commands("set_agreed_labour_quote"), t.users, t.jobs, t.technician_quotes,
                                    t.invoices, t.technician_payments)
    b = stored_batch(spark, "agree_labour_quotes", out, b)
    return b.verdicts.select("cmd_id", "job_id", "accepted", "changed", "agreed_amount")


def issue_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = billing.issue_invoices(t.commands("create_customer_invoice"), t.users, t.jobs, t.job_costing, t.invoices)
    b = stored_batch(spark, "issue_invoices", out, b)
    return b.verdicts.select("cmd_id", "job_id", "accepted", "invoice_id", "total")


def set_invoice_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = billing.set_invoice_status(t.commands("set_invoice_paid_status"), t.users, t.jobs, t.invoices,
                                   t.technician_quotes, t.technician_payments)
    b = stored_batch(spark, "set_invoice_status", out, b)
    return b.verdicts.select("cmd_id", "invoice_id", "accepted", "status_after")


def settle_technician_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = billing.settle_technician_payments(t.commands("mark_technician_paid"), t.users, t.technician_payments)
    b = stored_batch(spark, "settle_technician_payments", out, b)
    return b["changed"]


def backfill_quoted_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    changed, jobs = billing.backfill_quoted_prices(t.jobs, t.job_costing)
    return stored(spark, "backfill_quoted_prices", out, {"jobs": jobs, "changed": changed})["changed"]


def backfill_invoice_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    _, jobs_after = billing.backfill_quoted_prices(t.jobs, t.job_costing)
    changed, invoices = billing.backfill_invoice_totals(t.invoices, jobs_after, t.job_costing)
    return stored(spark, "backfill_invoice_totals", out, {"invoices": invoices, "changed": changed})["changed"]


def apply_stock_moves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = stock.apply_stock_moves(t.commands("move_inventory"), t.users, t.inventory_items, t.jobs)
    b = stored_batch(spark, "apply_stock_moves", out, b)
    return b.verdicts.select("cmd_id", "item_id", "accepted", "balance_after")


def create_purchase_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = stock.create_purchase_orders(t.commands("create_purchase_order"), t.users, t.suppliers, t.inventory_items)
    b = stored_batch(spark, "create_purchase_orders", out, b)
    return b["purchase_orders"].select("order_id", "business_id", "order_number", "n_lines", "subtotal", "tax",
                                       "total", "status")


def receive_purchase_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = stock.receive_purchase_orders(t.commands("receive_purchase_order"), t.commands("create_purchase_order"),
                                      t.users, t.suppliers, t.inventory_items)
    return stored_batch(spark, "receive_purchase_orders", out, b)["received"]


def request_materials(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    result = stock.request_materials(t.commands("request_job_material"), t.users, t.jobs, t.inventory_items, t.material_requests)
    return stored(spark, "request_materials", out, {"material_requests": result})["material_requests"]


def review_material_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = stock.review_material_requests(t.commands("review_material_request"), t.commands("request_job_material"),
                                       t.users, t.inventory_items, t.material_requests, t.jobs)
    return stored_batch(spark, "review_material_requests", out, b)["reviewed"]


def open_job_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.open_job_list(t.users, t.jobs)


def material_request_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.material_request_list(t.users, t.material_requests, t.inventory_items, t.jobs)


def inventory_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.inventory_catalog(t.users, t.inventory_items)


def notify_material_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.notify_material_requests(t.users, t.material_requests, t.inventory_items)


def pending_approval_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Stage and NCR requests judged against the snapshot, with the log's approvals applied."""
    sreq = workflow.request_stage_approvals(t.commands("request_stage_approval"), t.users, t.jobs)
    s = workflow.approve_stages(t.commands("approve_stage_submission"), t.users, t.jobs,
                                sreq["job_stage_approval_requests"])
    nreq = workflow.request_ncrs(t.commands("request_ncr_approval"), t.users, t.jobs)
    n = workflow.approve_ncrs(t.commands("approve_ncr"), t.users, t.jobs, nreq["ncr_approval_requests"])
    return s["job_stage_approval_requests"], n["ncr_approval_requests"]


def notify_approvals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    s, n = pending_approval_requests(t)
    return feeds.notify_approvals(t.users, t.jobs, s, n)


def notify_payments_due(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.notify_payments_due(t.users, t.technician_payments)


def notify_job_deadlines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.notify_job_deadlines(t.users, t.jobs)


def role_notifications(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    s, n = pending_approval_requests(t)
    return feeds.role_notifications(t.users, t.jobs, t.material_requests, t.inventory_items,
                                    t.technician_payments, s, n)


def technician_earnings_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.technician_earnings_summary(t.technician_payments, t.users)


def receivables_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    return reports.receivables_by_tenant(Tables(spark, root).invoices)


def stock_shortfall_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.stock_shortfall_report(t.inventory_items, t.material_requests)


def command_log_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.command_log_profile(t.workshop_commands, t.users)


def busiest_stock_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.busiest_stock_items(t.workshop_commands, t.inventory_items)


def job_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.job_lead_time_quantiles(Tables(spark, root).jobs)


def daily_active_callers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.daily_active_callers(t.workshop_commands, t.users)


def rework_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    v = workflow.job_state_from_log(t.commands(*workflow.WORKFLOW_COMMANDS), t.users, t.jobs)
    reworked = v.filter((v["command"] == "approve_ncr") & v["accepted"]).select("job_id")
    return risk.rework_risk_scores(t.jobs, t.job_material_items, reworked)


def onboard_businesses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = stored_batch(spark, "onboard_businesses", out, staff.onboard_businesses(t.commands("register_business")))
    return b["registrations"]


def onboard_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = staff.onboard_members(t.commands("create_team_member"), t.users)
    b.outputs["users"] = t.users.unionByName(b["members"].withColumnRenamed("user_id", "id").drop("seq"), allowMissingColumns=True)
    return stored_batch(spark, "onboard_members", out, b)["members"].drop("created_at", "seq")


def deactivate_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = stored_batch(spark, "deactivate_members", out, staff.deactivate_members(t.commands("remove_team_member"), t.users, t.jobs))
    return b["cleared"]


def update_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = stored_batch(spark, "update_members", out, staff.update_members(t.commands("update_team_member"), t.users, t.jobs))
    return b["changed"]


def set_profile_photos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    b = staff.set_profile_photos(t.commands("set_my_profile_photo"), t.users)
    photos = b["photos"].select(F.col("user_id").alias("id"), F.col("profile_photo_path").alias("_path"))
    b.outputs["users"] = t.users.join(photos, "id", "left").withColumn("profile_photo_path", F.coalesce("_path", "profile_photo_path")).drop("_path")
    return stored_batch(spark, "set_profile_photos", out, b)["photos"]


def audit_events(t: Tables) -> DataFrame:
    """The audit log of the whole command log, each command kind judged as its own batch."""
    from steelyard.operators import audit
    flat = costing.create_jobs(t.commands("create_job"), t.users, t.customers, itemised=False)
    item = costing.create_jobs(t.commands("create_job_itemised"), t.users, t.customers, itemised=True)
    jobs_all = t.jobs.unionByName(flat["jobs"]).unionByName(item["jobs"])
    rec = costing.recost_jobs(t.commands("save_job_costing"), t.users, t.jobs, t.job_costing, t.job_material_items)
    adv = workflow.advance_jobs(t.commands("advance_job"), t.users, t.jobs)
    sreq = workflow.request_stage_approvals(t.commands("request_stage_approval"), t.users, t.jobs)
    st = workflow.approve_stages(t.commands("approve_stage_submission"), t.users, t.jobs,
                                 sreq["job_stage_approval_requests"])
    nreq = workflow.request_ncrs(t.commands("request_ncr_approval"), t.users, t.jobs)
    nc = workflow.approve_ncrs(t.commands("approve_ncr"), t.users, t.jobs, nreq["ncr_approval_requests"])
    ag = billing.agree_labour_quotes(t.commands("set_agreed_labour_quote"), t.users, t.jobs, t.technician_quotes,
                                     t.invoices, t.technician_payments)
    inv = billing.issue_invoices(t.commands("create_customer_invoice"), t.users, t.jobs, t.job_costing, t.invoices)
    ps = billing.set_invoice_status(t.commands("set_invoice_paid_status"), t.users, t.jobs, t.invoices,
                                    t.technician_quotes, t.technician_payments)
    se = billing.settle_technician_payments(t.commands("mark_technician_paid"), t.users, t.technician_payments)
    # Creation events come from the jobs themselves, created ones included.
    logs = [b["job_audit_log"] for b in (rec, adv, st, nc, ag, inv, ps, se)]
    return audit.job_audit_events(jobs_all, logs)


def job_audit_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    events = audit_events(Tables(spark, root, checkpoint_commands=True))
    return stored(spark, "job_audit_events", out, {"job_audit_log": events})["job_audit_log"].drop("details")


def visible_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root, checkpoint_commands=True)
    return access.visible_audit_trail(t.users, t.jobs, audit_events(t))


def visible_collaboration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    posts, requests = t.table("job_posts"), t.table("approval_requests")
    rows = {name: posts.filter(F.col("table_name") == name) for name in ("job_attachments", "job_messages")}
    rows |= {name: requests.filter(F.col("table_name") == name) for name in ("job_stage_approval_requests", "ncr_approval_requests")}
    return access.visible_collaboration(t.users, t.jobs, rows)


def job_media_scope(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    photos = t.table("storage_objects").filter(F.col("bucket_id") == "job-photos")
    return access.job_media_scope(t.users, t.jobs, photos.select(F.col("name").alias("object_name")))


def authorize_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.authorize_changes(t.table("row_changes"), t.users, t.jobs)


def _stream_out(spark: SparkSession, name: str) -> str:
    from steelyard.session import run_folder
    return run_folder(spark, name)


def ingest_command_stream(spark: SparkSession, root: str) -> DataFrame:
    from steelyard.streaming import jobs as streams
    return streams.ingest_command_stream(spark, root, _stream_out(spark, "ingest_command_stream"))


def stream_job_audit(spark: SparkSession, root: str) -> DataFrame:
    from steelyard.streaming import jobs as streams
    return streams.stream_job_audit(spark, root, _stream_out(spark, "stream_job_audit"))


def stream_stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    from steelyard.streaming import stock_ledger
    return stock_ledger.stream_stock_ledger(spark, root, _stream_out(spark, "stream_stock_ledger"))


def stream_job_state(spark: SparkSession, root: str) -> DataFrame:
    from steelyard.streaming import jobs as streams
    return streams.stream_job_state(spark, root, _stream_out(spark, "stream_job_state"))


def stream_payables(spark: SparkSession, root: str) -> DataFrame:
    from steelyard.streaming import jobs as streams
    return streams.stream_payables(spark, root, _stream_out(spark, "stream_payables"))


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    from steelyard.session import run_folder
    from steelyard.sources import conform
    return conform.conform_tables(spark, root, run_folder(spark, "conform_tables"))


def ingest_workshop_extracts(spark: SparkSession, root: str) -> DataFrame:
    from steelyard.session import run_folder
    from steelyard.sources import conform
    return conform.ingest_workshop_extracts(spark, root, run_folder(spark, "ingest_workshop_extracts"))


def overdue_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Overdue open jobs as of the date of the log's latest call (one scalar read back from an aggregate)."""
    t = Tables(spark, root)
    as_of = reports.log_date(t.workshop_commands).first()["as_of"]
    return reports.overdue_jobs(t.jobs, F.lit(as_of))


def technician_workload(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.technician_workload(t.users, t.jobs, t.material_requests, t.technician_payments)


def job_margins(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.job_margins(t.jobs, t.invoices, t.technician_payments, costing.price_jobs(t.job_costing, t.job_material_items))


def approval_backlog(spark: SparkSession, root: str) -> DataFrame:
    return reports.approval_backlog(Tables(spark, root).table("approval_requests"))


def rework_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.rework_breakdown(t.jobs, t.table("approval_requests"))


def work_in_progress_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.work_in_progress_daily(Tables(spark, root).jobs)


def production_tenant_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.production_tenant_audit(t.table("row_changes"), t.jobs, t.users, t.inventory_items)
