"""Jobs that change tables leave them, with their verdicts, in the folder they are given."""

import pytest

from steelyard.plans import batch

TABLES = {
    "technician_payables": ["technician_payments"],
    "keyed_upsert": ["job_costing"],
    "cascade_delete": ["jobs", "job_costing", "deleted"],
    "create_jobs_flat": ["verdicts", "jobs", "job_costing", "job_audit_log"],
    "create_jobs_itemised": ["verdicts", "jobs", "job_costing", "job_material_items", "job_audit_log"],
    "recost_jobs": ["verdicts", "jobs", "job_costing", "job_material_items", "job_audit_log"],
    "advance_jobs": ["verdicts", "jobs", "job_audit_log"],
    "request_stage_approvals": ["verdicts", "job_stage_approval_requests"],
    "approve_stages": ["verdicts", "stage_checklists", "job_stage_approval_requests", "job_audit_log", "technician_payments"],
    "request_ncrs": ["verdicts", "ncr_approval_requests"],
    "approve_ncrs": ["verdicts", "ncrs", "ncr_approval_requests", "job_audit_log"],
    "submit_labour_quotes": ["verdicts", "technician_quotes"],
    "agree_labour_quotes": ["verdicts", "technician_quotes", "technician_payments", "job_audit_log"],
    "issue_invoices": ["verdicts", "invoices", "jobs", "job_audit_log"],
    "set_invoice_status": ["verdicts", "invoices", "technician_payments", "job_audit_log"],
    "settle_technician_payments": ["verdicts", "technician_payments", "job_audit_log"],
    "backfill_quoted_prices": ["jobs"],
    "backfill_invoice_totals": ["invoices"],
    "create_purchase_orders": ["verdicts", "purchase_orders", "purchase_order_items"],
    "apply_stock_moves": ["verdicts", "inventory_items", "inventory_moves"],
    "request_materials": ["material_requests"],
    "receive_purchase_orders": ["verdicts", "purchase_orders", "inventory_items", "inventory_moves"],
    "review_material_requests": ["verdicts", "material_requests", "inventory_items", "inventory_moves"],
    "onboard_businesses": ["verdicts", "businesses", "users"],
    "onboard_members": ["verdicts", "users"],
    "deactivate_members": ["verdicts", "users", "jobs"],
    "update_members": ["verdicts", "users", "jobs"],
    "set_profile_photos": ["verdicts", "users"],
    "job_audit_events": ["job_audit_log"],
}
#: Tables that a job writes whole, so no row of the opening snapshot may be missing.
WHOLE = {"advance_jobs": "jobs", "backfill_quoted_prices": "jobs", "apply_stock_moves": "inventory_items", "approve_ncrs": "jobs",
         "approve_stages": "jobs", "receive_purchase_orders": "inventory_items", "review_material_requests": "material_requests", "deactivate_members": "users",
         "set_profile_photos": "users"}


@pytest.mark.parametrize("name", TABLES)
def test_job_writes_its_tables(spark, small_dir, scratch, name):
    result = getattr(batch, name)(spark, small_dir, f"{scratch}/out")
    assert result.columns
    for table in TABLES[name]:
        assert spark.read.parquet(f"{scratch}/out/{table}").columns
    if name in WHOLE:
        ids = lambda folder: {r["id"] for r in spark.read.parquet(folder).select("id").collect()}
        assert ids(f"{small_dir}/{WHOLE[name]}.parquet") <= ids(f"{scratch}/out/{WHOLE[name]}")
