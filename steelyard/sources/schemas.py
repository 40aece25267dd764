"""Declared schemas of the workshop tables.

Money and material amounts are decimals: ``NUM`` for unconstrained numeric
inputs, ``MONEY2`` for stored two-place amounts and ``QTY3`` for stored
three-place quantities. Timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampType()
NUM = T.DecimalType(18, 6)
MARGIN = T.DecimalType(9, 4)
MONEY2 = T.DecimalType(14, 2)
QTY3 = T.DecimalType(14, 3)
WIDE = T.DecimalType(36, 12)
PRICE = T.DecimalType(18, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("id", S), ("business_id", S), ("full_name", S), ("role", S), ("email", S),
        ("phone", S), ("is_active", B), ("location", S), ("id_number", S),
        ("profile_photo_path", S), ("created_at", TS)),
    "customers": _struct(
        ("id", S), ("business_id", S), ("name", S), ("phone", S), ("created_at", TS)),
    "jobs": _struct(
        ("id", S), ("business_id", S), ("customer_id", S), ("technician_id", S),
        ("product_type", S), ("dimensions", S), ("finish", S),
        ("delivery_or_collection", S), ("deadline", D), ("quoted_price", NUM),
        ("status", S), ("current_stage", S), ("completed_at", TS), ("created_by", S),
        ("created_at", TS), ("quote_approved_by", S), ("quote_approved_at", TS),
        ("production_started_by", S), ("production_started_at", TS)),
    "job_costing": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("materials_cost", NUM),
        ("labor_cost", NUM), ("overhead_cost", NUM), ("margin_percent", MARGIN),
        ("created_at", TS), ("updated_at", TS)),
    "job_material_items": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("description", S),
        ("quantity", QTY3), ("unit_price", MONEY2), ("sort_order", I), ("created_at", TS)),
    "technician_quotes": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("technician_id", S),
        ("proposed_amount", NUM), ("agreed_amount", NUM), ("notes", S), ("status", S),
        ("created_at", TS), ("updated_at", TS)),
    "invoices": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("total", NUM), ("status", S),
        ("created_at", TS)),
    "technician_payments": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("technician_id", S),
        ("amount", MONEY2), ("status", S), ("paid_by", S), ("paid_at", TS),
        ("payment_reference", S), ("created_at", TS), ("updated_at", TS)),
    "inventory_items": _struct(
        ("id", S), ("business_id", S), ("name", S), ("size_grade", S), ("unit", S),
        ("qty_on_hand", NUM), ("created_at", TS)),
    "suppliers": _struct(
        ("id", S), ("business_id", S), ("name", S), ("contact_person", S), ("email", S),
        ("phone", S), ("address", S), ("tax_number", S), ("created_by", S),
        ("created_at", TS)),
    "material_requests": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("technician_id", S),
        ("inventory_item_id", S), ("qty", NUM), ("notes", S), ("status", S),
        ("reviewed_by", S), ("reviewed_at", TS), ("review_notes", S), ("created_at", TS)),
    "workshop_commands": _struct(
        ("cmd_id", S), ("seq", L), ("ts", TS), ("ingested_at", TS), ("actor_id", S),
        ("command", S), ("target_id", S), ("args", S)),
}

# Tables that commands create; they have no extract of their own.
DERIVED_SCHEMAS: dict[str, T.StructType] = {
    "businesses": _struct(("id", S), ("name", S), ("created_at", TS)),
    "job_stage_approval_requests": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("requested_by", S), ("stage", S),
        ("answers", S), ("notes", S), ("status", S), ("reviewed_by", S),
        ("reviewed_at", TS), ("created_at", TS)),
    "ncr_approval_requests": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("requested_by", S), ("category", S),
        ("stage_failed_at", S), ("root_cause", S), ("corrective_action", S),
        ("reopened_stage", S), ("status", S), ("reviewed_by", S), ("reviewed_at", TS),
        ("created_at", TS)),
    "stage_checklists": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("technician_id", S), ("stage", S),
        ("checklist_answers", S), ("result", S), ("notes", S), ("created_at", TS)),
    "ncrs": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("category", S),
        ("stage_failed_at", S), ("root_cause", S), ("corrective_action", S),
        ("reopened_at_stage", S), ("reopened_stage", S), ("status", S), ("created_at", TS)),
    "purchase_orders": _struct(
        ("id", S), ("business_id", S), ("supplier_id", S), ("order_number", S),
        ("order_date", D), ("expected_date", D), ("status", S), ("subtotal", WIDE),
        ("tax", NUM), ("total", WIDE), ("notes", S), ("created_by", S),
        ("received_by", S), ("received_at", TS), ("created_at", TS)),
    "purchase_order_items": _struct(
        ("id", S), ("purchase_order_id", S), ("inventory_item_id", S), ("description", S),
        ("quantity", NUM), ("unit_cost", NUM), ("line_total", WIDE), ("created_at", TS)),
    "inventory_moves": _struct(
        ("id", S), ("business_id", S), ("item_id", S), ("job_id", S), ("direction", S),
        ("qty", NUM), ("notes", S), ("created_by", S), ("created_at", TS)),
    "job_audit_log": _struct(
        ("id", S), ("business_id", S), ("job_id", S), ("actor_id", S), ("action", S),
        ("details", S), ("created_at", TS)),
}

# Column defaults used when an older extract lacks the column entirely.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"is_active": True},
    "jobs": {"status": "quoted"},
    "technician_quotes": {"status": "submitted"},
    "invoices": {"status": "unpaid"},
    "technician_payments": {"status": "pending"},
    "job_material_items": {"sort_order": 0},
    "material_requests": {"status": "pending"},
    "inventory_items": {"qty_on_hand": 0},
    "job_stage_approval_requests": {"status": "pending", "answers": "[]"},
    "ncr_approval_requests": {"status": "pending"},
    "purchase_orders": {"status": "ordered"},
}

ROLES = ("ops_manager", "operations_manager", "store_manager", "accountant", "technician")
MEMBER_ROLES = ("technician", "operations_manager", "store_manager", "accountant")
JOB_STATUSES = ("quoted", "approved", "in_production", "qc", "rework", "completed",
                "delivered", "cancelled")
# Production stages in order; "done" follows the four working stages.
STAGES = ("cutting", "welding", "finishing", "qc", "done")
WORKING_STAGES = ("cutting", "welding", "finishing", "qc")


def _texts(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, S) for n in names]


_CHANGED = _struct(*_texts("id", "business_id", "job_id", "created_by", "requested_by", "technician_id", "item_id"))

#: Posts and approval requests of jobs, the file catalogue and the feed of direct writes.
SCHEMAS |= {
    "job_posts": _struct(
        *_texts("id", "table_name", "business_id", "job_id", "user_id", "kind", "file_path", "file_name", "mime_type",
                "body"), ("created_at", TS)),
    "approval_requests": _struct(
        *_texts("id", "table_name", "business_id", "job_id", "requested_by", "stage", "status", "reviewed_by"),
        ("reviewed_at", TS), ("created_at", TS),
        *_texts("answers", "notes", "category", "root_cause", "corrective_action", "reopened_stage")),
    "storage_objects": _struct(*_texts("bucket_id", "name"), ("size_bytes", L), ("id", S), ("created_at", TS)),
    "row_changes": _struct(
        ("change_id", S), ("ts", TS), *_texts("actor_id", "table_name", "op"), ("before", _CHANGED), ("after", _CHANGED)),
}
