"""Runs: apply a slice of the command log to the snapshots and write the results.

Each run writes every changed table as a new snapshot folder, the
per-command verdicts (with rejection reasons) and a marker holding the last
applied seq. Run again with the same output folder, a run starts from its
own snapshots and applies only commands after the marker, so no effect is
repeated; a crashed run leaves no marker and is simply run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.functions.columns import blank_to_null, jtext, trim_spaces
from steelyard.operators import access, billing, costing, feeds, payables, quality, staff, stock, workflow
from steelyard.operators.commands import with_args
from steelyard.session import run_folder
from steelyard.sources.sinks import read_marker, saved, write_marker, write_table
from steelyard.sources.tables import Tables


class RunInputs:
    """Snapshots for a run: the previous run's output if there is one, else the extracts."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.out = spark, out.rstrip("/")
        self.base = Tables(spark, root, checkpoint_commands=True)
        marker = read_marker(spark, self.out)
        self.marker = marker
        self.previous = marker is not None
        self.since = marker.get("applied_seq") if marker else None
        self.gen = f"{self.out}/gen-{uuid.uuid4().hex}"

    def table(self, name: str) -> DataFrame:
        """The newest snapshot of a table: from the last run's generation folder, else the extract."""
        if self.previous and name in self.marker.get("sources", {}):
            return self.spark.read.parquet(f"{self.marker['sources'][name]}/{name}")
        return self.base.table(name)

    def earlier(self, name: str) -> DataFrame | None:
        """A table that only runs write, as the last one left it; None before the first."""
        return self.table(name) if self.previous and name in self.marker.get("sources", {}) else None

    def commands(self, *names: str) -> DataFrame:
        """Commands that no earlier run has seen: a higher seq, or a lower one that arrived since."""
        c = self.base.commands(*names)
        if self.since is None:
            return c
        late = F.col("ingested_at") > F.lit(self.marker.get("seen_until")).cast("timestamp")
        return c.filter((F.col("seq") > F.lit(self.since)) | F.coalesce(late, F.lit(False)))

    def seen_until(self) -> str | None:
        """Latest arrival among the commands this run can see."""
        return self.base.all_commands.agg(F.max("ingested_at").cast("string")).first()[0]


def _finish(inputs: RunInputs, tables: dict[str, DataFrame], verdicts: DataFrame | None,
            extra: dict[str, DataFrame] | None = None) -> None:
    """Write new snapshots, verdicts and the marker (last, so a crash leaves none)."""
    gen = inputs.gen
    for name, df in tables.items():
        write_table(df, f"{gen}/{name}")
    for name, df in (extra or {}).items():
        write_table(df, f"{gen}/{name}")
    applied = inputs.since
    if verdicts is not None:
        write_table(verdicts, f"{gen}/verdicts")
        top = inputs.spark.read.parquet(f"{gen}/verdicts").agg(F.max("seq")).first()[0]
        applied = max((s for s in (top, inputs.since) if s is not None), default=None)
    # Publish by writing a new marker that points at this generation (older ones stay).
    write_marker(inputs.spark, inputs.out, applied, gen, list(tables), inputs.marker, inputs.seen_until())


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or run_folder(spark, name)


# ---- costing --------------------------------------------------------------------

def costing_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job creation and recosting applied together in seq order."""
    inp = RunInputs(spark, root, _out(spark, "costing_run", out))
    users, customers, jobs = inp.table("users"), inp.table("customers"), inp.table("jobs")
    cost, lines = inp.table("job_costing"), inp.table("job_material_items")
    flat = costing.create_jobs(inp.commands("create_job"), users, customers, itemised=False, checkpoint=True)
    item = costing.create_jobs(inp.commands("create_job_itemised"), users, customers, itemised=True, checkpoint=True)
    created = flat["jobs"].unionByName(item["jobs"])
    born = (flat.verdicts.unionByName(item.verdicts).filter("accepted")
            .select(F.col("job_id"), F.col("seq").alias("_born")))
    jobs_all = jobs.unionByName(created)
    saves = inp.commands("save_job_costing")
    # A save may target a job created earlier in the log, but not one created later.
    born_t = born.withColumnRenamed("job_id", "target_id")
    early = saves.join(born_t, "target_id", "left").filter(F.col("_born").isNull() | (F.col("_born") < F.col("seq")))
    late = saves.join(early.select("cmd_id"), "cmd_id", "left_anti")
    rec = costing.recost_jobs(early.drop("_born"), users, jobs_all,
                              cost.unionByName(flat["job_costing"]).unionByName(item["job_costing"]),
                              lines.unionByName(item["job_material_items"]), checkpoint=True)
    late_v = late.select("cmd_id", "seq", "command", F.col("target_id").alias("job_id"),
                         F.lit("unknown_job").alias("reason"), F.lit(False).alias("accepted"),
                         F.lit(None).cast("decimal(18,2)").alias("selling_price"))
    creates_v = flat.verdicts.unionByName(item.verdicts).select(
        "cmd_id", "seq", "command", "job_id", "reason", "accepted", F.col("quoted_price").alias("selling_price"))
    verdicts = creates_v.unionByName(rec.verdicts.select(*creates_v.columns)).unionByName(late_v)
    audit = reduce(lambda a, b: a.unionByName(b), [flat["job_audit_log"], item["job_audit_log"], rec["job_audit_log"]])
    _finish(inp, {"jobs": rec["jobs"], "job_costing": rec["job_costing"],
                  "job_material_items": rec["job_material_items"]}, verdicts, {"job_audit_log": audit})
    return spark.read.parquet(f"{inp.gen}/verdicts").select(
        "cmd_id", "job_id", "accepted", "selling_price")


# ---- workflow -------------------------------------------------------------------

def workflow_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Production commands applied in seq order as one per-job fold."""
    inp = RunInputs(spark, root, _out(spark, "workflow_run", out))
    users, jobs = inp.table("users"), inp.table("jobs")
    cmds = inp.commands(*workflow.WORKFLOW_COMMANDS)
    prior_s = prior_n = None
    if inp.since is not None:
        prior_s = inp.table("job_stage_approval_requests")
        prior_n = inp.table("ncr_approval_requests")
    v = workflow.job_state_from_log(cmds, users, jobs, prior_s, prior_n)
    v = v.checkpoint(eager=True)
    b = workflow.workflow_outputs(v, cmds, users, jobs)
    jobs_out = b["jobs"]
    tables = {"jobs": jobs_out.drop("n_accepted"),
              "job_stage_approval_requests": b["job_stage_approval_requests"],
              "ncr_approval_requests": b["ncr_approval_requests"]}
    if prior_s is not None:
        tables["job_stage_approval_requests"] = _merge_requests(prior_s, b["job_stage_approval_requests"], v)
        tables["ncr_approval_requests"] = _merge_requests(prior_n, b["ncr_approval_requests"], v)
    _finish(inp, tables, v, {"stage_checklists": b["stage_checklists"], "ncrs": b["ncrs"],
                             "job_audit_log": b["job_audit_log"],
                             "job_progress": jobs_out.select(F.col("id").alias("job_id"), "n_accepted")})
    gen = f"{inp.gen}"
    return (spark.read.parquet(f"{inp.gen}/jobs").select(F.col("id").alias("job_id"), "status",
                                                                   "current_stage", "completed_at")
            .join(spark.read.parquet(f"{gen}/job_progress"), "job_id", "left")
            .withColumn("n_accepted", F.coalesce("n_accepted", F.lit(0))))


def _merge_requests(prior: DataFrame, new: DataFrame, verdicts: DataFrame) -> DataFrame:
    approved = (verdicts.filter(F.col("accepted") & F.col("command").isin("approve_stage_submission", "approve_ncr"))
                .select(F.col("request_id").alias("id")).withColumn("_ok", F.lit(True)))
    p = (prior.join(approved, "id", "left")
         .withColumn("status", F.when(F.col("_ok"), F.lit("approved")).otherwise(F.col("status"))).drop("_ok"))
    return p.unionByName(new, allowMissingColumns=True)


# ---- billing --------------------------------------------------------------------

def billing_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labour, invoice and settlement commands applied as one per-job fold."""
    inp = RunInputs(spark, root, _out(spark, "billing_run", out))
    users, jobs, cost = inp.table("users"), inp.table("jobs"), inp.table("job_costing")
    quotes, invoices, pays = inp.table("technician_quotes"), inp.table("invoices"), inp.table("technician_payments")
    b = billing.billing_fold(inp.commands(*billing.BILLING_COMMANDS), users, jobs, cost, quotes, invoices, pays)
    state = b["state"].checkpoint(eager=True)
    verdicts = b.verdicts.select("cmd_id", "seq", "command", "job_id", "accepted", "reason", "ref_id")
    tables = billing.billing_tables(state, verdicts, jobs, quotes, invoices, pays)
    _finish(inp, tables, verdicts)
    return spark.read.parquet(f"{inp.gen}/technician_payments").select(
        "job_id", "technician_id", "amount", "status", "paid_by")


# ---- purchasing and stock --------------------------------------------------------

def _calls(cmds: DataFrame) -> DataFrame:
    """Who called a command and when, the job it names, and its notes (trimmed, empty as NULL)."""
    text = lambda key: jtext(F.col("v"), key)
    return with_args(cmds).select("cmd_id", "actor_id", "ts", text("job_id").alias("job_id"), blank_to_null(trim_spaces(text("notes"))).alias("call_notes"))


def purchasing_stock_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders, receipts, moves, material requests and reviews applied in seq order."""
    inp = RunInputs(spark, root, _out(spark, "purchasing_stock_run", out))
    users, jobs, items = inp.table("users"), inp.table("jobs"), inp.table("inventory_items")
    suppliers, requests = inp.table("suppliers"), inp.table("material_requests")
    old_orders, old_lines = inp.earlier("purchase_orders"), inp.earlier("purchase_order_items")
    po = stock.create_purchase_orders(inp.commands("create_purchase_order"), users, suppliers, items, old_orders)
    orders = po["purchase_orders"].withColumn("received_by", F.lit(None).cast("string")).withColumn("received_at", F.lit(None).cast("timestamp"))
    lines = po["purchase_order_items"]
    if old_orders is not None:
        orders, lines = old_orders.unionByName(orders), old_lines.unionByName(lines)
    rec = stock.judge_receipts(inp.commands("receive_purchase_order"), users, orders)
    ok_rec = rec.filter(F.col("reason").isNull()).select(F.col("target_id").alias("purchase_order_id"), "seq",
                                                         F.col("cmd_id").alias("_rcmd"), "ts", "actor_id")
    receipt_lines = (lines.join(ok_rec, "purchase_order_id")
                     .join(stock._items(items), F.col("inventory_item_id") == F.col("item_id"), "left")
                     .select(F.lit("receipt_line").alias("kind"), "item_id",
                             "seq", F.concat_ws(":", "_rcmd", "id").alias("cmd_id"), "ts", "actor_id",
                             F.lit(None).cast("string").alias("static_reason"),
                             F.lit("in").alias("direction"), F.col("quantity").alias("qty"), "i_exists",
                             "i_balance", "i_bid"))
    req_cmds = inp.commands("request_job_material")
    index = stock.request_index(requests, req_cmds)
    events = [stock.move_events(inp.commands("move_inventory"), users, items, jobs), receipt_lines,
              stock.request_events(req_cmds, users, jobs, items),
              stock.snapshot_request_events(requests, items),
              stock.review_events(inp.commands("review_material_request"), users, items, jobs, index)]
    ev = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [stock._events(e) for e in events])
    folded = stock.stock_fold(ev).checkpoint(eager=True)
    moved = folded.filter(F.col("accepted") & F.col("moved").isNotNull())
    closing = (folded.filter(F.col("item_id").isNotNull() & F.col("balance_after").isNotNull()
                             & (F.col("kind") != "snapshot_request"))
               .groupBy("item_id").agg(F.max_by("balance_after", F.struct("seq", "cmd_id")).alias("_close")))
    n_moves = moved.groupBy("item_id").agg(F.count("*").alias("n_moves"))
    items_out = (items.join(closing.withColumnRenamed("item_id", "id"), "id", "left")
                 .withColumn("qty_on_hand", F.coalesce("_close", "qty_on_hand")).drop("_close"))
    new_requests = (folded.filter((F.col("kind") == "request") & F.col("accepted")).select("cmd_id")
                    .join(stock.request_events(req_cmds, users, jobs, items), "cmd_id")
                    .select(F.col("cmd_id").alias("id"), F.col("a_bid").alias("business_id"),
                            F.col("target_id").alias("job_id"), F.col("actor_id").alias("technician_id"),
                            F.col("item_id").alias("inventory_item_id"), F.col("qty").cast("decimal(18,6)").alias("qty"),
                            "notes", F.lit("pending").alias("status"), F.lit(None).cast("string").alias("reviewed_by"),
                            F.lit(None).cast("timestamp").alias("reviewed_at"),
                            F.lit(None).cast("string").alias("review_notes"), F.col("ts").alias("created_at")))
    reviews = (folded.filter((F.col("kind") == "review") & F.col("accepted"))
               .join(_calls(inp.commands("review_material_request")), "cmd_id")
               .groupBy("request_id").agg(F.max_by(F.struct("request_status", "actor_id", "ts", "call_notes"), F.struct("seq", "cmd_id")).alias("l")))
    all_req = requests.unionByName(new_requests)
    stamps = {"status": "request_status", "reviewed_by": "actor_id", "reviewed_at": "ts", "review_notes": "call_notes"}
    req_out = all_req.join(reviews.withColumnRenamed("request_id", "id"), "id", "left").select(
        *[F.when(F.col("l").isNotNull(), F.col(f"l.{stamps[c]}")).otherwise(F.col(c)).alias(c) if c in stamps else F.col(c) for c in all_req.columns])
    verdicts = folded.filter(F.col("kind") != "snapshot_request").select(
        "cmd_id", "seq", "kind", "item_id", "accepted", "reason", "balance_after")
    receipts_v = rec.select("cmd_id", "seq", F.lit("receipt").alias("kind"), F.lit(None).cast("string").alias("item_id"),
                            F.col("reason").isNull().alias("accepted"), "reason",
                            F.lit(None).cast("decimal(18,6)").alias("balance_after"))
    orders_v = po.verdicts.select("cmd_id", "seq", F.lit("order").alias("kind"), F.lit(None).cast("string").alias("item_id"),
                                  "accepted", "reason", F.lit(None).cast("decimal(18,6)").alias("balance_after"))
    received = ok_rec.groupBy("purchase_order_id").agg(F.min_by(F.struct("actor_id", "ts"), "seq").alias("r"))
    orders_out = (orders.join(received.withColumnRenamed("purchase_order_id", "order_id"), "order_id", "left")
                  .withColumn("status", F.when(F.col("r").isNotNull(), F.lit("received")).otherwise(F.col("status")))
                  .withColumn("received_by", F.coalesce("r.actor_id", "received_by"))
                  .withColumn("received_at", F.coalesce("r.ts", "received_at")).drop("r").select(*orders.columns))
    moves_called = _calls(inp.commands("move_inventory")).select("cmd_id", "actor_id", "ts", "job_id", F.col("call_notes").alias("notes"))
    receipts_called = (lines.join(ok_rec, "purchase_order_id")
                       .join(orders.select(F.col("order_id").alias("purchase_order_id"), "order_number"), "purchase_order_id")
                       .select(F.concat_ws(":", "_rcmd", "id").alias("cmd_id"), "actor_id", "ts", F.lit(None).cast("string").alias("job_id"),
                               F.concat(F.lit("Purchase order "), F.col("order_number")).alias("notes")))
    reviews_called = (moved.filter("kind = 'review'").select("cmd_id", "request_id")
                      .join(_calls(inp.commands("review_material_request")).drop("job_id", "call_notes"), "cmd_id")
                      .join(all_req.select(F.col("id").alias("request_id"), "job_id"), "request_id")
                      .select("cmd_id", "actor_id", "ts", "job_id", F.concat(F.lit("Approved technician request "), F.substring("request_id", 1, 8)).alias("notes")))
    moves = (moved.join(moves_called.unionByName(receipts_called).unionByName(reviews_called), "cmd_id")
             .join(items.select(F.col("id").alias("item_id"), "business_id"), "item_id", "left")
             .select(F.col("cmd_id").alias("id"), "business_id", "item_id", "job_id", "direction", F.col("moved").alias("qty"), "notes",
                     F.col("actor_id").alias("created_by"), F.col("ts").alias("created_at"), "kind", "seq"))
    _finish(inp, {"inventory_items": items_out, "material_requests": req_out, "purchase_orders": orders_out, "purchase_order_items": lines},
            verdicts.unionByName(receipts_v).unionByName(orders_v), {"inventory_moves": moves})
    return (spark.read.parquet(f"{inp.gen}/inventory_items").select(F.col("id").alias("item_id"), "qty_on_hand")
            .join(spark.read.parquet(f"{inp.gen}/inventory_moves").groupBy("item_id")
                  .agg(F.count("*").alias("n_moves")), "item_id", "left")
            .withColumn("n_moves", F.coalesce("n_moves", F.lit(0))))


# ---- staff ----------------------------------------------------------------------

def staff_roster_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Registrations, new members, edits, removals and profile photos applied in order."""
    inp = RunInputs(spark, root, _out(spark, "staff_roster_run", out))
    users, jobs = inp.table("users"), inp.table("jobs")
    reg = staff.onboard_businesses(inp.commands("register_business"))
    owners = reg["users"]
    owner_seq = reg["owners_with_seq"].select("id", "seq")
    roster = staff.change_roster(inp.commands("create_team_member"), inp.commands("update_team_member"), users.unionByName(owners), jobs, owner_seq)
    born = owner_seq.unionByName(roster["born"])
    rem = staff.deactivate_members(inp.commands("remove_team_member"), saved(roster["users"], "roster"), saved(roster["jobs"], "roster_jobs"), born)
    ph = staff.set_profile_photos(inp.commands("set_my_profile_photo"), rem["users"], born)
    users_out = (rem["users"].join(ph["photos"].select(F.col("user_id").alias("id"), F.col("profile_photo_path").alias("_p")),
                                   "id", "left")
                 .withColumn("profile_photo_path", F.coalesce("_p", "profile_photo_path")).drop("_p"))
    verdicts = reduce(lambda a, b: a.unionByName(b), [
        x.verdicts.select("cmd_id", "seq", "command", "reason", "accepted") for x in (reg, roster, rem, ph)])
    _finish(inp, {"users": users_out, "jobs": rem["jobs"]}, verdicts, {"businesses": reg["businesses"]})
    u = spark.read.parquet(f"{inp.gen}/users")
    j = spark.read.parquet(f"{inp.gen}/jobs")
    n = j.filter(F.col("technician_id").isNotNull()).groupBy(F.col("technician_id").alias("id")).agg(
        F.count("*").alias("n_jobs"))
    return (u.join(n, "id", "left").select("id", "business_id", "role", "is_active", "id_number",
                                           F.coalesce("n_jobs", F.lit(0)).alias("n_jobs")))


# ---- repairs, integrity, feeds and extracts ---------------------------------------

def repair_backfill_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quoted prices, then invoice totals, then payables; idempotent on its own output."""
    inp = RunInputs(spark, root, _out(spark, "repair_backfill_run", out))
    jobs, cost, inv = inp.table("jobs"), inp.table("job_costing"), inp.table("invoices")
    q_changed, jobs2 = billing.backfill_quoted_prices(jobs, cost)
    i_changed, inv2 = billing.backfill_invoice_totals(inv, jobs2, cost)
    pays = inp.table("technician_payments")
    synced = payables.sync_payments(payables.payable_jobs(jobs2, inv2, inp.table("technician_quotes")), pays)
    changes = reduce(lambda a, b: a.unionByName(b), [
        q_changed.select(F.lit("jobs").alias("table_name"), F.col("job_id").alias("row_id"),
                         F.col("quoted_price").cast("decimal(18,6)").alias("new_amount")),
        i_changed.select(F.lit("invoices").alias("table_name"), F.col("invoice_id").alias("row_id"),
                         F.col("total").cast("decimal(18,6)").alias("new_amount")),
        synced.filter("changed").select(F.lit("technician_payments").alias("table_name"), F.col("job_id").alias("row_id"),
                                        F.col("amount").cast("decimal(18,6)").alias("new_amount"))])
    tables = {"jobs": jobs2, "invoices": inv2,
              "technician_payments": synced.drop("is_new", "changed").select(*payables.PAYMENT_COLUMNS)}
    gen = f"{inp.gen}"
    _finish(inp, tables, None, {"changes": changes})
    return spark.read.parquet(f"{gen}/changes")


def integrity_report_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every integrity check in one report; n_rules counts the checks reporting a row."""
    out = _out(spark, "integrity_report_run", out)
    t = Tables(spark, root)
    snaps = {n: t.table(n) for n in quality.UNIQUE_KEYS}
    checks = {
        "constraint_violations": quality.constraint_violations(snaps).select("table_name", "row_id",
                                                                             F.col("rule").alias("detail")),
        "duplicate_keys": _rows_with_clashing_keys(snaps),
        "duplicate_staff_ids": quality.duplicate_staff_ids(snaps["users"]).select(
            F.lit("users").alias("table_name"), F.col("user_id").alias("row_id"), F.col("id_key").alias("detail")),
        "orphan_references": quality.orphan_references(snaps).select("table_name", "row_id",
                                                                     F.col("column_name").alias("detail")),
        "tenant_reference_audit": quality.tenant_reference_audit(
            snaps["jobs"], snaps["customers"], snaps["users"],
            {"job_costing": snaps["job_costing"], "invoices": snaps["invoices"]}).select(
            "table_name", "row_id", F.col("rule").alias("detail")),
        "supplier_completeness": quality.supplier_completeness(snaps["suppliers"]).select(
            F.lit("suppliers").alias("table_name"), F.col("id").alias("row_id"),
            F.array_join("missing", ",").alias("detail")),
    }
    full = reduce(lambda a, b: a.unionByName(b), [df.withColumn("check", F.lit(n)) for n, df in checks.items()])
    write_table(full, f"{out}/report")
    rep = spark.read.parquet(f"{out}/report")
    rep.groupBy("table_name", "check").count().write.parquet(f"{out}/per_table")
    return rep.groupBy("table_name", "row_id").agg(F.count_distinct("check").cast("int").alias("n_rules"))


def _rows_with_clashing_keys(snaps: dict[str, DataFrame]) -> DataFrame:
    """Rows holding a clashing key value, per table and key column."""
    clashes = quality.duplicate_keys(snaps)
    out = []
    for name, keys in quality.UNIQUE_KEYS.items():
        for key in keys:
            c = clashes.filter((F.col("table_name") == name) & (F.col("key_name") == key)).select("key_value")
            out.append(snaps[name].select(F.col("id").alias("row_id"), F.col(key).cast("string").alias("key_value"))
                       .join(c, "key_value", "left_semi")
                       .select(F.lit(name).alias("table_name"), "row_id", F.lit(key).alias("detail")))
    return reduce(lambda a, b: a.unionByName(b), out)


def notification_feed_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every user's feed in one job, written partitioned by tenant."""
    from steelyard.plans.batch import pending_approval_requests
    out = _out(spark, "notification_feed_run", out)
    t = Tables(spark, root, checkpoint_commands=True)
    s, n = pending_approval_requests(t)
    feed = feeds.role_notifications(t.users, t.jobs, t.material_requests, t.inventory_items, t.technician_payments, s, n)
    tenants = t.users.select(F.col("id").alias("viewer_id"), F.col("business_id").alias("tenant"))
    write_table(feed.join(tenants, "viewer_id", "left"), f"{out}/feed", ["tenant"])
    return spark.read.parquet(f"{out}/feed").select(*feeds.FEED_COLUMNS)


def role_extract_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many rows of each table every user may read, written per role and table."""
    out = _out(spark, "role_extract_run", out)
    t = Tables(spark, root)
    names = ("jobs", "job_costing", "job_material_items", "invoices", "technician_quotes", "technician_payments",
             "inventory_items", "suppliers", "customers", "material_requests")
    # Counted by aggregation per tenant and per named user; no (viewer, row) pairs are built.
    counts = access.visible_row_counts(t.users, t.jobs, {n: t.table(n) for n in names})
    roles = t.users.select(F.col("id").alias("viewer_id"), "role")
    write_table(counts.join(roles, "viewer_id", "left"), f"{out}/extract", ["role", "table_name"])
    return spark.read.parquet(f"{out}/extract").select("viewer_id", "table_name", "rows_visible")
