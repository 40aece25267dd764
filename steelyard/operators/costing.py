"""Job costing and quotations.

Material lists arrive as JSON inside command arguments. They are validated
and priced with higher-order functions in the same projection as the
command, so no shuffle is needed per line; lines are exploded only once a
list is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steelyard.functions.columns import (clamp0, jfield, jkind, jnumber, jnumber_ok, jpresent,
                                         jtext, selling_price, trim_spaces)
from steelyard.functions.ids import derived_id
from steelyard.operators.commands import (Batch, can_manage, first_failure, with_actor, with_args,
                                          with_job)
from steelyard.sources.schemas import MARGIN as T_MARGIN
from steelyard.sources.schemas import MONEY2, NUM, PRICE, QTY3
from steelyard.sources.sinks import saved
from steelyard.sources.tables import latest_per

COST_ARGS = ("materials", "labor", "overhead", "margin")
LIST_TOTAL = "decimal(18,2)"


def material_list(v: Column) -> Column:
    """Judge and price the ``items`` list of a command's arguments.

    Returns struct(state, lines, list_total): state is ``none`` (absent or
    JSON null), ``empty``, ``list`` or ``invalid``. Each line has
    sort_order, description, quantity (3 places), unit_price (2 places) and
    line_total; list_total sums the unrounded line products, each rounded.
    """
    kind = jkind(v, "items")
    arr = jfield(v, "items").try_cast("array<variant>")

    def line(x, i):
        q = jnumber(x, "quantity")
        p = jnumber(x, "unit_price")
        desc = trim_spaces(F.coalesce(jtext(x, "description"), F.lit("")))
        q3 = F.round(q, 3).try_cast(QTY3)
        p2 = F.round(p, 2).try_cast(MONEY2)
        line_total = F.round(q3 * p2, 2).try_cast(MONEY2)
        raw_total = F.round(q * p, 2).try_cast("decimal(20,2)")
        ok = F.coalesce(q.isNotNull() & p.isNotNull() & (desc != F.lit("")) & (q > 0)
                        & (q3 > 0) & (p >= 0) & line_total.isNotNull() & raw_total.isNotNull(), F.lit(False))
        return F.struct(i.cast("int").alias("sort_order"), desc.alias("description"),
                        q3.alias("quantity"), p2.alias("unit_price"),
                        line_total.alias("line_total"),
                        raw_total.alias("raw_total"), ok.alias("ok"))

    lines = F.transform(arr, line)
    all_ok = F.forall(lines, lambda x: x["ok"])
    total = F.aggregate(lines, F.lit(0).cast("decimal(30,2)"),
                        lambda acc, x: (acc + x["raw_total"]).cast("decimal(30,2)"))
    state = (F.when(kind.isNull() | (kind == F.lit("VOID")), F.lit("none"))
             .when(arr.isNull(), F.lit("invalid"))
             .when(F.size(arr) == 0, F.lit("empty"))
             .when(all_ok, F.lit("list"))
             .otherwise(F.lit("invalid")))
    clean = F.transform(lines, lambda x: F.struct(
        x["sort_order"].alias("sort_order"), x["description"].alias("description"),
        x["quantity"].alias("quantity"), x["unit_price"].alias("unit_price"),
        x["line_total"].alias("line_total")))
    return F.struct(state.alias("state"),
                    F.when(state == "list", clean).alias("lines"),
                    F.when(state == "list", F.round(total, 2).try_cast(LIST_TOTAL)).alias("list_total"))


def explode_material_items(cmds: DataFrame) -> DataFrame:
    """One row per line of each accepted material list."""
    c = with_args(cmds).select("cmd_id", material_list(F.col("v")).alias("m"))
    return (c.filter(F.col("m.state") == "list")
            .select("cmd_id", F.col("m.list_total").alias("list_total"),
                    F.explode("m.lines").alias("l"))
            .select("cmd_id", "l.sort_order", "l.description", "l.quantity", "l.unit_price",
                    "l.line_total", "list_total"))


def stored_line_totals(lines: DataFrame) -> DataFrame:
    """Per (job_id, business_id): the sum of round(quantity * unit_price, 2) over distinct lines."""
    return (lines.distinct()
            .groupBy("job_id", "business_id")
            .agg(F.sum(F.round(F.col("quantity") * F.col("unit_price"), 2)).cast(PRICE).alias("_lines")))


def price_jobs(costing: DataFrame, lines: DataFrame) -> DataFrame:
    """Price every costed job from its current costing row and its material lines."""
    c = latest_per(costing.dropDuplicates(), "job_id")
    j = c.join(stored_line_totals(lines), ["job_id", "business_id"], "left")
    materials = F.coalesce(F.col("_lines").cast(NUM), clamp0(F.col("materials_cost")))
    total = materials + clamp0(F.col("labor_cost")) + clamp0(F.col("overhead_cost"))
    return j.select(
        "job_id", "business_id", materials.cast(PRICE).alias("materials"),
        total.cast(PRICE).alias("total_cost"),
        selling_price(materials, F.col("labor_cost"), F.col("overhead_cost"),
                      F.col("margin_percent")).alias("selling_price"))


def costing_selling_price(costing: DataFrame) -> DataFrame:
    """(job_id, selling_price) from the current costing row alone, ignoring material lines."""
    c = latest_per(costing.dropDuplicates(), "job_id")
    return c.select("job_id", selling_price(F.col("materials_cost"), F.col("labor_cost"),
                                            F.col("overhead_cost"), F.col("margin_percent"))
                    .alias("selling_price"))


def _cost_args(v: Column) -> list[Column]:
    return [jnumber(v, "materials").alias("materials"), jnumber(v, "labor").alias("labor"),
            jnumber(v, "overhead").alias("overhead"),
            jnumber(v, "margin", T_MARGIN).alias("margin")]


def _numbers_ok(v: Column) -> Column:
    return (jnumber_ok(v, "materials") & jnumber_ok(v, "labor") & jnumber_ok(v, "overhead")
            & jnumber_ok(v, "margin", T_MARGIN))


def _create(cmds: DataFrame, users: DataFrame, customers: DataFrame, itemised: bool) -> DataFrame:
    """Judge job-creation commands independently against the snapshots."""
    c = with_actor(with_args(cmds), users)
    c = c.select("*", jtext(F.col("v"), "customer_id").alias("customer_id"),
                 jtext(F.col("v"), "technician_id").alias("technician_id"))
    cu = customers.select(F.col("id").alias("customer_id"), F.col("business_id").alias("_c_bid"))
    c = c.join(cu, "customer_id", "left")
    tu = users.select(F.col("id").alias("technician_id"), F.col("business_id").alias("_t_bid"),
                      F.col("role").alias("_t_role"),
                      F.coalesce(F.col("is_active"), F.lit(True)).alias("_t_active"))
    c = c.join(tu, "technician_id", "left")
    v = F.col("v")
    product = trim_spaces(jtext(v, "product_type"))
    dims = trim_spaces(jtext(v, "dimensions"))
    finish = trim_spaces(jtext(v, "finish"))
    fields_ok = ((product != "") & (dims != "") & (finish != "") & jpresent(v, "deadline"))
    guards = [("unknown_actor", F.col("a_known"))]
    if itemised:
        guards.append(("inactive_actor", F.col("a_active")))
    guards += [
        ("not_manager", F.col("a_role").isin("ops_manager", "operations_manager")),
        ("customer_not_in_tenant", F.col("_c_bid") == F.col("a_bid")),
        ("technician_not_in_tenant", (F.col("_t_bid") == F.col("a_bid")) & (F.col("_t_role") == "technician")),
    ]
    if itemised:
        guards.append(("inactive_technician", F.col("_t_active")))
    guards += [("missing_fields", fields_ok), ("bad_number", _numbers_ok(v))]
    m = material_list(v) if itemised else F.lit(None).cast("struct<state:string,lines:array<struct<sort_order:int,description:string,quantity:decimal(14,3),unit_price:decimal(14,2),line_total:decimal(14,2)>>,list_total:decimal(18,2)>")
    c = c.withColumn("m", m)
    if itemised:
        guards.append(("invalid_items", F.col("m.state") != "invalid"))
    reason = first_failure(*guards)
    materials = F.coalesce(F.col("m.list_total").cast(NUM), clamp0(jnumber(v, "materials")))
    price = selling_price(materials, jnumber(v, "labor"), jnumber(v, "overhead"),
                          jnumber(v, "margin", T_MARGIN))
    return c.select(
        "cmd_id", "seq", "ts", "actor_id", "command", "v", "m", reason.alias("reason"),
        F.col("a_bid").alias("business_id"), "customer_id", "technician_id",
        product.alias("product_type"), dims.alias("dimensions"), finish.alias("finish"),
        trim_spaces(jtext(v, "delivery_or_collection")).alias("delivery_or_collection"),
        jtext(v, "deadline").try_cast("date").alias("deadline"),
        clamp0(materials).alias("c_materials"), clamp0(jnumber(v, "labor")).alias("c_labor"),
        clamp0(jnumber(v, "overhead")).alias("c_overhead"),
        clamp0(jnumber(v, "margin", T_MARGIN)).cast(T_MARGIN).alias("c_margin"),
        price.alias("price"))


def _job_rows(judged: DataFrame) -> DataFrame:
    ok = judged.filter(F.col("reason").isNull())
    return ok.select(
        F.col("cmd_id").alias("id"), "business_id", "customer_id", "technician_id", "product_type",
        "dimensions", "finish", "delivery_or_collection", "deadline",
        F.col("price").cast(NUM).alias("quoted_price"), F.lit("quoted").alias("status"),
        F.lit(None).cast("string").alias("current_stage"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.col("actor_id").alias("created_by"),
        F.col("ts").alias("created_at"), F.lit(None).cast("string").alias("quote_approved_by"),
        F.lit(None).cast("timestamp").alias("quote_approved_at"),
        F.lit(None).cast("string").alias("production_started_by"),
        F.lit(None).cast("timestamp").alias("production_started_at"))


def _costing_rows(judged: DataFrame, job_col: str = "cmd_id") -> DataFrame:
    ok = judged.filter(F.col("reason").isNull())
    return ok.select(
        derived_id("costing", F.col(job_col), F.col("cmd_id")).alias("id"), "business_id",
        F.col(job_col).alias("job_id"), F.col("c_materials").cast(NUM).alias("materials_cost"),
        F.col("c_labor").cast(NUM).alias("labor_cost"), F.col("c_overhead").cast(NUM).alias("overhead_cost"),
        F.col("c_margin").alias("margin_percent"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))


def _line_rows(judged: DataFrame, job_col: str = "cmd_id") -> DataFrame:
    ok = judged.filter(F.col("reason").isNull() & (F.col("m.state") == "list"))
    return (ok.select("cmd_id", "business_id", F.col(job_col).alias("job_id"), "ts",
                      F.explode("m.lines").alias("l"))
            .select(derived_id("line", F.col("cmd_id"), F.col("l.sort_order").cast("string")).alias("id"),
                    "business_id", "job_id", F.col("l.description").alias("description"),
                    F.col("l.quantity").alias("quantity"), F.col("l.unit_price").alias("unit_price"),
                    F.col("l.sort_order").alias("sort_order"), F.col("ts").alias("created_at")))


def _audit(judged: DataFrame, action: str, job_col: str, details: Column | None = None) -> DataFrame:
    ok = judged.filter(F.col("reason").isNull())
    return ok.select(F.col("cmd_id").alias("id"), "business_id", F.col(job_col).alias("job_id"),
                     "actor_id", F.lit(action).alias("action"),
                     (details if details is not None else F.lit("{}")).alias("details"),
                     F.col("ts").alias("created_at"))


def create_jobs(cmds: DataFrame, users: DataFrame, customers: DataFrame, itemised: bool,
                checkpoint: bool = False) -> Batch:
    """Judge create_job (flat) or create_job_itemised commands and emit their rows.

    With ``checkpoint`` the judged commands are materialised once, so the
    several tables derived from them do not re-parse the arguments.
    """
    judged = _create(cmds, users, customers, itemised).drop("v")
    if checkpoint:
        judged = saved(judged, "judged_costing")
    verdicts = judged.select(
        "cmd_id", "seq", "command", "reason", F.col("reason").isNull().alias("accepted"),
        F.when(F.col("reason").isNull(), F.col("cmd_id")).alias("job_id"),
        F.when(F.col("reason").isNull(), F.col("business_id")).alias("business_id"),
        F.when(F.col("reason").isNull(), F.lit("quoted")).alias("status"),
        F.when(F.col("reason").isNull(), F.col("product_type")).alias("product_type"),
        F.when(F.col("reason").isNull(), F.col("price")).alias("quoted_price"),
        F.when(F.col("reason").isNull(), F.coalesce(F.size("m.lines"), F.lit(0))).otherwise(F.lit(0))
         .cast("int").alias("n_lines"))
    outputs = {"jobs": _job_rows(judged), "job_costing": _costing_rows(judged),
               "job_audit_log": _audit(judged, "job_created", "cmd_id")}
    if itemised:
        outputs["job_material_items"] = _line_rows(judged)
    return Batch(verdicts, outputs)


def create_jobs_flat(cmds: DataFrame, users: DataFrame, customers: DataFrame) -> DataFrame:
    b = create_jobs(cmds, users, customers, itemised=False)
    return b.verdicts.select("cmd_id", "accepted", "job_id", "business_id", "status",
                             "product_type", "quoted_price")


def create_jobs_itemised(cmds: DataFrame, users: DataFrame, customers: DataFrame) -> DataFrame:
    b = create_jobs(cmds, users, customers, itemised=True)
    return b.verdicts.select("cmd_id", "accepted", "job_id", "business_id", "n_lines", "quoted_price")


def judge_recost(cmds: DataFrame, users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Static guards of save_job_costing commands; every guard is independent of the batch."""
    c = with_job(with_actor(with_args(cmds), users), jobs)
    v = F.col("v")
    c = c.withColumn("m", material_list(v))
    reason = first_failure(
        ("unknown_actor", F.col("a_known")), ("inactive_actor", F.col("a_active")),
        ("unknown_job", F.col("j_exists")), ("cannot_manage", can_manage()),
        ("bad_number", _numbers_ok(v)), ("invalid_items", F.col("m.state") != "invalid"))
    materials = F.coalesce(F.col("m.list_total").cast(NUM), clamp0(jnumber(v, "materials")))
    return c.select(
        "cmd_id", "seq", "ts", "actor_id", "command", "m", F.col("target_id").alias("job_id"),
        reason.alias("reason"), F.col("j_business_id").alias("business_id"),
        F.col("j_quoted_price").alias("old_quoted_price"),
        clamp0(materials).alias("c_materials"), clamp0(jnumber(v, "labor")).alias("c_labor"),
        clamp0(jnumber(v, "overhead")).alias("c_overhead"),
        clamp0(jnumber(v, "margin", T_MARGIN)).cast(T_MARGIN).alias("c_margin"),
        selling_price(materials, jnumber(v, "labor"), jnumber(v, "overhead"),
                      jnumber(v, "margin", T_MARGIN)).alias("price"))


def recost_jobs(cmds: DataFrame, users: DataFrame, jobs: DataFrame, costing: DataFrame,
                lines: DataFrame, checkpoint: bool = False) -> Batch:
    """Apply save_job_costing commands; the last accepted command per job decides its state."""
    judged = judge_recost(cmds, users, jobs)
    if checkpoint:
        judged = saved(judged, "judged_costing")
    ok = judged.filter(F.col("reason").isNull())
    last = latest_per(ok, "job_id", [F.col("seq").desc()])
    final = (judged.select("job_id", "old_quoted_price").distinct()
             .join(last.select("job_id", F.col("price").alias("_last_price")), "job_id", "left")
             .select("job_id", F.coalesce(F.col("_last_price"), F.col("old_quoted_price").cast(PRICE))
                     .cast(PRICE).alias("final_quoted_price")))
    verdicts = (judged.select("cmd_id", "seq", "command", "job_id", "reason",
                              F.col("reason").isNull().alias("accepted"),
                              F.when(F.col("reason").isNull(), F.col("price")).alias("selling_price"))
                .join(final, "job_id", "left"))
    changed_jobs = last.select("job_id")
    new_lines = _line_rows(last, "job_id")
    kept_lines = lines.join(changed_jobs, "job_id", "left_anti")
    new_costing = _costing_rows(last, "job_id")
    cur = latest_per(costing.dropDuplicates(), "job_id")
    costing_out = (cur.join(new_costing.select("job_id", F.col("id").alias("_nid"),
                                               F.col("materials_cost").alias("_m"), F.col("labor_cost").alias("_l"),
                                               F.col("overhead_cost").alias("_o"), F.col("margin_percent").alias("_g"),
                                               F.col("business_id").alias("_b"), F.col("updated_at").alias("_u")),
                            "job_id", "full_outer")
                   .select(F.coalesce("id", "_nid").alias("id"), F.coalesce("business_id", "_b").alias("business_id"),
                           "job_id",
                           F.when(F.col("_nid").isNotNull(), F.col("_m")).otherwise(F.col("materials_cost")).alias("materials_cost"),
                           F.when(F.col("_nid").isNotNull(), F.col("_l")).otherwise(F.col("labor_cost")).alias("labor_cost"),
                           F.when(F.col("_nid").isNotNull(), F.col("_o")).otherwise(F.col("overhead_cost")).alias("overhead_cost"),
                           F.when(F.col("_nid").isNotNull(), F.col("_g")).otherwise(F.col("margin_percent")).alias("margin_percent"),
                           F.coalesce("created_at", "_u").alias("created_at"),
                           F.coalesce("_u", "updated_at").alias("updated_at")))
    jobs_out = (jobs.join(last.select(F.col("job_id").alias("id"), F.col("price").alias("_p")), "id", "left")
                .withColumn("quoted_price", F.coalesce(F.col("_p").cast(NUM), F.col("quoted_price"))).drop("_p"))
    audit = _audit(ok, "quotation_updated", "job_id",
                   F.to_json(F.struct(F.col("price").alias("total"))))
    return Batch(verdicts, {"jobs": jobs_out, "job_costing": costing_out,
                            "job_material_items": kept_lines.unionByName(new_lines),
                            "job_audit_log": audit})


# Prices of every costed job, stated in SQL over the snapshot tables.
JOB_PRICES_SQL = """
with c as (
  select * from (select *, row_number() over (partition by job_id
      order by updated_at desc nulls last, id desc nulls last) rn
    from (select distinct * from job_costing)) where rn = 1),
l as (
  select job_id, business_id, sum(round(quantity * unit_price, 2)) s
  from (select distinct * from job_material_items) group by job_id, business_id),
x as (
  select c.job_id, c.business_id,
         coalesce(cast(l.s as decimal(18,6)), greatest(coalesce(c.materials_cost, 0), 0)) m,
         greatest(coalesce(c.labor_cost, 0), 0) lab, greatest(coalesce(c.overhead_cost, 0), 0) o,
         greatest(coalesce(c.margin_percent, 0), 0) g
  from c left join l on l.job_id = c.job_id and l.business_id = c.business_id)
select job_id, business_id, cast(m as decimal(18,2)) materials, cast(m + lab + o as decimal(18,2)) total_cost,
       cast(round(cast(m + lab + o as decimal(20,6)) * cast(100 + g as decimal(10,4)) * 0.01, 2)
            as decimal(18,2)) selling_price
from x
"""
