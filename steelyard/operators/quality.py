"""Integrity checks over snapshots, the generic keyed upsert and cascading deletes.

Checks return one row per broken rule, as (table_name, row_id, rule) or a
close variant, so they can be unioned into one report. Each table is scanned
once per check: all rules of a table are evaluated in the same projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steelyard.functions.columns import is_blank, trim_spaces
from steelyard.sources.schemas import JOB_STATUSES, ROLES, STAGES
from steelyard.sources.sinks import saved


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _not_in(c: str, values) -> Column:
    """NULL-preserving domain test: a NULL value gives NULL, which does not fire."""
    return ~F.col(c).isin(*values)


def _rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                      F.explode(fired).alias("rule")))


# Rules per table, as (rule code, condition that marks a broken row).
def constraint_rules() -> dict[str, list[tuple[str, Column]]]:
    return {
        "jobs": [("status_domain", _not_in("status", JOB_STATUSES)),
                 ("stage_domain", _not_in("current_stage", STAGES))],
        "users": [("role_domain", _not_in("role", ROLES))],
        "job_material_items": [
            ("description_blank", trim_spaces(F.col("description")) == F.lit("")),
            ("quantity_not_positive", F.col("quantity") <= 0),
            ("unit_price_negative", F.col("unit_price") < 0)],
        "technician_quotes": [
            ("proposed_negative", F.col("proposed_amount") < 0),
            ("agreed_negative", F.col("agreed_amount") < 0),
            ("status_domain", _not_in("status", ("submitted", "agreed")))],
        "technician_payments": [
            ("amount_negative", F.col("amount") < 0),
            ("status_domain", _not_in("status", ("pending", "paid")))],
        "material_requests": [
            ("qty_not_positive", F.col("qty") <= 0),
            ("status_domain", _not_in("status", ("pending", "approved", "rejected")))],
    }


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, row_id, rule) that breaks a check or value domain."""
    rules = constraint_rules()
    return _union([_rules(tables[name], name, r) for name, r in rules.items()
                   if name in tables]).distinct()


UNIQUE_KEYS = {
    "users": ["id"], "customers": ["id"], "jobs": ["id"], "job_costing": ["id", "job_id"],
    "job_material_items": ["id"], "technician_quotes": ["id", "job_id"], "invoices": ["id"],
    "technician_payments": ["id", "job_id"], "inventory_items": ["id"], "suppliers": ["id"],
    "material_requests": ["id"],
}


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values shared by two or more distinct rows; exact repeats count once."""
    out = []
    for name, keys in UNIQUE_KEYS.items():
        if name not in tables:
            continue
        rows = tables[name].distinct()
        for key in keys:
            out.append(rows.filter(F.col(key).isNotNull()).groupBy(key).count()
                       .filter(F.col("count") > 1)
                       .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_name"),
                               F.col(key).cast("string").alias("key_value"),
                               F.col("count").alias("n_rows")))
    return _union(out)


def staff_id_key(id_number: Column) -> Column:
    """Clash key of a staff ID number: lower-cased, not trimmed; NULL when exempt."""
    return F.when(~is_blank(id_number), F.lower(id_number))


def duplicate_staff_ids(users: DataFrame) -> DataFrame:
    """Users whose ID number clashes case-insensitively with another user of their tenant."""
    u = (users.select(F.col("id").alias("user_id"), "business_id",
                      staff_id_key(F.col("id_number")).alias("id_key"))
         .filter(F.col("id_key").isNotNull()).distinct())
    counts = (u.groupBy("business_id", "id_key").agg(F.count_distinct("user_id").alias("n_users"))
              .filter(F.col("n_users") > 1))
    return u.join(counts, ["business_id", "id_key"]).select("user_id", "business_id", "id_key", "n_users")


# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("jobs", "customer_id", "customers"),
    ("jobs", "technician_id", "users"), ("jobs", "created_by", "users"),
    ("jobs", "quote_approved_by", "users"), ("jobs", "production_started_by", "users"),
    ("job_costing", "job_id", "jobs"), ("job_material_items", "job_id", "jobs"),
    ("technician_quotes", "job_id", "jobs"), ("invoices", "job_id", "jobs"),
    ("technician_payments", "job_id", "jobs"), ("material_requests", "job_id", "jobs"),
    ("technician_quotes", "technician_id", "users"),
    ("technician_payments", "technician_id", "users"),
    ("material_requests", "technician_id", "users"),
    ("technician_payments", "paid_by", "users"), ("material_requests", "reviewed_by", "users"),
    ("suppliers", "created_by", "users"),
    ("material_requests", "inventory_item_id", "inventory_items"),
]


def reference_rows(tables: dict[str, DataFrame], keys: list[tuple[str, str, str]]) -> DataFrame:
    """Every non-NULL foreign key value as a row: table_name, row_id, column_name, parent, value.

    Each child table is scanned once, however many keys it has.
    """
    out = []
    for child in dict.fromkeys(k[0] for k in keys if k[0] in tables):
        values = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), F.col(column).alias("value"))
                           for name, column, parent in keys if name == child])
        out.append(tables[child].select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"), F.explode(values).alias("r"))
                   .select("table_name", "row_id", "r.*").filter("value IS NOT NULL"))
    return _union(out)


def row_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """The ids of several tables: parent (the table's name), value."""
    return _union([df.select(F.lit(name).alias("parent"), F.col("id").alias("value")) for name, df in tables.items()])


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign keys without a parent row."""
    keys = [k for k in FOREIGN_KEYS if k[0] in tables and k[2] in tables]
    parents = row_ids({k[2]: tables[k[2]] for k in keys})
    return (reference_rows(tables, keys).join(parents, ["parent", "value"], "left_anti")
            .select("table_name", "row_id", "column_name", F.col("value").alias("missing_value")).distinct())


def tenant_reference_audit(jobs: DataFrame, customers: DataFrame, users: DataFrame,
                           children: dict[str, DataFrame]) -> DataFrame:
    """Rows whose references cross tenants, or whose parent is missing."""
    c = customers.select(F.col("id").alias("customer_id"), F.col("business_id").alias("_cbid")).distinct()
    cust = (jobs.select("id", "business_id", "customer_id").join(c, "customer_id", "left")
            .filter(~F.col("_cbid").eqNullSafe(F.col("business_id")))
            .select(F.lit("jobs").alias("table_name"), F.col("id").alias("row_id"),
                    F.lit("customer_tenant").alias("rule")))
    techs = (users.filter(F.col("role") == "technician")
             .select(F.col("id").alias("technician_id"), "business_id").distinct())
    tech = (jobs.filter(F.col("technician_id").isNotNull())
            .select("id", "business_id", "technician_id")
            .join(techs, ["technician_id", "business_id"], "left_anti")
            .select(F.lit("jobs").alias("table_name"), F.col("id").alias("row_id"),
                    F.lit("technician").alias("rule")))
    jb = jobs.select(F.col("id").alias("job_id"), F.col("business_id").alias("_jbid"), F.lit(True).alias("_j"))
    out = [cust, tech]
    for name, df in children.items():
        out.append(df.select("id", "business_id", "job_id").join(jb, "job_id", "left")
                   .filter(F.col("_j").isNull() | ~F.col("_jbid").eqNullSafe(F.col("business_id")))
                   .select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                           F.lit("job_tenant").alias("rule")))
    return _union(out).distinct()


def validate_material_items(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Accept lines whose job is in the line's tenant, with descriptions trimmed of spaces."""
    j = jobs.select(F.col("id").alias("job_id"), "business_id").distinct().withColumn("accepted", F.lit(True))
    return (lines.distinct().join(j, ["job_id", "business_id"], "left")
            .select("id", "job_id", "business_id",
                    F.when(F.col("accepted").isNotNull(), trim_spaces(F.col("description")))
                     .otherwise(F.col("description")).alias("description"),
                    F.coalesce("accepted", F.lit(False)).alias("accepted")))


SUPPLIER_FIELDS = ("name", "contact_person", "email", "phone", "address", "tax_number")


def supplier_completeness(suppliers: DataFrame) -> DataFrame:
    """Suppliers missing any of the six required contact details, in field order."""
    missing = F.array_compact(F.array(*[F.when(is_blank(F.col(f)), F.lit(f)) for f in SUPPLIER_FIELDS]))
    return (suppliers.select("id", "business_id", missing.alias("missing"))
            .filter(F.size("missing") > 0).dropDuplicates(["id", "business_id", "missing"]))


JOB_CHILDREN = ("job_costing", "job_material_items", "technician_quotes", "invoices",
                "technician_payments", "material_requests")


def cascade_delete(jobs: DataFrame, children: dict[str, DataFrame],
                   doomed: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the jobs in ``doomed`` (column ``job_id``) and every child row of them.

    Returns the deleted (table_name, row_id) pairs and the tables without them.
    """
    d = doomed.select("job_id").distinct()
    deleted = [jobs.join(d.withColumnRenamed("job_id", "id"), "id", "left_semi")
               .select(F.lit("jobs").alias("table_name"), F.col("id").alias("row_id"))]
    kept = {"jobs": jobs.join(d.withColumnRenamed("job_id", "id"), "id", "left_anti")}
    for name, df in children.items():
        deleted.append(df.join(d, "job_id", "left_semi")
                       .select(F.lit(name).alias("table_name"), F.col("id").alias("row_id")))
        kept[name] = df.join(d, "job_id", "left_anti")
    return _union(deleted).distinct(), kept


#: Keys whose rows go with their parent when it is deleted, parents first: (child table, column, parent table).
CASCADES = [(t, "business_id", "businesses") for t in (
    "jobs", "users", "customers", "suppliers", "inventory_items", "purchase_orders", *JOB_CHILDREN, "job_posts", "approval_requests")] + [
    (t, "job_id", "jobs") for t in (*JOB_CHILDREN, "job_posts", "approval_requests")] + [
    ("purchase_order_items", "purchase_order_id", "purchase_orders")]
#: References that neither block a deletion nor follow it.
LOOSE_KEYS = [k for k in FOREIGN_KEYS if k[1] != "job_id"] + [
    ("job_posts", "user_id", "users"), ("approval_requests", "requested_by", "users"), ("approval_requests", "reviewed_by", "users"),
    ("purchase_orders", "supplier_id", "suppliers"), ("purchase_orders", "created_by", "users"),
    ("purchase_order_items", "inventory_item_id", "inventory_items")]


def delete_with_dependants(tables: dict[str, DataFrame], named: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Delete named rows and everything that belongs to them, over all levels of the key graph.

    ``named`` gives ids (column ``id``) per table; ``businesses`` may be named
    without being a table. Returns the deleted rows as (table_name, row_id), the
    tables without them, and what still refers to a deleted row.
    """
    doomed = {"businesses": named["businesses"].select("id").distinct()} if "businesses" in named else {}
    gone, kept = [], {}
    # Parents come first in CASCADES, so their deleted rows are known when a child table is looked at.
    for name in dict.fromkeys(k[0] for k in CASCADES):
        if name not in tables:
            continue
        rows, hit = tables[name], F.lit(False)
        links = [(column, doomed[parent]) for child, column, parent in CASCADES if child == name and parent in doomed]
        if name in named:
            links.append(("id", named[name].select("id").distinct()))
        for i, (column, ids) in enumerate(links):
            rows = rows.join(ids.select(F.col("id").alias(column), F.lit(True).alias(f"_hit{i}")), column, "left")
            hit = hit | F.coalesce(F.col(f"_hit{i}"), F.lit(False))
        marked = saved(rows.select(*tables[name].columns, hit.alias("_deleted")), f"marked_{name}")
        kept[name] = marked.filter("NOT _deleted").drop("_deleted")
        doomed[name] = marked.filter("_deleted").select("id").distinct()
        gone.append(doomed[name].select(F.lit(name).alias("table_name"), F.col("id").alias("row_id")))
    left = reference_rows(kept, [k for k in LOOSE_KEYS if k[0] in kept and k[2] in doomed]).join(
        row_ids({n: df for n, df in doomed.items() if n in kept}), ["parent", "value"], "left_semi")
    return _union(gone), kept, left.select("table_name", "row_id", "column_name", F.col("value").alias("missing_value"))


def replay_changes(changes: DataFrame, *tables: str) -> DataFrame:
    """The rows that a feed of row images leaves: table_name, id and the columns of the latest image.

    The latest change of a row is the one with the greatest ts, then the
    greatest change_id; a row whose latest change has no image after it is gone.
    """
    image = F.coalesce("after", "before")
    latest = (changes.filter(F.col("table_name").isin(*tables)).groupBy("table_name", image["id"].alias("id"))
              .agg(F.max_by(F.struct("after"), F.struct("ts", "change_id")).alias("last")))
    columns = [f.name for f in changes.schema["after"].dataType if f.name != "id"]
    return latest.filter("last.after IS NOT NULL").select("table_name", "id", *[F.col(f"last.after.{c}") for c in columns])


def production_tenant_audit(changes: DataFrame, jobs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Checklists, NCRs and stock moves, rebuilt from a change feed, that refer to a row of another tenant or to none.

    Ids compare exactly, and a missing id or tenant matches nothing.
    """
    rows = replay_changes(changes, "stage_checklists", "ncrs", "inventory_moves")
    move = F.col("table_name") == "inventory_moves"
    wanted = F.array_compact(F.array(
        F.when(~move | F.col("job_id").isNotNull(), F.struct(F.lit("job_tenant").alias("rule"), F.lit("jobs").alias("parent"), F.col("job_id").alias("value"))),
        F.when(F.col("table_name") == "stage_checklists", F.struct(F.lit("team_member").alias("rule"), F.lit("users").alias("parent"), F.col("technician_id").alias("value"))),
        F.when(move, F.struct(F.lit("item_tenant").alias("rule"), F.lit("inventory_items").alias("parent"), F.col("item_id").alias("value")))))
    parents = _union([df.select(F.lit(name).alias("parent"), F.col("id").alias("value"), "business_id").distinct()
                      for name, df in (("jobs", jobs), ("users", users), ("inventory_items", items))])
    return (rows.select("table_name", F.col("id").alias("row_id"), "business_id", F.explode(wanted).alias("w"))
            .select("table_name", "row_id", "business_id", "w.*").join(parents, ["parent", "value", "business_id"], "left_anti")
            .select("table_name", "row_id", "rule").distinct())


def keyed_upsert(changes: DataFrame, key: list[str], order: list[str],
                 rules: dict[str, str]) -> DataFrame:
    """Merge change rows into one row per key with a rule per column.

    Rows are ordered by ``order`` (NULLs first); exact repeats act as one.
    Rules: ``overwrite`` takes the last row's value (NULLs included),
    ``keep`` the first row's, ``coalesce`` the last non-NULL value, ``min``
    and ``max`` the extreme. Key columns are carried as they are. Applying the
    merge again to its output changes nothing.
    """
    rows = changes.distinct()
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = []
    for col, rule in rules.items():
        if rule == "overwrite":
            aggs.append(F.max_by(F.col(col), ordering).alias(col))
        elif rule == "keep":
            aggs.append(F.min_by(F.col(col), ordering).alias(col))
        elif rule == "coalesce":
            aggs.append(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), ordering)).alias(col))
        elif rule in ("min", "max"):
            aggs.append(getattr(F, rule)(F.col(col)).alias(col))
        else:
            raise ValueError(f"unknown rule {rule!r} for column {col!r}")
    return rows.groupBy(*key).agg(*aggs)


def merge_costing(costing: DataFrame) -> DataFrame:
    """Costing rows keyed by job: the last change wins; ``created_at`` keeps the earliest."""
    out = keyed_upsert(costing, ["job_id"], ["updated_at", "id"], {
        "id": "overwrite", "business_id": "overwrite", "materials_cost": "overwrite",
        "labor_cost": "overwrite", "overhead_cost": "overwrite", "margin_percent": "overwrite",
        "created_at": "min", "updated_at": "overwrite"})
    return out.select("job_id", "id", "business_id", "materials_cost", "labor_cost",
                      "overhead_cost", "margin_percent", "created_at", "updated_at")


# Broken checks and value domains, one row per (table, row, rule), in SQL.
CONSTRAINT_VIOLATIONS_SQL = """
select distinct * from (
  select 'jobs' table_name, id row_id, 'status_domain' rule from jobs
    where status not in ('quoted','approved','in_production','qc','rework','completed','delivered','cancelled')
  union all select 'jobs', id, 'stage_domain' from jobs
    where current_stage not in ('cutting','welding','finishing','qc','done')
  union all select 'users', id, 'role_domain' from users
    where role not in ('ops_manager','operations_manager','store_manager','accountant','technician')
  union all select 'job_material_items', id, 'description_blank' from job_material_items
    where trim(description, ' ') = ''
  union all select 'job_material_items', id, 'quantity_not_positive' from job_material_items where quantity <= 0
  union all select 'job_material_items', id, 'unit_price_negative' from job_material_items where unit_price < 0
  union all select 'technician_quotes', id, 'proposed_negative' from technician_quotes where proposed_amount < 0
  union all select 'technician_quotes', id, 'agreed_negative' from technician_quotes where agreed_amount < 0
  union all select 'technician_quotes', id, 'status_domain' from technician_quotes
    where status not in ('submitted','agreed')
  union all select 'technician_payments', id, 'amount_negative' from technician_payments where amount < 0
  union all select 'technician_payments', id, 'status_domain' from technician_payments
    where status not in ('pending','paid')
  union all select 'material_requests', id, 'qty_not_positive' from material_requests where qty <= 0
  union all select 'material_requests', id, 'status_domain' from material_requests
    where status not in ('pending','approved','rejected'))
"""

# Staff ID clashes within a tenant, compared lower-cased and untrimmed.
DUPLICATE_STAFF_IDS_SQL = """
with u as (select distinct id user_id, business_id, lower(id_number) id_key from users
           where id_number is not null and trim(id_number, ' ') <> ''),
k as (select business_id, id_key, count(distinct user_id) n_users from u group by 1, 2 having count(distinct user_id) > 1)
select u.user_id, u.business_id, u.id_key, k.n_users from u join k using (business_id, id_key)
"""

# Orphaned foreign keys, one row per (table, row, column).
ORPHAN_REFERENCES_SQL = """
select distinct * from (
  select 'jobs' table_name, id row_id, 'customer_id' column_name, customer_id missing_value from jobs
    where customer_id is not null and customer_id not in (select id from customers)
  union all select 'jobs', id, 'technician_id', technician_id from jobs
    where technician_id is not null and technician_id not in (select id from users)
  union all select 'jobs', id, 'created_by', created_by from jobs
    where created_by is not null and created_by not in (select id from users)
  union all select 'jobs', id, 'quote_approved_by', quote_approved_by from jobs
    where quote_approved_by is not null and quote_approved_by not in (select id from users)
  union all select 'jobs', id, 'production_started_by', production_started_by from jobs
    where production_started_by is not null and production_started_by not in (select id from users)
  union all select 'job_costing', id, 'job_id', job_id from job_costing where job_id not in (select id from jobs)
  union all select 'job_material_items', id, 'job_id', job_id from job_material_items
    where job_id not in (select id from jobs)
  union all select 'technician_quotes', id, 'job_id', job_id from technician_quotes where job_id not in (select id from jobs)
  union all select 'invoices', id, 'job_id', job_id from invoices where job_id not in (select id from jobs)
  union all select 'technician_payments', id, 'job_id', job_id from technician_payments
    where job_id not in (select id from jobs)
  union all select 'material_requests', id, 'job_id', job_id from material_requests where job_id not in (select id from jobs)
  union all select 'technician_quotes', id, 'technician_id', technician_id from technician_quotes
    where technician_id not in (select id from users)
  union all select 'technician_payments', id, 'technician_id', technician_id from technician_payments
    where technician_id not in (select id from users)
  union all select 'material_requests', id, 'technician_id', technician_id from material_requests
    where technician_id not in (select id from users)
  union all select 'technician_payments', id, 'paid_by', paid_by from technician_payments
    where paid_by is not null and paid_by not in (select id from users)
  union all select 'material_requests', id, 'reviewed_by', reviewed_by from material_requests
    where reviewed_by is not null and reviewed_by not in (select id from users)
  union all select 'suppliers', id, 'created_by', created_by from suppliers
    where created_by is not null and created_by not in (select id from users)
  union all select 'material_requests', id, 'inventory_item_id', inventory_item_id from material_requests
    where inventory_item_id not in (select id from inventory_items))
"""

# Suppliers missing contact details, with the missing fields in order.
SUPPLIER_COMPLETENESS_SQL = """
select distinct id, business_id, missing from (
  select id, business_id, list_filter([
    case when name is null or trim(name, ' ') = '' then 'name' end,
    case when contact_person is null or trim(contact_person, ' ') = '' then 'contact_person' end,
    case when email is null or trim(email, ' ') = '' then 'email' end,
    case when phone is null or trim(phone, ' ') = '' then 'phone' end,
    case when address is null or trim(address, ' ') = '' then 'address' end,
    case when tax_number is null or trim(tax_number, ' ') = '' then 'tax_number' end], lambda x: x is not null) missing
  from suppliers) where len(missing) > 0
"""

# Costing changes merged per job: last change wins, earliest created_at kept.
MERGED_COSTING_SQL = """
with d as (select distinct * from job_costing),
l as (select * from (select *, row_number() over (partition by job_id
        order by updated_at desc nulls last, id desc nulls last) rn from d) where rn = 1)
select l.job_id, l.id, l.business_id, l.materials_cost, l.labor_cost, l.overhead_cost, l.margin_percent,
       (select min(created_at) from d where d.job_id = l.job_id) created_at, l.updated_at
from l
"""

# Material lines accepted when their job is in the line's tenant, in SQL.
VALIDATED_MATERIAL_LINES_SQL = """
select l.id, l.job_id, l.business_id,
       case when j.id is not null then trim(l.description, ' ') else l.description end description,
       j.id is not null accepted
from (select distinct * from job_material_items) l
left join (select distinct id, business_id from jobs) j on j.id = l.job_id and j.business_id = l.business_id
"""

# References that cross tenants or lead nowhere, in SQL.
TENANT_REFERENCE_AUDIT_SQL = """
select distinct * from (
  select 'jobs' table_name, j.id row_id, 'customer_tenant' rule
  from jobs j left join (select distinct id, business_id from customers) c on c.id = j.customer_id
  where c.business_id is distinct from j.business_id
  union all select 'jobs', j.id, 'technician' from jobs j
  where j.technician_id is not null and not exists (
    select 1 from users u where u.id = j.technician_id and u.business_id = j.business_id and u.role = 'technician')
  union all select 'job_costing', k.id, 'job_tenant' from job_costing k
    left join (select distinct id, business_id from jobs) j on j.id = k.job_id
  where j.id is null or j.business_id is distinct from k.business_id
  union all select 'invoices', i.id, 'job_tenant' from invoices i
    left join (select distinct id, business_id from jobs) j on j.id = i.job_id
  where j.id is null or j.business_id is distinct from i.business_id)
"""

# Key values shared by two or more distinct rows, per table and key column, in SQL.
DUPLICATE_KEYS_SQL = " union all ".join(
    f"select '{t}' table_name, '{k}' key_name, cast({k} as varchar) key_value, count(*) n_rows "
    f"from (select distinct * from {t}) where {k} is not null group by {k} having count(*) > 1"
    for t, keys in UNIQUE_KEYS.items() for k in keys)

# Rows deleted with the cancelled jobs, children included, in SQL.
CANCELLED_JOBS_CASCADE_SQL = """
with d as (select distinct id from jobs where status = 'cancelled')
select distinct * from (
  select 'jobs' table_name, id row_id from jobs where id in (select id from d)
  union all select 'job_costing', id from job_costing where job_id in (select id from d)
  union all select 'job_material_items', id from job_material_items where job_id in (select id from d)
  union all select 'technician_quotes', id from technician_quotes where job_id in (select id from d)
  union all select 'invoices', id from invoices where job_id in (select id from d)
  union all select 'technician_payments', id from technician_payments where job_id in (select id from d)
  union all select 'material_requests', id from material_requests where job_id in (select id from d))
"""


# Rows rebuilt from the change feed whose job, item or team member is missing or of another tenant, in SQL.
PRODUCTION_TENANT_AUDIT_SQL = """
with last as (
  select table_name, coalesce("after", "before").id id, arg_max({'a': "after"}, {'t': ts, 'c': change_id}).a a
  from row_changes where table_name in ('stage_checklists', 'ncrs', 'inventory_moves') group by all),
r as (select table_name, a.* from last where a is not null)
select distinct table_name, id row_id, 'job_tenant' rule from r
where (table_name <> 'inventory_moves' or job_id is not null)
  and not exists (select 1 from jobs j where j.id = r.job_id and j.business_id = r.business_id)
union
select table_name, id, 'team_member' from r where table_name = 'stage_checklists'
  and not exists (select 1 from users u where u.id = r.technician_id and u.business_id = r.business_id)
union
select table_name, id, 'item_tenant' from r where table_name = 'inventory_moves'
  and not exists (select 1 from inventory_items i where i.id = r.item_id and i.business_id = r.business_id)
"""
