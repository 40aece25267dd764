"""Role-scoped views: who may read or manage which rows.

Row policies are expressed as entitlement joins. A viewer is always joined to
rows on the tenant or on a user id, never by a cross join, so the work grows
with the rows a viewer may see. Grants on one table combine with OR (a union
of equi-joins followed by a distinct on the pair).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWNER, DELEGATE, STORE, ACCOUNTANT, TECHNICIAN = (
    "ops_manager", "operations_manager", "store_manager", "accountant", "technician")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def active(c="is_active"):
    """NULL counts as active."""
    return F.coalesce(F.col(c), F.lit(True))


def resolve_actors(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Tenant, role and flags for every caller named in the command log."""
    actors = commands.filter(F.col("actor_id").isNotNull()).select("actor_id").distinct()
    u = users.dropDuplicates(["id"]).select(
        F.col("id").alias("actor_id"), "business_id", "role", "is_active")
    j = actors.join(u.withColumn("_k", F.lit(True)), "actor_id", "left")
    is_owner = F.coalesce(F.col("role") == OWNER, F.lit(False))
    return j.select(
        "actor_id", F.col("_k").isNotNull().alias("known"), "business_id", "role",
        is_owner.alias("is_owner"), is_owner.alias("is_manager"),
        F.coalesce(F.col("role").isin(OWNER, STORE), F.lit(False)).alias("is_store"),
        "is_active")


def manageable_jobs(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """(user_id, job_id): same tenant, active user, and owner or the delegate who created the job."""
    u = users.filter(active() & F.col("role").isin(OWNER, DELEGATE)).select(
        F.col("id").alias("user_id"), F.col("business_id").alias("_bid"), "role")
    j = jobs.select(F.col("id").alias("job_id"), F.col("business_id").alias("_bid"), "created_by")
    owners = u.filter(F.col("role") == OWNER).join(j, "_bid").select("user_id", "job_id")
    delegates = (u.filter(F.col("role") == DELEGATE)
                 .join(j, (u["_bid"] == j["_bid"]) & (u["user_id"] == j["created_by"]))
                 .select("user_id", "job_id"))
    return owners.unionByName(delegates).distinct()


def _viewers(users: DataFrame, *roles: str) -> DataFrame:
    u = users
    if roles:
        u = u.filter(F.col("role").isin(*roles))
    return u.select(F.col("id").alias("viewer_id"), F.col("business_id").alias("_bid"))


def visible_jobs(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """(viewer_id, job_id) under the job read rules; activity is not checked."""
    j = jobs.select(F.col("id").alias("job_id"), F.col("business_id").alias("_bid"),
                    "created_by", "technician_id")
    wide = _viewers(users, OWNER, ACCOUNTANT).join(j, "_bid").select("viewer_id", "job_id")
    dv = _viewers(users, DELEGATE)
    own = dv.join(j, (dv["_bid"] == j["_bid"]) & (dv["viewer_id"] == j["created_by"])).select("viewer_id", "job_id")
    tv = _viewers(users, TECHNICIAN)
    assigned = tv.join(j, (tv["_bid"] == j["_bid"]) & (tv["viewer_id"] == j["technician_id"])).select("viewer_id", "job_id")
    return _union([wide, own, assigned]).distinct()


def _grant_manage(rows: DataFrame, manage: DataFrame, users: DataFrame, table: str) -> DataFrame:
    """Rows of jobs the viewer can manage, in the viewer's tenant."""
    ub = users.select(F.col("id").alias("viewer_id"), F.col("business_id").alias("_vbid"))
    return (rows.join(manage.withColumnRenamed("user_id", "viewer_id"), "job_id")
            .join(ub, "viewer_id")
            .filter(F.col("_vbid") == F.col("_bid"))
            .select("viewer_id", F.lit(table).alias("table_name"), "row_id"))


def _grant_role(rows: DataFrame, users: DataFrame, table: str, *roles: str) -> DataFrame:
    return (_viewers(users, *roles).join(rows, "_bid")
            .select("viewer_id", F.lit(table).alias("table_name"), "row_id"))


def _grant_user(rows: DataFrame, users: DataFrame, table: str, col: str, *roles: str) -> DataFrame:
    v = _viewers(users, *roles)
    return (v.join(rows, (v["_bid"] == rows["_bid"]) & (v["viewer_id"] == rows[col]))
            .select("viewer_id", F.lit(table).alias("table_name"), "row_id"))


def _rows(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(F.col("id").alias("row_id"), F.col("business_id").alias("_bid"), *extra).distinct()


def visible_job_records(users: DataFrame, jobs: DataFrame, costing: DataFrame,
                        lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """(viewer_id, table_name, row_id) for costing rows, material lines and invoices."""
    m = manageable_jobs(users, jobs)
    c = _rows(costing, "job_id")
    li = _rows(lines, "job_id")
    inv = _rows(invoices, "job_id")
    return _union([
        _grant_manage(c, m, users, "job_costing"),
        _grant_manage(li, m, users, "job_material_items"),
        _grant_role(li, users, "job_material_items", ACCOUNTANT),
        _grant_role(inv, users, "invoices", OWNER, ACCOUNTANT),
        _grant_manage(inv, m, users, "invoices"),
    ]).distinct()


def visible_labour_records(users: DataFrame, jobs: DataFrame, quotes: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """(viewer_id, table_name, row_id) for labour quotes and technician payments."""
    m = manageable_jobs(users, jobs)
    q = _rows(quotes, "job_id", "technician_id")
    p = _rows(payments, "job_id", "technician_id")
    delegate_m = m.join(users.filter(F.col("role") == DELEGATE).select(F.col("id").alias("user_id")), "user_id")
    return _union([
        _grant_user(q, users, "technician_quotes", "technician_id"),
        _grant_manage(q, m, users, "technician_quotes"),
        _grant_role(q, users, "technician_quotes", ACCOUNTANT),
        _grant_role(p, users, "technician_payments", OWNER, ACCOUNTANT),
        _grant_user(p, users, "technician_payments", "technician_id"),
        _grant_manage(p, delegate_m, users, "technician_payments"),
    ]).distinct()


def visible_department_rows(users: DataFrame, items: DataFrame, suppliers: DataFrame,
                            customers: DataFrame, requests: DataFrame) -> DataFrame:
    """(viewer_id, table_name, row_id) for stock, suppliers, customers and material requests."""
    r = _rows(requests, "technician_id")
    return _union([
        _grant_role(_rows(items), users, "inventory_items", OWNER, STORE),
        _grant_role(_rows(suppliers), users, "suppliers", OWNER, STORE, ACCOUNTANT),
        _grant_role(_rows(customers), users, "customers", OWNER, DELEGATE, ACCOUNTANT),
        _grant_role(r, users, "material_requests", OWNER, STORE),
        _grant_user(r, users, "material_requests", "technician_id"),
    ]).distinct()


def assignable_technicians(users: DataFrame) -> DataFrame:
    """Active same-tenant technicians for every delegate manager."""
    d = _viewers(users, DELEGATE)
    t = users.filter((F.col("role") == TECHNICIAN) & active()).select(
        F.col("id").alias("technician_id"), F.col("business_id").alias("_bid"))
    return d.join(t, "_bid").select("viewer_id", "technician_id").distinct()


def object_folders(name):
    """First and second '/'-separated folders of an object name."""
    parts = F.split(name, "/", -1)
    n = F.size(parts)
    return (F.when(n >= 2, F.try_element_at(parts, F.lit(1))),
            F.when(n >= 3, F.try_element_at(parts, F.lit(2))))


def profile_media_scope(users: DataFrame) -> DataFrame:
    """Readable profile-photo objects per viewer, and which of them the viewer may write."""
    objs = users.filter(F.col("profile_photo_path").isNotNull()).select(
        F.col("profile_photo_path").alias("object_name")).distinct()
    parts = F.split(F.col("object_name"), "/", -1)
    objs = objs.select("object_name", F.try_element_at(parts, F.lit(1)).alias("_bid"),
                       F.try_element_at(parts, F.lit(2)).alias("_uid"))
    v = _viewers(users)
    return (v.join(objs, "_bid")
            .select("viewer_id", "object_name", (F.col("_uid") == F.col("viewer_id")).alias("can_write"))
            .withColumn("can_write", F.coalesce("can_write", F.lit(False)))
            .distinct())


def job_media_grants(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job-photo folders each user may read and upload to: ``tenant/job/``.

    Owners and managing delegates get the jobs they can manage; technicians
    the jobs assigned to them in their own tenant.
    """
    m = manageable_jobs(users, jobs).withColumnRenamed("user_id", "viewer_id")
    assigned = (users.filter(F.col("role") == TECHNICIAN)
                .select(F.col("id").alias("viewer_id"), F.col("business_id").alias("_ub"))
                .join(jobs.select(F.col("id").alias("job_id"), F.col("technician_id").alias("viewer_id"),
                                  F.col("business_id").alias("_jb")), "viewer_id")
                .filter(F.col("_ub") == F.col("_jb")).select("viewer_id", "job_id"))
    jb = jobs.select(F.col("id").alias("job_id"), F.col("business_id"))
    return (m.unionByName(assigned).distinct().join(jb, "job_id")
            .select("viewer_id", "job_id", F.concat_ws("/", "business_id", "job_id").alias("folder"),
                    F.lit(True).alias("can_read"), F.lit(True).alias("can_upload")))


def job_media_scope(users: DataFrame, jobs: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """Job-photo objects (or, without a catalogue, folders) each user may read or upload.

    ``objects`` holds object names ``tenant/job/file`` in the job-photo
    bucket. An object is in scope when its first folder is the job's tenant
    and its second folder a job the user may see; the file name is not a
    folder, so ``tenant/file`` has none.
    """
    grants = job_media_grants(users, jobs)
    if objects is None:
        return grants
    parts = F.split(F.col("object_name"), "/", -1)
    n = F.size(parts)
    o = objects.select("object_name").distinct().select(
        "object_name", F.when(n >= 3, F.concat_ws("/", F.try_element_at(parts, F.lit(1)),
                                                  F.try_element_at(parts, F.lit(2)))).alias("folder"))
    return o.join(grants, "folder").select("viewer_id", "object_name", "job_id", "can_read", "can_upload")


def visible_collaboration(users: DataFrame, jobs: DataFrame, rows: dict[str, DataFrame]) -> DataFrame:
    """(viewer_id, table_name, row_id) for attachments, messages and stage or NCR requests.

    Each table in ``rows`` has id, business_id, job_id and, for requests,
    requested_by. Readers: the tenant's owner, a delegate who can manage the
    job, the job's assigned technician, and the original requester (who
    keeps access after reassignment).
    """
    m = manageable_jobs(users, jobs).withColumnRenamed("user_id", "viewer_id")
    delegates = m.join(users.filter(F.col("role") == DELEGATE).select(F.col("id").alias("viewer_id")), "viewer_id")
    ub = users.select(F.col("id").alias("viewer_id"), F.col("business_id").alias("_vbid"))
    jt = jobs.select(F.col("id").alias("job_id"), F.col("technician_id").alias("_tech"))
    out = []
    for name, df in rows.items():
        r = df.select(F.col("id").alias("row_id"), F.col("business_id").alias("_bid"), "job_id",
                      (F.col("requested_by") if "requested_by" in df.columns else F.lit(None).cast("string")).alias("_by"))
        out.append(_grant_role(r, users, name, OWNER))
        out.append(r.join(delegates, "job_id").join(ub, "viewer_id").filter(F.col("_vbid") == F.col("_bid"))
                   .select("viewer_id", F.lit(name).alias("table_name"), "row_id"))
        tech = r.join(jt, "job_id").filter(F.col("_tech").isNotNull()).withColumnRenamed("_tech", "viewer_id")
        out.append(tech.join(ub, "viewer_id").filter(F.col("_vbid") == F.col("_bid"))
                   .select("viewer_id", F.lit(name).alias("table_name"), "row_id"))
        req = r.filter(F.col("_by").isNotNull()).withColumnRenamed("_by", "viewer_id")
        out.append(req.join(ub, "viewer_id").filter(F.col("_vbid") == F.col("_bid"))
                   .select("viewer_id", F.lit(name).alias("table_name"), "row_id"))
    return _union(out).distinct()


#: Tables that whoever manages a row's job may write.
JOB_TABLES = ("job_costing", "job_material_items", "stage_checklists", "ncrs", "deliveries", "invoices", "complaints", "job_attachments",
              "job_messages", "job_stage_approval_requests", "ncr_approval_requests")
#: Of these, tables that the job's technician may write too, and those that a request's author may.
TECHNICIAN_TABLES = ("job_attachments", "job_messages", "job_stage_approval_requests", "ncr_approval_requests")
REQUEST_TABLES = ("job_stage_approval_requests", "ncr_approval_requests")
#: Tables that roles of the row's tenant may write.
ROLE_TABLES = {
    "customers": (OWNER, DELEGATE), "inventory_items": (OWNER, STORE), "inventory_moves": (OWNER, STORE), "suppliers": (OWNER, STORE),
    "purchase_orders": (OWNER, STORE), "supplier_documents": (OWNER, STORE, ACCOUNTANT), "accounting_entries": (OWNER, ACCOUNTANT),
    "invoices": (OWNER, ACCOUNTANT), "complaints": (OWNER,), **{name: (OWNER,) for name in TECHNICIAN_TABLES},
}


def authorize_changes(changes: DataFrame, users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Split a feed of direct writes into allowed and denied.

    ``changes`` has change_id, actor_id, table_name, op (insert, update,
    delete) and the structs before and after. An insert is judged by its new
    row, a delete by its old one, an update by both. Tables without a rule
    (labour quotes, payments, material requests, the audit log) take no direct
    writes. A change that arrives twice is judged once.
    """
    sides = F.array_compact(F.array(F.when(F.col("op").isin("delete", "update"), F.struct(F.col("before").alias("row"))),
                                    F.when(F.col("op").isin("insert", "update"), F.struct(F.col("after").alias("row")))))
    c = (changes.dropDuplicates(["change_id"]).select("change_id", "actor_id", "table_name", "op", F.explode_outer(sides).alias("side"))
         .select("change_id", "actor_id", "table_name", "op", "side.row.*"))
    u = users.select(F.col("id").alias("actor_id"), F.col("business_id").alias("_abid"), F.col("role").alias("_role"), active().alias("_active"))
    j = jobs.select(F.col("id").alias("job_id"), F.col("business_id").alias("_jbid"), F.col("created_by").alias("_jby"),
                    F.col("technician_id").alias("_jtech"))
    c = c.join(u, "actor_id", "left").join(j, "job_id", "left")
    me, table = F.col("actor_id"), F.col("table_name")
    manages = F.col("_active") & (F.col("_jbid") == F.col("_abid")) & (
        (F.col("_role") == OWNER) | ((F.col("_role") == DELEGATE) & (F.col("_jby") == me)))
    own_job = (F.col("_role") == OWNER) | ((F.col("_role") == DELEGATE) & (F.col("created_by") == me))
    rules = [(table == "jobs") & own_job, table.isin(*JOB_TABLES) & manages, table.isin(*TECHNICIAN_TABLES) & (F.col("_jtech") == me),
             table.isin(*REQUEST_TABLES) & (F.col("requested_by") == me)]
    rules += [(table == name) & F.col("_role").isin(*roles) for name, roles in ROLE_TABLES.items()]
    permitted = reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules])
    allowed = F.coalesce(F.col("business_id") == F.col("_abid"), F.lit(False)) & permitted
    return (c.withColumn("allowed", allowed).groupBy("change_id")
            .agg(F.first("actor_id").alias("actor_id"), F.first("table_name").alias("table_name"), F.first("op").alias("op"),
                 F.min("allowed").alias("allowed")))


def visible_audit_trail(users: DataFrame, jobs: DataFrame, events: DataFrame) -> DataFrame:
    """(viewer_id, event_id): managers of the job, accountants and the job's technician."""
    e = events.select("event_id", "job_id", F.col("business_id").alias("_bid")).distinct()
    m = manageable_jobs(users, jobs).withColumnRenamed("user_id", "viewer_id")
    ub = users.select(F.col("id").alias("viewer_id"), F.col("business_id").alias("_vbid"))
    managed = e.join(m, "job_id").join(ub, "viewer_id").filter(F.col("_vbid") == F.col("_bid"))
    acct = _viewers(users, ACCOUNTANT).join(e, "_bid")
    tech = (e.join(jobs.select(F.col("id").alias("job_id"), F.col("technician_id").alias("viewer_id")), "job_id")
            .filter(F.col("viewer_id").isNotNull())
            .join(ub, "viewer_id").filter(F.col("_vbid") == F.col("_bid")))
    return _union([x.select("viewer_id", "event_id") for x in (managed, acct, tech)]).distinct()


# (user, job) pairs a user can manage, in SQL.
MANAGEABLE_JOBS_SQL = """
select distinct u.id user_id, j.id job_id from users u join jobs j on j.business_id = u.business_id
where coalesce(u.is_active, true)
  and (u.role = 'ops_manager' or (u.role = 'operations_manager' and j.created_by = u.id))
"""

# Jobs each user may read, in SQL.
VISIBLE_JOBS_SQL = """
select distinct u.id viewer_id, j.id job_id from users u join jobs j on j.business_id = u.business_id
where u.role in ('ops_manager', 'accountant')
   or (u.role = 'operations_manager' and j.created_by = u.id)
   or (u.role = 'technician' and j.technician_id = u.id)
"""

# Active technicians each delegate may assign, in SQL.
ASSIGNABLE_TECHNICIANS_SQL = """
select distinct d.id viewer_id, t.id technician_id from users d join users t on t.business_id = d.business_id
where d.role = 'operations_manager' and t.role = 'technician' and coalesce(t.is_active, true)
"""

# Department rows each user may read, in SQL.
VISIBLE_DEPARTMENT_ROWS_SQL = """
select distinct * from (
  select u.id viewer_id, 'inventory_items' table_name, i.id row_id from users u
    join inventory_items i on i.business_id = u.business_id where u.role in ('ops_manager', 'store_manager')
  union all select u.id, 'suppliers', s.id from users u join suppliers s on s.business_id = u.business_id
    where u.role in ('ops_manager', 'store_manager', 'accountant')
  union all select u.id, 'customers', c.id from users u join customers c on c.business_id = u.business_id
    where u.role in ('ops_manager', 'operations_manager', 'accountant')
  union all select u.id, 'material_requests', r.id from users u join material_requests r on r.business_id = u.business_id
    where u.role in ('ops_manager', 'store_manager') or r.technician_id = u.id)
"""

# Tenant, role and flags of every caller in the log, in SQL.
RESOLVED_ACTORS_SQL = """
select a.actor_id, u.id is not null known, u.business_id, u.role,
       coalesce(u.role = 'ops_manager', false) is_owner, coalesce(u.role = 'ops_manager', false) is_manager,
       coalesce(u.role in ('store_manager', 'ops_manager'), false) is_store, u.is_active
from (select distinct actor_id from workshop_commands where actor_id is not null) a
left join users u on u.id = a.actor_id
"""

# Profile-photo objects each user may read, and whether they may write them, in SQL.
PROFILE_MEDIA_SCOPE_SQL = """
with o as (select distinct profile_photo_path object_name from users where profile_photo_path is not null)
select distinct u.id viewer_id, o.object_name, coalesce(split_part(o.object_name, '/', 2) = u.id, false) can_write
from o join users u on split_part(o.object_name, '/', 1) = u.business_id
"""

# Costing rows, material lines and invoices each user may read, in SQL.
VISIBLE_JOB_RECORDS_SQL = """
with m as (
  select distinct u.id user_id, j.id job_id from users u join jobs j on j.business_id = u.business_id
  where coalesce(u.is_active, true)
    and (u.role = 'ops_manager' or (u.role = 'operations_manager' and j.created_by = u.id))),
rows_ as (
  select 'job_costing' table_name, id row_id, business_id, job_id from job_costing
  union all select 'job_material_items', id, business_id, job_id from job_material_items
  union all select 'invoices', id, business_id, job_id from invoices)
select distinct * from (
  select m.user_id viewer_id, r.table_name, r.row_id from rows_ r join m on m.job_id = r.job_id
    join users u on u.id = m.user_id where u.business_id = r.business_id
  union all select u.id, r.table_name, r.row_id from rows_ r join users u on u.business_id = r.business_id
    where (r.table_name = 'job_material_items' and u.role = 'accountant')
       or (r.table_name = 'invoices' and u.role in ('ops_manager', 'accountant')))
"""

# Labour quotes and technician payments each user may read, in SQL.
VISIBLE_LABOUR_RECORDS_SQL = """
with m as (
  select distinct u.id user_id, u.role, j.id job_id from users u join jobs j on j.business_id = u.business_id
  where coalesce(u.is_active, true)
    and (u.role = 'ops_manager' or (u.role = 'operations_manager' and j.created_by = u.id))),
rows_ as (
  select 'technician_quotes' table_name, id row_id, business_id, job_id, technician_id from technician_quotes
  union all select 'technician_payments', id, business_id, job_id, technician_id from technician_payments)
select distinct * from (
  select u.id viewer_id, r.table_name, r.row_id from rows_ r join users u on u.business_id = r.business_id
  where r.technician_id = u.id
     or (r.table_name = 'technician_quotes' and u.role = 'accountant')
     or (r.table_name = 'technician_payments' and u.role in ('ops_manager', 'accountant'))
  union all select m.user_id, r.table_name, r.row_id from rows_ r join m on m.job_id = r.job_id
    join users u on u.id = m.user_id
  where u.business_id = r.business_id
    and (r.table_name = 'technician_quotes' or m.role = 'operations_manager'))
"""


def _row_facts(name: str, df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per distinct row: tenant, its job's tenant and creator, and the technician named on it."""
    none = F.lit(None).cast("string")
    if name == "jobs":
        return df.select(F.col("id").alias("row_id"), F.col("business_id").alias("_t"),
                         F.col("business_id").alias("_jb"), F.col("created_by").alias("_cr"),
                         F.col("technician_id").alias("_jt"), none.alias("_rt")).distinct()
    rt = F.col("technician_id") if "technician_id" in df.columns else none
    base = df.select(F.col("id").alias("row_id"), F.col("business_id").alias("_t"),
                     (F.col("job_id") if "job_id" in df.columns else none).alias("job_id"), rt.alias("_rt")).distinct()
    j = jobs.select(F.col("id").alias("job_id"), F.col("business_id").alias("_jb"), F.col("created_by").alias("_cr"))
    return base.join(j, "job_id", "left").select("row_id", "_t", "_jb", "_cr", none.alias("_jt"), "_rt")


ROLES = (OWNER, DELEGATE, STORE, ACCOUNTANT, TECHNICIAN)


def _tenant_wide(name: str, role: str, is_active: bool) -> Column:
    """Rows of the viewer's tenant a role class may read regardless of who the viewer is."""
    managed_tenant = F.lit(is_active) & (F.col("_jb") == F.col("_t"))
    table = {
        "jobs": {OWNER: F.lit(True), ACCOUNTANT: F.lit(True)},
        "job_costing": {OWNER: managed_tenant},
        "job_material_items": {OWNER: managed_tenant, ACCOUNTANT: F.lit(True)},
        "invoices": {OWNER: F.lit(True), ACCOUNTANT: F.lit(True)},
        "technician_quotes": {OWNER: managed_tenant, ACCOUNTANT: F.lit(True)},
        "technician_payments": {OWNER: F.lit(True), ACCOUNTANT: F.lit(True)},
        "inventory_items": {OWNER: F.lit(True), STORE: F.lit(True)},
        "suppliers": {OWNER: F.lit(True), STORE: F.lit(True), ACCOUNTANT: F.lit(True)},
        "customers": {OWNER: F.lit(True), DELEGATE: F.lit(True), ACCOUNTANT: F.lit(True)},
        "material_requests": {OWNER: F.lit(True), STORE: F.lit(True)},
    }
    return F.coalesce(table[name].get(role, F.lit(False)), F.lit(False))


def _named(name: str) -> Column:
    """Rows readable because they name the viewer (``_v``, with ``_role`` and ``_active``)."""
    v = F.col("_v")
    creator = (F.col("_role") == DELEGATE) & F.col("_active") & (F.col("_jb") == F.col("_t")) & (F.col("_cr") == v)
    rules = {
        "jobs": ((F.col("_role") == DELEGATE) & (F.col("_cr") == v)) | ((F.col("_role") == TECHNICIAN) & (F.col("_jt") == v)),
        "job_costing": creator, "job_material_items": creator, "invoices": creator,
        "technician_quotes": (F.col("_rt") == v) | creator,
        "technician_payments": (F.col("_rt") == v) | creator,
        "material_requests": F.col("_rt") == v,
    }
    return F.coalesce(rules.get(name, F.lit(False)), F.lit(False))


def visible_row_counts(users: DataFrame, jobs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(viewer_id, table_name, rows_visible) without materialising (viewer, row) pairs.

    Every user has one role, so a viewer's count is the rows their role class
    reads tenant-wide plus the rows that grant them access by naming them
    (as creator or technician) and are not already tenant-wide for that class.
    Both parts are aggregations over rows: per (tenant, class) and per named user.
    """
    classes = [(r, a) for r in ROLES for a in (True, False)]
    viewers = users.select(F.col("id").alias("viewer_id"), F.col("business_id").alias("_t"),
                           F.col("role").alias("_role"), active().alias("_active"))
    wide, named = [], []
    for name, df in tables.items():
        # Row ids are unique per table (exact copies aside), so one fact row per id and plain counts.
        facts = _row_facts(name, df, jobs).dropDuplicates(["row_id"])
        aggs = [F.count(F.when(_tenant_wide(name, r, a), F.lit(1))).alias(f"{r}|{a}") for r, a in classes]
        per_tenant = facts.groupBy("_t").agg(*aggs)
        stack = ", ".join(f"'{r}', {str(a).lower()}, `{r}|{a}`" for r, a in classes)
        wide.append(per_tenant.selectExpr("_t", f"stack({len(classes)}, {stack}) as (_role, _active, n)")
                    .withColumn("table_name", F.lit(name)))
        people = [c for c in ("_cr", "_jt", "_rt")]
        pairs = reduce(lambda a, b: a.unionByName(b),
                       [facts.filter(F.col(c).isNotNull()).withColumn("_v", F.col(c)) for c in people]).distinct()
        p = pairs.join(viewers.withColumnRenamed("viewer_id", "_v").withColumnRenamed("_t", "_vt"), "_v")
        p = p.filter((F.col("_vt") == F.col("_t")) & _named(name))
        cls_wide = reduce(lambda a, b: a.when((F.col("_role") == b[0]) & (F.col("_active") == b[1]),
                                              _tenant_wide(name, *b)),
                          classes[1:], F.when((F.col("_role") == classes[0][0]) & (F.col("_active") == classes[0][1]),
                                              _tenant_wide(name, *classes[0])))
        p = p.filter(~F.coalesce(cls_wide, F.lit(False)))
        named.append(p.groupBy(F.col("_v").alias("viewer_id")).agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("table_name", F.lit(name)))
    w = (viewers.join(reduce(lambda a, b: a.unionByName(b), wide), ["_t", "_role", "_active"])
         .select("viewer_id", "table_name", "n"))
    both = w.unionByName(reduce(lambda a, b: a.unionByName(b), named))
    return (both.groupBy("viewer_id", "table_name").agg(F.sum("n").alias("rows_visible"))
            .filter(F.col("rows_visible") > 0))
