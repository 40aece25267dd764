from steelyard.operators import access, costing, quality
from steelyard.sources.schemas import SCHEMAS
from tests.helpers import STAFF, T0, commands, rows, table


def test_staff_id_clashes_ignore_blanks_and_leading_spaces(spark):
    users = table(spark, "users", [
        {"id": "u1", "business_id": "b1", "id_number": "AB1"}, {"id": "u2", "business_id": "b1", "id_number": "ab1"},
        {"id": "u3", "business_id": "b1", "id_number": "  "}, {"id": "u4", "business_id": "b1", "id_number": "  "},
        {"id": "u5", "business_id": "b1", "id_number": " AB1"}, {"id": "u6", "business_id": "b2", "id_number": "AB1"},
        {"id": "u7", "business_id": "b1", "id_number": None}])
    assert rows(quality.duplicate_staff_ids(users), "user_id", "id_key", "n_users") == [("u1", "ab1", 2), ("u2", "ab1", 2)]


def test_visibility_follows_roles_and_tenants(spark):
    users = table(spark, "users", STAFF + [{"id": "t3", "business_id": "b2", "role": "technician"}])
    jobs = table(spark, "jobs", [{"id": "j1", "business_id": "b1", "created_by": "del", "technician_id": "t1"},
                                 {"id": "j2", "business_id": "b1", "created_by": "own", "technician_id": "t3"}])
    got = rows(access.visible_jobs(users, jobs), "viewer_id", "job_id")
    assert got == [("acc", "j1"), ("acc", "j2"), ("del", "j1"), ("own", "j1"), ("own", "j2"), ("t1", "j1")]
    manage = rows(access.manageable_jobs(users, jobs), "user_id", "job_id")
    assert manage == [("del", "j1"), ("own", "j1"), ("own", "j2")]


def test_constraint_rules_and_null_conditions(spark):
    lines = table(spark, "job_material_items", [
        {"id": "l1", "description": "  ", "quantity": 0, "unit_price": -1},
        {"id": "l2", "description": None, "quantity": None, "unit_price": None}])
    jobs = table(spark, "jobs", [{"id": "j1", "status": "Quoted", "current_stage": None}])
    got = rows(quality.constraint_violations({"job_material_items": lines, "jobs": jobs}), "table_name", "row_id", "rule")
    assert got == [("job_material_items", "l1", "description_blank"), ("job_material_items", "l1", "quantity_not_positive"),
                   ("job_material_items", "l1", "unit_price_negative"), ("jobs", "j1", "status_domain")]


def test_keyed_upsert_is_idempotent(spark):
    rows_in = [{"id": "a", "business_id": "b1", "job_id": "j1", "materials_cost": 1, "created_at": "2026-01-02T00:00:00",
                "updated_at": "2026-01-02T00:00:00"},
               {"id": "b", "business_id": "b1", "job_id": "j1", "materials_cost": None, "created_at": "2026-01-01T00:00:00",
                "updated_at": "2026-01-03T00:00:00"}]
    c = table(spark, "job_costing", rows_in + rows_in[:1])
    once = quality.merge_costing(c)
    got = once.collect()[0]
    assert (got["id"], got["materials_cost"], str(got["created_at"])) == ("b", None, "2026-01-01 00:00:00")
    twice = quality.merge_costing(once.select(*c.columns))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_direct_writes_follow_job_and_role_rules(spark):
    users = table(spark, "users", STAFF)
    jobs = table(spark, "jobs", [{"id": "j1", "business_id": "b1", "created_by": "del", "technician_id": "t1"},
                                 {"id": "j2", "business_id": "b1", "created_by": "own"}])

    def row(**c):
        return {"id": "x", "business_id": "b1", "job_id": None, "created_by": None, "requested_by": None, "technician_id": None,
                "item_id": None} | c
    writes = [
        ("delegate_invoice", "del", "invoices", "insert", None, row(job_id="j1"), True),
        ("other_delegate_job", "del", "job_costing", "update", row(job_id="j1"), row(job_id="j2"), False),
        ("owner_costing", "own", "job_costing", "update", row(job_id="j2"), row(job_id="j2"), True),
        ("foreign_owner", "own2", "job_costing", "delete", row(job_id="j2"), None, False),
        ("technician_message", "t1", "job_messages", "insert", None, row(job_id="j1"), True),
        ("technician_costing", "t1", "job_costing", "insert", None, row(job_id="j1"), False),
        ("store_item", "sto", "inventory_items", "update", row(), row(business_id="b2"), False),
        ("labour_quote", "own", "technician_quotes", "insert", None, row(job_id="j1"), False),
    ]
    schema = SCHEMAS["row_changes"]
    feed = spark.createDataFrame([(w[0], None, w[1], w[2], w[3], w[4], w[5]) for w in writes] * 2, schema)
    got = {r["change_id"]: r["allowed"] for r in access.authorize_changes(feed, users, jobs).collect()}
    assert got == {w[0]: w[6] for w in writes}


def test_oversized_number_rejects_only_its_own_list(spark):
    cmds = commands(spark, [
        {"command": "save_job_costing", "args": {"items": [{"description": "beam", "quantity": 500000000000, "unit_price": 2}]}},
        {"command": "save_job_costing", "args": {"items": [{"description": "bolt", "quantity": 2, "unit_price": 3}]}}])
    assert [r["cmd_id"] for r in costing.explode_material_items(cmds).collect()] == ["c001"]


def test_direct_writes_follow_the_access_rules(spark):
    users = table(spark, "users", STAFF)
    jobs = table(spark, "jobs", [{"id": "j1", "business_id": "b1", "created_by": "del", "technician_id": "t1"}, {"id": "j2", "business_id": "b1", "created_by": "own"}])
    image = lambda business="b1", job=None, by=None: ("r", business, job, None, by, None, None)
    cases = [
        ("owner, complaint without a job", "own", "complaints", image(), True), ("delegate, the same", "del", "complaints", image(), False),
        ("delegate, own job", "del", "complaints", image(job="j1"), True), ("delegate, another's job", "del", "complaints", image(job="j2"), False),
        ("owner, message without a job", "own", "job_messages", image(), True), ("technician, assigned job", "t1", "job_messages", image(job="j1"), True),
        ("technician, another job", "t1", "job_messages", image(job="j2"), False), ("author of a request", "t1", "ncr_approval_requests", image(job="j2", by="t1"), True),
        ("other tenant", "own2", "complaints", image(), False), ("quotes take no direct writes", "own", "technician_quotes", image(job="j1"), False)]
    changes = spark.createDataFrame([(name, T0, actor, t, "insert", None, row) for name, actor, t, row, _ in cases], SCHEMAS["row_changes"])
    got = dict(rows(access.authorize_changes(changes, users, jobs), "change_id", "allowed"))
    assert got == {name: allowed for name, *_, allowed in cases}
