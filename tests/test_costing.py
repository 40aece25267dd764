from decimal import Decimal

from steelyard.operators import costing
from tests.helpers import STAFF, commands, rows, table


def test_markup_and_clamping(spark):
    cost = table(spark, "job_costing", [
        {"id": "k1", "business_id": "b1", "job_id": "j1", "materials_cost": 100, "labor_cost": 50,
         "overhead_cost": 25, "margin_percent": 12.5, "updated_at": "2026-01-01T00:00:00"},
        {"id": "k2", "business_id": "b1", "job_id": "j2", "materials_cost": -5, "labor_cost": None,
         "overhead_cost": 10, "margin_percent": -3, "updated_at": "2026-01-01T00:00:00"}])
    lines = table(spark, "job_material_items", [])
    out = costing.price_jobs(cost, lines)
    assert rows(out, "job_id", "selling_price") == [("j1", Decimal("196.88")), ("j2", Decimal("10.00"))]


def test_stored_lines_replace_materials_and_latest_costing_counts(spark):
    cost = table(spark, "job_costing", [
        {"id": "a", "business_id": "b1", "job_id": "j1", "materials_cost": 999, "labor_cost": 0,
         "overhead_cost": 0, "margin_percent": 0, "updated_at": "2026-01-01T00:00:00"},
        {"id": "b", "business_id": "b1", "job_id": "j1", "materials_cost": 1, "labor_cost": 10,
         "overhead_cost": 0, "margin_percent": 0, "updated_at": "2026-01-02T00:00:00"}])
    line = {"id": "l1", "business_id": "b1", "job_id": "j1", "description": "bar", "quantity": 2.5,
            "unit_price": 10.01, "sort_order": 0, "created_at": "2026-01-01T00:00:00"}
    # An exact repeated line counts once; a line of another tenant does not count.
    lines = table(spark, "job_material_items", [line, line, {**line, "id": "l2", "business_id": "b9"}])
    out = costing.price_jobs(cost, lines).collect()[0]
    assert out["materials"] == Decimal("25.03") and out["selling_price"] == Decimal("35.03")


def test_material_list_rounding_and_shapes(spark):
    cmds = commands(spark, [
        {"cmd_id": "ok", "command": "save_job_costing",
         "args": {"items": [{"description": " Flat bar ", "quantity": 2.5, "unit_price": 10.01},
                            {"description": "Bolt", "quantity": "3", "unit_price": 0.335}]}},
        {"cmd_id": "tiny", "command": "save_job_costing",
         "args": {"items": [{"description": "Dust", "quantity": 0.0004, "unit_price": 1}]}},
        {"cmd_id": "obj", "command": "save_job_costing", "args": {"items": {}}},
        {"cmd_id": "nan", "command": "save_job_costing",
         "args": {"items": [{"description": "x", "quantity": "NaN", "unit_price": 1}]}},
        {"cmd_id": "bool", "command": "save_job_costing",
         "args": {"items": [{"description": "x", "quantity": True, "unit_price": 1}]}},
        {"cmd_id": "blank", "command": "save_job_costing",
         "args": {"items": [{"description": "   ", "quantity": 1, "unit_price": 1}]}},
        {"cmd_id": "empty", "command": "save_job_costing", "args": {"items": []}},
        {"cmd_id": "null", "command": "save_job_costing", "args": {"items": None}}])
    out = costing.explode_material_items(cmds)
    got = rows(out, "cmd_id", "sort_order", "description", "quantity", "unit_price", "line_total", "list_total")
    assert got == [("ok", 0, "Flat bar", Decimal("2.500"), Decimal("10.01"), Decimal("25.03"), Decimal("26.04")),
                   ("ok", 1, "Bolt", Decimal("3.000"), Decimal("0.34"), Decimal("1.02"), Decimal("26.04"))]
    from pyspark.sql import functions as F
    from steelyard.functions.columns import parse_args
    states = dict(rows(cmds.select("cmd_id", costing.material_list(parse_args(F.col("args")))["state"].alias("s")),
                       "cmd_id", "s"))
    assert states == {"ok": "list", "tiny": "invalid", "obj": "invalid", "nan": "invalid", "bool": "invalid",
                      "blank": "invalid", "empty": "empty", "null": "none"}


def test_create_jobs_guards(spark):
    users = table(spark, "users", STAFF)
    customers = table(spark, "customers", [{"id": "cu1", "business_id": "b1"}, {"id": "cu2", "business_id": "b2"}])
    base = {"customer_id": "cu1", "technician_id": "t1", "product_type": " Gate ", "dimensions": "2 x 1 m",
            "finish": "Galvanised", "deadline": "2026-03-01", "materials": 100, "labor": 50, "overhead": 25,
            "margin": 12.5, "quoted_price": 1}
    cmds = commands(spark, [
        {"cmd_id": "ok", "actor_id": "del", "command": "create_job", "args": base},
        {"cmd_id": "anon", "actor_id": "ghost", "command": "create_job", "args": base},
        {"cmd_id": "tech", "actor_id": "t1", "command": "create_job", "args": base},
        {"cmd_id": "cust", "actor_id": "own", "command": "create_job", "args": {**base, "customer_id": "cu2"}},
        {"cmd_id": "notech", "actor_id": "own", "command": "create_job", "args": {**base, "technician_id": None}},
        {"cmd_id": "nodead", "actor_id": "own", "command": "create_job", "args": {**base, "deadline": None}},
        {"cmd_id": "junk", "actor_id": "own", "command": "create_job", "args": {**base, "labor": "1,5"}}])
    out = {r["cmd_id"]: r for r in costing.create_jobs_flat(cmds, users, customers).collect()}
    assert out["ok"]["accepted"] and out["ok"]["job_id"] == "ok" and out["ok"]["product_type"] == "Gate"
    assert out["ok"]["quoted_price"] == Decimal("196.88") and out["ok"]["business_id"] == "b1"
    assert [k for k, r in sorted(out.items()) if not r["accepted"]] == ["anon", "cust", "junk", "nodead", "notech", "tech"]


def test_itemised_creation_needs_active_technician_and_valid_list(spark):
    users = table(spark, "users", STAFF)
    customers = table(spark, "customers", [{"id": "cu1", "business_id": "b1"}])
    base = {"customer_id": "cu1", "technician_id": "t1", "product_type": "Gate", "dimensions": "d", "finish": "f",
            "deadline": "2026-03-01", "materials": 500, "labor": 0, "overhead": 0, "margin": 0,
            "items": [{"description": "Bar", "quantity": 2, "unit_price": 10}]}
    cmds = commands(spark, [
        {"cmd_id": "ok", "actor_id": "own", "command": "create_job_itemised", "args": base},
        {"cmd_id": "inactive", "actor_id": "own", "command": "create_job_itemised", "args": {**base, "technician_id": "t2"}},
        {"cmd_id": "nolist", "actor_id": "own", "command": "create_job_itemised", "args": {**base, "items": []}},
        {"cmd_id": "bad", "actor_id": "own", "command": "create_job_itemised", "args": {**base, "items": "x"}}])
    out = {r["cmd_id"]: r for r in costing.create_jobs_itemised(cmds, users, customers).collect()}
    assert (out["ok"]["accepted"], out["ok"]["n_lines"], out["ok"]["quoted_price"]) == (True, 1, Decimal("20.00"))
    assert (out["nolist"]["accepted"], out["nolist"]["n_lines"], out["nolist"]["quoted_price"]) == (True, 0, Decimal("500.00"))
    assert not out["inactive"]["accepted"] and not out["bad"]["accepted"]
