"""ID numbers and roles of team members over time."""

import pytest
from steelyard.plans import runs
from tests.helpers import STAFF, commands, table


def profile(**changed):
    # Made up for the test.
    return {"full_name": "Pat Person", "email": "Pat@Example.org", "phone": "1", "location": "Here", "id_number": "N1"} | changed


def edit(cmd, seq, target, actor="own", **changed):
    return {"cmd_id": cmd, "seq": seq, "actor_id": actor, "command": "update_team_member", "target_id": target, "args": profile(**changed)}


def create(cmd, seq, actor="own", **changed):
    return {"cmd_id": cmd, "seq": seq, "actor_id": actor, "command": "create_team_member", "args": profile(**changed)}


@pytest.fixture
def users(spark):
    numbers = {"t1": "AB1", "t2": "cd2", "own2": "AB1"}
    return table(spark, "users", [u | {"id_number": numbers.get(u["id"])} for u in STAFF])


def test_roster_run_writes_every_user_and_verdict(spark, small_dir, scratch):
    result = runs.staff_roster_run(spark, small_dir, f"{scratch}/out")
    kinds = ("register_business", "create_team_member", "update_team_member", "remove_team_member", "set_my_profile_photo")
    log = spark.read.parquet(f"{small_dir}/workshop_commands.parquet").filter(f"command IN {kinds}").select("cmd_id").distinct()
    verdicts = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/out/*/verdicts")
    assert verdicts.count() == log.count()
    new = verdicts.filter("accepted AND command IN ('register_business', 'create_team_member')").count()
    assert result.count() == spark.read.parquet(f"{small_dir}/users.parquet").count() + new > new > 0
