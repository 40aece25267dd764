"""Small tables built in tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from steelyard.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.TimestampType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def commands(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Command rows; ``args`` may be a dict (dumped to JSON) or raw text. seq defaults to position."""
    out = []
    for i, r in enumerate(rows):
        args = r.get("args", {})
        out.append({"cmd_id": r.get("cmd_id", f"c{i:03d}"), "seq": r.get("seq", i + 1),
                    "ts": r.get("ts", T0 + dt.timedelta(hours=i)), "ingested_at": r.get("ingested_at", T0 + dt.timedelta(hours=i)),
                    "actor_id": r.get("actor_id"), "command": r["command"], "target_id": r.get("target_id"),
                    "args": args if isinstance(args, str) else json.dumps(args)})
    return table(spark, "workshop_commands", out)


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# Made up for the tests: one tenant "b1" with an owner, a delegate, a store manager,
# an accountant and two technicians, and a second tenant "b2" with its own owner.
STAFF = [
    {"id": "own", "business_id": "b1", "full_name": "Ona Owner", "role": "ops_manager"},
    {"id": "del", "business_id": "b1", "full_name": "Dee Delegate", "role": "operations_manager"},
    {"id": "sto", "business_id": "b1", "full_name": "Sam Store", "role": "store_manager"},
    {"id": "acc", "business_id": "b1", "full_name": "Ann Accounts", "role": "accountant"},
    {"id": "t1", "business_id": "b1", "full_name": "Tom Tech", "role": "technician"},
    {"id": "t2", "business_id": "b1", "full_name": "Tia Tech", "role": "technician", "is_active": False},
    {"id": "own2", "business_id": "b2", "full_name": "Oli Other", "role": "ops_manager"},
]
