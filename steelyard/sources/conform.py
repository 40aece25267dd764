"""Loading raw or older extracts into the declared schemas.

Conforming casts every present column to its declared type (``try_cast``:
a value that does not convert becomes NULL and is counted as failed), fills
an absent column with its declared default and never replaces an explicit
NULL. Ingesting also splits rows into clean and quarantined ones and writes
exact repeats once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.functions.columns import parse_args
from steelyard.operators.quality import constraint_rules
from steelyard.sources.schemas import DEFAULTS, SCHEMAS
from steelyard.sources.sinks import write_table

WORKSHOP_TABLES = ("users", "customers", "jobs", "job_costing", "job_material_items", "technician_quotes",
                   "invoices", "technician_payments", "inventory_items", "suppliers", "material_requests")


def _converted(raw: DataFrame, name: str) -> list[tuple[str, Column, Column]]:
    """(column, converted value, failed flag) for each declared column of a table."""
    out = []
    for f in SCHEMAS[name].fields:
        if f.name in raw.columns:
            src = F.col(f.name)
            same = raw.schema[f.name].dataType == f.dataType
            val = src if same else src.try_cast(f.dataType)
            out.append((f.name, val, src.isNotNull() & val.isNull()))
        else:
            default = DEFAULTS.get(name, {}).get(f.name)
            out.append((f.name, F.lit(default).cast(f.dataType), F.lit(False)))
    return out


def conform(raw: DataFrame, name: str) -> DataFrame:
    """The table in its declared schema (names, types, defaults for absent columns)."""
    return raw.select(*[val.alias(col) for col, val, _ in _converted(raw, name)])


def conform_report(raw: DataFrame, name: str) -> DataFrame:
    """Per declared column: rows, NULLs after conversion and failed conversions, in one scan."""
    conv = _converted(raw, name)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (col, val, failed) in enumerate(conv):
        aggs += [F.count_if(val.isNull()).alias(f"n{i}"), F.count_if(failed).alias(f"f{i}")]
    one = raw.agg(*aggs)
    stack = ", ".join(f"'{col}', n{i}, f{i}" for i, (col, _, _) in enumerate(conv))
    return one.selectExpr(f"'{name}' as table_name", "n_rows",
                          f"stack({len(conv)}, {stack}) as (column_name, n_null, n_failed)").select(
        "table_name", "column_name", "n_rows", "n_null", "n_failed")


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read an extract as it is (Parquet, CSV with header, or JSON lines)."""
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.parquet(path)


def conform_tables(spark: SparkSession, root: str, out: str | None = None,
                   names: tuple[str, ...] = WORKSHOP_TABLES) -> DataFrame:
    """Report per (table, column); with ``out``, also write each conformed table there."""
    reports = []
    for name in names:
        raw = read_raw(spark, root, name)
        if out:
            write_table(conform(raw, name), f"{out}/{name}")
        reports.append(conform_report(raw, name))
    return reduce(lambda a, b: a.unionByName(b), reports)


def broken_rules(df: DataFrame, name: str) -> Column:
    """Rules a conformed row breaks: a NULL first column, a check, or (for commands) non-object args."""
    first = SCHEMAS[name].fields[0].name
    rules = [F.when(F.col(first).isNull(), F.lit(f"{first}_null"))]
    rules += [F.when(cond, F.lit(rule)) for rule, cond in constraint_rules().get(name, [])]
    if name == "workshop_commands":
        kind = F.schema_of_variant(parse_args(F.col("args")))
        rules.append(F.when(~F.coalesce(kind.startswith("OBJECT"), F.lit(False)), F.lit("args_not_object")))
    return F.array_compact(F.array(*rules))


def ingest_workshop_extracts(spark: SparkSession, root: str, out: str,
                             names: tuple[str, ...] = WORKSHOP_TABLES + ("workshop_commands",)) -> DataFrame:
    """Validate every extract, write clean snapshots and quarantined rows; one count row per table."""
    counts = []
    for name in names:
        df = conform(read_raw(spark, root, name), name)
        rows = df.distinct().withColumn("_broken", broken_rules(df, name))
        good = rows.filter(F.size("_broken") == 0).drop("_broken")
        bad = rows.filter(F.size("_broken") > 0)
        write_table(good, f"{out}/clean/{name}")
        write_table(bad.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"),
                               F.col("_broken").alias("rules")), f"{out}/quarantine/{name}")
        # Three counts per table: small scalars, gathered on the driver into a report row.
        counts.append((name, df.count(), spark.read.parquet(f"{out}/clean/{name}").count(),
                       spark.read.parquet(f"{out}/quarantine/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_written long, "
                                         "rows_quarantined long")
