"""Writing run outputs: new snapshot folders, verdicts and the applied-seq marker."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from steelyard.session import run_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a snapshot table to a new location (never in place).

    With ``partition_by``, rows of one folder are brought together first (those
    of a large one in several tasks), so that not every task writes a file into
    every folder.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_marker(spark: SparkSession, folder: str) -> dict | None:
    """The newest marker of a finished run in ``folder``, or None.

    A marker is {"n", "applied_seq", "seen_until", "gen", "sources"}: its
    number, the last applied seq, the latest arrival in the log that the run
    read, the run's generation folder and the folder of each snapshot.
    """
    try:
        rows = spark.read.option("recursiveFileLookup", True).text(f"{folder}/_applied").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    markers = [json.loads(r["value"]) for r in rows]
    return max(markers, key=lambda m: m["n"]) if markers else None


def write_marker(spark: SparkSession, folder: str, applied_seq: int | None, gen: str,
                 written: list[str], previous: dict | None, seen_until: str | None = None) -> None:
    """Record a finished run as a new marker; earlier markers are left in place.

    Tables this run wrote are read from ``gen`` next time; the others keep the
    generation that last wrote them.
    """
    n = (previous["n"] + 1) if previous else 1
    sources = dict(previous.get("sources", {})) if previous else {}
    sources.update({t: gen for t in written})
    value = json.dumps({"n": n, "applied_seq": applied_seq, "seen_until": seen_until, "gen": gen, "sources": sources})
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("errorifexists") \
        .text(f"{folder}/_applied/m-{n:08d}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table into the shared checkpoint folder and read it back.

    Everything derived from the result starts from the files, so the work
    behind them is done once, also when an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
