"""Snapshots in buckets by key, so that a small change set rewrites few files.

A row's bucket follows from its key. Merging changes reads and rewrites only the
buckets that hold a changed key; a manifest names the current files of every
bucket. It is written last, so a merge that fails leaves the snapshot as it was,
and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """The newest manifest of a snapshot, or None: its number, key, number of buckets, and version per bucket."""
    try:
        rows = spark.read.option("recursiveFileLookup", True).text(f"{folder}/_manifests").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max((json.loads(r["value"]) for r in rows), key=lambda m: m["n"], default=None)


def read_buckets(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame | None:
    """The current rows of a snapshot, of all buckets or some; None where no bucket holds any."""
    manifest = read_manifest(spark, folder)
    versions = {} if manifest is None else manifest["versions"]
    paths = [f"{folder}/bucket={b}/version={v}" for b, v in versions.items() if only is None or int(b) in only]
    return spark.read.option("basePath", folder).parquet(*paths).drop("bucket", "version") if paths else None


def merge_into_buckets(changes: DataFrame, key: str, folder: str, merge: Callable[[DataFrame], DataFrame], buckets: int = 64) -> list[int]:
    """Merge changed rows into the snapshot in ``folder``; return the buckets that were rewritten.

    ``merge`` turns old and changed rows of the same keys into current ones. It
    must give the same whether changes come at once or one after another.
    ``buckets`` counts for a new snapshot only.
    """
    spark = changes.sparkSession
    manifest = read_manifest(spark, folder) or {"n": 0, "key": key, "buckets": buckets, "versions": {}}
    if manifest["key"] != key:
        raise ValueError(f"the snapshot is kept by {manifest['key']}, not {key}")
    place = _bucket(key, manifest["buckets"])
    touched = sorted(r["bucket"] for r in changes.select(place.alias("bucket")).distinct().collect())
    if not touched:
        return []
    old = read_buckets(spark, folder, touched)
    rows = merge(changes if old is None else old.unionByName(changes.select(old.columns)))
    version = uuid.uuid4().hex
    (rows.withColumn("bucket", place).withColumn("version", F.lit(version)).repartition("bucket")
     .write.mode("append").partitionBy("bucket", "version").parquet(folder))
    manifest["n"] += 1
    manifest["versions"] |= {str(b): version for b in touched}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.text(f"{folder}/_manifests/m-{manifest['n']:08d}")
    return touched
