"""Readers for workshop snapshot tables and the command log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table from ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily read snapshot tables of one folder.

    Each attribute is a DataFrame read with the declared schema, so Catalyst
    prunes columns and pushes filters into the Parquet scan per use.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint_commands: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint_commands = checkpoint_commands

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @cached_property
    def job_costing(self) -> DataFrame:
        return self.table("job_costing")

    @cached_property
    def job_material_items(self) -> DataFrame:
        return self.table("job_material_items")

    @cached_property
    def technician_quotes(self) -> DataFrame:
        return self.table("technician_quotes")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @cached_property
    def technician_payments(self) -> DataFrame:
        return self.table("technician_payments")

    @cached_property
    def inventory_items(self) -> DataFrame:
        return self.table("inventory_items")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @cached_property
    def material_requests(self) -> DataFrame:
        return self.table("material_requests")

    @cached_property
    def workshop_commands(self) -> DataFrame:
        return self.table("workshop_commands")

    @cached_property
    def all_commands(self) -> DataFrame:
        """The whole log, one row per cmd_id.

        Jobs that cut the log into many branches ask for it to be
        checkpointed once into the shared checkpoint folder, so the branches
        read the clean log instead of re-scanning and re-shuffling it.
        """
        log = distinct_commands(self.workshop_commands)
        if self.checkpoint_commands:
            from steelyard.session import checkpoint_root
            checkpoint_root(self.spark)
            log = log.checkpoint(eager=True)
        return log

    def commands(self, *names: str) -> DataFrame:
        """Commands of the given kinds, one row per cmd_id.

        Every kind is cut from the same de-duplicated log, so a job that
        needs several kinds scans and shuffles the log once (Spark reuses
        the identical exchange).
        """
        return self.all_commands.filter(F.col("command").isin(*names)) if names else self.all_commands


def distinct_commands(log: DataFrame, *names: str) -> DataFrame:
    """One row per cmd_id of the log, for the given command kinds.

    Re-delivered copies are identical apart from their arrival time, so the
    earliest ``ingested_at`` is kept. The kind filter reaches the Parquet scan.
    """
    if names:
        log = log.filter(F.col("command").isin(*names))
    return (log.groupBy("cmd_id")
            .agg(F.min("seq").alias("seq"), F.min("ts").alias("ts"),
                 F.min("ingested_at").alias("ingested_at"),
                 F.first("actor_id", ignorenulls=True).alias("actor_id"),
                 F.first("command", ignorenulls=True).alias("command"),
                 F.first("target_id", ignorenulls=True).alias("target_id"),
                 F.first("args", ignorenulls=True).alias("args")))


def latest_per(df: DataFrame, key: str, order: list[Column] | None = None) -> DataFrame:
    """Keep one row per ``key``: greatest ``updated_at``, then greatest ``id``."""
    from pyspark.sql import Window
    order = order or [F.col("updated_at").desc_nulls_last(), F.col("id").desc_nulls_last()]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
