"""Access to the landed source tables of a lake folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of a landed table under a lake folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; columns are pruned and filters pushed to the scan."""
    return spark.read.parquet(table_path(root, name))
