"""Exploration helpers: column profiles and ordered previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in schema order: ordinal, name, Spark type name, non-null and row counts.

    All counts come from a single aggregate pass; the result is unpivoted with ``inline``.
    """
    fields = df.schema.fields
    counts = df.agg(F.count("*").alias("_n"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows), F.col("_n").alias("n_rows"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows; an order makes the preview repeatable (a top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
