"""Helpers shared by the corpus operators: row identity and safe column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of the corpus formats: space and the ASCII control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add a unique number per row, so that rows with null or repeated ids can be told apart.

    The number is stable for tables read from files: every scan of the same files deals the same
    rows to the same tasks.  Write other frames to a table first.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def text_or_empty(column: str = "text") -> Column:
    """The column as text, null counting as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def drop_rows(docs: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``docs``, numbered in ``row``, without the rows numbered in ``dropped``, and without the number."""
    return docs.join(dropped.select(F.col(row)), row, "left_anti").drop(row).select(*[F.col(f"`{c}`") for c in docs.columns if c != row])
