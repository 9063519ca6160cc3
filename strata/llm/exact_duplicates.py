"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch is reduced to one row per digest,
anti-joined with the index by sort-merge without moving the index, and its new digests are appended,
so that a later batch finds them.  Only digests and ids are shuffled, never texts.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import SPACES, drop_rows, free_name, number_rows, text_or_empty
from strata.session import scratch_path
from strata.sources.lake import path_exists
from strata.sources.tables import load


def text_digest(column: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text with each run of white space as one space; null is empty."""
    return F.sha2(F.regexp_replace(text_or_empty(column), SPACES, " "), 256)


class DigestIndex:
    """The texts seen so far: one row per digest with the id of the row that stays.

    ``path`` is a shared folder that outlives the session; opening it again continues the index.
    ``buckets`` must stay the same for one index: choose it so that a bucket of the final index is
    100 to 200 MB, about 2 million digests.  Each batch has its own folder in it.  Used in a ``with``
    statement, the index is taken out of the session's catalog at the end; its files stay.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets, self.table = spark, buckets, f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT, keep_row BIGINT, batch STRING) USING parquet "
            f"PARTITIONED BY (batch) CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        if path_exists(spark, path):
            spark.catalog.recoverPartitions(self.table)

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def put(self, fresh: DataFrame, batch: str) -> None:
        """Make ``fresh`` the digests of ``batch``, in place of any it had; each task writes one sorted bucket."""
        rows = fresh.select("digest", "keep_id", "keep_row").repartition(self.buckets, "digest")
        rows.createOrReplaceTempView(view := f"fresh_{self.table}")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch = '{batch}') SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, row: str, batch: str | None = None) -> DataFrame:
    """Decide for each row of ``docs`` (doc_id, text, and unique numbers in ``row``) whether it stays,
    and add its text to the index.

    ``batch`` names these rows, in letters, digits, ``-`` and ``_``.  A run that broke off, or any other,
    can be repeated with the same name and rows: it replaces its own digests and decides as before.
    Without a name the rows count as new.

    Returns ``row``, doc_id, keep_id, group_size (rows of this batch with that text), kept and
    text_sha256.  Of equal texts in a batch the smallest doc_id stays, null ids last and ties by row
    number; a text of an earlier batch keeps that batch's row.  An empty batch returns no rows.
    """
    spark, batch = docs.sparkSession, batch or uuid.uuid4().hex
    if not re.fullmatch("[A-Za-z0-9_-]+", batch):
        raise ValueError(f"not a name for a batch: {batch!r}")
    digests = scratch_path(spark, "digests")
    docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), text_digest().alias("digest")).write.parquet(digests)
    rows = spark.read.parquet(digests)

    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = rows.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    fresh, path = groups.join(index.read().where(F.col("batch") != batch).hint("merge"), "digest", "left_anti"), scratch_path(spark, "new-digests")
    # Written first, as a table can't be replaced while it is read.
    fresh.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")).write.parquet(path)
    index.put(spark.read.parquet(path), batch)

    # Written so that the join below shuffles both sides, which lets Spark split a digest that
    # holds a large share of all rows.
    decisions = scratch_path(spark, "digest-groups")
    groups.select("digest", "group_size").join(index.read().hint("merge"), "digest").write.parquet(decisions)
    return rows.join(spark.read.parquet(decisions), "digest").select(
        F.col("row").alias(row), "doc_id", "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("keep_row") == F.col("row"))).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text, entered into a new index."""
    docs = number_rows(load(spark, folder, "documents").select("doc_id", "text"), "row")
    with DigestIndex(spark, scratch_path(spark, "digest-index")) as index:
        return deduplicate(docs, index, "row").drop("row")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` with one row for each text; all columns stay as they are."""
    row = free_name(docs, "row")
    numbered = number_rows(docs, row)
    with DigestIndex(spark, scratch_path(spark, "digest-index")) as index:
        decided = deduplicate(numbered, index, row)
    return drop_rows(numbered, decided.where(~F.col("kept")), row)
