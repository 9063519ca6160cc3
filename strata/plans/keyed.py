"""Keyed tables that are kept day by day: the newest state of every post, and the names of every account.

Layout under a table's folder::

    days/day=D/bucket=B/    what day D says about each key
    current/bucket=B/       the table: all days of the bucket, merged

A merge of one day or several replaces what the table knew of these days and writes only the buckets that
they hold or held keys of.  Days may come in any order, and a repeated day changes nothing.  A merge that
broke off is made good by merging its days again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import posts, users
from strata.sources.lake import empty_partitions, path_exists, write_partitions

# Post ids grow with time, at some 3.6e14 a day.  Posts of about three days share a bucket, so a day's
# search, which finds recent posts, touches few buckets however long the history is.
POST_IDS_A_BUCKET = 10**15
# Any day shows accounts of every age, so their buckets only bound what one merge of few accounts writes.
ACCOUNT_BUCKETS = 8

KEYED_POSTS = (
    "id string, author_id string, created_at string, text string, like_count long, quote_count long, reply_count long,"
    " retweet_count long, last_fetched_at timestamp, first_seen timestamp, n_seen long"
)
NAME_HISTORY = "id string, username string, name string, valid_from timestamp, valid_to timestamp, is_current boolean"


def merge_days(facts: DataFrame, table: str, days: list[dt.date], merged: Callable[[DataFrame], DataFrame]) -> None:
    """Let ``facts`` (with columns ``day`` and ``bucket``) be all that ``table`` knows of ``days``.

    ``merged`` makes the table's rows, with their bucket, from the facts of all days.
    """
    spark, in_days = facts.sparkSession, F.col("day").isin(days)
    facts = facts.persist(StorageLevel.MEMORY_AND_DISK)
    known = spark.read.schema(facts.schema).parquet(f"{table}/days") if path_exists(spark, f"{table}/days") else facts.limit(0)
    folders = lambda df: {(r.day, r.bucket) for r in df.select("day", "bucket").distinct().collect()}
    new, before = folders(facts), folders(known.where(in_days))
    buckets = sorted({bucket for _, bucket in new | before})
    others = known.where(F.col("bucket").isin(buckets) & ~in_days)
    rows = merged(others.unionByName(facts))
    write_partitions(rows, f"{table}/current", ["bucket"])
    if before - new:
        filled = {bucket for _, bucket in new | folders(others)}
        empty_partitions(rows, f"{table}/current", ["bucket"], [(b,) for b in buckets if b not in filled])
    # Written last: until then the table still knows which buckets the days touched before.
    write_partitions(facts, f"{table}/days", ["day", "bucket"])
    empty_partitions(facts, f"{table}/days", ["day", "bucket"], before - new)
    facts.unpersist()


def _post_bucket(post_id: Column) -> Column:
    """Posts by ranges of their ids; ids that are no numbers share bucket -1."""
    return F.coalesce(F.floor(post_id.try_cast("decimal(38,0)") / POST_IDS_A_BUCKET).cast("long"), F.lit(-1))


def merge_posts(responses: DataFrame, table: str, days: list[dt.date]) -> None:
    """Merge the posts found by the searches of ``days`` into the keyed post table."""
    found = posts.post_day_partials(posts.post_occurrences(responses.where(F.col("extract_date").isin(days))))
    bucket = _post_bucket(F.col("id"))
    merge_days(found.withColumnRenamed("extract_date", "day").withColumn("bucket", bucket), table, days, lambda facts: posts.keyed_posts(facts).withColumn("bucket", bucket))


def merge_user_names(responses: DataFrame, table: str, days: list[dt.date]) -> None:
    """Merge the account names on pages fetched on ``days`` into the history of names, closing the open
    spell of each account whose name changed."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(ACCOUNT_BUCKETS)).cast("long")
    fetched = F.to_date("fetched_at")
    changes = users.name_changes(users.user_occurrences(responses.where(fetched.isin(days))))
    merge_days(changes.withColumn("day", fetched).withColumn("bucket", bucket), table, days, lambda facts: users.name_spells(facts).withColumn("bucket", bucket))


def read_keyed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current rows of a keyed table; none before its first merge."""
    if not path_exists(spark, f"{table}/current"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/current").drop("bucket")
