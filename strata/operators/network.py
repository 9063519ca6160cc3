"""The reply network: who answers whom, and how much influence that gives an account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.payloads import REPLY_PAGE_SCHEMA
from strata.operators.responses import kept_parsed_pages
from strata.session import scratch_path

DAMPING = 0.85


def reply_links(responses: DataFrame) -> DataFrame:
    """Distinct pairs of accounts (source answers target) on kept pages; answers to oneself don't count."""
    posts = kept_parsed_pages(responses, schema=REPLY_PAGE_SCHEMA).select(F.explode("page.data").alias("post"))
    links = posts.select(F.col("post.author_id").alias("source"), F.col("post.in_reply_to_user_id").alias("target"))
    return links.where("source <> target").distinct()


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = 5e-5, steps_per_table: int = 5) -> DataFrame:
    """PageRank of every account in ``links`` (source, target; distinct pairs), and the links that reach it.

    Accounts that answer nobody hand their rank to all accounts alike.  That only scales all ranks, so
    they are computed without it and scaled to a sum of one at the end, which saves a global sum in every
    step.  Ranks then only grow from step to step; they count as settled when none grows by more than
    ``tolerance`` of itself, which leaves an error of about six times that.  The ranks are written every few steps, so a lost executor costs those at most.
    """
    spark = links.sparkSession
    # Shares are stored with the links: the rank that one link carries is a fixed part of its source's.
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("n_out"))
    shares, accounts = scratch_path(spark, "reply-shares"), scratch_path(spark, "reply-accounts")
    links.join(out, "source").select("source", "target", (damping / F.col("n_out")).alias("share")).write.parquet(shares)
    shares = spark.read.parquet(shares)
    end = lambda column, reached: F.struct(F.col(column).alias("account"), F.lit(reached).alias("reached"))
    ends = shares.select(F.explode(F.array(end("source", 0), end("target", 1))).alias("end"))
    ends.groupBy("end.account").agg(F.sum("end.reached").alias("n_repliers"), F.lit(1.0).alias("rank"), F.lit(0.0).alias("before")).write.parquet(accounts)
    ranks = spark.read.parquet(accounts)

    growth = 1.0 if ranks.limit(1).count() else 0.0
    while growth > tolerance:
        for _ in range(steps_per_table):
            carried = shares.join(ranks.select(F.col("account").alias("source"), "rank"), "source").groupBy("target").agg(F.sum(F.col("rank") * F.col("share")).alias("carried"))
            ranks = ranks.join(carried, F.col("account") == F.col("target"), "left").select("account", "n_repliers", (1 + F.coalesce("carried", F.lit(0.0))).alias("rank"), F.col("rank").alias("before"))
        path = scratch_path(spark, "reply-ranks")
        ranks.write.parquet(path)
        ranks = spark.read.parquet(path)
        growth = ranks.agg(F.max((F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("account").alias("author_id"), (F.col("rank") / F.lit(total)).alias("influence"), "n_repliers")
