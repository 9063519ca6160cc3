"""Weekly reports on the saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import event_date
from strata.functions.payloads import METRIC_FIELDS
from strata.operators.engagement import GOLD_SUMS
from strata.operators.responses import parsed_ok_responses


def latest_topic_posts(responses: DataFrame) -> DataFrame:
    """Each post once per topic that found it, as last fetched, with the Monday of its creation date.

    Posts without an id or a readable creation date are left out; missing counts are 0.
    """
    pages = parsed_ok_responses(responses).select("topic_id", "fetched_at", "response_id", F.posexplode_outer("page.data").alias("place", "post"))
    week = F.date_trunc("week", event_date(F.col("post.created_at"))).cast("date")
    found = pages.select(
        "topic_id", "fetched_at", "response_id", "place", F.col("post.id").alias("id"), F.col("post.author_id").alias("author_id"), week.alias("week"),
        *[F.coalesce(F.col("post.public_metrics")[m], F.lit(0)).alias(m) for m in METRIC_FIELDS],
    ).where("id IS NOT NULL AND week IS NOT NULL")
    newest = F.max_by(F.struct("author_id", "week", *METRIC_FIELDS), F.struct("fetched_at", "response_id", "place"))
    return found.groupBy("topic_id", "id").agg(newest.alias("p")).select("topic_id", "id", "p.*")


def weekly_topic_report(responses: DataFrame, topics: DataFrame) -> DataFrame:
    """Per topic and week with posts: posts, authors, newcomers, engagement, the change in likes against the
    calendar week before, and the most liked post.

    Posts are first summed per author and week, so counting authors and finding their first week moves few rows.
    """
    sums = [F.sum(c).alias(n) for n, c in GOLD_SUMS.items()]
    top = F.min(F.struct((-F.col("like_count")).alias("likes"), "id")).alias("top")
    authors = latest_topic_posts(responses).groupBy("topic_id", "week", "author_id").agg(F.count("*").alias("n_posts"), *sums, top)
    authors = authors.withColumn("first_week", F.min("week").over(Window.partitionBy("topic_id", "author_id")))
    weeks = authors.groupBy("topic_id", "week").agg(
        F.sum("n_posts").alias("n_posts"), F.count("author_id").alias("n_authors"),
        F.count_if(F.col("author_id").isNotNull() & (F.col("week") == F.col("first_week"))).alias("n_new_authors"),
        *[F.sum(n).alias(n) for n in GOLD_SUMS], F.min("top").alias("top"),
    )
    in_order = Window.partitionBy("topic_id").orderBy("week")
    adjacent = F.lag("week").over(in_order) == F.date_sub("week", 7)
    change = F.when(adjacent, F.col("n_like") - F.lag("n_like").over(in_order)).alias("like_change")
    report = weeks.select("*", change).join(topics.select("topic_id", "label"), "topic_id", "left")
    return report.select("topic_id", "week", "label", "n_posts", "n_authors", "n_new_authors", *GOLD_SUMS, "like_change", F.col("top.id").alias("top_post_id"))
