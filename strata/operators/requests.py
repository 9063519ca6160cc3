"""Request planning for the search extract: per-day request rows and the catch-up check.

Each topic generates its own day sequence over its active span, so no calendar cross join is
needed and the work grows with topics times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import day_start, ds_label, ds_nodash_label, iso_label
from strata.functions.text import url_path_segment
from strata.operators.responses import ok_flag

SEARCH_PATH = "/2/tweets/search/recent"
# Fields requested from the search service: post fields, the author expansion and user fields.
TWEET_FIELDS = "author_id,conversation_id,created_at,id,in_reply_to_user_id,public_metrics,lang,text"
EXPANSIONS = "author_id"
USER_FIELDS = "id,name,username,created_at"


def topic_days(topics: DataFrame, start, end) -> DataFrame:
    """One row per topic and day d in [start, end] within [active_from, active_to]."""
    lo = F.greatest(F.lit(start).cast("date"), F.col("active_from"))
    hi = F.least(F.lit(end).cast("date"), F.coalesce(F.col("active_to"), F.lit(end).cast("date")))
    return topics.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("day"))


def build_search_requests(topics: DataFrame, start, end, base_url: str) -> DataFrame:
    """One request per topic and active day: UTC window bounds, partition labels and the search URL."""
    days = topic_days(topics, start, end)
    ws, we = day_start(F.col("day")), day_start(F.date_add("day", 1))
    url = F.concat(
        F.lit(base_url.rstrip("/") + SEARCH_PATH + "?query="),
        url_path_segment(F.col("query")),
        F.lit(f"&tweet.fields={TWEET_FIELDS}&expansions={EXPANSIONS}&user.fields={USER_FIELDS}&start_time="),
        iso_label(ws),
        F.lit("&end_time="),
        iso_label(we),
    )
    return days.select(
        "topic_id", "day", ws.alias("window_start"), we.alias("window_end"),
        ds_label(F.col("day")).alias("ds"), ds_nodash_label(F.col("day")).alias("ds_nodash"),
        iso_label(ws).alias("start_time"), iso_label(we).alias("end_time"), url.alias("url"),
    )


def unfetched_search_days(topics: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Active topic-days without any ok response, with the number of failed responses seen."""
    expected = topic_days(topics, start, end).select("topic_id", "day")
    seen = responses.groupBy("topic_id", F.col("extract_date").alias("day")).agg(
        F.max(ok_flag(F.col("http_status"), F.col("body")).cast("int")).alias("any_ok"),
        F.count_if(~ok_flag(F.col("http_status"), F.col("body"))).alias("n_failed"),
    )
    joined = expected.join(seen, ["topic_id", "day"], "left")
    return joined.where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0).select(
        "topic_id", "day", F.coalesce(F.col("n_failed"), F.lit(0)).cast("long").alias("n_failed")
    )
