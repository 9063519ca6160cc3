"""Jobs over the social search responses: validation, flattening and engagement reports."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.payloads import ENGAGEMENT_PAGE_SCHEMA, PAGE_SHAPE_SCHEMA, SILVER_POST_COLUMNS, parse_page
from strata.operators import engagement, explore, network, posts, requests, responses, topics, users
from strata.plans import erasure, keyed
from strata.plans import social as social_plans
from strata.session import scratch_path, use_utc
from strata.sources.bronze import read_bronze
from strata.sources.lake import path_exists, read_partitions, read_table, write_partitions, write_snapshot
from strata.sources.tables import load


def _responses(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return load(spark, root, "search_responses")


def _engagement_posts(spark: SparkSession, root: str, *carry: str) -> DataFrame:
    """Kept posts parsed with only the fields engagement reads (authors, times, metrics)."""
    return posts.kept_posts(_responses(spark, root), *carry, schema=ENGAGEMENT_PAGE_SCHEMA)


def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Gold: per creation date, distinct authors and summed engagement of all kept posts."""
    return engagement.daily_engagement(_engagement_posts(spark, root))


def weekday_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagement summed by weekday name."""
    return engagement.weekday_engagement(daily_engagement(spark, root))


def weekday_engagement_chart_data(spark: SparkSession, root: str) -> DataFrame:
    """Weekday totals of authors, likes, quotes and replies, ready to plot from Monday to Sunday."""
    return engagement.weekday_chart(weekday_engagement(spark, root))


def daily_trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten words most typical of each creation date's kept posts."""
    return posts.daily_trending_words(_responses(spark, root))


def engagement_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Likes per creation date counted once and as the cumulative daily runs count them."""
    last_run_date = _day_span(_responses(spark, root))[1]
    return engagement.engagement_inflation(_engagement_posts(spark, root, "extract_date"), last_run_date)


def approx_daily_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per creation date in one pass, with exact post counts."""
    return engagement.approx_daily_authors(_engagement_posts(spark, root))


def top_engagement_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k creation dates with the most likes, ranked; ties go to the later date."""
    return engagement.top_engagement_days(_engagement_posts(spark, root), k)


def parse_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response with its parse status, post and user counts and paging cursor."""
    return responses.parse_responses(_responses(spark, root))


def quarantine_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses that cannot be loaded, with the reason and whether a later attempt succeeded."""
    return responses.quarantine_responses(_responses(spark, root))


def fetch_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run: responses, errors, pages, gaps and whether paging was cut off."""
    return responses.fetch_chain_audit(_responses(spark, root))


def daily_landing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per search day: topics landed, fetch runs, refetches, failures, pages, posts and cut-off chains."""
    return responses.daily_landing_summary(_responses(spark, root))


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every post occurrence of the kept pages as a flat row, with its page."""
    return posts.flatten_posts(_responses(spark, root))


def flatten_users(spark: SparkSession, root: str) -> DataFrame:
    """Every user object of the kept pages as a flat row, duplicates kept."""
    return posts.flatten_users(_responses(spark, root))


def posts_with_authors(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts with the author profile listed on the same page."""
    return posts.posts_with_authors(_responses(spark, root))


def repeated_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts occurring more than once among kept pages (they inflate engagement sums)."""
    return posts.repeated_posts(_responses(spark, root))


def bad_post_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Per search day: posts with missing, unreadable or non-UTC creation times."""
    return posts.bad_post_timestamps(_responses(spark, root))


def late_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per search day: posts created before the search window, and the largest delay in hours."""
    return posts.late_posts(_responses(spark, root))


# ---- layered runs (Bronze, Silver, Gold) -------------------------------------------------------


def _day_span(raw: DataFrame):
    row = raw.agg(F.min("extract_date").alias("lo"), F.max("extract_date").alias("hi")).first()
    return row["lo"], row["hi"]


def _weeks(raw: DataFrame, day) -> list[list[dt.date]]:
    """The days of ``raw`` in order, by calendar week; a calendar is short enough for the driver."""
    days = [r.day for r in raw.select(day.alias("day")).where("day IS NOT NULL").distinct().orderBy("day").collect()]
    return [list(week) for _, week in itertools.groupby(days, lambda d: d.isocalendar()[:2])]


def _lake(spark: SparkSession, lake: str | None, name: str) -> str:
    return lake or scratch_path(spark, name)


def land_bronze_pages(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land the responses as Bronze (kept pages by search day, failures quarantined) and return
    Bronze as read back from storage."""
    target = _lake(spark, lake, "social-lake")
    social_plans.land_bronze(_responses(spark, root), target)
    return read_bronze(spark, f"{target}/bronze").select(
        "topic_id", "extract_date", "fetch_id", "page_no", "fetched_at", "body"
    )


def _landed(spark: SparkSession, root: str, lake: str | None, name: str):
    raw = _responses(spark, root)
    target = _lake(spark, lake, name)
    social_plans.land_bronze(raw, target)
    return raw, target


def _landed_for(spark: SparkSession, root: str, lake: str | None, process_date, earlier: bool):
    """Land only the days that the run of ``process_date`` (default: the latest search day) reads:
    that day, and with ``earlier`` all before it.  Returns the day and the lake's folder."""
    raw, target = _responses(spark, root), _lake(spark, lake, "social-lake")
    day = process_date or _day_span(raw)[1]
    on = F.lit(day).cast("date")
    social_plans.land_bronze(raw.where(F.col("extract_date") <= on if earlier else F.col("extract_date") == on), target)
    return day, target


def bronze_to_silver(spark: SparkSession, root: str, process_date=None, lake: str | None = None) -> DataFrame:
    """Incremental Silver run for one processing date (default: the latest search day); returns
    the Silver tweet partition as written."""
    day, target = _landed_for(spark, root, lake, process_date, earlier=False)
    social_plans.bronze_to_silver(spark, f"{target}/bronze", f"{target}/silver", day)
    tweets = social_plans.read_silver_tweets(spark, f"{target}/silver")
    return tweets.where(F.col("process_date") == F.lit(day).cast("date")).drop("process_date")


def bronze_to_silver_cumulative(spark: SparkSession, root: str, process_date=None, lake: str | None = None) -> DataFrame:
    """Cumulative Silver run: every Bronze day up to the processing date copied into one new
    partition, each row keeping its page's extract_date."""
    day, target = _landed_for(spark, root, lake, process_date, earlier=True)
    social_plans.bronze_to_silver(spark, f"{target}/bronze", f"{target}/silver", day, mode="cumulative")
    schema = T.StructType([*social_plans.SILVER_TWEET_SCHEMA.fields[:-1], T.StructField("extract_date", T.DateType()), T.StructField("process_date", T.DateType())])
    tweets = social_plans.read_silver_tweets(spark, f"{target}/silver", schema=schema)
    return tweets.where(F.col("process_date") == F.lit(day).cast("date")).drop("process_date")


def silver_users(spark: SparkSession, root: str, process_date=None, lake: str | None = None) -> DataFrame:
    """The Silver user partition of one processing date (default: the latest search day)."""
    day, target = _landed_for(spark, root, lake, process_date, earlier=False)
    social_plans.bronze_to_silver(spark, f"{target}/bronze", f"{target}/silver", day)
    users = read_table(spark, f"{target}/silver/user", social_plans.SILVER_USER_SCHEMA)
    return users.where(F.col("process_date") == F.lit(day).cast("date")).drop("process_date")


def silver_to_gold(spark: SparkSession, root: str, process_date=None, lake: str | None = None) -> DataFrame:
    """Gold run: incremental Silver for every search day up to the processing date (one job),
    then the Gold snapshot of that date, read back."""
    day, target = _landed_for(spark, root, lake, process_date, earlier=True)
    social_plans.bronze_to_silver_all_days(spark, target, end=day)
    social_plans.silver_to_gold(spark, f"{target}/silver", f"{target}/gold", day)
    return social_plans.read_gold(spark, f"{target}/gold", day).drop("process_date")


def social_daily_backfill(spark: SparkSession, root: str, start=None, end=None, lake: str | None = None) -> DataFrame:
    """Extract, Silver and Gold for [start, end] (default: every search day) in one go."""
    raw = _responses(spark, root)
    if start is None or end is None:
        lo, hi = _day_span(raw)
        start, end = start or lo, end or hi
    return social_plans.daily_backfill(spark, raw, _lake(spark, lake, "social-lake"), start, end)


def cumulative_gold_replay(spark: SparkSession, root: str, start=None, end=None, lake: str | None = None) -> DataFrame:
    """Replay daily cumulative runs over [start, end] (default: every search day) and return the
    last Gold snapshot, with its repeated counting."""
    raw, target = _landed(spark, root, lake, "social-lake")
    if start is None or end is None:
        lo, hi = _day_span(raw)
        start, end = start or lo, end or hi
    return social_plans.cumulative_replay(spark, target, start, end)


def read_silver_partitions(spark: SparkSession, root: str, dates=None, lake: str | None = None) -> DataFrame:
    """Write incremental Silver for every day, then read only the listed process_date partitions
    (default: all of them)."""
    raw, target = _landed(spark, root, lake, "social-lake")
    social_plans.bronze_to_silver_all_days(spark, target)
    silver = f"{target}/silver/tweet"
    if dates is None:
        df = read_table(spark, silver, social_plans.SILVER_TWEET_SCHEMA)
    else:
        df = read_partitions(spark, silver, "process_date", dates, social_plans.SILVER_TWEET_SCHEMA)
    return df.select("process_date", "id", "author_id", "created_at", "like_count")


def gold_snapshot_roundtrip(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Write daily engagement as a JSON Lines snapshot (null fields omitted) and read it back typed."""
    gold = daily_engagement(spark, root)
    target = _lake(spark, lake, "gold-roundtrip")
    snapshot_day = _day_span(_responses(spark, root))[1]
    write_snapshot(gold, target, "process_date", snapshot_day)
    return social_plans.read_gold(spark, target, snapshot_day).drop("process_date")


# ---- users, keyed posts, search ----------------------------------------------------------------


def user_profiles_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current profile per user id, from the most recently fetched page carrying it."""
    return users.user_profiles_latest(users.user_occurrences(_responses(spark, root)))


def user_history(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """History of user names, into which the days of each week of fetches are merged in turn."""
    raw = _responses(spark, root)
    target = _lake(spark, lake, "user-history")
    for days in _weeks(raw, F.to_date("fetched_at")):
        keyed.merge_user_names(raw, target, days)
    return keyed.read_keyed(spark, target, keyed.NAME_HISTORY)


def upsert_posts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Keyed post table, into which the search days of each week are merged in turn."""
    raw = _responses(spark, root)
    target = _lake(spark, lake, "keyed-posts")
    for days in _weeks(raw, F.col("extract_date")):
        keyed.merge_posts(raw, target, days)
    return keyed.read_keyed(spark, target, keyed.KEYED_POSTS)


def forget_account(spark: SparkSession, root: str, account_id: str | None = None, lake: str | None = None) -> DataFrame:
    """Erase one account (default: the one with the most posts) from every layer of the lake.

    A lake without Bronze gets the landed responses first.  Returns what is left on each kept page.
    """
    raw = _responses(spark, root)
    if account_id is None:
        counts = _engagement_posts(spark, root).where("author_id IS NOT NULL").groupBy("author_id").count()
        top = counts.orderBy(F.desc("count"), "author_id").first()
        account_id = top["author_id"] if top else ""
    target = _lake(spark, lake, "social-lake")
    if not path_exists(spark, f"{target}/bronze"):
        social_plans.land_bronze(raw, target)
        social_plans.bronze_to_silver_all_days(spark, target)
        social_plans.silver_to_gold(spark, f"{target}/silver", f"{target}/gold", _day_span(raw)[1])
    changed = erasure.erase_account(spark, target, account_id).withColumn("changed", F.lit(True))
    page = parse_page(F.col("body"), PAGE_SHAPE_SCHEMA)
    left = read_bronze(spark, f"{target}/bronze").select("fetch_id", "page_no", page.alias("page")).select(
        "fetch_id", "page_no",
        *[F.coalesce(F.array_size(c), F.lit(0)).cast("long").alias(n) for n, c in [("n_posts", "page.data"), ("n_users", "page.includes.users")]],
    )
    return left.join(changed, ["fetch_id", "page_no"], "left").withColumn("changed", F.coalesce("changed", F.lit(False)))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of all accounts in the reply network of the kept posts."""
    return network.influence(network.reply_links(_responses(spark, root)))


def search_posts(spark: SparkSession, root: str, query: str | None = None, start=None, end=None) -> DataFrame:
    """Kept posts matching every word of ``query`` (default: the first saved search's query) and
    created within [start, end) (default: the whole searched span)."""
    raw = _responses(spark, root)
    if query is None or start is None or end is None:
        row = raw.agg(
            F.min_by("query", "topic_id").alias("q"), F.min("window_start").alias("lo"), F.max("window_end").alias("hi")
        ).first()
        query = query if query is not None else row["q"]
        start, end = start or row["lo"], end or row["hi"]
    return posts.search_posts(raw, query, start, end)


def daily_engagement_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagement per saved search and creation date, with the search's label."""
    daily = engagement.daily_engagement(_engagement_posts(spark, root, "topic_id"), by=("topic_id",))
    labels = load(spark, root, "search_topics").select("topic_id", "label")
    return daily.join(labels, "topic_id", "left").select(
        "topic_id", "label", "created_date", "n_tweets", "n_like", "n_quote", "n_reply", "n_retweet"
    )


def weekly_topic_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts, authors, newcomers and engagement of every saved search by week, with its most liked post."""
    return topics.weekly_topic_report(_responses(spark, root), load(spark, root, "search_topics"))


def profile_post_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the flattened post table: type, non-null and row counts."""
    flat = posts.kept_posts(_responses(spark, root)).select(*SILVER_POST_COLUMNS)
    return explore.profile_columns(flat)


# ---- request planning --------------------------------------------------------------------------

# Placeholder base of the search service; deployments pass their own.
DEFAULT_SEARCH_BASE = "https://api.example.com"
# Default planning horizon after the latest topic start, in weeks.
DEFAULT_PLAN_WEEKS = 12


def build_search_requests(spark: SparkSession, root: str, start=None, end=None, base_url: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Per-day search requests of the saved topics over [start, end] (default: from the first
    topic start to twelve weeks after the last)."""
    use_utc(spark)
    saved = load(spark, root, "search_topics")
    if start is None or end is None:
        row = saved.agg(F.min("active_from").alias("lo"), F.max("active_from").alias("hi")).first()
        start = start or row["lo"]
        end = end or row["hi"] + dt.timedelta(weeks=DEFAULT_PLAN_WEEKS)
    return requests.build_search_requests(saved, start, end, base_url)


def unfetched_search_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Active topic-days in [start, end] (default: the searched span) with no usable page yet."""
    raw = _responses(spark, root)
    if start is None or end is None:
        lo, hi = _day_span(raw)
        start, end = start or lo, end or hi
    return requests.unfetched_search_days(load(spark, root, "search_topics"), raw, start, end)
