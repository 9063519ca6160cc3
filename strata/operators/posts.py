"""Flattening of response pages into post and user rows, and post-level reports.

Flattening explodes ``data`` and ``includes.users``: an empty or absent array gives no rows and a
null element gives one all-null row, so row counts equal summed array lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import event_date, parse_instant
from strata.functions.payloads import (
    METRIC_FIELDS,
    SILVER_POST_COLUMNS,
    SILVER_USER_COLUMNS,
    ID_PAGE_SCHEMA,
    TIMESTAMP_PAGE_SCHEMA,
)
from strata.functions.text import may_contain_all, without_links, words
from strata.operators.responses import kept_parsed_pages, parsed_ok_responses


def _post_columns(post: Column, fields: set[str] | None = None) -> list[Column]:
    """Silver post columns of a parsed post; fields missing from a pruned schema come out null."""
    def field(name: str, dtype: str = "string") -> Column:
        return post[name] if fields is None or name in fields else F.lit(None).cast(dtype)

    metrics = [
        (post["public_metrics"][m] if fields is None or "public_metrics" in fields else F.lit(None).cast("bigint")).alias(m)
        for m in METRIC_FIELDS
    ]
    return [
        field("author_id").alias("author_id"),
        field("conversation_id").alias("conversation_id"),
        field("created_at").alias("created_at"),
        field("id").alias("id"),
        *metrics,
        field("text").alias("text"),
    ]


def explode_posts(pages: DataFrame, *carry: str) -> DataFrame:
    """One row per element of ``page.data``: carried columns, Silver post columns and
    ``is_post``, which is false for a null element (whose fields are all null).

    ``posexplode_outer`` followed by a filter on the position keeps the optimizer from inferring
    ``size(data) > 0`` filters, which it would push below the parse and evaluate the JSON parse
    again for each of them.
    """
    element = pages.schema["page"].dataType["data"].dataType.elementType
    fields = set(element.fieldNames())
    exploded = pages.select(*carry, F.posexplode_outer(F.col("page.data")).alias("post_pos", "post"))
    exploded = exploded.where(F.col("post_pos").isNotNull())
    return exploded.select(*carry, *_post_columns(F.col("post"), fields), F.col("post").isNotNull().alias("is_post"))


def explode_users(pages: DataFrame, *carry: str) -> DataFrame:
    """One row per element of ``page.includes.users``, with its position on the page."""
    exploded = pages.select(*carry, F.posexplode_outer(F.col("page.includes.users")).alias("user_pos", "user"))
    exploded = exploded.where(F.col("user_pos").isNotNull())
    return exploded.select(
        *carry, "user_pos", *[F.col("user")[c].alias(c) for c in SILVER_USER_COLUMNS],
        F.col("user").isNotNull().alias("is_user"),
    )


def kept_posts(responses: DataFrame, *carry: str, schema=None) -> DataFrame:
    """Post occurrences of kept pages, with ``response_id`` and the carried columns.

    ``schema`` may prune the parsed page to the post fields a caller reads; the others are null.
    """
    keep = list(dict.fromkeys(["response_id", *carry]))
    return explode_posts(kept_parsed_pages(responses, *keep, schema=schema), *keep)


def kept_users(responses: DataFrame, *carry: str) -> DataFrame:
    """User objects of kept pages with their position on the page."""
    keep = list(dict.fromkeys(["response_id", *carry]))
    return explode_users(kept_parsed_pages(responses, *keep), *keep)


def flatten_posts(responses: DataFrame) -> DataFrame:
    """Every kept post occurrence with its page's extract_date and page_no."""
    posts = kept_posts(responses, "extract_date", "page_no")
    return posts.select("extract_date", "page_no", *SILVER_POST_COLUMNS)


def flatten_users(responses: DataFrame) -> DataFrame:
    """Every user object of kept pages, duplicates kept, values exactly as in the body."""
    users = kept_users(responses, "extract_date")
    return users.select("extract_date", *SILVER_USER_COLUMNS)


def posts_with_authors(responses: DataFrame) -> DataFrame:
    """Each kept post with the username and name its own page lists for its author.

    The author is looked up inside the page before exploding it (the first listed user with the
    post's author id), so enriching needs no join and no shuffle beyond the page selection.
    """
    pages = kept_parsed_pages(responses, "extract_date")
    users = F.col("page.includes.users")

    def with_author(post):
        match = F.filter(users, lambda u: u["id"] == post["author_id"])
        return F.struct(post.alias("post"), F.get(match, 0).alias("author"))

    enriched = pages.select(
        "extract_date", F.posexplode_outer(F.transform(F.col("page.data"), with_author)).alias("pos", "e")
    ).where(F.col("pos").isNotNull() & F.col("e.post").isNotNull())
    return enriched.select(
        F.col("e.post.id").alias("id"),
        F.col("e.post.author_id").alias("author_id"),
        F.col("e.post.created_at").alias("created_at"),
        F.col("e.post.text").alias("text"),
        "extract_date",
        F.col("e.author.username").alias("username"),
        F.col("e.author.name").alias("name"),
    )


def repeated_posts(responses: DataFrame) -> DataFrame:
    """Post ids occurring more than once among kept pages, with their spread over pages and days.

    Occurrences are first counted per (id, page), which also makes pages distinct, so the only
    distinct count left (days) is planned as a plain two-level aggregate rather than by expanding
    every row once per distinct column.
    """
    occurrences = kept_posts(responses, "extract_date", schema=ID_PAGE_SCHEMA).where(
        F.col("is_post") & F.col("id").isNotNull()
    )
    per_page = occurrences.groupBy("id", "response_id", "extract_date").agg(F.count("*").alias("n"))
    return (
        per_page.groupBy("id")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.count("*").alias("n_pages"),
            F.count_distinct("extract_date").alias("n_days"),
            F.min("extract_date").alias("first_date"),
            F.max("extract_date").alias("last_date"),
        )
        .where(F.col("n_occurrences") >= 2)
    )


def bad_post_timestamps(responses: DataFrame) -> DataFrame:
    """Per search day with kept pages: posts, and those whose creation time is missing, unreadable
    as a date, or written with a non-UTC offset."""
    pages = kept_parsed_pages(responses, schema=TIMESTAMP_PAGE_SCHEMA)
    posts = explode_posts(pages, "extract_date").where("is_post")
    created = F.col("created_at")
    readable = event_date(created).isNotNull()
    counts = posts.groupBy("extract_date").agg(
        F.count("*").alias("n_posts"),
        F.count_if(created.isNull()).alias("n_null"),
        F.count_if(created.isNotNull() & ~readable).alias("n_unreadable"),
        F.count_if(readable & ~created.endswith("Z")).alias("n_offset"),
    )
    days = pages.select("extract_date").distinct()
    return days.join(counts, "extract_date", "left").select(
        "extract_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_posts", "n_null", "n_unreadable", "n_offset"]],
    )


def late_posts(responses: DataFrame) -> DataFrame:
    """Per search day: posts with a readable creation instant, how many predate the search window,
    and the largest delay in hours."""
    posts = kept_posts(responses, "extract_date", "window_start").where("is_post")
    timed = posts.select(
        "extract_date", "window_start", parse_instant(F.col("created_at")).alias("created")
    ).where(F.col("created").isNotNull())
    late_hours = (F.unix_micros("window_start") - F.unix_micros("created")) / F.lit(3_600_000_000.0)
    return timed.groupBy("extract_date").agg(
        F.count("*").alias("n_posts"),
        F.count_if(F.col("created") < F.col("window_start")).alias("n_late"),
        F.max(F.when(F.col("created") < F.col("window_start"), late_hours)).alias("max_late_hours"),
    )


def query_words(query: str) -> list[str]:
    """Distinct lower-cased NFC words of a search query (maximal runs of letters or digits)."""
    import unicodedata

    import regex

    text = unicodedata.normalize("NFC", query.lower())
    return list(dict.fromkeys(w for w in regex.split(r"[^\p{L}\p{N}]+", text) if w))


def search_posts(responses: DataFrame, query: str, start, end) -> DataFrame:
    """Kept posts containing every query word (ignoring case and accent composition) and created
    within [start, end) as an instant."""
    wanted = query_words(query)
    posts = kept_posts(responses, "extract_date").where("is_post")
    created = parse_instant(F.col("created_at"))
    in_range = (created >= F.lit(start).cast("timestamp")) & (created < F.lit(end).cast("timestamp"))
    timed = posts.where(in_range)
    if wanted:
        # The regex prefilter runs in the JVM; the exact (NFC) word test only sees its candidates.
        candidates = timed.where(may_contain_all(F.col("text"), wanted))
        missing = F.array_except(F.array(*[F.lit(w) for w in wanted]), words(F.col("text")))
        timed = candidates.where(F.array_size(missing) == 0)
    return timed.select("id", "author_id", "created_at", "text", "extract_date")


def daily_trending_words(responses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each creation date's posts compared with the other dates.

    A word scores the number of the date's posts that hold it, times the logarithm of all dates over
    the dates that have it, so words of every day score nothing.  Links are ignored.
    """
    created = event_date(F.col("created_at")).alias("created_date")
    posts = kept_posts(responses).where("is_post").select(created, "text").where("created_date IS NOT NULL AND text IS NOT NULL")
    dates = posts.agg(F.count_distinct("created_date")).scalar()
    counts = posts.select("created_date", F.explode(words(without_links(F.col("text")))).alias("word")).groupBy("created_date", "word").agg(F.count("*").alias("n_posts"))
    with_dates = counts.withColumn("n_dates", F.count("*").over(Window.partitionBy("word")))
    scored = with_dates.withColumn("score", F.round(F.col("n_posts") * F.ln(dates / F.col("n_dates")), 6)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("created_date").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("created_date", "rank", "word", "n_posts", "score")


def post_occurrences(responses: DataFrame) -> DataFrame:
    """Non-null posts with an id from every ok response (all fetch runs), with fetch time and day."""
    posts = explode_posts(parsed_ok_responses(responses, "extract_date", "fetched_at"), "response_id", "extract_date", "fetched_at")
    return posts.where(F.col("is_post") & F.col("id").isNotNull())


UPSERT_FIELDS = ["author_id", "created_at", "text", *METRIC_FIELDS]


def post_day_partials(occurrences: DataFrame) -> DataFrame:
    """Per (extract_date, id): the latest occurrence, first fetch time and occurrence count.

    Stored partitioned by day, these partials make a day's merge idempotent: rerunning a day
    replaces its partition instead of adding to the counts.
    """
    return occurrences.groupBy("extract_date", "id").agg(
        F.max_by(F.struct(*UPSERT_FIELDS, "fetched_at"), "fetched_at").alias("latest"),
        F.min("fetched_at").alias("first_seen"),
        F.count("*").alias("n_seen"),
    )


def keyed_posts(partials: DataFrame) -> DataFrame:
    """The keyed post table: one row per id merged from its day partials."""
    merged = partials.groupBy("id").agg(
        F.max_by(F.col("latest"), F.col("latest.fetched_at")).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("n_seen").cast("long").alias("n_seen"),
    )
    return merged.select(
        "id", *[F.col(f"latest.{c}").alias(c) for c in UPSERT_FIELDS],
        F.col("latest.fetched_at").alias("last_fetched_at"), "first_seen", "n_seen",
    )
