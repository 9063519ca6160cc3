"""Validation and selection of landed search responses (the raw Bronze input).

A response is *ok* when its HTTP status is 200 and its body is a JSON object.  The *kept* pages of
a search are chosen in two steps:

1. per (topic_id, extract_date) only the fetch run holding the latest response is kept, because a
   search fetched again days later supersedes the earlier run;
2. within that run, per page_no, the latest ok response is kept, which drops failed attempts that
   were retried and exact re-deliveries.

The latest run per topic and day comes from an aggregation over four narrow key columns, which
combines map-side however much one day or topic holds.  The pages themselves are read once: bodies
are validated and parsed in the scan, shuffled once by fetch run, and the per-page choice is a
window inside that partitioning (a run holds at most the paging cap of pages).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.payloads import PAGE_SHAPE_SCHEMA, is_json_object, parse_page

KEY_COLUMNS = ["response_id", "topic_id", "extract_date", "fetch_id", "page_no", "fetched_at"]


def ok_flag(http_status: Column, body: Column) -> Column:
    """A response is ok when its status is 200 and its body is a JSON object."""
    return (http_status == 200) & is_json_object(body)


def failure_reason(http_status: Column, body: Column) -> Column:
    """'http_error', 'null_body' or 'bad_json' for a failed response, null for an ok one."""
    return (
        F.when(http_status != 200, F.lit("http_error"))
        .when(body.isNull(), F.lit("null_body"))
        .when(~is_json_object(body), F.lit("bad_json"))
    )


def latest_fetches(responses: DataFrame) -> DataFrame:
    """The fetch_id holding the latest response of each (topic_id, extract_date)."""
    return responses.groupBy("topic_id", "extract_date").agg(
        F.max_by("fetch_id", "fetched_at").alias("fetch_id")
    )


def _latest_ok_of_current_fetch(ok_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """From ok responses, keep the latest one per (fetch_id, page_no) of each topic-day's latest
    fetch run.

    The ok rows are shuffled once by ``fetch_id``.  That one partitioning serves both steps: the
    latest response per page is a window inside it, and the semi join with the latest fetch runs
    (computed from four narrow key columns) reuses it, so only the small side moves.  A fetch run
    holds at most the paging cap of pages, so no partition group grows with a hot topic or day.
    """
    per_page = Window.partitionBy("fetch_id", "page_no").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    latest = (
        ok_rows.repartition("fetch_id")
        .withColumn("_rank", F.row_number().over(per_page))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    current = latest_fetches(responses.select("topic_id", "extract_date", "fetch_id", "fetched_at")).select("fetch_id")
    return latest.join(current, "fetch_id", "left_semi")


def kept_parsed_pages(responses: DataFrame, *extra: str, schema=None) -> DataFrame:
    """Kept pages with their parsed body in column ``page``, reading each body once.

    Bodies are validated and parsed where they are read, with ``schema`` pruned by callers to the
    fields they use, and only then shuffled for the page selection.
    """
    cols = list(dict.fromkeys([*KEY_COLUMNS, *extra]))
    ok = responses.where(F.col("http_status") == 200).where(is_json_object(F.col("body")))
    page = parse_page(F.col("body")) if schema is None else parse_page(F.col("body"), schema)
    return _latest_ok_of_current_fetch(ok.select(*cols, page.alias("page")), responses)


def kept_pages(responses: DataFrame) -> DataFrame:
    """The kept responses themselves, bodies unchanged (read once, shuffled once by fetch run)."""
    ok = responses.where(F.col("http_status") == 200).where(is_json_object(F.col("body")))
    return _latest_ok_of_current_fetch(ok, responses)


def parsed_ok_responses(responses: DataFrame, *extra: str, schema=None) -> DataFrame:
    """Every ok response (all fetch runs) with the parsed body in column ``page``, plus the
    requested columns; ``schema`` may prune the parse to the fields a caller reads."""
    cols = list(dict.fromkeys([*KEY_COLUMNS, *extra]))
    ok = responses.where(F.col("http_status") == 200).where(is_json_object(F.col("body")))
    parsed = parse_page(F.col("body")) if schema is None else parse_page(F.col("body"), schema)
    return ok.select(*cols, parsed.alias("page"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per response: parse status and, for ok rows, post and user counts and the cursor."""
    ok = ok_flag(F.col("http_status"), F.col("body"))
    page = parse_page(F.col("body"), PAGE_SHAPE_SCHEMA)
    return responses.select(
        "response_id",
        F.when(ok, F.lit("ok")).otherwise(failure_reason(F.col("http_status"), F.col("body"))).alias("status"),
        F.when(ok, F.coalesce(F.array_size(page["data"]), F.lit(0))).cast("int").alias("n_posts"),
        F.when(ok, F.coalesce(F.array_size(page["includes"]["users"]), F.lit(0))).cast("int").alias("n_users"),
        F.when(ok, page["meta"]["next_token"]).alias("next_token"),
    )


def quarantine_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be loaded, with the reason and whether a later attempt succeeded."""
    status = responses.select(
        *KEY_COLUMNS,
        "http_status",
        failure_reason(F.col("http_status"), F.col("body")).alias("reason"),
    )
    # Bodies are read once; only keys and the reason are shuffled to compare a page's attempts.
    ok_at = F.when(F.col("reason").isNull(), F.col("fetched_at"))
    last_ok_at = F.max(ok_at).over(Window.partitionBy("fetch_id", "page_no"))
    retried = F.coalesce(last_ok_at > F.col("fetched_at"), F.lit(False)).alias("retried")
    attempts = status.select("response_id", "fetch_id", "page_no", "http_status", "reason", retried)
    return attempts.where(F.col("reason").isNotNull())


def page_stats(responses: DataFrame) -> DataFrame:
    """One row per (extract_date, topic_id, fetch_id, page_no): responses, failures, whether an ok
    response exists, and the post count and cursor presence of the latest ok response.

    This is the only step that reads bodies (with a shape-only parse); the audits below roll it up
    in a chain of aggregations over one scan.
    """
    ok = ok_flag(F.col("http_status"), F.col("body"))
    shape = parse_page(F.col("body"), PAGE_SHAPE_SCHEMA)
    narrow = responses.select(
        "extract_date", "topic_id", "fetch_id", "page_no",
        ok.alias("ok"),
        F.when(ok, F.col("fetched_at")).alias("ok_at"),
        F.when(ok, F.coalesce(F.array_size(shape["data"]), F.lit(0))).alias("n_posts"),
        F.when(ok, shape["meta"]["next_token"].isNotNull()).alias("has_cursor"),
    )
    return narrow.groupBy("extract_date", "topic_id", "fetch_id", "page_no").agg(
        F.count("*").alias("n_responses"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.max(F.col("ok")).alias("page_ok"),
        F.max_by("n_posts", "ok_at").alias("n_posts"),
        F.max_by("has_cursor", "ok_at").alias("has_cursor"),
    )


def fetch_stats(pages: DataFrame) -> DataFrame:
    """Per fetch run from ``page_stats``: responses, errors, ok pages, last ok page, cut-off, posts."""
    ok_page = F.when(F.col("page_ok"), F.col("page_no"))
    return pages.groupBy("extract_date", "topic_id", "fetch_id").agg(
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_failed").alias("n_errors"),
        F.count_if("page_ok").alias("n_pages"),
        F.max(ok_page).alias("max_page"),
        F.max_by("has_cursor", ok_page).alias("truncated"),
        F.sum(F.when(F.col("page_ok"), F.col("n_posts"))).alias("n_posts"),
    )


def fetch_chain_audit(responses: DataFrame) -> DataFrame:
    """Per fetch run: responses, errors, pages received, gaps and whether paging was cut off with
    a cursor still pending."""
    fetches = fetch_stats(page_stats(responses))
    return fetches.select(
        "fetch_id",
        "topic_id",
        "extract_date",
        F.col("n_responses").cast("long").alias("n_responses"),
        F.col("n_errors").cast("long").alias("n_errors"),
        F.col("n_pages").cast("long").alias("n_pages"),
        F.col("max_page").cast("int").alias("max_page"),
        F.coalesce(F.col("max_page") - F.col("n_pages"), F.lit(0)).cast("long").alias("missing_pages"),
        F.coalesce("truncated", F.lit(False)).alias("truncated"),
        F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
    )


def daily_landing_summary(responses: DataFrame) -> DataFrame:
    """Per search day: topics landed, fetch runs, refetched topics, failures, pages, posts and
    cut-off chains, rolled up page -> fetch -> topic -> day from one scan."""
    fetches = fetch_stats(page_stats(responses))
    topics = fetches.groupBy("extract_date", "topic_id").agg(
        F.count("*").alias("n_fetch"),
        F.max(F.col("n_pages") > 0).alias("any_ok"),
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_errors").alias("n_failed"),
        F.sum("n_pages").alias("n_pages"),
        F.sum("n_posts").alias("n_posts"),
        F.count_if("truncated").alias("n_truncated"),
    )
    days = topics.groupBy("extract_date").agg(
        F.count_if("any_ok").alias("n_topics"),
        F.sum("n_fetch").alias("n_fetches"),
        F.count_if(F.col("n_fetch") > 1).alias("n_refetched"),
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_failed").alias("n_failed"),
        F.sum("n_pages").alias("n_pages"),
        F.sum("n_posts").alias("n_posts"),
        F.sum("n_truncated").alias("n_truncated"),
    )
    return days.select(
        "extract_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ["n_topics", "n_fetches", "n_refetched", "n_responses", "n_failed", "n_pages", "n_posts", "n_truncated"]],
    )
