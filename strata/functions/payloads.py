"""Schemas of search-response bodies and expressions that parse them.

A response body is a JSON object ``{"data": [post], "includes": {"users": [user]}, "meta": {...}}``
in which every field is optional.  Ids inside bodies are strings; engagement counts are integers.
Unknown fields are ignored by the declared schemas, so new provider fields never break a read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRIC_FIELDS = ["like_count", "quote_count", "reply_count", "retweet_count"]

METRICS_SCHEMA = T.StructType([T.StructField(m, T.LongType()) for m in METRIC_FIELDS])

POST_SCHEMA = T.StructType(
    [
        T.StructField("author_id", T.StringType()),
        T.StructField("conversation_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("in_reply_to_user_id", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("public_metrics", METRICS_SCHEMA),
        T.StructField("text", T.StringType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("result_count", T.LongType()),
        T.StructField("newest_id", T.StringType()),
        T.StructField("oldest_id", T.StringType()),
        T.StructField("next_token", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(POST_SCHEMA)),
        T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(USER_SCHEMA))])),
        T.StructField("meta", META_SCHEMA),
    ]
)

# Shape of a page for counting: elements are parsed as empty structs (their fields are skipped, not
# materialised), which is all that array sizes and the paging cursor need.
PAGE_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(T.StructType([]))),
        T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(T.StructType([])))])),
        T.StructField("meta", T.StructType([T.StructField("next_token", T.StringType())])),
    ]
)

def _page_with_post_fields(*names: str) -> T.StructType:
    """A page schema whose posts carry only the named fields (a pruned parse)."""
    post = T.StructType([f for f in POST_SCHEMA.fields if f.name in names])
    return T.StructType([T.StructField("data", T.ArrayType(post))])


# Pruned page schemas: engagement reads authors, creation times and metrics; timestamp checks
# read creation times only; repeat detection reads ids only; the reply network reads who answers whom.
ENGAGEMENT_PAGE_SCHEMA = _page_with_post_fields("author_id", "created_at", "public_metrics")
TIMESTAMP_PAGE_SCHEMA = _page_with_post_fields("created_at")
ID_PAGE_SCHEMA = _page_with_post_fields("id")
REPLY_PAGE_SCHEMA = _page_with_post_fields("author_id", "in_reply_to_user_id")

# Flat Silver post columns, in the order the Silver table stores them.
SILVER_POST_COLUMNS = ["author_id", "conversation_id", "created_at", "id", *METRIC_FIELDS, "text"]
SILVER_USER_COLUMNS = ["created_at", "id", "name", "username"]


def is_json_object(body: Column) -> Column:
    """True when ``body`` is syntactically valid JSON whose top level is an object.

    ``json_object_keys`` scans the text without building values, and returns null for invalid
    JSON, for empty text and for any top-level value that is not an object.  It ignores what follows
    the object; as the only element of an array, the text must be one value and nothing more.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def parse_page(body: Column, schema: T.StructType = PAGE_SCHEMA) -> Column:
    """Parse a body into the declared page struct; line breaks inside the text are fine."""
    return F.from_json(body, schema, {"mode": "PERMISSIVE"})


def page_cursor(body: Column) -> Column:
    """The paging cursor ``meta.next_token`` of a stored body; null when absent.  A cursor on the
    last stored page of a chain reveals an extract that was cut off."""
    return F.get_json_object(body, "$.meta.next_token")
