"""Result SQL (DuckDB dialect) for the streaming jobs' final results once everything landed."""

from strata.jobs.markets_sql import TICK_BARS_SQL
from strata.jobs.social_sql import RESPONSE_STATUS

OK_POSTS = "WITH" + RESPONSE_STATUS + """,
raw_posts AS (
  SELECT response_id, extract_date, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS post
  FROM r WHERE ok
),
posts AS (
  SELECT response_id, extract_date,
         post ->> 'author_id' AS author_id, post ->> 'conversation_id' AS conversation_id,
         post ->> 'created_at' AS created_at, post ->> 'id' AS id,
         TRY_CAST(post -> 'public_metrics' ->> 'like_count' AS BIGINT) AS like_count,
         TRY_CAST(post -> 'public_metrics' ->> 'quote_count' AS BIGINT) AS quote_count,
         TRY_CAST(post -> 'public_metrics' ->> 'reply_count' AS BIGINT) AS reply_count,
         TRY_CAST(post -> 'public_metrics' ->> 'retweet_count' AS BIGINT) AS retweet_count,
         post ->> 'text' AS text
  FROM raw_posts
)"""

STREAM_BRONZE_TO_SILVER_SQL = OK_POSTS + """
SELECT * FROM posts
"""

STREAM_DAILY_ENGAGEMENT_SQL = OK_POSTS + """,
dated AS (
  SELECT *, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])')
                 THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date
  FROM posts
)
SELECT created_date, count(DISTINCT author_id)::BIGINT AS n_tweets, sum(like_count)::BIGINT AS n_like,
       sum(quote_count)::BIGINT AS n_quote, sum(reply_count)::BIGINT AS n_reply,
       sum(retweet_count)::BIGINT AS n_retweet, strftime(created_date, '%a') AS weekday
FROM dated GROUP BY created_date
"""

STREAM_QUARANTINE_RESPONSES_SQL = "WITH" + RESPONSE_STATUS + """
SELECT response_id, fetch_id, page_no, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'null_body' ELSE 'bad_json' END AS reason
FROM r WHERE NOT ok
"""

STREAM_TICK_BARS_SQL = TICK_BARS_SQL
