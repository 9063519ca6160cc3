"""Result SQL (DuckDB dialect) stating what the social jobs return, used to test them.

Each constant reads the landed tables as views named after them.  The shared prefixes spell out
the validation and page-selection rules once: a response is ok when its status is 200 and its
body is a JSON object; a kept page is the latest ok response per page of the latest fetch run of
each (topic_id, extract_date).
"""

RESPONSE_STATUS = """
r AS (
  SELECT *,
         coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM search_responses
)"""

KEPT_PAGES = (
    "WITH"
    + RESPONSE_STATUS
    + """,
latest_fetch AS (
  SELECT topic_id, extract_date, arg_max(fetch_id, fetched_at) AS fetch_id FROM r GROUP BY ALL
),
kept_ids AS (
  SELECT arg_max(response_id, fetched_at) AS response_id FROM r
  WHERE ok AND fetch_id IN (SELECT fetch_id FROM latest_fetch)
  GROUP BY fetch_id, page_no
),
pages AS (SELECT r.* FROM r JOIN kept_ids USING (response_id)),
raw_posts AS (
  SELECT response_id, topic_id, extract_date, page_no, window_start,
         unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS post
  FROM pages
),
posts AS (
  SELECT response_id, topic_id, extract_date, page_no, window_start, post IS NOT NULL AS is_post,
         post ->> 'author_id' AS author_id,
         post ->> 'conversation_id' AS conversation_id,
         post ->> 'created_at' AS created_at,
         post ->> 'id' AS id,
         TRY_CAST(post -> 'public_metrics' ->> 'like_count' AS BIGINT) AS like_count,
         TRY_CAST(post -> 'public_metrics' ->> 'quote_count' AS BIGINT) AS quote_count,
         TRY_CAST(post -> 'public_metrics' ->> 'reply_count' AS BIGINT) AS reply_count,
         TRY_CAST(post -> 'public_metrics' ->> 'retweet_count' AS BIGINT) AS retweet_count,
         post ->> 'text' AS text
  FROM raw_posts
),
dated AS (
  SELECT *,
         CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])')
              THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date
  FROM posts
)"""
)

DAILY_ENGAGEMENT_SQL = (
    KEPT_PAGES
    + """
SELECT created_date,
       count(DISTINCT author_id)::BIGINT AS n_tweets,
       sum(like_count)::BIGINT AS n_like,
       sum(quote_count)::BIGINT AS n_quote,
       sum(reply_count)::BIGINT AS n_reply,
       sum(retweet_count)::BIGINT AS n_retweet,
       strftime(created_date, '%a') AS weekday
FROM dated GROUP BY created_date
"""
)

WEEKDAY_ENGAGEMENT_SQL = (
    KEPT_PAGES
    + """,
daily AS (
  SELECT created_date, count(DISTINCT author_id) AS n_tweets, sum(like_count) AS n_like,
         sum(quote_count) AS n_quote, sum(reply_count) AS n_reply, sum(retweet_count) AS n_retweet
  FROM dated GROUP BY created_date
)
SELECT strftime(created_date, '%a') AS weekday,
       coalesce(sum(n_tweets), 0)::BIGINT AS n_tweets, coalesce(sum(n_like), 0)::BIGINT AS n_like,
       coalesce(sum(n_quote), 0)::BIGINT AS n_quote, coalesce(sum(n_reply), 0)::BIGINT AS n_reply,
       coalesce(sum(n_retweet), 0)::BIGINT AS n_retweet
FROM daily WHERE created_date IS NOT NULL GROUP BY 1
"""
)

WEEKDAY_ENGAGEMENT_CHART_DATA_SQL = f"""
SELECT list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], weekday)::INTEGER AS position,
       weekday, n_tweets, n_like, n_quote, n_reply
FROM ({WEEKDAY_ENGAGEMENT_SQL})
"""

TOP_ENGAGEMENT_DAYS_SQL = (
    KEPT_PAGES
    + """,
per_day AS (
  SELECT created_date, coalesce(sum(like_count), 0)::BIGINT AS n_like,
         count(DISTINCT author_id)::BIGINT AS n_tweets
  FROM dated WHERE created_date IS NOT NULL GROUP BY created_date
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_like DESC, created_date DESC)::INTEGER AS rank,
         created_date, n_like, n_tweets
  FROM per_day
) WHERE rank <= 5
"""
)

PARSE_RESPONSES_SQL = (
    "WITH"
    + RESPONSE_STATUS
    + """
SELECT response_id,
       CASE WHEN ok THEN 'ok' WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'null_body' ELSE 'bad_json' END AS status,
       CASE WHEN ok THEN coalesce(json_array_length(json_extract(body, '$.data')), 0) END::INTEGER AS n_posts,
       CASE WHEN ok THEN coalesce(json_array_length(json_extract(body, '$.includes.users')), 0) END::INTEGER AS n_users,
       CASE WHEN ok THEN json_extract_string(body, '$.meta.next_token') END AS next_token
FROM r
"""
)

QUARANTINE_RESPONSES_SQL = (
    "WITH"
    + RESPONSE_STATUS
    + """
SELECT f.response_id, f.fetch_id, f.page_no, f.http_status,
       CASE WHEN f.http_status <> 200 THEN 'http_error' WHEN f.body IS NULL THEN 'null_body'
            ELSE 'bad_json' END AS reason,
       EXISTS (SELECT 1 FROM r o WHERE o.ok AND o.fetch_id = f.fetch_id AND o.page_no = f.page_no
                 AND o.fetched_at > f.fetched_at) AS retried
FROM r f WHERE NOT f.ok
"""
)

FLATTEN_POSTS_SQL = (
    KEPT_PAGES
    + """
SELECT extract_date, page_no, author_id, conversation_id, created_at, id,
       like_count, quote_count, reply_count, retweet_count, text
FROM posts
"""
)

FLATTEN_USERS_SQL = (
    KEPT_PAGES
    + """
SELECT extract_date, u ->> 'created_at' AS created_at, u ->> 'id' AS id,
       u ->> 'name' AS name, u ->> 'username' AS username
FROM (SELECT extract_date, unnest(from_json(json_extract(body, '$.includes.users'), '["json"]')) AS u
      FROM pages)
"""
)

REPEATED_POSTS_SQL = (
    KEPT_PAGES
    + """
SELECT id, count(*)::BIGINT AS n_occurrences, count(DISTINCT response_id)::BIGINT AS n_pages,
       count(DISTINCT extract_date)::BIGINT AS n_days, min(extract_date) AS first_date,
       max(extract_date) AS last_date
FROM posts WHERE is_post AND id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""
)

BAD_POST_TIMESTAMPS_SQL = (
    KEPT_PAGES
    + """
SELECT d.extract_date,
       count(p.is_post)::BIGINT AS n_posts,
       count(CASE WHEN p.is_post AND p.created_at IS NULL THEN 1 END)::BIGINT AS n_null,
       count(CASE WHEN p.created_at IS NOT NULL AND p.created_date IS NULL THEN 1 END)::BIGINT AS n_unreadable,
       count(CASE WHEN p.created_date IS NOT NULL AND NOT ends_with(p.created_at, 'Z') THEN 1 END)::BIGINT AS n_offset
FROM (SELECT DISTINCT extract_date FROM pages) d
LEFT JOIN (SELECT * FROM dated WHERE is_post) p USING (extract_date)
GROUP BY d.extract_date
"""
)

DAILY_LANDING_SUMMARY_SQL = (
    "WITH"
    + RESPONSE_STATUS
    + """,
per_page AS (
  SELECT extract_date, fetch_id, page_no,
         arg_max(coalesce(json_array_length(json_extract(body, '$.data')), 0), fetched_at) AS n_posts,
         arg_max(json_extract_string(body, '$.meta.next_token'), fetched_at) AS next_token
  FROM r WHERE ok GROUP BY ALL
),
per_fetch AS (
  SELECT extract_date, fetch_id, count(*) AS n_pages, sum(n_posts) AS n_posts,
         arg_max(next_token IS NOT NULL, page_no) AS truncated
  FROM per_page GROUP BY ALL
),
per_topic AS (
  SELECT extract_date, topic_id, count(DISTINCT fetch_id) AS n_fetch, max(ok::INT) AS any_ok
  FROM r GROUP BY ALL
)
SELECT d.extract_date,
       (SELECT sum(any_ok) FROM per_topic t WHERE t.extract_date = d.extract_date)::BIGINT AS n_topics,
       (SELECT count(DISTINCT fetch_id) FROM r x WHERE x.extract_date = d.extract_date)::BIGINT AS n_fetches,
       (SELECT count(*) FROM per_topic t WHERE t.extract_date = d.extract_date AND n_fetch > 1)::BIGINT AS n_refetched,
       d.n_responses::BIGINT AS n_responses, d.n_failed::BIGINT AS n_failed,
       coalesce((SELECT sum(n_pages) FROM per_fetch f WHERE f.extract_date = d.extract_date), 0)::BIGINT AS n_pages,
       coalesce((SELECT sum(n_posts) FROM per_fetch f WHERE f.extract_date = d.extract_date), 0)::BIGINT AS n_posts,
       coalesce((SELECT count(*) FILTER (WHERE truncated) FROM per_fetch f WHERE f.extract_date = d.extract_date), 0)::BIGINT AS n_truncated
FROM (SELECT extract_date, count(*) AS n_responses, count(*) FILTER (WHERE NOT ok) AS n_failed
      FROM r GROUP BY extract_date) d
"""
)

DAILY_SUMS = """
SELECT created_date,
       count(DISTINCT author_id)::BIGINT AS n_tweets,
       sum(like_count)::BIGINT AS n_like,
       sum(quote_count)::BIGINT AS n_quote,
       sum(reply_count)::BIGINT AS n_reply,
       sum(retweet_count)::BIGINT AS n_retweet,
       strftime(created_date, '%a') AS weekday
FROM dated GROUP BY created_date
"""

# Landing, Silver and Gold runs with default parameters (the latest search day; every day).
LAND_BRONZE_PAGES_SQL = KEPT_PAGES + """
SELECT topic_id, extract_date, fetch_id, page_no, fetched_at, body FROM pages
"""

BRONZE_TO_SILVER_SQL = KEPT_PAGES + """
SELECT author_id, conversation_id, created_at, id, like_count, quote_count, reply_count, retweet_count, text
FROM posts WHERE extract_date = (SELECT max(extract_date) FROM search_responses)
"""

BRONZE_TO_SILVER_CUMULATIVE_SQL = KEPT_PAGES + """
SELECT author_id, conversation_id, created_at, id, like_count, quote_count, reply_count, retweet_count, text,
       extract_date
FROM posts WHERE extract_date <= (SELECT max(extract_date) FROM search_responses)
"""

SILVER_USERS_SQL = KEPT_PAGES + """
SELECT u ->> 'created_at' AS created_at, u ->> 'id' AS id, u ->> 'name' AS name, u ->> 'username' AS username
FROM (SELECT unnest(from_json(json_extract(body, '$.includes.users'), '["json"]')) AS u FROM pages
      WHERE extract_date = (SELECT max(extract_date) FROM search_responses))
"""

SILVER_TO_GOLD_SQL = KEPT_PAGES + DAILY_SUMS
SOCIAL_DAILY_BACKFILL_SQL = KEPT_PAGES + DAILY_SUMS
GOLD_SNAPSHOT_ROUNDTRIP_SQL = KEPT_PAGES + DAILY_SUMS

CUMULATIVE_GOLD_REPLAY_SQL = KEPT_PAGES + """
SELECT created_date,
       count(DISTINCT author_id)::BIGINT AS n_tweets,
       sum(like_count * copies)::BIGINT AS n_like,
       sum(quote_count * copies)::BIGINT AS n_quote,
       sum(reply_count * copies)::BIGINT AS n_reply,
       sum(retweet_count * copies)::BIGINT AS n_retweet,
       strftime(created_date, '%a') AS weekday
FROM (SELECT *, (SELECT max(extract_date) FROM search_responses) - extract_date + 1 AS copies FROM dated)
GROUP BY created_date
"""

READ_SILVER_PARTITIONS_SQL = KEPT_PAGES + """
SELECT extract_date AS process_date, id, author_id, created_at, like_count FROM posts
"""

APPROX_DAILY_AUTHORS_EXACT_SQL = KEPT_PAGES + """
SELECT created_date, count(DISTINCT author_id)::BIGINT AS approx_authors, count(*)::BIGINT AS n_posts
FROM dated GROUP BY created_date
"""

DAILY_ENGAGEMENT_BY_TOPIC_SQL = KEPT_PAGES + """
SELECT d.topic_id, t.label, d.created_date,
       count(DISTINCT author_id)::BIGINT AS n_tweets, sum(like_count)::BIGINT AS n_like,
       sum(quote_count)::BIGINT AS n_quote, sum(reply_count)::BIGINT AS n_reply,
       sum(retweet_count)::BIGINT AS n_retweet
FROM dated d LEFT JOIN search_topics t USING (topic_id)
GROUP BY d.topic_id, t.label, d.created_date
"""

PROFILE_POST_COLUMNS_SQL = KEPT_PAGES + """
SELECT ordinal::INTEGER AS ordinal, column_name, data_type, non_null::BIGINT AS non_null,
       (SELECT count(*) FROM posts)::BIGINT AS n_rows
FROM (
  SELECT 1 AS ordinal, 'author_id' AS column_name, 'string' AS data_type, count(author_id) AS non_null FROM posts
  UNION ALL SELECT 2, 'conversation_id', 'string', count(conversation_id) FROM posts
  UNION ALL SELECT 3, 'created_at', 'string', count(created_at) FROM posts
  UNION ALL SELECT 4, 'id', 'string', count(id) FROM posts
  UNION ALL SELECT 5, 'like_count', 'bigint', count(like_count) FROM posts
  UNION ALL SELECT 6, 'quote_count', 'bigint', count(quote_count) FROM posts
  UNION ALL SELECT 7, 'reply_count', 'bigint', count(reply_count) FROM posts
  UNION ALL SELECT 8, 'retweet_count', 'bigint', count(retweet_count) FROM posts
  UNION ALL SELECT 9, 'text', 'string', count(text) FROM posts
)
"""

POSTS_WITH_AUTHORS_SQL = KEPT_PAGES + """,
page_users AS (
  SELECT response_id, unnest(lst) AS u, generate_subscripts(lst, 1) AS pos
  FROM (SELECT response_id, from_json(json_extract(body, '$.includes.users'), '["json"]') AS lst FROM pages)
),
first_user AS (
  SELECT response_id, u ->> 'id' AS author_id, arg_min(u ->> 'username', pos) AS username,
         arg_min(u ->> 'name', pos) AS name
  FROM page_users WHERE u IS NOT NULL AND (u ->> 'id') IS NOT NULL GROUP BY ALL
)
SELECT p.id, p.author_id, p.created_at, p.text, p.extract_date, f.username, f.name
FROM posts p LEFT JOIN first_user f ON p.response_id = f.response_id AND p.author_id = f.author_id
WHERE p.is_post
"""

LATE_POSTS_SQL = KEPT_PAGES + """,
timed AS (
  SELECT extract_date, window_start, TRY_CAST(created_at AS TIMESTAMPTZ) AS created FROM posts
  WHERE is_post AND regexp_matches(created_at,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$')
)
SELECT extract_date, count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE created < window_start)::BIGINT AS n_late,
       max(CASE WHEN created < window_start THEN epoch_us(window_start) - epoch_us(created) END) / 3600000000.0 AS max_late_hours
FROM timed WHERE created IS NOT NULL GROUP BY extract_date
"""

FETCH_CHAIN_AUDIT_SQL = "WITH" + RESPONSE_STATUS + """,
per_page AS (
  SELECT fetch_id, page_no,
         arg_max(coalesce(json_array_length(json_extract(body, '$.data')), 0), fetched_at) AS n_posts,
         arg_max(json_extract_string(body, '$.meta.next_token'), fetched_at) AS next_token
  FROM r WHERE ok GROUP BY ALL
),
per_fetch AS (
  SELECT fetch_id, count(*) AS n_pages, max(page_no) AS max_page, sum(n_posts) AS n_posts,
         arg_max(next_token IS NOT NULL, page_no) AS truncated
  FROM per_page GROUP BY fetch_id
)
SELECT a.fetch_id, a.topic_id, a.extract_date, a.n_responses::BIGINT AS n_responses, a.n_errors::BIGINT AS n_errors,
       coalesce(p.n_pages, 0)::BIGINT AS n_pages, p.max_page::INTEGER AS max_page,
       coalesce(p.max_page - p.n_pages, 0)::BIGINT AS missing_pages,
       coalesce(p.truncated, false) AS truncated, coalesce(p.n_posts, 0)::BIGINT AS n_posts
FROM (SELECT fetch_id, any_value(topic_id) AS topic_id, any_value(extract_date) AS extract_date,
             count(*) AS n_responses, count(*) FILTER (WHERE NOT ok) AS n_errors
      FROM r GROUP BY fetch_id) a
LEFT JOIN per_fetch p USING (fetch_id)
"""

OK_USERS = "WITH" + RESPONSE_STATUS + """,
users_all AS (
  SELECT response_id, fetched_at, u ->> 'id' AS id, u ->> 'name' AS name, u ->> 'username' AS username,
         u ->> 'created_at' AS created_at
  FROM (SELECT response_id, fetched_at, unnest(from_json(json_extract(body, '$.includes.users'), '["json"]')) AS u
        FROM r WHERE ok)
  WHERE u IS NOT NULL AND (u ->> 'id') IS NOT NULL
)"""

USER_PROFILES_LATEST_SQL = OK_USERS + """
SELECT id, arg_max(name, fetched_at) AS name, arg_max(username, fetched_at) AS username,
       arg_max(created_at, fetched_at) AS created_at, count(DISTINCT response_id)::BIGINT AS n_pages,
       max(fetched_at) AS last_seen
FROM users_all GROUP BY id
"""

USER_HISTORY_SQL = OK_USERS + """,
occ AS (SELECT DISTINCT id, fetched_at, username, name FROM users_all),
marked AS (
  SELECT *, row_number() OVER w AS rn, lag(username) OVER w AS pu, lag(name) OVER w AS pn
  FROM occ WINDOW w AS (PARTITION BY id ORDER BY fetched_at, username NULLS FIRST, name NULLS FIRST)
),
starts AS (SELECT * FROM marked WHERE rn = 1 OR pu IS DISTINCT FROM username OR pn IS DISTINCT FROM name)
SELECT id, username, name, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       lead(fetched_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY id ORDER BY fetched_at, username NULLS FIRST, name NULLS FIRST)
"""

UPSERT_POSTS_SQL = "WITH" + RESPONSE_STATUS + """,
occ AS (
  SELECT fetched_at, p ->> 'id' AS id, p ->> 'author_id' AS author_id, p ->> 'created_at' AS created_at,
         p ->> 'text' AS text,
         TRY_CAST(p -> 'public_metrics' ->> 'like_count' AS BIGINT) AS like_count,
         TRY_CAST(p -> 'public_metrics' ->> 'quote_count' AS BIGINT) AS quote_count,
         TRY_CAST(p -> 'public_metrics' ->> 'reply_count' AS BIGINT) AS reply_count,
         TRY_CAST(p -> 'public_metrics' ->> 'retweet_count' AS BIGINT) AS retweet_count
  FROM (SELECT fetched_at, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS p FROM r WHERE ok)
  WHERE p IS NOT NULL AND (p ->> 'id') IS NOT NULL
)
SELECT id, author_id, created_at, text, like_count, quote_count, reply_count, retweet_count,
       last_fetched_at, first_seen, n_seen
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn,
         max(fetched_at) OVER (PARTITION BY id) AS last_fetched_at,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         count(*) OVER (PARTITION BY id)::BIGINT AS n_seen
  FROM occ
) WHERE rn = 1
"""

SEARCH_POSTS_SQL = KEPT_PAGES + """,
q AS (
  SELECT list_distinct(list_filter(regexp_split_to_array(nfc_normalize(lower(arg_min(query, topic_id))), '[^\\p{L}\\p{N}]+'), lambda w: w <> '')) AS words,
         min(window_start) AS lo, max(window_end) AS hi
  FROM search_responses
)
SELECT id, author_id, created_at, text, extract_date
FROM posts, q
WHERE is_post
  AND regexp_matches(created_at,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$')
  AND TRY_CAST(created_at AS TIMESTAMPTZ) >= q.lo AND TRY_CAST(created_at AS TIMESTAMPTZ) < q.hi
  AND list_has_all(regexp_split_to_array(nfc_normalize(lower(text)), '[^\\p{L}\\p{N}]+'), q.words)
"""

DAILY_TRENDING_WORDS_SQL = KEPT_PAGES + """,
texts AS (
  SELECT created_date, regexp_replace(text, '(?i)https?://[^\\s\\p{Z}]*', ' ', 'g') AS text
  FROM dated WHERE is_post AND created_date IS NOT NULL AND text IS NOT NULL
),
held AS (
  SELECT created_date, unnest(list_distinct(regexp_split_to_array(nfc_normalize(lower(text)), '[^\\p{L}\\p{N}]+'))) AS word FROM texts
),
counts AS (SELECT created_date, word, count(*) AS n_posts FROM held WHERE word <> '' GROUP BY ALL),
scored AS (
  SELECT created_date, word, n_posts,
         round(n_posts * ln((SELECT count(DISTINCT created_date) FROM texts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT created_date, row_number() OVER (PARTITION BY created_date ORDER BY score DESC, word)::INTEGER AS rank, word, n_posts, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""

BUILD_SEARCH_REQUESTS_SQL = """
WITH b AS (SELECT min(active_from) AS lo, max(active_from) + INTERVAL 84 DAY AS hi FROM search_topics),
days AS (
  SELECT t.topic_id, t.query, d::DATE AS day
  FROM search_topics t, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
  WHERE t.active_from <= d::DATE AND (t.active_to IS NULL OR d::DATE <= t.active_to)
)
SELECT topic_id, day, day::TIMESTAMPTZ AS window_start, (day + 1)::TIMESTAMPTZ AS window_end,
       strftime(day, '%Y-%m-%d') AS ds, strftime(day, '%Y%m%d') AS ds_nodash,
       strftime(day, '%Y-%m-%dT%H:%M:%S.00Z') AS start_time,
       strftime(day + 1, '%Y-%m-%dT%H:%M:%S.00Z') AS end_time,
       'https://api.example.com/2/tweets/search/recent?query=' || replace(url_encode(query), '+', '%20')
         || '&tweet.fields=author_id,conversation_id,created_at,id,in_reply_to_user_id,public_metrics,lang,text'
         || '&expansions=author_id&user.fields=id,name,username,created_at&start_time='
         || strftime(day, '%Y-%m-%dT%H:%M:%S.00Z') || '&end_time=' || strftime(day + 1, '%Y-%m-%dT%H:%M:%S.00Z') AS url
FROM days
"""

UNFETCHED_SEARCH_DAYS_SQL = "WITH" + RESPONSE_STATUS + """,
b AS (SELECT min(extract_date) AS lo, max(extract_date) AS hi FROM search_responses),
expected AS (
  SELECT t.topic_id, d::DATE AS day
  FROM search_topics t, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
  WHERE t.active_from <= d::DATE AND (t.active_to IS NULL OR d::DATE <= t.active_to)
)
SELECT e.topic_id, e.day, (SELECT count(*) FROM r WHERE r.topic_id = e.topic_id AND r.extract_date = e.day AND NOT r.ok)::BIGINT AS n_failed
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.topic_id = e.topic_id AND r.extract_date = e.day AND r.ok)
"""

ENGAGEMENT_INFLATION_SQL = KEPT_PAGES + """
SELECT created_date, sum(like_count)::BIGINT AS n_like,
       sum(like_count * greatest((SELECT max(extract_date) FROM dated) - extract_date + 1, 0))::BIGINT AS n_like_cumulative,
       CASE WHEN sum(like_count) > 0
            THEN sum(like_count * greatest((SELECT max(extract_date) FROM dated) - extract_date + 1, 0))::DOUBLE / sum(like_count) END AS inflation
FROM dated GROUP BY created_date
"""

WEEKLY_TOPIC_REPORT_SQL = "WITH" + RESPONSE_STATUS + """,
pages AS (SELECT topic_id, fetched_at, response_id, from_json(json_extract(body, '$.data'), '["json"]') AS data FROM r WHERE ok),
places AS (SELECT topic_id, fetched_at, response_id, unnest(data) AS post, generate_subscripts(data, 1) AS place FROM pages),
found AS (
  SELECT topic_id, post ->> 'id' AS id, post ->> 'author_id' AS author_id,
         date_trunc('week', CASE WHEN regexp_matches(post ->> 'created_at', '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])')
                                 THEN TRY_CAST(substr(post ->> 'created_at', 1, 10) AS DATE) END)::DATE AS week,
         coalesce(TRY_CAST(post -> 'public_metrics' ->> 'like_count' AS BIGINT), 0) AS likes,
         coalesce(TRY_CAST(post -> 'public_metrics' ->> 'quote_count' AS BIGINT), 0) AS quotes,
         coalesce(TRY_CAST(post -> 'public_metrics' ->> 'reply_count' AS BIGINT), 0) AS replies,
         coalesce(TRY_CAST(post -> 'public_metrics' ->> 'retweet_count' AS BIGINT), 0) AS retweets,
         fetched_at, response_id, place
  FROM places
),
posts AS (
  SELECT * FROM found WHERE id IS NOT NULL AND week IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic_id, id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
),
marked AS (SELECT *, min(week) OVER (PARTITION BY topic_id, author_id) AS first_week FROM posts),
weeks AS (
  SELECT topic_id, week, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
         count(DISTINCT author_id) FILTER (WHERE week = first_week) AS n_new_authors,
         sum(likes)::BIGINT AS n_like, sum(quotes)::BIGINT AS n_quote, sum(replies)::BIGINT AS n_reply,
         sum(retweets)::BIGINT AS n_retweet, first(id ORDER BY likes DESC, id) AS top_post_id
  FROM marked GROUP BY topic_id, week
)
SELECT w.topic_id, w.week, t.label, w.n_posts, w.n_authors, w.n_new_authors, w.n_like, w.n_quote, w.n_reply, w.n_retweet,
       w.n_like - b.n_like AS like_change, w.top_post_id
FROM weeks w LEFT JOIN weeks b ON b.topic_id = w.topic_id AND b.week = w.week - 7
LEFT JOIN search_topics t ON t.topic_id = w.topic_id
"""
