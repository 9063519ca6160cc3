"""Social jobs agree with their result SQL on every test lake, including the dirty one."""

import pytest

from strata.jobs import social, social_sql
from tests.compare import assert_same_rows

CASES = [
    (social.daily_engagement, social_sql.DAILY_ENGAGEMENT_SQL),
    (social.weekday_engagement, social_sql.WEEKDAY_ENGAGEMENT_SQL),
    (social.weekday_engagement_chart_data, social_sql.WEEKDAY_ENGAGEMENT_CHART_DATA_SQL),
    (social.top_engagement_days, social_sql.TOP_ENGAGEMENT_DAYS_SQL),
    (social.parse_responses, social_sql.PARSE_RESPONSES_SQL),
    (social.quarantine_responses, social_sql.QUARANTINE_RESPONSES_SQL),
    (social.flatten_posts, social_sql.FLATTEN_POSTS_SQL),
    (social.flatten_users, social_sql.FLATTEN_USERS_SQL),
    (social.repeated_posts, social_sql.REPEATED_POSTS_SQL),
    (social.bad_post_timestamps, social_sql.BAD_POST_TIMESTAMPS_SQL),
    (social.daily_landing_summary, social_sql.DAILY_LANDING_SUMMARY_SQL),
    (social.land_bronze_pages, social_sql.LAND_BRONZE_PAGES_SQL),
    (social.bronze_to_silver, social_sql.BRONZE_TO_SILVER_SQL),
    (social.bronze_to_silver_cumulative, social_sql.BRONZE_TO_SILVER_CUMULATIVE_SQL),
    (social.silver_users, social_sql.SILVER_USERS_SQL),
    (social.silver_to_gold, social_sql.SILVER_TO_GOLD_SQL),
    (social.social_daily_backfill, social_sql.SOCIAL_DAILY_BACKFILL_SQL),
    (social.cumulative_gold_replay, social_sql.CUMULATIVE_GOLD_REPLAY_SQL),
    (social.read_silver_partitions, social_sql.READ_SILVER_PARTITIONS_SQL),
    (social.gold_snapshot_roundtrip, social_sql.GOLD_SNAPSHOT_ROUNDTRIP_SQL),
    (social.daily_engagement_by_topic, social_sql.DAILY_ENGAGEMENT_BY_TOPIC_SQL),
    (social.weekly_topic_report, social_sql.WEEKLY_TOPIC_REPORT_SQL),
    (social.profile_post_columns, social_sql.PROFILE_POST_COLUMNS_SQL),
    (social.posts_with_authors, social_sql.POSTS_WITH_AUTHORS_SQL),
    (social.late_posts, social_sql.LATE_POSTS_SQL),
    (social.fetch_chain_audit, social_sql.FETCH_CHAIN_AUDIT_SQL),
    (social.user_profiles_latest, social_sql.USER_PROFILES_LATEST_SQL),
    (social.user_history, social_sql.USER_HISTORY_SQL),
    (social.upsert_posts, social_sql.UPSERT_POSTS_SQL),
    (social.daily_trending_words, social_sql.DAILY_TRENDING_WORDS_SQL),
    (social.search_posts, social_sql.SEARCH_POSTS_SQL),
    (social.build_search_requests, social_sql.BUILD_SEARCH_REQUESTS_SQL),
    (social.unfetched_search_days, social_sql.UNFETCHED_SEARCH_DAYS_SQL),
    (social.engagement_inflation, social_sql.ENGAGEMENT_INFLATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, lake, job, sql):
    assert_same_rows(job(spark, lake), sql, lake)
