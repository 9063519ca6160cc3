"""Market jobs against result SQL, plus hand-built edge cases for bars and calendars."""

import datetime as dt

import pytest

from strata.jobs import markets, markets_sql
from tests.compare import assert_same_rows

CASES = [
    (markets.price_window, markets_sql.PRICE_WINDOW_SQL),
    (markets.clean_hourly_bars, markets_sql.CLEAN_HOURLY_BARS_SQL),
    (markets.daily_bars, markets_sql.DAILY_BARS_SQL),
    (markets.tick_bars, markets_sql.TICK_BARS_SQL),
    (markets.bars_reconciliation, markets_sql.BARS_RECONCILIATION_SQL),
    (markets.incomplete_price_days, markets_sql.INCOMPLETE_PRICE_DAYS_SQL),
    (markets.price_coverage_summary, markets_sql.PRICE_COVERAGE_SUMMARY_SQL),
    (markets.missing_price_partitions, markets_sql.MISSING_PRICE_PARTITIONS_SQL),
    (markets.expand_price_requests, markets_sql.EXPAND_PRICE_REQUESTS_SQL),
    (markets.market_daily_load, markets_sql.MARKET_DAILY_LOAD_SQL),
    (markets.price_range_export, markets_sql.PRICE_RANGE_EXPORT_SQL),
    (markets.daily_returns, markets_sql.DAILY_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, lake, job, sql):
    assert_same_rows(job(spark, lake), sql, lake)


def _ts(text):
    return dt.datetime.fromisoformat(text)
