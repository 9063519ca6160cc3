"""Extracts: against plain Python over the recorded answers, and against made-up services that fail.

The search, weather and price services below are made up for the tests, as are their posts and prices.
"""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from strata.jobs import extracts
from strata.operators import intervals
from strata.plans import markets, weather
from strata.sources.csv import csv_rows
from tests import replays

DAY = dt.date(2024, 1, 1)


class Search:
    """Made-up search service: topic t has ``pages[t]`` pages of two posts.

    ``broken`` lists (topic, page) that always fail.  It is asked on executors, so it keeps no state.
    """

    def __init__(self, pages, broken=()):
        self.pages, self.broken = pages, broken

    def __call__(self, request, cursor):
        topic, n = request["topic_id"], int(cursor or 1)
        if (topic, n) in self.broken:
            raise TimeoutError
        data = [{"author_id": f"a{k}", "id": f"{topic}-{n}-{k}", "created_at": f"{request['day']}T10:00:00.000Z", "public_metrics": {"like_count": 1}} for k in range(2)]
        meta = {"next_token": str(n + 1)} if n < self.pages[topic] else {}
        return 200, json.dumps({"data": data, "meta": meta}, indent=2)


def _pairs(spark, topics, day=DAY):
    return spark.createDataFrame([(t, day) for t in topics], "topic_id long, day date")


def _outcomes(df):
    return {r.topic_id: (r.n_pages, r.n_posts, r.n_failed, r.outcome, r.pending_cursor) for r in df.collect()}


def test_searches_match_following_cursors_by_hand(spark, lake):
    rows = extracts.fetch_search_pages(spark, lake).collect()
    found = {(r.topic_id, r.day): (r.n_pages, r.n_posts, r.n_failed, r.outcome, r.pending_cursor) for r in rows}
    posts = lambda pages: sum(p is not None for page in pages for p in page.get("data") or [])
    assert len(rows) == len(found) and found == {k: (len(pages), posts(pages), *rest) for k, (pages, *rest) in replays.search_chains(lake).items()}


def test_social_catch_up_matches_plain_python(spark, lake):
    rows = extracts.social_catchup_load(spark, lake).collect()
    found = {r.created_date: (r.n_tweets, r.n_like, r.n_quote, r.n_reply, r.n_retweet, r.weekday) for r in rows}
    assert len(rows) == len(found) and found == replays.engagement_after_catch_up(lake)


def test_forecasts_match_plain_python(spark, lake, scratch):
    found = extracts.weather_extract(spark, lake, lake=scratch)
    assert Counter(map(tuple, found.collect())) == Counter(replays.forecast_days(lake))
    # A second run asks only for the weeks that failed, and leaves the tables as they are.
    files = lambda: {p for p, _, names in os.walk(f"{scratch}/tables/raw") if any(n.startswith("part-") for n in names)}
    failed, before = spark.read.parquet(f"{scratch}/reports/failed_requests").count(), files()
    assert extracts.weather_extract(spark, lake, lake=scratch).count() == 0 and files() == before
    runs = spark.read.parquet(f"{scratch}/answers").groupBy("run_id").count().orderBy("run_id").collect()
    assert len(runs) == (2 if failed else 1) and runs[-1]["count"] == (failed or runs[0]["count"])


def test_price_files_match_plain_python(spark, lake, scratch):
    found = {(r.ticker, r.ds): (r.n_requests, r.landed, r.n_bars, r.first_ts, r.low, r.high, r.volume) for r in extracts.market_extract(spark, lake, lake=scratch).collect()}
    expected = replays.price_files(lake)
    assert found == expected
    folders = [p for p, _, names in os.walk(f"{scratch}/bars") if any(n.startswith("part-") for n in names)]
    assert len(folders) == sum(landed for _, landed, *_ in expected.values())
    assert spark.read.parquet(f"{scratch}/reports/missing_files").count() == sum(not landed for _, landed, *_ in expected.values())


def test_exports_match_plain_python(spark, lake):
    found = extracts.price_range_extract(spark, lake).collect()
    assert Counter(map(tuple, found)) == Counter(replays.exported_bars(lake))


def test_csv_texts(spark):
    texts = ['a,b\r\n1,"x, ""y""\nz"\r\n\r\n,\r\n', "\ufeffb,c,a\n2,3\n", "a", "", None]
    rows = csv_rows(spark.createDataFrame(list(enumerate(texts)), "n long, text string"), "text", "a", "b").collect()
    assert sorted(map(tuple, rows), key=str) == [(0, "1", 'x, "y"\nz'), (0, None, None), (1, None, "2")]


def test_command_line(spark, lake, scratch, capsys, monkeypatch):
    if lake.endswith("odd"):
        pytest.skip("one clean lake and one size are enough")
    monkeypatch.setattr(extracts, "build_session", lambda: spark)
    extracts.main(["market", lake, "--lake", scratch, "--start", "2024-04-01", "--end", "2024-04-03", "--asset-class", "stock"])
    expected = {ds for (_, ds) in replays.price_files(lake)}
    found = {r.ds for r in markets.request_log(spark, scratch).collect()}
    assert found <= expected and all(dt.date(2024, 4, 1) <= ds <= dt.date(2024, 4, 3) for ds in found) and "n_requests" in capsys.readouterr().out


def test_run_intervals_calendars(spark):
    stock = intervals.run_intervals(spark, "2024-07-01", "2024-07-09", intervals.STOCK_RUNS).orderBy("interval_start").collect()
    assert [r.ds for r in stock] == ["2024-07-02", "2024-07-03", "2024-07-04", "2024-07-05", "2024-07-06"]
    assert stock[-1].interval_end == dt.date(2024, 7, 9)
    assert stock[0].start_time == "2024-07-02T00:00:00.00Z" and stock[0].ds_nodash == "20240702"
    weekly = intervals.run_intervals(spark, "2024-01-01", "2024-01-15", intervals.WEEKLY_MONDAY).collect()
    assert [r.interval_start for r in weekly] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert intervals.run_intervals(spark, "2024-01-05", "2024-01-01").count() == 0
