"""Extract jobs: fetch what the lake still lacks from the web services and land it.

By default the services are replayed from recorded answers in the folder of landed tables, so the jobs run
without a network; pass ``fetch`` to ask the real ones (see ``strata.sources.fetch``).  Each job writes to
``lake``, by default a new scratch folder, and takes up there what earlier runs left.

    python -m strata.jobs.extracts social FOLDER --lake /lake/social --start 2024-03-25 --end 2024-04-07
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.responses import ok_flag
from strata.plans import markets, searches, social, weather
from strata.session import build_session, scratch_path, use_utc
from strata.sources.lake import path_exists
from strata.sources.recordings import Fetcher, answers_in_turn, first_good_answers, recorded_searches
from strata.sources.tables import load

CATCH_UP_RUNS = 2


def _span(rows: DataFrame, column: str, start, end) -> tuple:
    """``start`` and ``end``, by default the least and greatest value of ``column``."""
    low, high = rows.agg(F.min(column), F.max(column)).first() if start is None or end is None else (start, end)
    return start or low, end or high


def _run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def fetch_search_pages(spark: SparkSession, root: str, folder: str | None = None, fetch: Fetcher | None = None) -> DataFrame:
    """Follow every search on record to its last page: pages, posts, failed answers, outcome and pending cursor.

    Good bodies stay in ``folder`` with topic, day and page number; run again with the same folder, the job
    takes up only searches that aren't complete.
    """
    use_utc(spark)
    answers = load(spark, root, "search_answers")
    outcomes = searches.run_searches(
        spark, answers.select("topic_id", "day").distinct(), fetch or recorded_searches(answers), folder or scratch_path(spark, "searches"), _run_id()
    )
    return outcomes.drop("begun")


def social_catchup_load(
    spark: SparkSession, root: str, start=None, end=None, lake: str | None = None, fetch: Fetcher | None = None, base_url: str = ""
) -> DataFrame:
    """Search the active topic-days not landed yet, land them, and return the daily engagement of all posts.

    The first run in a lake lands the search responses at hand.  ``base_url`` is where a real service is.
    """
    use_utc(spark)
    answers, responses = load(spark, root, "search_answers"), load(spark, root, "search_responses")
    start, end = _span(answers, "day", start, end)
    lake = lake or scratch_path(spark, "social-catch-up")
    if not path_exists(spark, f"{lake}/silver"):
        social.land_bronze(responses, lake)
        social.bronze_to_silver_all_days(spark, lake)
    landed = responses.where(ok_flag(F.col("http_status"), F.col("body"))).select("topic_id", F.col("extract_date").alias("day")).distinct()
    return social.social_extract(spark, load(spark, root, "search_topics"), start, end, lake, fetch or recorded_searches(answers), _run_id(), base_url, landed)


def weather_extract(
    spark: SparkSession, root: str, start=None, end=None, lake: str | None = None, fetch: Fetcher | None = None, base_url: str = ""
) -> DataFrame:
    """Fetch the city-weeks not downloaded yet, land them, and return their forecast days."""
    use_utc(spark)
    answers = load(spark, root, "forecast_answers")
    start, end = _span(answers, "semana", start, end)
    forecasts = weather.weather_extract(
        spark, load(spark, root, "cities"), start, end, lake or scratch_path(spark, "weather-extract"), fetch or first_good_answers(answers, "city_id", "semana"),
        _run_id(), base_url, landed=load(spark, root, "forecast_days").select("city_id", "semana").distinct(),
    )
    return forecasts.where(F.col("day").isNotNull()).select("city_id", "semana", "day", "tempmin", "temp", "tempmax", "description", "icon")


def market_extract(
    spark: SparkSession, root: str, asset_class: str | None = None, start=None, end=None, lake: str | None = None, fetch: Fetcher | None = None, runs: int = CATCH_UP_RUNS
) -> DataFrame:
    """Fetch the symbol-days not landed yet in two runs, the second for failures, and sum up each file asked for."""
    use_utc(spark)
    answers = load(spark, root, "price_answers")
    start, end = _span(answers, "end_date", start, end)
    lake = lake or scratch_path(spark, "market-extract")
    recorded = answers_in_turn(answers, "ticker", "start_date", "end_date")
    replay = lambda requests: recorded(requests.withColumn("start_date", F.date_sub("ds", 1)).withColumn("end_date", F.col("ds")))
    landed = load(spark, root, "hourly_bars").select("ticker", "ds").distinct()
    for _ in range(runs):
        markets.market_extract(spark, load(spark, root, "symbols"), start, end, lake, fetch or replay, _run_id(), asset_class, landed)
    log = markets.request_log(spark, lake)
    files = log.groupBy("ticker", "ds").agg(F.count(F.lit(1)).alias("n_requests"), F.bool_or("landed").alias("landed"))
    bars = markets.provider_bars(log.where("landed"), "ticker", "ds").groupBy("ticker", "ds").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("ts").alias("first_ts"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("volume").alias("volume")
    )
    return files.join(bars, ["ticker", "ds"], "left").withColumn("n_bars", F.coalesce("n_bars", F.lit(0)))


def price_range_extract(spark: SparkSession, root: str, exports: str | None = None, fetch: Fetcher | None = None) -> DataFrame:
    """Fetch the one-off ranges on record (more than one day) in order, and return the bars of all exports."""
    use_utc(spark)
    keys = ["ticker", "start_date", "end_date"]
    answers = load(spark, root, "price_answers").where(F.datediff("end_date", "start_date") > 1)
    requests = answers.groupBy(*keys).agg(F.min("answer_id").alias("turn"))
    return markets.price_range_extract(spark, requests, exports or scratch_path(spark, "price-exports"), fetch or first_good_answers(answers, *keys))


COMMANDS: dict[str, Callable[..., DataFrame]] = {"social": social_catchup_load, "weather": weather_extract, "market": market_extract}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Fetch what the lake still lacks and land it.")
    parser.add_argument("extract", choices=COMMANDS)
    parser.add_argument("folder", help="landed tables and recorded answers")
    parser.add_argument("--lake", required=True, help="folder that this extract writes to and takes up again")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day, by default that of the recorded answers")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="last day")
    parser.add_argument("--asset-class", choices=["stock", "crypto"], help="market extract: only symbols of this class")
    args = parser.parse_args(argv)
    options = {"asset_class": args.asset_class} if args.extract == "market" else {}
    COMMANDS[args.extract](build_session(), args.folder, start=args.start, end=args.end, lake=args.lake, **options).show()


if __name__ == "__main__":
    main()
