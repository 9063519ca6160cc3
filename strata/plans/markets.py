"""Price runs: the daily extract with catch-up, and one-off extracts of longer ranges.

The daily lake holds one CSV folder per symbol and run date, ``bars/ticker=.../ds=...``, and a log of all
requests, ``requests/run_id=...``, with the answers as received.  The log tells which files have landed, also
empty ones as on holidays, and how often each was asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import markets
from strata.session import checkpoint_root
from strata.sources.csv import CSV_OPTIONS, csv_rows, write_csv_folders
from strata.sources.fetch import good_answer
from strata.sources.lake import clear_partitions, path_exists
from strata.sources.recordings import Fetcher

KEYS = ["ticker", "ds"]
# Fields of the provider's CSV answers and the columns they become; Datetime carries an offset.
PROVIDER_FIELDS = {
    "Datetime": ("ts", "timestamp"),
    "Open": ("open", "double"),
    "High": ("high", "double"),
    "Low": ("low", "double"),
    "Close": ("close", "double"),
    "Volume": ("volume", "bigint"),
}


def write_daily_prices(rows: DataFrame, target: str, requested: DataFrame) -> None:
    """Replace each requested (ticker, ds) folder, those without bars by empty ones."""
    write_csv_folders(rows, target, KEYS, requested)


def provider_bars(answers: DataFrame, *keys: str) -> DataFrame:
    """The bars in the CSV ``body`` of each answer, with its ``keys``; unreadable and empty fields are null."""
    typed: list[Column] = [F.col(field).try_cast(kind).alias(name) for field, (name, kind) in PROVIDER_FIELDS.items()]
    return csv_rows(answers.select(*keys, "body"), "body", *PROVIDER_FIELDS).select(*keys, *typed)


def request_log(spark: SparkSession, lake: str) -> DataFrame:
    """Every request of the daily extract: ticker, ds, attempt (from 1), http_status, body, landed and run_id."""
    schema = "ticker string, ds date, attempt long, http_status int, body string, fetched_at timestamp, run_id string"
    folder = f"{lake}/requests"
    log = spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    return log.withColumn("landed", good_answer())


def market_extract(
    spark: SparkSession, symbols: DataFrame, start, end, lake: str, fetch: Fetcher, run_id: str, asset_class: str | None = None, landed: DataFrame | None = None
) -> DataFrame:
    """Ask once for every due (ticker, ds) of [start, end] that is not landed yet, and land the answers.

    Files count as landed if ``landed`` (ticker, ds) lists them or the log holds a good answer.  A request that
    fails is made again by the next run, numbered in ``attempt``.  What is still missing is listed in
    ``lake/reports/missing_files``.  A run repeated under its ``run_id`` replaces what it wrote.  Returns the
    log of this run.
    """
    due = markets.expand_price_requests(symbols if asset_class is None else symbols.where(F.col("asset_class") == asset_class), start, end)
    if landed is not None:
        due = due.join(landed.select(*KEYS).distinct(), KEYS, "left_anti")
    earlier = request_log(spark, lake).where(F.col("run_id") != run_id).groupBy(*KEYS).agg(F.max("attempt").alias("attempt"), F.bool_or("landed").alias("landed"))
    missing = due.join(earlier, KEYS, "left").where(~F.coalesce("landed", F.lit(False))).drop("landed")
    requests = missing.withColumn("attempt", F.coalesce("attempt", F.lit(0)) + 1)
    # The requests are fixed first: the answers go to the log that they are read from.
    checkpoint_root(spark)
    answers = fetch(requests.checkpoint()).select(*KEYS, "attempt", "http_status", "body", "fetched_at")
    answers.write.mode("overwrite").parquet(f"{lake}/requests/run_id={run_id}")

    log = request_log(spark, lake).where(F.col("run_id") == run_id)
    good = log.where("landed")
    write_daily_prices(provider_bars(good, *KEYS), f"{lake}/bars", good.select(*KEYS))
    log.where("NOT landed").drop("body").write.mode("overwrite").parquet(f"{lake}/reports/missing_files")
    return log


def price_range_extract(spark: SparkSession, requests: DataFrame, exports: str, fetch: Fetcher) -> DataFrame:
    """Fetch bars of symbols for date ranges and keep one CSV export per symbol, ``exports/ticker=...``.

    ``requests`` holds ticker, start_date, end_date and ``turn``, their order.  A good answer replaces its
    symbol's export, also if it holds no bars, so the last one in turn stays; without a good answer the export
    stays as it was.  Symbols that weren't asked for stay too.  Returns the content of all exports.
    """
    checkpoint_root(spark)
    # Fetched once and kept in a checkpoint, as asking again may give other answers.
    answers = fetch(requests).select("ticker", "start_date", "end_date", "turn", "http_status", "body").checkpoint()
    last = Window.partitionBy("ticker").orderBy(F.desc("turn"))
    chosen = answers.where(good_answer()).withColumn("place", F.row_number().over(last)).where("place = 1")
    bars = provider_bars(chosen, "ticker").checkpoint()
    writer = bars.repartition("ticker").write.mode("overwrite").options(**CSV_OPTIONS, partitionOverwriteMode="dynamic")
    writer.partitionBy("ticker").csv(exports)
    clear_partitions(bars, exports, ["ticker"], chosen, "csv", CSV_OPTIONS)
    return read_exports(spark, exports)


def read_exports(spark: SparkSession, exports: str) -> DataFrame:
    """The bars of all exports with their ticker, as text even where tickers look like numbers."""
    columns = ", ".join(f"{name} {kind}" for name, kind in PROVIDER_FIELDS.values())
    bars = spark.read.options(**CSV_OPTIONS).schema(f"{columns}, ticker string").csv(exports)
    return bars.select("ticker", *(name for name, _ in PROVIDER_FIELDS.values()))
