"""Jobs over landed hourly price bars, trade ticks and tracked symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import markets
from strata.plans.markets import write_daily_prices
from strata.session import scratch_path, use_utc
from strata.sources.csv import CSV_OPTIONS
from strata.sources.lake import clear_partitions
from strata.sources.tables import load


def _load(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return load(spark, root, name)


def _span(df: DataFrame, column: str):
    """(min, max) of a column: one small aggregate, used to default a date range to the data."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def price_window(spark: SparkSession, root: str, tickers=None, start=None, end=None) -> DataFrame:
    """Bars of the listed symbols (all tracked symbols by default) in [start, end)."""
    return markets.price_window(_load(spark, root, "hourly_bars"), tickers, start, end)


def clean_hourly_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicate and validate the landed bars into a clean table (one row per symbol and hour)
    and a quarantine of impossible bars, both written from one persisted pass; returns the clean
    table."""
    target = out or scratch_path(spark, "clean-bars")
    checked = markets.checked_bars(_load(spark, root, "hourly_bars")).persist()
    valid, quarantined = markets.split_checked_bars(checked)
    valid.write.mode("overwrite").parquet(f"{target}/clean")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    checked.unpersist()
    return spark.read.parquet(f"{target}/clean")


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One daily OHLC bar per symbol and UTC day from the latest priced hourly bars."""
    return markets.daily_bars(_load(spark, root, "hourly_bars"))


def tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLC, volume and tick counts per symbol from deduplicated trade ticks."""
    return markets.tick_bars(_load(spark, root, "trade_ticks"))


def bars_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The provider's hourly closes against closes computed from ticks, per symbol and hour."""
    return markets.bars_reconciliation(_load(spark, root, "hourly_bars"), _load(spark, root, "trade_ticks"))


def incomplete_price_days(spark: SparkSession, root: str) -> DataFrame:
    """Landed run dates whose latest file lacks bar hours of the symbol's calendar or has null prices."""
    return markets.incomplete_price_days(_load(spark, root, "hourly_bars"), _load(spark, root, "symbols"))


def price_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked symbol: first and last bar, landed run dates, relandings and null-price bars."""
    return markets.price_coverage_summary(_load(spark, root, "hourly_bars"), _load(spark, root, "symbols"))


def missing_price_partitions(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Expected symbol files in [start, end] (by default the landed run-date span) never landed."""
    bars = _load(spark, root, "hourly_bars")
    if start is None or end is None:
        lo, hi = _span(bars, "ds")
        start, end = start or lo, end or hi
    return markets.missing_price_partitions(bars, _load(spark, root, "symbols"), start, end)


def expand_price_requests(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Fetch requests per symbol and run date in [start, end] (by default the tracked span)."""
    symbols = _load(spark, root, "symbols")
    if start is None or end is None:
        row = symbols.agg(
            F.date_add(F.min("tracked_from"), 1).alias("lo"),
            F.date_add(F.max(F.coalesce("tracked_to", "tracked_from")), 1).alias("hi"),
        ).first()
        start = start or row["lo"]
        end = end or max(row["hi"], row["lo"])
    return markets.expand_price_requests(symbols, start, end)


def market_daily_load(
    spark: SparkSession, root: str, asset_class=None, start=None, end=None, out: str | None = None
) -> DataFrame:
    """Daily load with catch-up: each run date's previous-day bars written per (ticker, ds).

    A rerun replaces the (ticker, ds) folders it covers, also when a landed day has no bars in its
    window; the run dates still due for fetching are written beside it as ``catch_up``.
    """
    bars = _load(spark, root, "hourly_bars")
    symbols = _load(spark, root, "symbols")
    if asset_class is not None:
        symbols = symbols.where(F.col("asset_class") == asset_class)
    if start is None or end is None:
        lo, hi = _span(bars, "ds")
        start, end = start or lo, end or hi
    rows = markets.daily_load_rows(bars, symbols, None, start, end)
    target = out or scratch_path(spark, "market-daily")
    landed = (
        bars.join(symbols.select("ticker"), "ticker", "left_semi")
        .where(F.col("ds").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select("ticker", "ds")
        .distinct()
    )
    write_daily_prices(rows, f"{target}/bars", landed)
    catch_up = markets.missing_price_partitions(bars, symbols, start, end)
    catch_up.write.mode("overwrite").parquet(f"{target}/catch_up")
    return rows


def price_range_export(
    spark: SparkSession, root: str, tickers=None, start=None, end=None, out: str | None = None
) -> DataFrame:
    """One CSV per listed symbol with its bars in [start, end); each export replaces only its symbol."""
    bars = _load(spark, root, "hourly_bars")
    rows = markets.price_range_rows(bars, tickers, start, end)
    target = out or scratch_path(spark, "price-range")
    # One file per symbol is the export format; the range bounds each symbol's file.
    (
        rows.repartition("ticker")
        .sortWithinPartitions("ticker", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("ticker")
        .csv(target)
    )
    listed = bars.select("ticker").distinct() if tickers is None else spark.createDataFrame([(t,) for t in tickers], "ticker string")
    clear_partitions(rows, target, ["ticker"], listed, "csv", CSV_OPTIONS)
    return rows


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily close-to-close returns per symbol from the landed hourly bars."""
    return markets.daily_returns(_load(spark, root, "hourly_bars"))
