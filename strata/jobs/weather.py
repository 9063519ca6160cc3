"""Jobs over the weekly weather forecast downloads and the tracked cities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import weather
from strata.plans import weather as weather_plans
from strata.session import scratch_path, use_utc
from strata.sources.tables import load

# Placeholder base of the forecast service; deployments pass their own.
DEFAULT_WEATHER_BASE = "https://weather.example.com/timeline"
# Default planning horizon after the latest tracking start, in weeks.
DEFAULT_PLAN_WEEKS = 12


def _load(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return load(spark, root, name)


def weather_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, mean and maximum temperature per city, week and day from the latest downloads."""
    return weather.temperatures(_load(spark, root, "forecast_days"))


def weather_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Description and icon per city, week and day from the latest downloads."""
    return weather.conditions(_load(spark, root, "forecast_days"))


def latest_forecast_per_day(spark: SparkSession, root: str) -> DataFrame:
    """One forecast per city and day, taken from the most recent request week."""
    return weather.latest_forecast_per_day(_load(spark, root, "forecast_days"))


def weather_quality_check(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Failing raw rows with their reason; they are also written to a quarantine table."""
    bad = weather.weather_quality_check(_load(spark, root, "forecast_days"))
    bad.write.mode("overwrite").parquet(quarantine_path or scratch_path(spark, "weather-quarantine"))
    return bad


def city_name_check(spark: SparkSession, root: str) -> DataFrame:
    """Per city id: rows whose echoed name differs from the tracked name, and raw name variants."""
    return weather.city_name_check(_load(spark, root, "forecast_days"), _load(spark, root, "cities"))


def forecast_horizon(spark: SparkSession, root: str, city_id=None, start=None, days: int = 7) -> DataFrame:
    """One city's rows over start..start + days; by default the first city and its first week."""
    forecasts = _load(spark, root, "forecast_days")
    if city_id is None or start is None:
        first = forecasts.groupBy("city_id").agg(F.min("semana").alias("s")).orderBy("city_id").first()
        city_id = first["city_id"] if city_id is None else city_id
        if start is None:
            start = forecasts.where(F.col("city_id") == city_id).agg(F.min("semana")).first()[0]
    return weather.forecast_horizon(forecasts, city_id, start, days)


def _plan_bounds(cities: DataFrame, start, end):
    if start is None or end is None:
        row = cities.agg(F.min("tracked_from").alias("lo"), F.max("tracked_from").alias("hi")).first()
        start = start or row["lo"]
        end = end or row["hi"] + dt.timedelta(weeks=DEFAULT_PLAN_WEEKS)
    return start, end


def missing_forecast_weeks(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Tracked city-weeks in [start, end] (by default up to the latest downloaded week) never downloaded."""
    cities = _load(spark, root, "cities")
    forecasts = _load(spark, root, "forecast_days")
    if start is None or end is None:
        lo = cities.agg(F.min("tracked_from")).first()[0]
        hi = forecasts.agg(F.max("semana")).first()[0]
        start, end = start or lo, end or hi
    return weather.missing_forecast_weeks(cities, forecasts, start, end)


def weather_requests(spark: SparkSession, root: str, start=None, end=None, base_url: str = DEFAULT_WEATHER_BASE) -> DataFrame:
    """Weekly request table per tracked city and Monday in [start, end]."""
    cities = _load(spark, root, "cities")
    start, end = _plan_bounds(cities, start, end)
    return weather.weather_requests(cities, start, end, base_url)


def weather_weekly_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split each city's latest weekly download into raw, temperature and condition CSV tables
    partitioned by week and city; unreadable rows go to a quarantine.  A rerun of a week replaces
    it, also when the new download has no readable rows.  Returns the raw rows."""
    forecasts = _load(spark, root, "forecast_days")
    weather_plans.weekly_load(forecasts, out or scratch_path(spark, "weather-weekly"))
    return weather.raw_table(forecasts)


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Temperature changes between the last two downloads of re-downloaded city-weeks."""
    return weather.forecast_revisions(_load(spark, root, "forecast_days"))
