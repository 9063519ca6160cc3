"""Weekly weather forecasts: download selection, split tables, validation and request planning.

A download is the set of rows fetched for one (city_id, semana) request; a city-week can be
downloaded more than once, and the download with the greatest ``fetched_at`` wins.  Each request
covers semana through semana + 7 inclusive, so consecutive weeks share a day; ``semana`` keeps both.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import strict_date
from strata.functions.text import nfc, url_path_segment

PROVIDER_COLUMNS = [
    "name", "tempmin", "temp", "tempmax", "feelslike", "humidity", "precip", "precipprob",
    "preciptype", "windspeed", "conditions", "description", "icon",
]
TEMPERATURE_COLUMNS = ["tempmin", "temp", "tempmax"]
CONDITION_COLUMNS = ["description", "icon"]
# Query string of the weekly forecast request: metric units, one row per day, CSV body.
FORECAST_QUERY = "?unitGroup=metric&include=days&contentType=csv"


def latest_download_rows(forecasts: DataFrame) -> DataFrame:
    """Rows of the latest download of each (city_id, semana), with ``day`` read strictly as
    yyyy-MM-dd (null when it cannot be read).

    The window is partitioned by one city-week, which holds at most a few downloads of eight days.
    """
    w = Window.partitionBy("city_id", "semana")
    latest = forecasts.withColumn("_last", F.max("fetched_at").over(w)).where(F.col("fetched_at") == F.col("_last"))
    return latest.drop("_last").withColumn("day", strict_date(F.col("datetime")))


def latest_downloads(forecasts: DataFrame) -> DataFrame:
    """Latest-download rows whose date can be read."""
    return latest_download_rows(forecasts).where(F.col("day").isNotNull())


def raw_table(forecasts: DataFrame) -> DataFrame:
    """Latest-download rows with readable dates and every provider column."""
    return latest_downloads(forecasts).select("city_id", "semana", "day", *PROVIDER_COLUMNS)


def temperatures(forecasts: DataFrame) -> DataFrame:
    """Temperature projection of the latest downloads."""
    return latest_downloads(forecasts).select("city_id", "semana", "day", *TEMPERATURE_COLUMNS)


def conditions(forecasts: DataFrame) -> DataFrame:
    """Condition projection of the latest downloads."""
    return latest_downloads(forecasts).select("city_id", "semana", "day", *CONDITION_COLUMNS)


def forecast_horizon(forecasts: DataFrame, city_id, start, days: int = 7) -> DataFrame:
    """One city's rows with start <= day <= start + days; a day from two downloads appears twice."""
    start_col = F.lit(start).cast("date")
    city = forecasts.where(F.col("city_id") == F.lit(city_id))
    rows = latest_downloads(city).where(F.col("day").between(start_col, F.date_add(start_col, days)))
    return rows.select("semana", "day", *TEMPERATURE_COLUMNS, "icon")


def latest_forecast_per_day(forecasts: DataFrame) -> DataFrame:
    """One forecast per (city_id, day): the row from the most recent request week."""
    rows = latest_downloads(forecasts)
    picked = rows.groupBy("city_id", "day").agg(
        F.max_by(F.struct("semana", *TEMPERATURE_COLUMNS, "icon"), "semana").alias("r")
    )
    return picked.select("city_id", "day", "r.semana", *[f"r.{c}" for c in TEMPERATURE_COLUMNS], "r.icon")


def quality_reason() -> Column:
    """First failing check of a raw forecast row, or null."""
    day = strict_date(F.col("datetime"))
    tmin, temp, tmax = F.col("tempmin"), F.col("temp"), F.col("tempmax")
    return (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(~day.between(F.col("semana"), F.date_add("semana", 7)), F.lit("out_of_range"))
        .when(tmin.isNull() | temp.isNull() | tmax.isNull(), F.lit("null_temperature"))
        .when(tmin > tmax, F.lit("min_above_max"))
        .when((temp < tmin) | (temp > tmax), F.lit("mean_outside"))
    )


def weather_quality_check(forecasts: DataFrame) -> DataFrame:
    """Every raw forecast row that fails a check, with the first failing reason."""
    return forecasts.select("city_id", "semana", "fetched_at", "datetime", quality_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def mondays(cities: DataFrame, start, end) -> DataFrame:
    """One row per city and Monday m in [start, end] with tracked_from <= m.

    Each city generates its own weekly sequence from its first eligible Monday, so no cross join
    with a calendar is needed.
    """
    lo = F.greatest(F.lit(start).cast("date"), F.col("tracked_from"))
    first_monday = F.next_day(F.date_sub(lo, 1), "Mon")
    hi = F.lit(end).cast("date")
    eligible = cities.withColumn("_first", first_monday).where(F.col("_first") <= hi)
    return eligible.select(
        "*", F.explode(F.sequence(F.col("_first"), hi, F.expr("INTERVAL 7 DAYS"))).alias("semana")
    ).drop("_first")


def missing_forecast_weeks(cities: DataFrame, forecasts: DataFrame, start, end) -> DataFrame:
    """Tracked city-Mondays in [start, end] without any download."""
    expected = mondays(cities, start, end).select("city_id", "semana")
    landed = forecasts.select("city_id", "semana").distinct()
    return expected.join(landed, ["city_id", "semana"], "left_anti")


def weather_requests(cities: DataFrame, start, end, base_url: str) -> DataFrame:
    """One request per tracked city and Monday: the eight-day range and its URL (no credentials;
    the fetcher adds them)."""
    weeks = mondays(cities, start, end)
    range_end = F.date_add("semana", 7)
    url = F.concat(
        F.lit(base_url.rstrip("/") + "/"),
        url_path_segment(F.col("name")),
        F.lit("/"),
        F.date_format("semana", "yyyy-MM-dd"),
        F.lit("/"),
        F.date_format(range_end, "yyyy-MM-dd"),
        F.lit(FORECAST_QUERY),
    )
    return weeks.select("city_id", "semana", range_end.alias("range_end"), url.alias("url"))


def city_name_check(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city_id in the forecasts: rows, rows whose echoed name differs from the tracked name
    (ignoring case, outer spaces and Unicode composition), raw name variants, and whether the city
    is tracked at all."""
    canon = lambda c: F.lower(nfc(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))
    tracked = cities.select("city_id", canon(F.col("name")).alias("_tracked"), F.lit(True).alias("_known"))
    rows = forecasts.select("city_id", "name").join(tracked, "city_id", "left")
    mismatch = F.col("_known").isNull() | (canon(F.col("name")) != F.col("_tracked"))
    return rows.groupBy("city_id").agg(
        F.coalesce(F.max("_known"), F.lit(False)).alias("known"),
        F.count("*").alias("n_rows"),
        F.count_if(mismatch).alias("n_mismatch"),
        F.count_distinct("name").alias("n_raw_variants"),
    )


def read_forecast_csv(spark, path: str) -> DataFrame:
    """Read forecast CSV files (header, optional unnamed row-number column) into typed rows with
    ``datetime`` as a date; columns are bound by header name."""
    from pyspark.sql import types as T

    from strata.sources.csv import read_csv

    schema = T.StructType(
        [
            T.StructField("city_id", T.LongType()),
            T.StructField("semana", T.DateType()),
            T.StructField("datetime", T.StringType()),
            *[T.StructField(c, T.DoubleType()) for c in TEMPERATURE_COLUMNS],
            *[T.StructField(c, T.StringType()) for c in CONDITION_COLUMNS],
        ]
    )
    return read_csv(spark, path, schema).withColumn("datetime", strict_date(F.col("datetime")))


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """For city-weeks downloaded more than once: how the latest download changed each day's
    temperatures against the download before it.

    Downloads are ranked within one city-week (a handful of rows), so the window stays small.
    """
    rows = forecasts.withColumn("day", strict_date(F.col("datetime"))).where(F.col("day").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("city_id", "semana").orderBy(F.col("fetched_at").desc()))
    ranked = rows.withColumn("_rank", rank).where(F.col("_rank") <= 2)
    cols = ["fetched_at", *TEMPERATURE_COLUMNS]
    latest = ranked.where("_rank = 1").select("city_id", "semana", "day", *[F.col(c).alias(f"new_{c}") for c in cols])
    before = ranked.where("_rank = 2").select("city_id", "semana", "day", *[F.col(c).alias(f"old_{c}") for c in cols])
    joined = latest.join(before, ["city_id", "semana", "day"])
    return joined.select(
        "city_id",
        "semana",
        "day",
        F.col("old_fetched_at").alias("previous_fetched_at"),
        F.col("new_fetched_at").alias("latest_fetched_at"),
        *[(F.col(f"new_{c}") - F.col(f"old_{c}")).alias(f"{c}_change") for c in TEMPERATURE_COLUMNS],
    )
