"""Weekly weather runs: split downloads into raw, temperature and condition tables, and extract
new forecasts from the provider."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import strict_date
from strata.operators import weather
from strata.sources.csv import csv_rows, write_csv_folders
from strata.sources.fetch import good_answer
from strata.sources.lake import path_exists, write_partitions
from strata.sources.recordings import Fetcher

KEYS = ["semana", "city_id"]

FORECAST_FIELDS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ["tempmin", "temp", "tempmax", "feelslike", "humidity", "precip", "precipprob"]],
        T.StructField("preciptype", T.StringType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)


def weekly_load(forecasts: DataFrame, target: str) -> DataFrame:
    """Write ``raw``, ``temperatures`` and ``conditions`` CSV tables partitioned by week and city
    from each city-week's latest download, plus a quarantine of rows with unreadable dates.

    The three tables are projections of one persisted selection, so the downloads are read once.
    Every city-week present in the input is replaced, emptied when no row is readable.
    """
    raw = weather.raw_table(forecasts).persist(StorageLevel.MEMORY_AND_DISK)
    weeks = forecasts.select(*KEYS).distinct()
    write_csv_folders(raw, f"{target}/raw", KEYS, weeks)
    write_csv_folders(raw.select(*KEYS, "day", *weather.TEMPERATURE_COLUMNS), f"{target}/temperatures", KEYS, weeks)
    write_csv_folders(raw.select(*KEYS, "day", *weather.CONDITION_COLUMNS), f"{target}/conditions", KEYS, weeks)
    unreadable = weather.latest_download_rows(forecasts).where(F.col("day").isNull()).drop("day")
    write_partitions(unreadable.withColumn("reason", F.lit("bad_date")), f"{target}/quarantine", KEYS, "parquet", requested=weeks)
    raw.unpersist()
    return raw


def weather_extract(
    spark: SparkSession, cities: DataFrame, start, end, lake: str, fetch: Fetcher, run_id: str, base_url: str = "", landed: DataFrame | None = None
) -> DataFrame:
    """Fetch the city-weeks of [start, end] not landed yet and add them to the weekly tables.

    ``landed`` lists city-weeks (city_id, semana) that need no request, besides those that earlier runs noted
    in ``lake/landed``.  An answer with a header alone lands an empty week.  The tables of weeks landed before
    stay untouched.  Requests without a good answer are listed in ``lake/reports/failed_requests`` and made
    again by the next run.  A run repeated under its ``run_id`` replaces what it wrote.  Returns the forecast
    rows of this run as received, with ``day`` where the date can be read.
    """
    requests = weather.weather_requests(cities, start, end, base_url)
    done = spark.createDataFrame([], "city_id long, semana date") if landed is None else landed.select("city_id", "semana")
    if path_exists(spark, f"{lake}/landed"):
        done = done.unionByName(spark.read.parquet(f"{lake}/landed").where(F.col("run_id") != run_id).select("city_id", "semana"))
    answers = f"{lake}/answers/run_id={run_id}"
    fetch(requests.join(done, ["city_id", "semana"], "left_anti")).write.mode("overwrite").parquet(answers)
    answered = spark.read.parquet(answers)

    good = answered.where(good_answer())
    texts = csv_rows(good.select("city_id", "semana", "fetched_at", "body"), "body", *FORECAST_FIELDS.fieldNames())
    forecasts = texts.select("city_id", "semana", "fetched_at", *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in FORECAST_FIELDS])
    weekly_load(forecasts, f"{lake}/tables")
    answered.where(~good_answer()).drop("body").write.mode("overwrite").parquet(f"{lake}/reports/failed_requests")
    # Noted last: a run that breaks off before is made again.
    good.select("city_id", "semana").write.mode("overwrite").parquet(f"{lake}/landed/run_id={run_id}")
    return forecasts.withColumn("day", strict_date(F.col("datetime")))
