"""Weather jobs against result SQL, and CSV round trips that keep quoted text intact."""

import datetime as dt

import pytest

from strata.jobs import weather, weather_sql
from strata.operators import weather as ops
from strata.sources.csv import read_csv
from tests.compare import assert_same_rows

CASES = [
    (weather.weather_temperatures, weather_sql.WEATHER_TEMPERATURES_SQL),
    (weather.weather_conditions, weather_sql.WEATHER_CONDITIONS_SQL),
    (weather.weather_weekly_load, weather_sql.WEATHER_WEEKLY_LOAD_SQL),
    (weather.latest_forecast_per_day, weather_sql.LATEST_FORECAST_PER_DAY_SQL),
    (weather.forecast_horizon, weather_sql.FORECAST_HORIZON_SQL),
    (weather.weather_quality_check, weather_sql.WEATHER_QUALITY_CHECK_SQL),
    (weather.city_name_check, weather_sql.CITY_NAME_CHECK_SQL),
    (weather.missing_forecast_weeks, weather_sql.MISSING_FORECAST_WEEKS_SQL),
    (weather.weather_requests, weather_sql.WEATHER_REQUESTS_SQL),
    (weather.forecast_revisions, weather_sql.FORECAST_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, lake, job, sql):
    assert_same_rows(job(spark, lake), sql, lake)


def test_weekly_load_reads_back(spark, lake, scratch):
    expected = weather.weather_weekly_load(spark, lake, out=scratch)
    back = read_csv(spark, f"{scratch}/raw", expected.drop("semana", "city_id").schema.add("semana", "date").add("city_id", "long"), base_path=f"{scratch}/raw")
    cols = expected.columns
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_requests_and_weeks_share_a_day(spark):
    cities = spark.createDataFrame(
        [(1, "São Paulo", dt.date(2024, 1, 1))], "city_id long, name string, tracked_from date"
    )
    req = ops.weather_requests(cities, "2024-01-01", "2024-01-08", "https://x.test/api").orderBy("semana").collect()
    assert [r.semana for r in req] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert req[0].range_end == dt.date(2024, 1, 8) == req[1].semana
    assert req[0].url == "https://x.test/api/S%C3%A3o%20Paulo/2024-01-01/2024-01-08?unitGroup=metric&include=days&contentType=csv"


def test_weekly_load_rerun_empties_a_week(spark, scratch):
    from strata.plans.weather import weekly_load

    cols = "city_id long, name string, semana date, fetched_at timestamp, datetime string, tempmin double, temp double, tempmax double, feelslike double, humidity double, precip double, precipprob double, preciptype string, windspeed double, conditions string, description string, icon string"
    week = dt.date(2024, 1, 1)
    first = [(1, "C", week, dt.datetime(2024, 1, 1, 1), "2024-01-02", 1.0, 2.0, 3.0, None, None, None, None, None, None, "Clear", 'a, "b"', "sun")]
    weekly_load(spark.createDataFrame(first, cols), scratch)
    # A later download of the same week whose only row has an unreadable date.
    later = [(1, "C", week, dt.datetime(2024, 1, 2, 1), "02/01/2024", 1.0, 2.0, 3.0, None, None, None, None, None, None, "Clear", "x", "sun")]
    weekly_load(spark.createDataFrame(first + later, cols), scratch)
    raw = spark.read.option("header", "true").csv(f"{scratch}/raw")
    assert raw.count() == 0
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1
