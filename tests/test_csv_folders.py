import datetime as dt
import os

import pytest

from strata.plans.markets import write_daily_prices
from strata.plans.weather import FORECAST_FIELDS, weekly_load
from strata.sources.csv import deal_folders, read_csv, write_csv_folders

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(40)]


@pytest.fixture
def n_jobs(spark):
    """Counts the Spark jobs that a call runs."""

    def count(run):
        group = f"count-{run!r}"
        spark.sparkContext.setJobGroup(group, "")
        run()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    return count


def files(root):
    return {os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root) for name in names}


def test_folders_hold_one_file_and_are_replaced(spark, scratch):
    # Texts made up for the test, with everything that needs quoting.
    texts = ['a,b "c"', "two\nlines", " spaces ", None, "", "São Luís"]
    table = lambda rows: spark.createDataFrame(rows, "t string, k int, text string")
    asked = spark.createDataFrame([("x:1",), ("y",), ("none",)], "t string")
    rows = [("x:1", k, text) for k, text in enumerate(texts)] + [("y", 9, "old")]
    write_csv_folders(table(rows), scratch, ["t"], asked)
    assert files(scratch) == {"t=x%3A1/part-rows.csv", "t=y/part-rows.csv", "t=none/part-rows.csv"}
    back = lambda: {(r.t, int(r.k), r.text) for r in read_csv(spark, scratch).collect()}
    assert back() == {(t, k, text or None) for t, k, text in rows}
    write_csv_folders(table([("z", 1, "new")]), scratch, ["t"], asked.where("t = 'y'"))
    assert back() == {(t, k, text or None) for t, k, text in rows if t != "y"} | {("z", 1, "new")}


def test_a_table_of_sparks_own_files_is_continued(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, "t string, k int")
    table([("x", 1), ("y", 2), ("z", 3)]).write.mode("overwrite").option("header", "true").partitionBy("t").csv(scratch)
    write_csv_folders(table([("x", 5)]), scratch, ["t"], spark.createDataFrame([("x",), ("y",)], "t string"))
    assert {(r.t, int(r.k)) for r in read_csv(spark, scratch).collect()} == {("x", 5), ("z", 3)}


def test_folders_of_grouped_rows_are_dealt_to_all_tasks(spark):
    days = spark.createDataFrame([("AAA", d) for d in DAYS], "ticker string, ds date")
    grouped = days.distinct().unionByName(days.groupBy("ticker", "ds").count().drop("count"))
    dealt = deal_folders(grouped, ["ticker", "ds"]).mapInArrow(lambda batches: batches, "ticker string, ds date").rdd.glom().collect()
    assert len(dealt) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r.ds for part in dealt for r in set(part)) == DAYS


def test_days_without_bars_take_no_job_each(spark, scratch, n_jobs):
    bars = spark.createDataFrame([], "ticker string, ds date, ts timestamp, open double")
    days = spark.createDataFrame([("AAA", d) for d in DAYS], "ticker string, ds date")
    assert n_jobs(lambda: write_daily_prices(bars, scratch, days)) < 10
    assert files(scratch) == {f"ticker=AAA/ds={d}/part-rows.csv" for d in DAYS}


def test_emptied_weeks_take_no_job_each(spark, scratch, n_jobs):
    schema = f"city_id long, semana date, fetched_at timestamp, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FORECAST_FIELDS)}"
    blank = {f.name: None for f in FORECAST_FIELDS}

    def load(hour, text):
        rows = [blank | {"city_id": 1, "semana": d, "fetched_at": dt.datetime(2024, 3, 1, hour), "datetime": text or str(d)} for d in DAYS]
        weekly_load(spark.createDataFrame(rows, schema), scratch)

    load(1, None)
    assert read_csv(spark, f"{scratch}/temperatures").count() == len(DAYS)
    assert n_jobs(lambda: load(2, "unreadable")) < 40
    assert read_csv(spark, f"{scratch}/temperatures").count() == 0
