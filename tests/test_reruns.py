"""Runs repeated with less input leave nothing of the run before; small rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from strata.functions.payloads import is_json_object
from strata.jobs import markets
from strata.operators.posts import search_posts
from strata.operators.weather import city_name_check
from strata.plans import keyed
from strata.sources.csv import read_csv

COLUMNS = (
    "response_id long, topic_id long, query string, extract_date date, window_start timestamp, window_end timestamp,"
    " fetch_id long, page_no int, fetched_at timestamp, http_status int, body string"
)


def response(n, day, status=200, likes=1, text="x", name="ana"):
    at = dt.datetime(2024, 1, day)
    post = {"id": str(n), "author_id": "1", "created_at": f"2024-01-{day:02d}T10:00:00.000Z", "public_metrics": {"like_count": likes}, "text": text}
    body = json.dumps({"data": [post], "includes": {"users": [{"id": "1", "username": name, "name": name}]}})
    return (n, 1, "q", at.date(), at, at + dt.timedelta(1), n, 1, at + dt.timedelta(hours=n), status, body)


def likes(gold):
    return sum(r.n_like or 0 for r in gold.collect())


def test_export_without_bars_empties_the_file(spark, scratch):
    at = dt.datetime(2024, 1, 2, 10)
    bar = [("AAA", at.date(), at, 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, at)]
    columns = "ticker string, ds date, ts timestamp, open double, high double, low double, close double, volume long, dividends double, stock_splits double, fetched_at timestamp"
    spark.createDataFrame(bar, columns).write.parquet(f"{scratch}/hourly_bars.parquet")
    export = lambda start, end: markets.price_range_export(spark, scratch, ["AAA"], start, end, f"{scratch}/out")
    export("2024-01-01", "2024-01-03")
    assert spark.read.option("header", True).csv(f"{scratch}/out").count() == 1
    export("2024-02-01", "2024-02-03")
    assert spark.read.option("header", True).schema("ticker string").csv(f"{scratch}/out").count() == 0


def test_eleven_history_merges_keep_every_change(spark, scratch):
    history = lambda: keyed.read_keyed(spark, scratch, keyed.NAME_HISTORY).count()
    for n in range(1, 12):
        day = spark.createDataFrame([response(n, n, name=f"name{n}")], COLUMNS)
        keyed.merge_user_names(day, scratch, [dt.date(2024, 1, n)])
    assert history() == 11
    keyed.merge_user_names(day, scratch, [dt.date(2024, 1, 11)])
    assert history() == 11


def test_csv_columns_follow_each_file(spark, scratch):
    for folder, header, row in (("a", ["", "low", "high"], ["0", "1", "2"]), ("b", ["high", "low"], ["4", "3"])):
        lines = spark.createDataFrame([(",".join(header) + "\n" + ",".join(row),)], "value string")
        lines.coalesce(1).write.text(f"{scratch}/csv/part={folder}")
    found = read_csv(spark, f"{scratch}/csv").select("low", "high").collect()
    assert sorted(map(tuple, found)) == [("1", "2"), ("3", "4")]


def test_accents_match_in_every_composition(spark):
    spellings = ["k\u1ebft", "k\u00ea\u0301t", "ke\u0302\u0301t", "ket"]
    pages = spark.createDataFrame([response(n, 1, text=t) for n, t in enumerate(spellings, 1)], COLUMNS)
    pages = pages.withColumn("fetch_id", F.lit(1)).withColumn("page_no", F.col("response_id").cast("int"))
    found = search_posts(pages, "K\u1ebft", "2024-01-01", "2024-01-03").collect()
    assert sorted(r.id for r in found) == ["1", "2", "3"]


def test_only_a_single_json_object_is_one(spark):
    texts = ['{"a": 1}', ' {"a": [1, 2]}\n', '{"data":[]} trailing', "{} {}", "{}, {}", "[1]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in rows.where(is_json_object(F.col("t"))).orderBy("i").collect()] == [0, 1]


def test_outer_white_space_of_city_names(spark):
    cities = spark.createDataFrame([(1, "Lima")], "city_id long, name string")
    rows = spark.createDataFrame([(1, "lima\t"), (1, "\u00a0Lima "), (1, "Li ma")], "city_id long, name string")
    assert city_name_check(rows, cities).first().n_mismatch == 1
