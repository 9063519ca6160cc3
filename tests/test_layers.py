"""Bronze, Silver and Gold runs on small hand-built responses, including the cumulative mode's
repeated counting, reruns and empty days.  All bodies below are made up for the tests."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from strata.operators import users
from strata.sources.csv import read_csv
from strata.sources.lake import write_partitions

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _post(i, author, created, metrics):
    names = ["like_count", "quote_count", "reply_count", "retweet_count"]
    pm = {k: v for k, v in zip(names, metrics) if v is not None}
    return {"id": str(i), "author_id": author, "created_at": created, "public_metrics": pm, "text": f"post {i}"}


def _response(rid, day, page_no, data, fetched_hour=1, status=200, fetch=None, users_=None):
    body = {"data": data, "meta": {}}
    if users_ is not None:
        body["includes"] = {"users": users_}
    ts = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, hours=fetched_hour)
    start = dt.datetime.combine(day, dt.time())
    return (rid, 1, "q", day, start, start + dt.timedelta(days=1), fetch or day.toordinal(), page_no, ts, status,
            json.dumps(body) if body is not None else None)


def _gold_rows(df):
    return {r.created_date: (r.n_tweets, r.n_like, r.n_quote, r.n_reply, r.n_retweet, r.weekday) for r in df.collect()}


def test_csv_by_header_with_index_column(spark, scratch):
    frame = pd.DataFrame({"city_id": [1], "description": ['Céu, "nublado"; frio'], "temp": [1.5]})
    frame.to_csv(os.path.join(scratch, "week.csv"))
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("temp", T.DoubleType()), T.StructField("description", T.StringType()),
                           T.StructField("city_id", T.LongType())])
    row = read_csv(spark, os.path.join(scratch, "week.csv"), schema).first()
    assert (row.temp, row.description, row.city_id) == (1.5, 'Céu, "nublado"; frio', 1)


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_emptied_partitions(spark, scratch, fmt):
    """Only partitions that existed and got no rows are emptied; others take no work."""
    table = lambda rows: spark.createDataFrame(rows, "a string, x long")
    days = spark.createDataFrame([(f"d:{k}",) for k in range(300)] + [(None,)], "a string")
    found = lambda: {(r.a, r.x) for r in spark.read.schema("x long, a string").format(fmt).load(scratch).collect()}
    folders = lambda: {d for d in os.listdir(scratch) if d.startswith("a=")}
    write_partitions(table([]), scratch, ["a"], fmt, requested=days)
    assert found() == set() and len(folders()) == 1
    write_partitions(table([("d:1", 1), ("d:2", 2), (None, 3), ("other", 4)]), scratch, ["a"], fmt, requested=days)
    write_partitions(table([("d:2", 5)]), scratch, ["a"], fmt, requested=days)
    assert found() == {("d:2", 5), ("other", 4)} and len(folders()) <= 5
    write_partitions(table([("d:3", 6)]), scratch, ["a"], fmt, requested=days.limit(5), keep_empty=True)
    assert found() == {("d:3", 6), ("other", 4)} and len(folders()) <= 8
