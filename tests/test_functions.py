"""Column functions and small helpers on hand-built rows (made-up values)."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.dates import event_date, parse_instant, request_bounds, strict_date, weekday_name
from strata.functions.payloads import is_json_object, page_cursor
from strata.functions.text import url_path_segment, words
from strata.operators.explore import preview, profile_columns
from strata.operators.intervals import expand_requests, missing_partitions
from strata.operators.posts import query_words
from strata.sources.lake import leaf_path, partition_value


def test_creation_dates_ignore_offsets(spark):
    rows = [("2024-01-01T23:00:00-03:00",), ("2024-01-02T00:00:00.000Z",), ("2024-01-03",), ("2024-01-04 10:00",),
            ("junk",), ("",), ("01/02/2024 10:00",), ("2024-02-30T00:00:00Z",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(event_date(F.col("t")).alias("d"), weekday_name(event_date(F.col("t"))).alias("w"))
    got = [(r.d, r.w) for r in df.collect()]
    assert got == [(dt.date(2024, 1, 1), "Mon"), (dt.date(2024, 1, 2), "Tue"), (dt.date(2024, 1, 3), "Wed"),
                   (dt.date(2024, 1, 4), "Thu"), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_instants_and_strict_dates(spark):
    df = spark.createDataFrame([("2024-01-01T23:00:00-03:00", "2024-01-01"), ("2024-01-01 10:00", "01/01/2024")], "t string, d string")
    rows = df.select(parse_instant(F.col("t")).alias("i"), strict_date(F.col("d")).alias("d")).collect()
    assert rows[0].i == dt.datetime(2024, 1, 2, 2, 0) and rows[0].d == dt.date(2024, 1, 1)
    assert rows[1].i is None and rows[1].d is None


def test_json_object_check_and_cursor(spark):
    bodies = ['{"meta": {"next_token": "abc"}}', '{"data": [', "[1, 2]", "null", "", None, '{"meta": {}}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(is_json_object(F.col("body")).alias("ok"), page_cursor(F.col("body")).alias("c")).collect()
    assert [r.ok for r in rows] == [True, False, False, False, False, False, True]
    assert rows[0].c == "abc" and rows[-1].c is None


def test_words_and_urls(spark):
    # The first text spells the word with a composed accent, the second with a decomposed one.
    df = spark.createDataFrame([("An\u00e1lise  de DADOS!", "s\u00e3o paulo"), ("ana\u0301lise, dados", "a+b")], "t string, u string")
    rows = df.select(words(F.col("t")).alias("w"), url_path_segment(F.col("u")).alias("u")).collect()
    assert rows[0].w == ["análise", "de", "dados"]
    assert rows[1].w == ["análise", "dados"]
    assert rows[0].u == "s%C3%A3o%20paulo" and rows[1].u == "a%2Bb"
    assert query_words("Tabela ANÁLISE modelo") == ["tabela", "análise", "modelo"]


def test_request_bounds(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 2),)], "d date")
    lo, hi = request_bounds(F.col("d"), -1, 0)
    w_lo, w_hi = request_bounds(F.col("d"), 0, 7)
    row = df.select(lo.alias("a"), hi.alias("b"), w_lo.alias("c"), w_hi.alias("e")).first()
    assert (row.a, row.b, row.c, row.e) == (dt.date(2024, 7, 1), dt.date(2024, 7, 2), dt.date(2024, 7, 2), dt.date(2024, 7, 9))


def test_profile_and_preview(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "a bigint, b string")
    prof = [tuple(r) for r in profile_columns(df).collect()]
    assert prof == [(1, "a", "bigint", 3, 3), (2, "b", "string", 2, 3)]
    assert [r.a for r in preview(df, 2, ["a"]).collect()] == [1, 2]


def test_requests_and_missing_partitions(spark):
    entities = spark.createDataFrame([("X", dt.date(2024, 1, 3))], "ticker string, tracked_from date")
    req = expand_requests(entities, "2024-01-01", "2024-01-07", ["Mon", "Wed"], key_from="tracked_from")
    assert [r.ds for r in req.orderBy("ds").collect()] == [dt.date(2024, 1, 3)]
    landed = spark.createDataFrame([("X", dt.date(2024, 1, 3))], "ticker string, ds date")
    assert missing_partitions(req, landed, ["ticker", "ds"]).count() == 0


def test_partition_folder_names():
    assert partition_value(dt.date(2024, 1, 2)) == "2024-01-02"
    assert partition_value("a/b:c") == "a%2Fb%3Ac"
    assert leaf_path("/lake/t/", ["ticker", "ds"], ["X", dt.date(2024, 1, 2)]) == "/lake/t/ticker=X/ds=2024-01-02"


def test_prefilter_keeps_every_composition(spark):
    from strata.functions.text import may_contain_all

    # Made-up texts: the word "a\u00e7\u00e3o" composed, fully decomposed, mixed, and absent.
    texts = ["a\u00e7\u00e3o r\u00e1pida", "ac\u0327a\u0303o", "a\u00e7a\u0303o", "Fast acao"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kept = lambda *wanted: [r[0] for r in df.select(may_contain_all(F.col("t"), list(wanted))).collect()]
    assert kept("a\u00e7\u00e3o")[:3] == [True, True, True]
    assert kept("a\u00e7\u00e3o", "fast") == [False, False, False, True]
