"""Reports with their expected rows worked out by hand; all input rows are made up for the tests."""

import math
from strata.operators.posts import daily_trending_words
from tests.test_reruns import COLUMNS, response


def test_trending_words_skip_links_everyday_words_and_spelling_variants(spark):
    pages = spark.createDataFrame([response(1, 1, text="Café CAFÉ sol HTTPS://x.org/neve"), response(2, 2, text="sol neve ar")], COLUMNS)
    found = daily_trending_words(pages).orderBy("created_date", "rank").collect()
    score = round(math.log(2), 6)
    assert [(r.created_date.day, r["rank"], r.word, r.n_posts, r.score) for r in found] == [(1, 1, "café", 1, score), (2, 1, "ar", 1, score), (2, 2, "neve", 1, score)]


def test_trending_words_of_one_date_or_none_are_empty(spark):
    assert daily_trending_words(spark.createDataFrame([response(1, 1)], COLUMNS)).count() == 0
    assert daily_trending_words(spark.createDataFrame([], COLUMNS)).count() == 0
