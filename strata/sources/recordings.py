"""Recorded answers in place of a web service, to rehearse or repeat an extract without a network.

Each function returns a fetcher, which the runs in ``strata.plans`` take as they take one that asks the
real service.  Recordings hold answer_id (the order of answers to one request), the columns that tell
requests apart, http_status and body.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.fetch import SEARCH_COLUMNS, SEARCH_SCHEMA, good_answer, search_rows

Fetcher = Callable[[DataFrame], DataFrame]


def recorded_searches(answers: DataFrame) -> Fetcher:
    """Searches answered by ``answers`` (topic_id, day, cursor), each request by its answers in order."""

    def search(requests: pd.DataFrame, recorded: pd.DataFrame) -> pd.DataFrame:
        if requests.empty:
            return pd.DataFrame(columns=SEARCH_COLUMNS)
        by_cursor = defaultdict(list)
        for a in recorded.sort_values("answer_id").itertuples():
            by_cursor[None if pd.isna(a.cursor) else a.cursor].append((a.http_status, None if pd.isna(a.body) else a.body))
        request = requests.iloc[0].to_dict()
        request["cursor"] = None if pd.isna(request["cursor"]) else request["cursor"]
        return search_rows(request, lambda cursor: by_cursor.get(cursor, ()))

    def fetch(requests: DataFrame) -> DataFrame:
        recorded = answers.select("answer_id", "topic_id", "day", "cursor", "http_status", "body")
        return requests.groupBy("topic_id", "day").cogroup(recorded.groupBy("topic_id", "day")).applyInPandas(search, SEARCH_SCHEMA)

    return fetch


def _answered(requests: DataFrame, answers: DataFrame, keys: list[str]) -> DataFrame:
    """Every request with its answer; http_status and body are null where none was recorded."""
    return requests.join(answers.select(*keys, "http_status", "body"), keys, "left").withColumn("fetched_at", F.current_timestamp())


def first_good_answers(answers: DataFrame, *keys: str) -> Fetcher:
    """Requests, told apart by ``keys``, that are asked again until an answer is good or none is left."""
    order = F.struct(~good_answer(), "answer_id")
    best = answers.groupBy(*keys).agg(F.min_by(F.struct("http_status", "body"), order).alias("answer")).select(*keys, "answer.*")
    return lambda requests: _answered(requests, best, list(keys))


def answers_in_turn(answers: DataFrame, *keys: str) -> Fetcher:
    """Requests that are asked once a run: the one numbered n in column ``attempt`` gets the nth answer."""
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy("answer_id")).cast("long")
    return lambda requests: _answered(requests, answers.withColumn("attempt", turn), [*keys, "attempt"])
