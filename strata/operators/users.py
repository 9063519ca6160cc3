"""User profiles seen on search pages: latest profile per account and the history of name changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.posts import explode_users
from strata.operators.responses import parsed_ok_responses


def user_occurrences(responses: DataFrame) -> DataFrame:
    """Every non-null user object with an id on an ok response (all fetch runs), dated by the
    response's ``fetched_at``."""
    users = explode_users(parsed_ok_responses(responses), "response_id", "fetched_at", "extract_date")
    return users.where(F.col("is_user") & F.col("id").isNotNull()).drop("is_user")


def user_profiles_latest(occurrences: DataFrame) -> DataFrame:
    """One row per user id: the profile from its latest-fetched occurrence, pages seen, last seen."""
    return occurrences.groupBy("id").agg(
        F.max_by(F.struct("name", "username", "created_at"), "fetched_at").alias("p"),
        F.count_distinct("response_id").alias("n_pages"),
        F.max("fetched_at").alias("last_seen"),
    ).select("id", "p.name", "p.username", "p.created_at", "n_pages", "last_seen")


_ORDER = ["fetched_at", "username", "name"]


def _spell_starts(points: DataFrame) -> DataFrame:
    """Keep the points where (username, name) differs from the previous point of the same id."""
    w = Window.partitionBy("id").orderBy(*_ORDER)
    prev = F.lag(F.struct("username", "name")).over(w)
    return points.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.struct("username", "name").eqNullSafe(F.col("_prev"))
    ).drop("_prev")


def _close_spells(starts: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy(*_ORDER)
    nxt = F.lead("fetched_at").over(w)
    return starts.select(
        "id", "username", "name",
        F.col("fetched_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def name_changes(occurrences: DataFrame) -> DataFrame:
    """Per account and fetch day, the first occurrence and those where (username, name) changed."""
    distinct = occurrences.select("id", "fetched_at", "username", "name").distinct()
    day_w = Window.partitionBy("id", F.to_date("fetched_at")).orderBy(*_ORDER)
    prev = F.lag(F.struct("username", "name")).over(day_w)
    return distinct.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.struct("username", "name").eqNullSafe(F.col("_prev"))
    ).drop("_prev")


def name_spells(changes: DataFrame) -> DataFrame:
    """Spells of unchanged (username, name) per account from the ``name_changes`` of whole fetch days."""
    return _close_spells(_spell_starts(changes))


def user_history(occurrences: DataFrame) -> DataFrame:
    """Spells of unchanged (username, name) per user id, ordered by fetch time.

    A very active account can hold a large share of all occurrences, so the run detection is done
    in two levels: first within (id, fetch day) groups, keeping only the rows where the value
    changes or a day begins; then across those candidates per id, which number at most one per
    change plus one per day.  The last value of a day equals the value of its last candidate, so
    comparing consecutive candidates finds exactly the real spell starts.
    """
    return name_spells(name_changes(occurrences))


def merge_user_history(history: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Merge a batch of new occurrences (fetched after the history) into a history table.

    Each spell is represented by its start; a new value closes the open spell and opens a new one,
    and an unchanged value extends it.  Batches must arrive in fetch-time order; late batches need
    a rebuild with ``user_history``.
    """
    starts = history.select("id", F.col("valid_from").alias("fetched_at"), "username", "name")
    new = occurrences.select("id", "fetched_at", "username", "name").distinct()
    return _close_spells(_spell_starts(starts.unionByName(new)))
