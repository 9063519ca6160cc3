"""Run calendars: the scheduled intervals of periodic loads, request expansion and catch-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import day_start, ds_label, ds_nodash_label, iso_label

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Calendars of the scheduled loads: posts and crypto daily, stocks Tuesday to Saturday (each run
# holds the previous weekday), weather every Monday.
DAILY = WEEKDAYS
STOCK_RUNS = ["Tue", "Wed", "Thu", "Fri", "Sat"]
WEEKLY_MONDAY = ["Mon"]


def _next_run(day: Column, weekdays: list[str]) -> Column:
    return F.least(*[F.next_day(day, w) for w in weekdays]) if len(weekdays) > 1 else F.next_day(day, weekdays[0])


def interval_columns(day: Column, end_day: Column) -> list[Column]:
    """Run labels: ``ds``, ``ds_nodash`` and the request bounds ``yyyy-MM-ddTHH:mm:ss.00Z``."""
    return [
        ds_label(day).alias("ds"),
        ds_nodash_label(day).alias("ds_nodash"),
        iso_label(day_start(day)).alias("start_time"),
        iso_label(day_start(end_day)).alias("end_time"),
    ]


def run_intervals(spark: SparkSession, start, end, weekdays: list[str] = DAILY) -> DataFrame:
    """Completed [start, end) intervals between UTC midnights of scheduled weekdays within
    [start, end]: each scheduled day opens an interval that closes at the next scheduled day.

    A reversed range gives no rows (``sequence`` would count backwards).
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = spark.range(1).where(lo <= hi).select(F.explode(F.sequence(lo, hi)).alias("day"))
    runs = days.where(F.date_format("day", "E").isin(weekdays))
    ends = _next_run(F.col("day"), weekdays)
    return runs.select(
        F.col("day").alias("interval_start"), ends.alias("interval_end"), *interval_columns(F.col("day"), ends)
    ).where(F.col("interval_end") <= hi)


def expand_requests(entities: DataFrame, start, end, weekdays: list[str] = DAILY, key_from: str | None = None) -> DataFrame:
    """One request row per entity and scheduled run day in [start, end].

    Every entity generates its own day sequence (bounded by its ``key_from`` column when given,
    e.g. a tracking start), so the expansion is a per-row generator instead of a cross join.
    """
    lo = F.lit(start).cast("date")
    if key_from:
        lo = F.greatest(lo, F.col(key_from))
    hi = F.lit(end).cast("date")
    days = entities.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("ds"))
    return days.where(F.date_format("ds", "E").isin(weekdays))


def missing_partitions(expected: DataFrame, landed: DataFrame, keys: list[str]) -> DataFrame:
    """Expected key combinations not present among the landed ones (an anti join on the keys)."""
    return expected.join(landed.select(*keys).distinct(), keys, "left_anti")
