"""Plan checks: filters reach the scans, evaluations are single passes, no cartesian products,
and the flagship reads response bodies once."""

import io
import os
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from strata.jobs import churn, markets, social
from strata.operators import evaluation
from strata.sources.lake import read_partitions, write_partitions


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_reads_bodies_once_and_pushes_status_filter(spark, lake):
    plan = _plan(social.daily_engagement(spark, lake))
    body_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "body:string" in line]
    assert len(body_scans) == 1
    assert "EqualTo(http_status,200)" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"):
        assert bad not in plan


def test_evaluation_is_one_aggregate_pass(spark, lake):
    for df in (churn.evaluation_report(spark, lake), churn.classification_metrics(spark, lake)):
        plan = _plan(df)
        assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
        assert "Join" not in plan


def test_price_filters_reach_the_scan(spark, lake):
    plan = _plan(markets.price_window(spark, lake, ["XQVT"], "2024-01-02", "2024-01-05"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "ticker" in pushed and "ts" in pushed


def test_partition_filter_prunes_folders(spark, scratch):
    df = spark.range(30).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("process_date"),
        F.col("id").cast("string").alias("id"),
    )
    write_partitions(df, scratch, ["process_date"], "json")
    picked = read_partitions(spark, scratch, "process_date", ["2024-01-02"], df.schema)
    plan = _plan(picked)
    assert "PartitionFilters: [isnotnull(process_date" in plan and "2024-01-02" in plan
    assert picked.count() == 10


def test_hash_aggregates_for_bars(spark, lake):
    for df in (markets.tick_bars(spark, lake), markets.daily_bars(spark, lake), markets.price_window(spark, lake)):
        plan = _plan(df)
        assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_no_cross_products_anywhere_in_reports(spark, lake):
    pred = spark.read.parquet(os.path.join(lake, "scored_examples.parquet"))
    for df in (evaluation.confusion_matrix(pred, True, True), evaluation.prediction_quality_check(pred, spark.read.parquet(os.path.join(lake, "churn_accounts.parquet")))):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
