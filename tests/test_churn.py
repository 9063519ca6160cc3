"""Churn classifier jobs: exact row counts, metrics consistent with the model's own predictions,
better than the majority class, and a useful ranking of churners."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata.jobs import churn
from strata.operators import churn as ops
from tests.conftest import data_root


@pytest.fixture(scope="module")
def lake():
    return os.path.join(data_root(), "sf0.01")


def _accounts(spark, lake):
    return spark.read.parquet(os.path.join(lake, "churn_accounts.parquet"))


def test_training_metrics_are_exact_and_beat_the_majority(spark, lake):
    row = churn.train_churn_classifier(spark, lake).first()
    rows = _accounts(spark, lake).distinct()
    assert row.n_train == rows.count()
    churners = rows.where("churn = 1").count()
    assert row.accuracy >= max(churners, row.n_train - churners) / row.n_train
    for value in (row.precision, row.recall, row.f1):
        assert 0.0 <= value <= 1.0


def test_holdout_counts_and_accuracy(spark, lake):
    row = churn.churn_holdout_evaluation(spark, lake).first()
    rows = _accounts(spark, lake).distinct()
    held = rows.where(F.col("account_id") % 5 == 0)
    assert (row.n_train, row.n_test) == (rows.count() - held.count(), held.count())
    churners = held.where("churn = 1").count()
    assert row.accuracy >= max(churners, row.n_test - churners) / row.n_test


def test_scores_rank_churners(spark, lake):
    scored = churn.score_churn_accounts(spark, lake)
    rows = scored.collect()
    assert len(rows) == len({r.account_id for r in rows}) == _accounts(spark, lake).select("account_id").distinct().count()
    assert all((r.prediction == 1.0) == (r.probability >= 0.5) and 0.0 <= r.probability <= 1.0 for r in rows)
    labelled = scored.join(ops.training_rows(_accounts(spark, lake)).select("account_id", "label"), "account_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_reloaded_model_has_no_summary(spark, lake, scratch):
    from pyspark.ml import PipelineModel

    train = ops.training_rows(_accounts(spark, lake))
    model = ops.fit_churn_model(train, os.path.join(scratch, "model"))
    assert ops.training_summary_metrics(model)["accuracy"] > 0
    with pytest.raises(ValueError):
        ops.training_summary_metrics(PipelineModel.load(os.path.join(scratch, "model")))


def test_chosen_model_is_the_best_candidate(spark, lake, scratch):
    from pyspark.ml import PipelineModel

    rows = churn.select_churn_model(spark, lake, model_path=f"{scratch}/model").collect()
    accounts = {tuple(r) for r in spark.read.parquet(f"{lake}/churn_accounts.parquet").collect()}
    held = sum(a[0] % 5 == 0 for a in accounts)
    chosen = [r for r in rows if r.chosen]
    assert len(rows) >= 3 and len(chosen) == 1 and chosen[0].cv_auc == max(r.cv_auc for r in rows)
    assert all((r.n_train, r.n_test) == (len(accounts) - held, held) and (r.test_auc is None) != r.chosen for r in rows)
    assert chosen[0].cv_auc > 0.7 and chosen[0].test_auc > 0.7
    assert PipelineModel.load(f"{scratch}/model").stages
