"""Jobs evaluating and training the churn classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import churn, evaluation, thresholds
from strata.session import scratch_path, use_utc
from strata.sources.tables import load


def _scored(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return load(spark, root, "scored_examples")


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """True and false positives and negatives of the scored predictions (one row)."""
    return evaluation.confusion_counts(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str, normalize: bool = False, percentage: bool = True) -> DataFrame:
    """Confusion matrix, actual class 1 then 0, as counts or truncated row fractions or percentages, with untruncated rates."""
    return evaluation.confusion_matrix(_scored(spark, root), normalize, percentage)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy over all scored rows; precision, recall and F1 for the churn class."""
    return evaluation.classification_metrics(_scored(spark, root))


def metrics_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Rows used and accuracy, precision, recall and F1 per model version, to compare versions."""
    return evaluation.metrics_by_model_version(_scored(spark, root))


def evaluation_report(spark: SparkSession, root: str, normalize: bool = False, percentage: bool = True) -> DataFrame:
    """Printable report: labelled confusion matrix, then accuracy, precision, recall and F1."""
    return evaluation.evaluation_report(_scored(spark, root), normalize, percentage)


def prediction_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Per model version: repeated rows, null or unknown labels, invalid or inconsistent predictions and orphan accounts."""
    return evaluation.prediction_quality_check(_scored(spark, root), load(spark, root, "churn_accounts"))


def choose_churn_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model version: how well it ranks accounts, and the score from which on they should count as churning."""
    return thresholds.churn_thresholds(_scored(spark, root))


def train_churn_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit on the deduplicated account extract, save the model, and report its metrics on its
    own training rows, which are kept beside the model as ``<model path>-summary``."""
    use_utc(spark)
    train = churn.training_rows(load(spark, root, "churn_accounts")).cache()
    path = model_path or scratch_path(spark, "churn-model")
    metrics = churn.training_metrics(churn.fit_churn_model(train, path), train)
    metrics.write.mode("overwrite").parquet(f"{path}-summary")
    return spark.read.parquet(f"{path}-summary")


def churn_holdout_evaluation(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Hold out accounts whose id is divisible by ``folds``, train on the rest, evaluate held-out.

    All rows are scored once and the counts of both sides come from one conditional aggregate.
    """
    use_utc(spark)
    rows = churn.training_rows(load(spark, root, "churn_accounts")).withColumn(
        "held_out", F.col("account_id") % folds == 0
    ).cache()
    model = churn.fit_churn_model(rows.where(~F.col("held_out")).drop("held_out"))
    scored = model.transform(churn.prepare(rows)).select("held_out", "label", "prediction")
    held = F.col("held_out")
    pos = lambda c: F.col(c) == F.lit(1.0)
    counts = scored.agg(
        F.count_if(~held).alias("n_train"),
        F.count_if(held).alias("n_rows"),
        F.count_if(held & (F.col("label") == F.col("prediction"))).alias("n_correct"),
        F.count_if(held & pos("label") & pos("prediction")).alias("n_tp"),
        F.count_if(held & pos("prediction")).alias("n_pred_pos"),
        F.count_if(held & pos("label")).alias("n_label_pos"),
    )
    return counts.select("n_train", F.col("n_rows").alias("n_test"), *evaluation.metric_columns())


def select_churn_model(spark: SparkSession, root: str, held_out: int = 5, model_path: str | None = None) -> DataFrame:
    """Choose the churn classifier by cross-validation and test it once on accounts held out from the choice.

    One in ``held_out`` accounts, those whose id is divisible by it, is held out.  The chosen model is saved.
    """
    use_utc(spark)
    rows = churn.training_rows(load(spark, root, "churn_accounts")).cache()
    out = F.col("account_id") % held_out == 0
    train, test = rows.where(~out), rows.where(out)
    found = churn.choose_model(train, test, path=model_path or scratch_path(spark, "churn-choice"))
    counts = rows.agg(F.count_if(~out), F.count_if(out)).first()
    schema = "candidate string, cv_auc double, chosen boolean, test_auc double, n_train long, n_test long"
    return spark.createDataFrame([(*r.values(), *counts) for r in found], schema)


def score_churn_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the extract and score every distinct account once."""
    use_utc(spark)
    train = churn.training_rows(load(spark, root, "churn_accounts")).cache()
    model = churn.fit_churn_model(train)
    return churn.score_accounts(model, train)


def training_report(spark: SparkSession, root: str, normalize: bool = False, percentage: bool = True) -> DataFrame:
    """Report mixing the confusion matrix of the scored examples with the metrics a freshly fitted
    model reports for its own training rows (its training summary)."""
    use_utc(spark)
    train = churn.training_rows(load(spark, root, "churn_accounts")).cache()
    model = churn.fit_churn_model(train)
    metrics = churn.training_summary_metrics(model)
    return evaluation.report_with_metrics(_scored(spark, root), metrics, normalize, percentage)
