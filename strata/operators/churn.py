"""Churn classifier on the account extract: feature stages, fitting, scoring and metrics.

Features are every account column except ``account_id``, ``signup_date`` and the ``churn`` label.
Missing values are handled inside the model rather than by dropping rows: numeric columns are
imputed with their median and get a missing-value indicator, and categorical columns keep nulls
as their own category.  Everything is Spark ML, so fitting runs distributed over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.evaluation import metric_aggregates, metric_columns, scored_pairs

LABEL = "churn"
EXCLUDED = {"account_id", "signup_date", LABEL}
CATEGORICAL_TYPES = {"string", "boolean"}


def training_rows(accounts: DataFrame) -> DataFrame:
    """The extract with exact duplicate rows removed and a double ``label`` column."""
    return accounts.dropDuplicates().withColumn("label", F.col(LABEL).cast("double"))


def feature_columns(accounts: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature column names of the account extract."""
    numeric, categorical = [], []
    for name, dtype in accounts.dtypes:
        if name in EXCLUDED or name == "label":
            continue
        (categorical if dtype in CATEGORICAL_TYPES else numeric).append(name)
    return numeric, categorical


def churn_estimator(accounts: DataFrame, max_iter: int = 100, reg_param: float = 0.01) -> Pipeline:
    """Unfitted estimator: impute and flag numeric nulls, one-hot categoricals, logistic regression."""
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=[*feature_stages(accounts), regression])


def feature_stages(accounts: DataFrame) -> list:
    """Unfitted stages that make the feature vector of each account."""
    numeric, categorical = feature_columns(accounts)
    stages = []
    as_double = [f"{c}__num" for c in numeric]
    imputed = [f"{c}__imp" for c in numeric]
    missing = [f"{c}__missing" for c in numeric]
    cat_text = [f"{c}__text" for c in categorical]
    indexed = [f"{c}__idx" for c in categorical]
    encoded = [f"{c}__vec" for c in categorical]
    if numeric:
        stages.append(Imputer(inputCols=as_double, outputCols=imputed, strategy="median"))
    if categorical:
        stages.append(StringIndexer(inputCols=cat_text, outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[*imputed, *missing, *encoded], outputCol="raw_features"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True))
    return stages


def candidate_classifiers() -> dict[str, object]:
    """Classifiers to choose from, by name."""
    columns = {"featuresCol": "features", "labelCol": "label"}
    return {
        "logistic_regression": LogisticRegression(regParam=0.01, **columns),
        "sparse_logistic_regression": LogisticRegression(regParam=0.01, elasticNetParam=1.0, **columns),
        "random_forest": RandomForestClassifier(numTrees=40, maxDepth=6, seed=0, **columns),
    }


def choose_model(train: DataFrame, test: DataFrame, folds: int = 5, candidates: dict | None = None, path: str | None = None) -> list[dict]:
    """Compare classifiers by cross-validation on ``train``, refit the best on all of it, and test that once.

    Folds are dealt by a hash of account_id, so a rerun deals them alike.  ``test`` takes no part in the
    choice.  Returns for each candidate its name, cv_auc, chosen and test_auc (only of the chosen one);
    ``path`` is where the chosen model is saved.
    """
    candidates, pipeline = candidates or candidate_classifiers(), Pipeline(stages=[])
    area = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    features = feature_stages(train)
    search = CrossValidator(
        estimator=pipeline, estimatorParamMaps=[{pipeline.stages: [*features, c]} for c in candidates.values()], evaluator=area, numFolds=folds, foldCol="fold", parallelism=4
    )
    fold = F.pmod(F.xxhash64("account_id"), F.lit(folds)).cast("int")
    fitted = search.fit(prepare(train).withColumn("fold", fold))
    if path:
        fitted.bestModel.write().overwrite().save(path)
    best = max(range(len(candidates)), key=lambda k: fitted.avgMetrics[k])
    tested = area.evaluate(fitted.bestModel.transform(prepare(test)))
    return [
        {"candidate": name, "cv_auc": float(auc), "chosen": k == best, "test_auc": float(tested) if k == best else None}
        for k, (name, auc) in enumerate(zip(candidates, fitted.avgMetrics, strict=True))
    ]


def prepare(accounts: DataFrame) -> DataFrame:
    """Add the typed helper columns the estimator reads (numeric as double, categoricals as text)."""
    numeric, categorical = feature_columns(accounts)
    out = accounts
    for c in numeric:
        out = out.withColumn(f"{c}__num", F.col(c).cast("double"))
        out = out.withColumn(f"{c}__missing", F.col(c).isNull().cast("double"))
    for c in categorical:
        out = out.withColumn(f"{c}__text", F.coalesce(F.col(c).cast("string"), F.lit("__null__")))
    return out


def fit_churn_model(train: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit the estimator on training rows (already deduplicated); optionally save it to ``path``."""
    prepared = prepare(train)
    model = churn_estimator(train).fit(prepared)
    if path:
        model.write().overwrite().save(path)
    return model


def score(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Model output plus ``churn_probability``, the probability of class 1."""
    scored = model.transform(prepare(accounts))
    return scored.withColumn("churn_probability", F.get(vector_to_array(F.col("probability")), 1))


def score_accounts(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Churn probability and the 0/1 prediction (1.0 when probability >= 0.5) per account."""
    scored = score(model, accounts)
    return scored.select(
        "account_id",
        F.col("churn_probability").alias("probability"),
        F.when(F.col("churn_probability") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def training_summary_metrics(model: PipelineModel) -> dict:
    """Accuracy, and precision, recall and F1 for label 1, from the model's training summary.

    A reloaded model carries no summary; that is reported as an error instead of silently
    recomputing on other data.
    """
    lr = model.stages[-1]
    if not lr.hasSummary:
        raise ValueError("the fitted model has no training summary (it was probably reloaded)")
    s = lr.summary
    labels = [float(x) for x in s.labels]
    idx = labels.index(1.0) if 1.0 in labels else None
    pick = lambda values: float(values[idx]) if idx is not None else 0.0
    return {
        "accuracy": float(s.accuracy),
        "precision": pick(s.precisionByLabel),
        "recall": pick(s.recallByLabel),
        "f1": pick(s.fMeasureByLabel()),
    }


def training_metrics(model: PipelineModel, train: DataFrame) -> DataFrame:
    """Metrics of the model's own predictions on its training rows, with the row count."""
    scored = scored_pairs(model.transform(prepare(train)).select("label", "prediction"))
    return scored.agg(*metric_aggregates()).select(F.col("n_rows").alias("n_train"), *metric_columns())
