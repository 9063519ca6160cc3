"""Evaluation jobs against result SQL, hand-computed cases and Spark ML's own evaluator."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from strata.jobs import churn, churn_sql
from strata.operators import evaluation, thresholds
from tests.compare import assert_same_rows

CASES = [
    (churn.confusion_counts, churn_sql.CONFUSION_COUNTS_SQL),
    (churn.confusion_matrix, churn_sql.CONFUSION_MATRIX_SQL),
    (churn.classification_metrics, churn_sql.CLASSIFICATION_METRICS_SQL),
    (churn.metrics_by_model_version, churn_sql.METRICS_BY_MODEL_VERSION_SQL),
    (churn.evaluation_report, churn_sql.EVALUATION_REPORT_SQL),
    (churn.prediction_quality_check, churn_sql.PREDICTION_QUALITY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, lake, job, sql):
    assert_same_rows(job(spark, lake), sql, lake)


def _pairs(spark, cells):
    rows = []
    for (label, prediction), n in cells.items():
        rows += [(label, prediction)] * n
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics_hand_case(spark):
    pred = _pairs(spark, {(1.0, 1.0): 3, (1.0, 0.0): 1, (0.0, 1.0): 2, (0.0, 0.0): 4})
    m = evaluation.classification_metrics(pred).first()
    assert m.accuracy == pytest.approx(0.7)
    assert m.precision == pytest.approx(0.6)
    assert m.recall == pytest.approx(0.75)
    assert m.f1 == pytest.approx(2 / 3)
    pct = {r.actual: (r.pred_pos, r.pred_neg) for r in evaluation.confusion_matrix(pred, True, True).collect()}
    assert pct == {1.0: (75, 25), 0.0: (33, 66)}
    frac = {r.actual: (r.pred_pos, r.pred_neg) for r in evaluation.confusion_matrix(pred, True, False).collect()}
    assert frac == {1.0: (0, 0), 0.0: (0, 0)}


def test_truncation_in_double_order(spark):
    pred = _pairs(spark, {(1.0, 1.0): 7, (0.0, 1.0): 7, (0.0, 0.0): 7})
    rows = {r.actual: r for r in evaluation.confusion_matrix(pred, True, True).collect()}
    assert (rows[1.0].pred_pos, rows[1.0].pred_neg) == (99, 0)
    assert (rows[0.0].pred_pos, rows[0.0].pred_neg) == (49, 49)
    assert (rows[0.0].rate_pos, rows[0.0].rate_neg) == (0.5, 0.5)


def test_empty_actual_class_and_other_classes(spark):
    pred = _pairs(spark, {(0.0, 0.0): 3, (0.0, 1.0): 1})
    rows = {r.actual: r for r in evaluation.confusion_matrix(pred, True, True).collect()}
    assert rows[1.0].pred_pos is None and rows[1.0].rate_pos is None
    m = evaluation.classification_metrics(pred).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    odd = _pairs(spark, {(1.0, 1.0): 1, (2.0, 1.0): 1, (2.0, 2.0): 1, (0.0, 0.0): 1})
    c = evaluation.confusion_counts(odd).first()
    assert (c.tp, c.fn, c.fp, c.tn) == (1, 0, 0, 1)
    m = evaluation.classification_metrics(odd).first()
    assert m.accuracy == pytest.approx(0.75) and m.precision == pytest.approx(0.5)


def test_metrics_agree_with_spark_ml(spark, lake):
    scored = evaluation.scored_pairs(spark.read.parquet(f"{lake}/scored_examples.parquet")).select("label", "prediction")
    ours = evaluation.classification_metrics(scored).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours.accuracy == pytest.approx(ev.evaluate(scored, {ev.metricName: "accuracy"}))
    for name, metric in [("precision", "precisionByLabel"), ("recall", "recallByLabel"), ("f1", "fMeasureByLabel")]:
        expected = ev.evaluate(scored, {ev.metricName: metric, ev.metricLabel: 1.0})
        assert getattr(ours, name) == pytest.approx(expected)


def test_report_layout(spark):
    pred = _pairs(spark, {(1.0, 1.0): 3, (1.0, 0.0): 1, (0.0, 1.0): 2, (0.0, 0.0): 4})
    text = evaluation.evaluation_report(pred).first().report
    assert text.splitlines() == [
        " " * 20 + "Previsto",
        " " * 15 + "Churn     Não-Churn",
        "    Churn      3       1",
        "Real",
        "    Não-Churn  2       4",
        "",
        "Acurácia: 0.7",
        "Precisão: 0.6",
        "Recall: 0.75",
        "F1: " + repr(2 * 0.6 * 0.75 / (0.6 + 0.75)),
    ]
    assert text.endswith("\n")


def test_metric_text_matches_shortest_round_trip(spark):
    values = [0.7, 2 / 3, 0.0, 1.0, 1e-4, 1.5e-4, 2.5e-5, 1e-7, 0.001, 0.30000000000000004, 0.12345678901234568]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(evaluation.shortest_decimal(df.x)).collect()]
    assert got == [repr(v) for v in values]


def _threshold_by_hand(rows):
    """(auc, threshold, f1, precision, recall, f1 at 0.5) from every pair and every score."""
    pos, neg = ([p for y, p in rows if y == k] for k in (1, 0))

    def at(t):
        tp, fp = sum(p >= t for p in pos), sum(p >= t for p in neg)
        return 2 * tp / (tp + fp + len(pos)) if tp + fp + len(pos) else 0, tp / (tp + fp) if tp + fp else 0, tp / len(pos) if pos else 0

    auc = sum((p > q) + (p == q) / 2 for p in pos for q in neg) / (len(pos) * len(neg)) if pos and neg else None
    best = max({p for _, p in rows}, key=lambda t: (at(t)[0], t))
    return [auc, best, *at(best), at(0.5)[0]]


def test_churn_thresholds_equal_trying_every_score(spark, lake):
    rows = [tuple(r) for r in spark.read.parquet(f"{lake}/scored_examples.parquet").select("model_version", "label", "probability").collect()]
    # Made up for the test: versions with one label alone, ties and no usable label.
    rows += [("no churn", 0.0, 0.2), ("no churn", 0.0, 0.4), ("all churn", 1.0, 0.3), ("ties", 1.0, 0.7), ("ties", 0.0, 0.7), ("unlabelled", None, 0.1)]
    found = {r.model_version: r for r in thresholds.churn_thresholds(spark.createDataFrame(rows, "model_version string, label double, probability double")).collect()}
    versions = {}
    for version, label, probability in rows:
        if label in (0, 1):
            versions.setdefault(version, []).append((label, probability))
    assert set(found) == set(versions)
    for version, own in versions.items():
        assert found[version].n_rows == len(own)
        for got, wanted in zip(found[version][2:], _threshold_by_hand(own), strict=True):
            assert got == (None if wanted is None else pytest.approx(wanted))
