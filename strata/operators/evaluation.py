"""Evaluation of a binary churn classifier from scored rows (``label``, ``prediction``; 1 = churn).

Everything is computed from one conditional aggregate per table, so an evaluation is a single
pass over the predictions with map-side partial aggregation, whatever their volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels of the printed report (Portuguese by default; pass ``labels`` to change them).
REPORT_LABELS = {
    "predicted": "Previsto",
    "actual": "Real",
    "positive": "Churn",
    "negative": "Não-Churn",
    "accuracy": "Acurácia",
    "precision": "Precisão",
    "recall": "Recall",
    "f1": "F1",
}


def _is(col: str, value: float) -> Column:
    return F.col(col) == F.lit(value)


def confusion_cells() -> list[Column]:
    """tp (1,1), tn (0,0), fp (0,1), fn (1,0) of (label, prediction); other pairs count nowhere."""
    return [
        F.count_if(_is("label", 1.0) & _is("prediction", 1.0)).alias("tp"),
        F.count_if(_is("label", 0.0) & _is("prediction", 0.0)).alias("tn"),
        F.count_if(_is("label", 0.0) & _is("prediction", 1.0)).alias("fp"),
        F.count_if(_is("label", 1.0) & _is("prediction", 0.0)).alias("fn"),
    ]


def confusion_counts(pred: DataFrame) -> DataFrame:
    """One row of the four cells; all zero on empty input."""
    return pred.agg(*confusion_cells())


def _matrix_cell(cell: Column, total: Column, normalize: bool, percentage: bool) -> Column:
    if not normalize:
        return cell.cast("long")
    t = total.cast("double")
    if percentage:
        value = F.floor(cell.cast("double") / (t / F.lit(100.0)))
    else:
        value = F.floor(cell.cast("double") / t)
    return F.when(total > 0, value).cast("long")


def confusion_matrix(pred: DataFrame, normalize: bool = False, percentage: bool = True) -> DataFrame:
    """Two rows, actual class 1 then 0, with predicted-positive and -negative cells.

    Normalised cells are truncated, in the order ``floor(cell / (total / 100))`` evaluated in
    doubles, so 7 of 7 gives 99.  ``rate_pos`` and ``rate_neg`` are the untruncated row fractions;
    a row with no actual members has null normalised cells and rates.
    """
    counts = confusion_counts(pred)
    rows = F.array(
        F.struct(F.lit(1.0).alias("actual"), F.col("tp").alias("pos"), F.col("fn").alias("neg")),
        F.struct(F.lit(0.0).alias("actual"), F.col("fp").alias("pos"), F.col("tn").alias("neg")),
    )
    long_form = counts.select(F.inline(rows)).withColumn("t", F.col("pos") + F.col("neg"))
    rate = lambda c: F.when(F.col("t") > 0, F.col(c).cast("double") / F.col("t"))
    return long_form.select(
        "actual",
        _matrix_cell(F.col("pos"), F.col("t"), normalize, percentage).alias("pred_pos"),
        _matrix_cell(F.col("neg"), F.col("t"), normalize, percentage).alias("pred_neg"),
        rate("pos").alias("rate_pos"),
        rate("neg").alias("rate_neg"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def metric_aggregates(positive: float = 1.0) -> list[Column]:
    """Partial counts from which accuracy, precision, recall and F1 follow."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
        F.count_if(_is("label", positive) & _is("prediction", positive)).alias("n_tp"),
        F.count_if(_is("prediction", positive)).alias("n_pred_pos"),
        F.count_if(_is("label", positive)).alias("n_label_pos"),
    ]


def metric_columns() -> list[Column]:
    """Accuracy, precision, recall and F1 from the partial counts of ``metric_aggregates``; zero denominators give 0."""
    precision = _ratio(F.col("n_tp"), F.col("n_pred_pos"))
    recall = _ratio(F.col("n_tp"), F.col("n_label_pos"))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return [
        F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    ]


def scored_pairs(pred: DataFrame) -> DataFrame:
    """Rows with both a label and a prediction, as doubles; every other class value is kept."""
    return pred.withColumn("label", F.col("label").cast("double")).withColumn(
        "prediction", F.col("prediction").cast("double")
    ).where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def classification_metrics(pred: DataFrame, positive: float = 1.0) -> DataFrame:
    """Accuracy over all rows; precision, recall and F1 for the positive class (zero-safe)."""
    return scored_pairs(pred).agg(*metric_aggregates(positive)).select(*metric_columns())


def metrics_by_model_version(pred: DataFrame, positive: float = 1.0) -> DataFrame:
    """Rows used and the four metrics per model version."""
    per_version = scored_pairs(pred).groupBy("model_version").agg(*metric_aggregates(positive))
    return per_version.select("model_version", "n_rows", *metric_columns())


def shortest_decimal(value: Column) -> Column:
    """A double as the shortest decimal text that reads back as the same value, in the style of
    Python's ``repr``: Spark writes 1.0E-4 and 1.5E-5 where that style gives 0.0001 and 1.5e-05."""
    text = value.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(text, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mantissa, r"[-.]", "")
    return (
        F.when(~text.contains("E"), text)
        .when(exponent == -4, F.concat(sign, F.lit("0.000"), digits))
        .when(exponent < -4, F.concat(mantissa, F.lit("e-"), F.lpad((-exponent).cast("string"), 2, "0")))
        .otherwise(text)
    )


def _num(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def _metric(col: Column) -> Column:
    return F.coalesce(shortest_decimal(col), F.lit("null"))


def report_lines(cells: dict, metrics: dict, labels: dict | None = None) -> Column:
    """The fixed-width report text from matrix cells (tp, fn, fp, tn) and the four metrics, given
    as Columns (or literals) of one row."""
    lab = {**REPORT_LABELS, **(labels or {})}
    lines = [
        F.lit(" " * 20 + lab["predicted"]),
        F.lit(" " * 15 + lab["positive"] + " " * 5 + lab["negative"]),
        F.concat(F.lit(" " * 4 + lab["positive"] + " " * 6), _num(cells["tp"]), F.lit(" " * 7), _num(cells["fn"])),
        F.lit(lab["actual"]),
        F.concat(F.lit(" " * 4 + lab["negative"] + " " * 2), _num(cells["fp"]), F.lit(" " * 7), _num(cells["tn"])),
        F.lit(""),
        F.concat(F.lit(lab["accuracy"] + ": "), _metric(metrics["accuracy"])),
        F.concat(F.lit(lab["precision"] + ": "), _metric(metrics["precision"])),
        F.concat(F.lit(lab["recall"] + ": "), _metric(metrics["recall"])),
        F.concat(F.lit(lab["f1"] + ": "), _metric(metrics["f1"])),
    ]
    return F.concat(*[F.concat(line, F.lit("\n")) for line in lines]).alias("report")


def matrix_cell_columns(normalize: bool, percentage: bool) -> dict:
    """Report cells computed from the confusion counts ``tp, fn, fp, tn`` of one aggregated row."""
    pos_total, neg_total = F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")
    return {
        "tp": _matrix_cell(F.col("tp"), pos_total, normalize, percentage),
        "fn": _matrix_cell(F.col("fn"), pos_total, normalize, percentage),
        "fp": _matrix_cell(F.col("fp"), neg_total, normalize, percentage),
        "tn": _matrix_cell(F.col("tn"), neg_total, normalize, percentage),
    }


def evaluation_report(pred: DataFrame, normalize: bool = False, percentage: bool = True, labels: dict | None = None) -> DataFrame:
    """Printable report: the confusion matrix followed by accuracy, precision, recall and F1.

    Cells and metrics come from one conditional aggregate, one pass over the predictions.  Cells
    count exact (label, prediction) pairs; metrics use every row with both values present.
    """
    typed = pred.select(F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"))
    both = F.col("label").isNotNull() & F.col("prediction").isNotNull()
    metric_parts = [
        F.count_if(both).alias("n_rows"),
        F.count_if(both & (F.col("label") == F.col("prediction"))).alias("n_correct"),
        F.count_if(_is("label", 1.0) & _is("prediction", 1.0)).alias("n_tp"),
        F.count_if(both & _is("prediction", 1.0)).alias("n_pred_pos"),
        F.count_if(both & _is("label", 1.0)).alias("n_label_pos"),
    ]
    row = typed.agg(*confusion_cells(), *metric_parts)
    metrics = dict(zip(["accuracy", "precision", "recall", "f1"], metric_columns()))
    return row.select(report_lines(matrix_cell_columns(normalize, percentage), metrics, labels))


def report_with_metrics(pred: DataFrame, metrics: dict, normalize: bool = False, percentage: bool = True, labels: dict | None = None) -> DataFrame:
    """Report of the predictions' confusion matrix with metrics supplied from elsewhere (for
    example a model's training summary), given as plain numbers."""
    typed = pred.select(F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"))
    row = typed.agg(*confusion_cells())
    lits = {k: F.lit(float(v)) for k, v in metrics.items()}
    return row.select(report_lines(matrix_cell_columns(normalize, percentage), lits, labels))


def prediction_quality_check(pred: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per model version: rows, exact repeats, null or unknown labels, invalid or inconsistent
    predictions and rows whose account is missing from the account extract.

    Identical rows are first collapsed with their multiplicity (one shuffle of the predictions);
    every count is then a weighted sum over the collapsed rows, which are also the only rows joined
    with the account ids.
    """
    collapsed = pred.groupBy(*pred.columns).agg(F.count("*").alias("_m"))
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    tagged = collapsed.join(known, "account_id", "left")
    m = F.col("_m")
    weighted = lambda cond: F.sum(F.when(cond, m).otherwise(F.lit(0)))
    valid = F.col("prediction").isin(0.0, 1.0)
    expected = F.when(F.col("probability") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    per_version = tagged.groupBy("model_version").agg(
        F.sum(m).alias("n_rows"),
        F.sum(m - 1).alias("n_repeated"),
        weighted(F.col("label").isNull()).alias("n_null_label"),
        weighted(F.col("label").isNotNull() & ~F.col("label").isin(0.0, 1.0)).alias("n_other_label"),
        weighted(F.col("prediction").isNull() | ~valid).alias("n_bad_prediction"),
        weighted(~F.col("prediction").eqNullSafe(expected)).alias("n_inconsistent"),
        weighted(F.col("_known").isNull()).alias("n_orphan"),
    )
    counts = ["n_rows", "n_repeated", "n_null_label", "n_other_label", "n_bad_prediction", "n_inconsistent", "n_orphan"]
    return per_version.select("model_version", *[F.col(c).cast("long").alias(c) for c in counts])
