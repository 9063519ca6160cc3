"""Choice of the score above which an account counts as churning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Equal parts of the score range that running totals are taken over first.
STEPS = 1000


def churn_thresholds(scored: DataFrame, in_use: float = 0.5) -> DataFrame:
    """Per model version: the area under the ROC curve, the score with the best F1 for the churn class and its
    precision and recall, and F1 at the threshold ``in_use``.

    Rows are first counted per score.  Running totals go over the steps of the score range and then inside each
    step, so no task holds all scores of a version.
    """
    labelled = scored.where(F.col("label").isin(0.0, 1.0))
    counts = labelled.groupBy("model_version", "probability").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    counts = counts.withColumn("step", F.floor(F.col("probability") * STEPS))
    version = Window.partitionBy("model_version")
    above = version.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = counts.groupBy("model_version", "step").agg(F.sum("pos").alias("step_pos"), F.sum("neg").alias("step_neg"))
    steps = steps.select(
        "model_version", "step",
        *[F.coalesce(F.sum(f"step_{c}").over(above), F.lit(0)).alias(f"{c}_above") for c in ("pos", "neg")],
        *[F.sum(f"step_{c}").over(version).alias(f"all_{c}") for c in ("pos", "neg")],
    )
    inside = Window.partitionBy("model_version", "step").orderBy(F.desc("probability")).rowsBetween(Window.unboundedPreceding, 0)
    at = counts.join(steps, ["model_version", "step"]).select(
        "model_version", "probability", "pos", "neg", "all_pos", "all_neg",
        (F.col("pos_above") + F.sum("pos").over(inside)).alias("tp"), (F.col("neg_above") + F.sum("neg").over(inside)).alias("fp"),
    )
    at = at.withColumn("f1", 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("all_pos")))
    # Twice the pairs in which the churning account scores higher, equal scores counting half.
    won = ((2 * F.col("tp") - F.col("pos")).cast("decimal(19,0)") * F.col("neg").cast("decimal(19,0)")).alias("won")
    used = F.col("probability") >= in_use
    best = at.select("*", won).groupBy("model_version").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"), F.sum("won").cast("double").alias("won"),
        F.first("all_pos").alias("p"), F.first("all_neg").alias("n"), F.max(F.struct("f1", "probability", "tp", "fp")).alias("b"),
        F.coalesce(F.sum(F.when(used, F.col("pos"))), F.lit(0)).alias("tp"), F.coalesce(F.sum(F.when(used, F.col("neg"))), F.lit(0)).alias("fp"),
    )
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return best.select(
        "model_version", "n_rows", F.try_divide("won", 2.0 * F.col("p") * F.col("n")).alias("auc"),
        F.col("b.probability").alias("threshold"), "b.f1", ratio(F.col("b.tp"), F.col("b.tp") + F.col("b.fp")).alias("precision"),
        ratio(F.col("b.tp"), F.col("p")).alias("recall"), ratio(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("p")).alias("f1_at_half"),
    )
