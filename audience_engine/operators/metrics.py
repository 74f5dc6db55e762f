"""Classifier metrics as DataFrames: confusion counts, threshold sweeps and exact ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ["rows", "actual_positives", "predicted_positives", "tp", "fp", "tn", "fn",
                     "accuracy", "precision", "recall"]


def _confusion_aggs(label: Column, pred: Column) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.count_if(label == 1).alias("actual_positives"),
        F.count_if(pred == 1).alias("predicted_positives"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
    ]


def _ratios(df: DataFrame) -> DataFrame:
    return (df.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("rows")))
            .withColumn("precision", F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")))
            .withColumn("recall", F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))))


def confusion_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows, actual and predicted positives, TP/FP/TN/FN, accuracy, precision and recall.

    Ratios with a zero denominator are null.  One aggregation pass (per group).
    """
    lab, pred = F.col(label).cast("int"), F.col(prediction).cast("int")
    grouped = df.groupBy(*by) if by else df.groupBy()
    return _ratios(grouped.agg(*_confusion_aggs(lab, pred)))


def threshold_sweep(df: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion report per threshold with ``prediction = score >= threshold``, in one pass."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    exploded = df.select(F.col(label).alias("_label"), F.col(score).alias("_score"),
                         F.explode(ts).alias("threshold"))
    pred = F.when(F.col("_score") >= F.col("threshold"), 1).otherwise(0)
    agg = exploded.groupBy("threshold").agg(*_confusion_aggs(F.col("_label").cast("int"), pred))
    return _ratios(agg)


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve (tied scores count half); None when a class is empty.

    The evaluator with ``numBins=0`` sorts the distinct scores in a distributed way and
    integrates the curve exactly.
    """
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    data = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull()).select(
        F.col(label).cast("double").alias("_label"), F.col(score).cast("double").alias("_score"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def metrics_rows(scored: DataFrame, split: str, label: str = "label", probability: str = "p1",
                 cutoff: float = 0.5) -> dict:
    """Confusion counts and AUC of one scored split, as a plain dict (one small row).

    Several figures read ``scored``, so it should be stored.
    """
    pred = F.when(F.col(probability) > cutoff, 1).otherwise(0)
    row = confusion_report(scored.withColumn("_pred", pred), label, "_pred").first().asDict()
    row["auc"] = roc_auc(scored, label, probability)
    row["split"] = split
    return row


METRICS_SCHEMA = ("split string, rows bigint, actual_positives bigint, predicted_positives bigint, tp bigint, "
                  "fp bigint, tn bigint, fn bigint, accuracy double, precision double, recall double, auc double")
