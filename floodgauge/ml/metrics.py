"""Model evaluation metrics for held-out examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, log1p, try_divide, when

from floodgauge.functions.reshape import explode_rows
from floodgauge.operators.evaluation import score_detectors

# Histogram bins per unit of log1p(score). Scores in the same bin count as ties in the ROC curve.
_ROC_RESOLUTION = 10_000


def roc_auc(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Compute the ROC AUC of a non-negative ``score_col``; null unless both classes are present.

    This is the probability that an attack scores higher than a normal example, estimated from a
    histogram of the scores.
    """
    is_attack = col("attack_label")
    histogram_df = scored_df.groupBy(
        floor(log1p(score_col) * _ROC_RESOLUTION).alias("bin")
    ).agg(
        count_if(is_attack).alias("attacks"),
        count_if(~is_attack).cast("double").alias("normals"),
    )
    negatives_below = F.sum("normals").over(Window.orderBy("bin")) - col("normals") / 2
    concordant_pairs = F.sum(col("attacks") * col("beaten"))
    total_pairs = F.sum("attacks") * F.sum("normals")
    return histogram_df.withColumn("beaten", negatives_below).agg(
        try_divide(concordant_pairs, total_pairs).alias("roc_auc")
    )


def detection_metrics(
    scored_df: DataFrame, score_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the confusion matrix, precision, recall, accuracy, F1 and ROC AUC."""
    true_pos = col("true_pos")
    f1 = try_divide(true_pos * 2, true_pos * 2 + col("false_pos") + col("false_neg"))
    confusion_df = score_detectors(scored_df, {"model": col(prediction_col)}).drop(
        "detector"
    )
    return confusion_df.withColumns(
        {"f1": f1, "roc_auc": roc_auc(scored_df, score_col).scalar()}
    )


def type_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute precision and recall of ``predicted_type`` per attack type, and overall accuracy."""
    record_count = col("count")
    correct_count = when(
        col("attack_type") == col("predicted_type"), record_count
    ).otherwise(0)
    class_counts = explode_rows(
        [
            {
                "attack_type": col("attack_type"),
                "records": record_count,
                "named": 0,
                "right": correct_count,
            },
            {
                "attack_type": col("predicted_type"),
                "records": 0,
                "named": record_count,
                "right": 0,
            },
        ]
    )
    global_window = Window.partitionBy()
    return (
        predictions_df.groupBy("attack_type", "predicted_type")
        .count()
        .select(class_counts)
        .filter(col("attack_type").isNotNull())
        .groupBy("attack_type")
        .agg(*[F.sum(name).alias(name) for name in ("records", "named", "right")])
        .select(
            "attack_type",
            "records",
            try_divide("right", "named").alias("precision_rate"),
            try_divide("right", "records").alias("recall_rate"),
            (
                F.sum("right").over(global_window)
                / F.sum("records").over(global_window)
            ).alias("accuracy"),
        )
    )
