"""Model training jobs.

Each job saves its model as ``model`` under the output directory and fails if that path exists, so a
model in use is never overwritten by accident. Test set ``scores`` and their ``metrics`` are written
to the same directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from floodgauge.jobs import DEFAULT_SEED
from floodgauge.ml import forests, metrics
from floodgauge.ml.anomaly import AnomalyModel
from floodgauge.ml.examples import (
    MINUTE_FEATURES,
    RECORD_FEATURES,
    is_held_out,
    build_minute_examples,
    with_record_features,
)
from floodgauge.operators import cleaning
from floodgauge.operators.evaluation import score_detectors
from floodgauge.operators.layered import SOURCE_MINUTE, detect_log_alerts
from floodgauge.session import cached
from floodgauge.sources.files import require_output_absent
from floodgauge.sources.inputs import read_log
from floodgauge.sources.table import publish, read_table


def train_attack_model(
    spark: SparkSession, log_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a binary attack classifier on per-source, per-minute features; return test metrics."""
    model_path = _new_model_path(spark, output_dir)
    with cached(build_minute_examples(read_log(spark, log_path))) as examples_df:
        train_df = examples_df.filter(~is_held_out())
        test_df = examples_df.filter(is_held_out())
        model = forests.fit_attack_model(
            train_df, MINUTE_FEATURES, "attack_label", seed
        )
        model.save(model_path)
        predictions_df = forests.score_attacks(model, test_df).drop(*MINUTE_FEATURES)
        scores_df = publish(predictions_df, f"{output_dir}/scores")
    return publish(
        metrics.detection_metrics(scores_df, "score", "predicted"),
        f"{output_dir}/metrics",
    )


def train_anomaly_model(
    spark: SparkSession, log_path: str, output_dir: str
) -> DataFrame:
    """Train an anomaly detector on non-attack minutes only; return test metrics."""
    model_path = _new_model_path(spark, output_dir)
    with cached(build_minute_examples(read_log(spark, log_path))) as examples_df:
        train_df = examples_df.filter(~is_held_out())
        test_df = examples_df.filter(is_held_out())
        model = AnomalyModel.fit(train_df.filter(~col("attack_label")), MINUTE_FEATURES)
        model.save(spark, model_path)
        scores_df = publish(
            model.score(test_df).drop(*MINUTE_FEATURES), f"{output_dir}/scores"
        )
    metrics_df = metrics.detection_metrics(scores_df, "anomaly_score", "is_anomaly")
    return publish(metrics_df, f"{output_dir}/metrics")


def train_type_model(
    spark: SparkSession, log_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train an attack type classifier on attack records; return test metrics per type."""
    model_path = _new_model_path(spark, output_dir)
    records_df = cleaning.typed_attack_records(read_log(spark, log_path))
    output_cols = ["ts", "source_ip", "dest_port", "attack_type"]
    with cached(
        with_record_features(records_df).select(*output_cols, *RECORD_FEATURES)
    ) as examples_df:
        train_df = examples_df.filter(~is_held_out())
        test_df = examples_df.filter(is_held_out())
        model = forests.fit_type_model(train_df, RECORD_FEATURES, seed)
        model.save(model_path)
        predictions_df = forests.predict_attack_types(model, test_df).drop(
            *RECORD_FEATURES
        )
        scores_df = publish(predictions_df, f"{output_dir}/scores")
    return publish(metrics.type_metrics(scores_df), f"{output_dir}/metrics")


def train_record_model(
    spark: SparkSession, log_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> str:
    """Train a per-record attack classifier for streaming inference; return the model path."""
    model_path = _new_model_path(spark, output_dir)
    examples_df = with_record_features(
        cleaning.labelled_records(read_log(spark, log_path))
    )
    forests.fit_attack_model(examples_df, RECORD_FEATURES, "is_attack", seed).save(
        model_path
    )
    return model_path


def _new_model_path(spark: SparkSession, output_dir: str) -> str:
    require_output_absent(spark, f"{output_dir}/model")
    return f"{output_dir}/model"


def compare_with_rules(spark: SparkSession, log_path: str, model_dir: str) -> DataFrame:
    """Evaluate the rules, the attack model in ``model_dir`` and their combinations on its test set.

    Scheduled attack windows are excluded from the rules because they would leak the label.
    """
    rule_alerts_df = detect_log_alerts(read_log(spark, log_path)).drop("attack_label")
    eval_df = read_table(spark, f"{model_dir}/scores").join(
        rule_alerts_df, SOURCE_MINUTE
    )
    flagged_by_rules = size("alerts") > 0
    flagged_by_model = col("predicted")
    flags = {
        "rules": flagged_by_rules,
        "model": flagged_by_model,
        "either": flagged_by_rules | flagged_by_model,
        "both": flagged_by_rules & flagged_by_model,
    }
    return score_detectors(eval_df, flags)
