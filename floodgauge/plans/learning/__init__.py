"""Named queries for feature engineering, training datasets and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.jobs import DEFAULT_SEED, datasets, training
from floodgauge.ml import clusters, forests
from floodgauge.operators import cleaning, features
from floodgauge.plans.folder import DataFolder
from floodgauge.session import work_folder
from floodgauge.sources.table import read_table
from floodgauge.streaming.scoring import score_messages


def feature_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's requests per second, minute and hour, and its inter-arrival time."""
    return features.request_rates(
        cleaning.clean_records(DataFolder(spark, data_dir).log())
    )


def feature_rolling_packet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of packet size per source."""
    return features.rolling_packet_size(
        cleaning.clean_records(DataFolder(spark, data_dir).log())
    )


def feature_port_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each source's port distribution."""
    return features.port_entropy(
        cleaning.clean_records(DataFolder(spark, data_dir).log())
    )


def feature_port_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rarity of each source's (source port, destination port) pairs."""
    return features.port_rarity(
        cleaning.clean_records(DataFolder(spark, data_dir).log())
    )


def feature_packet_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the packet size histogram and median per source and minute."""
    records = cleaning.clean_records(DataFolder(spark, data_dir).log())
    return features.packet_size_distribution(records)


def feature_protocol_flag_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute protocol ratios and flag patterns per source and minute."""
    return features.protocol_flag_ratios(
        cleaning.clean_records(DataFolder(spark, data_dir).log())
    )


def feature_rate_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change and acceleration of each source's request rate."""
    return features.rate_acceleration(
        cleaning.clean_records(DataFolder(spark, data_dir).log())
    )


def ml_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled feature dataset with class weights and splits grouped by source."""
    output_dir = work_folder(spark, "ml-dataset-export")
    datasets.export_dataset(spark, DataFolder(spark, data_dir).log_path, output_dir)
    return read_table(spark, f"{output_dir}/dataset")


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled records with the majority class downsampled to the minority class size."""
    output_dir = work_folder(spark, "balanced-sample")
    datasets.export_balanced_sample(
        spark, DataFolder(spark, data_dir).log_path, output_dir
    )
    record_cols = [
        "ts",
        "source_ip",
        "dest_ip",
        "source_port",
        "dest_port",
        "packet_size",
    ]
    return read_table(spark, f"{output_dir}/dataset").select(
        *record_cols, "is_attack", "attack_type"
    )


def oversample_rare_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attack record's copy count after oversampling to balance the attack types."""
    output_dir = work_folder(spark, "oversample-rare-attacks")
    datasets.export_oversampled_attacks(
        spark, DataFolder(spark, data_dir).log_path, output_dir
    )
    record_cols = ["ts", "source_ip", "dest_ip", "dest_port", "attack_type"]
    return read_table(spark, f"{output_dir}/copies").select(
        *record_cols, "class_records", "target_records", "copies"
    )


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled records chronologically into train, validation and test sets."""
    output_dir = work_folder(spark, "split-by-time")
    datasets.export_time_split(spark, DataFolder(spark, data_dir).log_path, output_dir)
    return read_table(spark, f"{output_dir}/dataset").select(
        "ts", "source_ip", "dest_ip", "dest_port", "is_attack", "split_name"
    )


def attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the attack classifier and return its per-minute scores for held-out sources."""
    output_dir = work_folder(spark, "attack-classifier")
    training.train_attack_model(spark, DataFolder(spark, data_dir).log_path, output_dir)
    return read_table(spark, f"{output_dir}/scores")


def attack_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack model's held-out confusion matrix, precision, recall, F1 and ROC AUC."""
    output_dir = work_folder(spark, "attack-classifier-metrics")
    return training.train_attack_model(
        spark, DataFolder(spark, data_dir).log_path, output_dir
    )


def attack_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the attack type classifier and return its predictions for held-out sources' records."""
    output_dir = work_folder(spark, "attack-type-classifier")
    training.train_type_model(spark, DataFolder(spark, data_dir).log_path, output_dir)
    return read_table(spark, f"{output_dir}/scores")


def anomaly_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of normal traffic and return anomaly scores for held-out sources."""
    output_dir = work_folder(spark, "anomaly-model-scores")
    training.train_anomaly_model(
        spark, DataFolder(spark, data_dir).log_path, output_dir
    )
    return read_table(spark, f"{output_dir}/scores")


def source_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sources by behaviour and return each source's distance to its centroid."""
    return clusters.cluster_sources(
        cleaning.clean_records(DataFolder(spark, data_dir).log())
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dataset's features by their importance in an attack model."""
    records = cleaning.labelled_records(DataFolder(spark, data_dir).log())
    features_df = features.build_labelled_features(records)
    return forests.feature_importance(
        features_df, features.DATASET_FEATURES, DEFAULT_SEED
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming messages with a model trained on the traffic log."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-model-scoring")
    model_path = training.train_record_model(spark, data.log_path, output_dir)
    score_messages(spark, data.messages_path, model_path, output_dir)
    return read_table(spark, f"{output_dir}/scores")


def model_vs_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the attack model, the rules and their combinations on the same held-out sources."""
    log_path = DataFolder(spark, data_dir).log_path
    output_dir = work_folder(spark, "model-vs-rules")
    training.train_attack_model(spark, log_path, output_dir)
    comparison = training.compare_with_rules(spark, log_path, output_dir)
    return comparison.drop("false_neg", "true_neg", "accuracy")
