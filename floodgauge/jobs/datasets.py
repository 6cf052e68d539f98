"""Training dataset exports. Splits are ``split_name=...`` partitions written in one commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from floodgauge.jobs import DEFAULT_SEED
from floodgauge.operators import cleaning, features, sampling
from floodgauge.session import cached
from floodgauge.sources.inputs import read_log
from floodgauge.sources.table import publish


def export_dataset(
    spark: SparkSession, log_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write labelled, class-weighted features to ``dataset``, split by source; return ``sizes``."""
    features_df = features.build_labelled_features(
        cleaning.labelled_records(read_log(spark, log_path))
    )
    with cached(features_df):
        weighted_df = sampling.with_class_weight(features_df)
        split_df = weighted_df.withColumn("split_name", sampling.split_by_source(seed))
        published_df = publish(
            split_df, f"{output_dir}/dataset", partition_by=["split_name"]
        )
    return _publish_row_counts(published_df, output_dir, "split_name", "attack_label")


def export_time_split(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Write labelled records to ``dataset``, split chronologically; return ``sizes``."""
    split_df = sampling.split_by_time(
        cleaning.labelled_records(read_log(spark, log_path))
    )
    published_df = publish(
        split_df, f"{output_dir}/dataset", partition_by=["split_name"]
    )
    return _publish_row_counts(published_df, output_dir, "split_name", "is_attack")


def export_balanced_sample(
    spark: SparkSession, log_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write ``dataset`` with the majority class undersampled; return ``sizes`` before and after."""
    with cached(cleaning.labelled_records(read_log(spark, log_path))) as records_df:
        published_df = publish(
            sampling.undersample(records_df, seed), f"{output_dir}/dataset"
        )
        before_after_df = records_df.withColumn("stage", lit("before")).unionByName(
            published_df.withColumn("stage", lit("after"))
        )
        return _publish_row_counts(before_after_df, output_dir, "stage", "is_attack")


def export_oversampled_attacks(
    spark: SparkSession, log_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write ``dataset`` with rare attack types oversampled; return ``sizes``.

    The ``copies`` table lists each record once, with its replication count.
    """
    records_df = cleaning.typed_attack_records(read_log(spark, log_path))
    copies_df = publish(
        sampling.with_oversampling_counts(records_df, seed), f"{output_dir}/copies"
    )
    published_df = publish(
        sampling.replicate_records(copies_df), f"{output_dir}/dataset"
    )
    return _publish_row_counts(published_df, output_dir, "attack_type")


def _publish_row_counts(df: DataFrame, output_dir: str, *group_cols: str) -> DataFrame:
    return publish(
        df.groupBy(*group_cols).agg(count("*").alias("rows")), f"{output_dir}/sizes"
    )
