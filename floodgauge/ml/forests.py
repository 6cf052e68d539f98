"""Random forest classifiers for attack detection and attack type classification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    nullif,
    when,
    xxhash64,
)

from floodgauge.functions.reshape import explode_rows, evaluate_once
from floodgauge.functions.stats import total
from floodgauge.operators.ranking import top_n_rows
from floodgauge.session import cached, get_shuffle_partitions

# Weights are multiples of this, so their sums are exact in any order and training is deterministic.
_WEIGHT_STEP = 2**-6
# Lower than any value of a nullable feature, so a tree can split on missing values.
_MISSING_SENTINEL = -1.0
# Declares two classes even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _build_pipeline_stages(features: Sequence[str], seed: int) -> list:
    return [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        RandomForestClassifier(
            numTrees=16, maxDepth=8, bootstrap=False, weightCol="weight", seed=seed
        ),
    ]


@contextmanager
def _deduplicate_examples(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    stand_ins: Sequence[object],
) -> Iterator[DataFrame]:
    """Yield the cached distinct ``target`` and feature rows, with their counts as ``weight``.

    Flood traffic is highly repetitive, so the result is far smaller than the input. Row order does
    not depend on the shuffle. Empty input yields one all-zero placeholder row per target value in
    ``stand_ins``, so training produces a trivial model instead of failing.
    """
    spark = examples.sparkSession
    columns = ["target", *features]
    deduplicated_df = (
        examples.groupBy(col(target).alias("target"), *features)
        .agg(count("*").alias("weight"))
        .repartition(get_shuffle_partitions(spark), *features)
        .sortWithinPartitions(xxhash64(*columns))
    )
    placeholder_rows = [
        {"target": value, "weight": 1, **dict.fromkeys(features, 0.0)}
        for value in stand_ins
    ]
    with cached(deduplicated_df):
        yield (
            deduplicated_df
            if deduplicated_df.count()
            else spark.range(1).select(explode_rows(placeholder_rows))
        )


def fit_attack_model(
    examples: DataFrame, features: Sequence[str], label_col: str, seed: int
) -> PipelineModel:
    """Fit a binary classifier on the boolean ``label_col``, using balanced class weights."""
    target, weight = col("target"), col("weight")
    with _deduplicate_examples(
        examples, features, label_col, [False, True]
    ) as train_df:
        positives, negatives = train_df.agg(
            total(when(target, weight)), total(when(~target, weight))
        ).first()
        balanced_weight = (
            weight
            * float(positives + negatives)
            / when(target, positives).otherwise(negatives)
        )
        weighted_df = train_df.select(
            *features,
            target.cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            (ceil(balanced_weight / _WEIGHT_STEP) * _WEIGHT_STEP).alias("weight"),
        )
        return Pipeline(stages=_build_pipeline_stages(features, seed)).fit(weighted_df)


def score_attacks(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the attack probability as ``score`` and the boolean prediction as ``predicted``."""
    score = evaluate_once(score=vector_to_array(col("probability"))[1])
    scored_df = model.transform(examples).select(*examples.columns, score)
    return scored_df.withColumn("predicted", col("score") >= 0.5)


def fit_type_model(
    examples: DataFrame, features: Sequence[str], seed: int
) -> PipelineModel:
    """Fit a multiclass classifier that predicts the ``attack_type`` of attack records."""
    with _deduplicate_examples(examples, features, "attack_type", [""]) as train_df:
        indexer = StringIndexer(inputCol="target", outputCol="label").fit(train_df)
        label_converter = IndexToString(
            inputCol="prediction", outputCol="type_name", labels=indexer.labels
        )
        return Pipeline(
            stages=[*_build_pipeline_stages(features, seed), label_converter]
        ).fit(indexer.transform(train_df))


def predict_attack_types(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_type``, which is null only if the training data contained no attacks."""
    predicted_type = nullif("type_name", lit("")).alias("predicted_type")
    return model.transform(examples).select(*examples.columns, predicted_type)


def feature_importance(
    examples: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Rank ``features`` by impurity-based importance in a forest trained on ``attack_label``."""
    imputed_df = examples.withColumns(
        {
            name: coalesce(col(name).cast("double"), lit(_MISSING_SENTINEL))
            for name in features
        }
    )
    forest = fit_attack_model(imputed_df, features, "attack_label", seed).stages[-1]
    importance_rows = explode_rows(
        {"feature_name": name, "importance": float(importance)}
        for name, importance in zip(
            features, forest.featureImportances.toArray(), strict=True
        )
    )
    importance_df = examples.sparkSession.range(1).select(importance_rows)
    return top_n_rows(
        importance_df, [desc("importance"), asc("feature_name")], len(features)
    ).select("feature_name", "importance", "place")
