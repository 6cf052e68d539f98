"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Training uses online learning, so it runs in a single task on a bounded sample. L1 regularization
leaves a few hundred nonzero weights, which are broadcast. Scoring reads each full text once and
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from floodgauge.llm.arrays import text_batch_slices
from floodgauge.llm.documents import text_or_empty
from floodgauge.llm.ftrl import FtrlProximal, sigmoid
from floodgauge.llm.ngrams import TokenizedTexts
from floodgauge.llm.runtime import release_memory, ship_package, materialize
from floodgauge.session import ensure_min_partitions

THRESHOLD = 0.5

_FEATURE_HASH_BITS = 23
_INTERCEPT = 1 << _FEATURE_HASH_BITS
_INTERCEPT_VALUE = 3.0
# Word pairs are numerous and mostly rare, so they need more evidence than unigrams.
_PAIR_FEATURE_WEIGHT = 0.3
_MAX_TERM_FREQUENCY = 4
_TEXT_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    The random sample contains at most ``rows_per_class`` documents from each class (toxic and
    clean) and at most ``max_features`` features in total, which take five bytes each in the
    training task. Toxic examples are upweighted until they account for ``toxic_share`` of the
    loss. See :class:`floodgauge.llm.ftrl.FtrlProximal` for the optimizer settings.
    """

    rows_per_class: int = 10_000
    max_features: int = 40_000_000
    toxic_share: float = 1 / 3
    epochs: int = 6
    alpha: float = 2.0
    beta: float = 2.0
    l1: float = 16.0


class ToxicityModel(NamedTuple):
    """A sparse model: ascending feature indices (``coordinates``) and their ``weights``."""

    coordinates: np.ndarray
    weights: np.ndarray


class _Example(NamedTuple):
    label: int
    words: int
    coordinates: np.ndarray
    repeats: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that have a row in ``labels`` (``doc_id``, ``toxic``).

    Null labels and ids are ignored, and a document with conflicting labels counts as toxic. The
    result is independent of partitioning. With no labels, the model is empty and always scores 0.
    """
    ship_package(docs.sparkSession)
    labelled_df = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_df, clean_df = (
        labelled_df.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(config.rows_per_class)
        for label in (True, False)
    )
    sample_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(
            broadcast(materialize(toxic_df.union(clean_df), "toxicity-sample")),
            "doc_id",
        )
        .repartition(1)
        .sortWithinPartitions(xxhash64("text", "doc_id"))
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        model = _fit(list(_iter_examples(batches, config.max_features)), config)
        release_memory()
        yield pa.record_batch(list(model), ["coordinate", "weight"])

    weights_table = sample_df.mapInArrow(
        fit_partition, "coordinate bigint, weight float"
    ).toArrow()
    return ToxicityModel(*(column.to_numpy() for column in weights_table.columns))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any existing column with that name.

    The score depends only on the text. Null and empty texts get the intercept-only score.
    """
    return ensure_min_partitions(docs).withColumn(
        "score", _score_column(docs.sparkSession, model)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    if not len(model.coordinates):
        return lit(0.0)
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        coordinates, weights = broadcast_model.value
        has_weight = np.zeros(_INTERCEPT + 1, bool)
        has_weight[coordinates] = True
        intercept = _INTERCEPT_VALUE * weights[coordinates == _INTERCEPT].sum()
        margins = np.full(len(texts), intercept, np.float64)
        for chunk in text_batch_slices(texts, _TEXT_BATCH_BYTES):
            tokenized = TokenizedTexts(texts[chunk].to_pylist())
            text_indices, feature_indices, term_counts = tokenized.features(
                _FEATURE_HASH_BITS, has_weight
            )
            contributions = weights[np.searchsorted(coordinates, feature_indices)]
            contributions *= _compute_feature_values(
                feature_indices, term_counts, tokenized.counts[text_indices]
            )
            margins[chunk] += np.bincount(
                text_indices, contributions, len(tokenized.counts)
            )
        return pa.array(sigmoid(margins))

    return toxicity_udf(text_or_empty())


def _compute_feature_values(
    coordinates: np.ndarray, term_counts: np.ndarray, num_words: np.ndarray | int
) -> np.ndarray:
    """Compute feature values using sublinear term frequency and text length normalization."""
    values = np.sqrt(np.minimum(term_counts, _MAX_TERM_FREQUENCY).astype(np.float32))
    values *= (100 / (num_words + 20)) ** 0.25
    values[coordinates >= _INTERCEPT // 2] *= _PAIR_FEATURE_WEIGHT
    return values


def _iter_examples(
    batches: Iterator[pa.RecordBatch], max_features: int
) -> Iterator[_Example]:
    # Preallocate two large arrays: unlike many small ones, they are released to the OS after training.
    all_coordinates = np.empty(max_features, np.int32)
    all_term_counts = np.empty(max_features, np.uint8)
    offset = 0
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            tokenized = TokenizedTexts([text.as_py()])
            _, coordinates, term_counts = tokenized.features(_FEATURE_HASH_BITS)
            span = slice(offset, offset + len(coordinates))
            if span.stop > max_features:
                continue
            all_coordinates[span], all_term_counts[span] = coordinates, np.minimum(
                term_counts, _MAX_TERM_FREQUENCY
            )
            offset = span.stop
            yield _Example(
                int(label),
                int(tokenized.counts[0]),
                all_coordinates[span],
                all_term_counts[span],
            )


def _fit(examples: list[_Example], config: TrainingConfig) -> ToxicityModel:
    num_toxic = sum(example.label for example in examples)
    target_odds = config.toxic_share / (1 - config.toxic_share)
    class_weights = 1.0, max(
        1.0, target_odds * (len(examples) - num_toxic) / max(num_toxic, 1)
    )
    learner = FtrlProximal(_INTERCEPT + 1, config.alpha, config.beta, config.l1)
    for epoch in range(config.epochs):
        for index in np.random.default_rng(epoch).permutation(len(examples)):
            label, num_words, coordinates, term_counts = examples[index]
            values = np.append(
                _compute_feature_values(coordinates, term_counts, num_words),
                np.float32(_INTERCEPT_VALUE),
            )
            learner.learn(
                np.append(coordinates, _INTERCEPT), values, label, class_weights[label]
            )
    return ToxicityModel(*learner.sparse_weights())
