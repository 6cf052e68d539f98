"""Score streaming messages with a trained model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floodgauge.ml.examples import FEATURE_FIELDS, with_record_features
from floodgauge.ml.forests import score_attacks
from floodgauge.sources.inputs import StreamSource
from floodgauge.sources.messages import (
    decode_payload,
    is_payload_parseable,
    parse_envelope,
)
from floodgauge.sources.table import Table
from floodgauge.streaming import runner
from floodgauge.streaming.runner import (
    CATCH_UP,
    DELIVERY_KEY,
    MicroBatch,
    RunOptions,
    RunReport,
)


def with_scores(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Score messages that have a parseable payload. Accepts a batch or streaming DataFrame."""
    decoded = decode_payload(parse_envelope(messages), FEATURE_FIELDS).filter(
        is_payload_parseable()
    )
    scored = score_attacks(model, with_record_features(decoded))
    return scored.withColumn("attack_label", col("is_attack"))


def score_messages(
    spark: SparkSession,
    stream_path: StreamSource,
    model_path: str,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Load a saved record-level model, score each message and append the results to ``scores``."""
    scores_table = Table(spark, f"{output_dir}/scores")
    scored = with_scores(
        runner.read_message_stream(spark, stream_path, options),
        PipelineModel.load(model_path),
    )
    stream = scored.select(*DELIVERY_KEY, "attack_label", "score", "predicted")

    def process_batch(batch: MicroBatch) -> None:
        scores_table.append(batch.rows.drop("received_at"), batch.label)

    return runner.run_deduplicated(stream, process_batch, output_dir, options)
