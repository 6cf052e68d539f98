"""Best-fit packing of documents into fixed-capacity training sequences.

Best-fit decreasing depends only on lengths, so it runs on the length histogram (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021). The sizes of the histogram and the
packing plan are bounded by the capacity, regardless of corpus size. Pieces are then assigned to
the planned slots by their rank among pieces of the same length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodgauge.llm.arrays import text_batch_slices
from floodgauge.llm.documents import text_or_empty
from floodgauge.llm.runtime import release_memory, ship_package, materialize
from floodgauge.llm.tokens import worker_encoder
from floodgauge.session import ensure_min_partitions

SEQUENCE_CAPACITY = 2048

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TEXT_BATCH_BYTES = 4 << 20
_PIECES_PER_BUCKET = 256
_MAX_BUCKETS = 1 << 16


class SlotRange(NamedTuple):
    """A range of slots for pieces of one ``length`` with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` of them, placed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split only those that exceed ``capacity``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, the ``start`` offset in
    the document, ``length``, and ``ids`` encoded as little-endian uint32. Every piece except the
    first has ``capacity`` tokens. A null or empty text yields one piece containing only ``eos_id``,
    and duplicate rows yield duplicate pieces. ``tokenizer_path`` points to a ``tokenizers``
    definition file on the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ship_package(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json.value)
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], _TEXT_BATCH_BYTES):
                encoded = encoder.encode(batch["text"][row_slice])
                rows = [
                    (doc_id, *piece)
                    for doc_id, ids in zip(
                        batch["doc_id"][row_slice].to_pylist(), encoded
                    )
                    for piece in _pieces(
                        np.append(ids.values.to_numpy(), eos_id), capacity
                    )
                ]
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
            release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    return ensure_min_partitions(texts).mapInArrow(
        tokenize_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[SlotRange]:
    """Build a best-fit decreasing plan from a histogram of piece lengths.

    Sequences with the same layout are processed as one run, so the cost depends on the number of
    distinct lengths rather than the number of pieces. The sequences are as full as if the pieces
    had been placed individually.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    plan = []
    # Runs of sequences as (free tokens, first sequence ID, sequence count), least free space first.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            free, first_seq, num_seqs = runs.pop(bisect.bisect_left(runs, (length,)))
            per_seq = min(free // length, num_pieces - rank)
            num_used = min(num_seqs, (num_pieces - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            rank += num_used * per_seq
            bisect.insort(runs, (free - per_seq * length, first_seq, num_used))
            if num_used < num_seqs:
                bisect.insort(runs, (free, first_seq + num_used, num_seqs - num_used))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled without gaps. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others are passed through. Ties between equal lengths are broken
    by row hash, so the result does not depend on the input partitioning.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    rows = materialize(rows, "pieces")
    length_counts = materialize(rows.groupBy("length").count(), "piece-lengths")
    plan = plan_slots(dict(length_counts.limit(capacity + 1).collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), list(SlotRange._fields))
    )

    slot_index = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    return (
        _rank_within_length(rows, length_counts)
        .join(broadcast(slots), "length")
        .where((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, bytes]]:
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    for index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield index, start, end - start, ids[start:end].astype("<u4").tobytes()


def _rank_within_length(rows: DataFrame, length_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Common lengths are bucketed to avoid skew."""
    num_buckets = least(ceil(col("count") / _PIECES_PER_BUCKET), lit(_MAX_BUCKETS))
    bucketed = (
        rows.join(broadcast(length_counts), "length")
        .withColumn("draw", xxhash64("row"))
        .select("row", "length", "draw", pmod("draw", num_buckets).alias("bucket"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", (running_total - col("count")).alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("draw")
    )
    return bucketed.join(bucket_offsets, ["length", "bucket"]).select(
        "row", "length", (col("earlier") + rank_in_bucket - 1).alias("rank")
    )
