"""A read-only string-to-string map that tasks can query without loading it into memory.

Entries are sorted by the 64-bit xxhash of their key and stored in uncompressed Arrow files. Each
executor fetches the files once and its tasks memory-map them, so they share pages and read only
those that a binary search visits. Keys are stored in full and compared on every digest match, so
hash collisions do not affect the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from floodgauge.llm.runtime import new_file, qualify_path, ship_package, materialize
from floodgauge.session import work_folder

_ENTRY_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class DigestArray:
    """A digest array's ``files`` by partition id. A digest's partition is ``digest % parts``."""

    parts: int
    files: dict[int, str]

    def look_up(self, digests: np.ndarray, keys: pa.Array) -> pa.Array:
        """Return the value for each key, or null if it is absent. Call this inside a task."""
        values = [pa.nulls(1, pa.string())]
        value_indices = np.zeros(len(keys), np.int64)
        partition_ids = digests % self.parts
        for partition_id, file_name in self.files.items():
            entries = pa.ipc.open_file(
                pa.memory_map(SparkFiles.get(file_name))
            ).get_batch(0)
            key_indices = np.flatnonzero(partition_ids == partition_id)
            rows = lookup_digests(entries, digests[key_indices], keys.take(key_indices))
            key_indices = key_indices[rows >= 0]
            rows = rows[rows >= 0]
            value_indices[key_indices] = sum(map(len, values)) + np.arange(len(rows))
            values.append(entries["value"].take(rows).cast(pa.string()))
        return pa.concat_arrays(values).take(value_indices)


def build_digest_array(
    entries: DataFrame, part_bytes: int = 64 << 20, max_bytes: int = 16 << 30
) -> DigestArray:
    """Write ``entries`` (unique ``key``, ``value``) as a digest array and ship it to the executors.

    Each partition of about ``part_bytes`` is sorted and written by its own task. Raises
    ``ValueError`` above ``max_bytes``, since every executor needs disk space for the whole array.
    """
    spark = entries.sparkSession
    ship_package(spark)
    entries = materialize(
        entries.select(xxhash64("key").alias("digest"), "key", "value"), "entries"
    )
    entry_bytes = octet_length("key") + octet_length("value") + _ENTRY_OVERHEAD_BYTES
    total_bytes = entries.agg(F.sum(entry_bytes)).first()[0] or 1
    if total_bytes > max_bytes:
        raise ValueError(
            f"the entries take {total_bytes} bytes, more than the {max_bytes} allowed"
        )
    num_partitions = math.ceil(total_bytes / part_bytes)
    path_prefix = qualify_path(spark, work_folder(spark, "digests"))

    def write_partition(table: pa.Table) -> pa.Table:
        partition_id = table["part"][0].as_py()
        sorted_table = table.drop_columns("part").sort_by("digest").combine_chunks()
        with new_file(path := f"{path_prefix}-{partition_id}.arrow") as file:
            with pa.ipc.new_file(file, sorted_table.schema) as writer:
                writer.write_table(sorted_table)
        return pa.table({"part": [partition_id], "path": [path]})

    grouped = entries.withColumn("part", pmod("digest", lit(num_partitions))).groupBy(
        "part"
    )
    paths = dict(
        grouped.applyInArrow(write_partition, "part bigint, path string").collect()
    )
    for path in paths.values():
        spark.sparkContext.addFile(path)
    return DigestArray(
        num_partitions,
        {partition_id: path.rpartition("/")[2] for partition_id, path in paths.items()},
    )


def lookup_digests(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Return each key's row index in ``entries`` (sorted by ``digest``), or -1 if it is absent."""
    sorted_digests = entries["digest"].to_numpy()
    candidate_rows = np.searchsorted(sorted_digests, digests, side="left")
    end_rows = np.searchsorted(sorted_digests, digests, side="right")
    matched_rows = np.full(len(digests), -1)
    while len(
        pending := np.flatnonzero((candidate_rows < end_rows) & (matched_rows < 0))
    ):
        is_match = pc.equal(
            entries["key"].take(candidate_rows[pending]), keys.take(pending)
        )
        confirmed = pending[is_match.to_numpy(zero_copy_only=False)]
        matched_rows[confirmed] = candidate_rows[confirmed]
        candidate_rows += 1
    return matched_rows
