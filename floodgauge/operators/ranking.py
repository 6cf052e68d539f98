"""Row numbering that avoids sorting all rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, spark_partition_id

from floodgauge.session import materialise, get_shuffle_partitions


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based row number in ``place``.

    Each task keeps only its local top rows, and only the final ``n`` rows are numbered.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_sequence_numbers(
    df: DataFrame, key: str, time_col: str, *tiebreakers: str
) -> DataFrame:
    """Add a 1-based row number per ``key`` (``place``) and the lagged time (``previous_time``).

    Rows are ordered by the timestamp ``time_col``, then by ``tiebreakers``. They are
    range-partitioned into blocks of roughly equal size, even if keys or timestamps are skewed.
    Range boundaries come from sampling, so the blocks are materialised before both passes read them.
    """
    block_keys = [key, "_block"]
    partitioned_df = df.repartitionByRange(
        2 * get_shuffle_partitions(df.sparkSession), key, time_col, *tiebreakers
    )
    blocks_df = materialise(
        partitioned_df.withColumn("_block", spark_partition_id()), "ranges"
    )
    preceding_blocks_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy(*block_keys)
        .agg(count("*").alias("_rows"), F.max(time_col).alias("_latest"))
        .select(
            *block_keys,
            coalesce(F.sum("_rows").over(preceding_blocks_window), lit(0)).alias(
                "_rows"
            ),
            F.max("_latest").over(preceding_blocks_window).alias("_latest"),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(time_col, *tiebreakers)
    return blocks_df.join(offsets_df, block_keys).select(
        *df.columns,
        (col("_rows") + F.row_number().over(block_window)).alias("place"),
        coalesce(lag(time_col).over(block_window), "_latest").alias("previous_time"),
    )
