"""Class balancing and train, validation and test splits.

All sampling is based on a seeded hash of the row. Results are therefore independent of row order
and stable across task retries, which ``rand`` and ``sample`` do not guarantee after a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline_outer,
    least,
    lit,
    map_from_entries,
    map_values,
    sequence,
    sign,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from floodgauge.functions.hashing import deterministic_uniform
from floodgauge.session import get_shuffle_partitions

SPLITS = ("train", "validation", "test")
# Cumulative upper bounds of the train and validation splits, in percent.
TRAIN_END_PERCENT = 70
VALIDATION_END_PERCENT = 85


def _class_sizes(df: DataFrame, label_col: str) -> Column:
    """Return a struct of row counts where ``label_col`` is true (``yes``) and false (``no``)."""
    class_counts = struct(
        count_if(label_col).alias("yes"), count_if(~col(label_col)).alias("no")
    )
    return df.agg(class_counts).scalar()


def with_class_weight(df: DataFrame, label_col: str = "attack_label") -> DataFrame:
    """Add a ``class_weight`` that gives each value of a boolean label the same total weight."""
    positives = col("_sizes.yes")
    negatives = col("_sizes.no")
    num_classes = sign(positives) + sign(negatives)
    weight = (positives + negatives) / (
        num_classes * when(col(label_col), positives).otherwise(negatives)
    )
    with_sizes_df = df.withColumn("_sizes", _class_sizes(df, label_col))
    return with_sizes_df.withColumn("class_weight", weight).drop("_sizes")


def undersample(records: DataFrame, seed: int) -> DataFrame:
    """Downsample the majority ``is_attack`` class to about the size of the minority class."""
    positives = col("_sizes.yes")
    negatives = col("_sizes.no")
    class_size = when(col("is_attack"), positives).otherwise(negatives)
    return (
        records.withColumn("_sizes", _class_sizes(records, "is_attack"))
        .filter(
            deterministic_uniform(records.columns, seed)
            < try_divide(least(positives, negatives), class_size)
        )
        .drop("_sizes")
    )


def with_oversampling_counts(records: DataFrame, seed: int) -> DataFrame:
    """Add the ``copies`` per record needed to oversample each attack type to the most common one.

    There are few types, so their counts are looked up in a map; a join would shuffle the records
    by type.
    """
    type_counts = records.groupBy("attack_type").count()
    count_map_df = type_counts.agg(
        map_from_entries(collect_list(struct("attack_type", "count")))
    )
    remainder = col("target_records") % col("class_records")
    extra_copy = deterministic_uniform(records.columns, seed) < remainder / col(
        "class_records"
    )
    return (
        records.withColumn("_sizes", count_map_df.scalar())
        .withColumn("class_records", col("_sizes")[col("attack_type")])
        .withColumn("target_records", array_max(map_values("_sizes")))
        .withColumn(
            "copies",
            expr("target_records div class_records") + extra_copy.cast("bigint"),
        )
        .drop("_sizes")
    )


def replicate_records(records: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Replicate each record from :func:`with_oversampling_counts` ``copies`` times.

    A very rare type needs many copies of a few records. To avoid skew, those copies are split into
    chunks and repartitioned before being exploded; all other records are exploded without a shuffle.
    """
    copies = col("copies")
    chunks_df = (
        records.filter(copies > chunk_size)
        .withColumn("_done", explode(sequence(lit(0), copies - 1, lit(chunk_size))))
        .withColumn("copies", least(copies - col("_done"), lit(chunk_size)))
        .repartition(get_shuffle_partitions(records.sparkSession), "ts", "_done")
        .drop("_done")
    )
    return (
        records.filter(copies <= chunk_size)
        .unionByName(chunks_df)
        .withColumn("_copy", explode(sequence(lit(1), copies)))
        .drop("_copy", "class_records", "target_records", "copies")
    )


def split_by_source(seed: int) -> Column:
    """Return a split name based on a hash of ``source_ip``, so no source leaks across splits."""
    percent = deterministic_uniform(["source_ip"], seed) * 100
    return _split_name(percent < TRAIN_END_PERCENT, percent < VALIDATION_END_PERCENT)


def split_by_time(records: DataFrame) -> DataFrame:
    """Add a ``split_name`` by exact chronological rank; records with equal ``ts`` share a split.

    Avoids a global sort of the records. Per-second counts locate the seconds in which the train and
    validation splits end, and only the timestamps within those two seconds are ranked.
    """
    ts_micros = unix_micros("ts")
    ts_seconds = unix_seconds("ts")
    end_percents = (TRAIN_END_PERCENT, VALIDATION_END_PERCENT)
    ranked_seconds = (
        records.groupBy(ts_seconds.alias("second"))
        .count()
        .withColumn(
            "earlier", F.sum("count").over(Window.orderBy("second")) - col("count")
        )
        .withColumn("all", F.sum("count").over(Window.partitionBy()))
    )
    boundary_seconds = ranked_seconds.agg(
        array(
            *[
                _percentile_cutoff(pct, struct("second", "earlier", "all"))
                for pct in end_percents
            ]
        )
    )
    earlier_in_second = F.sum("count").over(
        Window.partitionBy("second").orderBy("at")
    ) - col("count")
    cutoffs_df = (
        records.select("ts", boundary_seconds.scalar().alias("last_seconds"))
        .select("ts", inline_outer(array_distinct("last_seconds")))
        .filter(ts_seconds == col("second"))
        .groupBy("second", "earlier", "all", ts_micros.alias("at"))
        .count()
        .withColumn("earlier", col("earlier") + earlier_in_second)
        .agg(array(*[_percentile_cutoff(pct, col("at")) for pct in end_percents]))
    )
    return (
        records.withColumn("_cuts", cutoffs_df.scalar())
        .withColumn(
            "split_name",
            _split_name(ts_micros <= col("_cuts")[0], ts_micros <= col("_cuts")[1]),
        )
        .drop("_cuts")
    )


def _percentile_cutoff(percent: int, position: Column) -> Column:
    """Return the last ``position`` preceded by fewer than ``percent`` percent of all records."""
    return F.max(when(col("earlier") * 100 < col("all") * percent, position))


def _split_name(in_train: Column, in_train_or_validation: Column) -> Column:
    train, validation, test = SPLITS
    return (
        when(in_train, train).when(in_train_or_validation, validation).otherwise(test)
    )
