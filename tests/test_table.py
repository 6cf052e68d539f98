"""Commits to result tables are atomic, and idempotent per label."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from floodgauge.functions.periods import TimeRanges
from floodgauge.functions.reshape import explode_rows
from floodgauge.functions.times import to_epoch_micros, timestamp_literal
from floodgauge.jobs.tables import compact_table
from floodgauge.sources import table as table_module
from floodgauge.sources.table import Table, read_table
from tests.builders import at
from tests.compare import rows


@pytest.fixture
def frame(spark):
    return lambda *pairs: spark.range(1).select(
        explode_rows({"key": k, "value": v} for k, v in pairs)
    )


def test_append_is_idempotent_per_label(spark, frame, tmp_path):
    table = Table(spark, tmp_path)
    for label, value in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(frame(("a", value)), label)
    assert rows(table.read()) == [("a", 1), ("a", 2)]
    assert rows(table.read_commit("second")) == [("a", 2)]


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(frame(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(frame(("a", 2)).filter("raise_error('lost') IS NULL"), "retried")
    assert rows(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("value", col("value") + 1), "retried")
    assert rows(table.read()) == [("a", 2)]


def test_upsert_updates_inserts_and_deletes_across_compactions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    table = Table(spark, tmp_path, keys=["key"])
    table.upsert(frame(("a", 1), ("b", 1), ("c", 1)))
    table.upsert(frame(("a", 2), ("d", 2)), instead_of=table.read(col("key") < "c"))
    assert rows(table.read()) == [("a", 2), ("c", 1), ("d", 2)]
    table.upsert(frame(("d", 3)))
    table.upsert(frame(("b", 4)))
    assert rows(read_table(spark, tmp_path)) == [("a", 2), ("b", 4), ("c", 1), ("d", 3)]
    assert len(table.superseded()) == 2


def test_merge_skips_unchanged_hourly_partitions(spark, tmp_path, monkeypatch):
    def make_row_df(seconds: int, value: int):
        return spark.range(1).select(
            timestamp_literal(at(seconds)).alias("ts"), lit(value).alias("value")
        )

    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    table = Table(spark, tmp_path, keys=["ts"], hourly_by="ts")
    table.upsert(make_row_df(0, 0))
    for value in range(1, 7):
        table.upsert(make_row_df(3600 + value % 2, value))

    partitions = sorted(path.name for path in tmp_path.glob("commit=*/*=*"))
    assert (
        partitions.count(partitions[0]) == 1
        and len(list(tmp_path.glob("*-merge-2"))) == 1
    )
    assert rows(read_table(spark, tmp_path)) == [
        (at(0), 0),
        (at(3600), 6),
        (at(3601), 5),
    ]
    first_minute = TimeRanges.of([to_epoch_micros(at(0)) // 60_000_000])
    assert len(table.read(during=first_minute).inputFiles()) == 1


def test_time_ranges_cover_sparse_minutes_with_bounded_range_count():
    assert TimeRanges.of([7, 1, 2]).ranges == ((60, 180), (420, 480))
    minutes = [n**2 for n in range(-40, 200)]
    ranges = TimeRanges.of(minutes).ranges
    assert len(ranges) == 32
    assert all(
        any(start <= 60 * minute < end for start, end in ranges) for minute in minutes
    )


def test_compaction_preserves_rows_partitions_and_old_commits(spark, frame, tmp_path):
    table = Table(spark, tmp_path, partition_by=["key"])
    table.append(frame(("a", 1)))
    table.append(frame(("a", 1), ("b", 2)))
    rows_before = rows(table.read())
    superseded = compact_table(spark, str(tmp_path))
    assert rows(read_table(spark, tmp_path)) == rows_before
    oldest_commit, _, _ = sorted(tmp_path.glob("commit=*"))
    assert superseded == [str(oldest_commit)]
    assert len(list(tmp_path.glob("commit=*-whole-*/key=*"))) == 2


def test_reading_table_without_commits_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been committed"):
        read_table(spark, tmp_path)
