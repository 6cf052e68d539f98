"""Test physical plan properties that affect performance at scale but not query results."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from floodgauge.jobs.loading import load_csv
from floodgauge.operators.quality import build_quality_report
from floodgauge.operators.traffic import filter_time_range
from floodgauge.plans import detection
from floodgauge.plans.catalogue import QUERIES
from floodgauge.session import settings, work_folder
from floodgauge.sources.inputs import read_log
from tests.builders import START, at, csv_line, record, write_csv


def _get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["known_attack_alerts", "attack_window_performance", "source_alert_matrix"]
)
def test_range_and_grid_queries_use_equi_joins(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", _get_executed_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "anomalous_traffic",
        "approx_heavy_hitters",
        "attack_window_performance",
        "detection_quality",
        "feature_port_rarity",
        "feature_request_rates",
        "numeric_outliers",
        "stats_by_attack_type",
        "top_attackers_by_type",
    ],
)
def test_plan_branches_reuse_single_log_scan(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = _get_executed_plan(QUERIES[name](spark, awkward_dir)).split(
            "== Initial Plan =="
        )[0]
    assert len(re.findall(r"FileScan.*traffic_log", plan)) == 1


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = _get_executed_plan(detection.syn_ratio_alerts(spark, awkward_dir))
    assert "EqualTo(protocol,TCP)" in plan
    assert (
        "struct<event_time:string,source_ip:string,protocol:string,flags:string>"
        in plan
    )


def test_time_range_filter_is_pushed_down_and_prunes_partitions(
    spark, awkward_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    lines = [csv_line(record(n)) for n in (-1, 900, 3600)]
    load_csv(spark, write_csv(tmp_path / "csv" / "a.csv", lines), store_dir)
    log_df = read_log(spark, f"{awkward_dir}/traffic_log.parquet")
    stored_df = filter_time_range(
        read_log(spark, store_dir, needed=(START, at(900))), START, 15
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        log_plan = _get_executed_plan(filter_time_range(log_df, START, 15))
        store_plan = _get_executed_plan(stored_df)
    for separator in "T ":
        assert (
            f"GreaterThanOrEqual(event_time,2025-08-12{separator}21:00:00)" in log_plan
        )
    assert re.search(r"PartitionFilters: \[[^]]*event_hour", store_plan)
    assert "LessThanOrEqual(ts,2025-08-12" in store_plan
    assert stored_df.count() == 1


def test_quality_report_scans_once_without_shuffling_raw_records(spark, awkward_dir):
    report_df = build_quality_report(
        read_log(spark, f"{awkward_dir}/traffic_log.parquet")
    )
    plan = _get_executed_plan(report_df).split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and not re.search("Exchange.*dest_ip", plan)


def test_playback_window_is_partitioned_by_day(spark, awkward_dir):
    plan = _get_executed_plan(QUERIES["dashboard_playback"](spark, awkward_dir))
    assert (
        "windowspecdefinition(day" in plan and "windowspecdefinition(step" not in plan
    )


def test_scratch_dirs_use_configured_checkpoint_dir():
    def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
        spark = Mock(
            **{"conf.get.return_value": checkpoint_dir, "sparkContext.master": master}
        )
        spark.sparkContext.getCheckpointDir.return_value = None
        return spark

    assert work_folder(mock_session("yarn", "hdfs:///shared/"), "job").startswith(
        "hdfs:///shared/flood"
    )
    assert Path(work_folder(mock_session("local[2]", None), "job")).parents[1].is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(mock_session("yarn", None), "job")


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(QUERIES)
