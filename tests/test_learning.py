"""Test training datasets against brute-force results, and model accuracy on held-out sources."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from floodgauge.functions.times import timestamp_literal
from floodgauge.jobs import DEFAULT_SEED, datasets, training
from floodgauge.ml import forests
from floodgauge.ml.anomaly import AnomalyModel
from floodgauge.ml.clusters import BEHAVIOUR_FEATURES
from floodgauge.ml.examples import is_held_out, build_minute_examples
from floodgauge.operators import cleaning, sampling
from floodgauge.operators.features import DATASET_FEATURES
from floodgauge.plans import learning, sql
from floodgauge.plans.folder import DataFolder
from floodgauge.schemas import CLEAN_RECORD
from floodgauge.sources.table import read_table
from floodgauge.streaming import scoring
from tests.builders import at, record, write_table
from tests.compare import assert_same_rows, records, rows, run_sql


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture(scope="module")
def labelled(awkward_dir):
    clean_rows = records(run_sql(sql.load_statements()["traffic_clean"], awkward_dir))
    return [row for row in clean_rows if row["is_attack"] is not None]


def _compute_auc(scored_rows, column):
    attack_scores, normal_scores = (
        np.array([row[column] for row in scored_rows if row["attack_label"] is label])
        for label in (True, False)
    )
    return (np.sign(attack_scores[:, None] - normal_scores).mean() + 1) / 2


def _compute_flag_rate(scored_rows, column, label):
    return statistics.mean(
        row[column] for row in scored_rows if row["attack_label"] is label
    )


def _to_record_tuple(row):
    return tuple(row[name] for name in CLEAN_RECORD)


def test_dataset_features_and_weights(spark, awkward, labelled, tmp_path):
    minute_groups = defaultdict(list)
    for row in labelled:
        minute_groups[
            row["source_ip"], row["ts"].replace(second=0, microsecond=0)
        ].append(row)

    sizes_df = datasets.export_dataset(spark, awkward.log_path, str(tmp_path))

    dataset = records(read_table(spark, tmp_path / "dataset"))
    label_counts = Counter(row["attack_label"] for row in dataset)
    assert (
        len(dataset) == len(minute_groups) == sum(n for (n,) in rows(sizes_df, "rows"))
    )
    assert len(list(tmp_path.glob("dataset/*/split_name=*"))) == 3
    for row in dataset:
        source, minute = row.pop("source_ip"), row.pop("minute_start")
        group = minute_groups[source, minute]
        port_counts = Counter(
            r["dest_port"] for r in group if r["dest_port"] is not None
        )
        port_shares = [count / port_counts.total() for count in port_counts.values()]
        packet_sizes = [r["packet_size"] for r in group if r["packet_size"] is not None]
        expected = {
            "attack_label": statistics.mean(r["is_attack"] for r in group) > 0.5,
            "requests": len(group),
            "rate_change": len(group)
            - len(minute_groups.get((source, minute - timedelta(0, 60)), [])),
            "is_new_source": minute == min(m for s, m in minute_groups if s == source),
            "distinct_ports": len(port_counts),
            "port_entropy": -sum(p * math.log2(p) for p in port_shares),
            "size_mean": statistics.mean(packet_sizes) if packet_sizes else None,
            "size_std": (
                statistics.stdev(packet_sizes) if len(packet_sizes) > 1 else None
            ),
            "udp_share": statistics.mean(r["protocol"] == "UDP" for r in group),
            "syn_share": statistics.mean(r["flags"] == "SYN" for r in group),
            "class_weight": len(dataset) / (2 * label_counts[row["attack_label"]]),
            "split_name": row["split_name"],
        }
        assert row == pytest.approx(expected)


def test_sources_are_split_70_15_15_by_ip_and_seed(spark):
    sources_df = spark.range(6000).selectExpr(
        "concat('10.0.0.', id % 3000) AS source_ip"
    )
    split_df = sources_df.select(
        "source_ip", *[sampling.split_by_source(seed) for seed in (1, 2)]
    )
    assignments = set(rows(split_df.toDF("source_ip", "one", "other")))
    assert len(assignments) == 3000
    shares = {
        name: count / 3000
        for name, count in Counter(row[1] for row in assignments).items()
    }
    assert shares == pytest.approx(
        {"train": 0.7, "validation": 0.15, "test": 0.15}, abs=0.03
    )
    assert any(
        seed1_split != seed2_split for _, seed1_split, seed2_split in assignments
    )


@pytest.mark.parametrize(
    "seconds", [range(20), [0] * 9, [n / 100 for n in range(20)], [1, 2] * 7]
)
def test_time_split_uses_exact_rank_boundaries(run, seconds):
    log = [record(second, source_port=port) for port, second in enumerate(seconds)]
    expected = []
    for second in seconds:
        scaled_rank = 100 * sum(other < second for other in seconds)
        split_index = (scaled_rank >= 70 * len(log)) + (scaled_rank >= 85 * len(log))
        expected.append((at(second), sampling.SPLITS[split_index]))
    result_df = run(
        learning.split_by_time, traffic_log=[*log, log[0], record(is_attack=None)]
    )
    assert rows(result_df, "ts", "split_name") == sorted(expected)


def test_balanced_sample(spark, awkward, labelled, tmp_path):
    sizes_df = datasets.export_balanced_sample(spark, awkward.log_path, str(tmp_path))

    sampled_df = read_table(spark, tmp_path / "dataset")
    before = Counter(row["is_attack"] for row in labelled)
    after = Counter(row["is_attack"] for row in records(sampled_df))
    assert after[False] == before[False] < before[True]
    assert after[True] == pytest.approx(before[False], abs=5 * math.sqrt(before[False]))
    assert Counter(rows(sampled_df)) <= Counter(map(_to_record_tuple, labelled))
    assert rows(sizes_df.filter("is_attack"), "stage", "rows") == [
        ("after", after[True]),
        ("before", before[True]),
    ]
    repartitioned_df = cleaning.labelled_records(awkward.log()).repartition(5, "ttl")
    assert_same_rows(sampling.undersample(repartitioned_df, DEFAULT_SEED), sampled_df)


def test_balanced_sample_is_empty_when_class_is_missing(run):
    assert rows(run(learning.balanced_sample, traffic_log=[record(0), record(1)])) == []


def test_oversampling_balances_attack_types(spark, tmp_path):
    type_counts = {"common": 2500, "rarer": 700, "lone": 1, " ": 5}
    log = [
        record(n, is_attack=True, attack_type=t)
        for t in type_counts
        for n in range(type_counts[t])
    ]
    path = write_table(
        tmp_path / "log.parquet", "traffic_log", [*log, record(attack_type="lone")]
    )

    sizes = dict(rows(datasets.export_oversampled_attacks(spark, path, str(tmp_path))))

    assert sizes == {
        "common": 2500,
        "lone": 2500,
        "rarer": pytest.approx(2500, abs=3 * 700**0.5),
    }
    copies = records(read_table(spark, tmp_path / "copies"))
    assert {(r["class_records"], r["target_records"], r["copies"]) for r in copies} == {
        (2500, 2500, 1),
        (700, 2500, 3),
        (700, 2500, 4),
        (1, 2500, 2500),
    }
    written_counts = Counter(rows(read_table(spark, tmp_path / "dataset")))
    assert written_counts == {_to_record_tuple(row): row["copies"] for row in copies}


@pytest.fixture(scope="module")
def attack_model_dir(spark, sample, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("attack-model"))
    training.train_attack_model(spark, sample.log_path, output_dir)
    return output_dir


def test_attack_model_is_accurate_and_reports_matching_metrics(spark, attack_model_dir):
    scored_rows = records(read_table(spark, f"{attack_model_dir}/scores"))
    (metrics,) = records(read_table(spark, f"{attack_model_dir}/metrics"))
    recall = _compute_flag_rate(scored_rows, "predicted", True)
    assert all(int(row["source_ip"].split(".")[3]) % 5 == 0 for row in scored_rows)
    assert _compute_auc(scored_rows, "score") >= 0.9
    assert (
        recall + 1 - _compute_flag_rate(scored_rows, "predicted", False)
    ) / 2 >= 0.85
    assert metrics["roc_auc"] == pytest.approx(
        _compute_auc(scored_rows, "score"), abs=1e-3
    )
    f1 = statistics.harmonic_mean([recall, metrics["precision_rate"]])
    assert metrics["f1"] == pytest.approx(f1)


def test_scores_are_reproducible_after_reload_and_retraining(
    spark, sample, sample_dir, attack_model_dir
):
    scores_df = read_table(spark, f"{attack_model_dir}/scores")
    held_out_df = build_minute_examples(sample.log()).filter(is_held_out())
    rescored_df = forests.score_attacks(
        PipelineModel.load(f"{attack_model_dir}/model"), held_out_df
    )
    assert_same_rows(rescored_df.select(*scores_df.columns), scores_df)
    assert_same_rows(learning.attack_classifier(spark, sample_dir), scores_df)


def test_compare_with_rules_matches_brute_force(
    spark, sample, sample_dir, attack_model_dir
):
    alerts = rows(run_sql(sql.load_statements()["batch_detect_alerts"], sample_dir))
    scored_rows = rows(read_table(spark, f"{attack_model_dir}/scores"))
    attack_keys = {row[:2] for row in scored_rows if row[2]}
    normal_keys = {row[:2] for row in scored_rows} - attack_keys
    flagged_by_rules = {row[:2] for row in alerts if not row[2].startswith("KNOWN_")}
    flagged_by_model = {row[:2] for row in scored_rows if row[4]}
    flagged = {
        "both": flagged_by_rules & flagged_by_model,
        "either": flagged_by_rules | flagged_by_model,
        "model": flagged_by_model,
        "rules": flagged_by_rules,
    }
    actual = rows(training.compare_with_rules(spark, sample.log_path, attack_model_dir))
    assert [row[:5] for row in actual] == [
        (
            name,
            len(attack_keys),
            len(normal_keys),
            len(keys & attack_keys),
            len(keys & normal_keys),
        )
        for name, keys in flagged.items()
    ]


def test_anomaly_model_detects_unseen_attacks(spark, sample, tmp_path):
    training.train_anomaly_model(spark, sample.log_path, str(tmp_path))

    scored_rows = records(read_table(spark, tmp_path / "scores"))
    assert _compute_auc(scored_rows, "anomaly_score") >= 0.8
    assert _compute_flag_rate(scored_rows, "is_anomaly", False) <= 0.15
    train_df = build_minute_examples(sample.log()).filter(~is_held_out())
    train_scores = records(
        AnomalyModel.load(spark, str(tmp_path / "model")).score(train_df)
    )
    assert _compute_flag_rate(train_scores, "is_anomaly", False) == pytest.approx(
        0.05, abs=0.005
    )


def test_type_model_classifies_most_attacks_correctly(spark, sample, tmp_path):
    report = records(training.train_type_model(spark, sample.log_path, str(tmp_path)))

    predictions = rows(
        read_table(spark, tmp_path / "scores"), "attack_type", "predicted_type"
    )
    accuracy = statistics.mean(actual == predicted for actual, predicted in predictions)
    assert (
        len(predictions)
        == cleaning.typed_attack_records(sample.log()).filter(is_held_out()).count()
    )
    assert accuracy >= 0.85
    for row in report:
        true_positives = predictions.count((row["attack_type"],) * 2)
        support = sum(actual == row["attack_type"] for actual, _ in predictions)
        assert row["recall_rate"] == true_positives / support
        assert row["accuracy"] == pytest.approx(accuracy)


def test_streaming_scores_are_accurate_and_match_batch_across_runs(
    spark, sample, tmp_path
):
    model_path = training.train_record_model(spark, sample.log_path, str(tmp_path))
    # The second run receives all messages, including those already scored by the first.
    for arrival_filter in (col("received_at") < timestamp_literal(at(3600)), lit(True)):
        sample.deliveries().filter(arrival_filter).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        scoring.score_messages(spark, str(tmp_path / "in"), model_path, str(tmp_path))

    scores_df = read_table(spark, tmp_path / "scores")
    assert _compute_auc(records(scores_df), "score") >= 0.85
    batch_df = scoring.with_scores(sample.deliveries(), PipelineModel.load(model_path))
    assert_same_rows(scores_df, batch_df.select(*scores_df.columns).distinct())


@pytest.mark.parametrize(
    "query", ["attack_classifier", "anomaly_model_scores", "stream_model_scoring"]
)
def test_models_return_finite_scores_on_edge_case_rows(spark, awkward_dir, query):
    scores = [row[-2] for row in rows(getattr(learning, query)(spark, awkward_dir))]
    assert scores and all(map(math.isfinite, scores))


def test_only_predictive_feature_gets_all_importance(run):
    log = [
        record(
            source_ip=f"10.0.0.{n}",
            protocol=protocol,
            is_attack=n % 2 == 0,
            packet_size=None,
        )
        for n, protocol in enumerate(["UDP", "TCP"] * 20)
    ]
    ranking_df = run(learning.feature_importance, traffic_log=log)
    first, *others = rows(ranking_df, "place", "feature_name", "importance")
    assert first == (1, "udp_share", 1.0)
    names = sorted(set(DATASET_FEATURES) - {"udp_share"})
    assert others == [(rank, name, 0.0) for rank, name in enumerate(names, 2)]


def test_clusters_are_compact_and_distances_match_nearest_centroid(spark, sample_dir):
    clustered = records(learning.source_behavior_clusters(spark, sample_dir))
    points = np.array([[row[name] for name in BEHAVIOUR_FEATURES] for row in clustered])
    ids, distances = (
        np.array([row[name] for row in clustered])
        for name in ("cluster_id", "distance")
    )
    centroid_distances = {
        n: np.linalg.norm(points - points[ids == n].mean(axis=0), axis=1)
        for n in set(ids)
    }

    assert set(ids) <= set(range(6))
    assert distances == pytest.approx(
        np.min(list(centroid_distances.values()), axis=0), abs=0.02
    )
    assert (distances**2).sum() <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()


def test_sources_with_identical_features_form_one_cluster(run):
    log = [record(source_ip=f"10.0.0.{n}") for n in range(9)]
    result_df = run(learning.source_behavior_clusters, traffic_log=log)
    assert rows(result_df, "cluster_id", "distance") == [(0, 0.0)] * 9
