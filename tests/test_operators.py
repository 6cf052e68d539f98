"""Test generic operators against brute-force results, and analyses with no SQL equivalent."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from floodgauge.operators import cleaning, features, running
from floodgauge.operators.components import connected_components
from floodgauge.operators.forecast import back_test, build_server_slots
from floodgauge.operators.percentiles import exact_percentiles, value_counts
from floodgauge.operators.ranking import with_sequence_numbers
from floodgauge.operators.running import trailing_distinct, trailing_sums
from floodgauge.plans import history
from floodgauge.plans.folder import DataFolder
from floodgauge.session import settings
from tests.builders import START, alert, at, record
from tests.compare import records, rows
from tests.metrics import task_rows


@pytest.fixture(scope="module")
def events():
    """Return (key, micros, value) tuples near the epoch, where truncation and flooring differ."""
    rng = random.Random(5)
    times = [
        step * 500_000 + offset for step in range(-20, 20) for offset in (-1, 0, 0, 1)
    ]
    return [
        (rng.choice("aaab"), rng.choice(times), rng.choice([None, *range(9)]))
        for _ in range(250)
    ]


def _create_events_df(spark, events):
    df = spark.createDataFrame(events, "key string, micros long, value long")
    return df.select("key", timestamp_micros("micros").alias("ts"), "value")


def _get_window_values(events, key, window_end, seconds):
    return [
        v
        for k, t, v in events
        if k == key and window_end - seconds * 10**6 < t <= window_end
    ]


def test_trailing_sums(spark, events):
    sums = {"count_1s": (lit(1), 1), "sum_3s": (col("value"), 3)}
    result_df = trailing_sums(_create_events_df(spark, events), "key", sums)
    expected = {
        (
            key,
            ts,
            max((t for k, t, _ in events if k == key and t < ts), default=None),
            len(_get_window_values(events, key, ts, 1)),
            sum(filter(None, _get_window_values(events, key, ts, 3))),
        )
        for key, ts, _ in events
    }
    columns = ["key", unix_micros("ts"), unix_micros("previous_ts"), *sums]
    assert rows(result_df.select(*columns)) == sorted(expected)


@pytest.mark.parametrize("busy_keys", [0, 1, 3])
def test_trailing_sums_match_for_hot_and_regular_keys(
    spark, events, monkeypatch, busy_keys
):
    monkeypatch.setattr(running, "_BUSY_INSTANTS", 0)
    monkeypatch.setattr(running, "_MAX_BUSY_KEYS", busy_keys)
    edge_cases = [
        *events,
        *events[:20],
        *[(None, *event[1:]) for event in events[:90]],
        ("", 7, None),
    ]
    sums = {"count_1s": (lit(1), 1), "sum_3s": (col("value"), 3)}
    expected = {
        (
            key,
            ts,
            sum((k, t) == (key, ts) for k, t, _ in edge_cases),
            max((t for k, t, _ in edge_cases if k == key and t < ts), default=None),
            len(_get_window_values(edge_cases, key, ts, 1)),
            sum(filter(None, _get_window_values(edge_cases, key, ts, 3))),
        )
        for key, ts, _ in edge_cases
    }
    columns = [
        "key",
        unix_micros("ts"),
        "rows_at_ts",
        unix_micros("previous_ts"),
        *sums,
    ]
    result_df = trailing_sums(_create_events_df(spark, edge_cases), "key", sums).select(
        *columns
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert trailing_sums(_create_events_df(spark, []), "key", sums).collect() == []


def _create_requests_df(spark, num_rows, source_expr):
    return spark.range(num_rows).selectExpr(
        f"{source_expr} source_ip", "timestamp_millis(id * 50) ts"
    )


def test_request_rates_avoid_per_window_shuffle_for_regular_sources(spark):
    with task_rows(spark) as rows_per_task:
        actual = features.request_rates(
            _create_requests_df(spark, 20_000, "string(id % 100)")
        ).collect()
    assert len(actual) == 20_000
    assert sum(rows_per_task) < 4 * 20_000


@pytest.mark.parametrize("source", ["'10.0.0.1'", "nullif(string(id div 99999), '0')"])
def test_request_rates_distribute_skewed_source_across_tasks(spark, source):
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, no_coalesce | {"spark.sql.shuffle.partitions": "24"}
    ), task_rows(spark) as rows_per_task:
        actual = features.request_rates(
            _create_requests_df(spark, 30_000, source)
        ).collect()
    assert sorted(row.requests_60s for row in actual) == [
        min(n + 1, 1200) for n in range(30_000)
    ]
    assert max(rows_per_task) < 30_000 / 3


def test_trailing_distinct(spark, events):
    result_df = trailing_distinct(
        _create_events_df(spark, events), "key", "value", 2, "values"
    )
    expected = {
        (k, ts, len(set(_get_window_values(events, k, ts, 2)) - {None}))
        for k, ts, _ in events
    }
    assert rows(result_df.select("key", unix_micros("ts"), "values")) == sorted(
        expected
    )


def test_trailing_distinct_scales_task_count_with_input_size(spark):
    num_rows = 800_000
    skewed_df = spark.range(num_rows).select(
        lit("a").alias("key"),
        timestamp_millis("id").alias("ts"),
        (col("id") % 20).alias("value"),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), task_rows(
        spark
    ) as rows_per_task:
        result_df = trailing_distinct(skewed_df, "key", "value", 60, "values")
        assert result_df.filter(col("values") == 20).count() == num_rows - 19
    assert 0 < max(rows_per_task) < num_rows * 0.75


def test_exact_percentiles(spark):
    rng = random.Random(7)
    groups = {
        "single": [4.0],
        "ties": [0.0, -0.0, 1.0] * 40,
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 20) for _ in range(500)],
        "narrow": [1e9 + rng.random() for _ in range(500)],
    }
    quantiles = {"p0": 0.0, "p37": 0.37, "p50": 0.5, "p100": 1.0}
    values_df = spark.createDataFrame(
        [(key, value) for key, group in groups.items() for value in [None, *group]],
        "key string, value double",
    )
    actual = rows(
        exact_percentiles(value_counts(values_df, ["key"]), ["key"], quantiles)
    )
    assert {key: percentiles for key, *percentiles in actual} == {
        key: pytest.approx(np.quantile(group, list(quantiles.values())), rel=1e-13)
        for key, group in groups.items()
    }


def test_connected_components_of_long_chain_star_and_singleton(spark):
    chain = range(1000)
    star = range(1000, 1500)
    singleton = [7777]
    edges = [*pairwise(chain), *[(leaf, star[0]) for leaf in star], (7777, 7777)]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    groups = (chain, star, singleton)
    assert rows(result_df) == [
        (node, group[0], len(group)) for group in groups for node in group
    ]


def test_sequence_numbers_are_consecutive_across_ranges_and_ties(spark, events):
    tied_events = [
        (key, micros if n % 3 else 0, n) for n, (key, micros, _) in enumerate(events)
    ]
    result_df = with_sequence_numbers(
        _create_events_df(spark, tied_events), "key", "ts", "value"
    )
    expected = []
    for key in "ab":
        series = sorted(event for event in tied_events if event[0] == key)
        for index, (_, _, value) in enumerate(series):
            expected.append(
                (key, index + 1, value, series[index - 1][1] if index else None)
            )
    assert (
        rows(result_df.select("key", "place", "value", unix_micros("previous_time")))
        == expected
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _truncate_to_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_approx_unique_sources_are_within_tolerance(spark, data_dir):
    hourly_sources = defaultdict(list)
    valid_df = cleaning.rows_with_valid_time_and_source(
        DataFolder(spark, data_dir).log()
    )
    with_dest_df = valid_df.filter("dest_ip IS NOT NULL")
    for server, ts, source in rows(with_dest_df, "dest_ip", "ts", "source_ip"):
        hourly_sources[server, _truncate_to_hour(ts)].append(source)
    actual = rows(history.approx_unique_sources(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in hourly_sources.items()
    )
    for server, hour, _, hourly_estimate, cumulative_estimate in actual:
        cumulative_sources = {
            s
            for (d, h), group in hourly_sources.items()
            if d == server and h <= hour
            for s in group
        }
        assert hourly_estimate == pytest.approx(
            len(set(hourly_sources[server, hour])), rel=0.05, abs=3
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_sources), rel=0.05, abs=3
        )


def test_approx_response_percentiles_are_within_rank_tolerance(run):
    response_times = random.Random(9).sample(range(30_000), 30_000)
    log = [record(1, response_time_ms=float(ms), dest_port=80) for ms in response_times]
    edge_case_times = (7.0, -1.0, 1e6, math.nan, None)
    log += [record(2, response_time_ms=ms, dest_port=None) for ms in edge_case_times]
    services = [{"port": 80, "service": "HTTP"}]
    http_row, unknown_row = rows(
        run(
            history.approx_response_percentiles, traffic_log=log, port_services=services
        )
    )
    assert unknown_row == (at(0), "UNKNOWN", 1, 7.0, 7.0, 7.0)
    assert http_row[1:3] == ("HTTP", 30_000)
    assert http_row[3:] == pytest.approx((15_000, 28_500, 29_700), abs=0.005 * 30_000)


def test_heavy_hitters_have_at_least_one_percent_of_hourly_traffic(spark, data_dir):
    log_df = DataFolder(spark, data_dir).log()
    valid_rows = rows(
        cleaning.rows_with_valid_time_and_source(log_df), "ts", "source_ip"
    )
    hourly_totals = Counter(_truncate_to_hour(ts) for ts, _ in valid_rows)
    counts = Counter((_truncate_to_hour(ts), source) for ts, source in valid_rows)
    expected = [
        (h, ip, hourly_totals[h], n)
        for (h, ip), n in counts.items()
        if n * 100 >= hourly_totals[h]
    ]
    assert rows(history.approx_heavy_hitters(spark, data_dir)) == sorted(expected)


def test_forecast_predicts_recurring_attack_in_held_out_hour(run):
    def is_attacked(server: int, slot: int) -> bool:
        return server < 4 and (slot + server) % 4 == 0

    log = [record(event_time="corrupt"), record(dest_ip=None)]
    for server in range(6):
        for slot in range(48):
            attack_type = "syn_flood" if is_attacked(server, slot) else None
            fields = {
                "dest_ip": str(server),
                "is_attack": bool(attack_type),
                "attack_type": attack_type,
            }
            log += [record(slot * 600, **fields)] * 10
    forecasts = records(run(history.attack_forecast, traffic_log=log))

    assert len(forecasts) == 6 * 6
    for row in forecasts:
        slot = (row["window_start"] - START).seconds // 600
        attack_expected = is_attacked(int(row["dest_ip"]), slot)
        assert 48 <= slot < 54
        assert row["attack_probability"] == pytest.approx(
            float(attack_expected), abs=0.1
        )
        assert (row["place"] == 1) == attack_expected
        assert row["back_test_skill"] > 0.5


def test_forecast_outperforms_base_rate_on_weeks_of_history(spark, sample_dir):
    daily_scores = records(history.attack_forecast_back_test(spark, sample_dir))
    assert len(daily_scores) > 14
    forecast_error, baseline_error = (
        sum(day["forecasts"] * day[name] for day in daily_scores)
        for name in ("brier_score", "base_rate_brier_score")
    )
    assert forecast_error < 0.9 * baseline_error


def test_back_test_has_no_leakage_from_evaluation_period(spark):
    labels = [False] * 3 + [True] * 3
    series = [
        ("a", at(1200 * n).isoformat(), label, "scan") for n, label in enumerate(labels)
    ]
    slots_df = spark.createDataFrame(
        series, ["dest_ip", "slot", "attacked", "attack_type"]
    )
    scores_df = back_test(
        slots_df.withColumn("slot", slots_df.slot.cast("timestamp")), 20, horizon=1
    )
    assert rows(scores_df) == [(at(3600), 2, 2, 1.0, 1.0, 0.0)]


def test_empty_slots_are_filled_as_not_attacked_until_end_of_log(run):
    attack_fields = {"is_attack": True, "attack_type": "scan"}
    log = [
        record(0, dest_ip="a", **attack_fields),
        record(1200, dest_ip="a", **attack_fields),
    ]
    log.append(record(1800, dest_ip="b"))
    log = run(lambda spark, folder: DataFolder(spark, folder).log(), traffic_log=log)
    assert rows(build_server_slots(log, min_records=1)) == [
        ("a", at(0), True, "scan"),
        ("a", at(600), False, None),
        ("a", at(1200), True, "scan"),
        ("a", at(1800), False, None),
        ("b", at(1800), False, None),
    ]


def test_back_test_distributes_server_history_across_tasks(spark, run):
    num_servers, num_hours = 400, 12
    log = [
        record(hour * 3600, dest_ip=str(n))
        for n in range(num_servers)
        for hour in (0, num_hours)
    ]
    log = run(lambda spark, folder: DataFolder(spark, folder).log(), traffic_log=log)
    with task_rows(spark) as rows_per_task:
        assert len(rows(back_test(build_server_slots(log)))) == num_hours - 1
    assert 0 < max(rows_per_task) < num_servers * num_hours


def test_attribution_groups_incidents_by_shared_sources_and_origin(run):
    def make_incident(seconds, server, attack_type, network, country=None):
        fields = {
            "dest_ip": server,
            "attack_type": attack_type,
            "country": country,
            "is_attack": True,
        }
        sources = [f"10.{network}.0.{n}" for n in range(1, 21)] + ["203.0.113.7"]
        return [
            record(seconds + n, source_ip=ip, **fields) for n, ip in enumerate(sources)
        ]

    log = [
        *make_incident(0, "a", "syn_flood", network=1),
        *make_incident(5000, "b", "http_flood", network=1),
        *make_incident(1000, "c", "udp_flood", network=2, country="XA"),
        *make_incident(1030, "d", "udp_flood", network=3, country="XA"),
        *make_incident(1030, "e", "udp_flood", network=4, country="XB"),
        *make_incident(9000, "a", "syn_flood", network=5),
        record(is_attack=True, attack_type=None),
    ]
    alerts = [alert(n, source_ip=f"10.1.0.{n}") for n in range(1, 8)]
    result_df = run(history.attack_attribution, traffic_log=log, alert_messages=alerts)

    incidents_by_actor = defaultdict(list)
    for actor, server, alerted_share in rows(
        result_df, "actor_id", "dest_ip", "alerted_share"
    ):
        incidents_by_actor[actor].append((server, alerted_share))
    assert sorted(incidents_by_actor.values()) == [
        [("a", 0.0)],
        [("a", 7 / 21), ("b", 7 / 21)],
        [("c", 0.0), ("d", 0.0)],
        [("e", 0.0)],
    ]


def test_attribution_matches_brute_force_pairwise_comparison(run):
    rng = random.Random(3)
    # Pairs of identical, small and large source sets, each separated by a much larger incident.
    source_sets = [{1, 2}, {3, 4}, {5, 6, *range(300, 318)}, set(range(1, 250))]
    source_sets += [{1, 2}, {3, 7}, {5, 6, *range(320, 338)}]
    for _ in range(40):
        sources = rng.sample(range(400, 900), rng.choice([1, 4, 9, 10, 19, 30]))
        source_sets.append({*sources, rng.choice([999, sources[0]])})
    attack_fields = {"attack_type": "syn_flood", "is_attack": True}
    log = [
        record(
            400 * n,
            source_ip=f"10.0.{ip // 256}.{ip % 256}",
            dest_ip=str(n),
            **attack_fields,
        )
        for n, sources in enumerate(source_sets)
        for ip in sources
    ]
    groups = [frozenset([n]) for n in range(len(source_sets))]
    for (m, a), (n, b) in combinations(enumerate(source_sets), 2):
        if len(a & b) >= 0.1 * max(len(a), len(b)):
            merged = groups[m] | groups[n]
            groups = [merged if group <= merged else group for group in groups]

    result_df = run(history.attack_attribution, traffic_log=log)
    servers_by_actor = defaultdict(set)
    for actor, server in rows(result_df, "actor_id", "dest_ip"):
        servers_by_actor[actor].add(int(server))
    assert set(map(frozenset, servers_by_actor.values())) == set(groups)
