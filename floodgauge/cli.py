"""Command-line interface. Each subcommand runs a job and takes that job's parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floodgauge.jobs import (
    cleaning,
    datasets,
    detection,
    loading,
    producer,
    replay,
    reporting,
    tables,
    training,
)
from floodgauge.operators.schedule import AttackPlan
from floodgauge.plans.catalogue import QUERIES, run_query
from floodgauge.session import build_session
from floodgauge.sources.inputs import SchemaMismatchError
from floodgauge.streaming import (
    dashboard,
    layered,
    metrics,
    rates,
    scoring,
    stores,
    tracking,
)
from floodgauge.streaming.runner import RunOptions
from floodgauge.thresholds import THRESHOLD_PROFILES, Thresholds

COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "show": tables.show_table,
    "compact": tables.compact_table,
    "clean": cleaning.clean_log,
    "assess-quality": cleaning.assess_quality,
    "load-csv": loading.load_csv,
    "slice": replay.export_slice,
    "publish": producer.publish_csv,
    "replay": replay.replay_slice,
    "restart-drill": replay.restart_drill,
    "detect": detection.detect_in_log,
    "publish-alerts": detection.publish_stored_alerts,
    "attack-report": reporting.report_attack_patterns,
    "dashboard": reporting.refresh_dashboard,
    "export-dataset": datasets.export_dataset,
    "export-time-split": datasets.export_time_split,
    "export-balanced": datasets.export_balanced_sample,
    "export-oversampled": datasets.export_oversampled_attacks,
    "train-attack-model": training.train_attack_model,
    "train-anomaly-model": training.train_anomaly_model,
    "train-type-model": training.train_type_model,
    "train-record-model": training.train_record_model,
    "compare-with-rules": training.compare_with_rules,
    "live-detect": detection.detect_in_stream,
    "live-all-layers": detection.publish_all_layers,
    "live-dashboard": dashboard.keep_dashboard,
    "live-layers": layered.detect_in_arriving_files,
    "live-ingest": stores.ingest_messages,
    "live-dedup": stores.deduplicate_records,
    "live-alert-history": stores.keep_alert_history,
    "live-metrics": metrics.keep_minute_metrics,
    "live-lateness": metrics.track_late_messages,
    "live-mix": metrics.keep_baseline_mix,
    "live-server-hours": metrics.keep_server_hours,
    "live-rates": rates.keep_sliding_rates,
    "live-baseline": rates.keep_baseline,
    "live-sessions": tracking.track_sessions,
    "live-new-sources": tracking.track_new_sources,
    "live-reputation": tracking.track_reputation,
    "live-profiles": tracking.update_profiles,
    "live-scores": scoring.score_messages,
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return exit code 1 on invalid input."""
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args.pop("command")]
    if "thresholds" in args:
        args["thresholds"] = THRESHOLD_PROFILES[args["thresholds"]]
    if "options" in inspect.signature(job).parameters:
        option_names = [field.name for field in dataclasses.fields(RunOptions)]
        args["options"] = RunOptions(**{name: args.pop(name) for name in option_names})

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("floodgauge").setLevel(logging.INFO)
    try:
        _print_result(job(SparkSession.getActiveSession() or build_session(), **args))
    except (FileNotFoundError, FileExistsError, SchemaMismatchError) as exc:
        print(f"floodgauge: {exc}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        "floodgauge", description="Network attack analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        help_text = _get_help_text(job)
        subparser = subparsers.add_parser(
            name,
            help=help_text.split("\n")[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
    return parser


def _get_help_text(obj: Callable) -> str:
    return inspect.getdoc(obj).replace("``", "'")


def _add_parameters(
    parser: argparse.ArgumentParser, func: Callable, defaults: object = None
) -> None:
    hints = typing.get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        param_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        flag, default = f"--{name.replace('_', '-')}", getattr(
            defaults, name, parameter.default
        )
        converter = datetime.fromisoformat if param_type is datetime else param_type
        if param_type is SparkSession:
            continue
        if param_type is RunOptions:
            _add_parameters(
                parser.add_argument_group("streaming", _get_help_text(param_type)),
                param_type,
                default,
            )
        elif hints[name] == AttackPlan:
            parser.add_argument(
                flag,
                type=_parse_daily_plan,
                default=default,
                help=f"default: {default}",
            )
        elif param_type is Thresholds:
            profile = next(
                key
                for key, thresholds in THRESHOLD_PROFILES.items()
                if thresholds == default
            )
            parser.add_argument(
                flag,
                choices=THRESHOLD_PROFILES,
                default=profile,
                help=f"default: {profile}",
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif name == "query":
            parser.add_argument(
                name, choices=QUERIES, metavar=name, help=", ".join(QUERIES)
            )
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, type=converter)
        else:
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )


def _parse_daily_plan(text: str) -> AttackPlan:
    windows = [
        window.replace("-", ":", 1).split(":") for window in text.split(",") if window
    ]
    return [(int(start), int(end), attack_type) for start, end, attack_type in windows]


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, list):
        for item in result:
            _print_result(item)
    elif dataclasses.is_dataclass(result):
        print(json.dumps(dataclasses.asdict(result)))
    else:
        print(result)
