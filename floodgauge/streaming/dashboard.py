"""Live dashboard tables, updated incrementally from new messages on each refresh."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from floodgauge.functions.stats import total
from floodgauge.functions.times import minute_start
from floodgauge.functions.validity import is_valid_source
from floodgauge.functions.values import all_not_null
from floodgauge.operators.dashboard import zero_fill_matrix
from floodgauge.operators.ranking import top_n_rows
from floodgauge.operators.timeline import fill_missing_minutes
from floodgauge.sources.alerts import is_valid_alert
from floodgauge.sources.inputs import StreamSource
from floodgauge.sources.messages import parse_envelope
from floodgauge.sources.table import Table, read_table
from floodgauge.streaming import runner
from floodgauge.streaming.runner import DELIVERY_KEY, MicroBatch, RunOptions, RunReport

DEFAULT_RUN_OPTIONS = RunOptions(trigger_seconds=5)
RECENT_ALERTS_LIMIT = 20

_PANEL_ENTRY_SCHEMA = {
    "shown_time": "timestamp",
    "source_ip": "string",
    "alert_type": "string",
    "message_id": "bigint",
    "amount": "bigint",
}


def keep_dashboard(
    spark: SparkSession,
    stream_path: StreamSource,
    alerts_path: StreamSource,
    output_dir: str,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> RunReport:
    """Maintain the ``totals``, ``volume``, ``heat_map``, ``timeline`` and ``recent`` tables.

    The trigger interval sets the refresh rate. Empty minutes and heat map cells are not stored;
    :func:`read_panels` fills them in. Malformed alerts are skipped.
    """
    totals = Table(spark, f"{output_dir}/totals")
    sources = Table(spark, f"{output_dir}/sources", auto_compact=True)
    volume = Table(spark, f"{output_dir}/volume", keys=["minute_start"])
    heat_map = Table(spark, f"{output_dir}/heat_map", keys=["source_ip", "alert_type"])
    timeline = Table(
        spark, f"{output_dir}/timeline", auto_compact=True, hourly_by="detected_at"
    )
    recent = Table(spark, f"{output_dir}/recent")
    alert_columns = [
        "message_id",
        "detected_at",
        "ts",
        "source_ip",
        "alert_type",
        "severity",
        "confidence",
    ]
    envelopes = parse_envelope(runner.read_message_stream(spark, stream_path, options))
    events = envelopes.select(*DELIVERY_KEY, "ts", "source_ip").unionByName(
        runner.read_alert_stream(spark, alerts_path, options)
        .filter(is_valid_alert())
        .select(*alert_columns),
        allowMissingColumns=True,
    )

    def process_batch(batch: MicroBatch) -> None:
        messages = batch.rows.filter(all_not_null("received_at"))
        alerts = batch.rows.filter(all_not_null("alert_type")).select(*alert_columns)
        _upsert_counts(messages.select(minute_start()), volume, "records", batch)
        _upsert_counts(alerts, heat_map, "alerts", batch)
        timeline.append(alerts, batch.label)
        candidates = _union_with_table(alerts.filter(all_not_null("ts")), recent)
        newest_first = [desc("ts"), desc("message_id")]
        recent.replace(
            top_n_rows(candidates, newest_first, RECENT_ALERTS_LIMIT), batch.label
        )

        new_sources = messages.filter(is_valid_source()).select("source_ip").distinct()
        if sources.exists():
            new_sources = new_sources.join(
                sources.read(matching=new_sources), "source_ip", "left_anti"
            )
        # Commit totals first, so a replay never finds stored sources that have not been counted.
        totals.replace(
            _compute_updated_totals(batch.rows, new_sources, totals), batch.label
        )
        sources.append(new_sources, batch.label)

    return runner.run_deduplicated(events, process_batch, output_dir, options)


def read_panels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all dashboard data, with one row per entry of each ``panel``."""
    totals, volume, heat_map, timeline, recent = (
        read_table(spark, f"{output_dir}/{name}")
        for name in ("totals", "volume", "heat_map", "timeline", "recent")
    )
    cell_mapping = {"source_ip": "source_ip", "alert_type": "alert_type"}
    alert_mapping = {**cell_mapping, "message_id": "message_id"}
    panel_dfs = [
        *(
            _entries(name, totals, amount=name)
            for name in ("records", "alerts", "unique_sources")
        ),
        *(_entries(name, totals, shown_time=name) for name in ("oldest", "newest")),
        _entries(
            "volume",
            fill_missing_minutes(volume),
            shown_time="minute_start",
            amount="records",
        ),
        _entries(
            "heat_map", zero_fill_matrix(heat_map), **cell_mapping, amount="alerts"
        ),
        _entries("timeline", timeline, **alert_mapping, shown_time="detected_at"),
        _entries("recent", recent, **alert_mapping, shown_time="ts", amount="place"),
    ]
    return functools.reduce(DataFrame.union, panel_dfs)


def _entries(panel: str, df: DataFrame, **mapping: str) -> DataFrame:
    def column_or_null(name: str) -> Column:
        return (
            col(mapping[name])
            if name in mapping
            else lit(None).cast(_PANEL_ENTRY_SCHEMA[name])
        )

    return df.select(
        lit(panel).alias("panel"),
        *(column_or_null(name).alias(name) for name in _PANEL_ENTRY_SCHEMA),
    )


def _upsert_counts(
    df: DataFrame, table: Table, count_column: str, batch: MicroBatch
) -> None:
    counts = (
        df.filter(all_not_null(*table.keys))
        .groupBy(*table.keys)
        .agg(count("*").alias(count_column))
    )
    merged = (
        runner.union_with_stored(counts, table)
        .groupBy(*table.keys)
        .agg(F.sum(count_column).alias(count_column))
    )
    table.upsert(merged, batch.label)


def _union_with_table(df: DataFrame, table: Table) -> DataFrame:
    return df.unionByName(table.read().select(*df.columns)) if table.exists() else df


def _compute_updated_totals(
    events: DataFrame, new_sources: DataFrame, totals: Table
) -> DataFrame:
    message_ts = when(all_not_null("received_at"), col("ts"))
    batch_totals = events.agg(
        count("received_at").alias("records"),
        count("alert_type").alias("alerts"),
        F.min(message_ts).alias("oldest"),
        F.max(message_ts).alias("newest"),
    ).unionByName(
        new_sources.agg(count("*").alias("unique_sources")), allowMissingColumns=True
    )
    return _union_with_table(batch_totals, totals).agg(
        *(total(name).alias(name) for name in ("records", "alerts", "unique_sources")),
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
    )
