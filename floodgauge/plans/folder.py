"""Data directory layout: each input is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge import schemas
from floodgauge.sources.alerts import parse_valid_alerts
from floodgauge.sources.inputs import read_input, read_log, read_profiles, read_schedule
from floodgauge.sources.messages import deduplicate_messages


class DataFolder:
    """Paths and readers for the input datasets under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log_path = f"{root}/traffic_log.parquet"
        self.archive_path = f"{root}/traffic_archive.parquet"
        self.csv_lines_path = f"{root}/traffic_csv_lines.parquet"
        self.messages_path = f"{root}/traffic_messages.parquet"
        self.alerts_path = f"{root}/alert_messages.parquet"
        self.profiles_path = f"{root}/source_profiles.parquet"
        self.schedule_path = f"{root}/attack_schedule.parquet"
        self.services_path = f"{root}/port_services.parquet"

    def log(self) -> DataFrame:
        """Read the raw traffic log."""
        return read_log(self.spark, self.log_path)

    def archive(self) -> DataFrame:
        """Read the labelled traffic sample from the weeks preceding the log."""
        return read_input(self.spark, self.archive_path, schemas.TRAFFIC_ARCHIVE)

    def csv_lines(self) -> DataFrame:
        """Read the sensors' CSV data, one row per line."""
        return read_input(self.spark, self.csv_lines_path, schemas.CSV_LINES)

    def deliveries(self) -> DataFrame:
        """Read the raw traffic messages, including duplicate deliveries."""
        return read_input(self.spark, self.messages_path, schemas.TRAFFIC_MESSAGES)

    def messages(self) -> DataFrame:
        """Read the deduplicated traffic messages with typed envelope fields."""
        return deduplicate_messages(self.deliveries())

    def alerts(self) -> DataFrame:
        """Read the valid alerts, parsed and deduplicated."""
        return parse_valid_alerts(
            read_input(self.spark, self.alerts_path, schemas.ALERT_MESSAGES)
        )

    def profiles(self) -> DataFrame:
        """Read the stored statistics for known sources."""
        return read_profiles(self.spark, self.profiles_path)

    def schedule(self) -> DataFrame:
        """Read the scheduled attack windows."""
        return read_schedule(self.spark, self.schedule_path)

    def services(self) -> DataFrame:
        """Read the lookup table of service names for well-known ports."""
        return read_input(self.spark, self.services_path, schemas.PORT_SERVICES)
