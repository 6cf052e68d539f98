"""Result tables stored as plain Parquet directories and updated through atomic commits.

Each write goes to a hidden staging directory, which is renamed to ``commit=...`` once complete.
Batch and streaming readers never see a partial write, a failed job leaves the table unchanged, and
no files are overwritten or deleted. A commit may have a label, and each label is committed at most
once, which makes micro-batch replays idempotent. A table supports only one writer at a time.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, row_number, struct, when
from pyspark.sql.types import StructType

from floodgauge.functions.periods import TimeRanges, period_index
from floodgauge.functions.times import HOUR
from floodgauge.session import settings, set_utc_timezone
from floodgauge.sources.files import HadoopFileSystem

# Number of commit partitions in one generation that triggers compaction into the next. Each row is
# therefore rewritten a logarithmic number of times, and only while its hour still receives writes.
COMPACT_AFTER = 16

_COMMIT_NAME_PATTERN = re.compile(
    r"commit=(?P<number>\d+)-(?P<kind>whole|part|merge)-(?P<label>\w+)"
)
_METADATA_FILE = "_table.json"
_TOMBSTONE_COLUMN = "_deleted"
_HOUR_COLUMN = "epoch_hour"


class _Commit(NamedTuple):
    """A commit directory and the fields parsed from its name.

    A ``merge`` commit is labelled with its generation and supersedes lower-generation partitions
    for the hours it covers.
    """

    path: str
    number: int
    kind: str
    label: str

    @classmethod
    def at(cls, path: str) -> _Commit:
        match = _COMMIT_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
        if not match:
            raise ValueError(
                f"not a commit folder; labels are letters, digits and '_': {path}"
            )
        return cls(path, int(match["number"]), match["kind"], match["label"])


class _CommitPartition(NamedTuple):
    """One hourly partition of a commit, or the entire commit if the table is not hourly."""

    commit: _Commit
    path: str
    generation: int


@dataclass
class _CommitLog:
    """All commits, and the active commit partitions for each hour."""

    commits: list[_Commit] = field(default_factory=list)
    labels: dict[str, _Commit] = field(default_factory=dict)
    pieces: dict[int | None, list[_CommitPartition]] = field(default_factory=dict)

    def add(self, commit: _Commit, hour_paths: dict[int, str] | None) -> None:
        """Register the next commit, along with its partition paths if the table is hourly."""
        self.commits.append(commit)
        if commit.kind != "merge":
            self.labels[commit.label] = commit
        if commit.kind == "whole":
            self.pieces.clear()
        for hour, path in (
            {None: commit.path} if hour_paths is None else hour_paths
        ).items():
            partitions, generation = self.pieces.setdefault(hour, []), 0
            if commit.kind == "merge":
                generation = int(commit.label)
                partitions[:] = [
                    part for part in partitions if part.generation >= generation
                ]
            partitions.append(_CommitPartition(commit, path, generation))


class Table:
    """A snapshot of the table at ``path``, taken on first use, plus this instance's own commits.

    With ``keys``, the table holds one row per key and supports upserts. Small commits are compacted
    periodically for keyed tables and when ``auto_compact`` is set, which suits tables that a job
    reads repeatedly. ``hourly_by`` partitions the table by hour, so reads and compactions touch
    only the relevant hours. It must name a non-null timestamp column that is among any ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        auto_compact: bool = False,
        hourly_by: str | None = None,
    ):
        set_utc_timezone(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.auto_compact = auto_compact or bool(keys)
        self.hourly_by = hourly_by
        self._files = HadoopFileSystem(spark, self.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table with the keys and partitioning of its latest commit."""
        metadata = cls(spark, path)._description()
        del metadata["schema"]
        return cls(spark, path, **metadata)

    def exists(self) -> bool:
        """Whether anything has been committed."""
        return bool(self._history.commits)

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return label in self._history.labels

    def holds_any(self, during: TimeRanges) -> bool:
        """Return whether any hourly partition overlaps the time ranges, without scanning data."""
        return bool(self._pieces(during))

    def append(self, df: DataFrame, label: str | None = None) -> str:
        """Append rows and return the commit label."""
        return self._commit(df, "part", label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._commit(df, "whole", label)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Insert or update rows by key without rewriting the rest of the table.

        ``instead_of`` holds the stored rows that ``df`` replaces. Unchanged rows are not rewritten,
        and rows whose keys are missing from ``df`` are deleted in the same commit.
        """
        if not self.keys:
            raise ValueError(f"a table needs keys to take upserts: {self.path}")
        if instead_of is not None:
            values = struct(*df.drop(*self.keys).columns)
            df = (
                df.select(*self.keys, values.alias("new"))
                .join(
                    instead_of.select(*self.keys, values.alias("old")),
                    self.keys,
                    "full",
                )
                .filter(~col("new").eqNullSafe(col("old")))
                .select(
                    *self.keys,
                    "new.*",
                    when(isnull("new"), True).alias(_TOMBSTONE_COLUMN),
                )
                .select(*df.columns, _TOMBSTONE_COLUMN)
            )
        self._commit(df, "part", label)

    def compact(self) -> None:
        """Rewrite the current contents as a single commit."""
        self.replace(self.read())

    def read(
        self,
        where: Column | None = None,
        matching: DataFrame | None = None,
        during: TimeRanges | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``where`` and semi-joined to ``matching``.

        ``during`` filters an hourly table by its timestamp. All three filters are applied before
        deduplicating by key. On a keyed table they must therefore never accept an older version of
        a row while rejecting a newer one. Any condition on the key columns is safe.
        """
        partitions = self._pieces(during)
        df = self._scan([part.path for part in partitions])
        if during is not None:
            df = df.filter(during.holds(self.hourly_by))
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        return (
            self._newest(df, partitions)
            .filter(isnull(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self._scan([self._history.labels[label].path]).drop(
            _TOMBSTONE_COLUMN, "commit"
        )

    def superseded(self) -> list[str]:
        """List commit directories that new reads no longer need, for a retention policy to delete.

        The latest append or upsert is never included, since a replay may look up its label.
        """
        commits = self._history.commits
        retained = {part.commit for part in self._pieces()}
        retained |= {
            *{
                commit.kind: commit for commit in commits if commit.kind != "merge"
            }.values()
        }
        return [commit.path for commit in commits if commit not in retained]

    def unfinished(self) -> list[str]:
        """List the names of commit directories that have no ``_SUCCESS`` marker."""
        names = {
            path.rpartition("/")[2]
            for path in self._files.matching(f"{self.path}/commit=*")
        }
        markers = self._files.matching(f"{self.path}/commit=*/_SUCCESS")
        return sorted(names - {path.split("/")[-2] for path in markers})

    def _pieces(self, during: TimeRanges | None = None) -> list[_CommitPartition]:
        return [
            part
            for hour, partitions in self._history.pieces.items()
            if during is None or hour is None or during.touches_hour(hour)
            for part in partitions
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._description()["schema"])
        schema = schema.add(_TOMBSTONE_COLUMN, "boolean").add("commit", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*paths or [self._history.commits[-1].path]).select(
            *schema.names
        )
        return df if paths else df.limit(0)

    def _newest(self, df: DataFrame, partitions: list[_CommitPartition]) -> DataFrame:
        if len({part.commit for part in partitions}) > 1 and (
            keys := self._description()["keys"]
        ):
            newest_first = Window.partitionBy(*keys).orderBy(desc("commit"))
            df = df.withColumn("_age", row_number().over(newest_first)).filter(
                "_age = 1"
            )
        return df.drop("commit", "_age")

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return json.loads(
            self._files.read_text(f"{self._history.commits[-1].path}/{_METADATA_FILE}")
        )

    def _hour_folders(self, commit_glob: str) -> dict[str, dict[int, str]]:
        """Map each matching commit that has hourly partitions to its partition paths by hour."""
        hour_paths: dict[str, dict[int, str]] = {}
        for partition_path in self._files.matching(f"{commit_glob}/{_HOUR_COLUMN}=*"):
            *_, commit_dir, hour_dir = partition_path.split("/")
            commit_path = f"{self.path}/{commit_dir}"
            hour_paths.setdefault(commit_path, {})[
                int(hour_dir.partition("=")[2])
            ] = f"{commit_path}/{hour_dir}"
        return hour_paths

    @cached_property
    def _history(self) -> _CommitLog:
        commit_log = _CommitLog()
        markers = self._files.matching(f"{self.path}/commit=*/_SUCCESS")
        hour_paths = self._hour_folders(f"{self.path}/commit=*") if markers else {}
        for marker in markers:
            commit = _Commit.at(f"{self.path}/{marker.split('/')[-2]}")
            commit_log.add(
                commit,
                (
                    hour_paths.get(commit.path, {})
                    if hour_paths or self.hourly_by
                    else None
                ),
            )
        return commit_log

    @cached_property
    def _numbers(self) -> Iterator[int]:
        """Commit numbers above all existing ones, complete or not, so failed writes never resume."""
        commit_paths = self._files.matching(f"{self.path}/commit=*")
        return itertools.count(
            _Commit.at(commit_paths[-1]).number + 1 if commit_paths else 0
        )

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> str:
        label = label or uuid.uuid4().hex[:12]
        if not self.has(label):
            if self.auto_compact and kind == "part":
                self._merge_full_generations()
            self._write(df, kind, label)
        return label

    def _merge_full_generations(self) -> None:
        for generation in itertools.count(1):
            candidates = (
                [part for part in partitions if part.generation < generation]
                for partitions in self._history.pieces.values()
            )
            to_compact = [
                part
                for group in candidates
                if len(group) >= COMPACT_AFTER
                for part in group
            ]
            if not to_compact:
                return
            df = self._newest(
                self._scan([part.path for part in to_compact]), to_compact
            )
            self._write(df, "merge", str(generation))

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        commit = _Commit.at(
            f"{self.path}/commit={next(self._numbers):010d}-{kind}-{label}"
        )
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex[:12]}"
        metadata = {
            "schema": df.drop(_TOMBSTONE_COLUMN).schema.jsonValue(),
            "keys": self.keys,
            "partition_by": self.partition_by,
            "hourly_by": self.hourly_by,
        }
        partition_columns = self.partition_by
        if self.hourly_by:
            partition_columns = [_HOUR_COLUMN, *partition_columns]
            df = df.withColumn(_HOUR_COLUMN, period_index(HOUR, self.hourly_by))
        if self.hourly_by or kind == "merge":
            df = df.hint("rebalance", *partition_columns)
        # Spark's default timestamp encoding has no statistics, so time filters could not skip data.
        timestamp_conf = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        with settings(df.sparkSession, timestamp_conf):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy(*partition_columns).parquet(staging_path)
        self._files.create_text(
            f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        commit_log = self._history
        # An interrupted rename may still have succeeded, so invalidate the cached commit log first.
        del self._history
        self._files.rename(staging_path, commit.path)
        hour_paths = (
            self._hour_folders(commit.path).get(commit.path, {})
            if self.hourly_by
            else None
        )
        commit_log.add(commit, hour_paths)
        self._history = commit_log


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at ``path``, regardless of which job writes it."""
    return Table(spark, path).read()


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the rows read back from it."""
    table = Table(df.sparkSession, path, partition_by=partition_by)
    table.replace(df)
    return table.read()
