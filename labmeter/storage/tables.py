"""Parquet tables with atomic appends and upserts.

Each change is written to a new directory and is committed once Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten, renamed or deleted, so readers never see partial writes and an interrupted
write leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmeter.operators.joins import null_safe_join
from labmeter.operators.ranking import latest_per_key
from labmeter.storage.files import is_write_complete, list_dir, read_text, write_text

_COMMIT_DIR_PATTERN = re.compile(r"(?P<number>\d{10})-(?P<label>.*)-[0-9a-f]{8}")
_PARTITION_DIR_PREFIX = "_part="
_INHERITED_MANIFEST = "_inherited.json"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).where(F.lit(False))


class Commit(NamedTuple):
    number: int
    label: str
    name: str


class _Table:
    """Base table of numbered, labeled commits. A write needs one listing and does not read earlier commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def last_commit(self, label: str | None = None) -> Commit | None:
        """Return the latest completed commit, optionally filtered by ``label``."""
        candidates = (
            commit
            for commit in reversed(self._attempts())
            if label in (None, commit.label)
        )
        return next(filter(self._is_complete, candidates), None)

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_DIR_PATTERN.fullmatch, list_dir(self.spark, self.path))
        )
        return [
            Commit(int(match["number"]), match["label"], match[0]) for match in matches
        ]

    def _is_complete(self, commit: Commit) -> bool:
        return is_write_complete(self.spark, f"{self.path}/{commit.name}")

    def _next_commit(self, label: str) -> Commit:
        number = 1 + max((commit.number for commit in self._attempts()), default=0)
        return Commit(number, label, f"{number:010d}-{label}-{uuid.uuid4().hex[:8]}")

    def _scan(self, subdirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{subdir}" for subdir in subdirs]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )


class AppendTable(_Table):
    """An append-only table with atomic commits."""

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return list(filter(self._is_complete, self._attempts()))

    def append(self, df: DataFrame, label: str = "rows") -> DataFrame:
        """Commit ``df`` and return the stored rows, so callers can reuse them without recomputation."""
        commit = self._next_commit(label)
        df.to(self.schema).write.parquet(f"{self.path}/{commit.name}")
        return self.read([commit])

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Idempotent :meth:`append`: if ``label`` is already committed, return that commit's rows instead."""
        existing_commit = self.last_commit(label)
        return (
            self.read([existing_commit]) if existing_commit else self.append(df, label)
        )

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or all completed commits by default."""
        return self._scan(
            commit.name for commit in (self.commits() if commits is None else commits)
        )

    def read_last(self) -> DataFrame:
        """Read only the latest commit, for tables where each commit is a full snapshot."""
        latest_commit = self.last_commit()
        return self.read([latest_commit] if latest_commit else [])


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Each commit stores only the changed rows, and reads select the latest row per key. ``part`` is a
    partition expression over the key columns and must not change for the lifetime of the table. Upserts
    and lookups access only the affected partitions, and a partition is compacted once it exceeds
    ``compact_after`` commits, so their cost is independent of other partitions and of the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column | None = None,
        compact_after: int = 20,
    ):
        super().__init__(spark, path, f"{schema}, _version bigint, _deleted boolean")
        self.keys = list(keys)
        self.compact_after = compact_after
        # Sanitize partition values so paths need no escaping. Values that collide just share a partition.
        self._part = F.regexp_replace(
            F.concat_ws("", F.lit("p"), F.lit(part)), r"[^a-z0-9.-]", "_"
        ).alias("_part")

    def upsert(
        self, df: DataFrame, delete_where: Column | None = None, label: str = "rows"
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_where`` delete their key instead."""
        self._commit(
            df,
            F.lit(False) if delete_where is None else delete_where,
            label,
            self._live(),
        )
        manifest = self._live()
        to_compact = {
            part: manifest.pop(part)
            for part in list(manifest)
            if len(manifest[part]) > self.compact_after
        }
        if to_compact:
            self._commit(self._current(to_compact), F.lit(False), "snapshot", manifest)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._current(self._live())

    def look_up(
        self, keys_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``keys_df`` on ``keys``, which must determine the partition."""
        manifest = self._live()
        parts = (
            {part for (part,) in keys_df.select(self._part).distinct().collect()}
            if manifest
            else set()
        )
        return self._current(
            {part: manifest[part] for part in parts & manifest.keys()},
            keys_df.select(*keys or self.keys),
        )

    def _current(
        self, manifest: Mapping[str, list[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(
            f"{name}/{_PARTITION_DIR_PREFIX}{part}"
            for part, names in manifest.items()
            for name in names
        )
        if keys_df is not None:
            df = null_safe_join(df, keys_df.distinct(), keys_df.columns, "semi")
        if any(len(names) > 1 for names in manifest.values()):
            df = latest_per_key(df, self.keys, "_version")
        return df.where("_deleted IS NOT TRUE").drop("_version", "_deleted")

    def _live(self) -> dict[str, list[str]]:
        """Map each partition to its active commits by adding the latest commit to its inherited manifest."""
        if not (latest_commit := self.last_commit()):
            return {}
        manifest = json.loads(
            read_text(
                self.spark, f"{self.path}/{latest_commit.name}/{_INHERITED_MANIFEST}"
            )
        )
        for name in list_dir(self.spark, f"{self.path}/{latest_commit.name}"):
            if name.startswith(_PARTITION_DIR_PREFIX):
                manifest.setdefault(
                    name.removeprefix(_PARTITION_DIR_PREFIX), []
                ).append(latest_commit.name)
        return manifest

    def _commit(
        self,
        df: DataFrame,
        is_deleted: Column,
        label: str,
        manifest: Mapping[str, list[str]],
    ) -> None:
        commit = self._next_commit(label)
        commit_dir = f"{self.path}/{commit.name}"
        write_text(
            self.spark, f"{commit_dir}/{_INHERITED_MANIFEST}", json.dumps(manifest)
        )
        versioned_df = df.withColumns(
            {"_version": F.lit(commit.number), "_deleted": is_deleted}
        ).to(self.schema)
        versioned_df.select("*", self._part).hint("rebalance", "_part").write.parquet(
            commit_dir, "append", "_part"
        )
