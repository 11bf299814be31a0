"""Insert-only and versioned Parquet tables, both safe to interrupt at any point.

Neither overwrites or deletes a data file. Each table expects one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from leadflow.operators.lookups import build_key_filter
from leadflow.session import materialize
from leadflow.sources import files


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The table's column names, in order."""
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class InsertOnlyTable(_Table):
    """A plain partitioned Parquet directory whose rows are immutable once written.

    Partition values must be dates or simple strings derived from the row itself, such as its arrival
    date. A load then only needs to scan the partitions it touches, and rerunning an interrupted
    load inserts only the missing rows.
    """

    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._read_folders([self.path])

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, without listing any other partition directories."""
        if not self.partition_by or not self.exists():
            return self.read()
        path_segments = [
            concat(lit(f"{column}="), column) for column in self.partition_by
        ]
        partition_dirs = (
            rows.select(*self.partition_by)
            .distinct()
            .select(concat_ws("/", *path_segments))
            .collect()
        )
        return self._read_folders(
            [f"{self.path}/{partition_dir}" for (partition_dir,) in partition_dirs]
        )

    def read_partitions_from(self, start_date: date) -> DataFrame:
        """Read the partitions on or after ``start_date``. The table must be partitioned by day."""
        (date_column,) = self.partition_by
        names = files.list_paths_descending(self.spark, self.path, f"{date_column}=*")
        return self._read_folders(
            [
                f"{self.path}/{name}"
                for name in names
                if name >= f"{date_column}={start_date}"
            ]
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. Existing keys are prefiltered to limit the shuffle."""
        if not self.exists():
            return rows
        existing_df = build_key_filter(rows, self.key)(self.read_partitions_of(rows))
        return rows.join(existing_df, list(self.key), "left_anti")

    def append(self, rows: DataFrame) -> None:
        """Append rows known to be new, rebalancing them into evenly sized files regardless of partition skew."""
        rebalanced_df = rows.select(self.columns).hint("rebalance", *self.partition_by)
        files.create_append_writer(rebalanced_df).partitionBy(
            *self.partition_by
        ).parquet(self.path)

    def insert_missing(self, rows: DataFrame) -> None:
        """Deduplicate ``rows`` by key and insert those not already in the table."""
        self.append(self.missing(rows.dropDuplicates(list(self.key))))

    def _read_folders(self, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return files.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(self.columns)


_Filter = Callable[[DataFrame], DataFrame]


def _identity_filter(rows: DataFrame) -> DataFrame:
    return rows


class Version(NamedTuple):
    """Metadata for a single write to a ``VersionedTable``."""

    number: int
    kind: str
    label: str
    path: str


@dataclass(frozen=True)
class VersionedTable(_Table):
    """A mutable, merge-on-read table stored as a series of numbered versions.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so writes are atomic for readers.
    Each version is either a full snapshot or a change set, and the latest row per key takes
    precedence. Labeled writes are idempotent: replaying one has no effect.

    After ``compact_after`` change sets, they are merged into a single ``folded`` version. The full table is
    rewritten as a ``compacted`` snapshot only once the changes reach a quarter of the snapshot's size.
    """

    compact_after: int = 50

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table, reading its schema and key from the Parquet metadata."""
        if not (latest := cls(spark, path, "").latest()):
            raise FileNotFoundError(f"there is no versioned table at {path}")
        schema = spark.read.parquet(latest.path).drop("_deleted", "_version").schema
        return cls(
            spark, path, schema.toDDL(), tuple(schema[0].metadata["table_key"].split())
        )

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        if self.key:
            return self._resolve(*self._current(self._started()))
        versions = self.versions()
        snapshot_number = next((v.number for v in versions if v.kind == "snapshot"), 0)
        return self._load(
            [v for v in versions if v.number >= snapshot_number], self.schema
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the current rows that match the materialized ``rows`` on the key columns present in ``rows``.

        For a small batch, the snapshot and change sets are filtered during the scan, so only matches are shuffled.
        """
        snapshot, changes = self._current(self._started())
        if not snapshot:
            return files.create_empty_df(self.spark, self.schema)
        return self._resolve(
            snapshot,
            changes,
            build_key_filter(rows, [name for name in self.key if name in rows.columns]),
        )

    def read_unresolved(self) -> DataFrame:
        """Read the snapshot and change sets without a shuffle. The result may include superseded or deleted rows."""
        snapshot, changes = self._current(self._started())
        return self.read_version(*snapshot, *changes)

    def read_version(self, *versions: Version, deleted: bool = False) -> DataFrame:
        """Read the rows that ``versions`` upserted, or the rows they deleted if ``deleted`` is set."""
        rows = self._load(versions, f"{self.schema}, _deleted boolean")
        return rows.filter(col("_deleted").eqNullSafe(True) == deleted).drop("_deleted")

    def versions(self, label: str = "*") -> list[Version]:
        """List the committed versions, newest first, optionally filtered by the glob pattern ``label``."""
        return self._listed(f"{label}/_SUCCESS")

    def latest(self, label: str = "*") -> Version | None:
        """Return the latest committed version, optionally filtered by ``label``."""
        return next(self._finished(self._listed(label)), None)

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or seeded with ``rows``."""
        if not self.latest():
            self.replace(
                files.create_empty_df(self.spark, self.schema) if rows is None else rows
            )

    def replace(self, rows: DataFrame) -> Version:
        """Replace the table's contents with ``rows`` by writing a new snapshot."""
        return self._write(self._started(), rows.select(self.columns), "snapshot")

    def merge(
        self, rows: DataFrame, label: str = "", delete_if: str = "false"
    ) -> Version | None:
        """Upsert ``rows``, deleting those that match ``delete_if``. Expects at most one row per key.

        If the table has no key, the rows are appended. An empty, unlabeled write to an existing
        keyed table does not create a new version.
        """
        all_versions = self._started()
        if label and (
            committed_version := next(
                self._finished(v for v in all_versions if v.label == label), None
            )
        ):
            return committed_version
        changes_df = rows.select(
            *self.columns, expr(f"({delete_if}) IS TRUE AS _deleted")
        )
        if self.key:
            snapshot, changes = self._current(all_versions)
            if not snapshot:
                return self._write(
                    all_versions,
                    changes_df.filter("NOT _deleted").drop("_deleted"),
                    "snapshot",
                    label,
                )
            if not label and (changes_df := materialize(changes_df)).isEmpty():
                return None
            if len(changes) >= self.compact_after:
                all_versions = [self._compact(all_versions, snapshot, changes)]
        return self._write(all_versions, changes_df, "changes", label)

    def show_as(self, view: str) -> None:
        """Expose the current rows as the catalog view ``view``. The name is persisted so later writers refresh it."""
        files.write_text_file(self.spark, f"{self.path}/_view", view)
        self._update_view()

    def _compact(
        self,
        all_versions: list[Version],
        snapshot: list[Version],
        changes: list[Version],
    ) -> Version:
        snapshot_bytes, changes_bytes = (
            sum(files.get_size_bytes(self.spark, v.path) for v in group)
            for group in (snapshot, changes)
        )
        if 4 * changes_bytes < snapshot_bytes:
            return self._write(all_versions, self._newest_changes(changes), "folded")
        return self._write(all_versions, self._resolve(snapshot, changes), "compacted")

    def _resolve(
        self,
        snapshot: list[Version],
        changes: list[Version],
        key_filter: _Filter = _identity_filter,
    ) -> DataFrame:
        if not changes:
            return key_filter(self._load(snapshot, self.schema))
        changes_df = key_filter(self._load(changes, self.schema))
        unchanged_df = key_filter(self._load(snapshot, self.schema)).join(
            changes_df, list(self.key), "left_anti"
        )
        return (
            self._newest_changes(changes, key_filter)
            .filter("NOT _deleted")
            .select(self.columns)
            .unionByName(unchanged_df)
        )

    def _newest_changes(
        self, changes: list[Version], key_filter: _Filter = _identity_filter
    ) -> DataFrame:
        changes_df = key_filter(
            self._load(changes, f"{self.schema}, _version bigint, _deleted boolean")
        )
        if len(changes) == 1:
            return changes_df
        values = struct(
            *(column for column in changes_df.columns if column not in self.key)
        )
        latest_df = changes_df.groupBy(*self.key).agg(
            max_by(values, "_version").alias("_row")
        )
        return latest_df.select(*self.key, "_row.*").select(changes_df.columns)

    def _write(
        self, all_versions: list[Version], rows: DataFrame, kind: str, label: str = ""
    ) -> Version:
        if not re.fullmatch("[-.A-Za-z0-9]*", label):
            raise ValueError(
                f"a label may only have letters, digits, dots and hyphens: {label!r}"
            )
        version_number = all_versions[0].number + 1 if all_versions else 1
        version = Version(
            version_number,
            kind,
            label,
            f"{self.path}/{version_number:010d}_{kind}_{label}",
        )
        if kind == "changes":
            rows = rows.withColumn("_version", lit(version_number).cast("bigint"))
        rows = rows.withMetadata(self.columns[0], {"table_key": " ".join(self.key)})
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version.path)
        self._update_view()
        return version

    def _update_view(self) -> None:
        if not (view := files.read_text_file(self.spark, f"{self.path}/_view")):
            return
        snapshot, changes = self._current(self._started())
        columns = ", ".join(self.columns)
        key = ", ".join(self.key)
        query = _build_union_sql(snapshot if self.key else snapshot + changes, columns)
        if self.key and changes:
            query = f"""
                WITH changes AS ({_build_union_sql(changes, f"{columns}, _version, _deleted")})
                SELECT {columns} FROM ({query}) ANTI JOIN changes USING ({key})
                UNION ALL
                SELECT {columns} FROM (SELECT *, max(_version) OVER (PARTITION BY {key}) AS _newest FROM changes)
                WHERE _version = _newest AND NOT _deleted"""
        quoted_view = ".".join(map(_quote_identifier, view.split(".")))
        self.spark.sql(f"CREATE OR REPLACE VIEW {quoted_view} AS {query}")

    def _load(self, versions: Iterable[Version], schema: str) -> DataFrame:
        paths = [version.path for version in versions]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else files.create_empty_df(self.spark, schema)
        )

    def _current(
        self, all_versions: list[Version]
    ) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot, if any, and the subsequent change sets not superseded by compaction."""
        snapshot = next(
            self._finished(
                v for v in all_versions if v.kind in ("snapshot", "compacted")
            ),
            None,
        )
        changes = []
        for version in self._finished(
            v for v in all_versions if not snapshot or v.number > snapshot.number
        ):
            changes.append(version)
            if version.kind == "folded":
                break
        return [snapshot] if snapshot else [], changes

    def _finished(self, versions: Iterable[Version]) -> Iterator[Version]:
        return (v for v in versions if files.exists(self.spark, f"{v.path}/_SUCCESS"))

    def _started(self) -> list[Version]:
        return self._listed("*")

    def _listed(self, suffix: str) -> list[Version]:
        names = [
            path.split("/")[0]
            for path in files.list_paths_descending(
                self.spark, self.path, f"[0-9]*_*_{suffix}"
            )
        ]
        return [
            Version(int(name[:10]), *name.split("_")[1:], f"{self.path}/{name}")
            for name in names
        ]


def _build_union_sql(versions: list[Version], columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{_quote_identifier(version.path)}"
        for version in versions
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
