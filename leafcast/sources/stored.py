"""Parquet tables with atomic, idempotent writes for incremental jobs.

Each write creates a new data folder and then commits a small manifest listing the table's active
folders. If a job fails before the commit, the table is unchanged. Each write carries a load ID, and
loads that are already committed are skipped, so replays are safe.

A table supports one writer at a time. This module never overwrites or deletes files; a retention job
can remove the folders returned by ``obsolete_folders`` once no reader needs them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from leafcast.functions import sql
from leafcast.runtime import rebalance_for_write, create_small_dataframe
from leafcast.sources import files

DELETED = "_deleted"
VERSION = "_version"

# Exceeding this many active folders triggers compaction of the most recent ones.
MAX_LIVE_FOLDERS = 32

# Versions are zero-padded so that file names sort chronologically.
_VERSION_DIGITS = 10


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table that supports appends and full replacement."""

    def __init__(self, spark: SparkSession, path: str, sort_by: Sequence[str] = ()):
        self.spark = spark
        self.path = str(path)
        self.sort_by = list(sort_by)

    def exists(self) -> bool:
        return bool(self._manifest_files())

    def has_load(self, load: str) -> bool:
        return bool(self._manifest_files(load))

    def manifest(self) -> Manifest:
        manifest_paths = self._manifest_files()
        return self._load_manifest(manifest_paths[-1]) if manifest_paths else Manifest()

    def read(self) -> DataFrame:
        manifest = self.manifest()
        return self._merged(manifest, manifest.folders)

    def read_load(self, load: str) -> DataFrame:
        """Read the rows written by the given load."""
        manifest = self._load_manifest(self._manifest_files(load)[0])
        return self._merged(manifest, manifest.folders[-1:])

    def append(self, rows: DataFrame, load: str, notes: dict | None = None) -> None:
        if self.has_load(load):
            return
        manifest = self.manifest()
        self._publish(
            manifest,
            load,
            rows.schema,
            [*manifest.folders, self._write(manifest, rows)],
            notes,
        )
        if len(manifest.folders) >= MAX_LIVE_FOLDERS:
            self._compact(f"compaction after {load}")

    def replace(self, rows: DataFrame, load: str, notes: dict | None = None) -> None:
        """Replace the table's contents with ``rows``, committing ``notes`` as metadata in the same manifest."""
        if not self.has_load(load):
            manifest = self.manifest()
            self._publish(
                manifest, load, rows.schema, [self._write(manifest, rows)], notes
            )

    def folder_sizes(self) -> list[int]:
        """Return the size in bytes of each active folder, oldest first."""
        return [
            files.size(self.spark, files.join(self.path, "data", folder))
            for folder in self.manifest().folders
        ]

    def obsolete_folders(self) -> list[str]:
        """List data folders not referenced by the current version. Only call this while no job is writing."""
        active_folders = {
            folder.partition("/")[0] for folder in self.manifest().folders
        }
        return [
            path
            for path in self._glob("data", "*")
            if files.name_of(path) not in active_folders
        ]

    def _manifest_files(self, load: str | None = None) -> list[str]:
        """List the manifest paths for one load or for all loads, oldest first."""
        pattern = f"{'?' * _VERSION_DIGITS}-{'*' if load is None else quote(load, safe='')}.json"
        return self._glob("manifests", pattern)

    def _load_manifest(self, path: str) -> Manifest:
        return Manifest(**json.loads(files.read_text(self.spark, path)))

    def _glob(self, *pattern: str) -> list[str]:
        return files.glob(
            self.spark, files.join(files.escape_glob(self.path), *pattern)
        )

    def _compact(self, load: str) -> None:
        """Compact the most recent folders into one, skipping old folders larger than all newer ones combined."""
        manifest = self.manifest()
        sizes = self.folder_sizes()
        n_skipped = 0
        while n_skipped < len(sizes) // 2 and sizes[n_skipped] > sum(
            sizes[n_skipped + 1 :]
        ):
            n_skipped += 1
        merged = self._merged(manifest, manifest.folders[n_skipped:])
        self._publish(
            manifest,
            load,
            merged.schema,
            [*manifest.folders[:n_skipped], self._write(manifest, merged)],
        )

    def _merged(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        """Read and merge consecutive folders as if a single load had written them."""
        return self._scan(manifest, folders).drop(VERSION)

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema).add(VERSION, "string")
        data_dir = files.join(self.path, "data")
        paths = [files.escape_glob(files.join(data_dir, folder)) for folder in folders]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        rows = (
            self.spark.read.schema(schema).option("basePath", data_dir).parquet(*paths)
        )
        return rows.select(*map(sql.column, schema.names))

    def _write(
        self, manifest: Manifest, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        # The random suffix prevents a retry from colliding with the output of a failed attempt.
        folder = f"{VERSION}={manifest.version + 1:0{_VERSION_DIGITS}}-{uuid.uuid4().hex[:8]}"
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *self.sort_by)
        rows.write.partitionBy(*partition_by).parquet(
            files.join(self.path, "data", folder)
        )
        return folder

    def _publish(
        self,
        previous: Manifest,
        load: str,
        schema: StructType,
        folders: list[str],
        notes: dict | None = None,
    ) -> None:
        manifest = Manifest(
            previous.version + 1, schema.jsonValue(), folders, notes or previous.notes
        )
        name = f"{manifest.version:0{_VERSION_DIGITS}}-{quote(load, safe='')}.json"
        files.publish_text(
            self.spark,
            files.join(self.path, "manifests", name),
            json.dumps(asdict(manifest)),
        )


@dataclass(frozen=True)
class StagedBatch:
    """Rows written under a table's path that are not visible to readers until they are appended."""

    folder: str
    schema: StructType


class BulkTable(StoredTable):
    """A table that can stage multiple loads in one pass. ``append`` accepts a ``StagedBatch`` in place of rows."""

    def write_drafts(self, rows: DataFrame, date_col: str) -> dict[str, StagedBatch]:
        """Stage one batch per yyyy-MM-dd date. Sort within partitions by ``date_col`` and ``sort_by`` first."""
        staging_dir = f"drafts-{uuid.uuid4().hex}"
        schema = rows.drop(date_col).schema
        rows.write.partitionBy(date_col).parquet(
            files.join(self.path, "data", staging_dir)
        )
        partitions = map(files.name_of, self._glob("data", staging_dir, "*=*"))
        return {
            _get_partition_date(name): StagedBatch(
                files.join(staging_dir, name), schema
            )
            for name in partitions
        }

    def obsolete_folders(self) -> list[str]:
        active_folders = self.manifest().folders
        staging_dirs = {
            folder.partition("/")[0] for folder in active_folders if "/" in folder
        }
        staged = (
            path
            for staging_dir in sorted(staging_dirs)
            for path in self._glob("data", staging_dir, "*=*")
        )
        return [
            *super().obsolete_folders(),
            *(path for path in staged if not path.endswith(tuple(active_folders))),
        ]

    def _write(
        self,
        manifest: Manifest,
        rows: DataFrame | StagedBatch,
        partition_by: Sequence[str] = (),
    ) -> str:
        return (
            rows.folder
            if isinstance(rows, StagedBatch)
            else super()._write(manifest, rows, partition_by)
        )

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return super()._scan(manifest, folders)
        # Staged batches are nested one level deeper than other loads, so partition discovery must be disabled.
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *[
                files.escape_glob(files.join(self.path, "data", folder))
                for folder in folders
            ]
        )


class KeyedTable(StoredTable):
    """A merge-on-read table in which a load replaces all rows for the keys it contains.

    A load writes only the changed keys, so its cost scales with the size of the change rather than the
    table. Reads resolve each key to the latest load that contains it. Each key must have few rows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(
        self, rows: DataFrame, load: str, touched: DataFrame | None = None
    ) -> None:
        """Insert or replace rows by key.

        A key is deleted if its ``DELETED`` column is true, or if it appears in ``touched`` but not
        in ``rows``.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        if touched is not None:
            tombstones = touched.select(*self.keys, lit(True).alias(DELETED))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self.append(rows, load)

    def read(self) -> DataFrame:
        return super().read().filter(f"{DELETED} IS NOT TRUE").drop(DELETED)

    def _merged(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        rows = self._scan(manifest, folders)
        if len(folders) > 1:
            latest_version = F.max(VERSION).over(Window.partitionBy(*self.keys))
            rows = rows.withColumn("_newest", latest_version).filter(
                f"{VERSION} = _newest"
            )
        return rows.drop(VERSION, "_newest")


class DatedTable(StoredTable):
    """A table that supports overwriting date partitions. The first partition column holds the date."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str]):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)

    def loaded_days(self) -> set[str]:
        """Return the dates that have been loaded, including those with no rows."""
        return set(self.manifest().notes.get("days", ()))

    def replace_days(
        self, rows: DataFrame, days: Collection[str], **notes: object
    ) -> None:
        """Overwrite the partitions for ``days`` (yyyy-MM-dd) with ``rows``, leaving other partitions unchanged."""
        manifest = self.manifest()
        output_dir = self._write(
            manifest, rebalance_for_write(rows, self.partition_by), self.partition_by
        )
        new_folders = [
            files.join(output_dir, files.name_of(path))
            for path in self._glob("data", output_dir, "*=*")
        ]
        if unexpected_days := {
            _get_partition_date(folder) for folder in new_folders
        } - set(days):
            raise ValueError(
                f"rows of {sorted(unexpected_days)} are not among the days to replace"
            )
        unchanged_folders = [
            folder
            for folder in manifest.folders
            if _get_partition_date(folder) not in days
        ]
        notes |= {"days": sorted({*manifest.notes.get("days", ()), *days})}
        self._publish(
            manifest, "days", rows.schema, unchanged_folders + new_folders, notes
        )


def _get_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]
