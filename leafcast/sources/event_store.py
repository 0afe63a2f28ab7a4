"""The raw event store: JSON lines at ``<instance>/<company>/add_event/<type>/<date>/*.json``."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, expr, xxhash64

from leafcast.functions.text import percent_decode
from leafcast.runtime import default_settings, create_small_dataframe
from leafcast.sources import files
from leafcast.sources.warehouse import SCHEMAS

TENANT_COLS = ("instance", "company")
DATE_GLOB = "????-??-??"

_FILE_GLOB = "*.json"


class Tenant(NamedTuple):
    instance: str
    company: str


def encode_type_dir(event_type: str) -> str:
    """Percent-encode an event type as a directory name, preserving ASCII letters, digits, ``_``, ``.`` and ``-``."""
    return quote(event_type, safe="").replace("~", "%7E")


def build_dir_glob(names: Collection[str]) -> str:
    """Build a glob that matches exactly the given directory names."""
    return "{" + ",".join(map(files.escape_glob, sorted(set(names)))) + "}"


def use_small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes Spark for reading many small files.

    By default, Spark starts one listing task per file. It also assumes a 4 MB open cost per file, which
    far overstates the cost relative to JSON parsing and packs the largest files into a single task.
    """
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.files.openCostInBytes": "64k",
        },
    )


@dataclass(frozen=True)
class EventStore:
    """Reader that returns each raw ``line`` with its ``instance``, ``company``, ``type_dir`` and ``date_dir``."""

    spark: SparkSession
    root: str

    def read(
        self,
        tenant: Tenant | None = None,
        event_types: Collection[str] | None = None,
        dates: str = DATE_GLOB,
    ) -> DataFrame:
        """Read raw lines, optionally filtered by tenant, event types and a date glob.

        Filters are applied in the path glob, so no other files are listed or opened. The glob ends at the date
        directories, whose files Spark lists in parallel. A tenant, type or date with no directory yields no rows.
        """
        return self._scan(
            "text", self._folders(tenant, event_types, dates), col("value")
        )

    def stream(
        self, max_files_per_batch: int | None = None, dates: str = DATE_GLOB
    ) -> DataFrame:
        """Stream lines from existing and new files, including late-arriving files of any age.

        Every trigger relists the directories matching ``dates``, so a long-running stream should
        match only the dates that are still receiving files.
        """
        reader = self.spark.readStream.options(
            maxFileAge="36500d", pathGlobFilter=_FILE_GLOB
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        with use_small_file_settings(self.spark):
            return _with_path_columns(
                reader.text(self._folders(dates=dates)), col("value")
            )

    def dates(self) -> list[str]:
        """Return the distinct date directory names in sorted order."""
        return sorted(
            {files.name_of(path) for path in files.glob(self.spark, self._folders())}
        )

    def fingerprints(self, dates: str = DATE_GLOB) -> dict[str, int]:
        """Return a hash of the file metadata for each date that has files, without opening them.

        The hash changes when a file is added, removed or rewritten.
        """
        file_metadata = expr(
            "concat_ws(' ', substring_index(path, '/', -6), length, unix_millis(modificationTime))"
        )
        files_df = self._scan("binaryFile", self._folders(dates=dates), file_metadata)
        with use_small_file_settings(self.spark):
            return dict(
                files_df.groupBy("date_dir").agg(bit_xor(xxhash64("line"))).collect()
            )

    def _scan(self, file_format: str, dir_glob: str, line_col: Column) -> DataFrame:
        try:
            with use_small_file_settings(self.spark):
                return _with_path_columns(
                    self.spark.read.load(
                        dir_glob, file_format, pathGlobFilter=_FILE_GLOB
                    ),
                    line_col,
                )
        except AnalysisException as error:
            store_exists = files.glob(self.spark, files.escape_glob(self.root))
            if error.getCondition() != "PATH_NOT_FOUND" or not store_exists:
                raise
            return create_small_dataframe(self.spark, [], SCHEMAS["event_lines"])

    def _folders(
        self,
        tenant: Tenant | None = None,
        event_types: Collection[str] | None = None,
        dates: str = DATE_GLOB,
    ) -> str:
        tenant_globs = map(files.escape_glob, tenant) if tenant else ("*", "*")
        type_glob = (
            "*"
            if event_types is None
            else build_dir_glob([encode_type_dir(name) for name in event_types])
        )
        return files.join(
            files.escape_glob(self.root), *tenant_globs, "add_event", type_glob, dates
        )


def _with_path_columns(df: DataFrame, line_col: Column) -> DataFrame:
    def extract_dir_name(levels_up: int) -> Column:
        # Spark reports the path as a URI, which adds another layer of percent-encoding to directory names.
        path_suffix_sql = f"substring_index(_metadata.file_path, '/', {-levels_up - 1})"
        return percent_decode(expr(f"substring_index({path_suffix_sql}, '/', 1)"))

    levels = {"instance": 5, "company": 4, "type_dir": 2, "date_dir": 1}
    return df.select(
        *[extract_dir_name(level).alias(name) for name, level in levels.items()],
        line_col.alias("line"),
    )
