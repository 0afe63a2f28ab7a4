"""Session helpers: shared scratch space, reliable checkpoints and bounded collection."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafcast.sources import files

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_temporary_tables: ContextVar[ExitStack | None] = ContextVar(
    "temporary_tables", default=None
)
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_distribution_lock = threading.Lock()


class RowLimitExceededError(ValueError):
    """Raised when a table collected to the driver, such as a list of models, exceeds its row limit."""


class Limit(NamedTuple):
    """A size limit for data held in driver memory, such as a schema, and the config key that overrides it."""

    what: str
    setting: str
    default: int

    def collect(self, rows: DataFrame) -> list[Row]:
        limit = int(rows.sparkSession.conf.get(self.setting, str(self.default)))
        return collect_at_most(
            rows, limit, f"{self.what}; raise {self.setting} to allow more"
        )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder that ends with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="leafcast-")
        file_system, hadoop_path = files.resolve_path(spark, shared_dir)
        file_system.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    scratch_dir = files.join(get_shared_dir(spark), f"leafcast-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` once on shared storage, so the result survives executor loss."""
    if rows in _checkpoints:
        return rows
    get_shared_dir(rows.sparkSession)
    stack = _temporary_tables.get()
    checkpointed_df = (
        stack.enter_context(temporary_table(rows.sparkSession, rows))
        if stack
        else rows.checkpoint()
    )
    _checkpoints.add(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Back each ``checkpoint`` on this thread with a ``temporary_table`` that is deleted when the context exits."""
    with ExitStack() as stack:
        stack.callback(_temporary_tables.reset, _temporary_tables.set(stack))
        yield


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the upstream shuffle files without waiting for garbage collection."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return checkpoint(rows.select("*"))


def materialize_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch directory.

    Prefer this to ``checkpoint`` for large data when readers benefit from column or partition pruning.
    """
    path = files.join(create_scratch_dir(rows.sparkSession), "table")
    return write_and_read(rows, path, partition_by)


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet and delete the files when the context exits.

    Unlike ``materialize_as_parquet``, this does not accumulate files in a long-running stream.
    """
    scratch_dir = create_scratch_dir(spark)
    try:
        rows.write.parquet(files.join(scratch_dir, "table"))
        yield spark.read.schema(rows.schema).parquet(files.join(scratch_dir, "table"))
    finally:
        file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``rows`` by the output partition columns before a write. Spark splits skewed partitions."""
    return rows.hint("rebalance", *partition_by)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan up to the default parallelism before expensive per-row work.

    A scan that already has enough partitions is not shuffled.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising an error instead of truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise RowLimitExceededError(f"more than {limit} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows. Using Arrow gives Spark exact size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, including those that start later."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        scratch_dir = create_scratch_dir(spark)
        zip_path = files.join(scratch_dir, f"{files.name_of(scratch_dir)}.zip")
        files.write_atomically(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_library.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
