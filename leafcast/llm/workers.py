"""Helpers for running NumPy and Arrow code in Spark tasks on slices of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafcast.runtime import distribute_library

# Maximum Arrow batch size sent to Python. Several copies of each batch are held outside the executor heap.
BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text a task processes at a time. Intermediate arrays use up to twenty times as much memory.
SLICE_BYTES = 4 * 2**20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to executors and set the Arrow batch size limit unless already configured."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into balanced slices of about ``target_bytes`` each. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    n_slices = max(1, round(total_bytes / target_bytes))
    boundaries = {
        0,
        len(texts),
        *np.searchsorted(
            end_offsets, np.arange(1, n_slices) * (total_bytes / n_slices)
        ).tolist(),
    }
    return [slice(*pair) for pair in itertools.pairwise(sorted(boundaries))]


def slice_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into ``slices`` based on the size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], target_bytes)
    )


def partition_id_offset() -> int:
    """Return the start of a range of 2**32 IDs unique to the current partition."""
    return TaskContext.get().partitionId() << 32


def with_computed_columns(
    df: DataFrame, text: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each slice of texts and add the resulting columns. Nulls are passed as empty strings.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                compute(texts[row_slice].fill_null("")), output_schema
            )
            for row_slice in slices(texts)
        ]
        _release_unused_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    computed = arrow_udf(compute_in_slices, StructType.fromDDL(schema))(
        text.cast("string")
    )
    replaced_columns = [
        df[name] for name in df.columns if name.lower() in output_schema.names
    ]
    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF a second time.
    return df.select("*", inline(array(computed))).drop(*replaced_columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the named arrays it yields to the types in ``schema``."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, output_schema)
            for columns in func(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` with ``applyInArrow``, converting its output to ``schema``. The caller must bound group sizes."""
    prepare_workers(groups.session)
    output_schema = arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: pa.table(func(group), schema=output_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups, as in ``map_groups``."""
    prepare_workers(left.sparkSession)
    output_schema = arrow_schema(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            func(left_group, right_group), schema=output_schema
        ),
        schema,
    )


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over batches row by row, for tables in which each row holds an entire block of work."""
    return (row for batch in batches for row in batch.to_struct_array())


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
