"""Hot key detection and skew-aware joins.

A bot, a shared guest account or a dominant model can account for a third of a table. Aggregations
tolerate this because they partially aggregate before the shuffle. Joins and windows do not, so they
use ``skew_aware_join`` and ``operators.ordering``. Sampling only affects how the work is
partitioned; it never changes a result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from leafcast.functions import sql
from leafcast.runtime import checkpoint

ROWS_PER_SLICE_SETTING = "spark.leafcast.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 250_000

# Maximum bytes of a lookup table that one task may hold in memory.
LOOKUP_BYTES_SETTING = "spark.leafcast.maxLookupBytes"
DEFAULT_LOOKUP_BYTES = 64 * 2**20

# Only the most frequent keys are split. Any remaining key has less than 1/4096 of the rows.
MAX_HOT_KEYS = 4096

_SAMPLE_ROWS_PER_SALT_BUCKET = 100
_BYTES_PER_ROW = 32
_SALT_BUCKETS_PER_PARTITION = 4
_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


def get_rows_per_salt_bucket(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def get_sample_rows_per_salt_bucket(spark: SparkSession) -> int:
    return min(_SAMPLE_ROWS_PER_SALT_BUCKET, get_rows_per_salt_bucket(spark))


def fits_in_single_task(df: DataFrame) -> bool:
    """Return whether ``df`` and each of its sources are so small that skew detection costs more than it saves.

    Spark's size estimate for ``df`` alone is unreliable. It apportions a table's bytes by column type and
    assumes 2 KB per variant, so millions of rows look tiny once scalar values are extracted from a variant.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    plan_nodes = [plan, *map(leaves.apply, range(leaves.size()))]
    max_bytes = get_rows_per_salt_bucket(df.sparkSession) * _BYTES_PER_ROW
    return all(int(str(node.stats().sizeInBytes())) <= max_bytes for node in plan_nodes)


def build_key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys, cast to their types in ``df`` because equal ints and bigints hash differently."""
    cast_keys = [
        f"try_cast({sql.identifier(key)} AS {df.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    return f"xxhash64({', '.join(cast_keys)})"


def sample_keys(df: DataFrame, keys: Sequence[str], *extra_exprs: str) -> DataFrame:
    """Sample ``df``, selecting the key hash as ``_key`` along with any extra SQL expressions."""
    fraction = get_sample_rows_per_salt_bucket(
        df.sparkSession
    ) / get_rows_per_salt_bucket(df.sparkSession)
    return df.sample(fraction, seed=0).selectExpr(
        f"{build_key_hash_sql(df, keys)} AS _key", *extra_exprs
    )


def find_hot_keys(sample_df: DataFrame) -> dict[int, float]:
    """Return the estimated salt bucket count for each sampled key hash that needs more than one bucket."""
    rows_per_bucket = get_sample_rows_per_salt_bucket(sample_df.sparkSession)
    key_sizes_df = sample_df.groupBy("_key").agg(
        (F.count("*") / rows_per_bucket).alias("slices")
    )
    return dict(
        key_sizes_df.filter("slices > 1")
        .orderBy(desc("slices"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def measure_size_bytes(df: DataFrame) -> float:
    """Scan ``df`` to measure its in-memory size; return infinity for types other than simple scalars and arrays."""
    size_exprs = [
        _build_byte_size_sql(sql.identifier(field.name), field.dataType)
        for field in df.schema
    ]
    if None in size_exprs:
        return math.inf
    return df.selectExpr(f"sum({' + '.join(['8', *size_exprs])})").first()[0] or 0


def _build_byte_size_sql(value_sql: str, data_type: DataType) -> str | None:
    if isinstance(data_type, StringType):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType) and (
        element_size := _build_byte_size_sql("element", data_type.elementType)
    ):
        return f"coalesce(aggregate({value_sql}, 24L, (total, element) -> total + {element_size}), 8L)"
    return "8L" if isinstance(data_type, _FIXED_WIDTH_TYPES) else None


def materialize_lookup(lookup_df: DataFrame, df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table if the ``df`` it will be joined to is large, so that measuring it is cheap."""
    return lookup_df if fits_in_single_task(df) else checkpoint(lookup_df)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` that has few rows per key, but any number of keys.

    If the lookup's measured size is small, it is broadcast to avoid shuffling ``df``. Larger lookups use
    ``salted_join`` with a join hint, so that Spark cannot broadcast either side based on an underestimate.
    """
    if fits_in_single_task(df):
        return salted_join(df, lookup_df, join_keys, how)
    spark = df.sparkSession
    lookup_df = checkpoint(lookup_df)
    lookup_bytes = measure_size_bytes(lookup_df)
    max_bytes = int(spark.conf.get(LOOKUP_BYTES_SETTING, str(DEFAULT_LOOKUP_BYTES)))
    if lookup_bytes < max_bytes:
        return df.join(broadcast(lookup_df), list(join_keys), _validate_join_type(how))
    # If each lookup partition fits in memory, a shuffle hash join avoids sorting the much larger side.
    join_strategy = (
        "shuffle_hash"
        if lookup_bytes < max_bytes * get_shuffle_partitions(spark)
        else "merge"
    )
    return salted_join(df, lookup_df.hint(join_strategy), join_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that spreads the rows of each hot key across salt buckets.

    The salt is derived from the input partition ID, so exact duplicates are spread too.
    Only the lookup rows of hot keys are replicated, once per bucket.
    """
    if fits_in_single_task(df) or not (
        hot_keys := find_hot_keys(sample_keys(df, join_keys))
    ):
        return df.join(lookup_df, list(join_keys), _validate_join_type(how))
    n_buckets = _salt_bucket_count_expr(
        df.sparkSession, build_key_hash_sql(df, join_keys), hot_keys
    )
    df = df.withColumn("_slice", pmod(spark_partition_id(), n_buckets))
    lookup_df = lookup_df.withColumn("_slice", explode(sequence(lit(0), n_buckets - 1)))
    return df.join(lookup_df, [*join_keys, "_slice"], _validate_join_type(how)).drop(
        "_slice"
    )


def _validate_join_type(how: str) -> str:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    return how


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_bucket_count_expr(
    spark: SparkSession, key_hash_sql: str, hot_keys: dict[int, float]
) -> Column:
    """Build an expression for the number of salt buckets per key.

    Counts are rounded up to powers of two, so a few set lookups cover any number of keys.
    """
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    keys_by_count = defaultdict(list)
    for key, estimated_buckets in hot_keys.items():
        keys_by_count[
            min(max_buckets, 2 ** math.ceil(math.log2(estimated_buckets)))
        ].append(key)
    cases = " ".join(
        f"WHEN {sql.is_in(key_hash_sql, keys)} THEN {count}"
        for count, keys in keys_by_count.items()
    )
    return expr(f"CASE {cases} ELSE 1 END")
