"""Read and write feature tables as sparse JSON records: one object per line, omitting missing features."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    from_json,
    inline_outer,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from leafcast.functions.json_values import (
    JSON_OBJECT_PATH,
    json_field,
    json_kind,
    with_json_object,
)
from leafcast.operators.anchors import LABEL
from leafcast.runtime import Limit, create_small_dataframe
from leafcast.sources import files

KEY_LIMIT = Limit(
    "distinct keys in the records", "spark.leafcast.maxRecordKeys", 20_000
)

# Starting at the end of the previous match, capture the text before the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def read_lines(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a folder of text files into a ``line`` column. Partition values stay strings, even if numeric."""
    schema = _build_string_schema(["line", *partition_by])
    lines = spark.read.schema(schema).text(path)
    # With no files, Spark discovers no partitions and treats the partition columns as extra text data columns.
    has_files = not partition_by or files.glob(spark, files.join(path, "*=*"))
    return lines if has_files else create_small_dataframe(spark, [], schema)


def infer_and_parse_records(
    lines: DataFrame, untyped: Collection[str] = ()
) -> DataFrame:
    """Parse each line that is exactly one JSON object into a row, with one column per distinct key.

    A column is inferred as bigint, double or boolean if all its values fit that type. Otherwise it falls
    back to string, preserving the original formatting of numbers. Keys in ``untyped`` become variants,
    which preserve each value's type. Spark's built-in JSON reader is not used because it accepts
    concatenated records on one line and rejects keys that differ only by case.
    """
    records = with_json_object(lines, "line", into="record").filter(
        "record IS NOT NULL"
    )
    entries = json_field("record", JSON_OBJECT_PATH, "map<string, variant>")
    kinds_by_key = (
        records.selectExpr(f"explode({entries})")
        .selectExpr("key", f"{json_kind('value')} AS kind")
        .distinct()
        .groupBy("key")
        .agg(collect_set("kind"))
    )
    types = {
        key: _infer_common_type(set(kinds) - {"VOID"})
        for key, kinds in sorted(KEY_LIMIT.collect(kinds_by_key))
    }
    if not types:
        return records.select()

    # Quote numbers first, because Spark reformats numbers parsed as strings (0.0001 becomes 1.0E-4).
    parsed = from_json(
        regexp_replace("line", _NEXT_NUMBER_PATTERN, '$1"$2"'),
        _build_string_schema(types),
    )
    names = {key: f"_text_{position}" for position, key in enumerate(types)}
    cols = [
        expr(entries)[key] if key in untyped else col(names[key]).cast(types[key])
        for key in types
    ]
    return (
        records.select("record", inline_outer(array(parsed)).alias(*names.values()))
        .select(*cols)
        .toDF(*types)
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines with a known schema in a single pass. Assumes every line is a valid JSON record."""
    if not schema.fields:
        return lines.select()
    return lines.select(inline_outer(array(from_json("line", schema))))


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _infer_common_type(kinds: set[str]) -> DataType:
    if kinds == {"BIGINT"}:
        return LongType()
    if kinds and kinds <= {"BIGINT", "DECIMAL", "DOUBLE"}:
        return DoubleType()
    return BooleanType() if kinds == {"BOOLEAN"} else StringType()


def write_records(df: DataFrame, path: str) -> None:
    """Write each row's non-null columns as one JSON line to a new folder."""
    df.select(to_json(struct("*"), {"ignoreNullFields": "true"})).write.text(path)


def write_feature_maps(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write labelled feature maps as flat JSON records to a new folder. Expects ``anchor_ts`` in epoch seconds."""
    metadata_cols = {
        "customer_id": "customer_id",
        LABEL: LABEL,
        "target_events_ts": "anchor_ts",
    }
    entries = ", ".join(
        f"'{key}', CAST({column} AS variant)" for key, column in metadata_cols.items()
    )
    value_expr = "IF(value = try_cast(value AS bigint), CAST(bigint(value) AS variant), CAST(value AS variant))"
    features_expr = (
        f"coalesce(transform_values(features, (name, value) -> {value_expr}), map())"
    )
    records = df.selectExpr(
        *partition_by, f"to_json(map_concat(map({entries}), {features_expr})) AS line"
    )
    records.write.partitionBy(*partition_by).text(path)


def unpivot_records(lines: DataFrame) -> DataFrame:
    """Unpivot numeric records to one row per ``customer_id`` and ``feature``, with its ``value``."""
    other_columns = [name for name in lines.columns if name != "line"]
    return (
        lines.selectExpr(
            *other_columns, "from_json(line, 'map<string, string>') AS record"
        )
        .selectExpr(
            *other_columns,
            "record['customer_id'] AS customer_id",
            "explode_outer(record)",
        )
        .filter("key != 'customer_id'")
        .selectExpr(
            *other_columns,
            "customer_id",
            "key AS feature",
            "try_cast(value AS double) AS value",
        )
    )
