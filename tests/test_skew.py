"""Test that skew handling distributes hot keys across tasks without changing results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from leafcast.operators import ordering, skew
from leafcast.runtime import default_settings, write_and_read
from tests.comparing import assert_same_rows, get_max_task_rows

N_ROWS = 48_000


@pytest.fixture
def rows(spark, large):
    """Return a skewed DataFrame where key 7 has half the rows and values fall in a very narrow range."""
    return spark.range(N_ROWS, numPartitions=32).selectExpr(
        "id",
        "IF(id % 2 = 0, 7, nullif(id % 1000, 1)) AS key",
        "0.5 + nullif(hash(id) % 5000, 0) * 1e-15 AS value",
    )


def test_detects_only_the_hot_key(rows):
    (n_salt_buckets,) = skew.find_hot_keys(skew.sample_keys(rows, ["key"])).values()
    assert n_salt_buckets * skew.get_rows_per_salt_bucket(
        rows.sparkSession
    ) == pytest.approx(N_ROWS / 2, rel=0.1)


def test_skew_aware_join_distributes_duplicate_hot_key_rows(spark, rows):
    keys_df = rows.select("key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS payload")
    assert get_max_task_rows(keys_df.join(lookup_df, "key")) > N_ROWS / 2
    assert (
        get_max_task_rows(skew.skew_aware_join(keys_df, lookup_df, ["key"]))
        < N_ROWS / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, rows, how):
    lookup_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS payload")
    assert_same_rows(
        skew.skew_aware_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_skew_aware_join_matches_int_and_bigint_keys(spark, rows):
    lookup_df = spark.range(1000).selectExpr("int(id) AS key")
    assert (
        skew.skew_aware_join(rows, lookup_df, ["key"]).count()
        == rows.join(lookup_df, "key").count()
    )


def test_rejects_join_types_that_expose_replicated_lookup_rows(rows):
    with pytest.raises(ValueError):
        skew.skew_aware_join(rows, rows, ["key"], "full")


@pytest.mark.parametrize(
    "n_keys, payload, strategy",
    [
        (10, "'short'", "BroadcastHashJoin"),
        (1, "repeat('x', 3000)", "ShuffledHashJoin"),
        (1000, "id", "SortMergeJoin"),
        (1, "array('short', NULL)", "BroadcastHashJoin"),
        (1, "array_repeat(id, 400)", "ShuffledHashJoin"),
        (1, "map(id, id)", "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_bytes(
    spark, rows, capsys, n_keys, payload, strategy
):
    skew.skew_aware_join(
        rows,
        spark.range(n_keys).selectExpr("id AS key", f"{payload} AS payload"),
        ["key"],
    ).explain()
    assert strategy in capsys.readouterr().out


@pytest.fixture
def underestimated(spark, tmp_path):
    """Yield a skewed DataFrame whose size Spark underestimates. Key 7 has half the rows.

    The keys are extracted from a variant column, to which Spark attributes nearly all the bytes.
    """
    properties_expr = (
        "to_variant_object(map('key', IF(id % 2 = 0, 7, id))) AS properties"
    )
    stored_df = write_and_read(
        spark.range(N_ROWS).selectExpr(properties_expr), str(tmp_path / "rows")
    )
    with default_settings(
        spark, {skew.ROWS_PER_SLICE_SETTING: "500", skew.LOOKUP_BYTES_SETTING: "2000"}
    ):
        yield stored_df.selectExpr(
            "bigint(CAST(properties AS map<string, variant>)['key']) AS key"
        )


def test_detects_hot_keys_when_size_is_underestimated(underestimated):
    assert not skew.fits_in_single_task(underestimated)
    assert len(ordering.plan_chunks(underestimated, ["key"], ["key"]).hot_hashes) == 1


@pytest.mark.parametrize("n_keys", [200, 1000])
def test_large_side_is_not_broadcast_when_size_is_underestimated(
    spark, underestimated, capsys, n_keys
):
    lookup_df = spark.range(n_keys).selectExpr("id AS key", "-id AS payload")
    joined_df = skew.skew_aware_join(underestimated, lookup_df, ["key"])
    assert_same_rows(joined_df, underestimated.join(lookup_df, "key"))
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_chunks_are_small_and_ordered(rows):
    chunked_df = ordering.plan_chunks(rows, ["key"], ["value"]).assign(
        rows.filter("key = 7 AND value IS NOT NULL")
    )
    chunks = sorted(
        chunked_df.groupBy(ordering.CHUNK)
        .agg(F.min("value"), F.max("value"), count("*"))
        .collect()
    )
    assert max(size for *_, size in chunks) < 2000
    assert all(
        previous[2] < current[1] for previous, current in zip(chunks, chunks[1:])
    )


def test_increasing_boundary_limit_preserves_chunk_assignments(rows):
    chunk_plan = ordering.plan_chunks(rows, ["key"], ["value"])
    assert_same_rows(
        replace(chunk_plan, max_borders=2 * ordering.MAX_CHUNKS).assign(rows),
        chunk_plan.assign(rows),
    )


def test_detects_large_sort_key_ties(rows):
    assert not ordering.plan_chunks(rows, ["key"], ["id"]).has_large_ties()
    assert ordering.plan_chunks(
        rows.withColumn("id", lit(1)), ["key"], ["id"]
    ).has_large_ties()


def test_chunked_running_totals_match_window_function(rows):
    null_skewed_df = rows.withColumn("key", expr("nullif(key, 7)"))
    args = (null_skewed_df, ["key"], ["value", "id"], {"rows": "1", "ids": "id"})
    assert_same_rows(
        ordering.running_totals(*args), ordering.window_running_totals(*args)
    )


def test_running_totals_distribute_duplicate_rows_across_tasks(rows):
    args = (
        rows.selectExpr("key", "IF(id % 8 = 0, id, 9000) AS value"),
        ["key"],
        ["value"],
        {"rows": "1"},
    )
    chunked_df = ordering.running_totals(*args)
    window_df = ordering.window_running_totals(*args)
    assert (
        get_max_task_rows(chunked_df) < N_ROWS / 4
        and get_max_task_rows(window_df) > N_ROWS / 2
    )
    assert_same_rows(chunked_df, window_df)


def collect_with_shuffle_loss(df) -> list:
    """Collect rows incrementally, periodically dropping all shuffle output to simulate executor loss."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    collected = []
    for index, row in enumerate(df.toLocalIterator()):
        if index % 15_000 == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        collected.append(row)
    return collected


def test_hot_key_partitioning_is_deterministic_on_stage_recomputation(spark, rows):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS payload")
    args = (["key"], ["value", "id"], {"rows": "1"})
    chunked_df = ordering.running_totals(
        skew.skew_aware_join(rows, lookup_df, ["key"]), *args, rescan=True
    )
    assert_same_rows(
        collect_with_shuffle_loss(chunked_df),
        ordering.window_running_totals(rows.join(lookup_df, "key"), *args),
    )
