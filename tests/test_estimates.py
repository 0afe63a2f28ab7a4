"""Check that estimates stay within their stated error bounds on inputs large enough to make the sketches lossy."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from leafcast.operators import metrics, sketches
from leafcast.operators.columns import number_columns
from leafcast.queries import estimates, shop
from leafcast.runtime import create_small_dataframe
from leafcast.sources.warehouse import read_table
from tests import brute_force
from tests.comparing import connect


@pytest.fixture(scope="module")
def crowded_warehouse(spark, tmp_path_factory):
    """Write synthetic tables with high-cardinality columns, a narrow score range and a rare class."""
    warehouse_dir = tmp_path_factory.mktemp("crowded")
    base_df = spark.range(300_000, numPartitions=6).selectExpr(
        "id", "rand(1) AS u", "rand(2) AS v"
    )
    base_df.selectExpr(
        "id AS event_id",
        "id % 70001 AS customer_id",
        "CASE WHEN u < 0.5 THEN 'view' WHEN u < 0.999 THEN 'payment' ELSE 'rare' END AS event_type",
        "TIMESTAMP_NTZ '2016-01-25' + INTERVAL 9 DAYS * v AS ts",
        "map('k', CASE WHEN v < 0.051 THEN 'in' WHEN v < 0.09 THEN 'out' ELSE string(id) END) AS properties",
    ).write.parquet(str(warehouse_dir / "customer_events.parquet"))
    base_df.selectExpr(
        "IF(id % 3 = 0, 'rare', 'common') AS model_name",
        "IF(id < 1500, 'training', 'evaluation') AS dataset",
        "int(v < u * IF(id % 3 = 0, 0.01, 1)) AS label",
        "IF(u < 0.2, 0D, 0.5 + u * 1e-9) AS score",
    ).write.parquet(str(warehouse_dir / "logged_scores.parquet"))
    base_df.selectExpr(
        "exp(40 * u) AS spread",
        "IF(u BETWEEN 0.1 AND 0.45, 0.1, u) AS heavy",
        "IF(v < 0.7, NULL, u) AS sparse",
    ).write.parquet(str(warehouse_dir / "training_rows.parquet"))
    return str(warehouse_dir)


@pytest.fixture(params=["odd", "crowded", "crowded in shards"])
def tables(request, monkeypatch):
    if request.param.endswith("shards"):
        monkeypatch.setattr(sketches, "PARTITIONS_PER_SHARD", 2)
    return request.getfixturevalue(f"{request.param.split()[0]}_warehouse")


def run_exact_query(warehouse_dir, query):
    with connect(warehouse_dir) as connection:
        return connection.sql(f"WITH {shop.EVENTS_CTE} {query}").fetchall()


def test_active_customers(spark, tables):
    query = """
        SELECT end_day::DATE, days, event_type, count(*), count(DISTINCT customer_id)
        FROM (SELECT unnest([1, 3, 7, 28]) AS days, end_day
              FROM generate_series(DATE '2015-11-02', DATE '2016-01-31', INTERVAL 1 DAY) AS d(end_day))
        JOIN usable ON ts::DATE <= end_day AND ts::DATE > end_day - to_days(days) GROUP BY ALL"""
    expected = {row[:4]: row[4] for row in run_exact_query(tables, query)}
    actual = {
        row[:4]: row[4]
        for row in estimates.approx_active_customers(spark, tables).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_cohort_overlap(spark, tables):
    exact_rows = run_exact_query(
        tables, "SELECT event_type, list(customer_id) FROM usable GROUP BY ALL"
    )
    customers_by_type = {event_type: set(ids) for event_type, ids in exact_rows}
    actual = estimates.approx_cohort_overlap(spark, tables).collect()
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(customers_by_type), 2)
    )
    for row in actual:
        a = customers_by_type[row.type_a]
        b = customers_by_type[row.type_b]
        assert (row.n_a, row.n_b) == pytest.approx((len(a), len(b)), rel=0.05, abs=2)
        assert abs(row.n_both - len(a & b)) <= max(
            2, 0.05 * len(a | b)
        ) and row.n_both <= min(row.n_a, row.n_b)


def test_event_type_pairs_are_distributed_across_partitions(spark, warehouse):
    partition_ids = (
        estimates.approx_cohort_overlap(spark, warehouse)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 2


def test_frequent_property_values(spark, tables):
    query = "SELECT event_type, unnest(map_keys(properties)), unnest(map_values(properties)) FROM usable"
    entries = [
        entry for entry in run_exact_query(tables, query) if entry[2] is not None
    ]
    counts = Counter(entries)
    totals = Counter(entry[:2] for entry in entries)
    actual = {
        row[:3]: row
        for row in estimates.approx_frequent_property_values(spark, tables).collect()
    }
    assert {entry for entry, n in counts.items() if 20 * n >= totals[entry[:2]]} <= set(
        actual
    )
    for entry, row in actual.items():
        assert row.n_total == totals[entry[:2]] and counts[entry] >= 0.04 * row.n_total
        assert abs(row.n_estimate - counts[entry]) <= 0.01 * row.n_total


def test_time_to_conversion(spark, tables):
    query = """, firsts AS (SELECT customer_id, event_type, min(epoch_us(ts)) AS us FROM usable GROUP BY ALL)
        SELECT e.event_type, list_sort(list((p.us - e.us) // 1000000))
        FROM firsts e JOIN firsts p USING (customer_id)
        WHERE p.event_type = 'payment' AND e.event_type <> 'payment' AND e.us <= p.us GROUP BY ALL"""
    durations = dict(run_exact_query(tables, query))
    actual = estimates.approx_time_to_conversion(spark, tables).collect()
    assert len(actual) == 5 * len(durations)
    for event_type, percentile, n, duration in actual:
        min_rank = durations[event_type].index(duration) + 1
        max_rank = np.searchsorted(durations[event_type], duration, "right")
        tolerance = 0.01 * n + 1
        assert (
            n == len(durations[event_type])
            and min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
        )


def assert_approx_quintiles(range_rules, values, n_rows):
    assert [r.bin for r in range_rules] == list(range(1, len(range_rules) + 1))
    assert [r.lo for r in range_rules] + [None] == [None] + [r.hi for r in range_rules]
    for rule in range_rules:
        above_lower_bound = values if rule.lo is None else values[values > rule.lo]
        if rule.hi is None:
            assert rule.n_rows == len(above_lower_bound) < 0.21 * n_rows
        else:
            assert (
                rule.n_rows == (above_lower_bound <= rule.hi).sum() >= 0.19 * n_rows
                and (above_lower_bound < rule.hi).sum() < 0.21 * n_rows
            )


def test_numeric_bins(spark, tables):
    df = read_table(spark, tables, "training_rows")
    values = df.toArrow().to_pandas()
    actual = estimates.approx_numeric_bins(spark, tables).collect()
    for name in number_columns(df):
        assert_approx_quintiles(
            [row for row in actual if row.column_name == name],
            values[name].dropna(),
            len(values),
        )


@pytest.mark.parametrize("n_rows", [1, 7, 1499])
def test_numeric_bins_of_small_tables(spark, n_rows):
    rules = sketches.sketch_range_rules(
        spark.range(n_rows).selectExpr("id", "int(NULL) AS no"), ["id", "no"], n_rows
    )
    assert_approx_quintiles(rules[:-1], np.arange(n_rows), n_rows)
    assert_approx_quintiles(rules[-1:], np.array([]), n_rows)


def test_auc_and_lift(spark, tables):
    logged_scores = (
        metrics.filter_valid_scores(shop.logged_scores(spark, tables))
        .toArrow()
        .to_pandas()
    )
    groups = dict(list(logged_scores.groupby(["model_name", "dataset"])))
    aucs = estimates.approx_roc_auc(spark, tables).collect()
    lift_points = estimates.approx_lift_curve(spark, tables).collect()
    assert (len(aucs), len(lift_points)) == (len(groups), 20 * len(groups))
    for row in aucs:
        group = groups[row[:2]]
        assert (row.n_pos, row.n_neg) == (
            group.target_event.sum(),
            len(group) - group.target_event.sum(),
        )
        assert row.auc == pytest.approx(
            brute_force.auc(group.score, group.target_event), abs=0.005
        )

        curve = sorted(point[2:] for point in lift_points if point[:2] == row[:2])
        cumulative_counts = (
            group.groupby("score").target_event.agg(["size", "sum"])[::-1].cumsum()
        )
        exact = np.interp(
            [len(group) * x / 100 for x, *_ in curve],
            [0, *cumulative_counts["size"]],
            [0, *cumulative_counts["sum"]],
        )
        estimated = [positives for _, positives, _ in curve]
        assert (
            estimated
            == sorted(estimated)
            == pytest.approx(exact, abs=0.002 * len(group) + 1)
        )
        assert curve[-1] == (100, row.n_pos, 1.0 if row.n_pos else None)


def test_quantile_summary_is_exact_for_small_groups(spark):
    values = [(size, float(i)) for size in (1, 2, 3, 333, 999) for i in range(size)]
    summary = sketches.quantile_summary(
        create_small_dataframe(spark, values, "size int, value double"),
        ["size"],
        "value",
    )
    assert sorted(summary.collect()) == [(*row, 1) for row in values]
