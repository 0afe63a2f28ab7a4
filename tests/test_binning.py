import random
from collections import Counter

from leafcast.models.bin_rules import BinRule
from leafcast.operators import binning, columns
from leafcast.plans.binning_job import run_binning_job
from leafcast.runtime import create_small_dataframe
from leafcast.sources import catalog
from tests.builders import read_documents, write_lines
from tests.comparing import assert_same_rows


def create_typed_table(spark, data_type, **values):
    return create_small_dataframe(
        spark,
        zip(*values.values()),
        ", ".join(f"{name} {data_type}" for name in values),
    )


def repeated(**counts):
    return [
        None if value == "null" else value
        for value, n in counts.items()
        for _ in range(n)
    ]


def test_category_rules_at_frequency_thresholds(spark):
    df = create_typed_table(
        spark,
        "string",
        merged=repeated(A=50, B=30, C=15, D=3, E=2),
        apart=repeated(A=50, B=30, C=14, D=3, E=3),
        nulls=repeated(A=60, null=35, B=5),
        ties=repeated(null=25, b=25, B=25, é=25),
        rare=[str(i % 25) for i in range(100)],
        many=[f"{i % 20:02d}" for i in range(100)],
    )
    rules = binning.fit_category_rules(df, df.columns, 100)
    categories_by_column = {
        name: [r.category for r in rules if r[:2] == (name, "category")]
        for name in df.columns
    }
    assert categories_by_column == {
        "merged": ["A", "B", "C"],
        "apart": ["A", "B", "C"],
        "nulls": ["A", None, "B"],
        "ties": ["B", "b", "é", None],
        "rare": [],
        "many": [f"{i:02d}" for i in range(10)],
    }
    fallback_bins = [(rule.bin, rule.n_rows) for rule in rules if rule.kind == "others"]
    assert fallback_bins == [(3, 5), (0, 6), (3, 0), (4, 0), (0, 100), (0, 50)]


def test_range_rules_reset_row_count_at_each_cut_point(spark):
    df = create_typed_table(
        spark,
        "bigint",
        even=range(1, 11),
        heavy=[0, 0, 0, 0, 0, 1, 2, 3, 4, 5],
        many_nulls=[None, None, *range(1, 9)],
        one_null=[None, *range(1, 10)],
        nearly_empty=[None] * 9 + [4],
        empty=[None] * 10,
    )
    rules = binning.fit_range_rules(df, df.columns, 10)
    assert {
        name: [r.hi for r in rules if r[:2] == (name, "range")] for name in df.columns
    } == {
        "even": [2, 4, 6, 8, 10, None],
        "heavy": [0, 2, 4, None],
        "many_nulls": [2, 4, 6, 8, None],
        "one_null": [2, 4, 6, 8, None],
        "nearly_empty": [None],
        "empty": [None],
    }
    null_bins = {rule.column_name: rule.bin for rule in rules if rule.kind == "null"}
    assert null_bins == {
        "many_nulls": -1,
        "one_null": 1,
        "nearly_empty": -1,
        "empty": -1,
    }


def test_range_rules_match_sequential_scan_and_applied_bin_counts(spark, either_path):
    rng, n_rows = random.Random(5), 503
    values = {
        f"c{i}": [
            rng.choice([None, 0.0, -0.0, *[float(rng.randrange(-(2**i), 2**i))] * i])
            for _ in range(n_rows)
        ]
        for i in range(12)
    }
    df = create_typed_table(spark, "double", **values)
    rules = binning.fit_range_rules(df, df.columns, n_rows)
    for name, column in values.items():
        cut_points, rows_in_bin = [], 0
        for value, count in sorted(Counter(v for v in column if v is not None).items()):
            rows_in_bin += count
            if 5 * rows_in_bin >= n_rows:
                cut_points, rows_in_bin = [*cut_points, value], 0
        assert [rule.hi for rule in rules if rule[:2] == (name, "range")] == [
            *cut_points,
            None,
        ]

    fitted_counts = sum(
        (Counter({(rule.column_name, rule.bin): rule.n_rows}) for rule in rules),
        Counter(),
    )
    applied_counts = columns.value_counts(
        binning.apply_rules(df, rules, df.columns), df.columns, "int"
    )
    assert_same_rows(applied_counts, [(*key, n) for key, n in fitted_counts.items()])


def test_apply_rules_handles_overlaps_gaps_and_missing_rules(spark):
    rules = [
        BinRule("text", "others", 0),
        BinRule("text", "category", 5, "CZ"),
        BinRule("text", "category", 2, "CZ"),
        BinRule("text", "category", 3, None),
        BinRule("text", "category", 4, "<others>"),
        BinRule("number", "null", -7),
        BinRule("number", "range", 9, lo=0.0, hi=5.0),
        BinRule("number", "range", 1, hi=1.0),
        BinRule("bare", "others", 8),
        BinRule("gone", "range", 1),
    ]
    rows = [
        (1, "CZ", 1.0, 1),
        (2, None, 5.0, 1),
        (3, "<others>", 5.5, 1),
        (4, "cz", None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "id int, text string, number double, bare int"
    )
    assert_same_rows(
        binning.apply_rules(df, rules, ["text", "number", "bare"]),
        [(1, 2, 1, -1), (2, 3, 9, -1), (3, 4, -7, -1), (4, 0, -7, -1)],
    )


def test_binning_job_handles_special_keys_and_preserves_ids_and_targets(
    spark, tmp_path
):
    # Synthetic records; the last three are intentionally malformed.
    lines = [
        '{"customer_id": 7, "target": 1, "a.b": 1, "A.b": "x", "on": true, "q`": 404}',
        '{"customer_id": "c", "target": 0.5, "a.b": 2.5, "A.b": "x", "on": false, "q`": "404", "none": null}',
        *['{"customer_id": "cut', "null", '{"a.b": 1}{"a.b": 1}'],
    ]
    write_lines(tmp_path / "in" / "records.json", lines)
    binned_df = run_binning_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(
        read_documents(tmp_path / "out" / "binned"), key=lambda record: record["a.b"]
    ) == [
        {
            "customer_id": 7,
            "target": 1,
            "a.b": 1,
            "A.b": 1,
            "on": 2,
            "q`": 1,
            "none": 1,
        },
        {
            "customer_id": "c",
            "target": 0.5,
            "a.b": 2,
            "A.b": 1,
            "on": 1,
            "q`": 1,
            "none": 1,
        },
    ]
    bin_counts = columns.value_counts(binned_df, ["a.b", "A.b"], "int")
    assert_same_rows(bin_counts, [("a.b", 1, 1), ("a.b", 2, 1), ("A.b", 1, 2)])
    assert BinRule("none", "category", 1, None, n_rows=2) in catalog.read_rules(
        spark, str(tmp_path / "out" / "rules")
    )


def test_binning_job_skips_variable_substitution_in_keys_and_preserves_number_format(
    spark, tmp_path
):
    values = ["0.0001", '"0.0001"', "1.50", '"1.50"', "1e2", '"1e2"', "1.5"]
    lines = [
        f'{{"x${{env:HOME}}": 1, "\\": 2": "a\\\\", "price ${{amount}}": {value}}}'
        for value in values
    ]
    write_lines(tmp_path / "in" / "records.json", lines)
    run_binning_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_documents(tmp_path / "out" / "binned") == [
        {"x${env:HOME}": 1, '": 2': 1, "price ${amount}": bin_id}
        for bin_id in (1, 1, 2, 2, 3, 3, 4)
    ]
