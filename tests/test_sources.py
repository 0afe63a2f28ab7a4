"""Test reading raw lines and records. The invalid lines below are synthetic and intentionally corrupted."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from leafcast.functions.times import timestamp_from_epoch
from leafcast.queries.bins import export_feature_json
from leafcast.runtime import create_small_dataframe
from leafcast.sources import records
from leafcast.sources.event_lines import audit_lines, classify_lines
from leafcast.sources.event_store import EventStore, Tenant, encode_type_dir
from leafcast.sources.warehouse import SCHEMAS, read_table
from tests.builders import make_raw_line, write_store_file
from tests.comparing import assert_same_rows, count_jobs

VALID_LINE = make_raw_line("a", "payment", 1000.5, amount=9.5)

LINES_BY_OUTCOME = {
    "valid": [
        *[
            VALID_LINE,
            f" \t{VALID_LINE} ",
            VALID_LINE.replace('"type"', '"\\u0074ype"'),
        ],
        *[make_raw_line("0", "", 0), make_raw_line(-7, "x", 1e30)],
    ],
    "malformed": [
        *[
            "",
            "null",
            "7",
            f"[{VALID_LINE}]",
            VALID_LINE[:-1],
            VALID_LINE.replace('"', "'"),
            VALID_LINE.replace("9.5", "NaN"),
        ],
        *[
            VALID_LINE + suffix
            for suffix in (VALID_LINE, f",{VALID_LINE}", "]", ",1]", " x")
        ],
    ],
    "other_type": [
        "{}",
        VALID_LINE.replace("add_event", "ADD_EVENT"),
        '{"type": ["add_event"]}',
    ],
    "no_data": [
        '{"type": "add_event"}',
        *(f'{{"type": "add_event", "data": {d}}}' for d in ("null", '"{}"', "[{}]")),
    ],
    "no_customer": [
        make_raw_line(customer, "x", 1)
        for customer in (0, "", None, False, True, [], [7], {}, 7.0, 1e30)
    ],
    "no_event_type": [
        make_raw_line("a", event_type, 1) for event_type in (17, None, ["x"])
    ],
    "no_timestamp": [
        make_raw_line("a", "x", timestamp) for timestamp in ("1", None, True, [1])
    ],
}


def create_lines_table(spark, lines):
    return create_small_dataframe(spark, [(line,) for line in lines], "line string")


def test_classifies_lines_by_first_matching_outcome(spark):
    expected = [
        (line, outcome) for outcome, lines in LINES_BY_OUTCOME.items() for line in lines
    ]
    assert_same_rows(
        classify_lines(create_lines_table(spark, dict(expected))).select(
            "line", "outcome"
        ),
        expected,
    )


def test_casts_customer_ids_to_strings_losslessly(spark):
    ids = [7, "7", "007", " ", -3, 2**64, 10**50, "kö"]
    classified_df = classify_lines(
        create_lines_table(spark, [make_raw_line(customer, "x", 1) for customer in ids])
    )
    assert_same_rows(
        classified_df.select("customer_id", "outcome"),
        [(str(customer), "valid") for customer in ids],
    )


def test_converts_epoch_seconds_to_timestamp_or_null_if_out_of_range(spark):
    expected = {
        1451260801.248: datetime(2015, 12, 28, 0, 0, 1, 248000),
        0.9999996: datetime(1970, 1, 1, 0, 0, 1),
        -0.25: datetime(1969, 12, 31, 23, 59, 59, 750000),
        253402300799.5: datetime(9999, 12, 31, 23, 59, 59, 500000),
        1451260801248.0: None,
        -1e300: None,
    }
    df = create_small_dataframe(
        spark, [(seconds,) for seconds in expected], "seconds double"
    )
    assert (
        dict(df.select("seconds", timestamp_from_epoch("seconds")).collect())
        == expected
    )


def test_audit_url_decodes_directory_names(spark):
    event_type_by_dir = {
        "a%20b": "a b",
        "a+b": "a+b",
        "100%": "100%",
        "vid%C3%A9o+%zz": "vidéo+%zz",
        "x": "X",
    }
    rows = [
        ("i", "c", type_dir, "2016-01-01", make_raw_line(1, event_type, 0))
        for type_dir, event_type in event_type_by_dir.items()
    ]
    audit_df = audit_lines(create_small_dataframe(spark, rows, SCHEMAS["event_lines"]))
    assert [row.type_dir for row in audit_df.collect() if row.n_misfiled] == ["x"]


def test_store_reads_only_files_matching_filters(spark, tmp_path):
    special_char_type = "_a/b {c,d}*~é"
    write_store_file(
        tmp_path,
        "add to cart",
        "2016-01-01",
        ["kept", "", "kept"],
        tenant="eu west/p+1",
    )
    write_store_file(
        tmp_path, special_char_type, "2016-01-02", ["odd type"], tenant="eu west/p+1"
    )
    write_store_file(
        tmp_path, "add to cart", "2015-12-31", ["other date"], tenant="eu west/p+1"
    )
    write_store_file(
        tmp_path, "Add to cart", "2016-01-01", ["other type"], tenant="eu west/p+1"
    )
    write_store_file(tmp_path, "add to cart", "2016-01-01", ["other tenant"])
    store = EventStore(spark, str(tmp_path))

    lines_df = store.read(
        Tenant("eu west", "p+1"), ["add to cart", special_char_type, "refund"], "2016*"
    )
    assert len(lines_df.inputFiles()) == 2
    assert_same_rows(
        lines_df,
        [
            ("eu west", "p+1", "add%20to%20cart", "2016-01-01", line)
            for line in ("kept", "", "kept")
        ]
        + [
            (
                "eu west",
                "p+1",
                encode_type_dir(special_char_type),
                "2016-01-02",
                "odd type",
            )
        ],
    )
    assert store.read().count() == 7
    assert store.dates() == ["2015-12-31", "2016-01-01", "2016-01-02"]


def test_file_listing_is_distributed_for_many_directories(spark, tmp_path):
    for index in range(40):
        write_store_file(
            tmp_path, "one folder", "2016-01-01", [VALID_LINE], name=f"{index}.json"
        )
        write_store_file(
            tmp_path,
            f"type {index}",
            "2016-01-02",
            ["not an event file"],
            name="notes.txt",
        )
    store = EventStore(spark, str(tmp_path))
    assert count_jobs(spark, lambda: store.read(dates="2016-01-01")) == 0
    assert count_jobs(spark, store.read) == 1 and store.read().count() == 40


def test_missing_partition_returns_no_rows_but_missing_store_raises(spark, tmp_path):
    write_store_file(tmp_path, "view", "2016-01-01", [VALID_LINE])
    assert EventStore(spark, str(tmp_path)).read(event_types=["refund"]).collect() == []
    assert EventStore(spark, str(tmp_path)).read(event_types=[]).collect() == []
    with pytest.raises(AnalysisException):
        EventStore(spark, str(tmp_path / "typo")).read()


def test_infers_schema_from_all_record_values(spark):
    lines = [
        '{"int": 1, "whole": 1.0, "huge": 1, "flag": true, "mixed": 404, "both": true, "no": null, "caf\\u00e9.x": 1}',
        '{"int": null, "whole": 2, "huge": 9223372036854775808, "flag": false, "mixed": "a", "both": 1, "INT": 1e2}',
        *["{}", "", "null", '{"cut": 1', '{"glued": 1}{"glued": 2}'],
    ]
    df = records.infer_and_parse_records(create_lines_table(spark, lines))
    assert dict(df.dtypes) == {
        **dict.fromkeys(["int", "café.x"], "bigint"),
        **dict.fromkeys(["whole", "huge", "INT"], "double"),
        **dict.fromkeys(["mixed", "both", "no"], "string"),
        "flag": "boolean",
    }
    first, second, empty = (row.asDict() for row in df.collect())
    assert (first["mixed"], first["both"], first["int"], second["INT"]) == (
        "404",
        "true",
        1,
        100.0,
    )
    assert set(empty.values()) == {None}


def test_json_export_round_trips_non_null_values(spark, odd_warehouse):
    rows_by_customer = {
        row.customer_id: row.asDict()
        for row in read_table(spark, odd_warehouse, "training_rows").collect()
    }
    exported = export_feature_json(spark, odd_warehouse).collect()
    assert sorted(row.customer_id for row in exported) == sorted(rows_by_customer)
    for customer_id, n_keys, record in exported:
        non_null_fields = {
            name: (value, type(value))
            for name, value in rows_by_customer[customer_id].items()
            if value is not None
        }
        assert {
            name: (value, type(value)) for name, value in json.loads(record).items()
        } == non_null_fields
        assert n_keys == len(non_null_fields)
