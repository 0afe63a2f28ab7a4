import json
from collections import Counter, defaultdict

import pandas as pd
import pytest

from leafcast.models.definition import (
    UnsupportedDefinition,
    parse_definition,
    parse_definitions,
)
from leafcast.operators.definitions import (
    DEFINITION_NUMBER,
    definition_features,
    filter_events_by_definition,
)
from leafcast.operators.features import feature_rows
from leafcast.plans.definition_job import run_definitions
from leafcast.queries import definitions, modelling, shop
from leafcast.runtime import create_small_dataframe
from leafcast.sources.warehouse import SCHEMAS, read_table
from tests import brute_force
from tests.builders import (
    Event,
    definition,
    make_event_table,
    make_funnel,
    negate_filter,
    make_profile_table,
    make_property_filter,
    make_random_events,
    read_documents,
    step,
    make_timeline,
)
from tests.comparing import assert_same_rows

PRO_PLAN_CONDITION = make_property_filter("plan", "pro")
VALID_DEFINITION_JSON = json.dumps(
    definition(
        [[PRO_PLAN_CONDITION]],
        [[make_funnel("a", "b", minutes=5, dates={"from": "2016-01-02"})]],
        [step("a")],
    )
)


@pytest.mark.parametrize(
    "old, new",
    [
        ('"simple"', '"expert"'),
        ('"equals"', '"sounds_like"'),
        ('"string"', '"number"'),
        ('"minutes"', '"fortnights"'),
        ('"count": 5', '"count": "5"'),
        ('"count": 5', '"count": NaN'),
        ('"independent_if_reused": true', '"independent_if_reused": 1'),
        ('"negate": false', '"negate": null'),
        ('["pro"]', "[1]"),
        ("2016-01-02", "2016-02-30"),
        ("2016-01-02", "20160102"),
        ('"steps": [', '"steps": [], "others": ['),
        ('"event_filters"', '"filters"'),
        (VALID_DEFINITION_JSON, VALID_DEFINITION_JSON[:-9]),
        (VALID_DEFINITION_JSON, "[]"),
    ],
    ids=lambda text: text[:20],
)
def test_rejects_unsupported_or_malformed_definitions(old, new):
    assert old in VALID_DEFINITION_JSON
    with pytest.raises(UnsupportedDefinition):
        parse_definition("draft", VALID_DEFINITION_JSON.replace(old, new))


def test_unsupported_definition_is_reported_and_skipped(caplog):
    parsed, errors = parse_definitions(
        {"good": VALID_DEFINITION_JSON.replace("{", '{"note": 1, ', 1), "bad": "{"}
    )
    assert ([d.name for d in parsed], list(errors)) == (["good"], ["bad"])
    assert "bad is not supported" in caplog.text


def test_training_tables_match_brute_force(spark, either_path):
    events = make_random_events(
        3, n_events=900, n_customers=60, types="aabcd", n_moments=120, step=3600
    )
    profiles = {
        c: [None, {}, {"plan": "pro"}, {"plan": None}, {"plan": "free"}][c % 5]
        for c in range(0, 70)
        if c != 9
    }
    opened_step = step("a", make_property_filter("status", "opened", "delivered"))
    raw_definitions = {
        "everyone's": definition(
            [[]],
            [[make_funnel("a", "b", minutes=600)], [make_funnel("d", "d")]],
            [*map(step, "abcd")],
        ),
        "nobody": definition([], [[]], [step("a")]),
        "no goal": definition(
            [[negate_filter(make_funnel("c", "c"))], [PRO_PLAN_CONDITION]],
            [[negate_filter(PRO_PLAN_CONDITION)]],
            [opened_step, step("a"), step("b")],
        ),
        "no events": definition(
            [[make_funnel(opened_step)]],
            [[make_funnel("b"), negate_filter(make_funnel("c", "d"))]],
            [],
        ),
        "dated": definition(
            [[make_funnel("a", dates={"to": "2016-01-04"})]],
            [
                [
                    make_funnel(
                        "b", "c", dates={"from": "2016-01-01", "to": "2016-01-09"}
                    ),
                    PRO_PLAN_CONDITION,
                ],
                [negate_filter(make_funnel("d"))],
            ],
            [opened_step, step("b"), step("c"), step("d")],
            date_filter={"from": "2016-01-02", "to": "2016-01-05"},
        ),
    }
    parsed = [
        parse_definition(name, json.dumps(raw_definition))
        for name, raw_definition in raw_definitions.items()
    ]
    actual_df = definition_features(
        make_profile_table(spark, profiles),
        make_event_table(spark, events),
        parsed,
        feature_rows,
    )
    expected = [
        (name, *row)
        for name in raw_definitions
        for row in brute_force.build_training_table(
            raw_definitions[name], profiles, events
        )
    ]
    assert_same_rows(actual_df.drop(DEFINITION_NUMBER), expected)


def test_definition_queries_support_seventy_step_funnel(spark, tmp_path, either_path):
    steps = "ab" * 34 + "cd"
    event_sequences = {
        1: steps,
        2: steps[1:],
        3: steps[:-2] + "dc",
        4: "a" * 30 + steps * 2,
        5: "x".join(steps),
    }
    events = make_timeline(
        *[
            (customer, name, 60 * i)
            for customer, sequence in event_sequences.items()
            for i, name in enumerate(sequence)
        ]
    )
    raw_definition = definition([[]], [[make_funnel(*steps, minutes=100)]], [step("c")])
    profiles = dict.fromkeys(event_sequences)
    tables = {
        "customer_events": make_event_table(spark, events),
        "customer_profiles": make_profile_table(spark, profiles),
        "prediction_definitions": create_small_dataframe(
            spark,
            [("long", json.dumps(raw_definition))],
            SCHEMAS["prediction_definitions"],
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    expected = [
        ("long", *row)
        for row in brute_force.build_training_table(raw_definition, profiles, events)
    ]
    assert [row[1] for row in expected if row[3]] == [1, 4]
    assert_same_rows(
        definitions.definition_training_table(spark, str(tmp_path)), expected
    )
    assert definitions.definition_audit(spark, str(tmp_path)).collect() == [
        ("long", None, 2, 3)
    ]
    assert definitions.definition_feature_events(spark, str(tmp_path)).count() == 6
    labels = [(name, customer, label) for name, customer, _, label, *_ in expected]
    assert_same_rows(definitions.eligible_target_labels(spark, str(tmp_path)), labels)
    root = (
        modelling.run_definition_job(spark, str(tmp_path)).where("node_id = 1").first()
    )
    assert (root.n_pos, root.n_neg) == (2, 3)


def test_empty_definition_list_returns_no_rows(spark):
    profiles = make_profile_table(spark, {1: {}})
    events = make_event_table(spark, make_timeline((1, "a", 0)))
    assert definition_features(profiles, events, [], feature_rows).collect() == []
    assert filter_events_by_definition(events, []).collect() == []


def test_job_writes_result_or_error_per_definition(spark, tmp_path):
    # A customer buys if and only if they have three views.
    views = [(c, "view", i) for c in range(200) for i in range(1 + c % 3)]
    events = make_event_table(
        spark, make_timeline(*views, *[(c, "buy", 2) for c in range(200) if c % 3 == 2])
    )
    definition_texts = {
        "buyers": json.dumps(
            definition([[]], [[make_funnel("buy")]], [step("view"), step("buy")])
        ),
        "nobody": json.dumps(definition([], [[make_funnel("buy")]], [step("view")])),
        "broken": "{",
    }
    run_definitions(
        events,
        make_profile_table(spark, dict.fromkeys(range(200))),
        definition_texts,
        str(tmp_path / "out"),
    )
    results = {
        document["definition_name"]: document
        for document in read_documents(tmp_path / "out")
    }

    tree = results["buyers"]["decision_tree"]
    statistics = results["buyers"]["statistics"]
    assert (tree["name"], tree["good"], tree["bad"]) == (1, 66, 134)
    assert tree["allowed_attributes"] == [
        "count_view_86400s",
        "first_view_secs",
        "last_view_secs",
    ]
    assert [
        (c["rules"], c["expression"], c["good"], c["children"])
        for c in tree["children"]
    ] == [
        ("count_view_86400s<=2.5", "count_view_86400s<=2.5", 0, []),
        ("count_view_86400s>2.5", "count_view_86400s>2.5", 66, []),
    ]
    assert statistics["training_auc"] == statistics["evaluation_auc"] == 1.0
    assert statistics["evaluation_lift"][::2] == [{"x": 0, "y": 0}, {"x": 100, "y": 1}]
    assert results["nobody"]["statistics"]["training_auc"] is None
    assert "error" in results["broken"]


@pytest.fixture(scope="module")
def stored(spark, odd_warehouse):
    """Load the warehouse's supported definitions (as decoded JSON), profiles and events."""
    definition_texts = shop.load_definition_texts(spark, odd_warehouse)
    raw_definitions = {
        d.name: json.loads(definition_texts[d.name])
        for d in parse_definitions(definition_texts)[0]
    }
    events = [
        Event(*row)
        for row in read_table(spark, odd_warehouse, "customer_events").collect()
    ]
    return raw_definitions, dict(shop.profiles(spark, odd_warehouse).collect()), events


@pytest.fixture(scope="module")
def expected_table(stored):
    raw_definitions, profiles, events = stored
    return [
        (name, *row)
        for name in raw_definitions
        for row in brute_force.build_training_table(
            raw_definitions[name], profiles, events
        )
    ]


def test_definition_training_table(spark, odd_warehouse, expected_table):
    assert_same_rows(
        definitions.definition_training_table(spark, odd_warehouse), expected_table
    )


def test_eligible_target_labels(spark, odd_warehouse, expected_table):
    expected = {
        (name, customer, label) for name, customer, _, label, *_ in expected_table
    }
    assert_same_rows(definitions.eligible_target_labels(spark, odd_warehouse), expected)


def test_definition_audit(spark, odd_warehouse, stored, expected_table):
    label_counts = Counter(
        (name, label)
        for name, _, label in {(row[0], row[1], row[3]) for row in expected_table}
    )
    definition_texts = shop.load_definition_texts(spark, odd_warehouse)
    assert_same_rows(
        definitions.definition_audit(spark, odd_warehouse).selectExpr(
            "* EXCEPT (error)", "error IS NULL"
        ),
        [
            (name, label_counts[name, 1], label_counts[name, 0], name in stored[0])
            for name in definition_texts
        ],
    )


def test_definition_feature_events(spark, odd_warehouse, stored):
    raw_definitions, _, events = stored
    expected = [
        (name, *e[:4])
        for name, raw_definition in raw_definitions.items()
        for customer_events in brute_force.group_by_customer(events).values()
        for e in customer_events
        if brute_force.matches_date_filter(e, raw_definition)
        and any(brute_force.matches(e, s) for s in raw_definition["event_filters"])
    ]
    assert_same_rows(
        definitions.definition_feature_events(spark, odd_warehouse), expected
    )


def test_run_definition_job(spark, odd_warehouse, expected_table):
    records = defaultdict(lambda: defaultdict(dict))
    for name, customer, event_type, label, _, *values in expected_table:
        feature_names = (
            [
                f"count_{event_type}_86400s",
                f"last_{event_type}_secs",
                f"first_{event_type}_secs",
            ]
            if event_type
            else []
        )
        records[name][customer].update(zip(feature_names, values), label=label)
    nodes = modelling.run_definition_job(spark, odd_warehouse).collect()
    assert {node.definition_name for node in nodes} == set(records)
    for name, records_by_customer in records.items():
        features = pd.DataFrame(list(records_by_customer.values()), dtype=float).fillna(
            0
        )
        labels, tree_nodes = features.pop("label"), [
            node for node in nodes if node.definition_name == name
        ]
        brute_force.assert_node_counts(tree_nodes, features, labels)
        held_out = [
            (leaf.train_pos / (leaf.train_pos + leaf.train_neg), label)
            for leaf in tree_nodes
            if leaf.split_feature is None
            for label in [1] * leaf.eval_pos + [0] * leaf.eval_neg
        ]
        assert tree_nodes[0].evaluation_auc == pytest.approx(
            brute_force.auc(*zip(*held_out))
        )
        if len(labels) >= 500:
            stump_error = brute_force.tree_error(
                features, labels, brute_force.fit_greedy_tree(features, labels, 1, 0)
            )
            assert (
                brute_force.tree_error(
                    features, labels, brute_force.get_splits(tree_nodes)
                )
                <= stump_error + 0.05
            )
