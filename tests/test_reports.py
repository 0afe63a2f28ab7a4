"""Check each report against its reference SQL query, where one is defined."""

import importlib
import pkgutil

import pytest

from leafcast import queries
from tests.comparing import assert_matches_sql

QUERY_MODULES = [
    importlib.import_module(m.name)
    for m in pkgutil.iter_modules(queries.__path__, "leafcast.queries.")
]

REPORTS = {
    name: (report, getattr(module, f"{name.upper()}_SQL"))
    for module in QUERY_MODULES
    for name, report in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}

# One report per hot-key splitting strategy.
SKEW_SPLIT_REPORTS = [
    "customer_timeline",
    "history_until_conversion",
    "churn_features",
    "multi_target_features",
    "value_histogram",
    "fit_numeric_bins",
    "lift_curve",
    "roc_auc",
    "funnel_cohort",
    "funnel_step_counts",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, odd_warehouse, name):
    report, reference_sql = REPORTS[name]
    assert_matches_sql(report(spark, odd_warehouse), odd_warehouse, reference_sql)


@pytest.mark.parametrize("name", SKEW_SPLIT_REPORTS)
def test_splitting_hot_keys_preserves_results(spark, warehouse, split_hot_keys, name):
    report, reference_sql = REPORTS[name]
    assert_matches_sql(report(spark, warehouse), warehouse, reference_sql)
