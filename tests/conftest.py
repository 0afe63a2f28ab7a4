from __future__ import annotations

import json
import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from leafcast import cli
from leafcast.operators import skew
from leafcast.runtime import default_settings

hypothesis.settings.register_profile("no deadline", deadline=None, database=None)
hypothesis.settings.load_profile("no deadline")


@pytest.fixture(scope="session")
def spark():
    # Disable the JVM's optimising compiler: its overhead outweighs the benefit for many tiny jobs.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a non-UTC zone with daylight saving to check that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def warehouse(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_warehouse(data_root) -> str:
    """Return the path of the dataset with extra nulls and duplicates, falling back to the smallest dataset."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.001"))


@pytest.fixture
def split_hot_keys(spark):
    """Force large-table code paths on small inputs by disabling broadcasts and lowering the hot-key threshold."""
    settings = {skew.ROWS_PER_SLICE_SETTING: "12", skew.LOOKUP_BYTES_SETTING: "0"}
    with default_settings(
        spark, settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def large(spark):
    """Treat a key with 1,000 rows as hot, and disable AQE so that the original partition sizes can be measured."""
    settings = {
        skew.ROWS_PER_SLICE_SETTING: "500",
        skew.LOOKUP_BYTES_SETTING: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture(params=["whole", "split"])
def either_path(request):
    """Run a test once with the default settings and once with ``split_hot_keys``."""
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI job and returns its parsed JSON report."""

    def run_job(job, **options):
        arguments = [job]
        for name, value in options.items():
            arguments += [
                f"--{name.replace('_', '-')}",
                *map(str, value if isinstance(value, list) else [value]),
            ]
        cli.main(arguments)
        return json.loads(capsys.readouterr().out or "null")

    return run_job
