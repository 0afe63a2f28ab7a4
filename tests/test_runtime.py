from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafcast import runtime
from leafcast.functions import sql


@pytest.fixture
def shared(spark, tmp_path):
    """Temporarily set the session's shared checkpoint directory to an empty directory."""
    previous_dir = runtime.get_shared_dir(spark)
    with runtime.default_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path))
        yield tmp_path
        spark.conf.set("spark.checkpoint.dir", previous_dir)


def test_scratch_dir_is_created_in_configured_shared_dir(spark, shared):
    assert Path(runtime.create_scratch_dir(spark)).parent == shared


def test_cluster_requires_shared_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)


def test_temporary_table_cleans_up_only_its_own_files(spark, shared):
    (shared / "someone else's").touch()
    with runtime.temporary_table(spark, spark.range(5)) as df:
        assert df.count() == 5
    assert [path.name for path in shared.iterdir()] == ["someone else's"]


def test_checkpoint_is_idempotent(spark):
    checkpointed_df = runtime.checkpoint(spark.range(5))
    assert runtime.checkpoint(checkpointed_df) is checkpointed_df


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(runtime.RowLimitExceededError):
        runtime.collect_at_most(spark.range(6), 5, "rows")


def test_default_settings_do_not_override_session_config(spark):
    with runtime.default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.leafcast.example": "on"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("spark.leafcast.example"),
        ) == ("8", "on")
    assert spark.conf.get("spark.leafcast.example", None) is None


SPECIAL_CHARACTER_TEXT = st.lists(
    st.sampled_from(
        ["'", '"', "\\", "`", "\\u0041", "${env:HOME}", "%", "_", "--", "\n"]
    )
)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | SPECIAL_CHARACTER_TEXT.map("".join)
        | st.floats(allow_nan=False)
        | st.integers(-(2**63), 2**63 - 1),
        min_size=8,
        max_size=30,
    )
)
def test_literals_round_trip_through_sql(spark, values):
    assert (
        list(spark.sql(f"SELECT {', '.join(map(sql.literal, values))}").first())
        == values
    )


def test_identifiers_round_trip_through_sql(spark):
    names = ["x${env:HOME}", "a.b`${c}'", "a.b", "\\"]
    df = spark.sql("SELECT 0, 1, 2, 3").toDF(*names)
    assert df.selectExpr(*map(sql.identifier, names)).first().asDict() == dict(
        zip(names, range(4))
    )


def test_config_overrides_default_row_limit(spark):
    limit = runtime.Limit("rows", "spark.leafcast.example", 2)
    with pytest.raises(runtime.RowLimitExceededError, match="spark.leafcast.example"):
        limit.collect(spark.range(3))
    with runtime.default_settings(spark, {"spark.leafcast.example": "3"}):
        assert len(limit.collect(spark.range(3))) == 3
