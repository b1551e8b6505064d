"""Tests that materializing a DataFrame reduces its plan to one scan and cleans up on exit."""

from __future__ import annotations

import pytest

from holdfast.operators.materialize import stored
from holdfast.session import shared_path
from tests.support import physical_plan, settings, values


@pytest.fixture
def shared(spark, tmp_path):
    """Yield a per-test checkpoint directory that already contains another job's file."""
    shared_path(spark)
    (tmp_path / "other-job").write_text("kept")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield tmp_path


def test_materialization_truncates_lineage(spark, shared):
    counts_df = spark.range(10).selectExpr("id % 3 AS key").groupBy("key").count()
    with stored(counts_df) as materialized_df:
        assert sorted(values(materialized_df, "key", "count")) == [
            (0, 4),
            (1, 3),
            (2, 3),
        ]
        assert "Aggregate" not in physical_plan(materialized_df)
        assert list(shared.rglob("*.parquet"))
    assert [entry.name for entry in shared.iterdir()] == ["other-job"]


def test_cleanup_on_error_removes_only_materialized_table(spark, shared):
    with pytest.raises(RuntimeError, match="stopped"), stored(
        spark.range(0)
    ) as materialized_df:
        assert materialized_df.isEmpty()
        raise RuntimeError("stopped")
    assert [entry.name for entry in shared.iterdir()] == ["other-job"]
