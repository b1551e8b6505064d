"""Tests that ad hoc SQL is restricted to read-only queries. The unsafe statements are synthetic."""

from __future__ import annotations

import pytest

from holdfast.operators.adhoc import QueryError, run_query
from tests.support import values


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.range(5).createTempView("numbers")
    return session


def test_query_applies_limit_and_binds_parameters(session):
    sql = "WITH big AS (SELECT id FROM numbers WHERE id >= :least) SELECT * FROM big ORDER BY 1;\n"
    assert values(run_query(session, sql, limit=2, parameters={"least": 2}), "id") == [
        2,
        3,
    ]


def test_allows_unsafe_keywords_in_string_literals_and_comments(session):
    assert (
        run_query(session, "-- DROP\nSELECT 'DROP VIEW numbers; reflect'").count() == 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "SELEC 1",
        "SELECT missing FROM numbers",
        "SELECT * FROM text.`{folder.parent}`",
        "DROP VIEW numbers",
        "SELECT 1; DROP VIEW numbers",
        "ALTER VIEW numbers RENAME TO gone",
        "CREATE OR REPLACE TEMP VIEW numbers AS SELECT 1",
        "WITH one AS (SELECT 1) INSERT INTO numbers SELECT * FROM one",
        "FROM numbers INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW numbers'",
        "BEGIN DROP VIEW numbers; END",
        "SET spark.sql.ansi.enabled = false",
        "SELECT (SELECT max(java_method('java.lang.System', 'getenv', 'HOME')) FROM numbers)",
        "SELECT 1 WHERE EXISTS (SELECT try_reflect('java.lang.System', 'getenv', 'HOME'))",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getenv', 'HOME')",
        "SELECT TRANSFORM(id) USING 'touch {folder}' AS (line) FROM numbers",
    ],
)
def test_invalid_or_unsafe_sql_raises_with_query_text_and_no_side_effects(
    session, tmp_path, text
):
    text = text.format(folder=tmp_path / "written")
    with pytest.raises(QueryError) as exc_info:
        run_query(session, text)
    assert str(exc_info.value).endswith(text)
    assert session.table("numbers").count() == 5
    assert list(tmp_path.iterdir()) == []
