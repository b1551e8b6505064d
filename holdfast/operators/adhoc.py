"""Run read-only ad hoc SQL written by an analyst or a language model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from holdfast.session import defaults

# Plan nodes that let even a read-only query run an arbitrary program or Java method.
_FORBIDDEN_PLAN_NODES = (
    "org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation",
    "org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection",
    "org.apache.spark.sql.catalyst.expressions.TryReflect",
)


class QueryError(ValueError):
    """Raised for disallowed or invalid SQL. The message ends with the SQL text."""

    def __init__(self, reason: str, text: str) -> None:
        super().__init__(f"{reason}\nSQL: {text}")
        self.text = text


def run_query(
    spark: SparkSession,
    text: str,
    limit: int | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single query against the session's views, returning at most ``limit`` rows if set.

    Spark's query parser validates the text before execution, rejecting DML, DDL and SET
    statements. A query may read any table or view, but cannot read files directly by path.
    """
    query = text.strip().rstrip(";")
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    except ParseException as error:
        raise QueryError(
            f"not a single valid query: {error.getMessage()}", text
        ) from error
    try:
        with defaults(spark, {"spark.sql.runSQLOnFiles": "false"}):
            result = spark.sql(query, args=dict(parameters or {}))
    except AnalysisException as error:
        raise QueryError(f"invalid query: {error.getMessage()}", text) from error
    plan = result._jdf.queryExecution().analyzed().toJSON()
    if any(f'"class":"{node}"' in plan for node in _FORBIDDEN_PLAN_NODES):
        raise QueryError("a query may not call scripts or Java methods", text)
    return result if limit is None else result.limit(limit)
