"""Dashboard panels, saved queries, named metrics and ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import reports
from holdfast.operators.adhoc import run_query
from holdfast.operators.metrics import catalog, metrics, semantic_tables
from holdfast.operators.relational import union_by_name
from holdfast.plans.inputs import (
    EXTRACT_TIME,
    build_predictions,
    build_minimal_scores,
    build_scores,
    build_analyst_view,
)
from holdfast.schemas import CONTACTS, CUSTOMERS, LOGS, TRANSACTIONS
from holdfast.semantic_model import (
    CONTACT_TABLE,
    CUSTOMER_TABLE,
    STANDARD_MODEL,
    SemanticModel,
)
from holdfast.sources.extracts import read_extract

TOP_FIVE_AT_RISK = f"""
    SELECT full_name, segment, churn_score, risk_class, wire_out_30d, avg_sentiment, total_spend_30d
    FROM {reports.VIEW_NAME}
    WHERE risk_class = 'HIGH'
    ORDER BY churn_score DESC, customer_id, full_name, segment NULLS LAST
    LIMIT 5
"""

DRILL_DOWN = ("segment", "risk_class", "email_sent_7d")
CONTACT_MEASURES = tuple(CONTACT_TABLE.measures)


def analyst_view(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Register scores, features and recent contact status as the ``analyst_view`` temp view."""
    view = build_analyst_view(spark, data_dir, as_of)
    view.createOrReplaceTempView(reports.VIEW_NAME)
    return view


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    text: str = TOP_FIVE_AT_RISK,
    limit: int | None = None,
) -> DataFrame:
    """Run SQL against the analyst view; by default, return the top five high-risk customers."""
    analyst_view(spark, data_dir, as_of)
    return run_query(spark, text, limit)


def risk_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the total customer count, the count per risk tier and the mean churn score."""
    return reports.risk_summary(
        build_minimal_scores(spark, data_dir, as_of), "registrations"
    )


def score_by_segment(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the mean churn score for each customer segment."""
    return reports.score_by_segment(build_predictions(spark, data_dir, as_of))


def risk_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the customers in each risk tier."""
    return reports.risk_distribution(
        build_minimal_scores(spark, data_dir, as_of), "registrations"
    )


def high_risk_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top 100 high-risk customers by churn score."""
    return reports.high_risk_report(build_predictions(spark, data_dir, as_of))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest transactions."""
    return reports.recent_transactions(read_extract(spark, data_dir, TRANSACTIONS))


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest app errors."""
    return reports.recent_errors(read_extract(spark, data_dir, LOGS))


def recent_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest retention emails."""
    return reports.recent_interventions(read_extract(spark, data_dir, CONTACTS))


def high_risk_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top 100 high-risk customers, flagging those contacted in the last seven days."""
    return reports.high_risk_customers(build_analyst_view(spark, data_dir, as_of))


def avg_churn_by_segment(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the rounded mean churn score and customer count per segment, highest score first."""
    return reports.avg_churn_by_segment(build_analyst_view(spark, data_dir, as_of))


def emails_sent_today(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the retention emails logged in the last 24 hours."""
    return reports.emails_sent_today(read_extract(spark, data_dir, CONTACTS), as_of)


def high_wire_out_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top 50 customers by 30-day wire outflow."""
    return reports.high_wire_out_customers(build_analyst_view(spark, data_dir, as_of))


def low_sentiment_high_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the 100 high-risk customers with the lowest sentiment."""
    return reports.low_sentiment_high_risk(build_analyst_view(spark, data_dir, as_of))


def metrics_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate all customer measures by segment, risk tier and contact flag."""
    return metrics(
        _all_tables(spark, data_dir, as_of), list(CUSTOMER_TABLE.measures), DRILL_DOWN
    )


def metrics_subtotals(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate the main customer measures by segment, tier and contact flag, with subtotals."""
    measures = ["customer_count", "churn_score", "total_spend_30d", "wire_out_30d"]
    return metrics(
        _all_tables(spark, data_dir, as_of), measures, DRILL_DOWN, subtotals=True
    )


def metrics_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email count and mean churn score at contact time for each contacted customer."""
    return metrics(_contact_table(spark, data_dir), CONTACT_MEASURES, ["customer_id"])


def metrics_by_period(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Aggregate the contact measures at each time grain (day, week and month by default)."""
    tables = _contact_table(spark, data_dir)
    return union_by_name(
        metrics(tables, CONTACT_MEASURES, [f"created_at:{grain}"]).selectExpr(
            f"'{grain}' AS grain",
            f"created_at_{grain} AS period_start",
            *CONTACT_MEASURES,
        )
        for grain in grains
    )


def metrics_related(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate the contact measures by the customer's current segment and risk tier."""
    return metrics(
        _all_tables(spark, data_dir, as_of), CONTACT_MEASURES, ["segment", "risk_class"]
    )


def semantic_catalog(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    model: SemanticModel = STANDARD_MODEL,
) -> DataFrame:
    """List every semantic model field with its description, validated against the data."""
    return catalog(_all_tables(spark, data_dir, as_of), model)


def _all_tables(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> dict[str, DataFrame]:
    customers, contacts = (
        read_extract(spark, data_dir, spec) for spec in (CUSTOMERS, CONTACTS)
    )
    return semantic_tables(
        build_scores(spark, data_dir, as_of), customers, contacts, as_of
    )


def _contact_table(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {CONTACT_TABLE.name: read_extract(spark, data_dir, CONTACTS)}
