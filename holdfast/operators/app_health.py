"""App health metrics: user sessions, error spikes and customer impact by error code."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR
from holdfast.functions.times import time_bucket_index, time_bucket_start
from holdfast.operators.relational import splittable_join, union_by_name
from holdfast.operators.scoring import IS_HIGH

_HOUR = timedelta(hours=1)


def sessionize_logs(
    logs: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each customer's logs into sessions that end after more than ``gap`` of inactivity.

    Events in the same ``gap``-wide time bucket always share a session, so logs are pre-aggregated
    by customer and bucket. With the default gap, the window processes at most 48 rows per day,
    even for the most active customer.
    """
    buckets = (
        logs.distinct()
        .groupBy("customer_id", time_bucket_index("event_timestamp", gap))
        .agg(
            F.expr("min(event_timestamp) AS first_at"),
            F.expr("max(event_timestamp) AS last_at"),
            F.expr("count(*) AS events"),
            F.expr(f"count_if({IS_ERROR}) AS errors"),
            F.expr(f"max(event_timestamp) FILTER (WHERE {IS_ERROR}) AS last_error_at"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_at")
    is_new_session = F.col("first_at") - F.lag("last_at").over(customer_window) > F.lit(
        gap
    )
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        buckets.withColumn("visit", F.count_if(is_new_session).over(cumulative_window))
        .groupBy("customer_id", "visit")
        .agg(
            F.expr("min(first_at) AS session_start"),
            F.expr("max(last_at) AS session_end"),
            F.expr("sum(events) AS event_count"),
            F.expr("sum(errors) AS error_count"),
            F.expr("max(last_error_at) <=> max(last_at) AS ended_in_error"),
        )
        .drop("visit")
    )


def detect_error_spikes(
    logs: DataFrame, baseline_hours: int = 24, factor: int = 4, min_customers: int = 3
) -> DataFrame:
    """Count affected customers per error code and hour, and flag spikes over the trailing mean."""
    hourly = (
        logs.where(IS_ERROR)
        .groupBy(
            "error_code", time_bucket_index("event_timestamp", _HOUR).alias("hour")
        )
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    lookback = (
        Window.partitionBy("error_code")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly.withColumns(
        {
            "hour_start": time_bucket_start("hour", _HOUR),
            "earlier": F.coalesce(F.sum("customers").over(lookback), F.lit(0)),
        }
    )
    return with_baseline.selectExpr(
        "error_code",
        "hour_start",
        "customers",
        f"earlier / {baseline_hours} AS baseline",
        f"""customers >= {min_customers}
            AND customers * {baseline_hours} > {factor} * earlier AS is_spike""",
    )


def error_code_impact(logs: DataFrame, scores: DataFrame) -> DataFrame:
    """Count distinct errors and affected customers (total and HIGH-risk) by error code and OS."""
    group_cols = ["error_code", "device_os"]
    errors = logs.where(IS_ERROR)
    high_risk = scores.where(IS_HIGH).selectExpr("customer_id", "true AS high")
    affected = errors.select(*group_cols, "customer_id").distinct()
    affected = splittable_join(affected, high_risk, ["customer_id"], "left")
    return (
        union_by_name([errors.select(*group_cols, "log_id").distinct(), affected])
        .groupBy(*group_cols)
        .agg(
            F.expr("count(log_id) AS errors"),
            F.expr("count(customer_id) AS customers"),
            F.expr("count(high) AS high_customers"),
            F.expr("count(high) / count(customer_id) AS high_share"),
        )
    )
