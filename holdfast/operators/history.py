"""Point-in-time score history, risk tier migration and outreach analysis."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR, Bank
from holdfast.functions.exact import MILLIONTHS, units
from holdfast.operators.contacts import COOLDOWN
from holdfast.operators.customers import join_account_holders
from holdfast.operators.features import (
    features_from_totals,
    money_totals,
    relevant_postings,
)
from holdfast.operators.relational import union_by_name
from holdfast.operators.scoring import (
    IS_HIGH,
    SIGNAL_FEATURES,
    STANDARD_RULES,
    ScoringRules,
    score_features,
)
from holdfast.operators.timeline import disjoint_intervals, intervals_to_deltas


def score_history(
    bank: Bank, first_day: date, last_day: date, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Compute each customer's score as of the start of each day, using only earlier facts.

    A customer's rows start at their earliest ``join_date``. Facts are read once for the whole
    range and converted to deltas as they enter and leave the window. Scores come from a running sum
    over at most one row per customer and day, then are forward-filled over days without changes.
    """
    if first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    if rules.window % timedelta(days=1) or rules.window.days < 1:
        raise ValueError("a daily history needs a window of whole days")
    start_ts, end_ts = (datetime.combine(day, time()) for day in (first_day, last_day))
    intervals = _daily_intervals(bank.during(start_ts - rules.window, end_ts), rules)
    measures = intervals.drop("customer_id", "start", "end").columns
    registrations = bank.customers.selectExpr(
        "customer_id", "join_date AS at", "1 AS registrations"
    )
    sums = {name: F.sum(name) for name in (*measures, "registrations")}
    deltas = (
        union_by_name(
            [
                intervals_to_deltas(intervals, F.col("start"), F.col("end"), measures),
                registrations,
            ]
        )
        .where(F.col("at") <= last_day)
        .groupBy("customer_id", F.greatest("at", F.lit(first_day)).alias("since"))
        .agg(*(total.alias(name) for name, total in sums.items()))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valid_until = F.coalesce(
        F.date_sub(F.lead("since").over(customer_window), 1), F.lit(last_day)
    )
    totals = deltas.withColumns(
        {"until": valid_until}
        | {name: total.over(cumulative_window) for name, total in sums.items()}
    ).where("registrations > 0")
    features = features_from_totals(
        totals, rules.features, ["since", "until", "customer_id"]
    )
    return score_features(features, rules).selectExpr(
        "explode(sequence(since, until)) AS score_day",
        "customer_id",
        *SIGNAL_FEATURES,
        "churn_score",
        "risk_class",
    )


def risk_tier_migration(history: DataFrame, first_day: date) -> DataFrame:
    """Count customers per day by previous risk tier (NEW if none) and current risk tier."""
    previous_tier = F.lag("risk_class").over(
        Window.partitionBy("customer_id").orderBy("score_day")
    )
    transitions = (
        history.select(
            "score_day",
            F.coalesce(previous_tier, F.lit("NEW")).alias("from_class"),
            F.expr("risk_class AS to_class"),
        )
        .where(F.col("score_day") > first_day)
        .groupBy("score_day", "from_class", "to_class")
        .agg(F.expr("count(*) AS customers"))
    )
    from_class_total = F.sum("customers").over(
        Window.partitionBy("score_day", "from_class")
    )
    return transitions.withColumn("share", F.col("customers") / from_class_total)


def retention_replay(history: DataFrame, cooldown: timedelta = COOLDOWN) -> DataFrame:
    """Simulate the contacts an uncapped daily run would have made, numbered per customer.

    Each contact depends on the previous one, so a customer's HIGH-risk days are collected and
    processed in order. The array size is bounded by the number of days in the history.
    """

    def append_contact_if_due(acc, day):
        elapsed = day.score_day - F.try_element_at(acc, F.lit(-1)).score_day
        return F.when(elapsed < F.lit(cooldown), acc).otherwise(
            F.array_append(acc, day)
        )

    high_risk_days = (
        history.where(IS_HIGH)
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("score_day", "churn_score"))).alias(
                "days"
            )
        )
    )
    empty_contacts = F.expr(
        "CAST(array() AS array<struct<score_day: date, churn_score: double>>)"
    )
    contacts = F.posexplode(F.aggregate("days", empty_contacts, append_contact_if_due))
    return high_risk_days.select(
        "customer_id", contacts.alias("earlier", "contact")
    ).selectExpr(
        "contact.score_day",
        "customer_id",
        "contact.churn_score",
        "earlier + 1 AS contact_no",
    )


def outreach_coverage(
    history: DataFrame, contacts: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Return each streak of consecutive HIGH-risk days with its time to first email and ``status``.

    An uncontacted streak has status ``cooldown`` if it began during an earlier contact's cooldown,
    and ``missed`` otherwise. Contacts are pre-aggregated to one row per customer and day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("score_day")
    streaks = (
        history.withColumn("next_class", F.lead("risk_class").over(customer_window))
        .withColumn("spell", F.count_if(~F.expr(IS_HIGH)).over(customer_window))
        .where(IS_HIGH)
        .groupBy("customer_id", "spell")
        .agg(
            F.expr("min(score_day) AS first_day"),
            F.expr("max(score_day) AS last_day"),
            F.expr("max(churn_score) AS peak_score"),
            F.expr("max_by(next_class, score_day) AS next_class"),
        )
        .drop("spell")
    )
    daily_contacts = contacts.groupBy(
        "customer_id", F.to_date("created_at").alias("day")
    ).agg(
        *map(
            F.expr,
            (
                "count(*) AS sent",
                "min(created_at) AS earliest",
                "max(created_at) AS latest",
            ),
        )
    )
    in_streak = "day BETWEEN first_day AND last_day"
    streak_start = "CAST(first_day AS timestamp_ntz)"
    wait_seconds = f"CAST(min(earliest) FILTER (WHERE {in_streak}) - {streak_start} AS DECIMAL(18, 6))"
    in_cooldown = F.expr("day < first_day") & (
        F.expr(f"{streak_start} - latest") < F.lit(cooldown)
    )
    return (
        streaks.join(daily_contacts, "customer_id", "left")
        .groupBy(*streaks.columns)
        .agg(
            F.expr(f"sum(if({in_streak}, sent, 0)) AS contacts"),
            F.expr(f"double({wait_seconds}) / 3600 AS wait_hours"),
            F.bool_or(in_cooldown).alias("blocked"),
        )
        .selectExpr(
            "* EXCEPT (blocked)",
            "if(contacts > 0, 'contacted', if(blocked, 'cooldown', 'missed')) AS status",
        )
    )


def _daily_intervals(facts: Bank, rules: ScoringRules) -> DataFrame:
    """Return contributions with the half-open date range ``[start, end)`` in which they apply."""

    def build_bounds(column):
        start = F.date_add(F.to_date(column), 1)
        return start.alias("start"), F.date_add(start, rules.window.days).alias("end")

    postings = relevant_postings(facts.transactions, rules.features)
    daily_totals = money_totals(
        postings.groupBy("account_id", *build_bounds("posting_date"))
    )
    sentiments = facts.cases.where("sentiment_score IS NOT NULL").select(
        "customer_id",
        *build_bounds("open_timestamp"),
        units("sentiment_score", MILLIONTHS).alias("sentiment_units"),
    )
    count_sources = {
        "sentiments": sentiments,
        "active_days": facts.logs.select(
            "customer_id", *build_bounds("event_timestamp")
        ).distinct(),
        "errors": disjoint_intervals(
            facts.logs.where(IS_ERROR), "log_id", *build_bounds("event_timestamp")
        ),
        "cases": disjoint_intervals(
            facts.cases, "case_id", *build_bounds("open_timestamp")
        ),
    }
    if "txn_count_30d" in rules.features:
        refs = postings.select(
            "account_id", "transaction_ref", *build_bounds("posting_date")
        ).distinct()
        holder_refs = join_account_holders(refs, facts.accounts)
        count_sources["transactions"] = disjoint_intervals(
            holder_refs, "transaction_ref", holder_refs.start, holder_refs.end
        )
    return union_by_name(
        [
            join_account_holders(daily_totals, facts.accounts).drop("account_id"),
            *(df.withColumn(name, F.lit(1)) for name, df in count_sources.items()),
        ]
    )
