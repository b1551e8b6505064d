"""Incrementally update customer scores from the feed between refreshes.

Stored facts are read once to initialize each customer's totals. After that, each micro-batch
decodes its messages once and looks up only the accounts, days, ids and customers they reference.
This runs as regular batch code, so adaptive query execution tunes each plan and splits skewed keys.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.bank import Bank
from holdfast.jobs.parallel import run_in_parallel
from holdfast.operators.events import accepted_rows, decode_messages
from holdfast.operators.evidence import (
    extract_contributions,
    score_totals,
    aggregate_contributions,
)
from holdfast.operators.features import sum_contributions, relevant_postings
from holdfast.operators.materialize import cached, stored
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.schemas import CASES, TableSpec
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.holders import get_holders_table
from holdfast.streaming.runner import start, window_start

LIVE_SCORES = TableSpec.of(
    "live_scores",
    customer_id="string",
    wire_out_30d="double",
    support_cases_30d="bigint",
    avg_sentiment="double",
    error_count_30d="bigint",
    active_days_30d="bigint",
    churn_score="double",
    risk_class="string",
)

LIVE_TOTALS = TableSpec.of(
    "live_score_totals",
    customer_id="string",
    registrations="bigint",
    transactions="bigint",
    spend_cents="double",
    wire_cents="double",
    errors="bigint",
    active_days="bigint",
    cases="bigint",
    sentiments="bigint",
    sentiment_units="double",
)
COUNTED_ITEMS = TableSpec.of("live_score_items", item="string")


def start_live_scoring(
    warehouse: Warehouse,
    messages: DataFrame,
    as_of: datetime,
    every: timedelta | None = None,
    rules: ScoringRules = STANDARD_RULES,
) -> StreamingQuery:
    """Write initial scores for all customers, then upsert the customers affected by each batch.

    The first run bootstraps from the current warehouse, so ``messages`` must begin after its rows.
    That run's ``as_of`` also fixes the window, so facts never expire. Facts for an unregistered
    customer accumulate in the totals and are scored once the registration arrives.
    """
    scores, totals, counted = map(
        warehouse.keyed_table, (LIVE_SCORES, LIVE_TOTALS, COUNTED_ITEMS)
    )
    checkpoint = warehouse.checkpoint(LIVE_SCORES.name)
    since = window_start(checkpoint, as_of - rules.window)
    if not scores.exists():
        existing = extract_contributions(warehouse.bank(since), rules)
        initial_rows = {
            totals: aggregate_contributions(existing),
            counted: existing.items.select("item"),
        }
        run_in_parallel(
            warehouse.spark,
            lambda table: table.replace(initial_rows[table]),
            initial_rows,
        )
        scores.replace(score_totals(totals.read(), rules).select(*LIVE_SCORES.columns))
    return start(
        messages, partial(_process_batch, warehouse, since, rules), checkpoint, every
    )


def _process_batch(
    warehouse: Warehouse,
    since: datetime,
    rules: ScoringRules,
    messages: DataFrame,
    batch: str,
) -> None:
    scores, totals, counted = map(
        warehouse.keyed_table, (LIVE_SCORES, LIVE_TOTALS, COUNTED_ITEMS)
    )
    if counted.has(batch):
        return
    with cached(
        decode_messages(messages).where("reason IS NULL").drop("body")
    ) as decoded:
        customers, postings, logs = (
            accepted_rows(decoded, route) for route in ("USER", "TXN", "LOG")
        )
        postings = relevant_postings(postings, rules.features)
        holders = get_holders_table(warehouse, LIVE_SCORES.name).read(only=postings)
        empty_cases = warehouse.folder.scan(CASES.ddl, [])
        incoming = extract_contributions(
            Bank(customers, holders, postings, logs, empty_cases).during(since), rules
        )
        with (
            stored(incoming.items) as items,
            stored(
                items.join(counted.read(only=items), "item", "left_anti")
            ) as new_items,
            stored(
                aggregate_contributions(incoming._replace(items=new_items))
            ) as deltas,
            stored(
                sum_contributions([deltas, totals.read(only=deltas)])
            ) as updated_totals,
        ):
            # Write derived tables before their sources so that a replay computes the same rows.
            scores.upsert(
                score_totals(updated_totals, rules).select(*LIVE_SCORES.columns), batch
            )
            totals.upsert(updated_totals, batch)
            counted.upsert(new_items.select("item"), batch)
