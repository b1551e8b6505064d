"""A single end-to-end pipeline run, from the live feed to the analyst view."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.jobs.refresh import refresh
from holdfast.jobs.retention import RetentionPolicy, run_retention
from holdfast.jobs.serving import ServingContext
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.ingest import ingest_feed


def run_cycle(
    warehouse: Warehouse,
    feed: str,
    as_of: datetime,
    policy: RetentionPolicy,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Drain the feed, refresh scores, run the retention job and register the analyst view.

    This order ensures that no customer is contacted based on a stale score. Every stage is
    idempotent, so an interrupted cycle can be rerun with the same ``as_of``.
    """
    ingest_feed(warehouse, feed, flush_interval=None).awaitTermination()
    run_retention(warehouse, refresh(warehouse, as_of, rules).scores(), as_of, policy)
    return ServingContext(warehouse).register_view()
