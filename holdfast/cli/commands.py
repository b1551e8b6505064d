"""CLI command handlers. Each function's name is the command name; its docstring is the help text."""

from __future__ import annotations

import inspect
from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.cli.inventory import APPEND_TABLES, KEYED_TABLES, load_stored_tables
from holdfast.functions.times import timestamp_literal, utc_now
from holdfast.jobs import bootstrap as loading
from holdfast.jobs import refresh as refreshing
from holdfast.jobs.backfill import backfill_scores, write_customer_history
from holdfast.jobs.indexing import SearchIndex
from holdfast.jobs.replay import replay_rejects
from holdfast.jobs.retention import (
    RetentionPolicy,
    configured_policy,
    draft_backlog,
    run_retention,
)
from holdfast.jobs.serving import REPORTS, ServingContext
from holdfast.models import churn, clusters, sentiment
from holdfast.models.text import offline_writer
from holdfast.operators.adhoc import run_query
from holdfast.operators.customers import versions_as_of
from holdfast.operators.events import ROUTES, encode_messages
from holdfast.operators.metrics import catalog as list_fields
from holdfast.operators.metrics import metrics as evaluate_metrics
from holdfast.operators.repairs import repair_envelope
from holdfast.operators.search import FILTERS, affected_customers
from holdfast.operators.search import search as keyword_search
from holdfast.operators.synonyms import synonym_search
from holdfast.plans.catalog import all_queries
from holdfast.schemas import BASE_TABLES, CASES, LABELS, SCORING_TABLES
from holdfast.sources import feed
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import alerts, monitors, scores, upserts
from holdfast.streaming.change_feed import retain_on_new_transactions
from holdfast.streaming.cycle import run_cycle
from holdfast.streaming.ingest import ingest_feed
from holdfast.streaming.risk_checks import check_risk
from holdfast.streaming.runner import run_until_stopped

# Streaming jobs: FEED_JOBS need only the warehouse and feed; SCORE_JOBS also need published scores.
FEED_JOBS = {
    "customers": upserts.upsert_customers,
    "ledger": upserts.upsert_transactions,
    "distinct-transactions": monitors.drop_resent_transactions,
    "transaction-windows": monitors.track_transaction_windows,
    "error-rates": monitors.track_error_rates,
    "wires-after-errors": alerts.match_errors_with_wires,
}
SCORE_JOBS = ("scores", "wire-alerts", "high-risk-activity")


def bootstrap(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the base tables and load a folder of extracts into those that are empty."""
    specs = BASE_TABLES if options.with_contacts else SCORING_TABLES
    reports = loading.bootstrap(
        spark,
        options.warehouse,
        options.extracts,
        specs,
        options.validate,
        options.reset,
    )
    return loading.reports_to_df(spark, reports)


def attach(spark: SparkSession, options: Namespace) -> None:
    """Create the base tables over a folder of extracts, without copying or validating the data."""
    specs = BASE_TABLES if options.with_contacts else SCORING_TABLES
    Warehouse(spark, options.warehouse).attach_extracts(options.extracts, specs)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest the event feed into the base tables, flushing pending messages on shutdown."""
    start_ingest = partial(
        ingest_feed,
        _open_warehouse(spark, options),
        options.feed,
        consumer=options.consumer,
    )
    if run_until_stopped(start_ingest(options.every)):
        start_ingest(flush_interval=None).awaitTermination()


def replay(spark: SparkSession, options: Namespace) -> None:
    """Repair quarantined messages and store those that now pass validation."""
    repair = (
        (lambda body: F.expr(options.repair)) if options.repair else repair_envelope
    )
    print(
        f"recovered {replay_rejects(_open_warehouse(spark, options), repair)} messages"
    )


def history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the customer history and return the versions valid at a point in time."""
    return versions_as_of(
        write_customer_history(_open_warehouse(spark, options)),
        options.as_of or utc_now(),
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the stored transactions, logs and customers as feed messages."""
    warehouse = _open_warehouse(spark, options)
    tables = {route: warehouse.table(spec).read() for route, spec in ROUTES.items()}
    print(
        f"published {feed.publish(encode_messages(tables), options.feed, options.name)} messages"
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small batches in the append-only and keyed tables into larger files."""
    warehouse = _open_warehouse(spark, options)
    for table in (
        *map(warehouse.table, APPEND_TABLES),
        *map(warehouse.keyed_table, KEYED_TABLES),
    ):
        print(f"{table.spec.name}: compacted {table.compact()} batches")


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recompute and publish features and predictions."""
    warehouse = _open_warehouse(spark, options)
    refresh_fn = (
        refreshing.refresh_incrementally if options.incremental else refreshing.refresh
    )
    refresh_fn(warehouse, options.as_of or utc_now(), options.rules)
    return REPORTS["risk_summary"](ServingContext(warehouse))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the daily score history for a date range."""
    backfill_scores(
        _open_warehouse(spark, options),
        options.first_day,
        options.last_day,
        options.rules,
    )


def retain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Draft and log retention emails for the highest-priority customers, using published scores."""
    warehouse = _open_warehouse(spark, options)
    as_of = options.as_of or utc_now()
    scores_df = refreshing.current_snapshot(warehouse).scores()
    if options.backlog:
        return draft_backlog(
            warehouse, scores_df, as_of, _build_retention_policy(spark, options)
        )
    return run_retention(
        warehouse, scores_df, as_of, _build_retention_policy(spark, options)
    ).contacts


def watch(spark: SparkSession, options: Namespace) -> None:
    """Refresh the scores and run the retention job whenever the ledger has new rows."""
    warehouse = _open_warehouse(spark, options)
    policy = _build_retention_policy(spark, options)
    run_until_stopped(
        retain_on_new_transactions(
            warehouse, policy, options.every, rules=options.rules
        )
    )


def check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest and refresh once; run the retention job only if a customer has become high risk."""
    as_of = options.as_of or utc_now()
    policy = _build_retention_policy(spark, options)
    return check_risk(
        _open_warehouse(spark, options), options.feed, as_of, policy, options.rules
    )


def cycle(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the ingest, refresh and retention jobs once and return the analyst view."""
    as_of = options.as_of or utc_now()
    policy = _build_retention_policy(spark, options)
    return run_cycle(
        _open_warehouse(spark, options), options.feed, as_of, policy, options.rules
    )


def live(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates one live table or alert from the feed."""
    warehouse = _open_warehouse(spark, options)
    trigger_interval = options.every
    messages = feed.read_feed(
        spark, options.feed, in_order=options.job == "wire-alerts"
    )
    if options.job in FEED_JOBS:
        run_until_stopped(FEED_JOBS[options.job](warehouse, messages, trigger_interval))
        return
    snapshot = refreshing.current_snapshot(warehouse)
    if options.job == "scores":
        job = scores.start_live_scoring(
            warehouse, messages, snapshot.as_of, trigger_interval, snapshot.rules
        )
    elif options.job == "wire-alerts":
        job = alerts.alert_on_wire_totals(
            warehouse,
            messages,
            snapshot.features(),
            snapshot.as_of,
            trigger_interval,
            snapshot.rules,
        )
    else:
        job = alerts.watch_high_risk_activity(
            warehouse, messages, snapshot.scores(), trigger_interval
        )
    run_until_stopped(job)


def index(spark: SparkSession, options: Namespace) -> None:
    """Add new error logs to the search index, building the index if it does not exist."""
    search_index = SearchIndex(_open_warehouse(spark, options))
    updated_index = search_index.build() if options.rebuild else search_index.refresh()
    print(f"the index holds {updated_index.document_count} error logs")


def search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find the error logs that best match a text query, or the affected customers."""
    request_columns = {
        "request_id": F.lit(1),
        "search_text": F.lit(options.text),
        "not_before": (
            timestamp_literal(options.not_before) if options.not_before else F.lit(None)
        ),
        **{name: F.lit(getattr(options, name)) for name in FILTERS},
    }
    requests_df = spark.range(0, 1, numPartitions=1).withColumns(request_columns)
    warehouse = _open_warehouse(spark, options)
    search_index = SearchIndex(warehouse).read()
    if options.by_customer:
        scores_df = refreshing.current_snapshot(warehouse).scores()
        return affected_customers(
            search_index, requests_df, scores_df, options.before
        ).drop("request_id")
    search_fn = synonym_search if options.synonyms else keyword_search
    hits_df = search_fn(search_index, requests_df, options.limit, options.before)
    return hits_df.drop("request_id").orderBy("hit_rank")


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named report: a dashboard panel, saved query or audit."""
    return REPORTS[options.name](ServingContext(_open_warehouse(spark, options)))


def metrics(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate semantic model measures, grouped by the selected dimensions."""
    filters: dict[str, list[str]] = {}
    for dimension, value in options.where:
        filters.setdefault(dimension, []).append(value)
    tables = ServingContext(_open_warehouse(spark, options)).semantic_tables()
    return evaluate_metrics(
        tables, options.measures, options.by, filters, options.subtotals, options.model
    )


def catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the fields of the semantic model, validated against the published data."""
    return list_fields(
        ServingContext(_open_warehouse(spark, options)).semantic_tables(), options.model
    )


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a read-only SQL query over analyst_view and all stored tables."""
    for name, df in load_stored_tables(_open_warehouse(spark, options)).items():
        df.createOrReplaceTempView(name)
    return run_query(spark, options.text, options.limit)


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a model, save it in the warehouse and return its predictions."""
    warehouse = _open_warehouse(spark, options)
    model_folder = warehouse.folder / "models" / options.model
    if options.model == "clusters":
        return clusters.cluster_customers(
            refreshing.current_snapshot(warehouse).features(), model_folder
        )
    if options.model == "sentiment":
        cases = warehouse.table(CASES).read()
        sentiment.train_sentiment_model(cases, model_folder)
        return sentiment.predict_sentiment(cases, model_folder).drop("transcript_text")
    if not options.labels:
        raise ValueError("the churn model needs --labels")
    labels = spark.read.schema(LABELS.ddl).parquet(options.labels)
    dataset = churn.build_churn_dataset(
        warehouse.bank(), labels, options.as_of or utc_now()
    )
    churn.train_churn_model(dataset, model_folder)
    return churn.predict_churn(dataset, model_folder).select(
        "customer_id", "churned", "role", "probability"
    )


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query directly on a folder of extracts."""
    query_fn = all_queries()[options.name]
    if not options.as_of:
        return query_fn(spark, options.extracts)
    if "as_of" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{options.name} takes no --as-of")
    return query_fn(spark, options.extracts, as_of=options.as_of)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.existing(spark, options.warehouse)


def _build_retention_policy(spark: SparkSession, options: Namespace) -> RetentionPolicy:
    policy = (
        RetentionPolicy(offline_writer)
        if options.fixed_text
        else configured_policy(spark)
    )
    policy = replace(policy, cap=options.cap, cooldown=options.cooldown)
    return replace(policy, template=options.template) if options.template else policy
