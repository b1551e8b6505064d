"""Tests that streaming output is unaffected by micro-batch boundaries and crashes."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import batched
from pathlib import Path

import pytest

from holdfast.jobs.ledger import KEYED_LEDGER
from holdfast.jobs.refresh import current_snapshot
from holdfast.jobs.retention import RetentionPolicy
from holdfast.models.text import offline_writer
from holdfast.operators.scoring import ScoringRules, Signal, score_customers
from holdfast.plans.inputs import FEED_END
from holdfast.plans.streams import ingested_records
from holdfast.schemas import (
    ACCOUNTS,
    CONTACTS,
    CUSTOMERS,
    MESSAGES,
    REJECTS,
    SCORING_TABLES,
    TRANSACTIONS,
)
from holdfast.sources.feed import read_feed
from holdfast.sources.tables import KeyedTable
from holdfast.streaming import alerts, monitors, scores, upserts
from holdfast.streaming.change_feed import ChangeFeed, retain_on_new_transactions
from holdfast.streaming.ingest import INGEST_LOG, ingest_feed
from holdfast.streaming.monitors import (
    DISTINCT_TRANSACTIONS,
    ERROR_RATES,
    TRANSACTION_WINDOWS,
)
from tests.support import (
    AS_OF,
    DAY,
    MINUTE,
    account,
    app_log,
    assert_results_equal,
    customer,
    write_feed_messages,
    make_message_body,
    read_extract_rows,
    make_df,
    make_message_rows,
    posting,
    run_with_crashes,
    settings,
    run_reference_sql,
    values,
    wire_transfer,
)


def keep_scores(warehouse, messages):
    return scores.start_live_scoring(warehouse, messages, FEED_END)


def alert_on_wires(warehouse, messages):
    features_df = score_customers(warehouse.bank(), AS_OF)
    return alerts.alert_on_wire_totals(warehouse, messages, features_df, AS_OF)


def watch_activity(warehouse, messages):
    tiers_df = score_customers(warehouse.bank(), AS_OF)
    return alerts.watch_high_risk_activity(warehouse, messages, tiers_df)


# Reference SQL name -> (streaming job, output table spec).
UPSERTING_JOBS = {
    "customer_upsert": (upserts.upsert_customers, upserts.KEYED_CUSTOMERS),
    "ledger_merge": (upserts.upsert_transactions, KEYED_LEDGER),
    "stream_churn_scores": (keep_scores, scores.LIVE_SCORES),
    "stream_transaction_windows": (
        monitors.track_transaction_windows,
        TRANSACTION_WINDOWS,
    ),
    "stream_error_rates": (monitors.track_error_rates, ERROR_RATES),
    "stream_error_then_wire": (
        alerts.match_errors_with_wires,
        alerts.WIRES_AFTER_ERRORS,
    ),
}
APPENDING_JOBS = {
    "stream_dedup_transactions": (
        monitors.drop_resent_transactions,
        DISTINCT_TRANSACTIONS,
    ),
    "stream_high_risk_activity": (watch_activity, alerts.HIGH_RISK_ACTIVITY),
    "stream_wire_alerts": (alert_on_wires, alerts.WIRE_ALERTS),
}


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    return feed_dir


def replay_with_crashes(data_dir, feed_dir, start_job, in_order=False):
    """Replay messages in three batches, restarting the job for each and crashing in the second."""
    messages = read_extract_rows(data_dir, MESSAGES)
    if not in_order:
        random.Random(5).shuffle(messages)
    first_batch, second_batch, third_batch = batched(messages, len(messages) // 3 + 1)
    write_feed_messages(feed_dir, first_batch)
    start_job().awaitTermination()
    write_feed_messages(feed_dir, second_batch)
    assert run_with_crashes(lambda: start_job().awaitTermination()) > 0
    write_feed_messages(feed_dir, third_batch)
    start_job().awaitTermination()


@pytest.mark.parametrize("name", [*UPSERTING_JOBS, *APPENDING_JOBS])
def test_replay_with_crashes_matches_reference_sql(
    spark, warehouse, awkward_dir, feed, name
):
    job, spec = (UPSERTING_JOBS | APPENDING_JOBS)[name]
    warehouse.attach_extracts(awkward_dir, SCORING_TABLES)
    in_order = job is alert_on_wires
    replay_with_crashes(
        awkward_dir, feed, lambda: job(warehouse, read_feed(spark, str(feed))), in_order
    )
    table = (
        warehouse.keyed_table(spec) if name in UPSERTING_JOBS else warehouse.table(spec)
    )
    expected = run_reference_sql(awkward_dir, name)
    assert_results_equal(table.read().select(*expected.column_names), expected)


def test_replay_with_crashes_ingests_and_logs_messages_exactly_once(
    warehouse, awkward_dir, feed
):
    replay_with_crashes(
        awkward_dir, feed, lambda: ingest_feed(warehouse, str(feed), None)
    )
    ingested_df = ingested_records(warehouse)
    assert_results_equal(ingested_df, run_reference_sql(awkward_dir, "stream_ingest"))
    rejects_df = warehouse.table(REJECTS).read().drop("received_at")
    assert_results_equal(rejects_df, run_reference_sql(awkward_dir, "rejected_events"))
    logged_counts_df = (
        warehouse.table(INGEST_LOG).read().groupBy("target").sum("row_count")
    )
    assert_results_equal(
        logged_counts_df.toDF("target", "count"), ingested_df.groupBy("target").count()
    )


def test_running_consumer_ingests_single_message_after_malformed_message(
    warehouse, feed
):
    query = ingest_feed(warehouse, str(feed), timedelta(milliseconds=200))
    try:
        # Send deliberately truncated JSON, then a transaction that is 60 days late.
        for body in (
            '{"event_type": "TX',
            make_message_body("TXN", posting(2.0, AS_OF - 60 * DAY)),
        ):
            write_feed_messages(feed, make_message_rows([body]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.table(REJECTS).read(), "reason") == ["bad_json"]
    assert values(warehouse.table(TRANSACTIONS).read(), "amount") == [2.0]


def test_jobs_handle_extreme_timestamps_and_amounts(spark, warehouse, feed):
    warehouse.table(ACCOUNTS).append(make_df(spark, ACCOUNTS, [account()]), "accounts")
    timestamps = [datetime.min, datetime.max]
    wires = [make_message_body("TXN", wire_transfer(1e308, ts)) for ts in timestamps]
    errors = [
        make_message_body("LOG", app_log(ts, error_code="E")) for ts in timestamps
    ]
    write_feed_messages(feed, make_message_rows(wires + errors))
    ingest_feed(warehouse, str(feed), None).awaitTermination()
    for job in (alerts.match_errors_with_wires, monitors.track_transaction_windows):
        job(warehouse, read_feed(spark, str(feed))).awaitTermination()
    assert values(warehouse.table(TRANSACTIONS).read(), "posting_date") == timestamps
    assert (
        values(warehouse.keyed_table(alerts.WIRES_AFTER_ERRORS).read(), "last_error_at")
        == timestamps
    )
    assert values(warehouse.keyed_table(TRANSACTION_WINDOWS).read(), "txn_count") == [
        1,
        1,
    ]


def test_late_error_scans_only_nearby_date_partitions(spark, warehouse, feed):
    def process_messages(first_offset, *bodies):
        write_feed_messages(feed, make_message_rows(bodies, first_offset))
        alerts.match_errors_with_wires(
            warehouse, read_feed(spark, str(feed))
        ).awaitTermination()

    warehouse.table(ACCOUNTS).append(make_df(spark, ACCOUNTS, [account()]), "accounts")
    process_messages(
        0,
        *(
            make_message_body("TXN", wire_transfer(float(age), AS_OF - age * DAY))
            for age in (0, 20, 50)
        ),
    )
    # Corrupt the date partition between the two errors so the job fails unless it is pruned.
    (corrupt_file,) = Path(warehouse.folder.path).glob(
        "seen_wires/*/*/period=2024-01-11/*.parquet"
    )
    corrupt_file.write_text("not Parquet")
    process_messages(
        3,
        *(
            make_message_body("LOG", app_log(AS_OF - age * DAY, error_code="E"))
            for age in (0, 50)
        ),
    )
    assert values(
        warehouse.keyed_table(alerts.WIRES_AFTER_ERRORS).read(), "amount"
    ) == [0.0, 50.0]


def test_consumers_track_offsets_independently(warehouse, feed):
    write_feed_messages(
        feed, make_message_rows([make_message_body("TXN", posting(1.0))])
    )
    for consumer in ("first", "second", "first"):
        ingest_feed(warehouse, str(feed), None, consumer=consumer).awaitTermination()
    assert values(warehouse.table(TRANSACTIONS).read(), "amount") == [1.0, 1.0]


def test_live_scoring_upserts_only_affected_customers(
    spark, warehouse, feed, monkeypatch
):
    customers_df = make_df(spark, CUSTOMERS, [customer("busy"), customer("quiet")])
    warehouse.table(CUSTOMERS).append(customers_df, "people")
    upserted, original_upsert = [], KeyedTable.upsert

    def spy_upsert(table, rows, batch):
        if table.spec is scores.LIVE_SCORES:
            upserted.append(values(rows, "customer_id", "error_count_30d"))
        return original_upsert(table, rows, batch)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    errors = [
        make_message_body("LOG", app_log(AS_OF, key, error_code="E"))
        for key in ("busy", "newcomer")
    ]
    for bodies in (errors, [make_message_body("USER", customer("newcomer"))]):
        write_feed_messages(feed, make_message_rows(bodies))
        keep_scores(warehouse, read_feed(spark, str(feed))).awaitTermination()
    assert upserted == [[("busy", 1)], [("newcomer", 1)]]


def test_live_scoring_decodes_once_and_applies_custom_rules_to_hot_key(
    spark, warehouse, feed
):
    for spec, rows in ((CUSTOMERS, [customer()]), (ACCOUNTS, [account()])):
        warehouse.table(spec).append(make_df(spark, spec, rows), "start")
    wires = [wire_transfer(1.0, transaction_ref=f"R{i % 1500}") for i in range(3001)]
    warehouse.table(TRANSACTIONS).append(
        make_df(spark, TRANSACTIONS, wires[:1]), "start"
    )
    write_feed_messages(
        feed, make_message_rows(make_message_body("TXN", row) for row in wires[1:])
    )
    exact_count_rules = ScoringRules(
        (
            Signal("many", "txn_count_30d", ">", 1499, 40),
            Signal("few", "txn_count_30d", "<", 1501, 40),
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        messages_df = read_feed(spark, str(feed))
        query = scores.start_live_scoring(
            warehouse, messages_df, AS_OF, rules=exact_count_rules
        )
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3000
    scores_df = warehouse.keyed_table(scores.LIVE_SCORES).read()
    assert values(scores_df, "wire_out_30d", "churn_score") == [(3001.0, 0.8)]


def test_change_feed_delivers_new_rows_exactly_once(spark, warehouse):
    ledger = warehouse.table(TRANSACTIONS)
    row = posting(1.0, AS_OF - 400 * DAY)

    def read_changes():
        delivered = []
        reader = ChangeFeed(warehouse, TRANSACTIONS, "audit")
        reader.open()
        reader.start(
            lambda df, _: delivered.extend(values(df, "amount"))
        ).awaitTermination()
        return delivered

    ledger.append(make_df(spark, TRANSACTIONS, [row]), "before")
    assert read_changes() == []
    ledger.append(make_df(spark, TRANSACTIONS, [row, row]), "after")
    assert read_changes() == [1.0, 1.0]
    ledger.compact()
    assert read_changes() == []


def test_retention_runs_only_on_new_transactions(spark, warehouse):
    customers_df = make_df(spark, CUSTOMERS, [customer(f"C{i}") for i in (1, 2, 3)])
    warehouse.table(CUSTOMERS).append(customers_df, "people")
    all_high_risk_rules = ScoringRules(high_points=0, medium_points=0)
    single_contact_policy = RetentionPolicy(offline_writer, cap=1)
    clock = (AS_OF + tick * MINUTE for tick in range(99))

    def run_retention():
        retain_on_new_transactions(
            warehouse,
            single_contact_policy,
            None,
            lambda: next(clock),
            all_high_risk_rules,
        ).awaitTermination()
        return values(warehouse.table(CONTACTS).read(), "customer_id")

    assert run_retention() == []
    warehouse.table(TRANSACTIONS).append(
        make_df(spark, TRANSACTIONS, [posting()]), "first"
    )
    assert run_retention() == run_retention() == ["C1"]
    assert current_snapshot(warehouse).as_of == AS_OF
    warehouse.table(TRANSACTIONS).append(
        make_df(spark, TRANSACTIONS, [posting()]), "second"
    )
    assert run_with_crashes(run_retention) == 3
    assert run_retention() == ["C1", "C2"]
