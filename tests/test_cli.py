"""Tests for the CLI, run against warehouses created through the CLI."""

from __future__ import annotations

import json
import signal
from itertools import count

import pytest
from pyspark.sql.streaming import StreamingQuery

from holdfast.cli import main
from holdfast.jobs.serving import REPORTS
from holdfast.schemas import CONTACTS, LOGS, MESSAGES
from holdfast.semantic_model import STANDARD_MODEL_TOML
from holdfast.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    DAY,
    app_log,
    assert_results_equal,
    collect_by_key,
    write_feed_messages,
    make_message_body,
    read_extract_rows,
    make_message_rows,
    run_reference_sql,
    values,
)

COMPARISONS = ("newly_high_risk", "signal_changes", "feature_drift")


@pytest.fixture(scope="module")
def run(spark):
    def run(*args):
        assert main(list(map(str, args)), spark) == 0

    return run


@pytest.fixture(scope="module")
def result_of(spark, run, tmp_path_factory):
    results_dir = tmp_path_factory.mktemp("results")
    run_ids = count()

    def run_and_read_output(*args):
        output_path = results_dir / str(next(run_ids))
        run(*args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    return run_and_read_output


@pytest.fixture(scope="module")
def scored(run, awkward_dir, tmp_path_factory) -> str:
    """Return the root of a warehouse refreshed twice. Tests must not modify its base tables."""
    root = str(tmp_path_factory.mktemp("scored"))
    run("bootstrap", root, awkward_dir, "--with-contacts", "--no-validate")
    run("refresh", root, "--as-of", "2024-01-29")
    run("refresh", root, "--as-of", "2024-01-31T01:00+01:00", "--incremental")
    return root


@pytest.mark.parametrize("name", [name for name in REPORTS if name not in COMPARISONS])
def test_stored_report_matches_reference_sql(result_of, scored, awkward_dir, name):
    assert_results_equal(
        result_of("report", scored, name), run_reference_sql(awkward_dir, name)
    )


def test_comparison_reports_use_previous_refresh(result_of, scored):
    newly_high_df, changes_df, drift_df = (
        result_of("report", scored, name) for name in COMPARISONS
    )
    assert set(values(newly_high_df, "customer_id")) < set(
        values(changes_df, "customer_id")
    )
    assert max(values(drift_df, "stability_index")) > 0


def test_metrics_match_equivalent_sql(result_of, scored):
    where = ["--where", "risk_class=HIGH", "risk_class=LOW", "email_sent_7d=false"]
    query = """SELECT segment, count(DISTINCT customer_id) AS customer_count FROM analyst_view
              WHERE risk_class <> 'MEDIUM' AND NOT email_sent_7d GROUP BY segment"""
    metrics_df = result_of(
        "metrics", scored, "customer_count", "--by", "segment", *where
    )
    assert_results_equal(metrics_df, result_of("sql", scored, query))


def test_logs_are_indexed_and_searched(run, result_of, scored):
    run("index", scored)
    hits_df = result_of("search", scored, "retry", "--customer-id", "C0", "--limit", 2)
    assert values(hits_df, "error_code") == ["ERR_500_RETRY_500"] * 2
    hits_df = result_of(
        "search", scored, "no wifi", "--synonyms", "--not-before", "2024-01-01"
    )
    assert set(values(hits_df, "error_code")) == {"ÉCHEC_RÉSEAU"}
    affected_df = result_of(
        "search", scored, "retry", "--by-customer", "--before", "2024-01-31"
    )
    assert "C0" in values(affected_df, "customer_id")


def test_live_tables_are_queryable_and_keep_initial_window(
    run, result_of, awkward_dir, tmp_path
):
    root = tmp_path / "attached"
    feed = tmp_path / "feed"
    feed.mkdir()
    run("attach", root, awkward_dir)
    run("refresh", root, "--as-of", "2024-01-31")
    for job in ("wire-alerts", "high-risk-activity"):
        run("live", root, feed, job, "--once")
    run("refresh", root, "--as-of", "2024-02-03")
    write_feed_messages(feed, read_extract_rows(awkward_dir, MESSAGES))
    live_jobs = {
        "error-rates": ("error_rates", "stream_error_rates"),
        "wire-alerts": ("wire_alerts", "stream_wire_alerts"),
        "high-risk-activity": ("high_risk_activity", "stream_high_risk_activity"),
        "scores": ("live_scores", "stream_churn_scores"),
    }
    for job, (table, query_name) in live_jobs.items():
        run("live", root, feed, job, "--once")
        assert_results_equal(
            result_of("sql", root, f"SELECT * FROM {table}"),
            run_reference_sql(awkward_dir, query_name),
        )


def test_backfilled_scores_are_queryable(run, result_of, scored, awkward_dir):
    run("backfill", scored, "2024-01-01", "2024-01-31")
    history_df = result_of("sql", scored, "SELECT * FROM score_history")
    assert_results_equal(history_df, run_reference_sql(awkward_dir, "score_history"))


@pytest.mark.parametrize("request_to_stop", [signal.SIGINT, signal.SIGTERM])
def test_consumer_drains_pending_messages_on_shutdown(
    spark, run, tmp_path, monkeypatch, request_to_stop
):
    root = str(tmp_path / "bank")
    feed = tmp_path / "feed"
    original_await = StreamingQuery.awaitTermination
    warehouse = Warehouse(spark, root)
    write_feed_messages(feed, make_message_rows([make_message_body("LOG", app_log())]))

    def publish_and_signal_when_idle(query, timeout=None):
        if timeout and query.lastProgress:
            write_feed_messages(
                feed, make_message_rows([make_message_body("LOG", app_log())])
            )
            signal.raise_signal(request_to_stop)
        return original_await(query, timeout)

    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", publish_and_signal_when_idle
    )
    run("ingest", root, feed, "--every", 86_400)
    assert warehouse.table(LOGS).read().count() == 2


def test_trains_model_from_warehouse(result_of, scored, awkward_dir):
    labels_path = f"{awkward_dir}/churn_labels.parquet"
    predictions_df = result_of(
        "train", scored, "churn", "--labels", labels_path, "--as-of", "2024-01-31"
    )
    assert (
        predictions_df.count()
        == run_reference_sql(awkward_dir, "current_customers").num_rows
    )


def test_replicates_warehouse_via_feed_and_runs_retention_jobs(
    spark, run, result_of, scored, awkward_dir, empty_dir, tmp_path
):
    root = tmp_path / "copy"
    feed = f"jsonl:{tmp_path / 'feed'}"
    rules = tmp_path / "rules.json"
    rules.write_text(json.dumps({"high_points": 20, "medium_points": 15}))
    run("publish", scored, feed)
    run("bootstrap", root, empty_dir)
    run("ingest", root, feed, "--once")
    cap_args = ("--fixed-text", "--cap")
    view_df = result_of(
        "cycle", root, feed, "--as-of", "2024-01-31", "--rules", rules, *cap_args, 2
    )
    assert len(set(values(view_df.where("email_sent_7d"), "customer_id"))) == 2
    assert main(["retain", str(root), "--as-of", "2024-02-01"], spark) == 1
    run("retain", root, "--as-of", "2024-02-01", *cap_args, 3)
    run("watch", root, "--once", "--rules", rules, *cap_args, 4)
    run("compact", root)
    replica = Warehouse(spark, str(root))
    assert (
        replica.table(LOGS).read().count()
        > len(read_extract_rows(awkward_dir, LOGS)) / 2
    )
    assert replica.table(CONTACTS).read().count() == 2 + 3 + 4


def test_check_replay_history_and_catalog_commands(
    run, result_of, sample_dir, tmp_path, capsys
):
    root = tmp_path / "bank"
    feed = f"{sample_dir}/topic_messages.parquet"
    as_of = AS_OF + DAY
    run("attach", root, sample_dir, "--with-contacts")
    run("refresh", root, "--as-of", AS_OF)
    outcomes_df = result_of(
        "check", root, feed, "--as-of", "2024-02-03", "--fixed-text", "--cap", 1
    )
    assert values(outcomes_df, "outcome").count("contacted") == 1

    run("replay", root)
    recovered_count = int(capsys.readouterr().out.split()[-2])
    remaining_count = result_of("sql", root, "SELECT * FROM rejects").count()
    assert (
        0
        < recovered_count
        == run_reference_sql(sample_dir, "rejected_events").num_rows - remaining_count
    )

    versions = collect_by_key(result_of("history", root, "--as-of", as_of)).values()
    assert all(
        (row["valid_from"] or as_of) <= as_of < (row["valid_to"] or as_of + DAY)
        for row in versions
    )
    assert len(versions) >= run_reference_sql(sample_dir, "current_customers").num_rows
    (model_path := tmp_path / "model.toml").write_text(
        STANDARD_MODEL_TOML.replace("app errors met", "faults")
    )
    assert "faults" in values(
        result_of("catalog", root, "--model", model_path), "description"
    )


def test_predefined_query_prints_result(run, sample_dir, capsys):
    run("query", "emails_sent_today", sample_dir, "--as-of", "2999-01-01")
    assert "|0 " in capsys.readouterr().out


def test_invalid_input_reports_error_message(spark, scored, tmp_path, capsys):
    assert main(["report", str(tmp_path / "typo"), "risk_summary"], spark) == 1
    assert "no warehouse" in capsys.readouterr().err
    assert main(["sql", scored, "DROP VIEW analyst_view"], spark) == 1
    assert "not a single valid query" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["refresh", scored, "--rules", str(tmp_path / "absent.json")], spark)
