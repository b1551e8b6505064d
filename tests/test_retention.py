"""Tests for retention candidate selection, email drafting and contact logging."""

from __future__ import annotations

from dataclasses import replace

import pytest

from holdfast.functions.times import TICK
from holdfast.jobs import retention
from holdfast.jobs.retention import (
    DRAFTS,
    RetentionPolicy,
    configured_policy,
    draft_backlog,
    run_retention,
)
from holdfast.models.text import ChatModel
from holdfast.operators.outreach import (
    PROMPT_TEMPLATE,
    UNKNOWN_SEGMENT,
    retention_candidates,
)
from holdfast.plans import outreach
from holdfast.plans.inputs import FEED_END, OFFLINE_POLICY, build_minimal_scores
from holdfast.schemas import BASE_TABLES, CONTACTS, CUSTOMERS, MESSAGES, TableSpec
from holdfast.sources.extracts import extract_path
from holdfast.streaming.cycle import run_cycle
from tests.support import (
    AS_OF,
    DAY,
    MINUTE,
    assert_results_equal,
    collect_by_key,
    contact,
    customer,
    expire_batches,
    read_extract_rows,
    make_df,
    collect_rows,
    run_with_crashes,
    settings,
    run_reference_sql,
    values,
)

SCORES = TableSpec.of(
    "scores", customer_id="string", churn_score="double", risk_class="string"
)
CHURN_SCORES = {"C1": 0.75, "C2": 1.0, "C3": 0.75}
CAPPED_CONFIG = replace(OFFLINE_POLICY, cap=2, workers=1)


def make_scores_df(spark, scores_by_customer):
    rows = [
        {
            "customer_id": key,
            "churn_score": score,
            "risk_class": "HIGH" if score > 0.7 else "LOW",
        }
        for key, score in scores_by_customer.items()
    ]
    return make_df(spark, SCORES, rows)


@pytest.fixture
def scores(spark, warehouse):
    customers = [customer(key, full_name=f"Person {key}") for key in CHURN_SCORES]
    warehouse.table(CUSTOMERS).append(
        make_df(spark, CUSTOMERS, customers * 2), "people"
    )
    return make_scores_df(spark, CHURN_SCORES | {"calm": 0.2})


def test_cooldown_ends_after_exactly_seven_days(spark):
    last_contact = {
        "expired": AS_OF - 7 * DAY,
        "resting": AS_OF - 7 * DAY + TICK,
        "scheduled": AS_OF + DAY,
        "undated": None,
    }
    contacts = make_df(
        spark, CONTACTS, [contact(ts, key) for key, ts in last_contact.items()]
    )
    scores_df = make_scores_df(
        spark, dict.fromkeys([*last_contact, "never"], 1.0) | {"calm": 0.2}
    )
    eligible = values(retention_candidates(scores_df, contacts, AS_OF), "customer_id")
    assert eligible == ["expired", "never", "undated"]


def test_runs_drain_backlog_and_are_idempotent(warehouse, scores):
    def run(as_of):
        result = run_retention(warehouse, scores, as_of, CAPPED_CONFIG)
        return result.logged, values(result.contacts, "customer_id")

    assert run(AS_OF) == (2, ["C1", "C2"])
    assert run(AS_OF) == (0, ["C1", "C2"])
    assert run(AS_OF + 5 * MINUTE) == (1, ["C3"])
    assert run(AS_OF + 10 * MINUTE) == (0, [])
    assert run(AS_OF + 7 * DAY) == (2, ["C1", "C2"])
    assert len(collect_by_key(warehouse.table(CONTACTS).read(), "intervention_id")) == 5


def test_rerun_is_idempotent_after_compaction_and_expiry(warehouse, scores):
    tables = [warehouse.table(spec) for spec in (CONTACTS, DRAFTS)]
    run_retention(warehouse, scores, AS_OF, CAPPED_CONFIG)
    for table in tables:
        table.compact()
        expire_batches(table.folder)
    rerun = run_retention(warehouse, scores, AS_OF, CAPPED_CONFIG)
    assert (rerun.logged, values(rerun.contacts, "customer_id")) == (0, ["C1", "C2"])
    assert [table.read().count() for table in tables] == [2, 2]


def test_failed_or_blank_draft_does_not_log_contact_or_start_cooldown(
    warehouse, scores
):
    def flaky_model(prompt):
        if "C1" in prompt:
            raise TimeoutError("made-up outage")
        return " \n" if "C3" in prompt else "Hello"

    first = run_retention(
        warehouse, scores, AS_OF, RetentionPolicy(model=flaky_model, workers=1)
    )
    assert values(first.contacts, "customer_id", "generated_email") == [("C2", "Hello")]
    assert values(warehouse.table(DRAFTS).read(), "customer_id", "error_text") == [
        ("C1", "TimeoutError: made-up outage"),
        ("C2", None),
        ("C3", "the reply was empty"),
    ]
    second = run_retention(warehouse, scores, AS_OF + MINUTE, CAPPED_CONFIG)
    assert values(second.contacts, "customer_id") == ["C1", "C3"]


def test_model_is_called_once_per_selected_customer_across_crashes(
    spark, warehouse, scores
):
    call_count = spark.sparkContext.accumulator(0)

    def counting_model(prompt):
        call_count.add(1)
        return "Hello"

    policy = replace(CAPPED_CONFIG, model=counting_model)
    assert (
        run_with_crashes(lambda: run_retention(warehouse, scores, AS_OF, policy)) == 2
    )
    assert values(warehouse.table(CONTACTS).read(), "customer_id") == ["C1", "C2"]
    assert call_count.value == 2


def test_backlog_rerun_generates_only_missing_drafts(warehouse, scores):
    def generate_drafts(model):
        policy = replace(CAPPED_CONFIG, model=model, template="{full_name}")
        drafts = draft_backlog(warehouse, scores, AS_OF, policy)
        return dict(values(drafts, "customer_id", "generated_email"))

    first = generate_drafts(lambda prompt: "" if prompt == "Person C3" else "first")
    assert first == {"C1": "first", "C2": "first", "C3": None}
    assert generate_drafts(lambda prompt: "second") == first | {"C3": "second"}
    assert warehouse.table(CONTACTS).marks() == {}


def test_backlog_is_written_in_batches_that_survive_crash(
    warehouse, scores, monkeypatch
):
    monkeypatch.setattr(retention, "DRAFTS_PER_WRITE", 1)
    assert (
        run_with_crashes(
            lambda: draft_backlog(warehouse, scores, AS_OF, OFFLINE_POLICY)
        )
        == 1
    )
    drafts = warehouse.table(DRAFTS)
    assert drafts.marks()["backlog"] > 1
    assert values(drafts.read(), "customer_id") == list(CHURN_SCORES)


def test_hosted_model_is_configured_from_spark_conf(spark):
    # Placeholder endpoint; no requests are sent.
    url = "https://models.invalid/chat"
    conf = {"url": url, "name": "small", "callsPerSecond": "2", "workers": "3"}
    with pytest.raises(ValueError, match="spark.holdfast.model.url"):
        configured_policy(spark)
    with settings(
        spark, {f"spark.holdfast.model.{key}": value for key, value in conf.items()}
    ):
        policy = configured_policy(spark)
    assert policy == RetentionPolicy(
        model=ChatModel(url, "small"), workers=3, calls_per_second=2
    )


def test_prompts_include_current_profile_verbatim(spark, awkward_dir):
    candidates = collect_by_key(run_reference_sql(awkward_dir, "retention_candidates"))
    profiles = collect_by_key(run_reference_sql(awkward_dir, "current_customers"))
    prompts = collect_by_key(outreach.retention_prompts(spark, awkward_dir))
    assert set(prompts) == set(candidates)
    for key, row in prompts.items():
        fields = {
            "full_name": profiles[key]["full_name"],
            "segment": profiles[key]["segment"],
            "score_text": f"{candidates[key]['churn_score']:.2f}",
        }
        params = fields | (
            {"segment": UNKNOWN_SEGMENT} if fields["segment"] is None else {}
        )
        assert row == {
            "customer_id": key,
            **fields,
            "prompt": PROMPT_TEMPLATE.format(**params),
        }


def test_run_on_extracts_logs_fifty_highest_risk_candidates(spark, large_dir):
    logged = outreach.retention_run(spark, large_dir)
    assert_results_equal(
        logged.select("customer_id", "churn_score"),
        run_reference_sql(large_dir, "retention_batch"),
    )
    rows = collect_by_key(logged, "intervention_id")
    assert len(rows) == 50
    assert {(len(key), row["created_at"]) for key, row in rows.items()} == {(36, AS_OF)}
    assert all(row["generated_email"].startswith("Dear ") for row in rows.values())


def test_successive_runs_on_extracts_match_reference_simulation(spark, awkward_dir):
    history = [
        (row["created_at"], row["customer_id"])
        for row in read_extract_rows(awkward_dir, CONTACTS)
    ]
    scores, expected = (
        collect_rows(run_reference_sql(awkward_dir, "scores_at_moments")),
        [],
    )
    for as_of in (AS_OF, AS_OF + 5 * MINUTE, AS_OF + 7 * DAY):
        in_cooldown = {
            key for ts, key in history + expected if ts and ts > as_of - 7 * DAY
        }
        ranked = sorted(
            (-row["churn_score"], row["customer_id"])
            for row in scores
            if row["computed_at"] == as_of and row["risk_class"] == "HIGH"
        )
        expected += [(as_of, key) for _, key in ranked if key not in in_cooldown][:50]
    new_contacts = outreach.retention_cooldown(spark, awkward_dir)
    assert values(new_contacts, "created_at", "customer_id") == sorted(expected) != []


def test_every_candidate_gets_personalised_draft(spark, warehouse, sample_dir):
    warehouse.attach_extracts(sample_dir, [CUSTOMERS, CONTACTS])
    scores = build_minimal_scores(spark, sample_dir, AS_OF)
    drafts = collect_by_key(draft_backlog(warehouse, scores, AS_OF, OFFLINE_POLICY))
    profiles = collect_by_key(run_reference_sql(sample_dir, "current_customers"))
    assert set(drafts) == set(
        collect_by_key(run_reference_sql(sample_dir, "retention_candidates"))
    )
    for key, draft in drafts.items():
        assert profiles[key]["full_name"].strip() in draft["generated_email"]


def test_cycle_recovers_from_crash_after_every_stage(spark, warehouse, awkward_dir):
    warehouse.attach_extracts(awkward_dir, BASE_TABLES)
    feed_path = extract_path(awkward_dir, MESSAGES)
    assert (
        run_with_crashes(
            lambda: run_cycle(warehouse, feed_path, FEED_END, OFFLINE_POLICY)
        )
        >= 4
    )
    assert_results_equal(
        spark.table("analyst_view"),
        run_reference_sql(awkward_dir, "events_to_outreach"),
    )
