"""Select retention candidates from churn scores and draft their emails."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.bootstrap import load_extract
from holdfast.jobs.parallel import run_in_parallel
from holdfast.jobs.refresh import REFRESH_INTERVAL
from holdfast.jobs.retention import RetentionPolicy, run_retention
from holdfast.models.text import first_sentence
from holdfast.operators import generation, history, households, outreach
from holdfast.operators.contacts import COOLDOWN, recent_contacts
from holdfast.operators.generation import TextModel
from holdfast.operators.relational import union_by_name
from holdfast.plans.inputs import (
    EXTRACT_TIME,
    FEED_END,
    HISTORY_END,
    HISTORY_START,
    OFFLINE_POLICY,
    build_minimal_scores,
    scratch_warehouse,
)
from holdfast.schemas import ACCOUNTS, BASE_TABLES, CASES, CONTACTS, CUSTOMERS, MESSAGES
from holdfast.sources.extracts import extract_path, read_bank, read_extract
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.cycle import run_cycle


def last_contact(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return customers in their cooldown period, with the timestamp of their latest email."""
    return recent_contacts(read_extract(spark, data_dir, CONTACTS), as_of)


def retention_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return all high-risk customers who are outside their cooldown period."""
    contacts = read_extract(spark, data_dir, CONTACTS)
    return outreach.retention_candidates(
        build_minimal_scores(spark, data_dir, as_of), contacts, as_of
    )


def household_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return one retention candidate per household, applying the cooldown at household level."""
    customers, accounts, contacts = (
        read_extract(spark, data_dir, spec) for spec in (CUSTOMERS, ACCOUNTS, CONTACTS)
    )
    members = households.customer_households(customers, accounts)
    return outreach.household_candidates(
        build_minimal_scores(spark, data_dir, as_of), members, contacts, as_of
    )


def retention_batch(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the customers a retention run would contact at ``as_of`` (dry run)."""
    contacts = read_extract(spark, data_dir, CONTACTS)
    return outreach.retention_batch(
        build_minimal_scores(spark, data_dir, as_of), contacts, as_of
    )


def retention_prompts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    template: str = outreach.PROMPT_TEMPLATE,
) -> DataFrame:
    """Build the text model prompt for each candidate's retention email."""
    candidates = retention_candidates(spark, data_dir, as_of)
    customers = read_extract(spark, data_dir, CUSTOMERS)
    return outreach.retention_prompts(candidates, customers, template).drop(
        "churn_score"
    )


def retention_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    policy: RetentionPolicy = OFFLINE_POLICY,
) -> DataFrame:
    """Draft emails for the top 50 candidates and append them to a copy of the contact log."""
    warehouse = _create_contact_warehouse(spark, data_dir)
    return run_retention(
        warehouse, build_minimal_scores(spark, data_dir, as_of), as_of, policy
    ).contacts


def retention_cooldown(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run retention on one contact log at ``as_of``, five minutes later and at cooldown expiry."""
    warehouse = _create_contact_warehouse(spark, data_dir)
    runs = [
        run_retention(
            warehouse,
            build_minimal_scores(spark, data_dir, run_at),
            run_at,
            OFFLINE_POLICY,
        ).contacts
        for run_at in (as_of, as_of + REFRESH_INTERVAL, as_of + COOLDOWN)
    ]
    return union_by_name(runs).select(
        "created_at", "customer_id", "churn_score", "intervention_id"
    )


def outreach_coverage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """List each high-risk period in a date range, and whether and when the customer was emailed."""
    daily_scores = history.score_history(
        read_bank(spark, data_dir), first_day, last_day
    )
    return history.outreach_coverage(
        daily_scores, read_extract(spark, data_dir, CONTACTS)
    )


def generate_text(
    spark: SparkSession, data_dir: str, model: TextModel = first_sentence
) -> DataFrame:
    """Run a text model on every support transcript, recording failures per case."""
    cases = read_extract(spark, data_dir, CASES).select("case_id", "transcript_text")
    return generation.generate_text(cases, model, "transcript_text").drop(
        "transcript_text"
    )


def events_to_outreach(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_END
) -> DataFrame:
    """Run one end-to-end cycle: load, ingest, score, draft emails and serve the analyst view."""
    warehouse = scratch_warehouse(spark, data_dir)
    run_in_parallel(
        spark, partial(load_extract, warehouse, data_dir, validate=False), BASE_TABLES
    )
    return run_cycle(warehouse, extract_path(data_dir, MESSAGES), as_of, OFFLINE_POLICY)


def _create_contact_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = scratch_warehouse(spark, data_dir, CUSTOMERS)
    load_extract(warehouse, data_dir, CONTACTS, validate=False)
    return warehouse
