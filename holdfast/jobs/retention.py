"""Draft and log retention emails. This module does not send email."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import stable_id
from holdfast.functions.times import timestamp_literal, to_ticks
from holdfast.models.text import configured_model, model_name
from holdfast.operators.contacts import COOLDOWN
from holdfast.operators.generation import TextModel, generate_text
from holdfast.operators.materialize import cached
from holdfast.operators.outreach import (
    PROMPT_TEMPLATE,
    MAX_CONTACTS_PER_RUN,
    outside_cooldown,
    retention_batch,
    retention_candidates,
    retention_prompts,
)
from holdfast.schemas import CONTACTS, CUSTOMERS, TableSpec
from holdfast.sources.tables import format_batch_name
from holdfast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stores every model response. A failed draft has an error message and no email.
DRAFTS = TableSpec.of(
    "email_drafts",
    run="string",
    customer_id="string",
    churn_score="double",
    prompt="string",
    model="string",
    generated_email="string",
    error_text="string",
    created_at="timestamp_ntz",
)

# Write the backlog in batches of about this size to limit the paid model calls lost on failure.
DRAFTS_PER_WRITE = 100_000

# Minimum number of prompts that justifies an additional worker.
_PROMPTS_PER_WORKER = 25


@dataclass(frozen=True)
class RetentionPolicy:
    """Contact limits, model settings, and concurrency and rate limits for a retention run.

    If ``workers`` is unset, every core in the cluster may call the model.
    """

    model: TextModel
    cap: int = MAX_CONTACTS_PER_RUN
    cooldown: timedelta = COOLDOWN
    template: str = PROMPT_TEMPLATE
    workers: int | None = None
    calls_per_second: float | None = None


def configured_policy(spark: SparkSession) -> RetentionPolicy:
    """The standard policy with the model and limits of the ``spark.holdfast.model.*`` settings."""
    workers = spark.conf.get("spark.holdfast.model.workers", None)
    rate_limit = spark.conf.get("spark.holdfast.model.callsPerSecond", None)
    return RetentionPolicy(
        model=configured_model(spark),
        workers=int(workers) if workers else None,
        calls_per_second=float(rate_limit) if rate_limit else None,
    )


@dataclass(frozen=True)
class RetentionRun:
    """The contacts stored under a run's name, and how many of them this call added."""

    contacts: DataFrame
    logged: int


def run_retention(
    warehouse: Warehouse,
    scores: DataFrame,
    as_of: datetime,
    policy: RetentionPolicy,
    name: str | None = None,
    first: DataFrame | None = None,
) -> RetentionRun:
    """Draft emails for the highest-priority candidates and append them to the contact log.

    Runs are idempotent by ``name``, which is derived from ``as_of`` by default: a rerun does not
    select more customers. Drafts are persisted before logging, so a restart does not repeat paid
    model calls. Customers whose drafts failed are not logged and stay eligible. Runs on the same
    warehouse must not overlap, and a run with an earlier ``as_of`` than a completed run adds
    nothing. Candidates in ``first`` take priority over all others.
    """
    name = name or format_batch_name("retention", to_ticks(as_of))
    contacts = warehouse.table(CONTACTS)
    drafts = warehouse.table(DRAFTS)
    if contacts.has(name):
        return RetentionRun(get_run_contacts(warehouse, name), 0)

    selected = retention_batch(
        scores, contacts.read(), as_of, policy.cap, policy.cooldown, first
    )
    prompts = retention_prompts(
        selected, warehouse.table(CUSTOMERS).read(), policy.template
    )
    drafts.append(_generate_drafts(prompts, policy.cap, as_of, policy, name), name)
    # After a restart the drafts may be stale, and another run may have contacted these customers.
    valid_drafts = drafts.read().where(F.col("run") == name).where("error_text IS NULL")
    entries = outside_cooldown(
        valid_drafts, contacts.read(), as_of, policy.cooldown
    ).select(
        stable_id(F.lit(name), F.col("customer_id")).alias("intervention_id"),
        "customer_id",
        "churn_score",
        "generated_email",
    )
    contacts.append(entries, name, written_at=as_of)
    new_contacts = get_run_contacts(warehouse, name)
    run = RetentionRun(new_contacts, new_contacts.count())
    log.info("%s logged %d emails", name, run.logged)
    return run


def get_run_contacts(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the contact log rows added by the named run."""
    expected_id = stable_id(F.lit(name), F.col("customer_id"))
    return (
        warehouse.table(CONTACTS).read().where(F.col("intervention_id") == expected_id)
    )


def draft_backlog(
    warehouse: Warehouse,
    scores: DataFrame,
    as_of: datetime,
    policy: RetentionPolicy,
) -> DataFrame:
    """Store a draft for every candidate for review, without applying the cap or logging contacts.

    A rerun with the same ``as_of`` generates only the missing drafts.
    Returns all successful drafts for ``as_of``, plus the failures from this call.
    """
    drafts = warehouse.table(DRAFTS)
    campaign = f"backlog-{to_ticks(as_of)}"
    marks = drafts.marks()
    existing = drafts.read().where(F.col("run") == campaign).where("error_text IS NULL")
    backlog = retention_candidates(
        scores, warehouse.table(CONTACTS).read(), as_of, policy.cooldown
    )
    missing = backlog.join(existing, "customer_id", "left_anti")
    prompts = retention_prompts(
        missing, warehouse.table(CUSTOMERS).read(), policy.template
    )
    with cached(prompts):
        n_prompts = prompts.count()
        n_batches = math.ceil(n_prompts / DRAFTS_PER_WRITE)
        for bucket in range(n_batches):
            batch = prompts.where(
                F.pmod(F.xxhash64("customer_id"), n_batches) == bucket
            )
            name = format_batch_name("backlog", drafts.last_number("backlog") + 1)
            drafts.append(
                _generate_drafts(
                    batch, n_prompts // n_batches, as_of, policy, campaign
                ),
                name,
            )
    return existing.unionByName(
        drafts.added(marks, drafts.marks()).where(F.col("run") == campaign)
    )


def _generate_drafts(
    prompts: DataFrame,
    n_prompts: int,
    as_of: datetime,
    policy: RetentionPolicy,
    run: str,
) -> DataFrame:
    max_workers = policy.workers or prompts.sparkSession.sparkContext.defaultParallelism
    workers = max(1, min(max_workers, n_prompts // _PROMPTS_PER_WORKER))
    responses = generate_text(
        prompts, policy.model, workers=workers, calls_per_second=policy.calls_per_second
    )
    has_reply = r"reply RLIKE r'\S'"
    return responses.select(
        F.lit(run).alias("run"),
        "customer_id",
        "churn_score",
        "prompt",
        F.lit(model_name(policy.model)).alias("model"),
        F.expr(f"if({has_reply}, reply, NULL) AS generated_email"),
        F.expr(
            f"if({has_reply}, NULL, coalesce(error_text, 'the reply was empty')) AS error_text"
        ),
        timestamp_literal(as_of).alias("created_at"),
    )
