"""Refresh the stored feature and prediction tables.

A trailing window changes even without new data, so schedule a full or incremental refresh every
five minutes. Both tables are published atomically: readers see either the old snapshot or the new
one, and a failed refresh leaves the old snapshot current.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.times import TICK, as_utc, timestamp_literal
from holdfast.operators.customers import account_holders, filter_by_customers
from holdfast.operators.features import customer_features
from holdfast.operators.incremental import affected_customers, filter_bank
from holdfast.operators.relational import splittable_join, union_by_name
from holdfast.operators.scoring import (
    STANDARD_RULES,
    ScoringRules,
    churn_predictions,
    score_features,
)
from holdfast.schemas import CUSTOMERS, TableSpec
from holdfast.sources.folders import Folder
from holdfast.sources.tables import BatchMarkers, Snapshots
from holdfast.sources.warehouse import Warehouse

REFRESH_INTERVAL = timedelta(minutes=5)

FEATURE_TABLE = TableSpec.of(
    "customer_features",
    customer_id="string",
    txn_count_30d="bigint",
    total_spend_30d="double",
    wire_out_30d="double",
    error_count_30d="bigint",
    support_cases_30d="bigint",
    avg_sentiment="double",
    active_days_30d="bigint",
    computed_at="timestamp_ntz",
)

PREDICTION_TABLE = TableSpec.of(
    "churn_predictions",
    customer_id="string",
    full_name="string",
    segment="string",
    email="string",
    churn_score="double",
    risk_class="string",
    computed_at="timestamp_ntz",
)


class ScoreSnapshot:
    """Published features and predictions, with their as-of time, rules and batch markers.

    An incremental snapshot stores only the customers recomputed since its ``base``, the latest
    full refresh, and reads all other customers from that base.
    """

    def __init__(self, folder: Folder) -> None:
        metadata = folder.read_note("refresh")
        self.folder = folder
        self.base = folder.sibling(metadata["base"]) if metadata["base"] else None
        self.as_of = datetime.fromisoformat(metadata["as_of"])
        self.rules = ScoringRules.from_dict(metadata["rules"])
        self.marks = metadata["marks"]

    def features(self) -> DataFrame:
        """Return the features, one row per customer."""
        return self._read(FEATURE_TABLE)

    def predictions(self) -> DataFrame:
        """Return the predictions, one row per registration."""
        return self._read(PREDICTION_TABLE)

    def scores(self) -> DataFrame:
        """Return each customer's features, score and tier without joining the prediction table."""
        return score_features(self.features(), self.rules)

    def written(self, spec: TableSpec) -> DataFrame:
        """Return the rows this refresh wrote to the given table, excluding the base snapshot."""
        return self.folder.scan(spec.ddl, [self.folder / spec.name])

    def _read(self, spec: TableSpec) -> DataFrame:
        df = self.written(spec)
        if self.base:
            base_df = self.base.scan(spec.ddl, [self.base / spec.name])
            df = union_by_name(
                [df, splittable_join(base_df, df, ["customer_id"], "left_anti")]
            )
        return df.withColumn("computed_at", timestamp_literal(self.as_of))


def has_scores(warehouse: Warehouse) -> bool:
    """Return whether a score snapshot has been published."""
    return _snapshots(warehouse).exists()


def current_snapshot(warehouse: Warehouse) -> ScoreSnapshot:
    """Return the most recently published snapshot."""
    return ScoreSnapshot(_snapshots(warehouse).current())


def previous_snapshot(warehouse: Warehouse, snapshot: ScoreSnapshot) -> ScoreSnapshot:
    """Return the last published snapshot with an as-of time before ``snapshot.as_of``."""
    return snapshot_at(warehouse, snapshot.as_of - TICK)


def snapshot_at(warehouse: Warehouse, moment: datetime) -> ScoreSnapshot:
    """Return the last published snapshot with an as-of time at or before ``moment``."""
    for snapshot in map(ScoreSnapshot, reversed(_snapshots(warehouse).versions())):
        if snapshot.as_of <= moment:
            return snapshot
    raise FileNotFoundError(f"there is no refresh up to {moment} to compare with")


def refresh(
    warehouse: Warehouse, as_of: datetime, rules: ScoringRules = STANDARD_RULES
) -> ScoreSnapshot:
    """Recompute every customer's features at ``as_of``, score them and publish both tables."""
    marks = warehouse.marks()
    features = customer_features(
        warehouse.bank(as_of - rules.window), as_of, rules.window
    )
    with _publish_snapshot(warehouse, as_of, rules, marks) as staging:
        _write_snapshot_tables(warehouse, staging, features, rules)
    return current_snapshot(warehouse)


def refresh_incrementally(
    warehouse: Warehouse, as_of: datetime, rules: ScoringRules = STANDARD_RULES
) -> ScoreSnapshot:
    """Produce the same result as ``refresh``, recomputing only customers with new or expired rows.

    Each call writes those customers plus the delta accumulated since the last full refresh, so run
    ``refresh`` periodically. Falls back to a full refresh on the first run, when ``as_of`` moves
    backwards or when the rules change.
    """
    as_of = as_utc(as_of)
    previous = current_snapshot(warehouse) if has_scores(warehouse) else None
    if not previous or as_of < previous.as_of or rules != previous.rules:
        return refresh(warehouse, as_of, rules)

    # Capture markers before reading the tables, so a batch landing in between is reprocessed later.
    marks = warehouse.marks()
    bank = warehouse.bank(since=as_of - rules.window)
    expired = warehouse.bank(previous.as_of - rules.window, as_of - rules.window)
    affected = affected_customers(
        bank.accounts, warehouse.added(previous.marks, marks), expired
    )
    with _publish_snapshot(
        warehouse, as_of, rules, marks, previous.base or previous.folder
    ) as staging:
        ids = (staging / "affected_customers").store(affected)
        holders = account_holders(filter_by_customers(bank.accounts, ids))
        filtered_bank = filter_bank(
            bank, ids, (staging / "affected_accounts").store(holders)
        )
        features = customer_features(filtered_bank, as_of, rules.window)
        if previous.base:
            unchanged = previous.written(FEATURE_TABLE).join(
                ids, "customer_id", "left_anti"
            )
            features = features.unionByName(unchanged)
        _write_snapshot_tables(warehouse, staging, features, rules)
    return current_snapshot(warehouse)


def _snapshots(warehouse: Warehouse) -> Snapshots:
    return Snapshots(warehouse.folder / "scores")


@contextmanager
def _publish_snapshot(
    warehouse: Warehouse,
    as_of: datetime,
    rules: ScoringRules,
    marks: Mapping[str, BatchMarkers],
    base: Folder | None = None,
) -> Iterator[Folder]:
    with _snapshots(warehouse).publishing() as staging:
        yield staging
        metadata = {
            "as_of": as_utc(as_of).isoformat(),
            "rules": rules.to_dict(),
            "marks": marks,
        }
        staging.write_note("refresh", metadata | {"base": base and base.name})


def _write_snapshot_tables(
    warehouse: Warehouse, folder: Folder, features: DataFrame, rules: ScoringRules
) -> None:
    scores = score_features((folder / FEATURE_TABLE.name).store(features), rules)
    predictions = churn_predictions(scores, warehouse.table(CUSTOMERS).read())
    predictions.write.parquet((folder / PREDICTION_TABLE.name).path)
