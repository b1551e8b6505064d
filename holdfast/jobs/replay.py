"""Repair and reingest quarantined messages.

Stored rejects are immutable. A replay records each message whose validation result changes, and
the current quarantine is derived by applying those changes to the rejects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.jobs.parallel import run_in_parallel
from holdfast.operators.events import ROUTES, accepted_rows, decode_messages
from holdfast.operators.materialize import cached
from holdfast.operators.repairs import repair_envelope
from holdfast.schemas import REJECTS
from holdfast.sources.tables import format_batch_name
from holdfast.sources.warehouse import Warehouse

# ``reason`` is the rejection reason for the repaired body, or null if the message was recovered.
REPLAYS = REJECTS.extended(
    "replayed_rejects", old_reason="string", repaired_body="string"
)

_WRITER = "replay"


def quarantined_messages(warehouse: Warehouse) -> DataFrame:
    """Return unrecovered rejects with their original body and current rejection reason."""
    rejects, (replays, marks) = (
        warehouse.table(REJECTS).read(),
        warehouse.table(REPLAYS).contents(),
    )
    if not marks:
        return rejects
    still_rejected = replays.where("reason IS NOT NULL").select(*REJECTS.columns)
    superseded = replays.withColumn("reason", F.col("old_reason")).select(
        *REJECTS.columns
    )
    return rejects.union(still_rejected).exceptAll(superseded)


def replay_rejects(
    warehouse: Warehouse, repair: Callable[[Column], Column] = repair_envelope
) -> int:
    """Apply ``repair`` to each quarantined body, revalidate it and return the number recovered.

    Recovered messages are routed to their tables with their original arrival time. Validation
    results are written first, and each call starts by completing the previous replay, so crashes
    and retries never lose or duplicate a message.
    """
    _route_latest_replay(warehouse)
    repaired = quarantined_messages(warehouse).withColumns(
        {
            "body": repair(F.col("body")),
            "original": F.col("body"),
            "old_reason": F.col("reason"),
        }
    )
    decoded = decode_messages(repaired, carried=("original", "old_reason"))
    changed = decoded.where("NOT reason <=> old_reason").selectExpr(
        "msg_offset",
        "received_at",
        "reason",
        "old_reason",
        "body AS repaired_body",
        "original AS body",
    )
    with cached(changed):
        if not changed.isEmpty():
            replays = warehouse.table(REPLAYS)
            replays.append(
                changed, format_batch_name(_WRITER, replays.last_number(_WRITER) + 1)
            )
            _route_latest_replay(warehouse)
        return changed.where("reason IS NULL").count()


def recovered_messages(replays: DataFrame) -> DataFrame:
    """Decode the messages recovered by ``replays``, preserving their ``old_reason``."""
    repaired = replays.where("reason IS NULL").withColumn(
        "body", F.col("repaired_body")
    )
    return decode_messages(repaired, carried=("old_reason",))


def _route_latest_replay(warehouse: Warehouse) -> None:
    replays = warehouse.table(REPLAYS)
    batch_id = replays.last_number(_WRITER)
    if all(
        warehouse.table(spec).last_number(_WRITER) == batch_id
        for spec in ROUTES.values()
    ):
        return
    decoded = recovered_messages(
        replays.added({_WRITER: batch_id}, {_WRITER: batch_id + 1})
    )

    def write_route(route: str) -> None:
        accepted = accepted_rows(decoded, route).drop("msg_offset")
        warehouse.table(ROUTES[route]).append(
            accepted, format_batch_name(_WRITER, batch_id)
        )

    run_in_parallel(warehouse.spark, write_route, ROUTES)
