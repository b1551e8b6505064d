"""Tests for exactly-once replay of repaired rejects, using synthetic malformed messages."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from holdfast.jobs.replay import quarantined_messages, replay_rejects
from holdfast.operators.repairs import repair_envelope
from holdfast.plans.streams import ingested_records, rejects_replay
from holdfast.schemas import MESSAGES, TRANSACTIONS
from holdfast.streaming.ingest import store_batch
from tests.support import (
    assert_results_equal,
    collect_by_key,
    make_message_body,
    read_extract_rows,
    make_df,
    make_message_rows,
    posting,
    run_with_crashes,
    run_reference_sql,
    values,
    write_extracts,
)


def repaired(body: str | None) -> str | None:
    def unwrap_singleton(value):
        return value[0] if isinstance(value, list) and len(value) == 1 else value

    def try_parse(text):
        try:
            return [json.loads(text)]
        except (TypeError, ValueError):
            return []

    if not try_parse(body):
        return body
    message = unwrap_singleton(try_parse(body)[0])
    if isinstance(message, dict):
        if "payload" in message:
            decoded = [
                value
                for value in try_parse(message["payload"])
                if isinstance(value, dict)
            ]
            message["payload"] = unwrap_singleton(decoded or message["payload"])
        if isinstance(message.get("event_type"), str):
            message["event_type"] = message["event_type"].strip(" ").upper()
    return (
        body
        if [message] == try_parse(body)
        else json.dumps(message, separators=(",", ":"))
    )


def test_repair_applies_each_rule_once_and_preserves_other_content(spark):
    bodies = [
        None,
        "",
        "[[{}]]",
        "[1, 2]",
        "[null]",
        '["a"]',
        "[{}] x",
        '{"a":  1}',
        '[{"a": null}]',
    ]
    payloads = [[{"a": 1}], [[{}]], ["{}"], '{"a": 1}', "[{}]", "{} x", [None], [1, 2]]
    bodies += [
        make_message_body(event_type, payload)
        for event_type in (" txn\t", "LOG", 7, None)
        for payload in payloads
    ]
    messages = make_df(spark, MESSAGES, make_message_rows(bodies))
    actual = values(
        messages.withColumn("body", repair_envelope(F.col("body"))),
        "msg_offset",
        "body",
    )
    assert actual == list(enumerate(map(repaired, bodies)))


def test_replay_writes_exactly_once_across_crashes_and_reruns(spark, warehouse):
    fixable = make_message_body("txn", [posting(2.0)])
    unfixable = make_message_body("txn", {})
    bodies = [make_message_body("TXN", posting(1.0)), fixable, fixable, unfixable, None]
    store_batch(warehouse, make_df(spark, MESSAGES, make_message_rows(bodies)), "feed")
    assert run_with_crashes(lambda: replay_rejects(warehouse)) == 2
    assert replay_rejects(warehouse) == 0
    assert values(warehouse.table(TRANSACTIONS).read(), "amount") == [1.0, 2.0, 2.0]
    quarantined = values(quarantined_messages(warehouse), "reason", "body")
    assert quarantined == [("bad_json", None), ("missing_required", unfixable)]

    assert replay_rejects(warehouse, lambda body: F.lit(bodies[0])) == 2
    assert values(ingested_records(warehouse), "target") == [TRANSACTIONS.name] * 5


def test_replay_query_matches_ingestion_of_repaired_rejects(spark, large_dir, tmp_path):
    rejected = collect_by_key(
        run_reference_sql(large_dir, "rejected_events"), "msg_offset"
    )
    messages = [
        row
        for row in read_extract_rows(large_dir, MESSAGES)
        if row["msg_offset"] in rejected
    ]
    repaired_tables = {
        MESSAGES: [row | {"body": repaired(row["body"])} for row in messages]
    }
    expected = run_reference_sql(
        write_extracts(tmp_path, repaired_tables), "stream_ingest"
    )
    result = rejects_replay(spark, large_dir)
    assert_results_equal(result.drop("msg_offset", "old_reason"), expected)
    old_reasons = sorted((offset, row["reason"]) for offset, row in rejected.items())
    assert values(result, "msg_offset", "old_reason") == old_reasons
    assert len(set(expected["target"].to_pylist())) > 1
