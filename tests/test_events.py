"""Tests for message decoding and encoding. All bodies, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date, datetime, time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.operators.events import (
    ROUTES,
    decode_messages,
    encode_messages,
    parse_messages,
    parse_wires,
    route_messages,
    payload_fields,
)
from holdfast.plans.events import publish_events
from holdfast.schemas import MESSAGES, TRANSACTIONS
from tests.support import (
    AS_OF,
    make_message_body,
    read_extract_rows,
    make_df,
    make_message_rows,
    get_single_row,
    physical_plan,
    collect_rows,
    values,
)

TXN = {
    "transaction_ref": "T",
    "account_id": "A",
    "posting_date": AS_OF.isoformat(),
    "amount": 1.5,
}
LOG = {
    "log_id": "L",
    "customer_id": "C",
    "event_timestamp": "2024-03-10T02:30:00.000001",
}
USER = {"customer_id": "C", "full_name": "Ada", "join_date": "2024-02-29"}


def make_txn_message(**overrides) -> str:
    return make_message_body("TXN", TXN | overrides)


# Message bodies keyed by expected rejection reason; None means the message is valid.
MESSAGE_BODIES = {
    None: [
        make_txn_message(),
        json.dumps(TXN),
        json.dumps({"payload": TXN}),
        json.dumps(LOG | {"event_type": "LOG"}),
        f" \n{make_message_body('USER', USER)}\t",
        make_txn_message(amount="-1.5e2"),
        make_txn_message(account_id=""),
        make_txn_message(account_id="🍜" * 20),
        make_txn_message(extra={"nested": [1]}),
        make_txn_message(merchant_description='{"looks": ["nested"]}'),
        make_txn_message(merchant_description="m" * 300),
        make_message_body(
            "USER", USER | {"created_at": "ignored", "risk_profile_score": None}
        ),
    ],
    "bad_json": [
        None,
        "",
        " ",
        make_txn_message()[:-1],
        make_txn_message() + " trailing",
        f"{make_txn_message()},{make_txn_message()}",
        make_txn_message() + ", 1]",
        make_txn_message().replace('"', "'"),
        make_txn_message(amount=float("nan")),
        "[" * 5000,
    ],
    "not_object": [
        "null",
        "7",
        '"ping"',
        f"[{make_txn_message()}]",
        json.dumps(make_txn_message()),
    ],
    "unknown_type": [
        make_message_body(event_type, TXN)
        for event_type in ("txn", "TXN ", "LOGIN", None, 1, ["TXN"], {"a": 1})
    ],
    "bad_payload": [
        make_message_body("TXN", payload)
        for payload in (None, 1, [TXN], json.dumps(TXN))
    ],
    "missing_required": [
        "{}",
        make_txn_message(amount=None),
        make_txn_message(account_id=None, posting_date="soon"),
        make_message_body("LOG", TXN),
        make_message_body("TXN", {name.upper(): value for name, value in TXN.items()}),
    ],
    "bad_value": [
        *(
            make_txn_message(amount=amount)
            for amount in ("", "1,5", "1d", "NaN", "1e999", True, [1])
        ),
        *(
            make_txn_message(posting_date=ts)
            for ts in ("2024-01-31", "2024-02-30T00:00:00", 1706659200)
        ),
        *(
            make_txn_message(posting_date=f"2024-01-31T00:00:00{suffix}")
            for suffix in ("Z", ".1234567", "\n")
        ),
        make_txn_message(posting_date="2024-01-31T24:00:00"),
        make_txn_message(channel_id={"name": "ATM"}),
        make_txn_message(channel_id=[], account_id="a" * 21),
        make_message_body("USER", USER | {"join_date": "2023-02-29"}),
    ],
    "too_long": [
        make_txn_message(account_id="a" * 21),
        make_message_body("LOG", LOG | {"page_url": "/" * 256}),
    ],
}


def make_messages_df(spark, bodies):
    return make_df(spark, MESSAGES, make_message_rows(bodies))


def test_assigns_first_matching_rejection_reason(spark):
    expected = {
        body: reason for reason, bodies in MESSAGE_BODIES.items() for body in bodies
    }
    decoded_df = decode_messages(make_messages_df(spark, expected))
    assert dict(values(decoded_df, "body", "reason")) == expected


def test_descriptive_transaction_fields_are_defaulted_and_truncated(spark):
    body = make_txn_message(
        merchant_description="🍜" * 300, merchant_category_code=5411, channel_id=None
    )
    assert get_single_row(parse_messages(make_messages_df(spark, [body]), "TXN")) == {
        "msg_offset": 0,
        **TXN,
        "posting_date": AS_OF,
        "transaction_code": "",
        "merchant_description": "🍜" * 255,
        "merchant_category_code": "5411",
        "channel_id": "",
    }


def test_log_preserves_nulls_microseconds_and_payload_event_type(spark):
    body = make_message_body(
        "LOG", LOG | {"event_type": "LOGIN", "page_url": "", "error_code": True}
    )
    assert get_single_row(parse_messages(make_messages_df(spark, [body]), "LOG")) == {
        "msg_offset": 0,
        **LOG,
        "event_type": "LOGIN",
        "event_timestamp": datetime(2024, 3, 10, 2, 30, 0, 1),
        "device_os": None,
        "page_url": "",
        "error_code": "true",
    }


def test_registration_created_at_uses_arrival_time(spark):
    body = make_message_body("USER", USER | {"created_at": "2001-01-01T00:00:00"})
    row = get_single_row(parse_messages(make_messages_df(spark, [body]), "USER"))
    assert (row["join_date"], row["created_at"]) == (date(2024, 2, 29), AS_OF)


def test_matches_unicode_escaped_event_type_and_transaction_code(spark):
    def escape_char(body, char):
        return body.replace(char, "\\" + f"u{ord(char):04x}")

    log_body = escape_char(make_message_body("LOG", LOG), "O")
    wire_body = escape_char(make_txn_message(transaction_code="WIRE_OUT"), "W")
    assert "LOG" not in log_body and "WIRE_OUT" not in wire_body
    messages_df = make_messages_df(
        spark,
        [log_body, wire_body, make_txn_message(merchant_description="LOG WIRE_OUT")],
    )
    assert values(parse_messages(messages_df, "LOG"), "msg_offset") == [0]
    assert values(parse_wires(messages_df), "msg_offset") == [1]


def get_expected_route(body: str) -> str:
    """Return the expected route or rejection reason, using Python's JSON parser as a reference."""
    try:
        message = json.loads(body)
    except ValueError:
        return "bad_json"
    match message:
        case {"event_type": event_type} if event_type not in tuple(ROUTES):
            return "unknown_type"
        case {"payload": payload} if not isinstance(payload, dict):
            return "bad_payload"
        case {"event_type": event_type}:
            return event_type
        case dict():
            return "TXN"
    return "not_object"


def test_fuzzed_message_routing_matches_reference_parser(spark):
    rng, bodies = random.Random(3), []
    for _ in range(3000):
        body = rng.choice(
            [
                make_txn_message(),
                make_message_body("LOG", LOG),
                json.dumps(TXN),
                make_message_body("USER", []),
            ]
        )
        position = rng.randrange(len(body) + 1)
        noise = "".join(rng.choices('{}[]",:\\ \n0e.-x', k=rng.randrange(3)))
        bodies.append(body[:position] + noise + body[position + rng.randrange(3) :])
    routed_df = route_messages(make_messages_df(spark, bodies))
    for body, route, reason in values(routed_df, "body", "route", "reason"):
        assert [outcome for outcome in (route, reason) if outcome] == [
            get_expected_route(body)
        ], body


ledger_rows = st.fixed_dictionaries(
    {
        field.name: st.text(max_size=field.limit)
        for field in TRANSACTIONS.fields
        if field.limit
    }
    | {
        "posting_date": st.datetimes(),
        "amount": st.floats(allow_nan=False, allow_infinity=False),
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(ledger_rows, min_size=1, max_size=40))
def test_encode_decode_round_trip_preserves_rows(spark, rows):
    encoded_rows = collect_rows(
        encode_messages({"TXN": make_df(spark, TRANSACTIONS, rows)})
    )
    parsed_df = parse_messages(
        make_messages_df(spark, [row["body"] for row in encoded_rows]), "TXN"
    )
    assert collect_rows(parsed_df.drop("msg_offset")) == rows


@pytest.mark.parametrize("extracts", ["sample_dir", "awkward_dir"])
def test_published_messages_match_source_rows(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    expected = Counter()
    for route, spec in ROUTES.items():
        for row in read_extract_rows(data_dir, spec):
            event_time = row.get(spec.event_time) or datetime.combine(
                row["join_date"], time()
            )
            payload = tuple(
                (field.name, row[field.name]) for field in payload_fields(route)
            )
            expected[route, row[spec.key], event_time, payload] += 1

    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    actual = Counter()
    for row in collect_rows(publish_events(spark, data_dir)):
        message = json.loads(row["body"])
        assert list(message) == ["event_type", "payload"]
        payload = message["payload"]
        for field in payload_fields(message["event_type"]):
            if field.type in parsers:
                payload[field.name] = parsers[field.type](payload[field.name])
        actual[
            row["event_type"],
            row["record_id"],
            row["event_time"],
            tuple(payload.items()),
        ] += 1
    assert actual == expected


def test_downstream_filter_does_not_duplicate_json_parsing(spark):
    parsed_df = parse_messages(
        make_messages_df(spark, [make_txn_message()]), "TXN"
    ).where("amount > 1")
    assert physical_plan(parsed_df).count("parseJson") == 1
