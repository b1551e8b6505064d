"""Synthetic extracts that cover the edge cases the table schemas allow.

Values are sampled from small pools, so ids repeat across owners and days, timestamps collide and
fall exactly on window boundaries, totals hit thresholds, and one customer has a third of the facts.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from holdfast.functions.times import TICK
from holdfast.schemas import (
    ACCOUNTS,
    CASES,
    CONTACTS,
    CUSTOMERS,
    LABELS,
    LOGS,
    MESSAGES,
    SEARCH_REQUESTS,
    TRANSACTIONS,
)
from tests.support import AS_OF, DAY, HOUR, MINUTE, make_message_body, write_extracts

_CUSTOMER_COUNT = 120
_DAYS_AGO = (-2, 0, 0, 1, 1, 2, 7, 7, 8, 14, 27, 30, 30, 31, 37, 60, 61)
_TIMES_OF_DAY = (
    0 * HOUR,
    0 * HOUR,
    TICK,
    -TICK,
    5 * MINUTE,
    30 * MINUTE,
    HOUR + TICK,
    23 * HOUR,
)
# A pre-epoch timestamp, and one that falls in New York's daylight saving gap.
_EDGE_CASE_TIMESTAMPS = (
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2024, 3, 10, 2, 30),
)
_ERROR_CODES = (
    None,
    None,
    None,
    "",
    "???",
    "ERR_500",
    "err-500",
    "ERR_500_RETRY_500",
    "ÉCHEC_RÉSEAU",
)
_MALFORMED_BODIES = (
    None,
    "",
    "{",
    "null",
    "[]",
    '"ping"',
    '{"event_type": "txn"}',
    '{"payload": 1}',
    "{} x",
)


def write_awkward_extracts(folder: Path, seed: int = 7) -> str:
    generator = _RandomRowGenerator(seed)
    tables = {
        CUSTOMERS: generator.rows(generator.customer, 200),
        ACCOUNTS: generator.rows(generator.account, 170),
        TRANSACTIONS: generator.rows(generator.posting, 1500),
        LOGS: generator.rows(generator.log, 1300),
        CASES: generator.rows(generator.case, 900),
        CONTACTS: [generator.contact(index) for index in range(90)],
        MESSAGES: generator.messages(1800),
        LABELS: [
            {"customer_id": f"C{index}", "churned": generator.random() < 0.4}
            for index in range(20, _CUSTOMER_COUNT + 5)
        ],
        SEARCH_REQUESTS: [generator.request(index) for index in range(80)],
    }
    return write_extracts(folder, tables)


class _RandomRowGenerator(random.Random):
    def one(self, *choices):
        return self.choice(choices)

    def rows(self, row_factory, count: int) -> list[dict]:
        generated = [row_factory() for _ in range(count)]
        return generated + self.choices(generated, k=count // 10)

    def key(self, prefix: str, cardinality: int, hot_key_fraction: float = 0.0) -> str:
        return f"{prefix}{0 if self.random() < hot_key_fraction else self.randrange(cardinality)}"

    def moment(self) -> datetime:
        if self.random() < 0.01:
            return self.choice(_EDGE_CASE_TIMESTAMPS)
        return AS_OF - self.choice(_DAYS_AGO) * DAY + self.choice(_TIMES_OF_DAY)

    def customer(self) -> dict:
        shared_email = self.key("home", 150) + "@example.com"
        return {
            "customer_id": self.key("C", _CUSTOMER_COUNT, 0.05),
            "full_name": self.one(
                "Ada", "ada", " O'Neil ", "Zoë {x}", "𝒜", "ｚ", "n" * 101
            ),
            "email": self.one(
                None, "", "None@example.com ", shared_email, f" {shared_email.upper()}"
            ),
            "segment": self.one(
                None, "", "Student", "student", "Established", "s" * 30
            ),
            "join_date": self.one(
                *[date(2020, 5, 1)] * 3, date(2024, 1, 15), date(2024, 2, 2)
            ),
            "risk_profile_score": self.one(None, 0.1, 0.9),
            "created_at": self.one(None, AS_OF - DAY, AS_OF - 2 * DAY),
        }

    def account(self) -> dict:
        return {
            "account_id": self.key("A", 150, 0.03),
            "customer_id": self.key("C", _CUSTOMER_COUNT, 0.03),
            "product_code": self.one(None, "CHK", "chk", "SAV", "p" * 11),
            "available_balance": self.one(None, 0.0, -10.1, 0.3, 0.3, 1e9 + 0.01),
            "account_status": self.one(None, "ACTIVE", "CLOSED"),
            "opened_date": self.one(None, date(2024, 2, 1)),
        }

    def posting(self) -> dict:
        return {
            "transaction_ref": self.key("T", 1500, 0.1),
            "account_id": self.key("A", 150, 0.33),
            "posting_date": self.moment(),
            "transaction_code": self.one(
                *["WIRE_OUT"] * 4, "wire_out", "WIRE_OUT ", "FEE", None
            ),
            "amount": self.one(
                0.0, 0.01, 0.1, 0.2, 2500.0, 2500.0, 4999.7, 5000.0, -2500.0
            ),
            "merchant_description": self.one(
                None, "", 'a "b"\nc', "柳灯 🍜", "🍜" * 256
            ),
            "merchant_category_code": self.one(None, "MCC1"),
            "channel_id": self.one(None, "ATM"),
        }

    def log(self) -> dict:
        return {
            "log_id": self.key("L", 400, 0.1),
            "customer_id": self.key("C", _CUSTOMER_COUNT, 0.33),
            "event_type": self.one(None, "LOGIN", "ERROR"),
            "event_timestamp": self.moment(),
            "device_os": self.one(None, "", "iOS", "ios"),
            "page_url": self.one(None, "/home", "/cards", "/cards", "/" * 256),
            "error_code": self.choice(_ERROR_CODES),
        }

    def case(self) -> dict:
        return {
            "case_id": self.key("S", 300, 0.1),
            "customer_id": self.key("C", _CUSTOMER_COUNT, 0.33),
            "open_timestamp": self.moment(),
            "channel": self.one(None, "CHAT"),
            "category": self.one(None, "", "FRAUD", "c" * 21),
            "sentiment_score": self.one(None, 0.0, 0.1, 0.1, 0.4, 0.7),
            "transcript_text": self.one(
                None, "", "Fine. Thanks.", "NOT FINE", "so " * 3000
            ),
        }

    def contact(self, index: int) -> dict:
        return {
            "intervention_id": f"{self.one('aaa', 'aab', 'é', '')}{index}",
            "customer_id": self.key("C", _CUSTOMER_COUNT, 0.33),
            "churn_score": self.one(None, 0.75, 0.8),
            "generated_email": self.one(None, "", "Hello"),
            "created_at": None if self.random() < 0.1 else self.moment(),
        }

    def messages(self, count: int) -> list[dict]:
        factories = {"TXN": self.posting, "LOG": self.log, "USER": self.customer}
        event_types = self.choices(list(factories), (12, 6, 1), k=count)
        bodies = [
            make_message_body(event_type, factories[event_type]())
            for event_type in event_types
        ]
        bodies += [*self.choices(bodies, k=count // 10), *_MALFORMED_BODIES]
        self.shuffle(bodies)
        delays = (0, 0, 0, 4.999999, 5, 3600, 90_000)
        return [
            {
                "msg_offset": index * 100_003,
                "received_at": AS_OF + timedelta(seconds=self.choice(delays)),
                "body": body,
            }
            for index, body in enumerate(bodies)
        ]

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "search_text": self.one(
                None, "", "err", "500 RETRY 500", "échec", "'; -- ERR", "loan"
            ),
            "customer_id": self.one(None, None, "C0", "C1"),
            "event_type": self.one(None, None, "ERROR"),
            "device_os": self.one(None, None, "", "iOS"),
            "page_url": self.one(None, None, "/cards"),
            "not_before": self.one(None, AS_OF, AS_OF - 7 * DAY),
        }
