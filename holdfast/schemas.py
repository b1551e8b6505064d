"""Schema definitions for the bank's tables.

Readers, writers, the message parser and the audits share these schemas, so each column is defined
once. Primary and foreign keys are audited but not enforced, because real extracts violate them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Sentinel for a column that defaults to the row's write timestamp.
WRITE_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition: Spark SQL type, nullability and maximum length in code points."""

    name: str
    type: str = "string"
    limit: int | None = None
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The primary key is the first column unless ``composite_key`` is set.

    ``event_time`` names the event timestamp column, and ``period`` is the time partition
    granularity. ``parent`` is the table referenced by the foreign key, and ``unique`` lists
    additional columns whose values should be unique.
    """

    name: str
    fields: tuple[Field, ...]
    event_time: str | None = None
    period: str = "month"
    parent: TableSpec | None = None
    unique: tuple[str, ...] = ()
    composite_key: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, /, **column_types: str) -> TableSpec:
        """Create a spec without constraints from column names and types."""
        return cls(
            name, tuple(Field(column, dtype) for column, dtype in column_types.items())
        )

    def extended(self, name: str, /, **column_types: str) -> TableSpec:
        """Create a spec with this table's columns followed by the given columns."""
        return TableSpec(name, self.fields + TableSpec.of(name, **column_types).fields)

    def keyed_by(self, *columns: str) -> TableSpec:
        """Return a copy of this spec with the given composite key."""
        return replace(self, composite_key=columns)

    @property
    def key(self) -> str:
        """The name of the first column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CUSTOMERS = TableSpec(
    "bank_customers",
    (
        Field("customer_id", limit=20, required=True),
        Field("full_name", limit=100, required=True),
        Field("email", limit=100),
        Field("segment", limit=30),
        Field("join_date", "date", required=True),
        Field("risk_profile_score", "double"),
        Field("created_at", "timestamp_ntz", default=WRITE_TIME),
    ),
    unique=("email",),
)

ACCOUNTS = TableSpec(
    "bank_accounts",
    (
        Field("account_id", limit=20, required=True),
        Field("customer_id", limit=20, required=True),
        Field("product_code", limit=10),
        Field("available_balance", "double"),
        Field("account_status", limit=10, default="ACTIVE"),
        Field("opened_date", "date"),
    ),
    parent=CUSTOMERS,
)

TRANSACTIONS = TableSpec(
    "transaction_ledger",
    (
        Field("transaction_ref", limit=20, required=True),
        Field("account_id", limit=20, required=True),
        Field("posting_date", "timestamp_ntz", required=True),
        Field("transaction_code", limit=50),
        Field("amount", "double", required=True),
        Field("merchant_description", limit=255),
        Field("merchant_category_code", limit=10),
        Field("channel_id", limit=20),
    ),
    event_time="posting_date",
    parent=ACCOUNTS,
)

LOGS = TableSpec(
    "app_logs",
    (
        Field("log_id", limit=20, required=True),
        Field("customer_id", limit=20, required=True),
        Field("event_type", limit=50),
        Field("event_timestamp", "timestamp_ntz", required=True),
        Field("device_os", limit=20),
        Field("page_url", limit=255),
        Field("error_code", limit=20),
    ),
    event_time="event_timestamp",
    parent=CUSTOMERS,
)

CASES = TableSpec(
    "support_cases",
    (
        Field("case_id", limit=20, required=True),
        Field("customer_id", limit=20, required=True),
        Field("open_timestamp", "timestamp_ntz", required=True),
        Field("channel", limit=20),
        Field("category", limit=20),
        Field("sentiment_score", "double"),
        Field("transcript_text"),
    ),
    event_time="open_timestamp",
    parent=CUSTOMERS,
)

CONTACTS = TableSpec(
    "interventions",
    (
        Field("intervention_id", limit=36, required=True),
        Field("customer_id", limit=20, required=True),
        Field("churn_score", "double"),
        Field("generated_email"),
        Field("created_at", "timestamp_ntz", default=WRITE_TIME),
    ),
    parent=CUSTOMERS,
)

SCORING_TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOGS, CASES)
BASE_TABLES = (*SCORING_TABLES, CONTACTS)

MESSAGES = TableSpec.of(
    "topic_messages", msg_offset="bigint", received_at="timestamp_ntz", body="string"
)

LABELS = TableSpec.of("churn_labels", customer_id="string", churned="boolean")

SEARCH_REQUESTS = TableSpec.of(
    "search_requests",
    request_id="bigint",
    search_text="string",
    customer_id="string",
    event_type="string",
    device_os="string",
    page_url="string",
    not_before="timestamp_ntz",
)

# Dead-letter table for messages that could not be loaded into any target table.
REJECTS = TableSpec.of(
    "rejects",
    msg_offset="bigint",
    received_at="timestamp_ntz",
    reason="string",
    body="string",
)
