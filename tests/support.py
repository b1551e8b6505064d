"""Helpers for building test inputs and comparing results. All people and records are synthetic."""

from __future__ import annotations

import json
import math
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from holdfast.bank import Bank
from holdfast.plans.catalog import get_query_sql
from holdfast.schemas import (
    BASE_TABLES,
    LABELS,
    MESSAGES,
    SCORING_TABLES,
    SEARCH_REQUESTS,
    TableSpec,
)
from holdfast.sources.folders import Folder

AS_OF = datetime(2024, 1, 31)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EXTRACTS = (*BASE_TABLES, MESSAGES, LABELS, SEARCH_REQUESTS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1)

Rows = Sequence[Mapping[str, object]]


def customer(customer_id="C1", **columns) -> dict:
    return {
        "customer_id": customer_id,
        "full_name": "Ada",
        "join_date": date(2020, 1, 1),
    } | columns


def account(account_id="A1", customer_id="C1", **columns) -> dict:
    return {"account_id": account_id, "customer_id": customer_id} | columns


def posting(amount=1.0, at=AS_OF - DAY, account_id="A1", **columns) -> dict:
    row = {"transaction_ref": f"T{next(_id_counter)}", "account_id": account_id}
    return row | {"posting_date": at, "amount": amount} | columns


def wire_transfer(amount, at=AS_OF - DAY, account_id="A1", **columns) -> dict:
    return posting(amount, at, account_id, transaction_code="WIRE_OUT", **columns)


def app_log(at=AS_OF - DAY, customer_id="C1", **columns) -> dict:
    row = {
        "log_id": f"L{next(_id_counter)}",
        "customer_id": customer_id,
        "event_timestamp": at,
    }
    return row | columns


def case(sentiment=None, at=AS_OF - DAY, customer_id="C1", **columns) -> dict:
    row = {
        "case_id": f"S{next(_id_counter)}",
        "customer_id": customer_id,
        "open_timestamp": at,
    }
    return row | {"sentiment_score": sentiment} | columns


def contact(at, customer_id="C1", **columns) -> dict:
    row = {
        "intervention_id": f"I{next(_id_counter)}",
        "customer_id": customer_id,
        "created_at": at,
    }
    return row | columns


def make_message_body(event_type: str, payload: object) -> str:
    """Serialize an event to the feed's JSON wire format."""
    return json.dumps(
        {"event_type": event_type, "payload": payload},
        default=lambda value: value.isoformat(),
    )


def make_message_rows(
    bodies: Iterable[str | None], first_offset: int = 0
) -> list[dict]:
    return [
        {
            "msg_offset": offset,
            "received_at": AS_OF + timedelta(seconds=offset),
            "body": body,
        }
        for offset, body in enumerate(bodies, first_offset)
    ]


def make_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Rows = ()) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``. Columns missing from a row are null."""
    if not rows:
        return spark.createDataFrame([], spec.ddl).limit(0)
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def make_bank(
    spark: SparkSession,
    customers: Rows = (customer(),),
    accounts: Rows = (account(),),
    transactions: Rows = (),
    logs: Rows = (),
    cases: Rows = (),
) -> Bank:
    tables = zip(
        SCORING_TABLES, (customers, accounts, transactions, logs, cases), strict=True
    )
    return Bank(*(make_df(spark, spec, rows) for spec, rows in tables))


def write_extracts(output_dir: Path, tables: Mapping[TableSpec, Rows]) -> str:
    for spec in EXTRACTS:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec, [])),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def write_feed_messages(feed_dir: Path, rows: Rows) -> None:
    """Write one Parquet file of messages to the directory that simulates the topic."""
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(MESSAGES, rows), feed_dir / f"{next(_id_counter):09d}.parquet"
    )


def read_extract_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query against the extracts in ``data_dir``."""
    return run_sql(data_dir, get_query_sql(query_name))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the extracts in ``data_dir``."""
    with duckdb.connect() as conn:
        for spec in EXTRACTS:
            conn.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        return pa.table(conn.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return _as_arrow(result).to_pylist()


def collect_by_key(
    result: DataFrame | pa.Table, key: str = "customer_id"
) -> dict[object, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def values(result: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(map(tuple, result.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_single_row(result: DataFrame) -> dict:
    (row,) = collect_rows(result)
    return row


def assert_results_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for doubles."""
    tables = [_as_arrow(actual), _as_arrow(expected)]
    actual_items, expected_items = (
        [(field.name, str(field.type)) for field in table.schema] for table in tables
    )
    assert (
        actual_items == expected_items
    ), f"columns {actual_items} should be {expected_items}"
    actual_items, expected_items = (
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    assert len(actual_items) == len(
        expected_items
    ), f"{len(actual_items)} rows should be {len(expected_items)}"
    if not ordered:
        actual_items = sorted(actual_items, key=_sort_key)
        expected_items = sorted(expected_items, key=_sort_key)
    for left, right in zip(actual_items, expected_items, strict=True):
        assert all(map(_alike, left, right)), f"{left} should be {right}"


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def expire_batches(table_dir: Folder) -> None:
    """Delete a test table's batches to simulate a storage lifecycle rule."""
    for writer_dir in Path(table_dir.path).glob("writer=*"):
        shutil.rmtree(writer_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def run_with_crashes(job: Callable[[], object]) -> int:
    """Crash a job just after its first write to each table, restarting it until it succeeds.

    Returns the number of crashes.
    """
    original_publishing = Folder.publishing
    written_tables = set()

    @contextmanager
    def publish_then_crash(folder: Folder) -> Iterator[Folder]:
        with original_publishing(folder) as staging:
            yield staging
        table_path = folder.path.rpartition("/")[0]
        if table_path not in written_tables and "_staging" not in table_path:
            written_tables.add(table_path)
            raise SimulatedCrash

    with patch.object(Folder, "publishing", publish_then_crash):
        for crash_count in count():
            try:
                job()
                return crash_count
            except (SimulatedCrash, StreamingQueryException) as error:
                if SimulatedCrash.__name__ not in f"{error!r} {error}":
                    raise


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 8) if isinstance(value, float) else value)
        for value in row
    ]


def _alike(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
