"""Decode the feed's JSON messages into typed rows, and encode rows as messages.

A message is ``{"event_type": KIND, "payload": {...}}``. A missing ``event_type`` defaults to a
transaction, and a missing ``payload`` defaults to the whole message. Bodies are parsed as variants
because ``from_json`` cannot distinguish a JSON null from a missing key. Decoding needs no shuffle
or Python UDF, and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.bank import IS_WIRE, WIRE_CODE
from holdfast.operators.relational import union_by_name
from holdfast.schemas import CUSTOMERS, LOGS, MESSAGES, TRANSACTIONS, WRITE_TIME, Field

# Target table for each event type.
ROUTES = {"TXN": TRANSACTIONS, "LOG": LOGS, "USER": CUSTOMERS}
DEFAULT_ROUTE = "TXN"

# Descriptive fields: nulls become empty and long text is truncated, so the transaction is kept.
TRUNCATED_COLUMNS = (
    "transaction_code",
    "merchant_description",
    "merchant_category_code",
    "channel_id",
)

# Accepted serialization format for each data type.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_PAYLOAD_TYPE_PATTERNS = {
    "date": _DATE,
    "timestamp_ntz": _DATE + r"T\d\d:\d\d:\d\d(\.\d{1,6})?",
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
}
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def payload_fields(route: str) -> list[Field]:
    """Return a route's payload fields: its table's columns, excluding the write timestamp."""
    return [field for field in ROUTES[route].fields if field.default is not WRITE_TIME]


def route_messages(messages: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Add each message's ``route`` and ``payload``, or a ``reason`` if its envelope is invalid.

    Rejection reasons, in order of precedence: bad_json, not_object, unknown_type, bad_payload.
    ``carried`` lists extra columns to pass through.
    """
    # The parser ignores trailing content after a complete value. Parse [body, hash of body] and
    # check that the second element is the hash to verify the body is exactly one JSON value.
    parsed = _with_columns_evaluated_once(
        messages.select(*MESSAGES.columns, *carried),
        sealed="try_parse_json(concat('[', body, ',', xxhash64(body), ']'))",
        envelope="try_variant_get(sealed, '$[0]', 'struct<event_type: variant, payload: variant>')",
        kind=f"if(envelope.event_type IS NULL, '{DEFAULT_ROUTE}', string(envelope.event_type))",
        payload="coalesce(envelope.payload, variant_get(sealed, '$[0]'))",
        reason=f"""CASE
            WHEN NOT try_variant_get(sealed, '$[1]', 'bigint') <=> xxhash64(body) THEN 'bad_json'
            WHEN envelope IS NULL THEN 'not_object'
            WHEN kind IS NULL OR kind NOT IN ({_quote_routes(ROUTES)}) THEN 'unknown_type'
            WHEN try_cast(payload AS struct<>) IS NULL THEN 'bad_payload' END""",
    )
    return parsed.selectExpr(
        *MESSAGES.columns,
        *carried,
        "if(reason IS NULL, kind, NULL) AS route",
        "reason",
        "payload",
    )


def decode_messages(messages: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Add ``route``, the typed payload as ``record``, and a rejection ``reason`` (null if valid).

    Schema violations are reported as missing_required, bad_value or too_long, in that order.
    """
    return _validate_payloads(route_messages(messages, carried), list(ROUTES))


def accepted_rows(decoded: DataFrame, route: str) -> DataFrame:
    """Return ``msg_offset`` and the target table's columns for a route's valid messages.

    ``received_at`` is used as the write timestamp so that replays are deterministic.
    """
    columns = [
        (
            f"received_at AS {field.name}"
            if field.default is WRITE_TIME
            else f"record.{field.name}"
        )
        for field in ROUTES[route].fields
    ]
    return decoded.where(f"route = '{route}' AND reason IS NULL").selectExpr(
        "msg_offset", *columns
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection reason and raw body."""
    return decoded.where("reason IS NOT NULL").select(
        "msg_offset", "received_at", "reason", "body"
    )


def parse_messages(messages: DataFrame, route: str) -> DataFrame:
    """Return the valid rows for one route, filtering out other routes early."""
    if route != DEFAULT_ROUTE:
        messages = _prefilter_messages(messages, route)
    routed = route_messages(messages).where(f"route = '{route}'")
    return accepted_rows(_validate_payloads(routed, [route]), route)


def parse_wires(messages: DataFrame) -> DataFrame:
    """Return the valid transactions that are outgoing wire transfers."""
    return parse_messages(_prefilter_messages(messages, WIRE_CODE), "TXN").where(
        IS_WIRE
    )


def encode_messages(dfs_by_route: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize rows to a ``key`` and single-line JSON ``body``, keeping nulls and microseconds."""
    encoded_dfs = []
    for route, df in dfs_by_route.items():
        payload = F.struct(*(field.name for field in payload_fields(route)))
        envelope = F.struct(F.lit(route).alias("event_type"), payload.alias("payload"))
        body = F.to_json(envelope, JSON_OPTIONS)
        encoded_dfs.append(
            df.select(F.col(ROUTES[route].key).alias("key"), body.alias("body"))
        )
    return union_by_name(encoded_dfs)


def _prefilter_messages(messages: DataFrame, value: str) -> DataFrame:
    """Reduce parsing by keeping only bodies with ``value`` or an escape that could encode it."""
    return messages.where(F.col("body").contains(value) | F.col("body").contains("\\"))


def _with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns in order, using single-row generators to evaluate each only once.

    With a plain projection, the optimizer would inline JSON parsing into every dependent filter.
    """
    for name, expression in columns.items():
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return df


def _validate_payloads(routed: DataFrame, routes: Sequence[str]) -> DataFrame:
    fields = list(
        {
            field.name: field for route in routes for field in payload_fields(route)
        }.values()
    )
    casts_sql = ", ".join(
        f"{_cast_field_sql(field)} AS {field.name}" for field in fields
    )
    reasons_sql = " ".join(
        f"WHEN '{route}' THEN {_reject_reason_sql(payload_fields(route))}"
        for route in routes
    )
    validated = _with_columns_evaluated_once(
        routed,
        text=f"try_cast(payload AS {_struct_ddl(fields, 'string')})",
        record=f"struct({casts_sql})",
        fault=f"CASE route {reasons_sql} ELSE reason END",
    )
    return validated.selectExpr(
        *routed.drop("reason", "payload").columns, "fault AS reason", "record"
    )


def _cast_field_sql(field: Field) -> str:
    """Build SQL that casts a field to its declared type, yielding null for invalid values."""
    raw_value = f"text.{field.name}"
    if field.name in TRUNCATED_COLUMNS:
        return f"left(coalesce({raw_value}, ''), {field.limit})"
    if field.type == "string":
        return raw_value
    cast_value = f"try_cast({raw_value} AS {field.type})"
    is_valid = rf"{raw_value} RLIKE r'^{_PAYLOAD_TYPE_PATTERNS[field.type]}\z'"
    if field.type == "double":
        is_valid += f" AND abs({cast_value}) < double('Infinity')"
    return f"if({is_valid}, {cast_value}, NULL)"


def _reject_reason_sql(fields: Sequence[Field]) -> str:
    string_fields = [field for field in fields if field.type == "string"]
    missing = [f"text.{field.name} IS NULL" for field in fields if field.required]
    cast_failed = [
        f"(text.{field.name} IS NOT NULL AND record.{field.name} IS NULL)"
        for field in fields
        if field not in string_fields
    ]
    too_long = [
        f"length(text.{field.name}) > {field.limit}"
        for field in string_fields
        if field.name not in TRUNCATED_COLUMNS
    ]
    return f"""CASE WHEN {" OR ".join(missing)} THEN 'missing_required'
                    WHEN {" OR ".join([*cast_failed, _any_nested_sql(string_fields)])} THEN 'bad_value'
                    WHEN {" OR ".join(too_long)} THEN 'too_long' END"""


def _any_nested_sql(fields: Sequence[Field]) -> str:
    """Build a SQL predicate that checks whether any string field holds an object or array.

    Nested values are cast to JSON text, so the expensive check only runs if a bracket is present.
    """
    concatenated = (
        f"concat_ws('', {', '.join(f'text.{field.name}' for field in fields)})"
    )
    variant_object = (
        f"to_variant_object(CAST(payload AS {_struct_ddl(fields, 'variant')}))"
    )
    is_nested = f"schema_of_variant({variant_object}) RLIKE ': (OBJECT|ARRAY)'"
    return rf"({concatenated} RLIKE r'[\[{{]' AND {is_nested})"


def _struct_ddl(fields: Sequence[Field], data_type: str) -> str:
    return f"struct<{', '.join(f'{field.name}: {data_type}' for field in fields)}>"


def _quote_routes(routes: Iterable[str]) -> str:
    return ", ".join(f"'{route}'" for route in routes)
