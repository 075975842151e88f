"""Rebuilds typed scoring requests from the JSON text that the prediction log keeps of them.

A payload is read with Python's JSON rules, which tell whole numbers from others, and accept NaN and
Infinity as the logger writes them. A small Arrow function returns the typed fields with their type
names; all messages are built from these in column expressions.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions import rules
from chainrisk.operators.scoring import unique_events

# Payload fields in the order of their rules. The log names the hash ``transaction_hash``, messages ``hash``.
FIELDS = {"hash": "transaction_hash"} | {f: f for f in rules.TRANSACTION_REQUIRED[1:]}
TEXT, WHOLE, NUMBER = "<class 'str'>", "<class 'int'>", "(<class 'int'>, <class 'float'>)"
EXPECTED = {f: TEXT if f in rules.TRANSACTION_HEX else WHOLE if f == "block_number" else NUMBER for f in FIELDS}
PAYLOAD = {
    "transaction_hash": "string", "from_address": "string", "to_address": "string", "value": "double",
    "gas_price": "double", "gas_used": "double", "block_number": "long", "timestamp": "double",
    "nonce": "long", "input_data": "string",
}
LONGEST_NUMBER = 400  # digits; a longer whole number is too large for every column anyway


def parse(text: str | None) -> dict | None:
    """The JSON object that the whole text is, or None. Of repeated keys the last one counts."""
    try:
        found = json.loads(text or "", parse_int=lambda digits: int(digits[:LONGEST_NUMBER]))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def typed(value, kind: str):
    """The value as a column of this type holds it; None if it has another type or is too large."""
    if kind == "string":
        # Half of a surrogate pair is valid in JSON, but not in UTF-8.
        return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None
    if kind == "long":
        return int(value) if isinstance(value, int) and -(2**63) <= value < 2**63 else None
    try:
        return float(value) if isinstance(value, (int, float)) else None
    except OverflowError:
        return None


ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "long": pa.int64()}
PARSED = "is_object boolean, types array<string>, negative array<boolean>, " + ", ".join(f"{c} {t}" for c, t in PAYLOAD.items())


def read_payloads(texts: pa.Array) -> pa.Array:
    """The columns of ``PARSED``: each field's type name and sign, and the typed fields.

    Arrow arrays, unlike pandas ones, tell NaN from null.
    """
    payloads = [parse(text) for text in texts.to_pylist()]
    values = [[(payload or {}).get(name) for name in FIELDS.values()] for payload in payloads]
    columns = {
        "is_object": pa.array([payload is not None for payload in payloads], pa.bool_()),
        "types": pa.array([[None if v is None else type(v).__name__ for v in row] for row in values], pa.list_(pa.string())),
        "negative": pa.array([[isinstance(v, (int, float)) and v < 0 for v in row] for row in values], pa.list_(pa.bool_())),
    }
    for name, kind in PAYLOAD.items():
        columns[name] = pa.array([typed((payload or {}).get(name), kind) for payload in payloads], ARROW_TYPES[kind])
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def payload_errors(payload: Column) -> Column:
    """Missing fields, then wrong types, then formats and ranges, each in field order."""
    missing, types, limits = [], [], []
    for i, (name, column) in enumerate(FIELDS.items()):
        found, expected = payload["types"][i], EXPECTED[name]
        allowed = {TEXT: ["str"], WHOLE: ["int", "bool"], NUMBER: ["int", "float", "bool"]}[expected]
        missing.append(F.when(found.isNull(), rules.missing_message(name)))
        message = F.concat(F.lit(f"Invalid type for {name}: expected {expected}, got <class '"), found, F.lit("'>"))
        types.append(F.when(~found.isin(*allowed), message))
        if name in rules.TRANSACTION_HEX:
            digits = rules.TRANSACTION_HEX[name]
            broken = (found != "str") | ~rules.hex_ok(payload[column], digits)
            limits.append(F.when(broken, rules.format_message(name, digits)))
        else:
            limits.append(F.when(found.isin(*allowed) & payload["negative"][i], rules.min_message(name)))
    return F.array_compact(F.array(*missing, *types, *limits))


def logged_requests(log: DataFrame) -> DataFrame:
    """One row per event: its request's typed fields, unconverted, with all errors, and the logged text.

    A text that is not one complete JSON object has the single error ``Invalid JSON`` and no fields.
    """
    payload = F.col("payload")
    errors = F.when(payload["is_object"], payload_errors(payload)).otherwise(F.array(F.lit("Invalid JSON")))
    read = unique_events(log.select("event_id", "input_json")).withColumn("payload", F.arrow_udf(read_payloads, PARSED)("input_json"))
    checked = read.withColumn("errors", errors)
    return checked.select("event_id", (F.size("errors") == 0).alias("is_valid"), "errors",
                          *[payload[c].alias(c) for c in PAYLOAD], "input_json")
