"""Rule tables and the expression builders that turn them into error arrays and scores.

Validation collects every error of a row into an ``array<string>`` with one ``when`` per rule,
so a whole rule table is a single projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainrisk.functions.units import col

# Required transaction fields, in the order their messages appear.
TRANSACTION_REQUIRED = [
    "hash", "from_address", "to_address", "value", "gas_price", "gas_used", "block_number", "timestamp",
]
# Hex fields and their digit counts after 0x.
TRANSACTION_HEX = {"hash": 64, "from_address": 40, "to_address": 40}
# Numeric transaction fields that must be at least 0.
TRANSACTION_NON_NEGATIVE = ["value", "gas_price", "gas_used", "block_number", "timestamp"]

# Required block fields, in message order; numbers must be at least 0 and the hash is 64 hex digits.
BLOCK_REQUIRED = ["number", "hash", "timestamp", "gas_limit", "gas_used"]
BLOCK_HEX = {"hash": 64}
BLOCK_NON_NEGATIVE = ["number", "timestamp", "gas_limit", "gas_used"]

# Model-input features that must be present, finite and at least 0.
REQUIRED_FEATURES = [
    "transaction_amount", "gas_price", "gas_used", "block_time",
    "sender_balance", "receiver_balance", "network_transaction_frequency",
]

# Risk rules: (number, weight in hundredths). Conditions are in ``risk_rule_conditions``.
RISK_RULE_WEIGHTS = [(1, 20), (2, 20), (3, 15), (4, 10), (5, 15), (6, 10), (7, 10)]


def missing_message(field: str) -> str:
    return f"Missing required field: {field}"


def pattern_text(digits: int) -> str:
    return "^0x[a-fA-F0-9]{%d}$" % digits


def format_message(field: str, digits: int) -> str:
    return f"Invalid format for {field}: does not match pattern {pattern_text(digits)}"


def min_message(field: str, bound: int = 0) -> str:
    return f"Invalid value for {field}: must be >= {bound}"


def hex_ok(c: Column, digits: int) -> Column:
    # \z anchors at the very end: a trailing newline fails, unlike with $.
    return c.rlike("^0x[a-fA-F0-9]{%d}\\z" % digits)


def error_array(checks: Sequence[tuple[Column, str]]) -> Column:
    """``array<string>`` of the messages whose condition is true, in order."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))


def record_errors(required: Sequence[str], hex_fields: dict[str, int], non_negative: Sequence[str],
                  order: Sequence[str] | None = None) -> Column:
    """Missing-field errors first, then format and range errors of non-null fields in ``order``."""
    checks: list[tuple[Column, str]] = [(F.col(f).isNull(), missing_message(f)) for f in required]
    for f in order or required:
        c = F.col(f)
        if f in hex_fields:
            checks.append((c.isNotNull() & ~hex_ok(c, hex_fields[f]), format_message(f, hex_fields[f])))
        if f in non_negative:
            checks.append((c.isNotNull() & (c < 0), min_message(f)))
    return error_array(checks)


def transaction_errors() -> Column:
    return record_errors(TRANSACTION_REQUIRED, TRANSACTION_HEX, TRANSACTION_NON_NEGATIVE)


def block_errors() -> Column:
    return record_errors(BLOCK_REQUIRED, BLOCK_HEX, BLOCK_NON_NEGATIVE)


def risk_rule_conditions(
    gas_price_anomaly: str | Column = "gas_price_anomaly",
    transaction_value_anomaly: str | Column = "transaction_value_anomaly",
    sender_transaction_count: str | Column = "sender_transaction_count",
    is_contract_interaction: str | Column = "is_contract_interaction",
    transaction_frequency_anomaly: str | Column = "transaction_frequency_anomaly",
    sender_to_receiver_ratio: str | Column = "sender_to_receiver_ratio",
    transaction_amount: str | Column = "transaction_amount",
) -> list[tuple[int, Column]]:
    """The seven risk rules as (number, condition); every comparison is strict, null is false."""
    conds = [
        (1, col(gas_price_anomaly) > 2),
        (2, col(transaction_value_anomaly) > 5),
        (3, col(sender_transaction_count) < 3),
        (4, col(is_contract_interaction)),
        (5, col(transaction_frequency_anomaly) > 10),
        (6, col(sender_to_receiver_ratio) > 100),
        (7, col(transaction_amount) > 100),
    ]
    return [(n, F.coalesce(c, F.lit(False))) for n, c in conds]


def weighted_score(conditions: Sequence[tuple[int, Column]], weights: Sequence[tuple[int, int]],
                   offset: int = 0) -> Column:
    """Sum of the weights (in hundredths) of true rules plus ``offset``, capped at 1.

    Weights are summed as integers and divided once, so 0.1 + 0.2 lands exactly on 0.3.
    """
    w = dict(weights)
    total = F.lit(offset)
    for n, cond in conditions:
        total = total + F.when(cond, F.lit(w[n])).otherwise(F.lit(0))
    return F.least(total, F.lit(100)).cast("double") / F.lit(100.0)


def fired_rules(conditions: Sequence[tuple[int, Column]]) -> Column:
    """Ascending ``array<int>`` of the numbers of the rules that hold."""
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(conditions)]))
