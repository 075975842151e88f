"""Token transfers and spending approvals, decoded from the call data of transactions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.operators.joins import latest_receipts

ADDRESS, AMOUNT = "0{24}([0-9a-f]{40})", "([0-9a-f]{64})"
# Selector of each call: the kind of entry, and the words it needs.
CALLS = {
    "a9059cbb": ("transfer", ADDRESS + AMOUNT),
    "23b872dd": ("transfer", ADDRESS + ADDRESS + AMOUNT),
    "095ea7b3": ("approval", ADDRESS + AMOUNT),
}


def whole_number(words: pd.Series) -> pd.Series:
    """256-bit numbers in decimal digits; no column type holds them."""
    return words.map(lambda word: None if word is None else str(int(word, 16)))


def token_calls(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every token call that did not fail, with its ledger columns; these are null if it can't be decoded.

    A call without a receipt is unconfirmed. Text after the last word that a call needs is ignored, and an
    address word must start with zeros.
    """
    results = latest_receipts(receipts).select("hash", "status")
    data = txs.withColumn("data", F.lower("input")).where(F.substring("data", 1, 2) == "0x")
    calls = data.where(F.substring("data", 3, 8).isin(*CALLS)).join(results, "hash", "left").where("status IS NULL OR status <> 0")
    kind, words = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    for selector, (name, pattern) in CALLS.items():
        whole = f"^0x{selector}{pattern}"
        fits = F.regexp_like("data", F.lit(whole))
        groups = [F.regexp_extract("data", whole, i + 1) for i in range(pattern.count("("))]
        kind = F.when(fits, name).otherwise(kind)
        words = F.when(fits, F.array(*groups)).otherwise(words)
    decoded = calls.select("*", kind.alias("kind"), words.alias("words"))
    holder = F.when(F.size("words") == 3, F.concat(F.lit("0x"), F.col("words")[0])).otherwise(F.lower("from_address"))
    return decoded.select(
        F.col("hash").alias("transaction_hash"), "kind", F.lower("to_address").alias("token"), holder.alias("holder"),
        F.concat(F.lit("0x"), F.element_at("words", -2)).alias("counterparty"),
        F.pandas_udf(whole_number, "string")(F.element_at("words", -1)).alias("amount"),
        F.col("status").isNotNull().alias("confirmed"), "input")
