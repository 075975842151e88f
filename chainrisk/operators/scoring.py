"""Scoring requests and served predictions: unit normalization, context-free features,
the model-free heuristic score and risk tiers. All per-row projections, no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions import rules
from chainrisk.functions.text import with_scaled_integer_text
from chainrisk.functions.units import USD_PER_ETH, nan_to_null, wei_to_eth, wei_to_gwei
from chainrisk.operators import features as feat
from chainrisk.operators.validation import with_transaction_errors
from chainrisk.schemas import FEATURE_COLUMNS

# Heuristic presets: points in hundredths for value above 5 ETH / above 1 ETH, gas price above
# 50 gwei, gas above 50,000 (None: no gas rule), and the fixed offset standing for mean noise.
HEURISTIC_PRESETS = {
    "api": {"value_high": 30, "value_mid": 10, "gas_price": 20, "gas": 10, "offset": 10},
    "dashboard": {"value_high": 30, "value_mid": 10, "gas_price": 20, "gas": None, "offset": 15},
}

# Tier thresholds: High above 0.7, Medium above 0.3, else Low; flagged above 0.6.
HIGH_ABOVE = 0.7
MEDIUM_ABOVE = 0.3
FLAG_ABOVE = 0.6


def risk_level(score: str | Column) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > HIGH_ABOVE, F.lit("High")).when(s > MEDIUM_ABOVE, F.lit("Medium")).otherwise(F.lit("Low")))


def is_flagged(score: str | Column) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.coalesce(s > FLAG_ABOVE, F.lit(False))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests in ETH and gwei to transactions in wei, with default nonce and call data.

    Amounts scale the shortest decimal of the double (0.1 ETH is exactly 10^17 wei), truncated
    toward zero; NaN and infinities become null; values too large for the type become null.
    """
    staged = with_scaled_integer_text(requests, "value", 18, "_value_wei")
    staged = with_scaled_integer_text(staged, "gas_price", 9, "_gas_price_wei")
    value_text, gas_text = F.col("_value_wei"), F.col("_gas_price_wei")
    gas_used = nan_to_null(F.col("gas_used"))
    finite_gas_used = F.when(F.abs(gas_used) < F.lit(9.2e18), gas_used)
    inp = F.col("input_data")
    return staged.select(
        "request_id",
        F.col("transaction_hash").alias("hash"),
        "from_address",
        "to_address",
        value_text.try_cast("decimal(38,0)").alias("value"),
        gas_text.try_cast("bigint").alias("gas_price"),
        finite_gas_used.cast("bigint").alias("gas_used"),
        "block_number",
        "timestamp",
        F.coalesce(F.col("nonce"), F.lit(0).cast("long")).alias("nonce"),
        F.when(inp.isNull() | (inp == ""), F.lit("0x")).otherwise(inp).alias("input"),
    )


def context_free_features(normalized: DataFrame, usd_per_eth: float = USD_PER_ETH) -> DataFrame:
    """Per-row features and rule score of single transactions with no history.

    Context is empty: sender and receiver figures and network figures are 0, so the ratios
    take their defaults and only rules 3, 4 and 7 can fire. Invalid rows get a null score.
    """
    checked = with_transaction_errors(normalized)
    amount = wei_to_eth("value")
    gas = F.col("gas_used").cast("double")
    contract = F.length(F.col("input")) > 2
    conds = rules.risk_rule_conditions(
        gas_price_anomaly=F.lit(1.0), transaction_value_anomaly=F.lit(1.0),
        sender_transaction_count=F.lit(0), is_contract_interaction=contract,
        transaction_frequency_anomaly=F.lit(0.0), sender_to_receiver_ratio=F.lit(0.0),
        transaction_amount=amount,
    )
    score = rules.weighted_score(conds, rules.RISK_RULE_WEIGHTS)
    return checked.select(
        "request_id",
        F.col("hash").alias("transaction_hash"),
        "is_valid",
        "errors",
        amount.alias("transaction_amount"),
        wei_to_gwei("gas_price").alias("gas_price"),
        gas.alias("gas_used"),
        F.when(F.col("input").isNotNull(), contract).alias("is_contract_interaction"),
        F.when(gas.isNull() | amount.isNull(), F.lit(None).cast("double"))
        .when(gas != 0, amount / F.when(gas != 0, gas)).otherwise(F.lit(0.0)).alias("gas_efficiency"),
        (amount * F.lit(usd_per_eth)).alias("value_usd"),
        F.when(F.col("is_valid"), score).alias("risk_score"),
    )


def heuristic_points(value_eth: Column, gas_price_gwei: Column, gas_used: Column, preset: str = "api") -> Column:
    """Model-free score from value, gas price and gas, in [0, 1]; null or NaN inputs earn nothing."""
    p = HEURISTIC_PRESETS[preset]
    v = nan_to_null(value_eth)
    g = nan_to_null(gas_price_gwei)
    pts = F.lit(p["offset"])
    pts = pts + F.when(v > 5, F.lit(p["value_high"])).when(v > 1, F.lit(p["value_mid"])).otherwise(F.lit(0))
    pts = pts + F.when(g > 50, F.lit(p["gas_price"])).otherwise(F.lit(0))
    if p["gas"] is not None:
        pts = pts + F.when(nan_to_null(gas_used) > 50000, F.lit(p["gas"])).otherwise(F.lit(0))
    return F.least(pts, F.lit(100)).cast("double") / F.lit(100.0)


def heuristic_score(requests: DataFrame, preset: str = "api") -> DataFrame:
    """``request_id, fraud_score, risk_level, is_fraud`` for scoring requests in ETH and gwei."""
    score = heuristic_points(F.col("value"), F.col("gas_price"), F.col("gas_used"), preset)
    return requests.select("request_id", score.alias("fraud_score")).select(
        "request_id", "fraud_score", risk_level("fraud_score").alias("risk_level"),
        is_flagged("fraud_score").alias("is_fraud"),
    )


def served_score(confidence: str | Column = "confidence") -> Column:
    """A served prediction's score: its confidence, or 0.5 when the model gave none."""
    c = F.col(confidence) if isinstance(confidence, str) else confidence
    return F.coalesce(c, F.lit(0.5))


def unique_events(log: DataFrame) -> DataFrame:
    """One row per event id; events shipped twice are identical, so any copy will do."""
    return log.dropDuplicates(["event_id"])


def risk_tier(log: DataFrame) -> DataFrame:
    """Tier and flag of each served prediction from its fraud probability."""
    return unique_events(log).select(
        "event_id", "transaction_hash", served_score().alias("score")
    ).select("event_id", "transaction_hash", "score", risk_level("score").alias("risk_level"),
             is_flagged("score").alias("is_fraud"))


def scored_transactions(features: DataFrame) -> DataFrame:
    """The monitoring table: features, dashboard heuristic score, tier, flag and rule truth."""
    score = heuristic_points(F.col("transaction_amount"), F.col("gas_price"), F.col("gas_used"), "dashboard")
    return features.select(
        F.timestamp_seconds(F.col("block_time").cast("long")).alias("timestamp"),
        "transaction_hash", "from_address", "to_address",
        F.col("transaction_amount").alias("value_eth"),
        "gas_price", "gas_used",
        F.col("block_number") if "block_number" in features.columns
        else F.lit(None).cast("long").alias("block_number"),
        score.alias("fraud_score"),
        "risk_score",
    ).select(
        "timestamp", "transaction_hash", "from_address", "to_address", "value_eth", "gas_price", "gas_used",
        "block_number", "fraud_score", is_flagged("fraud_score").alias("is_fraud"),
        risk_level("fraud_score").alias("risk_level"),
        (F.col("risk_score") > 0.5).cast("int").alias("truth"),
    )


def context_free_feature_table(normalized: DataFrame, usd_per_eth: float = USD_PER_ETH) -> DataFrame:
    """The 26-column feature table of normalized requests with empty context, plus ``request_id``.

    Sender, receiver and network figures are 0, so the ratios take their defaults (1, 1, 0) and
    the frequency anomaly is 0; ``risk_score`` follows the rules.
    """
    base = feat.basic_features(normalized, usd_per_eth, extra=["request_id"])
    zeros = {
        "sender_total_sent": 0.0, "sender_transaction_count": 0, "sender_avg_transaction_value": 0.0,
        "sender_unique_recipients": 0, "sender_account_age_hours": 0.0, "receiver_total_received": 0.0,
        "receiver_unique_senders": 0, "network_avg_gas_price": 0.0, "network_transaction_frequency": 0.0,
        "network_contract_interaction_rate": 0.0, "gas_price_anomaly": 1.0, "transaction_value_anomaly": 1.0,
        "sender_to_receiver_ratio": 0.0, "transaction_frequency_anomaly": 0.0,
    }
    f = base.select("*", *[F.lit(v).cast("long" if isinstance(v, int) else "double").alias(k)
                           for k, v in zeros.items()])
    f = feat.with_risk_score(f)
    return f.select(*FEATURE_COLUMNS, "request_id")
