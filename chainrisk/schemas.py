"""Declared schemas of the landed tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

TRANSACTION_FIELDS = [
    T.StructField("hash", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", WEI),
    T.StructField("gas_price", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("input", T.StringType()),
]
TRANSACTION = T.StructType(TRANSACTION_FIELDS)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_FIELDS]

CHAIN_TXS = T.StructType(TRANSACTION_FIELDS + [T.StructField("landed_at", T.TimestampType())])

NODE_TRANSACTION = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("value", WEI),
    T.StructField("gasPrice", T.LongType()),
    T.StructField("gas", T.LongType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("input", T.StringType()),
])

CHAIN_BLOCKS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("transactions", T.ArrayType(NODE_TRANSACTION)),
    T.StructField("landed_at", T.TimestampType()),
])

TX_RECEIPTS = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("logs", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ADDRESS_BALANCES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("balance", WEI),
    T.StructField("block_number", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gas_price", T.DoubleType()),
    T.StructField("gas_used", T.DoubleType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("input_json", T.StringType()),
])

FRAUD_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("note", T.StringType()),
])

TABLES = {
    "chain_txs": CHAIN_TXS,
    "chain_blocks": CHAIN_BLOCKS,
    "tx_receipts": TX_RECEIPTS,
    "address_balances": ADDRESS_BALANCES,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "fraud_reports": FRAUD_REPORTS,
}

# The 26-column feature table, in column order.
FEATURES = T.StructType([
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("gas_price", T.DoubleType()),
    T.StructField("gas_used", T.DoubleType()),
    T.StructField("block_time", T.DoubleType()),
    T.StructField("is_contract_interaction", T.BooleanType()),
    T.StructField("input_data_length", T.IntegerType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("gas_efficiency", T.DoubleType()),
    T.StructField("value_usd", T.DoubleType()),
    T.StructField("sender_total_sent", T.DoubleType()),
    T.StructField("sender_transaction_count", T.LongType()),
    T.StructField("sender_avg_transaction_value", T.DoubleType()),
    T.StructField("sender_unique_recipients", T.LongType()),
    T.StructField("sender_account_age_hours", T.DoubleType()),
    T.StructField("receiver_total_received", T.DoubleType()),
    T.StructField("receiver_unique_senders", T.LongType()),
    T.StructField("network_avg_gas_price", T.DoubleType()),
    T.StructField("network_transaction_frequency", T.DoubleType()),
    T.StructField("network_contract_interaction_rate", T.DoubleType()),
    T.StructField("gas_price_anomaly", T.DoubleType()),
    T.StructField("transaction_value_anomaly", T.DoubleType()),
    T.StructField("sender_to_receiver_ratio", T.DoubleType()),
    T.StructField("transaction_frequency_anomaly", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("transaction_hash", T.StringType()),
])
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

# Model inputs: numeric feature columns without the score (booleans and strings are left out).
MODEL_FEATURE_COLUMNS = [
    f.name for f in FEATURES.fields
    if isinstance(f.dataType, (T.DoubleType, T.IntegerType, T.LongType)) and f.name != "risk_score"
]

ADDRESS_PROFILE = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("total_sent", T.DoubleType()),
    T.StructField("total_received", T.DoubleType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("avg_transaction_value", T.DoubleType()),
    T.StructField("max_transaction_value", T.DoubleType()),
    T.StructField("min_transaction_value", T.DoubleType()),
    T.StructField("first_transaction_time", T.LongType()),
    T.StructField("last_transaction_time", T.LongType()),
    T.StructField("unique_recipients_count", T.LongType()),
    T.StructField("unique_senders_count", T.LongType()),
])

NETWORK_PROFILE_COLUMNS = [
    "avg_gas_price", "max_gas_price", "min_gas_price", "gas_price_std",
    "total_transaction_volume", "avg_transaction_value", "max_transaction_value",
    "transaction_value_std", "transaction_frequency", "time_span_hours",
    "avg_gas_used", "total_gas_used", "contract_interaction_rate",
]
