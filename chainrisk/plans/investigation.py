"""Jobs for investigators and trainers: money traces, case files, unbiased training rows, logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators.cases import fraud_case_files
from chainrisk.operators.history import training_set
from chainrisk.operators.payloads import logged_requests
from chainrisk.operators.tokens import token_calls
from chainrisk.operators.tracing import trace_funds, transfers_with_verdicts
from chainrisk.plans.features import valid_transactions
from chainrisk.session import materialize, new_run_dir
from chainrisk.sources import store
from chainrisk.sources.tables import read_table


def trace_reported_funds_job(spark: SparkSession, root: str) -> DataFrame:
    """Every address that later transfers can have carried confirmed fraud to."""
    transfers = transfers_with_verdicts(valid_transactions(spark, root), read_table(spark, root, "fraud_reports"))
    return trace_funds(materialize(transfers, "transfers"), new_run_dir(spark, "traces"))


def build_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the judged transactions with the history that stood before each of them."""
    rows = training_set(valid_transactions(spark, root), read_table(spark, root, "fraud_reports"))
    return materialize(rows, "training_set")


def fraud_case_files_job(spark: SparkSession, root: str) -> DataFrame:
    """One case file per reported transaction."""
    return fraud_case_files(*(read_table(spark, root, t) for t in ("fraud_reports", "prediction_log", "chain_txs", "tx_receipts")))


def recover_logged_requests(log: DataFrame, path: str) -> DataFrame:
    """Stores the requests read back from the log under ``path``; broken ones also as a quarantine table."""
    spark = log.sparkSession
    store.put(logged_requests(log), f"{path}/requests", 0)
    rows = store.read(spark, f"{path}/requests").drop(store.BATCH)
    store.put(rows.where(~F.col("is_valid")).select("event_id", "errors", "input_json"), f"{path}/quarantine", 0)
    return rows.drop("input_json")


def recover_logged_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return recover_logged_requests(read_table(spark, root, "prediction_log"), new_run_dir(spark, "logged_requests"))


def token_ledger(txs: DataFrame, receipts: DataFrame, path: str) -> DataFrame:
    """Writes the ledger of token transfers and approvals; calls that can't be decoded are set aside."""
    spark = txs.sparkSession
    calls = materialize(token_calls(txs, receipts), "token_calls")
    store.put(calls.where("kind IS NULL").select("transaction_hash", "input"), f"{path}/undecoded", 0)
    store.put(calls.where("kind IS NOT NULL").drop("input"), f"{path}/ledger", 0)
    return store.read(spark, f"{path}/ledger").drop(store.BATCH)


def token_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return token_ledger(valid_transactions(spark, root), read_table(spark, root, "tx_receipts"), new_run_dir(spark, "tokens"))
