"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from chainrisk.plans import batch, features, investigation, landing, lookups, monitoring, quality
from tests.helpers import assert_same, duck_rows, duckdb_views, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "chainrisk" / "plans" / "sql"

JOBS = {
    "engineer_features": features.engineer_features_job,
    "riskiest_transactions": features.riskiest_transactions_job,
    "address_risk_rollup": features.address_risk_rollup_job,
    "network_profile": features.network_profile_job,
    "build_address_profiles": features.build_address_profiles_job,
    "validate_transactions": quality.validate_transactions_job,
    "validate_blocks": quality.validate_blocks_job,
    "categorical_summary": quality.categorical_summary_job,
    "chain_head": quality.chain_head_job,
    "join_receipts": lookups.join_receipts_job,
    "join_balances": lookups.join_balances_job,
    "pseudonymize": lookups.pseudonymize_job,
    "audit_hash": lookups.audit_hash_job,
    "secure_id": lookups.secure_id_job,
    "mask_columns": lookups.mask_columns_job,
    "recent_transactions": lookups.recent_transactions_job,
    "train_test_split": lookups.train_test_split_job,
    "numeric_summary": quality.numeric_summary_job,
    "iqr_flags": quality.iqr_flags_job,
    "zscore_flags": quality.zscore_flags_job,
    "impute_median": lookups.impute_median_job,
    "scored_transactions": monitoring.scored_transactions_job,
    "value_series": monitoring.value_series_job,
    "histogram": monitoring.histogram_job,
    "roc_auc": monitoring.roc_auc_job,
    "risk_tier": monitoring.risk_tier_job,
    "land_blocks": landing.land_blocks_job,
    "merge_transactions": landing.merge_transactions_job,
    "upsert_address_profiles": landing.upsert_address_profiles_job,
    "audit_trail": monitoring.audit_trail_job,
    "verify_integrity": lookups.verify_integrity_job,
    "validation_report": quality.validation_report_job,
    "table_quality": quality.table_quality_job,
    "run_feature_batch": batch.run_feature_batch_job,
    "heuristic_score": monitoring.heuristic_score_job,
    "classification_metrics": monitoring.classification_metrics_job,
    "daily_metrics": monitoring.daily_metrics_job,
    "overview_kpis": monitoring.overview_kpis_job,
    "live_feed": monitoring.live_feed_job,
    "fraud_alerts": monitoring.fraud_alerts_job,
    "scoring_throughput": monitoring.scoring_throughput_job,
    "tune_threshold": monitoring.tune_threshold_job,
    "trace_reported_funds": investigation.trace_reported_funds_job,
    "build_training_set": investigation.build_training_set_job,
    "fraud_case_files": investigation.fraud_case_files_job,
    "prediction_summary": monitoring.prediction_summary_job,
}


def test_retention_matches_reference_sql(spark, sf001):
    from chainrisk.plans import landing

    cols, got = spark_rows(landing.apply_retention_job(spark, sf001))
    want = duck_rows(duckdb_views(sf001), (SQL_DIR / "apply_retention.sql").read_text(), cols)
    assert_same(got, want)
