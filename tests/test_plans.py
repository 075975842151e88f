"""Plan shape: no Python in the feature plan, filters and columns pushed to the scan."""

from __future__ import annotations

from chainrisk.plans import features, lookups
from chainrisk.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark, sf001):
    plan = plan_text(features.engineer_features_job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_block_range_filter_reaches_the_scan(spark, sf001):
    df = lookups.recent_transactions(read_table(spark, sf001, "chain_txs"), head=21_600_000)
    plan = plan_text(df)
    assert "PushedFilters" in plan and "block_number" in plan.split("PushedFilters")[1][:300]


def test_projection_prunes_columns(spark, sf001):
    df = lookups.join_receipts_job(spark, sf001)
    plan = plan_text(df)
    receipt_scan = [line for line in plan.splitlines() if "tx_receipts" in line][0]
    assert "fetched_at" in receipt_scan and "ReadSchema" in plan


def test_one_row_network_profile_is_broadcast(spark, sf001):
    plan = plan_text(features.engineer_features_job(spark, sf001))
    assert "BroadcastExchange" in plan


def test_dates_do_not_depend_on_session_time_zone(spark, sf001):
    from chainrisk.plans import landing, monitoring

    def run():
        kpis = sorted((str(r["day"]), r["transactions"]) for r in monitoring.overview_kpis_job(spark, sf001).collect())
        days = sorted((str(r["landing_date"]), r["rows"])
                      for r in landing.retention_report(read_table(spark, sf001, "chain_txs")).collect())
        return kpis, days

    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_each_lookup_runs_once(spark, data_root):
    """The hot keys come from the base rows, so a later join never repeats the ones before it."""
    from chainrisk.operators.joins import join_balances

    root = f"{data_root}/sf0.001"
    plan = plan_text(join_balances(read_table(spark, root, "chain_txs"), read_table(spark, root, "address_balances")))
    assert plan.count("FileScan parquet [hash") == 1 and plan.count("balance#") and plan.count("address_balances.parquet") <= 2


def test_gas_efficiency_of_negative_gas(spark, data_root):
    from pyspark.sql import functions as F

    from chainrisk.operators.scoring import context_free_features, normalize_requests

    one = read_table(spark, f"{data_root}/sf0.001", "score_requests").limit(1).withColumn("value", F.lit(4.0))
    for gas, want in ((-2.0, -2.0), (0.0, 0.0), (8.0, 0.5)):
        got = context_free_features(normalize_requests(one.withColumn("gas_used", F.lit(gas)))).first()
        assert got["gas_efficiency"] == want
