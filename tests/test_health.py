"""Health reports on hand-built rows. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from chainrisk.operators import health
from chainrisk.plans.health import rule_effectiveness_job

EVENTS = """
    VALUES (1, 'v1', timestamp'2025-01-01 10:00:00', 0.9D, 100D), (1, 'v1', timestamp'2025-01-01 10:00:00', 0.9D, 100D),
    (2, 'v1', timestamp'2025-01-01 11:00:00', double('NaN'), 300D), (3, 'v1', timestamp'2025-01-02 00:00:00', NULL, 1001D)
    AS t(event_id, model_version, logged_at, confidence, latency_ms)
"""


def test_receipt_failure_rates(spark):
    txs = spark.sql("""VALUES ('a', '0xC', '0x12'), ('b', '0xc', '0x'), ('d', '0xc', NULL), ('e', '0xp', '0x'),
        ('f', NULL, '0x99'), ('g', '0xq', '0x12') AS t(hash, to_address, input)""")
    receipts = spark.sql("""VALUES ('a', 50L, 0, 0, timestamp'2025-01-01'), ('b', 7L, 1, 0, timestamp'2025-01-01'),
        ('e', 7L, 0, 0, timestamp'2025-01-01'), ('x', 7L, 0, 0, timestamp'2025-01-01')
        AS t(hash, gas_used, status, logs, fetched_at)""")
    assert [tuple(r) for r in health.receipt_failure_rates(txs, receipts).collect()] == [("0xc", 2, 1, 0.5, 50)]


def test_late_landings(spark):
    txs = spark.sql("""SELECT timestamp_millis(s * 1000 + 500) landed_at, b timestamp FROM
        VALUES (1000000L, 996400L), (1000000L, 996401L), (1090000L, 1089999L) AS t(s, b)""")
    rows = health.late_landings(txs).orderBy("landing_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 1, 3600.5), (1, 0, 1.5)]


def test_score_drift_and_response_times(spark):
    first, second = health.score_drift(spark.sql("SELECT * FROM " + EVENTS)).orderBy("day").collect()
    assert tuple(first)[2:] == pytest.approx((2, 0.7, 0.5, 0, 0))
    assert tuple(second)[2:] == pytest.approx((1, 0.5, 0, -0.2, -0.5))
    first, second = health.response_times(spark.sql("SELECT * FROM " + EVENTS)).orderBy("day").collect()
    assert tuple(first)[2:] == pytest.approx((2, 200, 290, 300, 0))
    assert tuple(second)[2:] == pytest.approx((1, 1001, 1001, 1001, 1))


def test_every_rule_has_a_row(spark, sf001):
    rows = rule_effectiveness_job(spark, sf001).orderBy("rule").collect()
    assert [r.rule for r in rows] == list(range(1, 8))
    assert sum(r.weight for r in rows) == pytest.approx(1)
    assert all(r.confirmed <= r.judged <= r.fired and 0 <= r.recall <= 1 for r in rows)
