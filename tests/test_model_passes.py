"""Jobs that pass over the feature rows many times compute these rows only once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainrisk.functions.text import packed_hash, unpacked_hash
from chainrisk.operators import features as feat
from chainrisk.plans.features import engineer_features_job, model_features_job
from chainrisk.schemas import MODEL_FEATURE_COLUMNS
from chainrisk.session import materialize
from tests.helpers import assert_same, spark_rows


@pytest.fixture(scope="module")
def features(spark, data_root):
    return materialize(engineer_features_job(spark, f"{data_root}/sf0.001"), "features")


def test_models_read_columns_of_the_feature_table(spark, data_root, features, monkeypatch):
    seen = []
    engineer = feat.engineer_features
    monkeypatch.setattr(feat, "engineer_features", lambda txs, **more: seen.append(txs) or engineer(txs, **more))
    rows = model_features_job(spark, f"{data_root}/sf0.001")
    assert_same(spark_rows(rows)[1], spark_rows(features.select("transaction_hash", "risk_score", *MODEL_FEATURE_COLUMNS))[1])
    longest = seen[0].agg(*[F.max(F.length(c)) for c in ("from_address", "to_address")]).first()
    assert "input" not in seen[0].columns and max(longest) == 20


def test_packed_hashes_keep_their_text(spark):
    digits = "0123456789abcdef" * 4
    hashes = [f"0x{digits}", f"0x{digits.upper()}", f"0x{digits[:63]}F"]
    rows = spark.createDataFrame([(h,) for h in hashes], "hash string").withColumn("packed", packed_hash("hash"))
    found = rows.select("hash", unpacked_hash("packed"), F.length("packed")).collect()
    assert [tuple(r) for r in found] == [(h, h, n) for h, n in zip(hashes, (32, 66, 66))]


def test_addresses_are_looked_up_before_features_are_made(spark, data_root, monkeypatch):
    seen = []
    for name in ("join_sender", "join_receiver"):
        join = getattr(feat, name)
        monkeypatch.setattr(feat, name, lambda rows, *more, join=join: seen.append(rows.columns) or join(rows, *more))
    model_features_job(spark, f"{data_root}/sf0.001")
    assert len(seen) == 2
    assert not {"transaction_amount", "gas_efficiency", "value_usd"} & {c for columns in seen for c in columns}
