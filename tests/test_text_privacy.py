"""Rendering, hashing, masking and encryption checked against plain Python."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainrisk.functions.text import mask_text, with_python_float_repr
from chainrisk.operators import privacy
from chainrisk.schemas import CHAIN_TXS, TRANSACTION_COLUMNS


def test_float_repr_matches_python(spark):
    values = [-1e-18, -2.5, -1.0, -0.001, -123456.789, -1e16, -1.5e-5, -float("inf"), 0.0, 1e22, 0.1, 12345678.9,
              -9.999999999999999e-5, -0.0001, 1e-310, -2.2250738585072014e-308, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in with_python_float_repr(df, "x", "r").orderBy(F.monotonically_increasing_id()).collect()]
    assert got == [repr(v) for v in values]


def test_mask_lengths(spark):
    df = spark.createDataFrame([("12345678",), ("123456789",), (None,), ("0x" + "ab" * 20,)], "s string")
    got = [r[0] for r in df.select(mask_text("s")).collect()]
    assert got == ["********", "1234*6789", None, "0xab" + "*" * 34 + "abab"]


def _txs(spark):
    import datetime as dt
    # Made-up records; quotes, backslashes and nulls exercise the literal rendering.
    rows = [
        ("0x" + "a" * 64, "0x" + "1" * 40, None, Decimal(10**18), 20, 21000, 5, 1640995200, None, "0x", dt.datetime(2025, 1, 1)),
        ("it's", 'say "hi"', "both ' and \"", Decimal(-1), None, 0, 0, 0, 3, "back\\slash\nline", dt.datetime(2025, 1, 2)),
    ]
    return spark.createDataFrame(rows, CHAIN_TXS)


def _py_record(r):
    return {k: (int(r[k]) if isinstance(r[k], Decimal) else r[k]) for k in sorted(TRANSACTION_COLUMNS)}


def test_audit_hash_matches_python(spark):
    df = _txs(spark)
    got = {r["hash"]: r["audit_hash"] for r in privacy.audit_hash(df).collect()}
    for r in df.collect():
        want = hashlib.sha256(str(_py_record(r)).encode()).hexdigest()
        assert got[r["hash"]] == want


def test_secure_id_matches_python(spark):
    df = _txs(spark)
    got = {r["transaction_hash"]: r["secure_id"] for r in privacy.secure_id(df).collect()}
    for r in df.collect():
        rec = _py_record(r)
        text = "|".join(f"{k}:{v}" for k, v in rec.items())
        assert got[r["hash"]] == hashlib.sha256(text.encode()).hexdigest()[:16]


def test_verify_integrity_flags_changed_landings(spark):
    import datetime as dt
    base = ("0x" + "b" * 64, "0x" + "1" * 40, "0x" + "2" * 40, Decimal(5), 1, 2, 3, 4, 5, "0x")
    rows = [base + (dt.datetime(2025, 1, 1),), base + (dt.datetime(2025, 1, 1),),
            base + (dt.datetime(2025, 1, 2),), base[:6] + (99,) + base[7:] + (dt.datetime(2025, 1, 3),)]
    out = sorted(privacy.verify_integrity(spark.createDataFrame(rows, CHAIN_TXS)).collect(), key=lambda r: r["landed_at"])
    assert [r["matches"] for r in out] == [True, False]
    assert all(r["reference_landed_at"] == dt.datetime(2025, 1, 1) for r in out)


def test_pseudonym_salt_and_case(spark):
    df = spark.createDataFrame([("0xAbC",), ("0xabc",)], "a string")
    got = [r[0] for r in df.select(privacy.pseudonym("a", "pepper")).collect()]
    assert got[0] == hashlib.sha256(b"pepper0xAbC").hexdigest() and got[0] != got[1]


def test_encryption_round_trip_and_tamper(spark):
    key = bytes(range(32))  # made up for the test
    df = spark.createDataFrame([("0x" + "c" * 40, 1), (None, 2), ("short", 3), ("0x" + "c" * 40, 4)],
                               "address string, n int")
    enc = privacy.encrypt_columns(df, key)
    cipher = {r["n"]: r["address"] for r in enc.collect()}
    assert cipher[1] != cipher[4] and cipher[2] is None
    stored = spark.createDataFrame([(k, v) for k, v in cipher.items()], "n int, address binary")
    dec = privacy.decrypt_columns(stored, key).orderBy("n").collect()
    assert [r["address"] for r in dec] == ["0x" + "c" * 40, None, "short", "0x" + "c" * 40]
    assert all(r["decrypt_ok"] for r in dec)
    wrong = privacy.decrypt_columns(stored, bytes(32)).orderBy("n").collect()
    assert [r["decrypt_ok"] for r in wrong] == [False, True, False, False]
    flipped = stored.withColumn("address", F.concat(F.substring("address", 1, 20), F.unhex(F.lit("00")),
                                                 F.expr("substring(address, 22)")))
    bad = privacy.decrypt_columns(flipped, key).orderBy("n").collect()
    assert bad[0]["decrypt_ok"] is False and bad[0]["address"] is None
    with pytest.raises(ValueError):
        privacy.encrypt_columns(df, b"")


def test_strings_read_like_python_literals(spark):
    from chainrisk.functions.text import python_str_literal

    texts = ["plain", "it's", 'a "b"', "'\"", "\\", "\n\r\t", "\x00\x1b\x7f", "\x85\xa0\xad", "​ ", "\U000e0001 🎉", "é漢", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", python_str_literal("t").alias("r"))
    assert {r["i"]: r["r"] for r in rows.collect()} == {i: repr(t) for i, t in enumerate(texts)}
