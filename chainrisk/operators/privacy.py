"""Pseudonyms, audit hashes, masking and column encryption as whole-table projections.

Everything here is a built-in expression (``sha2``, ``aes_encrypt``, string functions), so it
runs in codegen on executors. Unsalted hashes of public addresses can be reversed by lookup:
``pseudonymize`` is pseudonymization, not anonymization; pass a secret salt where that matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainrisk.functions.units import utc_date
from chainrisk.functions.text import mask_text, plain_value, python_value_literal
from chainrisk.operators.validation import latest_per_key
from chainrisk.schemas import TRANSACTION_COLUMNS

# Field names that are encrypted by default, and those that are masked by default.
DEFAULT_ENCRYPT_FIELDS = ["address", "hash", "private_key", "password"]
DEFAULT_MASK_FIELDS = ["address", "hash", "private_key", "password", "secret"]

_STRING_TYPES = (T.StringType, T.VarcharType, T.CharType)


def pseudonym(c: str | Column, salt: str = "") -> Column:
    """Lower-case hex SHA-256 of ``salt`` followed by the value exactly as stored."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sha2(F.concat(F.lit(salt), c), 256)


def pseudonymize(df: DataFrame, columns: Sequence[str] = ("from_address", "to_address"),
                 salt: str = "", suffix: str = "_hash") -> DataFrame:
    """Adds ``<column><suffix>`` pseudonyms of the named columns."""
    return df.select("*", *[pseudonym(c, salt).alias(c + suffix) for c in columns])


def audit_record(df: DataFrame, fields: Sequence[str] = TRANSACTION_COLUMNS) -> Column:
    """The record text that the audit hash covers: a name-sorted Python dict literal.

    ``{'block_number': 21500000, 'from_address': '0x…', …}``: strings as Python literals,
    integers (wei included) in plain decimal, null as ``None``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for i, name in enumerate(sorted(fields)):
        kind = "string" if isinstance(types[name], _STRING_TYPES) else "number"
        prefix = ("{" if i == 0 else ", ") + f"'{name}': "
        parts += [F.lit(prefix), python_value_literal(F.col(name), kind)]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def audit_hash_column(df: DataFrame, fields: Sequence[str] = TRANSACTION_COLUMNS) -> Column:
    return F.sha2(audit_record(df, fields), 256)


def audit_hash(txs: DataFrame) -> DataFrame:
    """``hash, landed_at, audit_hash`` for every landed row."""
    return txs.select("hash", "landed_at", audit_hash_column(txs).alias("audit_hash"))


def verify_integrity(txs: DataFrame) -> DataFrame:
    """Compares each later landing of a hash with the audit hash of its first landing.

    Copies (same hash and landing time) collapse first; the reference landing per hash is a
    keyed ``min`` aggregate, joined back on the hash.
    """
    landings = latest_per_key(audit_hash(txs), ["hash", "landed_at"], ["audit_hash"])
    first = landings.groupBy("hash").agg(F.min(F.struct("landed_at", "audit_hash")).alias("_ref"))
    j = landings.join(first, "hash")
    return j.where(F.col("landed_at") > F.col("_ref.landed_at")).select(
        "hash",
        "landed_at",
        F.col("_ref.landed_at").alias("reference_landed_at"),
        (F.col("audit_hash") == F.col("_ref.audit_hash")).alias("matches"),
    )


def secure_id_column(fields: Sequence[str] = TRANSACTION_COLUMNS, digits: int = 16) -> Column:
    """First ``digits`` hex digits of SHA-256 over sorted ``name:value`` pairs joined by ``|``."""
    text = F.concat_ws("|", *[F.concat(F.lit(f"{n}:"), plain_value(F.col(n))) for n in sorted(fields)])
    return F.substring(F.sha2(text, 256), 1, digits)


def secure_id(txs: DataFrame) -> DataFrame:
    return txs.select(F.col("hash").alias("transaction_hash"), secure_id_column().alias("secure_id"))


def encrypted_at(timestamp: str | Column = "timestamp") -> Column:
    """First 16 hex digits of SHA-256 of the decimal text of the timestamp."""
    c = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.substring(F.sha2(c.cast("string"), 256), 1, 16)


def secure_transactions(txs: DataFrame, salt: str = "") -> DataFrame:
    """Secured raw copy: pseudonymized addresses, audit hash of the clear record, date of the block."""
    return txs.select(
        "hash",
        pseudonym("from_address", salt).alias("from_address"),
        pseudonym("to_address", salt).alias("to_address"),
        "value", "gas_price", "gas_used", "block_number", "timestamp", "nonce", "input",
        audit_hash_column(txs).alias("audit_hash"),
        encrypted_at().alias("encrypted_at"),
        utc_date(F.timestamp_seconds("timestamp")).alias("date"),
    )


def mask_columns(df: DataFrame, fields: Sequence[str] = DEFAULT_MASK_FIELDS, keep: int = 4) -> DataFrame:
    """Masks the columns whose names are in ``fields`` (exact match); others are copied."""
    return df.select(*[mask_text(F.col(c), keep).alias(c) if c in fields else F.col(c) for c in df.columns])


def _key_literal(key: bytes | str) -> Column:
    if isinstance(key, str):
        key = bytes.fromhex(key)
    if key is None or len(key) != 32:
        raise ValueError("a 256-bit key (32 bytes) is required")
    return F.lit(bytearray(key))


def encrypt_columns(df: DataFrame, key: bytes | str, fields: Sequence[str] = DEFAULT_ENCRYPT_FIELDS) -> DataFrame:
    """AES-GCM ciphertext (random nonce carried in front) of the named non-null columns.

    Struct and map columns are serialized to JSON first. Raises if no key is given, so a
    missing key never yields plaintext output.
    """
    k = _key_literal(key)
    out = []
    for f in df.schema.fields:
        if f.name in fields:
            c = F.col(f.name)
            text = F.to_json(c) if isinstance(f.dataType, (T.StructType, T.MapType, T.ArrayType)) else c.cast("string")
            out.append(F.when(c.isNull(), F.lit(None).cast("binary"))
                       .otherwise(F.aes_encrypt(text, k, F.lit("GCM"))).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def decrypt_columns(df: DataFrame, key: bytes | str, fields: Sequence[str] = DEFAULT_ENCRYPT_FIELDS,
                    flag: str = "decrypt_ok") -> DataFrame:
    """Decrypts the named binary columns back to strings; failures give null and ``flag`` false.

    ``try_aes_decrypt`` returns null when authentication fails, so a tampered value flags its
    row instead of failing the job. A null ciphertext stays null and counts as fine. The flag
    column follows the first decrypted column.
    """
    k = _key_literal(key)
    present = [f.name for f in df.schema.fields if f.name in fields]
    ok = F.lit(True)
    for name in present:
        c = F.col(name)
        ok = ok & (c.isNull() | F.try_aes_decrypt(c, k, F.lit("GCM")).isNotNull())
    out = []
    for f in df.schema.fields:
        if f.name in present:
            out.append(F.try_aes_decrypt(F.col(f.name), k, F.lit("GCM")).cast("string").alias(f.name))
            if f.name == present[0]:
                out.append(ok.alias(flag))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
