"""Rearranges texts so that a language model learns to fill in a missing middle part.

A text is cut at two places drawn from its id. Sentinels go in front of the three parts in one byte
buffer, and the parts change places there by block rotation: two neighbouring blocks swap when each
is reversed and then both together. The same rotations, undone in turn, restore the text exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)


def reverse(buffer: bytearray, start: int, end: int) -> None:
    buffer[start:end] = buffer[start:end][::-1]


def swap_blocks(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges the blocks ``start:cut`` and ``cut:end`` by three reversals."""
    reverse(buffer, start, cut)
    reverse(buffer, cut, end)
    reverse(buffer, start, end)


def byte_offsets(text: bytes, places: list[int]) -> list[int]:
    """Byte offsets of the given places, which count code points of a UTF-8 text."""
    if text.isascii():
        return places
    starts = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80)
    return [int(starts[place]) if place < len(starts) else len(text) for place in places]


def rearrange(text: bytes, form: str, prefix_chars: int, middle_chars: int) -> bytes:
    """The text in the given form: ``psm`` ends with the middle part, ``spm`` also starts with the suffix."""
    if form == "plain":
        return text
    first, second = byte_offsets(text, [prefix_chars, prefix_chars + middle_chars])
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = first + MARK, second + 2 * MARK
    swap_blocks(buffer, middle, suffix, len(buffer))
    if form == "spm":
        swap_blocks(buffer, 0, middle, len(buffer) - (suffix - middle))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given, from its output and form alone."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    middle = buffer.index(MIDDLE)
    if form == "spm":
        swap_blocks(buffer, 0, buffer.index(PREFIX), middle)
    suffix = buffer.index(SUFFIX)
    swap_blocks(buffer, suffix, middle, len(buffer))
    middle, suffix = suffix, suffix + len(buffer) - middle
    for start in (suffix, middle, 0):
        del buffer[start : start + MARK]
    return bytes(buffer)


def draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the row's id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with rearranged texts and a struct column ``cuts``: n, form, prefix_chars, middle_chars.

    Lengths count code points. About ``rearranged_percent`` of the texts change, and of those
    ``suffix_first_percent`` take the form ``spm``, the others ``psm``. Empty texts and texts that
    hold a sentinel stay as they are (form ``plain``, null lengths); a null text becomes an empty one.
    Equal ids give equal draws, and null ids draw like an empty id. Other columns stay, except that a
    column named ``cuts`` is replaced. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    one, other, form_draw, order_draw = draws(F.col(id_col), seed)
    marked = text.contains(PREFIX.decode()) | text.contains(SUFFIX.decode()) | text.contains(MIDDLE.decode())
    n = F.length(text).cast("long")
    form = (
        F.when((n == 0) | marked | (form_draw % 100 >= rearranged_percent), "plain")
        .when(order_draw % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    first, second = F.least(one % (n + 1), other % (n + 1)), F.greatest(one % (n + 1), other % (n + 1))
    changed = form != "plain"
    cuts = F.struct(
        n.alias("n"),
        form.alias("form"),
        F.when(changed, first).alias("prefix_chars"),
        F.when(changed, second - first).alias("middle_chars"),
    )

    @F.pandas_udf("binary")
    def rearranged(texts: pd.Series, forms: pd.Series, prefixes: pd.Series, middles: pd.Series) -> pd.Series:
        sizes = prefixes.fillna(0).astype("int64"), middles.fillna(0).astype("int64")
        return pd.Series([rearrange(bytes(t), *cut) for t, *cut in zip(texts, forms, *sizes)], dtype=object)

    cut = docs.withColumn("cuts", cuts)
    output = rearranged(text.cast("binary"), F.col("cuts.form"), F.col("cuts.prefix_chars"), F.col("cuts.middle_chars"))
    return cut.withColumn(text_col, output.cast("string"))


def restore_texts(rearranged: DataFrame, text_col: str = "text") -> DataFrame:
    """Undoes ``fill_in_middle``: puts the original texts back, from the texts and ``cuts.form`` alone."""

    @F.pandas_udf("binary")
    def restored(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(bytes(t), form) for t, form in zip(texts, forms)], dtype=object)

    text = restored(F.col(text_col).cast("binary"), F.col("cuts.form"))
    return rearranged.withColumn(text_col, text.cast("string"))
