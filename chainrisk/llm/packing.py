"""Packs tokenized documents into fixed-size training sequences.

How well documents fit depends only on their lengths, and there are at most as many lengths as a
sequence has tokens. So the driver sees one count per length, plans the sequences for whole runs of
equal documents, and Spark hands each document its place by its rank among those of its length.
Documents over a third of the capacity go at most two to a sequence and are matched greedily,
largest first with the largest that fits beside it; smaller ones fill the tightest gap left.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
import zlib
from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainrisk.llm.bpe import byte_alphabet
from chainrisk.llm.storage import settle

CACHED_WORDS = 250_000
CLOSING_MARKS = b".,;:!?"
# What the vocabularies never merge across, in ASCII words without an apostrophe or a special token.
UNITS = re.compile(rb"[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")
PIECES = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Packed 32-bit ids of words (UTF-8, without white space), for vocabularies that split at white space.

    A word of letters is one unit for these vocabularies and goes straight to their merge model, in
    lower case; digits and runs of other characters are units of their own. Words whose units are not
    plain to see take the tokenizer's full path.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = load_tokenizer(vocabulary)
        characters = {byte: char for char, byte in byte_alphabet().items()}
        self.alphabet = "".join(characters[byte] for byte in range(256))
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # For bytes, isalpha and lower know the letters of ASCII only.
            ids = self._merge(word.lower()) if word.isalpha() else self._encode(word)
        if len(word) < 64:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _merge(self, letters: bytes) -> bytes:
        units = charmap_decode(letters, "strict", self.alphabet)[0]
        return array("I", [token.id for token in self.tokenizer.model.tokenize(units)]).tobytes()

    def _encode(self, word: bytes) -> bytes:
        if word.isascii() and b"'" not in word and b"<|" not in word:
            units = UNITS.findall(word)
            if len(units) > 1:
                return b"".join(map(self.__getitem__, units))
        letters = word.rstrip(CLOSING_MARKS)
        text = letters.decode("utf-8")
        if text.isalpha() and unicodedata.is_normalized("NFC", text):
            if letters != word:
                return self[letters] + self[word[len(letters) :]]
            lowered = text if text.islower() else "".join(map(str.lower, text))
            if lowered.isalpha():
                return self._merge(lowered.encode("utf-8"))
        return array("I", self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenizes each text, ends it with ``end_id`` and cuts it where it is longer than ``capacity``."""

    def cut(batches):
        words = WordIds(vocabulary)  # goes with its task, so that later stages have the memory
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join(map(words.__getitem__, (text or "").encode("utf-8").split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, PIECES.format(id_type=texts.schema["doc_id"].dataType.simpleString()))


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places all items of the given lengths, as runs of items of one length.

    Item ``i`` of a run (from its ``first_rank`` on) goes to sequence ``first_sequence + i //
    per_sequence`` at ``offset + (i % per_sequence) * length``. The number of runs depends on the
    capacity alone, never on how many items there are.
    """
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # by free tokens: (first sequence, sequences)
    sizes: list[int] = []  # the gaps in ascending order
    n_sequences = 0

    def put(length: int, items: int, first: int, per_sequence: int, offset: int) -> None:
        runs.append((length, placed[length], items, first, per_sequence, offset))
        placed[length] += items
        left[length] -= items

    def leave(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((first, sequences))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect.bisect_right(large, capacity - length) - 1
        if at < 0:
            sequences, partner = left[length], 0
        else:
            partner = large[at]
            sequences = left[length] // 2 if partner == length else min(left[length], left[partner])
            if not sequences:  # the last one of its length, which must look for a smaller partner
                partner = large[at - 1] if at else 0
                sequences = 1
        if partner == length:
            put(length, 2 * sequences, n_sequences, 2, 0)
        else:
            put(length, sequences, n_sequences, 1, 0)
            if partner:
                put(partner, sequences, n_sequences, 1, length)
        leave(capacity - length - partner, n_sequences, sequences)
        n_sequences += sequences
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, sequences = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, sequences = capacity, n_sequences, -(-left[length] // (capacity // length))
                n_sequences += sequences
            each = gap // length
            full = min(sequences, left[length] // each)
            rest = left[length] - full * each if full < sequences else 0
            if full:
                put(length, full * each, first, each, capacity - gap)
                leave(gap - each * length, first, full)
            if rest:
                put(length, rest, first + full, rest, capacity - gap)
                leave(gap - rest * length, first + full, 1)
            used = full + bool(rest)
            leave(gap, first + used, sequences - used)
    columns = ["length", "first_rank", "items", "first_sequence", "per_sequence", "offset"]
    return pd.DataFrame(runs, columns=columns).sort_values(["length", "first_rank"], ignore_index=True)


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: its ids' place, length and CRC-32, its sequence and offset there.

    A null or empty text still has its end token. Only documents longer than ``capacity`` are cut.
    Rows that repeat an id, and null ids, are packed as documents of their own. Other columns are
    not read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = settle(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col))
    # Ranks within a length are counted in shards, so that a length that many share is split.
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    by_shard = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("items"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    by_shard = settle(by_shard.withColumn("before", F.coalesce(F.sum("items").over(before), F.lit(0))))
    counts = {r["length"]: r["items"] for r in by_shard.groupBy("length").agg(F.sum("items").alias("items")).collect()}
    runs = plan_sequences(counts, capacity)
    columns = {name: runs[name].to_numpy(dtype=np.int64) for name in runs}
    starts = (columns["length"] << 40) + columns["first_rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (length.to_numpy() << 40) + rank.to_numpy(), side="right") - 1
        along = rank.to_numpy() - columns["first_rank"][run]
        each = columns["per_sequence"][run]
        return pd.DataFrame(
            {
                "sequence_id": columns["first_sequence"][run] + along // each,
                "offset": columns["offset"][run] + along % each * length.to_numpy(),
            }
        )

    in_shard = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("in_shard", F.row_number().over(in_shard) - 1).join(
        by_shard.select("length", "shard", "before"), ["length", "shard"]
    )
    return ranked.withColumn("place", place("length", F.col("before") + F.col("in_shard"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
