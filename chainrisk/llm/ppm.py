"""Scores texts with a pretrained byte model (prediction by partial matching) and a word baseline.

The byte model counts which bytes follow each context of up to five bytes, over all training texts. A
byte not yet seen in a context is reached by escapes to shorter contexts, in which the bytes of the
longer one are excluded. So the chance of a byte depends on itself and the five bytes before it: on a
string of six. Counts of strings and of words grow with the corpus. Both are summed in hash buckets
and sent back to the batches of texts that need them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle

ORDER = 5  # longest context in bytes
BLOCK = 1 << 21  # bytes worked on at once
LISTS_AT_ONCE = 32  # lists of strings summed at once
MIXER = np.uint64(0x9E3779B97F4A7C15)
END = b""  # the end of a text, counted as a word


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``BLOCK`` bytes together."""
    at = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= BLOCK or end == len(texts):
            yield at, end
            at, size = end, 0


def strings_at_every_byte(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts and the ``ORDER`` bytes before it as one number; zeros precede a text.

    The nearest byte before it comes first and the byte itself last, so that sorting brings together
    the strings that share a context, whatever its length.
    """
    pad = bytes(ORDER)
    joined = np.frombuffer(b"".join(part for text in texts for part in (pad, text)), dtype=np.uint8).astype(np.uint64)
    strings = joined.copy()
    for back in range(1, ORDER + 1):
        strings[back:] |= joined[:-back] << np.uint64(8 * (ORDER + 1 - back))
    starts = np.cumsum([0, *(len(text) + ORDER for text in texts[:-1])])
    own = np.ones(len(joined), dtype=bool)
    own[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return strings[own]


def summed(strings: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct strings of several lists, sorted, and the sums of their counts."""
    distinct, place = np.unique(np.concatenate(strings), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def count_strings(texts: list[bytes], trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct strings of all texts, sorted, and how often each occurs in the ``trained`` ones."""
    found, counts = [], []
    for i, j in blocks(texts):
        learned = np.repeat(trained[i:j], [len(text) for text in texts[i:j]]).astype(np.uint64)
        marked, n = np.unique(strings_at_every_byte(texts[i:j]) << np.uint64(1) | learned, return_counts=True)
        found.append(marked >> np.uint64(1))
        counts.append(np.where(marked & np.uint64(1), n, 0))
    return summed(found, counts)


def lengthen(chances: np.ndarray, context: np.ndarray, byte: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Chances of bytes after longer contexts, from those after contexts one byte shorter.

    There is an entry for each string: the number of its context, its last byte and its count. The weight
    of an escape is the number of different bytes seen. Bytes seen in a context are excluded from the
    shorter one, and its other chances are scaled up to one; UTF-8 never uses all 256 bytes, so some are left.
    """
    _, first, which = np.unique(context * 256 + byte, return_index=True, return_inverse=True)
    seen = np.bincount(which, n, len(first))
    owner = context[first]
    total, distinct = np.bincount(owner, seen), np.bincount(owner, seen > 0)
    excluded = np.bincount(owner, np.where(seen > 0, chances[first], 0))
    escaped = chances * (distinct / (1 - excluded))[context]
    longer = np.where(seen[which] > 0, seen[which], escaped) / np.maximum(total + distinct, 1)[context]
    return np.where(total[context] > 0, longer, chances)


def short_chances(pairs: np.ndarray) -> np.ndarray:
    """Chance of each byte after each single byte, from the counts of all 65,536 pairs."""
    before, byte = np.divmod(np.arange(1 << 16), 256)
    chances = np.full(1 << 16, 1 / 256)
    for context in (np.zeros_like(before), before):
        chances = lengthen(chances, context, byte, pairs)
    return chances


def pair_of(strings: np.ndarray) -> np.ndarray:
    """The last two bytes of each string's text."""
    return (strings >> np.uint64(8 * ORDER) << np.uint64(8) | strings & np.uint64(255)).astype(np.int64)


def string_chances(strings: np.ndarray, n: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Chance of the last byte of each string after the others.

    ``strings`` are sorted and hold all that share the two bytes before the last one.
    """
    byte, chances = (strings & np.uint64(255)).astype(np.int64), short[pair_of(strings)]
    for order in range(2, ORDER + 1):
        contexts = strings >> np.uint64(8 * (ORDER + 1 - order))
        chances = lengthen(chances, np.cumsum(np.diff(contexts, prepend=contexts[:1]) != 0), byte, n)
    return chances


def sum_by_text(texts: list[bytes], strings: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Sum of the ``logs`` of all strings in each text; ``strings`` are sorted."""
    sums = []
    for i, j in blocks(texts):
        wanted = strings_at_every_byte(texts[i:j])
        by_byte = np.empty(len(wanted))
        # A string of six bytes and its place among 65,536 fit one number, so a plain sort groups equal ones.
        for at in range(0, len(wanted), 1 << 16):
            part = wanted[at : at + (1 << 16)]
            ranked = np.sort(part << np.uint64(16) | np.arange(len(part), dtype=np.uint64))
            found = ranked >> np.uint64(16)
            new = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            values = logs[np.searchsorted(strings, found[new])]
            by_byte[at + (ranked & np.uint64(0xFFFF)).astype(np.int64)] = np.repeat(values, np.diff(new, append=len(found)))
        sums.append(np.bincount(np.repeat(np.arange(j - i), [len(text) for text in texts[i:j]]), by_byte, j - i))
    return np.concatenate(sums)


def number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sorted hashes of the distinct words, the place in them of each word of each text, and words per text."""
    numbers: dict[bytes, int] = {}
    flat, n_tokens = [], []
    for text in texts:
        words = text.lower().split()
        words.append(END)
        n_tokens.append(len(words))
        flat.append(np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.uint32))
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in numbers], dtype=np.uint64)
    order = np.argsort(hashes)
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    return hashes[order], rank[np.concatenate(flat)], n_tokens


def packed(strings: np.ndarray) -> bytes:
    return zlib.compress(np.diff(strings, prepend=np.uint64(0)).tobytes(), 1)


def unpacked(strings: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(strings), dtype=np.uint64), dtype=np.uint64)


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the log10 probabilities of its text under both models.

    ``held_out`` is a boolean column expression; rows where it is true are scored but not learned
    from. Result: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words and an end
    mark, add-one smoothing) and score (bytes). A null text counts as empty: its score is 0, and it has
    the end mark only. Null or repeated ids keep their rows. Without training rows all bytes are alike.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), held_out.alias("held_out")
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches):
        """For each batch: its texts, and by bucket its words' hashes, its strings and the counts of both."""
        for at, batch in enumerate(batches):
            raw = [text.encode("utf-8") for text in batch["text"]]
            trained = ~batch["held_out"].to_numpy(dtype=bool)
            hashes, flat, n_tokens = number_words(raw)
            n = np.bincount(flat[np.repeat(trained, n_tokens)], minlength=len(hashes))
            cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * (1 << 32) // buckets)
            cuts[-1] = len(hashes)
            strings, often = count_strings(raw, trained)
            mixed = (strings >> np.uint64(8 * (ORDER - 1))) * MIXER >> np.uint64(32)
            bucket = (mixed * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            strings, often = strings[order], often[order]
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            base = {"chunk": TaskContext.get().partitionId() << 32 | at}
            docs_of = {"doc_id": batch["doc_id"], "held_out": batch["held_out"]}
            rows = [
                base
                | {"bucket": b, "hashes": hashes[i:j].tobytes(), "counts": n[i:j].tobytes()}
                | {"strings": packed(strings[k:m]), "often": zlib.compress(often[k:m].tobytes(), 1)}
                for b, (i, j, k, m) in enumerate(zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:]))
                if j > i or m > k
            ]
            yield pd.DataFrame(docs_of | base | {"text": [zlib.compress(text, 1) for text in raw]})
            yield pd.DataFrame(rows)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "held_out", "text", "chunk", "bucket", "hashes", "counts", "strings", "often"]
    schema = (
        f"doc_id {id_type}, held_out boolean, text binary, "
        "chunk long, bucket int, hashes binary, counts binary, strings binary, often binary"
    )

    def counted(batches):
        for part in count(batches):
            part = part.reindex(columns=columns)
            yield part.astype({"bucket": "Int32", "held_out": "boolean"}).astype(
                {"doc_id": "Int64"} if id_type in ("bigint", "int") else {}
            )

    parts = settle(texts.mapInPandas(counted, schema))

    def count_pairs(batches):
        pairs = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for strings, often in zip(batch["strings"], batch["often"]):
                n = np.frombuffer(zlib.decompress(often), dtype=np.int64)
                pairs += np.bincount(pair_of(unpacked(strings)), n, 1 << 16).astype(np.int64)
        used = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": used, "n": pairs[used]})

    by_bucket = parts.where("bucket IS NOT NULL").select("chunk", "bucket", "hashes", "counts", "strings", "often")
    found = by_bucket.select("strings", "often").mapInPandas(count_pairs, "pair int, n long")
    found = found.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(1 << 16, dtype=np.int64)
    pairs[found["pair"]] = found["n"]
    short = spark.sparkContext.broadcast(short_chances(pairs))

    def total_counts(group: pd.DataFrame) -> pd.DataFrame:
        """Replaces each batch's counts of one bucket: of words by those of all batches, of strings by log10 chances."""
        hashes = np.frombuffer(b"".join(group["hashes"]), dtype=np.uint64)
        n = np.frombuffer(b"".join(group["counts"]), dtype=np.int64)
        distinct, place = np.unique(hashes, return_inverse=True)
        totals = np.bincount(place, n, len(distinct)).astype(np.int64)
        every = totals[place]
        ends = np.cumsum([len(h) // 8 for h in group["hashes"]])
        strings, often = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for at in range(0, len(group), LISTS_AT_ONCE):
            some = group.iloc[at : at + LISTS_AT_ONCE]
            strings, often = summed(
                [strings, *map(unpacked, some["strings"])],
                [often, *(np.frombuffer(zlib.decompress(x), dtype=np.int64) for x in some["often"])],
            )
        logs = np.log10(string_chances(strings, often, short.value)).astype(np.float32)
        return pd.DataFrame(
            {
                "chunk": group["chunk"],
                "bucket": group["bucket"],
                "counts": [every[i:j].tobytes() for i, j in zip(np.append(0, ends[:-1]), ends)],
                "strings": group["strings"],
                "logs": [logs[np.searchsorted(strings, unpacked(x))].tobytes() for x in group["strings"]],
                "tokens": np.append(totals.sum(), np.zeros(len(group) - 1, dtype=np.int64)),
                "known": np.append((totals > 0).sum(), np.zeros(len(group) - 1, dtype=np.int64)),
            }
        )

    totals = settle(
        by_bucket.groupBy("bucket").applyInPandas(
            total_counts, "chunk long, bucket int, counts binary, strings binary, logs binary, tokens long, known long"
        )
    )
    train_tokens, known = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()

    def add_scores(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        raw = [zlib.decompress(text) for text in rows["text"]]
        counts = np.frombuffer(b"".join(sums.sort_values("bucket")["counts"]), dtype=np.int64)
        word_logs = np.log10((counts + 1) / (train_tokens + known + 1))
        _, flat, n_tokens = number_words(raw)
        starts = np.cumsum([0, *n_tokens[:-1]])
        strings = np.concatenate([unpacked(x) for x in sums["strings"]])
        order = np.argsort(strings)
        logs = np.frombuffer(b"".join(sums["logs"]), dtype=np.float32)
        return rows[["doc_id", "held_out"]].assign(
            n_tokens=n_tokens,
            n_known=np.add.reduceat((counts > 0).astype(np.int64)[flat], starts),
            train_tokens=train_tokens,
            base_score=np.add.reduceat(word_logs[flat], starts),
            score=sum_by_text(raw, strings[order], logs[order]),
        )

    result = (
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    scored = parts.where("bucket IS NULL").select("chunk", "doc_id", "held_out", "text").groupBy("chunk")
    sums = totals.select("chunk", "bucket", "counts", "strings", "logs").groupBy("chunk")
    return scored.cogroup(sums).applyInPandas(add_scores, result)
