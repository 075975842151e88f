"""Removes long passages that an earlier document holds already, with suffix arrays.

A passage can only match another if both have the same least-hashed 20-byte piece (their anchor) at
the same place. Anchors that occur once are sorted out by their hashes alone. The text around
the others is cut out and grouped by anchor, so that each group has every occurrence of its
passages and a suffix array of it is small. A scan of the array's common-prefix intervals with a
stack finds the maximal repeats: those whose occurrences differ in the byte before them.

Where a passage that very many documents hold begins or ends, the text around its anchors differs in
each. Such crowded anchors would outgrow a suffix array. The strings of the wanted length around them are
grouped by their own text instead, which spreads them over all groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle

PIECE = 20  # bytes of an anchor
BLOCK = 1 << 17  # bytes of text worked on at once; arrays of this size stay in the processor's cache
PASSAGES_AT_ONCE = 100_000
PASSAGES_SORTED = 1 << 14  # in one suffix array, and the rest of the last anchor, which has no more either
FEW = 16  # texts around an anchor in a batch that are counted without comparing them
NO_ID = -(1 << 63)
MIXER = np.uint64(0x9E3779B97F4A7C15)


def words_at_every_byte(text: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(16, dtype=np.uint8)])
    out = np.empty(len(text) + 8, dtype=np.uint64)
    for r in range(8):
        part = padded[r : r + (len(padded) - r) // 8 * 8].view(order + "u8")
        out[r::8] = part[: len(out[r::8])]
    return out[: len(text)]


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of all strings of ``length`` bytes within the texts, a block of texts at a time.

    Yields for each anchor: its text's index, its hash, its place in the text, and the first and last
    start of the strings that it is the anchor of.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= BLOCK):
            size += len(texts[end])
            end += 1
        block = np.frombuffer(b"".join(texts[at:end]), dtype=np.uint8)
        lengths = np.array([len(t) for t in texts[at:end]], dtype=np.int64)
        first = np.cumsum(lengths) - lengths
        n = len(block) - length + 1
        if n > 0:
            words = words_at_every_byte(block)
            hashes = words[: len(block) - PIECE + 1] * MIXER
            hashes = (hashes ^ hashes >> np.uint64(31)) + words[8 : len(block) - PIECE + 9]
            hashes = (hashes * MIXER ^ hashes >> np.uint64(29)) + words[PIECE - 8 : len(block) - 7]
            hashes *= MIXER
            hashes ^= hashes >> np.uint64(32)
            # The least hash in each window; of equal ones the first.
            least = (hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
            span, wide = 1, length - PIECE + 1
            while 2 * span <= wide:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            if span < wide:
                least = np.minimum(least[: span - wide], least[wide - span :])
            place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            text_of = np.repeat(np.arange(len(lengths)), lengths)[:n]
            starts = np.flatnonzero(np.arange(n) + length <= (first + lengths)[text_of])
            if len(starts):
                new = np.flatnonzero(
                    np.append(True, (np.diff(place[starts]) != 0) | (np.diff(text_of[starts]) != 0))
                )
                own = text_of[starts[new]]
                last = starts[np.append(new[1:], len(starts)) - 1]
                anchor = place[starts[new]]
                small = (x.astype(np.int32) for x in (anchor - first[own], starts[new] - first[own], last - first[own]))
                yield (own + at).astype(np.int32), hashes[anchor], *small
        at = end


def short_codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash in the upper half, and the lower half of the hash."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return bucket << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Places of anchors whose hash occurs in more than one document: doc_id and its places, packed.

    The row without a doc_id has the crowded anchors instead, as ``short_codes``: those with over
    ``PASSAGES_SORTED`` different texts around them, summed over the batches.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(batches):
        for batch in batches:
            texts = [text.encode("utf-8") for text in batch["text"]]
            ids = batch["doc_id"].to_numpy(dtype=np.int64)
            found = list(anchors(texts, length))
            if not found:
                continue
            own, hashes, places, low, high = (np.concatenate([x[i] for x in found]) for i in range(5))
            order = np.argsort(hashes)
            own, hashes, places, low, high = (x[order] for x in (own, hashes, places, low, high))
            new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            held = ids[own]
            shared = np.minimum.reduceat(held, new) != np.maximum.reduceat(held, new)
            # What documents share here is settled here; one entry tells the other batches.
            count = np.diff(new, append=len(hashes))
            settled = np.repeat(shared, count)
            # That entry has the number of different texts around the anchor, below zero, as its place.
            around = count.copy()
            for k in np.flatnonzero(shared & (count > FEW)).tolist():
                rows = slice(new[k], new[k] + count[k])
                spots = zip(own[rows].tolist(), low[rows].tolist(), high[rows].tolist())
                around[k] = len({texts[i][start : end + length] for i, start, end in spots})
            sent = ~settled
            sent[new] = True
            bucket = (short_codes(hashes, buckets) >> np.uint64(32)).astype(np.int64)

            def by_bucket(rows: np.ndarray) -> list[np.ndarray]:
                order = np.flatnonzero(rows)
                order = order[np.lexsort((own[order], bucket[order]))]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                return [order[i:j] for i, j in zip(cuts[:-1], cuts[1:])]

            def packed_ids(rows: np.ndarray) -> bytes:
                return zlib.compress(np.diff(ids[own[rows]], prepend=0).tobytes(), 1)

            open_parts, settled_parts = by_bucket(sent), by_bucket(settled)
            open_places = np.where(settled, -np.repeat(around, count), places).astype(np.int32)
            yield pd.DataFrame(
                {
                    "bucket": np.arange(buckets),
                    "hashes": [hashes[p].astype(np.uint32).tobytes() for p in open_parts],
                    "ids": [packed_ids(p) for p in open_parts],
                    "places": [open_places[p].tobytes() for p in open_parts],
                    "settled_ids": [packed_ids(p) for p in settled_parts],
                    "settled_places": [places[p].astype(np.int32).tobytes() for p in settled_parts],
                }
            )

    def unpacked(parts: pd.Series) -> np.ndarray:
        return np.concatenate([np.cumsum(np.frombuffer(zlib.decompress(x), dtype=np.int64)) for x in parts])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(group["hashes"]), dtype=np.uint32)
        places = np.frombuffer(b"".join(group["places"]), dtype=np.int32)
        ids = unpacked(group["ids"])
        order = np.argsort(hashes)
        new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
        crowded = np.zeros(0, dtype=np.uint64)
        if len(new):
            around = np.add.reduceat(np.where(places < 0, -places.astype(np.int64), 1)[order], new)
            bucket = np.uint64(group["bucket"].iloc[0]) << np.uint64(32)
            crowded = hashes[order[new[around > PASSAGES_SORTED]]] | bucket
            held = ids[order]
            shared = np.minimum.reduceat(held, new) != np.maximum.reduceat(held, new)
            order = order[np.repeat(shared, np.diff(new, append=len(hashes)))]
        again = order[places[order] >= 0]
        ids = np.concatenate([ids[again], unpacked(group["settled_ids"])])
        places = np.concatenate([places[again], np.frombuffer(b"".join(group["settled_places"]), dtype=np.int32)])
        # One row for each part of the documents, however many there are.
        part = ((ids.view(np.uint64) * MIXER >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((ids, part))
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=buckets))
        rows = [
            (part[order[i]], zlib.compress(np.diff(ids[order[i:j]], prepend=0).tobytes(), 1), places[order[i:j]].tobytes())
            for i, j in zip(cuts[:-1], cuts[1:])
        ]
        if len(crowded):
            rows.append((-1, zlib.compress(b""), crowded.tobytes()))
        return pd.DataFrame(rows, columns=["part", "ids", "places"])

    def by_document(group: pd.DataFrame) -> pd.DataFrame:
        if group["part"].iloc[0] < 0:
            return pd.DataFrame({"doc_id": pd.array([None], dtype="Int64"), "places": [b"".join(group["places"])]})
        ids, places = unpacked(group["ids"]), np.frombuffer(b"".join(group["places"]), dtype=np.int32)
        order = np.argsort(ids, kind="stable")
        new = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0))
        found = [places[order[i:j]].tobytes() for i, j in zip(new, np.append(new[1:], len(ids)))]
        return pd.DataFrame({"doc_id": pd.array(ids[order[new]], dtype="Int64"), "places": found})

    parts = docs.mapInPandas(
        emit, "bucket int, hashes binary, ids binary, places binary, settled_ids binary, settled_places binary"
    )
    met = parts.groupBy("bucket").applyInPandas(meet, "part int, ids binary, places binary")
    return met.groupBy("part").applyInPandas(by_document, "doc_id long, places binary")


def maximal_repeats(
    texts: list[bytes], owners: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Maximal repeats of at least ``length`` bytes: the texts and places where each occurs, and its length.

    A suffix array of all texts is scanned with a stack of open common-prefix intervals. An interval
    whose suffixes all follow the same byte repeats a longer string and is passed over. Texts of the
    same ``owners`` value may share strings with those of that value only.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    suffix = np.arange(len(joined))
    suffix = suffix[suffix + length <= (first + lengths)[text_of]]
    # UTF-8 never has the byte 255, so all bytes move up by one and zero marks the end of a text.
    words = np.append(words_at_every_byte(joined + 1, ">"), np.zeros(lengths.max(initial=0) + 8, dtype=np.uint64))
    left = (first + lengths)[text_of[suffix]] - suffix
    keys = []
    for at in range(0, int(left.max(initial=0)), 8):
        past_end = (8 * (8 - np.clip(left - at, 0, 8))).astype(np.uint64)
        keys.append(np.where(past_end < 64, words[suffix + at] >> past_end << past_end, 0))
    order = np.lexsort([*keys[::-1], owners[text_of[suffix]]])
    suffix = suffix[order]
    own = text_of[suffix]
    # Bytes that each suffix has in common with the one before it.
    common = np.zeros(len(suffix), dtype=np.int64)
    same = np.flatnonzero(owners[own[1:]] == owners[own[:-1]]) + 1
    for key in keys:
        differ = key[order[same]] ^ key[order[same - 1]]
        common[same] += sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        same = same[differ == 0]
    common[1:] = np.minimum(common[1:], np.minimum(left[order[1:]], left[order[:-1]]))
    before = np.where(suffix > first[own], joined[suffix - 1].astype(np.int64), -1 - own)
    joins = common >= length
    # A run of joined suffixes that all follow one byte has no maximal repeat.
    run = np.cumsum(~joins)
    mixed = np.zeros(run[-1] + 1 if len(run) else 1, dtype=bool)
    mixed[run[1:][joins[1:] & (before[1:] != before[:-1])]] = True
    runs = np.flatnonzero(np.append(~joins, True))
    for start, end in zip(runs[:-1], runs[1:]):
        if end - start < 2 or not mixed[run[start]]:
            continue
        depths = common[start + 1 : end].tolist()
        lefts = before[start:end].tolist()
        stack: list[list] = []  # open intervals: depth, first suffix, the byte before all of them or None
        for i, depth in enumerate([*depths, 0]):
            begin, byte = i, lefts[i]
            while stack and stack[-1][0] > depth:
                deep, begin, above = stack.pop()
                byte = byte if byte == above else None
                if byte is None:
                    found = slice(start + begin, start + i + 1)
                    yield own[found], suffix[found] - first[own[found]], deep
            if stack and stack[-1][0] == depth:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else None
            elif depth:
                stack.append([depth, begin, byte])


def exact_copies(docs: DataFrame, length: int) -> DataFrame:
    """Texts of ``length`` bytes or more that a smaller doc_id has as a whole: doc_id, text_crc and n_bytes."""
    texts = docs.select(
        "doc_id", F.crc32("text").alias("text_crc"), F.octet_length("text").alias("n_bytes"), F.md5("text").alias("digest")
    ).where(F.col("n_bytes") >= length)
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Stored, so that the join can split a digest that very many documents share.
    repeated = settle(firsts.where("first_id < last_id").select("digest", "first_id"))
    return texts.join(repeated, "digest").where("first_id < doc_id").select("doc_id", "text_crc", "n_bytes")


def compressed(text: F.Column) -> F.Column:
    """Texts as compressed UTF-8, for the shuffles that have to carry them."""

    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(text.encode("utf-8"), 1) for text in texts], dtype=object)

    return F.pandas_udf(pack, "binary")(text)


def repeated_spans(docs: DataFrame, packed_docs: DataFrame, length: int) -> DataFrame:
    """Spans that a smaller doc_id holds too: doc_id and an array of text_crc, start and size.

    ``packed_docs`` holds the same rows with compressed texts; these are what is shuffled.
    Of equal texts only the first is searched; the others go as a whole.
    """
    copies = settle(exact_copies(docs, length))
    copied = copies.groupBy("doc_id").agg(F.collect_set("text_crc").alias("copied"))
    candidates = settle(repeated_anchors(docs, length).join(copied, "doc_id", "left"))
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most one in PASSAGES_SORTED anchors of the corpus is crowded.
    lists = [row["places"] for row in candidates.where("doc_id IS NULL").select("places").collect()]
    crowded = docs.sparkSession.sparkContext.broadcast(np.unique(np.frombuffer(b"".join(lists), dtype=np.uint64)))

    def passages(batch: pd.DataFrame) -> Iterator[tuple[int, int, int, bytes]]:
        """The text around each repeated anchor: its row in the batch, its start, the anchor's hash and itself.

        Around a crowded anchor these are all strings of ``length`` bytes, each with its own hash.
        """
        texts, wanted = [], []
        for i, (raw, places, copied) in enumerate(zip(batch["text"], batch["places"], batch["copied"])):
            whole = copied is not None and zlib.crc32(raw) in copied
            texts.append(b"" if whole else raw)
            wanted.append(np.unique(np.frombuffer(places, dtype=np.int32)).astype(np.int64) + (i << 32))
        code = np.concatenate(wanted) if wanted else np.zeros(0, dtype=np.int64)
        for own, hashes, at, low, high in anchors(texts, length):
            own = own.astype(np.int64)
            near = code[slice(*np.searchsorted(code, [own[0] << 32, own[-1] + 1 << 32]))]
            rows = np.flatnonzero(np.isin(at + (own << 32), near, assume_unique=True))
            dense = np.isin(short_codes(hashes[rows], groups), crowded.value)
            for i, start, end, anchor, split in zip(
                own[rows].tolist(), low[rows].tolist(), high[rows].tolist(), hashes[rows].view(np.int64).tolist(), dense.tolist()
            ):
                if split:
                    for at in range(start, end + 1):
                        string = texts[i][at : at + length]
                        yield i, at, xxhash.xxh3_64_intdigest(string) - (1 << 63), string
                else:
                    yield i, start, anchor, texts[i][start : end + length]

    def locate(batches):
        for batch in batches:
            batch["text"] = list(map(zlib.decompress, batch["text"]))
            places: list[tuple[list[int], list[int]]] = [([], []) for _ in range(len(batch))]
            for i, start, _, passage in passages(batch):
                places[i][0].append(xxhash.xxh3_64_intdigest(passage) - (1 << 63))
                places[i][1].append(start)
            found = pd.DataFrame(places, columns=["passage_ids", "starts"])
            found["doc_id"], found["text_crc"] = batch["doc_id"], list(map(zlib.crc32, batch["text"]))
            yield found

    def packed(known: dict[bytes, tuple[int, int]]) -> pd.DataFrame:
        """Passages with their anchors and least documents, packed by group."""
        texts = list(known)
        numbers = np.array(list(known.values()), dtype=np.int64)
        group = ((numbers[:, 1].view(np.uint64) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=groups))
        parts = [order[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame(
            {
                "bucket": group[order[cuts[:-1]]],
                "numbers": [numbers[p].tobytes() for p in parts],
                "sizes": [np.array([len(texts[i]) for i in p], dtype=np.int32).tobytes() for p in parts],
                "texts": [zlib.compress(b"".join([texts[i] for i in p]), 1) for p in parts],
            }
        )

    def collect(batches):
        for batch in batches:
            batch["text"] = list(map(zlib.decompress, batch["text"]))
            ids = batch["doc_id"].tolist()
            known: dict[bytes, tuple[int, int]] = {}
            for i, _, anchor, passage in passages(batch):
                if passage not in known or ids[i] < known[passage][0]:
                    known[passage] = ids[i], anchor
                if len(known) > PASSAGES_AT_ONCE:
                    yield packed(known)
                    known = {}
            if known:
                yield packed(known)

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        """For each passage: where it repeats a string, and the least document that has that string."""
        numbers = np.frombuffer(b"".join(group["numbers"]), dtype=np.int64).reshape(-1, 2)
        ends = np.cumsum(np.frombuffer(b"".join(group["sizes"]), dtype=np.int32), dtype=np.int64)
        joined = b"".join([zlib.decompress(x) for x in group["texts"]])
        texts = [joined[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
        ids = np.array([xxhash.xxh3_64_intdigest(text) - (1 << 63) for text in texts], dtype=np.int64)
        order = np.lexsort((numbers[:, 0], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
        order = order[np.argsort(numbers[order, 1], kind="stable")]
        texts, ids, least, owners = [texts[i] for i in order], ids[order], numbers[order, 0], numbers[order, 1]
        parts = [(np.arange(len(texts)), np.zeros(len(texts)), np.array([len(t) for t in texts]), least)]
        # An anchor that always has the same text around it is settled by that; the others are searched in turn.
        new = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        count = np.diff(new, append=len(owners))
        differ = np.flatnonzero(np.repeat(count > 1, count))
        firsts = np.flatnonzero(np.diff(owners[differ], prepend=~owners[differ[:1]]) != 0)
        cuts = firsts[np.append(True, np.diff(firsts // PASSAGES_SORTED) != 0)[: len(firsts)]].tolist()
        for begin, end in zip(cuts, [*cuts[1:], len(differ)]):
            rows = differ[begin:end]
            for own, at, deep in maximal_repeats([texts[i] for i in rows], owners[rows], length):
                own = rows[own]
                parts.append((own, at, np.full(len(own), deep), np.full(len(own), least[own].min())))
        own, at, size, holder = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(4))
        useful = np.append(np.ones(len(texts), dtype=bool), holder[len(texts) :] < least[own[len(texts) :]])
        return pd.DataFrame({"passage_id": ids[own], "at": at, "size": size, "holder": holder})[useful]

    # The texts are shuffled once: both passes below, and the removal of the spans, read the same exchange.
    # The passages overlap and take more room than the texts, so they are cut out twice and never stored.
    joined = packed_docs.join(candidates, "doc_id")
    found = (
        joined.mapInPandas(collect, "bucket int, numbers binary, sizes binary, texts binary")
        .groupBy("bucket")
        .applyInPandas(scan, "passage_id long, at int, size int, holder long")
    )
    places = joined.mapInPandas(locate, "doc_id long, text_crc long, passage_ids array<long>, starts array<int>").select(
        "doc_id", "text_crc", F.inline(F.arrays_zip("passage_ids", "starts")).alias("passage_id", "start")
    )
    spans = places.join(found, "passage_id").where("holder < doc_id")
    return (
        spans.select("doc_id", "text_crc", (F.col("start") + F.col("at")).alias("start"), "size")
        .union(copies.select("doc_id", "text_crc", F.lit(0), "n_bytes"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("text_crc", "start", "size")).alias("spans"))
    )


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages that occur in a document with a smaller id, and a struct ``passages``.

    A byte goes if it lies in a string of ``length`` bytes that also occurs there; all strings are judged
    before anything is removed. ``passages`` has ``n_bytes`` (before), ``n_removed``, ``n_spans`` and
    the remaining bytes, ``kept``; in the text column, characters that were cut apart are left out. Ids are
    integers above the least long, which stands for null. A null text becomes empty. Null ids count as one document before all others; rows that
    share an id never lose passages to each other. Other columns stay as they are.
    """

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long, kept binary")
    def cleaned(texts: pd.Series, crcs: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, crc, at, size in zip(texts, crcs, starts, sizes):
            raw = zlib.decompress(text)
            if crc is None or not (own := crc == zlib.crc32(raw)).any():
                rows.append((raw.decode("utf-8"), len(raw), 0, 0, raw))
                continue
            at, size = at[own], size[own]
            edges = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((kept.decode("utf-8", errors="ignore"), len(raw), int(gone.sum()), n_spans, kept))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_spans", "kept"])

    text, doc_id = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    others = [c for c in docs.columns if c not in (text_col, "passages")]
    carried = [c for c in others if c != id_col or dict(docs.dtypes)[c] != "bigint"]
    rows = docs.select(doc_id.alias("doc_id"), compressed(text).alias("text"), *([F.struct(*carried).alias("row")] if carried else []))
    plain = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    joined = rows.join(repeated_spans(plain, rows.select("doc_id", "text"), length), "doc_id", "left")
    done = cleaned("text", "spans.text_crc", "spans.start", "spans.size")
    own_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    kept = [(F.col("row")[c] if c in carried else own_id).alias(c) for c in others]
    return joined.withColumn("done", done).select(
        *kept,
        F.col("done.text").alias(text_col),
        F.struct("done.n_bytes", "done.n_removed", "done.n_spans", "done.kept").alias("passages"),
    )
