"""Near-duplicate groups by SimHash fingerprints and ball hashing.

Two fingerprints within a few bits of each other have a value halfway between them. So every
distinct fingerprint emits all values within half the radius, the values are shuffled, and
fingerprints that meet in one value are linked. For an odd radius one of the two must reach a bit
further than half; fingerprints at an odd distance differ in parity, so those of even parity do.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.llm.components import connected_components
from chainrisk.llm.storage import settle

SEED = 42
VALUES_PER_BUCKET = 1_000_000


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 for a text without words.

    A-Z are lower-cased. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - words_per_shingle + 1)].tolist()
    ends = ends[min(words_per_shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], SEED) for start, end in zip(starts, ends)], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def flips(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks within half of ``max_distance``, and those one bit further for an odd one.

    Of an odd number of differing bits, over half lie in the upper or in the lower 32, so the
    further masks need not mix the two.
    """
    half = max_distance // 2
    near = [sum(1 << b for b in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    far = []
    if max_distance % 2:
        for side in (range(32), range(32, 64)):
            far += [sum(1 << b for b in bits) for bits in combinations(side, half + 1)]
    return np.array(near, dtype=np.uint64), np.array(far, dtype=np.uint64)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between the values of the column ``fingerprint`` within ``max_distance`` bits.

    Any two such fingerprints are joined by a chain of links, all of which are that close. In each
    meeting value one fingerprint is linked to all others, so that dense groups stay linear.
    """
    near, far = flips(max_distance)
    masks = np.concatenate([near, far])
    buckets = 1 + distinct.count() * (len(near) + len(far) // 2) // VALUES_PER_BUCKET

    def emit(batches):
        for batch in batches:
            every = batch["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
            for at in range(0, len(every), 512):
                prints = every[at : at + 512]
                even = np.bitwise_count(prints) % 2 == 0
                values = np.concatenate([(prints[:, None] ^ near).ravel(), (prints[even][:, None] ^ far).ravel()])
                which = np.concatenate(
                    [
                        np.tile(np.arange(len(near), dtype=np.uint16), len(prints)),
                        np.tile(np.arange(len(near), len(masks), dtype=np.uint16), int(even.sum())),
                    ]
                )
                mixed = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
                bucket = (mixed * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, values, which = bucket[order], values[order], which[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
                yield pd.DataFrame(
                    {
                        "bucket": bucket[cuts[:-1]],
                        "values": [values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])],
                        "masks": [which[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])],
                    }
                )

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(group["values"]), dtype=np.uint64)
        which = np.frombuffer(b"".join(group["masks"]), dtype=np.uint16)
        order = np.argsort(values)
        ranked = values[order]
        again = ranked[1:] == ranked[:-1]
        member = np.append(again, False) | np.append(False, again) if len(ranked) else again
        order, ranked = order[member], ranked[member]
        # Within a value, those within half the radius come first; the first one is the hub.
        order = order[np.lexsort((which[order] >= len(near), ranked))]
        new = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]) != 0)
        hub = np.repeat(order[new], np.diff(new, append=len(ranked)))
        prints = values[order] ^ masks[which[order]]
        hubs = values[hub] ^ masks[which[hub]]
        close = (which[hub] < len(near)) & (prints != hubs) & (np.bitwise_count(prints ^ hubs) <= max_distance)
        pairs = np.unique(np.stack([hubs[close], prints[close]], axis=1), axis=0).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    emitted = distinct.select("fingerprint").mapInPandas(emit, "bucket int, values binary, masks binary")
    return emitted.groupBy("bucket").applyInPandas(meet, "a long, b long")


def near_duplicates(
    docs: DataFrame, max_distance: int = 3, words_per_shingle: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_distance`` bits belong together, also
    through others; ``component_id`` is the least id of the group. Null and empty texts have
    fingerprint zero and are linked like any other. Null ids are passed over as group names unless
    the group has no other. Repeated ids keep their rows. Other columns are not read.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text or "", words_per_shingle) for text in texts], dtype="int64")

    rows = settle(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col)).alias("fingerprint")))
    distinct = settle(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    components = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
