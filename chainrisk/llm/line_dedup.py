"""Removes lines that recur across documents, keeping each in one document.

The hashes of all long lines are range-partitioned and sorted by hash, document and position.
Each task streams its range: the first document of a run keeps the line, later ones lose it. What
comes back is a small bitmap of dropped lines per document, never text. A line so common that its run
crosses from one range into the next is settled from one summary row for each end of a range.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle

WHITE_SPACE = " \t\n\v\f\r"
NO_ID = -(1 << 63)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line whose key has ``min_chars`` characters: its key's 128-bit hash and its place.

    A line's key is the line without surrounding white space, with A-Z in lower case.
    """

    def hashes(batches):
        for batch in batches:
            digests, rows = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                before = len(digests)
                positions = []
                for position, line in enumerate(text.split("\n")):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key.encode("utf-8").lower()))
                        positions.append(position)
                if positions:
                    rows.append((doc_id, zlib.crc32(text.encode("utf-8")), positions, len(digests) - before))
            halves = np.frombuffer(b"".join(digests), dtype=">i8").astype(np.int64).reshape(-1, 2)
            times = [row[3] for row in rows]
            yield pd.DataFrame(
                {
                    "high": halves[:, 0],
                    "low": halves[:, 1],
                    "doc_id": np.repeat(np.array([row[0] for row in rows], dtype=np.int64), times),
                    "text_crc": np.repeat(np.array([row[1] for row in rows], dtype=np.int64), times),
                    "position": np.array([p for row in rows for p in row[2]], dtype=np.int32),
                }
            )

    return docs.mapInPandas(hashes, "high long, low long, doc_id long, text_crc long, position int")


def stream_runs(batches, min_docs: int):
    """Decides the lines of one sorted range; yields the lines to drop, open lines and end summaries.

    Documents come in descending order, so the first of a run keeps its lines. A run at either end
    of the range may go on in the next one: its lines are yielded as open, with a summary of the run.
    """
    held: pd.DataFrame | None = None  # rows of the last run, while it has too few documents to decide
    first_key = run_key = None  # of the range's first run and of the one that the last batch ended in
    docs = winner = last_doc = 0
    wanted = ["doc_id", "text_crc", "position"]

    def dropped(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[wanted].assign(kind="drop")

    def opened(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[[*wanted, "high", "low"]].assign(kind="open")

    def summary(key: tuple[int, int], docs: int, winner: int) -> pd.DataFrame:
        return pd.DataFrame([{"high": key[0], "low": key[1], "kind": "end", "docs": docs, "doc_id": winner}])

    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
            held, run_key = None, None
        high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "doc_id"))
        new_run = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        new_doc = new_run | np.append(True, doc[1:] != doc[:-1])
        starts = np.flatnonzero(new_run)
        ends = np.append(starts[1:], len(batch))
        n_docs = np.add.reduceat(new_doc.astype(np.int64), starts)
        winners = doc[starts].copy()
        key = (int(high[0]), int(low[0]))
        first_key = first_key or key
        if key == run_key:
            n_docs[0] += docs - int(doc[0] == last_doc)
            winners[0] = winner
        elif run_key == first_key:
            yield summary(run_key, docs, winner)
        run_of = np.repeat(np.arange(len(starts)), ends - starts)
        at_start = (high == first_key[0]) & (low == first_key[1])
        if at_start.any():
            yield opened(batch[at_start])
            if len(starts) > 1 and key == first_key:
                yield summary(first_key, int(n_docs[0]), int(winners[0]))
        common = n_docs >= min_docs
        last = run_of == len(starts) - 1
        drop = common[run_of] & (doc != winners[run_of]) & ~at_start
        if drop.any():
            yield dropped(batch[drop])
        run_key, docs, winner, last_doc = (int(high[-1]), int(low[-1])), int(n_docs[-1]), int(winners[-1]), int(doc[-1])
        if run_key != first_key and not common[-1]:
            held = batch[last]
    if held is not None:
        yield opened(held)
    if run_key is not None:
        yield summary(run_key, docs, winner)


def drop_bitmaps(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Compressed bitmap of dropped lines for each document that loses any: doc_id, text_crc, dropped_lines.

    A set bit drops the line, so the zeros that fill the last byte keep theirs, as do lines past the last bit. ``text_crc`` tells apart rows that
    share an id but not their text.
    """
    columns = ["kind", "doc_id", "text_crc", "position", "high", "low", "docs"]
    schema = "kind string, doc_id long, text_crc long, position int, high long, low long, docs long"

    def stream(batches):
        for out in stream_runs(batches, min_docs):
            yield out.reindex(columns=columns).astype(dict.fromkeys(columns[1:], "Int64"))

    descending = F.col("doc_id").desc()
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = (
        line_hashes(docs, min_chars)
        .repartitionByRange(ranges, "high", "low", descending)
        .sortWithinPartitions("high", "low", descending, "position")
    )
    found = settle(sorted_lines.mapInPandas(stream, schema))
    # At most two summaries for each range.
    ends = found.where("kind = 'end'").groupBy("high", "low").agg(F.sum("docs").alias("n"), F.max("doc_id").alias("winner"))
    settled = (
        found.where("kind = 'open'")
        .join(F.broadcast(ends), ["high", "low"])
        .where((F.col("n") >= min_docs) & (F.col("doc_id") != F.col("winner")))
    )

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        out = []
        for places in positions:
            dropped = np.zeros(max(places) + 1, dtype=bool)
            dropped[places] = True
            out.append(zlib.compress(np.packbits(dropped).tobytes()))
        return pd.Series(out, dtype=object)

    place = ["doc_id", "text_crc", "position"]
    lines = found.where("kind = 'drop'").select(place).union(settled.select(place))
    return lines.groupBy("doc_id", "text_crc").agg(bitmap(F.collect_list("position")).alias("dropped_lines"))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines removed from the text, and a struct column ``lines``.

    Lines of at least ``min_chars`` characters that ``min_docs`` documents share stay only in the
    document with the largest id; ``lines`` has their total before (``n_lines``) and how many went
    (``n_dropped``). Ids are integers. A null text becomes empty and counts as one empty line. Rows with
    null ids count together as one document below all others, and so do rows that share an id.
    Other columns stay as they are.
    """

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, bitmaps):
            if packed is None:
                rows.append((text, text.count("\n") + 1, 0))
                continue
            lines = text.split("\n")
            dropped = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))[: len(lines)].tolist()
            dropped += [0] * (len(lines) - len(dropped))
            left = [line for line, drop in zip(lines, dropped) if not drop]
            rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    text, doc_id = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    bitmaps = drop_bitmaps(docs.select(doc_id.alias("doc_id"), text.alias("text")), min_chars, min_docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), doc_id.alias("doc_id"), F.crc32(text).alias("text_crc"))
    joined = rows.join(bitmaps, ["doc_id", "text_crc"], "left")
    done = cleaned(F.coalesce(F.col("row")[text_col], F.lit("")), "dropped_lines")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text_col, "lines")]
    return joined.withColumn("done", done).select(
        *kept, F.col("done.text").alias(text_col), F.struct("done.n_lines", "done.n_dropped").alias("lines")
    )
