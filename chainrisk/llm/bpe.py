"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can end its encoding. An automaton over the vocabulary
names the tokens that are suffixes of a prefix, and the one that can follow the last token of
the remaining shorter prefix is stored. Following these back from the end of the word gives the ids
that merging pairs by rank would give, in time linear in the word's length.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The public split pattern of byte-level BPE: contractions, words, numbers, symbols, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNSAFE_EDGE = regex.compile(r"\A\s|\s\Z|\A\Z")
NEVER = 1 << 60
CACHED_CHUNKS = 500_000


def byte_alphabet() -> dict[str, int]:
    """Character that stands for each byte in a vocabulary file: itself if visible, else from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixEncoder:
    """Encodes and decodes text with a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(alphabet[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.special_split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.tokens = Strings(self.token_bytes)
        self.decimals = Strings({i: b"%d," % i for i in self.token_bytes})
        self.length = {i: len(b) for i, b in self.token_bytes.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[ids[left], ids[right]] = rank
            self.halves.setdefault(ids[left + right], (ids[left], ids[right], rank))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(bytes(alphabet[c] for c in token).decode("latin-1"), i)
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.chunks = _Chunks(self)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that lie at one edge of ``token`` while it is built, each with the rank that ends it."""
        edge, until = [(token, NEVER)], NEVER
        while token in self.halves:
            until = self.halves[token][2]
            token = self.halves[token][side]
            edge.append((token, until))
        return edge

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether no merge crosses the boundary while both tokens are built side by side."""
        for x, x_until in self._edge(left, 1):
            for y, y_until in self._edge(right, 0):
                rank = self.rank.get((x, y), NEVER)
                # Of equal merges the leftmost goes first, so a merge on the left wins a tie.
                if rank < x_until and rank <= y_until and rank != NEVER:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word as the split pattern cuts it."""
        raw = word.encode("utf-8").decode("latin-1")
        last = [-1] * len(raw)  # by the position of a prefix's last byte
        length, compatible = self.length, self.compatible
        for end, token in self.automaton.iter(raw):
            if last[end] >= 0:
                continue
            before = end - length[token]
            if before >= 0:
                pair = last[before] << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._can_follow(last[before], token)
                if not fits:
                    continue
            last[end] = token
        out, at = [], len(raw) - 1
        while at >= 0:
            out.append(last[at])
            at -= length[last[at]]
        return out[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special tokens written in it become their own ids."""
        out, at = [], 0
        for found in self.special_split.finditer(text):
            self._encode_plain(text[at : found.start()], out)
            out.append(self.special[found[0]])
            at = found.end()
        self._encode_plain(text[at:], out)
        return out

    def _encode_plain(self, text: str, out: list[int]) -> None:
        for word in WORDS.findall(text):
            out.extend(self.encode_word(word))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")

    def encode_packed(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers.

        A single space between two visible characters always starts a new word, so the text is cut
        there and each chunk's ids are kept for the next time it occurs.
        """
        first, *rest = text.split(" ")
        try:
            if rest and UNSAFE_EDGE.search(first):
                raise _NotSeparable
            return _packed(self.encode(first)) + b"".join(map(self.chunks.__getitem__, rest))
        except _NotSeparable:
            return _packed(self.encode(text))


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Strings:
    """A byte string for each id, looked up and joined for many ids at once."""

    def __init__(self, by_id: dict[int, bytes]):
        size = max(by_id, default=-1) + 1
        self.lengths = np.array([len(by_id.get(i, b"")) for i in range(size)], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.joined = np.frombuffer(b"".join(by_id.get(i, b"") for i in range(size)), dtype=np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        moved = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.joined[np.repeat(moved, lengths) + np.arange(lengths.sum())].tobytes()


class _NotSeparable(Exception):
    """A chunk starts or ends with white space, which may belong to one word with its neighbour's."""


class _Chunks(dict):
    """Packed ids of chunks that follow a space.

    When there are too many, they become the older half, from which those still in use are taken over.
    """

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        found = self.older.get(chunk)
        if found is None:
            found = self._encode(chunk)
        if len(chunk) < 64:
            if len(self) >= CACHED_CHUNKS:
                self.older = dict(self)
                self.clear()
            self[chunk] = found
        return found

    def _encode(self, chunk: str) -> bytes:
        encoder = self.encoder
        if chunk.isalpha():
            return _packed(encoder.encode_word(" " + chunk))
        if UNSAFE_EDGE.search(chunk):
            raise _NotSeparable
        word, *rest = WORDS.findall(" " + chunk)
        if rest and word[1:].isalpha() and not encoder.special_split.search(chunk):
            # A word and what follows it, often a mark that ends a clause: the word may be known.
            return self[word[1:]] + _packed([i for part in rest for i in encoder.encode_word(part)])
        return _packed(encoder.encode(" " + chunk))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PrefixEncoder:
    """The encoder for a vocabulary file, built once in each Python worker."""
    return PrefixEncoder(path)


def encode_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes each text: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ``ids_sha256`` is taken over the decimal ids joined by commas, ``decoded_sha256`` over the
    decoded text in UTF-8. A null text counts as empty and has no tokens. Rows keep their ids, null
    or repeated ones too; other columns are not read.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        encoder = load_encoder(vocabulary)
        rows = []
        for text in texts:
            ids = np.frombuffer(encoder.encode_packed(text or ""), dtype=np.int32)
            decimals = encoder.decimals.join(ids)[:-1]
            decoded = encoder.tokens.join(ids).decode("utf-8", errors="replace").encode("utf-8")
            rows.append((len(ids), hashlib.sha256(decimals).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("doc_id"), encoded(F.col(text_col)).alias("e")).select("doc_id", "e.*")


def encode_ids(docs: DataFrame, vocabulary: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text in ``out_col`` (which replaces a column of that name)."""

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encoder = load_encoder(vocabulary)
        return pd.Series([encoder.encode(text or "") for text in texts], dtype=object)

    return docs.withColumn(out_col, encoded(F.col(text_col)))


def decode_ids(rows: DataFrame, vocabulary: str, ids_col: str = "token_ids", out_col: str = "text") -> DataFrame:
    """``rows`` with the text that the ids in ``ids_col`` stand for in ``out_col``; null ids give an empty text."""

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        encoder = load_encoder(vocabulary)
        return pd.Series([encoder.decode([] if x is None else list(x)) for x in ids], dtype=object)

    return rows.withColumn(out_col, decoded(F.col(ids_col)))
