"""Language identification with unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a public vocabulary. The probability of a word
is the sum over all ways to cut it into pieces, found by a forward pass. Words are taken many at a
time: a byte trie is walked from all their positions at once, and the pass advances by one position
in all words together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor


WORDS_AT_ONCE = 40_000
LONGEST = 48  # bytes; longer words are taken in parts
PER_BYTE = 8.0  # factor that keeps products of small probabilities within range
SMOOTHING = 0.05


class Pieces:
    """The vocabulary as a byte trie. A leading space marks the start of a word; each byte is a piece too."""

    def __init__(self, vocabulary: str):
        model = SentencePieceProcessor(model_file=vocabulary)
        names = {bytes([b]) for b in range(256)}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or " " in piece[1:]):
                names.add(piece.encode("utf-8"))
        self.names = sorted(names)
        self.lengths = np.array([len(name) for name in self.names])
        rows, ends = [[0] * 256], [-1]
        for number, name in enumerate(self.names):
            state = 0
            for byte in name:
                if not rows[state][byte]:
                    rows[state][byte] = len(rows)
                    rows.append([0] * 256)
                    ends.append(-1)
                state = rows[state][byte]
            ends[state] = number
        self.next = np.array(rows, dtype=np.int32)
        self.ends = np.array(ends, dtype=np.int32)

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every piece found anywhere in ``text``."""
        starts, found = [], []
        at = np.arange(len(text))
        state = np.zeros(len(text), dtype=np.int32)
        for depth in range(int(self.lengths.max())):
            state = self.next[state, text[at + depth]]
            alive = state > 0
            at, state = at[alive], state[alive]
            piece = self.ends[state]
            whole = piece >= 0
            starts.append(at[whole])
            found.append(piece[whole])
            room = at + depth + 1 < len(text)
            at, state = at[room], state[room]
            if not len(at):
                break
        return np.concatenate(starts), np.concatenate(found)


@lru_cache(maxsize=2)
def load_pieces(vocabulary: str) -> Pieces:
    return Pieces(vocabulary)


class Lattice:
    """All segmentations of some words, each given as bytes that start with a space."""

    def __init__(self, pieces: Pieces, words: list[bytes]):
        self.lengths = np.array([len(word) for word in words])
        self.word_start = np.cumsum(self.lengths) - self.lengths
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        start, piece = pieces.matches(text)
        word = np.repeat(np.arange(len(words)), self.lengths)
        offset = start - self.word_start[word[start]]
        end = offset + pieces.lengths[piece]
        inside = end <= self.lengths[word[start]]
        order = np.argsort(offset[inside], kind="stable")
        # Places count one more per word than its bytes: the place before each byte and the one at its end.
        self.start = (start + word[start])[inside][order]
        self.piece = piece[inside][order]
        self.end = self.start + pieces.lengths[self.piece]
        self.cuts = np.searchsorted(offset[inside][order], np.arange(self.lengths.max() + 1))
        self.first = self.word_start + np.arange(len(words))
        self.last = self.first + self.lengths
        self.places = len(text) + len(words)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Summed weight of all segmentations up to each place; ``weights`` by piece."""
        alpha = np.zeros(self.places)
        alpha[self.first] = 1
        weight = weights[self.piece]
        for i, j in zip(self.cuts[:-1], self.cuts[1:]):
            np.add.at(alpha, self.end[i:j], alpha[self.start[i:j]] * weight[i:j])
        return alpha

    def expected(self, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected number of each piece when every word occurs ``times`` times."""
        alpha, beta = self.forward(weights), np.zeros(self.places)
        beta[self.last] = times / alpha[self.last]
        weight = weights[self.piece]
        for i, j in zip(self.cuts[-2::-1], self.cuts[:0:-1]):
            np.add.at(beta, self.start[i:j], beta[self.end[i:j]] * weight[i:j])
        return np.bincount(self.piece, alpha[self.start] * weight * beta[self.end], len(weights))


def text_words(text: str) -> list[bytes]:
    """Words with a leading space; a word of over ``LONGEST`` bytes in parts."""
    words = text.encode("utf-8").split()
    if any(len(word) > LONGEST for word in words):
        words = [word[i : i + LONGEST] for word in words for i in range(0, len(word), LONGEST)]
    return words


def piece_probabilities(docs: DataFrame, vocabulary: str) -> tuple[list[str], np.ndarray]:
    """Languages in the column ``lang`` and the probability of each piece in each of them.

    Pieces are counted by their expected number over all segmentations, each piece alike.
    """

    def count(batches):
        pieces = load_pieces(vocabulary)
        uniform = np.full(len(pieces.names), 1 / len(pieces.names)) * PER_BYTE**pieces.lengths
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                times: dict[bytes, int] = {}
                for text in texts:
                    for word in text_words(text):
                        times[word] = times.get(word, 0) + 1
                total = totals.setdefault(lang, np.zeros(len(pieces.names)))
                words = [b" " + word for word in times]
                n = np.array(list(times.values()), dtype=float)
                for at in range(0, len(words), WORDS_AT_ONCE):
                    lattice = Lattice(pieces, words[at : at + WORDS_AT_ONCE])
                    total += lattice.expected(uniform, n[at : at + WORDS_AT_ONCE])
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "piece": seen, "n": total[seen]})

    counted = docs.mapInPandas(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    # At most one row for each language and piece.
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((len(load_pieces(vocabulary).names), len(languages)), SMOOTHING)
    counts[table["piece"], np.searchsorted(languages, table["lang"])] += table["n"]
    return languages, counts / counts.sum(axis=0)


def identify_language(
    docs: DataFrame, training, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score (0 to 1).

    Piece probabilities are learned from the rows where the boolean column expression ``training``
    holds and the language is known; ``lang_col`` is used for nothing else. ``score`` is the chance
    of the predicted language if all are alike likely beforehand. A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing can be learned. Null or repeated ids
    keep their rows.
    """
    known = docs.where(training & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    languages, probabilities = piece_probabilities(
        known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), vocabulary
    )

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        pieces = load_pieces(vocabulary)
        texts = [text or "" for text in texts]
        numbers: dict[bytes, int] = {}
        by_text = [np.array([numbers.setdefault(w, len(numbers)) for w in text_words(t)], dtype=np.int32) for t in texts]
        flat = np.concatenate([*by_text, np.zeros(0, dtype=np.int32)])
        text_of = np.repeat(np.arange(len(texts)), [len(words) for words in by_text])
        words = [b" " + word for word in numbers]
        logs = np.zeros((len(words), len(languages)))
        scale = PER_BYTE**pieces.lengths
        for at in range(0, len(words), WORDS_AT_ONCE):
            lattice = Lattice(pieces, words[at : at + WORDS_AT_ONCE])
            for lang in range(len(languages)):
                logs[at : at + WORDS_AT_ONCE, lang] = np.log(lattice.forward(probabilities[:, lang] * scale)[lattice.last])
        totals = np.stack([np.bincount(text_of, logs[flat, x], len(texts)) for x in range(len(languages))], axis=1)
        best = totals.argmax(axis=1)
        score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        named = np.array([any(map(str.isalpha, text)) for text in texts], dtype=bool)
        return pd.DataFrame(
            {
                "lang_pred": np.where(named, np.array(languages, dtype=object)[best], "und"),
                "score": np.where(named, score, 0.0),
            }
        )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")
