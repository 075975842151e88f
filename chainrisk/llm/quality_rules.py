"""Rule-based quality filter that measures how much of a text is repetition.

Words are numbered, and rolling hashes of several n-gram lengths are compared as whole arrays over
many texts at once. A text is rejected when too many of its characters lie inside n-grams or lines
that occur more than once, or when symbols take the place of words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Largest share of a text's word characters that may lie inside repeated n-grams, by n.
REPEATED_CHARS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
REPEATED_LINE_CHARS = 0.2
SYMBOLS_PER_WORD = 0.1
CHARS_AT_ONCE = 2_000_000
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, most_repeated double"
)


def inside_repeats(words: np.ndarray, text_of: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """For each n, which words lie in an n-gram that occurs twice or more in the word's own text."""
    with np.errstate(over="ignore"):
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        salt = (text_of.astype(np.uint64) + np.uint64(1)) * np.uint64(0x94D049BB133111EB)
    out, rolling, power, length = {}, np.zeros(len(words), dtype=np.uint64), 1, 0
    for size in sorted(sizes):
        while length < size:
            rolling = rolling[: len(words) - length]
            rolling = rolling + mixed[length:] * np.uint64(power) if len(rolling) else rolling
            power = power * 0xD6E8FEB86659FD93 % (1 << 64)
            length += 1
            rolling = rolling[: max(0, len(words) - length + 1)]
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        if len(rolling):
            starts = np.flatnonzero(text_of[: len(rolling)] == text_of[size - 1 :])
            keys = rolling[starts] ^ salt[starts]
            order = np.argsort(keys, kind="stable")
            same = keys[order][1:] == keys[order][:-1]
            twice = np.zeros(len(starts), dtype=bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            np.add.at(inside, starts[twice], 1)
            np.add.at(inside, starts[twice] + size, -1)
        out[size] = np.cumsum(inside)[:-1] > 0
    return out


def measure(texts: list[str]) -> pd.DataFrame:
    """The columns of ``MEASURES`` for each text."""
    n = len(texts)
    split = [text.encode("utf-8").split() for text in texts]
    n_words = np.array([len(words) for words in split], dtype=np.int64)
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(word, len(numbers)) for words in split for word in words], dtype=np.int64)
    chars = np.array([len(word.decode("utf-8")) for word in numbers], dtype=np.int64)[flat] if len(flat) else flat
    text_of = np.repeat(np.arange(n), n_words)
    word_chars = np.bincount(text_of, chars, n).astype(np.int64)
    inside = inside_repeats(flat, text_of, [WINDOW])[WINDOW]
    n_repeat_words = np.bincount(text_of[inside], minlength=n)
    # A text without a repeated window of the smallest size has none of a larger size.
    some = (n_repeat_words > 0)[text_of]
    most_repeated = np.zeros(n)
    for size, covered in inside_repeats(flat[some], text_of[some], list(REPEATED_CHARS)).items():
        share = np.bincount(text_of[some], chars[some] * covered, n) / np.maximum(word_chars, 1)
        most_repeated = np.maximum(most_repeated, share / REPEATED_CHARS[size])
    n_symbols = [sum(map(text.count, SYMBOLS)) for text in texts]
    lines = [repeated_lines(text) for text in texts]
    return pd.DataFrame(
        {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": np.array(n_symbols, dtype=np.int64),
            "n_dup_lines": np.array([x[0] for x in lines], dtype=np.int64),
            "n_repeat_words": n_repeat_words.astype(np.int64),
            "dup_line_chars": np.array([x[1] for x in lines], dtype=np.int64),
            "most_repeated": most_repeated,
        }
    )


def repeated_lines(text: str) -> tuple[int, int]:
    """Number of lines that hold a word and equal an earlier line, and the characters in them."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0, 0
    seen: set[str] = set()
    count = chars = 0
    for line in lines:
        if line in seen:
            if line.strip(WHITE_SPACE):
                count += 1
                chars += len(line)
        else:
            seen.add(line)
    return count, chars


def quality_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds a struct column ``quality`` with the measures of each text and its verdict.

    ``base_failed`` marks texts of under ten words, or with over a fifth of their words in repeated
    five-word windows. ``kept`` also asks for the limits on repeated characters, repeated lines and
    symbols. A null or empty text has no words and fails. All rows and other columns stay as they
    are, except that a column named ``quality`` is replaced.
    """

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        texts = [text or "" for text in texts]
        parts, at, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size > CHARS_AT_ONCE or end == len(texts):
                parts.append(measure(texts[at:end]))
                at, size = end, 0
        return pd.concat(parts, ignore_index=True) if parts else measure([])

    q = F.col("quality")
    base_failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    repetitive = (q["most_repeated"] > 1) | (q["dup_line_chars"] > REPEATED_LINE_CHARS * q["word_chars"])
    noisy = q["n_symbols"] > SYMBOLS_PER_WORD * q["n_words"]
    return docs.withColumn("quality", measured(F.col(text_col))).withColumn(
        "quality",
        q.withField("base_failed", base_failed).withField("kept", ~(base_failed | repetitive | noisy)),
    )
