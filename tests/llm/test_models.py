"""Tokens, language models and classifiers: exact round trips, brute force and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainrisk.llm import ppm
from chainrisk.llm.bpe import decode_ids, encode_digests, encode_ids
from chainrisk.llm.language import Lattice, identify_language, load_pieces
from chainrisk.llm.packing import pack_documents, plan_sequences
from chainrisk.llm.quality_rules import quality_rules
from chainrisk.llm.rule_ensemble import score_quality
from tests.llm.helpers import documents, odd_texts, prose


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_texts(n: int) -> list[str]:
    rng = random.Random(11)
    parts = [*"aabbe  \n\t'.,19%é漢🎉ñ\x85\xa0́Σ", "<|endoftext|>", "'re", " the", "ing", "  ", "Straße", "aaaa", "don't"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_byte_bpe_matches_the_tokenizer(spark):
    texts = odd_texts() + mixed_texts(2000)
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in encode_digests(docs, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
    again = decode_ids(encode_ids(docs, path).drop("text"), path).select("doc_id", "text").collect()
    assert {r.doc_id: r.text for r in again} == {i: text or "" for i, text in enumerate(texts)}


def test_plans_place_every_item_once():
    rng = random.Random(5)
    for _ in range(60):
        capacity = rng.choice([1, 7, 10, 100])
        lengths = Counter(rng.randint(1, capacity) for _ in range(rng.choice([0, 1, 9, 900])))
        taken, placed = {}, Counter()
        for run in plan_sequences(lengths, capacity).itertuples():
            assert run.first_rank == placed[run.length]
            placed[run.length] += run.items
            for i in range(run.items):
                place = run.offset + i % run.per_sequence * run.length
                taken.setdefault(run.first_sequence + i // run.per_sequence, []).append((place, run.length))
        assert placed == lengths
        for items in taken.values():
            end = 0
            for place, length in sorted(items):
                assert place == end
                end += length
            assert end <= capacity


def test_packing(spark):
    texts = odd_texts() + mixed_texts(300) + [prose(i, 60 + i) for i in range(200)]
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(documents(spark, texts), path, capacity=512).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(k, 512 * k) for k in range(-(-len(ids) // 512))]
        for r in own:
            part = np.array(ids[r.start : r.start + 512], dtype="<u4").tobytes()
            assert (r.length, r.ids_crc32) == (len(part) // 4, zlib.crc32(part))
    for items in sequences.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.02 * total / 512 + 1
    assert pack_documents(documents(spark, []), path).count() == 0


def test_quality_rules(spark):
    texts = odd_texts() + ["same five words come again " * 9, "x# y* z% " * 9, "one line\none line\n\n\nmore"]
    texts += [prose(i, 90, 25) for i in range(120)] + [prose(i, 200) for i in range(20)]
    for r in quality_rules(documents(spark, texts)).select("doc_id", "source", "quality.*").collect():
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.word_chars == len(b"".join(words).decode())
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)
        if r.doc_id >= len(texts) - 20:
            assert r.kept


def slow_chance(counts: dict[bytes, Counter], context: bytes, byte: int) -> float:
    """Prediction by partial matching, one context after the other from the longest."""

    def chances(context: bytes | None) -> list[float]:
        if context is None:
            return [1 / 256] * 256
        shorter = chances(context[1:] if context else None)
        seen = counts.get(context)
        if not seen:
            return shorter
        left = sum(p for b, p in enumerate(shorter) if b not in seen)
        weight = seen.total() + len(seen)
        return [seen[b] / weight if b in seen else len(seen) / weight * p / left for b, p in enumerate(shorter)]

    found = chances(context)
    assert sum(found) == pytest.approx(1)
    return found[byte]


def test_byte_model_learns_every_context(spark):
    """A rare text among many others is scored from its own long contexts, like any other."""
    texts = ["", None, "éà", "zqxj vkzq"] + [prose(i, 200, 50) for i in range(100)] + ["zqxj vkzq!", "w1 \x00漢", "w12 w1"]
    held = len(texts) - 3
    counts: dict[bytes, Counter] = {}
    for text in texts[:held]:
        raw = bytes(ppm.ORDER) + (text or "").encode()
        for at in range(ppm.ORDER, len(raw)):
            for order in range(ppm.ORDER + 1):
                counts.setdefault(raw[at - order : at], Counter())[raw[at]] += 1
    rows = {r.doc_id: r.score for r in ppm.score_texts(documents(spark, texts), F.col("doc_id") >= held).collect()}
    for i in [0, 1, 2, 3, held, held + 1, held + 2]:
        raw = bytes(ppm.ORDER) + (texts[i] or "").encode()
        slow = sum(math.log10(slow_chance(counts, raw[at - ppm.ORDER : at], raw[at])) for at in range(ppm.ORDER, len(raw)))
        assert rows[i] == pytest.approx(slow, rel=1e-5)


def test_text_scores(spark):
    texts = odd_texts() + [prose(i, 80) for i in range(300)]
    held = F.col("doc_id") % 5 == 2
    rows = {r.doc_id: r for r in ppm.score_texts(documents(spark, texts), held).collect()}
    tokens = {i: [w for w in (t or "").encode().lower().split()] + [b""] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 2 for w in words)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for i, words in tokens.items():
        slow = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 5 == 2, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(slow, rel=1e-9)
    assert ppm.score_texts(documents(spark, []), held).count() == 0
    assert {r.train_tokens for r in ppm.score_texts(documents(spark, texts[:9]), F.lit(True)).collect()} == {0}


def test_sum_over_segmentations():
    pieces = load_pieces(vocabulary("piece_bpe_32k.model"))
    weights = np.random.default_rng(1).random(len(pieces.names))
    number = {name: i for i, name in enumerate(pieces.names)}
    words = [b" the", " élève".encode(), b" " + b"ab" * 20, b" "]
    slow = []
    for word in words:
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[i] * weights[number[word[i:end]]] for i in range(end) if word[i:end] in number))
        slow.append(sums[-1])
    lattice = Lattice(pieces, words)
    assert lattice.forward(weights)[lattice.last] == pytest.approx(slow)
    assert (lattice.expected(weights, np.ones(4)) * pieces.lengths).sum() == pytest.approx(sum(map(len, words)))


def test_language_of_unseen_texts(spark):
    """Made-up languages that differ in their syllables only."""
    syllables = {"aa": "ka to mi re lu", "bb": "sch ung ein der ich", "cc": "eau que ion ais tre"}
    rng = random.Random(3)
    rows = [(i, None, None) for i in range(3)] + [(3, "12 !? ½² ①Ⅷ", "aa"), (4, "", "bb"), (5, "x" * 50_000, None)]
    for i in range(6, 306):
        lang = rng.choice(list(syllables))
        words = ["".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(12)]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    path = vocabulary("piece_bpe_32k.model")
    found = {r.doc_id: r for r in identify_language(docs, F.col("doc_id") % 4 != 2, path).collect()}
    assert len(found) == len(rows)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in range(5))
    held = [(found[i].lang_pred, lang) for i, _, lang in rows[6:] if i % 4 == 2]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert {r.lang_pred for r in identify_language(docs, F.lit(False), path).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    texts = odd_texts() + [prose(i, 60) if i % 3 else f"BUY {i} NOW!! " * 12 for i in range(300)]
    docs = documents(spark, texts)
    first = len(odd_texts())
    labels = spark.createDataFrame(
        [(i, int((i - first) % 3 > 0)) for i in range(first, len(texts))] + [(0, None)], "doc_id long, label int"
    )
    rows = score_quality(docs, labels, F.col("doc_id") % 4 != 2).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r.predicted == int((r.doc_id - first) % 3 > 0) for r in rows if r.doc_id % 4 == 2 and r.doc_id >= first]
    assert sum(held) >= 0.95 * len(held)
    assert {r.score for r in score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
