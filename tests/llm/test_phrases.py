"""Collocations against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sifter.llm import double_array, phrases


def by_hand(rows, least, top=2000, most_words=5):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    able = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    inside = {(key[0], *key[i:j]) for key, a in able.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and a >= counts[(key[0], *key[i:j])]}
    found = []
    for key, a in able.items():
        if key not in inside:
            lang, words = key[0], key[1:]
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["a", "B", "été", "É", "x-1", "漢字", "(d)", "e f", "g", "'h'", "\U0001F600", "~"]
    fixed = ["New York City hall opens", "as soon as possible", "a a a a a a a"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else " ".join(rng.choices(words, weights=range(12, 0, -1), k=rng.randint(0, 9)))
                 for _ in range(rng.randint(0, 9))]
        rows.append((rng.choice([" ", ". ", ",", "\n", "\t", "\x0b"]).join(parts), rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", None), ("word " * 30_000, "de"), ("?!", "fr")]


def test_finds_what_a_plain_version_finds(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(*row, 1) for row in texts], "text string, lang string, n int").repartition(5)
    assert [tuple(r) for r in phrases.collocations(docs, least=12).orderBy("lang", "rank").collect()] == by_hand(texts, 12)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)  # several tries
    monkeypatch.setattr(phrases, "BUFFERED_WORDS", 50)
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)   # a filter that lets much through
    assert [tuple(r) for r in phrases.collocations(docs, least=12, top=5).orderBy("lang", "rank").collect()] == by_hand(texts, 12, 5)


def test_no_text_holds_no_phrase(spark):
    for rows in ([], [(None, None), ("", "en")], [("a b", "en")]):
        assert phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0


def test_counts_beyond_64_bits_are_exact(spark):
    a, n, l, r = 10 ** 14 + 7, 9 * 10 ** 15 + 1, 3 * 10 ** 14 + 1, 10 ** 14 + 9
    [row] = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").selectExpr(f"{phrases.SCORE} as score").collect()
    assert row.score == 1000 * a * n // (l * r)


@pytest.mark.parametrize("words, length", [(5, 3), (300, 2), (9000, 1), (9000, 4)])
def test_tries_hold_their_phrases_and_no_others(words, length):
    rng = np.random.default_rng(words)
    codes = rng.integers(0, 1 << 63, words, dtype=np.uint64)
    phrases_in = np.unique(codes[(words * rng.random((20_000, length)) ** 4).astype(int)], axis=0)
    trie = double_array.build(phrases_in[::2])
    starts, found = double_array.match(trie, phrases_in.ravel(), length * np.arange(len(phrases_in)))
    assert starts.tolist() == (2 * length * np.arange(len(phrases_in[::2]))).tolist() and found.tolist() == list(range(len(phrases_in[::2])))
