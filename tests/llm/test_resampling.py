"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sifter.llm import resampling
from tests.llm.test_operators import made_up_text


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def by_hand(texts, target, percent=5, least_words=20):
    own = {i: features(text) for i, text in texts.items()}
    s = Counter(b for _, found in own.values() for b in found)
    t = Counter(b for text in target for b in features(text)[1])
    total, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000))))
    rows = {}
    for i, (_, found) in own.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in own if own[i][0] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.fixture(scope="module")
def texts():
    own = {i: made_up_text(i % 300, 5 + i % 60, "abcÀé") for i in range(700)}
    return own | {900: None, 901: "", 902: "?!", 903: "İ ÀB Ab aB", 904: "long " * 300_000, 905: "x" * 70_000 + " y " + "z" * 300 + " é", -5: "A-b_c 1"}


def test_draws_what_a_plain_version_draws(spark, texts):
    target = [made_up_text(i, 30, "abé") for i in range(9)] + [None, ""]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(7)
    items = spark.createDataFrame([(text,) for text in target], "text string")
    drawn = resampling.draw_highest(resampling.importance_scores(docs, items))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()} == by_hand(texts, target)
    documents = resampling.resample_documents(docs, items)
    assert documents.columns == docs.columns and documents.count() == sum(row[3] is not None for row in by_hand(texts, target).values())


def test_ties_go_to_smaller_ids_and_repeated_rows_are_not_drawn_twice_over(spark):
    rows = [(i, 30, 7) for i in range(50)] + [(3, 30, 7)] * 10 + [(None, 30, 7)] * 5 + [(100, 5, 99), (101, 30, 8)]
    scores = spark.createDataFrame(rows, "doc_id long, n_words long, score long").repartition(5)
    drawn = {}
    for percent in (3, 10, 100):
        ranked = resampling.draw_highest(scores, percent).where("rank is not null").orderBy("rank").collect()
        assert [r["rank"] for r in ranked] == list(range(1, 66 * percent // 100 + 1))
        drawn[percent] = [r.doc_id for r in ranked]
    assert drawn[3] == [101] and drawn[10] == [101, 0, 1, 2, 3, 3] and drawn[100][-6:] == [49] + [None] * 5


def test_nothing_is_drawn_from_little(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.draw_highest(resampling.importance_scores(empty, empty)).count() == 0
    assert [r["rank"] for r in resampling.draw_highest(resampling.importance_scores(one, empty)).collect()] == [None]
