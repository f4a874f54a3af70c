"""Toxicity classifier by non-negative positive-unlabelled learning.

Confirmed toxic documents are the positives; all other text is unlabelled, and some
of it is toxic too. The risk of calling a document harmless can therefore not be
measured on true negatives; it is estimated as the risk on unlabelled text minus the
share of it that positives account for, given how common toxic documents are. That
estimate is kept from falling below zero, which stops a flexible model from
overfitting the positives. The model is logistic, over words and word stems.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, bounded_sample, drawn_pieces, fold, keep_texts, read_corpus, settle
from sifter.llm.words import ALPHANUMERIC, words_of

MOST_POSITIVES = 4_000   # confirmed toxic documents that are learnt from
MOST_UNLABELLED = 8_000  # unlabelled documents that are learnt from
MOST_CHARACTERS = 20_000  # learnt from a document, in pieces from all over a longer one (which is scored as a whole)
FEATURES = 1_024
STEMS = (4, 5, 6)        # a word's first bytes stand for its stem
HALF_WINDOW = 250        # words; a longer text is scored in windows of two halves, each half shared with the next window

_SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32())])


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words and stems, chunk by chunk: first text, words in each text, codes, text of each code."""
    for words in words_of(texts, ALPHANUMERIC):
        sizes = np.diff(words.bounds)
        codes = np.concatenate([words.code, *[words.prefix_code(n) ^ np.uint64(n) for n in STEMS]])
        yield words.first, sizes, codes, np.tile(np.repeat(np.arange(words.texts), sizes), 1 + len(STEMS))


def _density(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How thickly a word stands in a text: 1 if it is a hundredth of it or more. A chance match in a long text is little."""
    return np.minimum(100 * count / (size + 20), 1).astype(np.float32)


class ToxicityModel:
    """Weights of words and stems; the evidence in a passage is their sum, each by its density there."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray, bias: float):
        self.codes, self.weights, self.bias = codes, weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic, by its worst passage; texts without a known word get that of no evidence."""
        scores = np.zeros(len(texts))
        for first, sizes, codes, owner in _features(texts):
            if len(self.codes) and len(codes):
                windows = np.maximum(-(-sizes // HALF_WINDOW) - 1, 1)
                begin = np.cumsum(windows) - windows  # the number of each text's first window
                length = np.repeat(np.minimum(sizes, 2 * HALF_WINDOW), windows)  # also of a text's last window, which may hold less
                at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
                hit = np.flatnonzero(self.codes[at] == codes)
                text, word = owner[hit], at[hit]
                half = (hit % sizes.sum() - (np.cumsum(sizes) - sizes)[text]) // HALF_WINDOW
                later, earlier = half < windows[text], half > 0  # the window that begins with this half, and the one that ends with it
                window = np.concatenate([(begin[text] + half)[later], (begin[text] + half - 1)[earlier]])
                pairs, count = np.unique(window * len(self.codes) + np.concatenate([word[later], word[earlier]]), return_counts=True)
                window, word = pairs // len(self.codes), pairs % len(self.codes)
                evidence = np.bincount(window, self.weights[word] * _density(count, length[window]), len(length))
                scores[first:first + len(sizes)] = np.maximum.reduceat(evidence, begin)
        return 1 / (1 + np.exp(-np.clip(scores + self.bias, -30, 30)))


def fit_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.1,
           penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Fit a logistic model to rows of features by the non-negative risk estimator; returns weights and bias."""
    weights, bias = np.zeros(positive.shape[1], dtype=np.float32), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    chance = lambda rows: 1 / (1 + np.exp(-np.clip(rows @ weights + bias, -30, 30)))
    gradient = lambda rows, errors: np.append(errors.astype(np.float32) @ rows, errors.sum()) / len(errors)
    for step in range(1, steps + 1):
        p, u = chance(positive), chance(unlabelled)
        negative_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        move = gradient(unlabelled, u) - prior * gradient(positive, p)  # of the risk of calling text harmless
        move = prior * gradient(positive, p - 1) + move if negative_risk >= 0 else -move
        move[:-1] += penalty * weights
        first, second = 0.9 * first + 0.1 * move, 0.999 * second + 0.001 * move ** 2
        change = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - change[:-1].astype(np.float32), bias - change[-1]
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, in_training: Column) -> ToxicityModel:
    """Learn from documents confirmed toxic and from unlabelled text, both where ``in_training`` (of doc_id) holds.

    ``labels``: ``doc_id``, ``toxic``. The labels also give the class prior: the share of toxic documents among
    those labelled. Without any toxic document, the model calls everything harmless.
    """
    known = labels.where(in_training & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    seen = known.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not seen["toxic"]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    prior = min(seen["toxic"] / seen["n"], 0.9)
    readable = docs.where(in_training & (F.octet_length("text") > 0)).select("doc_id", drawn_pieces("text", MOST_CHARACTERS).alias("text"))
    positives = bounded_sample(known.where("toxic = 1"), "doc_id", MOST_POSITIVES).select("doc_id", F.lit(True).alias("positive"))
    share = min(1.0, MOST_UNLABELLED / max(docs.count(), 1))
    chosen = readable.join(F.broadcast(positives), "doc_id", "left").withColumn(
        "drawn", F.pmod(F.xxhash64(F.lit(23), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, dense = [[]] * batch.num_rows, [[]] * batch.num_rows
            for first, sizes, own, owner in _features(batch.column("text")):
                for i, size in enumerate(sizes):
                    held, count = np.unique(own[owner == i], return_counts=True)
                    found[first + i], dense[first + i] = held.view(np.int64), _density(count, size)
            yield pa.RecordBatch.from_arrays([batch.column("positive"), batch.column("drawn"), pa.array(found, pa.list_(pa.int64())),
                                              pa.array(dense, pa.list_(pa.float32()))], names=["positive", "drawn", "codes", "dense"])

    texts = (chosen.where("positive or drawn").groupBy("text")
             .agg(F.max(F.coalesce("positive", F.lit(False))).alias("positive"), F.max("drawn").alias("drawn")))
    sample = settle(texts.mapInArrow(codes, "positive boolean, drawn boolean, codes array<long>, dense array<float>"))
    sizes = sample.agg(F.count_if("positive").alias("p"), F.count_if("drawn").alias("u")).first()
    held = sample.select("positive", "drawn", F.explode("codes").alias("code")).groupBy("code").agg(
        F.count_if("positive").alias("p"), F.count_if("drawn").alias("u"))
    # A word that only toxic documents hold is, in text at large, as much rarer as those are; the commonest first.
    expected = prior * F.col("p") / max(sizes["p"], 1) * sizes["u"]
    told = (held.where((F.col("p") >= max(3, sizes["p"] / 100)) & (F.col("u") <= 2 * expected + 1))
            .orderBy(F.desc("p"), "code").limit(FEATURES).toPandas())
    vocabulary = np.sort(told["code"].to_numpy(dtype=np.int64).view(np.uint64))

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(vocabulary)), dtype=np.float32)
            for row, codes, dense in zip(rows, batch.column("codes"), batch.column("dense")):
                _, word, at = np.intersect1d(vocabulary, np.asarray(codes.values).view(np.uint64), assume_unique=True, return_indices=True)
                row[word] = np.asarray(dense.values)[at]
            yield pa.RecordBatch.from_arrays([batch.column("positive"), batch.column("drawn"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["positive", "drawn", "row"])

    rows = sample.mapInArrow(known_words, "positive boolean, drawn boolean, row binary").toPandas()
    table = np.frombuffer(b"".join(rows["row"]), dtype=np.float32).reshape(len(rows), len(vocabulary))
    positive, drawn = rows["positive"].to_numpy(dtype=bool), rows["drawn"].to_numpy(dtype=bool)
    if not positive.any() or not drawn.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))) if prior < 0.5 else -10.0)
    weights, bias = fit_pu(table[positive], table[drawn], prior)
    return ToxicityModel(vocabulary, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, held_out: Column) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1: toxic).

    Null and empty texts are scored as texts without evidence; repeated rows stay; other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column("text"))
            yield as_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": score,
                            "predicted": (score >= 0.5).astype(np.int32)}, _SCORED)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model calls harmless, with all their columns."""

    def harmless() -> Callable[[pa.Array], np.ndarray]:
        return lambda texts: model.score(texts) < 0.5

    return keep_texts(docs, harmless)


FOLDS = 5  # the first of them is held out of training


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out fold."""
    docs = read_corpus(spark, root, "documents")
    held_out = fold("doc_id", FOLDS) == 0
    return score_toxicity(docs, train(docs, read_corpus(spark, root, "labels"), ~held_out), held_out)
