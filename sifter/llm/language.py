"""Language identification of documents that may mix languages.

A document is taken as a mixture: each of its byte n-grams comes from one of its
languages, and a language draws n-grams with the frequencies learnt from labelled
text. Expectation-maximisation finds the proportions that make the document most
likely. Starting from all languages, the least present one is dropped as long as the
likelihood loses less than a penalty per language is worth, which leaves the set of
languages that the text really shows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, fold, keep_texts, read_corpus
from sifter.llm.words import chunks, utf8

BUCKETS = 1 << 16        # n-grams are counted by a hash of so many values
MOST_DOCUMENTS = 5_000   # about so many labelled documents of each language are learnt from; of a rarer one, all
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:65] = 32    # digits, signs and white space only part words
_FOLDED[91:97] = 32
_FOLDED[123:128] = 32
_RESULT = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64()),
                     ("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))])


def _ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with any letters: its place, the hashed byte 4-grams that it holds, and how often."""
    data, offsets = utf8(texts)
    for first, last in chunks(offsets):
        text = _FOLDED[data[offsets[first]:offsets[last]]]
        padded = np.concatenate([text, np.full(3, 32, dtype=np.uint32)])
        gram = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
        bucket = ((gram * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)
        bucket[(text == 32) & (padded[1:-2] == 32)] = 0  # between words there is nothing to learn from
        for i in range(first, last):
            own = bucket[offsets[i] - offsets[first]:offsets[i + 1] - offsets[first]]
            if len(own) > 4000:
                counts = np.bincount(own, minlength=BUCKETS)
                held = np.flatnonzero(counts)
                yield i, held, counts[held]
            elif len(own):
                ordered = np.sort(own)
                edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                yield i, ordered[edges].astype(np.int64), np.diff(np.append(edges, len(own)))


class LanguageModel:
    """How likely each language draws each n-gram: ``chances``, a row per n-gram, a column per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        counts = counts.astype(np.float64)
        self.chances = (counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS) if languages else np.zeros((BUCKETS, 0))
        self.chances = self.chances.astype(np.float32)

    def mixture(self, grams: np.ndarray, counts: np.ndarray, rounds: int = 12) -> np.ndarray:
        """The proportions of the languages in a text, zero for those that it doesn't show."""
        chances, counts = self.chances[grams], counts.astype(np.float32)
        total, active = float(counts.sum()), np.arange(len(self.languages))
        shares, likelihood = self._fit(chances, counts, total, rounds)
        while len(active) > 1:
            # A further language must be worth its penalty, counted in n-grams that overlap and so repeat each other.
            rest = np.delete(np.arange(len(active)), np.argmin(shares))
            fewer, less = self._fit(chances[:, active[rest]], counts, total, rounds)
            if likelihood - less > 4 * 0.5 * np.log(total + 1) + 0.02 * total:
                break
            active, shares, likelihood = active[rest], fewer, less
        full = np.zeros(len(self.languages))
        full[active] = shares
        return full

    @staticmethod
    def _fit(chances: np.ndarray, counts: np.ndarray, total: float, rounds: int) -> tuple[np.ndarray, float]:
        shares = np.full(chances.shape[1], 1 / chances.shape[1], dtype=np.float32)
        if len(shares) > 1:
            for _ in range(rounds):
                shares = shares * ((counts / (chances @ shares)) @ chances) / total
                shares /= shares.sum()
        return shares, float(counts @ np.log(chances @ shares))


def train(docs: DataFrame, in_training: Column) -> LanguageModel:
    """Learn n-gram frequencies from ``text`` and ``lang`` of the documents for which ``in_training`` holds.

    Every language that any of them is labelled with is learnt, however rare it is and however many documents there are.
    """
    known = docs.where(in_training & F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select(
        "text", F.col("lang").cast("string").alias("lang"), F.pmod(F.xxhash64(F.lit(29), "doc_id", "text"), F.lit(1 << 30)).alias("draw"))
    last = F.greatest(F.min("draw"), (F.lit(MOST_DOCUMENTS << 30) / F.count("*")).cast("long"))  # one document at least
    drawn = (known.join(F.broadcast(known.groupBy("lang").agg(last.alias("last"))), "lang").where("draw <= last")
             .select("lang", "text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for i, grams, counts in _ngram_counts(batch.column("text")):
                sums.setdefault(names[i], np.zeros(BUCKETS, np.int64))[grams] += counts
        for name, own in sums.items():
            held = np.flatnonzero(own[1:]) + 1
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held.astype(np.int32)), pa.array(own[held])],
                                             names=["lang", "gram", "n"])

    table = drawn.mapInArrow(counted, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    for place, name in enumerate(languages):
        own = table[table["lang"] == name]
        counts[own["gram"], place] = own["n"]
    return LanguageModel(languages, counts)


def identify(texts: pa.Array, model: LanguageModel) -> list[np.ndarray | None]:
    """The language proportions of each text; none for texts without a letter."""
    found: list[np.ndarray | None] = [None] * len(texts)
    if model.languages:
        for i, grams, counts in _ngram_counts(texts):
            if grams[0] == 0:
                grams, counts = grams[1:], counts[1:]
            if len(grams):
                found[i] = model.mixture(grams, counts)
    for i, own in enumerate(found):
        if own is not None and not any(map(str.isalpha, texts[i].as_py())):
            found[i] = None
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, held_out: Column) -> DataFrame:
    """The languages of every whole text, the most present first.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` (the most present language; ``und`` if the text is null or
    has no letter), ``score`` (its share of the text), ``languages`` and ``shares`` (all that it shows).
    Repeated rows stay; other columns are ignored.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = identify(batch.column("text"), model)
            order = [[] if own is None else [k for k in np.argsort(-own, kind="stable") if own[k] > 0] for own in found]
            yield as_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "lang_pred": [model.languages[own[0]] if own else UNKNOWN for own in order],
                "score": [min(1.0, float(shares[own[0]])) if own else 0.0 for own, shares in zip(order, found)],
                "languages": [[model.languages[k] for k in own] for own in order],
                "shares": [[float(shares[k]) for k in own] for own, shares in zip(order, found)]}, _RESULT)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(identified, "doc_id long, held_out boolean, lang_pred string, score double, languages array<string>, shares array<double>")


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float = 0.5) -> DataFrame:
    """The documents in which one language has at least ``least_share`` of the text, with all their columns."""

    def clear() -> Callable[[pa.Array], np.ndarray]:
        return lambda texts: np.array([own is not None and own.max() >= least_share for own in identify(texts, model)], dtype=bool)

    return keep_texts(docs, clear)


FOLDS, HELD_OUT = 4, 2  # one of the folds is held out of training


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that saw nothing of the held-out fold."""
    docs = read_corpus(spark, root, "documents")
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    return identify_languages(docs, train(docs, ~held_out), held_out)
