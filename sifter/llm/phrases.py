"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases are counted by length. A phrase can only be frequent if the two phrases inside it
that are a word shorter are, so each pass over the texts looks up the frequent phrases of
the length before in a double-array trie, from all text positions at once, and counts
only what stands around them. Every task adds up its own counts before Spark sums them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm.common import read_corpus, settle
from sifter.llm.double_array import build, match
from sifter.llm.words import mix, words_of

TRIE_PHRASES = 250_000    # about so many phrases are sent to every task at a time; more take several passes
FILTER_BITS = 1 << 26     # of the filter that tells which phrases were frequent, whatever their number
BUFFERED_WORDS = 1 << 21  # a task adds up the phrases of so many words before it hands them on

#: Exact beyond 64 bits.
SCORE = "(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"

_SPACES, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_WORDS = np.ones(256, dtype=bool)
_WORDS[list(_SPACES + _BREAKS)] = False
_BREAK = np.isin(np.arange(256), list(_BREAKS))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Run(NamedTuple):
    """Words of several texts: their codes (which depend on the language too) and the piece each one stands in."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    piece: np.ndarray
    owner: np.ndarray  # which text of the batch


def _language_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


def _runs(batch: pa.RecordBatch) -> Iterator[_Run]:
    own = np.array([_language_code(lang) for lang in batch.column("lang").to_pylist()], dtype=np.uint64)
    for words in words_of(batch.column("text"), _WORDS):
        text = np.repeat(np.arange(words.texts), np.diff(words.bounds))
        breaks = np.cumsum(_BREAK[words.text])
        yield _Run(words.text, words.start, words.end, mix(words.code ^ own[words.first + text]), breaks[words.start] + text, words.first + text)


def _longer_code(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The code of each phrase with a word behind it."""
    return mix(phrase * _STEP + word)


def _window_codes(words: np.ndarray, length: int) -> np.ndarray:
    """The code of the phrase of ``length`` words that begins at each word."""
    code = words[:max(len(words) - length + 1, 0)]
    for step in range(1, length):
        code = _longer_code(code, words[step:step + len(code)])
    return code


def _with_codes(counted: DataFrame) -> DataFrame:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, last = (np.asarray(batch.column(name)).view(np.uint64) for name in ("before", "last"))
            yield batch.append_column("code", pa.array(_longer_code(before, last).view(np.int64)))

    return counted.mapInArrow(coded, "before long, last long, n long, code long")


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of every language: ``lang``, ``phrase`` (the word), ``code`` and how often it occurs, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch):
                code, first, n = np.unique(run.code, return_index=True, return_counts=True)
                text = run.text.tobytes()
                word = [text[begin:end] for begin, end in zip(run.start[first].tolist(), run.end[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(run.owner[first])), pa.array(word, pa.binary()).cast(pa.string()),
                     pa.array(code.view(np.int64)), pa.array(n)], names=["lang", "phrase", "code", "n"])

    return (docs.mapInArrow(count, "lang string, phrase string, code long, n long")
            .groupBy("lang", "phrase", "code").agg(F.sum("n").alias("n")))


def _extended(docs: DataFrame, phrases: np.ndarray, codes: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Count phrases that are a word longer than ``phrases``: ``before`` (the phrase but its last word), ``last``, ``n``.

    ``frequent`` filters what follows the first word; what it lets through by mistake is only counted in vain.
    """
    sent = docs.sparkSession.sparkContext.broadcast((build(phrases), codes, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, own, known = sent.value
        waiting: list[tuple[np.ndarray, ...]] = []

        def summed() -> pa.RecordBatch:
            before, last = (np.concatenate(part) for part in zip(*waiting))
            _, first, n = np.unique(_longer_code(before, last), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (before[first], last[first], n)], names=["before", "last", "n"])

        for batch in batches:
            for run in _runs(batch):
                window = _window_codes(run.code, trie.length)
                within = run.piece[:-trie.length] == run.piece[trie.length:]
                bit = window[1:] % np.uint64(FILTER_BITS)
                starts = np.flatnonzero(within & (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1))
                starts, phrase = match(trie, run.code, starts)
                waiting.append((own[phrase], run.code[starts + trie.length]))
                if sum(len(part[0]) for part in waiting) >= BUFFERED_WORDS:
                    yield summed()
                    waiting.clear()
        if waiting:
            yield summed()

    return docs.mapInArrow(count, "before long, last long, n long")


def frequent_phrases(docs: DataFrame, words: DataFrame, most_words: int, least: int) -> DataFrame:
    """All phrases of up to ``most_words`` words that occur ``least`` times or more: ``lang``, ``phrase``, ``size``, ``n``."""
    known = settle(words.where(F.col("n") >= least).withColumn("words", F.array("code")))
    levels = [known]
    single = known.select(F.col("code").alias("last"), F.col("phrase").alias("word"))
    for size in range(2, most_words + 1):
        parts = -(-known.count() // TRIE_PHRASES)
        of_part = lambda part: known.where(F.pmod("code", F.lit(parts)) == part)
        frequent = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for part in range(parts):
            bit = of_part(part).select("code").toPandas()["code"].to_numpy(dtype=np.int64).view(np.uint64) % np.uint64(FILTER_BITS)
            np.bitwise_or.at(frequent, bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        counts = []
        for part in range(parts):
            rows = of_part(part).select("code", "words").toPandas()
            if len(rows):
                phrases = np.array(rows["words"].tolist(), dtype=np.int64).view(np.uint64)
                counts.append(_extended(docs, phrases, rows["code"].to_numpy(dtype=np.int64).view(np.uint64), frequent))
        if not counts:
            break
        counted = _with_codes(reduce(DataFrame.union, counts).groupBy("before", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        before = known.select(F.col("code").alias("before"), "lang", "phrase", "words")
        known = settle(counted.join(before, "before").join(single, "last")
                       .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "code", "n",
                               F.concat("words", F.array("last")).alias("words")))
        levels.append(known)
    return reduce(DataFrame.union, levels).select("lang", "phrase", F.size("words").alias("size"), "n")


def collocations(docs: DataFrame, most_words: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to ``most_words`` words in each language.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are ignored, and every row counts, repeated
    ones too. A-Z are lower-cased; stops, commas, colons, semicolons, marks of exclamation and question and line breaks
    end a phrase; spaces and tabs part its words. A phrase is cut where that makes it look weakest: ``a`` is how often
    it occurs, ``l`` and ``r`` how often the parts do, ``n`` how many words its language has, and ``score`` how many
    thousandths of the chance value ``a`` is. Phrases that occur only inside one longer phrase are left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``; ties rank by ``a``, then by the phrase's
    bytes. Null and empty texts hold no phrase; an empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = settle(count_words(docs))
    counted = settle(frequent_phrases(docs, words, most_words, least))
    phrases = counted.where("size > 1").withColumn("words", F.split("phrase", " "))

    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    inner = F.explode(F.expr("flatten(transform(sequence(2, size - 1), length -> transform(sequence(1, size - length + 1), "
                             "first -> array_join(slice(words, first, length), ' '))))"))
    covered = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < n")

    cut = free.select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    sides = cut.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    count_of = lambda side, name: counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = (sides.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(total, "lang")
              .withColumn("score", F.expr(SCORE)))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(read_corpus(spark, root, "documents"))
