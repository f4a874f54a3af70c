"""Importance resampling: draw the documents whose phrases are those of a target text collection.

Every document is weighed by how much likelier its words, word pairs and triples are in
the target than in the corpus. Adding Gumbel noise to the weights and taking the highest
sums draws without replacement, with odds that follow the weights. How high a score must
be is found by bisection: every job counts exactly over the stored scores, so neither
the scores nor the drawn documents are ever sorted as a whole or gathered in one place.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, read_corpus, settle
from sifter.llm.words import ALPHANUMERIC, words_of
from sifter.session import shared_root

BUCKETS = 10_000  # features are counted by hash in so many buckets

_SCORED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])
_LAST_ID = (1 << 63) - 1


def _zero_bytes() -> np.ndarray:
    """What 1, 2, 4, 8... zero bytes at the end of a text make of each byte of its CRC-32."""
    low = np.arange(256, dtype=np.uint32)
    one = low.copy()
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    tables = [np.stack([one, *(low << np.uint32(8 * byte) for byte in range(3))])]
    while len(tables) < 40:
        tables.append(_after(tables[-1], tables[-1]))
    return np.array(tables)


def _after(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return reduce(np.bitwise_xor, (table[byte][(crc >> np.uint32(8 * byte)) & np.uint32(255)] for byte in range(4)))


_ZERO_BYTES = _zero_bytes()


def _joined(crc: np.ndarray, more: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of each text with another text of ``length`` bytes behind it."""
    crc = crc.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        own = np.flatnonzero(length >> bit & 1)
        crc[own] = _after(crc[own], _ZERO_BYTES[bit])
    return crc ^ more


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Chunk by chunk: number of the first text, words of each text, and all features as (text, bucket), by their length.

    Features are runs of one to three words joined by a space, A-Z lower-cased.
    """
    for words in words_of(texts, ALPHANUMERIC):
        _, first, number = np.unique(words.code, return_index=True, return_inverse=True)
        data = words.text.tobytes()
        start, end = words.start[first], words.end[first]
        own = np.array([crc32(data[begin:stop]) for begin, stop in zip(start.tolist(), end.tolist())], dtype=np.uint32)
        crc, spaced = own[number], _joined(np.full(len(own), crc32(b" "), dtype=np.uint32), own, end - start)[number]
        length, text = words.end - words.start + 1, np.repeat(np.arange(words.texts), np.diff(words.bounds))
        found = []
        for size in (1, 2, 3):
            if size > 1:
                crc = _joined(crc[:-1], spaced[size - 1:], length[size - 1:])
            whole = text[:len(crc)] == text[size - 1:]
            found.append((text[:len(crc)][whole], (crc[whole] % np.uint32(BUCKETS)).astype(np.int64)))
        yield words.first, np.diff(words.bounds), found


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, found in features(batch.column(0)):
                for _, bucket in found:
                    total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = (float(counts.sum()) + BUCKETS for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """Weigh every row of ``docs`` (``doc_id``, ``text``) by its likeness to the texts of ``target`` (``text``).

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (the weight with noise that depends on
    ``seed`` and the id alone). Null and wordless texts have weight 0. Repeated rows stay rows.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, batch.num_rows), dtype=np.int64)
            for first, counts, found in features(batch.column("text")):
                own = slice(first, first + len(counts))
                n_words[own] = counts
                for text, bucket in found:
                    n_features[own] += np.bincount(text, minlength=len(counts))
                    weight[own] += np.bincount(text, weights=gains[bucket], minlength=len(counts)).astype(np.int64)
            yield as_batch({"doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": n_features, "weight": weight}, _SCORED)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))


def smallest_reaching(rows: DataFrame, number: Column, low: int, high: int, wanted: int) -> int:
    """The smallest value from ``low`` to ``high`` up to which ``wanted`` of the rows lie, by ``number``.

    Each job counts exactly at several places, so that it does the work of four halvings of the range.
    """
    while low < high:
        places = sorted({low + (high - low) * part // 16 for part in range(16)})
        counts = rows.agg(*(F.count(F.when(number <= place, 1)) for place in places)).first()
        reached = [place for place, count in zip(places, counts) if count >= wanted]
        missed = [place for place, count in zip(places, counts) if count < wanted]
        low, high = missed[-1] + 1 if missed else low, reached[0] if reached else high
    return low


def draw_highest(scores: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """Add ``rank`` to rows with ``doc_id``, ``n_words`` and ``score``: 1, 2, 3... for those drawn, else null.

    Drawn are ``percent`` of the rows with ``least_words`` words or more (rounded down), by highest score; ties
    go to the smaller id, and rows without an id come last. An empty table gives an empty result.
    """
    spark = scores.sparkSession
    folder = f"{shared_root(spark)}/scores-{uuid.uuid4().hex}"
    scores.write.parquet(folder)
    stored = spark.read.parquet(folder)
    own_id = F.coalesce("doc_id", F.lit(_LAST_ID))
    eligible = stored.where(F.col("n_words") >= least_words)

    size = eligible.agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).first()
    wanted = size["n"] * percent // 100
    if not wanted:
        return stored.withColumn("rank", F.lit(None).cast("long"))
    cutoff = -smallest_reaching(eligible, -F.col("score"), -size["high"], -size["low"], wanted)
    tied = F.col("score") == cutoff
    missing = wanted - eligible.where(F.col("score") > cutoff).count()
    ids = eligible.where(tied).agg(F.min(own_id).alias("low"), F.max(own_id).alias("high")).first()
    last = smallest_reaching(eligible.where(tied), own_id, ids["low"], ids["high"], missing)

    chosen = (F.col("n_words") >= least_words) & ((F.col("score") > cutoff) | (tied & (own_id <= last)))
    order = [F.desc("score"), own_id]
    numbered = F.monotonically_increasing_id()  # the partition in the upper 31 bits, the row's place in it below
    placed = settle(stored.where(chosen).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", numbered))
    part = F.shiftright("number", 33)
    starts, total = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((row["part"], total))
        total += row["count"]
    rank = F.col("before") + F.col("number").bitwiseAND((1 << 33) - 1) + 1
    ranked = (placed.withColumn("part", part).join(F.broadcast(spark.createDataFrame(starts, "part long, before long")), "part")
              .withColumn("rank", F.when(rank <= wanted, rank)))  # repeated rows can tie at the very end
    return ranked.select(*stored.columns, "rank").union(stored.where(~chosen).withColumn("rank", F.lit(None).cast("long")))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows that share a drawn id come together."""
    drawn = draw_highest(importance_scores(docs, target, seed), percent, least_words).where("rank is not null")
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def resampled_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, and its rank if it is among the twentieth part drawn."""
    scores = importance_scores(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    return draw_highest(scores).select("doc_id", "n_features", "weight", "score", "rank")
