"""Quality classifier by compression: text resembles what its dictionary compresses well.

Two Zstandard dictionaries are built, one from good and one from bad labelled text.
Every document is compressed with both, piece by piece, so that the dictionary and
not the document's own repetition decides. The difference of the two sizes, as a share
of the larger, becomes a score by a logistic curve fitted on labelled documents that
neither dictionary was built from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, fold, labelled, read_corpus
from sifter.llm.words import utf8

MOST_DOCUMENTS = 3_000     # labelled documents of each kind that are learnt from
MOST_CHARACTERS = 20_000   # learnt from a document, in pieces from all over a longer one (which is scored as a whole)
PIECE_BYTES = 512
DICTIONARY_BYTES = 112_640
LEVEL = 3
_DICTIONARY_PIECES = 8_000

_SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32()),
                     ("difference", pa.float64())])


def _pieces(text: bytes) -> list[bytes]:
    return [text[at:at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what is common in ``texts``, from pieces drawn evenly from all of them."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    drawn = pieces[::max(1, len(pieces) // _DICTIONARY_PIECES)]
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, drawn)) // 10))
    try:
        return zstandard.train_dictionary(size, drawn).as_bytes()
    except zstandard.ZstdError:  # too little text to find anything common in
        return b"".join(drawn)[:DICTIONARY_BYTES]


class QualityModel:
    """Both dictionaries and the curve: score = 1 / (1 + exp(-(slope * difference + offset)))."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 1.0, offset: float = 0.0):
        self.good, self.bad, self.slope, self.offset = good, bad, slope, offset

    def differences(self, texts: pa.Array) -> np.ndarray:
        """How much smaller each text gets with the good dictionary: -1 to 1, and 0 for an empty text."""
        compress = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            compress.append(zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False, write_dict_id=False).compress)
        good, bad = compress
        data, offsets = utf8(texts)
        found = np.zeros(len(texts))
        for i in range(len(texts)):
            pieces = _pieces(data[offsets[i]:offsets[i + 1]].tobytes())
            sizes = sum(len(good(p)) for p in pieces), sum(len(bad(p)) for p in pieces)
            found[i] = (sizes[1] - sizes[0]) / max(*sizes, 1)
        return found

    def score(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -30, 30)))


def fit_curve(difference: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by Newton's method; the slope is not negative."""
    design, weights = np.column_stack([difference, np.ones(len(difference))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, design.T @ (label - chance) - 1e-3 * weights), -10, 10)
    return max(float(weights[0]), 0.0), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, in_training: Column) -> QualityModel:
    """Build the dictionaries and fit the curve from documents labelled in ``quality`` where ``in_training`` holds.

    If either kind has no document, every text scores by the share of good labels alone.
    """
    rows = (labelled(docs, labels, "quality", in_training, MOST_DOCUMENTS, MOST_CHARACTERS)
            .withColumn("order", F.xxhash64("text")).toPandas().sort_values("order"))
    part, label = np.arange(len(rows)) % 3, rows["label"].to_numpy(dtype=np.int64)
    texts = [text.encode() for text in rows["text"]]
    kinds = [[t for t, own, third in zip(texts, label, part) if own == kind and third] for kind in (1, 0)]
    if not all(kinds):
        share = (label.sum() + 1) / (len(label) + 2)
        return QualityModel(b"good", b"good", 0.0, float(np.log(share / (1 - share))))
    model = QualityModel(*map(build_dictionary, kinds))
    kept = rows[part == 0]
    model.slope, model.offset = fit_curve(model.differences(pa.array(kept["text"], pa.string())), kept["label"].to_numpy(dtype=float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, held_out: Column) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1: good), ``difference``.

    Null and empty texts show no difference and get the curve's middle value; repeated rows stay; other columns
    are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            difference = model.differences(batch.column("text"))
            score = model.score(difference)
            yield as_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": score,
                            "predicted": (score >= 0.5).astype(np.int32), "difference": difference}, _SCORED)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int, difference double")


FOLDS, HELD_OUT = 3, 1  # one of the folds is held out of training


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that saw no label of the held-out fold."""
    docs = read_corpus(spark, root, "documents")
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    return score_quality(docs, train(docs, read_corpus(spark, root, "labels"), ~held_out), held_out)
