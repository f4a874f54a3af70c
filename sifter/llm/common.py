"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.session import shared_root


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder: ``<root>/<name>.parquet``, a file or a folder of parts."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` reliably in the shared checkpoint folder and continue from the stored rows.

    Later steps then start from files that survive the loss of an executor.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds`` (no id: 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds, F.lit(0))


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``df``, chosen by a hash of ``key``, so that reruns choose the same."""
    return df.orderBy(F.xxhash64(F.lit(17), F.col(key)), key).limit(most)


def as_batch(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of the given columns (lists, NumPy or Arrow arrays), typed by ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for f, c in
         ((f, columns[f.name]) for f in schema)], schema=schema)


def keep_texts(docs: DataFrame, make_test: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes a test, with all their columns and without a shuffle.

    ``make_test`` is called once per task and returns a function from a column of texts to true or false for each.
    """
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in batches:
            yield batch.filter(pa.array(test(batch.column(at)), type=pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drawn_pieces(text: str, most: int, pieces: int = 40) -> Column:
    """A text column as it is, or, where it has more than ``most`` characters, so many of them in pieces from all over it."""
    size = most // pieces
    starts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.floor(i * (F.length(text) - size) / (pieces - 1)).cast("int") + 1)
    return F.when(F.length(text) > most, F.array_join(F.transform(starts, lambda start: F.col(text).substr(start, F.lit(size))), " ")).otherwise(F.col(text))


def labelled(docs: DataFrame, labels: DataFrame, label: str, in_training: Column, most: int, most_characters: int) -> DataFrame:
    """Texts to fit a classifier on: ``text`` and ``label`` (0 or 1), at most ``most`` documents of each label.

    Only rows of ``labels`` for which ``in_training`` holds are looked at; ids labelled both ways are left out.
    A text of more than ``most_characters`` gives so many, in pieces from all over it. Copies count once.
    """
    known = (labels.where(in_training & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other"))
    chosen = [bounded_sample(known.where(F.col("label") == value), "doc_id", most).select("doc_id", "label") for value in (0, 1)]
    return (docs.select("doc_id", "text").where(F.octet_length("text") > 0)
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select(drawn_pieces("text", most_characters).alias("text"), "label").dropDuplicates(["text"]))
