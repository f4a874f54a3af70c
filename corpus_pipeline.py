"""From raw documents to a training mix, stage by stage.

Toxic documents go, then those whose language is unclear; one document stays of each group
of near duplicates; documents that repeat benchmark passages go; and what is left is mixed
from its sources. Every stage is stored as Parquet before the next one reads it, so a run
that breaks off has lost one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import decontaminate, language, mixture, near_duplicates, toxicity
from sifter.llm.common import fold, free_name, read_corpus
from sifter.session import shared_root


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on ``labels`` calls toxic."""
    model = toxicity.train(docs, read_corpus(spark, sf_dir, "labels"), fold("doc_id", toxicity.FOLDS) != 0)
    return toxicity.drop_toxic(docs, model)


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a letter, and those in which no language has half of the text."""
    return language.keep_identified(docs, language.train(docs, fold("doc_id", language.FOLDS) != language.HELD_OUT))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document as many ``copies`` as the mix takes of it; those that it doesn't take go."""
    chosen = mixture.pareto_mix(docs.select("doc_id", "text", "source")).where("copies > 0").groupBy("doc_id", "text_code").agg(F.max("copies"))
    code, copies = free_name(docs, "text_code"), free_name(docs, "copies")
    coded = docs.withColumn(code, F.xxhash64("text"))
    same = coded["doc_id"].eqNullSafe(chosen["doc_id"]) & (coded[code] == chosen["text_code"])
    return coded.join(chosen, same).select(*[coded[name] for name in docs.columns], chosen["max(copies)"].alias(copies))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("language", keep_clear_languages),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
