"""Text statistics over long (document, term) tables: TF-IDF ranking and token counts.

Documents are keyed by a fingerprint of their text. Identical texts have
identical term vectors, so they are counted once with a multiplicity; this is
exact and removes the work for repeated documents before any shuffle of
terms. Only non-zero (document, term) cells are ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.functions.text import tokens
from sifter.operators.relational import bounded_broadcast, top_n_per_group


def tfidf_ranking(docs: DataFrame, text: str, vocab: int, top: int | None = None,
                  by: Sequence[str] = ()) -> DataFrame:
    """Rank terms by summed, L2-normalised TF-IDF weight.

    1. Lower-case; tokens are runs of Unicode letters, digits and underscore of
       length two or more. Documents are the non-NULL texts (N per group).
    2. Vocabulary: the ``vocab`` terms with the largest total count, ties by term.
    3. idf = ln((1 + N) / (1 + df)) + 1; weight = count * idf, divided by the
       document's L2 norm over kept terms.
    4. score = sum of weights over documents; ranked descending (to 9 decimals), ties by term,
       keeping ``top`` (all vocabulary terms when ``None``).

    Output: ``*by, rank, term, score``.
    """
    by = list(by)
    rows = docs.select(*by, F.col(text).alias("_text")).where(F.col("_text").isNotNull())
    texts = (rows.groupBy(*by, F.sha2(F.col("_text"), 256).alias("_doc"))
             .agg(F.count(F.lit(1)).alias("_mult"), F.any_value("_text").alias("_text")))
    n_docs = texts.groupBy(*by).agg(F.sum("_mult").alias("_n"))
    cells = (texts.select(*by, "_doc", "_mult", F.explode(tokens(F.col("_text"))).alias("term"))
             .groupBy(*by, "_doc", "_mult", "term").agg(F.count(F.lit(1)).alias("_tf")))
    totals = cells.groupBy(*by, "term").agg(F.sum(F.col("_tf") * F.col("_mult")).alias("_total"),
                                            F.sum("_mult").alias("_df"))
    kept = top_n_per_group(totals, by, [F.col("_total").desc(), F.col("term").asc()], vocab, "_vrank")
    idf_table = _with_idf(kept, n_docs, by).select(*by, "term", "_idf")
    # At most ``vocab`` rows per group by construction; ungrouped, that bound is proven.
    idf_side = idf_table if by else F.broadcast(idf_table)
    weighted = (cells.join(idf_side, [*by, "term"], "inner")
                .withColumn("_w", F.col("_tf") * F.col("_idf")))
    # Each document's terms are few, so its L2 norm is a window over that document only.
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*by, "_doc")))
    # Every vocabulary term occurs in some document, so every kept term gets a score.
    scored = (weighted.withColumn("_unit", F.col("_mult") * F.col("_w") / norm)
              .groupBy(*by, "term").agg(F.sum("_unit").alias("score")))
    limit = top if top is not None else vocab
    # Scores are sums of floating-point terms; ranking on a rounded score keeps equal
    # scores tied (and broken by term) whatever order the sum was taken in.
    ranked = top_n_per_group(scored, by, [F.round("score", 9).desc(), F.col("term").asc()], limit)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "term", "score")


def _with_idf(kept: DataFrame, n_docs: DataFrame, by: list[str]) -> DataFrame:
    if by:
        joined = kept.join(n_docs, by, "inner")
    else:
        n = n_docs.first()
        joined = kept.withColumn("_n", F.lit(n["_n"] if n else 0))
    return joined.withColumn("_idf", F.log((1 + F.col("_n")) / (1 + F.col("_df"))) + 1)


def token_counts(docs: DataFrame, text: str, by: Sequence[str], stopwords: DataFrame | None = None) -> DataFrame:
    """Occurrences of each lower-cased token per ``by`` group, stop words removed."""
    toks = docs.select(*by, F.explode(tokens(F.col(text))).alias("word"))
    if stopwords is not None:
        stop = stopwords.select(F.lower(F.col("term")).alias("word")).distinct()
        toks = toks.join(bounded_broadcast(stop), "word", "left_anti")
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("weight"))
