"""Substring matching between a large text table and a table of terms.

A row matches a term when its text contains the term literally. Every term is listed
under one of its character triples, the one that fewest other terms have (a shorter
term under itself), and each distinct text looks up its own triples there by an equality
join. Only the terms found that way are compared with the text, so no text meets
every term, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _folded(col: Column, case_sensitive: bool) -> Column:
    return col if case_sensitive else F.lower(col)


def _grams(text: str, length: Column | int) -> Column:
    """The different runs of ``length`` characters in a text column that holds at least so many."""
    length = length if isinstance(length, Column) else F.lit(length)
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.array_distinct(F.transform(starts, lambda start: F.col(text).substr(start, length)))


def _indexed(terms: DataFrame) -> DataFrame:
    """Different terms (``_term``), each with the run of characters it is listed under (``_gram``)."""
    grams = terms.select("_term", F.explode(_grams("_term", F.least(F.length("_term"), F.lit(GRAM)))).alias("_gram"))
    shared = grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_n"))
    return grams.join(shared, "_gram").groupBy("_term").agg(F.min(F.struct("_n", "_gram")).alias("_g")).select("_term", "_g._gram")


def contains_join(texts: DataFrame, text_col: str, terms: DataFrame, term_col: str,
                  case_sensitive: bool = False) -> DataFrame:
    """Every (text row, term row) pair where the text contains the term.

    NULL texts and NULL terms match nothing; an empty term matches every text.
    Without ``case_sensitive`` both sides are lower-cased first. Output: all
    columns of ``texts`` followed by all columns of ``terms``.
    """
    keyed_texts = texts.where(F.col(text_col).isNotNull()).withColumn("_text", _folded(F.col(text_col), case_sensitive))
    keyed_terms = terms.where(F.col(term_col).isNotNull()).withColumn("_term", _folded(F.col(term_col), case_sensitive))
    index = _indexed(keyed_terms.select("_term").distinct())
    # Texts are cut once, however many rows share them; an empty run leads to the empty term.
    cuts = [F.when(F.length("_text") >= length, _grams("_text", length)).otherwise(F.array().cast("array<string>"))
            for length in range(1, GRAM + 1)]
    pieces = keyed_texts.select("_text").distinct().select(
        "_text", F.explode(F.concat(F.array(F.lit("")), *cuts)).alias("_gram"))
    found = pieces.join(index, "_gram").where(F.col("_text").contains(F.col("_term"))).select("_text", "_term")
    matches = found.join(keyed_terms, "_term").drop("_term")
    pairs = keyed_texts.join(matches, "_text")
    return pairs.select(*[keyed_texts[c] for c in texts.columns], *[matches[c] for c in terms.columns])
