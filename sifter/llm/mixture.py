"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. As many whole copies of the source as fit
into that are certain. The rest is a sample of one more copy, with unequal chances:
preferred documents, by default longer ones, are likelier to be in it. Documents are
ranked by random odds divided by their inclusion odds, and the lowest ranks are taken
until the source reaches its target, so its size is fixed and not left to chance. The cut is found by narrowing down sums of rank intervals: no source
is ever sorted, or gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm.common import read_corpus, settle

SLICES = 1024  # intervals into which a search step cuts the ranks
_STEPS = 3     # 1024 ** 3 intervals: finer than one document in a billion
SOURCE_BYTES = 16 << 20  # a table of sources up to this size is sent to every task; documents are then not shuffled
GRADES = 8     # preferences are told apart in so many grades for each doubling
_PARTS = 64    # a source's documents are dealt to so many keys where its figures must be joined by shuffle


def word_count(text: Column | str) -> Column:
    """Number of runs without white space (none for a null text)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Share out ``share`` times all words among sources, in proportion to their weights.

    ``sizes``: ``source``, ``source_size``, a row per source. Sources in code point order, null last, get the
    ``weights`` in turn, repeating. No target exceeds ``most`` times its source's size; what is cut off is
    shared among the others by weight. Returns the rows with ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # In order of limit per weight, sources reach their limits one after another while the common level rises.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    below = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - below) / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    first_open = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return (levels.withColumn("common", first_open["level"])
            .withColumn("target", F.when(F.col("full") | F.col("common").isNull(), F.col("limit")).otherwise(F.col("common") * F.col("weight")))
            .select("source", "source_size", "target"))


def _graded(preference: Column) -> Column:
    """A preference rounded to its grade, within 2 ** 20 of 1 either way, so that a source has few different ones."""
    known = F.nanvl(F.coalesce(preference.cast("double"), F.lit(1.0)), F.lit(1.0))
    bounded = F.greatest(F.least(known, F.lit(2.0 ** 20)), F.lit(2.0 ** -20))
    return F.pow(F.lit(2.0), F.round(F.log2(bounded) * GRADES) / GRADES)


def chance_levels(targets: DataFrame, grades: DataFrame) -> DataFrame:
    """``targets`` with the certain ``whole`` copies of each source, and ``level``: the chance of one more for each unit of preference.

    ``grades``: ``source``, ``liked``, ``words``, a row per grade of preference. Chances end at 1, which the most
    preferred documents reach first; the level is such that the expected words make up the target nevertheless.
    """
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    targets = targets.withColumn("whole", whole)
    named = targets.select(F.col("source").alias("name"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    falling = Window.partitionBy("source").orderBy(F.desc("liked"))
    sure = F.coalesce(F.sum("words").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_words = F.sum(F.col("words") * F.col("liked")).over(falling.rowsBetween(0, Window.unboundedFollowing))
    levels = (grades.where("words > 0").join(named, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("level", (F.col("rest") - sure) / open_words).where(F.col("level") * F.col("liked") < 1)
              .groupBy("name").agg(F.max_by("level", "liked").alias("level")))
    return (targets.join(levels, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
            .withColumn("level", F.coalesce("level", F.lit(float("inf")))))


def pareto_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
               preference: str | None = None, seed: int = 7) -> DataFrame:
    """Choose how often each document enters a mix of sources with given weights.

    ``docs``: ``doc_id``, ``source``, ``text`` and, if named, ``preference`` (a positive number: documents with
    twice the value are twice as likely to get a copy beyond the certain ones, as long as that isn't certain too; null
    counts as 1). Without it, preference grows with the logarithm of a text's words. Returns a row per row of ``docs``:
    ``doc_id``, ``text_code`` (a hash of the text), ``source``, ``size`` (words), ``source_size``, ``target``,
    ``chance`` (of one copy more than the certain ones) and ``copies`` (0 to ``most``). A source's copies hold its target's number of words, to within one
    document; rows that repeat both id and text are taken together. Null sources are a source of their own.
    Documents without words have no copies. Reruns with the same ``seed`` choose the same.
    """
    sized = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_code"), "source",
                               word_count("text").alias("size"), (F.col(preference) if preference else F.lit(None)).alias("liked"))
                   .withColumn("liked", _graded(F.col("liked") if preference else F.log2(F.col("size") + 1))))
    grades = settle(sized.groupBy("source", "liked").agg(F.sum("size").alias("words")))
    sizes = grades.groupBy("source").agg(F.sum("words").alias("source_size"))
    rates = settle(chance_levels(source_targets(sizes, weights, share, most), grades))
    row_bytes = F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0)) + 64
    few = (rates.agg(F.sum(row_bytes)).first()[0] or 0) <= SOURCE_BYTES

    chance = F.when(F.col("size") > 0, F.least(F.lit(1.0), F.col("liked") * F.col("level"))).otherwise(0.0)
    full = F.col("chance") > 1 - 1e-9
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_code"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = lambda p: p / (1 - p)
    ranked = (_with(sized, rates, few).withColumn("chance", chance)
              .withColumn("certain", F.when(F.col("size") > 0, F.col("whole") + full.cast("long")).otherwise(0))
              .withColumn("odds", F.when((F.col("chance") > 1e-9) & ~full, odds(uniform) / odds(F.col("chance"))))
              .withColumn("rank", F.col("odds") / (1 + F.col("odds"))))  # the same order, between 0 and 1
    ranked = settle(ranked.select("doc_id", "text_code", "source", "size", "chance", "certain", "rank"))

    # For each source, [low, low + width) holds the rank at which its target is reached; left: words still to take there.
    cut = rates.join(ranked.groupBy(F.col("source").alias("name")).agg(F.sum(F.col("certain") * F.col("size")).alias("sure")),
                     F.col("source").eqNullSafe(F.col("name"))).select(
        "source", F.lit(0.0).alias("low"), (F.col("target") - F.col("sure")).alias("left"))
    width = 1.0
    for _ in range(_STEPS):
        width /= SLICES
        inside = (_with(ranked.where("rank is not null").select("source", "size", "rank"), cut, few)
                  .withColumn("slice", F.floor((F.col("rank") - F.col("low")) / width)).where(F.col("slice").between(0, SLICES - 1)))
        sums = inside.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        running = sums.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words"))
        reached = (_with(running, cut, few).where(F.col("before") <= F.greatest("left", F.lit(0.0))).groupBy("source")
                   .agg(F.max(F.struct("slice", "before")).alias("at")).select(F.col("source").alias("name"), "at"))
        cut = settle(cut.join(reached, F.col("source").eqNullSafe(F.col("name")), "left").select(
            "source", (F.col("low") + F.coalesce("at.slice", F.lit(0)) * width).alias("low"),
            (F.col("left") - F.coalesce("at.before", F.lit(0))).alias("left")))
    # The document at the cut is taken if that brings the source nearer to its target.
    last = (_with(ranked.where("rank is not null").select("source", "size", "rank"), cut, few)
            .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + width))
            .groupBy("source").agg(F.sum("size").alias("words")).select(F.col("source").alias("name"), "words"))
    cut = cut.join(last, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", F.when(F.coalesce("words", F.lit(0)) <= 2 * F.col("left"), F.col("low") + width).otherwise(F.col("low")).alias("cut"))
    extra = F.when(F.col("rank") < F.col("cut"), 1).otherwise(0)
    return _with(ranked, rates.join(cut.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name"), few).select(
        "doc_id", "text_code", "source", "size", "source_size", "target", "chance", (F.col("certain") + extra).cast("long").alias("copies"))


def _with(rows: DataFrame, per_source: DataFrame, few: bool) -> DataFrame:
    """``rows`` with the columns that ``per_source`` holds for their source, null included.

    ``few``: whether the sources fit in every task. If not, each source is joined in parts, so that a large
    one is spread over many tasks.
    """
    named = per_source.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    if few:
        return rows.join(F.broadcast(named), same).drop("_source")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(_PARTS)))
    copied = named.withColumn("_other_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    return dealt.join(copied, same & (F.col("_part") == F.col("_other_part"))).drop("_source", "_part", "_other_part")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes from it."""
    return pareto_mix(read_corpus(spark, root, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
