"""Which items groups hold together: counts of all pairs, with support, confidence and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 256  # about so many items of a group meet all its others in one task


def pair_counts(members: DataFrame, group: str, item: str) -> DataFrame:
    """For every two different items that a group holds, the number of such groups: ``left`` < ``right``, ``groups``.

    ``members`` holds no (group, item) twice and no NULL. The items of a large group are dealt
    into blocks, so that its pairs are made by many tasks.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS).cast("int").alias("_blocks")).where("_blocks > 1")
    dealt = members.join(sizes, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    right = dealt.select(group, F.col(item).alias("right"), F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int").alias("_block"))
    left = dealt.select(group, F.col(item).alias("left"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    return (left.join(right, [group, "_block"]).where(F.col("left") < F.col("right"))
            .groupBy("left", "right").agg(F.count(F.lit(1)).alias("groups")))


def association(members: DataFrame, group: str, item: str) -> DataFrame:
    """How strongly each item goes with each other one: ``item``, ``other``, ``groups``, ``support_pct``, ``confidence_pct``, ``lift``.

    Support is the share of all groups that hold both, confidence their share among those that hold ``item``,
    and lift how many times likelier that is than by chance. Every pair comes in both directions.
    """
    members = members.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    pairs = pair_counts(members, group, item)
    both = pairs.select(F.explode(F.array(F.struct(F.col("left").alias("item"), F.col("right").alias("other")),
                                          F.struct(F.col("right").alias("item"), F.col("left").alias("other")))).alias("_p"), "groups")
    held = members.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    total = members.select(group).distinct().agg(F.count(F.lit(1)).alias("_all"))  # one row
    return (both.select("_p.item", "_p.other", "groups")
            .join(held.select(F.col(item).alias("item"), F.col("_n").alias("_own")), "item")
            .join(held.select(F.col(item).alias("other"), F.col("_n").alias("_its")), "other").join(F.broadcast(total))
            .select("item", "other", "groups", (100 * F.col("groups") / F.col("_all")).alias("support_pct"),
                    (100 * F.col("groups") / F.col("_own")).alias("confidence_pct"),
                    (F.col("groups").cast("double") * F.col("_all") / (F.col("_own").cast("double") * F.col("_its"))).alias("lift")))
