"""Relational building blocks shared by the domain jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sifter.session import shared_root

# Largest row count a lookup table may have and still be shipped whole to
# every task. Larger tables fall back to a shuffle join chosen by Spark.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is; a larger table is returned unmarked and joined by
    shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for the several branches of a plan that read it.

    Written as a reliable checkpoint under the session's checkpoint folder
    (``spark.checkpoint.dir``, shared storage on a cluster), so the input
    behind it is scanned and parsed once, and a lost executor re-reads the
    checkpoint instead of recomputing the upstream stages. Meant for small
    intermediate tables such as per-value counts.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``columns`` on the row with the largest ``order``.

    Runs as a partial aggregate (``max_by``), so each task reduces its own
    rows before the shuffle and a hot key cannot overload a single task.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*keys)
              .agg(F.max_by(payload, ordering).alias("_v"))
              .select(*keys, *[F.col("_v")[c].alias(c) for c in columns]))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``columns`` on the row with the smallest ``order``."""
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*keys)
              .agg(F.min_by(payload, ordering).alias("_v"))
              .select(*keys, *[F.col("_v")[c].alias(c) for c in columns]))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``rank_col``.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so at most ``n`` rows per group leave each task even when one
    group holds most of the data.
    """
    if not keys:
        return top_n(df, order, n, rank_col)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table in ``order``, numbered 1..n.

    The global sort is replaced by a per-task top-n and a merge of those
    candidates (``TakeOrderedAndProject``); only ``n`` rows are numbered.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """All rows with their 1-based place in ascending ``order`` as ``name``.

    Rows are range-partitioned and stored; each partition numbers its own and adds
    the rows of the partitions before it, so no task sees the whole table.
    """
    ranged = materialize(df.repartitionByRange(*[F.col(c) for c in order]).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.withColumn("_place", place).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + F.col("_place")).drop("_part", "_place", "_before"))


def value_counts(df: DataFrame, column: str, out: str = "rows") -> DataFrame:
    """Count per non-NULL value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out))


def top_values(df: DataFrame, column: str, n: int, out: str = "rows",
               value_alias: str | None = None) -> DataFrame:
    """The ``n`` most frequent non-NULL values, ties by value, ranked 1..n."""
    counts = value_counts(df, column, out)
    ranked = top_n(counts, [F.col(out).desc(), F.col(column).asc()], n)
    if value_alias:
        ranked = ranked.withColumnRenamed(column, value_alias)
    return ranked


def with_share(df: DataFrame, count_col: str, share_col: str = "share_pct",
               by: Sequence[str] = ()) -> DataFrame:
    """Add ``100 * count / total`` within ``by`` groups of an already small table."""
    total = F.sum(count_col).over(Window.partitionBy(*by)) if by else F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_col, F.lit(100.0) * F.col(count_col) / total)


def stack_columns(df: DataFrame, columns: Sequence[str], name_col: str, value_col: str,
                  ids: Sequence[str] = ()) -> DataFrame:
    """Wide to long: one row per input row and listed column, NULL cells kept."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def group_fingerprints(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group: row count and the sum of 64-bit row hashes over ``columns``.

    Include a position column in ``columns`` to make the fingerprint sensitive
    to row order. The sum is taken as a decimal, so it never overflows, and it
    is a partial aggregate: no group is ever gathered in one place.
    """
    # Each value is hashed next to its NULL flag, so a NULL cannot move between
    # columns unnoticed (the hash itself skips NULL values).
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    h = F.xxhash64(*parts).cast("decimal(38,0)")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("fingerprint"))


def changed_groups(current: DataFrame, previous: DataFrame, by: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Compare two snapshots group by group: 'unchanged', 'changed', 'added' or 'removed'.

    Groups are compared by row count and fingerprint (see ``group_fingerprints``),
    with a full outer join on the group keys.
    """
    cur = group_fingerprints(current, by, columns).withColumnRenamed("rows", "rows_now").withColumnRenamed(
        "fingerprint", "_fc")
    prev = group_fingerprints(previous, by, columns).withColumnRenamed("rows", "rows_before").withColumnRenamed(
        "fingerprint", "_fp")
    joined = cur.join(prev, list(by), "full_outer")
    status = (F.when(F.col("_fp").isNull(), "added").when(F.col("_fc").isNull(), "removed")
               .when((F.col("rows_now") == F.col("rows_before")) & (F.col("_fc") == F.col("_fp")), "unchanged")
               .otherwise("changed"))
    return joined.select(*by, F.coalesce("rows_now", F.lit(0).cast("long")).alias("rows_now"),
                         F.coalesce("rows_before", F.lit(0).cast("long")).alias("rows_before"),
                         status.alias("status"))
