"""Statistics as Spark aggregates: histograms, quartiles, box plots, profiles, correlation.

Every statistic is an aggregate with a map-side partial step, so each task
reduces its own rows before anything is shuffled. Exact quartiles are found
without gathering any group into one task (``quantiles_of_counts``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.operators.relational import materialize

QUARTILES = (0.25, 0.5, 0.75)

def _quartile_cols(value: Column, exact: bool = True) -> list[Column]:
    if exact:
        q = F.percentile(value, F.array(*[F.lit(p) for p in QUARTILES]))
    else:
        q = F.percentile_approx(value, [*QUARTILES], 10000).cast("array<double>")
    return [q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3")]


def value_counts_of(df: DataFrame, value: str, by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """(group, value ``_v``, count ``_c``, ``_part``) rows: equal values counted together, NULL kept as its own row.

    Every statistic below is computed from this table, so the input is read and
    shuffled once. The rows are range-partitioned on (group, value), which splits a
    large group over many partitions, and stored with the number of their partition:
    all branches then see the same partitions, whatever is recomputed.
    """
    counts = (df.groupBy(*by, F.col(value).cast("double").alias("_v"))
                .agg(F.count(F.lit(1)).alias("_c")))
    order = [*[F.col(c) for c in by], F.col("_v")]
    ranged = counts.repartitionByRange(partitions, *order) if partitions else counts.repartitionByRange(*order)
    return materialize(ranged.withColumn("_part", F.spark_partition_id()))


def exact_quantiles(df: DataFrame, value: str, by: Sequence[str] = (),
                    probs: Sequence[float] = QUARTILES, names: Sequence[str] = ("q1", "median", "q3"),
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position p*(n-1), fully distributed."""
    counted = value_counts_of(df, value, by, partitions).where(F.col("_v").isNotNull())
    return quantiles_of_counts(counted, by, probs, names)


def quantiles_of_counts(counted: DataFrame, by: Sequence[str], probs: Sequence[float] = QUARTILES,
                        names: Sequence[str] = ("q1", "median", "q3")) -> DataFrame:
    """Exact quantiles from the non-NULL rows of ``value_counts_of``.

    No group is gathered into one task, however large or skewed:

    1. each partition keeps a running count of its values in order;
    2. partition totals (one row per partition and group) give each
       partition's offset, so every value knows its rank span [start, end);
    3. only the values at the two ranks around each p*(n-1) are kept and
       interpolated, exactly as Spark's ``percentile`` does.
    """
    by = list(by)
    local = counted.withColumn("_cum", F.sum("_c").over(
        Window.partitionBy("_part", *by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = counted.groupBy("_part", *by).agg(F.sum("_c").alias("_t"))
    # One row per (partition, group): never more rows per group than partitions.
    w = Window.partitionBy(*by).orderBy("_part")
    offsets = totals.select(
        "_part", *by,
        F.coalesce(F.sum("_t").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*by)).alias("_n"))
    spans = local.join(offsets, ["_part", *by]).select(
        *by, "_v", "_n", (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_start"),
        (F.col("_off") + F.col("_cum")).alias("_end"))
    picks, cols = [], []
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        at_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        picks += [at_lo, at_hi]
        v_lo = F.max(F.when(at_lo, F.col("_v")))
        v_hi = F.max(F.when(at_hi, F.col("_v")))
        p_pos = F.lit(float(p)) * (F.first("_n") - 1)
        lower, higher = F.floor(p_pos), F.ceil(p_pos)
        cols.append(F.when(lower == higher, v_lo)
                     .otherwise((higher - p_pos) * v_lo + (p_pos - lower) * v_hi).alias(name))
    needed = picks[0]
    for c in picks[1:]:
        needed = needed | c
    return spans.where(needed).groupBy(*by).agg(*cols)


SUMMARY_COLUMNS = ["count", "mean", "std", "min", "q1", "median", "q3", "max"]


def summary_of_counts(counted: DataFrame, by: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max from the rows of ``value_counts_of``.

    The deviation is a second exact pass around each group's mean, which is
    numerically stable. Groups whose values are all NULL keep a row with
    count 0 and NULL statistics.
    """
    by = list(by)
    present = F.col("_v").isNotNull()
    first = counted.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(present, F.col("_c"))), F.lit(0)).cast("long").alias("count"),
        F.sum(F.col("_v") * F.col("_c")).alias("_s"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    first = first.withColumn("mean", F.col("_s") / F.col("count"))
    values = counted.where(present)
    # One mean row per group, so this join keeps the value rows as they are.
    spread_ = (values.join(first.select(*by, "mean"), by)
               .groupBy(*by).agg(F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("mean"), 2)).alias("_ss")))
    quarts = quantiles_of_counts(values, by)
    out = first.join(spread_, by, "left").join(quarts, by, "left")
    std = F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
    return out.withColumn("std", std).select(*by, *SUMMARY_COLUMNS)


def summary_stats(df: DataFrame, value: str, by: Sequence[str] = (), quantiles: str = "exact") -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max of ``value`` per ``by`` group.

    Quartiles interpolate linearly at position p*(count-1) of the sorted values.
    ``quantiles``: 'exact' (distributed, safe for any group size; see
    ``quantiles_of_counts``), 'percentile' (Spark's exact aggregate, where one
    task holds each group's distinct values: fine for small groups) or 'approx'
    (``percentile_approx``). NULL values are skipped; an all-NULL group has
    count 0 and NULL statistics, and so has the one row of an empty ungrouped table.
    """
    if quantiles != "exact":
        v = F.col(value).cast("double")
        return df.groupBy(*by).agg(
            F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), *_quartile_cols(v, quantiles == "percentile"),
            F.max(v).alias("max")).select(*by, *SUMMARY_COLUMNS)
    keys = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    summary = summary_of_counts(value_counts_of(base, value, keys), keys)
    if not by:
        one = df.sparkSession.range(1).select(F.lit(0).alias("_all"))
        summary = one.join(summary, "_all", "left").withColumn("count", F.coalesce("count", F.lit(0).cast("long")))
    return summary.select(*by, *SUMMARY_COLUMNS)


def box_stats(df: DataFrame, value: str, by: Sequence[str], quantiles: str = "exact") -> DataFrame:
    """Summary statistics plus whiskers and outlier count (1.5 IQR rule) per group.

    Everything is computed from one (group, value, count) table, so the input
    is read once and a group with many repeated values is collapsed inside
    each task before it meets its fences.
    """
    by = list(by)
    counted = value_counts_of(df.where(F.col(value).isNotNull()), value, by)
    if quantiles == "exact":
        stats = summary_of_counts(counted, by)
    else:
        stats = summary_stats(df.where(F.col(value).isNotNull()), value, by, quantiles)
    fences = stats.select(*by,
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    outside = (F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))
    # One fence row per group, so the join adds no rows.
    whiskers = (counted.join(fences, by, "inner")
                .groupBy(*by)
                .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
                     F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
                     F.sum(F.when(outside, F.col("_c")).otherwise(0)).cast("long").alias("outliers")))
    return stats.join(whiskers, by, "inner")


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``v`` over [lo, hi]; the last bin also holds hi."""
    width = (hi - lo) / bins
    raw = F.floor((v - lo) * F.lit(float(bins)) / (hi - lo)) + 1
    idx = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lower = lo + (idx - 1) * width
    upper = F.when(idx == bins, hi).otherwise(lo + idx * width)
    # Move a value that rounding put on the wrong side of an edge.
    idx = (F.when(v < lower, idx - 1)
            .when((v >= upper) & (idx < bins), idx + 1)
            .otherwise(idx))
    return idx.cast("int")


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (),
              count_col: str = "count") -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``value``, empty bins kept.

    Bins span [min, max] of each ``by`` group (a constant column is widened by
    0.5 each side); bin i covers [lower, upper) and the last bin also holds the
    maximum. Output: ``*by, bin, lower, upper, count_col``.
    """
    spark = df.sparkSession
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if by:
        # Equal values are counted together first (a partial aggregate), so a hot
        # group reaches the join with one row per distinct value, not per input row.
        counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
        bounds = counted.groupBy(*by).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
        lo, hi = _widened(F.col("_lo0"), F.col("_hi0"))
        bounds = bounds.select(*by, lo.alias("_lo"), hi.alias("_hi"))
        binned = counted.join(bounds, list(by), "inner")
        counts = (binned.groupBy(*by, bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
                  .agg(F.sum("_n").cast("long").alias(count_col)))
        domain = bounds.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        lo_c, hi_c = F.col("_lo"), F.col("_hi")
    else:
        # Two scalars, computed once and used as literals in the binning plan.
        row = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
        if row is None or row["lo"] is None:
            return empty_histogram(spark, bins, count_col)
        lo_v, hi_v = float(row["lo"]), float(row["hi"])
        if lo_v == hi_v:
            lo_v, hi_v = lo_v - 0.5, hi_v + 0.5
        lo_c, hi_c = F.lit(lo_v), F.lit(hi_v)
        counts = (vals.groupBy(bin_index(F.col("_v"), lo_c, hi_c, bins).alias("bin"))
                  .agg(F.count(F.lit(1)).alias(count_col)))
        domain = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (hi_c - lo_c) / bins
    domain = domain.select(
        *by, "bin",
        (lo_c + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, hi_c).otherwise(lo_c + F.col("bin") * width).alias("upper"))
    return (domain.join(counts, [*by, "bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce(F.col(count_col), F.lit(0).cast("long")).alias(count_col)))


def empty_histogram(spark: SparkSession, bins: int, count_col: str) -> DataFrame:
    """Histogram rows for an input without values: nothing to bin, so no rows."""
    return spark.createDataFrame([], f"bin int, lower double, upper double, {count_col} bigint")


# Bandwidths beyond which a Gaussian kernel is zero in double precision.
KERNEL_REACH = 38.7


def gaussian_density(df: DataFrame, value: str, grid: int = 200, hist_bins: int = 50) -> DataFrame:
    """Gaussian kernel density of ``value`` on ``grid`` evenly spaced points over [min, max].

    Bandwidth is Scott's rule, ``std * n^(-1/5)``. ``count_scale`` rescales the
    density to expected counts per bin of a ``hist_bins``-bin histogram. Equal
    values are counted together first.
    """
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    row = vals.agg(F.count("_v").alias("n"), F.stddev_samp("_v").alias("sd"),
                   F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    spark = df.sparkSession
    schema = "k int, x double, density double, count_scale double"
    if row is None or not row["n"] or row["sd"] is None or row["sd"] == 0:
        return spark.createDataFrame([], schema)
    n, sd, lo, hi = int(row["n"]), float(row["sd"]), float(row["lo"]), float(row["hi"])
    h = sd * n ** (-0.2)
    step = (hi - lo) / (grid - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    counted = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    # A value only goes to the grid points that it can reach.
    place = lambda v: (v - F.lit(lo)) / F.lit(step)
    first = F.greatest(F.ceil(place(F.col("_v") - KERNEL_REACH * h)), F.lit(0))
    last = F.least(F.floor(place(F.col("_v") + KERNEL_REACH * h)), F.lit(grid - 1))
    points = (counted.where(first <= last).select("_v", "_c", F.explode(F.sequence(first, last)).alias("k"))
              .withColumn("x", F.lit(lo) + F.col("k") * F.lit(step)))
    contrib = F.col("_c") * F.exp(-F.pow((F.col("x") - F.col("_v")) / F.lit(h), 2) / 2)
    reached = points.groupBy("k").agg((F.sum(contrib) / F.lit(norm)).alias("density"))
    dens = spark.range(grid).withColumnRenamed("id", "k").join(reached, "k", "left").withColumn("density", F.coalesce("density", F.lit(0.0)))
    return dens.select(F.col("k").cast("int"), (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"), "density",
                       (F.col("density") * F.lit(n * (hi - lo) / hist_bins)).alias("count_scale"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both values are present; NULL if undefined."""
    sxy = F.regr_sxy(y, x)
    return F.try_divide(sxy, F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, columns: Sequence[str], fill: float | None = 0.0) -> DataFrame:
    """All ordered column pairs (x, y, r) of Pearson correlation, computed in one pass."""
    cols = {c: (F.coalesce(F.col(c).cast("double"), F.lit(fill)) if fill is not None
                else F.col(c).cast("double")) for c in columns}
    aggs, names = [], {}
    for i, a in enumerate(columns):
        for b in columns[i:]:
            alias = f"_r{len(aggs)}"
            aggs.append(pearson(cols[a], cols[b]).alias(alias))
            names[(a, b)] = names[(b, a)] = alias
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{a}', '{b}', {names[(a, b)]}" for a in columns for b in columns)
    return wide.selectExpr(f"stack({len(columns) ** 2}, {pairs}) as (x, y, r)")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type, table row count, non-NULL and NULL counts (one pass)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields))
    long = wide.selectExpr("_rows", f"stack({len(fields)}, {parts}) as (column_name, data_type, non_null)")
    return long.select("column_name", "data_type", F.col("_rows").alias("rows"), "non_null",
                       (F.col("_rows") - F.col("non_null")).alias("nulls"))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, quantiles: str = "exact") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if f.dataType.typeName() in ("long", "integer", "double", "float", "short")]
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "_v")
    return summary_stats(long, "_v", ["column_name"], quantiles).select(
        "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL count, distinct count, most frequent value (ties to smallest) and its count."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("_c")).alias("neg"), F.col("value").alias("v"))))
    return (counts.groupBy("column_name")
            .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("_c")).otherwise(0)).cast("long").alias("count"),
                 F.count("value").alias("n_distinct"),
                 best.alias("_best"))
            .select("column_name", "count", "n_distinct",
                    F.col("_best.v").alias("top"), (-F.col("_best.neg")).alias("freq")))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: total rows and rows repeating another row in every column (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("rows"),
                      (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicates")).select(
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("duplicates", F.lit(0).cast("long")).alias("duplicates"))
