"""Supplement catalog: profiling, nutrient statistics, TF-IDF, scores and recommendations.

The catalog is a nutrition-database export with one row per food code
(repeated rows are exact copies). Profiles describe the table as stored;
recommendations work on one row per code. Rule terms (goals, gift audiences,
check-up readings) come from the ``rule_terms`` table, which is small and
fixed, so matching a term inside product names is a broadcast join against
those terms rather than a scan per term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions.text import normalize_label
from sifter.operators import stats
from sifter.operators.matching import contains_join
from sifter.operators.relational import (bounded_broadcast, latest_per_key, materialize, top_n,
                                         top_n_per_group, with_share)
from sifter.operators.textstats import tfidf_ranking
from sifter.sources.tables import read_table

MAIN_NUTRIENTS = ("energy_kcal", "protein_g", "fat_g", "carb_g", "sugar_g", "fiber_g", "sodium_mg")
FILLED_NUTRIENTS = ("sugar_g", "fiber_g", "sodium_mg", "calcium_mg", "iron_mg", "vitamin_c_mg", "vitamin_d_ug")
DEDUP_COLUMNS = ("code", "name", "category", "ingredient", "energy_kcal", "protein_g", "calcium_mg",
                 "vitamin_c_mg", "vitamin_d_ug", "origin", "maker")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_catalog")


def _rules(spark: SparkSession, root: str, rule_set: str) -> DataFrame:
    return read_table(spark, root, "rule_terms").where(F.col("rule_set") == rule_set)


def one_row_per_code(catalog: DataFrame) -> DataFrame:
    """One row per food code; rows sharing a code are exact copies, so any one is kept."""
    return catalog.dropDuplicates(["code"])


def dedup_catalog_by_code(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per food code."""
    return one_row_per_code(_catalog(spark, root)).select(*DEDUP_COLUMNS)


def fill_catalog_missing(spark: SparkSession, root: str) -> DataFrame:
    """Nutrient amounts with NULL read as zero, one row per code."""
    df = one_row_per_code(_catalog(spark, root))
    return df.select("code", "energy_kcal", "protein_g", "fat_g", "carb_g",
                     *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FILLED_NUTRIENTS])


# ---------------------------------------------------------------- profiling

def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog column: type, table row count, non-NULL and NULL counts."""
    return stats.column_profile(_catalog(spark, root))


def describe_catalog_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, extremes and quartiles."""
    return stats.describe_numeric(_catalog(spark, root))


def describe_catalog_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Per text column: non-NULL count, distinct count, most frequent value and its count."""
    return stats.describe_categorical(_catalog(spark, root))


def catalog_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw catalog and how many repeat another row in every column."""
    return stats.duplicate_rows(_catalog(spark, root))


def nutrient_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the seven main nutrients, NULL read as 0."""
    return stats.correlation_matrix(_catalog(spark, root), MAIN_NUTRIENTS, fill=0.0)


NUTRIENT_PAIRS = (("protein_g", "carb_g"), ("vitamin_d_ug", "vitamin_c_mg"))


def nutrient_pair_correlation(spark: SparkSession, root: str,
                              pairs: Sequence[tuple[str, str]] = NUTRIENT_PAIRS) -> DataFrame:
    """Pearson correlation of each pair over rows where both values are present."""
    df = _catalog(spark, root)
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), stats.pearson(F.col(x), F.col(y)).alias(f"r{i}")]
    parts = ", ".join(f"'{x}', '{y}', n{i}, r{i}" for i, (x, y) in enumerate(pairs))
    return df.agg(*aggs).selectExpr(f"stack({len(pairs)}, {parts}) as (x, y, n, r)")


def energy_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of energy values, empty bins kept."""
    return stats.histogram(_catalog(spark, root), "energy_kcal", bins, count_col="foods")


def energy_density_curve(spark: SparkSession, root: str, grid: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density of energy on a grid, also scaled to histogram-bin counts."""
    return stats.gaussian_density(_catalog(spark, root), "energy_kcal", grid, bins)


def energy_box_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per food category: energy quartiles, whiskers, outliers and summary statistics."""
    df = _catalog(spark, root).where(F.col("category").isNotNull())
    return stats.box_stats(df, "energy_kcal", ["category"]).select(
        "category", "count", "mean", "std", "min", "q1", "median", "q3", "max",
        F.col("lower_whisker").cast("double"), F.col("upper_whisker").cast("double"), "outliers")


CATEGORY_NUTRIENTS = ("energy_kcal", "protein_g", "fat_g", "carb_g", "sodium_mg")


def catalog_category_nutrients(spark: SparkSession, root: str) -> DataFrame:
    """Per food category (rows as stored): foods and the mean of each main nutrient."""
    df = _catalog(spark, root).where(F.col("category").isNotNull())
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("foods"),
                                      *[F.avg(c).alias(f"mean_{c}") for c in CATEGORY_NUTRIENTS])


TOP_SHARE_FIELDS = (("category", 30), ("origin", 5), ("imported", None))


def top_shares(df: DataFrame, fields: Sequence[tuple[str, int | None]]) -> DataFrame:
    """Per field, its most frequent values (all when n is None) with shares within the kept values."""
    parts = []
    for field, n in fields:
        counts = df.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"))
        order = [F.col("rows").desc(), F.col("value").asc()]
        # A field kept whole (n is None) is a small categorical domain, ranked in one window.
        ranked = (top_n(counts, order, n) if n
                  else counts.withColumn("rank", F.row_number().over(Window.orderBy(*order))))
        parts.append(with_share(ranked, "rows").select(
            F.lit(field).alias("field"), F.col("rank").cast("int"), "value", "rows", "share_pct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_top_shares(spark: SparkSession, root: str) -> DataFrame:
    """Top 30 categories, top 5 origins and the import split, with shares within the kept values."""
    return top_shares(_catalog(spark, root), TOP_SHARE_FIELDS)


def catalog_name_tfidf(spark: SparkSession, root: str, vocab: int = 30) -> DataFrame:
    """TF-IDF ranking of product-name terms with a ``vocab``-term vocabulary."""
    return tfidf_ranking(_catalog(spark, root), "name", vocab)


def catalog_report(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's report tables in one long (section, key, metric, value) layout.

    Sections: energy overall and by category, category/origin/import shares,
    maker and shelf-life frequencies, three correlation tables, a
    category x import crosstab and the name TF-IDF ranking.
    """
    df = _catalog(spark, root)
    sections = [
        _long("energy_summary", stats.summary_stats(df, "energy_kcal").withColumn("key", F.lit("all")), "key"),
        _long("energy_by_category", stats.summary_stats(df.where(F.col("category").isNotNull()),
                                                        "energy_kcal", ["category"]), "category"),
        _long("top_shares", top_shares(df, TOP_SHARE_FIELDS).withColumn(
            "key", F.concat_ws(":", "field", "value")).drop("field", "value"), "key"),
        _long("top_makers", top_n(stats_counts(df, "maker"), [F.col("rows").desc(), F.col("maker").asc()], 10)
              .drop("rank"), "maker"),
        _long("top_doses", top_n(stats_counts(df, "doses_per_day"),
                                 [F.col("rows").desc(), F.col("doses_per_day").asc()], 10).drop("rank"),
              "doses_per_day"),
        _long("nutrient_correlation", stats.correlation_matrix(df, MAIN_NUTRIENTS).withColumn(
            "key", F.concat_ws(":", "x", "y")).drop("x", "y"), "key"),
        _long("pair_correlation", nutrient_pair_correlation(spark, root).withColumn(
            "key", F.concat_ws(":", "x", "y")).drop("x", "y"), "key"),
        _long("describe_numeric", stats.describe_numeric(df), "column_name"),
        _long("category_by_import", _category_by_import(df), "key"),
        _long("duplicates", stats.duplicate_rows(df).withColumn("key", F.lit("all")), "key"),
        _long("describe_text", stats.describe_categorical(df).drop("top"), "column_name"),
        _long("profile", stats.column_profile(df).drop("data_type"), "column_name"),
        _long("name_tfidf", tfidf_ranking(df, "name", 30).drop("rank"), "term"),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def _category_by_import(df: DataFrame) -> DataFrame:
    """Foods per category and import label, 0 for pairs that no food has."""
    known = df.where(F.col("category").isNotNull() & F.col("imported").isNotNull())
    labels = known.select("imported").distinct()
    # Both sides hold one row per label; the import labels are a handful.
    pairs = known.select("category").distinct().join(labels.agg(F.collect_list("imported").alias("_all")))
    counts = known.groupBy("category", "imported").agg(F.count(F.lit(1)).alias("rows"))
    return (pairs.select("category", F.explode("_all").alias("imported")).join(counts, ["category", "imported"], "left")
            .select(F.concat_ws(":", "category", "imported").alias("key"), F.coalesce("rows", F.lit(0)).alias("rows")))


def stats_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def _long(section: str, df: DataFrame, key: str) -> DataFrame:
    """Reshape a small result table to (section, key, metric, value) rows."""
    metrics = [c for c in df.columns if c != key]
    return (df.select(F.col(key).cast("string").alias("key"), *[F.col(c).cast("double").alias(c) for c in metrics])
            .unpivot(["key"], metrics, "metric", "value")
            .select(F.lit(section).alias("section"), "key", "metric", "value"))


# ---------------------------------------------------------------- placeholder scores

def hash_byte(key: Column, i: int) -> Column:
    """The ``i``-th byte (0-based) of the MD5 digest of ``key``'s UTF-8 text."""
    return F.conv(F.substring(F.md5(key), 2 * i + 1, 2), 16, 10).cast("int")


def product_scores(df: DataFrame, key: str = "code") -> DataFrame:
    """Reproducible placeholder rating, reviews and price from the key's MD5, plus
    popularity and value indices. These are not real ratings."""
    k = F.col(key)
    rating = (F.lit(40) + hash_byte(k, 0) % 11) / 10
    reviews = (F.lit(10) + (hash_byte(k, 1) % 99) * 5).cast("long")
    price = (F.lit(12000) + (hash_byte(k, 2) % 77) * 500).cast("long")
    scored = df.withColumn("rating", rating).withColumn("reviews", reviews).withColumn("price", price)
    return (scored.withColumn("popularity", F.col("rating") * 0.7 + F.log1p("reviews") * 0.3)
                  .withColumn("value_index", (F.col("rating") * 10) / (F.col("price") / 10000)))


def catalog_product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder rating, reviews and price per food code, with popularity and value indices."""
    codes = _catalog(spark, root).select("code").distinct()
    return product_scores(codes).select("code", "rating", "reviews", "price", "popularity", "value_index")


# ---------------------------------------------------------------- term matching

def names_containing(foods: DataFrame, terms: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Pairs of food rows and term rows where the food's name contains the term literally.

    A rule-sized terms table is broadcast and tested against each name in one
    pass; a larger one is matched by substring equi-join (``contains_join``).
    """
    return contains_join(foods, "name", terms, "term", case_sensitive)


def term_matches(catalog: DataFrame, goal_terms: DataFrame) -> DataFrame:
    """Pairs of (goal term, food) where the food name contains the term, ignoring case."""
    foods = one_row_per_code(catalog).select("code", "name")
    terms = goal_terms.select(F.col("rule_key").alias("goal"), "position", "term")
    return names_containing(foods, terms).select("goal", "position", "term", "code", "name")


def catalog_term_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every (goal term, food) pair where the food's name contains the term, ignoring case."""
    return term_matches(_catalog(spark, root), _rules(spark, root, "goal"))


PROTEIN_GOAL = "strength"


def recommend_by_goal(spark: SparkSession, root: str, k: int = 5, protein_cut: float = 10.0) -> DataFrame:
    """Per sport goal, the ``k`` most popular foods matching its terms (strength also takes
    high-protein foods)."""
    catalog = _catalog(spark, root)
    goals = _rules(spark, root, "goal")
    matched = term_matches(catalog, goals).select("goal", "code")
    foods = one_row_per_code(catalog).select("code", "name", "protein_g")
    protein = (foods.where(F.col("protein_g") > protein_cut).select(F.lit(PROTEIN_GOAL).alias("goal"), "code")
               .join(bounded_broadcast(goals.select(F.col("rule_key").alias("goal")).distinct()), "goal", "left_semi"))
    candidates = matched.unionByName(protein).distinct()
    scored = candidates.join(product_scores(foods), "code")
    ranked = top_n_per_group(scored, ["goal"], [F.col("popularity").desc(), F.col("code").asc()], k)
    return ranked.select("goal", F.col("rank").cast("int"), "code", "name", "popularity")


def gift_curation(spark: SparkSession, root: str, n: int = 4, terms_used: int = 3) -> DataFrame:
    """Per gift audience, ``n`` reproducibly sampled foods matching its first terms."""
    catalog = _catalog(spark, root)
    terms = (_rules(spark, root, "gift").where(F.col("position") <= terms_used)
             .select(F.col("rule_key").alias("audience"), "term"))
    foods = one_row_per_code(catalog).select("code", "name")
    cands = names_containing(foods, terms).select("audience", "code", "name").distinct()
    cands = cands.withColumn("_h", F.md5(F.concat_ws(":", "audience", "code")))
    ranked = top_n_per_group(cands, ["audience"], [F.col("_h").asc(), F.col("code").asc()], n)
    return product_scores(ranked).select("audience", F.col("rank").cast("int"), "code", "name",
                                         "rating", "reviews", "price")


def catalog_head_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` foods by code, both listed in ascending order."""
    foods = one_row_per_code(_catalog(spark, root)).select("code", "name", "category")
    head = top_n(foods, [F.col("code").asc()], n, "place")
    tail = top_n(foods, [F.col("code").desc()], n, "_r")
    tail = top_n(tail.drop("_r"), [F.col("code").asc()], n, "place")
    return (head.select(F.lit("head").alias("part"), F.col("place").cast("int"), "code", "name", "category")
            .unionByName(tail.select(F.lit("tail").alias("part"), F.col("place").cast("int"), "code",
                                     "name", "category")))


def catalog_sample(spark: SparkSession, root: str, n: int = 150, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` foods: smallest MD5 of 'seed:code'."""
    foods = one_row_per_code(_catalog(spark, root)).select("code", "name", "category")
    keyed = foods.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("code"))))
    return top_n(keyed, [F.col("_h").asc(), F.col("code").asc()], n, "place").select(
        F.col("place").cast("int"), "code", "name", "category")


def first_distinct_names(spark: SparkSession, root: str, pattern: str = "calcium", n: int = 10) -> DataFrame:
    """The first ``n`` distinct names, in code order, among foods matching ``pattern``."""
    foods = one_row_per_code(_catalog(spark, root))
    hits = foods.where(F.coalesce(F.col("name").rlike("(?iu)" + pattern), F.lit(False)))
    firsts = hits.groupBy("name").agg(F.min("code").alias("first_code"))
    return top_n(firsts, [F.col("first_code").asc()], n, "place").select(
        F.col("place").cast("int"), "name", "first_code")


# ---------------------------------------------------------------- check-ups

READING_ORDER = ("sbp", "glucose", "alt")


def _rule_arrays(rules: DataFrame) -> DataFrame:
    """One row per rule key: the label of its first term and its terms in position order."""
    return rules.groupBy("rule_key").agg(
        F.min_by("label", "position").alias("label"),
        F.sort_array(F.collect_list(F.struct("position", "term"))).alias("_t")).select(
        "rule_key", "label", F.col("_t.term").alias("terms"))


def checkup_ingredient_table(checkups: DataFrame, reading_rules: DataFrame, sport_rules: DataFrame) -> DataFrame:
    """Per user, the latest check-up's flagged readings and the ingredients they call for.

    A reading is flagged when it reaches its rule's threshold (the rule label);
    ingredients are the flagged readings' terms in reading order, then the
    sport's terms, without repeats.
    """
    latest = latest_per_key(checkups, ["user_id"], ["taken_at", "checkup_id"],
                            ["checkup_id", "sbp", "glucose", "alt", "sport"])
    reading_rules = reading_rules.where(F.col("rule_key").isin(*READING_ORDER))
    empty = F.array().cast("array<string>")
    # One row per reading: together no longer than the result row of a user with all readings flagged.
    reading = F.broadcast(_rule_arrays(reading_rules).select(
        F.col("rule_key").alias("_key"), F.col("label").cast("int").alias("_th"), F.col("terms").alias("_terms")))
    long = latest.select("user_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_ord"), F.lit(k).alias("_key"), F.col(k).alias("_val"))
        for i, k in enumerate(READING_ORDER)])))
    # At most three flagged readings per user, so each group is small.
    flagged = (long.join(reading, "_key").where(F.col("_val") >= F.col("_th"))
               .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("_ord", "_key", "_terms"))).alias("_f")))
    sport = _rule_arrays(sport_rules).select(F.col("rule_key").alias("_sport"), F.col("terms").alias("_sterms"))
    out = (latest.withColumn("_sport", normalize_label("sport"))
           .join(flagged, "user_id", "left").join(sport, "_sport", "left"))
    reading_terms = F.flatten(F.coalesce(F.col("_f._terms"), F.array().cast("array<array<string>>")))
    return out.select("user_id", "checkup_id", F.coalesce(F.col("_f._key"), empty).alias("flags"),
                      F.array_distinct(F.concat(reading_terms, F.coalesce("_sterms", empty))).alias("ingredients"))


def _checkup_ingredients(spark: SparkSession, root: str) -> DataFrame:
    return checkup_ingredient_table(read_table(spark, root, "health_checkups"),
                                    _rules(spark, root, "checkup_reading"), _rules(spark, root, "checkup_sport"))


def checkup_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """From each user's latest check-up: flagged readings and the ingredients they call for."""
    return _checkup_ingredients(spark, root)


def recommend_by_checkup(spark: SparkSession, root: str, k: int = 3, ingredients_used: int = 3) -> DataFrame:
    """Per user, ``k`` foods supplying the first ingredients of the latest check-up.

    Each ingredient that the rules name is matched against the catalog once (its
    first ``k`` foods by code); users are then joined to those short lists.
    """
    wants = (_checkup_ingredients(spark, root)
             .select("user_id", F.posexplode(F.slice("ingredients", 1, ingredients_used)).alias("_i", "ingredient")))
    rules = _rules(spark, root, "checkup_reading").unionByName(_rules(spark, root, "checkup_sport"))
    distinct_terms = rules.select("term").distinct()
    foods = one_row_per_code(_catalog(spark, root)).select("code", "name")
    matches = names_containing(foods, distinct_terms).select(F.col("term").alias("ingredient"), "code", "name")
    firsts = materialize(top_n_per_group(matches, ["ingredient"], [F.col("code").asc()], k, "_f"))
    picks = wants.join(bounded_broadcast(firsts), "ingredient")  # a few ingredients are wanted by most users
    best = picks.groupBy("user_id", "code").agg(
        F.min(F.struct("_i", "_f", "name", "ingredient")).alias("_b"))
    ranked = top_n_per_group(best, ["user_id"], [F.col("_b._i").asc(), F.col("_b._f").asc()], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "code", F.col("_b.name").alias("name"),
                         F.col("_b.ingredient").alias("ingredient"))
