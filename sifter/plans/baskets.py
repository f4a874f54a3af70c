"""Supplement baskets: current basket from add/remove events, nutrient totals and safety rules.

The basket is event-sourced: an item is present exactly when its latest
event (by time, then event id) is an add. That is a per-(user, item)
``max_by`` aggregate, so late and redelivered events are harmless and a busy
user's events are reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.text import normalize_label
from sifter.operators.cooccurrence import association
from sifter.operators.matching import contains_join
from sifter.operators.relational import bounded_broadcast, earliest_per_key, latest_per_key, materialize
from sifter.plans.catalog import one_row_per_code, recommend_by_checkup
from sifter.session import output_path
from sifter.sources.tables import read_table

BASKET_OPS = ("add", "remove")
AMOUNTS = ("vitamin_d_ug", "calcium_mg", "vitamin_c_mg")
DEFAULT_SLOT = "after a meal"


def counted_events(events: DataFrame) -> DataFrame:
    """Add and remove events with the operation trimmed and lower-cased; others dropped."""
    return events.withColumn("op", normalize_label("op")).where(F.col("op").isin(*BASKET_OPS))


def basket_table(events: DataFrame) -> DataFrame:
    """Per (user, item): present when the latest counted event is an add, and its time."""
    latest = latest_per_key(counted_events(events), ["user_id", "name"], ["ts", "event_id"], ["op", "ts"])
    return latest.select("user_id", "name", (F.col("op") == "add").alias("present"),
                         F.col("ts").alias("last_ts"))


def basket_state(spark: SparkSession, root: str) -> DataFrame:
    """Every user's current basket from the add/remove event log."""
    return basket_table(read_table(spark, root, "basket_events"))


def resolve_items(basket: DataFrame, catalog: DataFrame) -> DataFrame:
    """Present items joined to the catalog food with exactly the same name and smallest code."""
    foods = earliest_per_key(catalog.where(F.col("name").isNotNull()), ["name"], ["code"],
                             ["code", "ingredient", *AMOUNTS])
    items = basket.where("present").select("user_id", "name")
    return items.join(foods, "name", "inner").select(
        "user_id", "name", "code", "ingredient",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in AMOUNTS])


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return resolve_items(basket_state(spark, root), read_table(spark, root, "food_catalog"))


def enrich_basket(spark: SparkSession, root: str) -> DataFrame:
    """Present basket items resolved to their catalog food, amounts NULL-as-zero."""
    return _enriched(spark, root)


def _totals_and_flags(items: DataFrame, vitamin_d_limit: float, calcium_limit: float) -> DataFrame:
    ing = F.col("ingredient")
    has_iron = F.bool_or(F.coalesce(ing.contains("iron"), F.lit(False)))
    has_calcium = F.bool_or(F.coalesce(ing.contains("calcium"), F.lit(False)) | (F.col("calcium_mg") > 0))
    agg = items.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("vitamin_d_ug").alias("vitamin_d_total"), F.sum("calcium_mg").alias("calcium_total"),
        F.sum("vitamin_c_mg").alias("vitamin_c_total"),
        (has_iron & has_calcium).alias("conflict"),
        F.bool_or(F.coalesce(ing.contains("probiotic"), F.lit(False))).alias("has_probiotic"),
        F.bool_or(F.coalesce(ing.contains("MSM"), F.lit(False))).alias("has_msm"))
    return (agg.withColumn("vitamin_d_excess", F.col("vitamin_d_total") > vitamin_d_limit)
               .withColumn("calcium_excess", F.col("calcium_total") > calcium_limit))


def basket_totals(spark: SparkSession, root: str, vitamin_d_limit: float = 100.0,
                  calcium_limit: float = 2500.0) -> DataFrame:
    """Per user: nutrient totals of the basket and flags for exceeding the limits."""
    t = _totals_and_flags(_enriched(spark, root), vitamin_d_limit, calcium_limit)
    return t.select("user_id", "items", "vitamin_d_total", "calcium_total", "vitamin_c_total",
                    "vitamin_d_excess", "calcium_excess")


def basket_flags(spark: SparkSession, root: str, vitamin_d_limit: float = 100.0,
                 calcium_limit: float = 2500.0) -> DataFrame:
    """Per user: iron-calcium conflict, probiotic and MSM flags, and a safe verdict."""
    t = _totals_and_flags(_enriched(spark, root), vitamin_d_limit, calcium_limit)
    return t.select("user_id", "conflict", "has_probiotic", "has_msm",
                    (~F.col("conflict") & ~F.col("vitamin_d_excess") & ~F.col("calcium_excess")).alias("safe"))


def with_slots(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Items with the suggested time of day as ``slot``: that of the first rule with a term inside the ingredient.

    Rules are ordered by key (numeric keys by value, before other keys) and then
    by position. Each distinct ingredient is matched once, and its slot is then
    looked up for the items, of which many share an ingredient.
    """
    numeric = F.col("rule_key").rlike("^[0-9]+$")
    order = F.struct(F.when(numeric, 0).otherwise(1).alias("a"),
                     F.when(numeric, F.col("rule_key").cast("decimal(38,0)")).alias("b"),
                     F.col("rule_key").alias("c"), F.col("position").alias("d"))
    ingredients = items.select("ingredient").where(F.col("ingredient").isNotNull()).distinct()
    matched = contains_join(ingredients, "ingredient", rules.select("rule_key", "position", "term", "label"),
                            "term", case_sensitive=True)
    first = materialize(matched.groupBy("ingredient").agg(F.min_by("label", order).alias("_slot")))
    return (items.join(bounded_broadcast(first), "ingredient", "left")
            .withColumn("slot", F.coalesce("_slot", F.lit(DEFAULT_SLOT))).drop("_slot"))


def intake_slot_table(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggested time of day per item."""
    return with_slots(items, rules).select("user_id", "name", "ingredient", "slot")


def intake_slots(spark: SparkSession, root: str) -> DataFrame:
    """Suggested time of day for each basket item, from the ordered intake rules."""
    rules = read_table(spark, root, "rule_terms").where(F.col("rule_set") == "intake")
    return intake_slot_table(_enriched(spark, root), rules)


def fired_rules(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Per user with items: warnings and tips whose every ingredient term is owned.

    Owned ingredients are joined to the rule terms (a small broadcast table)
    and a rule fires when all of its distinct terms are matched, so no basket
    is ever collected into one value.
    """
    terms = rules.select("rule_key", "term", "label").distinct()
    sizes = terms.groupBy("rule_key", "label").agg(F.count(F.lit(1)).alias("_need"))
    owned = items.select("user_id", F.col("ingredient").alias("term")).where(F.col("term").isNotNull()).distinct()
    matched = (owned.join(bounded_broadcast(terms), "term")
               .groupBy("user_id", "rule_key", "label").agg(F.count(F.lit(1)).alias("_have")))
    fired = matched.join(bounded_broadcast(sizes), ["rule_key", "label"]).where(F.col("_have") == F.col("_need"))
    per_user = fired.groupBy("user_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("label") == "warning", F.col("rule_key")))).alias("warnings"),
        F.sort_array(F.collect_set(F.when(F.col("label") == "tip", F.col("rule_key")))).alias("tips"))
    users = items.select("user_id").distinct()
    empty = F.array().cast("array<string>")
    return users.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("warnings", empty).alias("warnings"), F.coalesce("tips", empty).alias("tips"))


def interaction_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per user: interaction warnings and tips that fire on the basket, and whether it is warning-free."""
    rules = read_table(spark, root, "rule_terms").where(F.col("rule_set") == "interaction")
    fired = fired_rules(_enriched(spark, root), rules)
    return fired.withColumn("safe", F.size("warnings") == 0)


def basket_safety_report(spark: SparkSession, root: str, vitamin_d_limit: float = 100.0,
                         calcium_limit: float = 2500.0, out: str | None = None) -> DataFrame:
    """Per user: current basket totals, limit and interaction warnings, overall verdict.
    Published as a table, beside the enriched basket that it is worked out from."""
    target = out or output_path(spark, "basket_safety_report", root)
    _enriched(spark, root).write.mode("overwrite").parquet(f"{target}/items")
    items = spark.read.parquet(f"{target}/items")
    totals = _totals_and_flags(items, vitamin_d_limit, calcium_limit)
    rules = read_table(spark, root, "rule_terms").where(F.col("rule_set") == "interaction")
    fired = fired_rules(items, rules).select("user_id", "warnings")
    report = totals.join(fired, "user_id", "inner")
    safe = ~F.col("vitamin_d_excess") & ~F.col("calcium_excess") & ~F.col("conflict") & (F.size("warnings") == 0)
    (report.select("user_id", "items", "vitamin_d_total", "calcium_total", "vitamin_c_total",
                   "vitamin_d_excess", "calcium_excess", "conflict", "warnings", safe.alias("safe"))
     .write.mode("overwrite").parquet(f"{target}/report"))
    return spark.read.parquet(f"{target}/report")


def ingredient_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which ingredients users take together, and how much more often than by chance, to suggest what goes with a basket."""
    pairs = association(_enriched(spark, root).select("user_id", "ingredient"), "user_id", "ingredient")
    return pairs.select(F.col("item").alias("ingredient"), "other", F.col("groups").alias("users"), "support_pct", "confidence_pct", "lift")


def with_food_added(recommended: DataFrame, foods: DataFrame, items: DataFrame, rules: DataFrame,
                    vitamin_d_limit: float, calcium_limit: float) -> DataFrame:
    """Judge each recommended food (``user_id``, ``rank``, ``code``, ``name``) together with the user's basket items.

    Every recommendation gets a basket of its own, the user's items and the food, to which the rules for
    baskets apply as they are. A food that is in the basket already adds nothing.
    """
    keyed = recommended.select(F.struct("user_id", "rank").alias("_key"), "user_id", "code", "name")
    owned = items.select("user_id", "name").distinct().withColumn("_owned", F.lit(True))
    keyed = materialize(keyed.join(owned, ["user_id", "name"], "left").withColumn("in_basket", F.col("_owned").isNotNull()).drop("_owned"))
    own = keyed.select("_key", "user_id").join(items, "user_id").select(F.col("_key").alias("user_id"), "ingredient", *AMOUNTS)
    added = keyed.where(~F.col("in_basket")).select("_key", "code").join(foods, "code").select(
        F.col("_key").alias("user_id"), "ingredient", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in AMOUNTS])
    baskets = materialize(own.unionByName(added))
    totals = _totals_and_flags(baskets, vitamin_d_limit, calcium_limit)
    fired = fired_rules(baskets, rules).select("user_id", "warnings")
    safe = ~F.col("vitamin_d_excess") & ~F.col("calcium_excess") & ~F.col("conflict") & (F.size("warnings") == 0)
    judged = totals.join(fired, "user_id").withColumnRenamed("user_id", "_key")
    return keyed.drop("user_id").join(judged, "_key").select(
        "_key.user_id", "_key.rank", "code", "name", "in_basket", "vitamin_d_total", "calcium_total", "conflict", "warnings",
        safe.alias("safe"))


def safe_recommendations(spark: SparkSession, root: str, vitamin_d_limit: float = 100.0, calcium_limit: float = 2500.0) -> DataFrame:
    """For every food recommended from a user's check-up, whether adding it to the current basket stays safe."""
    rules = read_table(spark, root, "rule_terms").where(F.col("rule_set") == "interaction")
    foods = one_row_per_code(read_table(spark, root, "food_catalog")).select("code", "ingredient", *AMOUNTS)
    return with_food_added(recommend_by_checkup(spark, root), foods, _enriched(spark, root), rules, vitamin_d_limit, calcium_limit)


def plans_with_foods(items: DataFrame, recommended: DataFrame, foods: DataFrame, rules: DataFrame, tries: int,
                     vitamin_d_limit: float, calcium_limit: float) -> DataFrame:
    """Every user's basket items, and the recommended foods that are safe to take with them and with each other.

    The first ``tries`` recommendations are tried in order of rank, those of all users at once. A food that joins
    a plan counts when the next one is tried; one that doesn't leaves the plan as it was.
    """
    plan = materialize(items.withColumn("source", F.lit("basket")))
    recommended, foods = materialize(recommended), materialize(foods)
    for rank in range(1, tries + 1):
        judged = with_food_added(recommended.where(F.col("rank") == rank), foods, plan.drop("source"), rules, vitamin_d_limit, calcium_limit)
        joining = judged.where("safe AND NOT in_basket").select("user_id", "name", "code").join(foods, "code").select(
            "user_id", "name", "code", "ingredient", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in AMOUNTS],
            F.lit("checkup").alias("source"))
        plan = materialize(plan.unionByName(joining))
    return plan


def care_plan(spark: SparkSession, root: str, tries: int = 3, vitamin_d_limit: float = 100.0, calcium_limit: float = 2500.0) -> DataFrame:
    """Each user's intake plan: what they take now, the check-up's foods that are safe with it, and when to take each."""
    rules = read_table(spark, root, "rule_terms")
    foods = one_row_per_code(read_table(spark, root, "food_catalog")).select("code", "ingredient", *AMOUNTS)
    plan = plans_with_foods(_enriched(spark, root), recommend_by_checkup(spark, root, k=tries), foods,
                            rules.where(F.col("rule_set") == "interaction"), tries, vitamin_d_limit, calcium_limit)
    return with_slots(plan, rules.where(F.col("rule_set") == "intake")).select("user_id", "name", "source", "code", "ingredient", "slot")
