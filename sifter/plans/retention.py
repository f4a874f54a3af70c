"""Customer retention: outflow-risk scoring, retention overlay, segment KPIs and offers.

A customer moving salary to brokers is an outflow risk. Scoring is a single
projection over the customer export; everything else is an aggregate, a
top-k or a join on ``customer_id`` or on a small fixed lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.functions import format as fmt
from sifter.functions.text import normalize_label
from sifter.operators.relational import bounded_broadcast, latest_per_key, top_n, top_n_per_group
from sifter.operators.stats import bin_index, histogram
from sifter.session import output_path
from sifter.sources.files import read_csv_table, write_csv_table
from sifter.sources.tables import SCHEMAS, THEME_COLUMNS, read_table

RISK_LEVELS = ("high", "medium", "low")
# Balance tiers, highest first: (tier, minimum balance in won).
BALANCE_TIERS = (("royal", 90_000_000), ("gold", 75_000_000), ("top", 60_000_000), ("ace", 45_000_000))
LOWEST_TIER = "prime"
VALID_CUSTOMER_ID = r"^C[0-9]+$"
CHANNELS = ("email", "sms", "call")


# ---------------------------------------------------------------- scoring

def risk_score(df: DataFrame) -> Column:
    """(transfer_ratio*0.6 + (semiconductor+battery)/200*0.4)*100, in this evaluation order."""
    return (F.col("transfer_ratio") * 0.6
            + (F.col("semiconductor") + F.col("battery")) / 200 * 0.4) * 100


def dominant_theme(columns: Sequence[str] = THEME_COLUMNS) -> Column:
    """Name of the largest non-NULL score column; ties go to the earlier column."""
    top = F.greatest(*[F.col(c) for c in columns])
    expr = None
    for c in columns:
        expr = (F.when(F.col(c) == top, F.lit(c)) if expr is None
                else expr.when(F.col(c) == top, F.lit(c)))
    return expr


def risk_level(score: Column, high: float = 60, medium: float = 40) -> Column:
    """'high' above ``high``, 'medium' from ``medium``, else 'low' (NULL score is low)."""
    return (F.when(score > high, "high").when(score >= medium, "medium").otherwise("low"))


def balance_tier(balance: Column, tiers=BALANCE_TIERS, lowest: str = LOWEST_TIER) -> Column:
    """Tier by average balance: royal, gold, top, ace from their minimums, else prime (NULL is prime)."""
    expr = None
    for name, cut in tiers:
        expr = F.when(balance >= cut, name) if expr is None else expr.when(balance >= cut, name)
    return expr.otherwise(lowest)


def score_table(customers: DataFrame) -> DataFrame:
    """Collapse exact repeats and derive the risk columns for every customer."""
    base = customers.dropDuplicates().withColumn("job_type", normalize_label("job_type"))
    scored = base.withColumn("risk_score", risk_score(base))
    return scored.select(
        *base.columns,
        "risk_score",
        dominant_theme().alias("theme"),
        risk_level(F.col("risk_score")).alias("risk_level"),
        (F.col("avg_balance") * F.col("transfer_ratio")).cast("long").alias("outflow_at_risk"),
        balance_tier(F.col("avg_balance")).alias("balance_tier"),
    )


def retained_ids(marks: DataFrame) -> DataFrame:
    """Distinct customer ids ever marked as retained."""
    return marks.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def overlay_retention(scored: DataFrame, marks: DataFrame) -> DataFrame:
    """Zero the risk of retained customers and flag them.

    A left join on ``customer_id`` against the distinct marked ids; marks for
    unknown customers find no partner and drop out. Idempotent.
    """
    ids = retained_ids(marks).withColumn("_marked", F.lit(True))
    joined = scored.join(ids, "customer_id", "left")
    kept = F.col("_marked").isNotNull()
    out = joined.select(
        *[c for c in scored.columns if c not in ("transfer_ratio", "risk_score", "risk_level", "outflow_at_risk", "retained")],
        F.when(kept, F.lit(0.0)).otherwise(F.col("transfer_ratio")).alias("transfer_ratio"),
        F.when(kept, F.lit(0.0)).otherwise(F.col("risk_score")).alias("risk_score"),
        F.when(kept, F.lit("low")).otherwise(F.col("risk_level")).alias("risk_level"),
        F.when(kept, F.lit(0).cast("long")).otherwise(F.col("outflow_at_risk")).alias("outflow_at_risk"),
        (kept | (F.col("retained") if "retained" in scored.columns else F.lit(False))).alias("retained"),
    )
    return out.select(*[c for c in scored.columns if c != "retained"], "retained")


def segment_filter(df: DataFrame, jobs: Sequence[str] | None = None, themes: Sequence[str] | None = None,
                   levels: Sequence[str] | None = None, balance: tuple | None = None,
                   ratio: tuple | None = None) -> DataFrame:
    """AND of membership tests and inclusive ranges; ``None`` leaves a field unrestricted
    and an empty list selects nothing."""
    cond = F.lit(True)
    for col, values in (("job_type", jobs), ("theme", themes), ("risk_level", levels)):
        if values is not None:
            cond = cond & (F.col(col).isin(list(values)) if values else F.lit(False))
    for col, rng in (("avg_balance", balance), ("transfer_ratio", ratio)):
        if rng is not None:
            cond = cond & F.col(col).between(rng[0], rng[1])
    return df.where(cond)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return score_table(read_table(spark, root, "bank_customers"))


def _retained(spark: SparkSession, root: str) -> DataFrame:
    return overlay_retention(_scored(spark, root), read_table(spark, root, "retention_marks"))


# ---------------------------------------------------------------- jobs

def score_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the customer export, score it and publish the scored table (Parquet, overwrite)."""
    target = out or output_path(spark, "score_customers", root, "scored")
    _scored(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


SCORED_SCHEMA = T.StructType([
    *SCHEMAS["bank_customers"].fields,
    T.StructField("risk_score", T.DoubleType()), T.StructField("theme", T.StringType()),
    T.StructField("risk_level", T.StringType()), T.StructField("outflow_at_risk", T.LongType()),
    T.StructField("balance_tier", T.StringType()),
])


def export_scored_customers_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish scored customers as a header CSV and read it back with the declared schema,
    the hand-off format between the scoring job and downstream dashboards."""
    target = out or output_path(spark, "export_scored_customers_csv", root)
    write_csv_table(_scored(spark, root), target)
    return read_csv_table(spark, target, SCORED_SCHEMA)


def apply_retention_marks(spark: SparkSession, root: str) -> DataFrame:
    """Scored customers with every retained customer's risk zeroed."""
    return _retained(spark, root).select(
        "customer_id", "avg_balance", "theme", "transfer_ratio", "risk_score",
        "risk_level", "outflow_at_risk", "retained")


def top_outflow(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest outflow at risk, ties by id."""
    ranked = top_n(df.where(F.col("outflow_at_risk").isNotNull()),
                   [F.col("outflow_at_risk").desc(), F.col("customer_id").asc()], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "name", "job_type", "avg_balance",
        "transfer_ratio", "risk_score", "risk_level", "theme", "outflow_at_risk")


def top_outflow_customers(spark: SparkSession, root: str, k: int = 10, **segment) -> DataFrame:
    """Who puts the most money at risk: top ``k`` by outflow after retention, in a segment."""
    return top_outflow(segment_filter(_retained(spark, root), **segment), k)


def segment_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio indicators per job type plus an 'all' row, in one rollup aggregate."""
    return segment_indicators(_retained(spark, root))


def campaign_figures(actions: DataFrame, rate_base: float = 75.0, rate_step: float = 2.0,
                     rate_cap: float = 98.5, target_base: float = 81.2, target_step: float = 1.1,
                     target_cap: float = 100.0) -> DataFrame:
    """Demo defense-rate and target figures from a per-agent ``actions`` count."""
    return actions.select(
        "agent_id", "actions",
        F.least(F.lit(rate_cap), F.lit(rate_base) + F.lit(rate_step) * F.col("actions")).alias("defense_rate"),
        F.least(F.lit(target_cap), F.lit(target_base) + F.lit(target_step) * F.col("actions")).alias("target_achievement"))


def count_agent_actions(actions: DataFrame) -> DataFrame:
    """Distinct events per agent. Events are first collapsed by (agent, event), which
    spreads a busy agent's rows over many tasks, then counted per agent."""
    return (actions.select("agent_id", "event_id").distinct()
            .groupBy("agent_id").agg(F.count(F.lit(1)).alias("actions")))


def campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: distinct retention actions and the derived demo indicators."""
    return campaign_figures(count_agent_actions(read_table(spark, root, "crm_actions")))


def measured_outcomes(actions: DataFrame, marks: DataFrame, scored: DataFrame) -> DataFrame:
    """Per agent: customers contacted, those kept, the share kept and the money at risk that they held.

    A customer is kept for an agent when any mark stands at or after the agent's first contact, which is
    when the customer's latest mark does. So both logs are reduced to a row per key before they meet.
    """
    contacts = actions.where(F.col("customer_id").isNotNull()).groupBy("agent_id", "customer_id").agg(F.min("ts").alias("first_contact"))
    latest = marks.groupBy("customer_id").agg(F.max("marked_at").alias("last_mark"))
    money = scored.groupBy("customer_id").agg(F.max("outflow_at_risk").alias("outflow_at_risk"))
    kept = F.col("last_mark") >= F.col("first_contact")
    return (contacts.join(latest, "customer_id", "left").join(money, "customer_id", "left").groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("contacted"), F.count_if(kept).alias("kept"),
                 F.coalesce(F.sum(F.when(kept, F.col("outflow_at_risk"))), F.lit(0).cast("long")).alias("kept_outflow"))
            .select("agent_id", "contacted", "kept", (100 * F.col("kept") / F.col("contacted")).alias("defense_rate"), "kept_outflow"))


def retention_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Measured defense rate per agent: which contacted customers were marked as retained afterwards."""
    return measured_outcomes(read_table(spark, root, "crm_actions"), read_table(spark, root, "retention_marks"), _scored(spark, root))


def risk_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and share per risk level; all three levels always present."""
    df = _retained(spark, root)
    wide = df.agg(F.count(F.lit(1)).alias("_all"),
                  *[F.count_if(F.col("risk_level") == lv).alias(f"_{lv}") for lv in RISK_LEVELS])
    parts = ", ".join(f"'{lv}', _{lv}" for lv in RISK_LEVELS)
    long = wide.selectExpr("_all", f"stack({len(RISK_LEVELS)}, {parts}) as (risk_level, customers)")
    return long.select("risk_level", "customers",
                       F.try_divide(F.lit(100.0) * F.col("customers"), F.col("_all")).alias("pct"))


def sector_summary(spark: SparkSession, root: str, cut: int = 60) -> DataFrame:
    """Per interest sector: mean score, customers scoring at least ``cut``, and the
    balance held by customers whose dominant theme is the sector. One pass."""
    df = _scored(spark, root)
    aggs = []
    for i, s in enumerate(THEME_COLUMNS):
        aggs += [F.avg(s).alias(f"m{i}"), F.count(s).alias(f"n{i}"),
                 F.count_if(F.col(s) >= cut).alias(f"h{i}"),
                 F.sum(F.when(F.col("theme") == s, F.col("avg_balance"))).alias(f"b{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{s}', m{i}, n{i}, h{i}, b{i}" for i, s in enumerate(THEME_COLUMNS))
    long = wide.selectExpr(f"stack({len(THEME_COLUMNS)}, {parts}) as (sector, mean_score, scored, high_interest, _b)")
    return long.select("sector", "mean_score", "scored", "high_interest",
                       F.try_divide(F.lit(100.0) * F.col("high_interest"), F.col("scored")).alias("high_interest_pct"),
                       F.coalesce(F.col("_b"), F.lit(0).cast("long")).alias("theme_balance"))


def sector_top_customers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Contact list per interest sector: the ``n`` customers who score highest in it."""
    details = ["customer_id", "name", "job_type", "avg_balance", "transfer_ratio"]
    scores = (_retained(spark, root).select(*details, "risk_level", *THEME_COLUMNS)
              .unpivot([*details, "risk_level"], list(THEME_COLUMNS), "sector", "score").where("score IS NOT NULL"))
    top = top_n_per_group(scores, ["sector"], [F.col("score").desc(), F.col("customer_id").asc()], n)
    return top.select("sector", F.col("rank").cast("int"), *details, "score", "risk_level")


def age_band_risk(spark: SparkSession, root: str, width: int = 5) -> DataFrame:
    """Customers and mean risk score per ``width``-year age band."""
    df = _scored(spark, root).where(F.col("age").isNotNull())
    return (df.groupBy((F.floor(F.col("age") / width) * width).alias("age_band"))
              .agg(F.count_distinct("customer_id").alias("customers"),
                   F.avg("risk_score").alias("mean_risk_score")))


def theme_interest_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean interest per theme, ranked largest first (ties in theme order)."""
    df = _scored(spark, root)
    wide = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(THEME_COLUMNS)])
    parts = ", ".join(f"'{c}', {i}, m{i}" for i, c in enumerate(THEME_COLUMNS))
    long = wide.selectExpr(f"stack({len(THEME_COLUMNS)}, {parts}) as (theme, _order, mean_score)")
    return top_n(long, [F.col("mean_score").desc_nulls_last(), F.col("_order").asc()],
                 len(THEME_COLUMNS)).select("theme", "mean_score", F.col("rank").cast("int"))


def riskiest_job(spark: SparkSession, root: str) -> DataFrame:
    """The job type with the highest mean risk score (ties to the smallest job type)."""
    df = _scored(spark, root).where(F.col("job_type").isNotNull())
    means = df.groupBy("job_type").agg(F.avg("risk_score").alias("mean_risk_score"))
    return (means.where(F.col("mean_risk_score").isNotNull())
            .orderBy(F.col("mean_risk_score").desc(), F.col("job_type").asc()).limit(1))


def job_risk_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Customers per job type and risk level, zeros for absent pairs."""
    df = _retained(spark, root).where(F.col("job_type").isNotNull())
    return df.groupBy("job_type").agg(
        *[F.count_if(F.col("risk_level") == lv).alias(lv) for lv in RISK_LEVELS])


def balance_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of average balances, empty bins kept."""
    return histogram(_scored(spark, root), "avg_balance", bins, count_col="customers")


def sector_score_histogram(spark: SparkSession, root: str, bins: int = 25) -> DataFrame:
    """Per sector, a histogram of interest scores split by risk level with shared bins."""
    df = _retained(spark, root)
    long = df.select("risk_level", *THEME_COLUMNS).unpivot(
        ["risk_level"], list(THEME_COLUMNS), "sector", "score")
    # Equal (sector, level, score) rows are counted together before anything else.
    values = (long.where(F.col("score").isNotNull())
              .groupBy("sector", "risk_level", "score").agg(F.count(F.lit(1)).alias("_n")))
    # Shared bins per sector; the level split is applied inside those bins.
    bounds = values.groupBy("sector").agg(F.min("score").cast("double").alias("_lo0"),
                                          F.max("score").cast("double").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select("sector",
                           F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                           F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    # One bounds row per sector column: five rows, broadcast.
    counts = (values.join(F.broadcast(bounds), "sector")
              .groupBy("sector", "risk_level",
                       bin_index(F.col("score").cast("double"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
              .agg(F.sum("_n").cast("long").alias("customers")))
    width = (F.col("_hi") - F.col("_lo")) / bins
    domain = bounds.select(
        "sector", "_lo", "_hi",
        F.explode(F.array(*[F.lit(lv) for lv in RISK_LEVELS])).alias("risk_level")).select(
        "sector", "risk_level", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    domain = domain.select("sector", "risk_level", F.col("bin").cast("int").alias("bin"),
                           (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                           F.when(F.col("bin") == bins, F.col("_hi"))
                            .otherwise(F.col("_lo") + F.col("bin") * width).alias("upper"))
    return (domain.join(counts, ["sector", "risk_level", "bin"], "left")
            .select("sector", "risk_level", "bin", "lower", "upper",
                    F.coalesce("customers", F.lit(0).cast("long")).alias("customers")))


def latest_action(actions: DataFrame) -> DataFrame:
    """Each agent's most recent email, SMS or call (greatest ts, then event_id)."""
    norm = actions.withColumn("channel", normalize_label("channel")).where(F.col("channel").isin(*CHANNELS))
    return latest_per_key(norm, ["agent_id"], ["ts", "event_id"], ["event_id", "ts", "customer_id", "channel"])


def latest_customer_action(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's most recent email, SMS or call action from the CRM log."""
    return latest_action(read_table(spark, root, "crm_actions"))


def customer_search(spark: SparkSession, root: str, pattern: str = "0{3}12[0-9]$",
                    regex: bool = True) -> DataFrame:
    """Scored customers whose id or name matches ``pattern`` anywhere, ignoring case."""
    df = _scored(spark, root)
    if regex:
        rx = "(?iu)" + pattern
        cond = F.col("customer_id").rlike(rx) | F.col("name").rlike(rx)
    else:
        p = pattern.lower()
        cond = F.lower("customer_id").contains(p) | F.lower("name").contains(p)
    return df.where(F.coalesce(cond, F.lit(False))).select(
        "customer_id", "name", "job_type", "avg_balance", "risk_score", "risk_level", "theme", "outflow_at_risk")


def segment_filter_domains(spark: SparkSession, root: str) -> DataFrame:
    """Choices a segment filter offers: distinct labels and numeric ranges."""
    df = _scored(spark, root)
    labels = (df.select("job_type", "theme", "risk_level")
              .unpivot([], ["job_type", "theme", "risk_level"], "column_name", "value")
              .where(F.col("value").isNotNull()).distinct()
              .select("column_name", "value", F.lit(None).cast("double").alias("low"),
                      F.lit(None).cast("double").alias("high")))
    ranges = df.agg(F.min("avg_balance").cast("double").alias("b0"), F.max("avg_balance").cast("double").alias("b1"),
                    F.min("transfer_ratio").alias("r0"), F.max("transfer_ratio").alias("r1")).selectExpr(
        "stack(2, 'avg_balance', b0, b1, 'transfer_ratio', r0, r1) as (column_name, low, high)").select(
        "column_name", F.lit(None).cast("string").alias("value"), "low", "high")
    return labels.unionByName(ranges)


def theme_outflow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per dominant theme, after retention: customers, total outflow at risk and total balance."""
    df = _retained(spark, root).where(F.col("theme").isNotNull())
    return df.groupBy("theme").agg(F.count(F.lit(1)).alias("customers"),
                                   F.sum("outflow_at_risk").alias("total_outflow"),
                                   F.sum("avg_balance").alias("total_balance"))


def job_balance_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean average balance per (normalised) job type, NULL balances skipped."""
    df = _scored(spark, root).where(F.col("job_type").isNotNull())
    return df.groupBy("job_type").agg(F.avg("avg_balance").alias("mean_balance"))


def customer_theme_scores_long(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's five theme scores as rows (NULL kept)."""
    return _scored(spark, root).select("customer_id", *THEME_COLUMNS).unpivot(
        ["customer_id"], list(THEME_COLUMNS), "theme", "score")


# ---------------------------------------------------------------- offers and yields

def theme_product_lists(offers: DataFrame) -> DataFrame:
    """Per theme (never 'default'), its products ordered by position."""
    return (offers.where(F.col("theme") != "default")
            .groupBy("theme")
            .agg(F.sort_array(F.collect_list(F.struct("position", "product"))).alias("_p"))
            .select("theme", F.transform("_p", lambda s: s["product"]).alias("products")))


def customer_theme_offers(spark: SparkSession, root: str) -> DataFrame:
    """Each customer with the ordered product offers of its dominant theme."""
    lists = bounded_broadcast(theme_product_lists(read_table(spark, root, "theme_offers")))
    df = _scored(spark, root).select("customer_id", "theme")
    return df.join(lists, "theme", "left").select(
        "customer_id", "theme",
        F.coalesce(F.col("products"), F.array().cast("array<string>")).alias("products"))


def with_yields(scored: DataFrame, base_rate: float = 0.02, broker_rate: float = 0.015,
                offer_rate: float = 0.075, tax_rate: float = 0.154) -> DataFrame:
    """Add offer, current and proposed yearly interest, gain and tax saving.

    Rows without a balance or ratio are left out. The offer defaults to the
    outflow at risk, clamped to [0, max(balance, 0)].
    """
    b, r = F.col("avg_balance"), F.col("transfer_ratio")
    df = scored.where(b.isNotNull() & r.isNotNull())
    w = F.least(F.greatest(F.col("outflow_at_risk"), F.lit(0)), F.greatest(b, F.lit(0)))
    df = df.withColumn("offer", w.cast("long"))
    w = F.col("offer")
    out = F.greatest(F.lit(0.0), b * r - w)
    df = (df.withColumn("current_yield", b * (1 - r) * base_rate + b * r * broker_rate)
            .withColumn("proposed_yield", (b - w - out) * base_rate + out * broker_rate + w * offer_rate))
    return (df.withColumn("gain", F.col("proposed_yield") - F.col("current_yield"))
              .withColumn("tax_saving", F.when(w > 0, (w * offer_rate * tax_rate).cast("long"))
                          .otherwise(F.lit(0).cast("long"))))


def yield_table(scored: DataFrame, **rates) -> DataFrame:
    """Yearly interest now and with the offer, and the offer's tax saving, per customer."""
    return with_yields(scored, **rates).select(
        "customer_id", "offer", "current_yield", "proposed_yield", "gain", "tax_saving")


def yield_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with a balance and ratio: yearly interest now and with the offer, gain and tax saving."""
    return yield_table(_scored(spark, root))


def lead_offers(offers: DataFrame) -> DataFrame:
    """Per theme, the product at position 1 and the theme's message template."""
    return (offers.where(F.col("position") == 1)
            .groupBy("theme").agg(F.min("product").alias("product"), F.min("template").alias("template")))


def personalized_messages(spark: SparkSession, root: str) -> DataFrame:
    """Fill each customer's theme template with lead product, transfer % and tax saving."""
    scored = _scored(spark, root)
    lead = lead_offers(read_table(spark, root, "theme_offers"))
    # The fallback offer is one row of a fixed lookup table: read it once as literals.
    default = lead.where(F.col("theme") == "default").first()
    base = with_yields(scored)
    with_lead = base.join(bounded_broadcast(lead.where(F.col("theme") != "default")), "theme", "left")
    product = F.coalesce(F.col("product"), F.lit(default["product"] if default else None))
    template = F.when(F.col("product").isNotNull(), F.col("template")).otherwise(
        F.lit(default["template"] if default else None))
    pct = fmt.one_decimal(F.col("transfer_ratio") * 100)
    msg = F.replace(F.replace(F.replace(template, F.lit("{product}"), product),
                              F.lit("{transfer_pct}"), pct),
                    F.lit("{tax_saving}"), F.col("tax_saving").cast("string"))
    return (with_lead
            .select("customer_id", "theme", product.alias("product"), msg.alias("message")))


def last_contacts(actions: DataFrame) -> DataFrame:
    """Per customer: distinct email, SMS and call contacts, and when, how and by whom the last one was made."""
    known = (actions.withColumn("channel", normalize_label("channel"))
             .where(F.col("channel").isin(*CHANNELS) & F.col("customer_id").isNotNull()))
    events = known.groupBy("customer_id", "event_id").agg(F.max(F.struct("ts", "event_id", "channel", "agent_id")).alias("_e"))
    return events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("contacts"), F.max("_e").alias("_e")).select(
        "customer_id", "contacts", F.col("_e.ts").alias("last_contact_at"), F.col("_e.channel").alias("last_channel"),
        F.col("_e.agent_id").alias("last_agent_id"))


def outreach_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The agents' call list: customers still at high risk, the money at stake, the last contact and what to say.
    Published as a table that replaces the previous one."""
    target = out or output_path(spark, "outreach_list", root)
    at_risk = _retained(spark, root).where(F.col("risk_level") == "high").select(
        "customer_id", "name", "job_type", "theme", "risk_score", "outflow_at_risk")
    messages = personalized_messages(spark, root).select("customer_id", "message")
    (at_risk.join(last_contacts(read_table(spark, root, "crm_actions")), "customer_id", "left").join(messages, "customer_id", "left")
     .select(*at_risk.columns, F.coalesce("contacts", F.lit(0).cast("long")).alias("contacts"),
             "last_contact_at", "last_channel", "last_agent_id", "message")
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)


def formatted_priority_list(spark: SparkSession, root: str) -> DataFrame:
    """The top-ten outflow list as display text."""
    top = top_outflow_customers(spark, root)
    return top.select(
        "rank", "customer_id",
        fmt.labelled(F.col("name"), F.col("customer_id")).alias("label"),
        fmt.won(F.col("avg_balance")).alias("balance_text"),
        fmt.won(F.col("outflow_at_risk")).alias("outflow_text"),
        fmt.percent_text(F.col("transfer_ratio") * 100).alias("ratio_text"),
        fmt.percent_text(F.col("risk_score")).alias("score_text"))


# ---------------------------------------------------------------- nightly run

def validated_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the export into accepted rows and rejected rows with a reason."""
    ok = F.col("customer_id").isNotNull() & F.col("customer_id").rlike(VALID_CUSTOMER_ID)
    accepted = customers.where(ok)
    rejected = customers.where(~F.coalesce(ok, F.lit(False))).withColumn(
        "reason", F.when(F.col("customer_id").isNull(), "missing customer_id").otherwise("malformed customer_id"))
    return accepted, rejected


def retention_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly run: validate, score, overlay retention, and publish scored customers,
    segment KPIs, campaign KPIs and the priority list. Outputs are overwritten,
    so a rerun on the same inputs leaves the same files."""
    target = out or output_path(spark, "retention_refresh", root)
    accepted, rejected = validated_customers(read_table(spark, root, "bank_customers"))
    scored = overlay_retention(score_table(accepted), read_table(spark, root, "retention_marks"))
    rejected.write.mode("overwrite").parquet(f"{target}/rejected_customers")
    scored.write.mode("overwrite").parquet(f"{target}/scored_customers")
    published = spark.read.parquet(f"{target}/scored_customers")
    segment_indicators(published).write.mode("overwrite").parquet(f"{target}/segment_kpis")
    campaign_figures(count_agent_actions(read_table(spark, root, "crm_actions"))).write.mode(
        "overwrite").parquet(f"{target}/campaign_kpis")
    top_outflow(published).write.mode("overwrite").parquet(f"{target}/priority_list")
    return published.select(
        "customer_id", "job_type", "avg_balance", "transfer_ratio", "risk_score", "theme",
        "risk_level", "outflow_at_risk", "balance_tier", "retained")


def segment_indicators(df: DataFrame) -> DataFrame:
    """Per job type and overall: balances, high-risk share, outflow, mean age, modal theme.

    A rollup computes the per-job rows and the grand total in the same pass;
    customers without a job type count only towards the 'all' row.
    """
    agg = df.rollup("job_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("avg_balance").alias("total_balance"),
        F.avg("avg_balance").alias("mean_balance"),
        F.count_if(F.col("risk_level") == "high").alias("high_risk"),
        F.sum("outflow_at_risk").alias("total_outflow"), F.avg("age").alias("mean_age"),
        F.mode("theme", True).alias("top_theme"), F.grouping_id().alias("_g"))
    agg = agg.where((F.col("_g") == 1) | F.col("job_type").isNotNull())
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("job_type")).alias("job_type"),
        "customers", "total_balance", (F.col("total_balance") / 1e8).alias("total_balance_100m"),
        "mean_balance", "high_risk",
        (F.lit(100.0) * F.col("high_risk") / F.col("customers")).alias("high_risk_pct"),
        "total_outflow", "mean_age", "top_theme")
