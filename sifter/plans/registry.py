"""Product-filing registry: validate landed pages, land and clean filings, report tables.

Pages come from a paged registry API, each stored as the JSON text of one
response. Classification and flattening are single projections; cleaning
collapses filings repeated by pages fetched twice; the report tables are
aggregates over the cleaned filings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.functions.format import shortened
from sifter.functions.text import comparable_name, parse_compact_date, tokens
from sifter.operators import stats
from sifter.operators.matching import contains_join
from sifter.operators.relational import numbered, top_n, top_n_per_group
from sifter.operators.textstats import tfidf_ranking
from sifter.plans.catalog import one_row_per_code
from sifter.session import output_path
from sifter.sources import responses as rs
from sifter.sources.files import write_json_lines
from sifter.sources.tables import read_table

FILING_FIELDS = tuple(alias for _, alias in rs.REGISTRY_FIELDS)
# Labels written for blank ('' or NULL) values.
BLANK_LABELS = {"form": "other", "maker": "unknown", "function_text": "no info",
                "materials": "no info", "shelf_life": "no info"}


def _pages(spark: SparkSession, root: str, service: str = "C003") -> DataFrame:
    return rs.classify_registry_pages(read_table(spark, root, "registry_responses"), service)


def validate_registry_responses(spark: SparkSession, root: str, service: str = "C003",
                                out: str | None = None) -> DataFrame:
    """Status, code, message and row count of every landed page; bad pages kept aside."""
    pages = _pages(spark, root, service)
    target = out or output_path(spark, "validate_registry_responses", root)
    (pages.where(F.col("status") != "ok")
     .select("response_id", "fetched_at", "body", "status", "code", "message",
             F.when(F.col("status") == "malformed", F.lit("body is not a registry envelope"))
              .otherwise(F.concat(F.lit("registry error "), F.coalesce("code", F.lit("")))).alias("reason"))
     .write.mode("overwrite").parquet(f"{target}/rejects"))
    return pages.select("response_id", "status", "code", "message", "rows")


FILING_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("row_no", T.LongType()), *[T.StructField(f, T.StringType()) for f in FILING_FIELDS]])


def land_registry_filings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten accepted pages into filings and persist them as UTF-8 JSON Lines."""
    target = out or output_path(spark, "land_registry_filings", root)
    filings = rs.registry_filings(_pages(spark, root))
    write_json_lines(filings, target)
    return spark.read.schema(FILING_SCHEMA).json(target)


def clean_filings(filings: DataFrame, timed_updates: bool = False) -> DataFrame:
    """Collapse repeated filings (smallest row_no kept), parse dates, derive year, month
    and update gap, and label blank values. ``timed_updates`` also reads update dates
    that a time of day follows."""
    unique = filings.groupBy(*FILING_FIELDS).agg(F.min("row_no").alias("row_no"))
    approved = parse_compact_date("approved")
    updated = parse_compact_date(F.substring("updated", 1, 8) if timed_updates else "updated")
    cleaned = unique.select(
        "row_no", *FILING_FIELDS, approved.alias("approved_date"), updated.alias("updated_date"))
    labels = {c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(v)).alias(c) for c, v in BLANK_LABELS.items()}
    return cleaned.select(
        "row_no", "report_no", "name", labels["maker"], labels["form"], labels["function_text"],
        labels["materials"], labels["shelf_life"], "approved_date", "updated_date",
        F.year("approved_date").alias("year"), F.month("approved_date").alias("month"),
        F.datediff("updated_date", "approved_date").alias("update_gap_days"))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_filings(rs.registry_filings(_pages(spark, root)))


def clean_registry_filings(spark: SparkSession, root: str) -> DataFrame:
    """Landed filings deduplicated, dated, with update gap and blank labels."""
    return _clean(spark, root)


def calendar_counts(clean: DataFrame) -> DataFrame:
    """Filings per approval year and per approval month (pooled over years)."""
    dated = clean.where(F.col("approved_date").isNotNull())
    years = dated.groupBy(F.lit("year").alias("part"), F.col("year").alias("value")).agg(
        F.count(F.lit(1)).alias("filings"))
    months = dated.groupBy(F.lit("month").alias("part"), F.col("month").alias("value")).agg(
        F.count(F.lit(1)).alias("filings"))
    return years.unionByName(months).select("part", F.col("value").cast("int"), "filings")


def registry_calendar_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filings per approval year and per approval month."""
    return calendar_counts(_clean(spark, root))


def _top_labels(clean: DataFrame, column: str, n: int) -> DataFrame:
    counts = clean.groupBy(column).agg(F.count(F.lit(1)).alias("filings"))
    return top_n(counts, [F.col("filings").desc(), F.col(column).asc()], n)


def form_year_stats(clean: DataFrame, n: int = 5) -> DataFrame:
    """Approval-year statistics for each of the ``n`` most common forms."""
    top = _top_labels(clean, "form", n).select("form")
    rows = clean.join(F.broadcast(top), "form", "left_semi")
    return stats.summary_stats(rows, "year", ["form"])


def registry_form_year_stats(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Approval-year statistics for each of the ``n`` most common product forms."""
    return form_year_stats(_clean(spark, root), n)


def maker_form_crosstab(clean: DataFrame, n: int = 5) -> DataFrame:
    """Form mix of the ``n`` makers with most filings; zero for absent (maker, form) pairs."""
    top = _top_labels(clean, "maker", n).select("maker")
    rows = clean.join(F.broadcast(top), "maker", "left_semi")
    counts = rows.groupBy("maker", "form").agg(F.count(F.lit(1)).alias("filings"))
    # ``counts`` holds at most n makers x their forms, so the window over it is small.
    all_forms = F.sort_array(F.collect_set("form").over(Window.partitionBy()))
    domain = (counts.select("maker", all_forms.alias("_forms")).dropDuplicates(["maker"])
              .select("maker", F.explode("_forms").alias("form")))
    return domain.join(counts, ["maker", "form"], "left").select(
        "maker", "form", F.coalesce("filings", F.lit(0).cast("long")).alias("filings"))


def registry_maker_form_crosstab(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Form mix of the makers with most filings, zeros included."""
    return maker_form_crosstab(_clean(spark, root), n)


def shelf_life_top(clean: DataFrame, shelf_n: int = 15, maker_n: int = 10) -> DataFrame:
    """Top shelf-life labels and top makers by filings, ranked within each field."""
    parts = []
    for field, n in (("shelf_life", shelf_n), ("maker", maker_n)):
        ranked = _top_labels(clean, field, n)
        parts.append(ranked.select(F.lit(field).alias("field"), F.col("rank").cast("int"),
                                   F.col(field).alias("value"), "filings"))
    return parts[0].unionByName(parts[1])


def registry_shelf_life_top(spark: SparkSession, root: str) -> DataFrame:
    """Most common shelf-life texts as written, and the top makers."""
    return shelf_life_top(_clean(spark, root))


def registry_update_gap(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of days between approval and last update (negative kept)."""
    return stats.summary_stats(_clean(spark, root), "update_gap_days")


def registry_search(spark: SparkSession, root: str, text: str = "bifidus", page_size: int = 5) -> DataFrame:
    """Filings whose product name contains ``text`` in any case, each with its place and result page."""
    found = _clean(spark, root).where(F.lower("name").contains(F.lower(F.lit(text)))).select(
        "row_no", "report_no", "name", "maker", "shelf_life", shortened("function_text", 150).alias("function_short"),
        shortened("materials", 100).alias("materials_short"))
    page = F.floor((F.col("place") - 1) / page_size) + 1
    return numbered(found, ["row_no", "report_no", *found.columns[2:]], "place").select(
        "place", page.alias("page"), *found.columns[1:])


# What the report assumes where a filing has no usable date.
MISSING_DATES = {"year": 2004, "month": 3, "update_gap_days": 0}
STATISTICS_LABELS = ("form", "maker", "shelf_life")


def filing_statistics(clean: DataFrame) -> DataFrame:
    """Descriptive statistics of dates and labels, one row per column even without filings."""
    filled = clean.fillna(MISSING_DATES)
    numbers = stats.describe_numeric(filled, list(MISSING_DATES))
    labels = stats.describe_categorical(filled, STATISTICS_LABELS)
    names = clean.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in (*MISSING_DATES, *STATISTICS_LABELS)])).alias("column_name"))
    none = F.lit(0).cast("long")
    return names.join(numbers.unionByName(labels, allowMissingColumns=True), "column_name", "left").select(
        "column_name", F.coalesce("count", none).alias("count"), *stats.SUMMARY_COLUMNS[1:],
        F.when(F.col("column_name").isin(*STATISTICS_LABELS), F.coalesce("n_distinct", none)).alias("n_distinct"),
        "top", "freq")


def registry_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of the filings, missing dates replaced by the report's defaults."""
    return filing_statistics(clean_filings(rs.registry_filings(_pages(spark, root)), timed_updates=True))


def function_tfidf(clean: DataFrame, vocab: int = 1000, top: int = 30) -> DataFrame:
    """Top TF-IDF terms of function claims and of raw-material lists, per field."""
    # Both fields come from one pass over the filings.
    docs = clean.select(F.inline(F.array(
        F.struct(F.lit("function_text").alias("field"), F.col("function_text").alias("text")),
        F.struct(F.lit("materials").alias("field"), F.col("materials").alias("text")))))
    return tfidf_ranking(docs, "text", vocab, top, by=["field"])


def registry_function_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Top TF-IDF terms of function claims and of raw-material lists."""
    return function_tfidf(_clean(spark, root))


def function_terms_by_year(clean: DataFrame, top: int = 30) -> DataFrame:
    """Per approval year and top function-claim term: filings whose claims contain the term."""
    terms = function_tfidf(clean, top=top).where(F.col("field") == "function_text").select("rank", "term")
    docs = (clean.where(F.col("year").isNotNull())
            .select("row_no", "report_no", "year", F.explode(F.array_distinct(tokens(F.col("function_text"))))
                    .alias("term")))
    # At most ``top`` terms: a proven bound, so the term list is broadcast.
    hits = docs.join(F.broadcast(terms), "term")
    return hits.groupBy("year", "rank", "term").agg(F.count(F.lit(1)).alias("filings")).select(
        "year", F.col("rank").alias("term_rank"), "term", "filings")


def registry_function_by_year(spark: SparkSession, root: str, top: int = 30) -> DataFrame:
    """Filings per approval year mentioning each of the top TF-IDF function-claim terms,
    to see which claimed functions rise or fall over time."""
    return function_terms_by_year(_clean(spark, root), top)


CURATION_SETS = (("registry_sport", 5, False), ("registry_audience", 2, True))


def curation(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """First filings (by row_no, report_no) whose names fit each goal or audience."""
    parts = []
    for rule_set, n, case_sensitive in CURATION_SETS:
        terms = rules.where(F.col("rule_set") == rule_set).select(
            F.col("rule_key").alias("goal"), "term", F.col("label").alias("timing"))
        # Names are matched, not filings: one that fits several terms counts once, and two filings of one name both count.
        names = contains_join(clean.select("name").distinct(), "name", terms, "term", case_sensitive)
        fitting = names.groupBy("goal", "name").agg(F.min("timing").alias("timing"))
        per_goal = clean.select("row_no", "report_no", "name").join(fitting, "name")
        ranked = top_n_per_group(per_goal, ["goal"], [F.col("row_no").asc(), F.col("report_no").asc(), F.col("name").asc()], n)
        timing = F.col("timing") if not case_sensitive else F.lit(None).cast("string")
        parts.append(ranked.select(F.lit(rule_set).alias("rule_set"), "goal", F.col("rank").cast("int"),
                                   "report_no", "name", timing.alias("timing")))
    return parts[0].unionByName(parts[1])


def registry_curation(spark: SparkSession, root: str) -> DataFrame:
    """First filings whose names fit each sport goal (with timing) or gift audience."""
    return curation(_clean(spark, root), read_table(spark, root, "rule_terms"))


def filings_by_name(clean: DataFrame) -> DataFrame:
    """Per comparable name: how many reports are filed under it, and the latest approved filing (undated ones last).

    Filings are reduced per report first, so a name that very many share is no burden to one task.
    """
    order = F.struct(F.col("approved_date").isNull().alias("undated"), (-F.unix_date("approved_date")).alias("latest"), "report_no", "row_no")
    own = clean.select("report_no", comparable_name("name").alias("_name"), order.alias("_order"),
                       F.struct("report_no", "maker", "approved_date", "function_text").alias("_filing")).where("_name IS NOT NULL")
    reports = own.groupBy("_name", "report_no").agg(F.min("_order").alias("_order"), F.min_by("_filing", "_order").alias("_filing"))
    return reports.groupBy("_name").agg(F.count("report_no").alias("filings"), F.min_by("_filing", "_order").alias("_filing"))


def registration(foods: DataFrame, clean: DataFrame) -> DataFrame:
    """Look up each food's name among the registry's filings; foods without a filing stay, as not registered."""
    named = foods.select("code", "name", comparable_name("name").alias("_name"))
    found = named.join(filings_by_name(clean), "_name", "left")
    return found.select("code", "name", F.col("_filing").isNotNull().alias("registered"),
                        F.coalesce("filings", F.lit(0).cast("long")).alias("filings"), F.col("_filing.report_no").alias("report_no"),
                        F.col("_filing.maker").alias("filed_maker"), F.col("_filing.approved_date").alias("approved_date"),
                        F.col("_filing.function_text").alias("function_text"))


def catalog_registration(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog food with whether a product of its name is filed, by which maker and with which claims."""
    return registration(one_row_per_code(read_table(spark, root, "food_catalog")), _clean(spark, root))


def registry_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean, profile, then build the registry report tables in one long
    (section, key, metric, value) layout: form, maker, year, month and shelf-life
    counts; year statistics of top forms; maker x form mix; update gap; and the
    two TF-IDF rankings."""
    # The cleaned filings feed every section: publish them once and build the
    # sections from that table, so the JSON pages are parsed a single time.
    target = output_path(spark, "registry_report", root, "clean_filings")
    _clean(spark, root).write.mode("overwrite").parquet(target)
    clean = spark.read.parquet(target)

    def long(section: str, df: DataFrame, key) -> DataFrame:
        metrics = [c for c in df.columns if c not in key]
        keyed = df.select(F.concat_ws(":", *[F.col(k).cast("string") for k in key]).alias("key"),
                          *[F.col(c).cast("double").alias(c) for c in metrics])
        return keyed.unpivot(["key"], metrics, "metric", "value").select(
            F.lit(section).alias("section"), "key", "metric", "value")

    def counts(column: str) -> DataFrame:
        return clean.groupBy(column).agg(F.count(F.lit(1)).alias("filings"))

    sections = [
        long("profile", stats.column_profile(clean).drop("data_type"), ["column_name"]),
        long("form_counts", counts("form"), ["form"]),
        long("maker_top", _top_labels(clean, "maker", 10).drop("rank"), ["maker"]),
        long("calendar", calendar_counts(clean), ["part", "value"]),
        long("shelf_life_top", shelf_life_top(clean).drop("rank"), ["field", "value"]),
        long("form_year_stats", form_year_stats(clean), ["form"]),
        long("maker_form", maker_form_crosstab(clean), ["maker", "form"]),
        long("update_gap", stats.summary_stats(clean, "update_gap_days").withColumn("k", F.lit("all")), ["k"]),
        long("statistics", filing_statistics(clean).drop("top"), ["column_name"]),
        long("tfidf", function_tfidf(clean).drop("rank"), ["field", "term"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
