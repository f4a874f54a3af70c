"""Market reports for sellers and marketers, built on landed search and trend responses.

Per keyword: offers, mentions and opinion in one report, the keywords that rise, how opinion
moves from day to day; per product, the history of its price. A keyword or product may hold a
large share of all rows, so every roll-up first reduces rows within their task or within a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions import text as tx
from sifter.operators.relational import top_n_per_group
from sifter.plans import monitoring
from sifter.session import output_path
from sifter.sources import responses as rs
from sifter.sources.tables import read_table


# ---------------------------------------------------------------- report per keyword

def search_peaks(trends: DataFrame) -> DataFrame:
    """Per keyword, when search interest peaked, by the newest search trend that has a series of that title."""
    searches = trends.where(F.col("kind") == "search")
    peaks = monitoring.series_peaks(rs.trend_points(searches)).join(searches.select("response_id", "fetched_at"), "response_id")
    newest = F.struct("fetched_at", "response_id", -F.col("series"))
    return peaks.groupBy(F.col("title").alias("keyword")).agg(F.max_by("peak_period", newest).alias("search_peak"))


def keyword_report(hits: DataFrame, labelled: DataFrame, trends: DataFrame) -> DataFrame:
    """One row per keyword of ``hits``: hits per kind, mean price, label shares of ``labelled`` and search peak."""
    kind = F.col("kind")
    volume = hits.groupBy("keyword").agg(
        *[F.count_if(kind == name).alias(f"{name}_hits") for name in rs.SEARCH_KINDS],
        F.avg(F.when(kind == "shop", tx.parse_price("lprice"))).cast("long").alias("mean_price"))
    absent = {"labelled": 0, "positive_pct": 0.0, "negative_pct": 0.0, "neutral_pct": 100.0}
    return (volume.join(monitoring.label_shares(labelled, ["keyword"]), "keyword", "left").fillna(absent)
            .join(search_peaks(trends), "keyword", "left"))


def market_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per keyword: offers and their mean price, mentions per channel, opinion, and when search interest peaked.
    Published with the lists behind it: products, and blog and news documents with label and summary."""
    target = out or output_path(spark, "market_report", root)
    hits = monitoring.land_search_hits(spark, root, f"{target}/landed")
    monitoring.shop_hits(hits).select("keyword", "title", "price", "mall", "brand", "link").write.mode("overwrite").parquet(f"{target}/products")
    documents = [part.select("response_id", "position", F.lit(kind).alias("kind"), "keyword", "title", F.col(day).alias("day"), "link")
                 for kind, part, day in (("blog", monitoring.blog_hits(hits), "post_date"), ("news", monitoring.news_hits(hits), "pub_day"))]
    annotations = rs.parse_annotation_bodies(read_table(spark, root, "annotation_responses"))
    (monitoring.annotated_hits(documents[0].unionByName(documents[1]), annotations, ["title", "day", "link"])
     .write.mode("overwrite").parquet(f"{target}/documents"))
    report = keyword_report(hits, spark.read.parquet(f"{target}/documents"), read_table(spark, root, "trend_responses"))
    report.write.mode("overwrite").parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/report")


# ---------------------------------------------------------------- rising keywords

USUAL_DAYS = 7


def rises(hits: DataFrame, n: int) -> DataFrame:
    """Per day, the ``n`` keywords whose blog and news documents lie furthest above their daily average of the week before.

    A document is a (kind, link), counted once a day however many responses returned it. Days without
    documents count as zero. Keywords are ordered by whole numbers, so rounding never decides.
    """
    documents = (hits.where(F.col("kind").isin("blog", "news") & (F.col("link") != ""))
                 .select("keyword", monitoring.written_day().alias("day"), "kind", "link").where(F.col("day").isNotNull()).distinct())
    daily = documents.groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("mentions"))
    week = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)  # a row per keyword and day
    before = daily.withColumn("_before", F.coalesce(F.sum("mentions").over(week), F.lit(0)))
    rising = before.withColumn("_rise", USUAL_DAYS * F.col("mentions") - F.col("_before")).where(F.col("_rise") > 0)
    return top_n_per_group(rising, ["day"], [F.col("_rise").desc(), F.col("keyword").asc()], n).select(
        "day", F.col("rank").cast("int"), "keyword", "mentions", (F.col("_before") / USUAL_DAYS).alias("usual"),
        (F.col("_rise") / USUAL_DAYS).alias("rise"))


def rising_keywords(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Daily briefing: the keywords mentioned most above their average of the week before."""
    return rises(rs.search_hits(read_table(spark, root, "search_responses")), n)


# ---------------------------------------------------------------- reputation

def reputation(hits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per keyword, channel and day: hits, how many are positive and negative, and their balance from -100 to 100.

    Forum posts carry no date and count on the day they were fetched. Channel 'all' pools blogs, forums and news.
    """
    day = F.when(F.col("kind") == "cafe", F.to_date("fetched_at")).otherwise(monitoring.written_day())
    dated = hits.withColumn("day", day).where(F.col("day").isNotNull())
    scored = monitoring.lexicon_scores(monitoring.document_text(dated, ("blog", "cafe", "news"), ["day"]), lexicon)
    daily = scored.groupBy("keyword", "kind", "day").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("score") > 0).alias("positive"), F.count_if(F.col("score") < 0).alias("negative"))
    pooled = daily.withColumn("channel", F.explode(F.array("kind", F.lit("all")))).groupBy("keyword", "channel", "day").agg(
        *[F.sum(c).alias(c) for c in ("hits", "positive", "negative")])
    return pooled.withColumn("index", 100.0 * (F.col("positive") - F.col("negative")) / F.col("hits"))


def reputation_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily reputation per keyword and channel, to see how opinion moves after a campaign."""
    lexicon = read_table(spark, root, "rule_terms").where(F.col("rule_set") == "lexicon")
    return reputation(rs.search_hits(read_table(spark, root, "search_responses")), lexicon)


# ---------------------------------------------------------------- price history

LISTING_FIELDS = (("productId", "product_id"), ("lprice", "lprice"))
PRICE_SCHEMA = "product_id string, fetched_at timestamp, price long, response_id long, position int, bucket int, run string"
HISTORY_SCHEMA = "product_id string, period int, price long, valid_from timestamp, valid_to timestamp, observations long, bucket int"
BUCKETS = 64  # the history is kept in so many parts


def listed_prices(responses: DataFrame) -> DataFrame:
    """Every price above zero at which a shop response lists a known product."""
    items = rs.search_hits(responses.where(F.col("kind") == "shop"), LISTING_FIELDS)
    return items.select("product_id", "fetched_at", tx.parse_price("lprice").alias("price"), "response_id", "position").where(
        (F.col("product_id") != "") & (F.col("price") > 0))


def one_price_per_fetch(prices: DataFrame) -> DataFrame:
    """Of a product's prices at one instant, that of the last response, there the one listed first."""
    first = F.max_by(F.struct("price", "response_id", "position"), F.struct("response_id", -F.col("position")))
    return prices.groupBy("product_id", "fetched_at").agg(first.alias("_first")).select("product_id", "fetched_at", "_first.*")


def _same_price_runs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``keys`` that follow each other in time at the same price become one, numbered by ``period``."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    changed = F.when(F.col("price") == F.lag("price").over(in_time), 0).otherwise(1)
    periods = rows.withColumn("_changed", changed).withColumn("period", F.sum("_changed").over(in_time).cast("int"))
    return periods.groupBy(*keys, "period").agg(
        F.any_value("price").alias("price"), F.min("valid_from").alias("valid_from"), F.sum("observations").alias("observations"))


def price_periods(prices: DataFrame) -> DataFrame:
    """One row per period in which a product's price stayed the same.

    Equal prices are joined up within each day first, so a product that is fetched very often is spread over its days.
    """
    seen = one_price_per_fetch(prices).select("product_id", F.to_date("fetched_at").alias("_day"), "price",
                                              F.col("fetched_at").alias("valid_from"), F.lit(1).cast("long").alias("observations"))
    periods = _same_price_runs(_same_price_runs(seen, ["product_id", "_day"]), ["product_id"])
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("period"))
    return periods.select("product_id", "period", "price", "valid_from", following.alias("valid_to"), "observations")


def update_price_history(responses: DataFrame, target: str) -> DataFrame:
    """Bring the price history at ``target`` up to date with ``responses`` and return it.

    Only responses that it doesn't know yet are parsed; their prices are kept in files of their own. The
    history lies in hash buckets of products, of which those with new prices are worked out again from the
    prices kept, so a response that comes late finds its place. After a run that broke off, the next one
    does the same work again.
    """
    spark = responses.sparkSession
    found = rs.new_responses(responses, target)
    if found:
        run, fresh = found
        bucket = F.pmod(F.xxhash64("product_id"), F.lit(BUCKETS)).cast("int")
        (one_price_per_fetch(listed_prices(fresh)).withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/prices/run={run}"))
        series, number = run.split("-")
        prices = rs.stored_table(spark, f"{target}/prices", PRICE_SCHEMA).where(F.col("run").between(f"{series}-", run))
        touched = [row["bucket"] for row in prices.where(F.col("run") == run).select("bucket").distinct().collect()]  # at most BUCKETS
        periods = price_periods(prices.where(F.col("bucket").isin(touched))).withColumn("bucket", bucket)
        # The first run of a series replaces the whole table, later ones the buckets that they write.
        (periods.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
         .option("partitionOverwriteMode", "static" if int(number) == 1 else "dynamic").parquet(f"{target}/history"))
        rs.note_landed(fresh, target, run)
    return rs.stored_table(spark, f"{target}/history", HISTORY_SCHEMA).drop("bucket")


def listing_price_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Price history of every watched shop product, kept as a table that each run brings up to date."""
    return update_price_history(read_table(spark, root, "watch_responses"), out or output_path(spark, "listing_price_history", root))
