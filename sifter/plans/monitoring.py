"""Search and media monitoring: landed search, trend and model-annotation responses.

Raw responses are landed into one hit row per result item, normalised per
kind (shop, blog, cafe, news), then rolled up per keyword: prices, sources,
daily mentions, sentiment and word weights. Hot keywords are expected, so
every roll-up is a partial aggregate and every per-keyword top-n lets Spark
limit rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions import text as tx
from sifter.operators.relational import (group_fingerprints, latest_per_key, top_n,
                                         top_n_per_group, with_share)
from sifter.operators.stats import box_stats
from sifter.operators.textstats import token_counts
from sifter.session import output_path
from sifter.sources import responses as rs
from sifter.sources.tables import read_table

LABELS = ("positive", "negative", "neutral")


# ---------------------------------------------------------------- landing

def _hits(spark: SparkSession, root: str) -> DataFrame:
    return rs.search_hits(read_table(spark, root, "search_responses"))


def land_search_hits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate, quarantine and flatten the search responses that have come since the last run;
    publish hits by kind and fetch date, and return all that are landed."""
    target = out or output_path(spark, "land_search_hits", root)
    rs.land_new_responses(read_table(spark, root, "search_responses"), target)
    return rs.read_landed_hits(spark, target)


def document_index(hits: DataFrame) -> DataFrame:
    """One row per document, a (kind, link) that any response or keyword found; hits without a link name none.

    Hits are first reduced per response, so a document that very many responses list is no burden to one task.
    """
    newest = F.max_by(F.struct("title"), F.struct("fetched_at", "response_id", -F.col("position")))
    own = hits.where(F.col("link") != "").groupBy("kind", "link", "response_id", "keyword").agg(
        F.count(F.lit(1)).alias("hits"), F.min("position").alias("position"), F.max("fetched_at").alias("fetched_at"), newest.alias("_t"))
    return own.groupBy("kind", "link").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("responses"), F.sort_array(F.collect_set("keyword")).alias("keywords"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.min("position").alias("best_position"),
        F.max_by("_t", F.struct("fetched_at", "response_id"))["title"].alias("title"))


def search_document_index(spark: SparkSession, root: str) -> DataFrame:
    """Every shop item, post and article once, with what found it and when, so that each can be counted once."""
    return document_index(_hits(spark, root))


def shop_hits(hits: DataFrame) -> DataFrame:
    """Shopping hits: tag-free title, integer price, defaulted mall, brand and maker."""
    return hits.where(F.col("kind") == "shop").select(
        "response_id", "position", "keyword",
        tx.strip_tags("title").alias("title"),
        tx.parse_price("lprice").alias("price"),
        F.coalesce("mall_name", F.lit("unknown")).alias("mall"),
        F.coalesce("brand", F.lit("unknown")).alias("brand"),
        F.coalesce("maker", F.lit("unknown")).alias("maker"),
        "link", "image")


def blog_hits(hits: DataFrame) -> DataFrame:
    """Blog hits: tag-free text, parsed post date, defaulted author."""
    return hits.where(F.col("kind") == "blog").select(
        "response_id", "position", "keyword",
        tx.strip_tags("title").alias("title"), tx.strip_tags("description").alias("description"),
        tx.parse_compact_date("postdate", allow_iso=True).alias("post_date"),
        F.coalesce("bloggername", F.lit("unknown")).alias("author"),
        "link", F.col("bloggerlink").alias("author_link"))


def cafe_hits(hits: DataFrame) -> DataFrame:
    """Forum hits: tag-free text and a defaulted community name."""
    return hits.where(F.col("kind") == "cafe").select(
        "response_id", "position", "keyword",
        tx.strip_tags("title").alias("title"), tx.strip_tags("description").alias("description"),
        F.coalesce("cafename", F.lit("unknown")).alias("community"),
        "link", F.col("cafeurl").alias("community_link"))


def news_hits(hits: DataFrame) -> DataFrame:
    """News hits: tags removed and entities decoded, publication instant and day, domain."""
    return hits.where(F.col("kind") == "news").select(
        "response_id", "position", "keyword",
        tx.decode_entities(tx.strip_tags("title")).alias("title"),
        tx.decode_entities(tx.strip_tags("description")).alias("description"),
        tx.parse_rfc2822_instant("pub_date").alias("published_at"),
        tx.parse_rfc2822_local_day("pub_date").alias("pub_day"),
        tx.url_domain("originallink").alias("domain"),
        "originallink", "link")


def normalize_shop_hits(spark: SparkSession, root: str) -> DataFrame:
    """Shopping hits with tag-free titles, integer prices and defaulted mall, brand and maker."""
    return shop_hits(_hits(spark, root))


def normalize_blog_hits(spark: SparkSession, root: str) -> DataFrame:
    """Blog hits with tags removed, post date parsed and author defaulted."""
    return blog_hits(_hits(spark, root))


def normalize_cafe_hits(spark: SparkSession, root: str) -> DataFrame:
    """Forum (cafe) hits with tags removed and community name defaulted."""
    return cafe_hits(_hits(spark, root))


def normalize_news_hits(spark: SparkSession, root: str) -> DataFrame:
    """News hits with clean text, publication instant and day, and publisher domain."""
    return news_hits(_hits(spark, root))


# ---------------------------------------------------------------- shopping

def shop_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword: shop hits, truncated mean price and top price (zero prices included)."""
    shop = shop_hits(_hits(spark, root))
    return shop.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("hits"), F.avg("price").cast("long").alias("mean_price"),
        F.max("price").alias("max_price"))


def _positive_prices(spark: SparkSession, root: str) -> DataFrame:
    return shop_hits(_hits(spark, root)).where(F.col("price") > 0)


def shop_price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword: exact quartiles, whiskers and outliers of positive prices."""
    stats = box_stats(_positive_prices(spark, root), "price", ["keyword"])
    return stats.select("keyword", F.col("count").alias("n"), "q1", "median", "q3",
                        F.col("lower_whisker").cast("long"), F.col("upper_whisker").cast("long"), "outliers")


def shop_mean_price_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Mean positive shopping price per keyword."""
    return _positive_prices(spark, root).groupBy("keyword").agg(F.avg("price").alias("mean_price"))


def approx_price_quartiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of positive prices per keyword (rank error at most n/accuracy)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (_positive_prices(spark, root).groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("keyword", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def top_mall_share(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` malls with most shop hits and each one's share within them."""
    counts = shop_hits(_hits(spark, root)).groupBy("mall").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n(counts, [F.col("hits").desc(), F.col("mall").asc()], n)
    return with_share(ranked, "hits").select(F.col("rank").cast("int"), "mall", "hits", "share_pct")


def shop_brand_share(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` brands with most shop hits and each one's share within them."""
    counts = shop_hits(_hits(spark, root)).groupBy("brand").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n(counts, [F.col("hits").desc(), F.col("brand").asc()], n)
    return with_share(ranked, "hits").select(F.col("rank").cast("int"), "brand", "hits", "share_pct")


def result_page(spark: SparkSession, root: str, order: str = "price_asc", start: int = 1,
                size: int = 50) -> DataFrame:
    """One page of shop hits per keyword, as the search page shows it.

    ``order``: 'price_asc', 'price_desc', 'rank' (landed order) or 'date'
    (newest fetch first). Ties fall back to response and position.
    """
    shop = shop_hits(_hits(spark, root))
    if order == "date":
        shop = shop.join(read_table(spark, root, "search_responses").select("response_id", "fetched_at"),
                         "response_id")
    orders = {
        "price_asc": [F.col("price").asc()],
        "price_desc": [F.col("price").desc()],
        "rank": [],
        "date": [F.col("fetched_at").desc()],
    }[order]
    ranked = top_n_per_group(shop, ["keyword"], [*orders, F.col("response_id").asc(), F.col("position").asc()],
                             start + size - 1, "page_rank")
    return ranked.where(F.col("page_rank") >= start).select(
        "keyword", F.col("page_rank").cast("int"), "response_id", "position", "title", "price", "mall")


# ---------------------------------------------------------------- sources and mentions

def written_day() -> Column:
    """The day on which a blog post or news article was written; NULL for other hits and unreadable dates."""
    return (F.when(F.col("kind") == "blog", tx.parse_compact_date("postdate", allow_iso=True))
             .when(F.col("kind") == "news", tx.parse_rfc2822_local_day("pub_date")))


def source_hits(hits: DataFrame) -> DataFrame:
    """(kind, keyword, response_id, position, source, day, fetched_at) for blog, cafe and news hits, in one scan."""
    kind = F.col("kind")
    source = (F.when(kind == "blog", F.coalesce("bloggername", F.lit("unknown")))
               .when(kind == "cafe", F.coalesce("cafename", F.lit("unknown")))
               .otherwise(tx.url_domain("originallink")))
    return hits.where(kind.isin("blog", "cafe", "news")).select(
        "kind", "keyword", "response_id", "position", source.alias("source"), written_day().alias("day"), "fetched_at")


def source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per kind and keyword: hits and exact distinct sources."""
    return source_hits(_hits(spark, root)).groupBy("kind", "keyword").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("source").alias("sources"))


SKETCH_SIZE = 14  # log2 of a sketch's registers: estimates are off by 0.7 % or so


def daily_source_sketches(hits: DataFrame) -> DataFrame:
    """Per kind, keyword and fetch day: hits, and a sketch of their distinct sources that can be merged with others."""
    return source_hits(hits).groupBy("kind", "keyword", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("hits"), F.hll_sketch_agg("source", SKETCH_SIZE).alias("sources"))


def merged_sources(sketches: DataFrame) -> DataFrame:
    """Hits and estimated distinct sources per kind and keyword over all days of ``sketches``; no hit is read again."""
    return sketches.groupBy("kind", "keyword").agg(
        F.sum("hits").alias("hits"), F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("approx_sources"))


def approx_distinct_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per kind and keyword: hits and an estimate of distinct sources, merged from published daily sketches."""
    target = out or output_path(spark, "approx_distinct_sources", root)
    daily_source_sketches(_hits(spark, root)).write.mode("overwrite").parquet(target)
    return merged_sources(spark.read.parquet(target))


def daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Blog posts and news articles per keyword and day."""
    src = source_hits(_hits(spark, root)).where(F.col("kind").isin("blog", "news") & F.col("day").isNotNull())
    return src.groupBy("kind", "keyword", "day").agg(F.count(F.lit(1)).alias("mentions"))


def top_sources(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent authors, communities and publisher domains per kind."""
    counts = (source_hits(_hits(spark, root)).where(F.col("source").isNotNull())
              .groupBy("kind", "source").agg(F.count(F.lit(1)).alias("hits")))
    ranked = top_n_per_group(counts, ["kind"], [F.col("hits").desc(), F.col("source").asc()], n)
    return ranked.select("kind", F.col("rank").cast("int"), "source", "hits")


DEFAULT_TREND_KEYWORDS = ("vitamin D", "omega-3", "probiotic")


def mention_trend_index(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_TREND_KEYWORDS,
                        start: str = "2024-01-01", end: str = "2024-12-31", unit: str = "week") -> DataFrame:
    """Relative mention index per keyword and period (day, week from Monday, or month),
    scaled so the busiest keyword-period in the result is 100."""
    src = source_hits(_hits(spark, root)).where(
        F.col("kind").isin("blog", "news") & F.col("keyword").isin(list(keywords))
        & F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    period = F.col("day") if unit == "day" else F.to_date(F.date_trunc(unit, F.col("day")))
    counts = src.groupBy("keyword", period.alias("period")).agg(F.count(F.lit(1)).alias("mentions"))
    # The window runs over the aggregated (keyword, period) rows only.
    peak = F.max("mentions").over(Window.partitionBy())
    return counts.select("keyword", "period", "mentions",
                         (F.lit(100.0) * F.col("mentions") / peak).alias("index"))


# ---------------------------------------------------------------- annotations

def _annotations(spark: SparkSession, root: str) -> DataFrame:
    return rs.parse_annotation_bodies(read_table(spark, root, "annotation_responses"))


def parse_annotations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split model responses into batch ratios, keyword weights and document labels;
    unreadable responses go to a quarantine."""
    target = out or output_path(spark, "parse_annotations", root)
    parsed = _annotations(spark, root)
    rs.annotation_keywords(parsed).write.mode("overwrite").parquet(f"{target}/keyword_weights")
    rs.annotation_labels(parsed).select("response_id", "id", "sentiment", "summary").write.mode(
        "overwrite").parquet(f"{target}/document_labels")
    rs.annotation_rejects(parsed).write.mode("overwrite").parquet(f"{target}/quarantine")
    rs.annotation_batches(parsed).write.mode("overwrite").parquet(f"{target}/batches")
    return spark.read.parquet(f"{target}/batches")


def latest_labels(parsed: DataFrame) -> DataFrame:
    """Per search response, the labels of its latest readable annotation (last entry per id)."""
    latest = latest_per_key(parsed.where("readable"), ["search_response_id"],
                            ["created_at", "response_id"], ["response_id"]).withColumnRenamed(
        "response_id", "annotation_id")
    labels = rs.annotation_labels(parsed).withColumnRenamed("response_id", "annotation_id")
    chosen = labels.join(latest, ["search_response_id", "annotation_id"], "inner")
    return latest_per_key(chosen, ["search_response_id", "annotation_id", "id"], ["place"],
                          ["sentiment", "summary"])


def annotated_hits(hits: DataFrame, parsed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Blog and news hits with the latest model label and summary (NULL when unlabelled) and their columns ``carry``."""
    docs = hits.where(F.col("kind").isin("blog", "news")).select("response_id", "position", "kind", "keyword", *carry)
    labels = latest_labels(parsed).select(
        F.col("search_response_id").alias("response_id"), (F.col("id") + 1).alias("_pos"),
        "annotation_id", "sentiment", "summary", F.lit(True).alias("_hit"))
    joined = docs.join(labels, (docs.response_id == labels.response_id) & (docs.position == labels._pos), "left")
    label = (F.when(~F.coalesce(F.col("_hit"), F.lit(False)), F.lit(None).cast("string"))
              .when(F.col("sentiment").isin("positive", "negative"), F.col("sentiment"))
              .otherwise(F.lit("neutral")))
    return joined.select(docs.response_id, docs.position, "kind", "keyword", "annotation_id",
                         label.alias("sentiment"), "summary", *carry)


def attach_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Blog and news hits with the label and summary of their latest readable model annotation."""
    return annotated_hits(_hits(spark, root), _annotations(spark, root))


def label_shares(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """labelled count and positive/negative/neutral percentages per group (0/0/100 when none)."""
    counts = labelled.groupBy(*by).agg(
        F.count("sentiment").alias("labelled"),
        *[F.count_if(F.col("sentiment") == lv).alias(f"_{lv}") for lv in LABELS])
    has = F.col("labelled") > 0
    pct = {lv: F.when(has, F.lit(100.0) * F.col(f"_{lv}") / F.col("labelled")) for lv in LABELS}
    return counts.select(
        *by, "labelled",
        pct["positive"].otherwise(F.lit(0.0)).alias("positive_pct"),
        pct["negative"].otherwise(F.lit(0.0)).alias("negative_pct"),
        pct["neutral"].otherwise(F.lit(100.0)).alias("neutral_pct"))


def sentiment_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative and neutral shares of labelled hits per kind and keyword."""
    return label_shares(attach_annotations(spark, root), ["kind", "keyword"])


def document_text(hits: DataFrame, kinds: Sequence[str] = ("blog", "news"), carry: Sequence[str] = ()) -> DataFrame:
    """Hits of ``kinds`` with their lower-cased 'title description' text and their columns ``carry``.

    Tags are removed for every kind; for news HTML entities are decoded too.
    """
    def clean(column: str) -> Column:
        plain = tx.strip_tags(column)
        return F.coalesce(tx.decode_entities(F.when(F.col("kind") == "news", plain)), plain, F.lit(""))
    return hits.where(F.col("kind").isin(*kinds)).select(
        "response_id", "position", "kind", "keyword", *carry,
        F.lower(F.concat_ws(" ", clean("title"), clean("description"))).alias("text"))


def lexicon_scores(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each document, its text replaced by ``score``: the sum of word polarities over all its tokens.

    Tokens are joined to the lexicon, so the cost hardly depends on how many words it has.
    """
    polarity = (lexicon.select(F.lower("term").alias("_word"), F.col("label").cast("int").alias("_p"))
                .groupBy("_word").agg(F.sum("_p").alias("_p")))
    others = [c for c in docs.columns if c != "text"]
    # The row number keeps repeated documents apart.
    words = docs.withColumn("_doc", F.monotonically_increasing_id()).select(
        "_doc", *others, F.explode_outer(tx.tokens(F.col("text"))).alias("_word"))
    return (words.join(polarity, "_word", "left").groupBy("_doc", *others)
            .agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("int").alias("score")).drop("_doc"))


def score_label() -> Column:
    """A lexicon score as a sentiment: its sign."""
    return F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative").otherwise("neutral")


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Label every blog and news hit with a word lexicon (all rows, no batch cap)."""
    lexicon = read_table(spark, root, "rule_terms").where(F.col("rule_set") == "lexicon")
    scored = lexicon_scores(document_text(_hits(spark, root)), lexicon)
    return scored.select("response_id", "position", "kind", "keyword", "score", score_label().alias("sentiment"))


def keyword_weights(spark: SparkSession, root: str, top: int = 15) -> DataFrame:
    """The ``top`` most frequent words per keyword in blog and news text, stop words removed."""
    stop = read_table(spark, root, "rule_terms").where(F.col("rule_set") == "stopword")
    counts = token_counts(document_text(_hits(spark, root)), "text", ["keyword"], stop)
    ranked = top_n_per_group(counts, ["keyword"], [F.col("weight").desc(), F.col("word").asc()], top)
    return ranked.select("keyword", F.col("rank").cast("int"), "word", "weight")


def stale_annotation_groups(spark: SparkSession, root: str) -> DataFrame:
    """Keyword groups whose newest search response is not the one carrying the latest annotation."""
    responses = read_table(spark, root, "search_responses")
    parsed = rs.good_search_responses(responses.where(F.col("kind").isin("blog", "news")))
    annotated = _annotations(spark, root).where("readable").select(
        F.col("search_response_id").alias("response_id")).distinct().withColumn("_ann", F.lit(True))
    groups = parsed.select("kind", "keyword", "response_id", "fetched_at").join(annotated, "response_id", "left")
    key = F.struct("fetched_at", "response_id")
    agg = groups.groupBy("kind", "keyword").agg(
        F.max(key)["response_id"].alias("latest_response_id"),
        F.max(F.when(F.col("_ann"), key))["response_id"].alias("annotated_response_id"))
    return agg.withColumn("stale", F.col("annotated_response_id").isNull()
                          | (F.col("annotated_response_id") != F.col("latest_response_id")))


def hit_changes_between_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Per search (kind, keyword, sort order and start): did its newest result differ from the one before?

    The two most recent good responses of each search (by fetch time, then id)
    are compared item by item in every field, position included, so a re-ordering
    counts as a change. A search fetched only once reports 'added'. This tells which
    keywords need their annotations refreshed.
    """
    search = ["kind", "keyword", "sort", "start"]
    responses = read_table(spark, root, "search_responses")
    good = rs.good_search_responses(responses).select("response_id", "fetched_at", *search)
    fetches = top_n_per_group(good, search, [F.col("fetched_at").desc(), F.col("response_id").desc()], 2, "_age")
    fields = ["position", *[alias for _, alias in rs.SEARCH_ITEM_FIELDS]]
    prints = group_fingerprints(rs.search_hits(responses), ["response_id"], fields)
    newest, before = F.col("_age") == 1, F.col("_age") == 2
    compared = fetches.join(prints, "response_id", "left").groupBy(*search).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.coalesce(F.max(F.when(newest, F.col("rows"))), F.lit(0)).alias("items_now"),
        F.coalesce(F.max(F.when(before, F.col("rows"))), F.lit(0)).alias("items_before"),
        F.max(F.when(newest, F.col("fingerprint"))).alias("_now"),
        F.max(F.when(before, F.col("fingerprint"))).alias("_before"))
    same = (F.col("items_now") == F.col("items_before")) & F.col("_now").eqNullSafe(F.col("_before"))
    return compared.withColumn("status", F.when(F.col("fetches") == 1, "added").when(same, "unchanged")
                               .otherwise("changed")).drop("_now", "_before")


def keyword_monitoring_overview(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per kind and keyword of blog and news hits: volume, sources, active days, date span
    and label shares. Lands the hits first and works on those; published as a table."""
    target = out or output_path(spark, "keyword_monitoring_overview", root)
    hits = land_search_hits(spark, root, f"{target}/landed").where(F.col("kind").isin("blog", "news"))
    labelled = annotated_hits(hits, _annotations(spark, root)).select("response_id", "position", "sentiment")
    rows = source_hits(hits).join(labelled, ["response_id", "position"], "left")
    volume = rows.groupBy("kind", "keyword").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("source").alias("sources"),
        F.count_distinct("day").alias("active_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))
    overview = volume.join(label_shares(rows, ["kind", "keyword"]), ["kind", "keyword"], "inner")
    overview.write.mode("overwrite").parquet(f"{target}/overview")
    return spark.read.parquet(f"{target}/overview")


# ---------------------------------------------------------------- trend series

def _points(spark: SparkSession, root: str) -> DataFrame:
    return rs.trend_points(read_table(spark, root, "trend_responses"))


def flatten_trend_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten trend responses into (response, series, period) rows; quarantine bad bodies."""
    target = out or output_path(spark, "flatten_trend_series", root)
    responses = read_table(spark, root, "trend_responses")
    rs.trend_rejects(responses).write.mode("overwrite").parquet(f"{target}/quarantine")
    rs.trend_points(responses).write.mode("overwrite").parquet(f"{target}/series")
    return spark.read.parquet(f"{target}/series")


def align_series(points: DataFrame) -> DataFrame:
    """Each response's series on the union of its periods, gaps left NULL."""
    periods = points.select("response_id", "period").distinct()
    series = (points.groupBy("response_id", "series")
              .agg(F.any_value("title").alias("title")))
    # The series list of one response is small (the keywords of one request).
    per_response = series.groupBy("response_id").agg(
        F.collect_list(F.struct("series", "title")).alias("_series"))
    grid = periods.join(per_response, "response_id").select(
        "response_id", "period", F.explode("_series").alias("_s")).select(
        "response_id", F.col("_s")["series"].alias("series"), F.col("_s")["title"].alias("title"), "period")
    values = points.select("response_id", "series", "period", "ratio")
    return grid.join(values, ["response_id", "series", "period"], "left").select(
        "response_id", "series", "title", "period", "ratio")


def align_trend_series(spark: SparkSession, root: str) -> DataFrame:
    """Each trend response's series on the union of its periods, gaps left NULL."""
    return align_series(_points(spark, root))


def series_peaks(points: DataFrame) -> DataFrame:
    """Per series: peak ratio, mean ratio over present points, first period at the peak."""
    return points.groupBy("response_id", "series").agg(
        F.any_value("title").alias("title"),
        F.max("ratio").alias("max_ratio"), F.avg("ratio").alias("mean_ratio"),
        F.min(F.when(F.col("ratio").isNotNull(), F.struct((-F.col("ratio")).alias("r"), F.col("period").alias("p"))))["p"]
        .alias("peak_period"))


def trend_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per series of every trend response: peak ratio, mean ratio over present points, first period at the peak."""
    return series_peaks(_points(spark, root))


def split_keyword_params(spark: SparkSession, root: str) -> DataFrame:
    """Each typed keyword list as a clean ordered list and its canonical text."""
    df = read_table(spark, root, "trend_responses")
    kws = tx.split_keywords("keywords_param")
    return df.select("response_id", kws.alias("keywords"),
                     F.coalesce(F.array_join(kws, ", "), F.lit("")).alias("joined"))


# ---------------------------------------------------------------- batch annotation

ANNOTATION_BATCH = 30
LABELS_SCHEMA = "response_id long, batch int, position int, sentiment string, summary string"


def lexicon_annotator(lexicon: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Offline annotator: a document's label is the sign of its lexicon score."""
    def annotate(docs: DataFrame) -> DataFrame:
        scored = lexicon_scores(docs, lexicon)
        return scored.select("response_id", "batch", "position", score_label().alias("sentiment"),
                             F.concat(F.lit("lexicon score "), F.col("score").cast("string")).alias("summary"))
    return annotate


def pandas_batch_annotator(label_batch: Callable) -> Callable[[DataFrame], DataFrame]:
    """Wrap a function that labels one batch of documents, such as a call to a hosted model.

    ``label_batch`` receives a pandas frame (response_id, batch, position, text) of
    at most one batch and returns the same rows with ``sentiment`` and ``summary``.
    Spark runs it once per (response, batch) group, so no group exceeds the batch size.
    """
    def annotate(docs: DataFrame) -> DataFrame:
        return (docs.select("response_id", "batch", "position", "text")
                .groupBy("response_id", "batch").applyInPandas(
                    lambda pdf: label_batch(pdf)[["response_id", "batch", "position", "sentiment", "summary"]],
                    LABELS_SCHEMA))
    return annotate


def annotation_requests(hits: DataFrame, batch_size: int = ANNOTATION_BATCH) -> DataFrame:
    """Blog and news documents numbered into batches of ``batch_size`` per search response."""
    return document_text(hits).withColumn("batch", F.floor((F.col("position") - 1) / batch_size).cast("int"))


def annotation_envelopes(docs: DataFrame, labels: DataFrame, stopwords: DataFrame,
                         keyword_top: int = 15) -> DataFrame:
    """One landed response per batch: label ratios, heaviest words and per-document labels,
    as JSON text in the same shape a model returns."""
    keys = ["response_id", "batch"]
    shares = labels.groupBy(*keys).agg(
        *[F.round(F.lit(100.0) * F.count_if(F.col("sentiment") == lv) / F.count(F.lit(1)), 1).alias(lv)
          for lv in LABELS])
    entries = labels.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        (F.col("position") - 1).cast("long").alias("id"), "sentiment", "summary"))).alias("document_analyses"))
    words = token_counts(docs, "text", keys, stopwords)
    top_words = top_n_per_group(words, keys, [F.col("weight").desc(), F.col("word").asc()], keyword_top)
    keywords = top_words.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        "rank", "word", F.col("weight").cast("double").alias("weight")))).alias("_k")).select(
        *keys, F.transform("_k", lambda k: F.struct(k["word"].alias("word"), k["weight"].alias("weight"))).alias("keywords"))
    body = F.to_json(F.struct(F.struct(*LABELS).alias("sentiment_ratio"),
                              F.coalesce("keywords", F.array()).alias("keywords"), "document_analyses"))
    return (shares.join(entries, keys).join(keywords, keys, "left")
            .select(F.xxhash64("response_id", "batch").alias("response_id"), F.current_timestamp().alias("created_at"),
                    F.col("response_id").alias("search_response_id"), body.alias("body")))


def model_sentiment_annotation(spark: SparkSession, root: str, annotator: Callable | None = None,
                               batch_size: int = ANNOTATION_BATCH, out: str | None = None) -> DataFrame:
    """Label every blog and news document in batches of ``batch_size`` per search response
    and land the answers as annotation responses.

    ``annotator`` maps documents (response_id, batch, position, text) to labels;
    by default it is the offline lexicon annotator. Answers are written before
    they are read back, so a retried task never changes what was landed.
    """
    rules = read_table(spark, root, "rule_terms")
    docs = annotation_requests(_hits(spark, root), batch_size)
    annotate = annotator or lexicon_annotator(rules.where(F.col("rule_set") == "lexicon"))
    target = out or output_path(spark, "model_sentiment_annotation", root)
    labels = annotate(docs)
    labels.write.mode("overwrite").parquet(f"{target}/labels")
    landed = annotation_envelopes(docs, spark.read.parquet(f"{target}/labels"),
                                  rules.where(F.col("rule_set") == "stopword"))
    landed.write.mode("overwrite").parquet(f"{target}/responses")
    return spark.read.parquet(f"{target}/responses")
