"""Landing of API responses stored as JSON text: validate, quarantine, flatten.

Each response row carries its JSON body as a string. Bodies are parsed once
against a declared schema with ``from_json`` (JVM side, no inference); rows
that cannot be used are routed to a quarantine with a reason instead of
failing the job, and array members are flattened with ``posexplode`` so
their 1-based position survives as an explicit column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCH_KINDS = ("shop", "blog", "cafe", "news")

# Item fields of search results, as (JSON name, column name).
SEARCH_ITEM_FIELDS = (
    ("title", "title"), ("description", "description"), ("link", "link"),
    ("originallink", "originallink"), ("image", "image"), ("lprice", "lprice"),
    ("mallName", "mall_name"), ("brand", "brand"), ("maker", "maker"), ("postdate", "postdate"),
    ("bloggername", "bloggername"), ("bloggerlink", "bloggerlink"), ("cafename", "cafename"),
    ("cafeurl", "cafeurl"), ("pubDate", "pub_date"),
)


def _item_schema(fields: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name, _ in fields])


SEARCH_ITEM_SCHEMA = _item_schema(SEARCH_ITEM_FIELDS)

# Items stay JSON text at first, so that one odd item cannot spoil the others.
SEARCH_BODY_SCHEMA = T.StructType([T.StructField("items", T.ArrayType(T.StringType()))])

HIT_COLUMNS = ("response_id", "position", "kind", "keyword", "fetched_at",
               *[alias for _, alias in SEARCH_ITEM_FIELDS])


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else.

    The parser stops after the first value it reads. Followed by another member, the
    text only parses when nothing stands behind its closing brace.
    """
    alone = F.json_object_keys(F.concat(F.lit('{"text":'), text, F.lit(',"end":0}'))) == F.array(F.lit("text"), F.lit("end"))
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def _parse_whole(body: Column, schema: T.StructType) -> Column:
    """``body`` parsed by ``schema``, NULL when text follows the object.

    The body is parsed as the first of two array elements; the second is only
    reached when the body ends where its object does.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.IntegerType())]))
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',{"_end":1}]')), marked)
    whole = F.filter(F.array(both), lambda pair: (F.size(pair) == 2) & (F.get(pair, F.lit(1))["_end"] == 1))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def _search_items(body: Column) -> Column:
    """The items of a search body as JSON texts, NULL when it has no items array."""
    return _parse_whole(body, SEARCH_BODY_SCHEMA)["items"]


def _search_usable() -> Column:
    """The checks that need no parsing: the request succeeded and the kind is known."""
    return F.col("error").isNull() & F.col("kind").isin(*SEARCH_KINDS)


def search_with_reason(responses: DataFrame) -> DataFrame:
    """Every response with ``reason`` NULL when it is usable, else why it is not.

    A parsed ``items`` array implies the body was a JSON object, so the object
    check (a second parse) runs only for bodies without usable items.
    """
    items = _search_items(F.col("body"))
    reason = (F.when(F.col("error").isNotNull(), F.lit("request failed"))
               .when(F.col("kind").isNull() | ~F.col("kind").isin(*SEARCH_KINDS), F.lit("unsupported kind"))
               .when(items.isNotNull(), F.lit(None).cast("string"))
               .when(F.col("body").isNull() | ~is_json_object(F.col("body")), F.lit("body is not a JSON object"))
               .otherwise(F.lit("items missing or not an array")))
    return responses.withColumn("reason", reason)


def good_search_responses(responses: DataFrame) -> DataFrame:
    """The usable responses (including those with an empty item list), body parsed once."""
    return responses.where(_search_usable() & _search_items(F.col("body")).isNotNull())


def search_rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot be landed, with the reason."""
    return (search_with_reason(responses).where(F.col("reason").isNotNull())
            .select("response_id", "fetched_at", "kind", "keyword", "error", "body", "reason"))


def search_hits(responses: DataFrame, fields: Sequence[tuple[str, str]] = SEARCH_ITEM_FIELDS) -> DataFrame:
    """One row per item of every good shop, blog, cafe or news response.

    ``position`` is the item's 1-based place (the API's rank); the item's string
    ``fields``, pairs of JSON name and column name, are copied as they are. An item that is not an object keeps its
    place, with NULL fields. Each body is parsed once, inside the explode: a body
    without an items array explodes to no rows.
    """
    items = responses.where(_search_usable()).select(
        "response_id", "kind", "keyword", "fetched_at",
        F.posexplode(F.transform(_search_items(F.col("body")), lambda item: F.from_json(item, _item_schema(fields))))
        .alias("_pos", "_item"))
    return items.select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("position"), "kind", "keyword", "fetched_at",
        *[F.col("_item")[name].alias(alias) for name, alias in fields])


def landing_rows(responses: DataFrame) -> DataFrame:
    """Hits and unusable responses in one table, so that each body is parsed once for both.

    ``reason`` is NULL for hits; an unusable response is one row with its ``error``, ``body`` and reason.
    """
    read = responses.withColumn("_items", F.when(_search_usable(), _search_items(F.col("body"))))
    reason = (F.when(F.col("_items").isNotNull(), F.lit(None).cast("string"))
               .when(F.col("error").isNotNull(), F.lit("request failed"))
               .when(F.col("kind").isNull() | ~F.col("kind").isin(*SEARCH_KINDS), F.lit("unsupported kind"))
               .when(F.col("body").isNull() | ~is_json_object(F.col("body")), F.lit("body is not a JSON object"))
               .otherwise(F.lit("items missing or not an array")))
    rows = read.select(
        "response_id", "kind", "keyword", "fetched_at", reason.alias("reason"),
        *[F.when(F.col("_items").isNull(), F.col(name)).alias(name) for name in ("error", "body")],
        F.posexplode_outer(F.transform("_items", lambda item: F.from_json(item, SEARCH_ITEM_SCHEMA))).alias("_pos", "_item"))
    return rows.where(F.col("_pos").isNotNull() | F.col("reason").isNotNull()).select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("position"), "kind", "keyword", "fetched_at",
        *[F.col("_item")[name].alias(alias) for name, alias in SEARCH_ITEM_FIELDS], "error", "body", "reason")


LANDED_SCHEMA = ("response_id long, position int, keyword string, fetched_at timestamp, "
                 + ", ".join(f"{alias} string" for _, alias in SEARCH_ITEM_FIELDS)
                 + ", error string, body string, reason string, run string, usable boolean, kind string, fetch_date date")


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty when there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def landed_responses(spark: SparkSession, target: str) -> DataFrame:
    """Responses landed so far under ``target``, with the ``run`` that did it.

    A run writes this list last, so one that broke off has landed nothing. Runs are named
    by series and number; a new series replaces all that were before it.
    """
    done = stored_table(spark, f"{target}/landed", "response_id long, fetched_at timestamp, run string")
    newest = done.agg(F.max("run")).first()[0]
    return done.where(F.col("run").startswith((newest or "").split("-")[0] + "-"))


def new_responses(responses: DataFrame, target: str) -> tuple[str, DataFrame] | None:
    """The next run's name and the responses that ``target`` doesn't hold yet, None when there are none.

    Should ``responses`` lack some that were landed, it is another table, and all of it is new. What the run
    makes of them counts once ``note_landed`` has listed them.
    """
    keys = ["response_id", "fetched_at"]
    landed = landed_responses(responses.sparkSession, target)
    newest = landed.agg(F.max("run")).first()[0]
    series, number = (int(part) for part in (newest or "0-0").split("-"))
    fresh = responses.join(landed.select(*keys), keys, "left_anti")
    if not landed.join(responses.select(*keys), keys, "left_anti").isEmpty():
        series, number, fresh = series + 1, 0, responses
    elif newest and fresh.select(*keys).isEmpty():
        return None
    return f"{series:06d}-{number + 1:06d}", fresh


def note_landed(responses: DataFrame, target: str, run: str) -> None:
    """List ``responses`` as landed by ``run``."""
    responses.select("response_id", "fetched_at").write.mode("overwrite").parquet(f"{target}/landed/run={run}")


def land_new_responses(responses: DataFrame, target: str) -> None:
    """Parse and land the responses that ``target`` doesn't hold yet, in folders of their kind and fetch date.

    Earlier files stay as they are.
    """
    found = new_responses(responses, target)
    if found is None:
        return
    run, fresh = found
    # Rebalance on the partition columns: each (kind, day) is written by few tasks
    # (few files), while adaptive execution splits a partition that is too large.
    (landing_rows(fresh).withColumn("usable", F.col("reason").isNull()).withColumn("fetch_date", F.to_date("fetched_at"))
     .hint("rebalance", "usable", "kind", "fetch_date")
     .write.mode("overwrite").option("maxRecordsPerFile", 1_000_000)
     .partitionBy("usable", "kind", "fetch_date").parquet(f"{target}/responses/run={run}"))
    note_landed(fresh, target, run)


def _landed(spark: SparkSession, target: str) -> DataFrame:
    runs = [row["run"] for row in landed_responses(spark, target).select("run").distinct().collect()]  # one row per run
    return stored_table(spark, f"{target}/responses", LANDED_SCHEMA).where(F.col("run").isin(runs))


def read_landed_hits(spark: SparkSession, target: str, kinds=None, since=None, until=None) -> DataFrame:
    """Read the hits that the landing job published under ``target``.

    Filters on ``kinds`` and the fetch-date range are partition filters, so only
    the matching folders are listed and scanned.
    """
    hits = _landed(spark, target).where("usable")
    if kinds:
        hits = hits.where(F.col("kind").isin(*kinds))
    if since:
        hits = hits.where(F.col("fetch_date") >= F.lit(since).cast("date"))
    if until:
        hits = hits.where(F.col("fetch_date") <= F.lit(until).cast("date"))
    return hits.select(*[F.col(c) for c in HIT_COLUMNS])


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Read the responses that the landing job could not use, with the reason."""
    return _landed(spark, target).where("NOT usable").select("response_id", "fetched_at", "kind", "keyword", "error", "body", "reason")


# ---------------------------------------------------------------- registry pages

REGISTRY_FIELDS = (
    ("PRDLST_REPORT_NO", "report_no"), ("LCNS_NO", "license_no"), ("PRMS_DT", "approved"),
    ("LAST_UPDT_DTM", "updated"), ("CRET_DTM", "created"), ("PRDLST_NM", "name"),
    ("BSSH_NM", "maker"), ("PRDT_SHAP_CD_NM", "form"), ("PRIMARY_FNCLTY", "function_text"),
    ("RAWMTRL_NM", "materials"), ("POG_DAYCNT", "shelf_life"), ("SHAP", "shape"),
    ("DISPOS", "appearance"), ("STDR_STND", "standard"), ("IFTKN_ATNT_MATR_CN", "cautions"),
    ("CSTDY_MTHD", "storage"), ("NTK_MTHD", "directions"),
)
REGISTRY_OK_CODE = "INFO-000"


REGISTRY_ROW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in REGISTRY_FIELDS])


def _registry_schema(service: str) -> T.StructType:
    return T.StructType([T.StructField(service, T.StructType([
        T.StructField("total_count", T.StringType()),
        T.StructField("row", T.ArrayType(T.StringType())),
        T.StructField("RESULT", T.StructType([T.StructField("CODE", T.StringType()),
                                              T.StructField("MSG", T.StringType())])),
    ]))])


def classify_registry_pages(responses: DataFrame, service: str = "C003") -> DataFrame:
    """Status of every landed registry page: ok, error or malformed.

    Malformed: the body is not a JSON object or lacks the service member.
    Otherwise ok exactly when the result code is the success code.
    """
    named = F.array_contains(F.json_object_keys(F.col("body")), service)
    parsed = _parse_whole(F.col("body"), _registry_schema(service))[service]
    malformed = ~is_json_object(F.col("body")) | ~F.coalesce(named, F.lit(False))
    code = F.when(~malformed, parsed["RESULT"]["CODE"])
    status = (F.when(malformed, F.lit("malformed"))
               .when(code == REGISTRY_OK_CODE, F.lit("ok")).otherwise(F.lit("error")))
    return responses.select(
        "response_id", "fetched_at", "start_row", "body",
        status.alias("status"), code.alias("code"),
        F.when(~malformed, parsed["RESULT"]["MSG"]).alias("message"),
        F.when(status == "ok", F.coalesce(F.array_size(parsed["row"]), F.lit(0))).cast("int").alias("rows"),
        # The success code can only come from a parsed object holding the service member,
        # so the filings need no second parse for the object check.
        F.when(parsed["RESULT"]["CODE"] == REGISTRY_OK_CODE,
               F.transform(parsed["row"], lambda row: F.from_json(row, REGISTRY_ROW_SCHEMA))).alias("_rows"))


def registry_filings(pages: DataFrame) -> DataFrame:
    """Flatten the filings of pages with status ok into string rows with English names."""
    # Pages that are not ok carry NULL filings; the outer explode with a position
    # check drops them without a filter that would parse the body again.
    rows = (pages.select("response_id", "start_row", F.posexplode_outer("_rows").alias("_pos", "_r"))
            .where(F.col("_pos").isNotNull()))
    return rows.select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("position"),
        (F.col("start_row") + F.col("_pos")).alias("row_no"),
        *[F.col("_r")[name].alias(alias) for name, alias in REGISTRY_FIELDS])


# ---------------------------------------------------------------- trend responses

# Results and their data points stay JSON text at first, so that an odd one costs no other.
TREND_BODY_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])
TREND_SERIES_SCHEMA = "title string, data array<string>"
TREND_POINT_SCHEMA = "period string, ratio string"


def _trend_results(body: Column) -> Column:
    """The results of a trend body as JSON texts, NULL when it has no results array."""
    return _parse_whole(body, TREND_BODY_SCHEMA)["results"]


def trend_rejects(responses: DataFrame) -> DataFrame:
    """Trend responses that cannot be used, with the reason.

    A parsed ``results`` array implies a JSON object, so the object check (a
    second parse) runs only for bodies without usable results.
    """
    reason = (F.when(_trend_results(F.col("body")).isNotNull(), F.lit(None).cast("string"))
               .when(F.col("body").isNull() | ~is_json_object(F.col("body")), F.lit("body is not a JSON object"))
               .otherwise(F.lit("results missing or not an array")))
    return (responses.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "fetched_at", "kind", "body", "reason"))


def trend_points(responses: DataFrame) -> DataFrame:
    """One row per data point of every series; an empty series adds nothing.

    Each body is parsed once, inside the explode: a body without a results
    array explodes to no rows. A result that is not an object keeps its place and has
    no points; a point that is not one is a row without period and ratio. Ratios
    written as text are read as numbers.
    """
    series = responses.select("response_id", "kind", "category", "time_unit", F.posexplode(F.transform(
        _trend_results(F.col("body")), lambda result: F.from_json(result, TREND_SERIES_SCHEMA))).alias("_s", "_r"))
    points = series.select("response_id", "kind", "category", "time_unit",
                           (F.col("_s") + 1).cast("int").alias("series"),
                           F.col("_r")["title"].alias("title"),
                           F.explode(F.transform(F.col("_r")["data"], lambda point: F.from_json(point, TREND_POINT_SCHEMA)))
                           .alias("_d"))
    return points.select("response_id", "kind", "category", "time_unit", "series", "title",
                         F.try_to_date(F.col("_d")["period"], "yyyy-MM-dd").alias("period"),
                         F.col("_d")["ratio"].try_cast("double").alias("ratio"))


# ---------------------------------------------------------------- model annotations

# Members and array elements stay JSON text at first, so that an odd one costs no other.
ANNOTATION_BODY_SCHEMA = "sentiment_ratio string, keywords array<string>, document_analyses array<string>"
RATIO_SCHEMA = "positive string, negative string, neutral string"
KEYWORD_SCHEMA = "word string, weight string"
LABEL_SCHEMA = "id string, sentiment string, summary string"

# A Markdown code fence around the JSON: an opening line starting with three
# backticks and a closing line of three backticks.
FENCE_PATTERN = r"(?s)^```[^\n]*\n(.*)\n```[ \t\r]*\n?$"


def unfenced(body: Column) -> Column:
    """The body without a surrounding Markdown code fence."""
    return F.when(body.rlike(FENCE_PATTERN), F.regexp_extract(body, FENCE_PATTERN, 1)).otherwise(body)


def parse_annotation_bodies(responses: DataFrame) -> DataFrame:
    """Parse model responses; ``readable`` tells whether the body is a JSON object."""
    text = unfenced(F.col("body"))
    return responses.select(
        "response_id", "search_response_id", "created_at", "body",
        is_json_object(text).alias("readable"),
        F.from_json(text, ANNOTATION_BODY_SCHEMA).alias("_a"))


def annotation_batches(parsed: DataFrame) -> DataFrame:
    """Batch-level ratios and counts of readable responses.

    No ratio object reads as 0/0/100; a missing member reads as 0.
    """
    ratio = F.from_json(F.col("_a")["sentiment_ratio"], RATIO_SCHEMA)
    has = F.col("_a")["sentiment_ratio"].startswith("{")
    member = lambda name, absent: F.when(has, F.coalesce(ratio[name].try_cast("double"), F.lit(0.0))).otherwise(F.lit(absent))
    return parsed.where("readable").select(
        "response_id", "search_response_id", "created_at",
        member("positive", 0.0).alias("positive"), member("negative", 0.0).alias("negative"), member("neutral", 100.0).alias("neutral"),
        F.coalesce(F.array_size(F.col("_a")["keywords"]), F.lit(0)).cast("int").alias("keywords"),
        F.coalesce(F.array_size(F.col("_a")["document_analyses"]), F.lit(0)).cast("int").alias("documents"))


def annotation_keywords(parsed: DataFrame) -> DataFrame:
    """(response_id, word, weight) of readable responses; a keyword given as a plain word has no weight."""
    keywords = F.transform(F.col("_a")["keywords"], lambda text: F.struct(text.alias("text"), F.from_json(text, KEYWORD_SCHEMA).alias("parsed")))
    plain = ~F.col("_k.text").rlike(r"^[{\[]")
    return (parsed.where("readable").select("response_id", F.explode(keywords).alias("_k"))
            .select("response_id", F.when(plain, F.col("_k.text")).otherwise(F.col("_k.parsed.word")).alias("word"),
                    F.col("_k.parsed.weight").try_cast("double").alias("weight")))


def annotation_labels(parsed: DataFrame) -> DataFrame:
    """(response_id, search_response_id, created_at, place, id, sentiment, summary) per labelled document.

    ``place`` is the entry's 1-based position in the array, so a later entry
    for the same id can win.
    """
    return (parsed.where("readable")
            .select("response_id", "search_response_id", "created_at",
                    F.posexplode(F.transform(F.col("_a")["document_analyses"], lambda text: F.from_json(text, LABEL_SCHEMA)))
                    .alias("_p", "_d"))
            .select("response_id", "search_response_id", "created_at",
                    (F.col("_p") + 1).cast("int").alias("place"),
                    F.col("_d")["id"].try_cast("long").alias("id"), F.col("_d")["sentiment"].alias("sentiment"),
                    F.col("_d")["summary"].alias("summary")))


def annotation_rejects(parsed: DataFrame) -> DataFrame:
    return (parsed.where(~F.col("readable"))
            .select("response_id", "search_response_id", "created_at", "body",
                    F.lit("body is not a JSON object").alias("reason")))
