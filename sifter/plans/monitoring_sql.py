"""Reference SQL (DuckDB dialect) for the media-monitoring jobs, used to cross-check them."""

_ITEM_FIELDS = (
    ("title", "title"), ("description", "description"), ("link", "link"),
    ("originallink", "originallink"), ("image", "image"), ("lprice", "lprice"),
    ("mallName", "mall_name"), ("brand", "brand"), ("maker", "maker"), ("postdate", "postdate"),
    ("bloggername", "bloggername"), ("bloggerlink", "bloggerlink"), ("cafename", "cafename"),
    ("cafeurl", "cafeurl"), ("pubDate", "pub_date"),
)

# One row per item of every good search response.
HITS_CTE = """
good AS (
  SELECT response_id, kind, keyword, fetched_at, sort, start, json_extract(body, '$.items') AS items
  FROM search_responses
  WHERE error IS NULL AND kind IN ('shop', 'blog', 'cafe', 'news')
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.items') END) = 'ARRAY'
),
hits AS (
  SELECT response_id, CAST(i + 1 AS INTEGER) AS position, kind, keyword, fetched_at,
         """ + ",\n         ".join(
    f"json_extract_string(json_extract(items, '$[' || i || ']'), '$.{name}') AS {alias}"
    for name, alias in _ITEM_FIELDS) + """
  FROM good, range(CAST(json_array_length(items) AS BIGINT)) t(i)
)"""

_STRIP = "regexp_replace({c}, '<[^>\\n]*>', '', 'g')"
_DOMAIN = ("CASE WHEN {c} IS NULL THEN NULL ELSE regexp_replace(regexp_extract({c}, "
           "'//([^/?#]*)', 1), '^www\\.', '') END")
_RFC_BODY = ("regexp_extract({c}, '^\\s*(?:[A-Za-z]{{3}},\\s*)?(\\d{{1,2}} [A-Za-z]{{3}} \\d{{4}} "
             "\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}})\\s*$', 1)")
_PUB_DAY = ("CASE WHEN try_strptime(" + _RFC_BODY + ", '%d %b %Y %H:%M:%S %z') IS NOT NULL "
            "THEN CAST(try_strptime(regexp_extract(" + _RFC_BODY + ", '^(\\d{{1,2}} [A-Za-z]{{3}} \\d{{4}})', 1), "
            "'%d %b %Y') AS DATE) END")
_POST_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) "
              "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
PRICE = ("coalesce(CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
          "THEN TRY_CAST(trim({c}) AS BIGINT) END, 0)")

SHOP_CTE = HITS_CTE + """,
shop AS (
  SELECT response_id, position, keyword, """ + _STRIP.format(c="title") + """ AS title,
         """ + PRICE.format(c="lprice") + """ AS price,
         coalesce(mall_name, 'unknown') AS mall, coalesce(brand, 'unknown') AS brand,
         coalesce(maker, 'unknown') AS maker, link, image
  FROM hits WHERE kind = 'shop'
)"""

SOURCES_CTE = HITS_CTE + """,
sources AS (
  SELECT 'blog' AS kind, keyword, response_id, position, coalesce(bloggername, 'unknown') AS source,
         """ + _POST_DATE.format(c="postdate") + """ AS day
  FROM hits WHERE kind = 'blog'
  UNION ALL
  SELECT 'cafe', keyword, response_id, position, coalesce(cafename, 'unknown'), NULL::DATE
  FROM hits WHERE kind = 'cafe'
  UNION ALL
  SELECT 'news', keyword, response_id, position, """ + _DOMAIN.format(c="originallink") + """,
         """ + _PUB_DAY.format(c="pub_date") + """
  FROM hits WHERE kind = 'news'
)"""

LAND_SEARCH_HITS_SQL = "WITH " + HITS_CTE + " SELECT * FROM hits"

NORMALIZE_SHOP_HITS_SQL = "WITH " + SHOP_CTE + " SELECT * FROM shop"

NORMALIZE_BLOG_HITS_SQL = "WITH " + HITS_CTE + """
SELECT response_id, position, keyword, """ + _STRIP.format(c="title") + """ AS title,
       """ + _STRIP.format(c="description") + """ AS description,
       """ + _POST_DATE.format(c="postdate") + """ AS post_date,
       coalesce(bloggername, 'unknown') AS author, link, bloggerlink AS author_link
FROM hits WHERE kind = 'blog'"""

NORMALIZE_CAFE_HITS_SQL = "WITH " + HITS_CTE + """
SELECT response_id, position, keyword, """ + _STRIP.format(c="title") + """ AS title,
       """ + _STRIP.format(c="description") + """ AS description,
       coalesce(cafename, 'unknown') AS community, link, cafeurl AS community_link
FROM hits WHERE kind = 'cafe'"""

SHOP_PRICE_SUMMARY_SQL = "WITH " + SHOP_CTE + """
SELECT keyword, count(*) AS hits, CAST(trunc(avg(price)) AS BIGINT) AS mean_price, max(price) AS max_price
FROM shop GROUP BY keyword"""

SHOP_PRICE_BOX_STATS_SQL = "WITH " + SHOP_CTE + """,
p AS (SELECT keyword, price FROM shop WHERE price > 0),
q AS (SELECT keyword, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM p GROUP BY keyword)
SELECT q.keyword, n, q1, median, q3,
       min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN p ON p.keyword = q.keyword GROUP BY q.keyword, n, q1, median, q3"""

SHOP_MEAN_PRICE_BY_KEYWORD_SQL = "WITH " + SHOP_CTE + """
SELECT keyword, avg(price) AS mean_price FROM shop WHERE price > 0 GROUP BY keyword"""

TOP_MALL_SHARE_SQL = "WITH " + SHOP_CTE + """,
c AS (SELECT mall, count(*) AS hits FROM shop GROUP BY mall ORDER BY hits DESC, mall LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, mall) AS INTEGER) AS rank, mall, hits,
       100.0e0 * hits / sum(hits) OVER () AS share_pct
FROM c"""

SHOP_BRAND_SHARE_SQL = "WITH " + SHOP_CTE + """,
c AS (SELECT brand, count(*) AS hits FROM shop GROUP BY brand ORDER BY hits DESC, brand LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, brand) AS INTEGER) AS rank, brand, hits,
       100.0e0 * hits / sum(hits) OVER () AS share_pct
FROM c"""

RESULT_PAGE_SQL = "WITH " + SHOP_CTE + """
SELECT keyword, page_rank, response_id, position, title, price, mall FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY keyword ORDER BY price, response_id, position) AS INTEGER)
         AS page_rank FROM shop) WHERE page_rank BETWEEN 1 AND 50"""

SOURCE_SUMMARY_SQL = "WITH " + SOURCES_CTE + """
SELECT kind, keyword, count(*) AS hits, count(DISTINCT source) AS sources FROM sources GROUP BY kind, keyword"""

DAILY_MENTIONS_SQL = "WITH " + SOURCES_CTE + """
SELECT kind, keyword, day, count(*) AS mentions FROM sources
WHERE kind IN ('blog', 'news') AND day IS NOT NULL GROUP BY kind, keyword, day"""

TOP_SOURCES_SQL = "WITH " + SOURCES_CTE + """
SELECT kind, rank, source, hits FROM (
  SELECT kind, source, count(*) AS hits,
         CAST(row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, source) AS INTEGER) AS rank
  FROM sources WHERE source IS NOT NULL GROUP BY kind, source) WHERE rank <= 10"""

MENTION_TREND_INDEX_SQL = "WITH " + SOURCES_CTE + """,
c AS (SELECT keyword, CAST(date_trunc('week', day) AS DATE) AS period, count(*) AS mentions
      FROM sources WHERE kind IN ('blog', 'news') AND keyword IN ('vitamin D', 'omega-3', 'probiotic')
        AND day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      GROUP BY 1, 2)
SELECT keyword, period, mentions, 100.0e0 * mentions / max(mentions) OVER () AS index FROM c"""

SPLIT_KEYWORD_PARAMS_SQL = """
WITH p AS (
  SELECT response_id,
         list_filter(list_transform(string_split(keywords_param, ','),
                                    lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                         lambda x: length(x) > 0) AS keywords
  FROM trend_responses
)
SELECT response_id, keywords, coalesce(array_to_string(keywords, ', '), '') AS joined FROM p"""

# One row per data point of every series of readable trend responses.
POINTS_CTE = """
tr AS (
  SELECT response_id, kind, category, time_unit, json_extract(body, '$.results') AS results
  FROM trend_responses
  WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'
),
series AS (
  SELECT response_id, kind, category, time_unit, CAST(s + 1 AS INTEGER) AS series,
         json_extract(results, '$[' || s || ']') AS r
  FROM tr, range(CAST(json_array_length(results) AS BIGINT)) t(s)
),
points AS (
  SELECT response_id, kind, category, time_unit, series, json_extract_string(r, '$.title') AS title,
         CAST(try_strptime(json_extract_string(r, '$.data[' || d || '].period'), '%Y-%m-%d') AS DATE) AS period,
         TRY_CAST(json_extract_string(r, '$.data[' || d || '].ratio') AS DOUBLE) AS ratio
  FROM series, range(CAST(coalesce(json_array_length(json_extract(r, '$.data')), 0) AS BIGINT)) t(d)
)"""

FLATTEN_TREND_SERIES_SQL = "WITH " + POINTS_CTE + " SELECT * FROM points"

ALIGN_TREND_SERIES_SQL = "WITH " + POINTS_CTE + """,
periods AS (SELECT DISTINCT response_id, period FROM points),
names AS (SELECT response_id, series, any_value(title) AS title FROM points GROUP BY 1, 2)
SELECT n.response_id, n.series, n.title, p.period, v.ratio
FROM names n JOIN periods p ON p.response_id = n.response_id
LEFT JOIN points v ON v.response_id = n.response_id AND v.series = n.series AND v.period IS NOT DISTINCT FROM p.period"""

TREND_SERIES_SUMMARY_SQL = "WITH " + POINTS_CTE + """
SELECT response_id, series, any_value(title) AS title, max(ratio) AS max_ratio, avg(ratio) AS mean_ratio,
       arg_min(period, struct_pack(r := -ratio, p := period)) FILTER (WHERE ratio IS NOT NULL) AS peak_period
FROM points GROUP BY response_id, series"""

# Readable model annotations (code fences removed).
ANNOTATIONS_CTE = """
ann AS (
  SELECT response_id, search_response_id, created_at,
         CASE WHEN regexp_matches(body, '(?s)^```[^\\n]*\\n(.*)\\n```[ \\t\\r]*\\n?$')
              THEN regexp_extract(body, '(?s)^```[^\\n]*\\n(.*)\\n```[ \\t\\r]*\\n?$', 1) ELSE body END AS b
  FROM annotation_responses
),
readable AS (
  SELECT * FROM ann WHERE (CASE WHEN json_valid(b) THEN json_type(b) END) = 'OBJECT'
)"""

PARSE_ANNOTATIONS_SQL = "WITH " + ANNOTATIONS_CTE + """
SELECT response_id, search_response_id, created_at,
       CASE WHEN json_type(b, '$.sentiment_ratio') = 'OBJECT'
            THEN coalesce(TRY_CAST(json_extract_string(b, '$.sentiment_ratio.positive') AS DOUBLE), 0) ELSE 0 END
         AS positive,
       CASE WHEN json_type(b, '$.sentiment_ratio') = 'OBJECT'
            THEN coalesce(TRY_CAST(json_extract_string(b, '$.sentiment_ratio.negative') AS DOUBLE), 0) ELSE 0 END
         AS negative,
       CASE WHEN json_type(b, '$.sentiment_ratio') = 'OBJECT'
            THEN coalesce(TRY_CAST(json_extract_string(b, '$.sentiment_ratio.neutral') AS DOUBLE), 0) ELSE 100 END
         AS neutral,
       CAST(coalesce(json_array_length(b, '$.keywords'), 0) AS INTEGER) AS keywords,
       CAST(coalesce(json_array_length(b, '$.document_analyses'), 0) AS INTEGER) AS documents
FROM readable"""

LABELS_CTE = ANNOTATIONS_CTE + """,
latest AS (
  SELECT search_response_id, response_id AS annotation_id, b FROM (
    SELECT *, row_number() OVER (PARTITION BY search_response_id ORDER BY created_at DESC, response_id DESC) AS k
    FROM readable) WHERE k = 1
),
entries AS (
  SELECT search_response_id, annotation_id, e AS place,
         TRY_CAST(json_extract_string(b, '$.document_analyses[' || e || '].id') AS BIGINT) AS id,
         json_extract_string(b, '$.document_analyses[' || e || '].sentiment') AS sentiment,
         json_extract_string(b, '$.document_analyses[' || e || '].summary') AS summary
  FROM latest, range(CAST(coalesce(json_array_length(b, '$.document_analyses'), 0) AS BIGINT)) t(e)
),
labels AS (
  SELECT search_response_id, annotation_id, id, sentiment, summary FROM (
    SELECT *, row_number() OVER (PARTITION BY search_response_id, id ORDER BY place DESC) AS k FROM entries)
  WHERE k = 1
)"""

ATTACHED_CTE = HITS_CTE + "," + LABELS_CTE + """,
attached AS (
  SELECT h.response_id, h.position, h.kind, h.keyword, l.annotation_id,
         CASE WHEN l.annotation_id IS NULL THEN NULL
              WHEN l.sentiment IN ('positive', 'negative') THEN l.sentiment ELSE 'neutral' END AS sentiment,
         l.summary
  FROM hits h LEFT JOIN labels l ON l.search_response_id = h.response_id AND l.id = h.position - 1
  WHERE h.kind IN ('blog', 'news')
)"""

ATTACH_ANNOTATIONS_SQL = "WITH " + ATTACHED_CTE + " SELECT * FROM attached"

LABEL_SHARES = """count(sentiment) AS labelled,
       CASE WHEN count(sentiment) = 0 THEN 0.0e0
            ELSE 100.0e0 * count(*) FILTER (WHERE sentiment = 'positive') / count(sentiment) END AS positive_pct,
       CASE WHEN count(sentiment) = 0 THEN 0.0e0
            ELSE 100.0e0 * count(*) FILTER (WHERE sentiment = 'negative') / count(sentiment) END AS negative_pct,
       CASE WHEN count(sentiment) = 0 THEN 100.0e0
            ELSE 100.0e0 * count(*) FILTER (WHERE sentiment = 'neutral') / count(sentiment) END AS neutral_pct"""

SENTIMENT_RATIO_SQL = "WITH " + ATTACHED_CTE + """
SELECT kind, keyword, """ + LABEL_SHARES + """
FROM attached GROUP BY kind, keyword"""

STALE_ANNOTATION_GROUPS_SQL = "WITH " + ANNOTATIONS_CTE + """,
g AS (
  SELECT r.response_id, r.kind, r.keyword, r.fetched_at,
         r.response_id IN (SELECT search_response_id FROM readable) AS annotated
  FROM search_responses r
  WHERE r.error IS NULL AND r.kind IN ('blog', 'news')
    AND (CASE WHEN json_valid(r.body) THEN json_type(r.body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(r.body) THEN json_type(r.body, '$.items') END) = 'ARRAY'
)
SELECT kind, keyword,
       arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS latest_response_id,
       arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) FILTER (WHERE annotated)
         AS annotated_response_id,
       coalesce(arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) FILTER (WHERE annotated)
                <> arg_max(response_id, struct_pack(f := fetched_at, r := response_id)), true) AS stale
FROM g GROUP BY kind, keyword"""

HIT_CHANGES_BETWEEN_FETCHES_SQL = "WITH " + HITS_CTE + """,
ranked AS (
  SELECT response_id, kind, keyword, sort, start,
         row_number() OVER (PARTITION BY kind, keyword, sort, start
                            ORDER BY fetched_at DESC, response_id DESC) AS age
  FROM good
),
lists AS (
  SELECT r.kind, r.keyword, r.sort, r.start, r.age, count(h.position) AS n,
         list(struct_pack(position := h.position, """ + ", ".join(f"{a} := h.{a}" for _, a in _ITEM_FIELDS) + """)
              ORDER BY h.position) FILTER (WHERE h.position IS NOT NULL) AS items
  FROM ranked r LEFT JOIN hits h ON h.response_id = r.response_id
  WHERE r.age <= 2 GROUP BY r.kind, r.keyword, r.sort, r.start, r.age
)
SELECT kind, keyword, sort, start, count(*) AS fetches,
       coalesce(max(n) FILTER (WHERE age = 1), 0) AS items_now,
       coalesce(max(n) FILTER (WHERE age = 2), 0) AS items_before,
       CASE WHEN count(*) = 1 THEN 'added'
            WHEN (any_value(items) FILTER (WHERE age = 1)) IS NOT DISTINCT FROM (any_value(items) FILTER (WHERE age = 2))
            THEN 'unchanged' ELSE 'changed' END AS status
FROM lists GROUP BY kind, keyword, sort, start"""

KEYWORD_MONITORING_OVERVIEW_SQL = "WITH " + SOURCES_CTE + "," + LABELS_CTE + """,
rows AS (
  SELECT s.*, CASE WHEN l.annotation_id IS NULL THEN NULL
                   WHEN l.sentiment IN ('positive', 'negative') THEN l.sentiment ELSE 'neutral' END AS sentiment
  FROM sources s LEFT JOIN labels l ON l.search_response_id = s.response_id AND l.id = s.position - 1
  WHERE s.kind IN ('blog', 'news')
)
SELECT kind, keyword, count(*) AS hits, count(DISTINCT source) AS sources, count(DISTINCT day) AS active_days,
       min(day) AS first_day, max(day) AS last_day, """ + LABEL_SHARES + """
FROM rows GROUP BY kind, keyword"""


SEARCH_DOCUMENT_INDEX_SQL = "WITH " + HITS_CTE + """
SELECT kind, link, count(*) AS hits, count(DISTINCT response_id) AS responses, list_sort(list(DISTINCT keyword)) AS keywords,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(position) AS best_position,
       first(title ORDER BY fetched_at DESC, response_id DESC, position) AS title
FROM hits WHERE link <> '' GROUP BY kind, link"""
