"""Reference SQL (DuckDB dialect) for the market reports, used to cross-check them."""

from sifter.plans.monitoring_sql import (ANNOTATIONS_CTE, ATTACHED_CTE, HITS_CTE, LABEL_SHARES, POINTS_CTE, PRICE,
                                         SOURCES_CTE)

MARKET_REPORT_SQL = "WITH " + ATTACHED_CTE + "," + POINTS_CTE + """,
shares AS (SELECT keyword, """ + LABEL_SHARES + """ FROM attached GROUP BY keyword),
peaks AS (
  SELECT p.title, p.response_id, p.series, any_value(t.fetched_at) AS fetched_at,
         first(p.period ORDER BY p.ratio DESC, p.period) FILTER (WHERE p.ratio IS NOT NULL) AS peak
  FROM points p JOIN trend_responses t ON t.response_id = p.response_id WHERE p.kind = 'search' GROUP BY ALL),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, response_id DESC, series) AS k FROM peaks)
  WHERE k = 1),
volume AS (
  SELECT keyword, count(*) FILTER (WHERE kind = 'shop') AS shop_hits, count(*) FILTER (WHERE kind = 'blog') AS blog_hits,
         count(*) FILTER (WHERE kind = 'cafe') AS cafe_hits, count(*) FILTER (WHERE kind = 'news') AS news_hits,
         CAST(trunc(avg(""" + PRICE.format(c="lprice") + """) FILTER (WHERE kind = 'shop')) AS BIGINT) AS mean_price
  FROM hits GROUP BY keyword)
SELECT v.*, coalesce(s.labelled, 0) AS labelled, coalesce(s.positive_pct, 0) AS positive_pct,
       coalesce(s.negative_pct, 0) AS negative_pct, coalesce(s.neutral_pct, 100) AS neutral_pct, n.peak AS search_peak
FROM volume v LEFT JOIN shares s ON s.keyword = v.keyword LEFT JOIN newest n ON n.title = v.keyword"""

RISING_KEYWORDS_SQL = "WITH " + SOURCES_CTE + """,
daily AS (
  SELECT s.keyword, s.day, count(DISTINCT struct_pack(kind := s.kind, link := h.link)) AS mentions
  FROM sources s JOIN hits h ON h.response_id = s.response_id AND h.position = s.position
  WHERE s.kind IN ('blog', 'news') AND s.day IS NOT NULL AND h.link <> '' GROUP BY s.keyword, s.day),
compared AS (
  SELECT d.day, d.keyword, d.mentions, coalesce((
    SELECT sum(b.mentions) FROM daily b WHERE b.keyword = d.keyword AND b.day BETWEEN d.day - 7 AND d.day - 1), 0) AS before
  FROM daily d)
SELECT day, CAST(rank AS INTEGER) AS rank, keyword, mentions, before / 7.0e0 AS usual, (7 * mentions - before) / 7.0e0 AS rise FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * mentions - before DESC, keyword) AS rank
  FROM compared WHERE 7 * mentions > before) WHERE rank <= 10"""

# The watched responses are read like search responses.
LISTING_PRICE_HISTORY_SQL = "WITH " + HITS_CTE.replace("FROM search_responses", "FROM watch_responses").replace(
    "'$.title') AS title", "'$.title') AS title,\n         json_extract_string(json_extract(items, '$[' || i || ']'), '$.productId') AS product_id") + """,
seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY response_id DESC, position) AS k FROM (
      SELECT product_id, fetched_at, response_id, position, """ + PRICE.format(c="lprice") + """ AS price
      FROM hits WHERE kind = 'shop' AND product_id <> '') WHERE price > 0) WHERE k = 1),
turns AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at) AS turn FROM seen),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE turn) OVER (PARTITION BY product_id ORDER BY fetched_at) AS INTEGER) AS period FROM turns)
SELECT product_id, period, any_value(price) AS price, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, count(*) AS observations
FROM numbered GROUP BY product_id, period"""
