"""Reference SQL (DuckDB dialect) for the catalog jobs, used to cross-check them."""

from sifter.sources.tables import SCHEMAS

_FIELDS = SCHEMAS["food_catalog"].fields
_SPARK_TYPE = {"string": "string", "long": "bigint", "double": "double"}
_NUMERIC = [f.name for f in _FIELDS if f.dataType.typeName() in ("long", "double")]
_TEXT = [f.name for f in _FIELDS if f.dataType.typeName() == "string"]
_MAIN = ("energy_kcal", "protein_g", "fat_g", "carb_g", "sugar_g", "fiber_g", "sodium_mg")
_FILLED = ("sugar_g", "fiber_g", "sodium_mg", "calcium_mg", "iron_mg", "vitamin_c_mg", "vitamin_d_ug")

DEDUP_CTE = """
foods AS (SELECT DISTINCT code, name, category, ingredient, energy_kcal, protein_g, calcium_mg,
                 vitamin_c_mg, vitamin_d_ug, origin, maker FROM food_catalog)"""

DEDUP_CATALOG_BY_CODE_SQL = "WITH " + DEDUP_CTE + " SELECT * FROM foods"

FILL_CATALOG_MISSING_SQL = """
SELECT DISTINCT code, energy_kcal, protein_g, fat_g, carb_g, """ + ", ".join(
    f"coalesce({c}, 0.0) AS {c}" for c in _FILLED) + " FROM food_catalog"

CATALOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{_SPARK_TYPE[f.dataType.typeName()]}' AS data_type, "
    f"count(*) AS rows, count({f.name}) AS non_null, count(*) - count({f.name}) AS nulls FROM food_catalog"
    for f in _FIELDS)

DESCRIBE_CATALOG_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM food_catalog"
    for c in _NUMERIC)

DESCRIBE_CATALOG_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT count({c}) FROM food_catalog) AS count, "
    f"(SELECT count(DISTINCT {c}) FROM food_catalog) AS n_distinct, "
    f"(SELECT {c} FROM food_catalog WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
    f"(SELECT count(*) FROM food_catalog WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"
    for c in _TEXT)

CATALOG_DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_catalog)) AS duplicates
FROM food_catalog"""

NUTRIENT_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, "
    f"CASE WHEN isnan(corr(coalesce({y}, 0), coalesce({x}, 0))) THEN NULL "
    f"ELSE corr(coalesce({y}, 0), coalesce({x}, 0)) END AS r FROM food_catalog"
    for x in _MAIN for y in _MAIN)

NUTRIENT_PAIR_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) < 2 THEN NULL "
    f"WHEN isnan(corr({y}, {x})) THEN NULL ELSE corr({y}, {x}) END AS r FROM food_catalog"
    for x, y in (("protein_g", "carb_g"), ("vitamin_d_ug", "vitamin_c_mg")))

ENERGY_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(energy_kcal AS DOUBLE) AS v FROM food_catalog WHERE energy_kcal IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 50 AS lower,
                CASE WHEN i = 50 THEN hi ELSE lo + i * (hi - lo) / 50 END AS upper
         FROM b, range(1, 51) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.v >= bins.lower AND (v.v < bins.upper OR (bins.bin = 50 AND v.v <= bins.upper))) AS foods
FROM bins"""

ENERGY_DENSITY_CURVE_SQL = """
WITH v AS (SELECT CAST(energy_kcal AS DOUBLE) AS v FROM food_catalog WHERE energy_kcal IS NOT NULL),
p AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 199 AS x FROM p, range(0, 200) t(k))
SELECT g.k, g.x, sum(exp(-pow((g.x - v.v) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((g.x - v.v) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 50
         AS count_scale
FROM g, v, p GROUP BY g.k, g.x, p.n, p.h, p.lo, p.hi"""

ENERGY_BOX_BY_CATEGORY_SQL = """
WITH v AS (SELECT category, CAST(energy_kcal AS DOUBLE) AS v FROM food_catalog
           WHERE category IS NOT NULL AND energy_kcal IS NOT NULL),
s AS (SELECT category, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
             max(v) AS max FROM v GROUP BY category)
SELECT s.category, count, mean, std, min, q1, median, q3, max,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN v ON v.category = s.category
GROUP BY s.category, count, mean, std, min, q1, median, q3, max"""

CATALOG_TOP_SHARES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{field}' AS field,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {field}) AS INTEGER) AS rank, {field} AS value,
       count(*) AS rows, 100.0e0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT {field} FROM food_catalog WHERE {field} IS NOT NULL AND {field} IN (
      SELECT {field} FROM food_catalog WHERE {field} IS NOT NULL GROUP BY {field}
      ORDER BY count(*) DESC, {field} {f"LIMIT {n}" if n else ""}))
GROUP BY {field})""" for field, n in (("category", 30), ("origin", 5), ("imported", None)))

CATALOG_CATEGORY_NUTRIENTS_SQL = """
SELECT category, count(*) AS foods, avg(energy_kcal) AS mean_energy_kcal, avg(protein_g) AS mean_protein_g,
       avg(fat_g) AS mean_fat_g, avg(carb_g) AS mean_carb_g, avg(sodium_mg) AS mean_sodium_mg
FROM food_catalog WHERE category IS NOT NULL GROUP BY category"""

CATALOG_NAME_TFIDF_SQL = """
WITH docs AS (SELECT row_number() OVER () AS d, lower(name) AS t FROM food_catalog WHERE name IS NOT NULL),
n AS (SELECT count(*) AS n FROM docs),
toks AS (SELECT d, unnest(regexp_extract_all(t, '[\\pL\\pN_]{2,}')) AS term FROM docs),
tf AS (SELECT d, term, count(*) AS c FROM toks GROUP BY d, term),
vocab AS (SELECT term, count(DISTINCT d) AS df FROM tf GROUP BY term
          ORDER BY sum(c) DESC, term LIMIT 30),
w AS (SELECT tf.d, tf.term, tf.c * (ln((1 + n.n) / (1 + vocab.df)) + 1) AS w
      FROM tf JOIN vocab USING (term), n),
norm AS (SELECT d, sqrt(sum(w * w)) AS nrm FROM w GROUP BY d),
score AS (SELECT term, sum(w / nrm) AS score FROM w JOIN norm USING (d) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank, term, score FROM score"""

# Placeholder attributes from the first three bytes of MD5(code).
_BYTE = "(strpos('0123456789abcdef', substr(md5({k}), {i}, 1)) - 1) * 16 + strpos('0123456789abcdef', substr(md5({k}), {j}, 1)) - 1"
SCORES_CTE = """
scores AS (
  SELECT code, (40 + (""" + _BYTE.format(k="code", i=1, j=2) + """) % 11) / 10.0e0 AS rating,
         CAST(10 + ((""" + _BYTE.format(k="code", i=3, j=4) + """) % 99) * 5 AS BIGINT) AS reviews,
         CAST(12000 + ((""" + _BYTE.format(k="code", i=5, j=6) + """) % 77) * 500 AS BIGINT) AS price
  FROM (SELECT DISTINCT code FROM food_catalog)
),
scored AS (
  SELECT *, rating * 0.7e0 + ln(1 + reviews) * 0.3e0 AS popularity,
         (rating * 10) / (price / 10000.0e0) AS value_index FROM scores
)"""

CATALOG_PRODUCT_SCORES_SQL = "WITH " + SCORES_CTE + " SELECT * FROM scored"

MATCHES_CTE = DEDUP_CTE + """,
matches AS (
  SELECT r.rule_key AS goal, r.position, r.term, f.code, f.name
  FROM foods f JOIN rule_terms r ON r.rule_set = 'goal' AND contains(lower(f.name), lower(r.term))
)"""

CATALOG_TERM_MATCHES_SQL = "WITH " + MATCHES_CTE + " SELECT * FROM matches"

RECOMMEND_BY_GOAL_SQL = "WITH " + MATCHES_CTE + "," + SCORES_CTE + """,
cands AS (
  SELECT DISTINCT goal, code FROM matches
  UNION
  SELECT 'strength', code FROM foods WHERE protein_g > 10
    AND 'strength' IN (SELECT rule_key FROM rule_terms WHERE rule_set = 'goal')
)
SELECT goal, rank, code, name, popularity FROM (
  SELECT c.goal, c.code, f.name, s.popularity,
         CAST(row_number() OVER (PARTITION BY c.goal ORDER BY s.popularity DESC, c.code) AS INTEGER) AS rank
  FROM cands c JOIN foods f USING (code) JOIN scored s USING (code)) WHERE rank <= 5"""

GIFT_CURATION_SQL = "WITH " + DEDUP_CTE + "," + SCORES_CTE + """,
cands AS (
  SELECT DISTINCT r.rule_key AS audience, f.code, f.name
  FROM foods f JOIN rule_terms r ON r.rule_set = 'gift' AND r.position <= 3
    AND contains(lower(f.name), lower(r.term))
)
SELECT audience, rank, code, name, rating, reviews, price FROM (
  SELECT c.*, s.rating, s.reviews, s.price,
         CAST(row_number() OVER (PARTITION BY audience ORDER BY md5(audience || ':' || code), code) AS INTEGER)
           AS rank
  FROM cands c JOIN scored s USING (code)) WHERE rank <= 4"""

CATALOG_HEAD_TAIL_SQL = "WITH " + DEDUP_CTE + """
SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS place, code, name, category
FROM (SELECT * FROM foods ORDER BY code LIMIT 5)
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY code) AS INTEGER), code, name, category
FROM (SELECT * FROM foods ORDER BY code DESC LIMIT 5)"""

CATALOG_SAMPLE_SQL = "WITH " + DEDUP_CTE + """
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || code), code) AS INTEGER) AS place, code, name, category
FROM foods ORDER BY md5('42:' || code), code LIMIT 150"""

FIRST_DISTINCT_NAMES_SQL = "WITH " + DEDUP_CTE + """
SELECT CAST(row_number() OVER (ORDER BY first_code) AS INTEGER) AS place, name, first_code FROM (
  SELECT name, min(code) AS first_code FROM foods WHERE regexp_matches(name, 'calcium', 'i') GROUP BY name
  ORDER BY first_code LIMIT 10)"""

CHECKUPS_CTE = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY taken_at DESC, checkup_id DESC) AS k
                 FROM health_checkups) WHERE k = 1
),
readings AS (
  SELECT rule_key, any_value(CAST(label AS INTEGER)) AS cut, list(term ORDER BY position) AS terms
  FROM rule_terms WHERE rule_set = 'checkup_reading' GROUP BY rule_key
),
sports AS (
  SELECT rule_key, list(term ORDER BY position) AS terms FROM rule_terms WHERE rule_set = 'checkup_sport'
  GROUP BY rule_key
),
parts AS (
  SELECT l.user_id, l.checkup_id,
         list_filter([CASE WHEN l.sbp >= (SELECT cut FROM readings WHERE rule_key = 'sbp') THEN 'sbp' END,
                      CASE WHEN l.glucose >= (SELECT cut FROM readings WHERE rule_key = 'glucose') THEN 'glucose' END,
                      CASE WHEN l.alt >= (SELECT cut FROM readings WHERE rule_key = 'alt') THEN 'alt' END],
                     lambda x: x IS NOT NULL) AS flags,
         list_concat(
           CASE WHEN l.sbp >= (SELECT cut FROM readings WHERE rule_key = 'sbp')
                THEN (SELECT terms FROM readings WHERE rule_key = 'sbp') ELSE []::VARCHAR[] END,
           CASE WHEN l.glucose >= (SELECT cut FROM readings WHERE rule_key = 'glucose')
                THEN (SELECT terms FROM readings WHERE rule_key = 'glucose') ELSE []::VARCHAR[] END,
           CASE WHEN l.alt >= (SELECT cut FROM readings WHERE rule_key = 'alt')
                THEN (SELECT terms FROM readings WHERE rule_key = 'alt') ELSE []::VARCHAR[] END,
           coalesce((SELECT terms FROM sports s
                     WHERE s.rule_key = lower(regexp_replace(l.sport, '^\\s+|\\s+$', '', 'g'))), []::VARCHAR[])
         ) AS raw
  FROM latest l
),
checkups AS (
  SELECT user_id, checkup_id, flags,
         list_filter(raw, lambda x, i: list_position(raw, x) = i) AS ingredients
  FROM parts
)"""

CHECKUP_INGREDIENTS_SQL = "WITH " + CHECKUPS_CTE + " SELECT * FROM checkups"

RECOMMEND_BY_CHECKUP_SQL = "WITH " + CHECKUPS_CTE + "," + DEDUP_CTE + """,
wants AS (
  SELECT user_id, i, ingredients[i] AS ingredient FROM checkups, range(1, 4) t(i)
  WHERE i <= len(ingredients)
),
firsts AS (
  SELECT * FROM (
    SELECT t.ingredient, f.code, f.name, row_number() OVER (PARTITION BY t.ingredient ORDER BY f.code) AS fr
    FROM (SELECT DISTINCT ingredient FROM wants) t JOIN foods f ON contains(lower(f.name), lower(t.ingredient)))
  WHERE fr <= 3
),
picks AS (
  SELECT w.user_id, w.i, f.fr, f.code, f.name, f.ingredient,
         row_number() OVER (PARTITION BY w.user_id, f.code ORDER BY w.i, f.fr) AS first_use
  FROM wants w JOIN firsts f ON f.ingredient = w.ingredient
)
SELECT user_id, rank, code, name, ingredient FROM (
  SELECT user_id, code, name, ingredient,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY i, fr) AS INTEGER) AS rank
  FROM picks WHERE first_use = 1) WHERE rank <= 3"""
