"""Reference SQL (DuckDB dialect) for the basket jobs, used to cross-check them."""

from sifter.plans.catalog_sql import RECOMMEND_BY_CHECKUP_SQL

STATE_CTE = """
ev AS (SELECT *, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS o FROM basket_events),
state AS (
  SELECT user_id, name, present, last_ts FROM (
    SELECT user_id, name, o = 'add' AS present, ts AS last_ts,
           row_number() OVER (PARTITION BY user_id, name ORDER BY ts DESC, event_id DESC) AS k
    FROM ev WHERE o IN ('add', 'remove')) WHERE k = 1
)"""

ITEMS_CTE = STATE_CTE + """,
foods AS (
  SELECT name, code, ingredient, vitamin_d_ug, calcium_mg, vitamin_c_mg FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY code) AS k FROM food_catalog WHERE name IS NOT NULL)
  WHERE k = 1
),
items AS (
  SELECT s.user_id, s.name, f.code, f.ingredient, coalesce(f.vitamin_d_ug, 0.0) AS vitamin_d_ug,
         coalesce(f.calcium_mg, 0.0) AS calcium_mg, coalesce(f.vitamin_c_mg, 0.0) AS vitamin_c_mg
  FROM state s JOIN foods f ON f.name = s.name WHERE s.present
),
totals AS (
  SELECT user_id, count(*) AS items, sum(vitamin_d_ug) AS vitamin_d_total, sum(calcium_mg) AS calcium_total,
         sum(vitamin_c_mg) AS vitamin_c_total, sum(vitamin_d_ug) > 100 AS vitamin_d_excess,
         sum(calcium_mg) > 2500 AS calcium_excess,
         coalesce(bool_or(contains(ingredient, 'iron')), false)
           AND coalesce(bool_or(contains(ingredient, 'calcium') OR calcium_mg > 0), false) AS conflict,
         coalesce(bool_or(contains(ingredient, 'probiotic')), false) AS has_probiotic,
         coalesce(bool_or(contains(ingredient, 'MSM')), false) AS has_msm
  FROM items GROUP BY user_id
),
rules AS (SELECT DISTINCT rule_key, term, label FROM rule_terms WHERE rule_set = 'interaction'),
need AS (SELECT rule_key, label, count(*) AS n FROM rules GROUP BY rule_key, label),
owned AS (SELECT DISTINCT user_id, ingredient FROM items WHERE ingredient IS NOT NULL),
fired AS (
  SELECT o.user_id, r.rule_key, r.label FROM owned o JOIN rules r ON r.term = o.ingredient
  GROUP BY o.user_id, r.rule_key, r.label
  HAVING count(*) = (SELECT n FROM need WHERE need.rule_key = r.rule_key AND need.label = r.label)
),
interactions AS (
  SELECT u.user_id,
         coalesce(list(f.rule_key ORDER BY f.rule_key) FILTER (WHERE f.label = 'warning'), []::VARCHAR[]) AS warnings,
         coalesce(list(f.rule_key ORDER BY f.rule_key) FILTER (WHERE f.label = 'tip'), []::VARCHAR[]) AS tips
  FROM (SELECT DISTINCT user_id FROM items) u LEFT JOIN fired f ON f.user_id = u.user_id
  GROUP BY u.user_id
)"""

BASKET_STATE_SQL = "WITH " + STATE_CTE + " SELECT * FROM state"

ENRICH_BASKET_SQL = "WITH " + ITEMS_CTE + " SELECT * FROM items"

BASKET_TOTALS_SQL = "WITH " + ITEMS_CTE + """
SELECT user_id, items, vitamin_d_total, calcium_total, vitamin_c_total, vitamin_d_excess, calcium_excess
FROM totals"""

BASKET_FLAGS_SQL = "WITH " + ITEMS_CTE + """
SELECT user_id, conflict, has_probiotic, has_msm, NOT conflict AND NOT vitamin_d_excess AND NOT calcium_excess AS safe
FROM totals"""

INTAKE_SLOTS_SQL = "WITH " + ITEMS_CTE + """,
intake AS (SELECT CAST(rule_key AS INTEGER) AS k, term, label FROM rule_terms WHERE rule_set = 'intake')
SELECT i.user_id, i.name, i.ingredient,
       coalesce((SELECT label FROM intake WHERE contains(i.ingredient, intake.term) ORDER BY k LIMIT 1),
                'after a meal') AS slot
FROM items i"""

INTERACTION_RULES_SQL = "WITH " + ITEMS_CTE + """
SELECT user_id, warnings, tips, len(warnings) = 0 AS safe FROM interactions"""

BASKET_SAFETY_REPORT_SQL = "WITH " + ITEMS_CTE + """
SELECT t.user_id, items, vitamin_d_total, calcium_total, vitamin_c_total, vitamin_d_excess, calcium_excess,
       conflict, warnings,
       NOT vitamin_d_excess AND NOT calcium_excess AND NOT conflict AND len(warnings) = 0 AS safe
FROM totals t JOIN interactions i ON i.user_id = t.user_id"""


INGREDIENT_PAIRS_SQL = "WITH " + ITEMS_CTE + """,
held AS (SELECT DISTINCT user_id, ingredient FROM items),
sizes AS (SELECT ingredient, count(*) AS n FROM held GROUP BY ingredient)
SELECT a.ingredient, b.ingredient AS other, count(*) AS users,
       100.0e0 * count(*) / (SELECT count(DISTINCT user_id) FROM held) AS support_pct,
       100.0e0 * count(*) / any_value(x.n) AS confidence_pct,
       1.0e0 * count(*) * (SELECT count(DISTINCT user_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.user_id = b.user_id AND a.ingredient <> b.ingredient
JOIN sizes x ON x.ingredient = a.ingredient JOIN sizes y ON y.ingredient = b.ingredient
GROUP BY a.ingredient, b.ingredient"""

SAFE_RECOMMENDATIONS_SQL = "WITH recommended AS (" + RECOMMEND_BY_CHECKUP_SQL + "), " + ITEMS_CTE + """,
food AS (SELECT DISTINCT code, ingredient, coalesce(vitamin_d_ug, 0) AS vitamin_d_ug, coalesce(calcium_mg, 0) AS calcium_mg FROM food_catalog),
marked AS (SELECT r.*, EXISTS (SELECT 1 FROM items i WHERE i.user_id = r.user_id AND i.name = r.name) AS in_basket FROM recommended r),
basket AS (
  SELECT m.user_id, m.rank, i.ingredient, i.vitamin_d_ug, i.calcium_mg FROM marked m JOIN items i ON i.user_id = m.user_id
  UNION ALL
  SELECT m.user_id, m.rank, f.ingredient, f.vitamin_d_ug, f.calcium_mg FROM marked m JOIN food f ON f.code = m.code WHERE NOT m.in_basket),
sums AS (
  SELECT user_id, rank, sum(vitamin_d_ug) AS vitamin_d_total, sum(calcium_mg) AS calcium_total,
         bool_or(contains(ingredient, 'iron')) AND bool_or(contains(ingredient, 'calcium') OR calcium_mg > 0) AS conflict
  FROM basket GROUP BY ALL),
warned AS (
  SELECT user_id, rank, list(rule_key ORDER BY rule_key) AS warnings FROM (
    SELECT b.user_id, b.rank, r.rule_key FROM (SELECT DISTINCT user_id, rank, ingredient FROM basket) b
    JOIN rules r ON r.term = b.ingredient AND r.label = 'warning' GROUP BY b.user_id, b.rank, r.rule_key
    HAVING count(*) = (SELECT n FROM need WHERE need.rule_key = r.rule_key AND need.label = 'warning'))
  GROUP BY ALL)
SELECT m.user_id, m.rank, m.code, m.name, m.in_basket, s.vitamin_d_total, s.calcium_total, s.conflict,
       coalesce(w.warnings, []::VARCHAR[]) AS warnings,
       s.vitamin_d_total <= 100 AND s.calcium_total <= 2500 AND NOT s.conflict AND w.warnings IS NULL AS safe
FROM marked m JOIN sums s USING (user_id, rank) LEFT JOIN warned w USING (user_id, rank)"""


# One recommendation of every user is tried with the plan so far: {r} is its rank, {p} the rank before.
_FOOD_TRIED_CTE = """,
tried{r} AS (
  SELECT r.user_id, r.name, 'checkup' AS source, r.code, f.ingredient, f.vitamin_d_ug, f.calcium_mg
  FROM recommended r JOIN food f ON f.code = r.code
  WHERE r.rank = {r} AND NOT EXISTS (SELECT 1 FROM plan{p} p WHERE p.user_id = r.user_id AND p.name = r.name)),
both{r} AS (SELECT * FROM plan{p} WHERE user_id IN (SELECT user_id FROM tried{r}) UNION ALL SELECT * FROM tried{r}),
safe{r} AS (
  SELECT user_id FROM both{r} GROUP BY user_id
  HAVING sum(vitamin_d_ug) <= 100 AND sum(calcium_mg) <= 2500
    AND NOT (coalesce(bool_or(contains(ingredient, 'iron')), false)
             AND coalesce(bool_or(contains(ingredient, 'calcium') OR calcium_mg > 0), false))
  EXCEPT
  SELECT b.user_id FROM (SELECT DISTINCT user_id, ingredient FROM both{r}) b
  JOIN rules r ON r.term = b.ingredient AND r.label = 'warning' GROUP BY b.user_id, r.rule_key
  HAVING count(*) = (SELECT n FROM need WHERE need.rule_key = r.rule_key AND need.label = 'warning')),
plan{r} AS (SELECT * FROM plan{p} UNION ALL SELECT * FROM tried{r} WHERE user_id IN (SELECT user_id FROM safe{r}))"""

CARE_PLAN_SQL = "WITH recommended AS (" + RECOMMEND_BY_CHECKUP_SQL + "), " + ITEMS_CTE + """,
food AS (SELECT DISTINCT code, ingredient, coalesce(vitamin_d_ug, 0) AS vitamin_d_ug, coalesce(calcium_mg, 0) AS calcium_mg FROM food_catalog),
intake AS (SELECT CAST(rule_key AS INTEGER) AS k, term, label FROM rule_terms WHERE rule_set = 'intake'),
plan0 AS (SELECT user_id, name, 'basket' AS source, code, ingredient, vitamin_d_ug, calcium_mg FROM items)""" + "".join(
    _FOOD_TRIED_CTE.format(r=r, p=r - 1) for r in (1, 2, 3)) + """
SELECT user_id, name, source, code, ingredient,
       coalesce((SELECT label FROM intake WHERE contains(p.ingredient, intake.term) ORDER BY k LIMIT 1), 'after a meal') AS slot
FROM plan3 p"""
