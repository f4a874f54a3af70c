"""Reference SQL (DuckDB dialect) for the registry jobs, used to cross-check them."""

_FIELDS = (
    ("PRDLST_REPORT_NO", "report_no"), ("LCNS_NO", "license_no"), ("PRMS_DT", "approved"),
    ("LAST_UPDT_DTM", "updated"), ("CRET_DTM", "created"), ("PRDLST_NM", "name"),
    ("BSSH_NM", "maker"), ("PRDT_SHAP_CD_NM", "form"), ("PRIMARY_FNCLTY", "function_text"),
    ("RAWMTRL_NM", "materials"), ("POG_DAYCNT", "shelf_life"), ("SHAP", "shape"),
    ("DISPOS", "appearance"), ("STDR_STND", "standard"), ("IFTKN_ATNT_MATR_CN", "cautions"),
    ("CSTDY_MTHD", "storage"), ("NTK_MTHD", "directions"),
)
_ALIASES = ", ".join(a for _, a in _FIELDS)

PAGES_CTE = """
pages AS (
  SELECT response_id, start_row, body,
         NOT coalesce(CASE WHEN json_valid(body) THEN
                        (CASE WHEN json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), 'C003') END)
                      END, false) AS malformed
  FROM registry_responses
),
classified AS (
  SELECT response_id, start_row, body,
         CASE WHEN malformed THEN 'malformed'
              WHEN json_extract_string(body, '$.C003.RESULT.CODE') = 'INFO-000' THEN 'ok' ELSE 'error' END AS status,
         CASE WHEN NOT malformed THEN json_extract_string(body, '$.C003.RESULT.CODE') END AS code,
         CASE WHEN NOT malformed THEN json_extract_string(body, '$.C003.RESULT.MSG') END AS message
  FROM pages
)"""

VALIDATE_REGISTRY_RESPONSES_SQL = "WITH " + PAGES_CTE + """
SELECT response_id, status, code, message,
       CASE WHEN status = 'ok' THEN CAST(coalesce(json_array_length(body, '$.C003.row'), 0) AS INTEGER) END AS rows
FROM classified"""

FILINGS_CTE = PAGES_CTE + """,
ok AS (SELECT response_id, start_row, json_extract(body, '$.C003.row') AS rows FROM classified WHERE status = 'ok'),
filings AS (
  SELECT response_id, CAST(i + 1 AS INTEGER) AS position, start_row + i AS row_no,
         """ + ",\n         ".join(
    f"json_extract_string(json_extract(rows, '$[' || i || ']'), '$.{name}') AS {alias}" for name, alias in _FIELDS) + """
  FROM ok, range(CAST(coalesce(json_array_length(rows), 0) AS BIGINT)) t(i)
)"""

_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END")

CLEAN_CTE = FILINGS_CTE + """,
uniq AS (SELECT min(row_no) AS row_no, """ + _ALIASES + " FROM filings GROUP BY " + _ALIASES + """),
dated AS (SELECT *, """ + _DATE.format(c="approved") + " AS approved_date, " + _DATE.format(c="updated") + """ AS updated_date
          FROM uniq),
clean AS (
  SELECT row_no, report_no, name, coalesce(nullif(maker, ''), 'unknown') AS maker,
         coalesce(nullif(form, ''), 'other') AS form,
         coalesce(nullif(function_text, ''), 'no info') AS function_text,
         coalesce(nullif(materials, ''), 'no info') AS materials,
         coalesce(nullif(shelf_life, ''), 'no info') AS shelf_life,
         approved_date, updated_date, CAST(year(approved_date) AS INTEGER) AS year,
         CAST(month(approved_date) AS INTEGER) AS month,
         CAST(updated_date - approved_date AS INTEGER) AS update_gap_days
  FROM dated
)"""

LAND_REGISTRY_FILINGS_SQL = "WITH " + FILINGS_CTE + " SELECT * FROM filings"

CLEAN_REGISTRY_FILINGS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

REGISTRY_CALENDAR_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT 'year' AS part, year AS value, count(*) AS filings FROM clean WHERE approved_date IS NOT NULL GROUP BY year
UNION ALL
SELECT 'month', month, count(*) FROM clean WHERE approved_date IS NOT NULL GROUP BY month"""

_STATS = """count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, CAST(min({v}) AS DOUBLE) AS min,
       quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3,
       CAST(max({v}) AS DOUBLE) AS max"""

REGISTRY_FORM_YEAR_STATS_SQL = "WITH " + CLEAN_CTE + """,
top AS (SELECT form FROM clean GROUP BY form ORDER BY count(*) DESC, form LIMIT 5)
SELECT form, """ + _STATS.format(v="year") + """
FROM clean WHERE form IN (SELECT form FROM top) GROUP BY form"""

REGISTRY_MAKER_FORM_CROSSTAB_SQL = "WITH " + CLEAN_CTE + """,
top AS (SELECT maker FROM clean GROUP BY maker ORDER BY count(*) DESC, maker LIMIT 5),
rows AS (SELECT maker, form FROM clean WHERE maker IN (SELECT maker FROM top)),
forms AS (SELECT DISTINCT form FROM rows)
SELECT t.maker, f.form, (SELECT count(*) FROM rows r WHERE r.maker = t.maker AND r.form = f.form) AS filings
FROM top t, forms f"""

REGISTRY_SHELF_LIFE_TOP_SQL = "WITH " + CLEAN_CTE + """
SELECT * FROM (SELECT 'shelf_life' AS field, CAST(row_number() OVER (ORDER BY count(*) DESC, shelf_life) AS INTEGER)
                      AS rank, shelf_life AS value, count(*) AS filings FROM clean GROUP BY shelf_life) WHERE rank <= 15
UNION ALL
SELECT * FROM (SELECT 'maker' AS field, CAST(row_number() OVER (ORDER BY count(*) DESC, maker) AS INTEGER) AS rank,
                      maker AS value, count(*) AS filings FROM clean GROUP BY maker) WHERE rank <= 10"""

REGISTRY_UPDATE_GAP_SQL = "WITH " + CLEAN_CTE + """
SELECT """ + _STATS.format(v="update_gap_days") + " FROM clean"

REGISTRY_FUNCTION_TFIDF_SQL = "WITH " + CLEAN_CTE + """,
docs AS (
  SELECT field, row_number() OVER () AS d, lower(t) AS t FROM (
    SELECT 'function_text' AS field, function_text AS t FROM clean
    UNION ALL SELECT 'materials', materials FROM clean) WHERE t IS NOT NULL
),
n AS (SELECT field, count(*) AS n FROM docs GROUP BY field),
toks AS (SELECT field, d, unnest(regexp_extract_all(t, '[\\pL\\pN_]{2,}')) AS term FROM docs),
tf AS (SELECT field, d, term, count(*) AS c FROM toks GROUP BY field, d, term),
vocab AS (SELECT * FROM (
  SELECT field, term, count(DISTINCT d) AS df,
         row_number() OVER (PARTITION BY field ORDER BY sum(c) DESC, term) AS vr FROM tf GROUP BY field, term)
  WHERE vr <= 1000),
w AS (SELECT tf.field, tf.d, tf.term, tf.c * (ln((1 + n.n) / (1 + vocab.df)) + 1) AS w
      FROM tf JOIN vocab USING (field, term) JOIN n USING (field)),
norm AS (SELECT field, d, sqrt(sum(w * w)) AS nrm FROM w GROUP BY field, d),
score AS (SELECT field, term, sum(w / nrm) AS score FROM w JOIN norm USING (field, d) GROUP BY field, term)
SELECT * FROM (
  SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank,
         term, score FROM score) WHERE rank <= 30"""

REGISTRY_CURATION_SQL = "WITH " + CLEAN_CTE + """,
sport AS (
  SELECT DISTINCT r.rule_key AS goal, c.row_no, c.report_no, c.name, r.label AS timing
  FROM clean c JOIN rule_terms r ON r.rule_set = 'registry_sport' AND contains(lower(c.name), lower(r.term))
),
audience AS (
  SELECT DISTINCT r.rule_key AS goal, c.row_no, c.report_no, c.name
  FROM clean c JOIN rule_terms r ON r.rule_set = 'registry_audience' AND contains(c.name, r.term)
)
SELECT * FROM (
  SELECT 'registry_sport' AS rule_set, goal,
         CAST(row_number() OVER (PARTITION BY goal ORDER BY row_no, report_no) AS INTEGER) AS rank,
         report_no, name, timing FROM sport) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'registry_audience' AS rule_set, goal,
         CAST(row_number() OVER (PARTITION BY goal ORDER BY row_no, report_no) AS INTEGER) AS rank,
         report_no, name, NULL AS timing FROM audience) WHERE rank <= 2"""

REGISTRY_FUNCTION_BY_YEAR_SQL = "WITH tfidf AS (" + REGISTRY_FUNCTION_TFIDF_SQL + "), " + CLEAN_CTE + """,
terms AS (SELECT rank, term FROM tfidf WHERE field = 'function_text'),
docs AS (
  SELECT DISTINCT row_no, report_no, year, unnest(regexp_extract_all(lower(function_text), '[\\pL\\pN_]{2,}')) AS term
  FROM clean WHERE year IS NOT NULL
)
SELECT year, rank AS term_rank, term, count(*) AS filings
FROM docs JOIN terms USING (term) GROUP BY year, rank, term"""

REGISTRY_SEARCH_SQL = "WITH " + CLEAN_CTE + """,
found AS (SELECT *, row_number() OVER (ORDER BY row_no, report_no) AS place
          FROM clean WHERE contains(lower(name), 'bifidus'))
SELECT place, CAST((place - 1) // 5 + 1 AS BIGINT) AS page, report_no, name, maker, shelf_life,
       left(function_text, 150) || '...' AS function_short, left(materials, 100) || '...' AS materials_short
FROM found"""

REGISTRY_STATISTICS_SQL = "WITH " + CLEAN_CTE.replace(_DATE.format(c="updated"), _DATE.format(c="left(updated, 8)")) + """,
filled AS (SELECT coalesce(year, 2004) AS year, coalesce(month, 3) AS month, coalesce(update_gap_days, 0) AS update_gap_days,
                  form, maker, shelf_life FROM clean)
""" + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, {_STATS.format(v=c)}, NULL::BIGINT AS n_distinct, NULL::VARCHAR AS top, "
     "NULL::BIGINT AS freq FROM filled\n" for c in ("year", "month", "update_gap_days")]
    + [f"SELECT '{c}', count(*), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(DISTINCT {c}), "
       f"(SELECT {c} FROM filled GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), "
       f"(SELECT count(*) FROM filled GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) FROM filled\n"
       for c in ("form", "maker", "shelf_life")])


CATALOG_REGISTRATION_SQL = "WITH " + CLEAN_CTE + """,
foods AS (SELECT DISTINCT code, name, trim(regexp_replace(lower(nfc_normalize(name)), '\\s+', ' ', 'g')) AS own FROM food_catalog),
filed AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '\\s+', ' ', 'g')) AS own FROM clean),
matched AS (
  SELECT f.code, c.*, row_number() OVER (PARTITION BY f.code ORDER BY c.approved_date DESC NULLS LAST, c.report_no, c.row_no) AS k
  FROM foods f JOIN filed c ON c.own = f.own AND f.own <> ''),
counted AS (SELECT code, count(DISTINCT report_no) AS filings FROM matched GROUP BY code)
SELECT f.code, f.name, m.code IS NOT NULL AS registered, coalesce(n.filings, 0) AS filings, m.report_no, m.maker AS filed_maker,
       m.approved_date, m.function_text
FROM foods f LEFT JOIN matched m ON m.code = f.code AND m.k = 1 LEFT JOIN counted n ON n.code = f.code"""
