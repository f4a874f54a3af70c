"""Reference SQL (DuckDB dialect) for the retention jobs, used to cross-check them.

Each constant states in plain SQL what the job of the same name returns,
over the raw tables registered as views under their own names.
"""

# Scored customers: exact repeats collapsed, job type trimmed and lower-cased,
# risk score, dominant theme, risk level, outflow at risk and balance tier.
SCORED_CTE = """
scored AS (
  SELECT customer_id, name, age,
         lower(regexp_replace(job_type, '^\\s+|\\s+$', '', 'g')) AS job_type,
         avg_balance, transfer_ratio, semiconductor, defense, battery, reit, finance,
         (transfer_ratio * 0.6e0 + (semiconductor + battery) / 200e0 * 0.4e0) * 100e0 AS risk_score,
         CASE greatest(semiconductor, defense, battery, reit, finance)
           WHEN semiconductor THEN 'semiconductor' WHEN defense THEN 'defense'
           WHEN battery THEN 'battery' WHEN reit THEN 'reit' WHEN finance THEN 'finance' END AS theme,
         CASE WHEN (transfer_ratio * 0.6e0 + (semiconductor + battery) / 200e0 * 0.4e0) * 100e0 > 60 THEN 'high'
              WHEN (transfer_ratio * 0.6e0 + (semiconductor + battery) / 200e0 * 0.4e0) * 100e0 >= 40 THEN 'medium'
              ELSE 'low' END AS risk_level,
         CAST(trunc(avg_balance * transfer_ratio) AS BIGINT) AS outflow_at_risk,
         CASE WHEN avg_balance >= 90000000 THEN 'royal' WHEN avg_balance >= 75000000 THEN 'gold'
              WHEN avg_balance >= 60000000 THEN 'top' WHEN avg_balance >= 45000000 THEN 'ace'
              ELSE 'prime' END AS balance_tier
  FROM (SELECT DISTINCT * FROM bank_customers)
)"""

# Scored customers with retention marks applied.
RETAINED_CTE = SCORED_CTE + """,
marked AS (SELECT DISTINCT customer_id FROM retention_marks WHERE customer_id IS NOT NULL),
retained AS (
  SELECT s.customer_id, s.name, s.age, s.job_type, s.avg_balance,
         CASE WHEN m.customer_id IS NULL THEN s.transfer_ratio ELSE 0.0e0 END AS transfer_ratio,
         s.semiconductor, s.defense, s.battery, s.reit, s.finance,
         CASE WHEN m.customer_id IS NULL THEN s.risk_score ELSE 0.0e0 END AS risk_score,
         s.theme,
         CASE WHEN m.customer_id IS NULL THEN s.risk_level ELSE 'low' END AS risk_level,
         CASE WHEN m.customer_id IS NULL THEN s.outflow_at_risk ELSE 0 END AS outflow_at_risk,
         s.balance_tier, m.customer_id IS NOT NULL AS retained
  FROM scored s LEFT JOIN marked m ON s.customer_id = m.customer_id
)"""

SCORE_CUSTOMERS_SQL = "WITH " + SCORED_CTE + " SELECT * FROM scored"

APPLY_RETENTION_MARKS_SQL = "WITH " + RETAINED_CTE + """
SELECT customer_id, avg_balance, theme, transfer_ratio, risk_score, risk_level, outflow_at_risk, retained
FROM retained"""

TOP_OUTFLOW_CUSTOMERS_SQL = "WITH " + RETAINED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY outflow_at_risk DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, job_type, avg_balance, transfer_ratio, risk_score, risk_level, theme, outflow_at_risk
FROM retained WHERE outflow_at_risk IS NOT NULL
ORDER BY outflow_at_risk DESC, customer_id LIMIT 10"""

SEGMENT_KPIS_SQL = "WITH " + RETAINED_CTE + """,
groups AS (
  SELECT job_type, r.* EXCLUDE (job_type) FROM retained r WHERE job_type IS NOT NULL
  UNION ALL SELECT 'all' AS job_type, r.* EXCLUDE (job_type) FROM retained r
),
modes AS (
  SELECT job_type, theme FROM (
    SELECT job_type, theme, row_number() OVER (PARTITION BY job_type ORDER BY count(*) DESC, theme) AS k
    FROM groups WHERE theme IS NOT NULL GROUP BY job_type, theme) WHERE k = 1
)
SELECT g.job_type, count(*) AS customers, CAST(sum(avg_balance) AS BIGINT) AS total_balance,
       sum(avg_balance) / 1e8 AS total_balance_100m, avg(avg_balance) AS mean_balance,
       count(*) FILTER (WHERE risk_level = 'high') AS high_risk,
       100.0e0 * count(*) FILTER (WHERE risk_level = 'high') / count(*) AS high_risk_pct,
       CAST(sum(outflow_at_risk) AS BIGINT) AS total_outflow, avg(age) AS mean_age,
       any_value(m.theme) AS top_theme
FROM groups g LEFT JOIN modes m ON g.job_type = m.job_type
GROUP BY g.job_type"""

CAMPAIGN_KPIS_SQL = """
SELECT agent_id, count(DISTINCT event_id) AS actions,
       least(98.5e0, 75.0e0 + 2.0e0 * count(DISTINCT event_id)) AS defense_rate,
       least(100.0e0, 81.2e0 + 1.1e0 * count(DISTINCT event_id)) AS target_achievement
FROM crm_actions GROUP BY agent_id"""

RISK_LEVEL_COUNTS_SQL = "WITH " + RETAINED_CTE + """,
levels(risk_level) AS (VALUES ('high'), ('medium'), ('low'))
SELECT l.risk_level, count(r.customer_id) AS customers,
       100.0e0 * count(r.customer_id) / (SELECT count(*) FROM retained) AS pct
FROM levels l LEFT JOIN retained r ON r.risk_level = l.risk_level
GROUP BY l.risk_level"""

RETENTION_REFRESH_SQL = "WITH " + RETAINED_CTE + """
SELECT customer_id, job_type, avg_balance, transfer_ratio, risk_score, theme, risk_level,
       outflow_at_risk, balance_tier, retained
FROM retained WHERE regexp_full_match(customer_id, 'C[0-9]+')"""

FORMATTED_PRIORITY_LIST_SQL = "WITH " + RETAINED_CTE + """,
top AS (
  SELECT CAST(row_number() OVER (ORDER BY outflow_at_risk DESC, customer_id) AS INTEGER) AS rank, *
  FROM retained WHERE outflow_at_risk IS NOT NULL ORDER BY outflow_at_risk DESC, customer_id LIMIT 10
)
SELECT rank, customer_id, name || ' (' || customer_id || ')' AS label,
       format('{:,}', avg_balance) || ' 원' AS balance_text,
       format('{:,}', outflow_at_risk) || ' 원' AS outflow_text,
       printf('%.1f', transfer_ratio * 100) || '%' AS ratio_text,
       printf('%.1f', risk_score) || '%' AS score_text
FROM top"""

YIELD_SCENARIOS_SQL = "WITH " + SCORED_CTE + """,
w AS (
  SELECT customer_id, avg_balance AS b, transfer_ratio AS r,
         least(greatest(outflow_at_risk, 0), greatest(avg_balance, 0)) AS w
  FROM scored WHERE avg_balance IS NOT NULL AND transfer_ratio IS NOT NULL
),
y AS (
  SELECT customer_id, w, b * (1 - r) * 0.02e0 + b * r * 0.015e0 AS current_yield,
         (b - w - greatest(0.0e0, b * r - w)) * 0.02e0 + greatest(0.0e0, b * r - w) * 0.015e0
           + w * 0.075e0 AS proposed_yield
  FROM w
)
SELECT customer_id, CAST(w AS BIGINT) AS offer, current_yield, proposed_yield,
       proposed_yield - current_yield AS gain,
       CASE WHEN w > 0 THEN CAST(trunc(w * 0.075e0 * 0.154e0) AS BIGINT) ELSE 0 END AS tax_saving
FROM y"""

PERSONALIZED_MESSAGES_SQL = "WITH " + SCORED_CTE + """,
lead AS (SELECT theme, min(product) AS product, min(template) AS template
         FROM theme_offers WHERE position = 1 GROUP BY theme),
base AS (
  SELECT s.customer_id, s.theme, s.transfer_ratio,
         least(greatest(s.outflow_at_risk, 0), greatest(s.avg_balance, 0)) AS w,
         coalesce(l.product, d.product) AS product,
         CASE WHEN l.product IS NOT NULL THEN l.template ELSE d.template END AS template
  FROM scored s
  LEFT JOIN lead l ON l.theme = s.theme AND l.theme <> 'default'
  LEFT JOIN lead d ON d.theme = 'default'
  WHERE s.avg_balance IS NOT NULL AND s.transfer_ratio IS NOT NULL
)
SELECT customer_id, theme, product,
       replace(replace(replace(template, '{product}', product),
                       '{transfer_pct}', printf('%.1f', transfer_ratio * 100)),
               '{tax_saving}', CAST(CASE WHEN w > 0 THEN CAST(trunc(w * 0.075e0 * 0.154e0) AS BIGINT)
                                         ELSE 0 END AS VARCHAR)) AS message
FROM base"""

CUSTOMER_THEME_OFFERS_SQL = "WITH " + SCORED_CTE + """,
lists AS (SELECT theme, list(product ORDER BY position) AS products
          FROM theme_offers WHERE theme <> 'default' GROUP BY theme)
SELECT s.customer_id, s.theme, coalesce(l.products, []::VARCHAR[]) AS products
FROM scored s LEFT JOIN lists l ON s.theme = l.theme"""

CUSTOMER_THEME_SCORES_LONG_SQL = "WITH " + SCORED_CTE + """
SELECT customer_id, theme, score FROM (
  SELECT customer_id, 'semiconductor' AS theme, semiconductor AS score FROM scored
  UNION ALL SELECT customer_id, 'defense', defense FROM scored
  UNION ALL SELECT customer_id, 'battery', battery FROM scored
  UNION ALL SELECT customer_id, 'reit', reit FROM scored
  UNION ALL SELECT customer_id, 'finance', finance FROM scored)"""

SECTOR_SUMMARY_SQL = "WITH " + SCORED_CTE + """,
long AS (
  SELECT 'semiconductor' AS sector, semiconductor AS score, theme, avg_balance FROM scored
  UNION ALL SELECT 'defense', defense, theme, avg_balance FROM scored
  UNION ALL SELECT 'battery', battery, theme, avg_balance FROM scored
  UNION ALL SELECT 'reit', reit, theme, avg_balance FROM scored
  UNION ALL SELECT 'finance', finance, theme, avg_balance FROM scored
)
SELECT sector, avg(score) AS mean_score, count(score) AS scored,
       count(*) FILTER (WHERE score >= 60) AS high_interest,
       CASE WHEN count(score) = 0 THEN NULL
            ELSE 100.0e0 * count(*) FILTER (WHERE score >= 60) / count(score) END AS high_interest_pct,
       CAST(coalesce(sum(avg_balance) FILTER (WHERE theme = sector), 0) AS BIGINT) AS theme_balance
FROM long GROUP BY sector"""

AGE_BAND_RISK_SQL = "WITH " + SCORED_CTE + """
SELECT CAST(floor(age / 5) * 5 AS BIGINT) AS age_band, count(DISTINCT customer_id) AS customers,
       avg(risk_score) AS mean_risk_score
FROM scored WHERE age IS NOT NULL GROUP BY 1"""

THEME_INTEREST_MEANS_SQL = "WITH " + SCORED_CTE + """,
m AS (
  SELECT 'semiconductor' AS theme, 1 AS o, avg(semiconductor) AS mean_score FROM scored
  UNION ALL SELECT 'defense', 2, avg(defense) FROM scored
  UNION ALL SELECT 'battery', 3, avg(battery) FROM scored
  UNION ALL SELECT 'reit', 4, avg(reit) FROM scored
  UNION ALL SELECT 'finance', 5, avg(finance) FROM scored
)
SELECT theme, mean_score, CAST(row_number() OVER (ORDER BY mean_score DESC NULLS LAST, o) AS INTEGER) AS rank
FROM m"""

RISKIEST_JOB_SQL = "WITH " + SCORED_CTE + """
SELECT job_type, avg(risk_score) AS mean_risk_score FROM scored
WHERE job_type IS NOT NULL GROUP BY job_type HAVING avg(risk_score) IS NOT NULL
ORDER BY mean_risk_score DESC, job_type LIMIT 1"""

JOB_RISK_CROSSTAB_SQL = "WITH " + RETAINED_CTE + """
SELECT job_type, count(*) FILTER (WHERE risk_level = 'high') AS high,
       count(*) FILTER (WHERE risk_level = 'medium') AS medium,
       count(*) FILTER (WHERE risk_level = 'low') AS low
FROM retained WHERE job_type IS NOT NULL GROUP BY job_type"""

BALANCE_HISTOGRAM_SQL = "WITH " + SCORED_CTE + """,
v AS (SELECT CAST(avg_balance AS DOUBLE) AS v FROM scored WHERE avg_balance IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 30 AS lower,
                CASE WHEN i = 30 THEN hi ELSE lo + i * (hi - lo) / 30 END AS upper
         FROM b, range(1, 31) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.v >= bins.lower AND (v.v < bins.upper OR (bins.bin = 30 AND v.v <= bins.upper))) AS customers
FROM bins"""

SECTOR_SCORE_HISTOGRAM_SQL = "WITH " + RETAINED_CTE + """,
long AS (
  SELECT 'semiconductor' AS sector, risk_level, CAST(semiconductor AS DOUBLE) AS v FROM retained
  UNION ALL SELECT 'defense', risk_level, defense FROM retained
  UNION ALL SELECT 'battery', risk_level, battery FROM retained
  UNION ALL SELECT 'reit', risk_level, reit FROM retained
  UNION ALL SELECT 'finance', risk_level, finance FROM retained
),
vals AS (SELECT * FROM long WHERE v IS NOT NULL),
b AS (SELECT sector, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals GROUP BY sector),
bins AS (SELECT sector, lv.risk_level, CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 25 AS lower,
                CASE WHEN i = 25 THEN hi ELSE lo + i * (hi - lo) / 25 END AS upper
         FROM b, range(1, 26) t(i), (VALUES ('high'), ('medium'), ('low')) lv(risk_level))
SELECT sector, risk_level, bin, lower, upper,
       (SELECT count(*) FROM vals WHERE vals.sector = bins.sector AND vals.risk_level = bins.risk_level
          AND vals.v >= bins.lower AND (vals.v < bins.upper OR (bins.bin = 25 AND vals.v <= bins.upper))) AS customers
FROM bins"""

LATEST_CUSTOMER_ACTION_SQL = """
WITH a AS (
  SELECT event_id, ts, agent_id, customer_id,
         lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel FROM crm_actions
)
SELECT agent_id, event_id, ts, customer_id, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY ts DESC, event_id DESC) AS k
  FROM a WHERE channel IN ('email', 'sms', 'call')) WHERE k = 1"""

CUSTOMER_SEARCH_SQL = "WITH " + SCORED_CTE + """
SELECT customer_id, name, job_type, avg_balance, risk_score, risk_level, theme, outflow_at_risk
FROM scored
WHERE coalesce(regexp_matches(customer_id, '0{3}12[0-9]$', 'i'), false)
   OR coalesce(regexp_matches(name, '0{3}12[0-9]$', 'i'), false)"""

SEGMENT_FILTER_DOMAINS_SQL = "WITH " + SCORED_CTE + """
SELECT DISTINCT 'job_type' AS column_name, job_type AS value, NULL::DOUBLE AS low, NULL::DOUBLE AS high
  FROM scored WHERE job_type IS NOT NULL
UNION ALL SELECT DISTINCT 'theme', theme, NULL, NULL FROM scored WHERE theme IS NOT NULL
UNION ALL SELECT DISTINCT 'risk_level', risk_level, NULL, NULL FROM scored WHERE risk_level IS NOT NULL
UNION ALL SELECT 'avg_balance', NULL, min(avg_balance), max(avg_balance) FROM scored
UNION ALL SELECT 'transfer_ratio', NULL, min(transfer_ratio), max(transfer_ratio) FROM scored"""

THEME_OUTFLOW_TOTALS_SQL = "WITH " + RETAINED_CTE + """
SELECT theme, count(*) AS customers, CAST(sum(outflow_at_risk) AS BIGINT) AS total_outflow,
       CAST(sum(avg_balance) AS BIGINT) AS total_balance
FROM retained WHERE theme IS NOT NULL GROUP BY theme"""

JOB_BALANCE_MEANS_SQL = "WITH " + SCORED_CTE + """
SELECT job_type, avg(avg_balance) AS mean_balance FROM scored
WHERE job_type IS NOT NULL GROUP BY job_type"""

# The CSV export reads back exactly the scored table.
EXPORT_SCORED_CUSTOMERS_CSV_SQL = SCORE_CUSTOMERS_SQL

SECTOR_TOP_CUSTOMERS_SQL = "WITH " + RETAINED_CTE + """,
scores AS (UNPIVOT retained ON semiconductor, defense, battery, reit, finance INTO NAME sector VALUE score)
SELECT sector, CAST(row_number() OVER (PARTITION BY sector ORDER BY score DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, job_type, avg_balance, transfer_ratio, score, risk_level
FROM scores QUALIFY rank <= 5"""

RETENTION_OUTCOMES_SQL = "WITH " + SCORED_CTE + """,
contacts AS (SELECT agent_id, customer_id, min(ts) AS first_contact FROM crm_actions WHERE customer_id IS NOT NULL GROUP BY ALL),
outcomes AS (
  SELECT c.*, EXISTS (SELECT 1 FROM retention_marks m WHERE m.customer_id = c.customer_id AND m.marked_at >= c.first_contact) AS is_kept
  FROM contacts c)
SELECT agent_id, count(*) AS contacted, count(*) FILTER (WHERE is_kept) AS kept,
       100.0e0 * count(*) FILTER (WHERE is_kept) / count(*) AS defense_rate,
       CAST(coalesce(sum(outflow_at_risk) FILTER (WHERE is_kept), 0) AS BIGINT) AS kept_outflow
FROM outcomes LEFT JOIN scored USING (customer_id) GROUP BY agent_id"""

OUTREACH_LIST_SQL = "WITH " + RETAINED_CTE + ", messages AS (" + PERSONALIZED_MESSAGES_SQL + """),
contacts AS (
  SELECT DISTINCT customer_id, event_id, ts, agent_id, lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel FROM crm_actions),
last AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS contacts,
         row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, event_id DESC) AS k
  FROM contacts WHERE channel IN ('email', 'sms', 'call'))
SELECT r.customer_id, r.name, r.job_type, r.theme, r.risk_score, r.outflow_at_risk, coalesce(l.contacts, 0) AS contacts,
       l.ts AS last_contact_at, l.channel AS last_channel, l.agent_id AS last_agent_id, m.message
FROM retained r LEFT JOIN last l ON l.customer_id = r.customer_id AND l.k = 1
LEFT JOIN messages m ON m.customer_id = r.customer_id
WHERE r.risk_level = 'high'"""
