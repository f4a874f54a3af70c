"""Reference SQL (DuckDB dialect) for the streaming jobs.

After a stream has consumed a whole table, its result equals the batch job
over that table, so each constant is the batch job's SQL.
"""

from sifter.plans.baskets_sql import BASKET_STATE_SQL
from sifter.plans.monitoring_sql import LAND_SEARCH_HITS_SQL
from sifter.plans.retention_sql import CAMPAIGN_KPIS_SQL

STREAM_BASKET_STATE_SQL = BASKET_STATE_SQL

STREAM_CAMPAIGN_KPIS_SQL = CAMPAIGN_KPIS_SQL

STREAM_SEARCH_LANDING_SQL = LAND_SEARCH_HITS_SQL

STREAM_RETAINED_CUSTOMERS_SQL = """
SELECT customer_id, min(marked_at) AS first_marked_at, count(*) AS marks
FROM retention_marks GROUP BY customer_id"""
