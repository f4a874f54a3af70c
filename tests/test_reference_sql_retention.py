"""Retention jobs agree with their reference SQL on regular and odd test tables."""

from __future__ import annotations

import pytest

from sifter.plans import retention
from sifter.plans import retention_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("score_customers", retention.score_customers, sql.SCORE_CUSTOMERS_SQL),
    ("apply_retention_marks", retention.apply_retention_marks, sql.APPLY_RETENTION_MARKS_SQL),
    ("top_outflow_customers", retention.top_outflow_customers, sql.TOP_OUTFLOW_CUSTOMERS_SQL),
    ("segment_kpis", retention.segment_kpis, sql.SEGMENT_KPIS_SQL),
    ("campaign_kpis", retention.campaign_kpis, sql.CAMPAIGN_KPIS_SQL),
    ("risk_level_counts", retention.risk_level_counts, sql.RISK_LEVEL_COUNTS_SQL),
    ("retention_refresh", retention.retention_refresh, sql.RETENTION_REFRESH_SQL),
    ("formatted_priority_list", retention.formatted_priority_list, sql.FORMATTED_PRIORITY_LIST_SQL),
    ("yield_scenarios", retention.yield_scenarios, sql.YIELD_SCENARIOS_SQL),
    ("personalized_messages", retention.personalized_messages, sql.PERSONALIZED_MESSAGES_SQL),
    ("customer_theme_offers", retention.customer_theme_offers, sql.CUSTOMER_THEME_OFFERS_SQL),
    ("customer_theme_scores_long", retention.customer_theme_scores_long, sql.CUSTOMER_THEME_SCORES_LONG_SQL),
    ("sector_top_customers", retention.sector_top_customers, sql.SECTOR_TOP_CUSTOMERS_SQL),
    ("sector_summary", retention.sector_summary, sql.SECTOR_SUMMARY_SQL),
    ("age_band_risk", retention.age_band_risk, sql.AGE_BAND_RISK_SQL),
    ("theme_interest_means", retention.theme_interest_means, sql.THEME_INTEREST_MEANS_SQL),
    ("riskiest_job", retention.riskiest_job, sql.RISKIEST_JOB_SQL),
    ("job_risk_crosstab", retention.job_risk_crosstab, sql.JOB_RISK_CROSSTAB_SQL),
    ("balance_histogram", retention.balance_histogram, sql.BALANCE_HISTOGRAM_SQL),
    ("sector_score_histogram", retention.sector_score_histogram, sql.SECTOR_SCORE_HISTOGRAM_SQL),
    ("latest_customer_action", retention.latest_customer_action, sql.LATEST_CUSTOMER_ACTION_SQL),
    ("customer_search", retention.customer_search, sql.CUSTOMER_SEARCH_SQL),
    ("segment_filter_domains", retention.segment_filter_domains, sql.SEGMENT_FILTER_DOMAINS_SQL),
    ("theme_outflow_totals", retention.theme_outflow_totals, sql.THEME_OUTFLOW_TOTALS_SQL),
    ("job_balance_means", retention.job_balance_means, sql.JOB_BALANCE_MEANS_SQL),
    ("export_scored_customers_csv", retention.export_scored_customers_csv, sql.EXPORT_SCORED_CUSTOMERS_CSV_SQL),
    ("retention_outcomes", retention.retention_outcomes, sql.RETENTION_OUTCOMES_SQL),
    ("outreach_list", retention.outreach_list, sql.OUTREACH_LIST_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, roots, name, job, query):
    for root in roots:
        df = job(spark, root)
        con = duck_for(root)
        want = con.execute(query)
        want_cols = [d[0] for d in want.description]
        assert df.columns == want_cols, f"{name}: columns {df.columns} vs {want_cols}"
        assert_same_rows(df.collect(), want.fetchall(), df.columns, f"{name} @ {root}")
