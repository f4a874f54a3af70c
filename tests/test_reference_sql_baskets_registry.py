"""Basket and registry jobs agree with their reference SQL on regular and odd test tables."""

from __future__ import annotations

import pytest

from sifter.plans import baskets, registry
from sifter.plans import baskets_sql as bsql
from sifter.plans import registry_sql as rsql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("basket_state", baskets.basket_state, bsql.BASKET_STATE_SQL),
    ("enrich_basket", baskets.enrich_basket, bsql.ENRICH_BASKET_SQL),
    ("basket_totals", baskets.basket_totals, bsql.BASKET_TOTALS_SQL),
    ("basket_flags", baskets.basket_flags, bsql.BASKET_FLAGS_SQL),
    ("intake_slots", baskets.intake_slots, bsql.INTAKE_SLOTS_SQL),
    ("interaction_rules", baskets.interaction_rules, bsql.INTERACTION_RULES_SQL),
    ("basket_safety_report", baskets.basket_safety_report, bsql.BASKET_SAFETY_REPORT_SQL),
    ("validate_registry_responses", registry.validate_registry_responses, rsql.VALIDATE_REGISTRY_RESPONSES_SQL),
    ("land_registry_filings", registry.land_registry_filings, rsql.LAND_REGISTRY_FILINGS_SQL),
    ("clean_registry_filings", registry.clean_registry_filings, rsql.CLEAN_REGISTRY_FILINGS_SQL),
    ("registry_calendar_counts", registry.registry_calendar_counts, rsql.REGISTRY_CALENDAR_COUNTS_SQL),
    ("registry_form_year_stats", registry.registry_form_year_stats, rsql.REGISTRY_FORM_YEAR_STATS_SQL),
    ("registry_maker_form_crosstab", registry.registry_maker_form_crosstab, rsql.REGISTRY_MAKER_FORM_CROSSTAB_SQL),
    ("registry_shelf_life_top", registry.registry_shelf_life_top, rsql.REGISTRY_SHELF_LIFE_TOP_SQL),
    ("registry_update_gap", registry.registry_update_gap, rsql.REGISTRY_UPDATE_GAP_SQL),
    ("registry_function_tfidf", registry.registry_function_tfidf, rsql.REGISTRY_FUNCTION_TFIDF_SQL),
    ("registry_search", registry.registry_search, rsql.REGISTRY_SEARCH_SQL),
    ("registry_statistics", registry.registry_statistics, rsql.REGISTRY_STATISTICS_SQL),
    ("registry_curation", registry.registry_curation, rsql.REGISTRY_CURATION_SQL),
    ("registry_function_by_year", registry.registry_function_by_year, rsql.REGISTRY_FUNCTION_BY_YEAR_SQL),
    ("ingredient_pairs", baskets.ingredient_pairs, bsql.INGREDIENT_PAIRS_SQL),
    ("safe_recommendations", baskets.safe_recommendations, bsql.SAFE_RECOMMENDATIONS_SQL),
    ("catalog_registration", registry.catalog_registration, rsql.CATALOG_REGISTRATION_SQL),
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
