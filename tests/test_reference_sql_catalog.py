"""Catalog jobs agree with their reference SQL on regular and odd test tables."""

from __future__ import annotations

import pytest

from sifter.plans import catalog
from sifter.plans import catalog_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("dedup_catalog_by_code", catalog.dedup_catalog_by_code, sql.DEDUP_CATALOG_BY_CODE_SQL),
    ("fill_catalog_missing", catalog.fill_catalog_missing, sql.FILL_CATALOG_MISSING_SQL),
    ("catalog_profile", catalog.catalog_profile, sql.CATALOG_PROFILE_SQL),
    ("describe_catalog_numeric", catalog.describe_catalog_numeric, sql.DESCRIBE_CATALOG_NUMERIC_SQL),
    ("describe_catalog_categorical", catalog.describe_catalog_categorical, sql.DESCRIBE_CATALOG_CATEGORICAL_SQL),
    ("catalog_duplicate_count", catalog.catalog_duplicate_count, sql.CATALOG_DUPLICATE_COUNT_SQL),
    ("nutrient_correlation_matrix", catalog.nutrient_correlation_matrix, sql.NUTRIENT_CORRELATION_MATRIX_SQL),
    ("nutrient_pair_correlation", catalog.nutrient_pair_correlation, sql.NUTRIENT_PAIR_CORRELATION_SQL),
    ("energy_histogram", catalog.energy_histogram, sql.ENERGY_HISTOGRAM_SQL),
    ("energy_density_curve", catalog.energy_density_curve, sql.ENERGY_DENSITY_CURVE_SQL),
    ("energy_box_by_category", catalog.energy_box_by_category, sql.ENERGY_BOX_BY_CATEGORY_SQL),
    ("catalog_top_shares", catalog.catalog_top_shares, sql.CATALOG_TOP_SHARES_SQL),
    ("catalog_category_nutrients", catalog.catalog_category_nutrients, sql.CATALOG_CATEGORY_NUTRIENTS_SQL),
    ("catalog_name_tfidf", catalog.catalog_name_tfidf, sql.CATALOG_NAME_TFIDF_SQL),
    ("catalog_product_scores", catalog.catalog_product_scores, sql.CATALOG_PRODUCT_SCORES_SQL),
    ("catalog_term_matches", catalog.catalog_term_matches, sql.CATALOG_TERM_MATCHES_SQL),
    ("recommend_by_goal", catalog.recommend_by_goal, sql.RECOMMEND_BY_GOAL_SQL),
    ("gift_curation", catalog.gift_curation, sql.GIFT_CURATION_SQL),
    ("catalog_head_tail", catalog.catalog_head_tail, sql.CATALOG_HEAD_TAIL_SQL),
    ("catalog_sample", catalog.catalog_sample, sql.CATALOG_SAMPLE_SQL),
    ("first_distinct_names", catalog.first_distinct_names, sql.FIRST_DISTINCT_NAMES_SQL),
    ("checkup_ingredients", catalog.checkup_ingredients, sql.CHECKUP_INGREDIENTS_SQL),
    ("recommend_by_checkup", catalog.recommend_by_checkup, sql.RECOMMEND_BY_CHECKUP_SQL),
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


def test_foods_for_checkups_are_joined_without_shuffling_users_by_ingredient(spark, roots):
    plan = catalog.recommend_by_checkup(spark, roots[0])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(ingredient" not in plan
