"""Media-monitoring jobs agree with their reference SQL on regular and odd test tables."""

from __future__ import annotations

import pytest

from sifter.plans import monitoring
from sifter.plans import monitoring_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("land_search_hits", monitoring.land_search_hits, sql.LAND_SEARCH_HITS_SQL),
    ("normalize_shop_hits", monitoring.normalize_shop_hits, sql.NORMALIZE_SHOP_HITS_SQL),
    ("normalize_blog_hits", monitoring.normalize_blog_hits, sql.NORMALIZE_BLOG_HITS_SQL),
    ("normalize_cafe_hits", monitoring.normalize_cafe_hits, sql.NORMALIZE_CAFE_HITS_SQL),
    ("shop_price_summary", monitoring.shop_price_summary, sql.SHOP_PRICE_SUMMARY_SQL),
    ("shop_price_box_stats", monitoring.shop_price_box_stats, sql.SHOP_PRICE_BOX_STATS_SQL),
    ("shop_mean_price_by_keyword", monitoring.shop_mean_price_by_keyword, sql.SHOP_MEAN_PRICE_BY_KEYWORD_SQL),
    ("top_mall_share", monitoring.top_mall_share, sql.TOP_MALL_SHARE_SQL),
    ("shop_brand_share", monitoring.shop_brand_share, sql.SHOP_BRAND_SHARE_SQL),
    ("result_page", monitoring.result_page, sql.RESULT_PAGE_SQL),
    ("source_summary", monitoring.source_summary, sql.SOURCE_SUMMARY_SQL),
    ("daily_mentions", monitoring.daily_mentions, sql.DAILY_MENTIONS_SQL),
    ("top_sources", monitoring.top_sources, sql.TOP_SOURCES_SQL),
    ("mention_trend_index", monitoring.mention_trend_index, sql.MENTION_TREND_INDEX_SQL),
    ("split_keyword_params", monitoring.split_keyword_params, sql.SPLIT_KEYWORD_PARAMS_SQL),
    ("flatten_trend_series", monitoring.flatten_trend_series, sql.FLATTEN_TREND_SERIES_SQL),
    ("align_trend_series", monitoring.align_trend_series, sql.ALIGN_TREND_SERIES_SQL),
    ("trend_series_summary", monitoring.trend_series_summary, sql.TREND_SERIES_SUMMARY_SQL),
    ("parse_annotations", monitoring.parse_annotations, sql.PARSE_ANNOTATIONS_SQL),
    ("attach_annotations", monitoring.attach_annotations, sql.ATTACH_ANNOTATIONS_SQL),
    ("sentiment_ratio", monitoring.sentiment_ratio, sql.SENTIMENT_RATIO_SQL),
    ("stale_annotation_groups", monitoring.stale_annotation_groups, sql.STALE_ANNOTATION_GROUPS_SQL),
    ("hit_changes_between_fetches", monitoring.hit_changes_between_fetches, sql.HIT_CHANGES_BETWEEN_FETCHES_SQL),
    ("keyword_monitoring_overview", monitoring.keyword_monitoring_overview, sql.KEYWORD_MONITORING_OVERVIEW_SQL),
    ("search_document_index", monitoring.search_document_index, sql.SEARCH_DOCUMENT_INDEX_SQL),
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
