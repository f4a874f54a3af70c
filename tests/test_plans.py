"""Physical-plan properties that matter at scale, checked on every (spark, root) job:
no cartesian products, nested-loop joins only against a broadcast side, Python
evaluation only where the JVM has no equivalent, and per-group top-n limited
before the shuffle."""

from __future__ import annotations

import inspect

import pytest

from sifter.plans import baskets, catalog, market, monitoring, registry, retention
from tests.conftest import data_root

# Jobs that write published tables or run streams are covered by their own tests.
WRITES = {"score_customers", "retention_refresh", "export_scored_customers_csv", "land_search_hits",
          "parse_annotations", "flatten_trend_series", "keyword_monitoring_overview",
          "model_sentiment_annotation", "land_registry_filings", "validate_registry_responses",
          "registry_report", "market_report", "listing_price_history"}
# Entity decoding of news text and Unicode composition of names need Python (pandas UDFs).
PYTHON_ALLOWED = {"normalize_news_hits", "keyword_weights", "lexicon_sentiment", "catalog_registration", "reputation_index"}
GROUP_TOP_N = {"result_page", "keyword_weights", "top_sources", "recommend_by_goal", "gift_curation",
               "recommend_by_checkup", "registry_curation", "registry_function_tfidf", "rising_keywords"}


def _jobs():
    out = []
    for mod in (retention, monitoring, market, catalog, baskets, registry):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in WRITES:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append((name, fn))
    return out


JOBS = _jobs()


def test_every_area_has_jobs():
    assert len(JOBS) > 70


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, name, job):
    df = job(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        assert "BroadcastExchange" in plan or "BroadcastQueryStage" in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan
    if name in GROUP_TOP_N:
        assert "WindowGroupLimit" in plan
