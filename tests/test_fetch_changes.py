"""Comparing the newest fetches of a search, and how often the monitoring jobs read their table.
Responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from sifter.plans import monitoring
from sifter.sources.tables import SCHEMAS, table_path
from tests.conftest import data_root


def test_only_fetches_of_the_same_search_are_compared(spark):
    def fetch(number, keyword, sort, start, mall):
        body = '{"items":[{"title":"a","mallName":"%s"}]}' % mall
        return number, dt.datetime(2024, 3, number), "shop", keyword, sort, start, None, body
    rows = [fetch(1, "page", "sim", 1, "m"), fetch(2, "page", "sim", 101, "n"), fetch(3, "page", "date", 1, "o"),
            fetch(4, "mall", "sim", 1, "m"), fetch(5, "mall", "sim", 1, "n"),
            fetch(6, "same", "sim", 1, "m"), fetch(7, "same", "sim", 1, "m")]
    root = tempfile.mkdtemp(prefix="sifter-fetches-")
    spark.createDataFrame(rows, SCHEMAS["search_responses"]).write.parquet(table_path(root, "search_responses"))
    got = sorted((r["keyword"], r["sort"], r["start"], r["status"])
                 for r in monitoring.hit_changes_between_fetches(spark, root).collect())
    assert got == [("mall", "sim", 1, "changed"), ("page", "date", 1, "added"), ("page", "sim", 1, "added"),
                   ("page", "sim", 101, "added"), ("same", "sim", 1, "unchanged")]


@pytest.mark.parametrize("job", [monitoring.source_summary, monitoring.top_sources, monitoring.daily_mentions,
                                 monitoring.keyword_weights])
def test_responses_are_scanned_once(spark, job):
    plan = job(spark, data_root("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "response_id" in line for line in plan.splitlines()) == 1
