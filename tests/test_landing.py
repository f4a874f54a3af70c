"""Incremental landing of search responses, on bodies made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from sifter.plans import monitoring
from sifter.sources import responses as rs
from tests.test_responses import SEARCH_ROWS, SEARCH_SCHEMA


def _responses(spark, numbers, day=1):
    body = '{"items":[{"title":"a","bloggername":"n%d"},{"title":"b"}]}'
    return spark.createDataFrame([(i, dt.datetime(2024, 3, day), "blog", "omega", None, body % i if i % 5 else "broken") for i in numbers], SEARCH_SCHEMA)


def _files(folder):
    return {os.path.join(path, name): os.path.getmtime(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names}


def test_a_second_run_lands_only_what_is_new(spark, scratch_dir):
    target = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    first, more = _responses(spark, range(100)), _responses(spark, range(100, 110), day=2)
    rs.land_new_responses(first, target)
    before = _files(target)
    rs.land_new_responses(first, target)
    assert _files(target) == before  # nothing new, nothing written
    rs.land_new_responses(first.union(more), target)
    after = _files(target)
    assert before.items() <= after.items() and all("fetch_date=2024-03-02" in name for name in after.keys() - before.keys() if "usable=" in name)
    assert rs.landed_responses(spark, target).groupBy("run").count().orderBy("run").collect()[-1]["count"] == 10
    assert rs.read_landed_hits(spark, target).exceptAll(rs.search_hits(first.union(more))).count() == 0
    assert rs.read_landed_hits(spark, target).count() == 2 * 88 and rs.read_quarantine(spark, target).count() == 22


def test_another_table_and_broken_off_runs(spark, scratch_dir):
    target = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    rs.land_new_responses(_responses(spark, range(10)), target)
    # A run that broke off before it listed what it landed leaves hits that nobody reads.
    (rs.landing_rows(_responses(spark, range(3))).selectExpr("*", "true usable", "date(fetched_at) fetch_date")
     .write.partitionBy("usable", "kind", "fetch_date").parquet(f"{target}/responses/run=000000-000002"))
    assert rs.read_landed_hits(spark, target).count() == 16
    rs.land_new_responses(_responses(spark, range(5, 12)), target)
    assert {r["response_id"] for r in rs.read_landed_hits(spark, target).collect()} == {6, 7, 8, 9, 11}


def test_landing_sorts_out_what_it_cannot_use(spark, scratch_dir):
    target = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    df = spark.createDataFrame(SEARCH_ROWS, SEARCH_SCHEMA)
    rs.land_new_responses(df, target)
    for landed, direct in ((rs.read_quarantine(spark, target), rs.search_rejects(df)), (rs.read_landed_hits(spark, target), rs.search_hits(df))):
        assert sorted(map(str, landed.collect())) == sorted(map(str, direct.select(landed.columns).collect()))
    plan = rs.landing_rows(df.where("kind = 'shop'"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # the body, and each item once
    empty = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    rs.land_new_responses(df.limit(0), empty)
    assert rs.read_landed_hits(spark, empty).count() == 0


def test_daily_sketches_merge_to_the_number_of_sources(spark):
    hits = rs.search_hits(_responses(spark, range(2000)).union(_responses(spark, range(1000, 3000), day=2)))
    days = monitoring.daily_source_sketches(hits)
    assert days.count() == 2
    [row] = monitoring.merged_sources(days).collect()
    exact = hits.agg(F.count_distinct(F.coalesce("bloggername", F.lit("unknown")))).first()[0]
    assert row["hits"] == hits.count() and abs(row["approx_sources"] - exact) <= 0.03 * exact
