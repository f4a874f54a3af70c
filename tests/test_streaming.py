"""Streaming jobs: several micro-batches, a stop and restart, and a replayed batch all
end with the same result as the batch job over the whole table."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from sifter.plans import baskets, monitoring, retention
from sifter.sources.tables import read_table, table_path
from sifter.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

SOURCE = data_root("sf0.01")

CASES = [
    ("basket_events", jobs.stream_basket_state, baskets.basket_state, ["user_id", "name"]),
    ("crm_actions", jobs.stream_campaign_kpis, retention.campaign_kpis, ["agent_id"]),
    ("search_responses", jobs.stream_search_landing, monitoring.land_search_hits, ["response_id", "position"]),
]


def _split_table(spark, name: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` Parquet files in a fresh folder; return their paths in order."""
    staging = tempfile.mkdtemp(prefix="sifter-split-")
    df = read_table(spark, SOURCE, name)
    df.repartition(parts).write.parquet(os.path.join(staging, "t"))
    return sorted(os.path.join(staging, "t", f) for f in os.listdir(os.path.join(staging, "t"))
                  if f.endswith(".parquet"))


def _feed(files: list[str], root: str, name: str) -> None:
    target = table_path(root, name)
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(target, os.path.basename(f)))


@pytest.mark.parametrize("name,stream_job,batch_job,keys", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_equals_batch(spark, name, stream_job, batch_job, keys):
    files = _split_table(spark, name, 4)
    root = tempfile.mkdtemp(prefix="sifter-stream-src-")
    out = tempfile.mkdtemp(prefix="sifter-stream-out-")
    _feed(files[:2], root, name)
    first = stream_job(spark, root, out=out, max_files=1)
    assert first.count() > 0
    _feed(files[2:], root, name)
    # A fresh run with the same checkpoint resumes after the files already consumed.
    result = stream_job(spark, root, out=out, max_files=1)
    expected = batch_job(spark, SOURCE)
    assert sorted(result.columns) == sorted(expected.columns)
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect(), expected.columns, name)
    assert result.groupBy(*keys).count().where("count > 1").count() == 0


def test_replayed_batch_adds_nothing(spark):
    files = _split_table(spark, "search_responses", 3)
    root = tempfile.mkdtemp(prefix="sifter-stream-src-")
    out = tempfile.mkdtemp(prefix="sifter-stream-out-")
    _feed(files, root, "search_responses")
    before = jobs.stream_search_landing(spark, root, out=out, max_files=1).count()
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget that the last batch committed, as after a crash between write and commit.
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    after = jobs.stream_search_landing(spark, root, out=out, max_files=1)
    assert after.count() == before
    assert after.groupBy("response_id", "position").count().where("count > 1").count() == 0
    rejected = jobs.landed_quarantine(spark, out)
    assert rejected.groupBy("response_id").count().where("count > 1").count() == 0


def test_response_arriving_again_in_a_new_file_is_landed_once(spark):
    files = _split_table(spark, "search_responses", 2)
    root = tempfile.mkdtemp(prefix="sifter-stream-src-")
    out = tempfile.mkdtemp(prefix="sifter-stream-out-")
    _feed(files, root, "search_responses")
    before = jobs.stream_search_landing(spark, root, out=out).count()
    rejected = jobs.landed_quarantine(spark, out).count()
    shutil.copy(files[0], os.path.join(table_path(root, "search_responses"), "again.parquet"))
    assert jobs.stream_search_landing(spark, root, out=out).count() == before
    assert jobs.landed_quarantine(spark, out).count() == rejected


def test_retained_customers_keep_earliest_mark(spark):
    files = _split_table(spark, "retention_marks", 3)
    root = tempfile.mkdtemp(prefix="sifter-stream-src-")
    out = tempfile.mkdtemp(prefix="sifter-stream-out-")
    # Newest files first, so earlier marks arrive later.
    _feed(files[::-1], root, "retention_marks")
    result = jobs.stream_retained_customers(spark, root, out=out, max_files=1)
    marks = read_table(spark, SOURCE, "retention_marks")
    expected = marks.groupBy("customer_id").agg({"marked_at": "min", "*": "count"}).toDF(
        "customer_id", "first_marked_at", "marks")
    assert_same_rows(result.collect(), expected.select("customer_id", "first_marked_at", "marks").collect(),
                     label="retained")


def test_a_run_writes_only_the_buckets_that_changed(spark):
    root, out = tempfile.mkdtemp(prefix="sifter-stream-src-"), tempfile.mkdtemp(prefix="sifter-stream-out-")
    marks = read_table(spark, SOURCE, "retention_marks")
    marks.write.parquet(table_path(root, "retention_marks"))
    before = jobs.stream_retained_customers(spark, root, out=out).count()
    written = lambda: {path for path, _, names in os.walk(os.path.join(out, "current")) if any(n.endswith(".parquet") for n in names)}
    first = written()
    assert len(first) == jobs.BUCKETS
    again = marks.limit(1)
    again.write.mode("append").parquet(table_path(root, "retention_marks"))
    result = jobs.stream_retained_customers(spark, root, out=out)
    assert result.count() == before and len(written() - first) == 1
    [one] = result.join(again.select("customer_id"), "customer_id").collect()
    assert one["marks"] == marks.join(again.select("customer_id"), "customer_id").count() + 1
    shutil.rmtree(os.path.join(out, "progress"))  # as after a run that broke off before it noted how far it had come
    assert jobs.stream_retained_customers(spark, root, out=out).exceptAll(result).count() == 0
