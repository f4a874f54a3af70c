"""Properties that must hold whatever the data or its partitioning."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sifter.operators.relational import latest_per_key, top_n_per_group
from sifter.plans import baskets, catalog, monitoring, retention
from sifter.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_root

ROOTS = [data_root("sf0.01"), data_root("odd")]


@pytest.mark.parametrize("root", ROOTS)
def test_scoring_survives_repartitioning(spark, root):
    customers = read_table(spark, root, "bank_customers")
    a = retention.score_table(customers)
    b = retention.score_table(customers.repartition(13, "name"))
    assert_same_rows(a.collect(), b.collect(), label="score_table")


@pytest.mark.parametrize("root", ROOTS)
def test_basket_state_survives_repartitioning(spark, root):
    events = read_table(spark, root, "basket_events")
    a = baskets.basket_table(events)
    b = baskets.basket_table(events.repartition(11).orderBy(F.rand(7)))
    assert_same_rows(a.collect(), b.collect(), label="basket_table")


@pytest.mark.parametrize("root", ROOTS)
def test_histogram_bins_sum_to_values(spark, root):
    hist = retention.balance_histogram(spark, root)
    values = retention.score_table(read_table(spark, root, "bank_customers")).where("avg_balance is not null").count()
    assert hist.agg(F.sum("customers")).first()[0] == values
    assert hist.count() == 30
    energy = catalog.energy_histogram(spark, root)
    assert energy.agg(F.sum("foods")).first()[0] == read_table(spark, root, "food_catalog").where(
        "energy_kcal is not null").count()


@pytest.mark.parametrize("root", ROOTS)
def test_shares_sum_to_100(spark, root):
    assert monitoring.top_mall_share(spark, root).agg(F.sum("share_pct")).first()[0] == pytest.approx(100)
    for r in catalog.catalog_top_shares(spark, root).groupBy("field").agg(F.sum("share_pct").alias("s")).collect():
        assert r["s"] == pytest.approx(100)
    assert retention.risk_level_counts(spark, root).agg(F.sum("pct")).first()[0] == pytest.approx(100)
    for r in monitoring.sentiment_ratio(spark, root).collect():
        assert r["positive_pct"] + r["negative_pct"] + r["neutral_pct"] == pytest.approx(100)


def test_dedup_by_code_is_idempotent(spark):
    root = data_root("odd")
    once = catalog.one_row_per_code(read_table(spark, root, "food_catalog"))
    twice = catalog.one_row_per_code(once)
    assert_same_rows(once.collect(), twice.collect(), label="dedup twice")
    assert once.count() == once.select("code").distinct().count()


events = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 50), st.sampled_from("abc")),
                  min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows=events, parts=st.integers(1, 6))
def test_latest_per_key_matches_pandas(spark, rows, parts):
    # Unique ids, as event ids are; ties on time are broken by id.
    rows = [(k, ts, i, v) for i, (k, ts, _, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k int, ts int, id int, v string").repartition(parts)
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["ts", "id"], ["v"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "ts", "id", "v"]).sort_values(["k", "ts", "id"])
    want = pdf.groupby("k").tail(1).set_index("k")["v"].to_dict()
    assert got == want


@settings(max_examples=12, deadline=None)
@given(rows=events, n=st.integers(1, 4), parts=st.integers(1, 6))
def test_top_n_per_group_matches_pandas(spark, rows, n, parts):
    rows = [(k, ts, i, v) for i, (k, ts, _, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k int, ts int, id int, v string").repartition(parts)
    got = sorted((r["k"], r["rank"], r["id"]) for r in
                 top_n_per_group(df, ["k"], [F.col("ts").desc(), F.col("id").asc()], n).collect())
    pdf = pd.DataFrame(rows, columns=["k", "ts", "id", "v"]).sort_values(["k", "ts", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("k").cumcount() + 1
    want = sorted((int(r.k), int(r.rank), int(r.id)) for r in pdf[pdf["rank"] <= n].itertuples())
    assert got == want
