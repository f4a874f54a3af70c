"""Outcome, association and registration jobs on hand-built rows, made up for these tests."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from sifter.functions.text import url_domain
from sifter.operators import cooccurrence
from sifter.plans import baskets, monitoring, registry, retention

DAY = lambda day: dt.datetime(2024, 5, day)


def test_marks_count_from_the_first_contact_on(spark):
    actions = spark.createDataFrame([(1, DAY(5), "C1"), (1, DAY(5), "C1"), (1, DAY(9), "C1"), (1, DAY(5), "C2"), (1, DAY(5), "C3"), (1, DAY(5), "C4"),
                                     (2, DAY(8), "C1"), (2, DAY(8), None), (3, DAY(1), None)], "agent_id long, ts timestamp, customer_id string")
    marks = spark.createDataFrame([("C1", DAY(7)), ("C1", DAY(1)), ("C2", DAY(5)), ("C2", DAY(5)), ("C3", DAY(4)), ("C9", DAY(9))],
                                  "customer_id string, marked_at timestamp")
    scored = spark.createDataFrame([("C1", 100), ("C2", None), ("C3", 5)], "customer_id string, outflow_at_risk long")
    rows = retention.measured_outcomes(actions, marks, scored).orderBy("agent_id").collect()
    assert [tuple(r) for r in rows] == [(1, 4, 2, 50.0, 100), (2, 1, 0, 0.0, 0)]


@pytest.mark.parametrize("block", [1, 2, 256])
def test_pairs_have_support_confidence_and_lift(spark, monkeypatch, block):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", block)
    rows = [(1, "a"), (1, "b"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (4, None), (None, "a")]
    found = {(r["item"], r["other"]): tuple(r)[2:] for r in cooccurrence.association(
        spark.createDataFrame(rows, "user_id long, ingredient string"), "user_id", "ingredient").collect()}
    assert set(found) == {("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")}
    assert found["a", "b"] == pytest.approx((1, 100 / 3, 50, 0.75)) and found["c", "b"] == pytest.approx((1, 100 / 3, 100, 1.5))


def test_a_group_of_very_many_items_is_dealt_into_blocks(spark):
    members = spark.range(1000).select(F.lit(1).alias("g"), F.col("id").alias("i"))
    pairs = cooccurrence.pair_counts(members, "g", "i")
    assert pairs.count() == 1000 * 999 // 2 and pairs.agg(F.max("groups")).first()[0] == 1


def test_foods_are_found_in_the_registry_by_name(spark):
    hangul = "비타민 디"
    foods = spark.createDataFrame([("1", unicodedata.normalize("NFD", hangul)), ("2", " OMEGA\u00a0\u3000 3 "), ("3", "iron"), ("4", None), ("5", " ")],
                                  "code string, name string")
    clean = spark.createDataFrame(
        [(1, "r1", hangul, "m1", dt.date(2020, 1, 1), "f"), (2, "r2", hangul, "m2", dt.date(2021, 1, 1), "f"), (3, "r0", hangul + " ", "m3", None, "f"),
         (4, "r2", hangul, "m4", dt.date(2021, 1, 1), "g"), (5, "r5", "Omega 3", "m5", None, "f"), (6, "r6", " ", "m6", None, "f"), (7, "r7", None, "m7", None, "f")],
        "row_no long, report_no string, name string, maker string, approved_date date, function_text string")
    rows = {r["code"]: (r["registered"], r["filings"], r["report_no"], r["filed_maker"]) for r in registry.registration(foods, clean).collect()}
    none = (False, 0, None, None)
    assert rows == {"1": (True, 3, "r2", "m2"), "2": (True, 1, "r5", "m5"), "3": none, "4": none, "5": none}


def test_curation_keeps_filings_that_differ_only_in_their_claims(spark):
    clean = spark.createDataFrame([(1, "r1", "omega fish", "claim a"), (1, "r1", "omega fish", "claim b"), (2, "r2", "iron", "c")],
                                  "row_no long, report_no string, name string, function_text string")
    rules = spark.createDataFrame([("registry_sport", "run", "omega", "before"), ("registry_sport", "run", "fish", "before")],
                                  "rule_set string, rule_key string, term string, label string")
    assert [(r["rank"], r["name"], r["timing"]) for r in registry.curation(clean, rules).orderBy("rank").collect()] == [
        (1, "omega fish", "before"), (2, "omega fish", "before")]


def test_recommended_foods_are_judged_with_the_basket(spark):
    recommended = spark.createDataFrame([(1, 1, "c1", "iron pill"), (1, 2, "c2", "milk"), (2, 1, "c1", "iron pill"), (1, 3, "c3", "sun")],
                                        "user_id long, rank int, code string, name string")
    foods = spark.createDataFrame([("c1", "iron", None, None, None), ("c2", "calcium", 5.0, 900.0, None), ("c3", "vitamin D", 101.0, None, None)],
                                  "code string, ingredient string, vitamin_d_ug double, calcium_mg double, vitamin_c_mg double")
    items = spark.createDataFrame([(1, "milk", "calcium", 5.0, 900.0, 0.0)],
                                  "user_id long, name string, ingredient string, vitamin_d_ug double, calcium_mg double, vitamin_c_mg double")
    rules = spark.createDataFrame([("w", "iron", "warning"), ("w", "calcium", "warning")], "rule_key string, term string, label string")
    rows = baskets.with_food_added(recommended, foods, items, rules, 100.0, 2500.0).collect()
    assert {(r["user_id"], r["rank"]): (r["in_basket"], r["calcium_total"], r["conflict"], r["warnings"], r["safe"]) for r in rows} == {
        (1, 1): (False, 900.0, True, ["w"], False), (1, 2): (True, 900.0, False, [], True), (2, 1): (False, 0.0, False, [], True),
        (1, 3): (False, 900.0, False, [], False)}


def test_documents_are_counted_once(spark):
    hit = lambda response, position, day, keyword, link, title: (response, position, "blog", keyword, DAY(day), link, title)
    hits = spark.createDataFrame([hit(1, 2, 1, "a", "x", "old"), hit(1, 5, 1, "a", "x", "twice"), hit(2, 9, 3, "b", "x", None), hit(3, 1, 2, "a", "", "none"),
                                  hit(3, 2, 2, "a", None, "none")],
                                 "response_id long, position int, kind string, keyword string, fetched_at timestamp, link string, title string")
    assert [tuple(r) for r in monitoring.document_index(hits).collect()] == [("blog", "x", 3, 2, ["a", "b"], DAY(1), DAY(3), 2, None)]


def test_domains_follow_the_first_double_slash(spark):
    urls = [" https://www.a.com/x", "//b.com?q", "c.com/d", None]
    assert [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(url_domain("u")).collect()] == ["a.com", "b.com", "", None]
