"""Substring matching agrees with a brute-force check, on hand-built rows that include
NULLs, empty and repeated terms."""

from __future__ import annotations

import pytest

from sifter.operators.matching import _indexed, contains_join
from sifter.plans.baskets import intake_slot_table

TEXTS = [(1, "Vitamin C 500"), (2, "vitamin c+zinc"), (3, None), (4, ""), (5, "Omega-3 Fish Oil"),
         (6, "Vitamin C 500"), (7, "칼슘 마그네슘"), (8, "c"), (9, "ccc")]
TERMS = [("a", "vitamin c"), ("b", "C"), ("c", None), ("d", ""), ("e", "fish oil"), ("f", "마그"),
         ("g", "cc"), ("h", "vitamin c"), ("i", "a much longer term than any text here")]


def _brute(case_sensitive: bool) -> set:
    out = set()
    for tid, text in TEXTS:
        for key, term in TERMS:
            if text is None or term is None:
                continue
            t, s = (text, term) if case_sensitive else (text.lower(), term.lower())
            if s in t:
                out.add((tid, text, key, term))
    return out


@pytest.mark.parametrize("case_sensitive", [False, True])
def test_contains_join_matches_brute_force(spark, case_sensitive):
    texts = spark.createDataFrame(TEXTS, "id int, text string")
    terms = spark.createDataFrame(TERMS, "key string, term string")
    got = contains_join(texts, "text", terms, "term", case_sensitive)
    assert got.columns == ["id", "text", "key", "term"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _brute(case_sensitive)


def test_no_text_meets_every_term(spark):
    texts = spark.createDataFrame(TEXTS, "id int, text string")
    terms = spark.createDataFrame(TERMS, "key string, term string")
    df = contains_join(texts, "text", terms, "term")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_terms_are_listed_where_few_others_are(spark):
    terms = spark.createDataFrame([(f"vitamin {x}",) for x in ("abc", "bcd", "cde")] + [("vi",), ("",)], "_term string")
    index = {r["_term"]: r["_gram"] for r in _indexed(terms).collect()}
    assert index.pop("vi") == "vi" and index.pop("") == ""
    assert all(gram not in "vitamin " for gram in index.values()) and len(set(index.values())) == 3


def test_intake_slots_follow_the_first_matching_rule(spark):
    items = spark.createDataFrame(
        [("u1", "A", "vitamin D3"), ("u1", "B", "iron"), ("u2", "C", None), ("u2", "D", "magnesium citrate"),
         ("u3", "E", "Iron"), ("u3", "F", "fish oil omega")],
        "user_id string, name string, ingredient string")
    # Rule keys mix numbers and words; key 10 must come after key 2.
    rules = spark.createDataFrame(
        [("10", 1, "iron", "morning"), ("2", 1, "magnesium", "bedtime"), ("2", 2, "iron", "evening"),
         ("x", 1, "omega", "with a meal"), ("1", 1, "vitamin", "after breakfast"), ("1", 2, None, "never")],
        "rule_key string, position int, term string, label string")
    rows = intake_slot_table(items, rules).collect()
    assert len(rows) == 6
    slots = {r["name"]: r["slot"] for r in rows}
    assert slots == {"A": "after breakfast", "B": "evening", "C": "after a meal", "D": "bedtime",
                     "E": "after a meal", "F": "with a meal"}
