"""Market reports and intake plans: reference SQL on the test tables, and rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import html
import json
import re

import pytest

from sifter.plans import baskets, baskets_sql, market, market_sql
from sifter.plans.monitoring_sql import SOURCES_CTE
from sifter.sources import responses as rs
from sifter.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("market_report", market.market_report, market_sql.MARKET_REPORT_SQL),
    ("rising_keywords", market.rising_keywords, market_sql.RISING_KEYWORDS_SQL),
    ("listing_price_history", market.listing_price_history, market_sql.LISTING_PRICE_HISTORY_SQL),
    ("care_plan", baskets.care_plan, baskets_sql.CARE_PLAN_SQL),
]
AT = lambda day, hour=0: dt.datetime(2024, 5, day, hour)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, roots, name, job, query):
    for root in roots:
        df, want = job(spark, root), duck_for(root).execute(query)
        assert df.columns == [d[0] for d in want.description]
        rows = want.fetchall()
        assert rows
        assert_same_rows(df.collect(), rows, df.columns, f"{name} @ {root}")


def test_reputation_agrees_with_plain_python(spark, roots):
    """Reference SQL finds the hits and their days; texts are cleaned and scored in Python."""
    clean = lambda kind, text: (html.unescape if kind == "news" else str)(re.sub(r"<[^>\n]*>", "", text or ""))
    for root in roots:
        polarity, want = {}, {}
        for rule in read_table(spark, root, "rule_terms").where("rule_set = 'lexicon'").collect():
            polarity[rule["term"].lower()] = polarity.get(rule["term"].lower(), 0) + int(rule["label"])
        for keyword, kind, day, title, description in duck_for(root).execute("WITH " + SOURCES_CTE + """
                SELECT h.keyword, h.kind, CASE WHEN h.kind = 'cafe' THEN CAST(h.fetched_at AS DATE) ELSE s.day END AS day, h.title, h.description
                FROM hits h JOIN sources s ON s.response_id = h.response_id AND s.position = h.position""").fetchall():
            text = f"{clean(kind, title)} {clean(kind, description)}".lower()
            score = sum(polarity.get(word, 0) for word in re.findall(r"\w{2,}", text))
            for channel in (kind, "all") if day else ():
                counts = want.setdefault((keyword, channel, day), [0, 0, 0])
                counts[0] += 1
                counts[1] += score > 0
                counts[2] += score < 0
        got = {(r["keyword"], r["channel"], r["day"]): [r["hits"], r["positive"], r["negative"]] for r in market.reputation_index(spark, root).collect()}
        assert got == want


def test_reputation_is_the_balance_of_opinion(spark):
    hit = lambda position, kind, title, postdate=None: (1, position, kind, "k", AT(2), title, None, postdate, None)
    hits = spark.createDataFrame([hit(1, "blog", "good good", "20240502"), hit(2, "blog", "bad", "20240502"), hit(3, "blog", "good", "no date"),
                                  hit(4, "cafe", "a <b>bad</b> day"), hit(5, "shop", "bad")],
                                 "response_id long, position int, kind string, keyword string, fetched_at timestamp, title string, "
                                 "description string, postdate string, pub_date string")
    lexicon = spark.createDataFrame([("good", "1"), ("bad", "-1")], "term string, label string")
    rows = {r["channel"]: tuple(r)[3:] for r in market.reputation(hits, lexicon).collect()}
    assert rows == {"blog": (2, 1, 1, 0.0), "cafe": (1, 0, 1, -100.0), "all": (3, 1, 2, pytest.approx(-100 / 3))}


def test_keywords_rise_above_their_week(spark):
    post = lambda keyword, day, link: (keyword, "blog", link, f"202405{day:02d}", None)
    hits = spark.createDataFrame(
        [post("a", 7, f"x{i}") for i in (1, 1, 2)] + [post("a", 10, f"y{i}") for i in range(5)] + [post("b", 10, f"y{i}") for i in range(5)]
        + [post("c", 10, f"y{i}") for i in range(5)] + [post("d", 10, ""), post("d", 10, None), post("a", 17, "z")],
        "keyword string, kind string, link string, postdate string, pub_date string")
    rows = [tuple(r) for r in market.rises(hits, 2).orderBy("day", "rank").collect()]
    assert rows == [(dt.date(2024, 5, 7), 1, "a", 2, 0.0, 2.0), (dt.date(2024, 5, 10), 1, "b", 5, 0.0, 5.0), (dt.date(2024, 5, 10), 2, "c", 5, 0.0, 5.0),
                    (dt.date(2024, 5, 17), 1, "a", 1, pytest.approx(5 / 7), pytest.approx(2 / 7))]
    third = market.rises(hits, 3).where("day = '2024-05-10' AND rank = 3").first()
    assert tuple(third)[2:] == ("a", 5, pytest.approx(2 / 7), pytest.approx(33 / 7))


def _listings(spark, *fetches):
    """Shop responses (response_id, time, items), an item being a product and its price."""
    return spark.createDataFrame(
        [(i, at, "shop", "k", "sim", 1, None, json.dumps({"items": [{"productId": p, "lprice": price} for p, price in items]})) for i, at, items in fetches],
        SCHEMAS["watch_responses"])


def test_price_history_is_brought_up_to_date(spark, tmp_path, monkeypatch):
    fetches = [(1, AT(1), [("p", "10"), ("q", "5"), (None, "7"), ("", "7")]), (2, AT(1, 9), [("p", "10")]), (3, AT(2), [("p", "12"), ("p", "99"), ("q", "0")]),
               (4, AT(4), [("p", "10"), ("q", "1,000")])]
    late = [(5, AT(3), [("p", "11")]), (6, AT(4), [("p", "13")]), (7, AT(5), [("r", "1")])]
    expected = [("p", 1, 10, AT(1), AT(2), 2), ("p", 2, 12, AT(2), AT(4), 1), ("p", 3, 10, AT(4), None, 1), ("q", 1, 5, AT(1), None, 1)]
    updated = [("p", 1, 10, AT(1), AT(2), 2), ("p", 2, 12, AT(2), AT(3), 1), ("p", 3, 11, AT(3), AT(4), 1), ("p", 4, 13, AT(4), None, 1),
               ("q", 1, 5, AT(1), None, 1), ("r", 1, 1, AT(5), None, 1)]
    target = str(tmp_path / "history")
    history = lambda *rows: [tuple(r) for r in market.update_price_history(_listings(spark, *rows), target).orderBy("product_id", "period").collect()]
    assert history(*fetches) == expected
    assert history(*fetches) == expected

    def broken(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as lost:  # the run ends before it is noted
        lost.setattr(rs, "note_landed", broken)
        with pytest.raises(RuntimeError):
            history(*fetches, *late)
    assert history(*fetches, *late) == updated
    assert history(*late) == [("p", 1, 11, AT(3), AT(4), 1), ("p", 2, 13, AT(4), None, 1), ("r", 1, 1, AT(5), None, 1)]  # another table


def test_foods_join_a_plan_one_after_the_other(spark):
    amounts = "vitamin_d_ug double, calcium_mg double, vitamin_c_mg double"
    items = spark.createDataFrame([(1, "milk", "m", "dairy", 60.0, 0.0, 0.0), (2, "sun", "s", "vitamin D", 101.0, 0.0, 0.0)],
                                  f"user_id long, name string, code string, ingredient string, {amounts}")
    foods = spark.createDataFrame([("a", "vitamin D", 50.0, None, None), ("b", "iron", 30.0, None, None), ("c", "calcium", None, None, None),
                                   ("m", "dairy", 1.0, None, None)], f"code string, ingredient string, {amounts}")
    recommended = spark.createDataFrame([(1, 1, "a", "drops"), (1, 2, "b", "iron pill"), (1, 3, "c", "calcium pill"), (2, 1, "b", "iron pill"),
                                         (3, 1, "b", "iron pill"), (3, 2, "b", "iron pill"), (3, 3, "a", "drops")],
                                        "user_id long, rank int, code string, name string")
    rules = spark.createDataFrame([("w", "iron", "warning"), ("w", "vitamin D", "warning")], "rule_key string, term string, label string")
    plan = baskets.plans_with_foods(items, recommended, foods, rules, 3, 100.0, 2500.0)
    assert sorted((r["user_id"], r["name"], r["source"]) for r in plan.collect()) == [
        (1, "iron pill", "checkup"), (1, "milk", "basket"), (2, "sun", "basket"), (3, "iron pill", "checkup")]
