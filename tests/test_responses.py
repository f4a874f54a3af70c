"""Landing of search and trend responses: every quarantine reason, hit positions, and
one parse of each body on the hit path. Bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

from sifter.sources import responses as rs

TS = dt.datetime(2024, 3, 1, 9, 0, 0)

SEARCH_ROWS = [
    (1, TS, "shop", "omega", None, '{"items":[{"title":"a","lprice":"100"},{"title":"b","mallName":"m"}]}'),
    (2, TS, "blog", "omega", None, '{"items":[]}'),
    (3, TS, "news", "omega", "HTTP 500", '{"items":[{"title":"x"}]}'),
    (4, TS, "image", "omega", None, '{"items":[{"title":"x"}]}'),
    (5, TS, None, "omega", None, '{"items":[{"title":"x"}]}'),
    (6, TS, "cafe", "omega", None, "not json"),
    (7, TS, "cafe", "omega", None, '[{"items":[{"title":"x"}]}]'),
    (8, TS, "cafe", "omega", None, None),
    (9, TS, "news", "omega", None, '{"items":{"title":"x"}}'),
    (10, TS, "news", "omega", None, '{"total":3}'),
    (11, TS, "news", "omega", None, '{"items":[{"title":"n1","pubDate":"Mon, 04 Mar 2024 10:00:00 +0900"}]}'),
]
SEARCH_SCHEMA = "response_id long, fetched_at timestamp, kind string, keyword string, error string, body string"


def test_search_rejects_give_each_reason(spark):
    df = spark.createDataFrame(SEARCH_ROWS, SEARCH_SCHEMA)
    got = {r["response_id"]: r["reason"] for r in rs.search_rejects(df).collect()}
    assert got == {3: "request failed", 4: "unsupported kind", 5: "unsupported kind",
                   6: "body is not a JSON object", 7: "body is not a JSON object",
                   8: "body is not a JSON object", 9: "items missing or not an array",
                   10: "items missing or not an array"}


def test_search_hits_and_good_responses(spark):
    df = spark.createDataFrame(SEARCH_ROWS, SEARCH_SCHEMA)
    hits = {(r["response_id"], r["position"]): r for r in rs.search_hits(df).collect()}
    assert set(hits) == {(1, 1), (1, 2), (11, 1)}
    assert hits[(1, 1)]["lprice"] == "100" and hits[(1, 2)]["mall_name"] == "m"
    assert hits[(11, 1)]["pub_date"] == "Mon, 04 Mar 2024 10:00:00 +0900"
    good = {r["response_id"] for r in rs.good_search_responses(df).collect()}
    assert good == {1, 2, 11}


def test_odd_items_and_stray_text(spark):
    bodies = ['{"items":[1,{"title":"a"},null,"text"]}', '{"items":[{"title":"b"}]} stray', '{"items":[{"title":"b"}]}}',
              '{"items":[{"title":"c"}]} ', '{"items":[{"title":"b"}]},{"items":[]}']
    df = spark.createDataFrame([(i, TS, "shop", "omega", None, b) for i, b in enumerate(bodies)], SEARCH_SCHEMA)
    assert sorted((r["response_id"], r["position"], r["title"] or "") for r in rs.search_hits(df).collect()) == [
        (0, 1, ""), (0, 2, "a"), (0, 3, ""), (0, 4, ""), (3, 1, "c")]
    assert {r["response_id"]: r["reason"] for r in rs.search_rejects(df).collect()} == dict.fromkeys(
        (1, 2, 4), "body is not a JSON object")


def test_registry_page_keeps_filings_beside_an_odd_one(spark):
    body = '{"C003":{"RESULT":{"CODE":"INFO-000"},"row":[7,{"PRDLST_NM":"omega"}]}}'
    pages = rs.classify_registry_pages(spark.createDataFrame(
        [(1, TS, 1, body)], "response_id long, fetched_at timestamp, start_row long, body string"))
    assert pages.first()["rows"] == 2
    assert sorted((r["position"], r["name"] or "") for r in rs.registry_filings(pages).collect()) == [(1, ""), (2, "omega")]


def test_search_hits_parse_each_body_once(spark):
    df = spark.createDataFrame(SEARCH_ROWS, SEARCH_SCHEMA)
    plan = rs.search_hits(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # the body, and each item once
    assert "json_object_keys" not in plan.lower() and "jsonobjectkeys" not in plan.lower()


def test_trend_points_and_rejects(spark):
    rows = [
        (1, TS, "search", None, "date", '{"results":[{"title":"A","data":[{"period":"2024-01-01","ratio":50.5},'
                                        '{"period":"bad","ratio":1.0}]},{"title":"B","data":[]}]}'),
        (2, TS, "search", None, "date", '{"results":"x"}'),
        (3, TS, "search", None, "date", "[]"),
        (4, TS, "search", None, "date", None),
        (5, TS, "search", None, "date", '{"results":[]}'),
    ]
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, kind string, category string, "
                                     "time_unit string, body string")
    rejects = {r["response_id"]: r["reason"] for r in rs.trend_rejects(df).collect()}
    assert rejects == {2: "results missing or not an array", 3: "body is not a JSON object",
                       4: "body is not a JSON object"}
    points = sorted((r["series"], r["title"], str(r["period"]), r["ratio"]) for r in rs.trend_points(df).collect())
    assert points == [(1, "A", "2024-01-01", 50.5), (1, "A", "None", 1.0)]


TRENDS = "response_id long, fetched_at timestamp, kind string, category string, time_unit string, body string"


def test_odd_trend_elements_cost_no_other(spark):
    good = '{"title":"A","data":[{"period":"2024-01-01","ratio":"1.5"},7,null,{"period":3,"ratio":2}]}'
    bodies = ['{"results":[5,%s,{"title":"B","data":"x"},null,{"title":"C","data":[{"ratio":"x"}]}]}' % good,
              '{"results":[%s]} stray' % good, '{"results":[%s]}}' % good]
    df = spark.createDataFrame([(i, TS, "search", None, "date", body) for i, body in enumerate(bodies)], TRENDS)
    points = sorted((r["response_id"], r["series"], r["title"], str(r["period"]), str(r["ratio"])) for r in rs.trend_points(df).collect())
    assert points == [(0, 2, "A", "2024-01-01", "1.5"), (0, 2, "A", "None", "2.0"), (0, 2, "A", "None", "None"),
                      (0, 2, "A", "None", "None"), (0, 5, "C", "None", "None")]
    assert {r["response_id"]: r["reason"] for r in rs.trend_rejects(df).collect()} == dict.fromkeys((1, 2), "body is not a JSON object")


def test_odd_annotation_elements_cost_no_other(spark):
    bodies = ['{"sentiment_ratio":{"positive":"50","negative":12.5},"keywords":["omega",{"word":"iron","weight":"2"},null],'
              '"document_analyses":[{"id":"0","sentiment":"positive"},"odd",{"id":2,"sentiment":"neutral"}]}',
              '{"sentiment_ratio":7,"keywords":{"word":"x"},"document_analyses":[{"id":{"a":1},"sentiment":"negative"}]}',
              '{"keywords":[]} stray']
    parsed = rs.parse_annotation_bodies(spark.createDataFrame(
        [(i, 9, TS, body) for i, body in enumerate(bodies)], "response_id long, search_response_id long, created_at timestamp, body string"))
    assert sorted(tuple(r)[3:] for r in rs.annotation_batches(parsed).collect()) == [(0.0, 0.0, 100.0, 0, 1), (50.0, 12.5, 0.0, 3, 3)]
    assert {(r["word"], r["weight"]) for r in rs.annotation_keywords(parsed).collect()} == {("omega", None), ("iron", 2.0), (None, None)}
    assert sorted((r["response_id"], r["place"], r["id"], r["sentiment"]) for r in rs.annotation_labels(parsed).where("id is not null").collect()) == [
        (0, 1, 0, "positive"), (0, 3, 2, "neutral")]
    assert [r["response_id"] for r in rs.annotation_rejects(parsed).collect()] == [2]


def test_registry_pages_with_stray_text_are_malformed(spark):
    page = '{"C003":{"RESULT":{"CODE":"INFO-000"},"row":[{"PRDLST_NM":"omega"}]}}'
    bodies = [page, page + " stray", page + "}", None, "[1]", '{"C004":{}}', '{"C003":5}']
    pages = rs.classify_registry_pages(spark.createDataFrame(
        [(i, TS, 1, body) for i, body in enumerate(bodies)], "response_id long, fetched_at timestamp, start_row long, body string"))
    assert [(r["status"], r["rows"]) for r in pages.orderBy("response_id").collect()] == [("ok", 1)] + [("malformed", None)] * 5 + [("error", None)]
    assert [r["response_id"] for r in rs.registry_filings(pages).collect()] == [0]
