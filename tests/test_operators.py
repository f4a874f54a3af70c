"""Operators on small hand-built rows, with expected values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sifter.functions import format as fmt
from sifter.functions import text as tx
from sifter.operators import stats
from sifter.operators.relational import latest_per_key, top_n_per_group
from sifter.operators.textstats import tfidf_ranking
from sifter.plans.catalog import product_scores
from sifter.plans.retention import dominant_theme, risk_level, with_yields


def test_tfidf_small_vocabulary(spark):
    docs = spark.createDataFrame([("red apple apple",), ("red berry",), ("a",)], "name string")
    got = {r["term"]: r["score"] for r in tfidf_ranking(docs, "name", 2).collect()}
    assert got.keys() == {"red", "apple"}
    assert got["red"] == pytest.approx(1.355432, abs=1e-6)
    assert got["apple"] == pytest.approx(0.934702, abs=1e-6)


def test_tfidf_large_vocabulary_ranks(spark):
    docs = spark.createDataFrame([("red apple apple",), ("red berry",), ("a",), (None,)], "name string")
    rows = tfidf_ranking(docs, "name", 1000, 30).orderBy("rank").collect()
    assert [r["term"] for r in rows] == ["red", "apple", "berry"]
    assert [round(r["score"], 6) for r in rows] == [0.960781, 0.934702, 0.795961]


def test_tfidf_groups_are_independent(spark):
    docs = spark.createDataFrame([("f", "red apple apple"), ("f", "red berry"), ("f", "a"),
                                  ("g", "x y")], "field string, text string")
    rows = {(r["field"], r["term"]): r["score"] for r in tfidf_ranking(docs, "text", 1000, 30, ["field"]).collect()}
    assert rows[("f", "red")] == pytest.approx(0.960781, abs=1e-6)
    assert ("g", "x") not in rows  # single-letter tokens are not terms


def test_product_scores_example(spark):
    df = product_scores(spark.createDataFrame([("P-001",)], "code string")).first()
    assert (df["rating"], df["reviews"], df["price"]) == (4.7, 420, 36000)
    assert df["popularity"] == pytest.approx(5.102790, abs=1e-6)
    assert df["value_index"] == pytest.approx(13.055556, abs=1e-6)


def test_yield_example(spark):
    df = spark.createDataFrame([("C1", 1_000_000, 0.5, 200_001)],
                               "customer_id string, avg_balance bigint, transfer_ratio double, outflow_at_risk bigint")
    r = with_yields(df).first()
    assert r["current_yield"] == pytest.approx(17500.0)
    assert r["proposed_yield"] == pytest.approx(29500.06)
    assert r["tax_saving"] == 2310


def test_dominant_theme_ties_and_nulls(spark):
    rows = [(1, 5, 5, 1, 1, 1), (2, None, 3, 3, None, None), (3, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id int, semiconductor int, defense int, battery int, reit int, finance int")
    got = dict(df.select("id", dominant_theme().alias("t")).collect())
    assert got == {1: "semiconductor", 2: "defense", 3: None}


def test_risk_level_cuts(spark):
    df = spark.createDataFrame([(60.0,), (60.0001,), (40.0,), (39.99,), (None,)], "s double")
    assert [r[0] for r in df.select(risk_level(F.col("s"))).collect()] == ["medium", "high", "medium", "low", "low"]


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    rows = stats.histogram(df, "v", 2).orderBy("bin").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_histogram_constant_column_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = stats.histogram(df, "v", 4).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5
    assert sum(r["count"] for r in rows) == 2


def test_histogram_by_group_shares_bins_and_keeps_empty(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 2.0)], "g string, v double")
    rows = stats.histogram(df, "v", 3, by=["g"]).collect()
    assert len(rows) == 6
    assert sum(r["count"] for r in rows if r["g"] == "a") == 2


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "v double")
    r = stats.summary_stats(df, "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (1.5, 2.0, 6.0)


def test_box_whiskers(spark):
    vals = [1, 2, 3, 4, 100]
    df = spark.createDataFrame([("k", v) for v in vals], "k string, v bigint")
    r = stats.box_stats(df, "v", ["k"]).first()
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1, 4, 1)


def test_pair_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (None, 3.0), (10.0, 4.0)], "x double, y double")
    r = df.agg(stats.pearson(F.col("x"), F.col("y")).alias("r")).first()["r"]
    assert r == pytest.approx(0.973223, abs=1e-6)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    rows = {(r["x"], r["y"]): r["r"] for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert rows[("x", "y")] is None and rows[("y", "y")] == pytest.approx(1.0)


def test_describe_categorical_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = stats.describe_categorical(df).first()
    assert (r["count"], r["n_distinct"], r["top"], r["freq"]) == (4, 2, "a", 2)


def test_duplicate_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    r = stats.duplicate_rows(df).first()
    assert (r["rows"], r["duplicates"]) == (3, 1)


def test_density_matches_direct_sum(spark):
    vals = [0.0, 1.0, 1.0, 4.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = {r["k"]: r for r in stats.gaussian_density(df, "v", grid=5, hist_bins=2).collect()}
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** (-0.2)
    x = 10.0 * 2 / 4
    want = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
    assert rows[2]["x"] == pytest.approx(x)
    assert rows[2]["density"] == pytest.approx(want, rel=1e-9)
    assert rows[2]["count_scale"] == pytest.approx(want * n * 10.0 / 2, rel=1e-9)


def test_latest_per_key_uses_time_then_id(spark):
    df = spark.createDataFrame([(1, 10, 5, "a"), (1, 10, 6, "b"), (1, 9, 7, "c"), (2, 1, 1, "d")],
                               "k int, ts int, id int, v string")
    got = dict(latest_per_key(df, ["k"], ["ts", "id"], ["v"]).collect())
    assert got == {1: "b", 2: "d"}


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "g string, v int")
    rows = top_n_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r["g"], r["v"], r["rank"]) for r in rows) == [("a", 2, 2), ("a", 3, 1), ("b", 5, 1)]


def test_text_cleaning(spark):
    # Made-up markup and URLs for the test.
    df = spark.createDataFrame([("<b>a</b> &lt;i&gt; &amp;lt;", "https://www.Ex.com:8080/p?q", "8 Jan 2024 01:30:00 +0900")],
                               "t string, u string, d string")
    r = df.select(tx.decode_entities(tx.strip_tags("t")).alias("t"), tx.url_domain("u").alias("u"),
                  tx.parse_rfc2822_local_day("d").alias("day")).first()
    assert r["t"] == "a <i> &lt;"
    assert r["u"] == "Ex.com:8080"
    assert str(r["day"]) == "2024-01-08"


def test_url_domain_edge_cases(spark):
    df = spark.createDataFrame([("no-scheme.com/x",), ("//host/p",), ("http://user@www.a.b#f",), (None,)], "u string")
    assert [r[0] for r in df.select(tx.url_domain("u")).collect()] == ["", "host", "user@www.a.b", None]


def test_tag_removal_keeps_line_feed_spans(spark):
    df = spark.createDataFrame([("a<b\nc>d<e>f",)], "t string")
    assert df.select(tx.strip_tags("t")).first()[0] == "a<b\nc>df"


def test_parse_price_and_dates(spark):
    df = spark.createDataFrame([("1,000", "20230231"), ("1.5", "20240229"), ("", "2024013"), (None, "2024-02-01"),
                                (" 42 ", None)], "p string, d string")
    rows = df.select(tx.parse_price("p").alias("p"), tx.parse_compact_date("d", allow_iso=True).alias("d")).collect()
    assert [r["p"] for r in rows] == [0, 0, 0, 0, 42]
    assert [str(r["d"]) if r["d"] else None for r in rows] == [None, "2024-02-29", None, "2024-02-01", None]


def test_split_keywords(spark):
    df = spark.createDataFrame([(" vitamin D , ,omega-3,,vitamin D",), ("",)], "k string")
    rows = df.select(tx.split_keywords("k").alias("k")).collect()
    assert rows[0]["k"] == ["vitamin D", "omega-3", "vitamin D"] and rows[1]["k"] == []


def test_one_decimal_rounds_from_exact_value(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1234.56,), (-84311656.0,)], "v double")
    rows = df.select(fmt.one_decimal(F.col("v")), fmt.won(F.col("v").cast("long"))).collect()
    assert [r[0] for r in rows] == ["0.2", "0.3", "1234.6", "-84311656.0"]
    assert rows[3][1] == "-84,311,656 원"


def test_changed_groups_statuses(spark):
    schema = "g string, pos int, v string"
    before = spark.createDataFrame([("same", 1, "a"), ("same", 2, None), ("moved", 1, "a"), ("moved", 2, "b"),
                                    ("nullshift", 1, None), ("gone", 1, "x")], schema)
    now = spark.createDataFrame([("same", 1, "a"), ("same", 2, None), ("moved", 1, "b"), ("moved", 2, "a"),
                                 ("nullshift", 1, ""), ("new", 1, "y")], schema)
    from sifter.operators.relational import changed_groups
    got = {r["g"]: r["status"] for r in changed_groups(now, before, ["g"], ["pos", "v"]).collect()}
    assert got == {"same": "unchanged", "moved": "changed", "nullshift": "changed", "gone": "removed",
                   "new": "added"}


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("parts", [1, 3, 16, None])
def test_exact_quantiles_match_percentile(spark, parts, reuse):
    import random
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    rnd = random.Random(parts)
    # One hot group with many repeated values, small groups, a single value and NULLs.
    rows = [("hot", float(rnd.randint(0, 300))) for _ in range(3000)]
    rows += [("a", 1.0), ("a", 2.0), ("a", 10.0), ("b", 3.0), ("c", None)]
    rows += [("d", rnd.random()) for _ in range(101)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["median"], r["q3"]) for r in
           stats.exact_quantiles(df, "v", ["g"], partitions=parts).collect()}
    want = {r["g"]: (r["q1"], r["median"], r["q3"]) for r in
            stats.summary_stats(df, "v", ["g"], quantiles="percentile").collect() if r["count"] > 0}
    spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == want
    assert got["a"] == (1.5, 2.0, 6.0)


def test_summary_of_an_empty_table_is_one_row(spark):
    assert [tuple(r) for r in stats.summary_stats(spark.createDataFrame([], "v double"), "v").collect()] == [
        (0, None, None, None, None, None, None, None)]
