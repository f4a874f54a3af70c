"""Jobs without an exact SQL statement, checked against brute-force Python or exact Spark
versions over the test tables."""

from __future__ import annotations

import datetime as dt
import email.utils
import html
import math
import re

import pytest
import regex
from pyspark.sql import functions as F

from sifter.plans import catalog, monitoring, registry, retention
from sifter.sources import responses as rs
from sifter.sources.tables import read_table
from tests.conftest import data_root

ROOTS = [data_root("sf0.01"), data_root("odd")]


@pytest.mark.parametrize("root", ROOTS)
def test_approx_quartiles_within_rank_error(spark, root):
    prices = (monitoring.normalize_shop_hits(spark, root).where("price > 0")
              .groupBy("keyword").agg(F.sort_array(F.collect_list("price")).alias("p")).collect())
    approx = {r["keyword"]: r for r in monitoring.approx_price_quartiles(spark, root).collect()}
    assert set(approx) == {r["keyword"] for r in prices}
    for r in prices:
        values, got = r["p"], approx[r["keyword"]]
        n = len(values)
        assert got["n"] == n
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[col]]
            assert ranks, f"{col} {got[col]} does not occur"
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("root", ROOTS)
def test_approx_distinct_sources_within_five_percent(spark, root):
    exact = {(r["kind"], r["keyword"]): r["sources"] for r in monitoring.source_summary(spark, root).collect()}
    approx = {(r["kind"], r["keyword"]): r["approx_sources"]
              for r in monitoring.approx_distinct_sources(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def _domain(url):
    if url is None:
        return None
    m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", url)
    d = m.group(1) if m else ""
    return d[4:] if d.startswith("www.") else d


def _rfc(text):
    if text is None:
        return None, None
    body = re.sub(r"^\s*[A-Za-z]{3},\s*", "", text.strip())
    try:
        parsed = email.utils.parsedate_to_datetime(body)
    except (TypeError, ValueError, IndexError):
        return None, None
    if parsed is None or parsed.tzinfo is None or not re.fullmatch(
            r"\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4}", body):
        return None, None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None), parsed.date()


@pytest.mark.parametrize("root", ROOTS)
def test_news_hits_match_standard_library(spark, root):
    raw = {(r["response_id"], r["position"]): r for r in
           rs.search_hits(read_table(spark, root, "search_responses")).where("kind = 'news'").collect()}
    got = monitoring.normalize_news_hits(spark, root).collect()
    assert len(got) == len(raw)
    strip = re.compile(r"<[^>\n]*>")
    for r in got:
        src = raw[(r["response_id"], r["position"])]
        for col in ("title", "description"):
            want = None if src[col] is None else html.unescape(strip.sub("", src[col]))
            assert r[col] == want
        assert r["domain"] == _domain(src["originallink"])
        instant, day = _rfc(src["pub_date"])
        assert r["published_at"] == instant
        assert r["pub_day"] == day


def test_annotation_round_trip(spark, scratch_dir):
    root = data_root("sf0.01")
    landed = monitoring.model_sentiment_annotation(spark, root, out=f"{scratch_dir}/annotate")
    parsed = rs.parse_annotation_bodies(landed)
    assert parsed.where("not readable").count() == 0
    labels = rs.annotation_labels(parsed).select(
        F.col("search_response_id").alias("response_id"), (F.col("id") + 1).cast("int").alias("position"),
        "sentiment")
    assert labels.groupBy("response_id", "position").count().where("count > 1").count() == 0
    expected = monitoring.lexicon_sentiment(spark, root).select("response_id", "position", "sentiment")
    assert labels.exceptAll(expected).count() == 0 and expected.exceptAll(labels).count() == 0
    assert rs.annotation_batches(parsed).where("documents > 30").count() == 0
    shares = rs.annotation_batches(parsed).select((F.col("positive") + F.col("negative") + F.col("neutral")).alias("t"))
    assert all(abs(r["t"] - 100) < 0.2 for r in shares.collect())


def test_custom_batch_annotator_sees_whole_batches(spark, scratch_dir):
    root = data_root("sf0.001")

    def label_batch(pdf):
        # Made-up labels: every document in a batch is labelled by the batch size.
        out = pdf.copy()
        out["sentiment"] = "positive" if len(pdf) <= 30 else "negative"
        out["summary"] = "batch of " + str(len(pdf))
        return out

    landed = monitoring.model_sentiment_annotation(
        spark, root, annotator=monitoring.pandas_batch_annotator(label_batch), out=f"{scratch_dir}/custom")
    labels = rs.annotation_labels(rs.parse_annotation_bodies(landed))
    assert labels.count() > 0
    assert labels.where("sentiment <> 'positive'").count() == 0


def test_retention_overlay_is_idempotent(spark):
    root = data_root("odd")
    scored = retention.score_table(read_table(spark, root, "bank_customers"))
    marks = read_table(spark, root, "retention_marks")
    once = retention.overlay_retention(scored, marks)
    twice = retention.overlay_retention(once, marks)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_catalog_report_sections_agree_with_jobs(spark):
    root = data_root("sf0.01")
    report = catalog.catalog_report(spark, root)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert len(sections) == 13
    corr = {r["key"]: r["value"] for r in report.where("section = 'nutrient_correlation'").collect()}
    for r in catalog.nutrient_correlation_matrix(spark, root).collect():
        want, got = r["r"], corr[f"{r['x']}:{r['y']}"]
        assert (want is None and got is None) or got == pytest.approx(want)


def test_registry_report_sections_agree_with_jobs(spark):
    root = data_root("sf0.01")
    report = registry.registry_report(spark, root)
    gap = {r["metric"]: r["value"] for r in report.where("section = 'update_gap'").collect()}
    want = registry.registry_update_gap(spark, root).first()
    assert gap["count"] == want["count"] and gap["median"] == pytest.approx(want["median"])
    tfidf = report.where("section = 'tfidf' AND metric = 'score'").count()
    assert tfidf == registry.registry_function_tfidf(spark, root).count()


def _brute_force_docs(spark, root):
    """Blog and news documents as the jobs define them, computed in plain Python."""
    strip = re.compile(r"<[^>\n]*>")
    docs = []
    for r in rs.search_hits(read_table(spark, root, "search_responses")).where(
            "kind in ('blog', 'news')").collect():
        parts = []
        for col in ("title", "description"):
            v = r[col]
            if v is not None:
                v = strip.sub("", v)
                if r["kind"] == "news":
                    v = html.unescape(v)
            parts.append(v or "")
        docs.append((r["response_id"], r["position"], r["kind"], r["keyword"], " ".join(parts).lower()))
    return docs


TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


@pytest.mark.parametrize("root", ROOTS)
def test_keyword_weights_brute_force(spark, root):
    stop = {r["term"].lower() for r in read_table(spark, root, "rule_terms").where("rule_set = 'stopword'").collect()}
    counts = {}
    for _, _, _, keyword, text in _brute_force_docs(spark, root):
        for tok in TOKEN.findall(text):
            if tok not in stop:
                counts.setdefault(keyword, {}).setdefault(tok, 0)
                counts[keyword][tok] += 1
    want = []
    for keyword, words in counts.items():
        ranked = sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
        want += [(keyword, i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    got = [tuple(r) for r in monitoring.keyword_weights(spark, root).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("root", ROOTS)
def test_lexicon_sentiment_brute_force(spark, root):
    polarity = {}
    for r in read_table(spark, root, "rule_terms").where("rule_set = 'lexicon'").collect():
        polarity[r["term"].lower()] = polarity.get(r["term"].lower(), 0) + int(r["label"])
    want = []
    for rid, pos, kind, keyword, text in _brute_force_docs(spark, root):
        score = sum(polarity.get(t, 0) for t in TOKEN.findall(text))
        label = "positive" if score > 0 else "negative" if score < 0 else "neutral"
        want.append((rid, pos, kind, keyword, score, label))
    got = [tuple(r) for r in monitoring.lexicon_sentiment(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_landed_hits_read_back_with_partition_filters(spark, scratch_dir):
    root = data_root("sf0.01")
    out = f"{scratch_dir}/landed"
    monitoring.land_search_hits(spark, root, out=out)
    landed = rs.read_landed_hits(spark, out, kinds=["blog", "news"])
    direct = rs.search_hits(read_table(spark, root, "search_responses")).where("kind in ('blog', 'news')")
    assert landed.exceptAll(direct).count() == 0 and direct.exceptAll(landed).count() == 0
    quarantine, rejects = rs.read_quarantine(spark, out), rs.search_rejects(read_table(spark, root, "search_responses"))
    assert quarantine.exceptAll(rejects).count() == 0 and rejects.exceptAll(quarantine).count() == 0
