"""Every training-data operator on small rows made up for these tests, against brute force or an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sifter.llm import chat, components, decontaminate, html_text, language, mixture, near_duplicates, neighbours, quality, toxicity, warc
from sifter.llm.words import SPACED, shingles, words_of

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int, size: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(size))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, 0) for i, text, source in rows], DOCS)


def test_word_codes_depend_on_the_word_alone():
    texts = pa.array(["One two  THREE", None, "", "three\tone", "é é"])
    found = {}
    for words in words_of(texts, SPACED):
        for text, first in enumerate(words.bounds[:-1]):
            found[words.first + text] = words.code[first:words.bounds[text + 1]].tolist()
    assert [len(found[i]) for i in range(5)] == [3, 0, 0, 2, 2]
    assert found[3] == [found[0][2], found[0][0]] and found[4][0] == found[4][1] and len({*found[0], *found[4]}) == 4
    words = next(words_of(pa.array(["a b c d e f", "a b", "a b c d e"]), SPACED))
    code, bounds = shingles(words, 5)
    assert np.diff(bounds).tolist() == [2, 1, 1] and code[0] == code[3] != code[2]


def similar_by_hand(rows, width=5, percent=75):
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, own in sets.items():
            for j, other in sets.items():
                if own and other and 100 * len(own & other) >= percent * len(own | other):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(own), root[i]) for i, own in sets.items()}


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(4)
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n ", None), (3, "Two words", "b"), (4, "two  WORDS", "b"), (5, "a b c d", "b"), (6, "a b c d e f g h", "b"), (7, "a b c d e f g", "b")]
    for group in range(4):
        words = made_up_text(group, 120).split()
        for _ in range(22):
            changed = list(words)
            for at in rng.sample(range(len(words)), rng.randint(0, 4)):
                changed[at] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(changed), "c"))
    return rows + [(len(rows) + i, made_up_text(100 + i, 40), "d") for i in range(10)]


def test_shingle_join_finds_every_component(spark, copies):
    docs = documents(spark, copies).selectExpr("*", "'clash' as node", "7 as text_code", "8 as _code")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == similar_by_hand(copies)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {root for _, root in found.values()}


def test_shingle_join_without_rows_and_with_repeated_ones(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0
    rows = documents(spark, [(1, "a b c d e f", "s"), (1, "a b c d e f", "s"), (None, "a b c d e f", "s")])
    assert [r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()] == [1, 1, 1]
    assert near_duplicates.drop_near_duplicates(rows).count() == 1


def test_small_and_large_sets_are_joined_alike_however_few_documents_are_sampled(spark, monkeypatch):
    """Shared passages make lists dear, so that small sets post pairs; some texts have a near copy, a few of them across the boundary."""
    passage = made_up_text(5, 12)
    texts = [f"{made_up_text(i, 3 + i % 30)} {passage}" for i in range(60)]
    rows = [(2 * i + copy, text + " more" * copy, "s") for i, text in enumerate(texts) for copy in ((0, 1) if i % 4 == 0 else (0,))]
    docs = documents(spark, rows)
    monkeypatch.setattr(near_duplicates, "COUNTED_SHINGLES", 1)
    shared = near_duplicates.shared_part(docs, 5)
    own = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (text.split() for _, text, _ in rows)]
    times = Counter(shingle for shingles_of_one in own for shingle in shingles_of_one)
    assert shared == pytest.approx(sum(n for n in times.values() if n > 1) / sum(times.values()))
    sizes = [len(shingles_of_one) for shingles_of_one in own]
    assert min(sizes) < near_duplicates.small_size(shared, 75) < max(sizes)
    expected = similar_by_hand(rows)
    for sampled in (20_000, 50):
        monkeypatch.setattr(near_duplicates, "SAMPLE_DOCUMENTS", sampled)
        assert near_duplicates.shared_part(docs, 5) == shared
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()} == expected


def test_bitmaps_never_hide_a_shared_shingle():
    rng = np.random.default_rng(1)
    for size in (3, 200, 300, 5000):
        own = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        other = np.concatenate([own[: size // 2], rng.integers(0, 1 << 63, size, dtype=np.uint64)])
        difference = near_duplicates.sketch_difference(near_duplicates.sketch(own), near_duplicates.sketch(other))
        assert difference <= len(np.setxor1d(own, other))


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (None, 3)], "a long, b long")
    assert {r.node: r.root for r in components.components(links).collect()} == {i: 0 for i in range(1, 31)} | {50: 40}


def test_decontamination_matches_a_plain_search(spark):
    item = made_up_text(7, 14)
    words = item.split()
    inside = f"Été before, {' '.join(words[2:13]).upper().replace(' ', ' -- ')} after"
    docs = documents(spark, [(1, inside, "a"), (2, " ".join(words[:9]), "a"), (3, None, "a"), (4, "say short item now", "a"), (None, item, "a")])
    items = spark.createDataFrame([(10, item, 1), (10, item, 2), (2, "Short ITEM", 1), (3, None, 1), (4, "!", 1)], "item_id long, text string, items int")
    for part_bytes in (1 << 20, 40):  # in one part, and in several
        rows = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, items, part_bytes=part_bytes).collect()}
        assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in rows.items()} == {
            1: (14, 11, ["10"]), 2: (9, 0, []), 3: (0, 0, []), 4: (4, 2, ["2"]), None: (14, 14, ["10"])}
        [span] = rows[1].spans
        assert inside[span.start:span.end].lower().replace(" -- ", " ") == " ".join(words[2:13])
        assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items, part_bytes=part_bytes).collect()} == {2, 3}


def test_mixture_meets_its_targets(spark):
    rows = [(i, made_up_text(i, 5 + i % 40), "abc"[i % 3] if i % 7 else None) for i in range(900)] + [(9000, None, "a"), (9001, "", None)]
    docs = documents(spark, rows)
    mix = mixture.pareto_mix(docs).toPandas()
    assert len(mix) == len(rows) and mix["copies"].between(0, 2).all()
    by_source = mix.assign(taken=mix["copies"] * mix["size"]).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by_source["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 45).all()
    key = ["doc_id", "copies"]
    assert mixture.pareto_mix(docs.repartition(5)).toPandas()[key].sort_values("doc_id").values.tolist() == mix[key].sort_values("doc_id").values.tolist()
    assert mixture.pareto_mix(documents(spark, [])).count() == 0


def plain_chances(target, rows):
    """Chances for (size, preference) rows that add up to ``target`` words, by bisection of the common level."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(size * min(1, level * liked) for size, liked in rows) < target else (low, level)
    return [min(1, low * liked) for _, liked in rows]


def test_mixture_prefers_documents_and_still_meets_its_targets(spark):
    liked = [1.0, 2.0, 4.0, 64.0, None]
    docs = spark.createDataFrame([(i, "word " * (3 + i % 11), "abcd"[i % 4], liked[i % 5]) for i in range(4000)],
                                 "doc_id long, text string, source string, liked double")
    for share in (0.4, 0.9, 1.5):
        mix = mixture.pareto_mix(docs, share=share, preference="liked").toPandas()
        for _, own in mix.groupby("source"):
            target, whole = own["target"].iloc[0], int(own["target"].iloc[0] / own["size"].sum() + 1e-9)
            assert abs((own["copies"] * own["size"]).sum() - target) <= own["size"].max()
            preferences = [liked[i % 5] or 1.0 for i in own["doc_id"]]
            expected = plain_chances(target - whole * own["size"].sum(), list(zip(own["size"], preferences)))
            assert own["chance"].tolist() == pytest.approx(expected, abs=1e-6)
            assert own["copies"].isin([whole, whole + 1]).all()
            for preference in (1.0, 2.0, 4.0, 64.0):  # as many are drawn as their chance says, but for luck
                alike = own[[p == preference for p in preferences]]
                assert (alike["copies"] - whole).mean() == pytest.approx(alike["chance"].mean(), abs=0.12)


def test_mixture_is_the_same_when_sources_are_joined_by_shuffle(spark, monkeypatch):
    docs = documents(spark, [(i, "word " * (i % 7), None if i % 5 == 0 else "abc"[i % 3]) for i in range(300)])
    sent = sorted(mixture.pareto_mix(docs).collect(), key=lambda row: row["doc_id"])
    monkeypatch.setattr(mixture, "SOURCE_BYTES", 0)
    assert sorted(mixture.pareto_mix(docs).collect(), key=lambda row: row["doc_id"]) == sent


def test_toxicity_is_learnt_from_positives_and_unlabelled_text(spark):
    toxic = lambda i: i % 8 == 0
    rows = [(i, made_up_text(i, 60) + (" zounds zoundly " * 2 if toxic(i) else ""), "s") for i in range(480)] + [(900, None, "s"), (901, "", "s")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.lit(True))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model, F.lit(False)).collect()}
    assert np.mean([scored[i].predicted == toxic(i) for i in range(240, 480)]) > 0.97
    assert scored[900].predicted == scored[901].predicted == 0
    assert toxicity.train(docs, labels.where("toxic = 0"), F.lit(True)).score(pa.array(["zounds"]))[0] < 0.5


def test_a_toxic_passage_shows_in_a_text_of_any_length():
    insult = next(words_of(pa.array(["zounds"]), SPACED)).code
    model = toxicity.ToxicityModel(insult, np.array([20.0]), -5.0)
    harmless = made_up_text(1, 20_000).split()
    texts = [None, "", "zounds " * 5 + " ".join(harmless[:195])]
    for at in (0, 235, 9_990, 20_000):
        texts += [" ".join([*harmless[:at], *["zounds"] * count, *harmless[at:]]) for count in (30, 1)]
    assert (model.score(pa.array(texts)) >= 0.5).tolist() == [False, False, True] + [True, False] * 4
    assert model.score(pa.array(texts[::-1])).tolist() == model.score(pa.array(texts)).tolist()[::-1]


def test_language_mixtures(spark):
    texts = {"xx": "abcdefgh", "yy": "mnopqrst"}
    rows = [(i, made_up_text(i, 50, texts[lang]), lang, "s", 0) for i, lang in enumerate(["xx", "yy"] * 40)]
    model = language.train(spark.createDataFrame(rows, DOCS), F.lit(True))
    both = made_up_text(1, 60, texts["xx"]) + " " + made_up_text(2, 20, texts["yy"])
    docs = documents(spark, [(1, made_up_text(500, 30, texts["yy"]), "s"), (2, both, "s"), (3, None, "s"), (4, "12 ?!", "s")])
    found = {r.doc_id: r for r in language.identify_languages(docs, model, F.lit(False)).collect()}
    assert {i: r.lang_pred for i, r in found.items()} == {1: "yy", 2: "xx", 3: "und", 4: "und"}
    assert found[1].languages == ["yy"] and found[2].languages == ["xx", "yy"] and found[2].score == pytest.approx(0.75, abs=0.1)
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} == {1, 2}


def test_rare_languages_are_learnt_from_large_tables(spark, monkeypatch):
    texts = {"xx": "abcdefgh", "yy": "mnopqrst", "zz": "ijkluvwx"}
    rows = [(i, made_up_text(i, 50, texts[lang]), lang, "s", 0) for i, lang in enumerate(["xx"] * 300 + ["yy"] * 3)]
    rows.append((400, made_up_text(400, 60_000, texts["zz"]), "zz", "s", 0))  # a language with one long document
    unlabelled = spark.range(1000, 3_000_000).selectExpr("id", "'abc'", "string(null)", "'s'", "0L")
    docs = spark.createDataFrame(rows, DOCS).union(unlabelled)
    for most in (language.MOST_DOCUMENTS, 20):
        monkeypatch.setattr(language, "MOST_DOCUMENTS", most)
        model = language.train(docs, F.lit(True))
        assert model.languages == ["xx", "yy", "zz"]
        found = language.identify(pa.array([made_up_text(900, 40, letters) for letters in texts.values()]), model)
        assert [int(own.argmax()) for own in found] == [0, 1, 2]


def test_quality_by_compression(spark):
    text = lambda i: made_up_text(i, 80) if i % 3 else made_up_text(i, 80).replace(" ", "*** ")
    docs = documents(spark, [(i, text(i), "s") for i in range(300)] + [(900, None, "s")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality.score_quality(docs, quality.train(docs, labels, F.lit(True)), F.lit(True)).collect()}
    assert np.mean([scored[i].predicted == (i % 3 > 0) for i in range(200, 300)]) > 0.95
    assert 0 <= scored[900].score <= 1


def test_long_documents_are_learnt_from(spark):
    """All documents of one label are long; as in any corpus, some unlabelled ones are long too."""
    insulting = lambda text: " ".join(word if at % 20 else "zounds" for at, word in enumerate(text.split()))
    size = lambda i: 40_000 if i % 4 == 0 or i >= 100 else 60
    rows = [(i, insulting(made_up_text(i, size(i))) if i % 4 == 0 and i < 100 else made_up_text(i, size(i)), "s") for i in range(125)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, rows), labels, F.lit(True))
    assert model.score(pa.array([insulting(made_up_text(700, 200)), made_up_text(800, 200)])).round().tolist() == [1, 0]
    noisy = documents(spark, [(i, made_up_text(i, 40_000).replace(" ", "*** ") if i % 2 else made_up_text(i, 200), "s") for i in range(60)])
    model = quality.train(noisy, spark.range(60).selectExpr("id doc_id", "int(id % 2 = 0) quality"), F.lit(True))
    found = model.score(model.differences(pa.array([made_up_text(900, 200), made_up_text(901, 200).replace(" ", "*** ")])))
    assert found.round().tolist() == [1, 0]
    late = made_up_text(1, 60_000, "ab") + " " + made_up_text(2, 60_000, "mnopqrst")
    model = language.train(spark.createDataFrame([(1, late, "xx", "s", 0), (2, made_up_text(3, 900, "ijkluvwx"), "yy", "s", 0)], DOCS), F.lit(True))
    [own] = language.identify(pa.array([made_up_text(4, 60, "mnopqrst")]), model)
    assert own.argmax() == 0


def test_archives_round_trip_in_order(spark, scratch_dir):
    pages = [(i, f"http://www.h{i % 3}.example/p{i % 5}", f"<p>é{i % 6}\r\n\r\nWARC/1.0</p>") for i in range(40)] + [(41, None, None), (42, "x\r\ny", "")]
    folder = f"{scratch_dir}/archives-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), folder)
    rows = warc.capture_index(warc.read_runs(spark, folder)).collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted((r.url_key, r.page_id) for r in rows) and len(rows) == len(pages)
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    for r in rows:
        html = next(html for i, _, html in pages if i == r.page_id) or ""
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[html] == r.page_id else ("revisit", first[html]))


@pytest.mark.parametrize("count", [0, 1, 2, 5, 8])
def test_loser_tree_merges(count):
    rng = random.Random(count)
    runs = [sorted((rng.choice("abc"), "", i, None) for i in rng.sample(range(99), rng.randint(0, 9))) for _ in range(count)]
    assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_main_text_leaves_the_site_behind(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use</div><article>"
            "<h1>A &amp; B</h1><p><b>One\n two<br><p>three<script>x='</p>'</script></p><form>Mail</form><div id=comments>So true</div></article><footer>f</footer>")
    assert html_text.main_text(page) == "A & B\nOne two\nthree"
    plain = [(i, f"http://h.example/{i}", f"<body><div class=top>Same everywhere</div><div class=x><p>{made_up_text(i, 9)}</p></div></body>") for i in range(12)]
    rows = spark.createDataFrame([*plain, (50, None, None), (51, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(rows).collect()}
    assert found == {i: made_up_text(i, 9) for i in range(12)} | {50: "", 51: ""}


def test_main_text_stays_however_often_pages_are_captured(spark):
    page = lambda i, seen="": f"<body><div class=top>Same everywhere</div><div class=x><p>{made_up_text(i, 9)}</p></div>{seen}</body>"
    once = [("one.example", 0, page(0))] * 6
    often = [("many.example", i, page(i)) for i in range(10)] * 10
    clock = [("clock.example", 0, page(0, f"<p class=clock>{seen}</p>")) for seen in range(20)]
    renamed = [("renamed.example", f"{i}?from={seen}", page(i)) for i in range(10) for seen in range(10)]
    rows = [(k, f"http://{host}/{path}", html) for k, (host, path, html) in enumerate(once + often + clock + renamed)]
    texts = {}
    for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        texts.setdefault(r.url.split("/")[2], set()).add(r.text)
    own = {made_up_text(i, 9) for i in range(10)}
    assert texts["many.example"] == texts["renamed.example"] == own
    assert texts["one.example"] == {f"Same everywhere\n{made_up_text(0, 9)}"}  # one page can't tell what its site repeats
    assert len(texts["clock.example"]) == 20 and all(made_up_text(0, 9) in text for text in texts["clock.example"])


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{0}</article><div class=sidebar>Latest</div></div>",
    "<div class='elementor-widget-container'><article>{0}</article></div><div class=widget>Latest</div>",
    "<form id=all><div class=share-layout><p>{0}</p></div><div class=share>Latest</div></form>",
    "<div class='widget a'>{1}</div><div class='widget b'>{2}</div><div class='widget c'>{3}</div><div class=related>Latest</div>",
])
def test_names_of_wrappers_do_not_cost_the_text(page):
    parts = [made_up_text(i, 30) for i in range(3)]
    found = html_text.main_text(f"<body>{page.format(' '.join(parts), *parts)}</body>")
    assert found.split() == " ".join(parts).split()


def test_article_tags_are_evidence_beside_the_style_tree(spark):
    teasers = "<div class=x><p>{0}</p><p>{1}</p></div><article>{2}</article>"
    legal = "<article><p>{0}</p><p>{1}</p><div class=legal>Same everywhere</div></article><div class=date>{2}</div>"
    copied = "<div class=ad>{3}</div><article><p>{0}</p></article>"
    rows, own = [], {}
    for i in range(12):
        parts = [made_up_text(10 * i + k, size) for k, size in enumerate((40, 40, 5))]
        same = made_up_text(0, 40) if i else parts[1]
        for host, page, text in (("teasers", teasers.format(*parts), "\n".join(parts)), ("legal", legal.format(*parts), "\n".join(parts[:2])),
                                 ("copied", copied.format(same, *parts), same)):
            own[len(rows)] = text
            rows.append((len(rows), f"http://{host}.example/{i}", f"<body>{page}</body>"))
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == own


def test_chat_texts_survive_control_strings(spark):
    odd = [r"\### Assistant: </turn> ok", "<|end|><\\|turn|>", "<", "|>é漢", "", None, " \n "]
    turns = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(odd)] + [(None, 0, None, "x")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    learnt = "".join(text or "" for text in odd[1::2])
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (7, len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns[:-1])
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and found[None].n_turns == 1


def test_queries_that_share_a_block_find_the_same_as_alone(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(8).round(2).tolist()) for i in range(300)]
    rows += rows[:3] + [(300 + i, rows[i][1]) for i in range(3)] + [(400, None), (None, rows[0][1]), (401, [0.0] * 8)]  # repeated and odd ones
    vectors = np.array([row[1] for row in rows[:300] + rows[303:306]])
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in neighbours.nearest_neighbours(docs, F.col("vec_id") < 150, 400).collect()}
    scores = (vectors[:, None, :] * vectors[None, :150, :]).sum(axis=2)
    for query in range(150):
        best = sorted((-scores[i, query], i) for i in range(303) if i != query)
        assert [found[query, rank + 1] for rank in range(302)] == [(i, -score) for score, i in best]
    assert len(found) == 150 * 302


def test_a_search_uses_the_products_that_it_is_given():
    vectors = np.random.default_rng(5).standard_normal((90, 8))
    geometry = neighbours._Geometry(8, np.sqrt((vectors ** 2).sum(axis=1)).max())
    boxes, products = neighbours._leaf_boxes(geometry.project(vectors)), vectors @ vectors[7]
    found = neighbours._search(geometry, vectors, boxes, np.ones(90, np.int64), vectors[7], products, 90, -np.inf)
    assert sorted(found) == sorted(zip((vectors * vectors[7]).sum(axis=1).tolist(), range(90)))


def test_neighbours_reach_brute_force_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 256)  # several cells
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 16)) + 3 * rng.standard_normal((12, 16))[rng.integers(0, 12, 1500)]
    vectors[100:140] = vectors[7]
    rows = [(i, own.tolist()) for i, own in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10]) & set(own["vec_id"]))
        assert own.sort_values("rank")["rank"].tolist() == list(range(1, 11))
    assert found["query_id"].nunique() == 75 and hits / 750 >= 0.9
