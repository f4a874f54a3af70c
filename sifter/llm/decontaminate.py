"""Benchmark decontamination: find passages of test questions and answers inside documents.

The texts of all benchmark items are cut into windows of consecutive words, and one
Aho-Corasick automaton is built over the windows, with a number for each benchmark
word. Every document is scanned once; only runs of benchmark words long enough to
hold a window reach the automaton. Hits are word ranges and are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, keep_texts, read_corpus, settle
from sifter.llm.words import ALPHANUMERIC, Words, words_of

WINDOW_WORDS = 10
AUTOMATON_BYTES = 64 << 20  # benchmark text that one automaton takes; more text makes more automata

_RANGE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SCANNED = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("items", pa.list_(pa.string())), ("ranges", _RANGE)])
_HITS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                   ("spans", _RANGE)])
_RANGE_SQL = "array<struct<start: long, end: long>>"


class WindowMatcher:
    """The windows of some benchmark items, ready to be found in texts."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        sequences = []
        for words in words_of(pa.array([text for _, text in items], type=pa.string()), ALPHANUMERIC):
            for i in range(words.texts):
                sequences.append(words.code[words.bounds[i]:words.bounds[i + 1]])
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *sequences]))
        for (item, _), codes in zip(items, sequences):
            numbers = tuple(np.searchsorted(self.vocabulary, codes).tolist())
            for at in range(max(1, len(numbers) - width + 1) if numbers else 0):
                owners[numbers[at:at + width]].add(item)
        self.shortest = min(map(len, owners), default=0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in owners.items():
            self.automaton.add_word(window, (len(window), frozenset(names)))
        self.automaton.make_automaton()

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, frozenset]]:
        """Windows in texts whose words are ``codes`` and begin at ``bounds``: first word, word after the last, items."""
        if not self.shortest or not len(codes):
            return
        number = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[number] == codes, [False]])
        cuts = known[1:] != known[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(codes))]
        begins, ends = cuts & known[1:], cuts & known[:-1]
        begins[inner], ends[inner] = known[inner + 1], known[inner]  # no window runs on into the next text
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        long = ends - begins >= self.shortest
        for first, last in zip(begins[long].tolist(), ends[long].tolist()):
            for at, (length, names) in self.automaton.iter(tuple(number[first:last].tolist())):
                yield first + at + 1 - length, first + at + 1, names


def _runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _character_spans(words: Words, text: int, begins: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Character offsets, in the original text, of runs of words of one text."""
    origin, past = words.offsets[text], words.offsets[text + 1]
    characters = np.concatenate([[0], np.cumsum((words.text[origin:past] & 0xC0) != 0x80)])
    return [{"start": int(characters[s - origin]), "end": int(characters[e - origin])}
            for s, e in zip(words.start[begins], words.end[ends - 1])]


def _scanner(items: list[tuple[str | None, str | None]], width: int, last: bool) -> Callable:
    """Scan texts for the windows of ``items`` and add them to what earlier scans found; the last one sums up."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = WindowMatcher(items, width)
        for batch in batches:
            size = batch.num_rows
            names = [set(found or ()) for found in batch.column("items").to_pylist()]
            ranges = [[(r["start"], r["end"]) for r in found or ()] for found in batch.column("ranges").to_pylist()]
            counts, hits, spans = np.zeros(size, np.int64), np.zeros(size, np.int64), [[]] * size
            for words in words_of(batch.column("text"), ALPHANUMERIC):
                touched = {i for i in range(words.texts) if ranges[words.first + i]}
                for begin, end, found in matcher.find(words.code, words.bounds):
                    text = int(np.searchsorted(words.bounds, begin, side="right")) - 1
                    touched.add(text)
                    names[words.first + text] |= found
                    ranges[words.first + text].append((begin - int(words.bounds[text]), end - int(words.bounds[text])))
                counts[words.first:words.first + words.texts] = np.diff(words.bounds)
                for text in touched:
                    hit = np.zeros(counts[words.first + text], dtype=bool)
                    for begin, end in ranges[words.first + text]:
                        hit[begin:end] = True
                    begins, ends = _runs(hit)
                    ranges[words.first + text] = list(zip(begins.tolist(), ends.tolist()))
                    hits[words.first + text] = np.count_nonzero(hit)
                    if last:
                        spans[words.first + text] = _character_spans(words, text, begins + words.bounds[text],
                                                                     ends + words.bounds[text])
            found = [sorted(n for n in own if n is not None) for own in names]
            if last:
                yield as_batch({"doc_id": batch.column("doc_id"), "n_words": counts, "n_hit": hits, "items": found,
                                "spans": spans}, _HITS)
            else:
                kept = [[{"start": b, "end": e} for b, e in own] for own in ranges]
                yield as_batch({"doc_id": batch.column("doc_id"), "text": batch.column("text").cast(pa.string()), "items": found,
                                "ranges": kept}, _SCANNED)

    return scan


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, part_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Where documents repeat ``width`` or more consecutive words of a benchmark item.

    ``docs``: ``doc_id``, ``text``; ``items``: ``item_id``, ``text``; other columns are ignored. A-Z are
    lower-cased, words are runs of letters, digits and characters beyond ASCII. An item of fewer words is one
    window. Returns per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window found),
    ``items`` (ids of the items found, sorted as text) and ``spans`` (character ranges in the text). Null and
    wordless texts have no words and hit nothing; items without words are never found, and those without an
    id mark words but are not listed. Repeated items count once, repeated documents stay.

    The benchmark's text goes to every task, at most about ``part_bytes`` at a time: a larger benchmark is
    searched for part by part, and the hits of all parts are joined.
    """
    named, parts = _parts(items, part_bytes)
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                          F.lit(None).cast("array<string>").alias("items"), F.lit(None).cast(_RANGE_SQL).alias("ranges"))
    for part in range(parts - 1):
        rows = _part(named, part, parts)
        scanned = settle(scanned.mapInArrow(_scanner(rows, width, False),
                                            f"doc_id long, text string, items array<string>, ranges {_RANGE_SQL}"))
    return scanned.mapInArrow(_scanner(_part(named, parts - 1, parts), width, True),
                              f"doc_id long, n_words long, n_hit long, items array<string>, spans {_RANGE_SQL}")


def _parts(items: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """The distinct items, and in how many parts they are searched for."""
    named = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    return named, int((named.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // part_bytes) + 1


def _part(items: DataFrame, part: int, parts: int) -> list[tuple[str | None, str | None]]:
    return [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, part_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The documents that repeat no benchmark passage (see :func:`benchmark_hits`), with all their columns."""
    named, parts = _parts(items, part_bytes)
    for part in range(parts):
        rows = _part(named, part, parts)

        def clean(rows: list = rows) -> Callable[[pa.Array], np.ndarray]:
            matcher = WindowMatcher(rows, width)

            def test(texts: pa.Array) -> np.ndarray:
                kept = np.ones(len(texts), dtype=bool)
                for words in words_of(texts, ALPHANUMERIC):
                    for begin, _, _ in matcher.find(words.code, words.bounds):
                        kept[words.first + int(np.searchsorted(words.bounds, begin, side="right")) - 1] = False
                return kept

            return test

        docs = keep_texts(docs, clean)
        if part < parts - 1:
            docs = settle(docs)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words and benchmark items that it repeats; the items as a digest of their ids."""
    hits = benchmark_hits(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
