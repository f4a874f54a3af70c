"""Similarity join of documents on word shingles: a size-aware heavy-light join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. All shingles stand in one global order, frequent ones last. Two linked
sets must then share a shingle within a short prefix of each, and two within a
prefix one longer. Small sets post every pair of shingles of that longer prefix
(few pairs, hardly any false candidates); large sets, for which the pairs would be
many, post the single shingles and scan the lists of sets behind them. The size at
which one becomes dearer than the other follows from how many shingles documents
share, counted over the whole table.

Equal sets are one node throughout, so copies never multiply. A long list is first
tied to its most central member; only members that are then still in different
components are compared with each other, so a large group of near copies costs
about as much as it has members, and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, free_name, read_corpus, settle
from sifter.llm.components import components
from sifter.llm.words import SPACED, mix, shingles, words_of

SAMPLE_DOCUMENTS = 20_000   # read to learn which shingles are frequent
COUNTED_SHINGLES = 64       # one of so many different shingles is counted, in all documents, to learn what lists cost
FREQUENT_SHINGLES = 400_000  # so many are told apart from the rest; only the order depends on them
LIST_PARTS = 32            # a frequent shingle's list is counted in so many parts
LONG_LIST = 16             # lists beyond this length are first tied to one member
BROADCAST_ROWS = 1_000_000  # of one number each; a longer list is joined by shuffle

_SET = pa.schema([("doc_id", pa.int64()), ("text_code", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64()),
                  ("keys", pa.list_(pa.int64())), ("singles_from", pa.int32()), ("frequent_from", pa.int32()),
                  ("sketch", pa.binary())])
_FULL = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for words in words_of(texts, SPACED):
        code, bounds = shingles(words, width)
        for i in range(words.texts):
            yield words.first + i, np.unique(code[bounds[i]:bounds[i + 1]])


def _node(codes: np.ndarray) -> int:
    """A set's own number, from all its shingles."""
    total = mix(codes).sum(dtype=np.uint64) + np.uint64(len(codes))
    return int(mix(np.array([total]))[0].astype(np.int64))


def sketch(codes: np.ndarray) -> bytes:
    """A set's parity bitmap, of two bits or more per shingle."""
    bits = 1 << max(9, (2 * len(codes) - 1).bit_length())
    return np.packbits((np.bincount(codes % np.uint64(bits), minlength=bits) & 1).astype(np.uint8)).tobytes()


def sketch_difference(left: bytes, right: bytes) -> int:
    """In how many bits two bitmaps differ: in no more than their sets differ in shingles. A longer one is folded first."""
    if len(left) > len(right):
        left, right = right, left
    short, long, bits = int.from_bytes(left), int.from_bytes(right), 8 * len(right)
    while bits > 8 * len(left):
        bits //= 2
        long = (long >> bits) ^ (long & ((1 << bits) - 1))
    return (short ^ long).bit_count()


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares with any set it links to, at least."""
    return -(-size * percent // 100)


def set_keys(codes: np.ndarray, rank: np.ndarray, percent: int, small: int) -> tuple[np.ndarray, int, int]:
    """Keys under which a set is listed; from which of them on they are single shingles, and frequent ones.

    ``rank``: how frequent each shingle is (0: not known to be); ``small``: largest size of a small set.
    """
    size = len(codes)
    prefix = size - least_overlap(size, percent) + 1
    order = np.argsort(rank, kind="stable") if rank.any() else np.arange(size)
    single = codes[order[:prefix]]
    common = prefix - int(np.count_nonzero(rank[order[:prefix]]))
    if size > small:
        return single, 0, common
    first, second = np.triu_indices(min(prefix + 1, size), 1)
    longer = codes[order[:prefix + 1]]
    pairs = mix(longer[first] ^ mix(longer[second]))
    if 100 * size < percent * small:
        return pairs, len(pairs), len(pairs)
    return np.concatenate([pairs, single]), len(pairs), len(pairs) + common  # large sets may link with it


def _listed_shingles(docs: DataFrame, width: int, one_of: int = 1) -> DataFrame:
    """The shingles of each document as ``code``, with its set's ``node``; of all shingles one of so many, chosen by its code."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in _sets(batch.column(0), width):
                chosen = own if one_of == 1 else own[mix(own) % np.uint64(one_of) == 0]
                if len(chosen):
                    yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64)), pa.array(np.full(len(chosen), _node(own)))], names=["code", "node"])

    return docs.select("text").mapInArrow(codes, "code long, node long")


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that repeat in a bounded sample of documents, and their counts there."""
    sample = docs.sample(min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1)), seed=11)
    counts = _listed_shingles(sample, width).groupBy("code").agg(F.count("*").alias("n"))
    rows = counts.where("n > 1").orderBy(F.desc("n"), "code").limit(FREQUENT_SHINGLES).toPandas()
    code = rows["code"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(code)
    return code[order], rows["n"].to_numpy(dtype=np.int64)[order]


def shared_part(docs: DataFrame, width: int) -> float:
    """The part of all sets' shingles that another set has too. Equal sets are one, as in the join."""
    counts = _listed_shingles(docs, width, COUNTED_SHINGLES).distinct().groupBy("code").agg(F.count("*").alias("n"))
    sums = counts.agg(F.sum("n").alias("all"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("shared")).first()
    return (sums["shared"] or 0) / max(sums["all"] or 1, 1)


def small_size(shared: float, percent: int) -> int:
    """Largest size at which posting pairs costs no more than posting single shingles.

    A prefix of p single shingles makes p postings, and each that another set shares (``shared`` of them)
    leads to a comparison, which costs about eight postings; pairs make p (p + 1) / 2 postings.
    """
    prefix = 1 + 16 * shared
    return int((prefix - 1) * 100 / (100 - percent)) if percent < 100 else 1


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: its set's node and size, and the keys it is listed under.

    A set that its task has met before gets no keys again.
    """
    frequent, count = _frequent(docs, width)
    small = small_size(shared_part(docs, width), percent)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            nodes, sizes, keys, singles, starts, sketches = [], [], [], [], [], []
            for _, own in _sets(batch.column("text"), width):
                node = _node(own) if len(own) else None
                nodes.append(node)
                sizes.append(len(own))
                if node is None or node in met:
                    keys.append(None)
                    singles.append(0)
                    starts.append(0)
                    sketches.append(None)
                    continue
                if len(met) > 1_000_000:
                    met.clear()  # sets met again are then listed again, which later steps undo
                met.add(node)
                rank = np.zeros(len(own), dtype=np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    rank = np.where(frequent[at] == own, count[at], 0)
                key, single, start = set_keys(own, rank, percent, small)
                keys.append(key.view(np.int64))
                singles.append(single)
                starts.append(start)
                sketches.append(sketch(own))
            yield as_batch({"doc_id": batch.column("doc_id"), "text_code": batch.column("text_code"), "node": nodes,
                            "n_shingles": sizes, "keys": keys, "singles_from": singles, "frequent_from": starts,
                            "sketch": sketches}, _SET)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_code"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(listed, "doc_id long, text_code long, node long, n_shingles long, keys array<long>, "
                           "singles_from int, frequent_from int, sketch binary")


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs (a, b: nodes) whose bitmaps show that their sets share too little."""
    own = sets.where("sketch is not null").select("node", "n_shingles", "sketch")
    both = (pairs.join(own.toDF("a", "size_a", "sketch_a"), "a").join(own.toDF("b", "size_b", "sketch_b"), "b"))

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([sketch_difference(*own) for own in zip(*(batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b")))],
                              dtype=np.int64)
            total = np.asarray(batch.column("size_a")) + np.asarray(batch.column("size_b"))
            yield batch.select(["a", "b"]).filter(pa.array((total - differ) * (100 + percent) >= 2 * percent * total))

    return both.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(plausible, "a long, b long").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: nodes) whose sets are similar enough, compared shingle by shingle."""
    pairs = settle(_plausible(pairs, sets, percent))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = settle(sets.join(needed, "node", "left_semi").groupBy("node").agg(F.min("text_code").alias("text_code"))
                   .select("text_code"))
    bounded = texts.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for _, own in _sets(batch.column(0), width):
                if len(own) and (node := _node(own)) not in met:
                    met.add(node)
                    yield as_batch({"node": [node], "shingles": [own.tobytes()]}, _FULL)

    found = (docs.select(F.xxhash64("text").alias("text_code"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(texts) if bounded else texts, "text_code", "left_semi").select("text")
             .mapInArrow(full, "node long, shingles binary").dropDuplicates(["node"]))
    both = (pairs.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
                if len(x) > len(y):
                    x, y = y, x
                shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return settle(both.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long"))


def similar_sets(sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between nodes, enough to hold every component together: ``a``, ``b``."""
    posted = (sets.where("keys is not null")
              .select("node", "n_shingles", "singles_from", "frequent_from", F.posexplode("keys").alias("order", "key"))
              .select("key", "node", "n_shingles", F.greatest(F.col("order") - F.col("singles_from"), F.lit(0)).alias("place"),
                      F.when(F.col("order") >= F.col("frequent_from"), F.pmod("node", F.lit(LIST_PARTS)) + 1).otherwise(0).alias("part")))
    length = F.count("*").over(Window.partitionBy("key", "part"))
    members = settle(posted.withColumn("length", length).where("part > 0 or length > 1")
                     .select("key", "node", "n_shingles", "place").distinct())
    # Two sets that link share so many shingles that the first common one stands early enough in both.
    wanted = f"ceil((n_shingles + other_size) * {percent} / {100 + percent})"
    possible = F.expr(f"100 * least(n_shingles, other_size) >= {percent} * greatest(n_shingles, other_size) "
                      f"and n_shingles - place >= {wanted} and other_size - other_place >= {wanted}")

    # The fewer rarer shingles a set has before the key, the more of it do the others on the list share.
    hubs = (members.groupBy("key").agg(F.count("*").alias("length"), F.min(F.struct("place", "n_shingles", "node")).alias("hub"))
            .where(F.col("length") > LONG_LIST)
            .select("key", F.col("hub.node").alias("other"), F.col("hub.n_shingles").alias("other_size"), F.col("hub.place").alias("other_place")))
    stars = (members.join(hubs, "key").where(possible & (F.col("node") != F.col("other")))
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    links = _verified(stars, sets, docs, width, percent)

    placed = settle(members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_lists = placed.join(split.select("key"), "key", "left_semi")
    other = open_lists.select("key", F.col("node").alias("other"), F.col("n_shingles").alias("other_size"),
                              F.col("place").alias("other_place"), F.col("root").alias("other_root"))
    pairs = (open_lists.join(other, "key").where(possible & (F.col("node") < F.col("other")) & (F.col("root") != F.col("other_root")))
             .select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())
    return links.union(_verified(pairs, sets, docs, width, percent))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs without white space,
    A-Z lower-cased; a shingle is ``width`` words, a shorter text is one shingle. Returns a row per row of
    ``docs``: ``doc_id``, ``text_code`` (a hash of the text), ``n_shingles``, ``group_id`` (the same for all
    documents that chains of links connect) and ``component_id`` (the smallest doc_id among them). A null or
    wordless text has no shingles, no group and its own id as component; null ids stay and never name a
    component that has another id. Repeated rows stay rows. An empty table gives an empty result.
    """
    sets = settle(shingle_sets(docs, width, percent))
    roots = components(similar_sets(sets, docs, width, percent))
    grouped = (sets.select("doc_id", "text_code", "n_shingles", "node").join(roots, "node", "left")
               .withColumn("group_id", F.coalesce("root", "node")).drop("node", "root"))
    names = grouped.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(names, "group_id", "left")
            .withColumn("component_id", F.when(F.col("group_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_code", "n_shingles", "group_id", "component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id (an id counts before none).

    Documents without words are in no group and stay; of rows that repeat both id and text one stays.
    """
    groups = near_duplicate_groups(docs, width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_code")).alias("first")
    kept = (groups.where("group_id is not null").groupBy("group_id").agg(first).select("first.doc_id", "first.text_code")
            .union(groups.where("group_id is null").select("doc_id", "text_code")).distinct()
            .toDF("kept_id", "kept_code"))
    code = free_name(docs, "text_code")
    coded = docs.withColumn(code, F.xxhash64("text"))
    return (coded.join(kept, coded["doc_id"].eqNullSafe(kept["kept_id"]) & (coded[code] == kept["kept_code"]), "left_semi")
            .dropDuplicates(["doc_id", code]).drop(code))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the near-duplicate component it belongs to."""
    return near_duplicate_groups(read_corpus(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
