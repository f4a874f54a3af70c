"""Approximate nearest neighbours by largest inner product, through projections and a kd-tree.

Vectors get one more component that makes them equally long, after which the largest
inner product is the smallest distance. Projections on a few random directions keep
distances up to a known error: the squared projected distance over the squared true one
follows a chi-square distribution. The projected vectors stand in a kd-tree whose upper
part deals them out to cells and whose lower part lies in blocks of each cell. A query
verifies its neighbours in order of projected distance, on the original vectors, and
stops once a closer one than those it has would, by that distribution, most likely have
come by.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, read_corpus, settle

DIRECTIONS = 8           # even, for the distribution's closed form
CONFIDENCE = 0.98        # chance that a true neighbour has come by when a search stops
SAMPLE_VECTORS = 50_000  # the cells are laid out by so many vectors; all vectors are indexed
BLOCK_VECTORS = 4_096    # vectors in one block of a cell, at most
MOST_CELLS = 4_096       # known to every task
LEAF_VECTORS = 32
ASKED_TOGETHER = 64      # queries that are multiplied with a block at a time

_BLOCK = pa.schema([("cell", pa.int32()), ("vectors", pa.binary()), ("projected", pa.binary()), ("ids", pa.list_(pa.list_(pa.int64()))),
                    ("queried", pa.list_(pa.int64()))])
_BLOCK_SQL = "cell int, vectors binary, projected binary, ids array<array<long>>, queried array<long>"
_FOUND = pa.schema([("query", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))])


def chance_passed(ratio: np.ndarray | float) -> np.ndarray | float:
    """Chi-square distribution with ``DIRECTIONS`` degrees of freedom: how likely the ratio of squared distances is smaller."""
    half = np.minimum(np.asarray(ratio) / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / factorial(i) for i in range(DIRECTIONS // 2))


def _splits(points: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """The upper kd-tree as a heap: for each node the direction and place of its cut, by the median of the widest one."""
    tree, groups = [], [points]
    while len(groups) < cells:
        for group in groups:
            axis = int(np.argmax(np.ptp(group, axis=0))) if len(group) else 0
            tree.append((axis, float(np.median(group[:, axis])) if len(group) else 0.0))
        cuts = tree[-len(groups):]
        groups = [side for group, (axis, cut) in zip(groups, cuts) for side in (group[group[:, axis] < cut], group[group[:, axis] >= cut])]
    return tree


def _cells(points: np.ndarray, tree: list[tuple[int, float]]) -> np.ndarray:
    node = np.zeros(len(points), dtype=np.int64)
    axes, cuts = (np.array([t[i] for t in tree]) for i in (0, 1))
    for _ in range((len(tree) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node].astype(np.int64)] >= cuts[node])
    return node - len(tree)


def _cell_boxes(tree: list[tuple[int, float]]) -> np.ndarray:
    """Lowest and highest corner of every cell, open outwards."""
    boxes = [np.array([[-np.inf] * DIRECTIONS, [np.inf] * DIRECTIONS])]
    for axis, cut in tree:
        low, high = boxes[0].copy(), boxes.pop(0)
        low[1, axis], high[0, axis] = min(low[1, axis], cut), max(high[0, axis], cut)
        boxes += [low, high]
    return np.array(boxes)


def _distance_to(boxes: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box (0 inside)."""
    return (np.maximum(np.maximum(boxes[:, 0] - point, point - boxes[:, 1]), 0) ** 2).sum(axis=1)


def _leaf_order(points: np.ndarray) -> np.ndarray:
    """The lower kd-tree: an order in which every ``LEAF_VECTORS`` vectors in turn are a leaf."""
    parts = [np.arange(len(points))]
    while len(parts[0]) > LEAF_VECTORS:
        halves = []
        for part in parts:
            axis = np.argmax(np.ptp(points[part], axis=0))
            leaves = -(-len(part) // LEAF_VECTORS)
            middle = min(len(part), (leaves + 1) // 2 * LEAF_VECTORS)
            ordered = part[np.argsort(points[part, axis], kind="stable")]
            halves += [half for half in (ordered[:middle], ordered[middle:]) if len(half)]
        parts = halves
    return np.concatenate(parts)


class _Geometry:
    """Projection of vectors made equally long."""

    def __init__(self, dimension: int, longest: float, seed: int = 5):
        self.dimension, self.longest = dimension, longest
        self.directions = np.random.default_rng(seed).standard_normal((dimension + 1, DIRECTIONS))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def query(self, vector: np.ndarray) -> tuple[np.ndarray, float]:
        """A query as long as the longest vector, projected, and what its scores are to be multiplied by for that."""
        scale = self.longest / np.sqrt((vector ** 2).sum())
        return vector * scale @ self.directions[:-1], scale


def _leaf_boxes(projected: np.ndarray) -> np.ndarray:
    """Lowest and highest corner of every leaf of a block."""
    starts = np.arange(0, len(projected), LEAF_VECTORS)
    return np.stack([np.minimum.reduceat(projected, starts), np.maximum.reduceat(projected, starts)], axis=1)


def _search(geometry: _Geometry, vectors: np.ndarray, boxes: np.ndarray, weights: np.ndarray, vector: np.ndarray, products: np.ndarray,
            wanted: int, known: float) -> list[tuple[float, int]]:
    """The best vectors of a block for a query, as (score, place), leaf by leaf until the stopping test holds.

    ``weights``: ids that share each vector; ``products``: the query's inner product with each, up to rounding;
    ``known``: a score of which the query has enough already.
    """
    point, scale = geometry.query(vector)
    near = _distance_to(boxes, point)
    order = np.argsort(near, kind="stable")
    scores, places, at, step, bound = np.zeros(0), np.zeros(0, np.int64), 0, 2, known
    slack = 1e-12 * geometry.longest ** 2  # for rounding
    while at < len(order):
        if bound > -np.inf:
            distance = max(2 * geometry.longest ** 2 - 2 * scale * bound, 1e-12)
            if chance_passed(near[order[at]] / distance) >= CONFIDENCE:
                break
        fresh = (LEAF_VECTORS * order[at:at + step, None] + np.arange(LEAF_VECTORS)).ravel()
        fresh = fresh[fresh < len(vectors)]
        found = products[fresh]
        better = found >= bound - slack  # the query has enough of the others
        scores, places = np.concatenate([scores, found[better]]), np.concatenate([places, fresh[better]])
        best = np.argsort(-scores, kind="stable")
        enough = np.searchsorted(np.cumsum(weights[places[best]]), wanted) + 1
        if enough <= len(best):
            bound = max(known, scores[best[enough - 1]])
            tied = scores >= scores[best[enough - 1]] - slack
            scores, places = scores[tied], places[tied]
        at, step = at + step, step * 2
    return list(zip((vectors[places] * vector).sum(axis=1).tolist(), places.tolist()))  # summed alike wherever a vector stands


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """For each query row, about the ``count`` rows with the largest inner product.

    ``vectors``: ``vec_id``, ``embedding`` (array of numbers); ``is_query`` marks the queries, which are searched
    for among all other rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the inner product of
    the original vectors in double precision); equal scores rank by smaller id. Vectors that are null, zero, hold
    a null, infinite or undefined component, have no id, or are not of the commonest length take no part. Repeated
    rows count once. With too few candidates all are returned.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))))
    length = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == length["size"]).select("vec_id", doubles.alias("embedding"), "is_query").distinct()

    # Equal vectors are one: a query can need no more than its count and itself of the ids that share a vector.
    own = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(own)).where(F.col("place") <= count + 1)
    shared = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where("is_query").groupBy("embedding").agg(F.min("vec_id").alias("query"))
    distinct = settle(shared.join(asked, "embedding", "left"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    size = distinct.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    geometry = _Geometry(length["size"], size["longest"] * (1 + 1e-12))

    as_array = lambda column: np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    cells = 1
    while cells < min(MOST_CELLS, size["n"] / BLOCK_VECTORS):
        cells *= 2
    sample = distinct.select("embedding").sample(min(1.0, SAMPLE_VECTORS / size["n"]), seed=3).limit(2 * SAMPLE_VECTORS)
    points = geometry.project(np.array(sample.toPandas()["embedding"].tolist() or np.zeros((0, length["size"]))).reshape(-1, length["size"]))
    tree = _splits(points, cells)
    boxes = _cell_boxes(tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = _cells(geometry.project(as_array(batch.column("embedding"))), tree) if tree else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(home.astype(np.int32)), *batch.columns], names=["cell", *batch.schema.names])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by cell become blocks: a new one when the cell changes or the block is full."""
        for batch in batches:
            cell = np.asarray(batch.column("cell"))
            edges = np.flatnonzero(np.diff(cell)) + 1
            for begin, end in zip([0, *edges], [*edges, len(cell)]):
                for first in range(begin, end, BLOCK_VECTORS):
                    piece = batch.slice(first, min(BLOCK_VECTORS, end - first))
                    own = as_array(piece.column("embedding"))
                    projected = geometry.project(own)
                    order = _leaf_order(projected)
                    yield as_batch({"cell": [cell[first]], "vectors": [own[order].tobytes()], "projected": [projected[order].tobytes()],
                                    "ids": [piece.column("ids").take(pa.array(order)).to_pylist()],
                                    "queried": [piece.column("query").take(pa.array(order)).to_pylist()]}, _BLOCK)

    blocks = settle(distinct.mapInArrow(placed, "cell int, embedding array<double>, ids array<long>, query long")
                    .repartition("cell").sortWithinPartitions("cell").mapInArrow(packed, _BLOCK_SQL))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row holds some queries and a block to search."""
        for batch in batches:
            for row in batch.to_pylist():
                own, projected = (np.frombuffer(row[name]).reshape(len(row["ids"]), -1) for name in ("vectors", "projected"))
                weights, leaves = np.array([len(ids) for ids in row["ids"]]), _leaf_boxes(projected)
                asked = np.frombuffer(row["asked"]).reshape(len(row["queries"]), -1)
                found = []
                for first in range(0, len(asked), ASKED_TOGETHER):
                    some = slice(first, first + ASKED_TOGETHER)
                    found += [(query, score, row["ids"][place]) for query, vector, products, known in
                              zip(row["queries"][some], asked[some], asked[some] @ own.T, row["known"][some])
                              for score, place in _search(geometry, own, leaves, weights, vector, products, count + 1, known)]
                if found:
                    yield as_batch(dict(zip(_FOUND.names, map(list, zip(*found)))), _FOUND)

    # First every query searches its own cell; what it finds there tells which other cells can hold anything nearer.
    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, vectors, queried in zip(*(batch.column(c) for c in ("cell", "vectors", "queried"))):
                asked = queried.as_py()
                places = [i for i, query in enumerate(asked) if query is not None]
                own = np.frombuffer(vectors.as_buffer()).reshape(len(asked), -1)[places]
                if places:
                    yield pa.RecordBatch.from_arrays([pa.array([cell.as_py()], pa.int32()), pa.array([[asked[i] for i in places]], pa.list_(pa.int64())),
                                                      pa.array([own.tobytes()], pa.binary()), pa.array([[-np.inf] * len(places)], pa.list_(pa.float64()))],
                                                     names=["cell", "queries", "asked", "known"])

    question_sql = "cell int, queries array<long>, asked binary, known array<double>"
    home = blocks.select("cell", "vectors", "queried").mapInArrow(questions, question_sql)
    index = blocks.select("cell", "vectors", "projected", "ids")
    search = lambda asked: asked.join(index, "cell").mapInArrow(searched, "query long, score double, ids array<long>")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = lambda found: (found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("place", F.row_number().over(ranked))
                          .where(F.col("place") <= count + 1))
    near = settle(best(search(home)))

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted: dict[int, list[tuple]] = {}
            for query, vector, known, own in zip(*(batch.column(c).to_pylist() for c in ("query", "embedding", "known", "cell"))):
                vector = np.array(vector)
                point, scale = geometry.query(vector)
                distance = max(2 * geometry.longest ** 2 - 2 * scale * known, 1e-12) if known > -np.inf else np.inf
                for cell in np.flatnonzero(chance_passed(_distance_to(boxes, point) / distance) < CONFIDENCE):
                    if cell != own:
                        wanted.setdefault(int(cell), []).append((query, vector.tobytes(), known))
            for cell, asked in wanted.items():
                for first in range(0, len(asked), 256):
                    queries, vectors, known = zip(*asked[first:first + 256])
                    yield pa.RecordBatch.from_arrays([pa.array([cell], pa.int32()), pa.array([queries], pa.list_(pa.int64())),
                                                      pa.array([b"".join(vectors)], pa.binary()), pa.array([known], pa.list_(pa.float64()))],
                                                     names=["cell", "queries", "asked", "known"])

    if cells > 1:
        known = near.where(F.col("place") == count + 1).select("query", F.col("score").alias("known"))
        away = (distinct.where("query is not null").mapInArrow(placed, "cell int, embedding array<double>, ids array<long>, query long")
                .join(known, "query", "left").select("query", "embedding", F.coalesce("known", F.lit(float("-inf"))).alias("known"), "cell")
                .mapInArrow(elsewhere, question_sql))
        near = settle(best(near.select("query", "score", F.array("vec_id").alias("ids")).union(search(away))))

    # Queries with equal vectors share one search; each leaves itself out.
    answers = near.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("found"))
    same = rows.where("is_query").join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (same.join(answers, "query").select("query_id", F.posexplode(others).alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched for among all others."""
    return nearest_neighbours(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
