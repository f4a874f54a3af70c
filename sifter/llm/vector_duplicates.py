"""Near-duplicate vectors by cosine, through an inverted multi-index.

Each half of a vector has a codebook of its own, and the pair of nearest codes is the
vector's cell in a grid of all pairs. A vector looks for its partners in the cells nearest
to it, in order, as far as needed to find a target share of them; how far that is shows in
a sample of vectors that are compared with all others. What a cell holds is then compared
exactly. Equal vectors are one throughout, and linked blocks of vectors yield counts and
a tree of links, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import read_corpus, settle
from sifter.llm.components import components

CELL_VECTORS = 256         # aimed at in an average cell
MOST_CODES = 512           # of a codebook, so that the grid stays known to every task
SAMPLE_NUMBERS = 4_000_000  # components of the vectors that the codebooks are learnt from
SAMPLE_QUERIES = 512       # vectors compared with all others to see how far a search must go
MADE_UP_WEIGHT = 50        # how many sampled vectors the made-up partners count for
BLOCK_VECTORS = 1_024      # about so many vectors of a cell are compared with as many others at a time
_STEPS = 400               # in which distances are counted, from 0 to the largest

_BLOCK = "array<struct<code: long, weight: long, unit: binary>>"


class Grid(NamedTuple):
    """Codebooks of both halves of unit vectors."""

    codebooks: tuple[np.ndarray, np.ndarray]

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves of each vector to the codes of their codebooks."""
        middle = units.shape[1] // 2
        return tuple((half ** 2).sum(axis=1)[:, None] - 2 * half @ book.T + (book ** 2).sum(axis=1)
                     for half, book in zip((units[:, :middle], units[:, middle:]), self.codebooks))

    def cells(self, units: np.ndarray) -> np.ndarray:
        left, right = self.distances(units)
        return left.argmin(axis=1) * len(self.codebooks[1]) + right.argmin(axis=1)

    def nearest_cells(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The cells that each vector visits: (vector, cell), those no more than ``reach`` farther than its own.

        Both halves' codes are sorted by distance; the sequences of all vectors are walked together, a code of
        the left half at a time, each with as many of the right half as stay within reach.
        """
        left, right = self.distances(units)
        by_left, by_right = left.argsort(axis=1), right.argsort(axis=1)
        left, right = np.sort(left, axis=1), np.sort(right, axis=1)
        spare = reach + left[:, 0] + right[:, 0] + 1e-12
        vectors, cells = [], []
        for step in range(left.shape[1]):
            open_ones = np.flatnonzero(left[:, step] + right[:, 0] <= spare)
            if not len(open_ones):
                break
            within = right[open_ones] <= (spare[open_ones] - left[open_ones, step])[:, None]
            vector, place = np.nonzero(within)
            vectors.append(open_ones[vector])
            cells.append(by_left[vectors[-1], step] * right.shape[1] + by_right[vectors[-1], place])
        return np.concatenate(vectors), np.concatenate(cells)


def _codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """k-means, begun at different points."""
    points = np.unique(points, axis=0)
    random = np.random.default_rng(7)
    book = points[random.choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = ((book ** 2).sum(axis=1) - 2 * points @ book.T).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first, count = np.unique(nearest[order], return_index=True, return_counts=True)
        book[used] = np.add.reduceat(points[order], first) / count[:, None]
    return book


def _units(column: pa.Array, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, dimension)


def _gaps(grid: Grid, vectors: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """How much farther than its own cell each vector finds that of its partner."""
    left, right = grid.distances(vectors)
    cell, row = grid.cells(partners), np.arange(len(vectors))
    return left[row, cell // right.shape[1]] + right[row, cell % right.shape[1]] - left.min(axis=1) - right.min(axis=1)


def _reach(distinct: DataFrame, grid: Grid, queries: np.ndarray, least: float, recall: float) -> float:
    """How far beyond its own cell a vector must look to find the share ``recall`` of its partners.

    Sampled vectors are compared with all others; each that has partners counts alike, however many they are. As few
    may have any, partners made up at random similarities above ``least`` count for some more.
    """
    dimension, width = queries.shape[1], 8 / _STEPS

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(queries), _STEPS), dtype=np.int64)
        for batch in batches:
            units = _units(batch.column("unit"), dimension)
            own, other = np.nonzero(queries @ units.T >= least)
            different = np.any(queries[own] != units[other], axis=1)
            own, other = own[different], other[different]
            np.add.at(found, (own, np.minimum(np.ceil(_gaps(grid, queries[own], units[other]) / width), _STEPS - 1).astype(int)), 1)
        query, step = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(step), pa.array(found[query, step])], names=["query", "step", "n"])

    counted = np.zeros((len(queries), _STEPS))
    for query, step, n in distinct.select("unit").mapInArrow(gaps, "query long, step long, n long").groupBy("query", "step").agg(F.sum("n")).collect():
        counted[query, step] = n
    counted = counted[counted.any(axis=1)]
    shares = (counted / counted.sum(axis=1, keepdims=True)).sum(axis=0)

    random = np.random.default_rng(9)
    similarity = random.uniform(least, 1, (len(queries), 1))
    aside = random.standard_normal(queries.shape)
    aside -= (aside * queries).sum(axis=1, keepdims=True) * queries
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    made_up = np.ceil(_gaps(grid, queries, similarity * queries + np.sqrt(1 - similarity ** 2) * aside) / width).astype(int)
    shares += np.bincount(np.minimum(made_up, _STEPS - 1), minlength=_STEPS) * MADE_UP_WEIGHT / len(queries)
    return float(width * np.searchsorted(np.cumsum(shares), recall * shares.sum()))


def _tree(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a table of links the number of a row in its component (``len(linked)``: no link)."""
    none = len(linked)
    rows = np.where(linked.any(axis=1), np.arange(none), none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0, initial=none)
        lower = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _compared(pairs: DataFrame, dimension: int, least: float) -> DataFrame:
    """Compare blocks of vectors: ``a``, ``b`` (links that join all that are linked), or ``a`` and its number of links ``n``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, members = (batch.column(side)[row].values for side in ("asked", "members"))
                (codes, weights, units), (others, other_weights, other_units) = (
                    (np.asarray(own.field("code")), np.asarray(own.field("weight")), _units(own.field("unit"), dimension)) for own in (asked, members))
                linked = units @ other_units.T >= least
                if batch.column("same")[row].as_py():  # a block and itself
                    linked &= codes[:, None] < others
                if not linked.any():
                    continue
                counts = np.concatenate([linked @ other_weights, weights @ linked])
                to = np.concatenate(_tree(linked))
                code = np.concatenate([codes, others])
                found = counts > 0
                yield pa.RecordBatch.from_arrays([pa.array(code[found]), pa.array(codes[to[found]]), pa.array(counts[found])], names=["a", "b", "n"])

    return pairs.select("same", "asked", "members").mapInArrow(compare, "a long, b long, n long")


def vector_groups(vectors: DataFrame, least: float = 0.9, recall: float = 0.97) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group what chains of links connect.

    ``vectors``: ``vec_id``, ``embedding`` (array of numbers); other columns are ignored. About the share ``recall``
    of all links is found, and none below ``least``. Returns a row per row: ``vec_id``, ``n_links`` (other rows linked
    with it), ``component_id`` (the smallest vec_id of its group) and ``kept`` (whether that is its own). Vectors that are
    null, zero, hold a null, infinite or undefined component, or are not of the commonest length link with nothing.
    Repeated rows are copies, each of which counts; a row without an id is linked but names a group only if no other can.
    An empty table gives an empty result.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, doubles).alias("vector"))
    length = (rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    alone = lambda own: own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if length is None:
        return alone(rows)
    dimension = length["size"]
    fits = F.coalesce(F.size("vector") == dimension, F.lit(False))

    def normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(batch.column("vector").flatten()).reshape(-1, dimension)
            own = own / np.abs(own).max(axis=1, keepdims=True)  # so that squares stay finite
            own = own / np.sqrt((own ** 2).sum(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([row.tobytes() for row in own], pa.binary())], names=["vec_id", "unit"])

    coded = rows.where(fits).mapInArrow(normalised, "vec_id long, unit binary").withColumn("code", F.xxhash64("unit"))
    distinct = settle(coded.groupBy("code").agg(F.count("*").alias("weight"), F.min("vec_id").alias("vec_id"), F.min("unit").alias("unit")))

    total = distinct.count()
    drawn = lambda most: distinct.orderBy(F.xxhash64(F.lit(3), "code")).limit(most).select("unit").toPandas()["unit"]
    sample = np.frombuffer(b"".join(drawn(max(SAMPLE_NUMBERS // dimension, SAMPLE_QUERIES)))).reshape(-1, dimension)
    codes = int(np.clip((total / CELL_VECTORS) ** 0.5, 1, MOST_CODES))
    grid = Grid((_codebook(sample[:, :dimension // 2], codes), _codebook(sample[:, dimension // 2:], codes)))
    reach = _reach(distinct, grid, sample[:SAMPLE_QUERIES], least, recall)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its own cell and in those it visits. Of two cells, only the first one's vectors visit the other."""
        for batch in batches:
            units = _units(batch.column("unit"), dimension)
            own = grid.cells(units)
            vector, cell = grid.nearest_cells(units, reach)
            onward = cell > own[vector]
            vector = np.concatenate([np.arange(len(units)), vector[onward]])
            visited = np.concatenate([own, cell[onward]])
            yield pa.RecordBatch.from_arrays([pa.array(visited), pa.array(visited == own[vector]), *batch.take(pa.array(vector)).columns],
                                             names=["cell", "home", "code", "weight", "unit"])

    placed = settle(distinct.select("code", "weight", "unit").mapInArrow(visits, "cell long, home boolean, code long, weight long, unit binary"))
    sizes = placed.groupBy("cell", "home").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    blocks = settle(placed.join(F.broadcast(sizes), ["cell", "home"])  # a row for each cell of the grid, twice
                    .groupBy("cell", "home", "parts", F.pmod(F.xxhash64(F.lit(5), "code"), "parts").alias("part"))
                    .agg(F.collect_list(F.struct("code", "weight", "unit")).alias("members")))
    homes = blocks.where("home").select("cell", "part", "parts", "members")
    asked = (blocks.withColumnRenamed("members", "asked").withColumnRenamed("part", "own")
             .join(F.broadcast(sizes.where("home").select("cell", F.col("parts").alias("others"))), "cell")
             .select("cell", "home", "own", "asked", F.explode(F.sequence(F.when(F.col("home"), F.col("own")).otherwise(0), F.col("others") - 1)).alias("part")))
    pairs = asked.join(homes, ["cell", "part"]).withColumn("same", F.col("home") & (F.col("own") == F.col("part")))
    found = settle(_compared(pairs, dimension, least))

    linked = found.groupBy(F.col("a").alias("code")).agg(F.sum("n").alias("others"))
    roots = components(found.select("a", "b")).select(F.col("node").alias("code"), "root")
    grouped = (distinct.select("code", "weight", "vec_id").join(linked, "code", "left").join(roots, "code", "left")
               .withColumn("root", F.coalesce("root", "code")).withColumn("n_links", F.col("weight") - 1 + F.coalesce("others", F.lit(0))))
    names = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    answers = grouped.join(names, "root").select("code", "n_links", "component_id")
    return (coded.select("vec_id", "code").join(answers, "code")
            .select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
            .union(alone(rows.where(~fits))))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return vector_groups(read_corpus(spark, root, "embeddings"))
