"""Approximate nearest neighbours over balanced posting lists.

Vectors are stored with their nearest centroids; those near a border are stored in several lists.
A query walks a graph of the centroids to the nearest lists and reads those whose distance is within a
ratio of the nearest one. The lists are dealt to a fixed number of tiles of even size, in which they pass by the
queries batch by batch. So one common vector fills many tiles and not one task, memory does not grow with
the collection, and every query gets a fixed number of candidates back.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import cut_lineage, ship_package, table_path

LIST_ROWS = 200
MOST_LISTS = 4096
SAMPLE = 50_000
TILES = 32
QUERY_ROWS = 10_000
BLOCK = 512


@dataclass
class Centroids:
    """Centres of the posting lists, the neighbours of each in the search graph, and the usual squared distance to a centre."""

    centres: np.ndarray
    near: list[list[int]]
    spread: float

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int, rounds: int = 12, degree: int = 24) -> Centroids:
        """k-means in which crowded clusters count as farther away, so that list sizes stay even."""
        rng = np.random.default_rng(7)
        distinct = np.unique(sample, axis=0)
        lists = max(1, min(lists, len(distinct)))
        centres = distinct[np.sort(rng.choice(len(distinct), lists, replace=False))]
        crowd = np.zeros(lists)
        blocks = [sample[lo : lo + BLOCK] for lo in range(0, len(sample), BLOCK)]
        for _ in range(rounds):
            nearest = np.concatenate([(squared(b, centres) * (1 + crowd)).argmin(axis=1) for b in blocks])
            count = np.bincount(nearest, minlength=lists)
            sums = np.stack([np.bincount(nearest, sample[:, k], lists) for k in range(sample.shape[1])], axis=1)
            centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
            crowd = np.clip(0.1 * (count * lists / len(sample) - 1), 0, 0.3)
        near = []
        for lo in range(0, lists, BLOCK):
            near += [set(order) for order in np.argsort(squared(centres[lo : lo + BLOCK], centres), axis=1, kind="stable")[:, 1 : degree + 1].tolist()]
        for i, others in enumerate([list(x) for x in near]):  # links go both ways, or nobody finds a remote centre
            for j in others:
                near[j].add(i)
        return cls(centres, [sorted(x) for x in near], float(np.median(np.concatenate([squared(b, centres).min(axis=1) for b in blocks]))))

    def search(self, vector: np.ndarray, ratio: float, least: int = 32) -> list[tuple[float, int]]:
        """Centres within ``ratio`` times the nearest distance as (squared distance, number), nearest first.

        A nearest distance below the usual one counts as the usual one, since a query may lie on a centre. A best-first walk over the graph: it ends when the closest open centre is outside the ratio and
        ``least`` centres have been seen.
        """
        starts = range(0, len(self.centres), max(1, len(self.centres) // 8))
        seen = set(starts)
        found = [(float(((self.centres[i] - vector) ** 2).sum()), i) for i in starts]
        frontier, closest = list(found), max(self.spread, min(found)[0])
        heapq.heapify(frontier)
        while frontier:
            d, i = heapq.heappop(frontier)
            if d > ratio**2 * closest and len(seen) >= least:
                break
            new = [j for j in self.near[i] if j not in seen]
            seen.update(new)
            for e, j in zip(((self.centres[new] - vector) ** 2).sum(axis=1).tolist(), new):
                closest = max(self.spread, min(closest, e))
                found.append((e, j))
                heapq.heappush(frontier, (e, j))
        return sorted(x for x in found if x[0] <= ratio**2 * closest)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix of doubles."""
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows with an ID and a finite vector that isn't zero."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    return vectors.select(F.col("vec_id").cast("long"), x.cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & sound)


def post(vectors: DataFrame, centroids: Centroids, copies: int = 4, border: float = 1.15) -> DataFrame:
    """(list, own, vec_id, embedding): each vector in its nearest list (``own``) and, near a border, in others.

    A further list is used while its centre is within ``border`` times the nearest distance and isn't
    closer to a list already chosen than to the vector.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value.centres
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                d = np.sqrt(squared(matrix(part.column("embedding")), centres))
                few = min(4 * copies, len(centres))
                tried = np.sort(np.argpartition(d, few - 1, axis=1)[:, :few], axis=1)
                tried = np.take_along_axis(tried, np.argsort(np.take_along_axis(d, tried, axis=1), axis=1, kind="stable"), axis=1)
                tried_centres = centres[tried]
                rows, lists, own = [], [], []
                for i, order in enumerate(tried):
                    chosen = [0]
                    for j in range(1, len(order)):
                        if len(chosen) == copies or d[i, order[j]] > border * d[i, order[0]]:
                            break
                        if (((tried_centres[i, chosen] - tried_centres[i, j]) ** 2).sum(axis=1) >= d[i, order[j]] ** 2).all():
                            chosen.append(j)
                    rows += [i] * len(chosen)
                    lists += order[chosen].tolist()
                    own += [True] + [False] * (len(chosen) - 1)
                part = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists, pa.int32()), pa.array(own), part.column("vec_id"), part.column("embedding")],
                    names=["list", "own", "vec_id", "embedding"],
                )

    return vectors.mapInArrow(assign, "list int, own boolean, vec_id long, embedding array<double>")


def probe(queries: DataFrame, centroids: Centroids, own_rows: np.ndarray, need: int, ratio: float) -> DataFrame:
    """(vec_id, embedding, reach): each query with the squared distance up to which the centres of its lists lie.

    Lists are taken while their centre is within ``ratio`` times the nearest distance, and in any case until
    they hold ``need`` different vectors.
    """
    shared = queries.sparkSession.sparkContext.broadcast((centroids, own_rows))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, held = shared.value
        for batch in batches:
            reach = []
            for vector in matrix(batch.column("embedding")):
                found = graph.search(vector, ratio)
                if held[[j for _, j in found]].sum() < need:
                    d = ((graph.centres - vector) ** 2).sum(axis=1)
                    found = [(d[j], j) for j in np.argsort(d, kind="stable")]
                    enough = int(np.searchsorted(np.cumsum(held[[j for _, j in found]]), need))
                    reach.append(max(ratio**2 * max(graph.spread, found[0][0]), found[min(enough, len(found) - 1)][0]))
                else:
                    reach.append(found[-1][0])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(reach, pa.float64())], names=["vec_id", "embedding", "reach"])

    return queries.mapInArrow(walk, "vec_id long, embedding array<double>, reach double")


class Nearest:
    """The ``k`` nearest vectors so far of some queries, while lists pass by."""

    def __init__(self, k: int) -> None:
        self.k, self.asked, self.ready = k, [], False

    def ask(self, ids: np.ndarray, vectors: np.ndarray, reach: np.ndarray) -> None:
        self.asked.append((ids, vectors, reach))
        self.ready = True

    def start(self) -> None:
        self.ids, self.vectors, self.reach = (np.concatenate(c) for c in zip(*self.asked))
        self.asked = []
        self.score = np.full((len(self.ids), self.k), np.inf)
        self.found = np.full((len(self.ids), self.k), -1, np.int64)
        self.filled = np.zeros(len(self.ids), np.int64)

    def read(self, centre: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare part of a list with the queries that read it."""
        if self.asked:
            self.start()
        new = np.append(True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1))
        ids, vectors = ids[new], vectors[new]
        readers = np.flatnonzero(((self.vectors - centre) ** 2).sum(axis=1) <= self.reach * (1 + 1e-9))
        for lo in range(0, len(readers), BLOCK):
            for at in range(0, len(ids), BLOCK // 2):
                self.compare(readers[lo : lo + BLOCK], ids[at : at + BLOCK // 2], vectors[at : at + BLOCK // 2])

    def compare(self, readers: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Products of matrices leave out what is too far; the distances of the rest are taken from the differences."""
        asking = self.vectors[readers]
        d = squared(asking, vectors)
        limit = np.where(self.filled[readers] == self.k, self.score[readers, -1] ** 2, np.inf)
        if len(ids) > self.k + 1:  # one more, since a query may meet itself
            limit = np.fmin(limit, np.partition(d, self.k, axis=1)[:, self.k])
        rounding = 1e-12 * ((asking**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
        q, x = np.nonzero(~(d > (limit + rounding)[:, None]) & (self.ids[readers][:, None] != ids))
        if not len(q):
            return
        hit = np.unique(q)
        old, place = np.nonzero(np.arange(self.k) < self.filled[readers[hit]][:, None])
        old = readers[hit[old]]
        query = np.concatenate([old, readers[q]])
        score = np.concatenate([self.score[old, place], np.sqrt(((vectors[x] - asking[q]) ** 2).sum(axis=1))])
        found = np.concatenate([self.found[old, place], ids[x]])
        order = np.lexsort((found, score, query))
        query, score, found = query[order], score[order], found[order]
        new = np.append(True, (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (found[1:] != found[:-1]))
        query, score, found = query[new], score[new], found[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.score[query[best], rank[best]], self.found[query[best], rank[best]] = score[best], found[best]
        self.filled[readers[hit]] = np.minimum(np.searchsorted(query, readers[hit], "right") - np.searchsorted(query, readers[hit]), self.k)

    def rows(self) -> pa.RecordBatch:
        if self.asked:
            self.start()
        q, place = np.nonzero(np.arange(self.k) < self.filled[:, None])
        return pa.RecordBatch.from_arrays([pa.array(self.ids[q]), pa.array(self.found[q, place]), pa.array(self.score[q, place])], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, ratio: float = 1.17) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, nearest first.

    ``score`` is the Euclidean distance in double precision; equal distances are ordered by vec_id. Rows
    without an ID or with a vector that is null, zero or not finite take no part; repeated IDs at the same
    distance count once, and a query never finds its own ID. The centroids are learned on about ``SAMPLE``
    vectors, chosen by a hash of their ID; every vector is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = usable(vectors), usable(queries)
    rows = vectors.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rows)) < SAMPLE) if rows > SAMPLE else vectors
    sample = matrix(chosen.select("embedding").toArrow()["embedding"].combine_chunks())
    centroids = Centroids.learn(sample[np.lexsort(sample.T[:8])], min(MOST_LISTS, -(-rows // LIST_ROWS)))
    posted = cut_lineage(post(vectors, centroids))
    held = posted.groupBy("list").agg(F.count("*").alias("n"), F.count_if("own").alias("own")).toArrow().to_pydict()
    size, own_rows = np.zeros((2, len(centroids.centres)), np.int64)
    size[held["list"]], own_rows[held["list"]] = held["n"], held["own"]

    tile_rows = max(LIST_ROWS, -(-int(size.sum()) // TILES))
    first, parts = (np.cumsum(size) - size) // tile_rows, np.maximum(1, -(-size // tile_rows))
    tiles, query_parts = int((first + parts).max()), -(-queries.count() // QUERY_ROWS) or 1
    plan = F.broadcast(spark.createDataFrame(pa.table({"list": pa.array(range(len(size)), pa.int32()), "first": first, "parts": parts})))
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = posted.join(plan, "list").select(
        (F.col("first") + dealt % F.col("parts")).cast("int").alias("tile"), every(query_parts).alias("part"), "list", "vec_id", "embedding", F.lit(0.0).alias("reach")
    )
    asking = probe(queries, centroids, own_rows, k + 1, ratio).select(
        every(tiles).alias("tile"), (dealt % query_parts).cast("int").alias("part"), F.lit(-1).alias("list"), "vec_id", "embedding", "reach"
    )
    shared = spark.sparkContext.broadcast(centroids.centres)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries of a tile come first, then its lists."""
        place, best = None, Nearest(k)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("tile", "part", "list")], axis=1)
            ids, x, reach = batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), batch.column("reach").to_numpy()
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for lo, hi in zip(edges[:-1], edges[1:]):
                *here, number = keys[lo].tolist()
                if here != place:
                    if place and best.ready:
                        yield best.rows()
                    place, best = here, Nearest(k)
                if number < 0:
                    best.ask(ids[lo:hi], x[lo:hi], reach[lo:hi])
                elif best.ready:
                    best.read(shared.value[number], ids[lo:hi], x[lo:hi])
        if place and best.ready:
            yield best.rows()

    together = stored.unionByName(asking).repartition(tiles * query_parts, "tile", "part").sortWithinPartitions("tile", "part", "list", "vec_id", "embedding")
    found = together.mapInArrow(compare, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("i", "x")).select("query_id", (F.col("i") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every row of embeddings whose vec_id is divisible by 100, searched among all rows."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
