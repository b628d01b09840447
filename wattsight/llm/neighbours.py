"""Nearest neighbours by largest inner product, with an inverted multi-index.

Both halves of the vectors are quantised on their own, and a pair of centroids is a
cell of the index.  A query visits cells in the order of their summed inner products,
taken from a heap, until it has seen a set share of all entries; only entries of visited
cells are multiplied with it, and ranked by their exact inner product.  The share is
measured on a sample, so vectors in clusters need few cells and scattered ones many.

Cells lie in shards of bounded size, and a query goes only to shards with a cell that it
visits.  A cell that is larger than a shard is divided over several.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.llm.graph import saved
from wattsight.llm.texts import as_array

# Cells hold about so many entries, while either half has at most MOST_CENTROIDS.
CELL_ENTRIES = 16
MOST_CENTROIDS = 64
TRAINING_VECTORS = 20_000
# The visited share finds this part of the neighbours of so many sampled vectors.
SAMPLE_RECALL, SAMPLE_QUERIES = 0.96, 256
SHARD_ENTRIES = 16_384
# Queries that pass one copy of a shard; they come in batches, so they need no memory.
QUERY_BLOCK = 262_144
NEIGHBOURS = 20
QUERY_STEP = 20


@dataclass
class MultiIndex:
    """Centroids of both halves."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: the nearest centroid of either half."""
        half, near = self.first.shape[1], []
        for part, centroids in ((vectors[:, :half], self.first), (vectors[:, half:], self.second)):
            near.append((part @ centroids.T - 0.5 * (centroids * centroids).sum(axis=1)).argmax(axis=1))
        return near[0] * len(self.second) + near[1]

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """All cells, by falling sum of the query's products with their centroids."""
        half, width = self.first.shape[1], len(self.second)
        one, other = self.first @ query[:half], self.second @ query[half:]
        order, order2 = np.argsort(-one).tolist(), np.argsort(-other).tolist()
        one, other = np.sort(one)[::-1].tolist(), np.sort(other)[::-1].tolist()
        heap = [(-one[0] - other[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield order[i] * width + order2[j]
            # Each pair is reached once: along its row, or down the first column.
            if j + 1 < width:
                heapq.heappush(heap, (-one[i] - other[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - other[0], i + 1, 0))

    def visits(self, query: np.ndarray, sizes: list[int], wanted: float) -> np.ndarray:
        """Which cells to search: the best ones that together hold ``wanted`` entries."""
        visited, seen = np.zeros(len(sizes), dtype=bool), 0
        for cell in self.best_first(query):
            visited[cell] = True
            seen += sizes[cell]
            if seen >= wanted:
                break
        return visited


def train_index(vectors: np.ndarray, entries: int) -> MultiIndex:
    """Centroids from sampled vectors, for a table of so many entries."""
    half = (vectors.shape[1] + 1) // 2
    count = int(np.clip(np.sqrt(entries / CELL_ENTRIES), 1, MOST_CENTROIDS))
    return MultiIndex(_centroids(vectors[:, :half], count), _centroids(vectors[:, half:], count))


def needed_share(index: MultiIndex, vectors: np.ndarray, neighbours: int, recall: float = SAMPLE_RECALL) -> float:
    """The share of entries to visit so that sampled queries find ``recall`` of their
    neighbours in the sample.  In a larger table neighbours are nearer, so it finds more."""
    cells = index.cells(vectors)
    sizes = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for q in range(0, len(vectors), -(-len(vectors) // SAMPLE_QUERIES)):
        order = np.fromiter(index.best_first(vectors[q]), dtype=np.int64, count=len(sizes))
        seen = np.empty(len(sizes))
        seen[order] = np.cumsum(sizes[order])
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        needed.append(seen[cells[np.argsort(-scores)[:min(neighbours, len(vectors) - 1)]]])
    needed = np.concatenate(needed)
    return float(np.quantile(needed, recall, method="higher")) / len(vectors) if len(needed) else 1.0


def shards_of(sizes: np.ndarray, entries: int = SHARD_ENTRIES) -> tuple[np.ndarray, np.ndarray]:
    """(first, count): the shards that each cell lies in.  Small cells in a row share one."""
    first, count = np.zeros(len(sizes), dtype=np.int64), np.maximum(1, -(-sizes // entries))
    shard, held = 0, 0
    for cell, size in enumerate(sizes.tolist()):
        if held and held + size > entries:
            shard, held = shard + 1, 0
        first[cell] = shard
        held += size
        if count[cell] > 1:
            shard, held = shard + count[cell], 0
    return first, count


def _centroids(vectors: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    chosen = np.random.default_rng(5).choice(len(vectors), min(count, len(vectors)), replace=False)
    centroids = vectors[chosen].copy()
    for _ in range(passes):
        near = (vectors @ centroids.T - 0.5 * (centroids * centroids).sum(axis=1)).argmax(axis=1)
        for i in np.unique(near):
            centroids[i] = vectors[near == i].mean(axis=0)
    return centroids


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = as_array(column)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): vectors that have a direction and the table's usual length.

    Vectors that are null or zero, or hold null or non-finite components, are left out.
    """
    finite = "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')"
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(f"vec_id IS NOT NULL AND forall(vector, {finite}) AND exists(vector, x -> x <> 0)"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


class _Shard:
    """Entries of one shard, in the order of their cells."""

    def __init__(self, parts: list[pa.RecordBatch]):
        self.ids = np.concatenate([p.column("id").to_numpy() for p in parts])
        self.rows = np.vstack([_matrix(p.column("vector")) for p in parts])
        self.cells, starts = np.unique(np.concatenate([p.column("cell").to_numpy() for p in parts]), return_index=True)
        self.edges = np.append(starts, len(self.ids))

    def search(self, queries: pa.RecordBatch, neighbours: int) -> Iterator[pa.RecordBatch]:
        names, asked = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
        visited = np.vstack([np.unpackbits(np.frombuffer(v, dtype=np.uint8))[self.cells]
                             for v in queries.column("visits").to_pylist()]).astype(bool)
        for at in range(0, len(names), 128):
            close = np.full((min(128, len(names) - at), len(self.ids)), -np.inf)
            for cell, (a, b) in enumerate(zip(self.edges[:-1], self.edges[1:])):
                some = np.flatnonzero(visited[at:at + 128, cell])
                if len(some):
                    close[some, a:b] = asked[at + some] @ self.rows[a:b].T
            close[names[at:at + 128, None] == self.ids] = -np.inf
            most = min(neighbours, len(self.ids))
            least, found = np.partition(close, -most, axis=1)[:, -most], []
            for q, scores, floor in zip(range(at, len(names)), close, least):
                # Products of equal vectors may differ in the last bit here, so near ties are
                # kept and all are computed again in one fixed order.
                best = np.flatnonzero((scores > -np.inf) & (scores >= (floor - 1e-9 * abs(floor) if np.isfinite(floor) else floor)))
                exact = (self.rows[best] * asked[q]).sum(axis=1)
                top = np.lexsort((self.ids[best], -exact))[:neighbours]
                found.append((np.full(len(top), names[q]), self.ids[best][top], exact[top]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                             ["query_id", "vec_id", "score"])


def nearest(embeddings: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
            share: float | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's best entries, itself left out.

    ``queries`` are rows of ``usable_vectors`` form; ties go to the smaller vec_id.  ``share``
    is the part of the entries that a query visits, by default what a sample needs; it always
    visits enough for a full list, so with fewer entries than ``neighbours`` all are returned.
    """
    vectors = saved(usable_vectors(embeddings))
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = np.vstack(sample["vector"])
    index = train_index(known, vectors.count())
    share = needed_share(index, known, neighbours) if share is None else share

    # Of equal vectors only the smallest ids can be among the best, one more than
    # asked for since a query leaves itself out.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    foremost = vectors.withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= neighbours + 1).select("vec_id", "vector")

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                cells = index.cells(_matrix(part.column("vector"))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells)], ["vec_id", "vector", "cell"])

    entries = saved(foremost.mapInArrow(assign, "vec_id long, vector array<double>, cell int"))
    sizes = np.zeros(len(index.first) * len(index.second), dtype=np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    wanted = max(share * sizes.sum(), neighbours + 1)
    first, count = shards_of(sizes)

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sizes.tolist()
        for part in batches:
            if part.num_rows:
                visits = [index.visits(v, held, wanted) for v in _matrix(part.column("vector"))]
                shards = [np.unique(np.concatenate([first[v] + k for k in range(count.max())
                                                    for v in [np.flatnonzero(visited & (sizes > 0) & (count > k))]]))
                          for visited in visits]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([np.packbits(v).tobytes() for v in visits], pa.binary()),
                     pa.array(shards, pa.list_(pa.int64()))], ["id", "vector", "visits", "shards"])

    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    asking = (queries.select("vec_id", "vector").mapInArrow(
        plan, "id long, vector array<double>, visits binary, shards array<long>")
        .select(F.explode("shards").alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                F.lit(1).alias("asks"), "id", "vector", F.lit(0).alias("cell"), "visits"))
    places = spark.createDataFrame([(i, int(a), int(n)) for i, (a, n) in enumerate(zip(first, count))],
                                   "cell int, first long, pieces long")
    dealt = entries.join(F.broadcast(places), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "pieces")).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(0).alias("asks"),
        F.col("vec_id").alias("id"), "vector", "cell", F.lit(None).cast("binary").alias("visits"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard and block, the entries of each before its queries."""
        place, parts, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "block", "asks")])
            edges = np.flatnonzero(np.diff(keys, axis=1).any(axis=0)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if a == b:
                    continue
                if place != tuple(keys[:2, a]):
                    place, parts, shard = tuple(keys[:2, a]), [], None
                if keys[2, a] == 0:
                    parts.append(batch.slice(a, b - a))
                elif parts:
                    shard = shard or _Shard(parts)
                    yield from shard.search(batch.slice(a, b - a), neighbours)

    tasks = int((first + count).max()) * blocks
    partly = (dealt.union(asking).repartition(tasks, "shard", "block")
              .sortWithinPartitions("shard", "block", "asks", "cell", "id")
              .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest stored vectors of every twentieth one (vec_id divisible by 20)."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(embeddings, usable_vectors(embeddings).where(F.col("vec_id") % QUERY_STEP == 0))
