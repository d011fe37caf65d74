"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves, each half with its own
centroids; a pair of centroids is a cell.  A query visits cells in order of the
two halves' summed distances, and the exact cosine ranks the vectors found.  How
many vectors a query has to visit is measured: a sample of queries is compared
with all vectors of a larger sample.  The finer cells of a larger table let a
query visit a smaller share of it.

Every vector moves once, to the block that holds its cell; queries go to the blocks
that they visit and pass through them in batches.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.common import bound_batches, read_table

#: Vectors (at most) that place the centroids, and queries among them that measure the search; every vector is indexed.
SAMPLE_VECTORS, SAMPLE_QUERIES = 20_000, 400
#: Vectors that a cell holds on average, and the most centroids of a half; the halves' cells are their pairs.
CELL_VECTORS, MOST_CENTROIDS = 4, 1024
#: Share of the sampled queries' true neighbours that lie in the cells visited.  It is lower in the sample than in the whole table.
RECALL = 0.95
#: Numbers (at most) in the vectors of one block, and scores computed at a time.
BLOCK_NUMBERS, BLOCK_SCORES = 1 << 22, 1 << 21


def place_centroids(points: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Lloyd's algorithm from the first k distinct points; points must be shuffled."""
    distinct = np.unique(points, axis=0, return_index=True)[1]
    centroids = points[np.sort(distinct)[:k]].copy()
    for _ in range(steps):
        nearest = distances(points, centroids).argmin(axis=1)
        for c in range(len(centroids)):
            if (nearest == c).any():
                centroids[c] = points[nearest == c].mean(axis=0)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def halves(unit: np.ndarray, centroids: list[np.ndarray]) -> list[np.ndarray]:
    """Distances of vectors of length 1 to the centroids of each half."""
    cut = centroids[0].shape[1]
    return [distances(unit[:, :cut], centroids[0]), distances(unit[:, cut:], centroids[1])]


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def scaled(vectors: pd.Series) -> np.ndarray:
    """The vectors, each times a power of two that brings its largest component near 1; cosines stay exactly as they are."""
    rows = np.stack(vectors).astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def needed_share(points: np.ndarray, centroids: list[np.ndarray], k: int, recall: float) -> float:
    """Share of the vectors, nearest cells first, among which a sample of queries finds ``recall`` of its k true neighbours."""
    if len(points) <= k + 1:
        return 1.0
    first, second = (d.argmin(axis=1) for d in halves(points, centroids))
    shares = []
    for number, query in enumerate(points[:SAMPLE_QUERIES]):
        near = points @ query
        near[number] = -2
        best = np.argpartition(-near, k)[:k]
        a, b = (d[0] for d in halves(query[None], centroids))
        cell = a[first] + b[second]
        shares += np.searchsorted(np.sort(cell), cell[best], "right").tolist()
    return float(np.quantile(shares, recall)) / len(points)


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> tuple[float, set[int]]:
    """Visit cells by summed distance until they hold ``wanted`` vectors: the last one's distance, and the first-half centroids seen."""
    a, b = np.argsort(first), np.argsort(second)
    near, far, held_by = first[a].tolist(), second[b].tolist(), sizes[np.ix_(a, b)].tolist()
    heap, held, reach, seen = [(near[0] + far[0], 0, 0)], 0, 0.0, set()
    while heap and held < wanted:
        reach, i, j = heapq.heappop(heap)
        if held_by[i][j]:
            held += held_by[i][j]
            seen.add(i)
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    return reach, {int(a[i]) for i in seen}


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    """Cosine in double precision, the same for the same two vectors wherever it is computed."""
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))


class Block:
    """The vectors of one block, to be searched by any number of queries."""

    def __init__(self, rows: pd.DataFrame, centroids: list[np.ndarray]):
        rows = rows.sort_values("vec_id", ignore_index=True)
        vectors = np.stack(rows["embedding"])
        # Of equal vectors only the k + 1 smallest ids can be among k neighbours that exclude the query itself.
        self.copy = rows.groupby([v.tobytes() for v in vectors]).cumcount().to_numpy()
        self.ids, self.vectors, self.unit, self.centroids = rows["vec_id"].to_numpy(), vectors, units(vectors), centroids
        self.first, self.second = (d.argmin(axis=1) for d in halves(self.unit, centroids))

    def search(self, queries: pd.DataFrame, k: int) -> Iterator[tuple[int, int, float]]:
        """(query, vector, cosine) of each query's k best vectors here, among the cells within its reach."""
        step = max(1, BLOCK_SCORES // len(self.ids))
        for start in range(0, len(queries), step):
            part = queries[start : start + step]
            asked, ids = np.stack(part["embedding"]), part["vec_id"].to_numpy()
            unit = units(asked)
            a, b = halves(unit, self.centroids)
            near = unit @ self.unit.T
            visited = a[:, self.first] + b[:, self.second] <= part["reach"].to_numpy()[:, None] + 1e-9
            near[~visited | (self.copy > k) | (self.ids == ids[:, None])] = -2
            for query, vector, scores in zip(ids, asked, near):
                least = np.partition(scores, -k)[-k] if len(scores) > k else -2
                best = np.flatnonzero(scores >= max(least - 1e-9, -1.5))
                ranked = sorted((-cosine(vector, self.vectors[r]), self.ids[r]) for r in best)
                yield from ((int(query), int(i), -s) for s, i in ranked[:k])


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k nearest vectors found for each query.

    Queries are the rows for which the column ``is_query`` holds; a query is no
    candidate for itself.  Ties go to the smaller id.  Vectors without an id take no
    part, nor do those that are null or zero, hold null or non-finite components or differ in
    length from most others; fewer than k candidates give fewer rows.  Ids are
    taken to be unique: rows that repeat an id repeat its results.
    """
    spark = bound_batches(vectors).sparkSession
    numbers = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & numbers & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, n = lengths["n"], lengths["count"]
    usable = usable.where(F.size("embedding") == length)
    points = units(scaled(usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE_VECTORS).toPandas()["embedding"]))
    k_half = min(MOST_CENTROIDS, max(8, math.isqrt(n // CELL_VECTORS)))
    centroids = [place_centroids(part, k_half) for part in (points[:, : length // 2], points[:, length // 2 :])]
    wanted = max(needed_share(points, centroids, k, recall) * n, k + 1)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                rows = scaled(frame["embedding"])
                first, second = halves(units(rows), centroids)
                yield frame.assign(embedding=list(rows), first=first.argmin(axis=1), second=second.argmin(axis=1))

    indexed = usable.mapInPandas(index, "vec_id long, embedding array<double>, asks boolean, first int, second int").checkpoint()
    cells = indexed.groupBy("first", "second").count().toPandas()
    sizes = np.zeros((len(centroids[0]), len(centroids[1])), np.int64)
    sizes[cells["first"], cells["second"]] = cells["count"]
    # Blocks are equal parts of the table in the order of the first half's centroids; a large centroid fills several.
    block_rows = max(1, min(BLOCK_NUMBERS // length, max(2_000, n // 16)))
    ends = np.cumsum(sizes.sum(axis=1))
    starts = ends - sizes.sum(axis=1)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 100):
                part, found = frame[start : start + 100], []
                for query, vector, a, b in zip(part["vec_id"], part["embedding"], *halves(units(np.stack(part["embedding"])), centroids)):
                    reach, seen = visit_cells(a, b, sizes, wanted)
                    blocks = {block for c in seen for block in range(starts[c] // block_rows, (ends[c] - 1) // block_rows + 1)}
                    found += [(block, query, vector, reach) for block in blocks]
                yield pd.DataFrame(found, columns=["block", "vec_id", "embedding", "reach"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, block = None, [], None
        for frame in frames:
            for own, part in frame.groupby("block"):
                if own != number:
                    number, rows, block = own, [], None
                asking = part["reach"].notna()
                if not asking.all():
                    rows.append(part[~asking])
                if asking.any() and rows:
                    block = block or Block(pd.concat(rows), centroids)
                    yield pd.DataFrame(block.search(part[asking], k), columns=["query_id", "vec_id", "score"])

    schema = "block long, vec_id long, embedding array<double>, reach double"
    before, held = (F.element_at(F.array(*(F.lit(int(x)) for x in xs)), F.col("first") + 1) for xs in (starts, ends - starts))
    place = before + F.pmod(F.xxhash64("vec_id"), held)
    rows = indexed.select(F.floor(place / block_rows).alias("block"), "vec_id", "embedding", F.lit(None).cast("double").alias("reach"))
    asking = indexed.where("asks").select("vec_id", "embedding").mapInPandas(visit, schema)
    # A block's vectors come before its queries.
    together = rows.union(asking).repartition(min(10_000, -(-n // block_rows)), "block").sortWithinPartitions("block", F.col("reach").asc_nulls_first())
    found = together.mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every embedding whose id is divisible by 50, among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
