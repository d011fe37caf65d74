"""Exact search for the largest integer inner products with a bit-sliced index.

Components are quantised to integers.  A block of rows keeps its components as
bitmaps, one per component and binary digit, with one bit per row.  A query's
scores are sums of such bitmaps, computed for 64 rows at a time by binary
adders; the best rows are then read off the sum's digits, highest first.  Only
the higher digits of the components are added, so rows near the k-th best
score remain open, and exact products of these few settle them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.common import bound_batches, read_table

#: Digits of each component that are added as bitmaps; fewer leave more rows open.
ADDED_DIGITS = 7
#: Rows and bytes (at most) of a block of rows.
BLOCK_ROWS, BLOCK_BYTES = 16_384, 32 << 20
#: Bytes (at most, about) of the queries that are sent to every task at a time.
QUERY_BYTES = 8 << 20


class SlicedBlock:
    """A block of rows of integer ``values`` (rows x components) with its bitmaps."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values, self.low = ids, values, values.min(axis=0).astype(np.int64)
        above = np.ascontiguousarray((values - self.low).T)
        digits = int(above.max(initial=0)).bit_length()
        self.dropped = max(0, digits - ADDED_DIGITS)
        self.top = (1 << digits) - 1
        rows = np.zeros((above.shape[0], -(-len(ids) // 64) * 64), np.int64)
        rows[:, : len(ids)] = above >> self.dropped
        maps = [_packed(rows >> digit & 1) for digit in range(digits - self.dropped)]
        # Each digit's bitmaps are followed by their complements, which count a component down from its top value.
        self.maps = np.concatenate([m for straight in maps for m in (straight, ~straight)]) if maps else np.zeros((0, rows.shape[1] // 64), np.uint64)
        self.digits = len(maps)
        self.all_rows = _packed((np.arange(rows.shape[1]) < len(ids))[None, :])[0]

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the digits, lowest first, of the sum of weighted higher digits; negative weights count down."""
        weights, own = np.abs(query), np.arange(len(query)) + len(query) * (query < 0)
        by_digit: dict[int, list[np.ndarray]] = {}
        for w in range(int(weights.max(initial=0)).bit_length()):
            chosen = own[weights >> w & 1 == 1]
            for digit in range(self.digits):
                by_digit.setdefault(w + digit, []).append(chosen + 2 * len(query) * digit)
        total, carried, place = [], [], 0
        while place in by_digit or carried:
            maps = np.concatenate([self.maps[np.concatenate(by_digit.get(place, [np.zeros(0, np.int64)]))], *carried])
            carried = []
            while len(maps) > 1:
                n = max(1, len(maps) // 3)
                a, b = maps[:n], maps[n : 2 * n]
                either, both = a ^ b, a & b
                if len(maps) > 2:
                    c = maps[2 * n : 3 * n]
                    both |= either & c
                    either ^= c
                carried.append(both)
                maps = np.concatenate([either, maps[3 * n :]])
            total.append(maps[0] if len(maps) else np.zeros_like(self.all_rows))
            place += 1
        return total

    def best(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all rows that can be among the k best, given that a score below ``least`` cannot."""
        rows = self.all_rows.copy()
        for row in np.flatnonzero(self.ids == query_id):
            rows[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        sums, weights = self.sums(query), np.abs(query)
        # A score is ``base`` plus the sum scaled back, plus at most ``slack`` for the digits left out.
        slack = int(weights.sum()) * ((1 << self.dropped) - 1)
        cut = kth_largest(sums, rows, k) - -(-slack >> self.dropped)
        if least is not None:
            base = int(query @ self.low) - int(weights[query < 0].sum()) * self.top
            cut = max(cut, -(-(least - base - slack) >> self.dropped))
        found = np.flatnonzero(np.unpackbits(at_least(sums, rows, cut).view(np.uint8), bitorder="little"))
        return self.values[found] @ query, self.ids[found]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits (maps x rows, rows a multiple of 64) as 64-bit words."""
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").view("<u8")


def kth_largest(sums: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest of the numbers whose digits are ``sums``, over the rows set in ``rows``; 0 for fewer rows."""
    above, level, value = np.zeros_like(rows), rows, 0
    for digit in reversed(sums):
        reached = above | level & digit
        value <<= 1
        if int(np.bitwise_count(reached).sum()) >= k:
            level, value = level & digit, value + 1
        else:
            above, level = reached, level & ~digit
    return value


def at_least(sums: list[np.ndarray], rows: np.ndarray, cut: int) -> np.ndarray:
    """The rows whose number is ``cut`` or more."""
    if cut <= 0:
        return rows
    if cut >> len(sums):
        return np.zeros_like(rows)
    above, level = np.zeros_like(rows), rows
    for place in reversed(range(len(sums))):
        if cut >> place & 1:
            level = level & sums[place]
        else:
            above, level = above | level & sums[place], level & ~sums[place]
    return above | level


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[SlicedBlock]:
    rows = max(64, min(BLOCK_ROWS, BLOCK_BYTES // (4 * max(1, length))))
    ids, values, held = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            if held + piece.num_rows > rows:
                yield SlicedBlock(np.concatenate(ids), np.concatenate(values))
                ids, values, held = [], [], 0
            ids.append(piece["vec_id"].to_numpy(zero_copy_only=False))
            values.append(piece["vector"].flatten().to_numpy(zero_copy_only=False).reshape(piece.num_rows, length))
            held += piece.num_rows
    if held:
        yield SlicedBlock(np.concatenate(ids), np.concatenate(values))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k rows with the largest scores of each query.

    A score is the inner product of two vectors whose components x became
    floor(scale * x); the result is exact.  Queries are the rows for which
    ``is_query`` holds; a query is no candidate for itself.  Ties go to the smaller
    id, and fewer than k candidates give fewer rows.  Rows without an id take no
    part, nor do vectors that are null, hold null or non-finite components, differ in length
    from most others, or whose squared length (after scaling) reaches 2^62, beyond which scores may
    not fit 64 bits.  Ids are taken to be unique: queries that repeat an id share its k rows.

    Queries are sent to all tasks in groups of at most ``QUERY_BYTES``, and no row is copied or shuffled.
    """
    spark = bound_batches(vectors).sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    quantised = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    usable = vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), quantised.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    usable = usable.where(F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x) < 2.0**62)
    lengths = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    most = lengths.orderBy(F.desc("rows"), "n").first()
    if most is None or not most["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    length = most["n"]
    usable = usable.where(F.size("vector") == length).withColumn("vector", F.col("vector").cast("array<int>"))
    rows = usable.select("vec_id", "vector").coalesce(max(spark.sparkContext.defaultParallelism, -(-most["rows"] // BLOCK_ROWS)))

    def search(queries: pa.Table) -> DataFrame:
        query_ids = queries["vec_id"].to_numpy()
        asked = queries["vector"].combine_chunks().flatten().to_numpy().reshape(len(query_ids), length)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
            for block in _blocks(batches, length):
                for q, query in enumerate(asked):
                    scores, ids = best[q]
                    found, found_ids = block.best(query_ids[q], query.astype(np.int64), k, int(scores[-1]) if len(scores) == k else None)
                    scores, ids = np.concatenate([scores, found]), np.concatenate([ids, found_ids])
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = scores[order], ids[order]
            if best:
                counts = [len(ids) for _, ids in best]
                columns = [np.repeat(query_ids, counts), *(np.concatenate([b[i] for b in best]) for i in (1, 0))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        return rows.mapInArrow(compare, "query_id long, vec_id long, score long")

    groups = -(-most["queries"] * (4 * length + 8) // QUERY_BYTES)
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    asking = usable.where("asks").select("vec_id", "vector").dropDuplicates(["vec_id"])
    parts = (search(asking.where(group == g).toArrow()) for g in range(groups))
    found = next(parts) if groups == 1 else reduce(DataFrame.union, (part.checkpoint() for part in parts))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every embedding whose id is divisible by 50, among all others."""
    return largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
