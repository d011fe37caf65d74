"""Ranked search: the highest-scoring documents of every query text, term at a time with limited accumulators.

One pass over the texts keeps each document's counts of the queried terms; the
counts of all documents give the terms' weights.  Then every task ranks its own
documents in blocks.  A query's terms are taken rarest first.  Each adds to the
partial scores (accumulators) of its documents, until the terms that remain
cannot lift a new document to the k-th best score; from there on only the
documents already found are updated.  Scores stay exact integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.common import id_and_text, read_table, slices, term_bytes

#: Bytes of query texts (about) that are sent to every task at a time.
QUERY_BYTES = 8 << 20
#: Documents that a task ranks, at least.
TASK_DOCUMENTS = 20_000


class Block:
    """The postings of a block of documents by term, with the part of the score that each posting adds."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.ids, lengths = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "n_terms"))
        # Whole numbers of any size: long texts in a large corpus leave 64 bits here.
        length_factor = np.array([50 + 50 * int(n) * documents // all_terms for n in lengths], np.int64)
        terms, counts = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
        rows = np.repeat(np.arange(len(self.ids)), np.diff(batch["terms"].offsets.to_numpy()))
        order = np.argsort(terms, kind="stable")
        terms, self.rows, counts = terms[order], rows[order], counts[order].astype(np.int64)
        self.gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length_factor[self.rows]))
        present, starts = np.unique(terms, return_index=True)
        most = np.maximum.reduceat(self.gains, starts) if len(starts) else starts
        self.places = {int(t): (a, b, int(m)) for t, a, b, m in zip(present, starts, [*starts[1:], len(terms)], most)}

    def ranked(self, terms: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that can be among the k best, given that a score below ``least`` cannot; terms rarest first."""
        places = [self.places[t] for t in terms if t in self.places]
        open_gain = sum(most for _, _, most in places)
        scores, kth, taken = np.zeros(len(self.ids), np.int64), least, 0
        for start, end, most in places:
            scores[self.rows[start:end]] += self.gains[start:end]
            open_gain, taken = open_gain - most, taken + 1
            if len(scores) > k:
                kth = max(kth, int(np.partition(scores, -k)[-k]))
            if open_gain < kth:
                break
        found = np.flatnonzero(scores)
        for start, end, _ in places[taken:]:
            rows = self.rows[start:end]
            at = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
            scores[found] += np.where(rows[at] == found, self.gains[start:end][at], 0)
        found = found[scores[found] >= least]
        return scores[found], self.ids[found]


def _search(texts: DataFrame, queries: dict, k: int) -> DataFrame:
    """The k best documents of each query, a set of terms by query id, that a task finds among its own documents."""
    table = term_bytes(digits=True)
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, lengths = [], []
            for text in batch["text"]:
                words = text.as_py().translate(table).split()
                counts = Counter(map(numbers.get, words))
                counts.pop(None, None)
                found.append(counts)
                lengths.append(len(words))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64())]
            columns += [pa.array([list(part(c)) for c in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    counted = texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>").checkpoint()
    corpus = counted.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms"), F.count("*").alias("rows")).first()
    documents, all_terms = corpus["documents"], corpus["terms"]
    weights = np.zeros(len(numbers), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    rarest_first = {q: sorted((numbers[t] for t in terms), key=lambda t: (-weights[t], t)) for q, terms in queries.items()}

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in rarest_first}
        for batch in batches:
            block = Block(batch, weights, documents, all_terms)
            for q, terms in rarest_first.items():
                scores, ids = best[q]
                found, found_ids = block.ranked(terms, k, int(scores[-1]) if len(scores) == k else 1)
                scores, ids = np.concatenate([scores, found]), np.concatenate([ids, found_ids])
                order = np.lexsort((ids, -scores))[:k]
                best[q] = scores[order], ids[order]
        for q, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([q] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, corpus["rows"] // TASK_DOCUMENTS)
    return counted.where("n_terms > 0").coalesce(tasks).mapInArrow(rank, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the k documents with the highest scores above 0 for each item.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z lower-cased.  With N documents that have terms, L terms in all, n in the
    document, df documents holding the term and tf occurrences in the document, a
    term adds w * ((10^9 * tf) div (1000 * tf + 20 * m)), where w is
    floor(1000 * ln((2N + 2) / (2df + 1))) and m is 50 + (50 * n * N) div L.  An item's
    repeated terms count once.  Equal scores go to the smaller ``doc_id``.

    Documents without an id take no part; a null or empty text has no terms.
    Rows that repeat a document's id are documents of their own.  Items that share an id
    (or have none) are one item with the terms of all; an item without known terms has no rows.
    Items are searched in groups of about ``QUERY_BYTES``, each in one pass over the texts.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).cast("binary").alias("text"))
    size = asked.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    groups, table, parts = max(1, -(-size // QUERY_BYTES)), term_bytes(digits=True), []
    for group in range(groups):
        queries: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            queries.setdefault(row["item_id"], set()).update(bytes(row["text"]).translate(table).split())
        parts.append(_search(texts, queries, k) if groups == 1 else _search(texts, queries, k).checkpoint())
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, parts).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 highest-scoring documents of every benchmark item, to see where the corpus comes close to it."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
