"""Near-duplicate documents by an exact similarity join on word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches the
threshold (four fifths).  Every document sorts its n-grams rare first, by
frequencies counted over all documents, and offers only a prefix: linked
documents must share an n-gram there.  Length and position decide which of the
documents that meet at an n-gram can link at all, small sketches rule out most
other pairs, and what remains is verified once.

Groups of copies are not expanded into pairs.  Documents are first compared with
one other document per shared n-gram; only where documents of different groups
still meet are they compared directly.  The groups equal those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlight.llm.common import id_and_text, read_table, slices, worker_state
from ledgerlight.session import new_work_path

WORDS = 5
#: Frequency counters; n-grams share them by hash.  Order needs frequent ones to stand out, not exact counts.
COUNTERS = 1 << 18
#: Bits that tell which texts have a partner in question; a false hit costs time only.
FILTER_BITS = 1 << 26

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2^64; a worker keeps the longest row asked for."""
    rows = worker_state(("powers",), dict)
    if len(rows.get(base, ())) < n:
        row = np.full(2 * n, base, np.uint64)
        row[0] = 1
        rows[base] = np.multiply.accumulate(row)
    return rows[base][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _combine(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` word hashes."""
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        grams *= np.uint64(_STEP)
        grams += words[k : k + len(grams)]
    return _mix(grams)


def ngram_hashes(texts: list[str], n: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its n-grams in order, A-Z in lower case; of all its words where it has fewer.

    Word hashes come from running sums over 50 texts at a time.
    """
    for first in range(0, len(texts), 50):
        parts = [t.encode().lower() + b" " for t in texts[first : first + 50]]
        data = np.frombuffer(b" " + b"".join(parts), np.uint8)
        space = _SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_STEP, len(data)), out=sums[1:])
        words = _mix((sums[ends] - sums[starts]) * _powers(_BACK, len(data))[starts])
        grams = _combine(words, n) if len(words) >= n else words[:0]
        bounds = np.searchsorted(starts, np.cumsum([1, *map(len, parts)])).tolist()
        for low, high in zip(bounds, bounds[1:]):
            if high - low >= n:
                yield grams[low : high - n + 1]
            else:
                yield _combine(words[low:high], high - low) if high > low else words[:0]


def least_overlap(a, b):
    """Condition factor: sets of sizes a and b link when 9 * overlap >= this (Jaccard of four fifths)."""
    return 4 * (a + b)


def sketch(grams: np.ndarray) -> bytes:
    """A bitmap of two to four bits for each n-gram of the set, each n-gram setting the bit of its last binary digits."""
    n_bits = max(64, 2 << len(grams).bit_length())
    bits = np.zeros(n_bits, bool)
    bits[(grams & np.uint64(n_bits - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def sketches_can_link(a: bytes, b: bytes, sizes: int) -> bool:
    """Whether two sets of ``sizes`` n-grams in all can link: every bit that differs is an n-gram that only one set has.

    The longer bitmap is folded to the length of the shorter one.
    """
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    n = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(bits.reshape(-1, n), axis=0) for bits in (x, y))
    return 9 * int(np.bitwise_count(x ^ y).sum()) <= sizes


def survey(texts: DataFrame, path: str) -> tuple[DataFrame, np.ndarray]:
    """One pass over all texts: each row's set size and sketch, and how many texts hold the n-grams of each counter.

    Writes all to ``path``; the rows come back as ``doc_id``, ``node``, ``size`` and ``sketch``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in slices(batches):
            sets = list(map(np.unique, ngram_hashes(batch.column("text").to_pylist())))
            total += np.bincount(np.concatenate([g % np.uint64(COUNTERS) for g in sets]).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
            none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
            own = pa.array(map(len, sets), pa.int32()), pa.array(map(sketch, sets), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), *own, *none], names=names)
        parts = pa.array([p.tobytes() for p in total.reshape(64, -1)], pa.binary())
        none = pa.nulls(64, id_type), pa.nulls(64, pa.int64()), pa.nulls(64, pa.int32()), pa.nulls(64, pa.binary())
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(64), pa.int32()), parts], names=names)

    def add(part):
        return part.head(1).assign(counts=[sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in part["counts"]).tobytes()])

    names = ["doc_id", "node", "size", "sketch", "part", "counts"]
    id_type = to_arrow_type(texts.schema["doc_id"].dataType)
    kind = texts.schema["doc_id"].dataType.simpleString()
    texts.select("doc_id", "node", "text").mapInArrow(count, f"doc_id {kind}, node long, size int, sketch binary, part int, counts binary").write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    summed = found.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(add, "part int, counts binary")
    counts = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in summed.collect()}
    rows = found.where("part is null").select("doc_id", "node", "size", "sketch")
    return rows, np.concatenate([counts[i] for i in range(64)]) if counts else np.zeros(COUNTERS, np.int64)


def prefix_entries(texts: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``gram``, ``node`` (the text's hash), ``size`` of its set and the gram's ``place`` in it, for the rarest fifth of each text's n-grams."""
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            grams, nodes, sizes, lengths = [np.zeros(0, np.uint64)], [], [], []
            new = {n: t for n, t in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()) if n not in seen}
            seen.update(new)  # exact copies have the same entries
            for node, own in zip(new, map(np.unique, ngram_hashes(list(new.values())))):
                prefix = len(own) - (4 * len(own) + 4) // 5 + 1 if len(own) else 0
                grams.append(own[np.lexsort((own, shared.value[own % np.uint64(COUNTERS)]))[:prefix]])
                nodes.append(node)
                sizes.append(len(own))
                lengths.append(prefix)
            if len(seen) > 1_000_000:
                seen.clear()
            places = [np.arange(n, dtype=np.int32) for n in lengths]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(grams).view(np.int64)),
                    pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                    pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                    pa.array(np.concatenate([np.zeros(0, np.int32), *places])),
                ],
                names=["gram", "node", "size", "place"],
            )

    return texts.select("node", "text").mapInArrow(emit, "gram long, node long, size int, place int")


def gram_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, ``size`` and sorted n-gram hashes (``grams``) of the texts whose node is in ``nodes``."""
    bit = F.pmod("node", F.lit(FILTER_BITS))
    words = nodes.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {FILTER_BITS}) % 64 as int))")).alias("bits")).toArrow()
    marks = np.zeros(FILTER_BITS // 64, np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            bits = batch.column("node").to_numpy() % FILTER_BITS
            wanted = (shared.value[bits // 64] >> (bits % 64)) & 1 == 1
            some = batch.filter(pa.array(wanted))
            new = {n: t for n, t in zip(some.column("node").to_pylist(), some.column("text").to_pylist()) if n not in seen}
            seen.update(new)
            found = list(zip(new, map(np.unique, ngram_hashes(list(new.values())))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([len(f[1]) for f in found], pa.int32()), pa.array([f[1].tobytes() for f in found], pa.binary())],
                names=["node", "size", "grams"],
            )

    return texts.select("node", "text").mapInArrow(build, "node long, size int, grams binary").dropDuplicates(["node"])


def can_link(a: np.ndarray, b: np.ndarray, ranges: int = 16) -> bool:
    """Suffix filter: an upper bound of the overlap from how many n-grams of each set fall into equal ranges of hashes."""
    cuts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
    in_a = np.diff(np.searchsorted(a, cuts), prepend=0, append=len(a))
    in_b = np.diff(np.searchsorted(b, cuts), prepend=0, append=len(b))
    return 9 * int(np.minimum(in_a, in_b).sum()) >= least_overlap(len(a), len(b))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of n-gram hashes reach the threshold."""
    if not can_link(a, b):
        return False
    found = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return 9 * int((b[found] == a).sum()) >= least_overlap(len(a), len(b))


def plausible(pairs: DataFrame, surveyed: DataFrame) -> DataFrame:
    """The distinct pairs (``a``, ``b``) of nodes whose sketches do not rule out a link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "sizes"))
            yield batch.select(["a", "b"]).filter(pa.array([sketches_can_link(*row) for row in zip(*columns)], pa.bool_()))

    pairs = pairs.distinct().checkpoint()
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    known = surveyed.select("node", "size", "sketch").join(asked, "node", "left_semi").dropDuplicates(["node"])
    first, second = (known.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    both = pairs.join(first, "a").join(second, "b")
    return both.select("a", "b", "sketch_a", "sketch_b", (F.col("size_a") + F.col("size_b")).alias("sizes")).mapInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, surveyed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that link, each compared once on whole sets; only sets that sketches leave in question are built."""
    pairs = plausible(pairs, surveyed).checkpoint()
    sets = gram_sets(texts, pairs.select(F.col("a").alias("node")).union(pairs.select("b"))).checkpoint()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            a, b = ([np.frombuffer(g, np.uint64) for g in batch.column(c).to_pylist()] for c in ("grams_a", "grams_b"))
            yield batch.select(["a", "b"]).filter(pa.array([linked(x, y) for x, y in zip(a, b)], pa.bool_()))

    first = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    second = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(verify, "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its component's smallest node) of all nodes of ``edges`` (``a``, ``b``).

    Every node moves to its smallest neighbour and edges are redrawn between
    the nodes moved to, until none are left.  Nodes are hashes, so their order
    is random and the number of steps grows with the logarithm of a component.
    """
    edges = edges.where("a <> b").checkpoint()
    groups = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("group", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("least")).select("old", F.least("old", "least").alias("new")).checkpoint()
        groups = groups.join(moves, F.col("group") == F.col("old"), "left").select("node", F.coalesce("new", "group").alias("group")).checkpoint()
        ends = moves.withColumnRenamed("old", "a").withColumnRenamed("new", "new_a"), moves.withColumnRenamed("old", "b").withColumnRenamed("new", "new_b")
        edges = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a <> b").distinct().checkpoint()
    return groups


def may_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Length and positional filter: at the first n-gram that two sets share, what follows in both bounds their overlap."""
    return 9 * F.least(size_a - place_a, size_b - place_b) >= least_overlap(size_a, size_b)


def pairs_with_first(entries: DataFrame) -> DataFrame:
    """Each node with the first node of every n-gram that it offers, where the two may link.

    The first node is the one with the fewest rarer n-grams: among edited copies of a
    text, the one closest to the original, which most others resemble.
    """
    possible = may_link(F.col("size"), F.col("place"), F.col("first.size"), F.col("first.place"))
    return entries.where(possible & (F.col("node") != F.col("first.node"))).select(F.col("node").alias("a"), F.col("first.node").alias("b"))


def pairs_between_groups(entries: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes that meet at an n-gram, belong to different groups and may link.

    Within an n-gram, the nodes outside its largest group are compared with all
    nodes, so a large group is never paired with itself.
    """
    counts = entries.groupBy("gram", "group").agg(F.count("*").alias("n"))
    main = counts.groupBy("gram").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    mixed = entries.join(main, "gram")
    few = mixed.where("group <> main").select("gram", *(F.col(c).alias(f"{c}_a") for c in ("node", "group", "size", "place")))
    possible = may_link(F.col("size_a"), F.col("place_a"), F.col("size"), F.col("place")) & (F.col("group") != F.col("group_a"))
    once = (F.col("group") == F.col("main")) | (F.col("node_a") < F.col("node"))
    return few.join(mixed, "gram").where(possible & once).select(F.col("node_a").alias("a"), F.col("node").alias("b"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct 5-word n-grams), ``component_id``, ``text_hash`` and ``is_head`` of every document.

    Words are runs of characters other than ASCII white space.  A document with
    fewer than five words has one n-gram, all its words; null, empty and blank
    texts have none and link with nothing.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``is_head`` marks that document.  Repeated rows are copies of each other;
    other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_path(spark, "ngrams")
    texts = id_and_text(docs, id_col, text_col).withColumn("node", F.xxhash64("text"))
    surveyed, frequencies = survey(texts, f"{folder}/survey")

    # Only n-grams that different texts offer matter.
    together, by_place = Window.partitionBy("gram"), Window.partitionBy("gram").orderBy("place", "node")
    first = F.struct(*(F.first(c).over(by_place).alias(c) for c in ("place", "size", "node")))
    shared = F.min("node").over(together) != F.max("node").over(together)
    offered = prefix_entries(texts, frequencies).select("*", first.alias("first"), shared.alias("shared"))
    offered.where("shared").drop("shared").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    # Each text against one other text of every n-gram, then groups against each other.
    first = connected(verified(pairs_with_first(entries), surveyed, texts))
    members = entries.select("node").distinct().join(first, "node", "left").select("node", F.coalesce("group", "node").alias("group")).checkpoint()
    links = verified(pairs_between_groups(entries.join(members, "node")), surveyed, texts)
    group_a, group_b = (members.select(F.col("node").alias(c), F.col("group").alias(f"group_{c}")) for c in "ab")
    second = connected(links.join(group_a, "a").join(group_b, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    merged = members.join(second.select(F.col("node").alias("group"), F.col("group").alias("whole")), "group", "left")
    groups = merged.select("node", F.coalesce("whole", "group").alias("group"))

    placed = surveyed.drop("sketch").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node"))
    heads = placed.where("size > 0").groupBy("group").agg(first.alias("head"))
    linked = F.col("size") > 0
    heads_group = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("node") == F.col("head.node"))
    return placed.join(heads, "group", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(linked, F.col("head.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.col("node").alias("text_hash"),
        F.when(linked, heads_group).otherwise(True).alias("is_head"),
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group of near duplicates: that of the smallest ``doc_id``.

    Of repeated rows one stays.  Null, empty and blank texts are near duplicates
    of nothing and stay, once for each id.
    """
    heads = link_documents(docs).where("is_head").select(F.xxhash64("doc_id", "text_hash").alias("key"))
    # The table's own columns travel as one, so that no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).alias("key"))
    # One key for the join and for repeated rows, so texts move once.
    return rows.join(heads, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return link_documents(read_table(spark, data_dir, "documents"))
