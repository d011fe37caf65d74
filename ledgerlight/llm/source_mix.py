"""Mixing document sources to target weights, to the exact word.

Every document gets a hash-random key.  Keys are range-partitioned within each
source, word counts are summed over those ranges and then inside them, and the
source is cut where its budget ends.  A budget above the source's size takes
whole epochs first, so no document is ever taken more than one time more often
than another of its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.common import WORD_PATTERN, read_table

#: Documents in one key range (about): what a task sorts at a time.
RANGE_DOCUMENTS = 20_000


def source_targets(sizes: dict[str | None, int], weights: list[float], share: float, most_epochs: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get the ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds ``most_epochs``
    times its source; what is left over is divided again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while len(targets) < len(order):
        unit = left / sum(weight[s] for s in order if s not in targets)
        full = [s for s in order if s not in targets and weight[s] * unit > most_epochs * sizes[s]]
        if not full:
            targets.update({s: weight[s] * unit for s in order if s not in targets})
        for s in full:
            targets[s] = float(most_epochs * sizes[s])
            left -= targets[s]
    return targets


def document_key(columns: tuple[str, str, str] = ("doc_id", "source", "text"), seed: int = 17) -> Column:
    """A row's hash-random key."""
    return F.xxhash64(F.lit(seed), *columns)


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
    columns: tuple[str, str, str] = ("doc_id", "source", "text"),
) -> DataFrame:
    """``doc_id``, ``source``, ``key``, ``size``, ``source_size``, ``target``, ``epochs`` and ``taken`` of every document.

    ``size`` counts words (null and empty texts: 0) and ``taken`` those that
    the mix takes, repeats counted; the document at a cut gives its first words
    only.  ``epochs`` is the number of times that the mix takes the whole source
    before its cut.  ``key`` identifies the document's row by id, source and text, so
    repeated rows share it.  Keys depend on nothing but ``seed`` and the row,
    so runs agree.  An empty table gives no rows.  The driver sees one row per source.
    """
    doc_id, source, text = (F.col(c) for c in columns)
    key = document_key(columns, seed)
    size = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    sized = docs.select(doc_id.alias("doc_id"), source.alias("source"), key.alias("key"), size.alias("size")).checkpoint()
    sources = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: r["size"] for s, r in sources.items()}, weights, share, most_epochs)
    plan = docs.sparkSession.createDataFrame(
        [(s, r["size"], targets[s], max(1, r["n"] // RANGE_DOCUMENTS)) for s, r in sources.items()],
        "source string, source_size long, target double, ranges long",
    )
    # A key's range: its place among equal parts of the 64-bit numbers.
    part = F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.col("ranges"))
    keyed = sized.join(F.broadcast(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("part", part)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("source", "part").agg(F.sum("size").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    starts = starts.select(F.col("source").alias("s"), F.col("part").alias("p"), "start")
    inside = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        keyed.withColumn("earlier", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .withColumn("place", F.col("start") + F.col("earlier"))
    )
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("place")))
    taken = (epochs * F.col("size") + last).cast("long").alias("taken")
    return placed.select("doc_id", "source", "key", "size", "source_size", "target", epochs.cast("int").alias("epochs"), taken)


def apply_mix(
    docs: DataFrame, weights: list[float], seed: int = 17, columns: tuple[str, str, str] = ("doc_id", "source", "text"), **options
) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix of :func:`mix_sources` takes it.

    A source's cut is one key, so documents need not meet the mix's result: each
    compares its own key.  The document at the cut is taken whole, and repeated
    rows share its fate.  Documents without words come as often as whole epochs
    and the cut say; an empty table stays empty.
    """
    partly = F.when(F.col("taken") > F.col("epochs") * F.col("size"), F.col("key"))
    mixed = mix_sources(docs, weights, seed=seed, columns=columns, **options)
    cuts = mixed.groupBy("source").agg(F.max("epochs").alias("epochs"), F.max(partly).alias("cut"))
    # The table's own columns travel as one, so that no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(columns[1]).alias("own_source"), document_key(columns, seed).alias("key"))
    chosen = rows.join(F.broadcast(cuts), F.col("own_source").eqNullSafe(F.col("source")))
    copies = F.col("epochs") + F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("int")
    return chosen.select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"), [3, 1, 2]).select("doc_id", "size", "source_size", "target", "taken", "source")
