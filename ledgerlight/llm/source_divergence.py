"""How far the sources of each language differ in their words, for every pair of sources and word by word.

All pairs of sources need the sum over all words of a price that depends on the
word's share in both.  A share depends only on how often the source has the word,
so a source's words fall into a few count levels.  For a block of words, each
source and level is an indicator column; the product of these columns with their
transpose holds, for every two sources, how many words stand at each pair of
levels.  Each such cell is priced once.  Words that are about equally frequent
share a block, which keeps its levels few.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.common import bound_batches, read_table, slices, term_bytes

#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
#: Sources whose columns one product holds on either side.
SOURCE_BLOCK = 32
#: Words of a block if none occurs twice in a source; halved as counts double, down to the second number.
MOST_WORDS, FEWEST_WORDS = 8_192, 64


def word_counts(docs: DataFrame, columns: tuple[str, str, str]) -> DataFrame:
    """``lang``, ``source``, ``term`` (UTF-8), ``n`` (occurrences) and ``docs``, counted per task: a term may have several rows."""
    table = term_bytes(digits=False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in groups.items():
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()), pa.array(counts, pa.binary())]
                columns += [pa.array(counts.values(), pa.int64()), pa.array(map(documents.get, counts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            groups.clear()

        for batch in slices(batches):
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                words = text.as_py().translate(table).split()
                counts, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                counts.update(words)
                documents.update(set(words))
            if sum(len(counts) for counts, _ in groups.values()) > COUNTED_WORDS:
                yield from passed_on()
        yield from passed_on()

    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns)
    texts = bound_batches(docs).select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, source string, term binary, n long, docs long")


def share(count, total):
    """Parts in 10^9 that ``count`` occurrences are of ``total`` with every kept word counted twice more, and 1; exact."""
    return F.expr(f"1 + cast(1000000000 as decimal(10, 0)) * ({count} + 2) div nullif({total} + 2 * kinds, 0)")


def difference(p: str, q: str):
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _levels(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns of each source's levels (words x columns), and the source and share that each column stands for."""
    columns, sources, values = [], [], []
    for source, own in enumerate(shares.T):
        levels, level = np.unique(own, return_inverse=True)
        columns.append((level[:, None] == np.arange(len(levels))).astype(np.float32))
        sources.append(np.full(len(levels), source))
        values.append(levels)
    return np.concatenate(columns, axis=1), np.concatenate(sources), np.concatenate(values)


def joint_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Summed differences between every source of ``left`` and of ``right``, whose shares stand in rows of the same words."""
    (a, a_source, a_share), (b, b_source, b_share) = _levels(left), _levels(right)
    joint = a.T @ b
    i, j = np.nonzero(joint)
    p, q = a_share[i], b_share[j]
    priced = (p - q) ** 2 // (p + q) * joint[i, j].astype(np.int64)
    # At most 10^9 for each of a block's few thousand words, so sums of doubles are exact.
    sums = np.bincount(a_source[i] * right.shape[1] + b_source[j], weights=priced, minlength=left.shape[1] * right.shape[1])
    return sums.astype(np.int64).reshape(left.shape[1], right.shape[1])


def _compare_block(key: tuple, words: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Differences of the pairs of one pair of source blocks over one block of words."""
    _, _, first, second = key
    sources = sources.sort_values("number", ignore_index=True)
    row, terms = pd.factorize(words["term"])
    shares = np.tile(sources["absent"].fillna(0).to_numpy(np.int64), (len(terms), 1))
    shares[row, np.searchsorted(sources["number"], words["number"])] = words["share"]
    block = sources["number"].to_numpy() // SOURCE_BLOCK
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    values = joint_differences(shares[:, left], shares[:, right]) if len(terms) else np.zeros((len(left), len(right)), np.int64)
    i, j = np.nonzero(left[:, None] < right)
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": key[0], "a": names[left[i]], "b": names[right[j]], "value": values[i, j]})


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10, columns: tuple[str, str, str] = ("lang", "source", "text")) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest value first, then by item).

    Words are runs of ASCII letters and non-ASCII characters, A-Z lower-cased.  A
    language keeps those in at least ``least_documents`` of its documents.  The share of a
    kept word in a source is p = 1 + floor(10^9 * (count + 2) / (N + 2V)), with N the source's
    occurrences of kept words and V the number of kept words; shares p and q differ by floor((p - q)^2 / (p + q)).

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum of differences over all kept words.
    * part ``term``: ``item`` is one of the ``top_terms`` words by which the source exceeds its whole language most.

    A null language, source or text counts as empty; a source without words has its pairs, and an empty table gives no rows.
    Repeated rows count as often as they stand there.
    """
    lang, source, _ = columns
    counted = word_counts(docs, columns).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("lang", "term")
    kept = (
        counted.withColumn("docs", F.sum("docs").over(word)).where(F.col("docs") >= least_documents)
        .withColumns({"lang_n": F.sum("n").over(word), "most": F.max("n").over(word), "once": F.min("source").over(word) == F.col("source")})
        .withColumn("level", F.floor(F.log2("most")).cast("int")).drop("docs", "most").checkpoint()
    )
    names = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("once").alias("kinds"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (
        names.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0, ["total", "lang_total", "kinds"])
        .withColumns({"number": number, "blocks": F.floor((F.count("*").over(Window.partitionBy("lang")) - 1) / SOURCE_BLOCK)})
        .withColumn("absent", share("0", "total")).checkpoint()
    )
    shares = kept.join(sources.drop("absent"), ["lang", "source"]).withColumns({"share": share("n", "total"), "usual": share("lang_n", "lang_total")})
    in_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("share", "usual").alias("value"))
        .withColumn("rank", F.row_number().over(in_source)).where(F.col("rank") <= top_terms).withColumn("item", F.col("item").cast("string"))
    )

    words = F.greatest(F.lit(FEWEST_WORDS), F.floor(F.lit(MOST_WORDS) / F.pow(F.lit(2), F.col("level"))))
    levels = kept.where("once").groupBy("lang", "level").count().select("lang", "level", F.ceil(F.col("count") / words).alias("parts"))
    # A pair of source blocks meets in one group per block of words; every language has one more without words.
    own = F.floor(F.col("number") / SOURCE_BLOCK)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks"))).alias("other")
    pair = [F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    blocked = (
        shares.select("lang", "term", "level", "number", "share", own.alias("own"), other).join(levels, ["lang", "level"])
        .select("lang", F.concat_ws(":", "level", F.pmod(F.xxhash64("term"), "parts")).alias("block"), *pair, "term", "number", "share")
    )
    blocks = levels.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "level")
    blocks = blocks.select("lang", F.concat_ws(":", "level", "part").alias("block")).union(sources.select("lang", F.lit("none")).distinct())
    keys = ["lang", "block", "first", "second"]
    met = sources.select("lang", "source", "number", "absent", own.alias("own"), other).join(blocks, "lang")
    # New names for the columns, which both sides of the comparison take from ``sources``.
    met = met.select("lang", "block", *pair, "source", "number", "absent").toDF(*keys, "source", "number", "absent")
    compared = blocked.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInPandas(_compare_block, "lang string, a string, b string, value long")
    summed = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = summed.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    return pairs.withColumn("rank", F.row_number().over(in_source)).union(terms)


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of ``documents`` differ in their words, by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
