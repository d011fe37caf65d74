"""Quality rules for documents, run as a short-circuit cascade.

Every task runs all rules on its first documents to learn how long each takes
and how many documents it rejects.  From then on the rule with the most
rejections per second goes first, and a document meets no further rule once one
has rejected it.  What a rule counts in a text is counted only when it runs, so
most bad documents never reach the costly count of repeated words.  The order
changes the running time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.llm.common import bound_batches, id_and_text, read_table, slices

WHITE_SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"

#: Documents at the start of each task that run all rules to estimate their costs and rejections.
SAMPLE_DOCUMENTS = 100


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside a run of ``window`` words that the text holds twice or more, its first occurrence included."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


class TextCounts:
    """What the rules count in one text, each on first use."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)


Rule = Callable[[TextCounts], bool]

#: Rules that always hold, whatever else a cascade is made of.
FIXED_RULES: dict[str, Rule] = {
    "few words": lambda c: c.n_words < 10,
    "repeated words": lambda c: 100 * c.n_repeat_words > 20 * c.n_words,
}
#: Further rules; each tells whether to reject the document.
RULES: dict[str, Rule] = {
    "symbols": lambda c: 10 * c.n_symbols > 3 * c.n_words,
    "word length": lambda c: not 2 * c.n_words <= c.word_chars <= 15 * c.n_words,
    "repeated lines": lambda c: 3 * c.n_dup_lines > c.text.count("\n") + 1,
    "endless word": lambda c: max(map(len, c.words), default=0) > 1000,
    "few letters": lambda c: sum(map(str.isalpha, c.text)) < 0.3 * len(c.text),
}


class Cascade:
    """Rules in the order of their rejections per second, as measured on the first texts."""

    def __init__(self, rules: dict[str, Rule], sample: int = SAMPLE_DOCUMENTS):
        self.rules, self.order, self.left = rules, list(rules), sample
        self.seconds, self.rejected = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)

    def rejects(self, counts: TextCounts) -> bool:
        """Whether any rule rejects the text; once the sample is complete, no rule runs after the first that does."""
        if not self.left:
            return any(self.rules[name](counts) for name in self.order)
        verdicts = []
        for name, rule in self.rules.items():
            began = time.perf_counter()
            verdicts.append(rule(TextCounts(counts.text)))  # new counts, so that a rule's cost includes all that it counts
            self.seconds[name] += time.perf_counter() - began
            self.rejected[name] += verdicts[-1]
        self.left -= 1
        if not self.left:
            self.order.sort(key=lambda name: -self.rejected[name] / self.seconds[name])
        return any(verdicts)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the base counts, ``base_failed`` and ``kept`` of every document.

    The counts are part of the result, so all are made here; the cascade decides
    on the documents that pass the fixed rules.  Null and empty texts have no
    words and fail; repeated rows are judged alike; other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(RULES)
        for batch in slices(batches):
            counts, failed, kept = [], [], []
            for text in batch.column("text").to_pylist():
                own = TextCounts(text)
                counts.append([getattr(own, n) for n in names])
                failed.append(any(rule(own) for rule in FIXED_RULES.values()))
                kept.append(not failed[-1] and not cascade.rejects(own))
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())], names=["doc_id", *names, "base_failed", "kept"]
            )

    counts = ", ".join(f"{n} long" for n in names)
    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` no rule rejects; the fixed rules are part of the cascade.

    Null, empty and very short texts go; repeated rows stay or go together.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(FIXED_RULES | RULES)
        for batch in slices(batches):
            yield batch.filter(pa.array([not cascade.rejects(TextCounts(t or "")) for t in batch.column("text").to_pylist()], pa.bool_()))

    return bound_batches(docs).mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
