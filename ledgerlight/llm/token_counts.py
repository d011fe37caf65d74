"""Token counts of every word prefix of a text.

White space always ends a BPE piece in vocabularies that drop it, so the count
of a prefix follows from the count one word shorter: ``tokens[i] = tokens[i-1]
+ tokens(word i)``.  That table, filled once per text, answers how long a text
is, where to truncate it and whether it fits a budget without encoding again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.common import id_and_text, read_table, slices, vocabulary_path, worker_state
from ledgerlight.llm.word_encoding import REMEMBERED_WORDS, encode_words, load_tokenizer, split_words


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``prefix_tokens``.

    ``prefix_tokens[i]`` is the exact number of tokens of the text's first i
    words; it starts with 0 and ends with the whole text's count.  Null and
    empty texts have the table [0].  Repeated rows give repeated results; other
    columns of ``docs`` are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_state(("token counts", tokenizer_path), dict)
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in slices(batches):
            words = [split_words(t) for t in batch.column("text").to_pylist()]
            distinct = set().union(*words)
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = [w for w in distinct if w not in known]
            known.update(zip(new, map(len, encode_words(tokenizer, new))))
            tables = [np.cumsum(np.fromiter(map(known.__getitem__, w), np.int32, len(w)), dtype=np.int32) for w in words]
            zero = np.zeros(1, np.int32)
            values = np.concatenate([part for table in tables for part in (zero, table)])
            offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in tables])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.ListArray.from_arrays(offsets, values)],
                names=["doc_id", "n_bytes", "prefix_tokens"],
            )

    rows = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def words_within(budget: int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """The largest number of leading words whose tokens fit ``budget``.

    Only whole words count, and words end at ASCII white space: the answer is 0
    where the first word alone exceeds the budget, as in a long text without
    such white space.
    """
    return F.size(F.filter(prefix_tokens, lambda n: n <= budget)) - 1


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 2048, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counts = prefix_token_counts(read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer, tokenizer_dir))
    return counts.select("doc_id", "n_bytes", total_tokens().alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
