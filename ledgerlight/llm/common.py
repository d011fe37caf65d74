"""What the corpus operators share: table reading, bounded batches and state of reused Python workers."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


#: Bytes (about) of the Arrow batches that Spark sends to Python workers; long texts then come in smaller groups.
BATCH_BYTES = 8 << 20


def bound_batches(df: DataFrame) -> DataFrame:
    """Have the session bound its Arrow batches by bytes, not only by rows; returns ``df``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that most operators need, under fixed names; a null text counts as empty."""
    return bound_batches(docs).select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into pieces of at most ``rows`` rows, so a task's working memory stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def worker_state(key: tuple, make: Callable[[], object]) -> object:
    """An object kept by a Python worker process between tasks (loaded vocabularies, word caches).

    Functions reach the workers by value, so their module globals are new in
    each task; a module object registered in ``sys.modules`` is not.
    """
    store = sys.modules.setdefault("ledgerlight_worker_state", types.ModuleType("ledgerlight_worker_state"))
    if key not in store.__dict__:
        store.__dict__[key] = make()
    return store.__dict__[key]


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def term_bytes(digits: bool) -> bytes:
    """A translation table for UTF-8 texts whose words are runs of letters, digits if asked for, and all non-ASCII.

    It lower-cases A-Z and makes every other ASCII character a space, so
    ``text.translate(table).split()`` gives the words.
    """
    kept = [chr(c).isalpha() or digits and chr(c).isdigit() for c in range(128)]
    return bytes(ord(chr(c).lower()) if kept[c] else 32 for c in range(128)) + bytes(range(128, 256))
