"""BPE encoding with a compiled lexicon of frequent words, and decoding.

The corpus' most frequent words are compiled into a minimal acyclic transducer:
words share prefixes and suffixes, and the numbers on a word's path add up to
its position in a table of token ids.  The transducer is one Arrow file in the
shared folder, which workers memory-map.  Words outside it are merged by the
vocabulary's own rules, so the ids equal those of the tokenizers library.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.common import bound_batches, id_and_text, read_table, slices, vocabulary_path, worker_state
from ledgerlight.llm.word_encoding import REMEMBERED_WORDS, RecentWords, encode_words, load_tokenizer, split_words, splitter
from ledgerlight.session import new_work_path

#: Words in the lexicon, and the longest word (in bytes) that it takes.
LEXICON_WORDS = 50_000
LONGEST_WORD = 48


def word_frequencies(docs: DataFrame, longest: int = LONGEST_WORD, split: Callable[[str], list[bytes]] = split_words) -> DataFrame:
    """``word`` (UTF-8 bytes) and ``n``, its occurrences in all texts; words over ``longest`` bytes are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = [w for w in seen if len(w) <= longest]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                seen.update(split(text))
            if len(seen) > REMEMBERED_WORDS:
                yield flush()
                seen.clear()
        yield flush()

    counts = bound_batches(docs).select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(entries: dict[bytes, list[int]]) -> pa.RecordBatch:
    """The minimal acyclic transducer of ``entries`` (word to token ids) as one Arrow row of arrays.

    States are numbered as they are completed.  An arc's key is ``state * 256
    + byte``; its ``skip`` counts the words that sort before those behind it.
    """
    words = sorted(entries)
    numbers: dict[tuple, int] = {}
    path: list[tuple[list, list]] = [([False], [])]

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = numbers.setdefault((final[0], tuple(arcs)), len(numbers))
            path[-1][1].append((word[len(path) - 1], state))

    previous = b""
    for word in words:
        shared = len(os.path.commonprefix([previous, word]))
        close(shared, previous)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        previous = word
    close(0, previous)
    numbers.setdefault((path[0][0][0], tuple(path[0][1])), len(numbers))

    behind: list[int] = []
    keys, targets, skips = [], [], []
    for state, (final, arcs) in enumerate(numbers):
        total = int(final)
        for byte, target in arcs:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(total)
            total += behind[target]
        behind.append(total)
    ids = [entries[w] for w in words]
    columns = {
        "keys": np.array(keys, np.int64),
        "targets": np.array(targets, np.int32),
        "skips": np.array(skips, np.int32),
        "finals": np.array([final for final, _ in numbers], np.int8),
        "ends": np.cumsum([0, *map(len, ids)]).astype(np.int32),
        "ids": np.array([i for word in ids for i in word], np.uint32),
    }
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns.values()], names=list(columns))


class Lexicon:
    """A compiled lexicon, memory-mapped where the shared folder is a mounted one."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        row = pa.ipc.open_file(source).get_batch(0)
        for name in row.schema.names:
            setattr(self, name, row.column(name).values.to_numpy())

    def positions(self, words: list[bytes]) -> np.ndarray:
        """Each word's position in the lexicon, or -1: all words walk the automaton together, one byte a step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), len(self.finals) - 1, np.int64)
        found = np.zeros(len(words), np.int64)
        walking, step = np.arange(len(words)), 0
        while len(self.keys) and (walking := walking[lengths[walking] > step]).size:
            key = state[walking] * 256 + text[starts[walking] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            found[walking[~hit]] = -1
            walking, arc = walking[hit], arc[hit]
            found[walking] += self.skips[arc]
            state[walking] = self.targets[arc]
            step += 1
        found[(found >= 0) & (self.finals[state] == 0)] = -1
        return found

    def tokens(self, position: int) -> bytes:
        return self.ids[self.ends[position] : self.ends[position + 1]].tobytes()


def build_lexicon(docs: DataFrame, tokenizer_path: str, words: int = LEXICON_WORDS) -> str:
    """Compile the ``words`` most frequent words of ``docs`` into a file of the shared folder; returns its address."""
    tokenizer = load_tokenizer(tokenizer_path)
    top = word_frequencies(docs, split=splitter(tokenizer)).orderBy(F.desc("n"), "word").limit(words).toArrow().column("word").to_pylist()
    entries = dict(zip(top, encode_words(tokenizer, top)))
    folder = new_work_path(docs.sparkSession, "lexicon")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    row = compile_lexicon(entries)
    with store.open_output_stream(f"{path}/words.arrow") as out, pa.ipc.new_file(out, row.schema) as writer:
        writer.write(row)
    return f"{folder}/words.arrow"


def _encode(tokenizer_path: str, lexicon: str):
    """A function that turns Arrow batches of ``doc_id`` and ``text`` into ``doc_id``, ``ids`` and ``n_tokens``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = worker_state(("words", tokenizer_path), lambda: RecentWords(REMEMBERED_WORDS))
        tokenizer = load_tokenizer(tokenizer_path)
        split = splitter(tokenizer)
        frequent = Lexicon(lexicon)
        for batch in slices(batches):
            words = [split(t) for t in batch.column("text").to_pylist()]
            new, known = recent.unknown(set().union(*words)), recent.known
            unseen = []
            for word, position in zip(new, frequent.positions(new).tolist()):
                if position < 0:
                    unseen.append(word)
                else:
                    known[word] = frequent.tokens(position)
            known.update((w, array("I", ids).tobytes()) for w, ids in zip(unseen, encode_words(tokenizer, unseen)))
            packed = [b"".join(map(known.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64())],
                names=["doc_id", "ids", "n_tokens"],
            )

    return encode


def _decode(tokenizer_path: str):
    """A function that adds ``text``, decoded from ``ids``, to Arrow batches."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        tokens = worker_state(("tokens", tokenizer_path), lambda: [(tokenizer.id_to_token(i) or "").encode() for i in range(size)])
        for batch in slices(batches):
            ids = [np.frombuffer(p, "<u4").tolist() for p in batch.column("ids").to_pylist()]
            if tokenizer.decoder is None:  # tokens are then joined by spaces
                texts = pa.array([b" ".join(map(tokens.__getitem__, i)) for i in ids], pa.binary()).cast(pa.string())
            else:
                texts = pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return decode


def _id_field(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def encode_documents(docs: DataFrame, tokenizer_path: str, lexicon: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` of every whole text.

    Null and empty texts have no ids.  Repeated rows give repeated results;
    other columns of ``docs`` are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(_encode(tokenizer_path, lexicon), f"{_id_field(rows)}, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of :func:`encode_documents` with ``text``, what the vocabulary's decoder makes of their ids."""
    kept = encoded.select("doc_id", "ids", "n_tokens")
    return kept.mapInArrow(_decode(tokenizer_path), f"{_id_field(kept)}, ids binary, n_tokens long, text string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode with a lexicon of these documents' own frequent words, and decode the ids in the same pass."""
    rows = id_and_text(docs)
    encode, decode = _encode(tokenizer_path, build_lexicon(docs, tokenizer_path)), _decode(tokenizer_path)
    return rows.mapInArrow(lambda batches: decode(encode(batches)), f"{_id_field(rows)}, ids binary, n_tokens long, text string")


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of every document's ids and decoded text."""
    coded = round_trip(read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer, tokenizer_dir))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
