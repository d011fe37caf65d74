"""Training-ready token files: equal-length sequences of ids with masks, in document order.

Every file is an Arrow file whose record batches hold ``ids`` and ``mask`` as
fixed-size lists.  A reader maps the file and reaches any sequence without
copying or parsing.  A second small Arrow file names the documents in it with
their first id and their length.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.common import id_and_text, read_table, slices, vocabulary_path, worker_state
from ledgerlight.llm.word_encoding import SpacedEncoder, load_tokenizer
from ledgerlight.session import new_work_path

#: Ids in a sequence, sequences in a record batch, and documents in a file (about).
SEQUENCE = 2048
BATCH = 256
FILE_DOCUMENTS = 10_000


class SequenceWriter:
    """Writes one token file and its document index; a file appears under its name only when it is complete."""

    def __init__(self, folder: str, number: int, id_type: pa.DataType, token_type: pa.DataType):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name = f"tokens-{number:06d}"
        self.draft = f"{self.folder}/_{self.name}-{uuid.uuid4().hex}"  # attempts of the same task may run side by side
        self.id_type, self.token_type = id_type, token_type
        self.schema = pa.schema({"ids": pa.list_(token_type, SEQUENCE), "mask": pa.list_(pa.bool_(), SEQUENCE)})
        self.out = self.store.open_output_stream(f"{self.draft}.arrow")
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.total = 0
        self.ids, self.starts, self.lengths = [], [], []

    def add(self, doc_id: object, tokens: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.starts.append(self.total)
        self.lengths.append(len(tokens))
        self.total += len(tokens)
        self.waiting.append(tokens)
        self.n_waiting += len(tokens)
        if self.n_waiting >= SEQUENCE * BATCH:
            self._write(self.n_waiting // SEQUENCE * SEQUENCE)

    def _write(self, upto: int) -> None:
        tokens = np.concatenate(self.waiting)
        now, rest = tokens[:upto], tokens[upto:]
        rows = -(-len(now) // SEQUENCE)
        padded = np.zeros(rows * SEQUENCE, tokens.dtype)
        padded[: len(now)] = now
        mask = pa.array(np.arange(rows * SEQUENCE) < len(now))
        batch = [pa.FixedSizeListArray.from_arrays(pa.array(padded, self.token_type), SEQUENCE), pa.FixedSizeListArray.from_arrays(mask, SEQUENCE)]
        self.file.write_table(pa.Table.from_arrays(batch, schema=self.schema), max_chunksize=BATCH)
        self.waiting, self.n_waiting = [rest], len(rest)

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        self.file.close()
        self.out.close()
        index = pa.table({"doc_id": pa.array(self.ids, self.id_type), "start": pa.array(self.starts, pa.int64()), "n_tokens": pa.array(self.lengths, pa.int64())})
        with self.store.open_output_stream(f"{self.draft}.index") as out, pa.ipc.new_file(out, index.schema) as writer:
            writer.write_table(index)
        for kind in ("index", "arrow"):
            self.store.move(f"{self.draft}.{kind}", f"{self.folder}/{self.name}.{kind}")


def _open(uri: str) -> pa.ipc.RecordBatchFileReader:
    store, path = fs.FileSystem.from_uri(uri)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path))


def read_sequence(uri: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``number`` of a token file, by random access; the ids are not copied."""
    batch = _open(uri).get_batch(number // BATCH).slice(number % BATCH, 1)
    return batch.column("ids").flatten().to_numpy(), batch.column("mask").flatten().to_numpy(zero_copy_only=False)


def read_file_documents(uri: str) -> Iterator[tuple[object, int, np.ndarray]]:
    """Each document of a token file in order: its id, its first position in the file and its token ids."""
    index = _open(uri.removesuffix(".arrow") + ".index").read_all()
    file, batch = _open(uri), 0
    held, first = np.zeros(0, np.uint16), 0  # ids of the file from position ``first`` on
    for doc_id, start, length in zip(*(index.column(c).to_pylist() for c in ("doc_id", "start", "n_tokens"))):
        while first + len(held) < start + length:
            more = file.get_batch(batch).column("ids").flatten().to_numpy()
            held, first, batch = np.concatenate([held[start - first :], more]) if first + len(held) > start else more, start, batch + 1
        yield doc_id, start, held[start - first : start - first + length]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids to ``folder`` in ascending document order.

    Returns one row per file, in order: ``file`` (address), ``first`` (ids in
    earlier files) and ``n_tokens``.  Null and empty texts hold only the end
    id, null document ids come first, and documents of the same id stay side
    by side.  No documents give no files.  Texts are encoded where they lie;
    only packed ids move, to the file of their range of document ids.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    n_files = -(-rows.count() // FILE_DOCUMENTS)
    cuts = rows.agg(F.percentile_approx("doc_id", [i / n_files for i in range(1, n_files)], 100 * n_files)).first()[0] if n_files > 1 else None
    bounds = np.array(sorted(set(cuts or [])))
    small = load_tokenizer(tokenizer_path).get_vocab_size() <= 1 << 16
    code, token_type = ("H", pa.uint16()) if small else ("I", pa.uint32())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("spaced", tokenizer_path, code), lambda: SpacedEncoder(tokenizer_path, code))
        end = np.array([end_id], code).tobytes()
        for batch in slices(batches):
            ids = [i + end for i in encoder.encode(batch.column("text").to_pylist())]
            file = [0 if i is None else int(np.searchsorted(bounds, i, "right")) for i in batch.column("doc_id").to_pylist()]
            packed = pa.array([pa.compress(i, "zstd", asbytes=True) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(file, pa.int32()), batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), packed], names=["file", "doc_id", "size", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, number, done = None, None, []
        for batch in slices(batches):
            for file, doc_id, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if file != number:
                    if writer:
                        writer.close()
                        done.append((number, writer.total))
                    writer, number = SequenceWriter(folder, file, batch.schema.field("doc_id").type, token_type), file
                writer.add(doc_id, np.frombuffer(pa.decompress(ids, size, "zstd"), code))
        if writer:
            writer.close()
            done.append((number, writer.total))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int32()), pa.array([d[1] for d in done], pa.int64())], names=["number", "n_tokens"])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    coded = rows.mapInArrow(encode, f"file int, doc_id {id_type}, size long, ids binary")
    dealt = coded.repartitionById(max(1, n_files), "file").sortWithinPartitions("file", "doc_id", "ids")
    totals = sorted(dealt.mapInArrow(write, "number int, n_tokens long").collect())
    files, first = [], 0
    for number, n in totals:
        files.append((f"{folder}/tokens-{number:06d}.arrow", first, n))
        first += n
    return spark.createDataFrame(files, "file string, first long, n_tokens long")


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the files that :func:`write_token_files` lists, read back from them.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers, end id included).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids"]
        for batch in batches:
            for file, before in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist()):
                documents = read_file_documents(file)
                while part := list(itertools.islice(documents, 500)):
                    ids = [d[2].astype("<u4").tobytes() for d in part]
                    columns = [[d[0] for d in part], [before + d[1] for d in part], [len(d[2]) for d in part]]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], names=names)

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report, read back from them, each one's place, length and checksum."""
    files = write_token_files(read_table(spark, data_dir, "documents"), new_work_path(spark, "tokens"), vocabulary_path(tokenizer, tokenizer_dir))
    dealt = files.repartition(max(1, files.count()))
    return read_documents(dealt).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
