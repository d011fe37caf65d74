"""Chat formatting at token level.

Every turn is written as ``<|im_start|>role``, a line feed, its text,
``<|im_end|>`` and a line feed.  The two markers are reserved ids just above the vocabulary, spliced between
segments that were encoded on their own, so nothing in a text can become a
marker.  Control strings inside texts are escaped as well (``<|`` gains a
backslash), so the formatted conversation is also safe as a string.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import bound_batches, slices, worker_state
from ledgerlight.llm.word_encoding import SpacedEncoder, load_tokenizer

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def loss_mask(lengths: np.ndarray, trained: np.ndarray) -> np.ndarray:
    """1 for each token of the segments marked in ``trained``, else 0, from prefix sums of the segments' lengths."""
    ends = np.cumsum(lengths)
    edges = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int32)
    np.add.at(edges, (ends - lengths)[trained], 1)
    np.add.at(edges, ends[trained], -1)
    return np.cumsum(edges)[:-1].astype(np.int8)


def format_conversations(turns: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: token ``ids`` and the ``mask`` of those to train on (texts of ``trained_role``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Null roles and texts count as empty.  Turns follow ``turn``, nulls
    first; repeated turns all stay, ordered by role and tokens.  No turns give no rows.
    Turns are encoded where they lie; a conversation is one output row, so its tokens must fit a task.
    """
    code = "H" if load_tokenizer(tokenizer_path).get_vocab_size() < (1 << 16) - 2 else "I"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("chat", tokenizer_path, code), lambda: SpacedEncoder(tokenizer_path, code, specials_as_text=True))
        for batch in slices(batches):
            ids = encoder.encode([escape(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], names=["conv_id", "turn", "role", "ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path, specials_as_text=True)
        start = np.array([tokenizer.get_vocab_size()], np.int32)
        end, line = start + 1, np.array(tokenizer.encode("\n", add_special_tokens=False).ids, np.int32)
        heads: dict[str, np.ndarray] = {}
        conv_type = None

        def rows() -> Iterator[tuple]:
            nonlocal conv_type
            for batch in slices(batches):
                conv_type = batch.schema.field("conv_id").type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def whole() -> Iterator[tuple]:
            for conv_id, own in itertools.groupby(rows(), key=lambda r: r[0]):
                segments, trained = [], []
                for _, _, role, ids in own:
                    if role not in heads:
                        name = role.replace("\\", "\\\\").replace("\n", "\\n")
                        heads[role] = np.array(tokenizer.encode(escape(name) + "\n", add_special_tokens=False).ids, np.int32)
                    segments += [start, heads[role], np.frombuffer(ids, code).astype(np.int32), end, line]
                    trained += [False, False, role == trained_role, False, False]
                yield conv_id, np.concatenate(segments), loss_mask(np.array(list(map(len, segments))), np.array(trained))

        conversations = whole()
        while part := list(itertools.islice(conversations, 200)):
            columns = [pa.array([p[0] for p in part], conv_type), pa.array([p[1] for p in part], pa.list_(pa.int32())), pa.array([p[2] for p in part], pa.list_(pa.int8()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "ids", "mask"])

    texts = bound_batches(turns).select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema.fields}
    coded = texts.mapInArrow(encode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, ids binary")
    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.mapInArrow(assemble, f"conv_id {kinds['conv_id']}, ids array<int>, mask array<tinyint>")


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What the rows of :func:`format_conversations` say, from their ids and mask alone.

    ``turns`` (role and unescaped text), ``trained_text`` (all text under the
    mask, unescaped) and ``formatted`` (the conversation as one string).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path, specials_as_text=True)
        start = tokenizer.get_vocab_size()
        end = start + 1
        turn_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
        for batch in slices(batches, 100):
            turns, trained, formatted = [], [], []
            for ids, mask in zip(batch.column("ids"), batch.column("mask")):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                starts, ends = np.flatnonzero(ids == start), np.flatnonzero(ids == end)
                after = np.append(starts[1:], len(ids))
                bodies = tokenizer.decode_batch([ids[s + 1 : e].tolist() for s, e in zip(starts, ends)], skip_special_tokens=False)
                tails = tokenizer.decode_batch([ids[e + 1 : a].tolist() for e, a in zip(ends, after)], skip_special_tokens=False)
                learnt = tokenizer.decode_batch([ids[s:e][mask[s:e] == 1].tolist() for s, e in zip(starts, ends)], skip_special_tokens=False)
                heads = [body.partition("\n") for body in bodies]
                names = [re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(h[0])) for h in heads]
                turns.append([{"role": n, "text": unescape(h[2])} for n, h in zip(names, heads)])
                trained.append("".join(map(unescape, learnt)))
                formatted.append("".join(f"{START}{b}{END}{t}" for b, t in zip(bodies, tails)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, turn_type), pa.array(trained, pa.string()), pa.array(formatted, pa.string())],
                names=["conv_id", "turns", "trained_text", "formatted"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, turns array<struct<role:string,text:string>>, trained_text string, formatted string")


def conversation_digests(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format conversations, read them back and report their turns, trained text and length as counts and SHA-256 digests."""
    back = read_conversations(format_conversations(turns, tokenizer_path), tokenizer_path)
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
