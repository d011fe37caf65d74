"""Secrets in texts: fixed patterns plus a linear-chain conditional random field.

The field tags tokens as the begin of a secret, inside one, or outside.  It looks
at values of 6 or more characters behind a name such as ``pwd`` or ``Bearer``,
and elsewhere at tokens of 12 or more characters with a digit or mixed case; all
others are outside by definition.  They cut a text's chain of tokens into short
runs that Viterbi decodes one by one, with the same result as over the whole
chain.  The field learns from a bounded sample of documents, labelled by the
patterns, and from made-up lines with secrets of other shapes and names, and so
finds secrets that no pattern describes.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.common import bound_batches, id_and_text, read_table, slices

#: Documents (about) that the field learns from, runs of tokens (at most) taken from them, and tokens in a run.
SAMPLE_DOCUMENTS, SAMPLE_RUNS, RUN_TOKENS = 4_000, 20_000, 64

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# A run of the right characters is long enough or not as a whole, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

BEGIN, INSIDE, OUTSIDE = range(3)
CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*(?:[0-9]|[a-z][A-Z]|[A-Z][A-Z][a-z]))[A-Za-z0-9+/_.=-]{12,}"
)
NAME_WORDS = ("pass", "pwd", "secret", "token", "key", "auth", "bearer", "credential", "private")
NAME = rf"""(?:{"|".join(NAME_WORDS)})\w{{0,30}}["']?"""
# A separator, after which an authorization scheme may stand, or such a scheme alone.
LINK = r"""(?:\s{0,20}[:=]{1,2}>?\s{0,20}["']?(?:(?:bearer|basic|token)\s{1,9})?|(?<=bearer)\s{1,9})["']?"""
# A value ends at white space, a quote or the next parameter of a url.
NAMED_VALUE = re.compile(rf"""{NAME}{LINK}((?:(?!&\w{{1,30}}=)[^\s"']){{6,}})""", re.IGNORECASE)
NAME_BEFORE = re.compile(f"{NAME}{LINK}$", re.IGNORECASE)
PASSWORD_BEFORE = re.compile(rf"(?<![^\W_])(?:pass(?:word|wd|phrase|code)?|pwd|secret|credentials?){LINK}$", re.IGNORECASE)
LETTER_RUNS = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+|\d+|.", re.DOTALL)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (kind, start, end), by start."""
    spans = [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return ordered(spans)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex", "learned").index(s[0]), s[2]))


def token_features(text: str, start: int, end: int, file: list[float]) -> list[float]:
    """Shape of a candidate token, the words beside it, and features of its file."""
    token = text[start:end]
    digits = sum(map(str.isdigit, token)) / len(token)
    jumbled = 2.5 * len(LETTER_RUNS.findall(token)) > len(token)
    before = NAME_BEFORE.search(text, max(0, start - 80), start) is not None
    after = text[end : end + 1]
    return [
        1.0,
        digits == 1,
        0 < digits < 0.9,
        not re.search("[^0-9a-f]", token),
        bool(re.search("[a-z]", token)) and bool(re.search("[A-Z]", token)),
        len(token) >= 20,
        len(token) >= 32,
        "." in token,
        "-" in token,
        jumbled,
        before,
        before and jumbled,
        PASSWORD_BEFORE.search(text, max(0, start - 80), start) is not None,
        after in ("'", '"'),
        *file,
    ]


def candidate_places(text: str) -> list[tuple[int, int]]:
    """Places of the tokens that can belong to a secret, in order; a named value replaces the tokens that it touches."""
    places = [m.span() for m in CANDIDATE.finditer(text)]
    lower = text.lower()
    if not any(word in lower for word in NAME_WORDS):
        return places
    named = []
    for m in NAMED_VALUE.finditer(text):
        start, end = m.span(1)
        if text[end : end + 1] not in ("'", '"'):
            end = start + len(m[1].rstrip(".,;)]}>"))
        if end - start >= 6:
            named.append((start, end))
    ends = [end for _, end in named]

    def free(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i == len(named) or named[i][0] >= end

    return sorted(named + [place for place in places if free(*place)])


def text_runs(text: str) -> list[tuple[list[tuple[int, int]], np.ndarray]]:
    """Runs of neighbouring candidate tokens: their places and features."""
    places = candidate_places(text)
    if not places:
        return []
    file = [sum(map(text.count, "={};")) * 50 > len(text), sum(map(text.count, "#$%&*")) * 50 > len(text)]
    runs: list[list[tuple[int, int]]] = []
    for start, end in places:
        if runs and not text[runs[-1][-1][1] : start].strip():
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    return [(run, np.array([token_features(text, *place, file) for place in run], np.float64)) for run in runs]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class ChainField:
    """Weights of the field: by feature and tag, and by tag and next tag.  A run stands between tokens tagged outside."""

    def __init__(self, n_features: int):
        self.emit = np.zeros((n_features, 3))
        self.move = np.zeros((3, 3))
        self.move[OUTSIDE, INSIDE] = -1e3  # nothing is inside a secret that has not begun

    def expected(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of runs of one length, and the expected number of each move (forward-backward)."""
        scores = features @ self.emit
        n, length, _ = scores.shape
        forward, backward = np.empty_like(scores), np.empty_like(scores)
        forward[:, 0] = self.move[OUTSIDE] + scores[:, 0]
        backward[:, -1] = self.move[:, OUTSIDE]
        for t in range(1, length):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + self.move, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(self.move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = _log_sum(forward[:, -1] + backward[:, -1], 1)[:, None]
        tags = np.exp(forward + backward - total[:, None])
        moves = np.zeros((3, 3))
        moves[OUTSIDE] += tags[:, 0].sum(axis=0)
        moves[:, OUTSIDE] += tags[:, -1].sum(axis=0)
        for t in range(1, length):
            pair = forward[:, t - 1, :, None] + self.move + (scores[:, t] + backward[:, t])[:, None, :]
            moves += np.exp(pair - total[:, :, None]).sum(axis=0)
        return tags, moves

    def fit(self, runs: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.3, decay: float = 1e-3) -> ChainField:
        """Gradient ascent on the likelihood of tagged runs (features, tags), with step sizes from past gradients."""
        by_length: dict[int, list] = {}
        for features, tags in runs:
            by_length.setdefault(len(tags), []).append((features, tags))
        groups = [(np.stack([f for f, _ in g]), np.stack([t for _, t in g])) for g in by_length.values()]
        n = max(1, len(runs))
        past = [np.full(self.emit.shape, 1e-6), np.full(self.move.shape, 1e-6)]
        for _ in range(steps if runs else 0):
            emit, move = -decay * self.emit, np.zeros((3, 3))
            for features, tags in groups:
                probable, moves = self.expected(features)
                seen = np.eye(3)[tags]
                emit += np.einsum("ntf,ntk->fk", features, seen - probable) / n
                ends = np.pad(tags, ((0, 0), (1, 1)), constant_values=OUTSIDE)
                np.add.at(move, (ends[:, :-1], ends[:, 1:]), 1 / n)
                move -= moves / n
            move[OUTSIDE, INSIDE] = 0
            for weights, gradient, squares in zip((self.emit, self.move), (emit, move), past):
                squares += gradient**2
                weights += rate * gradient / np.sqrt(squares)
        return self

    def decode(self, features: np.ndarray) -> list[int]:
        """The most probable tags of one run (Viterbi)."""
        scores = features @ self.emit
        best, back = self.move[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            reach = best[:, None] + self.move
            back.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + row
        tags = [int((best + self.move[:, OUTSIDE]).argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]


def pattern_tags(places: list[tuple[int, int]], spans: list[Span], reach: list[int]) -> np.ndarray:
    """Tags of neighbouring tokens by the patterns' spans that touch them; ``reach`` is the furthest end up to each span."""
    tags, last = [], None
    for start, end in places:
        own = bisect_right(reach, start)  # the first span that ends behind the token's start
        if own == len(spans) or spans[own][1] >= end:
            own = None
        tags.append(OUTSIDE if own is None else INSIDE if own == last else BEGIN)
        last = own
    return np.array(tags)


def tagged_runs(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and tags of a text's runs, as the patterns see them; long runs in pieces of ``RUN_TOKENS``."""
    spans = pattern_spans(text)
    reach = list(accumulate((end for *_, end in spans), max))
    for places, features in text_runs(text):
        for i in range(0, len(places), RUN_TOKENS):
            yield features[i : i + RUN_TOKENS], pattern_tags(places[i : i + RUN_TOKENS], spans, reach)


def made_up_lines(n: int = 1500) -> Iterator[tuple[str, bool]]:
    """Lines with one value each, and whether it is a secret: random characters, or anything that is called a password."""
    rng = random.Random(0)
    letters, plain = string.ascii_letters, string.ascii_letters + string.digits
    words = ("section", "required", "Johnson", "available", "National", "value", "information", "results", "example", "Wednesday")
    for i in range(n):
        word, other = rng.choice(words), rng.choice(words)
        quote, link = rng.choice(("", "", '"', "'")), rng.choice((": ", "=", " = "))
        name = rng.choice(("auth_key", "Authorization", "private_key", "access-key", "tokens", "author", "keyword", "authority"))
        kind = i % 6
        if kind == 0:  # short or long random characters behind a name
            value = "".join(rng.choices(rng.choice((letters, plain, plain + "!#$%&*+@^~")), k=rng.randint(8, 40)))
            yield f"{word} {rng.choice((name + link + quote, 'Bearer ', 'Authorization: Bearer '))}{value}{quote} {other}", True
        elif kind == 1:  # whatever is called a password
            value = rng.choice((other, other + str(rng.randrange(99)), "".join(rng.choices(plain + "!#$%&*+@^~", k=rng.randint(6, 20)))))
            yield f"{word} {rng.choice(('pwd', 'db_pass', 'passphrase', 'credentials'))}{link}{quote}{value}{quote} {other}", True
        elif kind == 2:  # words behind other names
            yield f"{word} {name}{link}{quote}{rng.choice((other, other + '-' + word, word + other.title()))}{quote} {other}", False
        elif kind == 3:  # long random characters without a name
            yield f"{word} {quote}{''.join(rng.choices(rng.choice((letters, plain)), k=rng.randint(20, 48)))}{quote} {other}", True
        elif kind == 4:  # names in programs, files and addresses
            parts = [word, other.title(), rng.choice(words).title()]
            yield f"{word} {quote}{rng.choice(('', '.', '/', '_', '-')).join(parts)}{rng.choice(('', str(rng.randrange(3000))))}{quote} {other}", False
        else:  # dates, versions, numbers and random identifiers in groups
            value = rng.choice("-./").join(str(rng.randrange(10**k)) for k in rng.choice(((4, 2, 2, 6), (3, 3, 3, 3), (5, 5, 5), (16,))))
            if i % 12 == 5:
                value = "-".join("".join(rng.choices("0123456789abcdef", k=k)) for k in (8, 4, 4, 4, 12))
            yield f"{word} {quote}{value}{quote} {other}", False


def learn_field(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> ChainField:
    """The field learned from tagged runs of real texts and from made-up lines."""
    made_up = [(features, np.array([BEGIN if secret else OUTSIDE] * len(places))) for line, secret in made_up_lines() for places, features in text_runs(line)]
    return ChainField(len(token_features("a", 0, 1, [0.0, 0.0]))).fit([*made_up, *runs])


def secret_spans(text: str, field: ChainField) -> list[Span]:
    """All spans of the patterns, and those of the field (kind ``learned``) that lie within none of them."""
    spans = pattern_spans(text)
    learned: list[Span] = []
    for places, features in text_runs(text):
        tags = field.decode(features)
        for (start, end), tag in zip(places, tags):
            if tag == BEGIN:
                learned.append(("learned", start, end))
            elif tag == INSIDE:
                learned[-1] = ("learned", learned[-1][1], end)
    # Spans are in order, so of those that begin at or before a learned one the furthest end tells whether any covers it.
    starts, reach = [start for _, start, _ in spans], list(accumulate((end for *_, end in spans), max, initial=0))
    return ordered(spans + [s for s in learned if s[2] > reach[bisect_right(starts, s[1])]])


def field_for(docs: DataFrame) -> ChainField:
    """The field learned from about ``SAMPLE_DOCUMENTS`` documents, chosen by hash.

    Tasks turn them into tagged runs, of which at most ``SAMPLE_RUNS`` reach the driver.
    """
    share = SAMPLE_DOCUMENTS / max(1, docs.count())
    chosen = docs.where(F.abs(F.xxhash64("doc_id", F.length("text")) % 1_000_000) < share * 1_000_000).select("text")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [run for text in batch.column("text").to_pylist() for run in tagged_runs(text or "")]
            columns = [pa.array([part.tobytes() for part in parts], pa.binary()) for parts in ([f for f, _ in runs], [t.astype(np.int64) for _, t in runs])]
            yield pa.RecordBatch.from_arrays(columns, names=["features", "tags"])

    runs = chosen.mapInArrow(prepare, "features binary, tags binary").orderBy(F.xxhash64("features", "tags"), "features", "tags").limit(SAMPLE_RUNS).collect()
    tags = [np.frombuffer(r["tags"], np.int64) for r in runs]
    return learn_field((np.frombuffer(r["features"]).reshape(len(t), -1), t) for r, t in zip(runs, tags))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start and end in code points) of every document.

    Null and empty texts have no spans; repeated rows have equal ones.  Other
    columns of ``docs`` are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)
    field = field_for(rows)
    span_type = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [secret_spans(t, field) for t in batch.column("text").to_pylist()]
            spans = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f] for f in found], span_type)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], names=["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def redact_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with every secret in ``text`` replaced; null texts stay null."""
    field, place = field_for(bound_batches(docs)), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t and redact(t, secret_spans(t, field)) for t in batch.column("text").to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with each span, or the union of those that overlap, replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in spans:
        if end > done:
            if start >= done:
                parts += [text[done:start], mark]
            done = end
    return "".join(parts) + text[done:]


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
