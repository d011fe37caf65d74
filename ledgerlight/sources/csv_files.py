"""CSV files on storage read by many tasks at once, with the uploads' rules, missing-value tokens and kinds.

A quoted field may hold line breaks, so a task that starts in the middle of a
file can't tell by itself whether its first line begins a record.  Two passes settle it:

1. Every byte range that Spark cuts reports how its quotes change the state
   "inside a quoted field", for both states that it could start in.  Followed in
   file order, these reports give the true state at the start of each range.
2. Every range parses the records that begin and end in it.  What is left at its
   ends are pieces of records that cross a border; the few pieces are put
   together by record and parsed like the rest.

The parsed fields are written to the shared folder as text columns, so later
passes read columns instead of parsing again.  One aggregate then picks each column's kind (numeric when every present field is a decimal
number, boolean when every field is True or False, else text), and the columns are written once more in their types.
"""

from __future__ import annotations

import csv
import re
import sys
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.session import new_work_path, stored
from ledgerlight.sources.csv_upload import BOOLEAN_VALUES, DECIMAL_NUMBER, MISSING_TOKENS, unique_names

INTEGER_NUMBER = r"^[+-]?[0-9]+$"
#: One field with what ends it; the group is empty if a quoted field is still open at the end of the line.
FIELD = re.compile(r'(?:"(?:[^"]++|"")*+("?)[^,]*+|[^,]*+)(?:,|\Z)')
#: Lines that a task parses at a time.
CHUNK_LINES = 5_000
#: Rows that are looked at first for fields that rule out a column's kinds.
FIRST_ROWS = 1_000


def open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was open before it."""
    if '"' not in line:
        return is_open
    return any(field[1] == "" for field in FIELD.finditer('"' + line if is_open else line))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``start`` (of the byte range that the line belongs to) and ``line``, in file order within each range."""
    text = spark.read.option("lineSep", "\n").text(path)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    return text.select(*place, F.col("value").cast("binary").alias("line"))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """Byte ranges with their lines, in the order in which they come."""

    def parts() -> Iterator[tuple[tuple[str, int], list[bytes]]]:
        for batch in batches:
            file, start, line = batch.columns
            if batch.num_rows and file[0] == file[-1] and start[0] == start[-1]:  # ranges come one after the other, so it is one
                yield (file[0].as_py(), start[0].as_py()), line.to_pylist()
            else:
                yield from (((f, s), [text]) for f, s, text in zip(file.to_pylist(), start.to_pylist(), line.to_pylist()))

    for place, own in groupby(parts(), key=lambda part: part[0]):
        yield place, (text.decode("utf-8", "replace") for _, lines in own for text in lines)


def _quote_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per byte range: the state at its end if it starts outside and inside quotes, and whether a record ends in it in the second case."""
    for (file, start), lines in _ranges(batches):
        outside, inside, ends = False, True, False
        for line in lines:
            same = outside == inside
            outside = open_after(line, outside)
            inside = outside if same else open_after(line, inside)
            ends = ends or not inside
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "outside": outside, "inside": inside, "ends": ends}])


def open_records(effects: list) -> dict[str, tuple[list[int], list[int | None]]]:
    """By file: the starts of ranges with quotes, and the range in which the record that is open after each began, if any."""
    found: dict[str, tuple[list[int], list[int | None]]] = {}
    for r in sorted(effects, key=lambda r: (r["file"], r["start"])):
        starts, begun = found.setdefault(r["file"], ([], []))
        before = begun[-1] if begun else None
        is_open = r["outside"] if before is None else r["inside"]
        starts.append(r["start"])
        begun.append(None if not is_open else before if before is not None and not r["ends"] else r["start"])
    return found


def _parse(records: list[str], width: int) -> tuple[list[list[str | None]], str | None]:
    """Fields of complete records, padded to ``width``, and an error if there is one; blank lines are no records."""
    csv.field_size_limit(sys.maxsize)
    rows = []
    try:
        for row in csv.reader(records, strict=True):
            if len(row) > width:
                return rows, f"a record has {len(row)} fields, the header {width}"
            if row:
                rows.append(row + [None] * (width - len(row)))
    except csv.Error as error:
        return rows, str(error)
    return rows, None


def _header(lines: DataFrame) -> tuple[str, list[str]]:
    """The first record as it stands in the file, line breaks included, and its fields."""
    wanted = 16
    while True:
        rows = lines.where("start = 0").limit(wanted).collect()
        text, is_open = "", False
        for row in (r for r in rows if r["file"] == rows[0]["file"]):
            line = bytes(row["line"]).decode("utf-8", "replace")
            if not text and line in ("", "\r"):
                continue
            text, is_open = f"{text}{line}\n", open_after(line, is_open)
            if not is_open:
                fields, error = _parse([text], text.count(",") + 1)
                if error:
                    raise ValueError(f"unparseable header: {error}")
                return text, fields[0]
        if len(rows) < wanted:
            raise ValueError("no header line")
        wanted *= 16


def _records(lines: DataFrame, header: str, width: int, begun: dict[str, tuple[list[int], list[int | None]]]) -> DataFrame:
    """Parsed fields ``c0``, ``c1``…; pieces of records that cross a border as ``piece``, with the range that the record began in."""
    names = [f"c{i}" for i in range(width)]

    marks = {"file": pa.string(), "record": pa.int64(), "start": pa.int64(), "piece": pa.string(), "error": pa.string()}
    schema = pa.schema([(c, pa.string()) for c in names] + list(marks.items()))

    def fields(records: list[str]) -> Iterator[pa.RecordBatch]:
        rows, error = _parse(records, width)
        if rows:
            columns = [pa.array(c, pa.string()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns + [pa.nulls(len(rows), t) for t in marks.values()], schema=schema)
        if error:
            yield pa.RecordBatch.from_pylist([{"error": error}], schema)

    def piece(file: str, record: int, start: int, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file": file, "record": record, "start": start, "piece": "".join(lines)}], schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), own in _ranges(batches):
            starts, open_since = begun.get(file, ([], []))
            before = bisect_left(starts, start) - 1
            record = open_since[before] if before >= 0 else None
            held, complete, is_open, awaits_header = [], 0, record is not None, start == 0
            for line in own:
                held.append(line + "\n")
                is_open = open_after(line, is_open)
                if is_open:
                    continue
                if record is not None:
                    yield piece(file, record, start, held)
                    record, held = None, []
                elif awaits_header:
                    if line not in ("", "\r") or len(held) > 1:
                        awaits_header = False
                        if "".join(held) != header:
                            yield pa.RecordBatch.from_pylist([{"error": f"the header of {file} differs from another file's"}], schema)
                    held = []
                elif len(held) >= CHUNK_LINES:
                    yield from fields(held)
                    held = []
                complete = len(held)
            yield from fields(held[:complete])
            if held[complete:]:
                yield piece(file, start if record is None else record, start, held[complete:])

    return lines.mapInArrow(parse, ", ".join(f"{c} string" for c in names) + ", file string, record long, start long, piece string, error string")


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """The fields of a CSV file (or a folder of them with one header) as text, null where a record is short.

    Fields split on commas, double quotes enclose fields and ``""`` is a quote; lines end in LF or CRLF and blank lines are
    skipped.  A file without a header, an unterminated quote, text after a closing quote or a record with
    more fields than the header raises ``ValueError``.  Header names follow the upload rules (repeats get
    ``.1``, ``.2``; empty names ``Unnamed: <i>``).
    """
    lines = _lines(spark, path)
    try:
        text, header = _header(lines)
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from None
    # Lines without quotes leave the state as it is.
    effects = lines.where("contains(line, X'22')").mapInArrow(_quote_effects, "file string, start long, outside boolean, inside boolean, ends boolean")
    begun = open_records(effects.where("outside or not inside or ends").collect())
    if any(open_since[-1] is not None for _, open_since in begun.values()):
        raise ValueError(f"{path}: unparseable: a quote is never closed")
    folder, width = new_work_path(spark, "csv"), len(header)
    _records(lines, text, width, begun).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda part: part["piece"])
    crossing = parsed.where("piece is not null").groupBy("file", "record").agg(F.array_join(in_order, "").alias("line"))

    def parse_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (r for b in batches for r in b["line"].to_pylist()):
            rows, error = _parse([record], width)
            yield pa.RecordBatch.from_pylist([{"fields": r, "error": error} for r in rows or [None]], pa.schema([("fields", pa.list_(pa.string())), ("error", pa.string())]))

    crossing.select("line").mapInArrow(parse_whole, "fields array<string>, error string").write.parquet(f"{folder}/crossing")
    crossing = spark.read.parquet(f"{folder}/crossing")
    wrong = parsed.select("error").union(crossing.select("error")).where("error is not null").first()
    if wrong:
        raise ValueError(f"{path}: unparseable: {wrong['error']}")
    fields = [f"c{i}" for i in range(width)]
    whole = parsed.where("piece is null").select(*fields)
    return whole.union(crossing.select(*(F.col("fields")[i] for i in range(width)))).toDF(*unique_names(header))


def read_csv(spark: SparkSession, path: str, missing_tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """A header CSV file (or folder of them) as a typed DataFrame; an empty or unparseable one raises ``ValueError``.

    A column whose present fields are all decimal numbers, or that has none, is
    numeric: ``bigint`` if all are integers and none is missing, else ``double``.  True and
    False in any case without a missing field make a boolean column.  Others stay text.
    """
    named = read_text_columns(spark, path)
    header, text = named.columns, named.toDF(*[f"c{i}" for i in range(len(named.columns))])
    cleaned = text.select(*[F.when(~F.col(c).isin(missing_tokens), F.col(c)).alias(c) for c in text.columns])
    fits = {}
    for c in text.columns:
        fits |= {f"decimal_{c}": F.col(c).rlike(DECIMAL_NUMBER), f"integer_{c}": F.col(c).rlike(INTEGER_NUMBER), f"boolean_{c}": F.lower(c).isin(BOOLEAN_VALUES)}
    # One field that does not fit rules a kind out, and the first rows hold one for most; only the other kinds are tried on all rows.
    few = cleaned.limit(FIRST_ROWS).agg(*[F.count_if(~fit).alias(kind) for kind, fit in fits.items()]).first()
    open_kinds = [F.count_if(~fit).alias(kind) for kind, fit in fits.items() if not few[kind]]
    stats = cleaned.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in text.columns], *open_kinds).first().asDict()
    if stats["rows"] == 0:
        raise ValueError(f"{path}: no data rows")
    typed = []
    for c in text.columns:
        full = stats[c] == stats["rows"]
        if stats.get(f"decimal_{c}") == 0:
            whole = full and stats.get(f"integer_{c}") == 0
            typed.append(F.col(c).try_cast("bigint" if whole else "double").alias(c))
        elif full and stats.get(f"boolean_{c}") == 0:
            typed.append((F.lower(c) == "true").alias(c))
        else:
            typed.append(F.col(c))
    return stored(cleaned.select(*typed), "csv-typed").toDF(*header)
