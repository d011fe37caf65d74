"""Parsing of uploaded CSV files held as text in a table.

Each file is tokenised once by a small Python helper inside ``mapInPandas``
(one file per call, so files are parsed in parallel and never gathered).
The output is long and typed by Spark afterwards:

* one header row per upload: ``row = -1``, ``fields`` = column names, with the
  parse ``status`` (``complete`` or ``error``) and ``error`` (``unparseable`` or
  ``empty``);
* one row per data line: ``row = 0..n-1`` and ``fields`` padded with nulls to
  the header's width.

Rules: the first non-blank line is the header; fields split on commas;
double quotes enclose fields and ``""`` is a quote; LF and CRLF line ends;
blank lines are skipped.  An unterminated quote, a line with more fields than
the header, or a file without a header line is ``unparseable``; a header with
no data lines is ``empty``.  A repeated header name gets ``.1``, ``.2`` on later
occurrences; an empty name becomes ``Unnamed: <i>``.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import DataFrame

# Field values read as missing (the reader's default missing-value tokens); "-" is not one of them.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Lower-cased; they count in any case.
BOOLEAN_VALUES = ["true", "false"]

#: Text whose fields a task holds before it hands them on (a single file may be longer).
PART_CHARACTERS = 4 << 20
PARSED_SCHEMA = "upload_id string, filename string, status string, error string, row int, fields array<string>"


def unique_names(header: list[str]) -> list[str]:
    """Header names made unique: later repeats get ``.1``, ``.2``…; empty names get ``Unnamed: <i>``."""
    out, taken, next_suffix = [], set(), {}
    for i, name in enumerate(header):
        name = name if name != "" else f"Unnamed: {i}"
        if name in taken:
            k = next_suffix.get(name, 1)
            while f"{name}.{k}" in taken:
                k += 1
            next_suffix[name] = k + 1
            name = f"{name}.{k}"
        taken.add(name)
        out.append(name)
    return out


def tokenize(content: str) -> tuple[str, str | None, list[str] | None, list[list[str | None]]]:
    """``(status, error, header, rows)`` of one file's text."""
    csv.field_size_limit(sys.maxsize)  # a field may be as long as its file
    try:
        lines = [r for r in csv.reader(io.StringIO(content or "", newline=""), strict=True) if r != []]
    except csv.Error:
        return "error", "unparseable", None, []
    if not lines:
        return "error", "unparseable", None, []
    header = unique_names(lines[0])
    width = len(header)
    rows = []
    for r in lines[1:]:
        if len(r) > width:
            return "error", "unparseable", header, []
        rows.append(r + [None] * (width - len(r)))
    if not rows:
        return "error", "empty", header, []
    return "complete", None, header, rows


def _parse_partition(batches):
    columns = ["upload_id", "filename", "status", "error", "row", "fields"]
    for pdf in batches:
        out, size = [], 0
        for uid, name, content in zip(pdf["upload_id"], pdf["filename"], pdf["content"]):
            if size >= PART_CHARACTERS:
                yield pd.DataFrame(out, columns=columns)
                out, size = [], 0
            size += len(content or "")
            status, error, header, rows = tokenize(content)
            out.append((uid, name, status, error, -1, header))
            out.extend((uid, name, status, error, i, r) for i, r in enumerate(rows))
        yield pd.DataFrame(out, columns=columns)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Tokenise every upload (replayed copies once) into header and data rows."""
    distinct = uploads.dropDuplicates(["upload_id"]).select("upload_id", "filename", "content")
    return distinct.mapInPandas(_parse_partition, PARSED_SCHEMA)
