"""Exact quantiles of whole columns without a single-task buffer.

Spark's exact ``percentile`` aggregate merges every distinct value of a
column into one task for a global aggregate, which does not survive a column
of billions of rows.  :func:`exact_quantiles` selects the needed order
statistics by their digits instead.  A double's 64 bits, read as a whole number after
flipping the sign (and all bits of negative values), sort like the
double.  Each pass counts, for all columns at once, how many values have which next 16 bits
among those that share a wanted value's bits so far; the running
sum of these counts gives the wanted value's next 16 bits.  Four passes
give all 64 bits, whatever the values and their ties.

Tasks send counts per 16 bits, never values, and the driver receives one row per wanted value and pass.  Quantiles use
linear interpolation between two order statistics, as pandas and NumPy
do by default.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16
#: Columns (at most) that a pass looks at; each takes half a megabyte in a task.
PASS_COLUMNS = 128
_SIGN = np.uint64(1 << 63)


def sortable_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers in the order of the doubles; both zeros give the same."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & _SIGN != 0, ~bits, bits | _SIGN)


def from_sortable_bits(number: int) -> float:
    bits = np.uint64(number)
    return float((bits ^ _SIGN if bits & _SIGN else ~bits).view(np.float64))


def _count_digits(df: DataFrame, columns: list[str], targets: list[tuple[int, int]], known: int) -> DataFrame:
    """``target``, ``digit`` and ``n``: the next digit of the values whose first ``known`` bits are a target's (column, bits)."""
    next_digit = np.uint64(64 - DIGIT_BITS - known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(targets), 1 << DIGIT_BITS), np.int64)
        for batch in batches:
            bits: dict[int, np.ndarray] = {}
            for t, (column, prefix) in enumerate(targets):
                if column not in bits:
                    values = batch.column(column).to_numpy(zero_copy_only=False).astype(np.float64)
                    bits[column] = sortable_bits(values[~np.isnan(values)])
                own = bits[column]
                if known:
                    own = own[own >> np.uint64(64 - known) == np.uint64(prefix)]
                digits = (own >> next_digit & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.int64)
                found[t] += np.bincount(digits, minlength=1 << DIGIT_BITS)
        target, digit = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(target), pa.array(digit), pa.array(found[target, digit])], ["target", "digit", "n"])

    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    return values.mapInArrow(count, "target long, digit long, n long").groupBy("target", "digit").agg(F.sum("n").alias("n"))


def order_statistics(df: DataFrame, columns: list[str], ranks: dict[str, set[int]]) -> dict[tuple[str, int], float]:
    """The values at 0-based ``ranks`` among each column's values in ascending order; null and NaN are left out."""
    # A wanted value: its column, the bits known so far and its rank among the values with these bits.
    wanted = {(c, r): (i, 0, r) for i, c in enumerate(columns) for r in ranks.get(c, ())}
    for known in range(0, 64, DIGIT_BITS) if wanted else ():
        targets = sorted({place[:2] for place in wanted.values()})
        places = {(targets.index(place[:2]), place[2]) for place in wanted.values()}
        sought = df.sparkSession.createDataFrame(sorted(places), "target long, place long")
        upto = F.sum("n").over(Window.partitionBy("target").orderBy("digit"))
        counts = _count_digits(df, columns, targets, known).withColumn("upto", upto)
        # Both sides have a row per wanted value or digit at most.
        hits = counts.join(F.broadcast(sought), "target").where("upto - n <= place and place < upto")
        step = {(h["target"], h["place"]): (h["digit"], h["place"] - h["upto"] + h["n"]) for h in hits.collect()}
        for key, (column, bits, place) in wanted.items():
            digit, rest = step[targets.index((column, bits)), place]
            wanted[key] = (column, bits << DIGIT_BITS | digit, rest)
    return {key: from_sortable_bits(bits) for key, (_, bits, _) in wanted.items()}


def exact_quantiles(df: DataFrame, columns: list[str], fractions: list[float], counts: dict[str, int] | None = None) -> dict[tuple[str, float], float | None]:
    """Exact linearly interpolated quantiles of several columns at once.

    Null and NaN values are left out.  Returns ``{(column, fraction): value}``,
    with ``None`` for a column without valid values.  ``counts`` may pass the
    valid-value counts when the caller already has them.
    """
    if not columns or not fractions:
        return {}
    if counts is None:
        values = {c: F.col(c).cast("double") for c in columns}
        row = df.agg(*[F.count(F.when(~F.isnan(v), 1)).alias(f"n{i}") for i, v in enumerate(values.values())]).first()
        counts = {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}

    def around(c: str, f: float) -> tuple[int, int, float]:
        place = f * (counts[c] - 1)
        return math.floor(place), min(math.floor(place) + 1, counts[c] - 1), place - math.floor(place)

    found: dict[tuple[str, int], float] = {}
    for start in range(0, len(columns), PASS_COLUMNS):
        part = columns[start : start + PASS_COLUMNS]
        found |= order_statistics(df, part, {c: {r for f in fractions for r in around(c, f)[:2]} for c in part if counts[c]})
    result: dict[tuple[str, float], float | None] = {}
    for c in columns:
        for f in fractions:
            if not counts[c]:
                result[c, f] = None
                continue
            low, high, share = around(c, f)
            a, b = found[c, low], found[c, high]
            result[c, f] = a if a == b or not share else a + share * (b - a)
    return result


def exact_quantile(df: DataFrame, column: str, fraction: float) -> float | None:
    """Exact linearly interpolated quantile of one column (see :func:`exact_quantiles`)."""
    return exact_quantiles(df, [column], [fraction])[column, fraction]
