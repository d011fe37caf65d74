"""Equal-width histogram binning.

Edges are ``lo + i * w`` with ``w = (hi - lo) / n``; a value ``x`` belongs to
bin ``i`` when ``edge_i <= x < edge_{i+1}``, and the last bin also holds
``hi``.  A constant column spans ``[v - 0.5, v + 0.5]``.

``width_bucket`` puts the maximum in bin ``n + 1`` and misplaces values that
sit on an edge after floating-point division, so the bin is first estimated by
division and then corrected by comparing ``x`` with the two computed edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_edges(lo: Column, hi: Column) -> tuple[Column, Column]:
    """The histogram range: ``[lo, hi]``, or ``[v - 0.5, v + 0.5]`` when lo equals hi."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def equal_width_bin(x: Column, lo: Column, hi: Column, n: Column | int) -> Column:
    """0-based bin of ``x`` among ``n`` equal-width bins over an already widened ``[lo, hi]``."""
    n = F.lit(n) if isinstance(n, int) else n
    w = (hi - lo) / n
    g = F.least(F.floor((x - lo) / (hi - lo) * n).cast("int"), (n - 1).cast("int"))
    g = F.greatest(g, F.lit(0))
    down = F.when((x < lo + g * w) & (g > 0), g - 1).otherwise(g)
    return F.when((x >= lo + (down + 1) * w) & (down < n - 1), down + 1).otherwise(down)
