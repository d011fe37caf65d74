"""Column-expression helpers shared by every operator."""

from ledgerlight.functions.numeric import (
    cents,
    money_sum,
    nan_to_null,
    percent_text,
    round_dp,
    safe_div,
)
from ledgerlight.functions.binning import equal_width_bin, bin_edges

__all__ = [
    "bin_edges",
    "cents",
    "equal_width_bin",
    "money_sum",
    "nan_to_null",
    "percent_text",
    "round_dp",
    "safe_div",
]
