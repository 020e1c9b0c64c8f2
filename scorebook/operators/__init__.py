"""Reusable DataFrame operators (partition-independent, skew-aware)."""

from scorebook.operators.forward_fill import Fill, forward_fill, forward_fill_many, sequence_number
from scorebook.operators.frames import cast_columns, preview, rename_columns, split_column, union_all
from scorebook.operators.offsets import exclusive_prefix_sum
from scorebook.operators.pivot import check_case_clashes, observed_keys, pivot_first

__all__ = [
    "Fill",
    "forward_fill",
    "forward_fill_many",
    "sequence_number",
    "cast_columns",
    "preview",
    "rename_columns",
    "split_column",
    "union_all",
    "exclusive_prefix_sum",
    "check_case_clashes",
    "observed_keys",
    "pivot_first",
]
