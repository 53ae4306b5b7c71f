"""Generic DataFrame operators; they know column names only through their arguments."""

from crashlake.operators.aggregates import (
    count_by,
    count_conditions,
    counted_report,
    expand_counts,
    order_by_measure,
    rename_columns,
    stack_counts,
    top_k,
)
from crashlake.operators.dedupe import keep_first, split_known, split_repeated
from crashlake.operators.joins import (
    band_join,
    checked_broadcast,
    hour_band_map,
    lookup_join,
    row_bound_holds,
    source_row_counts,
)

__all__ = [
    "band_join",
    "checked_broadcast",
    "count_by",
    "count_conditions",
    "counted_report",
    "expand_counts",
    "hour_band_map",
    "keep_first",
    "lookup_join",
    "order_by_measure",
    "rename_columns",
    "row_bound_holds",
    "source_row_counts",
    "split_known",
    "split_repeated",
    "stack_counts",
    "top_k",
]
