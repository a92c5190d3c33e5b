"""Reusable DataFrame operators."""

from stellate.operators.cleanse import add_null_columns, coerce, conform, fill_by_type, mask, nan_to_null
from stellate.operators.dedup import distinct_rows, first_values, keep_first, keep_last
from stellate.operators.lookup import fill_nulls_from, full_join_split, left_join_split, lookup, update_from
from stellate.operators.nested import explode_records, flatten_all, flatten_struct
from stellate.operators.ordered import (consecutive_gaps, global_rank, max_before, neighbour_times, ntile_of_rank,
                                        running_totals)
from stellate.operators.ranking import best_matches

__all__ = [
    "add_null_columns", "best_matches", "coerce", "conform", "fill_by_type", "fill_nulls_from", "mask", "nan_to_null", "distinct_rows",
    "first_values", "keep_first", "keep_last", "full_join_split", "left_join_split", "lookup",
    "update_from", "explode_records", "flatten_all", "flatten_struct", "consecutive_gaps",
    "global_rank", "max_before", "neighbour_times", "ntile_of_rank", "running_totals",
]
