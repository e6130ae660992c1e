"""Generic table operators; they know nothing about airlines."""

from .joins import join_either_endpoint, not_in, role_playing, semi_join, union_by_key
from .mutate import (add_column, append_rows, delete_where, literal_table, rename_column,
                     update_where)
from .olap import (Measure, aggregate_grouping_sets, cube_sets, grouping_flag, label,
                   moving_average, rank_desc, ratio, rollup_sets, running_total,
                   top_k_with_ties)

__all__ = [
    "Measure", "add_column", "aggregate_grouping_sets", "append_rows", "cube_sets",
    "delete_where", "grouping_flag", "join_either_endpoint", "label", "literal_table",
    "moving_average", "not_in", "rank_desc", "ratio", "rename_column", "role_playing",
    "rollup_sets", "running_total", "semi_join", "top_k_with_ties", "union_by_key",
    "update_where",
]
