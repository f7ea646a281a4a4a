"""Reusable DataFrame operators: filters, projections, reshaping, joins,
aggregates, set operations and sorting."""

from croplens.operators.aggregates import agg_count_distinct, agg_sum, corr_row, distinct_rows
from croplens.operators.joins import (
    join_fact_to_fact,
    join_inner,
    join_key_lookup,
    join_left_enrich,
    join_star_using,
)
from croplens.operators.projection import (
    filter_columns_equal,
    filter_coordinates,
    filter_equals,
    filter_in_list,
    filter_recent_years,
    filter_regex,
    normalize_column_names,
    project_add_columns,
    project_columns,
    project_rename,
)
from croplens.operators.reshape import pivot_conditional_max, pivot_strict, unpivot
from croplens.operators.sets import sort_rows, union_all, union_by_name, union_distinct

__all__ = [
    "agg_count_distinct", "agg_sum", "corr_row", "distinct_rows",
    "filter_columns_equal", "filter_coordinates", "filter_equals", "filter_in_list",
    "filter_recent_years", "filter_regex", "join_fact_to_fact", "join_inner", "join_key_lookup",
    "join_left_enrich", "join_star_using", "normalize_column_names", "pivot_conditional_max",
    "pivot_strict", "project_add_columns", "project_columns", "project_rename", "sort_rows",
    "union_all", "union_by_name", "union_distinct", "unpivot",
]
