"""Composable ``DataFrame -> DataFrame`` operators of the warehouse."""

from epiwarehouse.operators.bounds import partition_bounds
from epiwarehouse.operators.intervals import join_overlapping
from epiwarehouse.operators.joins import (
    join_aggregate_back,
    join_lookup_by_code,
    join_lookup_by_name,
    join_week_calendar,
    materialize,
    staged,
)
from epiwarehouse.operators.parts import partition_by_keys
from epiwarehouse.operators.pivots import label_sums, pivot_discover_labels, pivot_sum
from epiwarehouse.operators.routing import route_by_prefix, split_by_prefix
from epiwarehouse.operators.sorting import (
    sort_ascending,
    sort_descending,
    sort_entity_latest_first,
    sort_globally,
)

__all__ = [
    "join_aggregate_back",
    "join_lookup_by_code",
    "join_lookup_by_name",
    "join_overlapping",
    "join_week_calendar",
    "label_sums",
    "materialize",
    "partition_bounds",
    "partition_by_keys",
    "pivot_discover_labels",
    "pivot_sum",
    "route_by_prefix",
    "sort_ascending",
    "sort_descending",
    "sort_entity_latest_first",
    "sort_globally",
    "split_by_prefix",
    "staged",
]
