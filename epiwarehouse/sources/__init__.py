"""Sources and sinks: delimited text, the landing area, the raw zone and warehouse tables."""

from epiwarehouse.sources.landing import (
    arrival_counts,
    feed_manifest,
    list_landing_area,
    newest_snapshot_per_feed,
)
from epiwarehouse.sources.raw_zone import raw_zone_load, read_raw_copy, stage_raw_copy
from epiwarehouse.sources.warehouse import (
    conform_to_schema,
    conform_to_table,
    create_external_table,
    create_managed_table,
    declare_table,
    qualified,
    reload_table,
    table_append,
    table_row_counts,
    truncate_table,
    warehouse_query,
)

__all__ = [
    "arrival_counts",
    "conform_to_schema",
    "conform_to_table",
    "create_external_table",
    "create_managed_table",
    "declare_table",
    "feed_manifest",
    "list_landing_area",
    "newest_snapshot_per_feed",
    "qualified",
    "raw_zone_load",
    "read_raw_copy",
    "reload_table",
    "stage_raw_copy",
    "table_append",
    "table_row_counts",
    "truncate_table",
    "warehouse_query",
]
