"""Column expressions shared by the operators and products.

Single built-in calls (``concat``, ``lpad``, ``split``, ``get``, ``regexp_replace``, ``length``,
``try_cast``, ``try_to_date``) are used directly where needed; this package holds the
compositions that carry the warehouse's own rules.
"""

from epiwarehouse.functions.crosstab import (
    age_band,
    area_after_first_comma,
    area_part,
    parse_flagged_share,
)
from epiwarehouse.functions.weeks import iso_week_label, parse_day, week_start, year_week_label

__all__ = [
    "age_band",
    "area_after_first_comma",
    "area_part",
    "iso_week_label",
    "parse_day",
    "parse_flagged_share",
    "week_start",
    "year_week_label",
]
