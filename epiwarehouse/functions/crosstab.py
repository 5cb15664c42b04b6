"""Parsing the statistical cross-tab of age shares.

Its key reads like ``PC_Y0_14,AD`` (age band, then area) and its cells like ``"12.3 "``,
``"12.3 p"`` (number, blank, flag letter) or ``": "`` for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse.schemas import SHARE

ColumnOrName = Column | str

# Prefix of the age band in the composite key, and the letters that flag a cell.
KEY_PREFIX = "PC_"
FLAG_LETTERS = "[a-z]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(key: ColumnOrName) -> Column:
    """First comma-separated part of the key with every ``PC_`` removed."""
    return F.regexp_replace(F.get(F.split(_col(key), ","), 0), KEY_PREFIX, "")


def area_part(key: ColumnOrName) -> Column:
    """Second comma-separated part of the key; NULL when the key has no comma."""
    return F.get(F.split(_col(key), ","), 1)


def area_after_first_comma(key: ColumnOrName) -> Column:
    """Everything after the key's first comma; NULL when the key has no comma."""
    return F.get(F.split(_col(key), ",", 2), 1)


def parse_flagged_share(cell: ColumnOrName, dtype: T.DecimalType = SHARE) -> Column:
    """A flagged cell as an exact decimal.

    Flag letters are removed and blanks trimmed, so ``"12.5 "`` and ``"12.5 p"`` both give
    12.50. The missing marker ``:``, empty or unreadable text and values too large for
    ``dtype`` (100 or more for the default decimal(4,2)) give NULL rather than an error.
    """
    cleaned = F.trim(F.regexp_replace(_col(cell), FLAG_LETTERS, ""))
    return cleaned.try_cast(dtype)
