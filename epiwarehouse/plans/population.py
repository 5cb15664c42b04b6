"""Share of each country's people in six age bands (table ``population``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse import schemas
from epiwarehouse.functions import age_band, area_part, parse_flagged_share
from epiwarehouse.operators import join_lookup_by_code, pivot_sum
from epiwarehouse.sources.warehouse import quote_name
from epiwarehouse.tables import MissingColumnsError


def year_column(crosstab: DataFrame, year: int) -> str:
    """The name of the cross-tab column holding ``year``.

    Accepts the stored form ``y2019`` and the delivered form ``2019 `` (with its trailing
    blank), so the same code reads either.
    """
    for name in crosstab.columns:
        if name.strip() in (str(year), schemas.crosstab_year_column(year)):
            return name
    raise MissingColumnsError(f"no column for year {year} among {crosstab.columns}")


def key_and_year(crosstab: DataFrame, year: int = 2019, key: str | None = None) -> DataFrame:
    """The cross-tab's key column (its first by default) and one year's cells, unchanged.

    Header names holding a comma, a backslash or a trailing blank are quoted, not cleaned.
    """
    key = key or crosstab.columns[0]
    return crosstab.select(
        F.col(quote_name(key)).alias("key"),
        F.col(quote_name(year_column(crosstab, year))).alias("share_text"),
    )


def parsed_shares(
    crosstab: DataFrame,
    year: int = 2019,
    key: str | None = None,
    dtype: T.DecimalType = schemas.SHARE,
) -> DataFrame:
    """(age_band, area, share) per cross-tab row for one year column.

    The key column (the first, by default: ``indic_geo`` as stored, ``indic_de,geo\\time`` as
    delivered) reads ``PC_<band>,<area>`` and is split at commas; the cell's flag letters are
    removed, blanks trimmed and the rest read as ``dtype``, with missing or unreadable cells as
    NULL.
    """
    key_col = F.col(quote_name(key or crosstab.columns[0]))
    cell = F.col(quote_name(year_column(crosstab, year)))
    return crosstab.select(
        age_band(key_col).alias("age_band"),
        area_part(key_col).alias("area"),
        parse_flagged_share(cell, dtype).alias("share"),
    )


def age_shares_by_area(
    crosstab: DataFrame, year: int = 2019, dtype: T.DecimalType = schemas.SHARE
) -> DataFrame:
    """One row per area with one exact decimal column per age band, no area filtered.

    Shares of a repeated band are summed; a band without a non-NULL share is NULL.
    """
    return pivot_sum(
        parsed_shares(crosstab, year, dtype=dtype),
        ("area",),
        "age_band",
        "share",
        schemas.AGE_BAND_LABELS,
    )


def population_age_shares(
    crosstab: DataFrame,
    lookup: DataFrame,
    year: int = 2019,
    dtype: T.DecimalType = schemas.SHARE,
) -> DataFrame:
    """Age shares of every lookup country whose two-letter code is a two-character area.

    Aggregates such as ``EU28`` fail the length test and codes unknown to the lookup fail the
    join. A country whose cells are all missing still gets a row of NULLs. Name, codes and
    population come from the lookup.
    """
    shares = parsed_shares(crosstab, year, dtype=dtype).where(F.length("area") == 2)
    wide = pivot_sum(shares, ("area",), "age_band", "share", schemas.AGE_BAND_LABELS)
    joined = join_lookup_by_code(
        wide,
        lookup,
        "area",
        "country_code_2_digit",
        ("country", "country_code_2_digit", "country_code_3_digit", "population"),
    )
    return joined.select(*schemas.POPULATION_TABLE.fieldNames())
