"""Column expressions for inventory years and dates."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from ghg_ledger.vocabulary import INVENTORY_YEARS

_SECONDS_PER_DAY = 86_400


def in_inventory_years(years: Collection[int] = INVENTORY_YEARS) -> Column:
    """Return whether ``anho`` is one of the inventory's reporting ``years``; false for null."""
    min_year = min(years, default=1)
    max_year = max(years, default=0)
    gap_conditions = "".join(
        f" AND anho != {year}"
        for year in range(min_year, max_year)
        if year not in years
    )
    return F.expr(
        f"anho IS NOT NULL AND anho >= {min_year} AND anho <= {max_year}{gap_conditions}"
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
