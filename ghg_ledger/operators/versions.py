"""Inventory versions. Each contains a full annual time series, and one is marked as active."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def active_version(versions: DataFrame) -> Row | None:
    """Return the active version's row, or None; if several are active, use the highest id."""
    return versions.filter("activa").orderBy(F.desc("version_id")).first()


def get_previous_version(versions: DataFrame, version: Row | None) -> Row | None:
    """Return the row of the version preceding ``version``, or None if either is missing."""
    if version is None:
        return None
    return (
        versions.filter(F.col("version_id") < version.version_id)
        .orderBy(F.desc("version_id"))
        .first()
    )


def filter_by_version(df: DataFrame, version: Row | None) -> DataFrame:
    """Filter to ``version`` with a predicate that can be pushed down; return no rows if it is None."""
    return df.filter(
        F.lit(False) if version is None else F.col("version_id") == version.version_id
    )


def with_active_version(versions: DataFrame, version_id: int | None) -> DataFrame:
    """Return ``versions`` with only ``version_id`` active; an unknown id leaves none active."""
    return versions.withColumn("activa", F.col("version_id").eqNullSafe(version_id))


def list_versions(versions: DataFrame) -> DataFrame:
    """Return the versions for display, ordered by id and without the creation timestamp."""
    return versions.drop("creada_en").orderBy("version_id")
