"""Column layouts shared by every source and by the indicator table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Long rows as each source adapter emits them, before cleaning.
LONG_COLUMNS = (
    "country",
    "year",
    "value",
    "indicator_code",
    "indicator_label",
    "source",
    "database",
    "collection",
)

# Cleaned rows: typed year and value, plus the kept non-numeric token.
CLEAN_COLUMNS = (
    "country",
    "year",
    "value",
    "value_meta",
    "indicator_code",
    "indicator_label",
    "source",
    "database",
    "collection",
)

CLEAN_TYPES = {
    "country": "string",
    "year": "bigint",
    "value": "double",
    "value_meta": "string",
    "indicator_code": "string",
    "indicator_label": "string",
    "source": "string",
    "database": "string",
    "collection": "string",
}

# The indicator hierarchy, coarse to fine.
HIERARCHY = ("source", "database", "collection", "indicator_code")


def as_long(df: DataFrame) -> DataFrame:
    """Project onto the long layout with every column as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in LONG_COLUMNS])


def as_clean(df: DataFrame) -> DataFrame:
    """Project onto the clean layout with its declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_TYPES.items()])
