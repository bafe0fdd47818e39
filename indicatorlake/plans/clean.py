"""Cleaning long rows: drop blanks, type the year, split values into number and token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from indicatorlake import schema
from indicatorlake.functions.text import (
    capture_value_meta,
    is_known_value,
    is_year,
    normalize_value_text,
    strip_text,
    to_number_strict,
    to_year,
)


def _context():
    return F.concat_ws(" / ", F.col("source"), F.col("database"), F.col("collection"))


def clean_observations(long: DataFrame) -> DataFrame:
    """Clean long rows whose ``value`` is text.

    Rows with a null value are dropped. The value text is stripped and its
    commas deleted; missing-data codes give a null value, ``Yes``/``No`` give
    1/0, decimals their number. ``value_meta`` keeps the text whenever it is
    not a number. An unknown token or a year that is not whole fails the job,
    naming the token and the source. Repeated rows stay.
    """
    year_type = long.schema["year"].dataType
    year = F.col("year") if isinstance(year_type, IntegralType) else to_year("year", _context())
    return _cleaned(long, year, to_number_strict("__t", _context()), capture_value_meta("__t"))


def clean_or_mark(long: DataFrame) -> DataFrame:
    """Clean as :func:`clean_observations` does, but mark what it would reject instead of failing.

    Marked rows have null ``year`` and ``value``; ``rejected`` holds their
    unknown value text and their unusable year text, and is null for all other rows.
    """
    year = strip_text(F.col("year").cast("string"))
    value_fault, year_fault = F.when(~is_known_value("__t"), F.col("__t")), F.when(~is_year(year), year)
    fault = F.coalesce(value_fault, year_fault).isNotNull()
    rejected = F.when(fault, F.struct(value_fault.alias("value"), year_fault.alias("year")))
    return _cleaned(
        long, F.when(~fault, to_year("year")), F.when(~fault, to_number_strict("__t")), capture_value_meta("__t"), rejected.alias("rejected")
    )


def _cleaned(long: DataFrame, year: Column, value: Column, meta: Column, *more: Column) -> DataFrame:
    return (
        long.where(F.col("value").isNotNull())
        .withColumn("__t", normalize_value_text("value"))
        .select(
            F.col("country").cast("string").alias("country"),
            year.cast("bigint").alias("year"),
            value.alias("value"),
            meta.alias("value_meta"),
            *[F.col(c).cast("string").alias(c) for c in schema.LONG_COLUMNS[3:]],
            *more,
        )
    )


def rejected_texts(marked: DataFrame) -> DataFrame:
    """The texts in ``rejected``, by field, source, database and collection: ``field, source, database, collection, token, rows``."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"rejected.{f}").alias("token")) for f in ("value", "year")])
    keys = ["field", "source", "database", "collection", "token"]
    found = marked.where("rejected is not null").select("source", "database", "collection", F.inline(fields))
    return found.where("token is not null").groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def numeric_observations(long: DataFrame) -> DataFrame:
    """Long rows whose value is already a number: drop nulls, no token kept."""
    return schema.as_clean(
        long.where(F.col("value").isNotNull()).withColumn("value_meta", F.lit(None).cast("string"))
    )
