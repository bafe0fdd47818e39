"""Secrecy index export: headers carry both the measure and a two- or four-digit year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake import presets
from indicatorlake.functions.text import code_without_year, null_reader_tokens, year_from_label
from indicatorlake.operators.reshape import unpivot_columns
from indicatorlake.plans.clean import clean_observations


def ingest_secrecy_index(scores: DataFrame, key: str = "iso3",
                         measure_count: int = presets.SECRECY_MEASURE_COUNT, raw: bool = False) -> DataFrame:
    """The measure columns after the key, one long row each, then cleaned.

    Year: the first run of 2-4 digits in the header, above 50 as is,
    otherwise plus 2000. Code: the header with its digit runs deleted.
    Label: the header itself.
    """
    start = scores.columns.index(key) + 1
    measures = scores.columns[start:start + measure_count]
    base = scores.select(F.col(key).alias("country"), *[null_reader_tokens(m).alias(m) for m in measures])
    long = unpivot_columns(base, ids=["country"], columns=measures, name_col="header", value_col="value")
    out = long.select(
        "country",
        year_from_label("header").alias("year"),
        "value",
        code_without_year("header").alias("indicator_code"),
        F.col("header").alias("indicator_label"),
        F.lit(presets.SECRECY_SOURCE).alias("source"),
        F.lit(presets.SECRECY_DATABASE).alias("database"),
        F.lit(presets.SECRECY_DATABASE).alias("collection"),
    )
    return out if raw else clean_observations(out)


# Equivalent SQL (DuckDB, raw tables as views) for the secrecy index rows.
SECRECY_INDEX_ROWS_SQL = """
WITH numbered AS (
  SELECT * EXCLUDE (jurisdiction_note) FROM secrecy_scores
), long AS (
  UNPIVOT numbered ON COLUMNS(* EXCLUDE (iso3)) INTO NAME header VALUE v
), t AS (
  SELECT iso3 AS country, header, replace(trim(v, E' \\t\\n\\r\\f\\v'), ',', '') AS t
  FROM long
  WHERE v NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                  '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT country,
       CASE WHEN CAST(regexp_extract(header, '([0-9]{2,4})', 1) AS BIGINT) > 50
            THEN CAST(regexp_extract(header, '([0-9]{2,4})', 1) AS BIGINT)
            ELSE CAST(regexp_extract(header, '([0-9]{2,4})', 1) AS BIGINT) + 2000 END AS year,
       CASE WHEN t IN ('D', 'N/A', '..', 'N/D', '-', '', 'o', 'n') THEN NULL
            WHEN t = 'Yes' THEN 1.0 WHEN t = 'No' THEN 0.0 ELSE CAST(t AS DOUBLE) END AS value,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
            ELSE t END AS value_meta,
       regexp_replace(header, '[0-9]{2,4}', '', 'g') AS indicator_code,
       header AS indicator_label,
       'TJN' AS source, 'Financial Secrecy Index (FSI)' AS database, 'Financial Secrecy Index (FSI)' AS collection
FROM t
"""
