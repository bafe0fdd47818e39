"""The four development-bank sources: assessments, tax gap, indicator dump, governance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake import presets, schema
from indicatorlake.functions.text import compose_label, null_reader_tokens, to_number_lenient
from indicatorlake.operators.filters import filter_allowlist
from indicatorlake.operators.joins import attach_indicator_metadata, lookup_labels
from indicatorlake.operators.reshape import unpivot_columns
from indicatorlake.plans.clean import clean_observations, numeric_observations
from indicatorlake.sources.sheets import field, sheet_table

ASSESSMENT_KEY = ("workbook", "sheet_index")


def ingest_assessments(cells: DataFrame, prefix: str = presets.ASSESSMENT_PREFIX,
                       years: tuple[str, ...] = presets.ASSESSMENT_YEARS, raw: bool = False) -> DataFrame:
    """Assessment workbooks: year columns to long rows, labelled from the metadata sheet.

    Sheet 0 holds the facts (row 1 header), sheet 1 maps ``Indicator ID`` to
    ``Indicator Name`` within the same workbook. A repeated ID in the
    metadata repeats facts; an unknown ID gives a null label.
    """
    book = cells.where(F.col("workbook").startswith(prefix) & F.col("sheet_index").isin(0, 1))
    rows = sheet_table(book, header_row=1, keys=ASSESSMENT_KEY)
    facts = rows.where(F.col("sheet_index") == 0).select(
        "workbook",
        field("Economy ISO3").alias("country"),
        field("Indicator ID").alias("indicator_code"),
        *[null_reader_tokens(field(y)).alias(y) for y in years],
    )
    meta = rows.where(F.col("sheet_index") == 1).select(
        "workbook",
        field("Indicator ID").alias("indicator_code"),
        field("Indicator Name").alias("indicator_label"),
    )
    long = unpivot_columns(
        attach_indicator_metadata(facts, meta, ["workbook", "indicator_code"]),
        ids=["workbook", "country", "indicator_code", "indicator_label"],
        columns=list(years), name_col="year", value_col="value",
    )
    out = long.select(
        "country", "year", "value", "indicator_code", "indicator_label",
        F.lit(presets.WORLD_BANK_SOURCE).alias("source"),
        F.col("workbook").alias("database"),
        F.lit(presets.ASSESSMENT_COLLECTION).alias("collection"),
    )
    return out if raw else clean_observations(out)


TAX_GAP_MEASURES = ("value", "buoyancy", "capacity", "gap", "tax_revenue_percent")


def ingest_tax_gap(tax: DataFrame, measures: tuple[str, ...] = TAX_GAP_MEASURES) -> DataFrame:
    """Tax capacity export: five measures per line to long rows.

    A measure counts only when its stripped text is a plain decimal; other
    texts are dropped with the nulls. The label joins name, unit and the
    measure's header with `` - ``, skipping nulls.
    """
    base = tax.select(
        F.col("year"),
        F.col("iso3_code").alias("country"),
        F.col("indicator_code"),
        F.col("indicator_name"),
        F.col("indicator_unit"),
        *[to_number_lenient(m).alias(m) for m in measures],
    )
    long = unpivot_columns(
        base, ids=["year", "country", "indicator_code", "indicator_name", "indicator_unit"],
        columns=list(measures), name_col="measure", value_col="value",
    )
    return numeric_observations(
        long.select(
            "country", "year", "value", "indicator_code",
            compose_label("indicator_name", "indicator_unit", "measure").alias("indicator_label"),
            F.lit(presets.WORLD_BANK_SOURCE).alias("source"),
            F.lit(presets.TAX_GAP_DATABASE).alias("database"),
            F.lit(presets.TAX_GAP_COLLECTION).alias("collection"),
        )
    )


def year_columns(df: DataFrame, prefix: str = "y") -> list[str]:
    """Columns named ``<prefix><4 digits>``, in schema order."""
    return [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit() and len(c) == len(prefix) + 4]


def ingest_indicator_dump(dump: DataFrame, codes: tuple[str, ...] | None = presets.DEV_INDICATOR_CODES) -> DataFrame:
    """Wide indicator dump: keep allow-listed codes, one row per non-null year value.

    The code filter reaches the Parquet scan, so only the listed indicators
    are read. ``codes=None`` keeps every indicator.
    """
    if codes is not None:
        dump = filter_allowlist(dump, "indicator_code", list(codes))
    years = year_columns(dump)
    long = unpivot_columns(
        dump.select("country_code", "indicator_code", "indicator_name", *years),
        ids=["country_code", "indicator_code", "indicator_name"],
        columns=years, name_col="year_col", value_col="value",
    )
    return numeric_observations(
        long.select(
            F.col("country_code").alias("country"),
            F.substring("year_col", 2, 4).cast("bigint").alias("year"),
            "value",
            "indicator_code",
            F.col("indicator_name").alias("indicator_label"),
            F.lit(presets.WORLD_BANK_SOURCE).alias("source"),
            F.lit(presets.DEV_INDICATOR_DATABASE).alias("database"),
            F.lit(presets.DEV_INDICATOR_COLLECTION).alias("collection"),
        )
    )


def ingest_governance(scores: DataFrame, labels: dict[str, str] = presets.GOVERNANCE_LABELS,
                      raw: bool = False) -> DataFrame:
    """Governance estimates, already long: keep the estimate and label six codes."""
    out = scores.select(
            F.col("code").alias("country"),
            F.col("year"),
            null_reader_tokens("estimate").alias("value"),
            F.col("indicator").alias("indicator_code"),
            lookup_labels("indicator", labels).alias("indicator_label"),
            F.lit(presets.WORLD_BANK_SOURCE).alias("source"),
            F.lit(presets.GOVERNANCE_DATABASE).alias("database"),
            F.lit(presets.GOVERNANCE_COLLECTION).alias("collection"),
    )
    return out if raw else clean_observations(out)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ingest_publisher_bundle(cells: DataFrame, tax: DataFrame, dump: DataFrame, scores: DataFrame) -> DataFrame:
    """All four development-bank sources as one set of clean long rows."""
    return schema.as_clean(
        union_sources([
            ingest_assessments(cells),
            ingest_tax_gap(tax),
            ingest_indicator_dump(dump),
            ingest_governance(scores),
        ])
    )


# Equivalent SQL (DuckDB, raw tables as views) for the dump, tax-gap and governance rows.
INDICATOR_DUMP_ROWS_SQL = """
WITH kept AS (
  SELECT * FROM dev_indicators
  WHERE indicator_code IN ('FS.AST.DOMS.GD.ZS','FB.BNK.CAPA.ZS','FD.RES.LIQU.AS.ZS','GC.TAX.TOTL.GD.ZS',
    'IQ.CPA.PUBS.XQ','IQ.CPA.PADM.XQ','FX.OWN.TOTL.YG.ZS','FX.OWN.TOTL.OL.ZS','CM.MKT.LCAP.CD',
    'NY.GDP.MKTP.CD','DT.NFL.BOND.CD','BN.RES.INCL.CD','DT.DOD.DSTC.CD','CC.EST')
), long AS (
  UNPIVOT kept ON COLUMNS('^y[0-9]{4}$') INTO NAME year_col VALUE value
)
SELECT country_code AS country, CAST(substr(year_col, 2, 4) AS BIGINT) AS year, value,
       CAST(NULL AS VARCHAR) AS value_meta, indicator_code, indicator_name AS indicator_label,
       'World Bank' AS source, 'WDI' AS database, 'WDI' AS collection
FROM long WHERE value IS NOT NULL
"""

ALL_INDICATOR_DUMP_ROWS_SQL = """
WITH long AS (
  UNPIVOT dev_indicators ON COLUMNS('^y[0-9]{4}$') INTO NAME year_col VALUE value
)
SELECT country_code AS country, CAST(substr(year_col, 2, 4) AS BIGINT) AS year, value,
       CAST(NULL AS VARCHAR) AS value_meta, indicator_code, indicator_name AS indicator_label,
       'World Bank' AS source, 'WDI' AS database, 'WDI' AS collection
FROM long WHERE value IS NOT NULL
"""

TAX_GAP_ROWS_SQL = """
WITH long AS (
  SELECT year, iso3_code, indicator_code, indicator_name, indicator_unit, m.measure, m.txt
  FROM tax_capacity,
  LATERAL (VALUES ('value', value), ('buoyancy', buoyancy), ('capacity', capacity), ('gap', gap),
                  ('tax_revenue_percent', tax_revenue_percent)) AS m(measure, txt)
), parsed AS (
  SELECT *, trim(txt, E' \\t\\n\\r\\f\\v') AS t FROM long
)
SELECT iso3_code AS country, year, CAST(t AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS value_meta,
       indicator_code, concat_ws(' - ', indicator_name, indicator_unit, measure) AS indicator_label,
       'World Bank' AS source, 'WB_TAX CPACITY AND GAP.xlsx' AS database, 'TAXGAP' AS collection
FROM parsed
WHERE regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

GOVERNANCE_ROWS_SQL = """
WITH raw AS (
  SELECT code AS country, year, indicator AS indicator_code,
         CASE WHEN estimate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
              '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
              ELSE estimate END AS v
  FROM governance_scores
), t AS (
  SELECT *, replace(trim(v, E' \\t\\n\\r\\f\\v'), ',', '') AS t FROM raw WHERE v IS NOT NULL
)
SELECT country, year,
       CASE WHEN t IN ('D', 'N/A', '..', 'N/D', '-', '', 'o', 'n') THEN NULL
            WHEN t = 'Yes' THEN 1.0 WHEN t = 'No' THEN 0.0 ELSE CAST(t AS DOUBLE) END AS value,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
            ELSE t END AS value_meta,
       indicator_code,
       CASE indicator_code WHEN 'va' THEN 'Voice and Accountability'
            WHEN 'pv' THEN 'Political Stability and Absence of Violence/Terrorism'
            WHEN 'ge' THEN 'Government Effectiveness' WHEN 'rq' THEN 'Regulatory Quality'
            WHEN 'rl' THEN 'Rule of Law' WHEN 'cc' THEN 'Control of Corruption' END AS indicator_label,
       'World Bank' AS source, 'wgidataset.xlsx' AS database, 'WGI' AS collection
FROM t
"""

ASSESSMENT_ROWS_SQL = """
WITH book AS (
  SELECT * FROM sheet_cells WHERE starts_with(workbook, 'pfm assessments') AND sheet_index IN (0, 1)
), hdr AS (
  SELECT workbook, sheet_index, cell_text AS h, min(col_num) AS c FROM book WHERE row_num = 1 GROUP BY ALL
), body AS (
  SELECT b.workbook, b.sheet_index, b.row_num, h.h, b.cell_text
  FROM book b JOIN hdr h ON h.workbook = b.workbook AND h.sheet_index = b.sheet_index AND h.c = b.col_num
  WHERE b.row_num > 1
), facts AS (
  SELECT workbook, row_num,
         max(CASE WHEN h = 'Economy ISO3' THEN cell_text END) AS country,
         max(CASE WHEN h = 'Indicator ID' THEN cell_text END) AS indicator_code
  FROM body WHERE sheet_index = 0 GROUP BY ALL
), meta AS (
  SELECT workbook, max(CASE WHEN h = 'Indicator ID' THEN cell_text END) AS indicator_code,
         max(CASE WHEN h = 'Indicator Name' THEN cell_text END) AS indicator_label
  FROM body WHERE sheet_index = 1 GROUP BY workbook, row_num
), vals AS (
  SELECT workbook, row_num, h AS year, cell_text AS v FROM body
  WHERE sheet_index = 0 AND h IN ('2005','2006','2007','2008','2009','2010','2011','2012','2013','2014','2015',
                                  '2016','2017','2018','2019','2020','2021')
    AND cell_text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                          '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), t AS (
  SELECT f.country, CAST(v.year AS BIGINT) AS year, replace(trim(v.v, E' \\t\\n\\r\\f\\v'), ',', '') AS t,
         f.indicator_code, m.indicator_label, v.workbook
  FROM vals v JOIN facts f USING (workbook, row_num)
  LEFT JOIN meta m ON m.workbook = v.workbook AND m.indicator_code = f.indicator_code
)
SELECT country, year,
       CASE WHEN t IN ('D', 'N/A', '..', 'N/D', '-', '', 'o', 'n') THEN NULL
            WHEN t = 'Yes' THEN 1.0 WHEN t = 'No' THEN 0.0 ELSE CAST(t AS DOUBLE) END AS value,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
            ELSE t END AS value_meta,
       indicator_code, indicator_label, 'World Bank' AS source, workbook AS database, 'PEFA' AS collection
FROM t
"""

GOVERNANCE_PANEL_SQL = (
    "PIVOT (SELECT country, year, indicator_code, value FROM (" + GOVERNANCE_ROWS_SQL + ") AS g "
    "WHERE country IS NOT NULL AND year IS NOT NULL AND indicator_code IS NOT NULL AND value IS NOT NULL) "
    "ON indicator_code USING avg(value) GROUP BY country, year"
)

PUBLISHER_BUNDLE_SQL = (
    "(" + ASSESSMENT_ROWS_SQL + ") UNION ALL (" + TAX_GAP_ROWS_SQL + ") UNION ALL ("
    + INDICATOR_DUMP_ROWS_SQL + ") UNION ALL (" + GOVERNANCE_ROWS_SQL + ")"
)

ASSESSMENT_SUMMARY_SQL = (
    "WITH m AS (SELECT country, year, indicator_code, avg(value) AS m FROM (" + ASSESSMENT_ROWS_SQL + ") AS a "
    "WHERE country IS NOT NULL AND year IS NOT NULL AND indicator_code IS NOT NULL AND value IS NOT NULL "
    "GROUP BY ALL) "
    "SELECT indicator_code, count(*) AS count, avg(m) AS mean, stddev_samp(m) AS std, min(m) AS min, "
    "quantile_cont(m, 0.25) AS q25, quantile_cont(m, 0.5) AS q50, quantile_cont(m, 0.75) AS q75, max(m) AS max "
    "FROM m GROUP BY indicator_code"
)
