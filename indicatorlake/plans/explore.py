"""Analyses over the indicator table: catalogues, slices, panels, summaries, coverage.

All are aggregates or filters of the table as a lazy plan, so Catalyst prunes
each one to the columns it reads. Grouped counts use partial aggregation
before the shuffle; distinct counts per group are planned by Spark as a
two-level aggregate, so a hot indicator or country never gathers its raw rows
in one task. Exact quartiles are taken over per-cell means, whose number per
indicator is bounded by countries times years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicatorlake import presets, schema
from indicatorlake.operators.reshape import pivot_mean

GDP_CODE, TAX_SHARE_CODE = "NY.GDP.MKTP.CD", "GC.TAX.TOTL.GD.ZS"
TRADE_GAP_CODE, DRUG_LOSSES_CODE = "GFI.TableE.gap_usd_all", presets.SEIZURE_CODE

def _nonnull(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def catalog(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows per hierarchy key, rows with a null key left out, sorted by the keys then count."""
    return (
        table.where(_nonnull(*keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(*keys, "count")
    )


def catalog_indicators(table: DataFrame) -> DataFrame:
    """Rows per source, database, collection and indicator code."""
    return catalog(table, schema.HIERARCHY)


def catalog_collections(table: DataFrame) -> DataFrame:
    """Rows per source, database and collection."""
    return catalog(table, schema.HIERARCHY[:3])


def cell_means(table: DataFrame, keys: tuple[str, ...] = ("country", "year", "indicator_code")) -> DataFrame:
    """Mean value per key over rows with every key and the value present."""
    return table.where(_nonnull(*keys, "value")).groupBy(*keys).agg(F.avg("value").alias("m"))


def describe(table: DataFrame, exact: bool = True, accuracy: int = 10_000, by: str = "indicator_code") -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles per indicator over cell means.

    ``by`` is the column that tells indicators apart: their code, or their
    label where several measures share one code.

    ``exact`` quartiles interpolate linearly between neighbours; otherwise
    an approximate percentile sketch gives values from the data itself.
    """
    m = cell_means(table, ("country", "year", by))
    if exact:
        qs = F.percentile("m", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    else:
        qs = F.percentile_approx("m", [0.25, 0.5, 0.75], accuracy)
    return (
        m.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("m").alias("mean"),
            F.stddev_samp("m").alias("std"),
            F.min("m").alias("min"),
            qs.alias("__q"),
            F.max("m").alias("max"),
        )
        .select(
            by, "count", "mean",
            F.when(F.col("count") > 1, F.col("std")).alias("std"),
            "min",
            F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"),
            "max",
        )
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Each column's position, type and non-null count, with the row count, from one scan."""
    fields = table.schema.fields
    counts = table.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(f.name).alias(f"__c{i}") for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])).alias("p")
    return counts.select(stack, F.col("__rows").alias("rows")).select(
        "p.column_name", F.col("p.position").cast("int").alias("position"), "p.data_type",
        F.col("p.non_null").cast("bigint").alias("non_null"), "rows",
    )


def slice_by_source(table: DataFrame, source: str = "World Bank") -> DataFrame:
    return table.where(F.col("source") == source)


def search_indicators(table: DataFrame, pattern: str = "tax") -> DataFrame:
    """Rows whose indicator code contains a match of a case-sensitive regular expression."""
    return table.where(F.col("indicator_code").rlike(pattern))


def slice_by_country_group(table: DataFrame, column: str = "income_group", value: str = "Low income") -> DataFrame:
    return table.where(F.col(column) == value)


def pivot_by(table: DataFrame, column: str = "indicator_code") -> DataFrame:
    """Wide panel: one row per country and year, one column per code (or label), cells averaged."""
    return pivot_mean(table, ["country", "year"], column)


def region_indicator_panel(table: DataFrame, region: str = "Africa") -> DataFrame:
    """Mean value per country, year and indicator for the countries of one region."""
    return (
        table.where((F.col("region_name") == region) & _nonnull("country", "year", "indicator_code", "value"))
        .groupBy("country", "year", "indicator_code")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("rows"))
    )


def tax_indicator_panel(table: DataFrame, countries: tuple[str, ...] = ("USA", "GBR", "DEU"),
                        needle: str = "tax") -> DataFrame:
    """Mean value per country, year and code for tax-related codes of chosen countries."""
    return (
        table.where(
            F.col("indicator_code").contains(needle) & F.col("country").isin(*countries)
            & _nonnull("year", "value")
        )
        .groupBy("country", "year", "indicator_code")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("rows"))
    )


def indicator_coverage(table: DataFrame) -> DataFrame:
    valued = F.col("value").isNotNull()
    return (
        table.where(F.col("indicator_code").isNotNull())
        .groupBy("indicator_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("valued"),
            F.count_if(~valued).alias("coded_missing"),
            F.count_distinct(F.when(valued, F.col("country"))).alias("countries"),
            F.count_distinct(F.when(valued, F.col("year"))).alias("years"),
            F.min(F.when(valued, F.col("year"))).alias("first_year"),
            F.max(F.when(valued, F.col("year"))).alias("last_year"),
        )
    )


def country_coverage(table: DataFrame) -> DataFrame:
    valued = F.col("value").isNotNull()
    return (
        table.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("valued"),
            F.count_distinct(F.when(valued, F.col("indicator_code"))).alias("indicators"),
            F.count_distinct(F.when(valued, F.col("source"))).alias("sources"),
        )
        .withColumn("missing_share", (F.col("rows") - F.col("valued")) / F.col("rows"))
    )


def missing_code_summary(table: DataFrame) -> DataFrame:
    return (
        table.where(F.col("value_meta").isNotNull())
        .groupBy("source", "value_meta")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("numeric"))
    )


def duplicate_observation_keys(table: DataFrame) -> DataFrame:
    return (
        table.where(_nonnull("country", "year", "indicator_code"))
        .groupBy("country", "year", "indicator_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("value").alias("distinct_values"),
            F.count_distinct("source").alias("sources"),
            F.count_distinct("collection").alias("collections"),
        )
        .where(F.col("rows") > 1)
    )


def indicator_label_conflicts(table: DataFrame) -> DataFrame:
    return (
        table.where(F.col("indicator_code").isNotNull())
        .groupBy("indicator_code")
        .agg(
            F.count_distinct("indicator_label").alias("labels"),
            F.count_distinct("source").alias("sources"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("labels") > 1)
    )


def income_group_indicator_means(table: DataFrame) -> DataFrame:
    return (
        table.where(_nonnull("income_group", "year", "indicator_code", "value"))
        .groupBy("income_group", "year", "indicator_code")
        .agg(
            F.avg("value").alias("mean_value"),
            F.count_distinct("country").alias("countries"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def latest_indicator_values(table: DataFrame) -> DataFrame:
    """Latest year's mean value per country and indicator.

    One aggregate per (country, indicator, year), then a second per
    (country, indicator) that keeps the greatest year with ``max_by``; no
    window sorts whole groups.
    """
    per_year = (
        table.where(_nonnull("country", "year", "indicator_code", "value"))
        .groupBy("country", "indicator_code", "year")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("rows"))
    )
    return per_year.groupBy("country", "indicator_code").agg(
        F.max("year").alias("latest_year"),
        F.max_by(F.struct("value", "rows"), "year").alias("__v"),
    ).select("country", "indicator_code", "latest_year", F.col("__v.value").alias("value"),
             F.col("__v.rows").alias("rows"))


def approx_country_counts(table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct countries per indicator (never above the row count), exact rows."""
    return (
        table.where(_nonnull("indicator_code", "country", "value"))
        .groupBy("indicator_code")
        .agg(F.approx_count_distinct("country", rsd).alias("__c"), F.count(F.lit(1)).alias("rows"))
        .select("indicator_code", F.least("__c", "rows").cast("bigint").alias("countries"), "rows")
    )


def illicit_flows_to_gdp(table: DataFrame) -> DataFrame:
    """Trade-gap and drug-trade losses of each country and year in dollars and as shares of its GDP.

    Countries and years with neither flow are left out; those without GDP
    stay, with null shares. Trade gaps are published in millions. Drug losses
    are summed, since each spelling of a country has its own row.
    """

    def of(code: str) -> Column:
        return F.when(F.col("indicator_code") == code, F.col("value"))

    flows = (
        table.where(
            F.col("indicator_code").isin(GDP_CODE, TAX_SHARE_CODE, TRADE_GAP_CODE, DRUG_LOSSES_CODE)
            & _nonnull("country", "year", "value")
        )
        .groupBy("country", "year")
        .agg(
            F.max("region_name").alias("region_name"),  # one per country
            F.avg(of(GDP_CODE)).alias("gdp_usd"),
            F.avg(of(TAX_SHARE_CODE)).alias("tax_pct_gdp"),
            (F.avg(of(TRADE_GAP_CODE)) * 1e6).alias("trade_gap_usd"),
            F.sum(of(DRUG_LOSSES_CODE)).alias("drug_losses_usd"),
        )
        .where("trade_gap_usd IS NOT NULL OR drug_losses_usd IS NOT NULL")
    )
    gdp = F.when(F.col("gdp_usd") != 0, F.col("gdp_usd"))
    return flows.select(
        "country", "region_name", "year", "gdp_usd", "tax_pct_gdp", "trade_gap_usd", "drug_losses_usd",
        (100 * F.col("trade_gap_usd") / gdp).alias("trade_gap_pct_gdp"),
        (100 * F.col("drug_losses_usd") / gdp).alias("drug_losses_pct_gdp"),
    )


# Equivalent SQL (DuckDB) of the analyses, over the stored table registered as view ``indicator_table``.
ANALYSIS_SQL = {
    "catalog_indicators": """
        SELECT source, database, collection, indicator_code, count(*) AS count FROM indicator_table
        WHERE source IS NOT NULL AND database IS NOT NULL AND collection IS NOT NULL AND indicator_code IS NOT NULL
        GROUP BY ALL""",
    "catalog_collections": """
        SELECT source, database, collection, count(*) AS count FROM indicator_table
        WHERE source IS NOT NULL AND database IS NOT NULL AND collection IS NOT NULL GROUP BY ALL""",
    "describe_indicators": """
        WITH m AS (SELECT country, year, indicator_code, avg(value) AS m FROM indicator_table
                   WHERE country IS NOT NULL AND year IS NOT NULL AND indicator_code IS NOT NULL
                     AND value IS NOT NULL GROUP BY ALL)
        SELECT indicator_code, count(*) AS count, avg(m) AS mean, stddev_samp(m) AS std, min(m) AS min,
               quantile_cont(m, 0.25) AS q25, quantile_cont(m, 0.5) AS q50, quantile_cont(m, 0.75) AS q75,
               max(m) AS max
        FROM m GROUP BY indicator_code""",
    "region_indicator_panel": """
        SELECT country, year, indicator_code, avg(value) AS value, count(*) AS rows FROM indicator_table
        WHERE region_name = 'Africa' AND country IS NOT NULL AND year IS NOT NULL AND indicator_code IS NOT NULL
          AND value IS NOT NULL GROUP BY ALL""",
    "tax_indicator_panel": """
        SELECT country, year, indicator_code, avg(value) AS value, count(*) AS rows FROM indicator_table
        WHERE contains(indicator_code, 'tax') AND country IN ('USA', 'GBR', 'DEU') AND year IS NOT NULL
          AND value IS NOT NULL GROUP BY ALL""",
    "indicator_coverage": """
        SELECT indicator_code, count(*) AS rows, count(value) AS valued, count(*) - count(value) AS coded_missing,
               count(DISTINCT CASE WHEN value IS NOT NULL THEN country END) AS countries,
               count(DISTINCT CASE WHEN value IS NOT NULL THEN year END) AS years,
               min(CASE WHEN value IS NOT NULL THEN year END) AS first_year,
               max(CASE WHEN value IS NOT NULL THEN year END) AS last_year
        FROM indicator_table WHERE indicator_code IS NOT NULL GROUP BY indicator_code""",
    "country_coverage": """
        SELECT country, count(*) AS rows, count(value) AS valued,
               count(DISTINCT CASE WHEN value IS NOT NULL THEN indicator_code END) AS indicators,
               count(DISTINCT CASE WHEN value IS NOT NULL THEN source END) AS sources,
               (count(*) - count(value)) / count(*) AS missing_share
        FROM indicator_table WHERE country IS NOT NULL GROUP BY country""",
    "missing_code_summary": """
        SELECT source, value_meta, count(*) AS rows, count(value) AS numeric FROM indicator_table
        WHERE value_meta IS NOT NULL GROUP BY ALL""",
    "duplicate_observation_keys": """
        SELECT country, year, indicator_code, count(*) AS rows, count(DISTINCT value) AS distinct_values,
               count(DISTINCT source) AS sources, count(DISTINCT collection) AS collections
        FROM indicator_table WHERE country IS NOT NULL AND year IS NOT NULL AND indicator_code IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1""",
    "indicator_label_conflicts": """
        SELECT indicator_code, count(DISTINCT indicator_label) AS labels, count(DISTINCT source) AS sources,
               count(*) AS rows
        FROM indicator_table WHERE indicator_code IS NOT NULL GROUP BY ALL
        HAVING count(DISTINCT indicator_label) > 1""",
    "income_group_indicator_means": """
        SELECT income_group, year, indicator_code, avg(value) AS mean_value, count(DISTINCT country) AS countries,
               count(*) AS rows
        FROM indicator_table WHERE income_group IS NOT NULL AND year IS NOT NULL AND indicator_code IS NOT NULL
          AND value IS NOT NULL GROUP BY ALL""",
    "latest_indicator_values": """
        WITH k AS (SELECT * FROM indicator_table WHERE country IS NOT NULL AND year IS NOT NULL
                     AND indicator_code IS NOT NULL AND value IS NOT NULL),
             l AS (SELECT country, indicator_code, max(year) AS latest_year FROM k GROUP BY ALL)
        SELECT l.country, l.indicator_code, l.latest_year, avg(k.value) AS value, count(*) AS rows
        FROM l JOIN k ON k.country = l.country AND k.indicator_code = l.indicator_code AND k.year = l.latest_year
        GROUP BY ALL""",
    "illicit_flows_to_gdp": """
        WITH f AS (SELECT country, max(region_name) AS region_name, year,
                          avg(value) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp,
                          avg(value) FILTER (indicator_code = 'GC.TAX.TOTL.GD.ZS') AS tax,
                          avg(value) FILTER (indicator_code = 'GFI.TableE.gap_usd_all') * 1000000 AS gap,
                          sum(value) FILTER (indicator_code = 'UNODC.DPS.losses') AS losses
                   FROM indicator_table WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country, year)
        SELECT *, 100 * gap / nullif(gdp, 0), 100 * losses / nullif(gdp, 0) FROM f
        WHERE gap IS NOT NULL OR losses IS NOT NULL""",
    "country_match_rate": """
        SELECT count(iso3) AS matched, count(*) AS total,
               CASE WHEN count(*) > 0 THEN round(100.0 * count(iso3) / count(*), 1) END AS pct
        FROM indicator_table""",
}
