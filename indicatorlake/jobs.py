"""Ready-made jobs: each takes a SparkSession and the folder of raw tables.

These are the entry points a scheduler calls. Each reads the raw Parquet
tables it needs from ``tables_dir`` and returns a DataFrame; jobs that store
the indicator table write below the session's shared checkpoint folder
unless given another path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicatorlake import presets
from indicatorlake.operators import joins
from indicatorlake.plans import build, correlations, explore, publisher, secrecy, seizures, series, survey, workbook_sources
from indicatorlake.plans.clean import clean_observations as _clean
from indicatorlake.session import workspace_dir
from indicatorlake.sources import store
from indicatorlake.sources.tables import Tables


def _tables_root(spark: SparkSession) -> str:
    return f"{workspace_dir(spark)}/indicator_tables"


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator table of these inputs: built and stored once, then scanned."""
    return build.stored_indicator_table(spark, tables_dir, _tables_root(spark))


# --- sources -----------------------------------------------------------------

def ingest_survey_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey sheets with merged two-level headers as long text rows, one per data row and block column."""
    t = Tables(spark, tables_dir)
    return survey.ingest_survey_blocks(t.sheet_cells, t.sheet_merges, t.sheet_bounds, t.country_aliases)


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey long rows cleaned: blanks dropped, years typed, values split into number and token."""
    return _clean(ingest_survey_blocks(spark, tables_dir))


def survey_header_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator blocks of each survey sheet: merged label on the header row and the year of each column."""
    t = Tables(spark, tables_dir)
    return survey.header_blocks(t.sheet_cells, t.sheet_merges, t.sheet_bounds)


def survey_sheet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey manifest sheet: presence, blocks, data rows, long rows and header cells left out."""
    t = Tables(spark, tables_dir)
    return survey.survey_sheet_report(t.sheet_cells, t.sheet_merges, t.sheet_bounds)


def ingest_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessment workbooks from year columns to clean long rows, labelled from the metadata sheet."""
    return publisher.ingest_assessments(Tables(spark, tables_dir).sheet_cells)


def ingest_tax_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax capacity export, five measures per line, as long rows labelled by name, unit and measure."""
    return publisher.ingest_tax_gap(Tables(spark, tables_dir).tax_capacity)


def ingest_indicator_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-listed codes of the wide development-indicator dump as long rows, one per valued year."""
    return publisher.ingest_indicator_dump(Tables(spark, tables_dir).dev_indicators)


def unpivot_indicator_dump_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator of the wide development-indicator dump as long rows."""
    return publisher.ingest_indicator_dump(Tables(spark, tables_dir).dev_indicators, codes=None)


def ingest_governance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Governance estimates as clean long rows with the six indicator labels."""
    return publisher.ingest_governance(Tables(spark, tables_dir).governance_scores)


def ingest_publisher_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four development-bank sources together, nothing deduplicated."""
    t = Tables(spark, tables_dir)
    return publisher.ingest_publisher_bundle(t.sheet_cells, t.tax_capacity, t.dev_indicators, t.governance_scores)


def ingest_trade_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-gap sheets (countries by year) as clean long rows; unresolved countries dropped."""
    t = Tables(spark, tables_dir)
    return workbook_sources.ingest_trade_gaps(t.sheet_cells, t.sheet_bounds, t.country_aliases)


def ingest_trade_gaps_default_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-gap rows with every unresolved or blank country set to the legacy default code."""
    t = Tables(spark, tables_dir)
    return workbook_sources.ingest_trade_gaps(
        t.sheet_cells, t.sheet_bounds, t.country_aliases, default_country=presets.LEGACY_DEFAULT_COUNTRY
    )


def ingest_tax_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax-effort sheets as clean long rows, the code taken from the bracket in each header."""
    t = Tables(spark, tables_dir)
    return workbook_sources.ingest_tax_effort(t.sheet_cells, t.country_aliases)


def ingest_tax_effort_default_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax-effort rows with every unresolved or blank country set to the legacy default code."""
    t = Tables(spark, tables_dir)
    return workbook_sources.ingest_tax_effort(
        t.sheet_cells, t.country_aliases, default_country=presets.LEGACY_DEFAULT_COUNTRY
    )


def ingest_secrecy_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrecy index export as clean long rows, year and code taken from each header."""
    return secrecy.ingest_secrecy_index(Tables(spark, tables_dir).secrecy_scores)


def ingest_seizure_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seized kilograms times matching per-kilogram prices, summed per country text and year."""
    t = Tables(spark, tables_dir)
    return seizures.ingest_seizure_value(t.drug_prices, t.drug_seizures, t.country_aliases)


def ingest_seizure_value_table_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seizure valuation with the legacy unit rule: one gram price rescales every price."""
    t = Tables(spark, tables_dir)
    return seizures.ingest_seizure_value(t.drug_prices, t.drug_seizures, t.country_aliases, unit_scope="table")


# --- build -------------------------------------------------------------------

def _build_and_read(spark: SparkSession, tables_dir: str, mode: build.BuildMode,
                    table_path: str | None) -> DataFrame:
    path = table_path or build.stored_table_path(spark, tables_dir, _tables_root(spark), mode)
    build.build_indicator_table(spark, tables_dir, path, mode)
    return store.read_table_version(spark, path).select(*build.table_columns(Tables(spark, tables_dir), mode))


def build_indicator_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Build, store as a new committed version, and return the stored table.

    Without ``table_path`` the table goes to the folder the analyses read for
    these inputs, so they reuse this build.
    """
    return _build_and_read(spark, tables_dir, build.BuildMode(), table_path)


def build_indicator_table_legacy_mode(spark: SparkSession, tables_dir: str,
                                         table_path: str | None = None) -> DataFrame:
    """The build in the publishers' own mode (default country, table-wide gram rule, no country)."""
    return _build_and_read(spark, tables_dir, build.BuildMode.legacy(), table_path)


def store_and_reload_indicator_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the indicator table partitioned by source and read it back in column order."""
    table = _table(spark, tables_dir)
    path = table_path or f"{workspace_dir(spark)}/indicator_table_by_source"
    store.store_partitioned(table, path)
    return store.reload_partitioned(spark, path, table)


def source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build source: rows, columns, and ok or the error text."""
    return build.source_report(spark, tables_dir)


def country_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows whose country found a classifier row, all rows, and the share."""
    return build.country_match_rate(_table(spark, tables_dir))


def invalid_value_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value tokens strict cleaning would reject, per source, database and collection."""
    return build.invalid_value_tokens(Tables(spark, tables_dir))


# --- analyses ----------------------------------------------------------------

def catalog_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per source, database, collection and indicator code, in hierarchy order."""
    return explore.catalog_indicators(_table(spark, tables_dir))


def catalog_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per source, database and collection, in hierarchy order."""
    return explore.catalog_collections(_table(spark, tables_dir))


def describe_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles per indicator over country-year means."""
    return explore.describe(_table(spark, tables_dir))


def describe_indicators_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_indicators, but per label, so measures that share one code stay apart."""
    return explore.describe(_table(spark, tables_dir), by="indicator_label")


def approx_describe_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_indicators with sketch-based quartiles, for very large tables."""
    return explore.describe(_table(spark, tables_dir), exact=False)


def describe_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe_indicators over the assessment rows alone."""
    return explore.describe(ingest_assessments(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column of the indicator table with its position, type and non-null count."""
    return explore.profile_columns(_table(spark, tables_dir))


def pivot_governance_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Governance estimates as a wide panel: one row per country and year, one column per code."""
    return explore.pivot_by(ingest_governance(spark, tables_dir), "indicator_code")


def pivot_indicator_table_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator table as a wide panel with one column per indicator code."""
    return explore.pivot_by(_table(spark, tables_dir), "indicator_code")


def pivot_indicator_table_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator table as a wide panel with one column per indicator label."""
    return explore.pivot_by(_table(spark, tables_dir), "indicator_label")


def slice_by_source(spark: SparkSession, tables_dir: str, source: str = "World Bank") -> DataFrame:
    """Rows of the indicator table from one source."""
    return explore.slice_by_source(_table(spark, tables_dir), source)


def search_indicators(spark: SparkSession, tables_dir: str, pattern: str = "tax") -> DataFrame:
    """Rows whose indicator code matches a case-sensitive regular expression."""
    return explore.search_indicators(_table(spark, tables_dir), pattern)


def slice_by_country_group(spark: SparkSession, tables_dir: str, value: str = "Low income") -> DataFrame:
    """Rows for the countries of one income group."""
    return explore.slice_by_country_group(_table(spark, tables_dir), "income_group", value)


def region_indicator_panel(spark: SparkSession, tables_dir: str, region: str = "Africa") -> DataFrame:
    """Mean value per country, year and indicator for the countries of one region."""
    return explore.region_indicator_panel(_table(spark, tables_dir), region)


def tax_indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per country, year and code for tax-related codes of chosen countries."""
    return explore.tax_indicator_panel(_table(spark, tables_dir))


def indicator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator: rows, valued and coded-missing rows, countries, years and the year span."""
    return explore.indicator_coverage(_table(spark, tables_dir))


def country_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: rows, valued rows, indicators and sources with data, share coded missing."""
    return explore.country_coverage(_table(spark, tables_dir))


def missing_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept non-numeric tokens counted per source and token."""
    return explore.missing_code_summary(_table(spark, tables_dir))


def duplicate_observation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, year and indicator combinations held by several rows."""
    return explore.duplicate_observation_keys(_table(spark, tables_dir))


def indicator_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator codes that carry more than one label."""
    return explore.indicator_label_conflicts(_table(spark, tables_dir))


def income_group_indicator_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each indicator per income group and year."""
    return explore.income_group_indicator_means(_table(spark, tables_dir))


def latest_indicator_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest year's mean value of every indicator for every country."""
    return explore.latest_indicator_values(_table(spark, tables_dir))


def approx_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based number of countries reporting each indicator, with exact row counts."""
    return explore.approx_country_counts(_table(spark, tables_dir))


def illicit_flows_to_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-gap and drug-trade losses per country and year, in dollars and as shares of GDP."""
    return explore.illicit_flows_to_gdp(_table(spark, tables_dir))


def fill_indicator_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per country, indicator and year, with gaps of up to five years interpolated and marked."""
    return series.fill_gaps(_table(spark, tables_dir))


def find_value_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that leap away from both neighbouring years by a factor of five or more."""
    return series.value_spikes(_table(spark, tables_dir))


def country_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each country's latest values among its region and its income group."""
    return series.country_scorecard(_table(spark, tables_dir))


def tax_effort_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax revenue against what countries of similar GDP and corruption control collect that year."""
    return series.tax_effort_estimates(_table(spark, tables_dir))


def crosscheck_shared_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures for the same measure from different datasets, pair by pair."""
    return series.shared_measures(_table(spark, tables_dir))


def seizure_value_nearest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of every weighed seizure at the nearest known price of its drug."""
    t = Tables(spark, tables_dir)
    return seizures.value_at_nearest_price(t.drug_prices, t.drug_seizures, t.country_aliases)


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every pair of indicators over the countries and years that both cover."""
    return correlations.indicator_correlations(_table(spark, tables_dir))


# --- dimensions and quality ----------------------------------------------------

def resolve_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw country name of the drug tables with its code and row count."""
    from pyspark.sql import functions as F

    t = Tables(spark, tables_dir)
    names = (
        t.drug_prices.select(F.col("country_territory").alias("name"))
        .unionAll(t.drug_seizures.select(F.col("country").alias("name")))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    codes = joins.name_codes(names.select("name"), t.country_aliases)
    return names.join(codes, "name", "left").select("name", "iso3", "rows")


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded alias spellings that name more than one country code."""
    return joins.alias_conflicts(Tables(spark, tables_dir).country_aliases)


def classifier_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated iso3 keys of the classifier table."""
    return joins.classifier_key_violations(Tables(spark, tables_dir).country_groups)


def unmatched_seizures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seizures no usable price matches, per country text and year."""
    t = Tables(spark, tables_dir)
    return seizures.unmatched_seizures(t.drug_prices, t.drug_seizures)


def price_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, drug and year combinations with several usable prices."""
    return seizures.price_duplicates(Tables(spark, tables_dir).drug_prices)


def seizure_reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seizures per reference year and year of report, with the share reported by then."""
    return seizures.reporting_lag(Tables(spark, tables_dir).drug_seizures)


def seizure_losses_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seized value per region and year."""
    t = Tables(spark, tables_dir)
    valued = seizures.ingest_seizure_value(t.drug_prices, t.drug_seizures, t.country_aliases)
    return seizures.seizure_losses_by_region(valued, t.country_groups)


def snake_case_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook headers with their snake-case form, flagged when two collide."""
    from indicatorlake.plans.headers import snake_case_headers as _snake

    return _snake(Tables(spark, tables_dir).sheet_cells)


def resolve_country_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw country name with its code from staged matching, the stage and a score."""
    from indicatorlake.plans.countries import resolve_country_fuzzy as _fuzzy

    return _fuzzy(Tables(spark, tables_dir))


def seizure_value_by_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seized value per country text, drug and year, with the counts behind it."""
    t = Tables(spark, tables_dir)
    return seizures.seizure_value_by_drug(t.drug_prices, t.drug_seizures, t.country_aliases)


def pivot_source_by_code(spark: SparkSession, tables_dir: str, source: str = "World Bank") -> DataFrame:
    """Wide country-year panel of one source's indicators, as explored source by source."""
    return explore.pivot_by(explore.slice_by_source(_table(spark, tables_dir), source), "indicator_code")
