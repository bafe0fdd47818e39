"""Keep the indicator table current source by source, as publishers deliver new data.

The table's manifest notes what each source was built from. A refresh
compares that with the raw files as they are now, rebuilds only sources whose
files changed, and publishes them together. If it fails or stops, readers keep
the previous table, whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicatorlake import __version__
from indicatorlake.plans import build
from indicatorlake.sources import store
from indicatorlake.sources.tables import Tables, table_path

#: Raw tables behind each source; all also read the classifiers.
SOURCE_INPUTS = {
    "survey": ("sheet_cells", "sheet_merges", "sheet_bounds", "country_aliases"),
    "publisher_bundle": ("sheet_cells", "tax_capacity", "dev_indicators", "governance_scores"),
    "trade_gaps": ("sheet_cells", "sheet_bounds", "country_aliases"),
    "tax_effort": ("sheet_cells", "country_aliases"),
    "secrecy_index": ("secrecy_scores",),
    "seizure_value": ("drug_prices", "drug_seizures", "country_aliases"),
}


def refresh_indicator_table(
    spark: SparkSession, tables_dir: str, stored_path: str, mode: build.BuildMode = build.BuildMode()
) -> list[str]:
    """Bring the table at ``stored_path`` up to date; returns the sources that were rebuilt.

    The first call builds all of them, and a call without new data none.
    Every fault of the stale sources is reported together, as in a build.
    """
    stored_path = stored_path.rstrip("/")
    known = store.manifest(spark, stored_path)["states"] if store.committed_versions(spark, stored_path) else {}
    stale = {}
    for name, inputs in SOURCE_INPUTS.items():
        state = store.fingerprint(spark, [table_path(tables_dir, i) for i in (*inputs, "country_groups")])
        state += f"-{__version__}-{mode.default_country}-{mode.unit_scope}-{mode.keep_country}"
        if known.get(name) != state:
            stale[name] = state
    if stale:
        version, _ = build.stage_sources(Tables(spark, tables_dir), stored_path, mode, tuple(stale))
        parts = [f"source={stamp}" for name in stale for stamp in build.SOURCE_STAMPS[name]]
        store.publish(spark, stored_path, version, replaces=parts, states=stale)
    return list(stale)


def read_refreshed_table(spark: SparkSession, stored_path: str) -> DataFrame:
    """The table as last published."""
    return store.read_table_version(spark, stored_path.rstrip("/"))
