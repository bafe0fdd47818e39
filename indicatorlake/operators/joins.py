"""Lookups and dimension joins.

Dimensions (classifiers, aliases, manifests) are broadcast only after their
size is checked against a bound; a larger table falls back to a
shuffle join that adaptive execution may still turn into a broadcast once it
has measured the real size. Lookups derived from the facts (distinct country
names) are left to adaptive execution for the same reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicatorlake import presets
from indicatorlake.functions.country import fold_country_name

# Largest table, by the plan's size estimate, that is shipped whole to every task. Stored columns unpack to several times that.
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast hint only where the planner's size estimate is at most ``max_bytes``.

    The estimate starts from the stored files' sizes and needs no job.
    ``bound`` is an optional table at least as large as ``df`` (its source
    before a filter or grouping), for plans whose own estimate is too rough.
    """
    plan = (df if bound is None else bound)._jdf.queryExecution().optimizedPlan()
    return F.broadcast(df) if int(str(plan.stats().sizeInBytes())) <= max_bytes else df


def lookup_labels(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Code -> label from a small constant mapping; an unknown code gives null."""
    code = F.col(code) if isinstance(code, str) else code
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), code)


def alias_index(aliases: DataFrame) -> DataFrame:
    """Folded alias -> iso3, null where one folded alias names several codes."""
    folded = aliases.select(fold_country_name(F.col("alias")).alias("folded"), F.col("iso3"))
    return folded.groupBy("folded").agg(
        F.when(F.count_distinct("iso3") == 1, F.min("iso3")).alias("iso3")
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Folded aliases that name more than one distinct code."""
    folded = aliases.select(fold_country_name(F.col("alias")).alias("alias_folded"), F.col("iso3"))
    return (
        folded.groupBy("alias_folded")
        .agg(F.sort_array(F.collect_set("iso3")).alias("codes"), F.count(F.lit(1)).alias("entries"))
        .where(F.size("codes") > 1)
    )


def name_codes(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve a one-column table of distinct raw names to ``(name, iso3)``."""
    index = broadcast_if_small(alias_index(aliases), bound=aliases)
    return (
        names.select(F.col("name"), fold_country_name(F.col("name")).alias("folded"))
        .join(index, "folded", "left")
        .select("name", "iso3")
    )


def resolve_country(df: DataFrame, name_col: str, aliases: DataFrame, out_col: str = "country",
                    names: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` = ISO3 code of the raw name in ``name_col`` (null if unknown or ambiguous).

    Only the distinct names are folded and matched; the result joins back on
    the exact raw text, so the expensive part scales with the number of
    spellings, not with the number of facts. ``names`` is an optional cheap
    one-column source of every raw name (a superset is fine); without it
    the names are taken from ``df`` itself, which evaluates ``df`` twice.
    """
    source = df.select(F.col(name_col).alias("name")) if names is None else names.toDF("name")
    names = source.where(F.col("name").isNotNull()).distinct()
    codes = name_codes(names, aliases).select(F.col("name").alias(name_col), F.col("iso3").alias("__iso3"))
    out = df.drop(out_col) if out_col != name_col and out_col in df.columns else df
    return out.join(codes, on=name_col, how="left").withColumnRenamed("__iso3", out_col)


def resolve_country_fallback(code: Column | str, name: Column | str,
                             fallbacks: Mapping[str, str] = presets.SURVEY_FALLBACK_CODES) -> Column:
    """Keep a resolved code; otherwise look the exact raw name up in a small table."""
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(code, lookup_labels(name, fallbacks))


def attach_indicator_metadata(facts: DataFrame, meta: DataFrame, keys: list[str]) -> DataFrame:
    """Left equi-join of facts to an indicator metadata table; a repeated key repeats facts.

    The metadata side holds one row per indicator (per workbook), so it is
    broadcast after a size check.
    """
    return facts.join(broadcast_if_small(meta), keys, "left")


def classifier_key_violations(groups: DataFrame) -> DataFrame:
    """iso3 values of the classifier table that are null or held by several rows."""
    return groups.groupBy("iso3").agg(F.count(F.lit(1)).alias("rows")).where(
        F.col("iso3").isNull() | (F.col("rows") > 1)
    )


def check_classifiers(groups: DataFrame) -> None:
    """Fail on a null or repeated iso3 before the classifier table is joined."""
    bad = classifier_key_violations(groups).collect()
    if bad:
        listed = "; ".join(f"{r['iso3']!r} x{r['rows']}" for r in bad)
        raise ValueError(f"country classifiers: {len(bad)} null or repeated iso3 key(s): {listed}")


def attach_classifiers(facts: DataFrame, groups: DataFrame, keep_country: bool = True,
                       checked: bool = False) -> DataFrame:
    """Left-join every fact to its classifier row on ``country = iso3``.

    The classifier key is validated first (null or repeated keys fail), so
    the join never multiplies facts. Unmatched facts keep their country and
    get null classifiers; ``keep_country=False`` drops the fact's own code.
    """
    if not checked:
        check_classifiers(groups)
    dim = broadcast_if_small(groups)
    joined = facts.join(dim, facts["country"] == dim["iso3"], "left")
    cols = [facts[c] for c in facts.columns if keep_country or c != "country"]
    return joined.select(*cols, *[dim[c] for c in groups.columns])


# Equivalent SQL (DuckDB, raw tables as views) for the classifier key check.
CLASSIFIER_KEY_VIOLATIONS_SQL = """
SELECT iso3, count(*) AS rows FROM country_groups GROUP BY iso3 HAVING iso3 IS NULL OR count(*) > 1
"""
