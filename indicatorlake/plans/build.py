"""The full build: every source reshaped, unioned, cleaned, classified and stored.

Sheet rows are assembled from their cells once and shared by all workbook
sources. The rows of all sources are then written in one pass to a staged
version that no reader sees. Texts that cleaning rejects go along, in
partitions of their own; if there are any, the build fails with the full
list, else the version is published. Faults that show earlier (a missing
sheet, an absent table, a bad classifier key) are gathered first. The sources that
are left are still searched for rejected texts, so one run names everything
that must be mended. Row counts and the match rate are observed during the write.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from indicatorlake import __version__, presets, schema
from indicatorlake.operators.joins import attach_classifiers, check_classifiers
from indicatorlake.plans import publisher, secrecy, seizures, survey, workbook_sources
from indicatorlake.plans.clean import clean_observations, clean_or_mark, rejected_texts
from indicatorlake.plans.publisher import union_sources
from indicatorlake.sources import store
from indicatorlake.sources.sheets import missing_sheets, sheet_rows
from indicatorlake.sources.tables import Tables

log = logging.getLogger(__name__)

# Names of the build's sources, in build order.
SOURCE_NAMES = ("survey", "publisher_bundle", "trade_gaps", "tax_effort", "secrecy_index", "seizure_value")

# How the names of the workbooks start that a source reads; the others read none.
SOURCE_WORKBOOKS = {
    "survey": presets.SURVEY_PREFIX,
    "publisher_bundle": presets.ASSESSMENT_PREFIX,
    "trade_gaps": presets.TRADE_GAP_PREFIX,
    "tax_effort": presets.TAX_EFFORT_PREFIX,
}

# Value of the ``source`` column each build source stamps.
SOURCE_STAMPS = {
    "survey": (presets.SURVEY_SOURCE,),
    "publisher_bundle": (presets.WORLD_BANK_SOURCE,),
    "trade_gaps": (presets.TRADE_GAP_SOURCE,),
    "tax_effort": (presets.TAX_EFFORT_SOURCE,),
    "secrecy_index": (presets.SECRECY_SOURCE,),
    "seizure_value": (presets.SEIZURE_SOURCE,),
}


@dataclass(frozen=True)
class BuildMode:
    """Choices where the publishers' own build and the intended result differ.

    The defaults give the intended result. ``BuildMode.legacy()``
    reproduces the original behaviour: every unresolved trade-gap or
    tax-effort country becomes one default code, a single gram-priced row
    rescales every drug price, and the fact's own country code is dropped
    after the classifier join.
    """

    default_country: str | None = None
    unit_scope: str = "row"
    keep_country: bool = True

    @staticmethod
    def legacy() -> "BuildMode":
        return BuildMode(default_country=presets.LEGACY_DEFAULT_COUNTRY, unit_scope="table", keep_country=False)


def source_plans(t: Tables, mode: BuildMode = BuildMode(), check: bool = True,
                 clean: Callable[[DataFrame], DataFrame] = clean_observations) -> dict[str, Callable[[], DataFrame]]:
    """Constructors of each source's rows, by source name; ``clean`` turns text values into typed ones."""
    return {
        "survey": lambda: clean(survey.ingest_survey_blocks(
            t.sheet_cells, t.sheet_merges, t.sheet_bounds, t.country_aliases, check=check, blank_rows=False
        )),
        "publisher_bundle": lambda: union_sources([
            clean(publisher.ingest_assessments(t.sheet_cells, raw=True)),
            clean(publisher.ingest_governance(t.governance_scores, raw=True)),
            publisher.ingest_tax_gap(t.tax_capacity),
            publisher.ingest_indicator_dump(t.dev_indicators),
        ]),
        "trade_gaps": lambda: clean(workbook_sources.ingest_trade_gaps(
            t.sheet_cells, t.sheet_bounds, t.country_aliases, default_country=mode.default_country, check=check, raw=True
        )),
        "tax_effort": lambda: clean(workbook_sources.ingest_tax_effort(
            t.sheet_cells, t.country_aliases, default_country=mode.default_country, raw=True
        )),
        "secrecy_index": lambda: clean(secrecy.ingest_secrecy_index(t.secrecy_scores, raw=True)),
        "seizure_value": lambda: seizures.ingest_seizure_value(
            t.drug_prices, t.drug_seizures, t.country_aliases, unit_scope=mode.unit_scope
        ),
    }


def invalid_value_tokens(t: Tables, mode: BuildMode = BuildMode()) -> DataFrame:
    """Every value token strict cleaning would reject, per source, database and collection."""
    marked = [make() for name, make in source_plans(t, mode, check=False, clean=clean_or_mark).items() if name != "seizure_value"]
    found = rejected_texts(union_sources(marked))
    return found.where("field = 'value'").select("source", "database", "collection", "token", "rows")


@dataclass
class SourceFailures(ValueError):
    failures: dict[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        listed = "; ".join(f"{k}: {v}" for k, v in self.failures.items())
        return f"{len(self.failures)} source(s) failed, no table written: {listed}"


def _first_line(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}".splitlines()[0]


def missing_manifest_sheets(t: Tables) -> dict[str, str]:
    """Survey and trade-gap manifest sheets absent from the workbooks, by source, in one job."""
    manifest = t.sheet_bounds.where(
        F.col("workbook").startswith(presets.SURVEY_PREFIX) | F.col("workbook").startswith(presets.TRADE_GAP_PREFIX)
    )
    absent = missing_sheets(t.sheet_cells, manifest).collect()
    failures: dict[str, list[str]] = {}
    for r in absent:
        source = "survey" if r["workbook"].startswith(presets.SURVEY_PREFIX) else "trade_gaps"
        failures.setdefault(source, []).append(f"{r['workbook']!r} / {r['sheet']!r}")
    return {k: "manifest sheet(s) missing from the workbooks: " + "; ".join(v) for k, v in failures.items()}


def plan_sources(t: Tables, mode: BuildMode, clean: Callable[[DataFrame], DataFrame],
                 names: tuple[str, ...] = SOURCE_NAMES) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Plan the named sources: their rows, and what is wrong with those that cannot be planned.

    The manifest sheets of both manifest-driven sources are checked by one job.
    """
    built, failures = {}, {}
    if {"survey", "trade_gaps"} & set(names):
        try:
            failures.update(missing_manifest_sheets(t))
        except Exception as exc:  # an unreadable manifest fails both sources
            failures.update(dict.fromkeys(("survey", "trade_gaps"), _first_line(exc)))
    failures = {name: failures[name] for name in names if name in failures}
    plans = source_plans(t, mode, check=False, clean=clean)
    for name in names:
        if name not in failures:
            try:
                built[name] = plans[name]()
            except Exception as exc:  # every failure is reported together
                failures[name] = _first_line(exc)
    return built, failures


def construct_sources(t: Tables, mode: BuildMode = BuildMode()) -> dict[str, DataFrame]:
    """Each source's clean rows, or one error that names every source that cannot be planned."""
    built, failures = plan_sources(t, mode, clean_observations)
    if failures:
        raise SourceFailures(failures)
    return {name: schema.as_clean(rows) for name, rows in built.items()}


def indicator_rows(t: Tables, mode: BuildMode = BuildMode()) -> DataFrame:
    """All sources' clean rows unioned; nothing deduplicated."""
    return union_sources(list(construct_sources(t, mode).values()))


def indicator_table(t: Tables, mode: BuildMode = BuildMode()) -> DataFrame:
    """The classified indicator table as a lazy plan (nothing written)."""
    return attach_classifiers(indicator_rows(t, mode), t.country_groups, keep_country=mode.keep_country)


#: Staged partitions whose rows hold rejected texts start so.
REJECTED = "rejected from "


def _with_marks(rows: DataFrame) -> DataFrame:
    """Clean columns in order, then ``rejected``, null for sources whose values are numbers already."""
    marks = F.col("rejected") if "rejected" in rows.columns else F.lit(None).cast("struct<value: string, year: string>").alias("rejected")
    return rows.select(*[F.col(c).cast(t).alias(c) for c, t in schema.CLEAN_TYPES.items()], marks)


def rejections(found: DataFrame, table_path: str) -> dict[str, str]:
    """Store the rejected texts beside the table; returns a message for each source that has any."""
    found = found.persist()
    try:
        summary = found.groupBy("source", "field").agg(F.count(F.lit(1)).alias("texts"), F.min("token").alias("one"))
        failing: dict[str, list[str]] = {}
        for r in summary.orderBy("source", "field").collect():
            failing.setdefault(r["source"], []).append(f"{r['texts']} {r['field']} text(s) such as {r['one']!r}")
        if not failing:
            return {}
        path = store.write_table(found, f"{table_path}-rejected")
        return {source: f"unknown {', '.join(texts)}, all listed in {path}" for source, texts in failing.items()}
    finally:
        found.unpersist()


def _search_rest(built: dict[str, DataFrame], table_path: str) -> dict[str, str]:
    """Rejected texts and read errors of sources that could be planned, while others could not."""
    failures, found = {}, []
    for name, rows in built.items():
        try:
            texts = rejected_texts(_with_marks(rows))
            found += [tuple(r) for r in texts.collect()]  # distinct faulty texts only
        except Exception as exc:
            failures[name] = _first_line(exc)
    if found:
        spark = next(iter(built.values())).sparkSession
        columns = "field string, source string, database string, collection string, token string, rows bigint"
        failures |= rejections(spark.createDataFrame(found, columns), table_path)
    return failures


def stage_sources(t: Tables, table_path: str, mode: BuildMode, names: tuple[str, ...] = SOURCE_NAMES,
                  faults: dict[str, str] | None = None) -> tuple[str, dict]:
    """Write the named sources' classified rows to a staged version; returns it with the observed counts.

    Fails with :class:`SourceFailures`, which names every fault found,
    ``faults`` included; nothing is published then.
    """
    faults = dict(faults or {})
    try:
        check_classifiers(t.country_groups)
    except Exception as exc:
        faults["country classifiers"] = _first_line(exc)
    rows_at = None
    read = [F.col("workbook").startswith(SOURCE_WORKBOOKS[name]) for name in names if name in SOURCE_WORKBOOKS]
    try:
        if read and "cells" not in t.sheet_cells.columns:  # else assembled and stored already
            ordered = sheet_rows(t.sheet_cells.where(reduce(or_, read))).sortWithinPartitions("workbook", "sheet_index", "row_num")
            rows_at = store.stage_table(ordered, f"{table_path}/_sheet_rows")
            t = t.replaced(sheet_cells=store.read_staged(t.spark, f"{table_path}/_sheet_rows", rows_at))
    except Exception as exc:  # sources that need the workbooks then fail by themselves
        log.warning("sheet rows could not be assembled: %s", _first_line(exc))
    try:
        built, failures = plan_sources(t, mode, clean_or_mark, names)
        faults |= failures
        if faults:
            raise SourceFailures(faults | _search_rest(built, table_path))
        marked = union_sources([_with_marks(rows) for rows in built.values()])
        table = attach_classifiers(marked, t.country_groups, keep_country=mode.keep_country, checked=True)
        seen = Observation("indicator_build")
        counted = table.observe(
            seen,
            F.count(F.lit(1)).alias("total"),
            F.count("iso3").alias("matched"),
            F.count("rejected").alias("rejected"),
            *[F.count_if(F.col("source").isin(*stamps)).alias(name) for name, stamps in SOURCE_STAMPS.items()],
        )
        kept = F.when(F.col("rejected").isNull(), F.col("source")).otherwise(F.concat(F.lit(REJECTED), "source"))
        texts = F.when(F.col("rejected").isNull(), F.col("value_meta")).otherwise(F.to_json("rejected"))
        # Partitioned by source so slices by source prune whole folders. No repartition
        # before the write: each task writes at most one file per source, and a source
        # holding most rows is never gathered into one task.
        try:
            version = store.stage_table(
                counted.withColumns({"source": kept, "value_meta": texts}).drop("rejected"), table_path, ["source"])
        except Exception as exc:
            raise SourceFailures(_search_rest(built, table_path) or {"build": _first_line(exc)}) from exc
        counts = seen.get
        if counts["rejected"]:
            staged = store.read_staged(t.spark, table_path, version).where(F.col("source").startswith(REJECTED))
            marks = F.from_json("value_meta", "value string, year string").alias("rejected")
            source = F.expr(f"substr(source, {len(REJECTED) + 1})").alias("source")
            texts = rejections(rejected_texts(staged.select(source, "database", "collection", marks)), table_path)
            store.drop_staged(t.spark, table_path, version)
            raise SourceFailures(texts)
        return version, counts
    finally:
        if rows_at:  # made above, and of no use to anyone else
            store.drop_staged(t.spark, f"{table_path}/_sheet_rows", rows_at)


@dataclass
class BuildReport:
    path: str
    rows_by_source: dict[str, int]
    matched: int
    total: int
    columns: int = len(schema.CLEAN_COLUMNS)

    @property
    def match_pct(self) -> float | None:
        if self.total == 0:
            return None
        share = Decimal(100 * self.matched) / Decimal(self.total)
        return float(share.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def build_indicator_table(spark: SparkSession, tables: str | Tables, table_path: str,
                          mode: BuildMode = BuildMode(), faults: dict[str, str] | None = None) -> BuildReport:
    """Build and store the indicator table; the previous one stays until this one is complete.

    ``tables`` is the raw tables or their folder. Values and years that
    cleaning rejects fail the build like any other fault, with the full list;
    ``faults`` are some that are known already.
    """
    t = Tables(spark, tables) if isinstance(tables, str) else tables
    table_path = table_path.rstrip("/")
    version, m = stage_sources(t, table_path, mode, faults=faults)
    store.publish(spark, table_path, version)
    report = BuildReport(
        path=table_path,
        rows_by_source={name: int(m[name]) for name in SOURCE_STAMPS},
        matched=int(m["matched"]),
        total=int(m["total"]),
        columns=len(schema.CLEAN_COLUMNS),
    )
    log.info("indicator table written to %s", report.path)
    for name, rows in report.rows_by_source.items():
        log.info("source %s: %d rows, %d columns", name, rows, report.columns)
    log.info("country match: %d/%d records (%s%%)", report.matched, report.total, report.match_pct)
    return report


# Raw tables the build reads.
BUILD_INPUTS = (
    "sheet_bounds", "sheet_cells", "sheet_merges", "country_aliases", "tax_capacity", "dev_indicators",
    "governance_scores", "secrecy_scores", "drug_prices", "drug_seizures", "country_groups",
)


def stored_table_path(spark: SparkSession, tables_dir: str, root: str, mode: BuildMode = BuildMode()) -> str:
    """Storage folder of the table built from these inputs by this library version in this mode."""
    from indicatorlake.sources.tables import table_path

    key = store.fingerprint(spark, [table_path(tables_dir, n) for n in BUILD_INPUTS]) + "-" + __version__
    tag = "legacy" if mode == BuildMode.legacy() else "default"
    return f"{root.rstrip('/')}/{tag}-{key}"


def stored_indicator_table(spark: SparkSession, tables_dir: str, root: str,
                           mode: BuildMode = BuildMode()) -> DataFrame:
    """The indicator table for these inputs, built once and then read from storage.

    The storage folder is keyed by the build mode and a fingerprint of the
    input files, so changed inputs get a fresh build while repeated analyses
    of the same inputs are pruned Parquet scans. Column order and types are
    those of the lazy plan.
    """
    path = stored_table_path(spark, tables_dir, root, mode)
    if not store.committed_versions(spark, path):
        build_indicator_table(spark, tables_dir, path, mode)
    return store.read_table_version(spark, path).select(*table_columns(Tables(spark, tables_dir), mode))


def table_columns(t: Tables, mode: BuildMode = BuildMode()) -> list:
    """The indicator table's columns in order with their types, without planning the build."""
    clean = [F.col(c).cast(tp).alias(c) for c, tp in schema.CLEAN_TYPES.items()
             if mode.keep_country or c != "country"]
    return clean + [F.col(f.name).cast(f.dataType).alias(f.name) for f in t.country_groups.schema.fields]


def source_report(spark: SparkSession, tables_dir: str, mode: BuildMode = BuildMode()) -> DataFrame:
    """Per build source: rows, columns, and ok or the error text.

    Sources whose plan cannot be built are reported from that error. The
    rest are counted together by one job over their union; only if that job
    fails is each counted on its own, so a failing source is isolated and
    named while the others still report their rows.
    """
    t = Tables(spark, tables_dir)
    built: dict[str, DataFrame] = {}
    rows: dict[str, tuple] = {}
    for name, make in source_plans(t, mode).items():
        try:
            built[name] = schema.as_clean(make())
        except Exception as exc:  # a source that cannot be planned is a row of the report
            rows[name] = (name, None, None, "error", f"{type(exc).__name__}: {exc}".splitlines()[0])
    def checked_count(df: DataFrame) -> DataFrame:
        # Counting the value and year forces cleaning to run; a bare count would let the
        # optimizer prune the expression that rejects bad tokens.
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("__v"), F.count("year").alias("__y"))

    if built:
        tagged = [df.select(F.lit(name).alias("__source"), "value", "year") for name, df in built.items()]
        try:
            counts = {
                r[0]: r[1]
                for r in union_sources(tagged).groupBy("__source").agg(
                    F.count(F.lit(1)), F.count("value"), F.count("year")).collect()
            }
            for name, df in built.items():
                rows[name] = (name, int(counts.get(name, 0)), len(df.columns), "ok", None)
        except Exception:  # some source fails at run time: count each alone to name it
            for name, df in built.items():
                try:
                    rows[name] = (name, int(checked_count(df).first()["rows"]), len(df.columns), "ok", None)
                except Exception as exc:
                    rows[name] = (name, None, None, "error", f"{type(exc).__name__}: {exc}".splitlines()[0])
    ordered = [rows[name] for name in SOURCE_NAMES if name in rows]
    return spark.createDataFrame(ordered, "source string, rows bigint, columns int, status string, message string")


def country_match_rate(table: DataFrame) -> DataFrame:
    """Rows whose country found a classifier row, all rows, and the share to one decimal."""
    return table.agg(F.count("iso3").alias("matched"), F.count(F.lit(1)).alias("total")).select(
        "matched", "total",
        F.when(F.col("total") > 0, F.round(F.col("matched") * 100.0 / F.col("total"), 1)).alias("pct"),
    )
