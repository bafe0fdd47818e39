"""Analyses of yearly series: gaps, leaps, comparisons between countries and between datasets.

A series is a country's values of one indicator, one value per year. All work
on a series, a group of countries or a year's countries stays small whatever
the table's size, and the rows behind them are aggregated before they move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicatorlake import presets
from indicatorlake.operators.joins import lookup_labels

SERIES = ["country", "indicator_code", "indicator_label"]
#: Relative difference up to which two numbers count as equal.
EQUAL = 1e-9
LONGEST_GAP = 5
SPIKE_FACTOR = 5

TAX_CODE, GDP_CODE, CORRUPTION_CODE = "GC.TAX.TOTL.GD.ZS", "NY.GDP.MKTP.CD", "CC.EST"
#: Measures that several datasets publish, with their indicator codes.
SHARED_MEASURES = {
    "total_tax": ("GC.TAX.TOTL.GD.ZS", "USAID.CTD.ttr", "TXG.TOT"),
    "corporate_tax": ("USAID.CTD.cit", "TXG.CIT"),
    "personal_tax": ("USAID.CTD.pit", "TXG.PIT"),
    "vat": ("USAID.CTD.vat", "TXG.VAT"),
    "trade_tax": ("USAID.CTD.trd", "TXG.TRD"),
    "property_tax": ("USAID.CTD.prop", "TXG.PRP"),
    "social_contributions": ("USAID.CTD.ssc", "TXG.SSC"),
    "corruption_control": ("CC.EST", "cc"),
}
#: The tax-gap dataset has each of its codes in several units; this label ending marks shares of GDP.
TAX_GAP_CODES, SHARE_OF_GDP = "TXG.", " - % of GDP - value"


def yearly_series(table: DataFrame, *about: str) -> DataFrame:
    """One value per series and year: the mean, or the sum for seizure losses, which come by country spelling.

    Secrecy labels hold the year, so they are left out to keep a series
    together. ``about`` are columns that depend on the country alone.
    """
    label = F.when(~F.col("source").eqNullSafe(presets.SECRECY_SOURCE), F.col("indicator_label"))
    known = table.dropna(subset=["country", "year", "indicator_code", "value"]).withColumn("indicator_label", label)
    added = F.max(F.col("source").eqNullSafe(presets.SEIZURE_SOURCE))
    return known.groupBy(*SERIES, "year").agg(
        F.when(added, F.sum("value")).otherwise(F.avg("value")).alias("value"), *[F.max(c).alias(c) for c in about]
    )


def fill_gaps(table: DataFrame, longest: int = LONGEST_GAP) -> DataFrame:
    """Yearly series whose gaps of up to ``longest`` years are interpolated on a straight line and marked ``filled``."""
    ahead = Window.partitionBy(*SERIES).orderBy("year")
    pairs = yearly_series(table).withColumns({"next_year": F.lead("year").over(ahead), "next_value": F.lead("value").over(ahead)})
    short = F.col("next_year") - F.col("year") <= longest + 1
    years = F.when(short, F.sequence("year", F.col("next_year") - 1)).otherwise(F.array("year"))
    share = (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    filled = F.col("at") > F.col("year")
    return pairs.withColumn("at", F.explode(years)).select(
        *SERIES, F.col("at").alias("year"),
        F.when(filled, F.col("value") + (F.col("next_value") - F.col("value")) * share).otherwise(F.col("value")).alias("value"),
        filled.alias("filled"),
    )


def value_spikes(table: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Values at least ``factor`` times both neighbours in their series, or at most that part of both. All three are positive."""
    order = Window.partitionBy(*SERIES).orderBy("year")
    near = yearly_series(table).withColumns({"previous_value": F.lag("value").over(order), "next_value": F.lead("value").over(order)})
    value, greater, lesser = F.col("value"), F.greatest("previous_value", "next_value"), F.least("previous_value", "next_value")
    high, low = value >= factor * greater * (1 - EQUAL), value * factor <= lesser * (1 + EQUAL)
    apart = near.where("previous_value > 0 and value > 0 and next_value > 0").where(high | low)
    return apart.withColumn("ratio", value / F.when(high, greater).otherwise(lesser))


def country_scorecard(table: DataFrame) -> DataFrame:
    """Each country's latest value of every indicator, ranked within its region and its income group."""
    groups = ("region_name", "income_group")
    series = yearly_series(table.where("iso3 is not null"), *groups)
    latest = series.groupBy(*SERIES).agg(F.max("year").alias("latest_year"), F.max_by("value", "year").alias("value"), *[F.max(g).alias(g) for g in groups])
    kinds = F.array(F.struct(F.lit("region").alias("group_type"), F.col("region_name").alias("group_name")),
                    F.struct(F.lit("income_group").alias("group_type"), F.col("income_group").alias("group_name")))
    placed = latest.select(*SERIES, "latest_year", "value", F.inline(kinds)).where("group_type = 'region' or group_name is not null")
    # one value for each country of a group
    peers = F.collect_list("value").over(Window.partitionBy("indicator_code", "indicator_label", "group_type", "group_name"))
    greater = F.filter("peers", lambda v: (v > F.col("value")) & (v - F.col("value") > EQUAL * F.greatest(F.abs(v), F.abs(F.col("value")))))
    n, ordered = F.size("peers"), F.col("peers")
    middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    return placed.withColumn("peers", F.sort_array(peers)).select(
        *SERIES, "group_type", "group_name", "latest_year", "value", (F.size(greater) + 1).cast("bigint").alias("rank"),
        n.cast("bigint").alias("countries"), middle.alias("group_median"),
    )


def tax_effort_estimates(table: DataFrame) -> DataFrame:
    """Tax revenue per country and year against what that year's countries of like GDP and corruption control collect.

    Least squares over the countries of one year. Predictors are centred and
    scaled first, so dependent ones and few rows still give the one best fit.
    """
    names = {TAX_CODE: "tax_pct_gdp", GDP_CODE: "gdp_usd", CORRUPTION_CODE: "corruption_control"}
    known = table.where(F.col("iso3").isNotNull() & F.col("indicator_code").isin(*names)).dropna(subset=["year", "value"])
    means = [F.avg(F.when(F.col("indicator_code") == code, F.col("value"))).alias(name) for code, name in names.items()]
    complete = known.groupBy("country", "year").agg(*means).dropna(subset=list(names.values())).where("gdp_usd > 0")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:  # one year: a row for each country at most
        x = np.column_stack([np.log(rows["gdp_usd"]), rows["corruption_control"]])
        x -= x.mean(0)
        spread = np.abs(x).max(0)
        x = x / np.where(spread > 1e-9, spread, np.inf)
        y = rows["tax_pct_gdp"].to_numpy()
        slopes = np.linalg.lstsq(x, y - y.mean(), rcond=1e-9)[0]
        return rows.assign(expected_tax_pct=y.mean() + x @ slopes)

    columns = "country string, year bigint, tax_pct_gdp double, gdp_usd double, corruption_control double, expected_tax_pct double"
    fitted = complete.groupBy("year").applyInPandas(fit, columns)
    return fitted.withColumn("effort", F.when(F.col("expected_tax_pct") > 0, F.col("tax_pct_gdp") / F.col("expected_tax_pct")))


def shared_measures(table: DataFrame, measures: dict[str, tuple[str, ...]] = SHARED_MEASURES) -> DataFrame:
    """Each pair of datasets' figures for the same measure, country and year, and how far they lie apart."""
    code = F.col("indicator_code")
    rank = {c: i for codes in measures.values() for i, c in enumerate(codes)}

    def position(c: Column) -> Column:
        return F.try_element_at(F.create_map(*[F.lit(x) for item in rank.items() for x in item]), c)

    known = table.where(code.isin(*rank)).dropna(subset=["country", "year", "value"])
    known = known.where(~code.startswith(TAX_GAP_CODES) | F.coalesce(F.col("indicator_label").endswith(SHARE_OF_GDP), F.lit(False)))
    measure = lookup_labels(code, {c: m for m, codes in measures.items() for c in codes})
    means = known.groupBy(measure.alias("measure"), "country", "year", "indicator_code").agg(F.avg("value").alias("v"))
    entry = F.struct(position(code).alias("at"), code.alias("code"), "v")
    # one entry for each dataset
    sides = means.groupBy("measure", "country", "year").agg(F.sort_array(F.collect_list(entry)).alias("sides")).where(F.size("sides") > 1)
    first = sides.select("*", F.explode("sides").alias("a"))
    pairs = first.select("*", F.explode("sides").alias("b")).where("a.at < b.at")
    return pairs.select(
        "measure", "country", "year", F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b"),
        F.col("a.v").alias("value_a"), F.col("b.v").alias("value_b"), (F.col("b.v") - F.col("a.v")).alias("difference"),
    )
