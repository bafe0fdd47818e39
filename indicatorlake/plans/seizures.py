"""Seizure valuation: seized kilograms times matching per-kilogram prices.

A seizure pairs with every usable price row of the same country text, drug
and year, so its value counts once per matching price. Rather than joining
every seizure to every price (the seizure table is the largest input, and
one country may hold a large share of it), both sides are first summed per
``(country, drug, year)``:

    sum over pairs of kg * price = (sum of kg) * (sum of prices)

which holds exactly because a sale is null when either factor is null, and
only non-null sales are summed. The join then runs between two small
aggregates, and the partial aggregation before the shuffle absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicatorlake import presets
from indicatorlake.functions.text import sale_value, scale_unit_price
from indicatorlake.operators.joins import broadcast_if_small, resolve_country

KEY = ["country_name", "drug", "year"]


def price_per_kilogram(prices: DataFrame, unit_scope: str = "row") -> DataFrame:
    """Usable prices per kilogram: ``country_name, drug, year, price``.

    ``unit_scope='row'``: gram prices times 1000, kilogram prices as they
    are, every other unit dropped. ``unit_scope='table'``: if any row's unit
    is exactly ``Grams``, every price is multiplied by 1000, and no unit is
    dropped (the publishers' own behaviour).
    """
    unit = F.col("unit")
    if unit_scope == "row":
        kept = prices.where(unit.isin(presets.GRAM_UNIT, presets.KILOGRAM_UNIT))
        price: Column = scale_unit_price(
            "typical_usd", "unit", {presets.GRAM_UNIT: presets.GRAMS_PER_KILOGRAM, presets.KILOGRAM_UNIT: 1.0}
        )
    elif unit_scope == "table":
        kept = prices
        any_gram = prices.select(F.max((unit == presets.GRAM_UNIT).cast("int")).alias("g")).scalar()
        factor = F.when(F.coalesce(any_gram, F.lit(0)) == 1, F.lit(presets.GRAMS_PER_KILOGRAM)).otherwise(F.lit(1.0))
        price = F.col("typical_usd") * factor
    else:
        raise ValueError(f"unit_scope must be 'row' or 'table', not {unit_scope!r}")
    return kept.select(
        F.col("country_territory").alias("country_name"), "drug", "year", price.alias("price")
    )


def price_totals(prices: DataFrame, unit_scope: str = "row") -> DataFrame:
    """Per (country, drug, year): number of usable price rows and sum of non-null prices."""
    return (
        price_per_kilogram(prices, unit_scope)
        .where(F.col("country_name").isNotNull() & F.col("drug").isNotNull() & F.col("year").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("prices"), F.sum("price").alias("price_sum"))
    )


def seizure_totals(seizures: DataFrame) -> DataFrame:
    """Per (country, drug, year): seizure rows and the sum of non-null kilograms."""
    return (
        seizures.select(
            F.col("country").alias("country_name"), F.col("drug_name").alias("drug"),
            F.col("reference_year").alias("year"), "kilograms",
        )
        .where(F.col("country_name").isNotNull() & F.col("drug").isNotNull() & F.col("year").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("seizures"), F.sum("kilograms").alias("kilograms"))
    )


def join_prices_quantities(seizure_sums: DataFrame, price_sums: DataFrame) -> DataFrame:
    """Pair the per-key seizure and price aggregates on country text, drug and year.

    Equality on all three keys; a null key never pairs. Each output row
    stands for every seizure-price pair of its key at once.
    """
    return seizure_sums.join(price_sums, KEY)


def sum_by_country_year(paired: DataFrame) -> DataFrame:
    """Sum of non-null sales per country text and year; 0 when all are null."""
    return paired.groupBy("country_name", "year").agg(
        F.coalesce(F.sum(sale_value("kilograms", "price_sum")), F.lit(0.0)).alias("value")
    )


def seizure_losses(seizure_sums: DataFrame, price_sums: DataFrame) -> DataFrame:
    """Value per raw country text and year from the two per-key aggregates."""
    return sum_by_country_year(join_prices_quantities(seizure_sums, price_sums))


def stamp_losses(losses: DataFrame, aliases: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Resolve the country text and add the constant columns of the valuation.

    ``names`` is a cheap superset of the country texts (the price table's:
    a valued country always has a matching price row), which spares a
    second pass over the seizures.
    """
    resolved = resolve_country(losses, "country_name", aliases, out_col="country", names=names)
    return resolved.select(
        "country",
        F.col("year").cast("bigint").alias("year"),
        F.col("value").cast("double").alias("value"),
        F.lit(None).cast("string").alias("value_meta"),
        F.lit(presets.SEIZURE_CODE).alias("indicator_code"),
        F.lit(presets.SEIZURE_LABEL).alias("indicator_label"),
        F.lit(presets.SEIZURE_SOURCE).alias("source"),
        F.lit(presets.SEIZURE_DATABASE).alias("database"),
        F.lit(presets.SEIZURE_DATABASE).alias("collection"),
    )


def ingest_seizure_value(prices: DataFrame, seizures: DataFrame, aliases: DataFrame,
                         unit_scope: str = "row") -> DataFrame:
    """Seized drug value per country text and year, as clean long rows."""
    return stamp_losses(
        seizure_losses(seizure_totals(seizures), price_totals(prices, unit_scope)),
        aliases,
        names=prices.select("country_territory"),
    )


#: Where a price may come from, nearest first: level and the column that both tables share there.
PRICE_LEVELS = (("country", "iso3"), ("sub_region", "sub_region"), ("region", "region"), ("world", None))


def value_at_nearest_price(prices: DataFrame, seizures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Value per country, year and price level, each weighed seizure at the nearest known price of its drug.

    The nearest level that has prices of the drug counts (country, sub-region,
    region, world), and in it the year closest to the seizure's, or both if
    equally close; the median of their prices applies. Drugs without any price have level
    ``none`` and no value. A case that was submitted several times counts once.

    Medians are worked out from the prices alone, for every year with prices and every
    year halfway between two of them; any other year is nearest to one of these. So cases are
    told apart in one shuffle, and summed by place, drug and year before they meet a price.
    """
    unit = scale_unit_price("typical_usd", "unit", {presets.GRAM_UNIT: presets.GRAMS_PER_KILOGRAM, presets.KILOGRAM_UNIT: 1.0})
    usable = prices.withColumn("price", unit).where(F.col("price").isNotNull() & F.col("year").isNotNull())
    priced = resolve_country(usable, "country_territory", aliases, out_col="iso3")
    cases = seizures.dropDuplicates(["case_id"]).where("kilograms is not null and reference_year is not null")
    place = ["country", "region", "sub_region", "drug_name", "reference_year"]
    sums = cases.groupBy(*place).agg(F.count(F.lit(1)).alias("seizures"), F.sum("kilograms").alias("kilograms"))
    sums = resolve_country(sums, "country", aliases, out_col="iso3", names=seizures.select("country"))

    def nearest(year: str) -> Column:
        away = F.array_min(F.transform("years", lambda y: F.abs(y - F.col(year))))
        return F.filter("years", lambda y: F.abs(y - F.col(year)) == away)

    at = {level: F.col(column) if column else F.lit("everywhere") for level, column in PRICE_LEVELS}
    places = F.array(*[F.struct(F.lit(level).alias("level"), place.alias("place")) for level, place in at.items()])
    key = ["level", "place", "drug_name"]
    known = priced.select(F.col("drug").alias("drug_name"), "year", "price", F.inline(places)).where("place is not null")
    years = known.groupBy(*key).agg(F.sort_array(F.collect_set("year")).alias("years"))  # calendar years only
    halfway = F.transform("years", lambda y, i: F.floor((y + F.get("years", i + 1)) / 2))
    asked = years.select(*key, "years", F.explode(F.array_union("years", F.array_compact(halfway))).alias("at_year"))
    chosen = asked.select(*key, "at_year", F.explode(nearest("at_year")).alias("year"))
    medians = chosen.join(known, [*key, "year"]).groupBy(*key, "at_year").agg(F.median("price").alias("price"))

    wanted = [c for _, c in PRICE_LEVELS if c] + ["drug_name", "reference_year"]
    open_keys = sums.select(*wanted).distinct()
    for level, place in at.items():
        here = years.where(F.col("level") == level).select(F.col("place").alias("at"), "drug_name", F.struct("level", "place", "years").alias(f"{level}_prices"))
        open_keys = open_keys.withColumn("at", place).join(broadcast_if_small(here, bound=prices), ["at", "drug_name"], "left")
    placed = open_keys.select(*wanted, F.coalesce(*[f"{level}_prices" for level in at]).alias("found")).select(*wanted, "found.*")
    at_year = F.when(F.size(nearest("reference_year")) == 1, F.get(nearest("reference_year"), F.lit(0))).otherwise(F.col("reference_year"))
    offers = placed.withColumn("at_year", at_year).join(medians, [*key, "at_year"])
    best = offers.select(*[F.col(c).alias(f"of_{c}") for c in wanted], F.struct("level", "price").alias("best"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in wanted]
    return (
        sums.join(best, same, "left")
        .groupBy(F.col("iso3").alias("country"), F.col("reference_year").alias("year"), F.coalesce("best.level", F.lit("none")).alias("price_level"))
        .agg(F.sum("seizures").alias("seizures"), F.sum("kilograms").alias("kilograms"), F.sum(F.col("kilograms") * F.col("best.price")).alias("value"))
    )


def unmatched_seizures(prices: DataFrame, seizures: DataFrame) -> DataFrame:
    """Seizures no usable price matches, per country text and year, with their kilograms."""
    keys = price_totals(prices).select(*KEY)
    return (
        seizure_totals(seizures)
        .join(keys, KEY, "left_anti")
        .groupBy("country_name", "year")
        .agg(
            F.sum("seizures").alias("unmatched"),
            F.coalesce(F.sum("kilograms"), F.lit(0.0)).alias("kilograms"),
        )
    )


def price_duplicates(prices: DataFrame) -> DataFrame:
    """Country, drug and year combinations with several usable prices."""
    return (
        price_per_kilogram(prices)
        .where(F.col("country_name").isNotNull() & F.col("drug").isNotNull() & F.col("year").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("prices") > 1)
    )


def seizure_losses_by_region(valued: DataFrame, groups: DataFrame) -> DataFrame:
    """Seized value per region and year; unclassified countries form the null region."""
    from indicatorlake.operators.joins import attach_classifiers

    joined = attach_classifiers(valued, groups.select("iso3", "region_name"))
    return joined.groupBy("region_name", "year").agg(
        F.sum("value").alias("losses"),
        F.count_distinct("country").alias("countries"),
        F.count(F.lit(1)).alias("rows"),
    )


# Equivalent SQL (DuckDB, raw tables as views) for the price and seizure quality reports.
PRICE_DUPLICATES_SQL = """
SELECT country_territory AS country_name, drug, year, count(*) AS prices,
       min(CASE WHEN unit = 'Grams' THEN typical_usd * 1000 ELSE typical_usd END) AS min_price,
       max(CASE WHEN unit = 'Grams' THEN typical_usd * 1000 ELSE typical_usd END) AS max_price
FROM drug_prices
WHERE unit IN ('Grams', 'Kilograms') AND country_territory IS NOT NULL AND drug IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
"""

UNMATCHED_SEIZURES_SQL = """
SELECT s.country AS country_name, s.reference_year AS year, count(*) AS unmatched,
       coalesce(sum(s.kilograms), 0.0) AS kilograms
FROM drug_seizures s
WHERE s.country IS NOT NULL AND s.reference_year IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM drug_prices p
    WHERE p.unit IN ('Grams', 'Kilograms') AND p.country_territory = s.country
      AND p.drug = s.drug_name AND p.year = s.reference_year)
GROUP BY 1, 2
"""

SEIZURE_LOSSES_BY_COUNTRY_TEXT_SQL = """
WITH p AS (
  SELECT country_territory, drug, year,
         CASE WHEN unit = 'Grams' THEN typical_usd * 1000 ELSE typical_usd END AS price
  FROM drug_prices WHERE unit IN ('Grams', 'Kilograms')
)
SELECT s.country AS country_name, s.reference_year AS year, coalesce(sum(s.kilograms * p.price), 0.0) AS value
FROM drug_seizures s JOIN p
  ON p.country_territory = s.country AND p.drug = s.drug_name AND p.year = s.reference_year
GROUP BY 1, 2
"""


def seizure_value_by_drug(prices: DataFrame, seizures: DataFrame, aliases: DataFrame,
                          unit_scope: str = "row") -> DataFrame:
    """Seized value per country text, drug and year, before drugs are summed away.

    Shows which drug drives each country's losses, with the seizure and price
    row counts and the summed kilograms behind each value.
    """
    paired = join_prices_quantities(seizure_totals(seizures), price_totals(prices, unit_scope))
    valued = paired.select(
        "country_name", "drug", "year", "seizures", "kilograms", "prices",
        F.coalesce(sale_value("kilograms", "price_sum"), F.lit(0.0)).alias("value"),
    )
    resolved = resolve_country(valued, "country_name", aliases, out_col="country",
                               names=prices.select("country_territory"))
    return resolved.select("country_name", "country", "drug", "year", "seizures", "kilograms", "prices", "value")


def reporting_lag(seizures: DataFrame) -> DataFrame:
    """Seizures per reference year and year of report, with the share reported by then.

    A case submitted several times counts once. ``reported_share`` is the part
    of a reference year's cases reported in that year or earlier, so years
    whose last rows are recent are still moving.
    """
    reported = F.col("reported_at")
    if seizures.schema["reported_at"].dataType.typeName() == "timestamp":
        reported = F.to_utc_timestamp(reported, F.current_timezone())  # the stored clock, whatever the session's zone
    cases = seizures.select("case_id", F.col("reference_year").cast("bigint"), F.year(reported).cast("bigint").alias("reported_year"))
    counted = cases.distinct().groupBy("reference_year", "reported_year").agg(F.count(F.lit(1)).alias("seizures"))
    year = Window.partitionBy("reference_year")
    so_far = F.sum("seizures").over(year.orderBy("reported_year"))
    return counted.select(
        "reference_year", "reported_year", (F.col("reported_year") - F.col("reference_year")).alias("lag_years"),
        "seizures", (so_far / F.sum("seizures").over(year)).alias("reported_share"),
    )
