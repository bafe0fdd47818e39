"""Country-name matching beyond exact aliases.

Names are matched in three stages, each only for names the earlier stages
left open:

1. exact: the folded name equals a folded alias naming one code;
2. normalised: both sides reduced to a bag of words (punctuation dropped,
   common abbreviations expanded, filler words removed) and the bags equal;
3. tokens: name and alias words are joined on the word itself (an equi-join,
   so only pairs that share a word are ever formed), scored by shared words
   over the larger word count, and the best-scoring code is taken when it is
   unique and the score reaches a threshold.

A name that no stage settles stays null: the matcher never guesses between
two codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicatorlake import presets
from indicatorlake.functions.country import fold_country_name
from indicatorlake.operators.joins import alias_index, broadcast_if_small
from indicatorlake.sources.sheets import field, sheet_table
from indicatorlake.sources.tables import Tables

# Abbreviations in publishers' country names and the word each stands for.
ABBREVIATIONS = {
    "rep": "republic",
    "dem": "democratic",
    "fed": "federal",
    "st": "saint",
    "is": "islands",
    "isl": "islands",
    "utd": "united",
    "pdr": "people's democratic republic",
}

# Words that carry no identity in a country name.
FILLER_WORDS = ("the", "of", "and", "da", "de", "du", "des", "la", "le", "el")

MIN_TOKEN_SCORE = 0.5


def _words(folded):
    """Words of a folded name: letters and digits, abbreviations expanded, filler dropped."""
    raw = F.split(F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}']+", " ")), " ")
    expanded = F.transform(raw, lambda w: F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in ABBREVIATIONS.items() for x in (F.lit(k), F.lit(v))]), w), w
    ))
    flat = F.split(F.array_join(expanded, " "), " ")
    return F.array_distinct(F.filter(flat, lambda w: (w != "") & ~w.isin(*FILLER_WORDS)))


def _unique_code(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.when(F.count_distinct("iso3") == 1, F.min("iso3")).alias("iso3"))


def match_country_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve distinct names (column ``name``): ``name, iso3, method, score``."""
    alias_words = (
        aliases.select(fold_country_name(F.col("alias")).alias("folded"), "iso3")
        .distinct()
        .withColumn("words", _words(F.col("folded")))
    )
    alias_words = broadcast_if_small(alias_words, bound=aliases)
    named = names.select("name", fold_country_name(F.col("name")).alias("folded")).withColumn(
        "words", _words(F.col("folded"))
    )

    index = broadcast_if_small(alias_index(aliases).withColumn("known", F.lit(True)), bound=aliases)
    exact = named.join(index, "folded", "left")
    bag_codes = _unique_code(alias_words.withColumn("bag", F.array_join(F.array_sort("words"), " ")), "bag")
    staged = exact.withColumn("bag", F.array_join(F.array_sort("words"), " ")).join(
        bag_codes.withColumnRenamed("iso3", "bag_iso3"), "bag", "left"
    ).withColumn("bag_iso3", F.when(F.col("known").isNull(), F.col("bag_iso3")))

    # A name equal to an ambiguous alias stays open to no later stage.
    open_names = staged.where(F.col("known").isNull() & F.col("bag_iso3").isNull()).select(
        "name", F.explode("words").alias("word"), F.size("words").alias("n_words")
    )
    alias_tokens = alias_words.select(
        "iso3", "folded", F.explode("words").alias("word"), F.size("words").alias("a_words")
    )
    pairs = (
        open_names.join(alias_tokens, "word")
        .groupBy("name", "folded", "iso3", "n_words", "a_words")
        .agg(F.count(F.lit(1)).alias("shared"))
        .withColumn("score", F.col("shared") / F.greatest("n_words", "a_words"))
    )
    best = Window.partitionBy("name")
    scored = (
        pairs.withColumn("top", F.max("score").over(best))
        .where((F.col("score") == F.col("top")) & (F.col("score") >= MIN_TOKEN_SCORE))
        .groupBy("name")
        .agg(
            F.when(F.count_distinct("iso3") == 1, F.min("iso3")).alias("tok_iso3"),
            F.max("score").alias("tok_score"),
        )
    )
    out = staged.join(scored, "name", "left")
    return out.select(
        "name",
        F.coalesce("iso3", "bag_iso3", "tok_iso3").alias("iso3"),
        F.when(F.col("iso3").isNotNull(), F.lit("exact"))
        .when(F.col("bag_iso3").isNotNull(), F.lit("normalised"))
        .when(F.col("tok_iso3").isNotNull(), F.lit("tokens"))
        .alias("method"),
        F.when(F.col("iso3").isNotNull() | F.col("bag_iso3").isNotNull(), F.lit(1.0))
        .when(F.col("tok_iso3").isNotNull(), F.col("tok_score"))
        .alias("score"),
    )


def raw_country_names(t: Tables) -> DataFrame:
    """Every raw country name in the drug tables and the workbook sources, with its row count."""
    survey_rows = t.sheet_cells.where(F.col("workbook").startswith(presets.SURVEY_PREFIX)).join(
        t.sheet_bounds.select("workbook", "sheet", "header_row", "end_row"), ["workbook", "sheet"]
    ).where(
        (F.col("col_num") == 1) & F.col("row_num").between(F.col("header_row") + 2, F.col("end_row"))
    ).select(F.col("cell_text").alias("name"))
    trade = t.sheet_cells.where(F.col("workbook").startswith(presets.TRADE_GAP_PREFIX)).join(
        t.sheet_bounds.select("workbook", "sheet", "header_row"), ["workbook", "sheet"]
    ).where((F.col("col_num") == 2) & (F.col("row_num") > F.col("header_row"))).select(
        F.col("cell_text").alias("name")
    )
    effort = sheet_table(
        t.sheet_cells.where(F.col("workbook").startswith(presets.TAX_EFFORT_PREFIX) & (F.col("sheet") == "Data")), 1
    ).select(field("country_name").alias("name"))
    frames = [
        t.drug_prices.select(F.col("country_territory").alias("name")),
        t.drug_seizures.select(F.col("country").alias("name")),
        survey_rows, trade, effort,
    ]
    return (
        reduce(DataFrame.unionAll, frames)
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def resolve_country_fuzzy(t: Tables) -> DataFrame:
    """Distinct raw names with their matched code, the stage that matched, a score and row count."""
    names = raw_country_names(t)
    return names.join(match_country_names(names.select("name"), t.country_aliases), "name", "left").select(
        "name", "iso3", "method", "score", "rows"
    )
