"""Which indicators move together: correlations of all pairs over common countries and years.

Indicators are dealt into blocks, and each pair of blocks is one small matrix
product. A block holds a bounded number of indicators, each with at most one
mean per country and year, so a task's memory follows the number of countries
and years, not the size of the table; more indicators make more tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the tasks so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Indicators of one block, on average.
BLOCK_INDICATORS = 64
#: Country-years that two indicators must share.
LEAST_CELLS = 3
#: A series whose values differ by no more than this share of their size is constant.
CONSTANT = 1e-9

PAIRS_SCHEMA = "code_a string, label_a string, code_b string, label_b string, cells bigint, correlation double"


def exact_correlation(a: np.ndarray, b: np.ndarray) -> float | None:
    """Pearson's coefficient of two series, None if either is constant."""
    if any(np.ptp(x) <= CONSTANT * np.abs(x).max() for x in (a, b)):
        return None
    a, b = (x - x.mean() for x in (a / np.abs(a).max(), b / np.abs(b).max()))
    return float(np.clip(a @ b / np.sqrt((a @ a) * (b @ b)), -1, 1))


def correlate_columns(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common cells and correlation (NaN: none) of every column of ``left`` with every one of ``right``; NaN is missing.

    Matrix products over centred and scaled columns give all pairs at once.
    Where a column hardly varies over the common cells they would lose
    digits, and the pair is computed on its own.
    """

    def scaled(x):
        there = ~np.isnan(x)
        count = np.maximum(1, there.sum(axis=0))
        filled = np.where(there, x, 0)
        size = np.abs(filled).max(axis=0, initial=0)
        filled = filled / np.where(size > 0, size, 1)
        centred = np.where(there, filled - filled.sum(axis=0) / count, 0)
        return there.astype(float), centred

    (has_a, a), (has_b, b) = scaled(left), scaled(right)
    cells = has_a.T @ has_b
    n = np.maximum(1, cells)
    sum_a, sum_b, square_a, square_b = a.T @ has_b, has_a.T @ b, (a * a).T @ has_b, has_a.T @ (b * b)
    spread_a, spread_b = square_a - sum_a**2 / n, square_b - sum_b**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.clip((a.T @ b - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b), -1, 1)
    unsure = (spread_a <= 1e-6 * square_a) | (spread_b <= 1e-6 * square_b) | (np.minimum(spread_a, spread_b) <= 1e-12 * n)
    for i, j in zip(*np.nonzero(unsure & (cells >= LEAST_CELLS))):
        both = (has_a[:, i] > 0) & (has_b[:, j] > 0)
        exact = exact_correlation(left[both, i], right[both, j])
        found[i, j] = np.nan if exact is None else exact
    return cells.astype(np.int64), found


def _correlate_blocks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs between the two blocks that ``key`` names, or within the one that it names twice."""
    names = rows[["block", "indicator_code", "indicator_label"]]
    column = names.groupby(list(names), dropna=False, sort=False).ngroup().to_numpy()
    names = names.drop_duplicates()
    cell = rows.groupby(["country", "year"], sort=False).ngroup().to_numpy()
    matrix = np.full((cell.max() + 1, len(names)), np.nan)
    matrix[cell, column] = rows["m"].to_numpy()
    labels = [(c, None if pd.isna(x) else x) for c, x in zip(names["indicator_code"], names["indicator_label"])]
    first, second = (np.flatnonzero(names["block"].to_numpy() == k) for k in key)
    cells, found = correlate_columns(matrix[:, first], matrix[:, second])
    out = []
    for i, j in zip(*np.nonzero(cells >= LEAST_CELLS)):
        if key[0] != key[1] or i < j:
            pair = sorted((labels[first[i]], labels[second[j]]), key=lambda x: (x[0], x[1] is not None, x[1] or ""))
            out.append((*pair[0], *pair[1], cells[i, j], None if np.isnan(found[i, j]) else found[i, j]))
    return pd.DataFrame(out, columns=[c.split()[0] for c in PAIRS_SCHEMA.split(", ")])


def indicator_correlations(table: DataFrame, block_indicators: int = BLOCK_INDICATORS) -> DataFrame:
    """One row per pair of indicators with three or more common countries and years.

    An indicator is a code with its label, since some measures share a code.
    Values are averaged per country and year first. The lesser code, then the
    lesser label (null first), stands on the left. ``correlation`` is null
    where either side is constant over the common ``cells``.
    """
    keys = ("indicator_code", "indicator_label")
    valued = table.where("country IS NOT NULL AND year IS NOT NULL AND indicator_code IS NOT NULL AND value IS NOT NULL")
    blocks = valued.select(*keys).distinct().count() // block_indicators + 1
    means = valued.groupBy("country", "year", *keys).agg(F.avg("value").alias("m"))
    block = F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = means.withColumn("block", block).withColumn("other", other)
    dealt = dealt.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return dealt.groupBy("low", "high").applyInPandas(_correlate_blocks, PAIRS_SCHEMA)
