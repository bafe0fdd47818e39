"""Named Parquet tables in one folder, read with column pruning and pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of one folder by attribute name.

    Each table's DataFrame is created once (its schema read once) and reused
    by every plan built from this object.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables with some of them taken from the given DataFrames."""
        other = Tables(self.spark, self.folder)
        other._frames = {**self._frames, **frames}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]
