"""Versioned storage: what readers see before, during and after a write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from indicatorlake.sources import store


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select("source", "n").collect()), key=str)


def table(spark, *data):
    return spark.createDataFrame(data, "source string, n int")


def test_a_rewrite_replaces_the_table_for_plain_readers(spark, tmp_path):
    path = str(tmp_path / "t")
    first, second = [("a", 1), ("b", 2), (None, 3)], [("a", 4), ("c d", 5)]
    for partition_by in (["source"], None):
        where = f"{path}-{partition_by is None}"
        store.write_table(table(spark, *first), where, partition_by)
        assert rows(spark.read.parquet(where)) == sorted(first, key=str)
        store.write_table(table(spark, *second), where, partition_by)
        assert rows(spark.read.parquet(where)) == rows(store.read_table_version(spark, where)) == second
        oldest = store.committed_versions(spark, where)[0]
        assert rows(store.read_table_version(spark, where, version=oldest)) == sorted(first, key=str)


def test_partitions_of_several_versions_change_together(spark, tmp_path):
    path = str(tmp_path / "t")
    store.write_table(table(spark, ("a", 1), ("b", 2), ("c", 3)), path, ["source"])
    new = store.stage_table(table(spark, ("a", 10), ("b", 20)), path, ["source"])
    assert rows(spark.read.parquet(path)) == rows(store.read_table_version(spark, path)) == [("a", 1), ("b", 2), ("c", 3)]
    store.publish(spark, path, new, replaces=["source=a", "source=b"], states={"a": "x"})
    assert rows(spark.read.parquet(path)) == rows(store.read_table_version(spark, path)) == [("a", 10), ("b", 20), ("c", 3)]
    store.publish(spark, path, store.stage_table(table(spark, ("a", 100)), path, ["source"]), replaces=["source=a", "source=b"])
    assert rows(spark.read.parquet(path)) == [("a", 100), ("c", 3)]
    states = [rows(store.read_table_version(spark, path, version=v)) for v in store.committed_versions(spark, path)]
    assert states[:2] == [[("a", 1), ("b", 2), ("c", 3)], [("a", 10), ("b", 20), ("c", 3)]]
    assert store.manifest(spark, path)["states"] == {"a": "x"}


def test_a_run_stopped_after_its_commit_is_finished_later(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    store.write_table(table(spark, ("a", 1)), path)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "arrange_folders", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            store.write_table(table(spark, ("a", 2)), path)
    assert rows(store.read_table_version(spark, path)) == [("a", 2)]
    assert rows(spark.read.parquet(path)) == [("a", 1)]
    store.arrange_folders(spark, path)
    assert rows(spark.read.parquet(path)) == [("a", 2)]
    assert not [n for n in os.listdir(path) if n.startswith("_staged")]


def test_partitions_are_written_without_sorting_a_task(spark, tmp_path, monkeypatch):
    option, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a: seen.append(int(spark.conf.get(option))) or write(self, *a))
    before = spark.conf.get(option)
    store.write_table(spark.range(40).selectExpr("id", "id % 4 AS part"), str(tmp_path / "t"), ["part"])
    assert seen[0] >= 4 and spark.conf.get(option) == before
    assert store.read_table_version(spark, str(tmp_path / "t")).where("part = id % 4").count() == 40
