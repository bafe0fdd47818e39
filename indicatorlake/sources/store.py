"""Versioned Parquet storage whose readers always see one complete table.

A write first goes to a hidden ``_staged-<version>`` folder below the table
folder. Publishing it writes a small manifest, which names the version behind
each partition; that file is the commit. A version may replace the whole
table or only some partitions, and all of them change at once.

After the commit the folders follow: versions in use are called
``version=<version>`` and what they replace ``_superseded-<version>``, which
Spark skips. So a plain read of the table folder also gives the current table,
and earlier states stay readable through their manifests. Nothing is deleted. Readers
that still hold an earlier state's file list must read it anew.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VISIBLE, STAGED, SUPERSEDED = "version=", "_staged-", "_superseded-"
MANIFESTS = "_manifests"
#: Partitions that a task writes side by side. Only a task with rows of more partitions sorts them first.
OPEN_FILES = 8


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, root = filesystem(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, old = filesystem(spark, source)
    new = _path(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot rename {source} to {target}")


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Every published state of a table, oldest first."""
    return [n[: -len(".json")] for n in _children(spark, f"{table_path}/{MANIFESTS}") if n.endswith(".json")]


def manifest(spark: SparkSession, table_path: str, version: str | None = None) -> dict:
    """``parts`` (partition folder -> version) and ``states`` of one published state, by default the newest."""
    known = committed_versions(spark, table_path)
    if not known or (version and version not in known):
        raise FileNotFoundError(f"no committed version {version or ''} under {table_path}")
    fs, file = filesystem(spark, f"{table_path}/{MANIFESTS}/{version or known[-1]}.json")
    stream = fs.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def stage_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` where no reader sees it yet; returns the version to publish.

    Rows go straight to the files of their partitions. Spark would otherwise
    sort all rows of a task by partition, in memory that grows with the task.
    """
    now = time.time_ns() // 1_000_000
    version = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1000)) + f"{now % 1000:03d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf, option = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(option)
    conf.set(option, str(max(OPEN_FILES, int(before))))
    try:
        writer.parquet(f"{table_path}/{STAGED}{version}")
    except BaseException:
        drop_staged(df.sparkSession, table_path, version)
        raise
    finally:
        conf.set(option, before)
    return version


def read_staged(spark: SparkSession, table_path: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{table_path}/{STAGED}{version}")


def drop_staged(spark: SparkSession, table_path: str, version: str) -> None:
    """Remove a staged version that this run wrote and does not publish."""
    fs, folder = filesystem(spark, f"{table_path}/{STAGED}{version}")
    fs.delete(folder, True)


def publish(spark: SparkSession, table_path: str, version: str, replaces: list[str] | None = None,
            states: dict[str, str] | None = None) -> None:
    """Make a staged version current, for the partitions named in ``replaces`` or for the whole table.

    ``states`` are notes kept in the manifest, such as what each source was
    built from; earlier ones of other names stay.
    """
    found = [c for c in _children(spark, f"{table_path}/{STAGED}{version}") if "=" in c] or [""]
    before = manifest(spark, table_path) if committed_versions(spark, table_path) else {"parts": {}, "states": {}}
    stay = {p: v for p, v in before["parts"].items() if replaces is not None and p not in replaces}
    content = {"parts": stay | dict.fromkeys(found, version), "states": before["states"] | (states or {})}
    folder = f"{table_path}/{MANIFESTS}"
    fs, unfinished = filesystem(spark, f"{folder}/{version}.unfinished")
    stream = fs.create(unfinished)
    stream.write(bytearray(json.dumps(content, indent=1).encode()))
    stream.close()
    _move(spark, f"{folder}/{version}.unfinished", f"{folder}/{version}.json")
    arrange_folders(spark, table_path)


def arrange_folders(spark: SparkSession, table_path: str) -> None:
    """Give every folder the name that the newest manifest asks for; also finishes what a stopped run left."""
    parts = manifest(spark, table_path)["parts"]
    used = set(parts.values())
    for name in _children(spark, table_path):
        version = name.removeprefix(VISIBLE)
        if name.startswith(VISIBLE) and version not in used:
            _move(spark, f"{table_path}/{name}", _free(spark, f"{table_path}/{SUPERSEDED}{version}"))
        elif name.startswith(VISIBLE):
            for part in _children(spark, f"{table_path}/{name}"):
                if "=" in part and parts.get(part) != version:
                    _move(spark, f"{table_path}/{name}/{part}", f"{table_path}/{SUPERSEDED}{version}/{part}")
    for version in used:
        if f"{STAGED}{version}" in _children(spark, table_path):
            _move(spark, f"{table_path}/{STAGED}{version}", f"{table_path}/{VISIBLE}{version}")


def _free(spark: SparkSession, path: str) -> str:
    """``path``, or a folder in it when earlier partitions of that version lie there already."""
    fs, p = filesystem(spark, path)
    return f"{path}/rest" if fs.exists(p) else path


def current_folders(spark: SparkSession, table_path: str, version: str | None = None) -> dict[str, list[str]]:
    """Folders that hold a state, by default the newest, below the folder that their partition columns start from."""
    out: dict[str, list[str]] = {}
    for part, of in sorted(manifest(spark, table_path, version)["parts"].items()):
        for base in (f"{VISIBLE}{of}", f"{STAGED}{of}", f"{SUPERSEDED}{of}", f"{SUPERSEDED}{of}/rest"):
            fs, folder = filesystem(spark, f"{table_path}/{base}/{part}".rstrip("/"))
            if fs.exists(folder):
                out.setdefault(f"{table_path}/{base}", []).append(f"{table_path}/{base}/{part}".rstrip("/"))
                break
        else:
            raise FileNotFoundError(f"{part or 'the table'} of version {of} is missing under {table_path}")
    return out


def read_table_version(spark: SparkSession, table_path: str, columns: list[str] | None = None,
                       version: str | None = None) -> DataFrame:
    """Read a published state, by default the newest, columns in the given order (partition columns included)."""
    frames = [spark.read.option("basePath", base).parquet(*folders)
              for base, folders in current_folders(spark, table_path, version).items()]
    df = reduce(lambda a, b: a.unionByName(b), frames)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table's content once the new one is complete; returns the table folder."""
    table_path = table_path.rstrip("/")
    publish(df.sparkSession, table_path, stage_table(df, table_path, partition_by))
    return table_path


def store_partitioned(df: DataFrame, table_path: str, partition_col: str = "source") -> str:
    """Write partitioned by one column; null forms its own partition and reads back as null."""
    return write_table(df, table_path, [partition_col])


def reload_partitioned(spark: SparkSession, table_path: str, like: DataFrame) -> DataFrame:
    """Load the table with the columns, order and types of ``like``."""
    df = read_table_version(spark, table_path.rstrip("/"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of every file under the given paths: name, size and modification time.

    A listing of file metadata only, so it is cheap however large the files are.
    """
    import hashlib

    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, root = filesystem(spark, path)
        if not fs.exists(root):
            digest.update(f"{path}:absent".encode())
            continue
        files = fs.listFiles(root, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:16]
