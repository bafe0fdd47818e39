"""Tables that the text operators keep between their steps, and the Arrow plumbing they share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from indicatorlake.session import workspace_dir


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor never causes
    the whole history to run again, and several readers share one result.
    """
    path = f"{workspace_dir(df.sparkSession)}/text-tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame,
    text_col: str,
    schema: str,
    start: Callable[[], Callable[[list], dict]],
    *,
    binary: bool = False,
    keep_text: bool = False,
) -> DataFrame:
    """Run Python over whole texts in Arrow batches; every other column passes through, the text with ``keep_text``.

    ``start()`` runs once per task and returns a function from a list of
    texts (None for null; bytes with ``binary``) to a dict of the new columns
    named in ``schema``. New columns come last and replace any of their name.
    """
    fields = [f.strip().split(" ")[0] for f in schema.split(",")]
    passed = [c for c in df.columns if c not in fields and (keep_text or c != text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            made = each((texts.cast(pa.binary()) if binary else texts).to_pylist())
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in passed]
            arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in (made[f] for f in fields)]
            yield pa.RecordBatch.from_arrays(arrays, names=passed + fields)

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in passed]
    return df.mapInArrow(run, ", ".join([*kept, schema]))
