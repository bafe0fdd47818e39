"""Survey workbooks ingested as they land.

Decoded cells and merged ranges of each landed workbook arrive in a landing
folder, one workbook's files complete in one batch (merges land before the
cells). The cell folder is read as a stream; every micro-batch reshapes and
cleans the workbooks it holds, with the merges of exactly those workbooks,
and commits them as one batch folder of the output table. A replayed batch
writes the same rows again as a newer version of the same batch folder and
readers take one committed version per batch, so a restart from the
checkpoint neither loses nor repeats a workbook. An unknown value token fails
the batch, and the stream, as in batch cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from indicatorlake.plans import survey
from indicatorlake.sources import store
from indicatorlake.sources.sheets import sheet_rows

BATCH_PREFIX = "batch="


def start_survey_ingestion(spark: SparkSession, cells_dir: str, merges_dir: str, cell_schema: StructType,
                           merge_schema: StructType, bounds: DataFrame, aliases: DataFrame, output_path: str,
                           checkpoint_path: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream; each batch's clean rows land under ``output_path/batch=<id>``."""

    def publish(landed: DataFrame, batch_id: int) -> None:
        # A batch cannot prune what it reads, so the landed cells are read once, into sheet rows that all steps share.
        assembled = f"{output_path.rstrip('/')}/_sheet_rows"
        version = store.stage_table(sheet_rows(landed), assembled)
        try:
            cells = store.read_staged(spark, assembled, version)
            books = cells.select("workbook").distinct()
            merges = spark.read.schema(merge_schema).parquet(merges_dir).join(books, "workbook", "left_semi")
            manifest = bounds.join(books, "workbook", "left_semi")
            require_header_rows(cells, manifest)
            rows = survey.survey_observations(cells, merges, manifest, aliases)
            store.write_table(rows, f"{output_path.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}")
        finally:
            store.drop_staged(spark, assembled, version)

    reader = spark.readStream.schema(cell_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(cells_dir)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
        .queryName(f"survey_ingestion_{abs(hash(output_path)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def require_header_rows(cells: DataFrame, manifest: DataFrame) -> None:
    """Fail, naming workbook and sheet, if a batch holds rows of a sheet but not its label and year rows.

    That happens when a workbook's files land apart; its rows would otherwise
    lose their years and indicators.
    """
    sheets = manifest.where("indicator_code is null").select("workbook", "sheet", "header_row")
    at_header = F.when(F.col("row_num").between(F.col("header_row"), F.col("header_row") + 1), F.col("row_num"))
    apart = (
        cells.join(sheets, ["workbook", "sheet"])
        .groupBy("workbook", "sheet").agg(F.count_distinct(at_header).alias("headers"))
        .where("headers < 2").select("workbook", "sheet").collect()
    )
    if apart:
        listed = "; ".join(f"{r['workbook']!r} / {r['sheet']!r}" for r in apart)
        raise ValueError(f"sheet(s) landed without their header rows: {listed}")


def ingested_rows(spark: SparkSession, output_path: str, like: DataFrame | None = None) -> DataFrame:
    """All committed batches of the output table, one version per batch, read in one scan."""
    fs, root = store.filesystem(spark, output_path)
    paths = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(BATCH_PREFIX):
                batch_path = f"{output_path.rstrip('/')}/{name}"
                if store.committed_versions(spark, batch_path):
                    paths += [f for folders in store.current_folders(spark, batch_path).values() for f in folders]
    if not paths:
        if like is None:
            raise FileNotFoundError(f"no committed batch under {output_path}")
        return like.limit(0)
    df = spark.read.parquet(*paths)
    return df.select(*(like.columns if like is not None else df.columns))
