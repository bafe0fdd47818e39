"""Seizure valuation kept current while seizure reports stream in.

Seizure files landing in a folder are read as a stream. A stateful streaming
aggregate keeps, per (country text, drug, reference year), the number of
seizures and their summed kilograms. There is no watermark on purpose: a
report that arrives years late must still update its own year, and the
state is bounded by countries x drugs x years, not by the number of reports.
Every micro-batch receives the complete aggregate, prices it against the
static price table, and writes a new committed version of the valuation, so
a restart from the checkpoint neither loses nor double-counts a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from indicatorlake.plans import seizures
from indicatorlake.sources import store


def seizure_totals_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-key totals of the seizure files landing in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return seizures.seizure_totals(reader.parquet(landing_dir))


def start_seizure_valuation(spark: SparkSession, landing_dir: str, schema: StructType, prices: DataFrame,
                            aliases: DataFrame, output_path: str, checkpoint_path: str,
                            unit_scope: str = "row", max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the valuation stream; each batch commits a new version of the table at ``output_path``."""
    price_sums = seizures.price_totals(prices, unit_scope)

    def publish(totals: DataFrame, batch_id: int) -> None:
        valued = seizures.stamp_losses(seizures.seizure_losses(totals, price_sums), aliases,
                                       names=prices.select("country_territory"))
        store.write_table(valued.withColumn("batch_id", F.lit(batch_id).cast("bigint")), output_path)

    writer = (
        seizure_totals_stream(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
        .queryName(f"seizure_valuation_{abs(hash(output_path)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_valuation(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest committed valuation."""
    return store.read_table_version(spark, output_path).drop("batch_id")
