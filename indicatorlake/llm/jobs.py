"""Ready-made jobs over a folder of corpus tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicatorlake.llm import byte_bpe, decontamination, licenses, packing, perplexity, pii, sharding, simhash, token_counts, toxicity, vector_codes
from indicatorlake.sources.tables import read_table


def find_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the share of each passage found."""
    return decontamination.find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and perplexity verdict of every document."""
    return perplexity.quality_verdicts(read_table(spark, tables_dir, "documents"))


def digest_byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes decoded from them."""
    return byte_bpe.token_digests(read_table(spark, tables_dir, "documents"), byte_bpe.ranks_file())


def find_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity probabilities and verdict of every document."""
    return toxicity.find_toxic(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def find_license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents, by paragraph."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(read_table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document against a limit of 2,048."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), token_counts.tokenizer_file())


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read_table(spark, tables_dir, "documents"))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes over all documents."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-part code of every embedding, with what the code loses."""
    return vector_codes.code_errors(read_table(spark, tables_dir, "embeddings"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, end_id=2)
