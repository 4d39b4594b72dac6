"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last pass their input columns through unchanged, regardless of name. The first stage drops null and empty
texts as too short. Null ids and sources are preserved, duplicate rows are reduced to one, and an empty corpus
produces an empty result. See the operators in ``lanewise.llm`` for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import Folder, StagingFolder
from lanewise.llm import bpe, exact_dedup, mixing, near_dedup, quality_rules
from lanewise.llm.corpus import read_table
from lanewise.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary
from lanewise.session import shared_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a mostly low-quality source."""
    return quality_rules.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80 percent overlap in five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that word counts per source follow the weights 1, 2, 3, 1, 2, 3, etc."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with BPE and return its token ids and decoded text."""
    encoded = bpe.encode(docs, load_default_vocabulary(), with_decoded=True)
    return encoded.select("doc_id", "source", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Intermediate results are staged as Parquet in the shared directory. Each is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir)
    previous_staging = None
    *intermediate_stages, (_, last_stage) = STAGES
    for _, stage in intermediate_stages:
        output_df = stage(spark, docs, sf_dir)
        staging = StagingFolder(Folder(spark, shared_dir(spark)))
        output_df.write.parquet(staging.path)
        if previous_staging:
            previous_staging.remove()
        docs = spark.read.schema(output_df.schema).parquet(staging.path)
        previous_staging = staging
    return last_stage(spark, docs, sf_dir)
