"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, pack.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the schema of ``docs``.
The first stage drops null, empty and very short texts, and the second drops duplicate rows. Extra
columns pass through regardless of their names or null values. Empty input yields an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from rxgradient.llm import decontamination, jaccard, mixing, queries, repetition
from rxgradient.sources.store import Store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return repetition.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    weights = mixing.cycle_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, budget=queries.MIX_BUDGET)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each row's location and checksum."""
    return queries.write_and_list_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet.

    Pass the ``store_dir`` of an interrupted run to resume after its last completed stage.
    """
    store = Store(spark, store_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.exists(name):
            store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
