"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the output of the previous one. Its result is materialized as Parquet on the
cluster's shared storage, so losing an executor recomputes at most part of one stage. Extra
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm.decontamination import drop_contaminated
from ringledger.llm.jaccard_join import drop_near_duplicates
from ringledger.llm.line_dedup import drop_repeated_lines
from ringledger.llm.quality_rules import drop_low_quality
from ringledger.llm.source_mixing import apply_mix, standard_mix
from ringledger.llm.tables import read_table
from ringledger.storage.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, too short or repetitive text, or whose source mostly fails the quality rules."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents that become empty as a result."""
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, at 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), words=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting zero, one or two copies of each document, numbered in `copy`."""
    return apply_mix(standard_mix(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
