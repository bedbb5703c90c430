"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the shared directory,
so losing an executor only reruns a few tasks of one stage. Edge cases are handled as documented by the operators in
`kickstand.llm`, and columns outside the `documents` schema pass through every stage except the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.llm.corpus import read_documents
from kickstand.llm.exact import drop_exact_duplicates
from kickstand.llm.language import filter_by_language
from kickstand.llm.mixing import mix_documents
from kickstand.llm.queries import TRAINING_MIX, corpus_language_model, training_pieces
from kickstand.llm.simhash import drop_near_duplicates
from kickstand.session import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no single language covering at least half of the text.

    The language model is trained on the `lang` labels. If no row is labelled, only the first two filters apply.
    """
    return filter_by_language(docs, corpus_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. Null and blank texts count as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, meets its target weight. Drop texts with no words."""
    return mix_documents(docs, TRAINING_MIX).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their ids. A document is packed once per occurrence in the mix."""
    return training_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents and return the final result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
