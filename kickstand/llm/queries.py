"""Queries that run each corpus operator over a full dataset table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.corpus import in_fold, read_documents, read_pages
from kickstand.llm.credentials import STRONG_KINDS, find_secrets
from kickstand.llm.encoding import Encoder, WordEncoder, ids_crc32, tokenizer_file
from kickstand.llm.exact import mark_exact_duplicates
from kickstand.llm.language import LanguageModel, fit_language_model, predicted_language
from kickstand.llm.mixing import MixConfig, plan_mix
from kickstand.llm.packing import pack_documents
from kickstand.llm.repetition import measure_repetition
from kickstand.llm.scoring import score_documents
from kickstand.llm.simhash import mark_near_duplicates
from kickstand.llm.templates import extract_main_text
from kickstand.llm.token_store import TokenStore
from kickstand.session import new_scratch_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
VOCABULARY = "word_bpe_49k.json"
END_ID = 2

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_claim AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER by_claim = 1 AS kept, text_sha256
FROM digests
WINDOW by_claim AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    prediction = predicted_language(corpus_language_model(docs)).alias("found")
    return docs.select(
        "doc_id", _is_language_test_row().alias("held_out"), prediction
    ).select("doc_id", "held_out", "found.*")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the kinds that need no paired match."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under byte and word models trained on six sevenths of the corpus."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(2, 7))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    marked = mark_near_duplicates(read_documents(spark, data_dir))
    return marked.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its shard assignments."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIX)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_documents(spark, data_dir)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_pages(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store, read it back, and return the offset and checksum of each document's token ids."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens")).write(
        read_documents(spark, data_dir), corpus_encoder()
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32")
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return measure_repetition(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding the held-out test documents."""
    return fit_language_model(docs.filter(~_is_language_test_row()))


def corpus_encoder() -> Encoder:
    """Return the encoder for the training vocabulary."""
    return WordEncoder(tokenizer_file(VOCABULARY), END_ID)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece's token ids with their length and checksum."""
    return pack_documents(docs, corpus_encoder()).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def _is_language_test_row() -> Column:
    return in_fold(2, 4)
