"""Corpus readers, row keys and salted joins to group-level data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Target rows per salt bucket. The bucket count per group is capped at a level that saturates any cluster.
ROWS_PER_SALT = 500
_MAX_SALTS = 1 << 16

# Salt only the largest groups to bound the broadcast size. Any group past this limit has under 1/100,000 of all rows.
_MAX_SALTED_GROUPS = 100_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents of a dataset."""
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages of a dataset."""
    return spark.read.schema(PAGES).parquet(f"{data_dir}/pages.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key(docs: DataFrame) -> Column:
    """Build a compact row key so that operators can select rows without shuffling their text.

    Keys sort by `doc_id`, nulls last. Content hashes distinguish rows that share an id.
    """
    metadata_json = F.to_json(
        F.struct(*(_quoted_column(name) for name in docs.columns if name != "text"))
    )
    hashes = F.xxhash64("text", F.isnull("text")).alias("text_hash"), F.hash(
        metadata_json
    ).alias("others_hash")
    return F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", *hashes).alias(
        "row_key"
    )


def document_struct(docs: DataFrame) -> Column:
    """Nest all columns in a `document` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(_quoted_column, docs.columns)).alias("document")


def attach_documents(selected_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of `selected_df` to its `document` struct by `row_key`."""
    # Flat key columns let the join reuse the deduplication shuffle. A struct key would require a second shuffle.
    keys = {
        f"key_{name}": F.col(f"row_key.{name}")
        for name in ("is_unnamed", "text_hash", "others_hash")
    }
    keys["key_id"] = F.coalesce("row_key.doc_id", F.lit(0))
    deduped_df = (
        docs.select(row_key(docs), document_struct(docs))
        .withColumns(keys)
        .drop("row_key")
        .dropDuplicates(list(keys))
    )
    return selected_df.withColumns(keys).join(deduped_df, list(keys)).drop(*keys)


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join rows to a DataFrame with one row per group, salting the join keys to handle skew.

    The `members` column of `groups` holds each group's row count. Large groups are salted by hashing the `salt_by`
    column of `rows`. Join keys must be fixed-width because the keys of large groups are broadcast.
    """
    num_salts = F.least(
        F.ceil(F.col("members") / ROWS_PER_SALT), F.lit(_MAX_SALTS)
    ).alias("salts")
    hot_keys = (
        groups.filter(F.col("members") > ROWS_PER_SALT)
        .orderBy(F.desc("members"), *keys)
        .limit(_MAX_SALTED_GROUPS)
    )
    hot_keys = F.broadcast(hot_keys.select(*keys, num_salts))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .fillna({"salts": 1})
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(salt_by), "salts"))
    replicated_groups = with_salt(
        groups, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return salted_rows.join(replicated_groups, [*keys, "salt"], "left").drop("salt")


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
