"""Tests for the helpers that limit task size: batch slicing and salted joins."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kickstand.llm.batches import rebatch_by_bytes, raw_bytes, slice_texts, split_words
from kickstand.llm.corpus import ROWS_PER_SALT, attach_documents, join_groups, row_key
from kickstand.session import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, get_physical_plan, words
from tests.support import bag

TEXTS = st.lists(st.text("ab \t\n\v\f\r\x1c\x85\u00a0é", max_size=40), max_size=12)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_slicing_preserves_words_and_bytes(texts):
    chunks = slice_texts(pa.array(texts, pa.string()), 100)
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    for chunk in chunks:
        actual_words, row_indices = split_words(chunk)
        expected = [
            (row_index, word)
            for row_index, text in enumerate(chunk.to_pylist())
            for word in words(text)
        ]
        assert list(zip(row_indices, actual_words.to_pylist())) == expected
        data, offsets = raw_bytes(chunk)
        assert [
            data[start:end].tobytes().decode()
            for start, end in zip(offsets, offsets[1:])
        ] == chunk.to_pylist()


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_rebatching_is_independent_of_input_batch_size(texts, batch_size):
    table = pa.table({"text": pa.array(texts, pa.string())})
    actual, expected = (
        list(rebatch_by_bytes(table.to_batches(max_rows), 100))
        for max_rows in (batch_size, None)
    )
    assert actual == expected
    assert [text for chunk in actual for text in chunk["text"].to_pylist()] == texts


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    hot_key_count = 200 * ROWS_PER_SALT
    df = session.range(3 * hot_key_count).selectExpr(
        "id", f"if(id < {hot_key_count}, 0, id) AS group"
    )
    groups_df = (
        df.filter("id != 200000").groupBy("group").agg(F.count("*").alias("members"))
    )
    by_partition = join_groups(df, groups_df, ["group"], "id").groupBy(
        F.spark_partition_id()
    )
    counts = by_partition.agg(
        F.count("*"),
        F.count_if(F.col("members") == hot_key_count),
        F.count_if(F.isnull("members")),
    ).collect()
    assert [sum(row[column] for row in counts) for column in (1, 2, 3)] == [
        3 * hot_key_count,
        hot_key_count,
        1,
    ]
    assert max(row[1] for row in counts) < 1.3 * 3 * hot_key_count / 8


def test_attach_documents_shuffles_documents_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = materialize(documents(session, EDGE_CASE_ROWS), "docs")
    joined_df = attach_documents(
        materialize(docs.select(row_key(docs)), "keys"), docs
    ).select("document.*")
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert bag(joined_df) == bag(docs)
