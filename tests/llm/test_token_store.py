"""Test that token files round-trip in order and that their layout supports selective reads."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kickstand.llm.queries import corpus_encoder
from kickstand.llm.token_store import Layout, TokenStore
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    document,
    documents,
    get_physical_plan,
    prose,
    token_ids,
)

ROWS = [document(1000 - seed, prose(seed, 150)) for seed in range(600)] + EDGE_CASE_ROWS
SMALL_LAYOUT = Layout(
    shard_text_bytes=500_000, row_group_bytes=20_000, page_bytes=4_000, page_documents=8
)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    layout = replace(SMALL_LAYOUT, encoding=request.param)
    store = TokenStore(spark, str(store_dir)).write(
        with_conflicting_columns(documents(spark, ROWS)), corpus_encoder(), layout
    )
    return store, sorted(store_dir.glob("tokens/*.parquet")), request.param


def test_round_trip_is_sorted_across_files(written):
    store, files, _ = written
    actual = sorted(store.read().collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (row[0], *token_ids(row[1])) for row in ROWS
    )
    assert [row.start for row in actual] == [0] + [
        row.start + row.n_tokens for row in actual[:-1]
    ]
    assert all(row.n_tokens == len(row.ids) for row in actual)
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual]
        == [*sorted(row[0] for row in ROWS if row[0]), None, None]
    )


def test_files_use_configured_encoding_row_groups_and_page_indexes(written):
    _, files, encoding = written
    footers = list(map(pq.read_metadata, files))
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > 2 * len(files) > 2
    for row_group in row_groups:
        doc_id_column = row_group.column(0)
        ids_column = row_group.column(row_group.num_columns - 1)
        assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
            encoding
        ] in ids_column.encodings
        assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_reads_arbitrary_token_ranges(written):
    store, files, _ = written
    stream = [
        token
        for file in files
        for ids in pq.read_table(file)["ids"].to_pylist()
        for token in ids
    ]
    for start, end in (
        (0, 1),
        (5000, 5007),
        (1234, len(stream) - 9),
        (len(stream), len(stream) + 5),
    ):
        chunks = sorted(
            store.read_tokens(start, end).collect(), key=lambda row: row.start
        )
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:end]


def test_metadata_read_prunes_token_column_and_pushes_down_filters(written):
    plan = get_physical_plan(written[0].read().filter("doc_id = 700").drop("ids"))
    assert "EqualTo(doc_id,700)" in plan and "array<int>" not in plan


def test_store_is_never_overwritten(spark, written):
    with pytest.raises(AnalysisException, match="already exists"):
        written[0].write(documents(spark, ROWS[:1]), corpus_encoder())
