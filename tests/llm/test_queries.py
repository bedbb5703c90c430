"""End-to-end tests for the full-table queries and the pipeline, on sample data and empty input."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kickstand.llm import queries
from kickstand.llm.corpus import DOCUMENTS, PAGES
from kickstand.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    crc,
    document,
    documents,
    prose,
    token_ids,
    words,
)
from tests.llm.test_credentials import strong_spans
from tests.llm.test_repetition import reference_repetition_metrics
from tests.llm.test_scoring import reference_scores
from tests.llm.test_simhash import NEAR_DUPLICATES, reference_components
from tests.support import make_arrow_table, bag, data_dir, side_by_side


def table(name: str, scale: str = "sf0.001") -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()
    )


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def check_language_id(actual, docs):
    assert [row.held_out for row in actual] == [is_held_out(doc[0], 4) for doc in docs]
    assert (
        np.mean(
            [row.lang_pred == doc[2] for row, doc in zip(actual, docs) if row.held_out]
        )
        >= 0.95
    )


def check_secret_scan(actual, docs):
    for row, (doc_id, text, *_) in zip(actual, docs, strict=True):
        spans = strong_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row == (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized_spans,
        )


def check_model_scores(actual, docs):
    expected = reference_scores([(doc[1], is_held_out(doc[0], 7)) for doc in docs])
    assert [row[2:6] for row in actual] == [pytest.approx(row) for row in expected]
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 3


def check_near_duplicates(actual, docs):
    assert actual == [
        (doc_id, f"{fingerprint % 2**64:016x}", *component)
        for doc_id, fingerprint, *component in reference_components(docs)
    ]


def check_source_mix(actual, docs):
    assert [row.size for row in actual] == [len(words(doc[1])) for doc in docs]
    targets = {doc[3]: row.target for row, doc in zip(actual, docs)}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in actual))
    for source, target in targets.items():
        source_rows = [row for row, doc in zip(actual, docs) if doc[3] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)


def check_packed_sequences(actual, docs):
    tokens_by_doc = {doc[0]: token_ids(doc[1]) for doc in docs}
    positions = Counter()
    for row in actual:
        assert (row.start, row.doc_tokens) == (
            positions[row.doc_id],
            len(tokens_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == crc(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset + row.length <= 4096
        positions[row.doc_id] += row.length
    assert positions == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert len({row.sequence_id for row in actual}) == -(-positions.total() // 4096)


def check_page_texts(actual, _):
    for row, (page_id, url, page) in zip(actual, table("pages"), strict=True):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert row == (page_id, url, text, len(text))


def check_token_files(actual, docs):
    tokenized_docs = [token_ids(doc[1]) for doc in docs]
    offsets = np.cumsum([0, *map(len, tokenized_docs)])
    assert actual == [
        (doc[0], offset, len(tokens), crc(tokens))
        for doc, offset, tokens in zip(docs, offsets, tokenized_docs)
    ]


def check_repetition_rules(actual, docs):
    assert [row[1:7] for row in actual] == [
        reference_repetition_metrics(doc[1]) for doc in docs
    ]
    assert np.mean([row.kept for row in actual if not row.base_failed]) > 0.95


def check_exact_duplicates(actual, docs):
    with duckdb.connect() as connection:
        connection.register("documents", make_arrow_table(docs, DOCUMENTS))
        assert actual == sorted(connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall())


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in globals().items()
    if name.startswith("check_")
}
CASES = [(data, name) for name in CHECKS for data in ("sample", "empty")] + [
    ("empty", "pipeline")
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("no-corpus")
    for name, ddl in (("documents", DOCUMENTS), ("pages", PAGES)):
        pq.write_table(make_arrow_table([], ddl), empty_dir / f"{name}.parquet")

    def run_case(data: str, name: str) -> None:
        query = corpus_pipeline.run if name == "pipeline" else getattr(queries, name)
        if data == "empty":
            assert query(spark, str(empty_dir)).collect() == []
        else:
            CHECKS[name](
                sorted(query(spark, data_dir("sf0.001")).collect()), table("documents")
            )

    with side_by_side(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query(outcomes, data, name):
    outcomes[data, name].result()


def test_each_pipeline_stage_applies_its_transformation(spark):
    clean_rows = [
        document(200 + n, prose(200 + n, 80, lang), lang, lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_DUPLICATES,
        *clean_rows,
        document(300, clean_rows[0][1].replace(" ", "", 1)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"), name)
        assert docs.columns == columns
        stage_outputs.append(bag(docs, *columns[:5]))
    language_filtered, exact_deduped, near_deduped, mixed = stage_outputs

    assert not {row[0] for row in language_filtered} & {-5, 2, 3, 7}
    assert {row[0] for row in language_filtered - exact_deduped} >= {6, 300}
    assert set(near_deduped) == {
        row
        for row, reference in zip(
            exact_deduped, reference_components(list(exact_deduped))
        )
        if row[0] == reference[2]
    }
    assert set(clean_rows) < set(near_deduped) < set(exact_deduped)
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids(row[1])) for row in mixed.elements()
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row[0] for row in mixed.elements()
    )
