"""Tests that exact deduplication matches the reference SQL regardless of which texts are heavy hitters."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from kickstand.llm.corpus import DOCUMENTS
from kickstand.llm.exact import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from kickstand.llm.queries import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    document,
    documents,
    get_physical_plan,
    prose,
)
from tests.support import make_arrow_table, bag, make_dataframe

# A third of the rows share one text, in four whitespace variants. A non-breaking space does not count as whitespace.
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        document(
            100 + n, "hot" + " " * (n % 4) + "🛴" if n % 3 == 0 else prose(n % 70, 3)
        )
        for n in range(150)
    ),
    *[document(50, "hot \t\n🛴")] * 2,
    document(None, "hot   🛴"),
    document(1, "hot\u00a0🛴"),
]


@pytest.mark.parametrize("counters", [1, 5, 4096])
def test_mark_exact_duplicates_matches_reference_sql(spark, counters):
    with duckdb.connect() as connection:
        connection.register("documents", make_arrow_table(ROWS, DOCUMENTS))
        expected = Counter(connection.sql(EXACT_DUPLICATES_SQL).fetchall())
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), counters
    )
    assert bag(marked_df) == expected
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(marked_df))


@pytest.mark.parametrize("counters", [1, 5])
def test_deduplication_keeps_longest_text_then_lowest_id(spark, counters):
    ranked = sorted(
        ROWS,
        key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0),
        reverse=True,
    )
    expected_by_text = {
        re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""): row for row in ranked
    }
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs, counters)
    assert (deduped_df.columns, bag(deduped_df, *docs.columns[:5])) == (
        docs.columns,
        Counter(expected_by_text.values()),
    )


def test_heavy_hitter_duplicates_span_multiple_partitions(spark):
    marked_df = mark_exact_duplicates(documents(spark, ROWS), counters=5).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in marked_df.collect() if row.keep_id == 50}) > 1


def test_misra_gries_error_bound_holds_after_two_level_merge(spark):
    rng, counters = random.Random(1), 9
    items = [(rng.randrange(150), int(rng.paretovariate(0.6))) for _ in range(20_000)]
    summary = dict(
        misra_gries(
            make_dataframe(spark, items, "chunk int, digest bigint"), counters
        ).collect()
    )
    assert 0 < len(summary) <= counters
    for digest, count in Counter(digest for _, digest in items).items():
        assert count - len(items) / (counters + 1) <= summary.get(digest, 0) <= count
