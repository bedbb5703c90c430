"""Test that every deterministic job matches its reference SQL and that every job handles empty input."""

from __future__ import annotations

import pytest

from kickstand import specs
from kickstand.catalog import QUERIES
from tests.support import assert_same_rows, data_dir, run_sql, side_by_side

QUERIES_WITH_SQL_SPECS = [name for name in QUERIES if name in specs.names()]
CASES = [
    (data, name) for data in ("sample", "awkward") for name in QUERIES_WITH_SQL_SPECS
] + [("empty", name) for name in QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_data, empty_data):
    dataset_dirs = {
        "sample": data_dir("sf0.001"),
        "awkward": awkward_data,
        "empty": empty_data,
    }

    def compare(data: str, name: str) -> None:
        result_df = QUERIES[name](spark, dataset_dirs[data])
        if name in QUERIES_WITH_SQL_SPECS:
            assert_same_rows(
                result_df, run_sql(specs.statement(name), dataset_dirs[data])
            )
        else:
            assert result_df.collect() == []

    with side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
