"""Check that every named query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airlag import portable_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.conftest import LARGE_TABLE_SETTINGS, configured
from tests.made_up import EdgeCaseTables, write_tables
from tests.named_queries import queries_with_sql

QUERIES = queries_with_sql()
# The edge-case dataset also exercises the large-table query plans and a time zone with a fractional-hour offset.
SETTINGS = {
    "odd": {**LARGE_TABLE_SETTINGS, "spark.sql.session.timeZone": "Asia/Kathmandu"}
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected comparisons on one dataset. They run concurrently because each leaves most cores idle."""
    dataset, data_dir = request.param, sample_dir
    if dataset != "sample":
        generator = EdgeCaseTables(seed=1) if dataset == "odd" else None
        data_dir = write_tables(tmp_path_factory.mktemp(dataset), sample_dir, generator)

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), portable_sql.load(name), data_dir
        )

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with configured(spark, SETTINGS.get(dataset, {})), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "other", [[(1, 0.5001)], [(2, 0.5)], [(1, None)], [(1.0, 0.5)], [(1, 0.5)] * 2, []]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5)], other)
