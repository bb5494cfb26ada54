"""Test every exact query against its SQL definition, on both sample and edge-case data."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_matches_reference
from tillhouse.catalogue import all_queries
from tillhouse.sql_definitions import definitions

EXACT_QUERIES = [name for name in all_queries() if name in definitions()]
LAYOUTS = tomllib.loads(Path(__file__).with_name("layouts.toml").read_text())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name: str, data: str) -> None:
        result_df = all_queries()[name](spark.newSession(), data_dirs[data])
        assert_matches_reference(result_df, name, data_dirs[data])
        if name in LAYOUTS:
            assert (
                ", ".join(map(" ".join, result_df.dtypes)).split()
                == LAYOUTS[name].split()
            )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_definition(comparisons, request, name, data):
    comparisons[request.node.name].result()
