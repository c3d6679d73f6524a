"""Check that each query with a reference SQL implementation matches it on every dataset."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from carryrisk.plans.catalog import named_queries
from carryrisk.workspace import ensure_shared_folder
from tests.support import CLUSTER_SETTINGS, assert_matches_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


QUERIES = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset and return their futures by query name.

    Single-threaded planning dominates the runtime of small queries, so they run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    for setting in CLUSTER_SETTINGS.items() if request.param == "awkward" else ():
        session.conf.set(*setting)
    ensure_shared_folder(session)

    def compare(query):
        assert_matches_sql(query(session, data_dir), data_dir, get_reference_sql(query))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream") else batch_pool).submit(
                compare, QUERIES[name]
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
