"""Every job `name` with a reference query `NAME_SQL` must return the same columns and rows as that query."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from ringledger import plans, streaming
from tests.support import assert_matches_sql, run_sql

# Names of the Spark session and data directory fixtures for each setting.
SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward-strained": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def find_jobs_with_sql() -> dict:
    jobs, queries = {}, {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.endswith("_SQL"):
                    queries[name.removesuffix("_SQL").lower()] = member
                elif (
                    inspect.isfunction(member)
                    and "data_dir" in inspect.signature(member).parameters
                ):
                    jobs[name] = member
    return {name: (job, queries[name]) for name, job in jobs.items() if name in queries}


JOBS = find_jobs_with_sql()


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(name, session, data_dir):
        job, query = JOBS[name]
        assert_matches_sql(job(session, data_dir), data_dir, query)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["setting"], case["name"]): pool.submit(
            compare,
            case["name"],
            *map(request.getfixturevalue, SETTINGS[case["setting"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("setting", SETTINGS)
def test_job_matches_reference_sql(comparisons, setting, name):
    comparisons[setting, name].result()


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name for name, (_, query) in JOBS.items() if not run_sql(awkward_dir, query)
    ] == []
