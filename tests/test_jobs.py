"""Check every job's output on sample, edge-case and empty tables, and on the code paths for large inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from molkin.registry import all_jobs
from tests.expectations import check_result
from tests.helpers import LOW_LIMIT_SETTINGS

# Scenario name -> (fixture providing the input tables, Spark session config).
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "odd": ("odd_dir", {}),
    "as_if_huge": ("odd_dir", LOW_LIMIT_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    """Yield the scenario's data directory and a future for each selected job.

    Jobs run concurrently because query planning dominates their runtime on small inputs.
    """
    fixture_name, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    jobs = all_jobs()
    for key, value in settings.items():
        session.conf.set(key, value)

    def run_job(name):
        return jobs[name](session, data_dir).toArrow()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            p["name"]: pool.submit(run_job, p["name"])
            for p in selected
            if p["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_jobs())
def test_job_output_matches_expected(runs, name):
    data_dir, futures = runs
    check_result(name, futures[name].result(), data_dir)
