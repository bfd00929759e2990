"""Every job with a reference SQL query matches it on generated, edge-case and empty inputs."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from issuemill import plans, streaming
from issuemill.cli import discover_jobs
from tests.support import assert_matches_sql, write_tables

JOBS = discover_jobs()

STATEMENTS = {
    name.lower(): statement
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    folders = {
        "generated": str(data_dir / "sf0.001"),
        "odd": odd_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def compare(job, dataset):
        assert_matches_sql(
            JOBS[job](spark, folders[dataset]), folders[dataset], STATEMENTS[job]
        )

    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
