"""Tests that each job with a reference SQL query returns the same schema and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from refreshops.jobs import all_jobs
from refreshops.plans.statements import has_sql_statement
from tests.support import LARGE_DATA_CONF, assert_matches_reference_sql

JOBS = all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    setups = {
        "sample": (spark, sample_dir),
        "odd": (spark, str(data_root / "odd")),
        "awkward": (large_data_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name, tables):
        session, data_dir = setups[tables]
        options = {}
        if name == "catalog_publish":
            options["database"] = f"published_{tables}"
            session.sql(f"CREATE DATABASE published_{tables}")
        assert_matches_reference_sql(
            JOBS[name](session, data_dir, **options), name, data_dir
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_statement(name)])
def test_job_matches_reference_sql(comparisons, data_root, name, tables):
    if tables == "odd" and not (data_root / "odd").exists():
        pytest.skip("there is no copy of the tables with nulls and repeats")
    comparisons[name, tables].result()
