"""Tests that every job with reference SQL matches the result of running that SQL in DuckDB.

Jobs mostly wait on tables this small, so each test's cases are submitted up front to a thread pool.
"""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from meterline.jobs import all_jobs, get_job_sql
from meterline.sources.tables import STANDARD_TABLES, table_path
from tests.helpers import NO_BROADCAST, assert_matches_sql

JOBS = all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
SUPERVISED_JOB_PREFIXES = ("predict_", "impute_payment_type")


@pytest.fixture(scope="module")
def pool():
    executor = ThreadPoolExecutor(4)
    yield executor, {}
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def run_ahead(request, spark, pool):
    """Submit `check(name, session)` for a test's selected cases and wait for the current case."""
    executor, futures = pool

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                name = case.callspec.params["name"]
                futures[case.nodeid] = executor.submit(check, name, spark.newSession())
        futures[request.node.nodeid].result()

    return run


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, awkward_dir):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in STANDARD_TABLES:
        schema = pq.read_schema(table_path(awkward_dir, name))
        pq.write_table(schema.empty_table(), table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(run_ahead, sample_dir, name):
    run_ahead(lambda name, session: assert_matches_sql(JOBS[name], session, sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    run_ahead, awkward_dir, name
):
    def check(name, session):
        for setting in NO_BROADCAST.items():
            session.conf.set(*setting)
        assert_matches_sql(JOBS[name], session, awkward_dir)

    run_ahead(check)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_raise_only_for_supervised_jobs(run_ahead, empty_dir, name):
    def check(name, session):
        job = JOBS[name]
        if name in JOBS_WITH_REFERENCE_SQL:
            assert_matches_sql(job, session, empty_dir)
        elif name.startswith(SUPERVISED_JOB_PREFIXES):
            with pytest.raises(ValueError, match="no trips to learn from"):
                job(session, empty_dir)
        elif name == "approx_dictionary_sizes":
            assert {row["estimate"] for row in job(session, empty_dir).collect()} == {0}
        else:
            assert job(session, empty_dir).isEmpty()

    run_ahead(check)
