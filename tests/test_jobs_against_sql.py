"""Tests that each book-trade job with a reference SQL query exactly matches DuckDB's result."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from snapwake import booktrade
from snapwake.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import assert_matches_sql, settings

# Force the hot-key paths, disable size-based broadcasts, enable case sensitivity
# and use a non-UTC time zone.
ADVERSARIAL_SPARK_CONF = {
    HOT_ROWS_SETTING: "4",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def collect_jobs_with_sql() -> dict:
    jobs = {}
    for module in pkgutil.iter_modules(booktrade.__path__, f"{booktrade.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith(".shared_sql"):
            statements = vars(importlib.import_module(module.name))
            functions = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, job in functions.items():
                if callable(job) and name.upper() in statements:
                    jobs[name] = job, statements[name.upper()]
    return jobs


JOBS = collect_jobs_with_sql()


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def checks(request, spark, data_root, tmp_path_factory):
    """Yield a mapping from each selected job's name to the future for its SQL comparison.

    The comparisons run concurrently because jobs this small spend most of their time waiting.
    """
    if request.param == "given":
        data_dir = f"{data_root}/sf0.001"
    else:
        rows = (
            generate_edge_case_rows(seed=1, runs=14)
            if request.param == "awkward"
            else {}
        )
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), rows)

    def check_job(name):
        job, sql = JOBS[name]
        assert_matches_sql(job(spark, data_dir), sql, data_dir)

    items = request.session.items
    cases = [item.callspec.params for item in items if "checks" in item.fixturenames]
    selected_jobs = [case["name"] for case in cases if case["checks"] == request.param]
    with settings(spark, ADVERSARIAL_SPARK_CONF if request.param == "awkward" else {}):
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(check_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
