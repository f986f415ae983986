"""Every job that has a plain SQL reference query returns the same rows as that query."""

import pytest

from optionledger.jobs import JOBS
from optionledger.plans.plain_sql import load_plain_sql
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    collect_rows,
    run_checks_concurrently,
    settings,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_plain_sql(job)]
# Reports that return rows even for empty input.
FIXED_ROW_COUNTS = {
    "approx_vehicles_per_option": 1,
    "base_field_profile": 6,
    "layer_reconciliation": 3,
}

# Results must not depend on these settings. The edge-case tables span the start of DST in this zone.
NON_DEFAULT_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Europe/Berlin",
}


def count_checked_rows(spark, name: str, folder: str) -> int:
    job = JOBS[name]
    result_df = job(spark, folder)
    return (
        assert_matches_sql(result_df, job, folder)
        if name in JOBS_WITH_SQL
        else len(collect_rows(result_df))
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_dir):
    return run_checks_concurrently(
        request, lambda name: count_checked_rows(spark, name, data_dir)
    )


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_CONFIG | NON_DEFAULT_SESSION_CONFIG):
        return run_checks_concurrently(
            request, lambda name: count_checked_rows(spark, name, odd_dir)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_checks_concurrently(
        request, lambda name: count_checked_rows(spark, name, empty_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_sample_tables(on_sample_tables, name):
    assert on_sample_tables[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_on_edge_case_tables_with_large_data_config(on_odd_tables, name):
    assert on_odd_tables[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == FIXED_ROW_COUNTS.get(name, 0)
