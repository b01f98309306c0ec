"""Tests that built-in jobs with exact results match their brute-force and SQL references."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.plans import (
    audits_sql,
    decoding_sql,
    landing_sql,
    replication_sql,
    routing_sql,
    streams_sql,
    upkeep_sql,
)
from rowtide.plans.registry import JOBS
from tests.brute_force import audits, decoding, jobs, recovery, shop
from tests.brute_force.feeds import compact, load_json
from tests.helpers import assert_same_rows, collect_dicts, run_sql, arrow_to_tuples

BRUTE_FORCE_BY_NAME = {
    name: function
    for module in (audits, decoding, jobs, recovery, shop)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name in JOBS
}

SQL_MODULES = (
    audits_sql,
    decoding_sql,
    landing_sql,
    replication_sql,
    routing_sql,
    streams_sql,
    upkeep_sql,
)
SQL_BY_NAME = {
    name.removesuffix("_SQL").lower(): statement
    for module in SQL_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}

# These jobs have no single exact result, so other modules test their properties or accuracy.
TESTED_BY_PROPERTY = {
    "publish_row_events",
    "snapshot_job_table",
    "snapshot_database",
    "rekey_by_customer",
    "sample_row_histories",
    "approx_changed_rows",
    "approx_record_quantiles",
    "approx_hot_keys",
    "predict_job_failure",
    "predict_job_duration",
    "forecast_feed_volume",
    "detect_feed_anomalies",
    "suggest_table_specs",
}


def test_every_job_has_test_coverage():
    assert set(JOBS) == BRUTE_FORCE_BY_NAME.keys() | TESTED_BY_PROPERTY
    assert SQL_BY_NAME.keys() <= BRUTE_FORCE_BY_NAME.keys()


def comparable_rows(df):
    """Collect rows as tuples, normalising the JSON escaping in ``*_json`` columns."""
    return [
        tuple(
            compact(load_json(v)) if v and name.endswith("_json") else v
            for name, v in row
        )
        for row in map(dict.items, collect_dicts(df))
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, hostile, sample):
    """Yield futures for the columns and rows of the selected jobs.

    The jobs mostly wait on Spark, so they are submitted up front to a thread pool.
    """

    def run_job(name, tables):
        result_df = JOBS[name](spark.newSession(), tables.folder)
        return result_df.columns, comparable_rows(result_df)

    dataset_by_test = {
        test_job_on_hostile_data: hostile,
        test_job_on_sample_data: sample,
    }
    selected_tests = (
        item for item in request.session.items if item.function in dataset_by_test
    )
    cases = [
        (item.callspec.params["name"], dataset_by_test[item.function])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(BRUTE_FORCE_BY_NAME))
def test_job_on_hostile_data(outcomes, hostile, name):
    _, rows = outcomes[name, hostile].result()
    assert_same_rows(rows, BRUTE_FORCE_BY_NAME[name](hostile))


@pytest.mark.parametrize("name", sorted(BRUTE_FORCE_BY_NAME))
def test_job_on_sample_data(outcomes, sample, name):
    columns, rows = outcomes[name, sample].result()
    assert_same_rows(rows, BRUTE_FORCE_BY_NAME[name](sample))
    if name in SQL_BY_NAME:
        sql_result = run_sql(SQL_BY_NAME[name], sample.folder)
        assert columns == sql_result.column_names
        assert_same_rows(rows, arrow_to_tuples(sql_result))
