"""Tests for physical plans: column pruning, predicate pushdown, and JSON parse and shuffle counts."""

import re

import pytest

from rowtide.plans import inputs, outputs
from rowtide.plans.registry import JOBS
from tests.helpers import get_executed_plan

# Expected (JSON parse count, shuffle count) for each job.
PLAN_BUDGETS = {
    "include_tables": (0, 0),
    "hourly_job_log": (1, 0),
    "change_metadata": (1, 0),
    "decode_time_columns": (1, 0),
    "topic_summary": (0, 1),
    "approx_hot_keys": (0, 1),
    "jobs_as_of_time": (1, 1),
    "changed_columns": (1, 1),
    "reconcile_feed_with_dump": (1, 2),
    "broken_change_chains": (1, 3),
    "offset_gaps": (0, 3),
    "order_lines_price_as_of": (2, 5),
    "job_state_history": (1, 6),
    "job_state_transitions": (1, 5),
}


@pytest.fixture
def plan(spark, sample, monkeypatch):
    """Return a function that plans a job as if its feed were large enough to skip repartitioning."""
    monkeypatch.setattr(inputs, "leaves_cores_idle", lambda scan: False)
    monkeypatch.setattr(outputs, "stored", lambda df, purpose: df)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_executed_plan(JOBS[name](session, sample.folder))


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_parse_and_shuffle_counts_match_budget(plan, name):
    plan_text = plan(name)
    parse_count = sum("from_json" in line for line in plan_text.splitlines())
    assert (parse_count, len(re.findall(r"- Exchange ", plan_text))) == PLAN_BUDGETS[
        name
    ]
    assert not re.search("Python|SinglePartition|NestedLoop|Cartesian", plan_text)


@pytest.mark.parametrize(
    "name",
    ["include_databases", "offset_gaps", "approx_hot_keys", "forecast_feed_volume"],
)
def test_unused_value_column_is_pruned(plan, name):
    schemas = re.findall(r"ReadSchema: (\S+)", plan(name))
    assert schemas and not any("record_value" in schema for schema in schemas)


@pytest.mark.parametrize("name", ["replay_topic", "apply_declared_schema"])
def test_topic_filter_is_pushed_down(plan, name):
    filters = re.findall(r"PushedFilters: \[(.*?)\]", plan(name))
    assert filters and all(
        "EqualTo(topic,hub.shop.orders)" in pushed for pushed in filters
    )
