"""Check that every plan with a reference SQL query returns the same rows as that query."""

import inspect
import re

import pytest

from playtally.plans.catalog import discover_plans
from playtally.plans.expected import expected_sql
from playtally.sources import folders
from tests.awkward_data import COLUMNS, write_table
from tests.helpers import assert_rows, plan_text, run_sql

PLANS_WITH_SQL = [
    pytest.param(plan, id=name)
    for name, plan in discover_plans().items()
    if expected_sql(plan)
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|collect_list|collect_set"
)


def run(spark, plan, data_dir):
    """Run a plan, shortening its processing-time trigger interval if it has one."""
    trigger_kwargs = (
        {"interval": "1 second"}
        if "interval" in inspect.signature(plan).parameters
        else {}
    )
    return plan(spark, str(data_dir), **trigger_kwargs)


def check(spark, plan, data_dir):
    intermediate_plans = []
    original_store = folders._store

    def record_plan_and_store(df, *args):
        intermediate_plans.append(plan_text(df))
        return original_store(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "_store", record_plan_and_store)
        result = run(spark, plan, data_dir)
        expected = run_sql(data_dir, expected_sql(plan))
    assert result.columns == expected.column_names
    assert_rows(result, expected)
    assert not re.findall(
        UNSCALABLE_OPERATORS, "".join([*intermediate_plans, plan_text(result)])
    )


@pytest.mark.parametrize("plan", PLANS_WITH_SQL)
def test_plan_matches_sql_on_game_data(spark, data_root, plan):
    check(spark, plan, data_root / "sf0.01")


@pytest.mark.parametrize("plan", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_dir, no_broadcast, plan
):
    check(spark, plan, awkward_dir)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("sql_event_distribution", {"event_type"}),
        ("global_metrics", {"event_type", "user_id", "user_a", "purchase_value"}),
        ("user_country_latest", {"event_type", "user_id", "country", "event_time"}),
        (
            "matches_by_country_asof",
            {"event_type", "user_id", "user_a", "country", "event_time"},
        ),
        ("win_streaks", {"event_type", "user_a", "user_b", "winner", "event_time"}),
    ],
)
def test_plan_scans_history_once_with_column_pruning(spark, awkward_dir, name, columns):
    [read_schema] = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_text(discover_plans()[name](spark, str(awkward_dir))),
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_name in COLUMNS:
        write_table(folder, table_name, [])
    return folder


@pytest.mark.parametrize("plan", discover_plans().values(), ids=discover_plans())
def test_plan_handles_empty_tables(spark, empty_dir, plan):
    if expected_sql(plan):
        check(spark, plan, empty_dir)
    else:
        assert run(spark, plan, empty_dir).isEmpty()
