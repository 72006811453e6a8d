"""Tests for the CLI. The URIs and the malformed payload are synthetic."""

import inspect
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from playtally.analytics.catalog import EVENT_REPORTS
from playtally.analytics.ranges import DatedReport, LocatedReport
from playtally.cli import COMMANDS, build_parser, main, pop_session_settings
from playtally.functions.utc import DAY, timestamp_literal
from playtally.operators.decoding import decode
from playtally.plans.workspace import Workspace
from playtally.schemas import EVENT_COLUMNS
from playtally.sources.dataset import Dataset
from tests.helpers import (
    assert_rows,
    events,
    init,
    match,
    messages,
    purchase,
    collect_rows,
)


@pytest.fixture
def raw(spark, space):
    topic = space.topic("raw")
    topic.send(
        messages(spark, init("u"), purchase("u", 2.5), match("u", "v"), "junk"), "all"
    )
    return topic.path


def run(command, *flags, **settings):
    main(
        [
            command,
            *flags,
            *(
                f"--{name.replace('_', '-')}={value}"
                for name, value in settings.items()
            ),
        ]
    )


def make_folder_paths(space, *names):
    return {name: space.path(name) for name in names}


@pytest.mark.parametrize("name", COMMANDS)
def test_command_settings_match_job_signature(name):
    command = COMMANDS[name]
    settings = set(f"{command.required} {command.optional}".split())
    job_params = settings - {
        "catalog_uri",
        "warehouse",
        "s3_endpoint",
        "complete_until",
        "plugins",
    }
    inspect.signature(command.action).bind(**dict.fromkeys(job_params))
    assert name in build_parser().format_help()


def test_raw_topic_to_sql_query_end_to_end(space, raw, tmp_path, capsys):
    table = space.table_name("events")
    (tmp_path / "rules.yaml").write_text("rules: [{type: uppercase, field: country}]")
    run(
        "raw-to-table",
        "--once",
        source=raw,
        table=table,
        **make_folder_paths(space, "clean", "quarantine", "checkpoint"),
    )
    run("merge", source=space.path("clean"), table=table)
    run("reclean", table=table, rules=tmp_path / "rules.yaml")
    run("compact", table=table)
    run(
        "sql",
        table=table,
        statement=f"SELECT concat(count(*), ' in ', max(country)) FROM {table}",
    )
    assert "3 in PORTUGAL" in capsys.readouterr().out


def test_raw_topic_to_live_report_end_to_end(space, raw, capsys):
    paths = make_folder_paths(space, "clean", "quarantine", "checkpoint", "output")
    run(
        "raw-to-metrics",
        source=raw,
        complete_until="2025-03-04",
        files_per_trigger=1,
        **paths,
    )
    assert "  Portugal: 2.5\n" in capsys.readouterr().out


def test_copies_topic_and_loads_postmatch_reports(spark, space, raw):
    sides_table = space.table_name("sides")
    run("copy", "--once", source=raw, **make_folder_paths(space, "sink", "checkpoint"))
    run(
        "load-postmatch",
        "--once",
        source=space.path("sink"),
        sides=sides_table,
        checkpoint=space.path("loader"),
    )
    assert_rows(space.topic("sink").read(), space.topic("raw").read())
    assert_rows(
        spark.table(sides_table).select("user_id", "won"), [("u", True), ("v", False)]
    )


def test_reads_settings_from_environment_variables(raw, monkeypatch, capsys):
    monkeypatch.setenv("PLAYTALLY_SOURCE", raw)
    run("daily-users")
    assert "|2025-03-03|PT" in capsys.readouterr().out


def test_clean_fails_fast_on_unknown_rule_type(raw, tmp_path, capsys):
    (tmp_path / "rules.yaml").write_text("rules: [{type: shout, field: country}]")
    paths = {name: tmp_path / name for name in ("sink", "quarantine", "checkpoint")}
    with pytest.raises(SystemExit):
        run("clean", "--once", source=raw, rules=tmp_path / "rules.yaml", **paths)
    assert "shout" in capsys.readouterr().err
    assert not any(path.exists() for path in paths.values())


PLUGIN = """
from pyspark.sql import functions as F
from playtally.functions.json_values import JsonValue
from playtally.operators.rules import rule_type

@rule_type("backwards")
def backwards(value):
    return JsonValue.of_text(F.reverse(value.text))
"""


def test_clean_applies_plugin_rule_and_logs_progress(
    space, raw, tmp_path, monkeypatch, caplog
):
    (tmp_path / "house_rules.py").write_text(PLUGIN)
    (tmp_path / "rules.yaml").write_text("rules: [{type: backwards, field: country}]")
    monkeypatch.syspath_prepend(tmp_path)
    paths = make_folder_paths(space, "sink", "quarantine", "checkpoint")
    run(
        "clean",
        "--once",
        source=raw,
        rules=tmp_path / "rules.yaml",
        plugins="house_rules",
        **paths,
    )
    assert collect_rows(
        decode(space.topic("sink").read()).dropna(subset="country"), "country"
    ) == [("TP",)]
    assert "batch 0: 4 messages" in caplog.text


def test_reports_and_models_run_on_event_table(spark, space):
    purchases = [
        purchase("u", 1.0),
        purchase("u", 2.0, DAY),
        purchase("v", 4.0, 2 * DAY, product="skin"),
    ]
    table = space.event_table(events(spark, *purchases)).name
    run(
        "report",
        report="totals",
        table=table,
        since="2025-03-04",
        until="2025-03-05",
        output=space.path("totals"),
    )
    assert collect_rows(spark.read.parquet(space.path("totals"))) == [(1, 2.0, 1)]
    run(
        "predict",
        model="churn",
        table=table,
        cutoff="2025-03-04",
        output=space.path("churn"),
    )
    assert collect_rows(
        spark.read.parquet(space.path("churn")), "user_id", "churned"
    ) == [("u", False)]


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return Workspace(spark).event_table(
        Dataset(spark, str(awkward_dir))["stored_events"]
    )


LOOKBACK_REPORTS = [
    name
    for name, report in EVENT_REPORTS.items()
    if isinstance(report, DatedReport | LocatedReport)
]


@pytest.mark.parametrize("name", LOOKBACK_REPORTS)
def test_lookback_report_matches_full_history_result(spark, space, history, name):
    report = EVENT_REPORTS[name]
    since = datetime(2025, 2, 8, tzinfo=UTC)
    until = datetime(2025, 3, 10, tzinfo=UTC)
    run(
        "report",
        report=name,
        table=history.name,
        since=since,
        until=until,
        output=space.path("range"),
    )
    if isinstance(report, DatedReport):
        full_df = report.compute(history.events())
        date_idx = full_df.columns.index(report.column)
        expected = [
            row
            for row in collect_rows(full_df)
            if str(since.date()) <= str(row[date_idx]) < str(until.date())
        ]
    else:
        in_range = (F.col("event_time") >= timestamp_literal(since)) & (
            F.col("event_time") < timestamp_literal(until)
        )
        expected = collect_rows(
            report.compute(
                history.events().filter(in_range | (F.col("event_type") == "init"))
            )
        )
    assert expected
    assert_rows(spark.read.parquet(space.path("range")), expected)


def test_cumulative_report_rejects_start_date(history):
    with pytest.raises(SystemExit, match="takes no start"):
        run("report", report="funnel", table=history.name, since="2025-03-04")


def test_adds_columns_erases_users_and_expires_old_events(spark, space, raw, capsys):
    table = space.event_table(events(spark, purchase("old", 4.0, -DAY))).name
    spark.sql("SELECT 'v' AS user_id").write.parquet(space.path("requests"))
    run(
        "sql", table=table, statement=f"SELECT * FROM {table}", output=space.path("all")
    )
    assert tuple(spark.read.parquet(space.path("all")).columns) == EVENT_COLUMNS

    run(
        "add-columns",
        table=table,
        columns="a_level:bigint=user-a-postmatch-info/level-after-match",
    )
    run("load", "--once", source=raw, table=table, checkpoint=space.path("checkpoint"))
    run("erase", table=table, requests=space.path("requests"))
    assert "type_partition=match/event_date=2025-03-03" in capsys.readouterr().out
    run("expire", table=table, totals=space.table_name("expired"), cutoff="2025-03-03")
    assert_rows(
        spark.table(table).select("user_id", "a_level"),
        [("u", None), ("u", None), (None, None)],
    )
    assert collect_rows(spark.table(space.table_name("expired")), "revenue") == [(4.0,)]


def test_lists_superseded_state_from_previous_runs(spark, space, capsys):
    for seq in range(3):
        space.topic("in").send(
            messages(spark, (seq, "a"), first_seq=seq), f"delivery-{seq}"
        )
        run(
            "dedup",
            "--once",
            source=space.path("in"),
            **make_folder_paths(space, "sink", "checkpoint"),
        )
    run("superseded", state=space.path("checkpoint"))
    prefixes = [
        path.removeprefix(space.path("checkpoint")).split("_")[0]
        for path in capsys.readouterr().out.split()
    ]
    assert prefixes == ["/frontier/0000000000", "/recent/0000000000"]


@pytest.mark.parametrize(
    "command, settings, shown",
    [
        ("audit", {"check": "integrity"}, "|user_b_without_init|1      |1"),
        ("validate", {}, "malformed"),
        ("postmatch", {"subject": "devices"}, "platform_share"),
    ],
)
def test_topic_checks_print_results(raw, capsys, command, settings, shown):
    run(command, source=raw, **settings)
    assert shown in capsys.readouterr().out


def test_dry_run_prints_impact_per_rule(raw, tmp_path, capsys):
    (tmp_path / "rules.yaml").write_text("rules: [{type: uppercase, field: platform}]")
    run("try-rules", source=raw, rules=tmp_path / "rules.yaml")
    assert "|1|3|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_lists_and_runs_plans(spark, awkward_dir, tmp_path, capsys):
    run("plans")
    assert "daily_kpis" in capsys.readouterr().out
    run("run", plan="global_metrics", data=awkward_dir, output=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_iceberg_catalog_name_is_derived_from_table_identifier():
    settings = {
        "table": "lake.games.events",
        "catalog_uri": "https://catalog.example",
        "warehouse": "s3://games",
    }
    assert (
        pop_session_settings(settings)["spark.sql.catalog.lake.uri"]
        == "https://catalog.example"
    )
    assert settings == {"table": "lake.games.events"}
