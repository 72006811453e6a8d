"""Streams are stopped, crashed and cut in different places here; their results must not change.

All payloads, the broken ones included, are made up.
"""

import os
import re
import time
from dataclasses import replace
from datetime import timedelta
from importlib import resources
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playtally.analytics.daily_users import LiveDailyUsers
from playtally.analytics.postmatch import PostmatchTable
from playtally.functions.utc import DAY, HOUR
from playtally.operators.attribution import saved_countries
from playtally.operators.decoding import decode
from playtally.plans import live, tables
from playtally.plans.expected import expected_sql
from playtally.plans.workspace import Workspace, split_by_arrival_time
from playtally.schemas import MESSAGE_SCHEMA
from playtally.session import temporary_settings
from playtally.sources.dataset import Dataset
from playtally.sources.folders import Folder
from playtally.sources.topics import FolderTopic, open_topic, with_file_limit
from playtally.streaming.cleaner import Cleaner
from playtally.streaming.dedup import Deduplicator
from playtally.streaming.event_time import (
    MinuteCountries,
    MinuteTotals,
    Sessions,
    SlidingRevenue,
)
from playtally.streaming.job import ClockedJob, OrderedJob, await_queries
from playtally.streaming.live_metrics import MinuteBatchMetrics, TriggerMetrics
from playtally.streaming.loader import PostmatchLoader, TableLoader
from playtally.streaming.purchase_links import PurchaseLinks
from playtally.streaming.routes import raw_to_table
from playtally.streaming.state import find_superseded_versions
from playtally.streaming.user_tables import (
    DailyUsers,
    PlayerState,
    UserCountries,
    country_table,
)
from tests.helpers import (
    assert_rows,
    at,
    events,
    frame,
    init,
    match,
    messages,
    plan_text,
    purchase,
    collect_rows,
    run_sql,
    sql_rows,
)


def make_job(space, job_type, **settings):
    return job_type(
        source=space.topic("in"), checkpoint=space.path("checkpoint"), **settings
    )


def send(job, *arrivals):
    delivery = len(Folder(job.source.spark, job.source.path).names())
    job.source.send(
        messages(job.source.spark, *arrivals, first_seq=1000 * delivery),
        f"delivery-{delivery}",
    )


def deliver_and_run(job, *arrivals):
    """Deliver messages and let a newly started copy of the job process them."""
    send(job, *arrivals)
    replace(job).catch_up()


def delete_last_commit(job):
    """Leave the checkpoint as a crash does that comes after a batch is written and before it is recorded."""
    for commits in Path(job.checkpoint).glob("*/commits"):
        last = max(int(file.name) for file in commits.glob("[0-9]*"))
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


def with_output(space, data):
    return {"output": space.path("out")}


JOBS = {
    live.stream_metrics_job: (MinuteBatchMetrics, with_output),
    live.stream_user_country_state: (UserCountries, with_output),
    live.stream_player_state: (PlayerState, with_output),
    live.stream_daily_users: (
        DailyUsers,
        lambda s, _: {"store": LiveDailyUsers(s.spark, s.table_name("daily"))},
    ),
    live.stream_dedup: (Deduplicator, lambda s, _: {"sink": s.topic("out")}),
    live.stream_minute_metrics: (
        MinuteTotals,
        lambda s, _: {"output": s.path("out"), "side_output": s.path("aside")},
    ),
    live.stream_minute_country_metrics: (
        MinuteCountries,
        lambda s, data: {
            "output": s.path("out"),
            "countries": saved_countries(data["known_users"]),
        },
    ),
    live.stream_sliding_revenue: (SlidingRevenue, with_output),
    live.stream_sessions: (Sessions, with_output),
    live.stream_purchase_after_match: (PurchaseLinks, with_output),
    tables.table_load_job: (TableLoader, lambda s, _: {"table": s.event_table()}),
}


@pytest.mark.parametrize("plan", JOBS, ids=lambda plan: plan.__name__)
def test_results_survive_cuts_within_a_second_and_a_crash_after_every_run(
    spark, space, awkward_dir, plan
):
    data, (job_type, settings) = Dataset(spark, str(awkward_dir)), JOBS[plan]
    job = make_job(space, job_type, **settings(space, data))
    arrivals = collect_rows(data["clean_messages"].orderBy("arrived_at", "seq"))
    ties = [n for n in range(1, len(arrivals)) if arrivals[n - 1][1] == arrivals[n][1]]
    cuts = [0, ties[300], ties[305], ties[800], len(arrivals)]
    for start, end in zip(cuts, cuts[1:]):
        job.source.send(
            frame(spark, arrivals[start:end], MESSAGE_SCHEMA), f"from-{start}"
        )
        replace(job).catch_up()
        delete_last_commit(job)
    if isinstance(job, ClockedJob):
        job.mark_complete(arrivals[-1][1] + timedelta(days=1))
    replace(job).catch_up()
    result = job.table.events() if job_type is TableLoader else job.results()
    assert_rows(result, run_sql(awkward_dir, expected_sql(plan)))


ORDERED_JOBS = [
    plan for plan, (job_type, _) in JOBS.items() if issubclass(job_type, OrderedJob)
]


@pytest.fixture(scope="module")
def cleaner_output(spark, awkward_dir) -> FolderTopic:
    """What a cleaner writes in two deliveries of two files each."""
    space = Workspace(spark)
    cleaner = make_job(
        space, Cleaner, sink=space.topic("clean"), quarantine=space.path("bad")
    )
    two_files = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, two_files):
        for number, stretch in enumerate(
            split_by_arrival_time(Dataset(spark, str(awkward_dir))["raw_messages"], 2)[
                0
            ]
        ):
            cleaner.source.send(stretch, f"stretch-{number}")
            cleaner.catch_up()
    assert len(cleaner.sink.read().inputFiles()) == 4
    return cleaner.sink


@pytest.mark.parametrize("plan", ORDERED_JOBS, ids=lambda plan: plan.__name__)
def test_the_tightest_rate_limit_changes_no_result(
    spark, awkward_dir, cleaner_output, plan
):
    def run(files_per_trigger):
        space, (job_type, settings) = Workspace(spark), JOBS[plan]
        job = make_job(
            space, job_type, **settings(space, Dataset(spark, str(awkward_dir)))
        )
        job = replace(job, source=with_file_limit(cleaner_output, files_per_trigger))
        job.catch_up()
        if isinstance(job, ClockedJob):
            job.mark_complete(at(400 * DAY))
            job.catch_up()
        return job

    limited = run(1)
    assert list(Path(limited.checkpoint).glob("*/commits/3"))
    assert limited.set_aside().filter("reason = 'out_of_order'").isEmpty()
    assert_rows(limited.results(), run(None).results())


def test_options_that_would_disorder_a_folder_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="not latestFirst"):
        open_topic(spark, f"{tmp_path}?latestFirst=true")
    for name, seconds in (("early", 0), ("late", HOUR)):
        messages(spark, (seconds, "a"), (seconds + 1, "b")).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
    limited = open_topic(spark, f"{tmp_path}?maxBytesPerTrigger=1")
    assert limited.stream().isStreaming
    os.utime(next(tmp_path.glob("late/*.parquet")), (1, 1))
    with pytest.raises(ValueError, match="out of arrival order"):
        limited.stream()
    assert FolderTopic(spark, str(tmp_path)).stream().isStreaming


@pytest.mark.parametrize("plan", ORDERED_JOBS, ids=lambda plan: plan.__name__)
def test_a_message_in_more_disorder_than_allowed_is_set_aside(
    spark, space, awkward_dir, caplog, plan
):
    job_type, settings = JOBS[plan]
    job = make_job(space, job_type, **settings(space, Dataset(spark, str(awkward_dir))))
    deliver_and_run(job, (DAY, purchase("u", seconds=DAY)))
    assert "disorder" not in caplog.text
    deliver_and_run(
        job, *((DAY - lag, purchase("u", seconds=DAY - lag)) for lag in (60, 61))
    )
    assert "allow more disorder" in caplog.text
    assert_rows(job.set_aside().select("seq", "reason"), [(1001, "out_of_order")])


def read_printed_pages(capsys) -> list[str]:
    return capsys.readouterr().out.split("\n\n")[:-1]


def test_every_stored_row_of_hundreds_of_minutes_in_one_trigger_is_printed(
    spark, space, awkward_dir, capsys
):
    job = make_job(space, MinuteBatchMetrics, output=space.path("out"))
    job.source.send(Dataset(spark, str(awkward_dir))["clean_messages"], "all")
    job.mark_complete(at(400 * DAY))
    job.catch_up()

    def shown(value) -> str:
        return "null" if value is None else str(value)

    expected = {}
    for minute, report, country, purchases, revenue, users, matches in collect_rows(
        job.results().sort("country")
    ):
        page = expected.setdefault(
            minute,
            {"revenue": ["Revenue by country:"], "matches": ["Matches by country:"]},
        )
        if report == "totals":
            totals = f"Purchases: {purchases}, revenue: {shown(revenue)}, active users: {users}"
            page[report] = [
                f"===== Batch of {minute:%Y-%m-%d %H:%M:%S} UTC =====",
                totals,
            ]
        else:
            page[report].append(
                f"  {country}: {shown(revenue if report == 'revenue' else matches)}"
            )
    pages = [
        "\n".join(page["totals"] + page["revenue"] + page["matches"])
        for _, page in sorted(expected.items())
    ]
    assert len(pages) > 200 and read_printed_pages(capsys) == pages


def test_a_backlog_is_printed_as_if_nothing_had_queued(spark, awkward_dir, capsys):
    result = collect_rows(
        live.backlog_report_job(spark, str(awkward_dir)).orderBy("position")
    )
    statement = (resources.files(live) / "printed_batch_figures.sql").read_text()
    assert_rows([row[:-1] for row in result], sql_rows(awkward_dir, statement))
    assert read_printed_pages(capsys) == [row[-1] for row in result]


def test_a_cleaner_writes_a_folder_less_often_than_kafka(spark, space):
    sinks = (
        space.topic("clean"),
        open_topic(spark, "kafka://broker.example:9092/clean"),
    )
    intervals = [
        make_job(space, Cleaner, sink=sink, quarantine=space.path("bad")).interval
        for sink in sinks
    ]
    assert intervals == ["1 minute", "1 second"]


class UnreachableTopic(FolderTopic):
    def send(self, messages, delivery_id):
        raise ConnectionError("broker down")


def test_a_half_written_load_is_completed_without_touching_equal_history(
    spark, space, monkeypatch
):
    table = space.event_table(events(spark, purchase("u")))
    loader = make_job(space, TableLoader, table=table)
    add_events = table.add_events

    def add_some(rows, load_id):
        add_events(rows.filter("event_type = 'init'").limit(1), load_id)
        raise ConnectionError("storage lost")

    send(loader, init("u"), init("u"), purchase("u"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "add_events", add_some)
        loader.catch_up()
    loader.catch_up()
    assert_rows(table.events(), events(spark, *[init("u"), purchase("u")] * 2))


def test_files_that_a_killed_load_left_uncommitted_are_not_stored_with_its_retry(
    spark, space
):
    table = space.event_table()
    loader = make_job(space, TableLoader, table=table)
    deliver_and_run(loader, init("u"))
    # A process killed before the job's commit leaves the output of its finished tasks like this.
    home = Path(space.path("tables")) / "game_events"
    [file] = home.rglob("*.parquet")
    leftover = (
        home / "_temporary/0/task_202501010000_0001_m_000000" / file.relative_to(home)
    )
    leftover.parent.mkdir(parents=True)
    file.rename(leftover)
    spark.catalog.refreshTable(table.name)
    delete_last_commit(loader)

    replace(loader).catch_up()
    assert_rows(table.events(), events(spark, init("u")))


def test_files_that_a_killed_load_never_told_the_catalog_about_are_not_stored_again(
    spark, space
):
    table = space.event_table()
    loader = make_job(space, TableLoader, table=table)
    deliver_and_run(loader, init("u"))
    spark.sql(f"DROP TABLE {table.stored_as}")
    spark.sql(
        f"CREATE TABLE {table.stored_as} ({table.schema}) USING parquet "
        f"PARTITIONED BY (type_partition, event_date) LOCATION '{space.path('tables')}/game_events'"
    )
    assert table.events().isEmpty()
    delete_last_commit(loader)

    replace(loader).catch_up()
    assert_rows(table.events(), events(spark, init("u")))


def test_a_running_route_carries_new_messages_into_the_table(spark, space):
    table = space.event_table()
    route = raw_to_table(
        source=space.topic("raw"),
        clean=FolderTopic(spark, space.path("not_there_yet")),
        quarantine=space.path("bad"),
        checkpoint=space.path("checkpoint"),
        table=table,
        interval="1 second",
    )
    queries = route.start()
    try:
        send(route, init("u"), "junk")
        deadline = time.monotonic() + 90
        while not any(progress.numInputRows for progress in queries[-1].recentProgress):
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert_rows(table.events(), events(spark, init("u", "Portugal", platform="IOS")))


def test_each_trigger_reports_only_its_own_events_and_remembers_countries(
    spark, space, capsys
):
    job = make_job(space, TriggerMetrics, output=space.path("out"))
    deliver_and_run(
        job,
        purchase("u", 5.0),
        init("u", "Germany", 9),
        init("u", "Portugal", 9),
        purchase("v", 1.0),
    )
    deliver_and_run(job, purchase("u", 2.0), init("v", "Spain"))
    deliver_and_run(job, init("u", "Brazil", 0), purchase("u", 3.0))
    revenue = (
        job.results().filter("report = 'revenue'").orderBy("batch_minute", "country")
    )
    expected = [("Portugal", 5.0), ("Unknown", 1.0), ("Portugal", 2.0), ("Brazil", 3.0)]
    assert collect_rows(revenue, "country", "revenue") == expected
    assert re.findall(r"^  (\w+): (.+)", capsys.readouterr().out, re.MULTILINE) == [
        (c, str(r)) for c, r in expected
    ]


def test_a_minute_waits_for_a_slower_partition_and_is_reported_once(
    spark, space, capsys
):
    job = make_job(space, MinuteBatchMetrics, output=space.path("out"), printing=False)
    deliver_and_run(job, (10, purchase("u")), (70, purchase("u")))
    deliver_and_run(
        job, (50, purchase("u")), (80, "junk"), (130, "junk"), (250, "junk")
    )
    totals = (
        job.results()
        .filter("report = 'totals'")
        .select("batch_minute", "purchase_count")
    )
    assert_rows(totals, [(at(0), 2), (at(60), 1), (at(120), 0)])
    assert not capsys.readouterr().out


def test_minutes_are_written_when_final_and_untimely_events_are_set_aside(spark, space):
    job = make_job(
        space, MinuteTotals, output=space.path("out"), side_output=space.path("aside")
    )
    deliver_and_run(
        job,
        (600, init("early", seconds=1200)),
        (600, init("future", seconds=900 * DAY)),
    )
    assert job.results().isEmpty()
    send(
        job,
        (600, purchase("u")),
        (601, purchase("u")),
        (601, init("u", seconds=None)),
        (DAY, init("u", seconds=DAY)),
    )
    queries = job.start(until_caught_up=True)
    await_queries(queries)

    assert_rows(job.results(), [(at(0), 1, 1.0, 1), (at(1200), 0, 0.0, 1)])
    assert_rows(
        job.set_aside().select("seq", "reason"),
        [(1, "early"), (1001, "late"), (1002, "untimed")],
    )
    assert (
        sum(
            operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
        )
        == 1
    )


def test_a_late_event_joins_two_sessions(spark, space):
    job = make_job(space, Sessions, output=space.path("out"))
    deliver_and_run(job, (0, init("u")), (2000, match("u", "v", 2000)))
    deliver_and_run(
        job, (2100, purchase("u", 2.0, 1800)), (3801, init("u", seconds=3801))
    )
    job.mark_complete(at(DAY))
    job.catch_up()
    assert_rows(
        job.results(),
        [("u", at(0), at(2000), 3, 1, 1, 2.0), ("u", at(3801), at(3801), 1, 0, 0, 0.0)],
    )


def test_a_purchase_waits_for_a_late_match_and_is_then_forgotten(spark, space):
    job = make_job(space, PurchaseLinks, output=space.path("out"))
    deliver_and_run(job, (0, match("u", "v")), (300, purchase("u", 2.0, 300)))
    assert job.results().isEmpty()
    deliver_and_run(job, (890, match("v", "u", 290)), (HOUR, match("x", "y", HOUR)))
    assert_rows(job.results(), [(1, "u", 2.0, 1000, 10, False)])
    assert_rows(job._waiting.read().select("user_id"), [("x",), ("y",)])


def test_every_copy_renews_the_memory_of_a_payload_until_it_is_forgotten(spark, space):
    job = make_job(space, Deduplicator, sink=space.topic("out"))
    deliver_and_run(job, (0, "a"), (0, "a"), (1, "A"), (2, None), (2, None))
    deliver_and_run(job, (600, "a"), (1200, "a"), (1800.5, "a"))
    assert_rows(job.results().select("seq"), [(0,), (2,), (3,), (4,), (1002,)])
    deliver_and_run(job, (1861, "b"))
    assert_rows(job._recent.read().select("arrived_at"), [(at(1800.5),), (at(1861),)])


def test_a_new_checkpoint_continues_on_an_existing_table(spark, space):
    job = make_job(space, UserCountries, output=space.path("out"))
    deliver_and_run(job, init("u", "PT"), init("v", "PT"), purchase("w"))
    deliver_and_run(
        replace(job, checkpoint=space.path("another")), (60, init("u", "DE"))
    )
    assert_rows(job.results().select("user_id", "country"), [("u", "DE"), ("v", "PT")])


def test_a_large_keyed_table_gains_changes_and_folds_them_now_and_then(spark, space):
    table = replace(
        country_table(Folder(spark, space.path("table"))),
        rewrite_below_bytes=0,
        max_changes=2,
    )
    for batch in range(6):
        claims = [
            (user, at(60 * batch), None, batch, f"c{batch}")
            for user in ("u", f"new{batch}")
        ]
        for _ in range(2):
            table.upsert(f"batch-{batch}", frame(spark, claims, table.schema))
        expected = [
            ("u", f"c{batch}"),
            *((f"new{n}", f"c{n}") for n in range(batch + 1)),
        ]
        assert_rows(table.read().select("user_id", "country"), expected)
    assert [name.split("_")[1] for name in table.folder.names()] == [
        "snapshot",
        "changes",
        "changes",
    ]
    earlier = table.read(
        before="batch-5", only=frame(spark, [("u",)], "user_id string")
    )
    assert collect_rows(earlier, "country") == [("c4",)]
    assert re.search(r"PushedFilters: .*EqualTo\(user_id,u\)", plan_text(earlier))
    snapshot = collect_rows(
        (table.folder / table.folder.names()[0]).read(table.schema), "user_id"
    )
    assert snapshot == sorted(snapshot)


def test_restarts_leave_changes_behind_and_no_whole_copies(spark, space):
    folder = Folder(spark, space.path("table"))
    for run in range(12):
        table = replace(country_table(folder), max_changes=8)
        table.upsert(
            f"batch-{run}",
            frame(spark, [(f"u{run}", at(0), None, run, "PT")], table.schema),
        )
    assert [name.split("_")[1] for name in folder.names()].count("snapshot") == 2
    assert folder.read(table.schema).count() == 12 + 9 and table.read().count() == 12
    assert find_superseded_versions(folder) == [
        (folder / name).path for name in folder.names()[:9]
    ]


def test_a_running_job_keeps_a_bounded_number_of_versions(spark, space):
    job = make_job(space, SlidingRevenue, output=space.path("out"))
    for minute in range(5):
        send(job, (60 * minute, purchase("u", seconds=60 * minute)))
    replace(job, source=with_file_limit(job.source, 1)).catch_up()
    assert [
        len((Folder(spark, job.checkpoint) / name).names())
        for name in ("frontier", "counted")
    ] == [2, 1]


def test_the_live_daily_report_retires_its_versions_and_survives_a_new_checkpoint(
    spark, space
):
    job = make_job(
        space, DailyUsers, store=LiveDailyUsers(spark, space.table_name("daily"))
    )
    for number in range(5):
        send(job, init(f"u{number}"), init("regular"))
    replace(job, source=with_file_limit(job.source, 1)).catch_up()
    assert collect_rows(job.results(), "distinct_users") == [(6,)]
    assert len(Folder(spark, space.path("tables/daily/_versions")).names()) == 2
    deliver_and_run(replace(job, checkpoint=space.path("another")), init("new"))
    assert collect_rows(job.results(), "distinct_users") == [(7,)]


def test_postmatch_batches_read_stored_rows_only_until_one_is_new(
    spark, space, monkeypatch
):
    job = make_job(
        space, PostmatchLoader, sides=PostmatchTable(spark, space.table_name("sides"))
    )
    deliver_and_run(job, match("a", "b"))
    for event in (init("a"), match("a", "c"), match("a", "d"), match("a", "e")):
        send(job, event)
    delete_last_commit(job)

    reads = []
    read_partitions = job.sides.read_partitions
    monkeypatch.setattr(
        job.sides,
        "read_partitions",
        lambda days: reads.append(days) or read_partitions(days),
    )
    replace(job, source=with_file_limit(job.source, 1)).catch_up()
    assert len(reads) == 2
    assert_rows(
        job.sides.sides().filter("side = 'b'").select("user_id"),
        [(user,) for user in "bcde"],
    )
