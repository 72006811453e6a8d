from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from playtally.analytics import table_sql
from playtally.analytics.postmatch import PostmatchTable
from playtally.functions.utc import DAY
from playtally.operators.attribution import CountryLookupTable
from playtally.operators.decoding import decode, match_sides
from playtally.operators.maintenance import compact, merge_missing, reclean
from playtally.operators.removal import ExpiredTotals, erase_players, expire_days
from playtally.operators.rules import Rule, standard_rules
from playtally.plans.tables import lakehouse_snapshot_commits
from playtally.schemas import EVENT_COLUMNS, parse_columns
from playtally.session import get_size_bytes, temporary_settings
from playtally.sources.event_table import (
    IcebergEventTable,
    ParquetEventTable,
    iceberg_catalog_settings,
    open_event_table,
)
from playtally.sources.folders import Folder
from playtally.sources.tables import ParquetTable, list_tables, save_table
from tests.helpers import (
    assert_rows,
    at,
    events,
    frame,
    init,
    match,
    messages,
    purchase,
    collect_rows,
    sql_rows,
)

HISTORY = [
    init("u"),
    init("v", "JP", DAY, "IOS"),
    purchase("u"),
    purchase("u"),
    match("u", "v", None),
    {"event_type": ""},
    {},
]


def list_input_files(table) -> set[str]:
    return set(table.read().inputFiles())


def files_per_partition(table) -> set[int]:
    return set(Counter(Path(file).parent for file in list_input_files(table)).values())


def list_data_files(space) -> set[Path]:
    return set(Path(space.path("tables/game_events")).rglob("event_date=*/*.parquet"))


def reopen_in_new_catalog(table) -> ParquetEventTable:
    """Drop the table's catalog entries and reopen it to simulate a new process with an empty catalog."""
    table.spark.sql(f"DROP VIEW {table.name}")
    table.spark.sql(f"DROP TABLE {table.stored_as}")
    reopened_table = ParquetEventTable(table.spark, table.name)
    reopened_table.create()
    return reopened_table


@contextmanager
def catalog_lost(spark, after_switches: int):
    """Simulate a catalog outage after `after_switches` partition location updates and expect a ConnectionError."""
    original_sql, location_updates = spark.sql, []

    def failing_sql(statement, *args, **kwargs):
        if "SET LOCATION" in statement:
            location_updates.append(statement)
            if len(location_updates) > after_switches:
                raise ConnectionError("catalog lost")
        return original_sql(statement, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", failing_sql)
        yield


@pytest.fixture
def fragmented(spark, space):
    table = space.event_table()
    for _ in range(3):
        table.add_events(events(spark, *HISTORY))
    return table


def test_create_table_is_idempotent(spark, space):
    space.event_table(events(spark, *HISTORY))
    spark.range(1).createOrReplaceTempView("temporary")
    assert_rows(space.event_table().events(), events(spark, *HISTORY))
    assert list_tables(spark, space.namespace) == ["game_events"]


def test_events_between_prunes_partitions(spark, space):
    purchases = [
        purchase("u", seconds=seconds)
        for seconds in (0, DAY + 4, DAY + 5, 3 * DAY - 1, 3 * DAY, None)
    ]
    table = space.event_table(events(spark, *purchases, init("u", seconds=2 * DAY)))
    for file in Path(space.path("tables")).rglob("*.parquet"):
        if "purchase/event_date=2025-03-04" not in str(
            file
        ) and "purchase/event_date=2025-03-05" not in str(file):
            file.write_text("deliberately unreadable")
    result_df = table.events_between("in-app-purchase", at(DAY + 5), at(3 * DAY))
    assert_rows(result_df.select("event_time"), [(at(DAY + 5),), (at(3 * DAY - 1),)])


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, fragmented
):
    fragmented.add_events(events(spark, init("w", seconds=9 * DAY)))
    expected_rows = collect_rows(fragmented.read())
    files_before = list_input_files(fragmented)
    assert compact(fragmented) == 5
    assert_rows(fragmented.read(), expected_rows)
    assert files_per_partition(fragmented) == {1}
    assert len(files_before & list_input_files(fragmented)) == 1
    assert len(fragmented.superseded_folders()) == 5

    files_before = list_input_files(fragmented)
    assert compact(fragmented) == 0
    assert list_input_files(fragmented) == files_before


def test_compaction_splits_large_partition_by_target_file_size(spark, space):
    table = space.event_table()
    for commit in range(12):
        batch_df = events(spark, init("u")).withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.lit(500)))
        )
        table.add_events(
            batch_df.withColumn(
                "user_id", F.sha2(F.concat_ws("-", "n", F.lit(commit)), 256)
            )
        )
    compact(table, target_bytes=150_000)
    assert 2 <= len(list_input_files(table)) <= 4
    assert table.read().distinct().count() == table.read().count() == 6000
    assert compact(table, target_bytes=150_000) == 0


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_compaction_uses_one_task_per_output_file(spark, space, broadcast_limit):
    offsets = [None, *range(0, spark.sparkContext.defaultParallelism * DAY, DAY)]
    batch_df = events(spark, *(init("u", seconds=seconds) for seconds in offsets))
    table = space.event_table(batch_df)
    table.add_events(batch_df)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert compact(table) == len(offsets)
    task_ids = [int(Path(file).name.split("-")[1]) for file in list_input_files(table)]
    assert sorted(task_ids) == list(range(len(offsets)))
    assert_rows(table.events(), batch_df.union(batch_df))


def test_compaction_reads_small_splits_and_writes_without_sorting(
    spark, fragmented, monkeypatch
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    original_publish = Folder.publish
    writes = []

    def record_and_publish(folder, df, *args):
        [plan] = spark.sql(
            f"EXPLAIN INSERT INTO {fragmented.stored_as} SELECT * FROM {{rows}}",
            rows=df,
        ).first()
        writes.append(
            (plan.split("Exchange")[0], get_size_bytes(spark, split_size_key))
        )
        return original_publish(folder, df, *args)

    monkeypatch.setattr(Folder, "publish", record_and_publish)
    with temporary_settings(spark, {split_size_key: "1g"}):
        compact(fragmented)
        assert spark.conf.get(split_size_key) == "1g"
    [(write_stage_plan, split_bytes)] = writes
    assert "WriteFiles" in write_stage_plan and "Sort" not in write_stage_plan
    assert split_bytes <= 32 * 2**20


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, fragmented):
    expected_rows = collect_rows(fragmented.read())
    with catalog_lost(spark, after_switches=2):
        compact(fragmented)
    assert_rows(fragmented.read(), expected_rows)
    assert files_per_partition(fragmented) == {1, 3}
    assert compact(fragmented) == 3
    assert_rows(fragmented.read(), expected_rows)


def test_table_is_recovered_from_files_in_new_catalog(spark, fragmented):
    compact(fragmented)
    fragmented.add_events(events(spark, *HISTORY, init("w", seconds=9 * DAY)))
    reclean(fragmented, standard_rules())
    expected_rows = collect_rows(fragmented.read())
    assert len(expected_rows) == 4 * len(HISTORY) + 1
    assert_rows(reopen_in_new_catalog(fragmented).read(), expected_rows)


def test_merge_inserts_only_missing_copies_and_is_idempotent(spark, space):
    table = space.event_table(events(spark, *HISTORY))
    files_before = list_input_files(table)
    for _ in range(2):
        merge_missing(table, events(spark, init("u"), {}, *[purchase("u")] * 3))
        assert_rows(table.events(), events(spark, *HISTORY, purchase("u")))
        assert (
            files_before < list_input_files(table)
            and len(list_input_files(table)) == len(files_before) + 1
        )


def test_merge_after_rewrite_does_not_restore_superseded_rows(spark, space):
    table = space.event_table(events(spark, init("u"), init("u", seconds=None)))
    reclean(table, standard_rules())
    merge_missing(table, events(spark, purchase("u")))
    cleaned_events = [init("u", "Portugal", seconds, "IOS") for seconds in (0, None)]
    assert_rows(table.events(), events(spark, *cleaned_events, purchase("u")))


def test_reclean_rewrites_only_changed_partitions(spark, space):
    table = space.event_table(events(spark, *HISTORY))
    files_before = list_input_files(table)
    assert_rows(
        reclean(table, standard_rules()),
        [("platform", "ios", "IOS", 1), ("country", "PT", "Portugal", 1)],
    )
    assert_rows(
        table.events(),
        events(spark, init("u", "Portugal", platform="IOS"), *HISTORY[1:]),
    )
    assert len(files_before - list_input_files(table)) == 1
    assert reclean(table, standard_rules()).isEmpty()
    with pytest.raises(ValueError, match="event-type"):
        reclean(table, [Rule("uppercase", "event-type")])


def test_reloading_matches_does_not_duplicate_sides(spark, space):
    table = PostmatchTable(spark, space.table_name("postmatch"))
    table.create()
    matches = [match("a", "b"), match("a", "b"), match("a", "b", None)]
    table.load(match_sides(messages(spark, *matches)))
    table.load(match_sides(messages(spark, *matches, match("a", "c"))))
    assert_rows(
        table.sides().select("seq", "side"),
        [(seq, side) for seq in range(4) for side in "ab"],
    )


def test_repeated_or_failed_upsert_preserves_lookup_countries(spark, space):
    table = CountryLookupTable(spark, space.table_name("countries"))
    table.create()
    batch_df = decode(
        messages(spark, init("u", "PT", 5), init("u", "DE", 1), init("v", "ES"))
    )
    for outcome in ("inserted", "confirmed"):
        table.upsert(batch_df)
        assert_rows(
            collect_rows(table.read(), "country", "outcome"),
            [("PT", outcome), ("ES", outcome)],
        )
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            batch_df.withColumn(
                "country", F.raise_error(F.col("user_id")).cast("string")
            )
        )
    assert_rows(table.read().select("user_id", "country"), [("u", "PT"), ("v", "ES")])


def test_save_table_replaces_previous_version(spark, space):
    table_name = space.table_name("numbers")
    original_table = save_table(spark.range(5), table_name)
    assert collect_rows(
        save_table(original_table.read().filter("id = 3"), table_name).read()
    ) == [(3,)]
    assert len(ParquetTable(spark, table_name, "id bigint").superseded_folders()) == 1


def test_iceberg_catalog_settings_select_iceberg_table_and_omit_credentials(spark):
    # The URIs are placeholders.
    settings = iceberg_catalog_settings(
        "lake", "https://catalog.example", "s3://games", "https://store.example"
    )
    assert not any("key" in name or "secret" in name for name in settings)
    assert settings["spark.sql.catalog.lake.io-impl"].endswith("S3FileIO")
    # Extensions can only be configured before the session starts.
    assert settings.pop("spark.sql.extensions").endswith(
        "IcebergSparkSessionExtensions"
    )
    with temporary_settings(spark, settings):
        table = open_event_table(spark, "lake.games.events")
    assert isinstance(table, IcebergEventTable)
    parsed_plan = (
        spark._jsparkSession.sessionState().sqlParser().parsePlan(table.definition())
    )
    assert "days(event_time)" in parsed_plan.toString()
    assert isinstance(open_event_table(spark, "games.events"), ParquetEventTable)


def test_streaming_loader_commits_each_arrival_window_separately(spark, awkward_dir):
    commits_df = lakehouse_snapshot_commits(
        spark, str(awkward_dir), interval="1 second"
    ).orderBy("commit_id")
    expected_counts_sql = """
        WITH timed AS (SELECT epoch_us(arrived_at) - min(epoch_us(arrived_at)) OVER () AS since FROM clean_messages),
        cut AS (SELECT 3 * since // (max(since) OVER () + 1) AS third FROM timed)
        SELECT count(*) FROM cut GROUP BY third ORDER BY third
    """
    assert collect_rows(commits_df, "added_rows") == sql_rows(
        awkward_dir, expected_counts_sql
    )


def test_sql_view_exposes_event_columns_and_prunes_partitions_by_event_type(
    spark, space
):
    table = space.event_table(
        events(spark, *HISTORY, {"event_type": "other"}, purchase("w"))
    )
    all_events_df = spark.sql(f"SELECT * FROM {table.name}")
    assert tuple(all_events_df.columns) == EVENT_COLUMNS
    assert_rows(all_events_df, table.events())

    def run_with_pruning_check(statement, *required_types):
        required_dirs = {
            f"type_partition={event_type}" for event_type in required_types
        }
        backups = {
            file: file.read_bytes()
            for file in list_data_files(space)
            if file.parts[-3] not in required_dirs
        }
        for file in backups:
            file.write_text("deliberately unreadable")
        rows = collect_rows(table_sql.run_query(spark, statement, table.name))
        for file, content in backups.items():
            file.write_bytes(content)
        return rows

    assert run_with_pruning_check(
        table_sql.REVENUE_BY_COUNTRY, "in-app-purchase", "other"
    ) == [(None, 3.0)]
    assert run_with_pruning_check(table_sql.MATCHES_BY_COUNTRY, "match", "other") == [
        (None, 1)
    ]
    orphan_purchases = run_with_pruning_check(
        table_sql.PURCHASES_WITHOUT_LAUNCH, "init", "in-app-purchase", "other"
    )
    assert_rows(orphan_purchases, events(spark, purchase("w")))


def test_interrupted_erasure_completes_on_retry_and_purges_rows_from_all_files(
    spark, space
):
    retained = [
        init("V"),
        purchase("u"),
        purchase("u"),
        purchase("v ", seconds=DAY),
        {},
    ]
    table = space.event_table(
        events(
            spark,
            *retained,
            init("v"),
            match("u", "v", None),
            match("a", "b", winner="v"),
        )
    )
    requests_df = frame(spark, [("v",), ("v",), (None,), ("nobody",)], "user_id string")
    files = list_input_files(table)
    with catalog_lost(spark, after_switches=1):
        erase_players(table, requests_df)
    assert (
        events(spark, *retained).exceptAll(table.events()).isEmpty()
        and table.events().count() == len(retained) + 2
    )

    assert (
        erase_players(table, requests_df) == 2
        and erase_players(table, requests_df) == 0
    )
    assert len(files & list_input_files(table)) == 3 and table.free_superseded() == []
    assert sum(
        pq.read_metadata(file).num_rows for file in list_data_files(space)
    ) == len(retained)
    assert_rows(reopen_in_new_catalog(table).events(), events(spark, *retained))


def test_superseded_files_from_previous_run_are_reported_but_not_deleted(spark, space):
    table = reopen_in_new_catalog(
        space.event_table(events(spark, init("u"), purchase("v")))
    )
    files_before = list_data_files(space)
    erase_players(table, frame(spark, [("v",)], "user_id string"))
    [remaining_folder] = table.free_superseded()
    assert (
        "in-app-purchase" in remaining_folder and list_data_files(space) == files_before
    )
    assert_rows(reopen_in_new_catalog(table).events(), events(spark, init("u")))


def test_interrupted_expiry_counts_rows_once_and_expires_late_rows_on_next_run(
    spark, space
):
    table = space.event_table(events(spark, *HISTORY))
    totals = ExpiredTotals(spark, space.table_name("expired"))
    first_day = date(2025, 3, 3)
    cutoff = date(2025, 3, 4)
    retained_files = {
        file for file in list_data_files(space) if str(first_day) not in str(file)
    }
    with catalog_lost(spark, after_switches=1):
        expire_days(table, totals, cutoff)
    assert expire_days(table, totals, cutoff) == 1
    table.add_events(events(spark, purchase("late", 0.5)))
    assert (
        expire_days(table, totals, cutoff) == 1
        and expire_days(table, totals, cutoff) == 0
    )

    assert_rows(
        totals.daily(),
        [
            ("init", first_day, cutoff, 1, None),
            ("in-app-purchase", first_day, cutoff, 3, 2.5),
        ],
    )
    assert table.free_superseded() == [] and list_data_files(space) == retained_files
    assert_rows(
        reopen_in_new_catalog(table).events(), events(spark, HISTORY[1], *HISTORY[4:])
    )


def test_schema_evolution_preserves_files_survives_catalog_reset_and_keeps_merge_idempotent(
    spark, space
):
    table = space.event_table(events(spark, init("u")))
    columns = parse_columns("campaign:string=campaign")
    files_before = list_data_files(space)
    for _ in range(2):
        table.add_columns(columns)
    table = reopen_in_new_catalog(table)
    fields = table.wire_fields()
    assert (
        spark.table(table.name).columns == list(fields) == [*EVENT_COLUMNS, "campaign"]
    )
    assert list_data_files(space) == files_before

    for _ in range(2):
        merge_missing(
            table,
            decode(
                messages(spark, *[init("u") | {"campaign": "spring"}] * 2),
                list(fields),
                fields,
            ),
        )
        assert_rows(
            spark.table(table.name).select("user_id", "campaign"),
            [("u", None), ("u", "spring")],
        )


@pytest.mark.parametrize(
    "definition, complaint",
    [
        ("country:bigint=land", "is taken"),
        ("load_id:string=load", "is taken"),
        ("land:string=Country", "clashes"),
        ("part:string=country/part", "clashes"),
        ("day:date=day", "Expected name:type=key"),
    ],
)
def test_invalid_or_conflicting_column_definition_is_rejected(
    space, definition, complaint
):
    with pytest.raises(ValueError, match=complaint):
        space.event_table().add_columns(parse_columns(definition))
