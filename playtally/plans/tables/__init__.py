"""Loading, querying and maintaining the partitioned tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.analytics import table_sql
from playtally.analytics.postmatch import PostmatchTable
from playtally.functions import money, utc
from playtally.functions.events import PURCHASE, event_date
from playtally.operators.decoding import decode, match_sides
from playtally.operators.maintenance import compact, merge_missing, reclean
from playtally.operators.removal import ExpiredTotals, erase_players, expire_days
from playtally.operators.rules import rules_from_tables
from playtally.plans.workspace import Workspace, replay, replay_live
from playtally.schemas import EVENT_COLUMNS, parse_columns
from playtally.sources.dataset import Dataset
from playtally.sources.event_table import ParquetEventTable, open_event_table
from playtally.sources.folders import materialize
from playtally.sources.tables import list_tables
from playtally.streaming.loader import TableLoader
from playtally.streaming.routes import raw_to_table

# The time range of a weekend sale, and the time the loader had reached when its checkpoint was lost.
SALE_START = datetime(2025, 3, 8, 18, tzinfo=UTC)
SALE_END = datetime(2025, 3, 11, 6, tzinfo=UTC)
CHECKPOINT_LOST_AT = datetime(2025, 4, 3, tzinfo=UTC)
# Cutoffs for two weekly retention runs, followed by the time of the schema change and the columns it adds.
RETENTION_CUTOFFS = (date(2025, 3, 1), date(2025, 3, 8))
WIDENED_AT = datetime(2025, 4, 6, tzinfo=UTC)
NEW_COLUMNS = (
    "campaign:string=campaign, a_level:bigint=user-a-postmatch-info/level-after-match"
)

_TYPE_AND_DAY = ("event_type", "event_date")


def _query_stored_events(
    spark: SparkSession, data_dir: str, statement: str
) -> DataFrame:
    Dataset(spark, data_dir)["stored_events"].createOrReplaceTempView("exported_events")
    return table_sql.run_query(spark, statement, "exported_events")


def sql_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return _query_stored_events(spark, data_dir, table_sql.ROW_COUNT)


def sql_event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events by event type."""
    return _query_stored_events(spark, data_dir, table_sql.EVENT_DISTRIBUTION)


def sql_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored revenue by the country on each purchase event, in descending order."""
    return _query_stored_events(spark, data_dir, table_sql.REVENUE_BY_COUNTRY)


def sql_matches_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored matches by the country on each match event, in descending order."""
    return _query_stored_events(spark, data_dir, table_sql.MATCHES_BY_COUNTRY)


def sql_statement_job(
    spark: SparkSession,
    data_dir: str,
    statement: str = table_sql.PURCHASES_WITHOUT_LAUNCH,
) -> DataFrame:
    """Load the event table and run a SQL statement on it. By default, list purchases on days without a launch."""
    table = Workspace(spark).event_table(Dataset(spark, data_dir)["stored_events"])
    return table_sql.run_query(spark, statement, table.name)


def sql_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the event table, call `create()` again, and return the row count of each catalog table."""
    ws = Workspace(spark)
    ws.event_table(Dataset(spark, data_dir)["stored_events"]).create()
    return table_sql.count_table_rows(
        spark, ws.namespace, list_tables(spark, ws.namespace)
    )


def table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic into a new event table, and read the table back."""
    ws = Workspace(spark)
    table = ParquetEventTable(spark, ws.table_name("game_events"))
    source = Dataset(spark, data_dir).topic("clean_messages")
    TableLoader(source=source, table=table, checkpoint=ws.path("checkpoint")).catch_up()
    return table.events()


def table_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean topic to the historical events, restarting once midway and once with no new data."""
    dataset = Dataset(spark, data_dir)
    ws = Workspace(spark)
    table = ws.event_table(dataset["stored_events"])
    loader = TableLoader(
        source=ws.topic("clean"), table=table, checkpoint=ws.path("checkpoint")
    )
    replay(dataset["clean_messages"], loader)
    loader.catch_up()
    return table_sql.run_query(spark, table_sql.DAILY_VOLUME, table.name)


def raw_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw topic, load the event table from the result, and summarise it with SQL."""
    ws = Workspace(spark)
    table = ParquetEventTable(spark, ws.table_name("game_events"))
    raw_to_table(
        source=Dataset(spark, data_dir).topic("raw_messages"),
        clean=ws.topic("clean"),
        quarantine=ws.path("quarantine"),
        checkpoint=ws.path("checkpoint"),
        table=table,
    ).catch_up()
    return table_sql.run_query(spark, table_sql.DAILY_BREAKDOWN, table.name)


def lakehouse_snapshot_commits(
    spark: SparkSession,
    data_dir: str,
    interval: str = TableLoader.interval,
    triggers: int = 3,
) -> DataFrame:
    """Run the loader on its 30-second trigger while messages arrive, and list the table's commits.

    The table is created in the session's current catalog. For an Iceberg catalog the commits are table
    snapshots; otherwise they are the streaming writes to a Parquet table.
    """
    ws = Workspace(spark)
    table = open_event_table(spark, ws.table_name("game_events"))
    loader = TableLoader(
        source=ws.topic("clean"),
        table=table,
        checkpoint=ws.path("loader"),
        interval=interval,
    )
    replay_live(Dataset(spark, data_dir)["clean_messages"], loader, triggers)
    return table.commits()


def postmatch_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sides of every match into a table partitioned by day, and read it back."""
    table = PostmatchTable(spark, Workspace(spark).table_name("postmatch"))
    table.create()
    table.load(match_sides(Dataset(spark, data_dir).messages("clean_messages")))
    return table.sides()


def table_range_report(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SALE_START,
    end: datetime = SALE_END,
) -> DataFrame:
    """Aggregate purchases by hour over a time range, using partition pruning."""
    table = Workspace(spark).event_table(Dataset(spark, data_dir)["stored_events"])
    by_hour = table.events_between(PURCHASE, start, end).groupBy(
        utc.hour("event_time").alias("event_hour")
    )
    return by_hour.agg(
        F.count("*").alias("purchase_count"),
        F.count_distinct("user_id").alias("buyers"),
        money.total("purchase_value").alias("revenue"),
    )


def table_reclean_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the historical events with the configured country, platform and product cleaning rules."""
    dataset = Dataset(spark, data_dir)
    rules_df = dataset["cleaning_rules"].filter(
        F.col("field_name").isin("country", "platform", "product-id")
    )
    rules = rules_from_tables(rules_df, dataset["rule_mappings"])
    return reclean(Workspace(spark).event_table(dataset["stored_events"]), rules)


def table_retention_job(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, date] = RETENTION_CUTOFFS
) -> DataFrame:
    """Apply retention before and after loading the clean topic, and return totals for expired and retained days."""
    dataset = Dataset(spark, data_dir)
    ws = Workspace(spark)
    table = ws.event_table(dataset["stored_events"])
    totals = ExpiredTotals(spark, ws.table_name("expired_totals"))
    expire_days(table, totals, cutoffs[0])
    table.add_events(decode(dataset.messages("clean_messages")))
    expire_days(table, totals, cutoffs[1])
    table.free_superseded()
    retained_totals = table_sql.run_query(spark, table_sql.DAILY_VOLUME, table.name)
    return totals.daily().unionByName(retained_totals, allowMissingColumns=True)


def table_schema_evolution(
    spark: SparkSession, data_dir: str, widened_at: datetime = WIDENED_AT
) -> DataFrame:
    """Stop the loader, add two columns to the populated table, resume, and summarise old and new rows together."""
    dataset = Dataset(spark, data_dir)
    ws = Workspace(spark)
    table = ws.event_table(dataset["stored_events"])
    loader = TableLoader(
        source=ws.topic("clean"), table=table, checkpoint=ws.path("checkpoint")
    )
    is_before_change = F.col("arrived_at") < utc.timestamp_literal(widened_at)
    loader.source.send(dataset["clean_messages"].filter(is_before_change), "early")
    loader.catch_up()
    table.add_columns(parse_columns(NEW_COLUMNS))
    loader.source.send(dataset["clean_messages"].filter(~is_before_change), "late")
    loader.catch_up()

    grouped = spark.table(table.name).groupBy("event_type", event_date(), "campaign")
    return grouped.agg(
        F.count("*").alias("events"),
        F.count("a_level").alias("with_level"),
        F.max("a_level").alias("max_level"),
    )
