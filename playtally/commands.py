"""Handlers for the batch CLI commands. Parameter names match the settings in `playtally.cli`."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import quality, table_sql
from playtally.analytics.ranges import EventReport
from playtally.models.forecasts import predict_churn, predict_spend
from playtally.models.match_outcomes import predict_outcomes
from playtally.models.recommendations import recommend_products
from playtally.operators import maintenance, removal
from playtally.operators.cleaning import measure_rule_impact
from playtally.operators.decoding import decode, match_sides
from playtally.operators.rules import Rule
from playtally.operators.validation import Contracts, read_contracts
from playtally.plans.catalog import Plan
from playtally.schemas import WireField
from playtally.sources.event_table import EventTable, ParquetEventTable
from playtally.sources.folders import Folder
from playtally.sources.outputs import show
from playtally.sources.topics import Topic
from playtally.streaming.state import find_superseded_versions

Report = Callable[[DataFrame], DataFrame]
Model = Callable[[DataFrame, date], DataFrame]

MODELS = {
    "churn": predict_churn,
    "spend": predict_spend,
    "match-outcomes": predict_outcomes,
    "recommendations": recommend_products,
}


def _deliver(
    title: str, result: DataFrame, output: str | None, *, sort: bool = True
) -> None:
    """Write the result as Parquet to a new `output` folder, or show its first rows, sorted by default."""
    if output:
        result.write.parquet(output)
    else:
        show(title, result.orderBy(*result.columns) if sort else result)


def _require_parquet_table(table: EventTable) -> ParquetEventTable:
    if not isinstance(table, ParquetEventTable):
        raise SystemExit(
            "An Iceberg table is maintained with Iceberg's own procedures."
        )
    table.create()
    return table


def answer_sql(table: EventTable, statement: str, output: str | None = None) -> None:
    """Run a SQL statement against the event table."""
    table.create()
    _deliver(
        statement,
        table_sql.run_query(table.spark, statement, table.name),
        output,
        sort=False,
    )


def report_on_table(
    report: EventReport,
    table: EventTable,
    since: datetime | None = None,
    until: datetime | None = None,
    output: str | None = None,
) -> None:
    """Compute a report over the event table, optionally limited to an event-time range."""
    table.create()
    try:
        result = report.over(table, since, until)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    _deliver(report.compute.__name__, result, output)


def audit_topic(check: Report, source: Topic, output: str | None = None) -> None:
    """Run a data quality check on all messages in a topic."""
    _deliver(check.__name__, check(source.read()), output)


def report_on_postmatch(
    subject: Report, source: Topic, output: str | None = None
) -> None:
    """Report on the coins, levels or devices in a topic's match events."""
    _deliver(subject.__name__, subject(match_sides(source.read())), output)


def count_violations(
    source: Topic, contracts: Contracts | None = None, output: str | None = None
) -> None:
    """Count contract violations per day in a topic's messages."""
    _deliver(
        "Failed checks",
        quality.daily_violations(source.read(), contracts or read_contracts()),
        output,
    )


def try_rules(source: Topic, rules: Sequence[Rule]) -> None:
    """Dry-run cleaning rules on a topic and show how many messages each rule would match and change."""
    show("Effect of each rule", measure_rule_impact(source.read(), rules))


def predict(
    model: Model, table: EventTable, cutoff: date, output: str | None = None
) -> None:
    """Train a model on events before the cutoff date and predict from that date onward."""
    table.create()
    _deliver(model.__name__, model(table.events(), cutoff), output)


def compact(table: EventTable) -> None:
    """Compact the event table's small files and list the superseded folders."""
    table = _require_parquet_table(table)
    print(f"Rewrote {maintenance.compact(table)} partitions. No longer in use:")
    print(*table.superseded_folders(), sep="\n")


def merge(source: Topic, table: EventTable) -> None:
    """Replay a topic and insert only the rows missing from the event table."""
    fields = _require_parquet_table(table).wire_fields()
    maintenance.merge_missing(table, decode(source.read(), list(fields), fields))


def reclean(table: EventTable, rules: Sequence[Rule]) -> None:
    """Apply cleaning rules to the existing rows in the event table."""
    show("Changed values", maintenance.reclean(_require_parquet_table(table), rules))


def erase(table: EventTable, requests: DataFrame) -> None:
    """Delete the given users from the event table and list the superseded folders that still contain their rows."""
    table = _require_parquet_table(table)
    print(
        f"Rewrote {removal.erase_players(table, requests)} partitions. The erasure is complete once you delete:"
    )
    print(*table.superseded_folders(), sep="\n")


def expire(table: EventTable, totals: removal.ExpiredTotals, cutoff: date) -> None:
    """Remove events before the cutoff date from the table, retain their totals, and list the superseded folders."""
    table = _require_parquet_table(table)
    print(
        f"Emptied {removal.expire_days(table, totals, cutoff)} partitions. No longer in use:"
    )
    print(*table.superseded_folders(), sep="\n")


def add_columns(table: EventTable, columns: Mapping[str, WireField]) -> None:
    """Add payload fields as event table columns, which the loader populates after its next restart."""
    _require_parquet_table(table).add_columns(columns)


def list_superseded(state: str) -> None:
    """List superseded streaming state versions from earlier runs that are safe to delete."""
    root = Folder(SparkSession.active(), state)
    for folder in (root, *(root / name for name in root.names())):
        for path in find_superseded_versions(folder):
            print(path)


def run_plan(plan: Plan, data: str, output: str | None = None) -> None:
    """Run a plan over a folder of exported tables."""
    _deliver(plan.__name__, plan(SparkSession.active(), data), output, sort=False)
