"""Reports over an event-time range. Each type declares the history it needs to match a full-history computation."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from playtally.functions import utc
from playtally.functions.events import INIT, MATCH, PURCHASE
from playtally.sources.event_table import EventTable


@dataclass(frozen=True)
class EventReport:
    """A report that needs only the events from `since` (inclusive) to `until` (exclusive)."""

    compute: Callable[[DataFrame], DataFrame]

    def over(
        self,
        table: EventTable,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        return self.compute(table.events_between(start=since, end=until))


class LocatedReport(EventReport):
    """A report on purchases and matches in the range, with player countries resolved from all init events."""

    def over(
        self,
        table: EventTable,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        purchases, matches = (
            table.events_between(event_type, since, until)
            for event_type in (PURCHASE, MATCH)
        )
        return self.compute(table.events_between(INIT).union(purchases).union(matches))


class CumulativeReport(EventReport):
    """A report that accumulates over the full history. It can be computed as of `until`, but rejects `since`."""

    def over(
        self,
        table: EventTable,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        if since:
            raise ValueError(
                f"The report {self.compute.__name__} builds on all earlier events, so it takes no start."
            )
        return super().over(table, until=until)


@dataclass(frozen=True)
class DatedReport(EventReport):
    """A report whose output rows are range-filtered on `column`, each computed from all the events it needs.

    `before` and `after` are the lookback and lookahead required around a row's date; None means unbounded.
    """

    column: str
    before: timedelta | None = None
    after: timedelta | None = None

    def over(
        self,
        table: EventTable,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        start = since - self.before if since and self.before is not None else None
        end = until + self.after if until and self.after is not None else None
        report = super().over(table, start, end)
        row_time = F.col(self.column)
        if isinstance(report.schema[self.column].dataType, DateType):
            row_time = F.timestamp_seconds(
                F.unix_date(row_time).cast("bigint") * utc.DAY
            )
        report = (
            report.filter(row_time >= utc.timestamp_literal(since)) if since else report
        )
        return (
            report.filter(row_time < utc.timestamp_literal(until)) if until else report
        )
