"""Live metrics per batch: purchases, revenue, active users, revenue by country and matches by country.

Each micro-batch is first pre-aggregated to one row per report batch and user. All later steps use these totals, so
high-volume accounts cause no skew, and a backlog of many batches is reported in a single pass.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.analytics.metrics import revenue_or_zero
from playtally.functions import utc
from playtally.functions.events import (
    MATCH,
    PURCHASE,
    actor_id,
    amount_paid,
    is_event_type,
)
from playtally.operators.attribution import (
    activity_rollup_aggs,
    country_candidate,
    country_or_unknown,
)
from playtally.operators.decoding import decode
from playtally.sources.folders import Folder, cached
from playtally.streaming.job import ClockedJob, StreamJob, foreach_batch_writer
from playtally.streaming.state import CarryoverState, KeyedTable
from playtally.streaming.user_tables import country_table

METRICS_SCHEMA = (
    "batch_minute timestamp, country string, purchase_count bigint, revenue double, match_count bigint, "
    "distinct_users bigint"
)
# The columns that each report populates, in addition to batch_minute.
REPORTS = {
    "totals": ("purchase_count", "revenue", "distinct_users"),
    "revenue": ("country", "revenue"),
    "matches": ("country", "match_count"),
}
_USER_TOTALS_SCHEMA = (
    "batch_minute timestamp, user_id string, messages bigint, purchase_count bigint, revenue double, "
    "match_count bigint, claim struct<event_time: timestamp, seq: bigint, country: string>"
)


def _to_message_totals(messages: DataFrame, batch_minute: Column) -> DataFrame:
    """Convert each message to a row of user totals. Clock ticks have no seq and are not counted as messages."""
    events = decode(
        messages,
        ["event_type", "user_id", "user_a", "country", "purchase_value", "event_time"],
    )

    def to_indicator(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    return events.select(
        batch_minute.alias("batch_minute"),
        actor_id().alias("user_id"),
        to_indicator(F.isnotnull("seq")).alias("messages"),
        to_indicator(is_event_type(PURCHASE)).alias("purchase_count"),
        amount_paid().alias("revenue"),
        to_indicator(is_event_type(MATCH)).alias("match_count"),
        country_candidate().alias("claim"),
    )


def aggregate_user_totals(
    messages: DataFrame, batch_minute: Column, carryover: DataFrame | None = None
) -> DataFrame:
    """Aggregate messages, purchases, revenue, matches and the latest country candidate per batch and actor (user_id).

    `carryover` holds totals from earlier messages to merge into the result.
    """
    totals = _to_message_totals(messages, batch_minute)
    if carryover is not None:
        totals = totals.unionByName(carryover)
    return totals.groupBy("batch_minute", "user_id").agg(
        F.sum("messages").alias("messages"),
        *activity_rollup_aggs(),
        F.max("claim").alias("claim")
    )


def _report_row(name: str, **overrides: Column) -> Column:
    """Build a row of the named report, taking its columns from `overrides` or the metrics and leaving the rest null."""
    fields = dict.fromkeys(
        ("country", "purchase_count", "revenue", "distinct_users", "match_count"),
        F.lit(None),
    )
    fields |= {column: overrides.get(column, F.col(column)) for column in REPORTS[name]}
    return F.struct(
        F.lit(name).alias("report"),
        *(value.alias(column) for column, value in fields.items())
    )


def compute_batch_metrics(user_totals: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each batch's metrics, both overall (null country) and for each country with a purchase or match.

    `countries` holds each user's country before the first batch. An init event applies to its whole batch,
    including the events that precede it.
    """
    latest_country = F.last("claim.country", ignorenulls=True).over(
        Window.partitionBy("user_id").orderBy("batch_minute")
    )
    return (
        user_totals.join(countries.select("user_id", "country"), "user_id", "left")
        .withColumn(
            "country", country_or_unknown(F.coalesce(latest_country, "country"))
        )
        .groupingSets(
            [["batch_minute"], ["batch_minute", "country"]], "batch_minute", "country"
        )
        .agg(*activity_rollup_aggs(), F.count("user_id").alias("distinct_users"))
        .filter("country IS NULL OR purchase_count + match_count > 0")
    )


def to_report_rows(metrics: DataFrame) -> DataFrame:
    """Reshape batch metrics into the rows of the three `REPORTS`."""
    is_overall = F.col("country").isNull()
    purchase_count = F.col("purchase_count")
    rows = F.array(
        F.when(
            is_overall,
            _report_row(
                "totals", revenue=revenue_or_zero(purchase_count, F.col("revenue"))
            ),
        ),
        F.when(~is_overall & (purchase_count > 0), _report_row("revenue")),
        F.when(~is_overall & (F.col("match_count") > 0), _report_row("matches")),
    )
    return metrics.select("batch_minute", F.inline(rows)).filter("report IS NOT NULL")


def format_report_pages(metrics: DataFrame) -> DataFrame:
    """Return one row per batch with its totals, each country report's line count, and the full text in `printed`."""
    is_overall = F.col("country").isNull()
    purchase_count = F.col("purchase_count")
    escaped_country = F.replace(
        F.replace("country", F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )

    def get_overall(value: Column) -> Column:
        return F.max(F.when(is_overall, value))

    def collect_country_lines(count: Column, column: str) -> Column:
        line = F.struct(
            "country",
            F.format_string(
                "  %s: %s", escaped_country, F.col(column).cast("string")
            ).alias("text"),
        )
        return F.sort_array(F.collect_list(F.when(~is_overall & (count > 0), line)))[
            "text"
        ]

    batches = metrics.groupBy("batch_minute").agg(
        get_overall(purchase_count).alias("purchase_count"),
        get_overall(revenue_or_zero(purchase_count, F.col("revenue"))).alias(
            "total_revenue"
        ),
        get_overall(F.col("distinct_users")).alias("distinct_users"),
        collect_country_lines(purchase_count, "revenue").alias("revenue_lines"),
        collect_country_lines(F.col("match_count"), "match_count").alias("match_lines"),
    )
    totals = (
        F.col(name).cast("string")
        for name in ("purchase_count", "total_revenue", "distinct_users")
    )
    report_text = F.concat_ws(
        "\n",
        F.format_string(
            "===== Batch of %s UTC =====", utc.format_timestamp("batch_minute")
        ),
        F.format_string("Purchases: %s, revenue: %s, active users: %s", *totals),
        F.lit("Revenue by country:"),
        "revenue_lines",
        F.lit("Matches by country:"),
        "match_lines",
    )
    line_counts = {
        name: F.size(name).cast("bigint") for name in ("revenue_lines", "match_lines")
    }
    return batches.withColumns({"printed": report_text, **line_counts})


def restate_unknown(messages: DataFrame) -> DataFrame:
    """Aggregate activity the live report attributed to Unknown, by arrival date and the user's next known country."""
    first_candidate = F.min(
        F.when(F.col("claim").isNotNull(), F.struct("batch_minute", "claim.country"))
    )
    return (
        aggregate_user_totals(messages, utc.truncate_to_minute("arrived_at"))
        .withColumn("first", first_candidate.over(Window.partitionBy("user_id")))
        .filter(
            "purchase_count + match_count > 0 AND (first IS NULL OR batch_minute < first.batch_minute)"
        )
        .groupBy(utc.day("batch_minute").alias("arrival_date"), "first.country")
        .agg(*activity_rollup_aggs())
    )


@dataclass(kw_only=True)
class _MetricsJob(StreamJob):
    """Writes each batch's reports to the `output` folder exactly once, and prints them in full if `printing` is set."""

    output: str
    printing: bool = True

    @cached_property
    def _countries(self) -> KeyedTable:
        return country_table(self._own_folder("countries"))

    def _report(self, user_totals: DataFrame, label: str) -> None:
        country_updates = user_totals.filter("claim IS NOT NULL").select(
            "user_id", "batch_minute", "claim.*"
        )
        self._countries.upsert(label, country_updates)
        previous_countries = self._countries.read(
            before=label, only=user_totals.select("user_id")
        )
        folder = Folder(self.spark, self.output) / label
        if (
            folder.publish(compute_batch_metrics(user_totals, previous_countries))
            and self.printing
        ):
            # A backlog may hold any number of batches, so fetch them to the driver one partition at a time.
            pages = format_report_pages(
                folder.read(METRICS_SCHEMA).repartitionByRange("batch_minute")
            )
            for (page,) in (
                pages.sortWithinPartitions("batch_minute")
                .select("printed")
                .toLocalIterator()
            ):
                print(page, end="\n\n")

    def figures(self) -> DataFrame:
        return Folder(self.spark, self.output).create().read(METRICS_SCHEMA)

    def results(self) -> DataFrame:
        return to_report_rows(self.figures())


@dataclass(kw_only=True)
class MinuteBatchMetrics(_MetricsJob, ClockedJob):
    """Reports the messages of each arrival minute as one batch, regardless of trigger boundaries.

    A minute stays open until arrival times advance more than `disorder` past its end.
    """

    @cached_property
    def _open_minute(self) -> CarryoverState:
        return CarryoverState(self._own_folder("open_minute"), _USER_TOTALS_SCHEMA)

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {"report": self._in_order()}

    def _process(
        self, messages: DataFrame, label: str, arrival_watermark: Column
    ) -> None:
        with cached(
            aggregate_user_totals(
                messages,
                utc.truncate_to_minute("arrived_at"),
                self._open_minute.read(before=label),
            )
        ) as user_totals:
            is_open = F.col("batch_minute") >= utc.truncate_to_minute(arrival_watermark)
            self._report(user_totals.filter(~is_open & (F.col("messages") > 0)), label)
            self._open_minute.replace(label, user_totals.filter(is_open))


@dataclass(kw_only=True)
class TriggerMetrics(_MetricsJob):
    """Reports each trigger's messages as one batch, so the first batch contains the entire backlog.

    batch_minute is the time at which the trigger fired.
    """

    def _writers(self) -> dict[str, DataStreamWriter]:
        # In a streaming query, current_timestamp() is checkpointed with the batch, so it is stable on replay.
        timestamped = self.source.stream().withColumn("fired_at", F.current_timestamp())
        return {"report": foreach_batch_writer(timestamped, self._process)}

    def _process(self, messages: DataFrame, label: str) -> None:
        with cached(aggregate_user_totals(messages, F.col("fired_at"))) as user_totals:
            self._report(user_totals, label)
