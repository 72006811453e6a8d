"""Core metrics: daily users, purchases, revenue, active users, and breakdowns by country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import money, utc
from playtally.functions.events import (
    EVENT_TYPES,
    INIT,
    MATCH,
    PURCHASE,
    actor_id,
    amount_paid,
    is_event_type,
)
from playtally.operators.attribution import (
    activity_by_country,
    activity_by_country_asof,
)

DAILY_GROUP_COLUMNS = ("date", "country", "platform")
INIT_COLUMNS = ("user_id", "country", "platform", "event_time")


def select_init_events(events: DataFrame) -> DataFrame:
    """Select the date, country, platform and user_id of each init event."""
    return events.filter(is_event_type(INIT)).select(
        utc.day("event_time").alias("date"), "country", "platform", "user_id"
    )


def daily_users(events: DataFrame) -> DataFrame:
    """Count distinct users who launched the app per UTC day, country and platform. Null grouping keys are kept."""
    return (
        select_init_events(events)
        .groupBy(*DAILY_GROUP_COLUMNS)
        .agg(F.count_distinct("user_id").alias("distinct_users"))
    )


def daily_users_cube(events: DataFrame) -> DataFrame:
    """Count daily users with all subtotals. `rolled_up` is a grouping ID bitmask: date=4, country=2, platform=1.

    CUBE would shuffle eight copies of each user's rows. Repartitioning by user first shuffles them once, and
    each task then expands and deduplicates its users' subtotal rows locally.
    """
    groups_by_user = select_init_events(events).distinct().repartition("user_id")
    masked_dimensions = {
        name: F.expr(f"IF(rolled_up & {flag} = 0, {name}, NULL)")
        for name, flag in zip(DAILY_GROUP_COLUMNS, (4, 2, 1))
    }
    subtotals = groups_by_user.withColumn(
        "rolled_up", F.explode(F.lit(list(range(8))))
    ).withColumns(masked_dimensions)
    return subtotals.groupBy("rolled_up", *DAILY_GROUP_COLUMNS).agg(
        F.count_distinct("user_id").alias("distinct_users")
    )


def revenue_or_zero(purchase_count: Column, revenue: Column) -> Column:
    """Return zero if there are no purchases, otherwise `revenue`, which stays null if every amount is missing."""
    return F.when(purchase_count == 0, 0.0).otherwise(revenue)


def _total_aggregates() -> list[Column]:
    purchase_count = F.count_if(is_event_type(PURCHASE))
    return [
        purchase_count.alias("purchase_count"),
        revenue_or_zero(purchase_count, money.total(amount_paid())).alias(
            "total_revenue"
        ),
        F.count_distinct(actor_id()).alias("distinct_users"),
    ]


def totals(events: DataFrame) -> DataFrame:
    """Return a single row of purchase_count, total_revenue and distinct_users, even for empty input."""
    return events.filter(is_event_type(*EVENT_TYPES)).agg(*_total_aggregates())


def minute_totals(events: DataFrame) -> DataFrame:
    """Compute `totals` and match_count for each event-time minute with at least one event."""
    valid_events = events.filter(
        is_event_type(*EVENT_TYPES) & F.col("event_time").isNotNull()
    )
    return valid_events.groupBy(
        utc.truncate_to_minute("event_time").alias("event_minute")
    ).agg(*_total_aggregates(), F.count_if(is_event_type(MATCH)).alias("match_count"))


def revenue_by_country(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum revenue by the buyer's country, using a lookup table with one row per user."""
    report = activity_by_country(events.filter(is_event_type(PURCHASE)), countries)
    return report.select("country", "revenue").orderBy("country")


def matches_by_country(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Count matches by the first player's country, using a lookup table with one row per user."""
    report = activity_by_country(events.filter(is_event_type(MATCH)), countries)
    return report.select("country", "match_count").orderBy("country")


def revenue_by_country_asof(events: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue by the buyer's country as of event time, sorted by revenue descending."""
    report = activity_by_country_asof(events, [PURCHASE])
    rounded = report.select(
        "country", "purchase_count", money.round_to_cents("revenue").alias("revenue")
    )
    return rounded.orderBy(F.desc_nulls_last("revenue"), "country")


def matches_by_country_asof(events: DataFrame) -> DataFrame:
    """Count matches by the first player's country as of event time, sorted by count descending."""
    report = activity_by_country_asof(events, [MATCH])
    return report.select("country", "match_count").orderBy(
        F.desc("match_count"), "country"
    )
