"""Approximate aggregations using mergeable sketches. Each runs in a single pass and shuffles only the sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.analytics.engagement import ROLLING_DAYS
from playtally.analytics.metrics import DAILY_GROUP_COLUMNS, select_init_events
from playtally.functions.events import (
    EVENT_TYPES,
    MATCH,
    PURCHASE,
    actor_id,
    event_date,
    is_event_type,
)
from playtally.sources.tables import ParquetTable

HLL_BITS = 14  # at most 16 KB per sketch, for a standard error of 0.8%
QUANTILE_ACCURACY = 10_000  # relative rank error is at most 1 / QUANTILE_ACCURACY
TRACKED_ACCOUNTS = 4096  # keeps the count error below 0.1% of a day's events


def _user_sketch() -> Column:
    # Hash the ids first: the HLL sketch ignores empty strings, which are valid ids.
    return F.hll_sketch_agg(
        F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id")), HLL_BITS
    )


def _select_user_activity(events: DataFrame) -> DataFrame:
    timestamped_events = events.filter(
        is_event_type(*EVENT_TYPES) & F.col("event_time").isNotNull()
    )
    return timestamped_events.select(event_date(), actor_id().alias("user_id")).filter(
        "user_id IS NOT NULL"
    )


def approx_daily_users(events: DataFrame) -> DataFrame:
    """Return the exact init count and approximate distinct user count per day, country and platform."""
    grouped = select_init_events(events).groupBy(*DAILY_GROUP_COLUMNS)
    return grouped.agg(
        F.count("*").alias("init_count"),
        F.hll_sketch_estimate(_user_sketch()).alias("approx_users"),
    )


class ActiveUserSketches(ParquetTable):
    """A table of daily HLL sketches that can be merged to estimate active users over any date range."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        super().__init__(spark, name, "event_date date, users binary", (), location)

    def add(self, events: DataFrame) -> None:
        """Merge events into the daily sketches. Replaying the same events does not double-count users."""
        new_df = (
            _select_user_activity(events)
            .groupBy("event_date")
            .agg(_user_sketch().alias("users"))
        )
        self.replace(
            new_df.union(self.read())
            .groupBy("event_date")
            .agg(F.hll_union_agg("users").alias("users"))
        )

    def rolling_users(self) -> DataFrame:
        """Estimate daily, weekly and monthly active users using only the stored sketches."""
        age_days = F.col("age")

        def estimate_users(window_days: int) -> Column:
            merged_sketch = F.hll_union_agg(
                F.when(age_days < window_days, F.col("users"))
            )
            return F.hll_sketch_estimate(merged_sketch).alias(f"approx_{window_days}d")

        return (
            self.read()
            .withColumn(
                "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_DAYS) - 1)))
            )
            .groupBy(F.date_add("event_date", age_days).alias("event_date"))
            .agg(*map(estimate_users, ROLLING_DAYS))
            .filter("approx_1d > 0")
        )


def daily_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of match duration and purchase value per day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(is_event_type(MATCH, PURCHASE) & F.col("event_time").isNotNull())
        .select(
            event_date(),
            F.when(is_event_type(MATCH), "duration")
            .otherwise("purchase_value")
            .alias("measure"),
            F.when(is_event_type(MATCH), F.col("duration"))
            .otherwise(F.col("purchase_value"))
            .alias("value"),
        )
        .filter("value IS NOT NULL")
        .groupBy("event_date", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the users who account for approximately `share` or more of each day's events.

    The threshold is 75% of `share`, so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * share
    max_items_tracked = max(TRACKED_ACCOUNTS, int(40 / share))
    top_users = F.expr(
        f"approx_top_k(user_id, {int(2 / threshold)}, {max_items_tracked})"
    )
    return (
        _select_user_activity(events)
        .groupBy("event_date")
        .agg(F.count("*").alias("day_events"), top_users.alias("frequent"))
        .select(
            "event_date",
            F.inline("frequent").alias("user_id", "approx_events"),
            "day_events",
        )
        .filter(F.col("approx_events") >= threshold * F.col("day_events"))
    )
