"""Engagement reports: active users, retention and conversion.

Events are pre-aggregated to one row per user and day. This bounds each user's row count by the number of
days, so per-user windows are safe even for skewed keys such as shared accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import money, utc
from playtally.functions.events import (
    EVENT_TYPES,
    INIT,
    MATCH,
    PURCHASE,
    actor_id,
    amount_paid,
    event_date,
    is_event_type,
    type_counts,
)
from playtally.operators.attribution import latest_countries, country_or_unknown
from playtally.operators.lookup import LookupJoin
from playtally.sources.folders import materialize

ROLLING_DAYS = (1, 7, 30)
_COUNT_COLUMNS = ("init_count", "match_count", "purchase_count")


def aggregate_user_days(events: DataFrame) -> DataFrame:
    """Aggregate event counts by type, revenue and last_action per actor (nullable user_id) and event_date."""
    valid_events = events.filter(
        is_event_type(*EVENT_TYPES) & F.col("event_time").isNotNull()
    )
    return valid_events.groupBy(actor_id().alias("user_id"), event_date()).agg(
        *type_counts(),
        money.total_or_zero(amount_paid()).alias("revenue"),
        F.max("event_time").alias("last_action"),
    )


def explode_participants(events: DataFrame) -> DataFrame:
    """Return one row per event and participant (`player`), including the second player of a match."""
    second_player = F.when(is_event_type(MATCH), F.nullif("user_b", "user_a"))
    known_events = events.filter(is_event_type(*EVENT_TYPES))
    return known_events.withColumn(
        "player", F.explode(F.array(actor_id(), second_player))
    ).filter("player IS NOT NULL")


def daily_kpis(events: DataFrame) -> DataFrame:
    """Compute daily active, new and paying users, event counts by type, and revenue per user and per payer."""
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    has_user_id = F.col("user_id").isNotNull()
    return (
        aggregate_user_days(events)
        .withColumn("is_new", F.col("event_date") == first_day)
        .groupBy("event_date")
        .agg(
            F.count_if(has_user_id).alias("active_users"),
            F.count_if(has_user_id & F.col("is_new")).alias("new_users"),
            F.count_if(has_user_id & (F.col("purchase_count") > 0)).alias(
                "paying_users"
            ),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            money.total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_user", F.try_divide("revenue", "active_users"))
        .withColumn("revenue_per_payer", F.try_divide("revenue", "paying_users"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users (DAU, WAU, MAU) for each day with an active user.

    Each window counts a user by their most recent active day, so user counts by active day and gap to the
    next activity are sufficient. Only that small aggregate is exploded across the window.
    """
    max_window_days = max(ROLLING_DAYS)
    next_day = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    activity_gaps = (
        aggregate_user_days(events)
        .filter("user_id IS NOT NULL")
        .select(
            "event_date",
            F.least(F.datediff(next_day, "event_date"), F.lit(max_window_days)).alias(
                "days_until_next"
            ),
        )
        .groupBy("event_date", "days_until_next")
        .count()
    )
    return (
        activity_gaps.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_until_next") - 1))
        )
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < n, F.col("count"))).alias(f"users_{n}d")
                for n in ROLLING_DAYS
            )
        )
        .filter("users_1d > 0")
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
        )
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first app launch date."""
    first_launch = F.min(F.when(F.col("init_count") > 0, F.col("event_date"))).over(
        Window.partitionBy("user_id")
    )
    # Every user is active on day 0, so the maximum count is the cohort size.
    cohort_users = F.max("retained_users").over(Window.partitionBy("cohort_date"))
    return (
        aggregate_user_days(events)
        .filter("user_id IS NOT NULL")
        .withColumn("cohort_date", first_launch)
        .filter("event_date >= cohort_date")
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("retained_users"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_users.alias("cohort_users"),
            "retained_users",
        )
        .withColumn("retention", F.col("retained_users") / F.col("cohort_users"))
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute the launch -> match -> purchase funnel and mean time to purchase per first-launch platform."""
    timestamped_events = events.filter("event_time IS NOT NULL")
    earliest_first = (-F.unix_micros("event_time")).alias("rank")
    first_launches = materialize(
        timestamped_events.filter(is_event_type(INIT) & F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("player"))
        .agg(F.max(F.struct(earliest_first, "platform", "event_time")).alias("first"))
        .select(
            "player", "first.platform", F.col("first.event_time").alias("entered_at")
        )
    )
    step_events = explode_participants(
        timestamped_events.filter(is_event_type(MATCH, PURCHASE))
    )
    strategy = LookupJoin.choose(step_events.select("player"), first_launches)

    def compute_next_step(
        event_type: str, previous_step: DataFrame, output_col: str
    ) -> DataFrame:
        candidates = step_events.filter(is_event_type(event_type)).select(
            "player", "event_time"
        )
        eligible = strategy.join(
            candidates, previous_step.toDF("player", "since"), "player"
        ).filter("event_time >= since")
        return eligible.groupBy("player").agg(F.min("event_time").alias(output_col))

    first_matches = materialize(
        compute_next_step(MATCH, first_launches.drop("platform"), "played_at")
    )
    first_purchases = compute_next_step(PURCHASE, first_matches, "bought_at")
    return (
        first_launches.join(first_matches, "player", "left")
        .join(first_purchases, "player", "left")
        .groupBy("platform")
        .agg(
            F.count("*").alias("entered"),
            F.count("played_at").alias("played"),
            F.count("bought_at").alias("bought"),
            F.avg(utc.seconds_between("entered_at", "bought_at")).alias(
                "avg_seconds_to_buy"
            ),
        )
    )


def player_profiles(events: DataFrame) -> DataFrame:
    """Return one row per participating user with country, first and last seen times, activity and revenue."""
    summaries = (
        explode_participants(events)
        .groupBy(F.col("player").alias("user_id"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_distinct(utc.day("event_time")).alias("active_days"),
            *type_counts(),
            F.count_if(
                is_event_type(MATCH) & (F.col("winner") == F.col("player"))
            ).alias("wins"),
            money.total_or_zero(amount_paid()).alias("revenue"),
        )
    )
    metric_cols = (
        "first_seen",
        "last_seen",
        "active_days",
        "init_count",
        "match_count",
        "wins",
        "purchase_count",
    )
    with_country = summaries.join(latest_countries(events), "user_id", "left")
    return with_country.select("user_id", country_or_unknown(), *metric_cols, "revenue")
