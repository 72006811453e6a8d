"""Country attribution. Only init events carry a country; purchases and matches inherit their actor's.

A user's country can come from their latest init, from a saved lookup, or from an as-of lookup at event time.
Remaining timestamp ties resolve to the greatest country, so results don't depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions import money, utc
from playtally.functions.events import (
    INIT,
    MATCH,
    PURCHASE,
    actor_id,
    amount_paid,
    is_event_type,
)
from playtally.operators.ordered import following, previous, running_total, scan_by_time
from playtally.sources.folders import materialize
from playtally.sources.tables import ParquetTable

UNKNOWN = "Unknown"


def country_or_unknown(country: Column | str = "country") -> Column:
    return F.coalesce(country, F.lit(UNKNOWN)).alias("country")


def is_country_update() -> Column:
    """Return whether an event is an init with a non-null user_id and country."""
    return (
        is_event_type(INIT)
        & F.col("user_id").isNotNull()
        & F.col("country").isNotNull()
    )


def country_candidate() -> Column:
    """Return a message's country update as a sortable struct, or null. A batch applies each user's maximum."""
    return F.when(is_country_update(), F.struct("event_time", "seq", "country"))


def latest_countries(events: DataFrame) -> DataFrame:
    """Return the country and event_time of each user's latest init. A null event_time sorts as the oldest."""
    inits = events.filter(is_country_update())
    latest_inits = inits.groupBy("user_id").agg(
        F.max(F.struct("event_time", "country")).alias("init")
    )
    return latest_inits.select("user_id", "init.country", "init.event_time")


def saved_countries(known_users: DataFrame) -> DataFrame:
    """Deduplicate a saved lookup to one row per user, so that joining it can't double-count events."""
    return known_users.groupBy("user_id").agg(F.max("country").alias("country"))


def upsert_countries(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of decoded messages into the lookup, adding each user's previous_country and outcome."""
    latest = (
        batch.filter(is_country_update())
        .groupBy("user_id")
        .agg(F.max(country_candidate())["country"].alias("new"))
    )
    old, new = F.col("previous_country"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "confirmed")
        .otherwise("updated")
    )
    joined = existing.select(
        "user_id", F.col("country").alias("previous_country")
    ).join(latest, "user_id", "full")
    return joined.select(
        "user_id", F.coalesce(new, old).alias("country"), old, outcome.alias("outcome")
    )


class CountryLookupTable(ParquetTable):
    """Persisted lookup with one row per user and its last upsert outcome. A failed upsert leaves it unchanged."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        schema = (
            "user_id string, country string, previous_country string, outcome string"
        )
        super().__init__(spark, name, schema, (), location)

    def restore(self, known_users: DataFrame) -> None:
        """Overwrite the table with the given users and countries, deduplicated by user."""
        self.replace(saved_countries(known_users).to(self.read().schema))

    def upsert(self, batch: DataFrame) -> None:
        self.replace(upsert_countries(self.read(), batch))


def country_history(events: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 country history as numbered versions. The current one has a null valid_to."""
    observations = (
        events.filter(is_country_update() & F.col("event_time").isNotNull())
        .groupBy("user_id", F.col("event_time").alias("valid_from"))
        .agg(F.max("country").alias("country"))
    )
    with_previous = scan_by_time(
        observations, ["user_id"], "valid_from", came_from=previous("country")
    )
    changes = materialize(
        with_previous.filter("country IS DISTINCT FROM came_from").drop("came_from")
    )
    versions = scan_by_time(
        changes,
        ["user_id"],
        "valid_from",
        version_no=running_total(F.lit(1)),
        valid_to=following("valid_from"),
    )
    return versions.select("user_id", "version_no", "country", "valid_from", "valid_to")


def activity_aggs() -> list[Column]:
    """Return aggregate expressions for purchase_count, revenue and match_count over events."""
    return [
        F.count_if(is_event_type(PURCHASE)).alias("purchase_count"),
        money.total(amount_paid()).alias("revenue"),
        F.count_if(is_event_type(MATCH)).alias("match_count"),
    ]


def activity_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the output of `activity_aggs`."""
    return [
        F.sum("purchase_count").alias("purchase_count"),
        money.total("revenue").alias("revenue"),
        F.sum("match_count").alias("match_count"),
    ]


def activity_by_country(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute `activity_aggs` by the actor's country, using a lookup with one row per user.

    Events are pre-aggregated per actor, so a high-volume account can't skew the join.
    """
    per_user = events.groupBy(actor_id().alias("user_id")).agg(*activity_aggs())
    with_country = per_user.join(
        countries.select("user_id", "country"), "user_id", "left"
    )
    return with_country.groupBy(country_or_unknown()).agg(*activity_rollup_aggs())


def activity_by_country_asof(
    events: DataFrame, event_types: Sequence[str] = (MATCH, PURCHASE)
) -> DataFrame:
    """Compute `activity_aggs` for the given event types by the actor's country as of each event.

    To limit skew, no step processes all of a user's events together. Events are pre-aggregated per second and
    the country is forward-filled within each week. That leaves a few intervals per user and week; the one
    before a week's first init inherits the country of the interval that ended most recently before it.
    """
    # If either the user or the time is missing, null out both so that no init can precede the event.
    is_attributable = actor_id().isNotNull() & F.col("event_time").isNotNull()
    per_second = (
        events.filter(
            is_event_type(*event_types) | (is_country_update() & is_attributable)
        )
        .groupBy(
            F.when(is_attributable, actor_id()).alias("user_id"),
            F.when(is_attributable, F.col("event_time")).alias("time"),
            F.when(is_event_type(INIT), F.col("country")).alias("country"),
        )
        .agg(*activity_aggs())
        .withColumn("week", utc.period_number("time", utc.WEEK))
    )
    last_known_country = F.last("country", ignorenulls=True)
    # Within a second, inits sort first, in ascending country order, so the greatest country is carried forward.
    week_window = Window.partitionBy("user_id", "week").orderBy(
        "time", F.asc_nulls_last("country")
    )
    running_week_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    user_window = Window.partitionBy("user_id").orderBy("until", "country")
    weekly = (
        per_second.withColumn("country", last_known_country.over(running_week_window))
        .groupBy("user_id", "week", "country")
        .agg(F.max("time").alias("until"), *activity_rollup_aggs())
        .withColumn("country", last_known_country.over(user_window))
    )
    return (
        weekly.filter("purchase_count + match_count > 0")
        .groupBy(country_or_unknown())
        .agg(*activity_rollup_aggs())
    )
