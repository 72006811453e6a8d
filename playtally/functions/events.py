"""Constants and column expressions for decoded events: event types, acting users and match outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions import utc

INIT = "init"
MATCH = "match"
PURCHASE = "in-app-purchase"
EVENT_TYPES = (INIT, MATCH, PURCHASE)


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def event_date() -> Column:
    return utc.day("event_time").alias("event_date")


def actor_id() -> Column:
    """Return the user an event is attributed to: `user_id` for inits and purchases, `user_a` for matches."""
    return F.when(is_event_type(INIT, PURCHASE), F.col("user_id")).when(
        is_event_type(MATCH), F.col("user_a")
    )


def amount_paid() -> Column:
    """Return `purchase_value` for purchases and null for other events, even if the column is populated."""
    return F.when(is_event_type(PURCHASE), F.col("purchase_value"))


def is_decided_match() -> Column:
    """Check whether the event is a match between two distinct players, one of whom is the winner."""
    user_a, user_b = F.col("user_a"), F.col("user_b")
    return (
        is_event_type(MATCH) & (user_a != user_b) & F.col("winner").isin(user_a, user_b)
    )


def loser() -> Column:
    """Return the losing player of a decided match."""
    return F.when(F.col("winner") == F.col("user_a"), F.col("user_b")).otherwise(
        F.col("user_a")
    )


def type_counts() -> list[Column]:
    """Return aggregate expressions for `init_count`, `match_count` and `purchase_count`."""
    return [
        F.count_if(is_event_type(INIT)).alias("init_count"),
        F.count_if(is_event_type(MATCH)).alias("match_count"),
        F.count_if(is_event_type(PURCHASE)).alias("purchase_count"),
    ]
