"""Plans for the core batch reports and the user-to-country lookups they depend on."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import metrics
from playtally.analytics.daily_users import DailyUsersBatchStore, report_daily_users
from playtally.functions.events import INIT
from playtally.operators import attribution
from playtally.operators.cleaning import clean_and_decode
from playtally.operators.decoding import decode_by_type, may_be_type
from playtally.operators.rules import standard_rules
from playtally.plans.workspace import Workspace
from playtally.sources.dataset import Dataset
from playtally.sources.folders import materialize
from playtally.streaming.live_metrics import restate_unknown


def daily_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show, export to CSV and return daily distinct users by country and platform from the raw topic."""
    return report_daily_users(
        Dataset(spark, data_dir).topic("raw_messages"), Workspace(spark).path("export")
    )


def daily_users_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw topic and count daily distinct users by country name and uppercase platform."""
    # The standard rules never change the event type, so non-init events can be filtered out before cleaning.
    candidates_df = Dataset(spark, data_dir)["raw_messages"].filter(may_be_type(INIT))
    return metrics.daily_users(
        clean_and_decode(
            candidates_df, standard_rules(), ["event_type", *metrics.INIT_COLUMNS]
        )
    )


def daily_users_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user counts over a cube of day, country and platform."""
    return metrics.daily_users_cube(Dataset(spark, data_dir)["stored_events"])


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, revenue and active users over all stored events."""
    return metrics.totals(Dataset(spark, data_dir)["stored_events"])


def minute_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals by event-time minute over the full history."""
    return metrics.minute_totals(Dataset(spark, data_dir)["stored_events"])


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the buyer's country from the saved lookup table."""
    data = Dataset(spark, data_dir)
    return metrics.revenue_by_country(
        data["stored_events"], attribution.saved_countries(data["known_users"])
    )


def matches_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by the first player's country from the saved lookup table."""
    data = Dataset(spark, data_dir)
    return metrics.matches_by_country(
        data["stored_events"], attribution.saved_countries(data["known_users"])
    )


def revenue_by_country_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the buyer's country as of the purchase time."""
    return metrics.revenue_by_country_asof(Dataset(spark, data_dir)["stored_events"])


def matches_by_country_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by the first player's country as of the match time."""
    return metrics.matches_by_country_asof(Dataset(spark, data_dir)["stored_events"])


def user_country_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest country, rebuilt from the stored init events."""
    return attribution.latest_countries(Dataset(spark, data_dir)["stored_events"])


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's country history with validity intervals (SCD Type 2)."""
    return attribution.country_history(Dataset(spark, data_dir)["stored_events"])


def user_country_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean topic's init events into a persisted copy of the saved lookup table."""
    data = Dataset(spark, data_dir)
    table = attribution.CountryLookupTable(
        spark, Workspace(spark).table_name("user_countries")
    )
    table.create()
    table.restore(data["known_users"])
    table.upsert(
        decode_by_type(
            data["clean_messages"], [INIT], ["user_id", "country", "event_time"]
        )
    )
    return table.read()


def unknown_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate purchases and matches reported live as Unknown, using their users' late-arriving country data."""
    return restate_unknown(Dataset(spark, data_dir).messages("clean_messages"))
