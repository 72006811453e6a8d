"""Plans for exact and approximate engagement and revenue metrics over the stored events."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import engagement, sessions, sketches
from playtally.plans.workspace import Workspace
from playtally.sources.dataset import Dataset
from playtally.sources.tables import save_table


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily dashboard KPIs: active, new and paying users, activity and revenue."""
    return engagement.daily_kpis(Dataset(spark, data_dir)["stored_events"])


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, along with stickiness."""
    return engagement.rolling_active_users(Dataset(spark, data_dir)["stored_events"])


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first-launch date."""
    return engagement.retention_cohorts(Dataset(spark, data_dir)["stored_events"])


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from first launch to match to purchase, by each user's first platform."""
    return engagement.conversion_funnel(Dataset(spark, data_dir)["stored_events"])


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary row per player to a table and read it back."""
    profiles_df = engagement.player_profiles(Dataset(spark, data_dir)["stored_events"])
    return save_table(
        profiles_df, Workspace(spark).table_name("player_profiles")
    ).read()


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's full event history, with the same output schema as the streaming job."""
    return sessions.play_sessions(Dataset(spark, data_dir)["stored_events"])


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users by country and platform."""
    return sketches.approx_daily_users(Dataset(spark, data_dir)["stored_events"])


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's users, and estimate weekly and monthly users from the sketches."""
    table = sketches.ActiveUserSketches(
        spark, Workspace(spark).table_name("active_users")
    )
    table.create()
    table.add(Dataset(spark, data_dir)["stored_events"])
    return table.rolling_users()


def approx_event_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of match duration and purchase amount."""
    return sketches.daily_quantiles(Dataset(spark, data_dir)["stored_events"])


def heavy_hitter_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that generate roughly 1% or more of each day's traffic."""
    return sketches.heavy_hitters(Dataset(spark, data_dir)["stored_events"])
