"""Plans for match statistics, player ratings and the in-game economy."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import matches, postmatch, ratings
from playtally.operators.decoding import match_sides
from playtally.sources.dataset import Dataset


def tier_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match volume, duration and first-player advantage by tier."""
    return matches.tier_stats(Dataset(spark, data_dir)["stored_events"])


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's win-loss record and their longest and current streaks."""
    return matches.win_streaks(Dataset(spark, data_dir)["stored_events"])


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of opponents."""
    return matches.head_to_head(Dataset(spark, data_dir)["stored_events"])


def country_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches and wins by country pair."""
    return matches.country_matchups(Dataset(spark, data_dir)["stored_events"])


def peak_concurrent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent matches per hour."""
    return matches.peak_concurrency(Dataset(spark, data_dir)["stored_events"])


def rival_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of players who regularly play each other."""
    return matches.rival_groups(Dataset(spark, data_dir)["stored_events"])


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the graph of match wins."""
    return ratings.player_pagerank(Dataset(spark, data_dir)["stored_events"])


def player_elo_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings with weekly updates."""
    return ratings.weekly_elo(Dataset(spark, data_dir)["stored_events"])


def coin_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coins gained and lost between matches by day and tier."""
    return postmatch.coin_flow(
        match_sides(
            Dataset(spark, data_dir).messages("clean_messages"), ["coin_balance"]
        )
    )


def level_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many players reach each level and how long they take to complete it."""
    return postmatch.level_progression(
        match_sides(Dataset(spark, data_dir).messages("clean_messages"), ["level"])
    )


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize device usage in matches by platform."""
    sides_df = match_sides(
        Dataset(spark, data_dir).messages("clean_messages"), ["device", "platform"]
    )
    return postmatch.device_usage(sides_df)
