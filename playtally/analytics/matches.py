"""Match reports: tiers, streaks, rivalries, countries and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.functions.events import MATCH, is_decided_match, is_event_type, loser
from playtally.operators.attribution import latest_countries, country_or_unknown
from playtally.operators.distributions import exact_percentiles, side_by_side
from playtally.operators.graphs import symmetrize_edges, connected_components
from playtally.operators.lookup import LookupJoin, join_lookup, stack_columns
from playtally.sources.folders import materialize

# Segments of a player's weekly results, in chronological order.
_OPENING, _IN_BETWEEN, _CLOSING = range(3)


def _count_wins(player_col: str) -> Column:
    return F.count_if(is_decided_match() & (F.col("winner") == F.col(player_col)))


def tier_stats(events: DataFrame) -> DataFrame:
    """Compute match and player counts, exact duration statistics and first-player win rate per game tier."""
    matches = events.filter(is_event_type(MATCH))
    duration_counts = materialize(
        matches.groupBy(
            "game_tier",
            F.when(F.col("duration") >= 0, F.col("duration")).alias("duration"),
        ).agg(
            F.count("*").alias("count"),
            _count_wins("user_a").alias("a_wins"),
            _count_wins("user_b").alias("b_wins"),
        )
    )
    valid_count = F.when(F.col("duration").isNotNull(), F.col("count"))
    match_stats = duration_counts.groupBy("game_tier").agg(
        F.sum("count").alias("match_count"),
        (
            F.sum(F.col("duration").cast("double") * valid_count) / F.sum(valid_count)
        ).alias("avg_duration"),
        F.try_divide(F.sum("a_wins"), F.sum("a_wins") + F.sum("b_wins")).alias(
            "a_win_rate"
        ),
    )
    player_counts = (
        matches.select(
            "game_tier", F.explode(F.array("user_a", "user_b")).alias("player")
        )
        .groupBy("game_tier")
        .agg(F.count_distinct("player").alias("players"))
    )
    percentiles = exact_percentiles(
        duration_counts,
        "game_tier",
        "duration",
        {"median_duration": 50, "p95_duration": 95},
    )
    return side_by_side(["game_tier"], match_stats, player_counts, percentiles).select(
        "game_tier",
        "match_count",
        "players",
        "avg_duration",
        "median_duration",
        "p95_duration",
        "a_win_rate",
    )


def results(events: DataFrame) -> DataFrame:
    """Return two rows per decided match, one for each player: user_id, opponent_id, won and event_time."""
    winner = F.col("winner")
    sides = (
        F.struct(
            user.alias("user_id"),
            opponent.alias("opponent_id"),
            F.lit(won).alias("won"),
        )
        for user, opponent, won in ((winner, loser(), True), (loser(), winner, False))
    )
    return events.filter(is_decided_match()).select(
        F.inline(F.array(*sides)), "event_time"
    )


def _measure_for_outcome(won: bool, measure_col: str) -> Column:
    return F.when(F.col("won") == won, F.col(measure_col)).otherwise(0)


def _weekly_streak_segments(events: DataFrame) -> DataFrame:
    """Summarize each player-week as up to four segments, each with a `results` count and its `longest` streak.

    The segments are the week's opening streak, its closing streak, the wins in between and the losses in between.
    """
    outcome_counts = (
        results(events)
        .filter("event_time IS NOT NULL")
        .groupBy("user_id", "event_time", "won")
        .count()
        .withColumn("week", utc.period_number("event_time", utc.WEEK))
    )
    week_window = Window.partitionBy("user_id", "week").orderBy("event_time", "won")

    def count_opposite_outcomes(frame_end: int) -> Column:
        frame = week_window.rowsBetween(Window.unboundedPreceding, frame_end)
        losses, wins = (
            F.sum(_measure_for_outcome(won, "count")).over(frame)
            for won in (False, True)
        )
        return F.when(F.col("won"), losses).otherwise(wins)

    # Gaps and islands: all wins in a streak have the same number of preceding losses, and vice versa.
    streak = F.col("streak")
    segment = (
        F.when(streak == 0, _OPENING)
        .when(streak == F.col("last_streak"), _CLOSING)
        .otherwise(_IN_BETWEEN)
    )
    running_count = count_opposite_outcomes(Window.currentRow)
    total_count = count_opposite_outcomes(Window.unboundedFollowing)
    return (
        outcome_counts.withColumns(
            {"streak": running_count, "last_streak": total_count}
        )
        .groupBy("user_id", "week", segment.alias("part"), "won", "streak")
        .agg(F.sum("count").alias("length"))
        .groupBy("user_id", "week", "part", "won")
        .agg(F.sum("length").alias("results"), F.max("length").alias("longest"))
    )


def win_streaks(events: DataFrame) -> DataFrame:
    """Compute each player's win-loss record, longest streaks and current streak. Losses sort first on timestamp ties.

    Each player-week is processed independently, then streaks that span week boundaries are merged.
    """
    user_window = Window.partitionBy("user_id").orderBy("week", "part", "won")
    continues_streak = (F.col("part") == _OPENING) & F.col("won").eqNullSafe(
        F.lag("won").over(user_window)
    )
    streaks = (
        _weekly_streak_segments(events)
        .withColumn("starts", ~continues_streak)
        .withColumn("streak", F.count_if("starts").over(user_window))
        .groupBy("user_id", "streak", "won")
        .agg(F.sum("results").alias("results"), F.sum("longest").alias("length"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum(_measure_for_outcome(True, "results")).alias("wins"),
        F.sum(_measure_for_outcome(False, "results")).alias("losses"),
        F.max(_measure_for_outcome(True, "length")).alias("longest_win_streak"),
        F.max(_measure_for_outcome(False, "length")).alias("longest_loss_streak"),
        F.max_by(
            _measure_for_outcome(True, "length")
            - _measure_for_outcome(False, "length"),
            "streak",
        ).alias("current_streak"),
    )


def head_to_head(events: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of players with at least one decided match."""
    user_low = F.least("user_a", "user_b")
    user_high = F.greatest("user_a", "user_b")
    low_wins = F.count_if(F.col("winner") == user_low)
    high_wins = F.count_if(F.col("winner") == user_high)
    return (
        events.filter(is_decided_match())
        .groupBy(user_low.alias("user_low"), user_high.alias("user_high"))
        .agg(
            F.count("*").alias("match_count"),
            low_wins.alias("low_wins"),
            high_wins.alias("high_wins"),
            (F.greatest(low_wins, high_wins) / F.count("*")).alias("one_sidedness"),
            F.count_distinct(utc.day("event_time")).alias("days_met"),
            F.max("event_time").alias("last_match"),
        )
    )


def country_matchups(events: DataFrame) -> DataFrame:
    """Count matches and each side's wins per ordered pair of the players' latest countries."""
    matches = events.filter(is_event_type(MATCH))
    countries = materialize(latest_countries(events).select("user_id", "country"))
    strategy = LookupJoin.choose(
        stack_columns(matches, ["user_a", "user_b"]), countries
    )
    for side in "ab":
        matches = strategy.join(
            matches, countries.toDF(f"user_{side}", f"country_{side}"), f"user_{side}"
        )
    return matches.groupBy(
        *(country_or_unknown(name).alias(name) for name in ("country_a", "country_b"))
    ).agg(
        F.count("*").alias("match_count"),
        _count_wins("user_a").alias("a_wins"),
        _count_wins("user_b").alias("b_wins"),
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute match starts and peak concurrency at those start times, for each hour in which a match starts.

    Each match is exploded into every hour it overlaps, so the sweep line runs independently per hour, over at
    most 3,600 seconds.
    """
    end = F.unix_micros("event_time")
    start = end - F.col("duration") * 1_000_000
    hour_micros = utc.HOUR * 1_000_000
    overlapped_hours = F.expr(
        f"sequence(start - pmod(start, {hour_micros}), end - 1, {hour_micros})"
    )
    deltas = (
        events.filter(
            is_event_type(MATCH)
            & F.col("duration").between(1, utc.DAY)
            & end.isNotNull()
        )
        .select(start.alias("start"), end.alias("end"))
        .withColumn("hour", F.explode(overlapped_hours))
        .selectExpr(
            "hour",
            "stack(2, greatest(start, hour), 1, start >= hour, end, -1, false) AS (at, step, starts)",
        )
        .filter(F.col("at") < F.col("hour") + hour_micros)
        .groupBy("hour", "at")
        .agg(F.sum("step").alias("step"), F.count_if("starts").alias("started"))
    )
    peak = F.max(F.struct("in_progress", (-F.col("at")).alias("earliness")))
    return (
        deltas.withColumn(
            "in_progress", F.sum("step").over(Window.partitionBy("hour").orderBy("at"))
        )
        .filter("started > 0")
        .groupBy("hour")
        .agg(F.sum("started").alias("started"), peak.alias("peak"))
        .select(
            F.timestamp_micros("hour").alias("start_hour"),
            "started",
            F.col("peak.in_progress").alias("peak_matches"),
            F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
        )
    )


def rival_groups(
    events: DataFrame, min_days: int = 3, max_links: int = 50
) -> DataFrame:
    """Find connected components of players, with an edge for each pair that played on at least `min_days` days.

    Players with more than `max_links` edges are treated as shared accounts and excluded from all groups.
    """
    edges = materialize(
        events.filter(is_event_type(MATCH))
        .filter("user_a <> user_b AND event_time IS NOT NULL")
        .groupBy(
            F.least("user_a", "user_b").alias("low"),
            F.greatest("user_a", "user_b").alias("high"),
        )
        .agg(F.count_distinct(utc.day("event_time")).alias("days"))
        .filter(F.col("days") >= min_days)
        .drop("days")
    )
    shared_accounts = (
        symmetrize_edges(edges)
        .groupBy("node")
        .count()
        .filter(F.col("count") > max_links)
    )
    strategy = LookupJoin.choose(stack_columns(edges, edges.columns), shared_accounts)
    for endpoint in ("low", "high"):
        edges = (
            strategy.join(edges, shared_accounts.toDF(endpoint, "links"), endpoint)
            .filter("links IS NULL")
            .select("low", "high")
        )
    edges = materialize(edges)

    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("links"))
    enriched_members = join_lookup(members, groups, "component").join(degrees, "node")
    return enriched_members.select(
        F.col("node").alias("user_id"), "group_id", "group_size", "links"
    )
