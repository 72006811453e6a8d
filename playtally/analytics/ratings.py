"""PageRank and Elo player ratings computed from match results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.functions.events import is_decided_match, loser
from playtally.operators.graphs import pagerank
from playtally.operators.lookup import LookupJoin, stack_columns
from playtally.sources.folders import Folder, materialize, create_scratch_folder

# Elo constants: the initial rating, the rating difference that gives 10:1 odds, and the maximum rating change
# per match and per week.
INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
MATCH_K_FACTOR = 32.0
WEEKLY_K_FACTOR = 700.0

_CHANGES_SCHEMA = "user_id string, gained double, match_count bigint, weeks bigint"


def player_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, so that wins against strong players carry more weight."""
    edges = materialize(
        events.filter(is_decided_match())
        .groupBy(loser().alias("source"), F.col("winner").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    players = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, wins, losses)"
        )
        .groupBy("node")
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    )
    ranked = pagerank(
        players.withColumn("out_weight", F.col("losses")), edges, iterations, damping
    )
    return ranked.select(F.col("node").alias("user_id"), "wins", "losses", "score")


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    return 1 / (1 + F.pow(10.0, (opponent_rating - rating) / RATING_SCALE))


def _read_standings(changes_dir: Folder, only: DataFrame | None = None) -> DataFrame:
    """Sum stored rating changes (`gained`), matches and weeks per player, limited to the players in `only` if given."""
    changes = changes_dir.read(_CHANGES_SCHEMA)
    if only is not None:
        changes = changes.join(only, "user_id", "left_semi")
    return changes.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("gained", "match_count", "weeks"))
    )


def _compute_weekly_changes(
    ratings: DataFrame, matches: DataFrame, strategy: LookupJoin
) -> DataFrame:
    """Compute each participant's rating change and match count for one week of matches."""
    for role in ("winner", "loser"):
        matches = strategy.join(
            matches,
            ratings.select("user_id", "gained").toDF(role, f"{role}_gained"),
            role,
        )
    winner_gain, loser_gain = (
        F.coalesce(f"{role}_gained", F.lit(0.0)) for role in ("winner", "loser")
    )
    k_factor = F.least(F.lit(MATCH_K_FACTOR), WEEKLY_K_FACTOR / F.count("*"))
    return (
        matches.withColumn("surprise", 1 - expected_score(winner_gain, loser_gain))
        .selectExpr(
            "stack(2, winner, surprise, loser, -surprise) AS (user_id, surprise)"
        )
        .groupBy("user_id")
        .agg(
            (k_factor * F.sum("surprise")).alias("gained"),
            F.count("*").alias("match_count"),
            F.lit(1).alias("weeks"),
        )
    )


def weekly_elo(events: DataFrame) -> DataFrame:
    """Compute Elo ratings, updated once per week from all of that week's matches.

    Weeks must be processed sequentially, but matches within a week are independent. Matches are partitioned by
    week, so the loop reads each match once. Each iteration writes rows only for that week's players, so outlier
    weeks caused by incorrect clocks add little cost.
    """
    valid_matches = events.filter(is_decided_match() & F.col("event_time").isNotNull())
    matches = materialize(
        valid_matches.select(
            "winner", loser().alias("loser"), utc.week("event_time").alias("week")
        ),
        "week",
    )
    players = stack_columns(matches, ["winner", "loser"])
    strategy = LookupJoin.choose(
        players, players.distinct().withColumn("gained", F.lit(0.0))
    )

    changes_dir = create_scratch_folder(events.sparkSession, "ratings")
    for (week,) in sorted(matches.select("week").distinct().collect()):
        week_matches = matches.filter(F.col("week") == week)
        week_players = (
            None
            if strategy.broadcast
            else stack_columns(week_matches, ["winner", "loser"])
            .distinct()
            .toDF("user_id")
        )
        (changes_dir / f"week-{week}").publish(
            _compute_weekly_changes(
                _read_standings(changes_dir, week_players), week_matches, strategy
            )
        )
    rating = INITIAL_RATING + F.col("gained")
    return _read_standings(changes_dir).select(
        "user_id", rating.alias("rating"), "match_count", "weeks"
    )
