"""Head-to-head win probability model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.functions.events import is_decided_match
from playtally.models.training import fit_classifier
from playtally.operators.lookup import LookupJoin, stack_columns
from playtally.sources.folders import materialize

_PRIOR_RESULTS = 3.0  # pseudo-count added to wins and losses, to shrink small samples towards even odds


def _win_log_odds(wins: Column, losses: Column) -> Column:
    """Return the smoothed log odds of winning, rounded to 0.01 to limit the number of distinct training examples."""
    return (
        F.rint(100 * F.log((wins + _PRIOR_RESULTS) / (losses + _PRIOR_RESULTS))) / 100
    )


def predict_outcomes(events: DataFrame, cutoff: date) -> DataFrame:
    """Return results and user_a's win probability for each ordered pair with decided matches on or after the cutoff.

    A logistic regression predicts the probability from both players' wins and losses before the cutoff. In training,
    each pair's own results are excluded from those totals to prevent target leakage.
    """
    pairs = materialize(
        events.filter(is_decided_match() & F.col("event_time").isNotNull())
        .groupBy("user_a", "user_b", (utc.day("event_time") < cutoff).alias("is_past"))
        .agg(
            *(
                F.count_if(F.col("winner") == F.col(f"user_{side}")).alias(
                    f"{side}_wins"
                )
                for side in "ab"
            )
        )
    )
    player_totals = materialize(
        pairs.filter("is_past")
        .selectExpr(
            "stack(2, user_a, a_wins, b_wins, user_b, b_wins, a_wins) AS (player, won, lost)"
        )
        .groupBy("player")
        .agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))
    )
    strategy = LookupJoin.choose(
        stack_columns(pairs, ["user_a", "user_b"]), player_totals
    )
    for side in "ab":
        pairs = strategy.join(
            pairs,
            player_totals.toDF(f"user_{side}", f"{side}_won", f"{side}_lost"),
            f"user_{side}",
        )

    a_wins, b_wins = (
        F.when(F.col("is_past"), F.col(name)).otherwise(0)
        for name in ("a_wins", "b_wins")
    )
    strengths = {
        "a_strength": _win_log_odds(F.col("a_won") - a_wins, F.col("a_lost") - b_wins),
        "b_strength": _win_log_odds(F.col("b_won") - b_wins, F.col("b_lost") - a_wins),
    }
    features_df = pairs.fillna(0).withColumns(strengths)
    outcomes = "stack(2, true, a_wins, false, b_wins) AS (label, weight)"
    train_df = (
        features_df.filter("is_past")
        .selectExpr(*strengths, outcomes)
        .filter("weight > 0")
    )
    examples = materialize(
        train_df.groupBy(*strengths, "label").agg(F.sum("weight").alias("weight"))
    )
    return features_df.filter("NOT is_past").select(
        "user_a",
        "user_b",
        (F.col("a_wins") + F.col("b_wins")).alias("match_count"),
        "a_wins",
        fit_classifier(examples, list(strengths)).alias("a_win_probability"),
    )
