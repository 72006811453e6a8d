"""Unsupervised anomaly detection for bots and cheaters. With no labels available, outliers are flagged instead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.analytics.matches import results
from playtally.analytics.postmatch import coin_changes
from playtally.functions import utc
from playtally.sources.folders import materialize

# Each signal is on a logarithmic scale, and higher is more suspicious.
SIGNALS = ("pace", "same_opponent", "win_rate", "coin_gain")
_PRIOR_MATCHES = (
    10.0  # smoothing pseudo-count, so that players with few matches don't look extreme
)
_MIN_SPREAD = 0.25  # floor on the standard deviation, so that low-variance signals don't flag tiny differences
_P95_Z_SCORE = 1.645


def _compute_signals(events: DataFrame, postmatch_reports: DataFrame) -> DataFrame:
    match_results = results(events)
    matches, wins = F.sum("count"), F.sum("wins")
    match_stats = (
        match_results.groupBy("user_id", utc.hour("event_time").alias("hour"))
        .agg(F.count("*").alias("count"), F.count_if("won").alias("wins"))
        .groupBy("user_id")
        .agg(
            matches.alias("match_count"),
            F.log1p(F.max(F.when(F.col("hour").isNotNull(), F.col("count")))).alias(
                "pace"
            ),
            F.log(
                (wins + _PRIOR_MATCHES / 2) / (matches - wins + _PRIOR_MATCHES / 2)
            ).alias("win_rate"),
        )
    )
    opponent_stats = (
        match_results.groupBy("user_id", "opponent_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.log1p(F.max("count") / (matches - F.max("count") + _PRIOR_MATCHES)).alias(
                "same_opponent"
            )
        )
    )
    coin_gains = (
        coin_changes(postmatch_reports)
        .filter("change > 0")
        .groupBy("user_id")
        .agg(F.log1p(F.max("change")).alias("coin_gain"))
    )
    return match_stats.join(opponent_stats, "user_id").join(
        coin_gains, "user_id", "left"
    )


def flag_suspicious(
    events: DataFrame, postmatch_reports: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute an anomaly score for every player with a decided match, from `events` and `postmatch_reports`.

    The signals are peak matches per hour, the share of matches against one opponent, win rate and largest coin
    gain. Each is reported as a z-score, with centre and scale estimated from percentiles for robustness to
    outliers. `suspicion` is the highest of the four z-scores. At or above `threshold`, the player is `flagged`,
    with that signal as the `reason`.
    """
    players = materialize(_compute_signals(events, postmatch_reports))
    percentiles = players.agg(
        *(F.percentile_approx(signal, [0.5, 0.95]) for signal in SIGNALS)
    ).first()
    z_scores = {}
    for signal, signal_percentiles in zip(SIGNALS, percentiles):
        median, p95 = signal_percentiles or (0.0, 0.0)
        z_scores[signal] = (F.col(signal) - median) / max(
            (p95 - median) / _P95_Z_SCORE, _MIN_SPREAD
        )

    top_signal = F.greatest(
        *(
            F.struct(F.col(signal).alias("score"), F.lit(signal).alias("signal"))
            for signal in SIGNALS
        )
    )
    is_flagged = top_signal["score"] >= threshold
    return players.withColumns(z_scores).select(
        "user_id",
        "match_count",
        *SIGNALS,
        top_signal["score"].alias("suspicion"),
        is_flagged.alias("flagged"),
        F.when(is_flagged, top_signal["signal"]).alias("reason"),
    )
