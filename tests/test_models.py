"""Evaluate models on a two-week holdout period."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.functions.events import PURCHASE, is_event_type
from playtally.models.anomalies import flag_suspicious
from playtally.models.forecasts import predict_churn, predict_spend
from playtally.models.match_outcomes import predict_outcomes
from playtally.models.recommendations import recommend_products
from playtally.models.training import fit_regressor, fit_classifier
from playtally.operators.decoding import decode, match_sides
from playtally.plans import predictions
from playtally.plans.predictions import CUTOFF
from playtally.sources.dataset import Dataset
from tests.helpers import (
    assert_rows,
    at,
    events,
    frame,
    init,
    match,
    messages,
    purchase,
    collect_rows,
    sql_rows,
    serialize_event,
)

OUTCOMES_SQL = f"""
    SELECT actor, count(*) FILTER (event_date >= '{CUTOFF}') = 0 AS churned,
           coalesce(sum(paid) FILTER (event_date >= '{CUTOFF}'), 0) AS spent,
           max(epoch(event_time)) FILTER (event_date < '{CUTOFF}') AS last_action
    FROM actions
    WHERE actor IS NOT NULL AND event_date - DATE '{CUTOFF}' BETWEEN -28 AND 13
    GROUP BY actor HAVING last_action IS NOT NULL ORDER BY actor
"""


@pytest.fixture
def game_dir(data_root):
    return data_root / "sf0.1"


def area_under_curve(labels, scores) -> float:
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[list(labels)].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_scores_match_recency_baseline_auc_and_are_calibrated(
    spark, data_root, scale
):
    users, churned, _, last_action = zip(*sql_rows(data_root / scale, OUTCOMES_SQL))
    result = collect_rows(
        predictions.churn_model(spark, str(data_root / scale)).orderBy("user_id")
    )
    scores = [row[2] for row in result]
    assert [row[:2] for row in result] == list(zip(users, churned))
    assert (
        area_under_curve(churned, scores)
        >= area_under_curve(churned, -np.array(last_action)) - 0.01
    )
    assert abs(np.mean(scores) - np.mean(churned)) < 0.06


def test_spend_model_identifies_top_spenders_and_estimates_total(spark, game_dir):
    result = collect_rows(predictions.spend_model(spark, str(game_dir)))
    assert_rows(
        [row[:2] for row in result],
        [(user, spend) for user, _, spend, _ in sql_rows(game_dir, OUTCOMES_SQL)],
    )
    _, actual, predicted = zip(*sorted(result, key=lambda row: -row[2]))
    assert sum(actual[: len(actual) // 5]) >= 0.65 * sum(actual)
    assert 1 / 1.3 < sum(predicted) / sum(actual) < 1.3


@pytest.mark.parametrize("copies", [10, 300])
def test_spend_forecast_is_robust_to_outlier_account(spark, game_dir, copies):
    history = Dataset(spark, str(game_dir))["stored_events"]
    repeats = F.when(
        (F.col("user_id") == "guest") & is_event_type(PURCHASE), copies
    ).otherwise(1)
    result = collect_rows(
        predict_spend(
            history.withColumn("copy", F.explode(F.sequence(F.lit(1), repeats))), CUTOFF
        )
    )
    for rows in (result, [row for row in result if row[0] != "guest"]):
        _, actual, predicted = zip(*rows)
        assert 1 / 1.3 < sum(predicted) / sum(actual) < 1.3


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_win_probability_log_loss_beats_random_baseline(spark, data_root, scale):
    result = collect_rows(
        predictions.match_outcome_model(spark, str(data_root / scale))
    )
    matchups_sql = f"""
        SELECT user_a, user_b, count(*), count(*) FILTER (winner = user_a)
        FROM decided_matches WHERE event_date >= '{CUTOFF}' GROUP BY ALL
    """
    assert_rows([row[:4] for row in result], sql_rows(data_root / scale, matchups_sql))
    total_log_loss = -sum(
        wins * math.log(p) + (count - wins) * math.log(1 - p)
        for *_, count, wins, p in result
    )
    assert total_log_loss / sum(row[2] for row in result) <= 0.65


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, data_root, scale):
    result = collect_rows(predictions.player_segments(spark, str(data_root / scale)))
    agg_sql = ", ".join(
        f"count(*) FILTER (event_type = '{name}')"
        for name in ("init", "match", "in-app-purchase")
    )
    expected = sql_rows(
        data_root / scale,
        f"SELECT actor, {agg_sql} FROM actions WHERE actor IS NOT NULL GROUP BY 1",
    )
    assert_rows([row[:4] for row in result], expected)

    features = np.log1p([row[1:4] for row in result])
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
            == segments
        )
        >= 0.95
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.33 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def purchases_by_user(data_dir, comparison: str) -> dict[str, set]:
    purchases_sql = f"""
        SELECT user_id, list(DISTINCT product_id) FROM actions
        WHERE event_type = 'in-app-purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
          AND event_date {comparison} '{CUTOFF}' GROUP BY 1
    """
    return {user: set(products) for user, products in sql_rows(data_dir, purchases_sql)}


def get_validated_recommendations(spark, data_dir) -> dict[str, set]:
    purchased = purchases_by_user(data_dir, "<")
    recs = defaultdict(list)
    for user, *rec in collect_rows(
        predictions.product_recommendations(spark, str(data_dir)).orderBy("place")
    ):
        recs[user].append(rec)
    assert set(recs) <= set(purchased)
    all_products = set().union(*purchased.values())
    for user in purchased:
        ranks, products, scores = zip(*recs[user]) if recs[user] else ((), (), ())
        assert ranks == (1, 2, 3)[: len(all_products - purchased[user])]
        assert (
            len(set(products)) == len(ranks)
            and set(products) <= all_products - purchased[user]
        )
        assert list(scores) == sorted(scores, reverse=True) and all(
            0 < score <= 1 for score in scores
        )
    return {user: {product for _, product, _ in recs[user]} for user in purchased}


def test_recommends_up_to_three_unpurchased_products_per_buyer(
    spark, awkward_dir, no_broadcast
):
    assert get_validated_recommendations(spark, awkward_dir)


def test_recommendations_beat_popularity_baseline(spark, game_dir):
    recs = get_validated_recommendations(spark, game_dir)
    purchased = purchases_by_user(game_dir, "<")
    holdout = purchases_by_user(game_dir, ">=")
    bestsellers = (
        pd.Series([product for products in purchased.values() for product in products])
        .value_counts()
        .index
    )
    baseline_recs = {
        user: set([p for p in bestsellers if p not in purchased[user]][:3])
        for user in purchased
    }

    def count_hits(recs_by_user):
        return sum(
            bool(recs_by_user[user] & holdout.get(user, set())) for user in purchased
        )

    assert count_hits(recs) >= 1.1 * count_hits(baseline_recs)


@pytest.mark.parametrize(
    "model, columns",
    [
        (predict_churn, ["user_id", "churn_score"]),
        (predict_spend, ["user_id", "predicted_spend"]),
        (predict_outcomes, ["user_a", "user_b", "a_win_probability"]),
        (recommend_products, ["user_id", "place", "product_id", "score"]),
    ],
)
def test_holdout_events_do_not_leak_into_predictions(spark, data_root, model, columns):
    history = Dataset(spark, str(data_root / "sf0.01"))["stored_events"]
    is_before_cutoff = utc.day("event_time") < CUTOFF
    # Build an alternative holdout set containing only the decided matches, with their winners flipped.
    flipped_df = history.where(~is_before_cutoff).where(
        "event_type = 'match' AND winner IN (user_a, user_b)"
    )
    flipped_df = flipped_df.selectExpr(
        "* EXCEPT (winner)", "if(winner = user_a, user_b, user_a) AS winner"
    )
    original_predictions, flipped_predictions = (
        model(events_df, CUTOFF).select(*columns).orderBy(*columns[:-1]).toPandas()
        for events_df in (
            history,
            history.where(is_before_cutoff).unionByName(flipped_df),
        )
    )
    pd.testing.assert_frame_equal(original_predictions, flipped_predictions, rtol=1e-6)


def test_flags_injected_anomalies_without_false_positives(spark):
    rng = random.Random(5)
    normal_players = [f"p{n}" for n in range(200)]

    def make_match_payload(
        user, opponent, seconds=None, win_rate=0.5, coins=None
    ) -> str:
        seconds = rng.randrange(20 * utc.DAY) if seconds is None else seconds
        event = json.loads(
            serialize_event(
                match(
                    user,
                    opponent,
                    seconds,
                    winner=user if rng.random() < win_rate else opponent,
                )
            )
        )
        return json.dumps(
            event
            | {
                "user-a-postmatch-info": {
                    "coin-balance-after-match": coins or rng.randrange(500)
                }
            }
        )

    payloads = [make_match_payload(*rng.sample(normal_players, 2)) for _ in range(4000)]
    payloads += [
        make_match_payload("bot", rng.choice(normal_players), seconds=40 * n)
        for n in range(80)
    ]
    payloads += [make_match_payload("trader", "partner") for _ in range(60)]
    payloads += [
        make_match_payload("cheat", rng.choice(normal_players), win_rate=1)
        for _ in range(60)
    ]
    payloads += [
        make_match_payload(
            "forger", rng.choice(normal_players), utc.DAY * n, coins=10**n
        )
        for n in range(8)
    ]
    batch = messages(spark, *payloads)
    flagged_df = (
        flag_suspicious(decode(batch), match_sides(batch))
        .where("flagged")
        .select("user_id", "reason")
    )
    collusion_rows = [("trader", "same_opponent"), ("partner", "same_opponent")]
    assert_rows(
        flagged_df,
        [
            ("bot", "pace"),
            *collusion_rows,
            ("cheat", "win_rate"),
            ("forger", "coin_gain"),
        ],
    )


def test_flags_shared_account_with_low_overall_flag_rate(spark, game_dir):
    flags = dict(
        collect_rows(
            predictions.suspicious_players(spark, str(game_dir)), "user_id", "flagged"
        )
    )
    assert flags["guest"] and sum(flags.values()) < 0.03 * len(flags)


def test_models_fit_small_training_sets(spark):
    train_df = frame(
        spark,
        [(0.0, 0.0), (1.0, 0.0), (2.0, 1.0), (3.0, 1.0)],
        "x double, label double",
    )
    for prediction_col in (
        fit_classifier(train_df, ["x"]),
        fit_regressor(train_df, F.lit(0.01), ["x"]),
    ):
        estimates = collect_rows(train_df.select(prediction_col.alias("estimate")))
        assert estimates == sorted(estimates) and estimates[0] < estimates[-1]
    assert_rows(
        train_df.select(
            fit_regressor(train_df.where("x = 3"), F.lit(2.0), ["x"]).alias("y")
        ),
        [(1.0,)] * 4,
    )


def test_extreme_purchase_is_capped_for_training_but_reported_uncapped(spark):
    def forecast(amount):
        purchases = [purchase("u", amount, day * utc.DAY) for day in (0, 15, 30)]
        events_df = events(
            spark, *purchases, purchase("v", 1.0), init("v", "PT", 15 * utc.DAY)
        )
        return sorted(collect_rows(predict_spend(events_df, at(28 * utc.DAY).date())))[
            0
        ]

    assert forecast(1e300)[1:] == (1e300, pytest.approx(forecast(1e12)[2]))
