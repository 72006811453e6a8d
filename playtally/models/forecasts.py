"""Churn and spend forecasts for recently active players.

Both models train on a snapshot taken one horizon before the cutoff, so all labels are known by the cutoff.
To prevent leakage, data on or after the cutoff is excluded from training and features; it is only used for the
actual outcome columns.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.analytics.engagement import aggregate_user_days
from playtally.functions import money, utc
from playtally.models.training import fit_regressor, fit_classifier
from playtally.sources.folders import materialize

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14
_TYPICAL_PRICE = (
    5.0  # added to every player's spend, so that first purchases can be predicted too
)
_MAX_AMOUNT = 1e12  # caps extreme purchase values to keep features finite


def _clamp_amount(amount: Column) -> Column:
    return F.least(
        F.greatest(F.nanvl(amount, F.lit(0.0)), F.lit(0.0)), F.lit(_MAX_AMOUNT)
    )


def _build_feature_aggs() -> dict[str, Column]:
    """Build feature aggregations over a player's daily activity before `cutoff`. Counts and amounts use log1p."""
    age = F.col("age")

    def log_trailing_sum(days: int, measure: Column) -> Column:
        return F.log1p(
            _clamp_amount(
                F.sum(F.when(age.between(1, days), measure).otherwise(0)).cast("double")
            )
        )

    last_action = F.max(F.when(age > 0, F.unix_seconds("last_action")))
    idle_days = F.unix_date("cutoff") - last_action / utc.DAY
    actions = F.col("init_count") + F.col("match_count") + F.col("purchase_count")
    return {
        "idle_days": idle_days,
        "log_idle_days": F.log1p(idle_days),
        "days_known": F.log1p(F.max(age)),
        "days_last_week": log_trailing_sum(7, F.lit(1)),
        "days": log_trailing_sum(LOOKBACK_DAYS, F.lit(1)),
        "actions": log_trailing_sum(LOOKBACK_DAYS, actions),
        "purchases": log_trailing_sum(LOOKBACK_DAYS, F.col("purchase_count")),
        "spend_last_week": log_trailing_sum(7, F.col("revenue")),
        "spend": log_trailing_sum(LOOKBACK_DAYS, F.col("revenue")),
    }


def _build_snapshots(events: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Build features and outcomes of recently active players, as of one horizon before the cutoff and at the cutoff."""
    train_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    in_horizon = F.col("age") <= 0
    snapshots = materialize(
        aggregate_user_days(events)
        .filter("user_id IS NOT NULL")
        .filter(
            F.col("event_date").between(
                train_cutoff - timedelta(LOOKBACK_DAYS),
                cutoff + timedelta(HORIZON_DAYS),
            )
        )
        .withColumn("cutoff", F.explode(F.lit([train_cutoff, cutoff])))
        .withColumn("age", F.datediff("cutoff", "event_date"))
        .filter(F.col("age").between(1 - HORIZON_DAYS, LOOKBACK_DAYS))
        .groupBy("user_id", "cutoff")
        .agg(
            *(feature.alias(name) for name, feature in _build_feature_aggs().items()),
            (F.count_if(in_horizon) == 0).alias("churned"),
            money.total_or_zero(F.when(in_horizon, F.col("revenue"))).alias(
                "actual_spend"
            ),
        )
        .filter("idle_days IS NOT NULL")
    )
    return snapshots.filter(F.col("cutoff") == train_cutoff), snapshots.filter(
        F.col("cutoff") == cutoff
    )


def predict_churn(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each recently active player's churn label (no activity in the horizon) and predicted churn probability."""
    train_df, scoring_df = _build_snapshots(events, cutoff)
    score = fit_classifier(
        train_df.withColumnRenamed("churned", "label"), list(_build_feature_aggs())
    )
    return scoring_df.select("user_id", "churned", score.alias("churn_score"))


def predict_spend(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each recently active player's actual and predicted spend over the horizon.

    The prediction is the product of their purchase probability, their smoothed recent spend and a fitted factor.
    """
    baseline_spend = F.expm1("spend") + _TYPICAL_PRICE
    share_features = {"proven_share": F.expm1("spend") / baseline_spend}
    train_df, scoring_df = (
        snapshot.withColumns(share_features)
        for snapshot in _build_snapshots(events, cutoff)
    )
    actual_spend = _clamp_amount(F.col("actual_spend"))
    purchase_prob = fit_classifier(
        train_df.withColumn("label", actual_spend > 0), list(_build_feature_aggs())
    )
    prediction = fit_regressor(
        train_df.withColumn("label", actual_spend),
        purchase_prob * baseline_spend,
        list(share_features),
    )
    return scoring_df.select(
        "user_id", "actual_spend", prediction.alias("predicted_spend")
    )
