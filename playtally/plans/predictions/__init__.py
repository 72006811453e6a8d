"""Plans that train models on the stored events. By default, the last two weeks are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.events import MATCH
from playtally.models.anomalies import flag_suspicious
from playtally.models.forecasts import predict_churn, predict_spend
from playtally.models.match_outcomes import predict_outcomes
from playtally.models.recommendations import recommend_products
from playtally.models.segments import segment_players
from playtally.operators.decoding import decode_by_type, match_sides
from playtally.sources.dataset import Dataset
from playtally.sources.folders import materialize

CUTOFF = date(2025, 3, 17)


def churn_model(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Predict each recently active player's probability of not playing in the next two weeks."""
    return predict_churn(Dataset(spark, data_dir)["stored_events"], cutoff)


def spend_model(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Predict each recently active player's spend over the next two weeks."""
    return predict_spend(Dataset(spark, data_dir)["stored_events"], cutoff)


def match_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the first player's win probability for each pair that plays on or after the cutoff."""
    return predict_outcomes(Dataset(spark, data_dir)["stored_events"], cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend up to three products per buyer, excluding those already purchased."""
    return recommend_products(Dataset(spark, data_dir)["stored_events"], cutoff)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into five segments by launch, match and purchase activity."""
    return segment_players(Dataset(spark, data_dir)["stored_events"])


def suspicious_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute botting and cheating indicators for each player from both the stored events and the clean topic."""
    data = Dataset(spark, data_dir)
    columns = ["user_a", "user_b", "winner", "event_time"]
    recent_df = materialize(
        decode_by_type(
            data.messages("clean_messages").select("payload"), [MATCH], columns
        )
    )
    events_df = data["stored_events"].select(*recent_df.columns).union(recent_df)
    return flag_suspicious(
        events_df, match_sides(data.messages("clean_messages"), ["coin_balance"])
    )
