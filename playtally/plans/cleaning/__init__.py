"""Plans for decoding and cleaning the raw topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.json_values import JsonValue
from playtally.operators.cleaning import clean, clean_and_decode, measure_rule_impact
from playtally.operators.decoding import decode
from playtally.operators.lookup import translate_ids
from playtally.operators.rules import Rule, parse_rules, rule_type, rules_from_tables
from playtally.plans.workspace import Workspace
from playtally.schemas import WIRE_FIELDS
from playtally.sources.dataset import Dataset
from playtally.sources.topics import FolderTopic
from playtally.streaming.cleaner import Cleaner, QuarantineRepairer

_SUMMARY_COLUMNS = ("event_type", "user_id", "country", "platform")

MATCH_LIMIT_RULES = """
rules:
  - {type: clamp, field: duration, event_types: [match], low: 30, high: 300}
  - {type: clamp, field: game-tier, event_types: [match], low: 5, high: 10}
  - {type: uppercase, field: platform}
"""


def _load_configured_rules(data: Dataset) -> list[Rule]:
    return rules_from_tables(data["cleaning_rules"], data["rule_mappings"])


def _union_cleaner_outputs(cleaner: Cleaner, reject_outcome: Column) -> DataFrame:
    """Union clean and quarantined messages, with their outcome, written `text` and, if clean, summary columns."""
    published_df = decode(
        cleaner.sink.read().withColumn("text", F.col("payload")), _SUMMARY_COLUMNS
    )
    rejected_df = cleaner.quarantined().select(
        "seq", reject_outcome.alias("outcome"), F.col("payload").alias("text")
    )
    accepted_df = published_df.select(
        "seq", F.lit("clean").alias("outcome"), *_SUMMARY_COLUMNS, "text"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw message into typed columns, including both players' post-match fields."""
    return decode(
        Dataset(spark, data_dir).messages("raw_messages").drop("arrived_at"),
        ["readable", *WIRE_FIELDS],
    )


def rule_chain_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the table-configured rules to parseable raw messages, returning the payload and affected fields."""
    data = Dataset(spark, data_dir)
    json_keys = (
        "event-type",
        "user-id",
        "country",
        "platform",
        "product-id",
        "campaign",
    )
    fields = {key.replace("-", "_"): key for key in json_keys}
    return clean(
        data.messages("raw_messages"), _load_configured_rules(data), fields
    ).select("seq", *fields, "payload")


def rule_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the table-configured rules and report what each would match and change."""
    data = Dataset(spark, data_dir)
    return measure_rule_impact(
        data.messages("raw_messages"), _load_configured_rules(data)
    )


def rule_large_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the IDs in all four user columns to account names, using a lookup table as large as the player base."""
    data = Dataset(spark, data_dir)
    user_cols = ("user_id", "user_a", "user_b", "winner")
    parsed_df = decode(data.messages("raw_messages"), ["readable", *user_cols]).filter(
        "readable"
    )
    return translate_ids(
        parsed_df.select("seq", *user_cols), user_cols, data["account_names"]
    )


def clamp(value: JsonValue, low: int, high: int) -> JsonValue:
    """Clamp integers to [low, high], leaving other values unchanged. An example of a custom rule type."""
    clamped = F.least(F.greatest(value.integer, F.lit(low)), F.lit(high))
    return value.replace_where(value.integer.isNotNull(), JsonValue.of_number(clamped))


def rule_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `clamp` and apply it to the raw topic, chained with a built-in rule."""
    rule_type("clamp")(clamp)
    messages_df = Dataset(spark, data_dir).messages("raw_messages").drop("arrived_at")
    columns = ["event_type", "duration", "game_tier", "platform"]
    return clean_and_decode(messages_df, parse_rules(MATCH_LIMIT_RULES), columns)
