"""Data quality checks for the topics and the event table."""

from pyspark.sql import DataFrame, SparkSession
from playtally.operators.rules import standard_rules
from playtally.sources.dataset import Dataset
