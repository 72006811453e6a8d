"""Multiset difference between two DataFrames, respecting duplicate counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000


def find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, optional_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows to append to `target_df` so that each occurs at least as often as in `source_df`.

    Works like EXCEPT ALL, but spreads the duplicates of a row across multiple tasks to avoid skew.
    A target row with no exact match may still match a source row that differs only in `optional_cols`.
    """
    columns = source_df.columns
    signed_df = source_df.withColumn("_copies", F.lit(1)).unionByName(
        target_df.withColumn("_copies", F.lit(-1))
    )
    diff_df = signed_df.groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    if optional_cols:
        # Surplus target rows (negative counts) sort first, so the running sum offsets the missing rows that follow.
        window = Window.partitionBy(
            *(c for c in columns if c not in optional_cols)
        ).orderBy("_copies", *optional_cols)
        diff_df = diff_df.withColumn(
            "_copies", F.least("_copies", F.sum("_copies").over(window))
        )
    diff_df = diff_df.filter(F.col("_copies") > 0)
    remaining_copies = F.explode(
        F.sequence(F.col("_copies"), F.lit(1), F.lit(-COPIES_PER_CHUNK))
    )
    # An explicit partition count prevents AQE from coalescing the small chunks back together.
    num_partitions = int(
        source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks_df = diff_df.withColumn("_copies", remaining_copies).repartition(
        num_partitions, *columns, "_copies"
    )
    copy_indices = F.sequence(F.lit(1), F.least("_copies", F.lit(COPIES_PER_CHUNK)))
    return chunks_df.withColumn("_copies", F.explode(copy_indices)).select(*columns)
