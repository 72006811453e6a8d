"""Many-to-one left joins that handle large lookup tables and skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playtally.session import get_size_bytes
from playtally.sources.folders import materialize

HOT_KEY_LIMIT = 1000  # a key is hot if it has at least 1/N of the rows, so at most N keys can be hot
_BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table of flat columns against `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = get_size_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    if threshold <= 0:
        return False
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    row_bytes = sum(
        (F.coalesce(F.octet_length(column), F.lit(0)) for column in string_columns),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def find_hot_key_hashes(
    keys: DataFrame, tasks_per_sketch: int = 500
) -> tuple[int, ...]:
    """Return the hashes of the hot keys, most frequent first, found in one pass with frequent-items sketches.

    Each sketch covers a limited number of tasks, so that no single task has to merge every partial sketch.
    A key that is hot overall is hot in at least one sketch.
    """
    sketch_id = F.floor(F.spark_partition_id() / tasks_per_sketch)
    hot_keys = (
        keys.select(
            sketch_id.alias("sketch"), F.xxhash64(*keys.columns).alias("key_hash")
        )
        .groupBy("sketch")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k(key_hash, {HOT_KEY_LIMIT})").alias("frequent"),
        )
        .select("rows", F.inline("frequent").alias("key_hash", "count"))
        .filter(F.col("count") * HOT_KEY_LIMIT >= F.col("rows"))
        .groupBy("key_hash")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "key_hash")
    )
    return tuple(row.key_hash for row in hot_keys.take(HOT_KEY_LIMIT))


def _salt_count(spark: SparkSession) -> int:
    """Return the number of salts needed to spread one hot key across the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class LookupJoin:
    """Join strategy: a broadcast join if the lookup table is small, otherwise a shuffle join that salts hot keys.

    Choosing a strategy costs a pass over the data, so jobs that repeat a join choose once and reuse it.
    """

    broadcast: bool
    hot_hashes: tuple[int, ...] = ()

    @classmethod
    def choose(cls, keys: DataFrame, lookup_df: DataFrame) -> LookupJoin:
        """Choose a strategy for looking up `keys` in `lookup_df`. `keys` must contain only the join key columns."""
        return (
            cls(broadcast=True) if fits_broadcast(lookup_df) else cls.salted_for(keys)
        )

    @classmethod
    def salted_for(cls, keys: DataFrame) -> LookupJoin:
        """Return a shuffle join strategy that salts the hot keys in `keys`."""
        return cls(broadcast=False, hot_hashes=find_hot_key_hashes(keys))

    def join(self, df: DataFrame, lookup_df: DataFrame, *on: str) -> DataFrame:
        """Left-join `lookup_df` to `df` on the shared join keys `on`."""
        if self.broadcast:
            return df.join(F.broadcast(lookup_df), list(on), "left")
        if not self.hot_hashes:
            return df.join(lookup_df, list(on), "left")
        # Salting by input partition spreads even identical rows and is deterministic across task retries.
        num_salts = F.when(
            F.xxhash64(*on).isin(*self.hot_hashes), _salt_count(df.sparkSession)
        ).otherwise(1)
        salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*on, "_salt"], "left").drop("_salt")


def join_lookup(df: DataFrame, lookup_df: DataFrame, *on: str) -> DataFrame:
    """Left-join `lookup_df`, which has one row per join key, to `df`."""
    return LookupJoin.choose(df.select(*on), lookup_df).join(df, lookup_df, *on)


def stack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot several id columns into one `key` column, so one join strategy can be chosen for all of them."""
    return df.select(F.explode(F.array(*columns)).alias("key"))


def translate_ids(
    df: DataFrame, columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Replace the ids in `columns` with their names, and count the matched ids in a new `hits` column.

    `mapping` has two columns, a unique id and its name. Unmatched ids are left unchanged.
    """
    lookup_df = mapping.toDF("_id", "_name").withColumn("_found", F.lit(True))
    if fits_broadcast(lookup_df):
        strategy = LookupJoin(broadcast=True)
    else:
        # Hot key detection takes an extra pass, and rows decoded from JSON are expensive to recompute.
        df = materialize(df)
        strategy = LookupJoin.salted_for(stack_columns(df, columns))
    result = df.withColumn("hits", F.lit(0))
    for column in columns:
        is_matched = F.col("_found").isNotNull()
        result = (
            strategy.join(result.withColumn("_id", F.col(column)), lookup_df, "_id")
            .withColumn(
                column, F.when(is_matched, F.col("_name")).otherwise(F.col(column))
            )
            .withColumn("hits", F.col("hits") + is_matched.cast("int"))
            .drop(*lookup_df.columns)
        )
    return result
