"""Coin, level and device reports from each player's post-match data (see `decoding.match_sides`)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.functions.events import event_date
from playtally.operators.distributions import with_share
from playtally.operators.lookup import LookupJoin
from playtally.operators.ordered import following, previous, scan_by_time, scan_rows
from playtally.sources.folders import cached, materialize
from playtally.sources.tables import ParquetTable


class PostmatchTable(ParquetTable):
    """Post-match fields omitted from the event table, with one row per player and match, partitioned by date."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        schema = (
            "seq bigint, side string, user_id string, opponent_id string, won boolean, game_tier bigint, "
            "coin_balance bigint, level bigint, device string, platform string, event_time timestamp, "
            "event_date date"
        )
        super().__init__(spark, name, schema, ["event_date"], location)

    def sides(self) -> DataFrame:
        return self.read().drop("event_date")

    def add_sides(self, sides: DataFrame) -> None:
        self.append(sides.withColumn("event_date", event_date()))

    def load(self, sides: DataFrame) -> bool:
        """Append rows that are not already stored, and return whether any were added.

        The scan of existing rows is pruned to the input's date partitions and the row groups in its `seq` range.
        """
        self.recover()
        with cached(sides.withColumn("event_date", event_date())) as incoming_rows:
            seq_ranges = (
                incoming_rows.groupBy("event_date")
                .agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
                .collect()
            )
            if not seq_ranges:
                return False
            in_range = F.col("seq").between(
                min(row.low for row in seq_ranges), max(row.high for row in seq_ranges)
            )
            existing_rows = self.read_partitions(
                [(row.event_date,) for row in seq_ranges]
            ).filter(in_range)
            new_rows = incoming_rows.join(existing_rows, ["seq", "side"], "left_anti")
            if new_rows.isEmpty():
                return False
            self.append(new_rows)
            return True


def coin_changes(sides: DataFrame) -> DataFrame:
    """Return each valid balance with its `change` from the previous one, excluding each player's first balance."""
    balances = sides.filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL AND coin_balance >= 0"
    )
    order_cols = ["event_time", "seq", "side"]
    projected = balances.select("user_id", *order_cols, "game_tier", "coin_balance")
    with_previous = scan_rows(
        projected, ["user_id"], order_cols, before=previous("coin_balance")
    )
    return with_previous.filter("before IS NOT NULL").withColumn(
        "change", F.col("coin_balance") - F.col("before")
    )


def _sum_positive_coins(coins: Column) -> Column:
    """Sum the positive amounts exactly, raising an error on bigint overflow instead of returning a wrong total."""
    total = F.sum(F.greatest(coins, F.lit(0)).cast("decimal(38,0)"))
    error_message = F.concat(
        F.lit("A day's coins don't fit a bigint; look for absurd balances. They are "),
        total,
    )
    return F.coalesce(total.try_cast("bigint"), F.raise_error(error_message))


def coin_flow(sides: DataFrame) -> DataFrame:
    """Sum coins gained and lost between a player's consecutive matches, by the later match's date and tier."""
    change = F.col("change")
    return (
        coin_changes(sides)
        .groupBy(event_date(), "game_tier")
        .agg(
            F.count("*").alias("changes"),
            _sum_positive_coins(change).alias("coins_gained"),
            _sum_positive_coins(-change).alias("coins_lost"),
        )
    )


def _level_bands(above: bool) -> Column:
    """Return the lower bounds of the bands that contain `level` or, if `above` is set, cover all higher levels.

    Bands are aligned power-of-two (dyadic) intervals. As in a Fenwick tree, x > y if and only if a band containing
    x is among the bands above y. Only bounds in the player's (`lowest`, `highest`] range are needed, which keeps
    the array small.
    """
    level = F.col("level")
    min_level = F.col("lowest")
    max_level = F.col("highest")

    def get_lower_bound(bit: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        has_bit = level.bitwiseAND(width) != 0
        return F.when(bit == 63, F.when(has_bit == above, F.lit(0))).when(
            has_bit != above, level.bitwiseOR(width).bitwiseAND(-width)
        )

    bits = F.sequence(F.lit(0), F.length(F.bin(min_level.bitwiseXOR(max_level))) - 1)
    return F.filter(
        F.transform(bits, get_lower_bound),
        lambda bound: (bound > min_level) & (bound <= max_level),
    )


def level_progression(sides: DataFrame) -> DataFrame:
    """Compute, per level, how many players reach it, how many later advance, and their mean time to advance.

    Levels can be skipped and can decrease. To avoid joining each level to all of a player's later observations,
    the range of higher levels is split into a few bands, and the next observation is looked up in each.
    """
    valid_sides = sides.filter(
        "user_id IS NOT NULL AND level IS NOT NULL AND event_time IS NOT NULL"
    )
    observations = materialize(valid_sides.select("user_id", "level", "event_time"))
    first_reached = materialize(
        observations.groupBy("user_id", "level").agg(
            F.min("event_time").alias("event_time")
        )
    )
    level_ranges = first_reached.groupBy("user_id").agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    )
    strategy = LookupJoin.choose(observations.select("user_id"), level_ranges)

    def explode_bands(df: DataFrame, above: bool) -> DataFrame:
        return strategy.join(df, level_ranges, "user_id").select(
            "user_id",
            F.explode(_level_bands(above)).alias("band"),
            "event_time",
            F.when(F.lit(above), F.col("level")).alias("level"),
        )

    # Observations have a null level here and sort first on timestamp ties, so a `first_reached` row only matches
    # strictly later observations.
    timeline = (
        explode_bands(observations, above=False)
        .distinct()
        .union(explode_bands(first_reached, above=True))
    )
    observed_at = F.when(F.col("level").isNull(), F.col("event_time"))
    times_to_advance = (
        scan_by_time(
            timeline,
            ["user_id", "band"],
            "event_time",
            "level",
            advanced_at=following(observed_at),
        )
        .filter("level IS NOT NULL")
        .select(
            "user_id",
            "level",
            utc.seconds_between("event_time", "advanced_at").alias("wait"),
        )
        .unionByName(first_reached.drop("event_time"), allowMissingColumns=True)
        .groupBy("user_id", "level")
        .agg(F.min("wait").alias("wait"))
    )
    return times_to_advance.groupBy("level").agg(
        F.count("*").alias("players"),
        F.count("wait").alias("advanced"),
        F.avg("wait").alias("avg_seconds_to_advance"),
    )


def device_usage(sides: DataFrame) -> DataFrame:
    """Compute match appearances, distinct players and share of platform appearances per platform and device."""
    devices = (
        sides.filter("device IS NOT NULL")
        .groupBy("platform", "device")
        .agg(
            F.count("*").alias("appearances"),
            F.count_distinct("user_id").alias("players"),
        )
    )
    return with_share(devices, "platform_share", "appearances", "platform")
