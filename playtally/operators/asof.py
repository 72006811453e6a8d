"""An as-of join with a tolerance that avoids a per-key Cartesian product."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.operators.lookup import LookupJoin


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    tolerance: timedelta,
    name: str,
) -> DataFrame:
    """Add struct column `name` with the latest `right` row for each `left` row's key, at or before its time.

    The struct is null if there is no match within `tolerance`. `right` should have about one row per key and
    second; timestamp ties resolve to the greatest struct. Time is bucketed, and `right` rows near the end of a
    bucket are replicated into the next, so each bucket can be searched independently.
    """
    bucket_secs = 10 * max(1, tolerance // timedelta(seconds=1))
    buckets = F.sequence(
        *(
            utc.period_number(t, bucket_secs)
            for t in (time, utc.subtract_interval(time, -tolerance))
        )
    )
    value_cols = [column for column in right.columns if column not in (key, time)]
    candidates = right.select(
        key,
        time,
        F.explode(buckets).alias("_slice"),
        F.struct(time, *value_cols).alias("_fact"),
    )
    left_keys = left.select(key, time).dropna().distinct()
    probes = left_keys.withColumn("_slice", utc.period_number(time, bucket_secs))

    latest = F.max("_fact").over(Window.partitionBy(key, "_slice").orderBy(time))
    matches = (
        candidates.unionByName(probes, allowMissingColumns=True)
        .withColumn(
            name, F.when(latest[time] >= utc.subtract_interval(time, tolerance), latest)
        )
        .filter(F.col("_fact").isNull() & F.col(name).isNotNull())
        .select(key, time, name)
    )
    return LookupJoin.salted_for(left.select(key, time)).join(left, matches, key, time)
