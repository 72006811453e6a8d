"""Skew-resistant running aggregates that avoid sorting all of a key's rows in a single task.

A plain window partitioned by user sends a hot key, such as a shared account, to a single task. `scan` splits
each key's rows into consecutive blocks, evaluates the window within each block, and propagates one partial
aggregate row per block to the key's other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.sources.folders import cached, materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_last_value = partial(F.last, ignorenulls=True)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A window aggregate and the function that combines its in-block result with that of previously scanned blocks."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    frame: tuple[int, int]
    combine: Callable[[Column, Column], Column] = F.coalesce
    backward: bool = False


def _add(here: Column, passed: Column) -> Column:
    return F.coalesce(here, F.lit(0)) + F.coalesce(passed, F.lit(0))


def running_total(value: Column | str) -> RunningAggregate:
    """Sum `value` up to and including the current row."""
    return RunningAggregate(value, F.sum, _CUMULATIVE_FRAME, _add)


def remaining_total(value: Column | str) -> RunningAggregate:
    """Sum `value` over the rows after the current row."""
    return RunningAggregate(value, F.sum, _PRECEDING_FRAME, _add, backward=True)


def latest(value: Column | str) -> RunningAggregate:
    """Select the last non-null `value` up to and including the current row (forward fill)."""
    return RunningAggregate(value, _last_value, _CUMULATIVE_FRAME)


def previous(value: Column | str) -> RunningAggregate:
    """Select the last non-null `value` before the current row."""
    return RunningAggregate(value, _last_value, _PRECEDING_FRAME)


def following(value: Column | str) -> RunningAggregate:
    """Select the first non-null `value` after the current row."""
    return RunningAggregate(value, _last_value, _PRECEDING_FRAME, backward=True)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per named running aggregate, partitioned by `keys` and sorted by `order_by`.

    Keys must not be null. `block` must be numeric and non-decreasing in sort order, with nulls first.
    """

    def build_window(
        agg: RunningAggregate,
        key_cols: Sequence[str],
        sort_cols: Sequence[str],
        frame: tuple[int, int],
    ):
        direction = F.desc if agg.backward else F.asc
        return (
            Window.partitionBy(*key_cols)
            .orderBy(*map(direction, sort_cols))
            .rowsBetween(*frame)
        )

    block_keys = [*keys, "_block"]
    blocks_df = rows.withColumn(
        "_block", F.coalesce(block, F.lit(-(2**63)))
    ).repartition(*block_keys)
    block_exprs = {}
    prefix_exprs = {}
    output_exprs = {}
    for name, agg in aggregates.items():
        agg_expr = agg.aggregate(agg.value)
        block_exprs[f"_whole_{name}"] = agg_expr.over(
            build_window(agg, block_keys, order_by, _UNBOUNDED_FRAME)
        )
        prefix_exprs[f"_passed_{name}"] = agg.aggregate(
            F.col("_row")[f"_whole_{name}"]
        ).over(build_window(agg, keys, ["_block"], _PRECEDING_FRAME))
        in_block_expr = agg_expr.over(
            build_window(agg, block_keys, order_by, agg.frame)
        )
        output_exprs[name] = agg.combine(in_block_expr, F.col(f"_passed_{name}"))

    # Selecting the full row keeps both consumers of `blocks_df` on the same columns, so Spark reuses the shuffle.
    partials_df = (
        blocks_df.withColumns(block_exprs)
        .groupBy(*block_keys)
        .agg(F.first(F.struct("*")).alias("_row"))
    )
    prefix_df = partials_df.withColumns(prefix_exprs).drop("_row")
    return (
        blocks_df.join(prefix_df, block_keys)
        .withColumns(output_exprs)
        .drop("_block", *prefix_exprs)
    )


def scan_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *tie_breakers: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Run `scan` in time order on input pre-aggregated to about one row per key per second.

    Each block spans one week, which limits it to about 604,800 rows even for a hot key.
    """
    return scan(
        rows,
        keys,
        [time, *tie_breakers],
        utc.period_number(time, utc.WEEK),
        **aggregates,
    )


def scan_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Run `scan` on input that can't be pre-aggregated. `order_by` must be unique within each key.

    Blocks are Spark range partitions, which stay balanced regardless of skew. Their boundaries come from
    sampling and can change on recomputation, so the assignment is materialized before use.
    """
    with cached(rows):
        ranged_df = materialize(
            rows.repartitionByRange(*keys, *order_by).withColumn(
                "_range", F.spark_partition_id()
            )
        )
    return scan(ranged_df, keys, order_by, F.col("_range"), **aggregates).drop("_range")
