"""Bucketed similarity joins: rows that share a `bucket` are compared within one task, so pairs are never shuffled.

A skewed bucket is first salted into blocks, and rows are compared within each block. If the bucket is one cluster of
near-duplicates, this resolves nearly all of it. The unresolved rows (probes) are then compared with every row in
their bucket, in tiles of one probe block and one row block. No relevant pair is missed, and no task holds more than
two blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import slice_by_weight, concat_ranges
from playtally.llm.frames import Columns, map_partitions, stored
from playtally.operators.lookup import join_lookup

KIND_SHIFT = 56  # The top byte of a bucket id encodes its kind, which its blocks and tiles inherit
SAMPLING_STEP = 32
_PAIRS_PER_BATCH = 2**17


def in_sample(*columns: Column | str) -> Column:
    """Return a predicate sampling 1 in `SAMPLING_STEP` rows for skew detection. Affects the plan, never the result."""
    return F.pmod(F.xxhash64(*columns, F.lit("sample")), SAMPLING_STEP) == 0


def _count_blocks(df: DataFrame, block_size: float) -> DataFrame:
    """Count the `blocks` each bucket needs. A row counts as its `weight` if that column exists, otherwise as one."""
    bucket_size = F.sum("weight") if "weight" in df.columns else F.count("*")
    return df.groupBy("bucket").agg(
        F.ceil(bucket_size / block_size).alias("blocks"), F.count("*").alias("rows")
    )


def find_skewed_buckets(
    df: DataFrame, block_size: int, sampled: bool = False
) -> DataFrame:
    """Return each `bucket` that needs more than one block, with its number of `blocks`.

    Set `sampled` if `df` was filtered with `in_sample`; the counts are then scaled-up estimates.
    """
    counts_df = _count_blocks(df, block_size / SAMPLING_STEP if sampled else block_size)
    return stored(counts_df.filter("blocks > 1 AND rows > 1").drop("rows"))


def _block_id(member_col: str, num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", member_col), num_blocks_col)


def _salted_bucket(*salts: Column | str) -> Column:
    return F.col("bucket").bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64("bucket", *salts), 64 - KIND_SHIFT)
    )


def salt_skewed_buckets(
    df: DataFrame, crowded: DataFrame, member_col: str
) -> DataFrame:
    """Split each skewed bucket listed in `crowded` into one bucket per block, assigning rows by hashing `member_col`."""
    bucket = F.nvl2(
        "blocks", _salted_bucket(_block_id(member_col, "blocks")), F.col("bucket")
    )
    return (
        join_lookup(df, crowded, "bucket").withColumn("bucket", bucket).drop("blocks")
    )


def replicate_into_tiles(
    rows_df: DataFrame, probes_df: DataFrame, block_size: int, member_col: str
) -> DataFrame:
    """Replicate both inputs so that each probe shares exactly one tile with each row of its original bucket.

    Each tile gets its own `bucket` id, and `is_probe` distinguishes the two sides.
    """
    sides = {"row": rows_df, "probe": probes_df}
    row_blocks_df, probe_blocks_df = (
        _count_blocks(side_df, block_size).select(
            "bucket", F.col("blocks").alias(f"{name}_blocks")
        )
        for name, side_df in sides.items()
    )
    block_counts_df = stored(row_blocks_df.join(probe_blocks_df, "bucket"))

    def replicate_side(side: str, other_side: str) -> DataFrame:
        return (
            join_lookup(sides[side], block_counts_df, "bucket")
            .withColumn(f"{side}_block", _block_id(member_col, f"{side}_blocks"))
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
            )
            .withColumn("bucket", _salted_bucket("row_block", "probe_block"))
            .select(*rows_df.columns, F.lit(side == "probe").alias("is_probe"))
        )

    return replicate_side("row", "probe").union(replicate_side("probe", "row"))


def get_probe_mask(batch: pa.RecordBatch) -> np.ndarray | None:
    """Return the `is_probe` mask of a tiled batch, or None if the batch is not tiled."""
    return (
        batch["is_probe"].to_numpy(zero_copy_only=False)
        if "is_probe" in batch.column_names
        else None
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(buckets.searchsorted(buckets[-1]))
        if last_bucket_start or (
            pending and pending[-1]["bucket"][-1].as_py() != buckets[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def map_buckets(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Repartition by `bucket` and apply `func` to batches that are sorted by bucket and never split one."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_bucket(batches):
            yield from func(batch)

    return map_partitions(
        df.repartition("bucket").sortWithinPartitions("bucket"),
        process_partition,
        schema,
    )


def _pairs(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )


def iter_candidate_pairs(
    pair_counts: np.ndarray, is_probe: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs, pairing each row `i` with the next `pair_counts[i]` rows.

    For tiled batches, only pairs of one probe and one non-probe row are yielded.
    """
    rows = np.flatnonzero(pair_counts > 0)
    if is_probe is None:
        yield from _pairs(rows, rows + 1, pair_counts[rows])
        return
    for side_mask in (is_probe, ~is_probe):
        side_rows, other_rows = rows[side_mask[rows]], np.flatnonzero(~side_mask)
        starts, ends = (
            other_rows.searchsorted(pos, "right")
            for pos in (side_rows, side_rows + pair_counts[side_rows])
        )
        yield from (
            (left, other_rows[right])
            for left, right in _pairs(side_rows, starts, ends - starts)
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. `roots` maps each row to the smallest index in its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
