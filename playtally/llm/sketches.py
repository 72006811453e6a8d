"""Fixed-size sketches of a table, small enough to send to every task regardless of the table's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import numpy_to_binary, binary_to_numpy, run_offsets
from playtally.llm.frames import Columns, map_partitions, text_or_empty

COUNT_CELLS = 2**21  # 8 MiB
FILTER_CELLS = 2**20  # 8 MiB
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio
_CELLS_PER_STRIPE = 2**11
_CELL_COUNT_DTYPE = np.dtype([("cell", "<i4"), ("count", "<i8")])

HashCounts = Iterator[tuple[np.ndarray, np.ndarray]]


def extend_hash(hashes: np.ndarray | int, values: np.ndarray | int) -> np.ndarray | int:
    """Compute a sequence's hash from its prefix hash and its last value. The empty sequence hashes to 0."""
    mixed = (hashes + values + 1) * _HASH_MULTIPLIER & (2**64 - 1)
    return mixed ^ mixed >> 32


def _aggregate_stripes(hash_counts: HashCounts) -> Iterator[Columns]:
    """Sum counts by cell, and yield the nonzero cells packed into one row per stripe of the table."""
    counts = np.zeros(COUNT_CELLS, np.int64)
    for hashes, occurrences in hash_counts:
        np.add.at(counts, (hashes % COUNT_CELLS).astype(np.intp), occurrences)
    nonzero_cells = np.flatnonzero(counts)
    packed = np.rec.fromarrays(
        [nonzero_cells, counts[nonzero_cells]], dtype=_CELL_COUNT_DTYPE
    ).view(np.uint8, np.ndarray)
    offsets = run_offsets(nonzero_cells // _CELLS_PER_STRIPE)
    yield nonzero_cells[offsets[:-1]] // _CELLS_PER_STRIPE, numpy_to_binary(
        packed, offsets * _CELL_COUNT_DTYPE.itemsize
    )


def _unpack_stripes(stripes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cell_counts = binary_to_numpy(stripes)[0].view(_CELL_COUNT_DTYPE)
    return cell_counts["cell"].copy(), cell_counts["count"].copy()


@dataclass(frozen=True)
class CountTable:
    """Approximate item frequencies in a corpus, indexed by hash. Items that collide in a cell share one count."""

    cells: np.ndarray
    total: int

    @classmethod
    def over(
        cls, docs: DataFrame, count_hashes: Callable[[pa.Array], HashCounts]
    ) -> CountTable:
        """Build the table from all of `docs`. `count_hashes` yields the hashes in a batch of texts and their counts."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return _aggregate_stripes(
                hash_counts
                for batch in batches
                for hash_counts in count_hashes(batch["text"])
            )

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return _aggregate_stripes(
                _unpack_stripes(batch["cells"]) for batch in batches
            )

        schema = "stripe int, cells binary"
        partial_counts = map_partitions(
            docs.select(text_or_empty()), count_partition, schema
        )
        totals = map_partitions(
            partial_counts.repartition("stripe"), merge_counts, schema
        )
        cells, (nonzero_cells, counts) = np.zeros(
            COUNT_CELLS, np.float32
        ), _unpack_stripes(totals.toArrow()["cells"].combine_chunks())
        cells[nonzero_cells] = counts
        return cls(cells, int(counts.sum()))

    def __getitem__(self, hashes: np.ndarray | int) -> np.ndarray:
        return self.cells[hashes % COUNT_CELLS]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes; lookups may return false positives. Each hash sets two bits in one cell."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {shift}) & 63))"
            for shift in (52, 58)
        )
        cell = F.pmod(column, FILTER_CELLS).alias("cell")
        nonzero_cells = (
            df.groupBy(cell).agg(F.bit_or(F.expr(bitmask_sql)).alias("bits")).toArrow()
        )
        cells = np.zeros(FILTER_CELLS, np.uint64)
        cells[nonzero_cells["cell"].to_numpy()] = (
            nonzero_cells["bits"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        indices = np.flatnonzero(self.cells[(hashes % FILTER_CELLS).view(np.int64)])
        candidates = hashes[indices]
        cells = self.cells[candidates % FILTER_CELLS]
        return indices[
            cells >> (candidates >> 52 & 63) & cells >> (candidates >> 58) & 1 == 1
        ]
