"""Stream the suffix array and longest common prefix (LCP) array of one shard using external-memory induced sorting.

A suffix is S-type if it is smaller than the next one and L-type otherwise. A leftmost S-type (LMS) suffix, or seed,
is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, an ascending scan induces the order
of the L-type suffixes and a descending scan that of the S-type suffixes. The LMS suffixes are sorted recursively,
on a reduced text with one name per LMS substring (SA-IS; Nong, Zhang and Chan, 2009).

As in Bingmann, Fischer and Osipov's "Inducing suffix and LCP arrays in external memory" (2013), the array is never
materialized: each scan pops (position, LCP) entries from a disk-backed priority queue and pushes the entries of the
preceding suffixes. LCP values are induced along with the order, and each recursion level passes them to its parent.
Unlike in the paper, entries are processed in blocks, symbols are looked up in the text (memory-mapped if large), and
LCP values are capped at a maximum depth, so the few that can't be induced are computed by direct comparison.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from playtally.llm.arrays import (
    changes,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    segment_sums,
)
from playtally.llm.external import BucketQueue, SpillConfig

PADDING = (
    8  # trailing symbols required so that a text can be read eight bytes at a time
)
# Each entry is one packed integer: the position in the high bits, the LCP with the previous entry in the low bits.
_LCP_BITS = 16
_UNKNOWN_LCP = 2**_LCP_BITS - 1
MAX_DEPTH = _UNKNOWN_LCP - 1
# Scan order for suffixes with the same first symbol.
_QUEUED, _INDUCED_IN_BUCKET, _GIVEN = range(3)

SuffixBlocks = Iterator[tuple[np.ndarray, np.ndarray]]


def _pack_entries(
    positions: np.ndarray, lcps: np.ndarray | int = _UNKNOWN_LCP
) -> np.ndarray:
    return positions.astype(np.int64) << _LCP_BITS | lcps


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of one block. Keys too wide for a radix sort are packed with their row indices."""
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    row_bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << row_bits | np.arange(len(keys)))
        & 2**row_bits - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(stops - starts)[1] - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level in range(len(table) - 1):
        np.minimum(
            table[level, : -(2**level)],
            table[level, 2**level :],
            out=table[level + 1, : -(2**level)],
        )
    return np.minimum(table[levels, starts], table[levels, stops - (1 << levels)])


class _LcpCalculator:
    """Computes the LCP of suffix pairs by direct comparison, capped at `depth`."""

    def __init__(self, padded_text: np.ndarray, size: int, depth: int):
        self.depth = depth
        self._size = size
        self._symbol_bytes = padded_text.itemsize
        self._eights = np.ndarray(
            size + 1, "<u8", padded_text, strides=padded_text.itemsize
        )

    def __call__(
        self, left: np.ndarray, right: np.ndarray, min_lcps: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the LCP of each pair, skipping the first `min_lcps` symbols, which are known to match."""
        limits = np.minimum(self._size - np.maximum(left, right), self.depth).astype(
            np.int64
        )
        lcps = np.minimum(min_lcps, limits)
        rows = np.flatnonzero(lcps < limits)
        while len(rows):
            matched = lcps[rows]
            diff = (
                self._eights[left[rows] + matched] ^ self._eights[right[rows] + matched]
            )
            lcps[rows] = matched = matched + np.bitwise_count(~diff & (diff - 1)) // (
                8 * self._symbol_bytes
            )
            rows = rows[(diff == 0) & (matched < limits[rows])]
        return np.minimum(lcps, limits)


class _RecursionLevel:
    """One SA-IS level. `bounds` splits the alphabet into buckets: single symbols, or ranges smaller than a block."""

    def __init__(
        self,
        padded_text: np.ndarray,
        bounds: np.ndarray,
        depth: int,
        storage: SpillConfig,
    ):
        text = padded_text[:-PADDING]
        self.text = text
        self.bounds = bounds
        self.storage = storage
        self.meter = _LcpCalculator(padded_text, len(text), depth)
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        self.is_s = storage.zeros(len(text), bool)
        for block in reversed(storage.blocks(len(text) - 1)):
            symbols = text[block]
            next_symbols = text[block.start + 1 : block.stop + 1]
            # A run of equal symbols takes the type of its last position.
            run_ends = np.append(np.flatnonzero(symbols != next_symbols), len(symbols))
            types = np.append(symbols < next_symbols, self.is_s[block.stop])[run_ends]
            self.is_s[block] = np.repeat(types, np.diff(run_ends, prepend=-1))[:-1]

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        if symbols.dtype == np.uint8:
            return symbols
        return (self.bounds.searchsorted(symbols, "right") - 1).astype(
            np.min_scalar_type(len(self.bounds))
        )

    def _seeds_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[
            self.is_s[positions] & ~self.is_s[positions - 1] & (positions > 0)
        ]

    def _inducing(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        """Return the rows whose preceding suffix has the type this scan induces: S if descending, otherwise L."""
        return np.flatnonzero(
            (self.is_s[positions - 1] == descending) & (positions > 0)
        )

    def _complete(
        self, bucket: int, queued: np.ndarray, inputs: np.ndarray, descending: bool
    ) -> np.ndarray:
        """Sort the final entries of a bucket, along with the entries they induce into the same bucket.

        The induced entries are few and each may depend on the previous one, so they are processed with a small heap.
        """
        sign = -1 if descending else 1
        low = int(self.bounds[bucket])
        high = int(self.bounds[bucket + 1])
        entries = np.concatenate([queued, inputs])
        positions = entries >> _LCP_BITS
        origins = np.repeat([_QUEUED, _GIVEN], [len(queued), len(inputs)])
        keys = self.text[positions].astype(np.int64) * 3 * sign + origins
        prev_symbols = self.text[positions - 1].astype(np.int64)
        rows = np.flatnonzero((low <= prev_symbols) & (prev_symbols < high))
        rows = rows[self._inducing(positions[rows], descending)]

        heap = list(zip(keys[rows].tolist(), rows.tolist(), positions[rows].tolist()))
        new_keys = []
        new_positions = []
        heapify(heap)
        while heap:
            position = heappop(heap)[2] - 1
            if (
                position >= 0
                and self.is_s.item(position) == descending
                and low <= self.text.item(position) < high
            ):
                new_keys.append(
                    self.text.item(position) * 3 * sign + _INDUCED_IN_BUCKET
                )
                new_positions.append(position)
                heappush(heap, (new_keys[-1], len(new_keys), position))
        keys = np.append(keys, np.array(new_keys, np.int64))
        order = _stable_argsort(keys)
        entries = np.append(entries, _pack_entries(np.array(new_positions)))[order]
        entries[
            changes(keys[order])
        ] |= _UNKNOWN_LCP  # invalidate the LCP of entries with a new predecessor
        return entries

    def _induced_prefixes(
        self, lcps: np.ndarray, rows: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Induce the LCP of neighbours with the same first symbol: 1 + the LCP of their inducing suffixes in `rows`."""
        induced = np.full(len(rows), _UNKNOWN_LCP)
        same_symbol = np.flatnonzero(~changes(symbols))
        induced[same_symbol] = np.minimum(
            _range_minima(lcps, rows[same_symbol - 1] + 1, rows[same_symbol] + 1) + 1,
            self.meter.depth,
        )
        return induced

    def _sweep(
        self, input_queue: BucketQueue, descending: bool, with_prefixes: bool
    ) -> SuffixBlocks:
        """Merge the suffixes in `input_queue` with those they induce, and yield them all in sorted blocks."""
        queue = BucketQueue(self.storage)
        prev_position = len(self.text)
        if not descending:
            last = np.array([len(self.text) - 1])  # induced by the empty suffix
            queue.push(self._buckets(self.text[last]), _pack_entries(last))
        for bucket in range(len(self.bounds) - 1)[:: -1 if descending else 1]:
            while bucket in queue or bucket in input_queue:
                entries = queue.pop(bucket)
                is_drained = bucket not in queue
                if is_drained:
                    entries = self._complete(
                        bucket, entries, input_queue.pop(bucket), descending
                    )
                positions = entries >> _LCP_BITS
                lcps = entries.astype(np.uint16)
                rows = self._inducing(positions, descending)
                symbols = self.text[positions[rows] - 1]
                target_buckets = self._buckets(symbols)
                induced_lcps = _UNKNOWN_LCP
                order = _stable_argsort(symbols if with_prefixes else target_buckets)
                order = order[target_buckets[order] != bucket] if is_drained else order
                if with_prefixes:
                    unknown = np.flatnonzero(lcps == _UNKNOWN_LCP)
                    lcps[unknown] = self.meter(
                        positions[unknown], np.append(prev_position, positions)[unknown]
                    )
                    prev_position = positions[-1]
                    induced_lcps = self._induced_prefixes(
                        lcps, rows[order], symbols[order]
                    )
                queue.push(
                    target_buckets[order],
                    _pack_entries(positions[rows[order]] - 1, induced_lcps),
                )
                yield positions, lcps
        queue.close()
        input_queue.close()

    def _give_reversed(
        self, queue: BucketQueue, positions: np.ndarray, lcps: np.ndarray
    ) -> None:
        """Enqueue a block in reverse for the opposite scan, shifting each LCP to the other suffix of its pair."""
        buckets = self._buckets(self.text[positions[::-1]])
        entries = _pack_entries(
            positions[::-1], np.append(_UNKNOWN_LCP, lcps[::-1])[:-1]
        )
        order = _stable_argsort(buckets)
        queue.push(buckets[order], entries[order], in_front=True)

    def _induce(
        self, descending_lms: SuffixBlocks, with_prefixes: bool
    ) -> SuffixBlocks:
        """Yield all suffixes in descending order, to the extent that the given LMS order determines it."""
        lms_suffixes = BucketQueue(self.storage)
        l_suffixes = BucketQueue(self.storage)
        for positions, lcps in descending_lms:
            self._give_reversed(lms_suffixes, positions, lcps)
        for positions, lcps in self._sweep(lms_suffixes, False, with_prefixes):
            rows = np.flatnonzero(~self.is_s[positions])
            self._give_reversed(l_suffixes, positions[rows], lcps[rows])
        yield from self._sweep(l_suffixes, True, with_prefixes)

    def _number_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions followed by the text length, and a lookup from `position // 2` to LMS index."""
        size, count = len(self.text), 0
        lms_positions, index_lookup = (
            self.storage.zeros(size // 2 + 1, self.index_type) for _ in range(2)
        )
        for block in self.storage.blocks(size):
            block_lms = self._seeds_among(np.arange(block.start, block.stop))
            lms_positions[count : count + len(block_lms)] = block_lms
            index_lookup[block_lms // 2] = np.arange(count, count + len(block_lms))
            count += len(block_lms)
        lms_positions[count] = size
        return lms_positions[: count + 1], index_lookup

    def _equal_substrings(
        self, lms_positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare the LMS substrings at indices `left` and `right` for equality. The last substring never matches."""
        lengths = lms_positions[left + 1] - lms_positions[left] + 1
        equal = (lengths == lms_positions[right + 1] - lms_positions[right] + 1) & (
            np.maximum(left, right) < len(lms_positions) - 2
        )
        rows = np.flatnonzero(equal)
        for chunk in slice_by_weight(lengths[rows], 8 * self.storage.block):
            chunk_rows = rows[chunk]
            left_text, right_text = (
                self.text[
                    concat_ranges(lms_positions[side[chunk_rows]], lengths[chunk_rows])
                ]
                for side in (left, right)
            )
            equal[chunk_rows] = (
                segment_sums(
                    left_text != right_text, lengths_to_offsets(lengths[chunk_rows])
                )
                == 0
            )
        return equal

    def _sorted_seeds(self) -> SuffixBlocks:
        """Yield the LMS suffixes in descending order: name their substrings in a first pass, then recurse on the names."""
        lms_positions, index_lookup = self._number_seeds()
        count = len(lms_positions) - 1
        if not count:
            return
        reduced_text = self.storage.zeros(count + PADDING, self.index_type)
        samples = []
        last_name = count
        previous = count - 1
        num_named = 0
        unsorted_lms = (
            (lms_positions[block], np.zeros_like(lms_positions[block]))
            for block in self.storage.blocks(count)
        )
        for positions, _ in self._induce(unsorted_lms, with_prefixes=False):
            indices = index_lookup[self._seeds_among(positions) // 2]
            if len(indices):
                names = last_name - np.cumsum(
                    ~self._equal_substrings(
                        lms_positions, indices, np.append(previous, indices[:-1])
                    )
                )
                reduced_text[indices] = names
                samples.append(
                    names[-num_named % self.storage.block :: self.storage.block].copy()
                )
                last_name = names[-1]
                previous = indices[-1]
                num_named = num_named + len(indices)
        # Each sampled name gets its own bucket, so the buckets in between hold less than one block.
        splitters = np.concatenate(samples)
        bounds = np.unique(
            np.concatenate([[0, count], splitters, splitters + 1])
        ).astype(self.index_type)
        del index_lookup
        previous = len(self.text)
        # Each name covers at least two symbols. Matching names can be skipped; only the text after them is compared.
        for reduced_positions, reduced_lcps in _RecursionLevel(
            reduced_text, bounds, (self.meter.depth + 1) // 2, self.storage
        ).suffixes():
            positions = lms_positions[reduced_positions]
            min_lcps = lms_positions[reduced_positions + reduced_lcps] - positions
            yield positions, self.meter(
                positions, np.append(previous, positions[:-1]), min_lcps
            )
            previous = positions[-1]

    def suffixes(self) -> SuffixBlocks:
        return self._induce(self._sorted_seeds(), with_prefixes=True)


def iter_suffixes_descending(
    padded_text: np.ndarray, depth: int, storage: SpillConfig
) -> SuffixBlocks:
    """Yield the suffix array of a byte string in descending order, as blocks of positions and LCP values.

    `padded_text` is the text followed by `PADDING` extra bytes. Each LCP is relative to the previously yielded suffix
    and is capped at `depth`.
    """
    if len(padded_text) > PADDING:
        yield from _RecursionLevel(
            padded_text, np.arange(257), depth, storage
        ).suffixes()
