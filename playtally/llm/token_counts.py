"""Token counting with vectorized byte-pair encoding (BPE).

All pre-tokens in a batch of texts are stored in one ragged array. Each iteration merges the lowest-ranked pair
of every sequence at once, in a few array operations. The remaining symbols are the tokens.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.llm.arrays import (
    binary_to_numpy,
    changes,
    lengths_to_offsets,
    slice_by_weight,
    segment_sums,
)
from playtally.llm.frames import Columns, map_slices, text_or_empty
from playtally.llm.vocabulary import Vocabulary, split_into_chunks

# Larger than usual, because the fraction of distinct chunks decreases as the slice grows.
_SLICE_BYTES = 6 * 2**20
_CHARS_PER_BATCH = 2**19


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting from the left, so merges in 'aaaa' don't overlap."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(changes(positions - index), index, 0))
    return positions[(index - run_start) % 2 == 0]


class PairMerger:
    """Applies a vocabulary's BPE merges to many byte sequences at once."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.int32)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._final_byte_ids = np.array(vocabulary.final_byte_ids, np.int32)
        self._no_merge = len(merged)

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_symbols = symbols[np.minimum(positions + 1, len(symbols) - 1)]
        ranks = self._pairs.get_indexer(
            symbols[positions].astype(np.int64) << 32 | next_symbols
        )
        return np.where(ranks < 0, self._no_merge, ranks).astype(np.int32)

    def surviving_symbols(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return the token count of each pre-token. Pre-tokens must be non-empty."""
        data, offsets = binary_to_numpy(pa.array(pre_tokens, pa.binary()))
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._final_byte_ids[data[offsets[1:] - 1]]
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        counts = np.diff(offsets)
        active = np.arange(len(pre_tokens))
        while len(active):
            ranks[offsets[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            min_rank_per_symbol = np.repeat(min_ranks, np.diff(offsets))
            keep_mask = min_rank_per_symbol < self._no_merge
            merge_positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == min_rank_per_symbol))
            )

            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            keep_mask[merge_positions + 1] = False
            counts[active] -= np.diff(np.searchsorted(merge_positions, offsets))

            # Drop finished sequences, and recompute ranks only for the pairs adjacent to a merge.
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[min_ranks < self._no_merge]
            offsets = lengths_to_offsets(counts[active])
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, stale_positions)
        return counts


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row of `docs`, without a shuffle.

    Texts are never truncated, and a null text is treated as empty. No special tokens are added, and a special token
    that appears in a text counts as one token. Null and duplicate ids pass through; other columns are ignored. An
    empty input returns no rows.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    merger = PairMerger(vocabulary)
    pre_tokenize = vocabulary.splitter

    def count_chunk_tokens(chunks: list[str]) -> np.ndarray:
        pre_tokens, chunk_offsets = [], [0]
        for chunk in chunks:
            pre_tokens += pre_tokenize(chunk)
            chunk_offsets.append(len(pre_tokens))
        # Replace each special token with a single placeholder byte so that it counts as one token.
        token_counts = merger.surviving_symbols(
            [token if isinstance(token, bytes) else b"." for token in pre_tokens]
        )
        return segment_sums(token_counts, np.array(chunk_offsets))

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        chunks, indices, offsets = split_into_chunks(batch["text"])
        tokens_per_chunk = np.zeros(len(chunks), np.int64)
        for chunk_slice in slice_by_weight(
            np.fromiter(map(len, chunks), np.int64), _CHARS_PER_BATCH
        ):
            tokens_per_chunk[chunk_slice] = count_chunk_tokens(chunks[chunk_slice])
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            segment_sums(tokens_per_chunk[indices], offsets),
        )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_slices(
        docs.select("doc_id", text_or_empty()), count_batch_tokens, schema, _SLICE_BYTES
    )
