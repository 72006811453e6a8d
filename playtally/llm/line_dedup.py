"""Remove near-duplicate lines across the corpus using an exact set-similarity join.

Each line is treated as a set of words, sorted by ascending corpus frequency. Similar sets must share a word in
their prefixes, have similar sizes, and have enough words remaining after the shared one (Xiao, Wang, Lin and
Yu, "Efficient similarity joins for near duplicate detection", 2008). The join therefore has two stages:

1. Candidate generation: each distinct line emits a compact posting for every word in its prefix. Pairs that pass
   the length, positional and bitmap filters are merged into candidate groups.
2. Verification: only the candidates' texts are shuffled to their groups, where the Jaccard similarity is checked.

Skewed words, which have too many postings for one task, are deferred, and their lines are joined in blocks and tiles.
The filters produce no false negatives. Words and lines are identified by hashes of at least 64 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from playtally.llm.buckets import (
    KIND_SHIFT,
    find_skewed_buckets,
    salt_skewed_buckets,
    in_sample,
    replicate_into_tiles,
    map_buckets,
    iter_candidate_pairs,
    get_probe_mask,
    union_components,
)
from playtally.llm.frames import (
    DOCUMENT_KEY,
    SLICE_BYTES,
    Columns,
    bind,
    document_key,
    map_partitions,
    stored,
    unpack_with_results,
)
from playtally.llm.sketches import BloomFilter, HashCounts, CountTable, extend_hash
from playtally.llm.words import EncodedTexts
from playtally.operators.lookup import join_lookup

SIMILARITY_PERCENT = 80
BLOCK_LINES = 2**12  # for the smallest size class; blocks of longer lines hold fewer

_MAX_BITMAP_WIDTH = 128  # in 64-bit cells
_WORDS_PER_PARCEL_BUCKET = 2**18  # about a fifth of all words produce a posting
_LINE_CACHE_SIZE = 2**20
_POSITION_KEY = (*DOCUMENT_KEY, "line_no")


def _size_classes(sizes: np.ndarray) -> np.ndarray:
    """Return the size class of each set: 0 for up to 64 words, 1 for up to 128, and so on."""
    return np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)


def _posting_dtype(size_class: int) -> np.dtype:
    """Return the posting dtype. `rest` counts the set's words from the indexed word onward, or is 0 if deferred."""
    bitmap = ("bitmap", "<u8", (min(2**size_class, _MAX_BITMAP_WIDTH),))
    return np.dtype(
        [("word", "<u8"), ("line_id", "<i8"), ("size", "<i4"), ("rest", "<i4"), bitmap]
    )


def _pack_postings(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return numpy_to_binary(entries.view(np.uint8), offsets * entries.itemsize)


def _count_words(texts: pa.Array) -> HashCounts:
    words = EncodedTexts.of(texts)
    yield words.hashes(), words.counts()


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Build one XOR bitmap per set, in which each word toggles one bit.

    Their Hamming distance is a lower bound on the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    cell_indices = np.repeat(np.arange(0, len(bitmaps), width), sizes) + (
        tokens >> 6 & width - 1
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, cell_indices, 1 << (tokens & 63))
    return bitmaps.reshape(-1, width)


@dataclass(frozen=True)
class _SetSimilarityJoin:
    """Executor-side steps of the set-similarity join."""

    counts: CountTable
    percent: int

    def _ordered_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each line's distinct words, rarest first, as a ragged array."""
        words = EncodedTexts.of(texts)
        hashes = words.hashes()
        frequency_order = np.lexsort((hashes, self.counts[hashes]))
        ranks = np.empty_like(frequency_order)
        ranks[frequency_order] = np.arange(len(ranks))
        entries = np.sort(
            offsets_to_segment_ids(words.offsets) << 32 | ranks[words.indices]
        )
        entries = entries[changes(entries)]
        return hashes[frequency_order][entries & 0xFFFFFFFF], entries.searchsorted(
            np.arange(len(texts) + 1) << 32
        )

    def _post(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield postings by size class. A pair is compared in its smaller set's class, which sets the bitmap width."""
        tokens, offsets = self._ordered_sets(batch["text"])
        sizes = np.diff(offsets)
        line_ids = batch["line_id"].to_numpy()
        min_match_sizes = -(-sizes * self.percent // 100)
        min_classes = _size_classes(min_match_sizes)
        max_classes = _size_classes(sizes)
        prefix_lengths = sizes - min_match_sizes + 1
        for size_class in range(max_classes.max(initial=-1) + 1):
            rows = np.flatnonzero(
                (min_classes <= size_class) & (size_class <= max_classes)
            )
            dtype = _posting_dtype(size_class)
            line_entries = np.zeros(len(rows), dtype)
            line_entries["line_id"], line_entries["size"] = line_ids[rows], sizes[rows]
            line_tokens = tokens[concat_ranges(offsets[rows], sizes[rows])]
            line_entries["bitmap"] = _build_bitmaps(
                line_tokens, sizes[rows], *dtype["bitmap"].shape
            )
            positions = concat_ranges(offsets[rows], prefix_lengths[rows])
            segment_ids = offsets_to_segment_ids(
                lengths_to_offsets(prefix_lengths[rows])
            )
            for chunk in slice_by_weight(
                np.full(len(positions), dtype.itemsize), SLICE_BYTES
            ):
                entries = line_entries.take(segment_ids[chunk])
                entries["word"], entries["rest"] = (
                    tokens[positions[chunk]],
                    offsets[rows + 1][segment_ids[chunk]] - positions[chunk],
                )
                yield size_class, entries

    def _entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a posting per prefix word of each line, deduplicating lines within the task using a bounded cache."""
        seen: set[int] = set()
        for batch in batches:
            line_ids = batch["line_id"].to_numpy().tolist()
            unseen_rows = {
                line_id: row
                for row, line_id in enumerate(line_ids)
                if line_id not in seen
            }
            yield from self._post(
                batch.take(np.fromiter(unseen_rows.values(), np.int64))
            )
            if len(seen) > _LINE_CACHE_SIZE:
                seen.clear()
            seen.update(unseen_rows)

    def postings(
        self, batches: Iterator[pa.RecordBatch], only: BloomFilter | None
    ) -> Iterator[Columns]:
        """Yield one row per posting, bucketed by size class and word. If `only` is set, keep just the words in it."""
        for size_class, entries in self._entries(batches):
            entries = entries[only.find(entries["word"])] if only else entries
            words = entries["word"].copy()
            num_entries = len(entries)
            buckets = size_class << KIND_SHIFT | (words >> 64 - KIND_SHIFT).view(
                np.int64
            )
            packed = _pack_postings(entries, np.arange(num_entries + 1))
            yield buckets, words.view(np.int64), entries["line_id"], np.full(
                num_entries, 2**size_class
            ), packed

    def parcels(
        self, batches: Iterator[pa.RecordBatch], buckets: int, crowded: BloomFilter
    ) -> Iterator[Columns]:
        """Pack postings into few rows, many words per bucket. Defer skewed (`crowded`) words, bucketed by line id."""
        for size_class, entries in self._entries(batches):
            bucket_ids = (entries["word"] % buckets).view(np.int64)
            is_skewed = crowded.find(entries["word"])
            bucket_ids[is_skewed], entries["rest"][is_skewed] = (
                entries["line_id"][is_skewed] % buckets,
                0,
            )
            order = np.argsort(bucket_ids)
            offsets = run_offsets(bucket_ids[order])
            yield size_class << KIND_SHIFT | bucket_ids[
                order[offsets[:-1]]
            ], _pack_postings(entries.take(order), offsets)

    def _groups_of_kind(self, batch: pa.RecordBatch, size_class: int) -> Columns:
        data, offsets = binary_to_numpy(batch["entries"])
        entries, probe_mask = data.view(_posting_dtype(size_class)), get_probe_mask(
            batch
        )
        segment_ids = offsets_to_segment_ids(offsets // entries.itemsize)
        posting_list_ids = pd.factorize(
            extend_hash(
                entries["word"], batch["bucket"].to_numpy().view(np.uint64)[segment_ids]
            )
        )[0]
        keys = posting_list_ids << 32 | entries["size"]
        rows = np.lexsort((entries["line_id"], keys))
        if probe_mask is None:
            rows = rows[changes(keys[rows], entries["line_id"][rows])]
        else:
            probe_mask = probe_mask[segment_ids[rows]]
        entries, keys = entries.take(rows), keys[rows]
        line_ids, sizes, suffix_lengths = (
            entries[name].astype(np.int64) for name in ("line_id", "size", "rest")
        )
        bitmaps = entries["bitmap"].copy()

        # If this is the first word two sets share, their overlap cannot exceed either suffix length. That bounds the
        # size of a match, acting as the length filter at a set's first word and as the positional filter after that.
        max_match_sizes = (
            suffix_lengths * (100 + self.percent) // self.percent - sizes
        ).clip(0, 2**32 - 1)
        candidate_counts = (
            keys.searchsorted(keys - sizes + max_match_sizes, "right")
            - np.arange(len(keys))
            - 1
        )
        roots = np.arange(len(keys))
        for left, right in iter_candidate_pairs(
            np.where(sizes <= 64 << size_class, candidate_counts, 0), probe_mask
        ):
            valid_pairs = np.flatnonzero(sizes[left] <= max_match_sizes[right])
            left = left[valid_pairs]
            right = right[valid_pairs]
            distances = np.bitwise_count(
                bitmaps.take(left, 0) ^ bitmaps.take(right, 0)
            ).sum(axis=1, dtype=np.int64)
            is_candidate = distances * (100 + self.percent) <= (
                sizes[left] + sizes[right]
            ) * (100 - self.percent)
            union_components(roots, left[is_candidate], right[is_candidate])

        # Derive the group id from its members, so that a group found under several words is verified only once.
        group_ids = np.zeros_like(line_ids)
        np.add.at(group_ids, roots, line_ids)
        rows = np.flatnonzero((np.bincount(roots)[roots] > 1) | (suffix_lengths == 0))
        is_probe = np.ones(len(rows), bool) if probe_mask is None else probe_mask[rows]
        return (
            pa.array(group_ids[roots[rows]], mask=suffix_lengths[rows] == 0),
            line_ids[rows],
            is_probe,
        )

    def candidate_groups(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each word's connected components of pairs that pass all filters. Deferred lines get a null group."""
        size_classes = batch["bucket"].to_numpy() >> KIND_SHIFT
        for start, stop in pairwise(run_offsets(size_classes).tolist()):
            yield self._groups_of_kind(batch[start:stop], int(size_classes[start]))


def _match_earlier_lines(batch: pa.RecordBatch, percent: int) -> Iterator[Columns]:
    """Yield the probe (`is_open`) lines similar to an earlier line in their group. Each stops at its first match."""

    def is_similar(left: set, right: set) -> bool:
        return len(left & right) * (100 + percent) >= (len(left) + len(right)) * percent

    batch = batch.sort_by([(name, "ascending") for name in ("bucket", *_POSITION_KEY)])
    texts = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    matched = batch["is_open"].to_numpy(zero_copy_only=False)
    for start, stop in pairwise(run_offsets(batch["bucket"].to_numpy()).tolist()):
        earlier_sets: list[set] = []
        for row in range(start, stop):
            words = set(texts[row].split())
            matched[row] = matched[row] and any(
                is_similar(words, other) for other in earlier_sets
            )
            earlier_sets.append(words)
    yield batch.select(["line_id", *_POSITION_KEY]).filter(matched).columns


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's position, `text` and `line_id`. A first-character check usually avoids the regex."""
    lines = docs.select(*document_key(), "text")
    lines = lines.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    has_word = (F.ascii("text") > ord(" ")) | F.col("text").rlike(r"\S")
    return lines.where(has_word).withColumn("line_id", F.xxhash64("text"))


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of all but the first occurrence of each line."""
    dedup_keys = ["line_id", "line_check"]
    position = F.struct(*_POSITION_KEY)
    occurrences = stored(
        lines.select(
            "line_id", F.xxhash64(F.lit(1), "text").alias("line_check"), *_POSITION_KEY
        )
    )
    first_occurrences = occurrences.groupBy(dedup_keys).agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicated = stored(first_occurrences.where("copies > 1").drop("copies"))
    return (
        join_lookup(occurrences, duplicated, *dedup_keys)
        .where(position > F.col("first"))
        .select(*_POSITION_KEY)
    )


def _build_postings(
    lines: DataFrame, join: _SetSimilarityJoin, only: BloomFilter | None = None
) -> DataFrame:
    schema = "bucket bigint, word bigint, line_id bigint, weight bigint, entries binary"
    return map_partitions(
        lines.select("line_id", "text"), partial(join.postings, only=only), schema
    )


def _find_candidates(postings: DataFrame, join: _SetSimilarityJoin) -> DataFrame:
    """Return one row per `line_id` and candidate group, with the group id in `bucket`."""
    members = map_buckets(
        postings,
        join.candidate_groups,
        "bucket bigint, line_id bigint, is_open boolean",
    )
    return stored(
        members.groupBy("bucket", "line_id").agg(F.max("is_open").alias("is_open"))
    )


def _verify_candidates(candidates: DataFrame, join: _SetSimilarityJoin) -> DataFrame:
    schema = "line_id bigint, doc_order bigint, text_hash bigint, line_no int"
    return stored(
        map_buckets(
            candidates, partial(_match_earlier_lines, percent=join.percent), schema
        )
    )


def _match_skewed_buckets(
    lines: DataFrame, join: _SetSimilarityJoin, crowded: BloomFilter, block_lines: int
) -> Iterator[DataFrame]:
    """Join distinct lines on skewed words: in salted blocks while that halves the unmatched postings, then in tiles."""
    postings = unmatched = stored(_build_postings(lines, join, crowded))
    count, prev_count = postings.count(), None
    while count and (prev_count is None or 2 * count <= prev_count):
        blocks = salt_skewed_buckets(
            unmatched, find_skewed_buckets(unmatched, block_lines), "line_id"
        )
        yield (
            matched := _verify_candidates(
                _find_candidates(blocks, join).join(lines, "line_id"), join
            )
        )
        unmatched = stored(unmatched.join(matched, "line_id", "left_anti"))
        count, prev_count = unmatched.count(), count
    tiles = replicate_into_tiles(postings, unmatched, block_lines, "line_id")
    yield _verify_candidates(_find_candidates(tiles, join).join(lines, "line_id"), join)


def _find_near_duplicates(
    docs: DataFrame, join: _SetSimilarityJoin, block_lines: int
) -> DataFrame:
    """Return the positions of first occurrences that are similar to a different, earlier line."""
    sample = _build_postings(_lines(docs.where(in_sample("text"))), join).selectExpr(
        "word AS bucket", "line_id", "weight"
    )
    skewed_words = BloomFilter.of(
        find_skewed_buckets(sample.distinct(), block_lines, sampled=True), "bucket"
    )
    emit_postings = partial(
        join.parcels,
        buckets=join.counts.total // _WORDS_PER_PARCEL_BUCKET + 1,
        crowded=skewed_words,
    )
    packed_postings = map_partitions(
        _lines(docs).select("line_id", "text"),
        emit_postings,
        "bucket bigint, entries binary",
    )

    first_occurrences = (
        _lines(docs)
        .groupBy("line_id")
        .agg(F.min(F.struct(*_POSITION_KEY, "text")).alias("first"))
    )
    candidates = stored(
        _find_candidates(packed_postings, join).join(
            first_occurrences.select("line_id", "first.*"), "line_id"
        )
    )
    matches = [_verify_candidates(candidates.where("bucket IS NOT NULL"), join)]
    if skewed_words.cells.any():
        deferred_lines = candidates.where("bucket IS NULL").select(
            "line_id", *_POSITION_KEY, "text"
        )
        matches += _match_skewed_buckets(
            deferred_lines, join, skewed_words, block_lines
        )
    return reduce(DataFrame.union, matches).select(*_POSITION_KEY)


def dedup_lines(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Remove exact and near-duplicate lines from `text`, adding `n_lines` and `removed_lines` (zero-based indices).

    A line is removed if the Jaccard similarity between its words and those of any earlier input line reaches the
    threshold, even if that line is itself removed. Lines are ordered by document id (nulls last), then by line number.
    Blank lines are kept. Texts and lines are never truncated, and a null text stays null and has no lines. Rows with
    the same id and text are treated as one document and get the same result. Other columns are preserved unless an
    output column has the same name. Empty input returns no rows.
    """
    if not 0 < similarity_percent <= 100:
        raise ValueError("The similarity must be a percentage above 0.")
    join = _SetSimilarityJoin(CountTable.over(docs, _count_words), similarity_percent)
    duplicates = _find_near_duplicates(docs, join, block_lines).union(
        _find_exact_duplicates(_lines(docs))
    )
    removals = stored(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("line_no")).alias("removed")
        )
    )

    def rebuild_text(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.concat_ws(
            "\n", F.transform(kept_indices, lambda index: all_lines[index])
        )

    joined = docs.select(*document_key(), F.struct("*").alias("row")).join(
        removals, list(DOCUMENT_KEY), "left"
    )
    text = F.col("row.text")
    return unpack_with_results(
        joined,
        text=F.when(F.col("removed").isNull(), text).otherwise(
            bind(F.split(text, "\n"), rebuild_text)
        ),
        n_lines=F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )
