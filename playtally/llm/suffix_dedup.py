"""Exact deduplication of long substrings across a corpus, using one suffix array per shard.

Sharding guarantees that identical windows are co-located. A window's anchor is the hash of its fixed-length
minimizer, and consecutive windows with the same anchor form a piece. Pieces are partitioned into shards by anchor,
where induced sorting makes identical windows adjacent and all but the earliest are marked as duplicates. If an anchor
is too skewed for one shard, its pieces are exploded into single windows, which are partitioned by content.

Two kinds of piece are resolved before their bytes are shuffled: exact copies of an earlier piece, which are
duplicates in full, and pieces with a unique anchor, which can't match anything.
"""

from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from playtally.llm.arrays import binary_to_numpy, changes, concat_ranges, run_offsets
from playtally.llm.buckets import find_skewed_buckets, in_sample
from playtally.llm.external import SpillConfig, AppendOnlyArray
from playtally.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    bind,
    document_key,
    map_partitions,
    stored,
)
from playtally.llm.induced_sorting import MAX_DEPTH, PADDING, iter_suffixes_descending
from playtally.llm.sketches import extend_hash
from playtally.operators.lookup import join_lookup
from playtally.sources.folders import create_scratch_folder

WINDOW_BYTES = 100
SHARD_BYTES = 4 * 2**20
MEMORY_BYTES = 32 * 2**20
PIECES_PER_SALT = 2**12

_MAX_WINDOW_BYTES = MAX_DEPTH // 2
_CHUNK_BYTES = 2**16  # so that an offset within a chunk fits in 16 bits
_POSITION_KEY = (*DOCUMENT_KEY, "start")
_RUN_COLUMNS = (*_POSITION_KEY, "windows")


def _split_chunk(chunk: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Split a chunk of at least one window into pieces: (starts, window counts, anchors, digests, anchor recurrence flags)."""
    hashes = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1)
    length = 8
    while 6 * length <= window:
        hashes = extend_hash(0, hashes[:-length]) + hashes[length:]
        length = 2 * length
    hashes = extend_hash(0, hashes)

    # Find each window's minimizer (leftmost on ties) by repeatedly doubling the width of a sliding minimum.
    minimizers = (hashes >> 48 << 16).astype(np.uint32) | np.arange(
        len(hashes), dtype=np.uint32
    )
    width = 1
    while step := min(width, window - length + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    minimizer_offsets = run_offsets(minimizers)
    anchors = hashes[minimizers[minimizer_offsets[:-1]] & 0xFFFF]
    runs = run_offsets(anchors)
    starts = minimizer_offsets[runs[:-1]]
    stops = minimizer_offsets[runs[1:]]
    digests = [
        xxh3_64_intdigest(chunk[a:b])
        for a, b in zip(starts.tolist(), (stops + window - 1).tolist())
    ]
    return (
        starts,
        stops - starts,
        anchors[runs[:-1]],
        np.array(digests, np.uint64),
        runs[1:] - runs[:-1] > 1,
    )


def _split_into_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split all texts into pieces and return their metadata, without content. `bucket` holds each piece's anchor."""

    def split_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            pieces = []
            for row, text in enumerate(batch["text"].to_pylist()):
                for offset in range(
                    0, len(text) - window + 1, _CHUNK_BYTES - window + 1
                ):
                    starts, *other_columns = _split_chunk(
                        text[offset : offset + _CHUNK_BYTES], window
                    )
                    pieces.append(
                        (np.full(len(starts), row), offset + starts, *other_columns)
                    )
            if pieces:
                rows, starts, window_counts, anchors, digests, anchor_recurs = map(
                    np.concatenate, zip(*pieces)
                )
                keys = (batch[name].take(rows) for name in DOCUMENT_KEY)
                yield *keys, starts, window_counts, anchors.view(
                    np.int64
                ), digests.view(np.int64), anchor_recurs

    schema = "doc_order bigint, text_hash bigint, start int, windows int, bucket bigint, digest bigint, recurs boolean"
    return map_partitions(texts.select(*DOCUMENT_KEY, "text"), split_partition, schema)


def _find_candidate_pieces(
    texts: DataFrame, window: int, pieces_per_salt: int
) -> DataFrame:
    """Return the pieces that may contain a duplicate window, flagging exact copies of an earlier piece as `is_copy`.

    Skewed anchors are salted. Each salt then keeps its own first copy, and the suffix array finds the earliest.
    """
    skewed_buckets = find_skewed_buckets(
        _split_into_pieces(texts.filter(in_sample(*DOCUMENT_KEY)), window),
        pieces_per_salt,
        sampled=True,
    )
    salted = join_lookup(
        _split_into_pieces(texts, window), skewed_buckets, "bucket"
    ).withColumn("salt", F.pmod(F.xxhash64(*_POSITION_KEY), "blocks"))
    anchor_spec = Window.partitionBy("bucket", "salt").orderBy("digest", *_POSITION_KEY)
    unbounded_spec = anchor_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_digest, same_order, same_hash, same_start = (
        F.lag(name).over(anchor_spec).eqNullSafe(F.col(name))
        for name in ("digest", *_POSITION_KEY)
    )
    has_candidates = (
        F.last("digest").over(unbounded_spec) != F.first("digest").over(unbounded_spec)
    ) | F.col("salt").isNotNull()
    flagged = salted.select(
        *_RUN_COLUMNS,
        "bucket",
        same_digest.alias("is_copy"),
        (has_candidates | F.col("recurs")).alias("may_match"),
        (same_order & same_hash & same_start).alias("is_repeated_row"),
    )
    return stored(
        flagged.filter("(is_copy OR may_match) AND NOT is_repeated_row").select(
            *_RUN_COLUMNS, "bucket", "is_copy"
        )
    )


def _with_content(pieces: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add a `content` column holding each piece's bytes, extracted from its document."""

    def extract_contents(text: Column) -> Column:
        def with_content(piece: Column) -> Column:
            return piece.withField(
                "content",
                F.substring(text, piece["start"] + 1, piece["windows"] + window - 1),
            )

        return F.transform("pieces", with_content)

    non_key_columns = [name for name in pieces.columns if name not in DOCUMENT_KEY]
    pieces_by_doc = pieces.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*non_key_columns)).alias("pieces")
    )
    joined = pieces_by_doc.join(
        texts.select(*DOCUMENT_KEY, "text"), list(DOCUMENT_KEY)
    ).dropDuplicates(list(DOCUMENT_KEY))
    return stored(
        joined.select(*DOCUMENT_KEY, F.inline(bind(F.col("text"), extract_contents)))
    )


def mark_repeats(
    padded_text: np.ndarray,
    is_window_start: np.ndarray,
    window: int,
    storage: SpillConfig,
) -> np.ndarray:
    """Return a mask of the positions in `is_window_start` whose window also occurs at an earlier such position."""
    is_repeat = storage.zeros(len(is_window_start), bool)
    carryover = np.zeros(0, np.int64)
    for positions, lcp_lengths in iter_suffixes_descending(
        padded_text, window, storage
    ):
        # Identical windows are adjacent in the suffix array. A block's last group may continue into the next block.
        group_ids = np.cumsum(lcp_lengths < window)
        is_valid = is_window_start[positions]
        positions = np.append(carryover, positions[is_valid])
        window_group_ids = np.append(0 * carryover, group_ids[is_valid])
        first_positions = np.minimum.reduceat(
            positions, np.flatnonzero(changes(window_group_ids))
        )
        is_repeat[positions] = True
        is_repeat[first_positions] = False
        carryover = first_positions[-1:][window_group_ids[-1:] == group_ids[-1]]
    return is_repeat


def _sort_shard(
    slices: Iterator[pa.RecordBatch], window: int, storage: SpillConfig
) -> Iterator[Columns]:
    """Yield the runs of windows in a shard that duplicate an earlier window. The pieces must be in corpus order."""
    buffers = text, is_window_start, offsets, position_keys = [
        AppendOnlyArray(storage, dtype)
        for dtype in (np.uint8, bool, np.int64, np.int64)
    ]
    for batch in slices:
        content, bounds = binary_to_numpy(batch["content"])
        start_mask = np.zeros(len(content), bool)
        start_mask[concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)] = True
        position_keys.append(
            np.column_stack([batch[name].to_numpy() for name in _POSITION_KEY])
        )
        offsets.append(text.size + bounds[:-1])
        is_window_start.append(start_mask)
        text.append(content)
    text.append(np.zeros(PADDING))
    text, is_window_start, offsets, position_keys = (
        buffer.finish() for buffer in buffers
    )

    is_repeat = mark_repeats(text, is_window_start, window, storage)
    for block in storage.blocks(len(is_repeat)):
        run_bounds = block.start + np.flatnonzero(
            np.diff(is_repeat[block], prepend=False, append=False)
        )
        starts, stops = run_bounds[::2], run_bounds[1::2]
        piece_indices = offsets.searchsorted(starts, "right") - 1
        *keys, piece_starts = position_keys.reshape(-1, len(_POSITION_KEY))[
            piece_indices
        ].T
        yield *keys, piece_starts + starts - offsets[piece_indices], stops - starts


def _total_bytes(window: int) -> Column:
    return F.sum(F.col("windows") + window - 1)


def _find_runs_by_shard(
    pieces: DataFrame, window: int, shard_bytes: int, storage: SpillConfig
) -> DataFrame:
    """Return the runs of windows that duplicate an earlier window. Identical windows must share a `bucket`."""
    num_shards = (pieces.agg(_total_bytes(window)).first()[0] or 0) // shard_bytes + 1
    shards = pieces.repartition(num_shards, "bucket").sortWithinPartitions(
        *_POSITION_KEY
    )
    schema = "doc_order bigint, text_hash bigint, start int, windows int"
    return map_partitions(
        shards.select(*_POSITION_KEY, "content"),
        lambda slices: _sort_shard(slices, window, storage),
        schema,
    )


def _explode_windows(pieces: DataFrame, window: int, pieces_per_salt: int) -> DataFrame:
    """Explode pieces into one piece per window, with a hash of its `content` as the `bucket`.

    Skewed windows are salted like skewed anchors: each salt keeps its first copy and flags later ones as `is_copy`.
    """
    offset = F.col("offset")
    content = F.substring("content", offset + 1, F.lit(window))
    windows = pieces.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    ).select(
        *DOCUMENT_KEY,
        (F.col("start") + offset).alias("start"),
        F.lit(1).alias("windows"),
        content.alias("content"),
        F.xxhash64(content).alias("bucket"),
    )
    salted = join_lookup(
        windows, find_skewed_buckets(windows, pieces_per_salt), "bucket"
    )
    content_spec = Window.partitionBy(
        "content", F.pmod(F.xxhash64(*_POSITION_KEY), "blocks")
    ).orderBy(*_POSITION_KEY)
    return stored(
        salted.withColumn(
            "is_copy", F.isnotnull("blocks") & (F.row_number().over(content_spec) > 1)
        )
    )


def _find_repeated_runs(
    texts: DataFrame,
    window: int,
    shard_bytes: int,
    pieces_per_salt: int,
    storage: SpillConfig,
) -> DataFrame:
    """Return disjoint runs (`start`, `windows`) covering exactly the windows that also occur earlier in the corpus."""
    pieces = _find_candidate_pieces(texts, window, pieces_per_salt)
    distinct_pieces = pieces.filter("NOT is_copy").drop("is_copy")
    total_bytes = _total_bytes(window)
    skewed_buckets = stored(
        distinct_pieces.groupBy("bucket")
        .agg(total_bytes.alias("crowd"))
        .filter(F.col("crowd") > 4 * shard_bytes)
    )
    pieces_with_content = _with_content(
        join_lookup(distinct_pieces, skewed_buckets, "bucket"), texts, window
    )

    runs = _find_runs_by_shard(
        pieces_with_content.filter("crowd IS NULL"), window, shard_bytes, storage
    )
    if not skewed_buckets.isEmpty():
        exploded = _explode_windows(
            pieces_with_content.filter("crowd IS NOT NULL"), window, pieces_per_salt
        )
        runs = runs.union(
            _find_runs_by_shard(
                exploded.filter("NOT is_copy"), window, shard_bytes, storage
            )
        )
        runs = runs.union(exploded.filter("is_copy").select(*_RUN_COLUMNS))
    return runs.union(pieces.filter("is_copy").select(*_RUN_COLUMNS))


def _get_spill_dir(spark: SparkSession) -> str | None:
    """A new folder under `spark.checkpoint.dir` as tasks can open it; None if that isn't a mounted file system."""
    url = urlsplit(create_scratch_folder(spark, "spill").qualified_path())
    return url.path if url.scheme == "file" else None


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both their starts and their stops must be sorted."""
    opening = F.filter(
        spans,
        lambda span, index: (index == 0)
        | (F.get(spans, index - 1)["stop"] < span["start"]),
    )
    closing = F.filter(
        spans,
        lambda span, index: ~(
            F.get(spans, index + 1)["start"] <= span["stop"]
        ).eqNullSafe(True),
    )
    return F.zip_with(
        opening, closing, lambda first, last: first.withField("stop", last["stop"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_text(start: Column, stop: Column) -> Column:
        # Strings preserve arbitrary bytes and, unlike binary values, an array of them can be concatenated in one step.
        return F.substring(text, start + 1, stop - start).cast("string")

    gaps = F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], F.length(text)),
        slice_text,
    )
    return F.concat_ws("", gaps).cast("binary")


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
    pieces_per_salt: int = PIECES_PER_SALT,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` (start, stop) and the `kept` bytes for each row of `docs`.

    A byte is removed if it lies in a substring of `window_bytes` that also starts earlier in the input: in a document
    with a lower id (nulls last), or earlier in the same document. Texts are processed as UTF-8 and never truncated,
    and a null text is treated as empty. Spans may split a character, so `kept` is binary. Rows with the same id and
    text count as one document and get the same result; other columns are ignored. An empty input returns no rows.

    The last three parameters only tune performance and never affect the result. Any array or queue in a shard that
    exceeds `memory_bytes` spills to `spark.checkpoint.dir`, if that is a mounted directory. Otherwise it stays in
    memory, where a shard needs about 25 times `shard_bytes`.
    """
    if not 8 <= window_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"A window must have 8 to {_MAX_WINDOW_BYTES} bytes.")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts = docs.select("doc_id", *document_key(), text)
    storage = SpillConfig(memory_bytes, _get_spill_dir(docs.sparkSession))
    runs = _find_repeated_runs(
        texts, window_bytes, shard_bytes, pieces_per_salt, storage
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + window_bytes - 1).alias("stop")
    )
    spans_by_doc = runs.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("covered")
    )
    merged_spans = stored(
        spans_by_doc.select(
            *DOCUMENT_KEY, bind(F.col("covered"), _merged).alias("spans")
        )
    )

    spans = F.coalesce("spans", F.array().cast(merged_spans.schema["spans"].dataType))
    return texts.join(merged_spans, list(DOCUMENT_KEY), "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        bind(F.col("text"), lambda content: _remove_spans(content, spans)).alias(
            "kept"
        ),
    )
