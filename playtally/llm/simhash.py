"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidate pairs.

Each fingerprint is split into three segments, and two segments within Hamming distance 2 share a Golay key. If two
fingerprints differ in at most four bits, then by the pigeonhole principle either

- every segment differs in at most two bits, so they share a key for all three segments, or
- one segment matches exactly and they share a key for another.

There are no false negatives. Spark partitions by the prefix of this composite key, and each task joins locally on its
last part. Two unrelated fingerprints are compared with a probability of about one in a million.
"""

from collections.abc import Iterator
from itertools import islice, permutations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playtally.llm.arrays import offsets_to_segment_ids, run_offsets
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
from playtally.llm.frames import DOCUMENT_KEY, Columns, document_key, map_slices, stored
from playtally.llm.golay import INDEX_BITS, find_nearby_codewords
from playtally.operators.graphs import connected_components
from playtally.operators.lookup import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_ROWS = 2**14

_SEGMENT_SHIFTS = np.array([0, 21, 42])
_SEGMENT_MASKS = np.array([2**21 - 1, 2**21 - 1, 2**22 - 1])
_SHINGLES_PER_BATCH = 2**16
_FINGERPRINT_SLICE_BYTES = 2**16  # each fingerprint expands to about 34 rows


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the word shingle hashes. ASCII case is ignored."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _extract_segments(
    fingerprints: np.ndarray, segment_indices: np.ndarray | int
) -> np.ndarray:
    return (
        fingerprints >> _SEGMENT_SHIFTS[segment_indices]
        & _SEGMENT_MASKS[segment_indices]
    )


def _build_postings(batch: pa.RecordBatch) -> Columns:
    """Return (bucket, fingerprint) postings. A bucket's kind identifies the segment used for the local join."""
    fingerprints = batch["fingerprint"].to_numpy()
    first_keys, second_keys = (
        find_nearby_codewords(_extract_segments(fingerprints, segment)).astype(np.int64)
        for segment in (0, 1)
    )
    rows, first_cols, second_cols = np.nonzero(
        (first_keys >= 0)[:, :, None] & (second_keys >= 0)[:, None, :]
    )
    fuzzy = (
        2 << KIND_SHIFT
        | first_keys[rows, first_cols] << INDEX_BITS
        | second_keys[rows, second_cols]
    )
    exact = [
        join_segment << KIND_SHIFT
        | (exact_segment + 1) << 2 * INDEX_BITS
        | _extract_segments(fingerprints, exact_segment)
        for exact_segment, join_segment in permutations(range(3), 2)
    ]
    return np.concatenate([fuzzy, *exact]), np.concatenate(
        [fingerprints[rows], np.tile(fingerprints, len(exact))]
    )


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> Iterator[Columns]:
    """Verify candidate pairs that share a bucket and a join key, and yield a spanning forest of their components."""
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    bucket_sizes = np.diff(run_offsets(buckets))
    shares_bucket = np.repeat(bucket_sizes > 1, bucket_sizes)
    buckets = buckets[shares_bucket]
    fingerprints = fingerprints[shares_bucket]
    distinct_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)

    join_keys = find_nearby_codewords(
        _extract_segments(fingerprints, buckets >> KIND_SHIFT)
    )
    rows, cols = np.nonzero(join_keys >= 0)
    keys = (
        offsets_to_segment_ids(run_offsets(buckets))[rows] << INDEX_BITS
        | join_keys[rows, cols]
    )
    order = np.argsort(keys)
    keys = keys[order]
    nodes = nodes[rows[order]]
    probe_mask = get_probe_mask(batch)
    candidate_counts = keys.searchsorted(keys, "right") - np.arange(len(keys)) - 1

    roots = np.arange(len(distinct_fingerprints))
    values = distinct_fingerprints[nodes].view(np.uint64)
    for left, right in iter_candidate_pairs(
        candidate_counts,
        None if probe_mask is None else probe_mask[shares_bucket][rows[order]],
    ):
        is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        union_components(roots, nodes[left[is_match]], nodes[right[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield distinct_fingerprints[roots[non_roots]], distinct_fingerprints[non_roots]


def _exclude_largest_component(postings: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the rows outside their bucket's largest connected component. Only these can add a new connection."""
    components = connected_components(edges).toDF("fingerprint", "component")
    component = F.coalesce("component", "fingerprint")
    labelled = stored(
        postings.join(components, "fingerprint", "left").withColumn(
            "component", component
        )
    )
    sizes = labelled.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    return stored(
        join_lookup(labelled, stored(largest), "bucket")
        .filter("component <> largest")
        .select(*postings.columns)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges (low, high) giving the same components as all pairs of distinct `fingerprint`s within `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys guarantee distances of 0 to {MAX_DISTANCE} bits, not {max_distance}."
        )

    def to_postings(df: DataFrame) -> DataFrame:
        schema = "bucket bigint, fingerprint bigint"
        return map_slices(
            df.select("fingerprint"), _build_postings, schema, _FINGERPRINT_SLICE_BYTES
        )

    def find_edges(df: DataFrame) -> DataFrame:
        edges = map_buckets(
            df,
            lambda batch: _find_spanning_edges(batch, max_distance),
            "low bigint, high bigint",
        )
        return stored(edges.distinct())

    skewed_buckets = find_skewed_buckets(
        to_postings(fingerprints.filter(in_sample("fingerprint"))),
        block_rows,
        sampled=True,
    )
    # Fingerprint files are small relative to the work they generate, so repartition first for parallelism.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    postings = to_postings(fingerprints.repartition(num_partitions, "fingerprint"))
    edges = find_edges(salt_skewed_buckets(postings, skewed_buckets, "fingerprint"))
    if skewed_buckets.isEmpty():
        return edges
    skewed_postings = stored(
        join_lookup(postings, skewed_buckets, "bucket")
        .filter("blocks IS NOT NULL")
        .drop("blocks")
    )
    return edges.union(
        find_edges(
            replicate_into_tiles(
                skewed_postings,
                _exclude_largest_component(skewed_postings, edges),
                block_rows,
                "fingerprint",
            )
        )
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and a lookup from fingerprint to `leader`, the earliest document in its group."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        *ids, texts = batch.columns
        return *ids, [
            fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        ]

    texts = docs.select("doc_id", *document_key(), F.col("text").cast("binary"))
    schema = "doc_id bigint, doc_order bigint, text_hash bigint, fingerprint bigint"
    fingerprinted = stored(map_slices(texts, compute_fingerprints, schema))
    # Deduplicate so that each fingerprint enters the join once, however many documents share it.
    distinct_fingerprints = stored(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    representatives = (
        distinct_fingerprints.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    labelled = distinct_fingerprints.join(
        join_lookup(components, stored(representatives), "component"),
        "fingerprint",
        "left",
    )
    return fingerprinted, labelled.select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    The component id is the minimum doc_id reachable transitively through fingerprints within `max_distance` bits; it
    is null only if all of those ids are null. Texts are never truncated. A text shorter than a shingle is treated as
    one shingle; a null text or one with no words has fingerprint 0. Duplicate rows get identical results, and other
    columns are ignored. An empty input returns no rows.
    """
    fingerprinted, representatives = _find_representatives(
        docs, shingle_words, max_distance
    )
    component_ids = stored(
        representatives.select(
            "fingerprint", F.col("leader.doc_id").alias("component_id")
        )
    )
    return join_lookup(fingerprinted, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each `find_near_duplicate_groups` group, with all its columns."""
    _, representatives = _find_representatives(docs, shingle_words, max_distance)
    keyed = docs.select(*document_key(), F.struct("*").alias("row"))
    representative_rows = keyed.join(
        stored(representatives.select("leader.*")), list(DOCUMENT_KEY), "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    return (
        representative_rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
