import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from playtally.llm import simhash
from playtally.llm.golay import WORD_BITS, find_nearby_codewords
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.helpers import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            union = components[src] | components[dst]
            components.update(dict.fromkeys(union, union))
    return components


def find_close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_words_within_hamming_distance_two_share_a_key():
    # The Golay code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2**11)
    keys = find_nearby_codewords(words)
    assert set((keys >= 0).sum(axis=1)) == {1, 6}
    for bit_a, bit_b in product(range(WORD_BITS), repeat=2):
        neighbor_keys = find_nearby_codewords(words ^ (1 << bit_a | 1 << bit_b))
        assert (
            ((keys[:, :, None] == neighbor_keys[:, None, :]) & (keys >= 0)[:, :, None])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    "distance, block_rows", [(4, simhash.BLOCK_ROWS), (4, 40), (2, simhash.BLOCK_ROWS)]
)
def test_connected_components_match_all_pairs_reference(spark, distance, block_rows):
    rng, fingerprints = random.Random(1), set()
    for n_flips in [1, 2, 3, 4, 4, 4, 4, 5, 6] * 100:
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)),
        }
    fingerprints |= {
        base ^ sum(1 << bit for bit in rng.sample(range(21, 64), 4)) for _ in range(400)
    }
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = frame(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = collect_rows(
        simhash.link_fingerprints(fingerprints_df, distance, block_rows)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_grouping_and_deduplication_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    texts = [generate_text(rng, 400) for _ in range(20)] + ["A b", "a\tB ", "É", "é"]
    for _ in range(80):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(3)))
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_rows()]
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text or "")) for doc_id, text in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    groups = reference_components(fingerprints, find_close_pairs(fingerprints))
    assert max(map(len, groups.values())) > 2
    min_doc_ids = {
        fp: min(
            (
                doc_id
                for doc_id, doc_fp in doc_fingerprints
                if doc_fp in groups[fp] and doc_id is not None
            ),
            default=None,
        )
        for fp in fingerprints
    }

    docs = with_conflicting_columns(documents(spark, rows), "fingerprint", "copy")
    assert_rows(
        simhash.find_near_duplicate_groups(docs),
        [(doc_id, fp, min_doc_ids[fp]) for doc_id, fp in doc_fingerprints],
    )
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(
        deduped.select("doc_id"),
        [(min_doc_ids[min(group)],) for group in set(groups.values())],
    )


def test_no_documents(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        simhash.link_fingerprints(
            frame(spark, [], "fingerprint bigint"), max_distance=5
        )
