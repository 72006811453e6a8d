import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import plans, suffix_dedup
from playtally.llm.external import SpillConfig
from playtally.llm.induced_sorting import PADDING, iter_suffixes_descending
from playtally.llm.suffix_dedup import mark_repeats, remove_repeats
from tests.helpers import assert_rows, collect_rows
from tests.llm.helpers import (
    documents,
    apply_random_edits,
    in_corpus_order,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEXT_PARTS = st.sampled_from(
    [b"a", b"b", b"aaaa", b"abab", b"\0", b"\xff"]
) | st.binary(max_size=5)
TIGHT_LIMITS = {"shard_bytes": 3000, "memory_bytes": 2000, "pieces_per_salt": 20}


def padded(text: bytes) -> np.ndarray:
    return np.frombuffer(text + bytes(PADDING), np.uint8)


def reference_suffix_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in in_corpus_order(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(TEXT_PARTS, max_size=25),
    copies=st.integers(1, 4),
    depth=st.sampled_from([3, 16, 100]),
    block=st.sampled_from([3, 16, 2**15]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, parts, copies, depth, block
):
    text = b"".join(parts) * copies
    spill_config = SpillConfig(8 * block, str(tmp_path_factory.getbasetemp()), block)
    actual = [
        pair
        for batch in iter_suffixes_descending(padded(text), depth, spill_config)
        for pair in zip(*batch)
    ]
    suffix_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_lengths = (
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_order, [len(text), *suffix_order])
    )
    assert actual == [
        (start, min(length, depth)) for start, length in zip(suffix_order, lcp_lengths)
    ]


def test_shard_exceeding_memory_limit_spills_to_disk(tmp_path):
    half = "".join(random.Random(1).choices("ab", k=500_000)).encode()
    text = padded(half + b"!" + half)
    is_window_start = np.arange(2 * len(half) + 1) <= 2 * len(half) + 1 - 100

    def measure_peak_bytes(spill_config: SpillConfig) -> int:
        tracemalloc.start()
        repeats = mark_repeats(text, is_window_start, 100, spill_config)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert np.array_equal(
            repeats, is_window_start & (np.arange(len(repeats)) > len(half))
        )
        return peak

    assert measure_peak_bytes(
        SpillConfig(2**16, None, block=2**11)
    ) > 3 * measure_peak_bytes(SpillConfig(2**16, str(tmp_path), block=2**11))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "window, limits", [(100, {}), (100, TIGHT_LIMITS), (11, {"shard_bytes": 10**5})]
)
def test_remove_repeats_matches_brute_force(spark, no_broadcast, window, limits):
    rng = random.Random(window)
    shared_text = generate_text(rng, 25)
    texts = [
        generate_text(rng, rng.randrange(120))
        + shared_text * (n % 3 == 0)
        + generate_text(rng, 30)
        for n in range(600)
    ]
    texts += [
        "ab" * 300,
        "ba" * 51,
        "z" * 100,
        "z" * 101,
        "y" * 99,
        "y" * 99,
        "漢" * 50 + "字",
        "漢" * 50 + "孖",
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randrange(4)) * rng.randint(1, 2)
        for _ in range(60)
    ]
    rows = [*zip(rng.sample(range(5000), len(texts)), texts), *make_edge_case_rows()]
    rows.append((9999, max((text or "" for _, text in rows), key=len)[65_000:66_000]))
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows), "spans"), window, **limits
    )
    assert_rows(result, reference_suffix_dedup(rows, window))


def test_suffix_sort_finds_repeats_for_skewed_anchor(spark, monkeypatch):
    repeat_count = spark.sparkContext.accumulator(0)
    sort_shard = suffix_dedup._sort_shard

    def sort_and_count_repeats(slices, window, spill_config):
        for columns in sort_shard(slices, window, spill_config):
            repeat_count.add(int(columns[-1].sum()))
            yield columns

    monkeypatch.setattr(suffix_dedup, "_sort_shard", sort_and_count_repeats)
    rows = [(0, "abc" * 170)]  # 500 windows share one anchor; only three are distinct
    assert_rows(
        remove_repeats(documents(spark, rows), 11, shard_bytes=120),
        reference_suffix_dedup(rows, 11),
    )
    assert repeat_count.value == 497


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_no_windows(spark, texts):
    assert_rows(
        remove_repeats(documents(spark, texts)),
        reference_suffix_dedup(list(enumerate(texts)), 100),
    )


def test_repeated_strings_report_matches_reference(spark, data_root):
    docs = collect_rows(
        plans.table(spark, data_root / "sf0.01", "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_suffix_dedup(docs, 100)
    ]
    assert_rows(plans.repeated_strings(spark, data_root / "sf0.01"), expected)
