import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import plans
from playtally.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    decontaminate,
    find_contamination,
)
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.helpers import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_align_matches_full_score_matrix(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    assert align(np.array(item), np.array(passage)) == (
        scores.max(),
        scores.max(axis=0).argmax(),
    )


def test_flags_exact_and_edited_copies_and_keeps_clean_documents(spark, no_broadcast):
    rng = random.Random(1)
    template = "which of the following is true: "
    items = [template + generate_text(rng, 30) for _ in range(20)] + [
        "four quite unusual words"
    ]

    def embed_in_text(passage: str) -> str:
        return f"{generate_text(rng, 300)} {passage} {generate_text(rng, 50)}"

    every_fourth_changed = " ".join(
        "other" if n % 4 == 3 else word for n, word in enumerate(items[3].split())
    )
    leaks = [
        items[0],
        items[1].upper().replace(" ", ",\n"),
        apply_random_edits(rng, items[2], 6),
        every_fourth_changed,
    ]
    leaks.append(" ".join(items[4].split()[10:23]))
    contaminated = [(n, embed_in_text(leak), n) for n, leak in enumerate(leaks)] + [
        (5, embed_in_text(items[20]), 20)
    ]
    contaminated += [
        (None, items[7], 7),
        *[(6, items[6], 6)] * 2,
        (7, f"{items[9]} {generate_text(rng, 900)} {items[8]}", 8),
    ]
    contaminated += [(n, embed_in_text(items[5]), 5) for n in range(100, 200)] + [
        (8, " ".join(items[::-1] * 30), 0)
    ]
    clean = [
        (n, embed_in_text(template + " ".join(items[n % 20].split()[14:19])))
        for n in range(200, 300)
    ] + make_edge_case_rows()

    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in contaminated] + clean), "item_id"
    )
    benchmark = frame(
        spark,
        [*enumerate(items), (50, items[0]), (51, None), (52, ""), (None, "ba")],
        ITEM_SCHEMA,
    )
    result = find_contamination(docs, with_conflicting_columns(benchmark))
    expected = [(doc_id, True, item_id) for doc_id, _, item_id in contaminated] + [
        (doc_id, False, None) for doc_id, _ in clean
    ]
    assert_rows(result.select("doc_id", "contaminated", "item_id"), expected)
    assert collect_rows(
        result.filter("doc_id = 0"), "score", "similarity", "first_word", "end_word"
    ) == [(72, 1.0, 300, 336)]
    decontaminated = decontaminate(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated.select("doc_id", "text"), clean)


def test_detects_passage_shared_by_many_items(spark):
    rng = random.Random(2)
    shared = generate_text(rng, 30)
    benchmark = frame(
        spark, [(n, f"{shared} question number{n}") for n in range(50)], ITEM_SCHEMA
    )
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 80)} {shared}",
            f"{shared} question number7",
            generate_text(rng, 80),
        ],
    )
    assert_rows(
        find_contamination(docs, benchmark).select("doc_id", "score"),
        [(0, 60), (1, 64), (2, None)],
    )


def test_edited_copies_of_shared_passage_match_highest_scoring_item(
    spark, no_broadcast
):
    # The passage and its edited copies are synthetic. Each copy leaves exactly one trigram intact.
    rng = random.Random(3)
    shared = [f"word{n}" for n in range(40)]
    items = [[*shared, "question", f"number{n}"] for n in range(50)]
    copies = [
        [
            (
                "other"
                if n % 3 == (trigram_start - (n < trigram_start)) % 3
                and n != trigram_start
                else word
            )
            for n, word in enumerate(shared)
        ]
        for trigram_start in range(38)
    ]
    copies += [[*copy, "other", f"number{n + 5}"] for n, copy in enumerate(copies)]
    expected = [(len(copies), None, None), (len(copies) + 1, None, None)]
    for doc_id, copy in enumerate(copies):
        scores = [align(np.array(item), np.array(copy))[0] for item in items]
        expected.append((doc_id, scores.index(max(scores)), max(scores)))

    docs = documents(
        spark,
        [*map(" ".join, copies), " ".join(shared[:5]), generate_text(rng, 100_000)],
    )
    benchmark = frame(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    assert_rows(
        find_contamination(docs, benchmark).select("doc_id", "item_id", "score"),
        expected,
    )


def test_empty_tables(spark):
    no_items = find_contamination(
        documents(spark, ["a b c d"]), frame(spark, [], ITEM_SCHEMA)
    )
    assert collect_rows(no_items, "contaminated") == [(False,)]
    assert find_contamination(
        documents(spark, []), frame(spark, [(1, "a b c d")], ITEM_SCHEMA)
    ).isEmpty()


def test_contamination_report_matches_substring_search(spark, data_root):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    folder = data_root / "sf0.01"
    items = [
        normalize(text)
        for (text,) in collect_rows(plans.table(spark, folder, "benchmark"), "text")
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in collect_rows(
            plans.table(spark, folder, "documents"), "doc_id", "text"
        )
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        plans.benchmark_contamination(spark, folder).select("doc_id", "contaminated"),
        expected,
    )
