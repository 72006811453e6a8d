import random

import pytest

from playtally.llm.line_dedup import BLOCK_LINES, dedup_lines
from tests.helpers import assert_rows, collect_rows
from tests.llm.helpers import (
    documents,
    apply_random_edits,
    in_corpus_order,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)


def reference_line_dedup(rows: list[tuple], percent: int) -> list[tuple]:
    seen_token_sets, results = [], {}
    for doc_id, text in in_corpus_order(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_index, line in enumerate(lines):
            if tokens := set(line.encode().split()):
                if any(
                    100 * len(tokens & other) >= percent * len(tokens | other)
                    for other in seen_token_sets
                ):
                    removed.append(line_index)
                seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(lines),
            removed,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    "percent, block_lines", [(80, BLOCK_LINES), (80, 16), (45, BLOCK_LINES)]
)
def test_dedup_lines_matches_all_pairs_reference(
    spark, no_broadcast, percent, block_lines
):
    rng = random.Random(percent + block_lines)
    lines = [
        " ".join(words(rng, rng.choice([1, 2, 4, 5, 9, 20, 40, 85, 100, 210, 500])))
        for _ in range(250)
    ]
    for _ in range(550):
        line = rng.choice(lines)
        lines.append(
            apply_random_edits(rng, line, rng.randint(0, 1 + line.count(" ") // 3))
        )
    lines += [
        apply_random_edits(
            rng, "one hot line that a third of all pages have", rng.randrange(4)
        )
        for _ in range(400)
    ]
    rng.shuffle(lines)
    rows = [
        (rng.randrange(10**6), "\n".join(lines[n : n + 6]))
        for n in range(0, len(lines), 6)
    ] + make_edge_case_rows()

    result = dedup_lines(
        with_conflicting_columns(documents(spark, rows), "removed"),
        percent,
        block_lines,
    )
    assert_rows(
        result.select("doc_id", "text", "n_lines", "removed_lines"),
        reference_line_dedup(rows, percent),
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    def make_line(start: int, stop: int) -> str:
        return " ".join(f"w{number}" for number in range(start, stop))

    chained_lines = ["a b c d", "e d c b a a", "a b c d e f", "a b c x"]
    mixed_length_lines = [
        make_line(0, 80),
        make_line(0, 64),
        make_line(100, 181),
        make_line(100, 164),
        make_line(1000, 21_000),
        make_line(3000, 23_000),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, ["\n".join(chained_lines), "\n".join(mixed_length_lines), "\n \n\n "]
        ),
        "n_lines",
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert sorted(collect_rows(result, "doc_id", "removed_lines")) == [
        (0, [1, 2]),
        (1, [1, 5]),
        (2, []),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_lines(spark, texts):
    assert_rows(
        dedup_lines(documents(spark, texts)).select("doc_id", "text"),
        list(enumerate(texts)),
    )
