import random
import re
from collections import Counter

from playtally.llm import plans
from playtally.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.helpers import assert_rows, plan_text, collect_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b\n", "<é> ", " \n", "😀 \t"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(90)))) for n in range(300)
    ] + make_edge_case_rows()
    result = assess_quality(with_conflicting_columns(documents(spark, rows), "n_words"))
    assert_rows(
        result.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *reference_base_metrics(text or "")) for doc_id, text in rows],
    )


def test_each_rule_removes_matching_lines(spark):
    valid_text = generate_text(random.Random(2), 60)
    valid_lines = [
        valid_text,
        "",
        "Call me. My number is 555 0100",
        "Either a | b holds, or not.",
        "Really?! Yes.",
        "这是一句话。",
    ]
    removed_by_rule = {
        "navigation": ["Home | About | Contact.", "Home > Shoes > Red."],
        "boilerplate": ["Copyright 2020. All Rights Reserved."],
        "punctuation": ["Latest news", "BUY!! NOW!! CHEAP!!", "win$$$ big### today."],
    }
    text = "\n".join(
        valid_lines + [line for lines in removed_by_rule.values() for line in lines]
    )
    row = assess_quality(documents(spark, [text])).first()
    assert row.kept and row.clean_text == "\n".join(valid_lines)
    assert {rule: row[f"n_{rule}_lines"] for rule in removed_by_rule} == {
        rule: len(lines) for rule, lines in removed_by_rule.items()
    }


def test_max_lost_percent_is_inclusive(spark):
    valid_text = generate_text(random.Random(3), 40)
    docs = documents(
        spark,
        [
            f"{valid_text}\n{'x' * len(valid_text)}",
            f"{valid_text}\n{'x' * (len(valid_text) + 1)}",
        ],
    )
    assert collect_rows(assess_quality(docs), "base_failed", "kept") == [
        (False, True),
        (False, False),
    ]
    assert (
        filter_by_quality(
            docs, QualityRules(max_lost_percent=51, boilerplate_phrases=())
        ).count()
        == 2
    )


def test_filter_preserves_columns_and_cleans_text(spark):
    valid_text = generate_text(random.Random(4), 40)
    docs = with_conflicting_columns(
        documents(spark, [f"menu\n{valid_text}", None, ""]), "kept", "clean_text"
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert collect_rows(filtered) == [
        (0, valid_text, *["extra"] * (len(docs.columns) - 2))
    ]
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_filter_decisions_match_quality_labels(spark, data_root):
    result = plans.quality_rules(spark, data_root / "sf0.01")
    assert not re.search("Python|Arrow|Exchange", plan_text(result))
    labelled = result.join(
        plans.table(spark, data_root / "sf0.01", "labels"), "doc_id"
    ).filter("n_words >= 20")
    confusion_matrix = Counter(collect_rows(labelled, "quality", "kept"))
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
