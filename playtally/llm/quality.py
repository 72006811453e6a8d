"""Rule-based quality filtering: drop non-prose lines, then drop documents that lose too much text as a result.

All rules are per-document column expressions, so there is no shuffle and no Python on the executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.frames import bind, unpack_with_results

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Phrases found in legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>=~^]{2,}"
_MENU_SEPARATOR_PATTERN = r"\|| [>»›→·•/] "


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratios are integer percentages so comparisons are exact; a value at the threshold passes."""

    min_words: int = 20
    repeat_window: int = 8  # n-gram size in words
    max_repeat_percent: int = (
        30  # share of a document's words covered by duplicate n-grams
    )
    max_separator_percent: int = (
        20  # menu separators per word, for lines with at least two separators
    )
    max_mark_run_percent: int = (
        30  # punctuation runs such as '!!' or '###' per word, for lines with at least two runs
    )
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = (
        30  # longer lines with a boilerplate phrase are treated as prose about the topic
    )
    max_lost_percent: int = (
        50  # share of a document's characters removed, excluding line breaks
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _duplicate_ngram_coverage(ngrams: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(start - F.get(starts, index - 1), F.lit(n)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    entries = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
    return F.when(all_distinct, 0).otherwise(
        bind(bind(F.sort_array(entries), find_duplicate_starts), count_covered_words)
    )


def _count_repeated_words(words: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)
    ngrams_expr = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, n))
    )
    return F.when(F.size(words) <= n, 0).otherwise(
        bind(ngrams_expr, lambda ngrams: _duplicate_ngram_coverage(ngrams, n))
    )


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the first rule in `LINE_RULES` that the line fails, or null if it is blank or passes them all."""

    def exceeds_density(pattern: str, max_percent: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)).cast("long") * 100 > F.greatest(
            max_percent * n_words, F.lit(100)
        )

    boilerplate_pattern = (
        "|".join(re.escape(phrase.lower()) for phrase in rules.boilerplate_phrases)
        or "(?!)"
    )
    return (
        F.when(n_words == 0, None)
        .when(
            exceeds_density(_MENU_SEPARATOR_PATTERN, rules.max_separator_percent),
            "navigation",
        )
        .when(
            (n_words <= rules.max_boilerplate_words)
            & F.lower(line).rlike(boilerplate_pattern),
            "boilerplate",
        )
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN)
            | exceeds_density(_PUNCTUATION_RUN_PATTERN, rules.max_mark_run_percent),
            "punctuation",
        )
    )


def _assess_line(line: Column, rules: QualityRules) -> Column:
    def build_assessment(n_words: Column) -> Column:
        failed_rule = _first_failed_rule(line, n_words, rules)
        return F.struct(
            line.alias("text"),
            (n_words > 0).alias("has_word"),
            failed_rule.alias("failed"),
        )

    return bind(F.size(_words(line)).cast("long"), build_assessment)


def _compute_quality_metrics(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    def count_chars(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failed"] == rule))

    non_blank_lines = F.filter(lines, lambda line: line["has_word"])["text"]
    counts = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
        "line_chars": count_chars(lines["text"]),
        "lost_chars": count_chars(
            F.filter(lines, lambda line: line["failed"].isNotNull())["text"]
        ),
    }
    clean_text = F.concat_ws(
        "\n", F.filter(lines, lambda line: line["failed"].isNull())["text"]
    )
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        clean_text.alias("clean_text"),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags to `docs`, replacing any existing columns with the same names.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` describe the original text, and
      `base_failed` flags text that is too short or too repetitive.
    - `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines` count the lines removed by each rule.
      Those lines account for `lost_chars` out of `line_chars`. `clean_text` is the remaining text.
    - `kept` is true unless `base_failed` is set or too much text was removed.

    Texts are never truncated. A null text is treated as empty and isn't kept. Rows are evaluated independently, so
    null ids and duplicate rows don't affect the result. Empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    assessed_lines = F.transform(
        F.split(text, "\n"), lambda line: _assess_line(line, rules)
    )
    metrics = bind(
        _words(text),
        lambda words: bind(
            assessed_lines,
            lambda lines: _compute_quality_metrics(text, words, lines, rules),
        ),
    )
    # Use a generator because predicate pushdown would copy a projection's expressions into downstream filters.
    with_metrics = docs.select(F.struct("*").alias("row"), F.inline(F.array(metrics)))

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (
        100 * F.col("lost_chars") <= rules.max_lost_percent * F.col("line_chars")
    )
    metric_cols = {name: F.col(name) for name in with_metrics.columns[1:]}
    return unpack_with_results(
        with_metrics, **metric_cols, base_failed=base_failed, kept=is_kept
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns and failing lines removed from `text`."""
    assessed = assess_quality(docs.select(F.struct("*").alias("row"), "text"), rules)
    return unpack_with_results(assessed.filter("kept"), text=F.col("clean_text"))
