"""Detect benchmark items in training documents, including edited copies, using seed-and-extend alignment.

Seeds are the rare word n-grams of each item. Rarity is the probability of the n-gram occurring by chance, given the
corpus frequencies of its words, so an item that has leaked into many documents keeps its seeds. Passages around seed
hits are joined to the items with those seeds, and each pair is scored with a word-level Smith-Waterman alignment.
Neither the documents nor the benchmark are broadcast, and only passages around seed hits are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    list_array_to_numpy,
    numpy_to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from playtally.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    document_key,
    map_slices,
    stored,
    text_or_empty,
)
from playtally.llm.sketches import BloomFilter, HashCounts, CountTable, extend_hash
from playtally.llm.words import EncodedTexts
from playtally.operators.lookup import LookupJoin, join_lookup

MATCH, MISMATCH, GAP = 2, -1, -1

_POSITION_KEY = (*DOCUMENT_KEY, "start")


@dataclass(frozen=True)
class ContaminationRules:
    """Seed selection settings and alignment score thresholds. Scores are in units of exactly matching words."""

    seed_words: int = 3
    max_seed_chance: float = 1e-8  # Probability per corpus position
    item_share: float = 0.5  # Score threshold as a fraction of the item's word count
    least_words: int = (
        8  # Lower bound on the threshold; shorter items must match in full
    )
    enough_words: int = 13  # Upper bound on the threshold


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best Smith-Waterman score and the end position of that alignment in the passage.

    The matrix is filled row by row. With a linear gap penalty, gaps along a row reduce to a running maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _normalize_words(texts: pa.Array) -> EncodedTexts:
    """Split texts into lowercase words with punctuation removed."""
    words = EncodedTexts.of(texts)
    lowercased = pc.utf8_lower(words.distinct)
    has_punctuation = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_punctuation), r"[^\pL\pN\pM]+", ""
    )
    return words.respelled(pc.replace_with_mask(lowercased, has_punctuation, stripped))


def _count_words(texts: pa.Array) -> HashCounts:
    words = _normalize_words(texts)
    yield words.hashes(), words.counts()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = _normalize_words(texts)
    return words.hashes()[words.indices], words.offsets.astype(np.int64)


def _ngram_slices(values: np.ndarray, ngram_size: int) -> list[np.ndarray]:
    """Return shifted views of a flat array, where view `i` holds element `i` of every n-gram."""
    num_ngrams = max(len(values) - ngram_size + 1, 0)
    return [values[start : start + num_ngrams] for start in range(ngram_size)]


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = 0
    for column in _ngram_slices(words, ngram_size):
        hashes = extend_hash(hashes, column)
    return hashes


def _deduplicate_items(benchmark_df: DataFrame) -> DataFrame:
    """Deduplicate items by normalized `item_words`, keeping the smallest `item_id` and adding the hash key `item`."""

    def tokenize(batch: pa.RecordBatch) -> Columns:
        words, offsets = _hash_words(batch["text"])
        return batch["item_id"], numpy_to_list_array(words.view(np.int64), offsets)

    words_df = map_slices(
        benchmark_df.select("item_id", text_or_empty()),
        tokenize,
        "item_id bigint, words array<bigint>",
    )
    distinct_df = words_df.groupBy(F.col("words").alias("item_words")).agg(
        F.min("item_id").alias("item_id")
    )
    return stored(distinct_df.withColumn("item", F.xxhash64("item_words")))


def _select_seeds(
    items_df: DataFrame, word_counts: CountTable, rules: ContaminationRules
) -> DataFrame:
    """Return each `seed` with the uncapped list of `items` that use it and a hash key `owners` for that list.

    Besides the rare n-grams, seeds include the rarest n-gram of each item and of every `enough_words` window, so a
    verbatim copy is found even if all its words are common. An item's seeds don't depend on other items.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        words, offsets = list_array_to_numpy(batch["item_words"])
        words = words.view(np.uint64)
        item_rows = _ngram_slices(offsets_to_segment_ids(offsets), rules.seed_words)
        word_probs = (word_counts[words].astype(float) + 1) / (word_counts.total + 1)
        probs = np.prod(_ngram_slices(word_probs, rules.seed_words), axis=0)
        in_item = item_rows[0] == item_rows[-1]
        hashes = _hash_ngrams(words, rules.seed_words).view(np.int64)
        return (
            hashes[in_item],
            batch["item"].take(item_rows[0][in_item]),
            np.flatnonzero(in_item),
            probs[in_item],
        )

    ngrams_df = map_slices(
        items_df,
        extract_ngrams,
        "seed bigint, item bigint, place bigint, chance double",
    )
    rarest = F.min(F.struct("chance", "seed"))
    item_window = Window.partitionBy("item").orderBy("place")
    lookahead = rules.enough_words - rules.seed_words
    sliding_window = item_window.rowsBetween(0, lookahead)
    full_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    selected_seeds = F.array(
        F.when(F.col("chance") <= rules.max_seed_chance, F.col("seed")),
        rarest.over(full_window)["seed"],
        F.when(
            F.count("*").over(sliding_window) > lookahead,
            rarest.over(sliding_window)["seed"],
        ),
    )
    return (
        ngrams_df.withColumn("chosen", selected_seeds)
        .select("item", F.explode(F.array_compact("chosen")).alias("seed"))
        .groupBy("seed")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("owners", F.xxhash64("items"))
    )


def _extract_candidate_passages(
    docs_df: DataFrame, seed_filter: BloomFilter, ngram_size: int, margin: int
) -> DataFrame:
    """Return one passage per `margin`-word window with Bloom filter hits: the hits and the words within `margin`.

    This bounds passage length even if a document contains the entire benchmark.
    """

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words, offsets = _hash_words(batch["text"])
        ngrams = _hash_ngrams(words, ngram_size)
        hits = seed_filter.find(ngrams)
        hits = hits[hits + ngram_size <= offsets[offsets.searchsorted(hits, "right")]]
        doc_rows = offsets.searchsorted(hits, "right") - 1
        hit_offsets = run_offsets(
            doc_rows, (hits - offsets[doc_rows]) // max(margin, 1)
        )
        doc_rows = doc_rows[hit_offsets[:-1]]
        starts = np.maximum(hits[hit_offsets[:-1]] - margin, offsets[doc_rows])
        lengths = (
            np.minimum(hits[hit_offsets[1:] - 1] + margin, offsets[doc_rows + 1])
            - starts
        )
        passages = numpy_to_list_array(
            words[concat_ranges(starts, lengths)].view(np.int64),
            lengths_to_offsets(lengths),
        )
        keys = (batch[name].take(doc_rows) for name in DOCUMENT_KEY)
        return (
            *keys,
            starts - offsets[doc_rows],
            passages,
            numpy_to_list_array(ngrams[hits].view(np.int64), hit_offsets),
        )

    schema = "doc_order bigint, text_hash bigint, start bigint, words array<bigint>, seeds array<bigint>"
    return stored(
        map_slices(
            docs_df.select(*document_key(), text_or_empty()), extract_passages, schema
        )
    )


def _pairs(passages_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Pair each passage key with every `item` that has a seed in the passage. Both joins salt their hot keys.

    Seeds from text shared by several items have the same `owners` key, so a passage is joined to that item set once
    rather than once per seed.
    """
    hits_df = passages_df.select(
        *_POSITION_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    matched_df = join_lookup(hits_df, seeds_df.select("seed", "owners"), "seed").filter(
        "owners IS NOT NULL"
    )
    passage_owners_df = stored(matched_df.select(*_POSITION_KEY, "owners").distinct())
    owner_items_df = (
        seeds_df.select("owners", "items")
        .distinct()
        .select("owners", F.explode("items").alias("item"))
    )
    return stored(
        join_lookup(passage_owners_df, owner_items_df, "owners")
        .select(*_POSITION_KEY, "item")
        .distinct()
    )


def _align_pairs(batch: pa.RecordBatch) -> Columns:
    """Align each item-passage pair, reusing the result for items that differ only in words the passage lacks."""
    scores, starts, stops, cache = [], [], [], {}
    for item, passage, passage_start in zip(
        batch["item_words"], batch["words"], batch["start"].to_pylist()
    ):
        item = item.values.to_numpy()
        passage = passage.values.to_numpy()
        shared_positions = np.flatnonzero(np.isin(item, passage))
        cache_key = (
            passage.tobytes(),
            item[shared_positions].tobytes(),
            np.diff(shared_positions).tobytes(),
        )
        if cache_key not in cache:
            score, match_end = align(item, passage)
            cache[cache_key] = (
                score,
                match_end - align(item[::-1], passage[:match_end][::-1])[1],
                match_end,
            )
        score, match_start, match_end = cache[cache_key]
        scores.append(score)
        starts.append(passage_start + match_start)
        stops.append(passage_start + match_end)
    ids = (batch[name] for name in (*DOCUMENT_KEY, "item_id"))
    return *ids, pc.list_value_length(batch["item_words"]), scores, starts, stops


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the alignments that meet the score threshold, at most one per passage and item."""
    items_df = _deduplicate_items(benchmark_df)
    seeds_df = stored(
        _select_seeds(items_df, CountTable.over(docs_df, _count_words), rules)
    )
    # In a positive-scoring alignment, gap penalties can't exceed the match score, which bounds its span.
    margin = (items_df.agg(F.max(F.size("item_words"))).first()[0] or 0) * (
        1 + MATCH // -GAP
    )
    passages_df = _extract_candidate_passages(
        docs_df, BloomFilter.of(seeds_df, "seed"), rules.seed_words, margin
    )

    pairs_df = _pairs(passages_df, seeds_df)
    with_items_df = LookupJoin.salted_for(pairs_df.select("item")).join(
        pairs_df, items_df, "item"
    )
    # Sort-merge join the passages last, so each is shuffled only once and its items end up in adjacent rows.
    sequences_df = with_items_df.join(passages_df.hint("merge"), list(_POSITION_KEY))
    schema = "doc_order bigint, text_hash bigint, item_id bigint, n_words int, score int, start bigint, stop bigint"
    aligned_df = map_slices(sequences_df.drop("seeds"), _align_pairs, schema)
    min_words = F.greatest(
        F.col("n_words") * rules.item_share, F.lit(rules.least_words)
    )
    return stored(
        aligned_df.filter(
            F.col("score")
            >= MATCH * F.least(min_words, "n_words", F.lit(rules.enough_words))
        )
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the best alignment (nulls if none) for each row of `docs_df`.

    The alignment columns are `item_id`, `score`, `similarity` (the score as a fraction of the item's maximum) and
    the zero-based word range [`first_word`, `end_word`). Ties go to the smallest item id, which also represents
    items with identical words. `benchmark_df` must have `item_id` and `text`.

    Case and punctuation are ignored, and texts are never truncated. Documents and items that are null or shorter
    than a seed never match. Duplicate rows get identical results, null ids pass through, and other columns are
    ignored. Empty input returns no rows, and an empty benchmark flags nothing.
    """
    alignment = F.struct(
        "item_id",
        "score",
        (F.col("score") / (MATCH * F.col("n_words"))).alias("similarity"),
        F.col("start").alias("first_word"),
        F.col("stop").alias("end_word"),
    )
    best_alignment = F.min(F.struct(-F.col("score"), alignment.alias("alignment")))[
        "alignment"
    ].alias("best")
    matches_df = (
        _find_benchmark_matches(docs_df, benchmark_df, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(best_alignment)
    )
    joined_df = docs_df.select("doc_id", *document_key()).join(
        matches_df, list(DOCUMENT_KEY), "left"
    )
    return joined_df.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), "best.*"
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    keyed_df = docs_df.select(*document_key(), F.struct("*").alias("row"))
    return keyed_df.join(
        _find_benchmark_matches(docs_df, benchmark_df, rules),
        list(DOCUMENT_KEY),
        "left_anti",
    ).select("row.*")
