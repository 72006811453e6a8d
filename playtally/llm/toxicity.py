"""Toxicity scoring of deobfuscated text.

The classifier is a sparse logistic regression on character n-grams of words. Each n-gram has two features: presence,
which suits slurs that are toxic in a text of any length, and density, which suits words that are harmless in
occasional use. Weights are non-negative, so benign words cannot offset an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    changes,
    list_array_to_numpy,
    numpy_to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from playtally.llm.deobfuscation import (
    WORDS_PER_BATCH,
    CharacterModel,
    TextRestorer,
    hash_char_ngrams,
    deobfuscate,
    to_padded_code_points,
)
from playtally.llm.frames import (
    Columns,
    map_partitions,
    map_slices,
    stored,
    text_or_empty,
)
from playtally.llm.words import EncodedTexts

MAX_EXAMPLES = 30_000
MAX_NGRAMS = 8_000

_SHORTEST_GRAM, _LONGEST_GRAM = 4, 9
_EXAMPLE_SLICE_BYTES = 2**19  # each byte produces about two n-grams
_MAX_DENSITY = 3.0  # occurrences per hundred words
_L1_PENALTY, _L2_PENALTY = 0.05, 0.01
_ADMISSIONS = 30
_ADMITTED_AT_ONCE = 10
_SWEEPS = 4


class _NgramOccurrences(NamedTuple):
    """Sparse text-by-n-gram density matrix in coordinate format, sorted by text and n-gram."""

    rows: np.ndarray
    grams: np.ndarray
    densities: np.ndarray


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their word indices, treating non-letters as spaces and collapsing repeated characters."""
    has_non_letters = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(words.filter(has_non_letters), r"\PL+", " ")
    codes, word_ids = to_padded_code_points(
        pc.replace_with_mask(words, has_non_letters, cleaned)
    )
    run_starts = changes(codes, word_ids)
    ngrams = islice(
        hash_char_ngrams(codes[run_starts], word_ids[run_starts], _LONGEST_GRAM),
        _SHORTEST_GRAM - 1,
        None,
    )
    hashes, word_ids = map(np.concatenate, zip(*ngrams))
    return hashes.view(np.int64), word_ids


def _count_occurrences(
    texts: EncodedTexts, ngram_ids: np.ndarray, word_ids: np.ndarray
) -> _NgramOccurrences:
    """Compute per-text n-gram densities from the n-gram ids of the distinct words."""
    per_word = np.bincount(word_ids, minlength=len(texts.distinct))
    positions = np.flatnonzero(per_word[texts.indices])
    rows = texts.offsets.searchsorted(positions, "right") - 1
    matched = texts.indices[positions]
    ngram_ids = ngram_ids[np.argsort(word_ids, kind="stable")][
        concat_ranges(lengths_to_offsets(per_word)[matched], per_word[matched])
    ]
    pairs, counts = np.unique(
        np.repeat(rows, per_word[matched]) << 32 | ngram_ids, return_counts=True
    )
    # Smooth by adding 100 to the word count, so one occurrence doesn't give a very short text a high density.
    densities = 100 * counts / (np.diff(texts.offsets)[pairs >> 32] + 100)
    return _NgramOccurrences(
        pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(densities, _MAX_DENSITY)
    )


def _match_selected_ngrams(restored: pa.Array, ngrams: pd.Index) -> _NgramOccurrences:
    texts, matches = EncodedTexts.of(restored), []
    for start in range(0, len(texts.distinct) + 1, WORDS_PER_BATCH):
        hashes, word_ids = _extract_ngrams(
            texts.distinct[start : start + WORDS_PER_BATCH]
        )
        ngram_ids = ngrams.get_indexer(hashes)
        matches.append((ngram_ids[ngram_ids >= 0], start + word_ids[ngram_ids >= 0]))
    return _count_occurrences(texts, *map(np.concatenate, zip(*matches)))


def _compute_score_test_sums(batch: pa.RecordBatch, toxic_rate: float) -> Columns:
    """Return each n-gram's score and variance sums for a score test of association between density and label."""
    texts = EncodedTexts.of(batch["restored"])
    hashes, word_ids = _extract_ngrams(texts.distinct)
    hash_ids, distinct = pd.factorize(hashes)
    rows, ngram_ids, densities = _count_occurrences(texts, hash_ids, word_ids)
    terms = densities * (
        batch["toxic"].to_numpy(zero_copy_only=False)[rows] - toxic_rate
    )
    return (
        distinct,
        np.bincount(ngram_ids, terms, len(distinct)),
        np.bincount(ngram_ids, terms**2, len(distinct)),
    )


def _select_ngrams(examples: DataFrame) -> pd.Index:
    """Select the n-grams most associated with toxic examples, in descending order of z-score."""
    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    schema = "gram bigint, excess double, variance double"
    sums = map_slices(
        examples,
        lambda batch: _compute_score_test_sums(batch, toxic_rate),
        schema,
        _EXAMPLE_SLICE_BYTES,
    )
    z_scores = sums.groupBy("gram").agg(
        F.round(F.try_divide(F.sum("excess"), F.sqrt(F.sum("variance"))), 6).alias("z")
    )
    # A single toxic example gives at most z = 1.
    selected = z_scores.where("z > 1.1").orderBy(F.desc("z"), "gram").limit(MAX_NGRAMS)
    return pd.Index(selected.toArrow()["gram"].to_numpy())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _build_feature_columns(
    examples: DataFrame, doc_ids: np.ndarray, ngrams: pd.Index
) -> DataFrame:
    """Build an inverted index from each n-gram (`cue`) to the examples that contain it.

    `rows` holds ascending indices into the sorted `doc_ids`, and `densities` the n-gram's density in each example.
    """

    def group_by_ngram(batch: pa.RecordBatch) -> Columns:
        occurrences = _match_selected_ngrams(batch["restored"], ngrams)
        order = np.argsort(occurrences.grams)
        rows, ngram_ids, densities = (column[order] for column in occurrences)
        rows = doc_ids.searchsorted(batch["doc_id"].to_numpy())[rows]
        offsets = run_offsets(ngram_ids)
        return (
            ngram_ids[offsets[:-1]],
            numpy_to_list_array(rows, offsets),
            numpy_to_list_array(densities, offsets),
        )

    def sort_by_row(batch: pa.RecordBatch) -> Columns:
        (rows, offsets), (densities, _) = list_array_to_numpy(
            batch["rows"]
        ), list_array_to_numpy(batch["densities"])
        order = np.argsort(offsets_to_segment_ids(offsets) << 32 | rows)
        return (
            batch["cue"],
            numpy_to_list_array(rows[order], offsets),
            numpy_to_list_array(densities[order], offsets),
        )

    schema = "cue int, rows array<int>, densities array<float>"
    names = ("rows", "densities")
    parts = (
        map_slices(examples, group_by_ngram, schema)
        .groupBy("cue")
        .agg(F.collect_list(F.struct(*names)).alias("parts"))
    )
    merged = parts.select(
        "cue", *(F.flatten(f"parts.{name}").alias(name) for name in names)
    )
    return stored(map_slices(merged, sort_by_row, schema))


def _select_top_features(
    feature_columns: DataFrame,
    labels: np.ndarray,
    probs: np.ndarray,
    is_inactive: np.ndarray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the next features to add to the active set, best first, with their row indices and values.

    Features are scored on the executors, and only the top ones are collected. Feature `2 * i` is the presence of
    n-gram `i`, and feature `2 * i + 1` is its density.
    """

    def select_batch_candidates(batch: pa.RecordBatch) -> Columns:
        (rows, offsets), (densities, _) = list_array_to_numpy(
            batch["rows"]
        ), list_array_to_numpy(batch["densities"])
        residuals = (labels - probs)[rows]
        variances = (probs * (1 - probs))[rows]
        gradients = (
            np.add.reduceat([residuals, densities * residuals], offsets[:-1], axis=1)
            - _L1_PENALTY
        )
        hessians = (
            np.add.reduceat([variances, densities**2 * variances], offsets[:-1], axis=1)
            + 1
        )
        features = np.add.outer([0, 1], 2 * batch["cue"].to_numpy()).ravel()
        scores = (gradients / np.sqrt(hessians)).ravel() * is_inactive[features]
        top_indices = np.lexsort((features, -scores))[:_ADMITTED_AT_ONCE]
        top_columns = batch.take(top_indices % len(batch))
        return (
            features[top_indices],
            scores[top_indices],
            top_columns["rows"],
            top_columns["densities"],
        )

    candidates = map_slices(
        feature_columns,
        select_batch_candidates,
        "feature int, promise double, rows array<int>, densities array<float>",
    )
    top = (
        candidates.orderBy(F.desc("promise"), "feature")
        .limit(_ADMITTED_AT_ONCE)
        .toArrow()
    )
    selected = {}
    for feature, rows, densities in zip(
        top["feature"].to_pylist(), top["rows"], top["densities"]
    ):
        densities = densities.values.to_numpy()
        selected[feature] = rows.values.to_numpy(), (
            densities if feature % 2 else np.ones_like(densities)
        )
    return selected


def _fit_weights(
    feature_columns: DataFrame, labels: np.ndarray, ngram_count: int
) -> tuple[np.ndarray, float]:
    """Fit each n-gram's presence and density weights, and the bias, by coordinate descent with an elastic net penalty.

    Features are added to the active set greedily, a few at a time, which leaves out those made redundant by a
    stronger correlated feature. Only the selected features are collected from `feature_columns`.
    """
    weights = np.zeros(2 * ngram_count)
    bias = 0.0
    margins = np.zeros(len(labels))
    active_set = {}
    for _ in range(_ADMISSIONS):
        new_features = _select_top_features(
            feature_columns, labels, _sigmoid(margins), weights == 0
        )
        active_set |= new_features
        for _ in range(_SWEEPS):
            for feature in [*np.flatnonzero(weights), *new_features]:
                rows, values = active_set[feature]
                row_probs = _sigmoid(margins[rows])
                gradient = (
                    values @ (labels[rows] - row_probs)
                    - _L1_PENALTY
                    - _L2_PENALTY * weights[feature]
                )
                hessian = values**2 @ (row_probs * (1 - row_probs)) + _L2_PENALTY
                step = np.clip(gradient / hessian, max(-weights[feature], -1), 1)
                weights[feature] += step
                margins[rows] += step * values
            probs = _sigmoid(margins)
            step = np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1), -1, 1)
            bias, margins = bias + step, margins + step
    return weights.reshape(-1, 2), float(bias)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and weighted n-grams (`cues`) for scoring. `MAX_NGRAMS` bounds its size."""

    characters: CharacterModel
    cues: pd.Index
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Fit the character model on all `docs`, and the classifier on a sample of up to `max_examples` labelled ones.

        `labels` has `doc_id` and `toxic` (0 or 1). Documents are sampled by a hash of their id. Labels with a null
        field or no matching document are ignored. Duplicate ids are merged into one example, using the highest label
        and the last text in sort order. With no training examples, every text scores 0.5.
        """
        char_model = CharacterModel.fit(docs)
        doc_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg((F.max("toxic") > 0).alias("toxic"))
        )
        matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sample = F.broadcast(
            stored(
                matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                    max_examples
                )
            )
        )
        restored = deobfuscate(
            docs.select("doc_id", "text").join(sample, "doc_id", "left_semi"),
            char_model,
        )
        examples = stored(
            restored.groupBy("doc_id")
            .agg(F.max("restored").alias("restored"))
            .join(sample, "doc_id")
        )
        ngrams = _select_ngrams(examples)

        labelled = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
        feature_columns = _build_feature_columns(
            examples, labelled["doc_id"].to_numpy(), ngrams
        )
        weights, bias = _fit_weights(
            feature_columns, labelled["toxic"].to_numpy().astype(float), len(ngrams)
        )
        is_nonzero = weights.any(axis=1)
        return cls(char_model, ngrams[is_nonzero], weights[is_nonzero], bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of toxicity, for each row of `docs`, without a shuffle.

        The score uses the full text and depends on nothing else. Null or empty text gets the lowest score. Null and
        duplicate ids pass through; other columns are ignored. Empty input returns no rows.
        """
        char_model, ngrams, (presence_weights, density_weights), bias = (
            self.characters,
            self.cues,
            self.weights.T,
            self.bias,
        )

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            restorer = TextRestorer(char_model)
            for batch in batches:
                rows, ngram_ids, densities = _match_selected_ngrams(
                    restorer(batch["text"]), ngrams
                )
                weighted_sums = np.bincount(
                    rows,
                    presence_weights[ngram_ids]
                    + density_weights[ngram_ids] * densities,
                    len(batch),
                )
                yield batch["doc_id"], _sigmoid(bias + weighted_sums)

        return map_partitions(
            docs.select("doc_id", text_or_empty()),
            score_batches,
            "doc_id bigint, score double",
        )
