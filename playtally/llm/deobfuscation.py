"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each suspicious word is treated as a lattice in which a character can be decoded as a letter, deleted or kept, each
at a cost. The Viterbi algorithm finds the lowest-cost decoding under those costs and a character-level language
model of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from playtally.llm.arrays import changes, lengths_to_offsets, offsets_to_segment_ids
from playtally.llm.frames import Columns, map_partitions, text_or_empty
from playtally.llm.sketches import HashCounts, CountTable, extend_hash
from playtally.llm.words import EncodedTexts, remembering

MODEL_ORDER = 4
WORDS_PER_BATCH = 2**12  # Number of words whose n-grams are held in memory at once

# Maps digits and symbols to the letters they commonly replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Placeholder for the spaces in a spaced-out word, so that it is decoded as a single word.
_JOINER = "␣"
# Characters inserted between the letters of a word: punctuation, a soft hyphen and a zero-width space.
_SEPARATORS = "._*~-\u00ad\u200b" + _JOINER

# Channel costs, as negative log probabilities.
_LEET_COST = 1.5
_SEPARATOR_COST = 0.7
_REPEAT_COST = 1.0
_SYMBOL_COST = 7.0  # Cost of keeping a literal symbol inside a word
_SMOOTHING = 4.0
_COST_CACHE_SIZE = 2**17

_SYMBOLS = "".join(LEET_SUBSTITUTIONS) + _SEPARATORS.replace("-", "") + "-"
_OBFUSCATION_PATTERN = rf"\pL[{_SYMBOLS}]+\pL|[0-9@$!|+]\pL|\pL[0-9@$+]|{_JOINER}"
_SPACED_LETTERS_PATTERN = r"(?:[\p{L}0-9@$!] {1,2}){2,}[\p{L}0-9@$!]"
_SPACED_WORD_PATTERN = regex.compile(
    rf"(?<![\p{{L}}\p{{N}}@$!']){_SPACED_LETTERS_PATTERN}(?![\p{{L}}\p{{N}}@$])"
)
_SURROUNDING_PUNCTUATION_PATTERN = regex.compile(
    r"([^\p{L}\p{N}@$!|+]*)(.*?)((?<=[\p{L}\p{N}@$+])[^\p{L}\p{N}@$+]*|)", regex.DOTALL
)


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides, and return the code points and the word index of each."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    word_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    )
    return np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64), word_ids


def hash_char_ngrams(
    code_points: np.ndarray, word_ids: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and word indices of the within-word character n-grams, for n from 1 to `max_order`."""
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(max_order):
        hashes = extend_hash(hashes[:-1], code_points[offset:])
        in_word = word_ids[: len(hashes)] == word_ids[offset:]
        yield hashes[in_word], word_ids[offset:][in_word]


def _count_char_ngrams(texts: pa.Array) -> HashCounts:
    words = EncodedTexts.of(texts)
    trimmed = pc.utf8_trim(pc.utf8_lower(words.distinct), ".,;:!?\"'()")
    is_alpha = pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
    alpha_words = trimmed.filter(is_alpha)
    counts = words.counts()[is_alpha]
    for start in range(0, len(alpha_words), WORDS_PER_BATCH):
        code_points, word_ids = to_padded_code_points(
            alpha_words[start : start + WORDS_PER_BATCH]
        )
        (unigrams, _), *higher_orders = hash_char_ngrams(
            code_points, start + word_ids, MODEL_ORDER
        )
        # A word's leading space is context only. Every other character counts toward the empty context.
        unigram_counts = np.where(changes(word_ids), 0, counts[start + word_ids])
        yield np.zeros(1, np.uint64), unigram_counts.sum(keepdims=True)
        yield unigrams, unigram_counts
        yield from (
            (hashes, counts[ngram_word_ids]) for hashes, ngram_word_ids in higher_orders
        )


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character n-gram model of lowercase words, with spaces marking word boundaries."""

    counts: CountTable

    @classmethod
    def fit(cls, docs_df: DataFrame) -> CharacterModel:
        """Fit the model on all alphabetic words in the corpus, after trimming surrounding punctuation."""
        return cls(CountTable.over(docs_df, _count_char_ngrams))

    def _count(self, ngram: str) -> float:
        return float(self.counts[reduce(extend_hash, map(ord, ngram), 0)])

    def cost(self, context: str, char: str) -> float:
        """Return the negative log probability of `char` given `context`."""
        prob = 1 / 64
        for start in reversed(range(len(context) + 1)):
            total = self._count(context[start:])
            prob = (
                min(self._count(context[start:] + char), total) + _SMOOTHING * prob
            ) / (total + _SMOOTHING)
        return -math.log(prob)


def _candidate_substitutions(char: str, context: str) -> Iterator[tuple[str, float]]:
    """Yield the lattice edges for an observed character as (replacement, channel cost) pairs."""
    letters, cost = (
        (char, 0.0)
        if char.isalpha()
        else (LEET_SUBSTITUTIONS.get(char, ""), _LEET_COST)
    )
    for letter in letters:
        yield letter, cost
    if context[-1] in letters:
        yield "", _REPEAT_COST
    if char in _SEPARATORS:
        yield "", _SEPARATOR_COST
    if not char.isalpha():
        yield (" ", 0.0) if char == _JOINER else (char, _SYMBOL_COST)


def viterbi(word: str, model_cost: Callable[[str, str], float]) -> str:
    """Return the lowest-cost decoding of a lowercase word.

    States are language model contexts. The model treats a literal symbol as a word boundary.
    """
    # Maps each context to its minimum cost and the corresponding path, stored as a linked list.
    paths: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
    for char in word:
        next_paths: dict[str, tuple[float, tuple]] = {}
        for context, (cost, path) in paths.items():
            for output, channel_cost in _candidate_substitutions(char, context):
                total, next_context = cost + channel_cost, context
                if output.isalpha():
                    total = total + model_cost(context, output)
                    next_context = (context + output)[1 - MODEL_ORDER :]
                elif output and context != " ":
                    total = total + model_cost(context, " ")
                    next_context = " "
                if (
                    next_context not in next_paths
                    or total < next_paths[next_context][0]
                ):
                    next_paths[next_context] = total, (output, path)
        paths = next_paths

    best_context = min(
        paths,
        key=lambda context: paths[context][0]
        + (context != " ") * model_cost(context, " "),
    )
    outputs, path = [], paths[best_context][1]
    while path:
        output, path = path
        outputs.append(output)
    return "".join(reversed(outputs))


def _transform_where(
    values: pa.Array, mask: pa.Array, func: Callable[[str], str]
) -> pa.Array:
    replacements = pa.array(
        list(map(func, values.filter(mask).to_pylist())), values.type
    )
    return pc.replace_with_mask(values, mask, replacements)


class TextRestorer:
    """Deobfuscates batches of text within one task, caching the decoding of each suspicious word."""

    def __init__(self, model: CharacterModel):
        self._cost = lru_cache(_COST_CACHE_SIZE)(model.cost)
        self._restored = remembering(self._restore_word)

    def _restore_word(self, word: str) -> str:
        prefix, core, suffix = _SURROUNDING_PUNCTUATION_PATTERN.fullmatch(word).groups()
        core = viterbi(core, self._cost) if any(map(str.isalpha, core)) else core
        return (prefix + core + suffix).replace(_JOINER, " ")

    def __call__(self, texts: pa.Array) -> pa.Array:
        def join_spaced_letters(text: str) -> str:
            return _SPACED_WORD_PATTERN.sub(
                lambda match: _JOINER.join(match[0].split()), text
            )

        has_spaced_word = pc.match_substring_regex(
            texts, rf"(^|[^\pL\pN@$!']){_SPACED_LETTERS_PATTERN}($|[^\pL\pN@$])"
        )
        words = EncodedTexts.of(
            _transform_where(texts, has_spaced_word, join_spaced_letters)
        )
        lowercased = pc.utf8_lower(words.distinct)
        is_suspicious = pc.match_substring_regex(
            lowercased, _OBFUSCATION_PATTERN
        ).to_numpy(zero_copy_only=False)
        chars, word_ids = to_padded_code_points(lowercased)
        # Also flag tripled letters; doubled letters are ordinary spelling.
        is_suspicious[
            word_ids[2:][
                (chars[2:] == chars[1:-1])
                & (chars[2:] == chars[:-2])
                & (chars[2:] >= ord("a"))
            ]
        ] = True
        return words.respelled(
            _transform_where(lowercased, pa.array(is_suspicious), self._restored)
        ).texts()


def deobfuscate(docs_df: DataFrame, model: CharacterModel) -> DataFrame:
    """Return `doc_id` and the `restored` text, lowercased and whitespace-normalized, for each row of `docs_df`.

    Texts and words are never truncated, and a null text becomes an empty string. Null and duplicate ids pass
    through; other columns are ignored. Empty input returns no rows.
    """

    def restore_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        restorer = TextRestorer(model)
        return ((batch["doc_id"], restorer(batch["text"])) for batch in batches)

    return map_partitions(
        docs_df.select("doc_id", text_or_empty()),
        restore_partition,
        "doc_id bigint, restored string",
    )
