"""Dictionary encoding of the words in a batch of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import AnyStr, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from playtally.llm.arrays import numpy_to_list_array

_WORD_CACHE_SIZE = 2**17
_MAX_CACHED_WORD_LENGTH = 64

Result = TypeVar("Result")


def remembering(function: Callable[[AnyStr], Result]) -> Callable[[AnyStr], Result]:
    """Memoize a per-word function with a bounded LRU cache. Long words rarely repeat, so they bypass the cache."""
    cached = lru_cache(_WORD_CACHE_SIZE)(function)
    return lambda word: (
        cached(word) if len(word) <= _MAX_CACHED_WORD_LENGTH else function(word)
    )


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts, stored as a ragged array of indices into their distinct words."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Split texts on ASCII whitespace and dictionary-encode the words. `texts` must not contain nulls."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        )._without_empty()

    def _without_empty(self) -> EncodedTexts:
        empty_index = pc.index(self.distinct, "").as_py()
        if empty_index < 0:
            return self
        positions = np.flatnonzero(self.indices == empty_index)
        return EncodedTexts(
            self.distinct,
            np.delete(self.indices, positions),
            self.offsets - positions.searchsorted(self.offsets),
        )

    def respelled(self, replacements: pa.Array) -> EncodedTexts:
        """Replace each distinct word with its entry in `replacements`, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        return EncodedTexts(
            encoded.dictionary, encoded.indices.to_numpy()[self.indices], self.offsets
        )._without_empty()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.indices, minlength=len(self.distinct))

    def texts(self) -> pa.Array:
        """Decode each text by joining its words with single spaces."""
        return pc.binary_join(
            numpy_to_list_array(
                self.distinct.cast(pa.string()).take(self.indices), self.offsets
            ),
            " ",
        )
