"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library, and their pre-tokenization."""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from playtally.llm.arrays import numpy_to_binary, binary_to_numpy

# Supported split patterns: one keeps whitespace, the other drops it. See `split_into_chunks` for their shared invariant.
_SPACE_PREFIXED_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers allowed with the second pattern, which is unaffected by collapsing whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Up to the end of Cyrillic, all recent Unicode versions agree on character classes, case mappings and normalization.
_UNICODE_VERSION_SENSITIVE_PATTERN = re.compile("[^\x00-\u052f]")


def _build_char_to_byte() -> dict[str, int]:
    """Map token label characters to bytes. Visible bytes keep their code point; the rest are assigned from U+0100."""
    spare_code_points = iter(range(256, 512))
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(spare_code_points)
        ): byte
        for byte in range(256)
    }


CHAR_TO_BYTE = _build_char_to_byte()


def split_into_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts into chunks that can be tokenized independently, deduplicated so that each is tokenized once.

    Both split patterns end a pre-token before a space that is followed by a non-whitespace character.
    Returns the distinct chunks, and the texts as a ragged array of indices into them.
    """
    data, offsets = binary_to_numpy(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[~_MAY_BEGIN_SPACE[data[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = numpy_to_binary(data, boundaries).view(pa.string()).dictionary_encode()
    distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct, chunks.indices.to_numpy(), np.searchsorted(boundaries, offsets)


@dataclass(frozen=True)
class Splitter:
    """Extracts special tokens, then normalizes and pre-tokenizes the text between them.

    Python and `tokenizers` ship different Unicode versions. Text on which they might disagree falls back to the
    tokenizer file's own normalizer and pre-tokenizer, which are several times slower.
    """

    pattern: regex.Pattern
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    special_ids: dict[str, int]

    def __call__(self, text: str) -> list[bytes | int]:
        """Return the pre-tokens as UTF-8 bytes, with special tokens replaced by their ids."""
        for special_token in self.special_ids:
            if special_token in text:
                return self._around_specials(text)
        return self._words(text)

    def _words(self, text: str) -> list[bytes]:
        if _UNICODE_VERSION_SENSITIVE_PATTERN.search(text):
            normalized = (
                self.normalizer.normalize_str(text)
                if self.normalizer is not None
                else text
            )
            return [
                bytes(map(CHAR_TO_BYTE.get, word))
                for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        if self.normalizer is not None:
            # `tokenizers` lowercases character by character, so a capital sigma never becomes a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [word.encode() for word in self.pattern.findall(text)]

    def _around_specials(self, text: str) -> list[bytes | int]:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        parts = regex.split(f"({'|'.join(map(regex.escape, longest_first))})", text)
        pre_tokens: list[bytes | int] = []
        for index, part in enumerate(parts):
            pre_tokens += [self.special_ids[part]] if index % 2 else self._words(part)
        return pre_tokens


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise ValueError(f"Unsupported tokenizer: {reason}.")


def _steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _load_pre_tokenizer(spec: dict) -> Splitter:
    *splits, byte_level = _steps(spec["pre_tokenizer"], "pretokenizers") or [{}]
    _require(
        byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"],
        "it must work on plain bytes",
    )
    word_splits = [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    _require(
        splits == ([] if byte_level["use_regex"] else word_splits),
        "its split pattern is unknown",
    )
    normalizers = _steps(spec["normalizer"], "normalizers")
    _require(
        not normalizers
        or (normalizers == _LOWERCASE_NORMALIZERS and splits == word_splits),
        "its normalizers are unknown",
    )
    for token in spec["added_tokens"]:
        options = (
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        _require(
            not any(options) and " " not in token["content"],
            "added tokens must be literal and have no spaces",
        )
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokenizer = Tokenizer.from_str(
        json.dumps(spec | {"added_tokens": [], "model": {"vocab": {}, "merges": []}})
    )
    pattern = regex.compile(
        _WORD_SPLIT_PATTERN if splits else _SPACE_PREFIXED_SPLIT_PATTERN
    )
    return Splitter(pattern, tokenizer.normalizer, tokenizer.pre_tokenizer, special_ids)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables. Their size depends on the tokenizer file, not on the corpus."""

    labels: list[str]  # indexed by token id
    byte_ids: list[int]  # token id of each single byte
    final_byte_ids: list[int]  # token id of each single byte at the end of a pre-token
    merges: list[tuple[int, int, int]]  # (left, right, merged) token ids, in rank order
    splitter: Splitter
    decodes_to_bytes: bool  # if false, decoding joins the labels with spaces

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file. Raises ValueError for unsupported features that would change the output."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, decoder = spec["model"], spec["decoder"]
        options = (
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        _require(
            model["type"] == "BPE" and not any(options), "its model must be plain BPE"
        )
        _require(
            decoder is None or decoder["type"] == "ByteLevel", "its decoder is unknown"
        )
        splitter = _load_pre_tokenizer(spec)

        ids = model["vocab"] | splitter.special_ids
        suffix = model.get("end_of_word_suffix") or ""
        _require(
            sorted(ids.values()) == list(range(len(ids))), "its ids must have no gaps"
        )
        _require(
            all(c in ids and c + suffix in ids for c in CHAR_TO_BYTE),
            "every byte must have a token",
        )
        byte_ids, final_byte_ids = (
            [ids[c + end] for c in CHAR_TO_BYTE] for end in ("", suffix)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        defined_ids = {*byte_ids, *final_byte_ids}
        for left, right, merged in merges:
            _require(
                left in defined_ids
                and right in defined_ids
                and merged not in defined_ids,
                "merges must build on earlier ones",
            )
            defined_ids.add(merged)
        return cls(
            sorted(ids, key=ids.get),
            byte_ids,
            final_byte_ids,
            merges,
            splitter,
            decoder is not None,
        )
