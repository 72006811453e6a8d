"""BPE encoding and decoding with a tokenization DFA.

The DFA's transitions are labelled with tokens, and it accepts exactly the token sequences that BPE can produce
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). Each word has exactly one
accepted path, so encoding follows transitions instead of applying merges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import numpy_to_binary, binary_to_numpy, numpy_to_list_array
from playtally.llm.frames import Columns, map_partitions, map_slices, text_or_empty
from playtally.llm.vocabulary import CHAR_TO_BYTE, Vocabulary, split_into_chunks
from playtally.llm.words import remembering

TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = (
    2**19
)  # Below the default because token ids and labels use far more memory than the source text


def _assign_transition_columns(vocabulary: Vocabulary) -> tuple[list[int], list[int]]:
    """Assign each token a transition table column so that every merge gadget removes one contiguous range.

    A merge's gadget removes the transition for its right token, along with the transitions for tokens that later
    merges build by extending it. Each token's column is therefore followed by those of its extensions, latest first.
    Returns the column of each token and the range width of each merge.
    """
    spans = [1] * len(vocabulary.labels)
    offset_in_parent, widths = {}, []
    for left, right, merged in reversed(vocabulary.merges):
        offset_in_parent[merged] = spans[left]
        spans[left] += spans[merged]
        widths.append(spans[right])
    columns, next_column = [0] * len(spans), 0
    for token in range(len(spans)):
        if token not in offset_in_parent:
            columns[token], next_column = next_column, next_column + spans[token]
    for left, _, merged in vocabulary.merges:
        columns[merged] = columns[left] + offset_in_parent[merged]
    return columns, widths[::-1]


def _remove_transitions(state: array, start: int, stop: int) -> array:
    """Return a copy of `state` without the transitions in columns [start, stop)."""
    low = bisect_left(state, start)
    high = bisect_right(state, stop)
    return (
        state[:low]
        + array("i", [start] * (1 - low % 2) + [stop] * (1 - high % 2))
        + state[high:]
    )


class TokenAutomaton:
    """A tokenization DFA built from a vocabulary's merge rules.

    Each state is represented by its transition table row, stored as the sorted boundaries of the column ranges
    that have no transition. All transitions for a given token lead to the same state.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._columns, widths = _assign_transition_columns(vocabulary)
        self._byte_ids = vocabulary.byte_ids
        self._final_byte_ids = vocabulary.final_byte_ids
        # Before any merges, a single state accepts every sequence of single-byte tokens.
        self._start = array("i")
        self._targets = dict.fromkeys(
            [*self._byte_ids, *self._final_byte_ids], self._start
        )
        token_symbols = {token: (token,) for token in self._targets}
        for (left, right, merged), width in zip(vocabulary.merges, widths):
            if self.accepts([left, right]):
                self._add_gadget(left, right, merged, width)
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._index_spellings(token_symbols)

    def _add_gadget(self, left: int, right: int, merged: int, width: int) -> None:
        """Add a `merged` transition that replaces `left` then `right`, and disallow `right` after `left`."""
        self._targets[merged] = self._targets[right]
        column = self._columns[right]
        self._targets[left] = _remove_transitions(
            self._targets[left], column, column + width
        )

    def _index_spellings(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build a trie for longest-prefix token lookup, with fallback links to shorter matching tokens."""
        self._steps: dict[int, int] = {}
        self._longest = [-1]
        self._shorter, self._lengths = [-1] * len(self._columns), [0] * len(
            self._columns
        )
        for token, symbols in sorted(
            token_symbols.items(), key=lambda item: len(item[1])
        ):
            node = 0
            for symbol in symbols:
                parent = node
                node = self._steps.setdefault(
                    node * len(self._columns) + symbol, len(self._longest)
                )
                if node == len(self._longest):
                    self._longest.append(self._longest[parent])
            self._shorter[token], self._lengths[token], self._longest[node] = (
                self._longest[node],
                len(symbols),
                token,
            )

    def accepts(self, tokens: list[int]) -> bool:
        """Return whether `tokens` is exactly the BPE tokenization of the word it decodes to."""
        state = self._start
        for token in tokens:
            if (
                token not in self._targets
                or bisect_right(state, self._columns[token]) % 2
            ):
                return False
            state = self._targets[token]
        return True

    def path(self, word: bytes) -> list[int]:
        """Tokenize a non-empty word by finding its accepted path.

        Greedily takes the longest valid token and backtracks at dead ends. Only one accepted path reaches each
        position in the word, so no position is visited twice and the search runs in linear time.
        """
        trie_edges = self._steps
        columns = self._columns
        fallbacks = self._shorter
        lengths = self._lengths
        symbols = [self._byte_ids[byte] for byte in word]
        symbols[-1] = self._final_byte_ids[word[-1]]
        tokens = []
        state = self._start
        pos = 0
        num_symbols = len(symbols)
        vocab_size = len(columns)
        while pos < num_symbols:
            node, lookahead = 0, pos
            while lookahead < num_symbols and (
                child := trie_edges.get(node * vocab_size + symbols[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            token = self._longest[node]
            while token < 0 or bisect_right(state, columns[token]) % 2:
                if token < 0:
                    token = tokens.pop()
                    pos -= lengths[token]
                    state = self._targets[tokens[-1]] if tokens else self._start
                token = fallbacks[token]
            tokens.append(token)
            state = self._targets[token]
            pos = pos + lengths[token]
        return tokens


class _Encoder:
    """Encodes a task's document batches into document ids and packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = TokenAutomaton(vocabulary)
        self._split = vocabulary.splitter

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode_word = remembering(
            lambda word: array("I", self._automaton.path(word)).tobytes()
        )

        @remembering
        def encode_chunk(chunk: str) -> bytes:
            parts = self._split(chunk)
            return b"".join(
                [
                    encode_word(part) if isinstance(part, bytes) else array("I", [part])
                    for part in parts
                ]
            )

        for batch in batches:
            chunks, indices, offsets = split_into_chunks(batch["text"])
            data, byte_offsets = binary_to_numpy(
                pa.array(list(map(encode_chunk, chunks)), pa.binary()).take(indices)
            )
            yield batch["doc_id"], numpy_to_binary(
                data.view(np.uint32).astype(TOKEN_ID_DTYPE, copy=False),
                byte_offsets[offsets],
            )


class _Decoder:
    """Decodes packed token ids by looking up and joining their vocabulary labels."""

    def __init__(self, vocabulary: Vocabulary):
        labels = [label.encode() for label in vocabulary.labels]
        if vocabulary.decodes_to_bytes:
            for token, label in enumerate(vocabulary.labels):
                if all(char in CHAR_TO_BYTE for char in label):
                    labels[token] = bytes(map(CHAR_TO_BYTE.get, label))
        self._labels = pa.array(labels, pa.binary())
        self._separator = b"" if vocabulary.decodes_to_bytes else b" "

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = binary_to_numpy(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any() or data.view(TOKEN_ID_DTYPE).max(
            initial=0
        ) >= len(self._labels):
            raise ValueError("These are not packed token ids of this vocabulary.")
        labels = numpy_to_list_array(
            self._labels.take(data.view(TOKEN_ID_DTYPE)),
            offsets // TOKEN_ID_DTYPE.itemsize,
        )
        return pc.binary_join(labels, self._separator)


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document into one row of `doc_id` and `token_ids`, without a shuffle.

    Token ids are packed as little-endian uint32, the format that trainers memory-map. Texts are never truncated, and
    a null text produces no tokens. No special tokens are added, but a special token string in the text is encoded as
    that token. Null and duplicate document ids pass through; other columns are ignored. Empty input returns no rows.
    """
    encoder = _Encoder(Vocabulary.load(tokenizer_path))
    schema = "doc_id bigint, token_ids binary"
    return map_partitions(
        docs_df.select("doc_id", text_or_empty()), encoder, schema, _SLICE_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row of `doc_id` and packed `token_ids` into `doc_id` and the `decoded` text.

    Null decodes to an empty string and invalid UTF-8 to U+FFFD. An out-of-vocabulary token id raises an error.
    """
    decoder = _Decoder(Vocabulary.load(tokenizer_path))
    tokens_df = encoded_df.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    schema = "doc_id bigint, decoded binary"
    return _cast_decoded_to_string(
        map_slices(
            tokens_df,
            lambda batch: (batch["doc_id"], decoder(batch["token_ids"])),
            schema,
        )
    )


def encode_and_decode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the columns of `encode` and `decode` in a single pass: the model's input tokens and their text."""
    vocabulary = Vocabulary.load(tokenizer_path)
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (doc_ids, packed_ids, decoder(packed_ids))
            for doc_ids, packed_ids in encoder(batches)
        )

    schema = "doc_id bigint, token_ids binary, decoded binary"
    return _cast_decoded_to_string(
        map_partitions(
            docs_df.select("doc_id", text_or_empty()), round_trip, schema, _SLICE_BYTES
        )
    )
