"""Check token counting, encoding and decoding against the `tokenizers` library."""

import hashlib
import json
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from playtally.llm import bpe, plans
from playtally.llm.token_counts import PairMerger, count_tokens
from playtally.llm.vocabulary import Vocabulary
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.helpers import documents, make_edge_case_rows, with_conflicting_columns

# Whitespace variants, contractions, special tokens, casing and normalization edge cases, and recent Unicode additions.
PIECES = [
    *"aaabestΣσİẞ'  \n\r\t\x1c\x85\xa0 　é1²٣.!-=\0中😀",
    *[
        "é",
        "̣",
        "՘",
        "Ɤ",
        "࢘",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


@pytest.fixture(
    scope="module", params=[plans.COUNTING_TOKENIZER, plans.ENCODING_TOKENIZER]
)
def path(request) -> str:
    return plans.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(3000)]
    texts += [f"x{chr(code_point)}y {chr(code_point)}̣" for code_point in range(0x600)]
    texts += [
        "=" * 777,
        "ab" * 333,
        " " * 100,
        "".join(rng.choices("etaoinshr", k=5000)),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_token_counts_match_reference_tokenizer(spark, path, rows):
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(
            with_conflicting_columns(documents(spark, rows), "n_tokens"), path
        ),
        expected,
    )


def test_encode_and_decode_match_reference_tokenizer(spark, path, rows):
    tokenizer = Tokenizer.from_file(path)
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    expected = [
        (doc_id, pack_token_ids(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_rows(bpe.encode_and_decode(docs, path), expected)
    assert_rows(
        bpe.decode(bpe.encode(docs, path), path),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_decode_with_null_truncated_and_out_of_range_ids(spark):
    path = plans.tokenizer_path(plans.COUNTING_TOKENIZER)
    schema = "doc_id bigint, token_ids binary"
    partial_char_ids = Tokenizer.from_file(path).encode("😀").ids[:1]
    decoded = bpe.decode(
        frame(spark, [(1, None), (2, pack_token_ids(partial_char_ids))], schema), path
    )
    assert collect_rows(decoded) == [(1, ""), (2, "�")]
    with pytest.raises(Exception, match="not packed token ids"):
        bpe.decode(frame(spark, [(1, pack_token_ids([10**6]))], schema), path).collect()


def test_empty_tables(spark, path):
    assert count_tokens(documents(spark, []), path).isEmpty()
    assert bpe.encode_and_decode(documents(spark, []), path).isEmpty()
    assert collect_rows(count_tokens(documents(spark, [None]), path)) == [(0, 0, 0)]
    assert collect_rows(bpe.encode_and_decode(documents(spark, [None]), path)) == [
        (0, b"", "")
    ]


def random_vocabulary(rng: random.Random) -> Vocabulary:
    """Build a random BPE vocabulary over two byte values. Some merge rules may be unreachable."""
    token_strings, merges = {0: "0", 1: "1"}, []
    while len(merges) < 9:
        left, right = rng.choices(list(token_strings), k=2)
        if token_strings[left] + token_strings[right] not in token_strings.values():
            merges.append((left, right, len(token_strings)))
            token_strings[len(token_strings)] = (
                token_strings[left] + token_strings[right]
            )
    return Vocabulary(list(token_strings.values()), [0, 1], [0, 1], merges, None, True)


def reference_bpe_encode(vocabulary: Vocabulary, word: bytes) -> list[int]:
    tokens = list(word)
    for left, right, merged in vocabulary.merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe(seed):
    vocabulary = random_vocabulary(random.Random(seed))
    automaton = bpe.TokenAutomaton(vocabulary)
    sequences = [
        list(tokens) for tokens in product(range(len(vocabulary.labels)), repeat=3)
    ]
    words = [
        bytes(map(int, "".join(vocabulary.labels[token] for token in tokens)))
        for tokens in sequences
    ]
    expected = [reference_bpe_encode(vocabulary, word) for word in words]
    assert [automaton.accepts(tokens) for tokens in sequences] == [
        a == b for a, b in zip(sequences, expected)
    ]
    assert [automaton.path(word) for word in words] == expected
    assert PairMerger(vocabulary).surviving_symbols(words).tolist() == list(
        map(len, expected)
    )


def test_rejects_unsupported_normalizer(tmp_path, path):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalizers"):
        Vocabulary.load(tmp_path / "other.json")


def test_token_reports_match_reference_tokenizers(spark, data_root):
    folder = data_root / "sf0.001"
    docs = collect_rows(plans.table(spark, folder, "documents"), "doc_id", "text")
    counting_tokenizer, encoding_tokenizer = (
        Tokenizer.from_file(plans.tokenizer_path(name))
        for name in (plans.COUNTING_TOKENIZER, plans.ENCODING_TOKENIZER)
    )
    counts = [
        (doc_id, len(text.encode()), len(counting_tokenizer.encode(text).ids))
        for doc_id, text in docs
    ]
    assert_rows(
        plans.token_counts(spark, folder), [(*row, row[2] > 512) for row in counts]
    )

    def summarize_encoding(ids: list[int]) -> tuple:
        decoded = encoding_tokenizer.decode(ids, skip_special_tokens=False).encode()
        return (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    assert_rows(
        plans.bpe_round_trip(spark, folder),
        [
            (doc_id, *summarize_encoding(encoding_tokenizer.encode(text).ids))
            for doc_id, text in docs
        ],
    )
