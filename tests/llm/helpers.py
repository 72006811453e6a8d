"""Builders for small test corpora. All texts are synthetic."""

import random
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "bucket",
    "doc_order",
    "text_hash",
    "line_id",
    "first",
    "score",
    "start",
    "a.b",
    "odd `name`",
)

_SYLLABLES = "ba ke li mo nu ra se ti vo zu pha gro den wil".split()
_WORDS = [
    a + b + c for c in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for a in _SYLLABLES
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def generate_text(rng: random.Random, words_per_line: int, lines: int = 1) -> str:
    """Generate lines of `words_per_line` random words, each line ending in a full stop."""
    return "\n".join(" ".join(words(rng, words_per_line)) + "." for _ in range(lines))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) or 1)
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame of documents from (id, text) pairs, or from texts, which use their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return frame(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null ids; null, empty, blank, very long and non-Latin texts; and duplicate rows and ids."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 15, lines=3)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "\n\n",
        "x" * 70_000,
        generate_text(rng, 60, lines=400),
        "Ünï 漢字 😀 ΟΔΟΣ İ. " * 12,
    ]
    return [
        *enumerate(texts, first_id),
        (None, None),
        (None, generate_text(rng, 30)),
        (None, duplicate_text),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, generate_text(rng, 40)),
    ]


def in_corpus_order(rows: list[tuple]) -> list[tuple]:
    """Deduplicate documents and sort them by id (nulls last), then by Spark's xxhash64 of the text."""

    def sort_key(row: tuple) -> tuple:
        doc_id, text = row
        text_hash = (
            42
            if text is None
            else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        )
        return doc_id is None, doc_id or 0, text_hash

    return sorted(set(rows), key=sort_key)
