"""Check the reports on the stored tables against reference SQL or expected invariants."""

import zlib
from collections import Counter

import duckdb
import pytest

from playtally.llm import plans, simhash
from tests.helpers import assert_rows, collect_rows


@pytest.mark.parametrize(
    "plan, statement",
    [
        (plans.quality_rules, plans.QUALITY_SQL),
        (plans.warc_round_trip, plans.ARCHIVED_PAGES_SQL),
    ],
    ids=["quality", "archives"],
)
def test_plan_matches_reference_sql(spark, data_root, plan, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(
                str(data_root / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    result = plan(spark, data_root / "sf0.01")
    assert result.columns == expected.column_names
    assert_rows(result, expected)


def test_shards_preserve_every_document(spark, data_root):
    docs = collect_rows(
        plans.table(spark, data_root / "sf0.01", "documents"), "doc_id", "text"
    )
    result = plans.shuffled_shards(spark, data_root / "sf0.01")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert_rows(result.drop("shard", "slot"), expected)
    counts = Counter(collect_rows(result, "shard")).values()
    assert len(counts) == plans.NUM_SHARDS and max(counts) - min(counts) <= 1


def test_fingerprints_are_reported_as_unsigned_16_digit_hex(spark, data_root):
    docs = collect_rows(
        plans.table(spark, data_root / "sf0.001", "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{simhash.fingerprint(text.encode()) % 2**64:016x}")
        for doc_id, text in docs
    ]
    assert_rows(
        plans.simhash_groups(spark, data_root / "sf0.001").drop("component_id"),
        expected,
    )
