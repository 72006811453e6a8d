import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playtally.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import assert_rows, plan_text, collect_rows
from tests.llm.helpers import documents, make_edge_case_rows, with_conflicting_columns


def slots_by_shard(sharded) -> dict[int, list[int]]:
    slots = defaultdict(list)
    for shard, slot in sorted(collect_rows(sharded, "shard", "slot")):
        slots[shard].append(slot)
    return slots


def test_fisher_yates_matches_in_place_swaps(spark):
    size = (F.col("id") * F.col("id") % 257 + 1).cast("int")
    seed = F.col("id")
    swap_indices_col = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda step: F.pmod(F.xxhash64(seed, step), step + 1),
    )
    for actual, swap_indices in collect_rows(
        spark.range(200).select(
            fisher_yates(size, seed).alias("a"), swap_indices_col.alias("b")
        )
    ):
        expected = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            expected[i], expected[j] = expected[j], expected[i]
        assert actual == expected


def test_permutations_are_uniformly_distributed(spark):
    permutations = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")).alias("order"))
        .count()
    )
    counts = [count for (count,) in collect_rows(permutations, "count")]
    assert len(counts) == 24 and all(880 < count < 1120 for count in counts)


def test_writes_all_rows_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(n, "copy" if n % 3 else f"text {n}") for n in range(500)]
            + make_edge_case_rows(),
        )
    )
    written = write_shards(
        docs.withColumn("slot", F.lit("old")),
        str(tmp_path / "shards"),
        7,
        bucket_bytes=20_000,
    )
    assert_rows(written.drop("shard", "slot"), docs)
    slots = slots_by_shard(written)
    assert sorted(slots) == list(range(7)) and {
        len(shard_slots) for shard_slots in slots.values()
    } == {73, 74}
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    assert (
        min(Counter(collect_rows(written.where("text = 'copy'"), "shard")).values())
        > 30
    )
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        file_slots = pq.read_table(file)["slot"].to_pylist()
        assert file_slots == sorted(file_slots)


def test_heavily_duplicated_row_is_distributed_evenly(spark, no_broadcast):
    docs = documents(
        spark, [(n, f"text {n}") if n % 3 else (None, None) for n in range(30_000)]
    )
    sharded = shuffle_into_shards(docs, 10, bucket_bytes=250_000)
    assert_rows(sharded.drop("shard", "slot"), docs)
    counts_by_shard = Counter(collect_rows(sharded.where("doc_id IS NULL"), "shard"))
    assert len(counts_by_shard) == 10 and all(
        880 < count < 1120 for count in counts_by_shard.values()
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [f"text {n}" for n in range(300)])
    sharded = shuffle_into_shards(docs, 4, seed=1, bucket_bytes=9000)
    assert not re.search("Python|Arrow|Pandas", plan_text(sharded))
    assert_rows(
        shuffle_into_shards(docs.repartition(5), 4, seed=1, bucket_bytes=9000), sharded
    )
    assert (
        shuffle_into_shards(docs, 4, seed=2, bucket_bytes=9000)
        .intersect(sharded)
        .count()
        < 10
    )


def test_fewer_rows_than_shards(spark, tmp_path):
    assert list(
        slots_by_shard(shuffle_into_shards(documents(spark, ["a", None]), 40)).values()
    ) == [[0], [0]]
    assert write_shards(documents(spark, []), str(tmp_path / "none"), 40).isEmpty()
