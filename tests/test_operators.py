import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playtally.analytics.matches import rival_groups
from playtally.functions.utc import DAY
from playtally.operators import ordered
from playtally.operators.asof import asof_join
from playtally.operators.graphs import connected_components
from playtally.operators.lookup import LookupJoin, fits_broadcast, find_hot_key_hashes
from playtally.operators.multisets import COPIES_PER_CHUNK, find_missing_rows
from playtally.session import temporary_settings
from tests.helpers import (
    assert_rows,
    at,
    events,
    get_executed_plan,
    frame,
    match,
    collect_rows,
)


def largest_task_share(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    steps = rng.sample(range(-999, 999), 400)
    rows = [
        (rng.choice("aaab c"), step, rng.choice([None, None, 1, 2, 5]))
        for step in steps
    ]
    return frame(spark, rows, "key string, step bigint, value bigint")


RUNNING_COLUMNS = (
    "running_total",
    "remaining_total",
    "latest",
    "previous",
    "following",
)


def reference_scan(df):
    def window_between(start, end):
        return Window.partitionBy("key").orderBy("step").rowsBetween(start, end)

    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    return df.select(
        "*",
        F.zeroifnull(F.sum("value").over(window_between(first, 0))).alias(
            "running_total"
        ),
        F.zeroifnull(F.sum("value").over(window_between(1, last))).alias(
            "remaining_total"
        ),
        F.last("value", True).over(window_between(first, 0)).alias("latest"),
        F.last("value", True).over(window_between(first, -1)).alias("previous"),
        F.first("value", True).over(window_between(1, last)).alias("following"),
    )


@pytest.mark.parametrize("block_length", [1, 37, 10_000])
def test_scan_matches_window_functions_for_any_block_length(series, block_length):
    outputs = {name: getattr(ordered, name)("value") for name in RUNNING_COLUMNS}
    result = ordered.scan(
        series, ["key"], ["step"], F.floor(F.col("step") / block_length), **outputs
    )
    assert_rows(result, reference_scan(series))


def test_range_partitioned_scan_matches_window_functions(series, many_tasks):
    outputs = {name: getattr(ordered, name)("value") for name in RUNNING_COLUMNS}
    assert_rows(
        ordered.scan_rows(series, ["key"], ["step"], **outputs), reference_scan(series)
    )


def test_scan_reuses_shuffle_exchange(series, no_broadcast):
    result = ordered.scan(
        series,
        ["key"],
        ["step"],
        F.floor(F.col("step") / 37),
        total=ordered.running_total("value"),
    )
    assert "ReusedExchange" in get_executed_plan(result)


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    lookup_df = spark.range(100).select(F.repeat(F.lit("x"), 100).alias("name"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert fits_broadcast(lookup_df.limit(50))
        assert not fits_broadcast(lookup_df)


def test_lookup_join_avoids_skew_on_hot_and_null_keys(spark, no_broadcast, many_tasks):
    df = spark.range(60_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS value")
    strategy = LookupJoin.choose(df, lookup_df)
    assert (strategy.broadcast, len(strategy.hot_hashes)) == (False, 2)
    assert_rows(strategy.join(df, lookup_df, "key"), df.join(lookup_df, "key", "left"))
    assert largest_task_share(strategy.join(df, lookup_df, "key")) < 0.1


@pytest.mark.parametrize("tasks_per_sketch", [1, 5, 500])
def test_detects_clustered_and_scattered_hot_keys(spark, tasks_per_sketch):
    key_expr = "CASE WHEN id < 30000 THEN -1 WHEN id % 10 = 0 THEN -2 ELSE id END"
    keys_df = spark.range(90_000, numPartitions=18).selectExpr(key_expr)
    assert find_hot_key_hashes(keys_df, tasks_per_sketch) == tuple(
        spark.sql("SELECT xxhash64(-1L), xxhash64(-2L)").first()
    )


def test_find_missing_rows_counts_duplicates_and_avoids_skew(spark, many_tasks):
    def make_multiset(**counts):
        queries = (
            f"SELECT nullif('{value}', 'null') AS v FROM range({count})"
            for value, count in counts.items()
        )
        return spark.sql(" UNION ALL ".join(queries))

    hot_count = 30 * COPIES_PER_CHUNK
    result = find_missing_rows(
        make_multiset(hot=hot_count + 9, null=3, equal=2, fewer=1),
        make_multiset(hot=2, null=1, equal=2, fewer=4, other=1),
    )
    assert Counter(collect_rows(result)) == {("hot",): hot_count + 7, (None,): 2}
    assert largest_task_share(result) < 0.2


def test_asof_join_matches_latest_row_within_tolerance(spark):
    rng = random.Random(2)
    right_rows = {(rng.choice("ab"), rng.randrange(400)) for _ in range(100)}
    left_rows = [
        (rng.choice(["a", "b", "c", None]), rng.randrange(400)) for _ in range(600)
    ]
    result = asof_join(
        frame(
            spark,
            [(key, at(second)) for key, second in left_rows],
            "key string, time timestamp",
        ),
        frame(
            spark,
            [(key, at(second), second) for key, second in right_rows],
            "key string, time timestamp, second int",
        ),
        *("key", "time", timedelta(seconds=3), "found"),
    )

    def find_latest_second(key, second):
        return max(
            (
                candidate
                for candidate in range(second - 3, second + 1)
                if (key, candidate) in right_rows
            ),
            default=None,
        )

    expected = [
        (key, at(second), find_latest_second(key, second)) for key, second in left_rows
    ]
    assert_rows(result.select("key", "time", "found.second"), expected)


def test_connected_components_labels_chain_star_and_pair(spark):
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(2000)]
    edges += [("star", f"star{n}") for n in range(500)] + [("pair1", "pair2")]
    labels = collect_rows(
        connected_components(frame(spark, edges, "low string, high string")),
        "node",
        "component",
    )
    assert sorted(Counter(component for _, component in labels).values()) == [
        2,
        501,
        2001,
    ]
    assert all(node[:4] == component[:4] for node, component in labels)


def test_rival_groups_exclude_shared_accounts(spark):
    pairs = [("guest", f"p{n}") for n in range(51)] + [
        ("p0", "p1"),
        ("p2", "p1"),
        ("p3", "p4"),
    ]
    matches = [match(a, b, day * DAY) for a, b in pairs for day in range(3)] + [
        match("p2", "p3")
    ] * 5
    expected = [
        ("p0", "p0", 3, 1),
        ("p1", "p0", 3, 2),
        ("p2", "p0", 3, 1),
        ("p3", "p3", 2, 1),
        ("p4", "p3", 2, 1),
    ]
    assert_rows(rival_groups(events(spark, *matches)), expected)
