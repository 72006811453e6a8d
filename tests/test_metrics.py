import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from playtally.analytics import metrics, table_sql
from playtally.analytics.daily_users import (
    EXPORT_FILE,
    DailyUsersBatchStore,
    report_daily_users,
)
from playtally.analytics.matches import peak_concurrency, tier_stats, win_streaks
from playtally.analytics.postmatch import coin_flow
from playtally.analytics.ratings import weekly_elo
from playtally.functions import money
from playtally.functions.utc import DAY, HOUR, WEEK
from playtally.operators.attribution import (
    country_history,
    latest_countries,
    saved_countries,
)
from playtally.operators.decoding import match_sides
from playtally.sources.folders import materialize
from tests.helpers import (
    assert_rows,
    at,
    events,
    frame,
    init,
    match,
    messages,
    purchase,
    collect_rows,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_country_lookup(spark, *pairs):
    return saved_countries(frame(spark, list(pairs), "user_id string, country string"))


def test_daily_users_counts_distinct_init_users_per_group(spark):
    events_df = events(
        spark,
        *(init("u1"), init("u2"), init("u1", seconds=DAY - 1), init("u1", seconds=DAY)),
        *(
            init("u1", "US"),
            init("u3", platform="android"),
            init(None, None, None),
            purchase("u4"),
        ),
    )
    expected = [
        (MONDAY, "PT", "ios", 2),
        (MONDAY, "US", "ios", 1),
        (MONDAY, "PT", "android", 1),
    ]
    assert_rows(
        metrics.daily_users(events_df),
        [*expected, (TUESDAY, "PT", "ios", 1), (None, None, "ios", 0)],
    )


def test_totals_count_purchases_and_users_excluding_user_b(spark):
    df = events(
        spark,
        init("u1"),
        purchase("u1", 9.99),
        purchase(None, 0.01),
        match("u2", "u3", purchase_value=5.0),
    )
    assert collect_rows(metrics.totals(df)) == [(2, 10.0, 2)]


def test_revenue_is_zero_without_purchases_and_null_without_values(spark):
    assert collect_rows(metrics.totals(events(spark))) == [(0, 0.0, 0)]
    assert collect_rows(metrics.totals(events(spark, init("u")))) == [(0, 0.0, 1)]
    assert collect_rows(metrics.totals(events(spark, purchase("u", None)))) == [
        (1, None, 1)
    ]


def test_money_total_is_exact_and_handles_extreme_amounts(spark):
    assert (
        spark.range(1000, numPartitions=7).agg(money.total(F.lit(0.1))).first()[0]
        == 100.0
    )
    for amount in (1e13, 1e300, float("inf")):
        events_df = events(spark, purchase("u", amount), purchase("u", 0.5))
        events_df.createOrReplaceTempView("absurd")
        assert collect_rows(metrics.totals(events_df), "total_revenue") == [
            (amount + 0.5,)
        ]
        assert collect_rows(
            table_sql.run_query(spark, table_sql.REVENUE_BY_COUNTRY, "absurd")
        ) == [(None, amount + 0.5)]


def test_revenue_is_attributed_to_buyer_country_without_double_counting(spark):
    countries = make_country_lookup(
        spark,
        ("u1", "Portugal"),
        ("u1", "Brazil"),
        ("u2", "Portugal"),
        ("u3", "Brazil"),
    )
    purchases = [
        purchase("u1", 5.0),
        purchase("u2", 3.0),
        purchase("u3", 4.99),
        purchase("new", 3.5),
    ]
    report = metrics.revenue_by_country(
        events(spark, *purchases, init("u1")), countries
    )
    assert collect_rows(report) == [
        ("Brazil", 4.99),
        ("Portugal", 8.0),
        ("Unknown", 3.5),
    ]


def test_matches_are_attributed_to_user_a_country(spark):
    countries = make_country_lookup(
        spark, ("u1", "Portugal"), ("u2", "Spain"), ("u3", "Brazil")
    )
    df = events(
        spark, match("u1", "u2"), match("u3", "u1"), match("new", "u2"), purchase("u2")
    )
    assert collect_rows(metrics.matches_by_country(df, countries)) == [
        ("Brazil", 1),
        ("Portugal", 1),
        ("Unknown", 1),
    ]


def test_asof_country_is_valid_until_next_init(spark):
    events_df = events(
        spark,
        *(
            init("u", "PT", 10),
            init("u", "DE", 5 * WEEK),
            init("u", "ES", 5 * WEEK),
            init("u", "XX", None),
        ),
        *(purchase("u", 1.0, 9), purchase("u", 2.0, 10), purchase("u", 4.0, 3 * WEEK)),
        *(
            purchase("u", 8.005, 9 * WEEK),
            purchase("u", 16.0, None),
            init("", "FR", 0),
            purchase(None, 32.0, 5),
        ),
    )
    assert collect_rows(metrics.revenue_by_country_asof(events_df)) == [
        ("Unknown", 3, 49.0),
        ("ES", 1, 8.01),
        ("PT", 2, 6.0),
    ]
    assert_rows(
        latest_countries(events_df), [("u", "ES", at(5 * WEEK)), ("", "FR", at(0))]
    )


def test_returning_to_previous_country_creates_new_version(spark):
    events_df = events(
        spark,
        *(
            init("u", country, n * WEEK)
            for n, country in enumerate(["PT", "PT", "DE", "PT"])
        ),
    )
    expected = [
        (1, "PT", at(0), at(2 * WEEK)),
        (2, "DE", at(2 * WEEK), at(3 * WEEK)),
        (3, "PT", at(3 * WEEK), None),
    ]
    assert_rows(country_history(events_df).drop("user_id"), expected)


def test_daily_users_console_output_and_csv_export_match_result(
    spark, space, tmp_path, capsys
):
    countries = [
        " padded ",
        'say "hi", twice',
        "z" * 60,
        *(f"c{n:03}" for n in range(120)),
    ]
    topic = space.topic("raw")
    (tmp_path / "notes.txt").write_text("mine")
    topic.send(messages(spark, init("u", None)), "first")
    report_daily_users(topic, str(tmp_path))
    topic.send(
        messages(
            spark, *(init("u", country, platform="p" * 40) for country in countries)
        ),
        "second",
    )
    capsys.readouterr()

    result = collect_rows(report_daily_users(topic, str(tmp_path)), "country")
    assert result == [(None,), *((country,) for country in sorted(countries))]
    with open(tmp_path / EXPORT_FILE, newline="") as file:
        assert [(row["country"] or None,) for row in csv.DictReader(file)] == result
    assert {path.name for path in tmp_path.glob("[!.]*")} == {EXPORT_FILE, "notes.txt"}
    assert capsys.readouterr().out.count("p" * 40) == 99


def test_refresh_overwrites_only_partitions_with_incoming_init_events(spark, space):
    store = DailyUsersBatchStore(spark, space.table_name("daily"))
    store.create()
    store.refresh(
        events(spark, init("u1"), init("u1", seconds=DAY), init("u1", seconds=None))
    )
    initial_files = set(store.report().inputFiles())
    for _ in range(2):
        store.refresh(
            events(
                spark,
                init("u1"),
                init("u2"),
                init("u2", seconds=None),
                purchase("u3", seconds=DAY),
            )
        )
        assert_rows(
            collect_rows(store.report(), "date", "distinct_users"),
            [(MONDAY, 2), (TUESDAY, 1), (None, 2)],
        )
    [unchanged_file] = initial_files & set(store.report().inputFiles())
    assert f"date={TUESDAY}" in unchanged_file


def test_win_streaks_span_week_boundaries(spark):
    winners_by_week = {0: "vu", 1: "uu", 2: "uvvuv", 4: "vv"}
    matches = [
        match("u", "v", week * WEEK + second, winner=winner)
        for week, winners in winners_by_week.items()
        for second, winner in enumerate(winners)
    ]
    assert_rows(
        win_streaks(events(spark, *matches)),
        [("u", 5, 6, 4, 3, -3), ("v", 6, 5, 3, 4, 3)],
    )


def test_match_reports_do_not_overflow_on_extreme_durations(spark):
    df = events(
        spark,
        *(
            match("u", "v", 60, duration=duration)
            for duration in (60, -(2**63), 2**63 - 1, 2**63 - 1)
        ),
    )
    assert collect_rows(peak_concurrency(materialize(df))) == [(at(0), 1, 1, at(0))]
    assert collect_rows(tier_stats(df), "match_count", "median_duration") == [
        (4, 2**63 - 1)
    ]


def test_coin_flow_supports_max_bigint_and_raises_on_overflow(spark):
    def compute_coin_flow(*balances):
        reports = [
            {"user_a_postmatch_info": {"coin-balance-after-match": balance}}
            for balance in balances
        ]
        return coin_flow(
            match_sides(
                messages(spark, *(match("u", "v", **report) for report in reports))
            )
        )

    max_bigint = 2**63 - 1
    assert collect_rows(
        compute_coin_flow(0, max_bigint, 0), "coins_gained", "coins_lost"
    ) == [(max_bigint, max_bigint)]
    with pytest.raises(Exception, match="coins don't fit a bigint"):
        compute_coin_flow(0, max_bigint, 0, 1).collect()


def test_weekly_elo_writes_two_rows_for_single_match_week(spark):
    first_week_matches = [match(f"a{n}", f"b{n}") for n in range(50)]
    ratings = weekly_elo(
        events(spark, *first_week_matches, match("b0", "a0", 500 * WEEK))
    )
    last_week_files = [
        file for file in ratings.inputFiles() if str(at(500 * WEEK).date()) in file
    ]
    assert spark.read.parquet(*last_week_files).count() == 2 and ratings.count() == 100
    assert_rows(
        ratings.filter("user_id = 'b0'"),
        [("b0", 1484 + 32 * (1 - 1 / (1 + 10**0.08)), 2, 2)],
    )


def test_weekly_elo_sums_append_only_deltas(spark):
    ratings = weekly_elo(events(spark, *(match("a", "b", n * WEEK) for n in range(14))))
    total_delta = 0.0
    for _ in range(14):
        total_delta += 32 / (1 + 10 ** (2 * total_delta / 400))
    assert_rows(
        ratings, [("a", 1500 + total_delta, 14, 14), ("b", 1500 - total_delta, 14, 14)]
    )
    assert spark.read.parquet(*ratings.inputFiles()).count() == 2 * 14
