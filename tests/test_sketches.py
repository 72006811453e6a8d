"""Compare sketch estimates with exact results computed in SQL."""

import pytest

from playtally.analytics.sketches import (
    ActiveUserSketches,
    approx_daily_users,
    heavy_hitters,
)
from playtally.plans import players
from playtally.plans.expected import expected_sql
from tests.helpers import events, init, collect_rows, run_sql, sql_rows


@pytest.fixture(params=["game", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return data_root / "sf0.1" if request.param == "game" else awkward_dir


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 3) and (estimate == 0) == (
        exact == 0
    )


def test_daily_users_are_within_five_percent(spark, data_dir):
    exact = sql_rows(
        data_dir,
        "SELECT event_date, country, platform, count(*), count(DISTINCT user_id) "
        "FROM actions WHERE event_type = 'init' GROUP BY ALL",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(players.approx_daily_users(spark, str(data_dir)))
    }
    assert len(estimates) == len(exact)
    assert all(is_near(estimates[row[:4]], row[4]) for row in exact)


def test_rolling_users_are_within_five_percent(spark, data_dir):
    exact = collect_rows(run_sql(data_dir, expected_sql(players.rolling_active_users)))
    estimates = {
        day: counts
        for day, *counts in collect_rows(
            players.approx_rolling_users(spark, str(data_dir))
        )
    }
    assert len(estimates) == len(exact)
    assert all(all(map(is_near, estimates[day], counts)) for day, *counts, _ in exact)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = sql_rows(
        data_dir,
        "SELECT event_date, if(event_type = 'match', 'duration', 'purchase_value'), list(value) "
        "FROM (SELECT *, if(event_type = 'match', duration, paid) AS value FROM actions) "
        "WHERE event_date IS NOT NULL AND value IS NOT NULL GROUP BY ALL",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(players.approx_event_quantiles(spark, str(data_dir)))
    }
    assert len(estimates) == len(groups)
    for day, measure, values in groups:
        count, *quantiles = estimates[day, measure]
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * count
            )


def test_heavy_hitters_include_frequent_and_exclude_infrequent_users(spark, data_dir):
    exact = sql_rows(
        data_dir,
        "SELECT event_date, actor, count(*), sum(count(*)) OVER (PARTITION BY event_date)::BIGINT "
        "FROM actions WHERE actor IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(players.heavy_hitter_players(spark, str(data_dir)))
    }
    assert set(estimates) <= {row[:2] for row in exact}
    for day, user, count, total in exact:
        if (day, user) in estimates:
            estimate, day_events = estimates[day, user]
            assert (
                day_events == total
                and count >= 0.005 * total
                and abs(estimate - count) <= 0.005 * total
            )
        else:
            assert count < 0.01 * total


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    events_df = (
        events(spark, init("u"))
        .selectExpr("*", "explode(sequence(1, 500000)) AS n")
        .repartition(8)
    )
    events_df = events_df.selectExpr(
        "* EXCEPT (user_id)", "if(n % 100 = 0, 'bot', string(n)) AS user_id"
    )
    [(approx_users,)] = collect_rows(approx_daily_users(events_df), "approx_users")
    assert is_near(approx_users, 495_001)
    [(user, estimate)] = collect_rows(
        heavy_hitters(events_df), "user_id", "approx_events"
    )
    assert user == "bot" and abs(estimate - 5000) <= 500


def test_stored_sketches_add_new_users_and_ignore_duplicates(spark, space):
    table = ActiveUserSketches(spark, space.table_name("sketches"))
    table.create()
    for users in (["", "u"], ["u", "v"], ["u", "v"]):
        table.add(events(spark, *map(init, users)))
    assert collect_rows(table.rolling_users(), "approx_1d") == [(3,)]
