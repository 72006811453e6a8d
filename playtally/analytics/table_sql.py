"""Predefined SQL queries for the event table. The `:events` parameter is bound to the table name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sources.folders import create_empty_df

ROW_COUNT = "SELECT count(*) AS row_count FROM IDENTIFIER(:events)"

EVENT_DISTRIBUTION = (
    "SELECT event_type, count(*) AS events FROM IDENTIFIER(:events) GROUP BY ALL"
)

# Sum as decimals so the result is independent of row order; values that would overflow are summed as doubles.
_REVENUE_EXPR = """
    CASE WHEN count(purchase_value) > 0 THEN
        CAST(ifnull(sum(try_cast(purchase_value AS DECIMAL(25, 12))), 0) AS DOUBLE)
        + ifnull(sum(purchase_value) FILTER (WHERE abs(purchase_value) >= 1e13), 0)
    END
"""

# The next two queries group by the event's own country. Only init events should have one, so expect a large null group.
# `playtally.analytics.metrics` provides the same reports grouped by the user's country.
REVENUE_BY_COUNTRY = f"""
    SELECT country, round({_REVENUE_EXPR}, 2) AS revenue
    FROM IDENTIFIER(:events) WHERE event_type = 'in-app-purchase'
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, country
"""

MATCHES_BY_COUNTRY = """
    SELECT country, count(*) AS match_count
    FROM IDENTIFIER(:events) WHERE event_type = 'match'
    GROUP BY ALL ORDER BY match_count DESC, country
"""

_EVENT_DATE_EXPR = (
    "date_from_unix_date(CAST(floor(unix_seconds(event_time) / 86400) AS INT))"
)

DAILY_VOLUME = f"""
    SELECT event_type, {_EVENT_DATE_EXPR} AS event_date, count(*) AS events, {_REVENUE_EXPR} AS revenue
    FROM IDENTIFIER(:events) GROUP BY 1, 2
"""

DAILY_BREAKDOWN = f"""
    SELECT event_type, {_EVENT_DATE_EXPR} AS event_date, country, platform,
           count(*) AS events, count(DISTINCT user_id) AS distinct_users, {_REVENUE_EXPR} AS revenue
    FROM IDENTIFIER(:events) GROUP BY 1, 2, 3, 4
"""

# Purchases by users with no init event on the same day.
PURCHASES_WITHOUT_LAUNCH = f"""
    WITH launched AS (
        SELECT DISTINCT user_id AS launcher, {_EVENT_DATE_EXPR} AS day FROM IDENTIFIER(:events) WHERE event_type = 'init'
    )
    SELECT * FROM IDENTIFIER(:events) LEFT ANTI JOIN launched ON user_id = launcher AND {_EVENT_DATE_EXPR} = day
    WHERE event_type = 'in-app-purchase'
"""


def run_query(spark: SparkSession, statement: str, table_name: str) -> DataFrame:
    """Run a SQL statement against the named event table or view."""
    return spark.sql(statement, args={"events": table_name})


def count_table_rows(
    spark: SparkSession, namespace: str, table_names: Sequence[str]
) -> DataFrame:
    """Return `table_name` and `row_count` for each of the given tables."""
    counts = create_empty_df(spark, "table_name string, row_count bigint")
    for name in table_names:
        counts = counts.union(
            run_query(spark, ROW_COUNT, f"{namespace}.{name}").select(
                F.lit(name), "row_count"
            )
        )
    return counts
