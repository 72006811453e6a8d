"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.plans.expected import with_subqueries
from playtally.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from playtally.sources.dataset import TABLE_SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def init(user, country="PT", seconds=0, platform="ios") -> dict:
    event_time = None if seconds is None else at(seconds)
    return {
        "event_type": "init",
        "user_id": user,
        "country": country,
        "platform": platform,
        "event_time": event_time,
    }


def purchase(user, value=1.0, seconds=0, product="gems") -> dict:
    purchase_fields = {"user_id": user, "purchase_value": value, "product_id": product}
    return {
        "event_type": "in-app-purchase",
        **purchase_fields,
        "event_time": None if seconds is None else at(seconds),
    }


def match(user_a, user_b, seconds=0, **fields) -> dict:
    match_fields = {
        "user_a": user_a,
        "user_b": user_b,
        "winner": user_a,
        "game_tier": 5,
        "duration": 60,
        **fields,
    }
    return {
        "event_type": "match",
        **match_fields,
        "event_time": None if seconds is None else at(seconds),
    }


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, list(rows), EVENT_SCHEMA)


def serialize_event(event: dict) -> str:
    """Serialize an event to the JSON wire format that clients send."""
    fields = {
        key if key == "purchase_value" else key.replace("_", "-"): value
        for key, value in event.items()
    }
    event_time = fields.pop("event-time")
    return json.dumps({**fields, "time": event_time and int(event_time.timestamp())})


def is_single_json_object(text: str) -> bool:
    """Return whether a strict parser reads the text as exactly one JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def messages(spark: SparkSession, *arrivals, first_seq: int = 0) -> DataFrame:
    """Create messages from payloads or events, each optionally paired with its arrival time as (seconds, event)."""
    rows = []
    for seq, arrival in enumerate(arrivals, start=first_seq):
        seconds, content = arrival if isinstance(arrival, tuple) else (0, arrival)
        rows.append(
            (
                seq,
                at(seconds),
                serialize_event(content) if isinstance(content, dict) else content,
            )
        )
    return frame(spark, rows, MESSAGE_SCHEMA)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order and converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    arrays = (table[name] for name in columns or table.column_names)
    return list(
        zip(
            *(
                (a.cast(utc_type) if pa.types.is_timestamp(a.type) else a).to_pylist()
                for a in arrays
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(value for value in row if isinstance(value, float))


def _sorted_rows(rows: DataFrame | pa.Table | list) -> list[tuple]:
    return sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    result: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sorted_rows(result)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder of exported tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: Path, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the shared subqueries, and return its rows."""
    return collect_rows(run_sql(data_dir, with_subqueries(statement)))


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return plan_text(df, "simple").split("== Initial Plan ==")[0]
