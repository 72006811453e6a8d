"""Decode JSON payloads into typed columns. Each payload is parsed once, and malformed ones never fail a job."""

import secrets
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from playtally.functions import utc
from playtally.functions.events import MATCH, is_event_type
from playtally.functions.json_values import JSON_OBJECT_TYPE, STRICT_JSON, tag_strings
from playtally.schemas import (
    EVENT_COLUMNS,
    POSTMATCH_FIELDS,
    SIDES,
    WIRE_FIELDS,
    WireField,
)

MEMBERS = "_members"
# Randomized so that a payload can't spoof these keys.
_ITEMS_KEY, _END_KEY = (f"{name}_{secrets.token_hex(8)}" for name in ("items", "end"))
_END_FIELD = StructField(_END_KEY, StringType())


def _parse_with_end_marker(text: Column, object_type: StructType | MapType) -> Column:
    """Parse `text` as the first of two array items; the second is a sentinel used to detect trailing content.

    On its own, Spark stops reading after the first JSON value and would accept `{"a": 1} junk`.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS_KEY}":['), text, F.lit(f',{{"{_END_KEY}":""}}]}}')
    )
    schema = (
        StructType().add(_ITEMS_KEY, ArrayType(object_type)).add("error", StringType())
    )
    return F.from_json(
        wrapped, schema, {**STRICT_JSON, "columnNameOfCorruptRecord": "error"}
    )


def _is_single_json_object(parsed: Column) -> Column:
    items = parsed[_ITEMS_KEY]
    has_end_marker = (F.size(items) == 2) & F.get(items, 1)[_END_KEY].isNotNull()
    return parsed["error"].isNull() & F.get(items, 0).isNotNull() & has_end_marker


def with_json_object(
    df: DataFrame, name: str, text: Column, object_type: StructType | MapType
) -> DataFrame:
    """Add column `name` with `text` parsed as `object_type`; null unless it is exactly one well-formed JSON object."""
    if isinstance(object_type, StructType):
        object_type = StructType([*object_type.fields, _END_FIELD])

    def extract_if_valid(parsed: Column) -> Column:
        # Spark reports type mismatches and syntax errors alike. Reparsing without data fields tells them apart.
        syntax_only = F.array(_parse_with_end_marker(text, StructType([_END_FIELD])))
        is_valid = F.when(_is_single_json_object(parsed), True).otherwise(
            F.exists(syntax_only, _is_single_json_object)
        )
        return F.when(is_valid, F.get(parsed[_ITEMS_KEY], 0))

    # Exploding a one-element array stops the optimizer from inlining the parse into every filter on its result.
    parsed_array = F.transform(
        F.array(_parse_with_end_marker(text, object_type)), extract_if_valid
    )
    return df.withColumn(name, F.explode_outer(parsed_array))


def payload_text() -> Column:
    """Return the string or binary payload as a string, or null if it isn't valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def with_members(messages: DataFrame) -> DataFrame:
    """Add `MEMBERS`: all top-level keys and values of each payload, for use with `JsonValue`; null if malformed.

    Validation and cleaning reuse this column when present, so a job that does both only needs to parse once.
    """
    if MEMBERS in messages.columns:
        return messages
    return with_json_object(
        messages, MEMBERS, tag_strings(payload_text()), JSON_OBJECT_TYPE
    )


def _wire_schema(fields: Iterable[WireField]) -> StructType:
    structs_by_parent: dict[str | None, StructType] = defaultdict(StructType)
    for field in fields:
        structs_by_parent[field.parent].add(field.key, field.wire_type)
    top_level = structs_by_parent.pop(None, StructType())
    return StructType(
        [
            *top_level.fields,
            *(StructField(key, nested) for key, nested in structs_by_parent.items()),
        ]
    )


def _decoded(event: Column, column: str, fields: Mapping[str, WireField]) -> Column:
    if column == "readable":
        return event.isNotNull()
    field = fields[column]
    value = (event[field.parent] if field.parent else event)[field.key]
    return utc.from_epoch_seconds(value) if column == "event_time" else value


def decode(
    messages: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    fields: Mapping[str, WireField] = WIRE_FIELDS,
) -> DataFrame:
    """Replace `payload` with the requested columns, which may be any of `fields` or `readable`.

    Only the requested fields are extracted; the rest of the payload is skipped. String columns accept any value
    as its JSON text; numeric columns accept only a number of the matching type. A missing, null or mistyped
    field becomes null without affecting other fields. A malformed payload yields null for every field.
    """
    envelope = [column for column in messages.columns if column != "payload"]
    schema = _wire_schema(fields[column] for column in columns if column != "readable")
    parsed = with_json_object(messages, "_event", payload_text(), schema)
    return parsed.select(
        *envelope,
        *(
            _decoded(F.col("_event"), column, fields).alias(column)
            for column in columns
        ),
    )


def may_be_type(*event_types: str) -> Column:
    """Return a substring prefilter that avoids parsing most events of other types.

    It has no false negatives: a type name in a payload either appears literally or contains an escape sequence.
    """
    payload = F.col("payload").cast("string")
    return reduce(
        or_,
        [payload.contains(f'"{name}"') for name in event_types]
        + [payload.contains("\\")],
    )


def decode_by_type(
    messages: DataFrame, event_types: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Decode the events of the given types into event_type and the requested columns."""
    candidates = messages.filter(may_be_type(*event_types))
    return decode(candidates, ["event_type", *columns]).filter(
        is_event_type(*event_types)
    )


def match_sides(
    messages: DataFrame, fields: Sequence[str] = tuple(POSTMATCH_FIELDS)
) -> DataFrame:
    """Unpivot each match into two rows, one per player, with that player's post-match `fields`."""

    def build_side_struct(side: str, opponent_side: str) -> Column:
        player = F.col(f"user_{side}")
        return F.struct(
            F.lit(side).alias("side"),
            player.alias("user_id"),
            F.col(f"user_{opponent_side}").alias("opponent_id"),
            (F.col("winner") == player).alias("won"),
            *(F.col(f"{side}_{field}").alias(field) for field in fields),
        )

    columns = ["user_a", "user_b", "winner", "game_tier", "event_time"]
    columns += [f"{side}_{field}" for side in SIDES for field in fields]
    matches = decode_by_type(messages, [MATCH], columns)
    both_sides = F.inline(
        F.array(build_side_struct("a", "b"), build_side_struct("b", "a"))
    )
    sides = matches.select("seq", "game_tier", "event_time", both_sides)
    return sides.select(
        "seq",
        "side",
        "user_id",
        "opponent_id",
        "won",
        "game_tier",
        *fields,
        "event_time",
    )
