"""Schemas for the message envelope, the wire format and the event table."""

import re
from typing import NamedTuple

from pyspark.sql.types import DataType, DoubleType, LongType, StringType

# Topic message envelope. Arrival order is arrived_at, then seq; payload is one event as a JSON string.
MESSAGE_SCHEMA = "seq bigint, arrived_at timestamp, payload string"
MESSAGE_COLUMNS = ("seq", "arrived_at", "payload")


class WireField(NamedTuple):
    """The source field of a decoded column: its JSON key, wire type and optional parent object."""

    key: str
    wire_type: DataType
    parent: str | None = None


# Event table columns, in order, mapped to their wire fields.
EVENT_FIELDS = {
    "event_type": WireField("event-type", StringType()),
    "user_id": WireField("user-id", StringType()),
    "country": WireField("country", StringType()),
    "platform": WireField("platform", StringType()),
    "user_a": WireField("user-a", StringType()),
    "user_b": WireField("user-b", StringType()),
    "winner": WireField("winner", StringType()),
    "game_tier": WireField("game-tier", LongType()),
    "duration": WireField("duration", LongType()),
    "purchase_value": WireField("purchase_value", DoubleType()),
    "product_id": WireField("product-id", StringType()),
    "event_time": WireField("time", LongType()),
}
EVENT_COLUMNS = tuple(EVENT_FIELDS)
EVENT_SCHEMA = ", ".join(
    f"{column} {'timestamp' if column == 'event_time' else field.wire_type.simpleString()}"
    for column, field in EVENT_FIELDS.items()
)
TYPE_KEY = EVENT_FIELDS["event_type"].key
USER_KEY = EVENT_FIELDS["user_id"].key

# Post-match fields for each player. Decoded columns are prefixed with the side: a_level, b_device.
SIDES = ("a", "b")
POSTMATCH_FIELDS = {
    "coin_balance": WireField("coin-balance-after-match", LongType()),
    "level": WireField("level-after-match", LongType()),
    "device": WireField("device", StringType()),
    "platform": WireField("platform", StringType()),
}

WIRE_FIELDS = EVENT_FIELDS | {
    f"{side}_{column}": field._replace(parent=f"user-{side}-postmatch-info")
    for side in SIDES
    for column, field in POSTMATCH_FIELDS.items()
}

WIRE_TYPES = {
    wire_type.simpleString(): wire_type
    for wire_type in (StringType(), LongType(), DoubleType())
}
_COLUMN_DEFINITION = re.compile(
    rf"([a-z][a-z0-9_]*):({'|'.join(WIRE_TYPES)})=(?:([^/]+)/)?([^/]+)"
)


def parse_columns(definitions: str) -> dict[str, WireField]:
    """Parse comma-separated column definitions of the form `name:type=key` or `name:type=object/key`."""
    columns = {}
    for definition in definitions.split(","):
        match = _COLUMN_DEFINITION.fullmatch(definition.strip())
        if not match:
            raise ValueError(
                f"Expected name:type=key with a type of {', '.join(WIRE_TYPES)}, not {definition!r}."
            )
        name, type_name, parent, key = match.groups()
        columns[name] = WireField(key, WIRE_TYPES[type_name], parent)
    return columns
