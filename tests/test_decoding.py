"""Tests for payload decoding. All payloads, including the malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from playtally.operators.cleaning import try_clean
from playtally.operators.decoding import (
    MEMBERS,
    decode,
    decode_by_type,
    match_sides,
    with_members,
)
from playtally.schemas import WIRE_FIELDS
from tests.helpers import (
    assert_rows,
    get_executed_plan,
    frame,
    init,
    is_single_json_object,
    match,
    messages,
    purchase,
    collect_rows,
    serialize_event,
)

MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"time": 1}]',
        "service down",
        '\ufeff{"time": 1}',
    ),
    *(
        '{"time": 1',
        '{"time": 1}}',
        '{"time": 1}]',
        '{"time": 1} x',
        '{"time": 1},',
        '{"time": 1},{"time": 2}',
    ),
    *(
        '{"time": 1}{"time": 2}',
        "{'time': 1}",
        '{"time": NaN}',
        '{"time": 01}',
        '{"time": 1,}',
        '{"a": "\t"}',
    ),
    *(
        '{"time": 1, "country": "\\x"}',
        '{"user-a-postmatch-info": {"device": "d",, "a": 1}, "time": 1}',
    ),
    *(
        f'{{}}],"{key}":[{{"event-type":"init","user-id":"evil"}}'
        for key in ("__items__", "items", "error")
    ),
]


def decoded(spark, payloads, *columns):
    return collect_rows(
        decode(messages(spark, *payloads), columns).orderBy("seq"), *columns
    )


def test_malformed_payloads_decode_to_nulls(spark):
    rows = decoded(spark, MALFORMED_PAYLOADS, "readable", *WIRE_FIELDS)
    assert rows == [(False, *[None] * len(WIRE_FIELDS))] * len(MALFORMED_PAYLOADS)


def test_readable_flag_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    report = {"device": 'a "b" \\ é', "level-after-match": 3, "extra": [1, {"x": None}]}
    valid_json = json.dumps(
        {
            "event-type": "match",
            "time": 5,
            "user-a-postmatch-info": report,
            "user-id": 7,
            "k": {},
        }
    )
    payloads = []
    for _ in range(4000):
        text = valid_json
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\ 1e.-'])
                + text[offset + rng.choice([0, 1]) :]
            )
        payloads.append(text)
    batch = messages(spark, *payloads)
    expected = [(seq, is_single_json_object(text)) for seq, text in enumerate(payloads)]
    assert_rows(
        decode(batch, ["readable", *WIRE_FIELDS]).select("seq", "readable"), expected
    )
    assert_rows(with_members(batch).select("seq", F.isnotnull(MEMBERS)), expected)
    assert_rows(try_clean(batch, []).select("seq", "readable"), expected)


def test_string_columns_decode_any_json_value_as_text(spark):
    values = ['"7"', "7", "7.0", "true", '{"a": [1, "b"]}', "null", '""', '"\\u00e9"']
    expected = ["7", "7", "7.0", "true", '{"a":[1,"b"]}', None, "", "é"]
    assert decoded(
        spark, [f'{{"user-id": {value}}}' for value in values], "user_id"
    ) == [(text,) for text in expected]


def test_type_mismatch_nulls_only_affected_field(spark):
    values = [
        "7.0",
        '"7"',
        "1e2",
        "true",
        "[7]",
        '{"winner": "inner"}',
        '""',
        str(2**63),
    ]
    payloads = [f'{{"duration": {value}, "winner": "w"}}' for value in values]
    assert decoded(spark, payloads, "readable", "duration", "winner") == [
        (True, None, "w")
    ] * len(values)


def test_purchase_value_accepts_numbers_but_not_strings(spark):
    payloads = [
        f'{{"purchase_value": {value}}}'
        for value in ("5", "-1.5", "1e2", '"4.99"', '"NaN"')
    ]
    assert decoded(spark, payloads, "purchase_value") == [
        (5.0,),
        (-1.5,),
        (100.0,),
        (None,),
        (None,),
    ]


def test_out_of_range_timestamps_are_null(spark):
    payloads = [
        f'{{"time": {epoch_seconds}}}'
        for epoch_seconds in (0, 253402300799, -1, 253402300800, 2**63 - 1)
    ]
    min_time = datetime(1970, 1, 1, tzinfo=UTC)
    max_time = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)
    assert decoded(spark, payloads, "event_time") == [
        (min_time,),
        (max_time,),
        (None,),
        (None,),
        (None,),
    ]


def test_keys_match_exactly(spark):
    payloads = [
        '{"Country": "x", "country ": "y", "a": {"country": "z"}}',
        '{"\\u0063ountry": "PT"}',
    ]
    assert decoded(spark, payloads, "country") == [(None,), ("PT",)]


def test_binary_payloads_are_decoded_as_utf8(spark):
    batch = frame(
        spark,
        [(1, '{"country": "é"}'.encode()), (2, b'{"country": "\xff"}')],
        "seq int, payload binary",
    )
    assert_rows(
        decode(batch, ["readable", "country"]), [(1, True, "é"), (2, False, None)]
    )


def test_decode_by_type_matches_unicode_escaped_event_type(spark):
    batch = messages(
        spark,
        init("a"),
        '{"event-type": "\\u0069nit", "user-id": "b"}',
        purchase("init"),
    )
    assert_rows(
        decode_by_type(batch, ["init"], ["user_id"]).select("user_id"), [("a",), ("b",)]
    )


def test_match_sides_returns_two_rows_when_players_or_reports_are_missing(spark):
    sides_df = match_sides(
        messages(spark, serialize_event(match("a", None)), init("a"))
    )
    expected = [("a", "a", None, True, None), ("b", None, "a", None, None)]
    assert_rows(
        collect_rows(sides_df, "side", "user_id", "opponent_id", "won", "level"),
        expected,
    )


def test_filters_on_decoded_columns_do_not_reparse_json(spark):
    events_df = decode(messages(spark, init("a")))
    filtered_df = events_df.filter(
        "event_type = 'init' AND country IS NOT NULL AND user_id <> 'b'"
    )
    assert get_executed_plan(filtered_df).count("from_json") == get_executed_plan(
        events_df
    ).count("from_json")
