"""Tests for cleaning rules. All payloads, including the malformed ones, are synthetic."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
import yaml
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from playtally.functions.json_values import JsonValue
from playtally.operators.cleaning import (
    clean,
    clean_and_decode,
    clean_columns,
    measure_rule_impact,
    try_clean,
)
from playtally.operators.decoding import decode
from playtally.operators.rules import (
    INLINE_MAPPING_LIMIT,
    Rule,
    parse_rules,
    read_rules,
    rule_type,
    rules_from_tables,
    standard_rules,
)
from playtally.plans.cleaning import rule_chain_configured
from playtally.sources.dataset import TABLE_SCHEMAS, Dataset
from tests.awkward_data import write_table
from tests.helpers import (
    assert_rows,
    events,
    frame,
    init,
    is_single_json_object,
    messages,
    collect_rows,
)

UPPER_PLATFORM = Rule("uppercase", "platform", ["init"])


def country_rule(mapping, event_types=()):
    return Rule("map_id", "country", event_types, {"mapping": mapping})


def cleaned(spark, rules, *records):
    result = clean(messages(spark, *map(json.dumps, records)), rules)
    return [
        json.loads(payload)
        for (payload,) in collect_rows(result.orderBy("seq"), "payload")
    ]


def to_spark_text(value):
    """Return strings and None unchanged, and other values as compact JSON.

    Characters above U+FFFF are escaped as surrogate pairs in the JSON to match Spark's output.
    """
    if value is None or isinstance(value, str):
        return value
    compact = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return "".join(
        json.dumps(c)[1:-1].upper().replace("U", "u") if ord(c) > 0xFFFF else c
        for c in compact
    )


def reference_clean(event: dict, rules) -> dict:
    """Apply the rules to a single event in pure Python, as a reference implementation."""
    result = dict(event)
    for rule in [Rule("to_text", "user-id"), *rules]:
        text = to_spark_text(result.get(rule.field))
        event_type = result.get("event-type")
        if text is not None and (
            not rule.event_types
            or (event_type is not None and event_type in rule.event_types)
        ):
            default = {
                "to_text": text,
                "uppercase": text.upper(),
                "map_id": result[rule.field],
            }[rule.type]
            result[rule.field] = rule.options.get("mapping", {}).get(text, default)
    return result


def test_standard_rules_normalize_platform_and_country_for_init_events_only(spark):
    fields = {"user-id": 7, "platform": "ios", "country": "PT"}
    assert cleaned(
        spark,
        standard_rules(),
        {"event-type": "init", **fields},
        {"event-type": "match", **fields},
    ) == [
        {
            "event-type": "init",
            "user-id": "7",
            "platform": "IOS",
            "country": "Portugal",
        },
        {"event-type": "match", "user-id": "7", "platform": "ios", "country": "PT"},
    ]


def test_missing_and_null_fields_are_unchanged(spark):
    records = [
        {"event-type": "init", "country": "JP"},
        {"event-type": "init", "platform": None, "user-id": None},
    ]
    assert cleaned(spark, standard_rules(), *records) == records


def test_unscoped_rule_applies_to_untyped_events_but_not_nested_keys(spark):
    records = [
        {"platform": "straße", "info": {"platform": "ios"}},
        {"event-type": "logout", "platform": 2},
    ]
    assert cleaned(spark, [Rule("uppercase", "platform")], *records) == [
        {"platform": "STRASSE", "info": {"platform": "ios"}},
        {"event-type": "logout", "platform": "2"},
    ]


@pytest.mark.parametrize("padding", [0, INLINE_MAPPING_LIMIT], ids=["short", "long"])
def test_mapping_matches_exactly_applies_once_and_preserves_unmatched_types(
    spark, padding
):
    mapping = {1: "PT", "PT": "Portugal", "XX": None, "n": 5, "o": {"a": "b"}} | {
        f"k{n}": "v" for n in range(padding)
    }
    inputs = [1, "1", "PT", "pt", 2, "XX", "n", "o"]
    result = cleaned(
        spark, [country_rule(mapping)], *({"country": value} for value in inputs)
    )
    assert [event["country"] for event in result] == [
        "PT",
        "PT",
        "Portugal",
        "pt",
        2,
        None,
        5,
        {"a": "b"},
    ]


def test_dataframe_mapping_works_without_broadcast(spark, no_broadcast):
    lookup_df = frame(spark, [("7", "Seven"), ("gone", None)], "id string, name string")
    records = [{"event-type": "init", "country": value} for value in (7, 8, "gone")] + [
        {"country": 7}
    ]
    result = cleaned(spark, [country_rule(lookup_df, ["init"])], *records)
    assert [event["country"] for event in result] == ["Seven", 8, None, 7]


def test_rules_are_applied_sequentially(spark):
    event_type_rule = Rule("map_id", "event-type", (), {"mapping": {"Init": "init"}})
    event = {"event-type": "Init", "platform": "ios"}
    assert cleaned(spark, [event_type_rule, UPPER_PLATFORM], event) == [
        {"event-type": "init", "platform": "IOS"}
    ]
    assert cleaned(spark, [UPPER_PLATFORM, event_type_rule], event) == [
        {"event-type": "init", "platform": "ios"}
    ]


def test_rules_support_arbitrary_json_keys(spark):
    keys = ["a.b", "A.B", "`", 'q"', " ", "", "é"]
    rules = [Rule("uppercase", key) for key in keys]
    assert cleaned(spark, rules, dict.fromkeys([*keys, "other"], "x")) == [
        dict.fromkeys(keys, "X") | {"other": "x"}
    ]


def test_clean_preserves_unchanged_payload_bytes_and_numeric_literals(spark):
    unchanged = '{ "event-type" : "match",\n "game-tier": 7.00 }'
    numeric_fields = '"time":5.0,"big":123456789012345678901234567890,"huge":[1e999]}'
    result = clean(
        messages(spark, unchanged, '{"user-id":7,' + numeric_fields, '{"cut'),
        standard_rules(),
    )
    assert_rows(
        result.select("payload"), [(unchanged,), ('{"user-id":"7",' + numeric_fields,)]
    )


def test_long_and_deeply_nested_values_are_not_truncated(spark):
    long_text = 'a "b" \\ "Infinity' * 20_000
    nested = json.loads("[" * 200 + '"x"' + "]" * 200)
    event = {
        "event-type": "init",
        "platform": long_text,
        "notes": [long_text],
        "deep": nested,
    }
    assert cleaned(spark, standard_rules(), event) == [
        event | {"platform": long_text.upper()}
    ]


def test_payloads_exceeding_parser_limits_are_unreadable(spark):
    nested = ["[" * depth + "]" * depth for depth in (997, 998)]
    batch = messages(
        spark, *(f'{{"extra": {value}}}' for value in (*nested, "9" * 1000, "9" * 1001))
    )
    for result in (decode(batch, ["readable"]), try_clean(batch, standard_rules())):
        assert_rows(
            result.select("seq", "readable"),
            [(0, True), (1, False), (2, True), (3, False)],
        )


_numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,30})(\.[0-9]{1,30})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)


@settings(max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(_numbers, min_size=40, max_size=60))
def test_rewritten_payload_preserves_numeric_precision(spark, numbers):
    template = '{"event-type":"init","user-id":7,"country":N,"a":[N, {"N":N}],"b":"N","c":["#N","\\"#N","\\\\",N]}'
    inputs = [
        template.replace("N", number)
        for number in (*numbers, "0.12345678901234567890123", "1e-400", "2e400")
    ]
    result = collect_rows(
        clean(messages(spark, *inputs), standard_rules()).orderBy("seq"), "payload"
    )
    expected = [
        json.loads(payload, parse_float=Decimal) | {"user-id": "7"}
        for payload in inputs
    ]
    assert [
        json.loads(payload, parse_float=Decimal) for (payload,) in result
    ] == expected


_texts = st.text(' "\\[]{},:u0025cßé\n😀', max_size=6) | st.sampled_from(
    ["PT", "init", "Infinity", "null", "7"]
)
_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.sampled_from([7.0, -2.5]) | _texts,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_texts, children, max_size=3),
    max_leaves=6,
)
_inits = st.dictionaries(
    st.sampled_from(["user-id", "platform", "country"]) | _texts, _values, max_size=5
).map(lambda fields: {"event-type": "init", "user-id": 1, **fields})


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(_inits, min_size=25, max_size=40))
def test_clean_matches_reference_and_is_idempotent(spark, records):
    first_pass = cleaned(spark, standard_rules(), *records)
    assert json.dumps(first_pass) == json.dumps(
        [reference_clean(event, standard_rules()) for event in records]
    )
    assert json.dumps(cleaned(spark, standard_rules(), *first_pass)) == json.dumps(
        first_pass
    )


def test_custom_rule_receives_options_and_respects_event_types(spark):
    @rule_type("strip")
    def strip(value: JsonValue, characters: str) -> JsonValue:
        return JsonValue.of_text(F.btrim(value.text, F.lit(characters)))

    rules = parse_rules(
        "rules: [{type: strip, field: country, event_types: [init], characters: '*'}]"
    )
    result = cleaned(
        spark, rules, {"event-type": "init", "country": "*PT*"}, {"country": "*PT*"}
    )
    assert [event["country"] for event in result] == ["PT", "*PT*"]


@pytest.mark.parametrize(
    "entry, complaint",
    [
        ("{type: shout, field: a}", "choose from .*map_id.*uppercase"),
        ("{type: map_id, field: a, mapping: {NO: Norway}}", "reads as False"),
        ("{type: map_id, field: a}", "missing a required argument: 'mapping'"),
        (
            "{type: uppercase, field: a, loud: true}",
            "unexpected keyword argument 'loud'",
        ),
        ("{type: uppercase, field: a, event_types: init}", "must be a list"),
        ("{type: uppercase}", "needs the name of a field"),
        ("uppercase", "a list of entries"),
    ],
)
def test_parse_rules_rejects_invalid_entries(entry, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_rules(f"rules: [{entry}]")


def test_rules_from_tables_rejects_unknown_rule_type(spark):
    rules_df = frame(spark, [(1, "shout", "a", None)], TABLE_SCHEMAS["cleaning_rules"])
    with pytest.raises(ValueError, match="shout"):
        rules_from_tables(rules_df, frame(spark, [], TABLE_SCHEMAS["rule_mappings"]))


def test_large_rule_set_loads_identically_from_tables_and_yaml(spark):
    rules_df = frame(
        spark,
        [(n, "uppercase", "a", None) for n in range(1, 1201)],
        TABLE_SCHEMAS["cleaning_rules"],
    )
    rules_yaml = yaml.safe_dump(
        {"rules": [{"type": "uppercase", "field": "a"} for _ in range(1200)]}
    )
    assert rules_from_tables(
        rules_df, frame(spark, [], TABLE_SCHEMAS["rule_mappings"])
    ) == parse_rules(rules_yaml)


def test_large_table_mapping_is_not_collected_to_driver(spark):
    entries = [(1, f"c{n}", f"C{n}") for n in range(INLINE_MAPPING_LIMIT + 1)]
    rules_df = frame(
        spark,
        [(number, "map_id", "country", None) for number in (1, 2)],
        TABLE_SCHEMAS["cleaning_rules"],
    )
    rules = rules_from_tables(
        rules_df, frame(spark, entries, TABLE_SCHEMAS["rule_mappings"])
    )
    assert not isinstance(rules[0].options["mapping"], dict)
    assert_rows(
        measure_rule_impact(messages(spark, init("u", "c3"), init("u", "zz")), rules),
        [(1, 2, 2, 1), (2, 2, 2, 0)],
    )


def test_equivalent_yaml_and_table_rules_produce_same_output(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, str(awkward_dir))
    rules = rules_from_tables(data["cleaning_rules"], data["rule_mappings"])
    entries = [
        {
            "type": r.type,
            "field": r.field,
            "event_types": list(r.event_types),
            **r.options,
        }
        for r in rules
    ]
    (tmp_path / "rules.yaml").write_text(yaml.safe_dump({"rules": entries}))
    assert_rows(
        clean(data["raw_messages"], read_rules(tmp_path / "rules.yaml")),
        clean(data["raw_messages"], rules),
    )


def test_clean_columns_requires_existing_string_column(spark):
    with pytest.raises(ValueError, match="no text column"):
        clean_columns(events(spark, init("u")), [Rule("uppercase", "campaign")])


@pytest.fixture(params=["game", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return data_root / "sf0.01" if request.param == "game" else awkward_dir


def read_raw_payloads(data_dir) -> dict:
    return dict(
        collect_rows(pq.read_table(data_dir / "raw_messages.parquet"), "seq", "payload")
    )


def test_configured_rule_chain_matches_reference(spark, data_dir):
    data = Dataset(spark, str(data_dir))
    payloads = read_raw_payloads(data_dir)
    rules = rules_from_tables(data["cleaning_rules"], data["rule_mappings"])
    result = rule_chain_configured(spark, str(data_dir))
    keys = [name.replace("_", "-") for name in result.columns[1:-1]]
    rows = collect_rows(result)
    assert sorted(row[0] for row in rows) == sorted(
        seq for seq in payloads if is_single_json_object(payloads[seq] or "")
    )
    for seq, *fields, payload in rows:
        expected = reference_clean(json.loads(payloads[seq]), rules)
        assert json.dumps(json.loads(payload)) == json.dumps(expected)
        assert fields == [to_spark_text(expected.get(key)) for key in keys]


def test_clean_and_decode_matches_separate_steps(spark, data_dir):
    data = Dataset(spark, str(data_dir))
    raw_df = data["raw_messages"]
    rules = rules_from_tables(data["cleaning_rules"], data["rule_mappings"])
    assert_rows(clean_and_decode(raw_df, rules), decode(clean(raw_df, rules)))
