"""Cleaning rule types, and loaders for rule sets defined in YAML or tables.

A rule type is a function that transforms the value of one top-level field. Additional keys in a rule's
configuration are passed to it as keyword arguments:

    @rule_type("trim")
    def trim(value: JsonValue, characters: str = " ") -> JsonValue:
        return JsonValue.of_text(F.btrim(value.text, F.lit(characters)))

The cleaner applies the rule's scope and skips missing and null fields, so rule types don't need to handle either.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.json_values import JsonValue

INLINE_MAPPING_LIMIT = (
    200  # Lookups in a map literal are linear, so larger mappings use a join.
)

RuleFunction = Callable[..., JsonValue]
_RULE_TYPES: dict[str, RuleFunction] = {}


def rule_type(name: str) -> Callable[[RuleFunction], RuleFunction]:
    """Return a decorator that registers a function for use in rule sets as `type: name`."""

    def register(func: RuleFunction) -> RuleFunction:
        _RULE_TYPES[name] = func
        return func

    return register


@rule_type("to_text")
def to_text(value: JsonValue) -> JsonValue:
    """Convert any value to a string."""
    return JsonValue.of_text(value.text)


@rule_type("uppercase")
def uppercase(value: JsonValue) -> JsonValue:
    """Convert any value to an uppercase string using full Unicode case mapping."""
    return JsonValue.of_text(F.upper(value.text))


@rule_type("map_id")
def map_id(value: JsonValue, mapping: Mapping[Any, Any]) -> JsonValue:
    """Map a value by its string form, possibly to null. Unmatched values keep their value and type.

    In a rule, `mapping` may also be a DataFrame of unique IDs and their names, of any size.
    """
    entries = {str(old): JsonValue.constant(new).tagged for old, new in mapping.items()}
    if not entries:
        return value
    lookup_map = F.map_from_arrays(F.lit(list(entries)), F.array(*entries.values()))
    return value.replace_where(
        value.text.isin(*entries), JsonValue(F.try_element_at(lookup_map, value.text))
    )


@dataclass(frozen=True)
class Rule:
    """A single cleaning step. If `event_types` is empty, it applies to all events, including those with no type."""

    type: str
    field: str
    event_types: Sequence[str] = ()
    options: Mapping[str, Any] = field(default_factory=dict)
    number: int | None = None

    def __post_init__(self) -> None:
        if self.type not in _RULE_TYPES:
            raise ValueError(
                f"No rule type is called {self.type!r}; choose from {', '.join(sorted(_RULE_TYPES))}."
            )
        if not isinstance(self.field, str):
            raise ValueError(
                f"A {self.type} rule needs the name of a field, not {self.field!r}."
            )
        if isinstance(self.event_types, str):
            raise ValueError(f"The event_types of the {self} must be a list.")
        try:
            inspect.signature(_RULE_TYPES[self.type]).bind(None, **self.options)
        except TypeError as error:
            raise ValueError(f"Wrong options for the {self}: {error}.") from None
        if self.type == "map_id" and not isinstance(self.options["mapping"], DataFrame):
            self._check_mapping(self.options["mapping"])

    def _check_mapping(self, mapping: object) -> None:
        if not isinstance(mapping, Mapping):
            raise ValueError(f"The mapping of the {self} must list old and new values.")
        for key in mapping:
            if key is None or isinstance(key, bool):
                raise ValueError(
                    f"A mapping key of the {self} reads as {key}. "
                    "Put quotes around words such as NO or ON, which YAML takes for a boolean or null."
                )

    def __str__(self) -> str:
        return f"{self.type} rule on {self.field!r}"

    def apply(self, value: JsonValue) -> JsonValue:
        return _RULE_TYPES[self.type](value, **self.options)


def parse_rules(yaml_text: str) -> list[Rule]:
    """Parse the `rules` list of a YAML document, preserving its order."""
    config = yaml.safe_load(yaml_text) or {}
    entries = (config.get("rules") or []) if isinstance(config, dict) else None
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ValueError(
            "A rule file must hold `rules`, a list of entries with a type and a field."
        )
    return [
        Rule(
            entry.get("type"),
            entry.get("field"),
            entry.get("event_types") or (),
            {
                key: value
                for key, value in entry.items()
                if key not in ("type", "field", "event_types")
            },
            rule_no,
        )
        for rule_no, entry in enumerate(entries, start=1)
    ]


def read_rules(path: str | Path) -> list[Rule]:
    return parse_rules(Path(path).read_text(encoding="utf-8"))


def standard_rules() -> list[Rule]:
    """Load the bundled rules, which uppercase the platform and map the main country codes to names on init events."""
    return parse_rules(
        (resources.files("playtally") / "config/standard_rules.yaml").read_text("utf-8")
    )


def rules_from_tables(rules_df: DataFrame, mappings_df: DataFrame) -> list[Rule]:
    """Load a rule set from configuration tables, ordered by rule_no.

    `rules_df` has rule_no, rule_type, field_name and event_types; `mappings_df` has rule_no, old_text and new_text.
    Rules and small mappings are collected to the driver to build the query plan; large mappings remain DataFrames.
    """
    rule_rows = rules_df.orderBy("rule_no").collect()
    mapping_rule_nos = [row.rule_no for row in rule_rows if row.rule_type == "map_id"]
    sizes_df = (
        mappings_df.filter(F.col("rule_no").isin(mapping_rule_nos))
        .groupBy("rule_no")
        .count()
    )
    large_rule_nos = [
        row.rule_no
        for row in sizes_df.filter(F.col("count") > INLINE_MAPPING_LIMIT).collect()
    ]

    mappings_by_rule: dict[int, Any] = {
        rule_no: {} for rule_no in mapping_rule_nos if rule_no not in large_rule_nos
    }
    for entry in mappings_df.filter(
        F.col("rule_no").isin(list(mappings_by_rule))
    ).collect():
        mappings_by_rule[entry.rule_no][entry.old_text] = entry.new_text
    for rule_no in large_rule_nos:
        mappings_by_rule[rule_no] = mappings_df.filter(
            F.col("rule_no") == rule_no
        ).select("old_text", "new_text")
    return [
        Rule(
            row.rule_type,
            row.field_name,
            row.event_types or (),
            (
                {"mapping": mappings_by_rule[row.rule_no]}
                if row.rule_no in mappings_by_rule
                else {}
            ),
            row.rule_no,
        )
        for row in rule_rows
    ]
