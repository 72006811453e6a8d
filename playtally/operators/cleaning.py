"""Apply a chain of cleaning rules to JSON messages or to the columns of stored events.

Fields referenced by the rules are extracted into working columns, and each rule is one projection on them. A
payload is rewritten only if a rule changed it; all others pass through byte for byte.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playtally.functions import utc
from playtally.functions.json_values import (
    JsonValue,
    tag_strings,
    tagged_key,
    replace_json_values,
)
from playtally.operators.decoding import MEMBERS, payload_text, with_json_object
from playtally.operators.lookup import join_lookup
from playtally.operators.rules import INLINE_MAPPING_LIMIT, Rule
from playtally.schemas import EVENT_COLUMNS, EVENT_FIELDS, TYPE_KEY, USER_KEY
from playtally.sources.folders import create_empty_df

# Clients send the user id as a number or a string. It is cast to a string before any configured rule runs.
_USER_ID_AS_TEXT = Rule("to_text", USER_KEY)
_TEXT_COLUMNS = {
    field.key: name
    for name, field in EVENT_FIELDS.items()
    if field.wire_type == StringType()
}


def _text_struct(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


class _RuleChain:
    """Ordered rules, with working columns that hold the current values of their fields and of `extra_keys`."""

    def __init__(self, rules: Sequence[Rule], extra_keys: Iterable[str] = ()):
        self.rules = rules
        keys = dict.fromkeys([TYPE_KEY, *(rule.field for rule in rules), *extra_keys])
        self.columns = {key: f"_field_{position}" for position, key in enumerate(keys)}
        self.values = {
            key: JsonValue(F.col(name)) for key, name in self.columns.items()
        }

    def parse(self, messages: DataFrame) -> DataFrame:
        """Add the working columns and `_sent`, a struct of their original values (null for malformed payloads)."""
        if MEMBERS in messages.columns:
            values = (
                JsonValue.member(F.col(MEMBERS), key).tagged.alias(name)
                for key, name in self.columns.items()
            )
            rows = messages.withColumn(
                "_sent", F.when(F.isnotnull(MEMBERS), F.struct(*values))
            )
        else:
            rows = with_json_object(
                messages,
                "_sent",
                tag_strings(payload_text()),
                _text_struct(map(tagged_key, self.columns)),
            )
            # JSON keys are case-sensitive but Spark field names are not, so rename the fields by position.
            rows = rows.withColumn(
                "_sent",
                F.col("_sent").cast(_text_struct([*self.columns.values(), "_end"])),
            )
        return rows.withColumns(
            {name: F.col(f"_sent.{name}") for name in self.columns.values()}
        )

    def in_scope(self, rule: Rule) -> Column:
        return (
            self.values[TYPE_KEY].string.isin(*rule.event_types)
            if rule.event_types
            else F.lit(True)
        )

    def step(self, rows: DataFrame, rule: Rule) -> DataFrame:
        """Apply one rule to its working column."""
        column = self.columns[rule.field]
        value = self.values[rule.field]
        should_apply = self.in_scope(rule) & value.is_present
        mapping_df = _build_mapping_table(rows.sparkSession, rule)
        if mapping_df is None:
            return rows.withColumn(
                column, value.replace_where(should_apply, rule.apply(value)).tagged
            )
        joined = join_lookup(
            rows.withColumn("_old", F.when(should_apply, value.text)),
            mapping_df,
            "_old",
        )
        mapped = value.replace_where(F.col("_found"), JsonValue(F.col("_new")))
        return joined.withColumn(column, mapped.tagged).drop(*mapping_df.columns)

    def run(self, rows: DataFrame) -> DataFrame:
        return reduce(self.step, self.rules, rows)

    def payload(self) -> Column:
        """Return the payload with current field values, or null if malformed. Use after `parse` and `run`."""
        rule_columns = {rule.field: self.columns[rule.field] for rule in self.rules}
        changed = {
            key: F.expr(f"{name} IS DISTINCT FROM _sent.{name}")
            for key, name in rule_columns.items()
        }
        original = F.col("payload").cast("string")
        rewritten = replace_json_values(
            original, {key: (changed[key], self.values[key]) for key in rule_columns}
        )
        return F.when(reduce(or_, changed.values()), rewritten).when(
            F.isnotnull("_sent"), original
        )


def _build_mapping_table(spark: SparkSession, rule: Rule) -> DataFrame | None:
    """Return a lookup table for a map_id rule whose mapping can't be inlined in the query plan, otherwise None."""
    mapping = rule.options["mapping"] if rule.type == "map_id" else {}
    if isinstance(mapping, DataFrame):
        mapping_df = mapping.toDF("old", "new")
        new = JsonValue.of_text(F.col("new").cast("string"))
    elif len(mapping) > INLINE_MAPPING_LIMIT:
        pairs = {str(old): json.dumps({"value": new}) for old, new in mapping.items()}
        mapping_df = spark.createDataFrame(
            list(pairs.items()), "old string, new string"
        )
        new = JsonValue.member(JsonValue(tag_strings(F.col("new"))).members, "value")
    else:
        return None
    return mapping_df.select(
        F.col("old").cast("string").alias("_old"),
        new.tagged.alias("_new"),
        F.lit(True).alias("_found"),
    )


def try_clean(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `readable` flag and the `cleaned` payload, which is null unless the input is a single JSON object.

    The user id is always cast to a string first. Keys not referenced by any rule keep their values.
    """
    chain = _RuleChain([_USER_ID_AS_TEXT, *rules])
    rows = chain.run(chain.parse(messages))
    return rows.select(
        *messages.columns,
        F.isnotnull("_sent").alias("readable"),
        chain.payload().alias("cleaned"),
    )


def clean(
    messages: DataFrame,
    rules: Sequence[Rule],
    text_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop malformed messages and apply the rules to the remaining payloads.

    `text_fields` maps extra output column names to top-level keys, whose cleaned values are extracted as strings.
    """
    text_fields = text_fields or {}
    chain = _RuleChain([_USER_ID_AS_TEXT, *rules], text_fields.values())
    rows = chain.run(chain.parse(messages).filter("_sent IS NOT NULL")).withColumn(
        "payload", chain.payload()
    )
    return rows.select(
        *messages.columns,
        *(chain.values[key].text.alias(name) for name, key in text_fields.items()),
    )


def _as_event_column(value: JsonValue, column: str) -> Column:
    wire_type = EVENT_FIELDS[column].wire_type
    if wire_type == StringType():
        return value.text
    if wire_type == DoubleType():
        return value.number
    return (
        utc.from_epoch_seconds(value.integer)
        if column == "event_time"
        else value.integer
    )


def clean_and_decode(
    messages: DataFrame, rules: Sequence[Rule], columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Compute `decode(clean(messages, rules), columns)` with one parse and no intermediate JSON serialization."""
    keys = {column: EVENT_FIELDS[column].key for column in columns}
    chain = _RuleChain([_USER_ID_AS_TEXT, *rules], keys.values())
    rows = chain.run(chain.parse(messages).filter("_sent IS NOT NULL"))
    decoded = (
        _as_event_column(chain.values[key], column).alias(column)
        for column, key in keys.items()
    )
    return rows.select(
        *(name for name in messages.columns if name != "payload"), *decoded
    )


def measure_rule_impact(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Dry-run the rules and count, per rule, well-formed messages that are in scope, have a value, and change."""
    if not rules:
        return create_empty_df(
            messages.sparkSession,
            "rule_no bigint, in_scope bigint, with_value bigint, changed bigint",
        )
    chain = _RuleChain(rules)
    rows = chain.parse(messages).filter("_sent IS NOT NULL")
    counts = []
    for position, rule in enumerate(rules, start=1):
        text = chain.values[rule.field].text
        scope, before, after = (
            f"_{name}_{position}" for name in ("scope", "before", "after")
        )
        rows = rows.withColumns({scope: chain.in_scope(rule), before: text})
        rows = chain.step(rows, rule).withColumn(after, text)
        counts.append(
            F.struct(
                F.expr(
                    f"{position if rule.number is None else rule.number}L AS rule_no"
                ),
                F.expr(f"count_if({scope}) AS in_scope"),
                F.expr(f"count_if({scope} AND {before} IS NOT NULL) AS with_value"),
                F.expr(f"count_if({before} IS DISTINCT FROM {after}) AS changed"),
            )
        )
    return rows.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def get_stored_column(rule: Rule) -> str:
    """Return the name of the event table's string column that stores a rule's field."""
    if rule.field not in _TEXT_COLUMNS:
        raise ValueError(f"The {rule} names no text column of the event table.")
    return _TEXT_COLUMNS[rule.field]


def clean_columns(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply rules to decoded events. Each rule must target a field stored in a string column."""
    chain = _RuleChain(rules)
    cleaned_cols = {
        get_stored_column(rule): chain.values[rule.field].text for rule in rules
    }
    working_cols = {
        name: JsonValue.of_text(F.col(_TEXT_COLUMNS[key])).tagged
        for key, name in chain.columns.items()
    }
    return (
        chain.run(events.withColumns(working_cols))
        .withColumns(cleaned_cols)
        .drop(*working_cols)
    )
