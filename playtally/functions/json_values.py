"""JSON values of any type as Spark columns, for cleaning and validating payloads without a fixed schema.

Parsing an object as `map<string,string>` loses the difference between 7 and "7", and a variant serializes 7.0
as 7, which would turn an invalid field into a valid one. To preserve types, `tag_strings` prefixes each JSON
string with a space before Spark parses the payload. Every value is then parsed as text whose first character
identifies its type. `JsonValue` encapsulates this encoding:

    in the payload     "7"     7      7.0     {"a": "b"}
    as tagged text     ' 7'    '7'    '7.0'   '{" a":" b"}'
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

# Spark's JSON parser is lenient by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_OBJECT_TYPE = MapType(StringType(), StringType())
JSON_TYPES = ("null", "string", "object", "array", "boolean", "integer", "number")

_STRING_TAG = " "
_TAGGED_STRING_PATTERN = r'" ((?:[^"\\]++|\\.)*+)"'
# Spark serializes numbers that overflow a double as "Infinity" or "-Infinity", the only untagged strings.
_OVERFLOW_PATTERN = r'(?<!\\)"(?<sign>-?)Infinity"'
# Numbers are quoted and tagged with # so that Spark's parser does not convert them to doubles.
_NEXT_NUMBER_PATTERN = r'\G((?:"[^"]*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_QUOTED_NUMBER_OR_TAGGED_PATTERN = r'"#([^"]*+)"|(") ((?:[^"\\]++|\\.)*+")'


def tag_strings(json_text: Column) -> Column:
    """Prefix every string value and key with the string tag.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so every remaining quote is a string
    delimiter. The space added after a closing quote is insignificant whitespace.
    """
    unicode_escaped = json_text
    for escape, unicode_escape in (("\\\\", "\\u005c"), ('\\"', "\\u0022")):
        unicode_escaped = F.replace(
            unicode_escaped, F.lit(escape), F.lit(unicode_escape)
        )
    normalized = F.when(json_text.contains("\\"), unicode_escaped).otherwise(json_text)
    return F.replace(normalized, F.lit('"'), F.lit('"' + _STRING_TAG))


def tagged_key(key: str) -> str:
    """Return `key` as it appears in tagged JSON."""
    return _STRING_TAG + key


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A column with one JSON value per row. Missing keys and JSON nulls are both represented as null."""

    tagged: Column

    @classmethod
    def of_text(cls, text: Column) -> JsonValue:
        return cls(F.concat(F.lit(_STRING_TAG), text))

    @classmethod
    def of_number(cls, number: Column) -> JsonValue:
        return cls(number.cast("string"))

    @classmethod
    def constant(cls, value: object) -> JsonValue:
        if value is None:
            return cls(F.lit(None).cast("string"))
        if isinstance(value, str):
            return cls(F.lit(_STRING_TAG + value))
        return cls(
            tag_strings(
                F.lit(json.dumps(value, separators=(",", ":"), allow_nan=False))
            )
        )

    @classmethod
    def member(cls, members: Column, key: str) -> JsonValue:
        """Look up `key` in a map of tagged members."""
        return cls(F.try_element_at(members, F.lit(tagged_key(key))))

    @cached_property
    def is_null(self) -> Column:
        return F.isnull(self.tagged)

    @cached_property
    def is_present(self) -> Column:
        return F.isnotnull(self.tagged)

    @cached_property
    def is_string(self) -> Column:
        return self.tagged.startswith(_STRING_TAG)

    @cached_property
    def is_integer(self) -> Column:
        """Whether this is a number written without a fraction or exponent."""
        return self.tagged.rlike(r"^-?\d+$")

    def _is(self, json_type: str) -> Column:
        match json_type:
            case "null":
                return self.is_null
            case "string":
                return self.is_string
            case "object":
                return self.tagged.startswith("{")
            case "array":
                return self.tagged.startswith("[")
            case "boolean":
                return self.tagged.isin("true", "false")
            case "integer":
                return self.is_integer
            case "number":
                return F.isnotnull(self.number)
        raise ValueError(f"JSON has no type {json_type!r}.")

    def has_type(self, json_types: Collection[str]) -> Column:
        """Check whether the value has one of the given `JSON_TYPES`. Integers also count as numbers."""
        type_checks = (
            F.when(self._is(json_type), True)
            for json_type in JSON_TYPES
            if json_type in json_types
        )
        return F.coalesce(*type_checks, F.lit(False))

    @cached_property
    def json_type(self) -> Column:
        """The first matching type in `JSON_TYPES`."""
        return F.coalesce(
            *(F.when(self._is(json_type), json_type) for json_type in JSON_TYPES)
        )

    @cached_property
    def string(self) -> Column:
        """The content of a string; null for other types."""
        return F.when(
            self.is_string, F.substr(self.tagged, F.lit(len(_STRING_TAG) + 1))
        )

    @cached_property
    def length(self) -> Column:
        """The number of code points in a string; null for other types."""
        return F.when(self.is_string, F.length(self.tagged) - len(_STRING_TAG))

    @cached_property
    def integer(self) -> Column:
        """The value of an integer that fits in 64 bits; null otherwise."""
        return F.when(self.is_integer, self.tagged.try_cast("bigint"))

    @cached_property
    def number(self) -> Column:
        """The value of any number as a double; null for other types."""
        return F.when(
            ~self.is_string, F.btrim(self.tagged, F.lit('"')).try_cast("double")
        )

    @cached_property
    def members(self) -> Column:
        """The tagged members of an object; null for other types."""
        return F.when(
            self._is("object"), F.from_json(self.tagged, JSON_OBJECT_TYPE, STRICT_JSON)
        )

    @cached_property
    def text(self) -> Column:
        """The unquoted content of a string; serialized JSON for other types."""
        return F.coalesce(self.string, self._untagged)

    @cached_property
    def quoted(self) -> Column:
        """A string value as a quoted and escaped JSON literal."""
        return F.btrim(F.to_json(F.array(self.string)), F.lit("[]"))

    @cached_property
    def json(self) -> Column:
        """The value serialized as JSON, with nulls written as `null`."""
        return F.coalesce(
            F.when(self.is_string, self.quoted), self._untagged, F.lit("null")
        )

    @cached_property
    def _untagged(self) -> Column:
        """A non-string value serialized as JSON, with tags removed from nested strings."""
        overflow_restored = F.regexp_replace(
            self.tagged, _OVERFLOW_PATTERN, "${sign}1e999"
        )
        untagged = F.regexp_replace(overflow_restored, _TAGGED_STRING_PATTERN, '"$1"')
        return F.when(self.tagged.contains('"'), untagged).otherwise(self.tagged)

    def replace_where(self, condition: Column, replacement: JsonValue) -> JsonValue:
        """Return `replacement` where `condition` is true, otherwise this value."""
        return JsonValue(F.when(condition, replacement.tagged).otherwise(self.tagged))


def _unquote_numbers(value: JsonValue) -> Column:
    """Serialize a value as JSON, restoring quoted, #-tagged numbers to numeric literals."""
    return (
        F.when(value.is_string, value.quoted)
        .when(value.tagged.startswith("#"), F.substr(value.tagged, F.lit(2)))
        .otherwise(
            F.coalesce(
                F.regexp_replace(
                    value.tagged, _QUOTED_NUMBER_OR_TAGGED_PATTERN, "$1$2$3"
                ),
                F.lit("null"),
            )
        )
    )


def replace_json_values(
    json_text: Column, replacements: Mapping[str, tuple[Column, JsonValue]]
) -> Column:
    """Replace top-level values in a JSON object, applying each replacement where its condition is true.

    Missing keys are not added, key order is preserved, and all other numbers keep their full precision.
    """

    def serialize_member(member: Column) -> Column:
        key = JsonValue(member["key"])
        value_text = _unquote_numbers(JsonValue(member["value"]))
        for target_key, (condition, value) in replacements.items():
            value_text = F.when(
                (key.tagged == tagged_key(target_key)) & condition, value.json
            ).otherwise(value_text)
        return F.concat(key.quoted, F.lit(":"), value_text)

    tagged_json = F.regexp_replace(
        tag_strings(json_text), _NEXT_NUMBER_PATTERN, '$1"#$2"'
    )
    members = F.map_entries(F.from_json(tagged_json, JSON_OBJECT_TYPE, STRICT_JSON))
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(members, serialize_member), ","),
        F.lit("}"),
    )
