"""Parse and serialize the JSON payloads that hold landed price histories.

A payload is an array of bars, a single bar, or `{"error": text}` for a failed request. NaN,
Infinity and -Infinity are accepted as valid JSON, quoted or unquoted.
"""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from pricelake.schemas import BAR_VALUES, PAYLOAD_KEYS

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
WRITE_OPTIONS = {"ignoreNullFields": "false"}

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "~"
# Randomly generated per process so that it cannot collide with payload content.
_END_SENTINEL = uuid.uuid4().hex

# Spark also parses these literals as infinity, but they are not valid in payloads.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")


def _build_json_string_pattern(literals: Iterable[str]) -> str:
    """Build a regex matching any of `literals` as a JSON string, allowing Unicode escapes."""
    alternatives = (
        "".join(rf"(?:[{c}]|\\u(?i:{ord(c):04x}))" for c in literal)
        for literal in literals
    )
    return f'"(?:{"|".join(alternatives)})"'


_NONSTANDARD_INFINITY_PATTERN = "|".join(map(re.escape, _NONSTANDARD_INFINITIES))
_BARE_INFINITY_PATTERN = (
    rf'("(?:[^"\\]++|\\.)*+")|(?={_NONSTANDARD_INFINITY_PATTERN})(.)'
)
_VALUE_KEY_PATTERN = _build_json_string_pattern(
    PAYLOAD_KEYS[name] for name in BAR_VALUES
)
_QUOTED_INFINITY_PATTERN = rf"({_VALUE_KEY_PATTERN}\s*:\s*){_build_json_string_pattern(_NONSTANDARD_INFINITIES)}"


def is_json_object(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*\{")


def _reject_nonstandard_infinities(text: Column, typed: bool) -> Column:
    """Turn unquoted literals such as `+INF` into syntax errors by doubling their sign.

    If `typed` is true, also replace quoted ones in bar value fields with null. The regexes are
    expensive, so they run only on the few rows that match a cheap substring check.
    """
    sanitized = regexp_replace(text, _BARE_INFINITY_PATTERN, "$1$2$2")
    if typed:
        sanitized = regexp_replace(sanitized, _QUOTED_INFINITY_PATTERN, "$1null")
    may_contain_infinity = (
        text.contains("INF") | text.contains("+Infinity") | text.contains("\\u00")
    )
    return when(may_contain_infinity, sanitized).otherwise(text)


def parse_framed(text: Column, data_type: DataType) -> Column:
    """Parse `text` wrapped in the frame `[text, sentinel]`; use `unframe` to extract the value.

    `from_json` stops after the first value and ignores trailing content. Inside the frame, trailing
    content either causes a syntax error or displaces the sentinel. The sentinel is encoded as an
    array containing one error object, so `data_type` must be able to represent that.
    """
    framed = concat(lit("["), text, lit(f',[{{"error":"{_END_SENTINEL}"}}]]'))
    return from_json(framed, ArrayType(data_type), _READ_OPTIONS)


def unframe(parsed: Column) -> Column:
    """Extract the `parse_framed` value, or null unless the input was exactly one valid value."""
    is_valid_frame = (size(parsed) == 2) & to_json(get(parsed, 1)).contains(
        _END_SENTINEL
    )
    return when(is_valid_frame, get(parsed, 0))


def decode_payload(text: Column, element_type: DataType) -> Column:
    """Parse a payload as a framed array of `element_type`, wrapping a single object in an array.

    A type mismatch nulls only the affected field. An element that is neither an object nor null
    invalidates the whole array.
    """
    prefix, suffix = (
        when(is_json_object(text), bracket).otherwise("") for bracket in "[]"
    )
    sanitized = _reject_nonstandard_infinities(text, typed=True)
    return parse_framed(concat(prefix, sanitized, suffix), ArrayType(element_type))


def parse_payload_variant(text: Column) -> Column:
    """Parse a payload as a framed variant. Unlike `parse_json`, keeps unquoted NaN and infinity."""
    return parse_framed(
        _reject_nonstandard_infinities(text, typed=False), VariantType()
    )


def get_variant_string(variant: Column, path: str) -> Column:
    """Return the variant field at `path` if it is a JSON string, otherwise null."""
    field = try_variant_get(variant, path, "variant")
    return when(schema_of_variant(field) == "STRING", field.cast("string"))


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is malformed or invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_date(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyy-MM-dd."""
    return timestamp.cast("date").cast("string")


def build_bar_struct(timestamp: Column) -> Column:
    """Combine the row's bar columns into a struct with the payload keys as field names."""
    return struct(
        format_date(timestamp).alias(PAYLOAD_KEYS["date"]),
        *[col(name).alias(PAYLOAD_KEYS[name]) for name in BAR_VALUES],
    )


def collect_bars(timestamp: Column) -> Column:
    """Aggregate a group's bars into an array of `build_bar_struct` values sorted by time."""
    timestamped_bar = struct(
        timestamp.alias("moment"), build_bar_struct(timestamp).alias("bar")
    )
    return sort_array(collect_list(timestamped_bar)).getField("bar")


def encode_payload(value: Column) -> Column:
    """Serialize to JSON so that numbers, nulls, NaN and infinities round-trip unchanged."""
    return to_json(value, WRITE_OPTIONS)


def encode_error_payload(message: Column) -> Column:
    return encode_payload(struct(message.alias("error")))


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string in `text`, including keys, with a marker.

    Reading a value as text strips its quotes. The marker lets `json_type` tell "12" from 12.
    """
    return regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')


def strip_string_marker(marked: Column) -> Column:
    return substr(marked, lit(len(_STRING_MARKER) + 1))


def json_type(marked: Column) -> Column:
    """Infer the JSON type of a value that was read as text after `mark_strings`."""
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(_STRING_MARKER), "string")
        .when(marked.startswith("["), "array")
        .when(marked.startswith("{"), "object")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked.contains(".") | marked.startswith('"'), "float")
        .otherwise("integer")
    )
