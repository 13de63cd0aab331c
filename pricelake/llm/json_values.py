"""Strict JSON parsing, canonical serialization, and the JSON Schema subset for tool definitions."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Keyword -> (JSON type it constrains, function that measures the value, comparison with the limit).
_LIMITS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_KEYWORDS = {
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_LIMITS,
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def parse_strict_json(text: str) -> Any:
    """Parse JSON `text` of any nesting depth, converting whole numbers to integers.

    Raises ValueError for malformed JSON, duplicate keys, non-finite numbers and unpaired
    surrogates.
    """
    decoder = json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys,
        parse_float=_number,
        parse_constant=_number,
    )
    try:
        value = decoder.decode(text)
    except RecursionError:
        value = parse_json_iteratively(text, decoder)
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize `value` as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    try:
        return json.dumps(
            value, ensure_ascii=False, sort_keys=True, separators=(",", ":")
        )
    except RecursionError:
        return serialize_json_iteratively(value)


def parse_json_iteratively(text: str, decoder: json.JSONDecoder) -> Any:
    """Parse like `decoder.decode` without recursion, delegating only scalars to `decoder`."""
    members = []
    closing_bracket = ""
    stack = []
    pos = 0
    while True:
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        char = text[pos : pos + 1]
        after_key = closing_bracket == "}" and len(members) % 2 == 1
        if not stack and members:
            if char:
                raise ValueError(f"extra data at {pos}")
            return members[0]
        if stack and char == closing_bracket and not after_key:
            value = (
                members
                if char == "]"
                else _reject_duplicate_keys([*zip(members[::2], members[1::2])])
            )
            (members, closing_bracket), pos = stack.pop(), pos + 1
            members.append(value)
            continue
        if members:
            if char != (":" if after_key else ","):
                raise ValueError(f"expected a separator at {pos}")
            pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()
            char = text[pos : pos + 1]
        if closing_bracket == "}" and not after_key and char != '"':
            raise ValueError(f"expected a key at {pos}")
        if char in _CLOSING_BRACKETS:
            stack.append((members, closing_bracket))
            members = []
            closing_bracket = _CLOSING_BRACKETS[char]
            pos = pos + 1
        else:
            value, pos = decoder.raw_decode(text, pos)
            members.append(value)


def serialize_json_iteratively(value: Any) -> str:
    """Serialize like `canonical` without recursion.

    Tuples on the stack mark already serialized text, since no JSON value is a tuple.
    """
    parts, stack = [], [value]
    while stack:
        match item := stack.pop():
            case tuple():
                parts += item
            case dict() if item:
                stack.append(("}",))
                for key in sorted(item, reverse=True):
                    stack += [item[key], (canonical(key), ":"), (",",)]
                stack[-1] = ("{",)
            case list() if item:
                stack.append(("]",))
                for member in reversed(item):
                    stack += [member, (",",)]
                stack[-1] = ("[",)
            case _:
                parts.append(canonical(item))
    return "".join(parts)


def find_references(value: Any) -> set[str]:
    """Return the IDs of all calls whose results `value` references, at any depth."""
    call_ids, stack = set(), [value]
    while stack:
        item = stack.pop()
        if is_reference(item):
            call_ids.add(item["$ref"])
        elif isinstance(item, dict | list):
            stack += item.values() if isinstance(item, dict) else item
    return call_ids


def is_reference(value: Any) -> bool:
    """Return whether `value` is `{"$ref": id}`, a placeholder for the result of another call."""
    return (
        isinstance(value, dict)
        and list(value) == ["$ref"]
        and isinstance(value["$ref"], str)
    )


def validate_schema_keywords(schema: Mapping) -> None:
    """Raise ValueError for keywords that `find_schema_violations` would silently ignore."""
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items"), schema.get("additionalProperties")]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        if isinstance(subschema, Mapping):
            validate_schema_keywords(subschema)


def find_schema_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each violation of `schema` as `path:keyword`. Reference values are not validated."""
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or is_reference(value):
        return
    allowed_types = schema.get("type", list(_TYPES))
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(type(value) in _TYPES[json_type] for json_type in allowed_types):
        yield f"{path}:type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}:enum"
    for keyword, (json_type, measure, compare) in _LIMITS.items():
        if keyword in schema and type(value) in _TYPES[json_type]:
            if not compare(measure(value), schema[keyword]):
                yield f"{path}:{keyword}"
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{i}]"
            )
    if isinstance(value, dict):
        missing_keys = [key for key in schema.get("required", ()) if key not in value]
        yield from (f"{path}.{key}:required" for key in missing_keys)
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(key, additional_schema)
            yield from find_schema_violations(value[key], subschema, f"{path}.{key}")


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError("not a finite number")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value
