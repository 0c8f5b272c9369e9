"""Strict JSON parsing, canonical serialization, and validation against common JSON Schema keywords."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

_JSON_TYPES = {
    "array": list,
    "boolean": bool,
    "integer": int,
    "null": type(None),
    "object": dict,
    "string": str,
}
# Maps each limit keyword to (applicable types, measure function, comparison operator).
_LIMIT_KEYWORDS = {
    "minimum": ((int, float), operator.pos, operator.ge),
    "maximum": ((int, float), operator.pos, operator.le),
    "exclusiveMinimum": ((int, float), operator.pos, operator.gt),
    "exclusiveMaximum": ((int, float), operator.pos, operator.lt),
    "minLength": ((str,), len, operator.ge),
    "maxLength": ((str,), len, operator.le),
    "minItems": ((list,), len, operator.ge),
    "maxItems": ((list,), len, operator.le),
}
_VALIDATION_KEYWORDS = {
    "additionalProperties",
    "anyOf",
    "const",
    "enum",
    "items",
    "pattern",
    "properties",
    "required",
    "type",
}
_ANNOTATION_KEYWORDS = {
    "$comment",
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}


def parse_strict_json(text: str) -> object:
    """Parse JSON text. Raises ValueError for invalid syntax, duplicate keys, or values that cannot be serialized."""
    try:
        value = json.loads(
            text, object_pairs_hook=_object, parse_float=_number, parse_constant=_number
        )
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical_json(value: object) -> str:
    """Serialize a value returned by :func:`parse_strict_json` in canonical form.

    The output has sorted keys, compact separators and minimal escaping. Parsing already converts ``1.0`` to ``1``.
    """
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses unsupported keywords, which would otherwise be silently ignored."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", ()),
    ]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        require_supported_schema(subschema)


def iter_schema_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """The place and the keyword of every rule of the schema that the value breaks, such as ``$.days: maximum``."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_rule(keyword, schema[keyword], value)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(value[name], subschema, f"{path}.{name}")


def _satisfies_rule(keyword: str, rule, value: object) -> bool:
    if keyword in _LIMIT_KEYWORDS:
        types, measure, compare = _LIMIT_KEYWORDS[keyword]
        return type(value) not in types or compare(measure(value), rule)
    match keyword:
        case "type":
            names = [rule] if isinstance(rule, str) else rule
            return any(
                type(value)
                in ((int, float) if name == "number" else (_JSON_TYPES[name],))
                for name in names
            )
        case "enum" | "const":
            allowed_values = parse_strict_json(
                json.dumps(rule if keyword == "enum" else [rule])
            )
            return canonical_json(value) in map(canonical_json, allowed_values)
        case "pattern":
            return not isinstance(value, str) or bool(re.search(rule, value))
        case "anyOf":
            return any(
                not any(iter_schema_violations(value, subschema)) for subschema in rule
            )
    return True


def _object(members: list[tuple[str, object]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("a key is repeated")
    return value


def _number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is no finite number")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value
