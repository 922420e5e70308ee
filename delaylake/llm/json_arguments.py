"""Strict parsing, JSON Schema validation and canonical serialisation of tool call arguments."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal, InvalidOperation
from typing import Any

# An object with only this key is a reference to the result of the call with the given id.
RESULT_REFERENCE = "$result"
MAX_DEPTH = 64

_TYPES = {
    "null": type(None),
    "boolean": bool,
    "number": Decimal,
    "string": str,
    "array": list,
    "object": dict,
}

# Maps each JSON Schema range or length keyword to the type it applies to and the comparison that must hold.
_BOUNDS = {
    "minimum": (Decimal, operator.ge),
    "maximum": (Decimal, operator.le),
    "exclusiveMinimum": (Decimal, operator.gt),
    "exclusiveMaximum": (Decimal, operator.lt),
    "minLength": (str, operator.ge),
    "maxLength": (str, operator.le),
    "minItems": (list, operator.ge),
    "maxItems": (list, operator.le),
}
_CHECKS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

# Reuse one encoder: with non-default options, json.dumps would create one for every key and value.
_ENCODER = json.JSONEncoder(ensure_ascii=False)


def parse(text: str) -> Any:
    """Parse strict JSON, reading numbers as ``Decimal`` to preserve precision.

    Raises ValueError on duplicate keys, NaN, unpaired surrogates or nesting deeper than ``MAX_DEPTH``.
    """

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return members

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except (RecursionError, InvalidOperation) as error:
        raise ValueError("too deeply nested, or too large an exponent") from error
    nodes = [value]
    for _ in range(MAX_DEPTH):
        if not (nodes := [child for node in nodes for child in _child_values(node)]):
            canonical(value).encode()
            return value
    raise ValueError("too deeply nested")


def canonical(value: Any) -> str:
    """Serialise to canonical JSON: sorted keys, no whitespace, minimal escaping and no redundant zeros."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_ENCODER.encode(key)}:{canonical(value[key])}"
                for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        mantissa, separator, exponent = format(
            value, "f" if -7 < value.adjusted() < 21 else "e"
        ).partition("e")
        return (
            (mantissa.rstrip("0").rstrip(".") if "." in mantissa else mantissa)
            + separator
            + exponent
            if value
            else "0"
        )
    return _ENCODER.encode(value)


def iter_references(value: Any) -> Iterator[str]:
    """Yield the ids of the calls whose results ``value`` references."""
    if _is_reference(value):
        yield value[RESULT_REFERENCE]
    else:
        for child in _child_values(value):
            yield from iter_references(child)


def prepare_schema(schema: Mapping | bool) -> dict | bool:
    """Normalise a schema for :func:`iter_violations`. Raises ValueError on unsupported keywords."""

    def validate_keywords(subschema: dict | bool) -> None:
        if isinstance(subschema, bool):
            return
        if unsupported := subschema.keys() - _CHECKS - _BOUNDS.keys() - _ANNOTATIONS:
            raise ValueError(
                f"unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
            )
        children = [
            subschema.get("items", True),
            subschema.get("additionalProperties", True),
            *subschema.get("anyOf", ()),
        ]
        for child in (*children, *subschema.get("properties", {}).values()):
            validate_keywords(child)

    validate_keywords(prepared := parse(json.dumps(schema)))
    return prepared


def iter_violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation in ``value``.

    A result reference satisfies any schema except ``False``.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(keyword, constraint, value)
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            property_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], property_schema, f"{path}.{key}")
    elif isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_violations(
                element, schema.get("items", True), f"{path}[{index}]"
            )


def _child_values(value: Any) -> Iterable:
    return (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_REFERENCE), str)
    )


def _satisfies_keyword(keyword: str, constraint: Any, value: Any) -> bool:
    if keyword == "type":
        return any(
            _has_type(value, type_name)
            for type_name in (
                [constraint] if isinstance(constraint, str) else constraint
            )
        )
    if keyword in ("enum", "const"):
        return canonical(value) in map(
            canonical, constraint if keyword == "enum" else [constraint]
        )
    if keyword == "anyOf":
        return any(
            next(iter_violations(value, subschema), None) is None
            for subschema in constraint
        )
    if keyword == "pattern":
        return not isinstance(value, str) or re.search(constraint, value) is not None
    if keyword in _BOUNDS:
        value_type, compare = _BOUNDS[keyword]
        return not isinstance(value, value_type) or compare(
            value if value_type is Decimal else len(value), constraint
        )
    return True


def _has_type(value: Any, type_name: str) -> bool:
    if type_name == "integer":
        return isinstance(value, Decimal) and value == value.to_integral_value()
    return isinstance(value, _TYPES[type_name])
