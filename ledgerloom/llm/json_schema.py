"""JSON Schema validation using built-in functions on Spark's variant type."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    flatten,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_variant_get,
    when,
)

from ledgerloom.llm.expressions import bind

Schema = Mapping[str, Any]

# Regexes that match the canonical JSON serialization of each type.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": "^-?[0-9]",
    "integer": r"^-?[0-9]+(\.0)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations, each as `path: keyword`. SQL null is treated as JSON null.

    Raises `ValueError` if the schema uses an unsupported keyword, so that no constraint is silently skipped.
    """
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"{path}: unsupported keywords {sorted(unsupported)}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{path}: additionalProperties must be true or false")

    violations = [
        bind(
            coalesce(to_json(value), lit("null")),
            lambda text: _value_violations(value, text, schema, path),
        )
    ]
    if "items" in schema:
        elements = try_variant_get(value, "$", "array<variant>")
        violations.append(
            flatten(
                transform(
                    elements,
                    lambda item: find_violations(item, schema["items"], f"{path}[]"),
                )
            )
        )
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        fields = try_variant_get(value, "$", "map<string, variant>")
        violations.append(
            bind(
                fields,
                lambda f: when(f.isNotNull(), _field_violations(f, schema, path)),
            )
        )
    return array_distinct(_concat_non_null(violations))


def _value_violations(value: Column, text: Column, schema: Schema, path: str) -> Column:
    violation_flags = {}
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        violation_flags["type"] = ~text.rlike(
            "|".join(_TYPE_PATTERNS[name] for name in type_names)
        )
    if "enum" in schema:
        violation_flags["enum"] = ~text.isin(
            [to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]]
        )
    if "minimum" in schema:
        violation_flags["minimum"] = text.try_cast("double") < schema["minimum"]
    if "maximum" in schema:
        violation_flags["maximum"] = text.try_cast("double") > schema["maximum"]
    if "pattern" in schema:
        violation_flags["pattern"] = text.startswith('"') & ~value.try_cast(
            "string"
        ).rlike(schema["pattern"])
    return _concat_non_null(
        [
            when(is_violated, lit([f"{path}: {keyword}"]))
            for keyword, is_violated in violation_flags.items()
        ]
    )


def _field_violations(fields: Column, schema: Schema, path: str) -> Column:
    properties = schema.get("properties", {})
    required = schema.get("required", ())
    violations = [
        when(~map_contains_key(fields, name), lit([f"{path}.{name}: required"]))
        for name in required
    ]
    for name, subschema in properties.items():
        violations.append(
            when(
                map_contains_key(fields, name),
                find_violations(fields[name], subschema, f"{path}.{name}"),
            )
        )
    if not schema.get("additionalProperties", True):
        extra_keys = F.filter(
            map_keys(fields), lambda name: ~name.isin(list(properties))
        )
        violations.append(
            transform(
                extra_keys,
                lambda key: concat(lit(f"{path}."), key, lit(": additionalProperties")),
            )
        )
    return _concat_non_null(violations)


def _concat_non_null(arrays: list[Column]) -> Column:
    """Concatenate string arrays, skipping any array that is null."""
    return flatten(array_compact(array(*arrays).cast("array<array<string>>")))
