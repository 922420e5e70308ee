"""Parse raw JSON payloads into typed columns, and report cast failures and schema drift.

A payload is a VARIANT or a JSON string. Nearly all strings qualify for the *fast path*: exactly the
schema's keys in schema order, each with a value of its type and no escapes. A single regex parses those
at a third of the cost of the JSON parser, which handles the rest. Both paths give the same result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from delaylake.functions.columns import let, optimization_barrier, literal_map
from delaylake.functions.json_values import (
    try_cast,
    field_text,
    json_type,
    parse_strict_json,
)
from delaylake.schemas import OBSERVATION, POSITION, Schema

# The regex that a value of each SQL type must match to qualify for the fast path.
_FAST_PATH_VALUE_PATTERNS = {
    "string": r'"([^"\\\x00-\x1f]*+)"',
    "double": r"(-?(?:0|[1-9]\d{0,14}+)(?:\.\d{1,20}+)?)",
    "timestamp_ntz": r'"([1-9]\d{3}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)"',
}


def flatten_positions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each raw row into a typed position report; see :func:`flatten`."""
    return flatten(raw, POSITION, strict)


def flatten_weather(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each raw row into a typed weather observation; see :func:`flatten`."""
    return flatten(raw, OBSERVATION, strict)


def flatten(raw: DataFrame, fields: Schema, strict: bool = False) -> DataFrame:
    """Extract the top-level ``fields`` of ``raw_payload`` as typed columns, keeping ``loaded_at``.

    No rows are dropped: a missing key or a malformed payload yields nulls. A failed cast also
    yields null, or fails the job if ``strict`` is set. Supports streaming DataFrames.
    """
    cast_field = _cast_field_or_raise if strict else _try_cast_field
    return _extract_string_fields(raw, fields).select(
        *(cast_field(name, sql_type).alias(name) for name, sql_type in fields.items()),
        "loaded_at",
    )


def payload_may_contain(value: str) -> Column:
    """Build a Parquet pushdown predicate on JSON strings that keeps every payload with this field value.

    An alphanumeric value appears verbatim in the JSON, unless it is escaped or results from numeric overflow.
    """
    if not re.fullmatch(r"[\w-]+", value, re.ASCII) or "Infinity" in value:
        return F.lit(True)
    return F.col("raw_payload").contains(value) | F.col("raw_payload").contains("\\u")


def cast_failures(raw: DataFrame, fields: Schema) -> DataFrame:
    """Report each value that would fail a strict cast, with its count and first load time."""
    failures = [
        F.when(
            F.col(name).isNotNull() & _try_cast_field(name, sql_type).isNull(),
            F.struct(F.lit(name).alias("field"), F.col(name).alias("bad_value")),
        )
        for name, sql_type in fields.items()
        if sql_type != "string"
    ]
    return (
        _extract_string_fields(raw, fields)
        .select(F.inline(F.array(*failures)), "loaded_at")
        .filter(F.col("field").isNotNull())
        .groupBy("field", "bad_value")
        .agg(
            F.count("*").alias("failures"), F.min("loaded_at").alias("first_loaded_at")
        )
    )


def payload_profile(raw: DataFrame, fields: Schema) -> DataFrame:
    """Profile top-level keys by JSON type: payload count, load time range, and whether the key is in the schema.

    A non-object payload is reported under the field ``$``, with type 'invalid' if it is not valid JSON.
    """
    payload = F.col("raw_payload")
    if _has_variant_payload(raw):
        field_types = _get_field_types(payload)
    else:
        expected_types = {
            name: "number" if sql_type == "double" else "string"
            for name, sql_type in fields.items()
        }
        parsed_types = let(parse_strict_json(payload), _get_field_types)
        field_types = F.when(
            payload.rlike(_build_fast_path_pattern(fields)), literal_map(expected_types)
        ).otherwise(parsed_types)
    return (
        raw.select(F.explode(field_types).alias("field", "json_type"), "loaded_at")
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("payloads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("expected", F.col("field").isin(*fields))
    )


def _get_field_types(payload: Column) -> Column:
    field_map = F.coalesce(
        F.try_variant_get(payload, "$", "map<string, variant>"),
        F.create_map(F.lit("$"), payload),
    )
    return F.transform_values(
        field_map, lambda _, value: F.coalesce(json_type(value), F.lit("invalid"))
    )


def _has_variant_payload(raw: DataFrame) -> bool:
    return isinstance(raw.schema["raw_payload"].dataType, VariantType)


def _build_fast_path_pattern(fields: Schema) -> str:
    field_patterns = (
        f'"{name}": ?{_FAST_PATH_VALUE_PATTERNS[sql_type]}'
        for name, sql_type in fields.items()
    )
    return r"\A\{" + ", ?".join(field_patterns) + r"\}\z"


def _extract_string_fields(raw: DataFrame, fields: Schema) -> DataFrame:
    """Add a string column per field, and an ``is_plain`` flag marking fast-path payloads."""
    payload = F.col("raw_payload")
    if _has_variant_payload(raw):
        string_columns = {name: field_text(payload, name) for name in fields}
        return raw.withColumns(string_columns | {"is_plain": F.lit(False)})

    # Fast-path values never contain a double quote, so it is a safe delimiter.
    replacement = '"'.join(
        f"${group_index}" for group_index, _ in enumerate(fields, start=1)
    )
    delimited_values = F.regexp_replace(
        payload, _build_fast_path_pattern(fields), replacement
    )
    fast_path_values = F.col("plain_values")
    string_columns = {
        name: F.coalesce(fast_path_values[i], field_text(payload, name))
        for i, name in enumerate(fields)
    }
    return (
        raw.withColumn("joined", optimization_barrier(delimited_values))
        .withColumn(
            "plain_values",
            optimization_barrier(
                F.when(F.col("joined") != payload, F.split("joined", '"'))
            ),
        )
        .withColumn(
            "raw_payload",
            optimization_barrier(
                F.when(fast_path_values.isNull(), parse_strict_json(payload))
            ),
        )
        .withColumns(string_columns | {"is_plain": fast_path_values.isNotNull()})
    )


def _try_cast_field(name: str, sql_type: str) -> Column:
    text = F.col(name)
    return F.when(F.col("is_plain"), text.try_cast(sql_type)).otherwise(
        try_cast(text, sql_type)
    )


def _cast_field_or_raise(name: str, sql_type: str) -> Column:
    error_message = F.format_string(f"{name}: '%s' is not a valid {sql_type}", name)
    return F.coalesce(
        _try_cast_field(name, sql_type),
        F.when(F.col(name).isNotNull(), F.raise_error(error_message)),
    )
