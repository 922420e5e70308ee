"""Strict JSON parsing, and typed access to the fields of a VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaylake.functions.columns import literal_map
from delaylake.functions.times import parse_iso_time

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a VARIANT; return null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content after the first value. Most records are flat objects whose
    only closing brace is the last character, so they cannot have any. Other input is first parsed as
    ``[text, sentinel]``: the sentinel, a hash of the text, comes second only if the text is one value.
    """
    bytes_before_brace = F.octet_length(F.substring_index(text, "}", 1))
    is_flat_object = text.startswith("{") & (
        bytes_before_brace == F.octet_length(text) - 1
    )
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = is_flat_object | (
        F.try_variant_get(wrapped, "$[1]", "string") == sentinel
    )
    return F.when(is_single_value, F.try_parse_json(text))


def field_text(payload: Column, key: str) -> Column:
    """Extract a top-level field as a string (JSON text for non-strings); null if missing or JSON null."""
    return F.try_variant_get(payload, f"$.{key}", "string")


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, boolean, null or number. SQL null stays null."""
    variant_type = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    json_type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
    }
    return literal_map(json_type_names)[variant_type]


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept 'NaN', '1d' or ' 4'."""
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    # Only finite numbers pass. Referencing the number twice in the condition lets Spark parse it once and reuse it.
    return F.when(number - number == 0, number)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer written in plain, decimal or scientific notation, or return null."""
    as_decimal = text.try_cast("decimal(38,18)")
    as_bigint = as_decimal.try_cast("bigint")
    return F.when(
        (parse_double(text) == as_bigint.cast("double")) & (as_decimal == as_bigint),
        as_bigint,
    )


_PARSERS = {
    "string": lambda text: text,
    "double": parse_double,
    "bigint": parse_whole_number,
    "timestamp_ntz": parse_iso_time,
}


def try_cast(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, returning null on failure."""
    return _PARSERS[sql_type](text)


def is_cast_failure(text: Column, sql_type: str) -> Column:
    """Check whether ``text`` is non-null but cannot be cast to ``sql_type``."""
    return text.isNotNull() & try_cast(text, sql_type).isNull()
