"""Parsers for the JSON and CSV formats in the landing folder.

Each parser takes the output of ``landing.read_files`` and returns one row per record. ``outcome`` is
'loaded' or the rejection reason; for rejected records, ``bad_text`` and ``record_text`` hold the details.
A row with null text is a file marker, whose outcome is null unless the file was unreadable.

Spark's built-in JSON and CSV readers are not used for parsing: they accept duplicate keys, trailing text
and malformed quoting, all of which must be rejected here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import optimization_barrier
from delaylake.functions.json_values import (
    try_cast,
    is_cast_failure,
    field_text,
    parse_strict_json,
)
from delaylake.schemas import Schema

LOADED = "loaded"
BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
UNREADABLE = "unreadable"

# CSV values that are read as null, whether quoted or not.
CSV_NULL_TOKENS = ("", "NULL")
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


def json_records(files: DataFrame) -> DataFrame:
    """Parse each record into the VARIANT column ``raw_payload``, exploding top-level arrays."""
    malformed_text = F.when(F.col("document").isNull(), F.col("text")).alias(
        "record_text"
    )
    elements = F.coalesce(
        F.try_variant_get("document", "$", "array<variant>"), F.array("document")
    )
    outcome = (
        F.when(F.col("read_error").isNotNull(), UNREADABLE)
        .when(F.col("record_text").isNotNull(), BAD_JSON)
        .when(F.col("raw_payload").isNotNull(), LOADED)
    )
    return (
        files.withColumn(
            "document", optimization_barrier(parse_strict_json(F.col("text")))
        )
        .select(
            "file_path",
            "read_error",
            malformed_text,
            F.explode_outer(elements).alias("raw_payload"),
        )
        .withColumns(
            {"outcome": outcome, "bad_text": F.coalesce("record_text", "read_error")}
        )
    )


def typed_json_records(files: DataFrame, fields: Schema) -> DataFrame:
    """Extract and cast ``fields`` from each JSON record. Any cast failure rejects the whole record."""
    payload = F.col("raw_payload")
    extracted_df = json_records(files).withColumns(
        {name: field_text(payload, name) for name in fields}
    )
    has_bad_value = F.col("bad_value").isNotNull()
    return extracted_df.withColumn("bad_value", _first_invalid_value(fields)).select(
        "file_path",
        F.when(has_bad_value, BAD_VALUE).otherwise(F.col("outcome")).alias("outcome"),
        F.coalesce("bad_text", "bad_value").alias("bad_text"),
        F.coalesce("record_text", F.when(has_bad_value, F.to_json(payload))).alias(
            "record_text"
        ),
        *_convert_fields(fields),
    )


def csv_records(files: DataFrame, fields: Schema) -> DataFrame:
    """Parse each CSV line into ``fields``, matching columns by position."""
    terminated_line = F.concat("text", F.lit(","))
    cells = F.when(
        terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),){{{len(fields)}}}\z"),
        F.transform(
            F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),")),
            _parse_csv_value,
        ),
    )
    outcome = (
        F.when(F.col("read_error").isNotNull(), UNREADABLE)
        .when(F.col("text").isNull(), None)
        .when(F.col("cells").isNull(), BAD_SHAPE)
        .when(_first_invalid_value(fields).isNotNull(), BAD_VALUE)
        .otherwise(LOADED)
    )
    rejected_line = F.when(F.col("outcome") != LOADED, F.col("text"))
    return (
        files.withColumn("cells", optimization_barrier(cells))
        .withColumns({name: F.col("cells")[index] for index, name in enumerate(fields)})
        .withColumn("outcome", outcome)
        .select(
            "file_path",
            "outcome",
            F.coalesce(rejected_line, "read_error").alias("bad_text"),
            rejected_line.alias("record_text"),
            *_convert_fields(fields),
        )
    )


def _parse_csv_value(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    value = F.when(cell.startswith('"'), unquoted).otherwise(cell)
    return F.when(~value.isin(*CSV_NULL_TOKENS), value)


def _first_invalid_value(fields: Schema) -> Column:
    return F.coalesce(
        *(
            F.when(is_cast_failure(F.col(name), data_type), F.col(name))
            for name, data_type in fields.items()
        )
    )


def _convert_fields(fields: Schema) -> list[Column]:
    return [
        try_cast(F.col(name), data_type).alias(name)
        for name, data_type in fields.items()
    ]
