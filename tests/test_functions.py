"""Test column expressions on hand-picked values."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylake.functions import geo, risk, text, times, vectors
from delaylake.functions.json_values import try_cast, json_type, parse_strict_json
from tests.support import ts, create_df


def evaluate(spark, column_fn, sql_types, rows):
    """Apply ``column_fn`` to each row of arguments and return the results in input order."""
    schema = {f"argument_{index}": sql_type for index, sql_type in enumerate(sql_types)}
    input_df = create_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return (
        input_df.select(column_fn(*map(F.col, schema)).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_cases(spark, column_fn, sql_types, cases):
    assert (
        dict(
            zip(cases, evaluate(spark, column_fn, sql_types, list(cases)), strict=True)
        )
        == cases
    )


def test_hours_crossed_counts_wall_clock_hour_boundaries(spark):
    cases = {
        (ts("2025-02-03 04:00"), ts("2025-02-03 10:00")): 6,
        (ts("2025-02-03 04:00"), ts("2025-02-03 04:00")): 0,
        (ts("2025-02-03 20:00"), ts("2025-02-04 08:00")): 12,
        (ts("2025-02-03 08:59"), ts("2025-02-03 09:01")): 1,
        (ts("2025-02-03 09:01"), ts("2025-02-03 08:59")): -1,
        (ts("2025-02-03 09:01"), ts("2025-02-03 09:59")): 0,
        (ts("2025-03-08 23:59"), ts("2025-03-10 00:01")): 25,
        (ts("2025-03-09 02:30"), ts("2025-03-09 03:30")): 1,
        (ts("1969-12-31 23:30"), ts("1970-01-01 00:30")): 1,
        (ts("2025-02-03 04:00"), None): None,
    }
    assert_cases(spark, times.hours_crossed, ["timestamp_ntz"] * 2, cases)


def test_parse_iso_time_accepts_only_valid_timestamps(spark):
    valid = {
        "2025-03-09 02:30:00": ts("2025-03-09 02:30"),
        "2025-03-09T02:30:00.123456+02:00": ts("2025-03-09 02:30:00.123456"),
        "2025-03-09T02:30Z": ts("2025-03-09 02:30"),
        "2024-02-29": ts("2024-02-29"),
    }
    invalid = [
        "2025-02-29",
        "2025-03-09 24:00:00",
        "2025-3-9",
        "2025",
        " 2025-03-09",
        "2025-03-09\n",
        "now",
        "",
    ]
    assert_cases(
        spark,
        times.parse_iso_time,
        ["string"],
        valid | dict.fromkeys([*invalid, "0000-01-01", None]),
    )


def test_cast_to_double_accepts_only_finite_decimals(spark):
    valid = {"4.5": 4.5, "-.5": -0.5, "+7": 7.0, "1E3": 1000.0}
    invalid = ["4,5", "NaN", "Infinity", "1e999", "1d", "0x10", " 4", "true", "", None]
    assert_cases(
        spark,
        lambda value: try_cast(value, "double"),
        ["string"],
        valid | dict.fromkeys(invalid),
    )


def test_cast_to_bigint_accepts_only_64_bit_integers(spark):
    valid = {
        "0": 0,
        "-1": -1,
        "12.0": 12,
        "1.5E3": 1500,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["1.5", str(2**63), "1e-30", "9007199254740993.5", "3 MB", "", None]
    assert_cases(
        spark,
        lambda value: try_cast(value, "bigint"),
        ["string"],
        valid | dict.fromkeys(invalid),
    )


def test_parse_strict_json_requires_exactly_one_valid_value(spark):
    valid = {
        '{"a": 1}': "object",
        ' {"a": {"b": "}"}} ': "object",
        "[]": "array",
        '"x"': "string",
        "1.5": "number",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1}]',
        "1,2",
        '{"a":1,"a":2}',
        '{"a":{"b":1,"b":2}}',
    ]
    invalid += ["{'a':1}", '{"a":1,}', "NaN", "01", '{"a":', "", None]
    assert_cases(
        spark,
        lambda value: json_type(parse_strict_json(value)),
        ["string"],
        valid | dict.fromkeys(invalid),
    )


def test_voyage_risk_clamps_total_but_not_components(spark):
    rows = [
        (96, None, None),
        (500, 0.0, 0),
        (-24, 0.0, 5),
        (-24, 10.0, 20),
        (None, None, None),
        (7, 2.0, 3),
    ]
    scores = evaluate(spark, risk.voyage_risk, ["bigint", "double", "bigint"], rows)
    assert scores == pytest.approx([1.0, 1.0, 0.0, 0.25, 0.0, 7 / 96 + 0.06 + 0.03])


def test_weather_risk_has_upper_bound_but_no_lower_bound(spark):
    scores = evaluate(
        spark,
        risk.weather_risk,
        ["double"] * 2,
        [(60.0, 9.0), (-50.0, None), (None, 5.0)],
    )
    assert scores == pytest.approx([1.0, -0.5, 0.25])


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    def compute_distance(*coordinates):
        start, end = (
            F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
            for latitude, longitude in (coordinates[:2], coordinates[2:])
        )
        return geo.distance_nm(start, end)

    rows = [(0.0, 179.5, 0.0, -179.5), (12.0, 0.0, -12.0, 180.0), (None, 0.0, 1.0, 1.0)]
    nm_per_degree = math.radians(geo.EARTH_RADIUS_NM)
    assert evaluate(spark, compute_distance, ["double"] * 4, rows) == pytest.approx(
        [nm_per_degree, 180 * nm_per_degree, None]
    )


def test_sentences_split_only_on_ascii_whitespace_after_punctuation(spark):
    cases = {
        "  Waves of 4.4 m.\r\nWait!  Why?": ["Waves of 4.4 m.", "Wait!", "Why?"],
        "No mark\nhere. Still one. ": ["No mark\nhere. Still one."],
        " \t\n": [],
        None: None,
    }
    assert_cases(spark, text.sentences, ["string"], cases)


def test_chunks_cover_full_text_and_respect_max_length(spark):
    long_text = "short words here " * 9 + "x" * 55 + " 港口\nend"
    (chunks,) = evaluate(
        spark, lambda value: text.chunk_text(value, 20), ["string"], [long_text]
    )
    assert "".join(chunks) == long_text
    assert max(map(len, chunks)) <= 20


def test_hashed_word_vector_matches_reference_implementation(spark):
    def compute_expected_vector(body: str) -> np.ndarray:
        vector = np.zeros(768)
        for word in re.findall(r"[^\W_]+", body.lower()):
            digest = hashlib.md5(word.encode()).hexdigest()
            vector[int(digest[:8], 16) % 768] += 1 if int(digest[8], 16) < 8 else -1
        return vector / (np.linalg.norm(vector) or 1)

    bodies = [
        "Fog, FOG and grève_2",
        "туман 港口",
        "?!",
        "",
        " ".join(f"w{n % 5000}" for n in range(9000)),
    ]
    *embeddings, null_embedding = evaluate(
        spark, text.hashed_word_vector, ["string"], [*bodies, None]
    )
    np.testing.assert_allclose(
        embeddings, [compute_expected_vector(body) for body in bodies], atol=1e-7
    )
    assert null_embedding is None


def test_hashed_word_vector_is_invariant_to_text_repetition(spark):
    bodies = F.lit(
        [None, "fog at berth ", "", None, "ice gale ", "?!", "туман 港口 grève ", ""]
    )
    df = spark.range(1).select(F.explode(bodies).alias("body"))
    original, repeated = (
        df.select(text.hashed_word_vector(F.repeat("body", repeats))).collect()
        for repeats in (1, 2**14)
    )
    assert repeated == original


def test_pack_rejects_invalid_vectors(spark):
    padding = [0.0] * 767
    invalid_vectors = [None, [1.0] * 384, [None, 1.0, *padding[1:]]]
    invalid_vectors += [[first, *padding] for first in (0.0, math.nan, -math.inf)]
    packed_vectors = evaluate(
        spark, vectors.pack, ["array<float>"], [[-2.0, *padding], *invalid_vectors]
    )
    assert [bool(packed) for packed in packed_vectors] == [True] + [False] * len(
        invalid_vectors
    )


@pytest.mark.parametrize(
    ("query", "first"), [([6.0, 0.0], 0.6), ([0.0, 0.0], None), (None, None)]
)
def test_cosine_is_null_for_null_and_zero_vectors(spark, query, first):
    rows = [[3.0, 4.0], [0.0, 0.0], None]
    similarities = evaluate(
        spark,
        lambda vector: vectors.cosine_similarity_to(vector, query),
        ["array<float>"],
        rows,
    )
    assert similarities == [first, None, None]


def test_try_cast_codegen_parses_number_only_once(spark, capsys):
    spark.range(1).select(try_cast(F.hex("id"), "double")).explain("codegen")
    assert capsys.readouterr().out.count("Double.valueOf(") == 1
