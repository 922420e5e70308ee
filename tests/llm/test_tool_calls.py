"""Test linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from delaylake.llm.json_arguments import (
    canonical,
    parse,
    prepare_schema,
    iter_violations,
)
from delaylake.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls, build_transcripts
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "any": {},
    "book": {
        "type": "object",
        "required": ["port"],
        "additionalProperties": False,
        "properties": {
            "port": {"type": "string", "pattern": "^[A-Z]+$", "maxLength": 5},
            "berths": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "integer", "exclusiveMinimum": 0},
            },
            "tide": {"anyOf": [{"enum": ["high", 1]}, {"type": "null"}]},
        },
    },
}
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**15), 10**15)
    | st.floats(-1e15, 1e15)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=10,
)


def uses(*call_ids: str) -> str:
    return json.dumps([{"$result": call_id} for call_id in call_ids])


@given(json_values)
def test_canonical_json_preserves_value_and_ignores_formatting(value):
    text = canonical(parse(json.dumps(value, indent=2)))
    assert json.loads(text) == value
    assert (
        canonical(parse(text))
        == text
        == canonical(parse(json.dumps(value, sort_keys=True)))
    )


def test_canonical_json_preserves_precision_and_strips_redundant_zeros():
    text = '{"b": [1.50, 1e3, -0.0, 10e399, 0.12345678901234567890123456789012], "a": "\\u00e9"}'
    assert (
        canonical(parse(text))
        == '{"a":"é","b":[1.5,1000,0,1e+400,0.12345678901234567890123456789012]}'
    )


@pytest.mark.parametrize(
    "text",
    ["", "{", "NaN", '{"a":1,"a":2}', '"\\ud800"', "[" * 99 + "]" * 99, "[" * 10**5],
)
def test_parse_accepts_only_strict_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"port": "OSL", "berths": [1, 2.0], "tide": null}', []),
        ('{"port": {"$result": "earlier"}, "tide": 1.0}', []),
        ("[]", ["$: type"]),
        (
            '{"berths": [], "crew": 3}',
            ["$.port: required", "$.berths: minItems", "$.crew: not allowed"],
        ),
        (
            '{"port": "bergen", "tide": true}',
            ["$.port: pattern", "$.port: maxLength", "$.tide: anyOf"],
        ),
        (
            '{"port": "A", "berths": [0, true]}',
            ["$.berths[0]: exclusiveMinimum", "$.berths[1]: type"],
        ),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert (
        list(iter_violations(parse(arguments), prepare_schema(TOOLS["book"])))
        == expected
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        prepare_schema({"properties": {"a": {"oneOf": []}}})


def test_builds_expected_transcript_from_conversation_log(spark):
    calls = [
        ("b", "book", '{"port": {"$result": "a"}}'),
        ("a", "any", '{"z": 1.0, "k": []}'),
    ]
    rows = [
        (1, 0, "user", "Book it", None, None),
        (1, 1, "assistant", "On it", calls, None),
        (1, 2, "tool", "booked", None, "b"),
        (1, 3, "assistant", "Done", None, None),
        (1, 4, "tool", "OSL", None, "a"),
    ]
    expected = (
        '{"messages":[{"content":"Book it","role":"user"},'
        '{"content":"On it","role":"assistant","tool_calls":[{"arguments":{"k":[],"z":1},"id":"a","name":"any"}]},'
        '{"content":"OSL","role":"tool","tool_call_id":"a"},'
        '{"content":null,"role":"assistant",'
        '"tool_calls":[{"arguments":{"port":{"$result":"a"}},"id":"b","name":"book"}]},'
        '{"content":"booked","role":"tool","tool_call_id":"b"},'
        '{"content":"Done","role":"assistant"}]}'
    )
    linked_df = link_tool_calls(
        with_clashing_columns(spark.createDataFrame(rows * 2, MESSAGE_SCHEMA)), TOOLS
    )
    assert collect_sorted_rows(build_transcripts(linked_df)) == [
        (1, 0, 6, 2, [], expected)
    ]


def test_calls_follow_their_dependencies_in_large_conversation(shuffling):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(150):
        calls = []
        for call_id in (f"{turn}.{i}" for i in range(4)):
            dependencies[call_id] = rng.sample(
                list(dependencies)[-5:], min(len(dependencies), rng.randint(0, 2))
            )
            calls.append((call_id, "any", uses(*dependencies[call_id])))
            rows.append((7, rng.randrange(150), "tool", "result", None, call_id))
        rows.append((7, turn, "assistant", None, rng.sample(calls, 4), None))
    transcripts_df = build_transcripts(
        link_tool_calls(shuffling.createDataFrame(rows, MESSAGE_SCHEMA), TOOLS),
        max_messages=100,
    )

    requested_ids, completed_ids = [], []
    for _, num_messages, problems, text in collect_sorted_rows(
        transcripts_df, "part", "n_messages", "problems", "json"
    ):
        assert num_messages <= 100 and not problems
        for message in json.loads(text)["messages"]:
            if message["role"] == "tool":
                completed_ids.append(message["tool_call_id"])
            else:
                assert requested_ids == completed_ids
                requested_ids += [call["id"] for call in message["tool_calls"]]
                assert all(
                    set(dependencies[call_id]) <= set(completed_ids)
                    for call_id in requested_ids[len(completed_ids) :]
                )
    assert requested_ids == completed_ids and sorted(requested_ids) == sorted(
        dependencies
    )


def test_invalid_messages_are_retained_and_flagged(spark):
    cyclic_calls = [("x", "any", uses("y")), ("y", "any", uses("x"))]
    rows = [
        (
            None,
            0,
            "assistant",
            None,
            [("a", "fly", "{"), (None, "any", "1"), None],
            None,
        ),
        (None, 1, "tool", "first", None, "a"),
        (None, 2, "tool", "again", None, "a"),
        (None, 3, "assistant", None, [("a", "any", uses("x", "nobody"))], None),
        (None, 4, "assistant", None, cyclic_calls, None),
        (None, None, None, "", None, None),
        (2, 0, "tool", "long " * 200_000, None, "a"),
    ]
    linked_df = link_tool_calls(spark.createDataFrame(rows, MESSAGE_SCHEMA), TOOLS)
    assert collect_sorted_rows(
        linked_df, "conv_id", "position", "role", "problems"
    ) == [
        (
            None,
            0,
            "assistant",
            [": no id", "a: arguments are not JSON", "a: unknown tool"],
        ),
        (None, 1, "tool", []),
        (None, 2, "tool", ["a: second result"]),
        (
            None,
            3,
            "assistant",
            ["a: id used before", "a: no earlier call nobody", "a: no earlier call x"],
        ),
        (
            None,
            4,
            "assistant",
            [
                "x: depends on a cycle",
                "x: no result",
                "y: depends on a cycle",
                "y: no result",
            ],
        ),
        (None, 5, None, []),
        (2, 0, "tool", ["a: result without a call"]),
    ]
    assert (
        json.loads(linked_df.filter("conv_id = 2").first().json)["content"]
        == rows[-1][3]
    )


def test_tied_turns_sort_deterministically_and_tool_columns_are_optional(spark):
    def collect_transcripts(rows):
        messages_df = spark.createDataFrame(
            rows, "conv_id long, turn long, role string, text string"
        )
        return collect_sorted_rows(
            build_transcripts(link_tool_calls(messages_df, {})), "n_messages", "json"
        )

    tied_rows = [(1, 0, "user", text) for text in "abcd"]
    assert (transcripts := collect_transcripts(tied_rows)) == collect_transcripts(
        tied_rows[::-1]
    ) and transcripts[0][0] == 4
    assert collect_transcripts([]) == []
