"""Convert logged conversations with tool calls into canonical JSON transcripts.

Logs record results in completion order and calls in the order they were written. A transcript
needs each result to follow its call, and each call to follow the results it depends on.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, an array of ``id``,
``name`` and ``arguments`` (a JSON string), or the ``tool_call_id`` it responds to. Within arguments,
``{"$result": id}`` references the result of another call in the same conversation.

No operation collects a whole conversation into one task: linking is a hash join on the call, and ordering
is a range-partitioned sort. Both run on metadata only; the texts are joined back once positions are known.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import optimization_barrier
from delaylake.llm.batches import Columns, with_arrow_columns
from delaylake.llm.json_arguments import (
    canonical,
    parse,
    prepare_schema,
    iter_references,
    iter_violations,
)
from delaylake.llm.ranking import with_group_position
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace, materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"

_STEPS_TYPE = """array<struct<stage: int, json: string, problems: array<string>,
                         calls: array<struct<id: string, uses: array<string>>>>>"""

# Mention kinds: a step can make a call, use its result, or return its result.
_MAKES, _USES, _ANSWERS = range(3)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Order messages topologically, returning ``conv_id``, ``position``, ``role``, ``json``, ``n_calls``, ``problems``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. A message with dependencies between
    its calls is split into stages, each followed by its results in call order. Invalid records are kept
    and reported in ``problems``: unknown tools, invalid arguments, cycles, references that match no
    earlier call, missing or duplicate call ids, missing results, and orphaned or duplicate results.
    Orphaned and duplicate results keep their logged position.

    Duplicate rows count once. Ties on turn are broken by a content hash, and null turns sort last. Rows
    with a null ``conv_id`` form one conversation. A null role or text becomes JSON null, long texts are
    not truncated, other columns are ignored, and empty input produces empty output.
    """
    schemas = {name: prepare_schema(schema) for name, schema in tools.items()}
    steps = materialize(_steps(messages, schemas))
    with ScratchSpace() as scratch:
        step_metadata = scratch.store(
            steps.groupBy("conv_id", "place", "calls", "answers").agg(
                F.min("step").alias("step")
            )
        )
        sort_keys = step_metadata.join(
            _resolve_links(_extract_call_mentions(step_metadata)), "step", "left"
        ).select(
            "conv_id",
            F.coalesce("follows", "place").alias("order"),
            "step",
            "link_problems",
        )
        ordered_steps = with_group_position(sort_keys, "conv_id", ["order"], scratch)
        positions = materialize(
            ordered_steps.select("step", "position", "link_problems")
        )
    problems = F.sort_array(
        F.array_union("problems", F.coalesce("link_problems", "problems"))
    )
    return steps.join(positions, "step").select(
        "conv_id",
        "position",
        "role",
        "json",
        F.size("calls").alias("n_calls"),
        problems.alias("problems"),
    )


def build_transcripts(linked_messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate :func:`link_tool_calls` output into one ``json`` document per conversation, with counts and ``problems``.

    Conversations longer than ``max_messages`` are split across rows numbered by ``part``.
    """
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "json", "problems"))
    )
    return (
        linked_messages.groupBy(
            "conv_id", F.floor(F.col("position") / max_messages).alias("part")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            sorted_messages.alias("messages"),
        )
        .withColumn("problems", F.flatten("messages.problems"))
        .withColumn(
            "json",
            F.concat(
                F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
            ),
        )
        .drop("messages")
    )


def _steps(messages: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """Return one row per message stage, with a unique ``step`` id and a log position (``place``) shared by duplicates."""

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name) if name in messages.columns else F.lit(None).cast(data_type)
        ).alias(name)

    def split_batch(*columns: pa.Array) -> Columns:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return {"steps": [list(_split_into_stages(*row, schemas)) for row in rows]}

    content_cols = ["text", "role", "tool_calls", "tool_call_id"]
    rows = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        col_or_null("tool_calls", TOOL_CALLS_TYPE),
        col_or_null("tool_call_id", "string"),
    )
    log_position = F.struct(
        F.isnull("turn").alias("is_last"),
        "turn",
        "tie",
        "stage",
        F.lit(-1).alias("call"),
    )
    answered_call_id = F.when(F.col("stage") == 0, F.col("tool_call_id"))
    return (
        with_arrow_columns(rows, split_batch, content_cols, {"steps": _STEPS_TYPE})
        .withColumn(
            "tie", optimization_barrier(F.xxhash64(F.to_json(F.struct(*content_cols))))
        )
        .select("*", F.inline("steps"))
        .select(
            "conv_id",
            log_position.alias("place"),
            "role",
            "json",
            "calls",
            answered_call_id.alias("answers"),
            "problems",
        )
        .withColumn("step", F.monotonically_increasing_id())
    )


def _extract_call_mentions(step_metadata: DataFrame) -> DataFrame:
    """Return one row per ``call`` that a step makes, uses or answers. Errors are reported against ``subject``."""

    def select_mentions(
        df: DataFrame,
        kind: int,
        log_position: Column,
        subject_col: str,
        call_id: Column,
    ) -> DataFrame:
        columns = {
            "kind": F.lit(kind),
            "place": log_position,
            "subject": F.col(subject_col),
            "id": call_id,
        }
        return df.select(
            "conv_id", "step", *(column.alias(name) for name, column in columns.items())
        )

    calls = step_metadata.select("*", F.posexplode("calls").alias("number", "call"))
    log_position = F.col("place")
    invocations = select_mentions(
        calls,
        _MAKES,
        log_position.withField("call", F.col("number")),
        "call.id",
        F.col("call.id"),
    )
    references = select_mentions(
        calls, _USES, log_position, "call.id", F.explode("call.uses")
    )
    results = select_mentions(
        step_metadata, _ANSWERS, log_position, "answers", F.col("answers")
    )
    # Struct equality is null-safe, so rows with a null ``conv_id`` also match.
    join_key = F.struct("conv_id", "id").alias("call")
    return (
        union_all([invocations, references, results])
        .filter(all_not_null("id"))
        .select(join_key, "step", "kind", "place", "subject")
    )


def _resolve_links(mentions: DataFrame) -> DataFrame:
    """Return steps that have ``link_problems`` or are a call's first result, with that call's position in ``follows``."""
    is_call, is_reference, is_result = (
        F.col("kind") == kind for kind in (_MAKES, _USES, _ANSWERS)
    )
    log_position, first_call, first_result = map(
        F.col, ("place", "first_call", "first_result")
    )
    first_positions = mentions.groupBy("call").agg(
        F.min(F.when(is_call, log_position)).alias("first_call"),
        F.min(F.when(is_result, log_position)).alias("first_result"),
    )
    error = (
        F.when(is_call & (first_call != log_position), "id used before")
        .when(is_call & first_result.isNull(), "no result")
        .when(
            is_reference & (first_call.isNull() | (first_call > log_position)),
            F.concat(F.lit("no earlier call "), "call.id"),
        )
        .when(is_result & first_call.isNull(), "result without a call")
        .when(is_result & (first_result != log_position), "second result")
    )
    problem = F.concat(F.coalesce("subject", F.lit("")), F.lit(": "), error)
    return (
        lookup_join(mentions, first_positions.hint("shuffle_hash"), "call")
        .filter(is_result | error.isNotNull())
        .select(
            "step",
            F.when(error.isNull(), first_call).alias("follows"),
            problem.alias("problem"),
        )
        .groupBy("step")
        .agg(
            F.max("follows").alias("follows"),
            F.collect_set("problem").alias("link_problems"),
        )
    )


def _split_into_stages(
    text: str | None,
    role: str | None,
    calls: list | None,
    tool_call_id: str | None,
    schemas: Mapping[str, dict],
) -> Iterator[dict]:
    """Split a message into stages whose calls depend only on earlier stages. Calls blocked by a cycle go last."""
    calls = [_Call(call, schemas) for call in calls or () if call]
    index_by_id = {call.id: index for index, call in reversed(list(enumerate(calls)))}
    sorter = TopologicalSorter(
        {
            index: [
                index_by_id[ref_id] for ref_id in call.uses if ref_id in index_by_id
            ]
            for index, call in enumerate(calls)
        }
    )
    with suppress(CycleError):
        sorter.prepare()
    stages = []
    while ready := sorted(sorter.get_ready()):
        stages.append(ready)
        sorter.done(*ready)
    if blocked := sorted(set(range(len(calls))).difference(*stages)):
        stages.append(blocked)
        for index in blocked:
            calls[index].faults.append("depends on a cycle")

    for stage, call_indices in enumerate(stages or [[]]):
        stage_calls = [calls[index] for index in call_indices]
        message = {"role": role, "content": None if stage else text}
        if stage_calls:
            message["tool_calls"] = [
                {"id": call.id, "name": call.name, "arguments": call.arguments}
                for call in stage_calls
            ]
        if tool_call_id is not None and not stage:
            message["tool_call_id"] = tool_call_id
        yield {
            "stage": stage,
            "json": canonical(message),
            "problems": [
                f"{call.id or ''}: {error}"
                for call in stage_calls
                for error in call.faults
            ],
            "calls": [
                {"id": call.id, "uses": sorted(call.uses - index_by_id.keys())}
                for call in stage_calls
            ],
        }


class _Call:
    """A tool call with parsed arguments. Arguments that are not valid JSON are kept as raw text."""

    def __init__(
        self, raw_call: Mapping[str, str | None], schemas: Mapping[str, dict]
    ) -> None:
        self.id = raw_call["id"]
        self.name = raw_call["name"]
        self.arguments = raw_call["arguments"]
        self.uses: set[str] = set()
        self.faults = ["no id"] * (self.id is None) + ["unknown tool"] * (
            self.name not in schemas
        )
        try:
            self.arguments = parse(self.arguments or "")
        except ValueError:
            self.faults.append("arguments are not JSON")
        else:
            self.uses.update(iter_references(self.arguments))
            self.faults += iter_violations(self.arguments, schemas.get(self.name, True))
