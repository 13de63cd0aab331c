"""Parse chat logs with tool calls into linked, ordered and validated canonical JSON records.

Assistant messages may contain calls, `<tool_call>{"id", "name", "arguments"}</tool_call>`. An
argument `{"$ref": id}` references the result of another call. A row with the role `tool` contains a
result, `{"tool_call_id", ...}`, and may appear anywhere after its call. If a conversation reuses an
id, each result is matched to the most recent preceding call.

A call may depend only on calls in the same or an earlier message. Topologically sorting the calls
within each message therefore orders the whole conversation without collecting it in a single task.
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pricelake.llm import json_values
from pricelake.llm.batches import slice_batches, decoded
from pricelake.llm.json_values import canonical, parse_strict_json
from pricelake.llm.rows import materialize
from pricelake.operators.skew import salted_join, with_next_time

_TOOL_CALL_PATTERN = re.compile(r"<tool_call>(.*?)(?:</tool_call>|\Z)", re.DOTALL)
_EVENTS_SCHEMA = """array<struct<
    kind: string, step: int, call_id: string, json: string, needs: array<string>,
    problems: array<string>>>"""
_ROLE_ORDER = ["system", "user", "assistant", "tool"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Expand `messages` (`conv_id`, `turn`, `role`, `text`) to one row per message, call or result.

    `tools` maps each tool name to the JSON Schema of its arguments. Returns `conv_id`, `turn`,
    `tie`, `step`, `source_turn`, `kind`, `call_id`, canonical `json` and sorted `problems`. Sorting
    by the first five columns and `json` puts each message first, then its calls in dependency
    order, each directly followed by its results. `tie` breaks ties between distinct rows of a turn,
    by role and then by digest. `source_turn` is the record's original turn before reordering.

    Calls and results keep all their keys. Invalid rows are kept, with error codes in `problems`:

        malformed             the call or result is not in the expected JSON format; kept as text
        unknown_tool          the tool is not in `tools`
        $.path:keyword        the arguments violate this schema rule; one entry per violation
        cycle                 the call is part of a dependency cycle, or depends on one
        unresolved_reference  a referenced call is not in this or an earlier message
        repeated_id           several calls in a conversation share the id, or a call has several results
        no_result, no_call    the call or result is unmatched; an unmatched result keeps its turn
        before_call           the result precedes all calls with its id and is matched to the first

    Exact duplicate rows are deduplicated. Null text is treated as empty, a null role becomes JSON
    null, rows with a null `conv_id` form one conversation, and a null turn sorts first. Text length
    and JSON depth are unlimited. Other columns are ignored, and empty input produces empty output.
    """
    for schema in tools.values():
        json_values.validate_schema_keywords(schema)
    events_df = materialize(_extract_events(messages, tools))
    linked_df = _join_calls_and_results(events_df.where(col("link").isNotNull()))
    combined_df = linked_df.unionByName(
        events_df.where(col("link").isNull()), allowMissingColumns=True
    )
    position_after_call = col("call").withField("step", col("call.step") + 1)
    return combined_df.withColumn(
        "moved", coalesce(position_after_call, "place")
    ).select(
        "conv_id",
        "moved.*",
        col("place.turn").alias("source_turn"),
        "kind",
        "call_id",
        "json",
        array_sort(concat("problems", coalesce("found", array()))).alias("problems"),
    )


def parse_message_events(
    role: str | None, text: str, tools: Mapping[str, Mapping]
) -> list[dict]:
    """Parse a message into a result event, or a message event and its calls in dependency order."""
    if role == "tool":
        result = _parse_json_object(text, "tool_call_id")
        if result is None:
            return [
                _build_event(
                    "result", {"role": role, "content": text}, problems=["malformed"]
                )
            ]
        call_id = result["tool_call_id"]
        if result.get("role", role) != role:
            result = {"tool_call_id": call_id, "content": result}
        return [_build_event("result", result | {"role": role}, call_id)]
    parts = _TOOL_CALL_PATTERN.split(text) if role == "assistant" else [text]
    calls = [_parse_call_event(raw_call, tools) for raw_call in parts[1::2]]
    content = "".join(parts[0::2])
    message = _build_event(
        "message", {"role": role, "content": content.strip() if calls else content}
    )
    return [message, *_sort_calls_topologically(calls)]


def _extract_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_EVENTS_SCHEMA))
    tools = dict(tools)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            rows = zip(batch["role"].to_pylist(), decoded(batch["text"]))
            events = pa.array(
                [parse_message_events(role, text, tools) for role, text in rows],
                arrow_type,
            )
            yield batch.select(["conv_id", "turn", "tie"]).append_column(
                "events", events
            )

    normalized_df = messages.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        col("role").cast("string"),
        coalesce("text", lit("")).alias("text"),
    )
    role_rank = coalesce(array_position(lit(_ROLE_ORDER), col("role")), lit(0))
    digest = sha2(to_json(array("role", "text")), 256).substr(1, 16)
    deduplicated_df = normalized_df.distinct().withColumn(
        "tie", concat(role_rank.cast("string"), digest)
    )
    parsed_df = deduplicated_df.mapInArrow(
        parse_batches, f"conv_id long, turn long, tie string, events {_EVENTS_SCHEMA}"
    )
    conversation_key = coalesce(col("conv_id").cast("string"), lit("")).alias(
        "conversation"
    )
    events_df = parsed_df.select(
        "conv_id", conversation_key, "turn", "tie", inline("events")
    )
    key_cols = {
        "link": _build_join_key("call_id"),
        "place": struct("turn", "tie", "step"),
    }
    return events_df.withColumns(key_cols).drop("turn", "tie", "step")


def _build_join_key(call_id_col: str) -> Column:
    """Build the join key for calls and results, which is null if the call id is null."""
    return concat("conversation", lit(":"), call_id_col)


def _join_calls_and_results(events_df: DataFrame) -> DataFrame:
    """Add cross-message errors as `found`, and the position of each result's call as `call`.

    Both sides are aggregated to one row per id before the hash join to avoid hot keys.
    """
    is_call = col("kind") == "call"
    position = col("place")
    calls, results = (
        events_df.where(condition).groupBy("link") for condition in (is_call, ~is_call)
    )
    calls = calls.agg(F.min(position).alias("first_call"), count("*").alias("calls"))
    results = results.agg(count("*").alias("results"))
    call_stats_df = materialize(
        calls.join(results.hint("shuffle_hash"), "link", "left")
    )
    joined_df = salted_join(events_df, call_stats_df, ["link"], "left")
    for edge_cases_df in (
        _resolve_duplicate_call_ids(events_df, call_stats_df),
        _find_unresolved_dependencies(events_df, call_stats_df),
    ):
        joined_df = joined_df.join(
            materialize(edge_cases_df), ["link", "place"], "left"
        )

    call_position = coalesce("own_call", "first_call")
    result_count = coalesce("own_results", "results")
    problems = _collect_problem_names(
        no_result=is_call & (coalesce(result_count, lit(0)) == 0),
        no_call=call_position.isNull(),
        repeated_id=when(is_call, col("calls")).otherwise(result_count) > 1,
        unresolved_reference=col("unresolved"),
        before_call=position < call_position,
    )
    return joined_df.withColumns(
        {"found": problems, "call": when(~is_call, call_position)}
    )


def _resolve_duplicate_call_ids(
    events_df: DataFrame, call_stats_df: DataFrame
) -> DataFrame:
    """Match events with a reused id to a call (`own_call`) and count its results (`own_results`)."""
    is_call = col("kind") == "call"
    duplicate_ids_df = materialize(call_stats_df.where(col("calls") > 1))
    ambiguous_df = materialize(
        salted_join(
            events_df.select("link", "place", "kind"),
            duplicate_ids_df,
            ["link"],
            "inner",
        )
    )
    latest_call_df = with_next_time(
        ambiguous_df, "link", "place", "latest", is_call, backwards=True
    )
    matched_call = when(is_call, col("place")).otherwise(
        coalesce("latest", "first_call")
    )
    matched_df = latest_call_df.select(
        "link", "place", "kind", matched_call.alias("own_call")
    )
    result_counts_df = matched_df.groupBy("link", "own_call").agg(
        count_if(~is_call).alias("own_results")
    )
    return salted_join(
        matched_df, result_counts_df, ["link", "own_call"], "inner"
    ).drop("kind")


def _find_unresolved_dependencies(
    events_df: DataFrame, call_stats_df: DataFrame
) -> DataFrame:
    """Return the `link` and `place` of calls with a dependency not found in any earlier message."""
    dependencies_df = events_df.withColumn("needed", explode("needs"))
    dependencies_df = dependencies_df.select(
        _build_join_key("needed").alias("link"), col("link").alias("caller"), "place"
    )
    is_resolved = coalesce(col("first_call") < col("place"), lit(False))
    unresolved_df = salted_join(dependencies_df, call_stats_df, ["link"], "left").where(
        ~is_resolved
    )
    return unresolved_df.selectExpr(
        "caller AS link", "place", "true AS unresolved"
    ).distinct()


def _collect_problem_names(**conditions: Column) -> Column:
    return array_compact(
        array([when(condition, name) for name, condition in conditions.items()])
    )


def _build_event(
    kind: str, payload: dict, call_id: str | None = None, **overrides: list
) -> dict:
    event = {"kind": kind, "step": 0, "call_id": call_id, "json": canonical(payload)}
    return event | {"needs": [], "problems": []} | overrides


def _parse_json_object(text: str, *required_string_keys: str) -> dict | None:
    try:
        value = parse_strict_json(text)
    except ValueError:
        return None
    is_valid = isinstance(value, dict) and all(
        isinstance(value.get(key), str) for key in required_string_keys
    )
    return value if is_valid else None


def _parse_call_event(raw_call: str, tools: Mapping[str, Mapping]) -> dict:
    call = _parse_json_object(raw_call, "id", "name")
    arguments = call.get("arguments", {}) if call else None
    if isinstance(arguments, str):
        arguments = _parse_json_object(arguments)
    if not isinstance(arguments, dict):
        return _build_event(
            "call", {"role": "assistant", "content": raw_call}, problems=["malformed"]
        )
    schema = tools.get(call["name"])
    violations = (
        ["unknown_tool"]
        if schema is None
        else list(json_values.find_schema_violations(arguments, schema))
    )
    payload = {"role": "assistant", "tool_call": call | {"arguments": arguments}}
    dependencies = sorted(json_values.find_references(arguments))
    return _build_event(
        "call", payload, call["id"], needs=dependencies, problems=violations
    )


def _sort_calls_topologically(calls: list[dict]) -> list[dict]:
    """Sort calls with Kahn's algorithm, breaking ties by their original order.

    Calls are assigned odd step numbers, and `needs` keeps only dependencies outside this message.
    """
    first_index_by_id = {
        call["call_id"]: i for i, call in reversed(list(enumerate(calls)))
    }
    in_degree = [0] * len(calls)
    dependents = defaultdict(list)
    for i, call in enumerate(calls):
        for dependency in first_index_by_id.keys() & call["needs"]:
            dependents[first_index_by_id[dependency]].append(i)
            in_degree[i] += 1
        call["needs"] = [
            dependency
            for dependency in call["needs"]
            if dependency not in first_index_by_id
        ]
    order = []
    ready = [i for i, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for i in dependents[order[-1]]:
            in_degree[i] -= 1
            if not in_degree[i]:
                heapq.heappush(ready, i)
    for i in (i for i, degree in enumerate(in_degree) if degree):
        calls[i]["problems"].append("cycle")
        order.append(i)
    return [calls[i] | {"step": 2 * rank + 1} for rank, i in enumerate(order)]
