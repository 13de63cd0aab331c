"""Tests for tool call parsing and linking. All chat messages are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm.json_values import (
    canonical,
    parse_strict_json,
    parse_json_iteratively,
    serialize_json_iteratively,
    find_schema_violations,
)
from pricelake.llm.tool_calls import link_tool_calls, parse_message_events
from tests.llm.corpus import with_conflicting_columns

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["C", "F"]}, "maxItems": 2},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "echo": {"type": "object"}}


def make_tool_call(call_id, *dependency_ids, name="echo", **arguments):
    arguments |= {f"from_{dep_id}": [{"$ref": dep_id}] for dep_id in dependency_ids}
    body = json.dumps({"name": name, "id": call_id, "arguments": arguments})
    return f"<tool_call>{body}</tool_call>"


def result(call_id, content="done"):
    return json.dumps({"tool_call_id": call_id, "content": content})


def collect_linked_lines(spark, rows):
    messages_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    lines_df = link_tool_calls(with_conflicting_columns(messages_df), TOOLS)
    return lines_df.orderBy(
        "conv_id", "turn", "tie", "step", "source_turn", "json"
    ).collect()


def test_canonical_json_normalizes_key_order_numbers_and_escapes():
    value = parse_strict_json('{"b": [1.0, 1e2, -0.0, 5e-1], "a": "\\u00e9\\n"}')

    assert canonical(value) == '{"a":"é\\n","b":[1,100,0,0.5]}'


@pytest.mark.parametrize(
    "text",
    [
        "",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 10**5 + "]" * 10**6,
        "[" * 10**6,
    ],
    ids=range(7),
)
def test_strict_parser_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


@settings(max_examples=1000)
@given(
    st.lists(st.sampled_from([*"[]{},: 1", '"k"', '{"b":', ',"a":', "[]", "null"])).map(
        "".join
    )
)
def test_iterative_parser_and_serializer_match_stdlib_json(text):
    try:
        expected = canonical(parse_strict_json(text))
    except ValueError:
        with pytest.raises(ValueError):
            parse_json_iteratively(text, json.JSONDecoder())
    else:
        value = parse_json_iteratively(text, json.JSONDecoder())
        assert serialize_json_iteratively(value) == expected


@pytest.mark.parametrize(
    "arguments, broken",
    [
        ({"city": "Oslo", "days": None, "units": ["C"]}, []),
        ({"city": {"$ref": "earlier"}}, []),
        ({"days": True}, ["$.city:required", "$.days:type"]),
        ({"city": "O", "days": 8}, ["$.city:minLength", "$.days:maximum"]),
        ({"city": "Oslo", "x": 1}, ["$.x:unexpected"]),
        (
            {"city": "Oslo", "units": ["C", "K", "F"]},
            ["$.units:maxItems", "$.units[1]:enum"],
        ),
    ],
)
def test_arguments_are_validated_against_schema(arguments, broken):
    assert list(find_schema_violations(arguments, WEATHER_SCHEMA)) == broken


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        link_tool_calls(spark.range(0), {"tool": {"properties": {"a": {"oneOf": []}}}})


def test_calls_are_topologically_sorted_with_ties_in_source_order():
    text = "".join(make_tool_call(*ids) for ids in ("dbc", "ca", "xy", "yx", "a", "b"))

    events = parse_message_events("assistant", text, TOOLS)[1:]

    assert [event["call_id"] for event in events] == ["a", "c", "b", "d", "x", "y"]
    assert [event["problems"] for event in events] == [[]] * 4 + [["cycle"]] * 2


def test_conversation_is_serialized_as_ordered_canonical_json_lines(spark):
    calls = make_tool_call("b", "a") + make_tool_call(
        "a", name="weather", days=2.0, city="Oslo"
    )
    rows = [
        (1, 3, "tool", result("a", {"z": 1, "c": 2})),
        (1, 0, "user", "Rain? <tool_call>"),
        (1, 2, "tool", result("b")),
        (1, 1, "assistant", f"Let me see.\n{calls}"),
    ]

    lines = collect_linked_lines(spark, rows)

    assert [line.json for line in lines] == [
        '{"content":"Rain? <tool_call>","role":"user"}',
        '{"content":"Let me see.","role":"assistant"}',
        '{"role":"assistant","tool_call":'
        '{"arguments":{"city":"Oslo","days":2},"id":"a","name":"weather"}}',
        '{"content":{"c":2,"z":1},"role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":'
        '{"arguments":{"from_a":[{"$ref":"a"}]},"id":"b","name":"echo"}}',
        '{"content":"done","role":"tool","tool_call_id":"b"}',
    ]
    assert not any(line.problems for line in lines)


def test_reports_validation_errors_without_dropping_rows(spark):
    rows = [
        (1, 0, "tool", result("early")),
        (
            1,
            1,
            "assistant",
            make_tool_call("early")
            + make_tool_call("ahead", "twice")
            + make_tool_call("odd", name="nope"),
        ),
        (1, 2, "assistant", make_tool_call("twice", "early") + "<tool_call>{cut"),
        (1, 3, "assistant", make_tool_call("twice")),
        (1, 4, "tool", result("twice", 1)),
        (1, 5, "tool", result("twice", 2)),
        (1, 6, "tool", "not json"),
        (2, 7, "tool", result("ahead")),
    ]

    lines = [
        line for line in collect_linked_lines(spark, rows) if line.kind != "message"
    ]

    assert [(line.turn, line.kind, line.call_id, *line.problems) for line in lines] == [
        (1, "call", "early"),
        (1, "result", "early", "before_call"),
        (1, "call", "ahead", "no_result", "unresolved_reference"),
        (1, "call", "odd", "no_result", "unknown_tool"),
        (2, "call", "twice", "no_result", "repeated_id"),
        (2, "call", None, "malformed"),
        (3, "call", "twice", "repeated_id"),
        (3, "result", "twice", "repeated_id"),
        (3, "result", "twice", "repeated_id"),
        (6, "result", None, "malformed"),
        (7, "result", "ahead", "no_call"),
    ]


def test_handles_nulls_duplicate_rows_long_texts_and_empty_input(spark):
    call_row = (None, None, "assistant", make_tool_call("a"))
    long_text = "x" * 3_000_000
    rows = [
        call_row,
        call_row,
        (None, 1, "tool", result("a", long_text)),
        (5, 0, None, None),
    ]

    lines = collect_linked_lines(spark, rows)

    assert [(line.turn, line.step, line.kind, line.problems) for line in lines] == [
        (None, 0, "message", []),
        (None, 1, "call", []),
        (None, 2, "result", []),
        (0, 0, "message", []),
    ]
    assert json.loads(lines[2].json)["content"] == long_text
    assert lines[3].json == '{"content":"","role":null}'
    assert collect_linked_lines(spark, []) == []


def test_preserves_extra_keys_and_links_deeply_nested_results(spark):
    nested_json = [
        '{"b":1,"a":[' * depth + "{}" + "]}" * depth for depth in (60, 50_000)
    ]
    rows = [
        (
            1,
            0,
            "assistant",
            '<tool_call>{"id":"a","name":"echo","type":"function"}</tool_call>',
        ),
        (1, 1, "tool", '{"tool_call_id":"a","output":"the answer","is_error":true}'),
        (1, 2, "tool", '{"tool_call_id":"a","role":"admin"}'),
        *[
            (1, 3 + n, "tool", f'{{"tool_call_id":"a","z":{z}}}')
            for n, z in enumerate(nested_json)
        ],
    ]

    _, call_line, *result_lines = collect_linked_lines(spark, rows)

    assert json.loads(call_line.json)["tool_call"]["type"] == "function"
    assert [(line.turn, line.step) for line in result_lines] == [(0, 2)] * 4
    canonical_json = [
        '{"a":[' * depth + "{}" + '],"b":1}' * depth for depth in (60, 50_000)
    ]
    assert [line.json for line in result_lines] == [
        '{"is_error":true,"output":"the answer","role":"tool","tool_call_id":"a"}',
        '{"content":{"role":"admin","tool_call_id":"a"},"role":"tool","tool_call_id":"a"}',
        *[
            f'{{"role":"tool","tool_call_id":"a","z":{text}}}'
            for text in canonical_json
        ],
    ]


def reference_linked_lines(rows):
    """Yield the JSON lines and problems for one conversation by scanning its turns in order."""

    def sort_key(row):
        digest = hashlib.sha256(
            json.dumps(row[2:], separators=",:").encode()
        ).hexdigest()
        return row[1], ["user", "assistant", "tool"].index(row[2]), digest

    sorted_rows = sorted(set(rows), key=sort_key)
    events = [
        event for row in sorted_rows for event in parse_message_events(*row[2:], TOOLS)
    ]
    calls_by_id = defaultdict(list)
    latest_calls = {}
    results_by_call = defaultdict(list)
    lines = []
    for event in events:
        calls_by_id[event["call_id"]] += [event] * (event["kind"] == "call")
    for event in events:
        call_id = event["call_id"]
        problems = event["problems"]
        if event["kind"] == "call":
            problems += ["repeated_id"] * (len(calls_by_id[call_id]) > 1)
            problems += ["unresolved_reference"] * (
                not set(event["needs"]) <= latest_calls.keys()
            )
            latest_calls[call_id] = event
        if event["kind"] == "result" and calls_by_id[call_id]:
            problems += ["before_call"] * (call_id not in latest_calls)
            results_by_call[
                id(latest_calls.get(call_id, calls_by_id[call_id][0]))
            ].append(event)
        else:
            problems += ["no_call"] * (event["kind"] == "result")
            lines.append(event)
    for event in lines:
        call_results = results_by_call[id(event)]
        is_missing_result = event["kind"] == "call" and not call_results
        yield event["json"], sorted(
            event["problems"] + ["no_result"] * is_missing_result
        )
        for call_result in call_results:
            yield call_result["json"], call_result["problems"] + ["repeated_id"] * (
                len(call_results) > 1
            )


def test_random_conversations_with_duplicate_ids_and_tied_turns_match_reference(spark):
    rng = random.Random(0)
    conversations = defaultdict(list)
    for i in range(900):
        conv_id = max(0, rng.randrange(-20, 40))
        role = rng.choice(["user", "assistant", "tool"])
        calls = [
            make_tool_call(*rng.choices("abcd", k=rng.randint(1, 2)), n=i)
            for _ in range(2)
        ]
        texts = {
            "user": f"Question {i}",
            "assistant": "".join(calls[: rng.randint(1, 2)]),
        }
        result_json = json.dumps(
            {"tool_call_id": rng.choice("abcde"), "is_error": False}
        )
        conversations[conv_id].append(
            (conv_id, rng.randrange(12), role, texts.get(role, result_json))
        )

    lines = collect_linked_lines(spark, sum(conversations.values(), []))

    expected = [
        line
        for _, rows in sorted(conversations.items())
        for line in reference_linked_lines(rows)
    ]
    assert [(line.json, line.problems) for line in lines] == expected
