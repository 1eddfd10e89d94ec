"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, get_json_object, lit, parse_json

from ledgerloom.llm.json_schema import find_violations
from ledgerloom.llm.tool_calls import link_tool_calls
from tests.support import assert_rows_equal, create_df

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "number"}},
        "required": ["x"],
    },
    "ping": {},
}


def call(ident, *depends_on, name="ping", **fields):
    return f"<tool_call>{json.dumps({'name': name, 'id': ident, 'depends_on': depends_on, **fields}, indent=1)}</tool_call>"


def result(ident, content="ok"):
    return f"<tool_response>{json.dumps({'id': ident, 'content': content})}</tool_response>"


def collect_linked_tool_calls(spark, rows):
    return (
        link_tool_calls(create_df(spark, MESSAGES_SCHEMA, rows), TOOLS)
        .orderBy("conv_id", "position")
        .collect()
    )


def test_links_and_serialises_conversation(spark):
    dependent_call = call(
        "b",
        "a",
        name="add",
        arguments='{"x": 1.50, "a": {"z": null, "é": "\\u0041\\n"}}',
    )
    rows = [
        (1, 2, "tool", result("b", {"sum": 2, "exact": True}) + "\n" + result("a")),
        (1, 0, "user", "Add <tool_call>this</tool_call>"),
        (1, 1, "assistant", "On it." + dependent_call + call("a")),
    ]
    linked_rows = collect_linked_tool_calls(spark, rows)
    assert [row.json for row in linked_rows] == [
        '{"content":"Add <tool_call>this</tool_call>","role":"user"}',
        '{"content":"On it.","role":"assistant"}',
        '{"arguments":{},"name":"ping","role":"assistant","tool_call_id":"a"}',
        '{"content":"ok","role":"tool","tool_call_id":"a"}',
        '{"arguments":{"a":{"z":null,"é":"A\\n"},"x":1.5},'
        '"depends_on":["a"],"name":"add","role":"assistant","tool_call_id":"b"}',
        '{"content":{"exact":true,"sum":2},"role":"tool","tool_call_id":"b"}',
    ]
    assert [(row.position, row.turn, row.problems) for row in linked_rows] == [
        (position, turn, []) for position, turn in enumerate([0, 1, 1, 2, 1, 2])
    ]


def test_reports_validation_errors_without_dropping_rows(spark):
    invalid_calls = (
        call("loop", "loop")
        + call("a", "late", name="add")
        + call(None)
        + call("u", name="nope")
    )
    rows = [
        (1, 0, "assistant", invalid_calls + '<tool_call>{"id": "cut'),
        (
            1,
            1,
            "tool",
            "".join(map(result, ["a", "a", "u", "loop", "stray"]))
            + "<tool_response>[]</tool_response>",
        ),
        (1, 2, "assistant", call("late", "a") + call("u")),
        (2, 0, "tool", result("late")),
    ]
    assert [
        (row.kind, row.call_id, row.problems)
        for row in collect_linked_tool_calls(spark, rows)
    ] == [
        ("call", "a", ["$.x: required", "unmet_dependency"]),
        ("result", "a", []),
        ("call", None, ["missing_id"]),
        ("call", "u", ["unknown_tool"]),
        ("result", "u", []),
        ("call", None, ["unreadable"]),
        ("call", "loop", ["cyclic_dependency"]),
        ("result", "loop", []),
        ("result", "a", ["duplicate_id"]),
        ("result", "stray", ["orphan_result"]),
        ("result", None, ["unreadable"]),
        ("call", "late", ["missing_result"]),
        ("call", "u", ["duplicate_id"]),
        ("result", "late", ["orphan_result"]),
    ]


def test_topologically_sorts_random_dependencies_in_long_conversation(
    spark, as_on_a_cluster
):
    rng, dependencies, rows = random.Random(1), {}, []
    for turn in range(0, 300, 2):
        call_ids = [
            f"{turn}.{i}" for i in range(rng.randint(1, 40 if turn == 2 else 6))
        ]
        for call_id in call_ids:
            dependencies[call_id] = rng.sample(
                list(dependencies)[-5:], min(len(dependencies), rng.randrange(3))
            )
        rng.shuffle(call_ids)
        rows += [
            (
                1,
                turn,
                "assistant",
                "".join(call(call_id, *dependencies[call_id]) for call_id in call_ids),
            )
        ]
        rows += [
            (1, rng.randrange(300) | 1, "tool", result(call_id)) for call_id in call_ids
        ]
    linked_rows = collect_linked_tool_calls(spark, rows)
    positions = {(row.kind, row.call_id): row.position for row in linked_rows}
    assert sorted(positions.values()) == list(range(2 * len(dependencies))) and not any(
        row.problems for row in linked_rows
    )
    assert all(
        positions["result", call_id] == positions["call", call_id] + 1
        for call_id in dependencies
    )
    assert all(
        positions["result", dep] < positions["call", call_id]
        for call_id in dependencies
        for dep in dependencies[call_id]
    )


def test_handles_thousands_of_calls_and_markup_in_result(spark):
    markup = "<b></tool_call>" * 50_000
    calls = (
        call("loop", "loop")
        + "".join(call(str(i), "root") for i in range(3000))
        + call("root")
    )
    linked_rows = collect_linked_tool_calls(
        spark, [(1, 0, "assistant", calls), (1, 1, "tool", result("root", markup))]
    )
    assert [row.call_id for row in linked_rows] == [
        "root",
        "root",
        *map(str, range(3000)),
        "loop",
    ]
    assert json.loads(linked_rows[1].json)["content"] == markup
    assert linked_rows[-1].problems == ["cyclic_dependency", "missing_result"]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 500_000
    rows = [
        (None, 1, "tool", result("a", long_text)),
        (None, None, "assistant", call("a")),
        *[(1, 0, None, None)] * 2,
    ]
    messages_df = create_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {name: lit(0) for name in ("kind", "place", "json", "link")}
    )
    content = get_json_object("json", "$.content")
    linked_df = link_tool_calls(messages_df, TOOLS).select(
        "conv_id", "position", "kind", content
    )
    assert_rows_equal(
        linked_df,
        [
            (None, 0, "call", None),
            (None, 1, "result", long_text),
            (1, 0, "message", ""),
        ],
    )
    assert link_tool_calls(messages_df.limit(0), {}).count() == 0


def test_schema_violations(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 9},
            "unit": {"enum": ["c", 5, None]},
            "tags": {
                "type": ["array", "null"],
                "items": {"type": "string", "pattern": "^a"},
            },
            "at": {"properties": {"lat": {"type": "number"}}, "required": ["lat"]},
        },
    }
    cases = {
        '{"n": 2.0, "unit": null, "tags": null, "at": 3}': [],
        '{"n": 9, "unit": 5, "tags": ["ab"], "at": {"lat": -1e-3}}': [],
        "[]": ["$: type"],
        '{"x": 1}': ["$.n: required", "$.x: additionalProperties"],
        '{"n": "1", "unit": "5"}': ["$.n: type", "$.unit: enum"],
        '{"n": null, "at": {}}': ["$.n: type", "$.at.lat: required"],
        '{"n": 0.5}': ["$.n: type", "$.n: minimum"],
        '{"n": 10, "tags": ["b", true, "c"]}': [
            "$.n: maximum",
            "$.tags[]: pattern",
            "$.tags[]: type",
        ],
    }
    violations_df = create_df(spark, "text string", zip(cases)).select(
        "text", find_violations(parse_json("text"), schema)
    )
    assert_rows_equal(violations_df, cases.items())
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("text"), {"oneOf": []})
