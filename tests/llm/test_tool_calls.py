"""Tool-call linking on small conversations.  All calls and results are made up for the test."""

from __future__ import annotations

import json

from ratecraft.llm.tool_calls import link_tool_calls

PARAMETERS = [("search", "query", "string", True), ("search", "limit", "number", False), ("sum", "values", "array", True)]


def link(spark, calls, results):
    return link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, tool string, arguments string").selectExpr("*", "1 step", "2 content"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string").selectExpr("*", "3 tool"),
        spark.createDataFrame(PARAMETERS, "tool string, name string, kind string, required boolean"),
    )


def test_order_faults_and_canonical_json(spark):
    calls = [
        (1, "c", "sum", '{"values": {"$result": "b"}}'),
        (1, "b", "search", '{ "query" : "x", "limit": 3 }'),
        (1, "b", "search", '{ "query" : "x", "limit": 3 }'),
        (1, "d", "search", '{"query": {"$result": "c"}, "limit": {"$result": "b"}}'),
        (2, "b", "search", '{"limit": "many", "page": 1}'),
        (2, "e", "nothing", "{}"),
        (2, "f", "sum", "[1]"),
        (2, "g", "sum", None),
        (3, "x", "sum", '{"values": {"$result": "y"}}'),
        (3, "y", "sum", '{"values": {"$result": "x"}}'),
        (3, "z", "sum", '{"values": {"$result": "gone"}}'),
        (None, "n", "sum", "{}"),
    ]
    results = [(1, "b", 4, "later"), (1, "b", 2, 'said "yes"\n'), (1, "q", 1, "orphan"), (2, "e", 1, None)]
    found = {(r.conv_id, r.call_id): r for r in link(spark, calls, results).collect()}
    assert len(found) == 10
    assert {k: r.step for k, r in found.items()} == {
        (1, "b"): 0, (1, "c"): 1, (1, "d"): 2, (2, "b"): 0, (2, "e"): 0, (2, "f"): 0, (2, "g"): 0, (3, "x"): None, (3, "y"): None, (3, "z"): 0,
    }
    assert found[1, "b"].faults == [] == found[1, "d"].faults
    assert found[2, "b"].faults == ["missing query", "unknown page", "wrong type of limit"]
    assert found[2, "e"].faults == ["unknown tool"]
    assert found[2, "f"].faults == found[2, "g"].faults == ["arguments are no object"]
    for (_, call_id), row in found.items():
        assert row.json == json.dumps(json.loads(row.json), sort_keys=True, separators=(",", ":"))
    assert json.loads(found[1, "b"].json) == {
        "arguments": {"query": "x", "limit": 3}, "call_id": "b", "result": 'said "yes"\n', "tool": "search",
    }


def test_empty_tables(spark):
    assert link(spark, [], []).count() == 0
