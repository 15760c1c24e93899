"""Test tool-call linking on example conversations. All turns and tools are synthetic."""

import json
import random
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pytest
from pyspark.sql import functions as F

from nearshelf.llm.chat import MESSAGE_TYPES, link_tool_calls, build_transcripts
from nearshelf.llm.json_schema import schema_errors
from tests.llm.samples import LONG_TEXT, collect_sorted
from tests.support.frames import assert_same_rows, make_df

MESSAGES_SCHEMA = "conv_id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in MESSAGE_TYPES.items()
)
STOP_SCHEMA = {
    "type": "object",
    "properties": {"city": {"minLength": 2}},
    "required": ["city"],
}
ROUTE_SCHEMA = {
    "type": "object",
    "properties": {
        "stops": {"type": "array", "items": STOP_SCHEMA, "minItems": 1},
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"]},
        "version": {"const": 1},
    },
    "required": ["stops"],
    "additionalProperties": False,
}


def call(call_id, *depends_on, name="ping", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, list(calls), None)


def result(conv_id, turn, call_id, text="ok"):
    return (conv_id, turn, "tool", text, None, call_id)


CONVERSATIONS = [
    (1, 0, "user", 'Say "hi"\né', None, None),
    make_tool_call_message(
        1, 1, call("d", "b", "c"), call("c", "a"), call("b", "a"), call("a"), call("e")
    ),
    *(result(1, turn, call_id) for turn, call_id in enumerate("edcba", 2)),
    make_tool_call_message(
        1,
        7,
        call("f", "d", arguments='{"z": [1.50, {"b": 1, "a": null}], "a": "\\u00e9"}'),
    ),
    result(1, 8, "f", LONG_TEXT),
    make_tool_call_message(
        2,
        1,
        call("x", "y"),
        call("y", "x"),
        call("s", "s"),
        call("n", "later", "a"),
        None,
    ),
    make_tool_call_message(
        2,
        2,
        call("later", name="gone"),
        call(None, arguments="{"),
        call("r", name="route"),
    ),
    *(result(2, 3, call_id) for call_id in ("x", "y", "s", "n", "later", "a", None)),
    *[make_tool_call_message(3, 1, call("a")), result(3, 2, "a")] * 2,
    make_tool_call_message(4, 5, call("a")),
    result(4, 1, "a"),
    (None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def tools(spark):
    rows = [("ping", None), *[("route", json.dumps(ROUTE_SCHEMA))] * 2, (None, "{}")]
    return make_df(spark, rows, "name string, parameters string")


@pytest.fixture(scope="module")
def linked(spark, tools):
    messages = make_df(spark, CONVERSATIONS, MESSAGES_SCHEMA)
    return link_tool_calls(
        messages.withColumns({"step": F.lit(1), "item": F.lit(2)}), tools
    )


@pytest.fixture(scope="module")
def items(linked):
    return linked.orderBy("conv_id", "turn", "step", "call_id").collect()


def test_orders_calls_after_dependencies_and_results_after_calls(items):
    conv_items = [item for item in items if item.conv_id == 1]
    assert "".join(item.call_id or "-" for item in conv_items) == "--aaeeccbbdd-ff"
    assert [item.kind for item in conv_items[1:4]] == [
        "message",
        "tool_call",
        "tool_result",
    ]
    assert not any(item.errors for item in conv_items)
    assert json.loads(conv_items[-1].item)["content"] == LONG_TEXT


def topological_order(graph):
    """Yield call indices level by level, skipping calls that are in or depend on a cycle."""
    sorter = TopologicalSorter(dict(enumerate(graph)))
    with suppress(CycleError):
        sorter.prepare()
    while ready_nodes := sorted(sorter.get_ready()):
        yield from ready_nodes
        sorter.done(*ready_nodes)


def test_call_order_matches_topological_sort_for_random_graphs_and_long_chain(
    spark, tools
):
    rng = random.Random(0)
    graphs = [
        [rng.sample(range(9), rng.randrange(3)) for _ in range(9)] for _ in range(60)
    ]
    graphs.append([[node + 1] for node in range(1_499)] + [[]])
    rows = [
        make_tool_call_message(
            conv_id,
            0,
            *(call(str(node), *map(str, deps)) for node, deps in enumerate(graph)),
        )
        for conv_id, graph in enumerate(graphs)
    ]
    expected = []
    for conv_id, graph in enumerate(graphs):
        resolved = list(topological_order(graph))
        blocked = sorted(set(range(len(graph))) - set(resolved))
        expected += [
            (conv_id, str(node), node in blocked) for node in resolved + blocked
        ]
    calls = link_tool_calls(make_df(spark, rows, MESSAGES_SCHEMA), tools).where(
        "kind = 'tool_call'"
    )
    is_cyclic = F.array_contains("errors", "cyclic_dependency")
    actual = calls.orderBy("conv_id", "step").select("conv_id", "call_id", is_cyclic)
    assert actual.collect() == expected


def test_items_are_canonical_json(items):
    for item in items:
        value = json.loads(item.item)
        assert item.item == json.dumps(
            value, sort_keys=True, separators=",:", ensure_ascii=False
        )
    tool_call = next(item for item in items if item.call_id == "f")
    assert tool_call.item.startswith(
        '{"arguments":{"a":"é","z":[1.5,{"a":null,"b":1}]},"id":"f"'
    )


def test_reports_all_errors_without_dropping_rows(items):
    assert len(items) == len(CONVERSATIONS) + 16
    assert_same_rows(
        [(item.conv_id, item.call_id, *item.errors) for item in items if item.errors],
        [
            (None, None, "no_conversation", "no_turn", "unknown_role"),
            *[(2, call_id, "cyclic_dependency") for call_id in "xys"],
            (2, "n", "unknown_dependency"),
            (2, "later", "unknown_tool"),
            (2, None, "no_call_id", "malformed_arguments", "missing_result"),
            (2, "r", "$.stops: required", "missing_result"),
            (2, "a", "orphan_result"),
            (2, None, "orphan_result"),
            *[(3, "a", "duplicate_call_id"), (3, "a", "duplicate_result")] * 2,
            (4, "a", "result_before_call"),
        ],
    )


def test_linking_uses_hash_join_without_python_udfs(linked):
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not any(
        word in plan for word in ("Python", "Arrow", "Pandas")
    )


def test_splits_long_conversation_into_parts(linked, items):
    parts = build_transcripts(linked, max_items=6).orderBy("conv_id", "part").collect()
    transcripts = [json.loads(part.transcript) for part in parts if part.conv_id == 1]
    assert list(map(len, transcripts)) == [6, 6, 3]
    assert sum(transcripts, []) == [
        json.loads(item.item) for item in items if item.conv_id == 1
    ]
    assert {part.conv_id for part in parts if not part.is_valid} == {2, 3, 4}


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "hello")]])
def test_tool_columns_are_optional(spark, tools, rows):
    messages = make_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    items = link_tool_calls(messages, tools).collect()
    assert [item.kind for item in items] == ["message"] * len(rows)


def test_validates_nested_arguments_against_schema(spark):
    base_args = {"stops": [{"city": "Ab"}]}
    cases = [
        (base_args | {"seats": 9.0, "mode": None, "note": None, "version": 1}, []),
        (base_args | {"seats": 1, "mode": 2, "note": ""}, []),
        (
            base_args | {"seats": 10, "version": "1"},
            ["$.seats: maximum", "$.version: const"],
        ),
        (base_args | {"seats": 0.5}, ["$.seats: minimum", "$.seats: type"]),
        (base_args | {"seats": "3", "mode": "2"}, ["$.mode: enum", "$.seats: type"]),
        (
            base_args | {"note": True, "odd.key": 1},
            ["$.note: type", "$.odd.key: not allowed"],
        ),
        ({"stops": []}, ["$.stops: minItems"]),
        ({"stops": [{"city": "A"}]}, ["$.stops[0].city: minLength"]),
        ({"stops": [3, {}]}, ["$.stops[0]: type", "$.stops[1].city: required"]),
        ([], ["$: type"]),
        (None, ["$: type"]),
    ]
    rows = [(case_id, json.dumps(value)) for case_id, (value, _) in enumerate(cases)]
    errors = schema_errors(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(ROUTE_SCHEMA)))
    )
    validated_df = make_df(spark, rows, "number int, value string").withColumn(
        "errors", errors
    )
    assert [row.errors for row in collect_sorted(validated_df, "number")] == [
        expected for _, expected in cases
    ]
