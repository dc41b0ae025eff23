"""Tests for linking, ordering, validating and serializing tool calls. All data is synthetic."""

import json
import random
import time

from pyspark.sql import functions as F

from tests.llm.corpus import with_clashing_columns
from tests.llm.plain_chat import (
    parse,
    plain_json,
    reference_conversation_parts,
    reference_violations,
)
from tickmark.llm.canonical_json import canonical_json
from tickmark.llm.chat import TOOL_CALLS_TYPE, format_conversations, link_messages
from tickmark.llm.json_schema import compile_schema_rules, find_violations

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {
            "items": {"required": ["at"], "properties": {"at": {"type": "number"}}}
        },
    },
}


def call(
    call_id: str | None, *depends_on: str, name="weather", arguments='{"city":"Rome"}'
):
    return call_id, name, arguments, list(depends_on)


def make_message(
    turn: int | None,
    role: str | None,
    text: str | None,
    *calls,
    conv_id: int | None = 1,
):
    return conv_id, turn, role, text, list(calls) or None, None


def result(turn: int, call_id: str | None, conv_id: int | None = 1):
    return conv_id, turn, "tool", f"for {call_id}", None, call_id


def build_input_dfs(spark, rows: list[tuple], **tools: str) -> tuple:
    columns = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}"
    default_tools = [
        *[("weather", json.dumps(SCHEMA))] * 2,
        ("free", None),
        (None, "{}"),
    ]
    return (
        spark.createDataFrame(rows, f"{columns}, tool_call_id string"),
        spark.createDataFrame(
            [*default_tools, *tools.items()], "name string, parameters string"
        ),
    )


def collect_violations(spark, pairs: list[tuple]) -> list[list[str]]:
    df = spark.createDataFrame(pairs, "value string, schema string").coalesce(1)
    rules_df = df.select(
        "value", compile_schema_rules(F.parse_json("schema")).alias("rules")
    )
    violations_df = rules_df.select(
        find_violations(F.parse_json("value"), F.col("rules"))
    )
    return [row[0] for row in violations_df.collect()]


def test_schema_violations(spark):
    cases = {
        '{"city": "Rome", "days": 7.0, "unit": 0, "stops": [{"at": 1.5}]}': [],
        '{"city": "Rome", "days": null}': [],
        "{}": ["required:$.city"],
        "[]": ["type:$"],
        '{"city": 12, "days": "3"}': ["type:$.city", "type:$.days"],
        '{"city": null, "days": 1.5}': ["type:$.city", "type:$.days"],
        '{"city": "R", "days": 0}': ["minLength:$.city", "minimum:$.days"],
        '{"city": "Naples", "days": 8}': ["maxLength:$.city", "maximum:$.days"],
        '{"city": "Rome", "unit": "0", "x": 1}': ["enum:$.unit", "not_allowed:$.x"],
        '{"city": "Rome", "stops": [{}, {"at": true}]}': [
            "required:$.stops[0].at",
            "type:$.stops[1].at",
        ],
        None: [],
    }
    assert collect_violations(
        spark, [(text, json.dumps(SCHEMA)) for text in cases]
    ) == list(cases.values())


def test_schema_edge_cases(spark):
    ambiguous_props = {
        "a": {"properties": {"b": False}},
        "a/1/b": True,
        "*": False,
        "[]": False,
    }
    cases = {
        ("1", None): [],
        ("1", "true"): [],
        ("1", "false"): ["not_allowed:$"],
        ("true", '{"type": "boolean"}'): [],
        ("[[[1]]]", '{"items": {"items": {"items": false}}}'): [
            "not_allowed:$[0][0][0]"
        ],
        ('{"k": "x"}', '{"additionalProperties": {"type": "number"}}'): ["type:$.k"],
        (
            '{"a": {"b": 1}, "a/1/b": 1, "z": 1}',
            json.dumps({"properties": ambiguous_props}),
        ): ["not_allowed:$.a.b"],
    }
    assert collect_violations(spark, list(cases)) == list(cases.values())


def test_reports_unsupported_or_invalid_keywords_as_unchecked(spark):
    cases = {
        '{"$ref": "https://example.org/other"}': ["unchecked_$ref:$"],
        '{"$ref": "#"}': ["unchecked_$ref:$"],
        '{"pattern": "(", "title": "ignored"}': ["unchecked_pattern:$"],
        '{"if": true, "minimum": [1]}': ["unchecked_if:$", "unchecked_minimum:$"],
        '{"anyOf": [{"contains": false}]}': ["unchecked_contains:$"],
        '{"allOf": [7]}': ["unchecked_schema:$"],
        '{"$ref": "#/$defs/a~1b%20c", "$defs": {"a/b c": false}}': ["not_allowed:$"],
    }
    assert collect_violations(spark, [('"text"', schema) for schema in cases]) == list(
        cases.values()
    )


def random_json_value(rng: random.Random, depth: int = 2):
    match rng.randrange(4 if depth else 2):
        case 2:
            return [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
        case 3:
            return {
                key: random_json_value(rng, depth - 1)
                for key in rng.choices("ab/", k=2)
            }
    return rng.choice([None, True, 0, 1, 3, 1.5, "", "a", "ab", "1"])


def random_schema(rng: random.Random, depth: int = 3):
    def make_subschema():
        return random_schema(rng, depth - 1)

    def make_subschemas() -> list:
        return [make_subschema() for _ in range(rng.randint(1, 3))]

    limits = (
        "minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength minItems"
    )
    factories = {
        "type": lambda: rng.sample(
            "object array string integer number null".split(), 3
        ),
        "enum": lambda: [random_json_value(rng, 1) for _ in range(5)],
        "const": lambda: random_json_value(rng, 0),
        "pattern": lambda: rng.choice(["^a", "b$", "[0-9]"]),
        "required": lambda: ["a"],
        "uniqueItems": lambda: True,
        "multipleOf": lambda: 1.5,
        **dict.fromkeys(
            f"{limits} maxItems minProperties maxProperties".split(), lambda: 1
        ),
    }
    if depth and rng.random() < 0.8:
        factories = {
            **dict.fromkeys(
                ["allOf", "anyOf", "oneOf", "prefixItems"], make_subschemas
            ),
            **dict.fromkeys(["not", "additionalProperties"], make_subschema),
            "items": lambda: rng.choice([make_subschema(), {"$ref": "#"}]),
            "properties": lambda: {"a": make_subschema(), "/": make_subschema()},
            "$ref": lambda: "#/$defs/shared",
        }
    schema = {
        keyword: factories[keyword]() for keyword in rng.sample(sorted(factories), 2)
    }
    return (
        schema | {"$defs": {"shared": random_schema(rng, 0)}} if depth == 3 else schema
    )


def test_random_schema_violations_match_reference_validator(spark):
    rng = random.Random(0)
    pairs = [(random_json_value(rng), random_schema(rng)) for _ in range(2_000)]
    json_pairs = [tuple(map(json.dumps, pair)) for pair in pairs]
    expected = [reference_violations(*map(parse, pair)) for pair in json_pairs]
    assert 200 < expected.count(set()) < 1_800
    assert list(map(set, collect_violations(spark, json_pairs))) == expected


CANONICAL_NUMBERS = {
    **dict.fromkeys(["100", "1e2", "100.0", "1E+2", "0.001e5", "10000e-2"], "100"),
    **dict.fromkeys(["0", "-0", "-0.0e9"], "0"),
    **{
        text: text
        for text in ["7" * 42, f"-1.{'3' * 60}", "0.000001", "1.5e-7", "1e+400"]
    },
    "1e20": "1" + "0" * 20,
    "1" + "0" * 21: "1e+21",
    "-12.50e1": "-125",
    "123e-99999999999": "1.23e-99999999997",
}


def test_canonicalizes_numbers_without_precision_loss(spark):
    cases = {f'{{"n": [{n}], "1e2": "n\\" 1.0"}}': n for n in CANONICAL_NUMBERS}
    cases = {
        text: f'{{"1e2":"n\\" 1.0","n":[{CANONICAL_NUMBERS[n]}]}}'
        for text, n in cases.items()
    }
    cases |= dict.fromkeys(["{1.0: 2}", "[01.0]", "1.", '{"a": 1.0, "a": 2}', "", None])
    cases |= {"{} 1": None, "1 2": None, " [true, 1.0] ": "[true,1]"}
    df = spark.createDataFrame([(text,) for text in cases], "text string").coalesce(1)
    actual = df.select(canonical_json(F.col("text"))).collect()
    assert [row[0] for row in actual] == list(cases.values())
    assert all(
        plain_json(parse(raw)) == expected
        for raw, expected in CANONICAL_NUMBERS.items()
    )


def test_random_conversations_match_reference_formatter(spark):
    rng = random.Random(1)
    ids = list("abcdefghijkl")
    rows = []
    tools = {f"tool{n}": json.dumps(random_schema(rng)) for n in range(8)} | {
        "broken": "{"
    }

    def random_call() -> tuple:
        edge_cases = ["{", *list(CANONICAL_NUMBERS)[:4]]
        arguments = rng.choice([json.dumps(random_json_value(rng))] * 9 + edge_cases)
        depends_on = rng.sample(ids, rng.randrange(3))
        name = rng.choice([*tools, "none"])
        return call(rng.choice(ids), *depends_on, name=name, arguments=arguments)

    for conv_id in range(150):
        for turn in rng.sample(range(99), rng.randint(1, 14)):
            calls = [random_call() for _ in range(rng.choice([0, 1, 3, 7]))]
            text = rng.choice([None, "{é}\n"])
            message = make_message(turn, "assistant", text, *calls, conv_id=conv_id)
            rows.append(
                rng.choice([message, *[result(turn, rng.choice(ids), conv_id)] * 2])
            )
    parts_df = format_conversations(
        *build_input_dfs(spark, rows + rows[::9], **tools), 3
    )
    assert sorted(map(tuple, parts_df.collect())) == reference_conversation_parts(
        rows, tools, 3
    )


def test_long_dependency_chain_sorts_quickly_and_keeps_results_in_same_part(spark):
    chain = [call(str(n), *[str(n - 1)][:n]) for n in reversed(range(5_000))]
    rows = [
        make_message(0, "user", ""),
        make_message(1, "assistant", "", *chain),
        make_message(2, "user", ""),
    ]
    rows += [result(3, str(n)) for n in range(5_000)]
    parts_df = format_conversations(*build_input_dfs(spark, rows), 2).orderBy("part")
    start_time = time.monotonic()
    first, second = parts_df.collect()
    assert time.monotonic() - start_time < 60
    assert (first.n_messages, first.problems, second.n_messages) == (5_002, [], 1)
    result_ids = [
        message["tool_call_id"] for message in json.loads(first.json)["messages"][2:]
    ]
    assert result_ids == list(map(str, range(5_000)))


def test_output_json_is_canonical(spark):
    arguments = (
        '{ "unit" : "C", "stops": [{"z": 1.50, "at": 2}],\n "city": "K\\u00f6ln" }'
    )
    rows = [
        result(0, "a"),
        make_message(2, "assistant", None, call("a", arguments=arguments)),
        make_message(1, "user", 'Say "é"\n'),
    ]
    [row] = format_conversations(*build_input_dfs(spark, rows)).collect()
    expected_call = {"id": "a", "name": "weather", "arguments": json.loads(arguments)}
    messages = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "content": "", "tool_calls": [expected_call]},
        {"role": "tool", "content": "for a", "tool_call_id": "a"},
    ]
    dump_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert tuple(row) == (
        1,
        0,
        3,
        1,
        [],
        json.dumps({"messages": messages}, **dump_options),
    )


def test_calls_and_results_are_in_topological_order(stressed):
    diamond_calls = (
        call("d", "b", "c"),
        call("c", "a"),
        call("b", "a"),
        call("a", "old"),
    )
    rows = [
        make_message(0, "assistant", "first", call("old")),
        make_message(1, "assistant", "then", *diamond_calls),
        make_message(2, "user", "thanks"),
        *(result(3, call_id) for call_id in ("d", "c", "b", "a", "old")),
    ]
    linked = (
        link_messages(*build_input_dfs(stressed, rows)).orderBy("position").collect()
    )
    messages = [json.loads(row.json) for row in linked]
    expected_order = [
        "first",
        "for old",
        "then",
        "for a",
        "for c",
        "for b",
        "for d",
        "thanks",
    ]
    assert [message["content"] for message in messages] == expected_order
    assert [tool_call["id"] for tool_call in messages[2]["tool_calls"]] == [
        "a",
        "c",
        "b",
        "d",
    ]
    assert [(row.position, row.problems) for row in linked] == [
        (n, []) for n in range(8)
    ]


def test_reports_all_problems_without_dropping_messages(spark):
    invalid_calls = (
        call("a", name="nope"),
        call("b", arguments="{"),
        call("c", "z", "g"),
    )
    rows = [
        make_message(0, "assistant", "", *invalid_calls),
        make_message(
            1,
            "assistant",
            "",
            call("a"),
            call("d", "e"),
            call("e", "d"),
            call("f", name="free"),
        ),
        make_message(2, "assistant", "", call("g", arguments="{}")),
        *(result(3, call_id) for call_id in "abcdegy"),
        result(4, "a"),
        result(3, "f", conv_id=2),
    ]
    linked = link_messages(*build_input_dfs(spark, rows)).collect()
    assert len(linked) == len(rows)
    assert sorted(problem for row in linked for problem in row.problems) == [
        "a: duplicate_call",
        "a: duplicate_result",
        "a: unknown_tool",
        "b: malformed_arguments",
        "c: unknown_dependency",
        "d: cyclic_dependency",
        "e: cyclic_dependency",
        "f: missing_result",
        "f: orphan_result",
        "g: required:$.city",
        "y: orphan_result",
    ]


def test_handles_nulls_duplicates_and_ties_deterministically(spark):
    null_call = call(None, name=None, arguments=None)
    rows = [
        *[make_message(0, "user", "twice")] * 2,
        make_message(0, "user", "a tie"),
        make_message(None, None, None),
        make_message(1, "user", "long " * 200_000),
        make_message(0, "assistant", "", call("a"), null_call, None, conv_id=None),
        result(1, "a", conv_id=None),
        result(2, None, conv_id=None),
    ]
    output_dfs = [
        format_conversations(
            *map(with_clashing_columns, build_input_dfs(spark, ordering))
        ).orderBy("conv_id")
        for ordering in (rows, rows[::-1])
    ]
    null_id_conv, conv_1 = output_dfs[0].collect()
    assert output_dfs[1].collect() == [null_id_conv, conv_1]
    assert conv_1.n_messages == 4 and json.loads(conv_1.json)["messages"][-1] == {
        "content": ""
    }
    expected = [
        "malformed_arguments",
        "missing_result",
        "unknown_tool",
        "orphan_result",
    ]
    assert (null_id_conv.n_messages, null_id_conv.n_calls, null_id_conv.problems) == (
        3,
        3,
        expected,
    )


def test_splits_long_conversation_into_parts(stressed):
    rows = [make_message(turn, "user", str(turn)) for turn in range(25)]
    parts = (
        format_conversations(*build_input_dfs(stressed, rows), 10)
        .orderBy("part")
        .collect()
    )
    assert [row.n_messages for row in parts] == [10, 10, 5]
    contents = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert contents == [str(turn) for turn in range(25)]


def test_hot_key_splitting_does_not_change_output(spark, stressed):
    rows = [make_message(0, "user", "copied", conv_id=2)] * 30 + [
        make_message(0, "user", "alone", conv_id=3)
    ]
    for turn in range(15):
        message = make_message(
            turn, "assistant", "", call(f"c{turn}", f"c{turn - 1}"), conv_id=None
        )
        rows += [message, result(99 - turn, f"c{turn}", conv_id=None)]
    baseline_rows, split_rows = (
        format_conversations(*build_input_dfs(session, rows), 7)
        .orderBy("conv_id", "part")
        .collect()
        for session in (spark, stressed)
    )
    assert split_rows == baseline_rows
    assert [row.n_messages for row in split_rows] == [14, 14, 2, 1, 1]
    assert [problem for row in split_rows for problem in row.problems] == [
        "c0: unknown_dependency"
    ]


def test_plan_has_single_shuffle(spark):
    parts_df = format_conversations(
        *build_input_dfs(spark, [make_message(0, "user", "hello")])
    )
    assert (
        parts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(*build_input_dfs(spark, [])).collect() == []
