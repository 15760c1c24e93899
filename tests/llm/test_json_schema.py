"""Tests for JSON Schema combinators and $ref, using examples and a recursive reference validator."""

import json
import random
import re

from pyspark.sql import functions as F

from nearshelf.llm.json_schema import schema_errors
from tests.llm.samples import collect_sorted
from tests.support.frames import make_df

TYPES = {
    "integer": int,
    "string": str,
    "array": list,
    "object": dict,
    "null": type(None),
}
COMBINERS = {"allOf": all, "anyOf": any, "oneOf": lambda results: sum(results) == 1}


def get_validation_errors(spark, cases):
    rows = [
        (n, json.dumps(value), json.dumps(schema))
        for n, (value, schema) in enumerate(cases)
    ]
    errors = schema_errors(F.parse_json("value"), F.parse_json("schema"))
    validated_df = make_df(
        spark, rows, "n int, value string, schema string"
    ).withColumn("errors", errors)
    return [row.errors for row in collect_sorted(validated_df, "n")]


def is_valid(value, schema):
    if isinstance(schema, bool):
        return schema
    results = [isinstance(value, TYPES[schema["type"]])] if "type" in schema else []
    for name in COMBINERS.keys() & schema.keys():
        results.append(
            COMBINERS[name](is_valid(value, branch) for branch in schema[name])
        )
    if "not" in schema:
        results.append(not is_valid(value, schema["not"]))
    if isinstance(value, list):
        item_schemas = schema.get("prefixItems", []) + [
            schema.get("items", True)
        ] * len(value)
        results += map(is_valid, value, item_schemas)
    if isinstance(value, dict):
        pattern_schemas = schema.get("patternProperties", {})
        additional_schema = schema.get("additionalProperties")
        for name, property_value in value.items():
            matching_rules = [
                rule
                for pattern, rule in pattern_schemas.items()
                if re.search(pattern, name)
            ]
            results += [
                is_valid(property_value, rule)
                for rule in matching_rules or [additional_schema]
                if rule is not None
            ]
    return all(results)


def random_schema(rng, depth):
    if not depth:
        return rng.choice([True, True, False, *({"type": name} for name in TYPES)])
    schema = {}
    for name in rng.sample([*COMBINERS, "items", "additionalProperties"], 2):
        subschemas = [random_schema(rng, rng.randrange(depth)) for _ in range(2)]
        schema[name] = subschemas if name in COMBINERS else subschemas[0]
    return schema


def test_nested_combinators_match_reference_validator(spark):
    rng = random.Random(0)
    values = [1, "a", None, [], [1, "a"], [[1], {"a": None}], {"a": [2]}]
    cases = [(rng.choice(values), random_schema(rng, 3)) for _ in range(500)]
    expected = [is_valid(*case) for case in cases]
    assert 50 < sum(expected) < 450
    assert [not errors for errors in get_validation_errors(spark, cases)] == expected


def test_negation_prefix_items_and_pattern_properties_match_reference_validator(spark):
    rng = random.Random(1)
    values = [1, [], ["a"], [1, "a", None], {"ab": 1}, {"a": [2], "c": 3}]

    def make_subschema():
        return random_schema(rng, rng.randrange(2))

    def make_schema():
        keywords = {
            "not": rng.choice([make_subschema(), {"not": make_subschema()}]),
            "prefixItems": [make_subschema(), make_subschema()],
            "patternProperties": {"^a": make_subschema(), "b$": make_subschema()},
        }
        return random_schema(rng, 1) | dict(rng.sample(list(keywords.items()), 2))

    cases = [(rng.choice(values), make_schema()) for _ in range(500)]
    expected = [is_valid(*case) for case in cases]
    assert 50 < sum(expected) < 450
    assert [not errors for errors in get_validation_errors(spark, cases)] == expected


def test_validates_patterns_multiples_and_closed_schemas(spark):
    point_schema = {
        "prefixItems": [{"type": "number"}, {"type": "string"}],
        "items": False,
    }
    headers_schema = {
        "properties": {"x-id": {"minLength": 2}},
        "patternProperties": {"^x-": {"pattern": "^[a-z]+$"}},
        "additionalProperties": False,
    }
    cases = [
        ([1, "m"], point_schema, []),
        (["m", "m", 3], point_schema, ["$[0]: type", "$[2]: not allowed"]),
        ({"x-id": "ab", "x-tag": "c"}, headers_schema, []),
        ({"x-id": "7"}, headers_schema, ["$.x-id: minLength", "$.x-id: pattern"]),
        ({"tag": "c"}, headers_schema, ["$.tag: not allowed"]),
        ("room 12", {"pattern": "[0-9]{2}"}, []),
        (12, {"pattern": "^a"}, []),
        ("(", {"pattern": "("}, ["$: pattern"]),
        ({"(": 1}, {"patternProperties": {"(": False}}, []),
        (
            [0.3, 0.35, -2, "0.35", True],
            {"items": {"multipleOf": 0.1}},
            ["$[1]: multipleOf"],
        ),
        ([2**70, 2**62 + 1], {"items": {"multipleOf": 2}}, ["$[1]: multipleOf"]),
        (3, {"multipleOf": 0}, []),
        ([{}, {"a": 1}, []], {"items": {"minProperties": 1}}, ["$[0]: minProperties"]),
        ({"a": 1, "b": None}, {"maxProperties": 1}, ["$: maxProperties"]),
        ({"a": 1, "b": 2}, {"not": {"required": ["a", "b"]}}, ["$: not"]),
        ({"a": 1}, {"not": {"required": ["a", "b"]}}, []),
    ]
    assert get_validation_errors(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_reports_violations_through_refs_and_combinators(spark):
    nullable_schema = {
        "properties": {"a": {"anyOf": [{"type": "string"}, {"type": "null"}]}}
    }
    recursive_schema = {"type": "array", "items": {"$ref": "#"}}
    stops_schema = {
        "$defs": {"a/stop": {"required": ["city"]}},
        "items": {"$ref": "#/$defs/a~1stop"},
    }
    range_schema = {"items": {"exclusiveMinimum": 0, "exclusiveMaximum": 1}}
    cases = [
        ({"a": None}, nullable_schema, []),
        ({"a": 3}, nullable_schema, ["$.a: anyOf"]),
        (3, {"oneOf": [{"type": "integer"}, {"minimum": 2}]}, ["$: oneOf"]),
        (3, {"allOf": [{"maximum": 1}, {"maximum": 2}]}, ["$: maximum"]),
        ([{"city": "Ab"}, {}], stops_schema, ["$[1].city: required"]),
        ([[[[[[[[[[7]]]]]]]]]], recursive_schema, ["$" + "[0]" * 10 + ": type"]),
        (1, {"$ref": "#/$defs/absent"}, ["$: $ref"]),
        (1, {"$ref": "other.json"}, ["$: $ref"]),
        (1, {"$ref": "#"}, ["$: $ref"]),
        (1, {"anyOf": [{"$ref": "#"}, {"$ref": "#"}]}, ["$: anyOf"]),
        (
            [0, 0.5, 1],
            range_schema,
            ["$[0]: exclusiveMinimum", "$[2]: exclusiveMaximum"],
        ),
        (
            [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}],
            {"uniqueItems": True},
            ["$: uniqueItems"],
        ),
        (0, {"minimum": 0, "exclusiveMinimum": False}, []),
        ([1, "1"], {"uniqueItems": True}, []),
    ]
    assert get_validation_errors(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]
