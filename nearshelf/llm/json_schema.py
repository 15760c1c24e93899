"""Validate JSON values against JSON Schemas, both in variant columns, using only SQL functions.

A node pairs part of the value with a schema it must satisfy. Nodes are traversed breadth-first.
Each branch of an anyOf, oneOf or not has its own ``scope``. Errors in that scope are not reported;
they mark the branch as failed when the combinators are evaluated at the end, innermost first.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each range or size keyword to its JSON type and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.gt),
    "maximum": ("number", operator.lt),
    "exclusiveMinimum": ("number", operator.ge),
    "exclusiveMaximum": ("number", operator.le),
    "minLength": ("string", operator.gt),
    "maxLength": ("string", operator.lt),
    "minItems": ("array", operator.gt),
    "maxItems": ("array", operator.lt),
    "minProperties": ("object", operator.gt),
    "maxProperties": ("object", operator.lt),
}
_COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not")
# JSON types keyed by the first character of their canonical form. Anything else is a number.
_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Maximum nesting depth supported by Spark's JSON parser.
_MAX_DEPTH = 1_000
# multipleOf uses the first type that fits both operands. Decimal makes 0.3 a multiple of 0.1.
_MULTIPLE_OF_TYPES = ("decimal(38, 19)", "double")

_ERRORS_TYPE = "array<struct<scope string, text string>>"
_PENDING_COMBINATORS_TYPE = (
    "array<struct<scope string, path string, keyword string, branches array<string>>>"
)


def schema_errors(value: Column, schema: Column) -> Column:
    """The sorted distinct breaches as 'path: keyword', such as '$.stops[1].city: required'.

    It knows these keywords at any depth, and ignores others, such as format, contains and if:

    - for any value: type, enum, const, allOf, anyOf, oneOf, not and $ref;
    - for numbers and strings: their bounds, multipleOf and pattern;
    - for arrays: their bounds, prefixItems, items and uniqueItems;
    - for objects: their bounds, required, properties, patternProperties and additionalProperties.

    A $ref must name the schema or a member of it, as '#/$defs/stop' does, and is a breach if it
    leads nowhere or in a circle. Patterns are in Java's syntax; a malformed one matches nothing.
    """
    root_scope = F.lit("")
    empty_refs = F.array().cast("array<string>")
    initial_state = F.struct(
        F.array(
            _make_node(F.lit("$"), value, schema, root_scope, root_scope, empty_refs)
        ).alias("nodes"),
        F.array().cast(_ERRORS_TYPE).alias("errors"),
        F.array().cast(_PENDING_COMBINATORS_TYPE).alias("choices"),
    )

    def validate_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        next_nodes = F.transform(
            nodes,
            lambda node: F.concat(_child_nodes(node), _subschema_nodes(node, schema)),
        )
        violations = F.transform(nodes, lambda node: _validate_node(node, schema))
        next_state = F.struct(
            F.flatten(next_nodes).alias("nodes"),
            F.concat(state["errors"], F.flatten(violations)).alias("errors"),
            F.concat(
                state["choices"], F.flatten(F.transform(nodes, _get_combinators))
            ).alias("choices"),
        )
        return F.when(F.size(nodes) > 0, next_state).otherwise(state)

    def finalize_errors(state: Column) -> Column:
        errors = F.aggregate(
            F.reverse(state["choices"]), state["errors"], _evaluate_combinator
        )
        root_errors = F.filter(errors, lambda error: error["scope"] == root_scope)
        return F.sort_array(F.array_distinct(root_errors["text"]))

    # The number of opening braces bounds the schema depth, but a $ref can repeat those levels at
    # each nesting level of the value.
    schema_json = F.to_json(schema)
    max_value_depth = F.regexp_count(F.to_json(value), F.lit(r"[\[{]"))
    max_expansions = F.when(
        schema_json.contains('"$ref"'), F.least(max_value_depth, F.lit(_MAX_DEPTH)) + 1
    ).otherwise(1)
    levels = F.sequence(
        F.lit(0), F.regexp_count(schema_json, F.lit(r"\{")) * max_expansions
    )
    return F.aggregate(levels, initial_state, validate_level, finalize_errors)


def _make_node(
    path: Column,
    value: Column,
    schema: Column,
    key: Column,
    scope: Column,
    refs: Column,
) -> Column:
    """Build a node with a unique ``key`` and the ``refs`` already followed for the same value."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _TYPES_BY_FIRST_CHAR.items() for text in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.left(F.to_json(value), F.lit(1))), F.lit("number")
    )
    fields = dict(
        path=path,
        value=value,
        schema=schema,
        type=json_type,
        key=key,
        scope=scope,
        refs=refs,
    )
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$['{keyword}']", data_type)


def _make_error(scope: Column, *message_parts: Column) -> Column:
    return F.struct(scope.alias("scope"), F.concat(*message_parts).alias("text"))


def _validate_node(node: Column, root_schema: Column) -> Column:
    """Return the errors for a node's own value, excluding those of its children."""
    path = node["path"]
    value = node["value"]
    json_type = node["type"]
    scope = node["scope"]
    number = F.try_variant_get(value, "$", "double")
    value_json = F.to_json(value)
    single_type = F.array(_get_keyword(node, "type", "string"))
    allowed_types = F.coalesce(_get_keyword(node, "type", "array<string>"), single_type)
    matches_integer = (json_type == "number") & (number == F.rint(number))
    matches_integer &= F.array_contains(allowed_types, "integer")
    has_duplicates = F.size(
        F.array_distinct(_to_json_strings(_array_items(value)))
    ) < F.size(_array_items(value))
    string = F.when(json_type == "string", F.try_variant_get(value, "$", "string"))
    divisor = _get_keyword(node, "multipleOf", "string")
    remainder = F.coalesce(
        *(
            F.try_mod(value_json.try_cast(dtype), divisor.try_cast(dtype))
            for dtype in _MULTIPLE_OF_TYPES
        )
    )
    violations = {
        "not allowed": ~F.try_variant_get(node["schema"], "$", "boolean"),
        "type": ~F.array_contains(allowed_types, json_type) & ~matches_integer,
        "enum": ~F.array_contains(
            _to_json_strings(_get_keyword(node, "enum", "array<variant>")), value_json
        ),
        "const": F.to_json(_get_keyword(node, "const", "variant")) != value_json,
        "multipleOf": (json_type == "number") & (remainder != 0),
        "pattern": ~_matches_pattern(string, _get_keyword(node, "pattern", "string")),
        "uniqueItems": F.when(
            _get_keyword(node, "uniqueItems", "boolean"), has_duplicates
        ),
        "$ref": _get_keyword(node, "$ref", "string").isNotNull()
        & _resolve_ref(node, root_schema).isNull(),
    }
    sizes = {
        "number": number,
        "string": F.length(string),
        "array": F.size(_array_items(value)),
        "object": F.size(_object_members(value)),
    }
    for keyword, (target_type, is_violated) in _BOUNDS.items():
        # Read the bound as a string so that a boolean is not coerced to 0 or 1.
        bound = _get_keyword(node, keyword, "string").try_cast("double")
        violations[keyword] = (json_type == target_type) & is_violated(
            bound, sizes[target_type]
        )
    keyword_errors = [
        F.when(failed, _make_error(scope, path, F.lit(f": {keyword}")))
        for keyword, failed in violations.items()
    ]
    required = _get_keyword(node, "required", "array<string>")
    required_errors = F.transform(
        F.array_except(F.array_compact(required), F.map_keys(_object_members(value))),
        lambda key: _make_error(scope, path, F.lit("."), key, F.lit(": required")),
    )
    return F.concat(
        F.array_compact(F.array(*keyword_errors)),
        F.coalesce(required_errors, F.array()),
    )


def _matches_pattern(text: Column, pattern: Column) -> Column:
    """Return whether ``pattern`` matches anywhere in ``text``, or null if either is null.

    The pattern is test-compiled first, because matching an invalid regex would fail the job.
    """
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    is_match = F.coalesce(F.regexp_like(text, compiled), F.lit(False))
    return F.when(pattern.isNotNull() & text.isNotNull(), is_match)


def _child_nodes(node: Column) -> Column:
    """Return nodes for a value's properties or array items, one per applicable schema."""
    properties = _get_keyword(node, "properties", "map<string, variant>")
    pattern_properties = F.map_entries(
        _get_keyword(node, "patternProperties", "map<string, variant>")
    )
    additional_properties = F.array(
        _get_keyword(node, "additionalProperties", "variant")
    )
    prefix_items = _get_keyword(node, "prefixItems", "array<variant>")

    def make_child(
        segment: Column, index: Column, value: Column, schema: Column
    ) -> Column:
        path = F.concat(node["path"], segment)
        empty_refs = F.array().cast("array<string>")
        return _make_node(
            path, value, schema, _key(node, "part", index), node["scope"], empty_refs
        )

    def expand_property(entry: Column, index: Column) -> Column:
        name, value = entry["key"], entry["value"]
        pattern_schemas = F.filter(
            pattern_properties, lambda rule: _matches_pattern(name, rule["key"])
        )["value"]
        schemas = F.array_compact(F.array(F.try_element_at(properties, name)))
        schemas = F.concat(schemas, F.coalesce(pattern_schemas, F.array()))

        def make_property_node(schema: Column, schema_index: Column) -> Column:
            return make_child(
                F.concat(F.lit("."), name),
                F.concat_ws(".", index, schema_index),
                value,
                schema,
            )

        return F.transform(
            F.when(F.size(schemas) > 0, schemas).otherwise(additional_properties),
            make_property_node,
        )

    def make_item_node(element: Column, index: Column) -> Column:
        segment = F.concat(F.lit("["), index.cast("string"), F.lit("]"))
        item_schema = F.coalesce(
            F.get(prefix_items, index), _get_keyword(node, "items", "variant")
        )
        return make_child(segment, index, element, item_schema)

    property_nodes = F.flatten(
        F.transform(F.map_entries(_object_members(node["value"])), expand_property)
    )
    children = F.coalesce(
        property_nodes,
        F.transform(_array_items(node["value"]), make_item_node),
        F.array(),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _subschema_nodes(node: Column, root_schema: Column) -> Column:
    """Return nodes pairing the same value with its $ref, allOf, anyOf, oneOf and not subschemas."""
    path, value = node["path"], node["value"]

    def expand_keyword(keyword: str) -> Column:
        def make_branch_node(schema: Column, index: Column) -> Column:
            key = _key(node, keyword, index)
            scope = key if keyword in _COMBINATOR_KEYWORDS else node["scope"]
            return _make_node(path, value, schema, key, scope, node["refs"])

        return F.transform(_get_branch_schemas(node, keyword), make_branch_node)

    target = _resolve_ref(node, root_schema)
    key = _key(node, "$ref", F.lit(0))
    refs = F.array_append(node["refs"], _get_keyword(node, "$ref", "string"))
    ref_nodes = F.array(_make_node(path, value, target, key, node["scope"], refs))
    node_arrays = [
        F.when(target.isNotNull(), ref_nodes),
        *map(expand_keyword, ("allOf", *_COMBINATOR_KEYWORDS)),
    ]
    return F.flatten(F.array_compact(F.array(*node_arrays)))


def _resolve_ref(node: Column, root_schema: Column) -> Column:
    """Return the schema that a node's $ref points to, or null if it is unresolvable or circular."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        name = F.replace(
            F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return F.try_element_at(_object_members(schema), name)

    ref = _get_keyword(node, "$ref", "string")
    target = F.aggregate(
        F.regexp_extract_all(ref, F.lit("/([^/]*)")), root_schema, resolve_segment
    )
    return F.when(ref.rlike("^#(/|$)") & ~F.array_contains(node["refs"], ref), target)


def _get_branch_schemas(node: Column, keyword: str) -> Column:
    """Return a keyword's array of subschemas (one for ``not``), or null if it is absent."""
    if keyword != "not":
        return _get_keyword(node, keyword, "array<variant>")
    negated_schema = _get_keyword(node, keyword, "variant")
    return F.when(negated_schema.isNotNull(), F.array(negated_schema))


def _get_combinators(node: Column) -> Column:
    """Return a node's anyOf, oneOf and not combinators with the scopes of their ``branches``."""

    def make_combinator(keyword: str) -> Column:
        schemas = _get_branch_schemas(node, keyword)
        branches = F.transform(
            schemas, lambda _, index: _key(node, keyword, index)
        ).alias("branches")
        node_fields = (node[field].alias(field) for field in ("scope", "path"))
        return F.when(
            schemas.isNotNull(),
            F.struct(*node_fields, F.lit(keyword).alias("keyword"), branches),
        )

    return F.array_compact(F.array(*map(make_combinator, _COMBINATOR_KEYWORDS)))


def _evaluate_combinator(errors: Column, combinator: Column) -> Column:
    """Append an error if too few or too many of the combinator's branches are valid."""
    n_valid = F.size(F.array_except(combinator["branches"], errors["scope"]))
    keyword = combinator["keyword"]
    failed = (
        F.when(keyword == "not", n_valid > 0)
        .when(keyword == "oneOf", n_valid != 1)
        .otherwise(n_valid == 0)
    )
    error = _make_error(combinator["scope"], combinator["path"], F.lit(": "), keyword)
    return F.when(failed, F.array_append(errors, error)).otherwise(errors)


def _key(parent: Column, segment: str, index: Column) -> Column:
    return F.concat(parent["key"], F.lit(f"/{segment}"), index.cast("string"))


def _to_json_strings(values: Column) -> Column:
    return F.transform(values, lambda value: F.to_json(value))


def _object_members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _array_items(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")
