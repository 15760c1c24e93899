"""Format tool-use conversations: link, order and validate tool calls, and emit canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, or be the
result of the call referenced by its ``tool_call_id``. A call may depend on calls from the same or
earlier turns. Only DataFrame functions are used, and no step collects a whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.json_schema import schema_errors
from nearshelf.llm.json_values import canonical_object, parse_json_strict
from nearshelf.operators.frames import union_all
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ranking import with_offsets
from nearshelf.sources.scratch import materialize_table

ROLES = ("system", "user", "assistant", "tool")
CALL_TYPE = "struct<id string, name string, arguments string, depends_on array<string>>"
MESSAGE_TYPES = {
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": f"array<{CALL_TYPE}>",
    "tool_call_id": "string",
}

_CALL_KEY_COLUMNS = ["conv_id", "call_id"]
# Sentinel topological level for calls with unresolved dependencies. Sorts after all other levels.
_UNRESOLVED_LEVEL = 2**31 - 1


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results and return one row per message, call and result.

    The output columns are conv_id, turn, step, kind, call_id, item and errors.

    ``tools`` has each tool's ``name`` and the JSON Schema of its ``parameters``. Sorted by turn
    and step, each message is followed by its calls in topological order, and each call directly by
    its result, which inherits the call's turn. Independent calls keep their original order.
    ``item`` is canonical JSON: sorted keys, no whitespace and no null fields.

    Invalid rows are retained and flagged in ``errors``:

    - messages: no_conversation, no_turn, unknown_role;
    - calls: no_call_id, duplicate_call_id, unknown_tool, malformed_arguments, each schema
      violation, unknown_dependency, cyclic_dependency (these calls sort last), missing_result;
    - results: orphan_result (keeps its own turn), duplicate_result, result_before_call.

    Null text is treated as empty and missing tool columns as null. Duplicate rows are preserved.
    If calls share an id, results are linked to the first one. Other columns are ignored.
    """
    missing_columns = {
        name: F.lit(None)
        for name in {"tool_calls", "tool_call_id"} - set(messages.columns)
    }
    typed_columns = (
        F.col(name).cast(data_type).alias(name)
        for name, data_type in MESSAGE_TYPES.items()
    )
    messages = (
        messages.withColumns(missing_columns)
        .select("conv_id", *typed_columns)
        .fillna({"text": ""})
    )
    is_result = F.col("role").eqNullSafe("tool") | F.col("tool_call_id").isNotNull()
    results = messages.filter(is_result).withColumnRenamed("tool_call_id", "call_id")
    calls = materialize_table(
        _validate_calls(_sort_calls_topologically(messages), tools)
    )
    call_stats = materialize_table(
        calls.groupBy(*_CALL_KEY_COLUMNS).agg(
            F.min(F.struct("turn", "step", "name")).alias("first"),
            F.count("*").alias("n_calls"),
        )
    )
    result_counts = results.groupBy(*_CALL_KEY_COLUMNS).agg(
        F.count("*").alias("n_results")
    )
    call_lookup = materialize_table(_hash_join(call_stats, result_counts))
    return union_all(
        [
            _build_message_items(messages.filter(~is_result)),
            _build_call_items(calls, call_lookup),
            _build_result_items(results, call_lookup),
        ]
    )


def build_transcripts(items: DataFrame, max_items: int = 1_000) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into one JSON array per ``conv_id`` and ``part``.

    Conversations longer than ``max_items`` are split into multiple parts to bound the row size.
    ``is_valid`` is true if no item in the part has an error. Items with a null ``conv_id`` are
    dropped.
    """
    items_with_conv_id = items.filter(F.col("conv_id").isNotNull())
    indexed_items = with_offsets(
        items_with_conv_id, ["conv_id"], ["turn", "step", F.xxhash64("item")]
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("offset", "item")))["item"]
    return indexed_items.groupBy(
        "conv_id", F.floor(F.col("offset") / max_items).alias("part")
    ).agg(
        F.concat(F.lit("["), F.array_join(sorted_items, ","), F.lit("]")).alias(
            "transcript"
        ),
        F.bool_and(F.size("errors") == 0).alias("is_valid"),
    )


def _sort_calls_topologically(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its ``step`` and its cross-turn dependencies in ``awaits``.

    Turns are already in topological order, so calls only need sorting within their message.
    """
    call_ids = F.col("calls.id")

    def get_dependency_indices(call: Column) -> Column:
        local_deps = F.array_intersect(F.array_compact(call["depends_on"]), call_ids)
        return F.coalesce(
            F.transform(
                local_deps, lambda dep_id: F.array_position(call_ids, dep_id) - 1
            ),
            F.array(),
        )

    def build_sort_entry(level: Column, index: Column) -> Column:
        call = F.col("calls")[index]
        external_deps = F.array_except(F.array_compact(call["depends_on"]), call_ids)
        fields = {"wave": level, "place": index, "call": call, "awaits": external_deps}
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    sorted_calls = F.sort_array(
        F.transform(_topological_levels(F.col("needs")), build_sort_entry)
    )
    return (
        messages.filter(F.size("tool_calls") > 0)
        .withColumn("calls", F.array_compact("tool_calls"))
        .withColumn("needs", F.transform("calls", get_dependency_indices))
        .select("conv_id", "turn", F.posexplode(sorted_calls).alias("place", "ranked"))
        .select(
            "conv_id",
            "turn",
            (2 * F.col("place") + 1).alias("step"),
            F.col("ranked.call.id").alias("call_id"),
            "ranked.call.name",
            "ranked.call.arguments",
            "ranked.awaits",
            (F.col("ranked.wave") == _UNRESOLVED_LEVEL).alias("is_cyclic"),
        )
    )


def _topological_levels(dependencies: Column) -> Column:
    """Compute each call's topological level from its dependency indices using Kahn's algorithm.

    Calls that are in a cycle or depend on one get ``_UNRESOLVED_LEVEL``.
    """

    def resolve_level(levels: Column, iteration: Column) -> Column:
        def update_level(level: Column, dep_indices: Column) -> Column:
            is_ready = (level == _UNRESOLVED_LEVEL) & F.forall(
                dep_indices, lambda index: levels[index] < iteration
            )
            return F.when(is_ready, iteration).otherwise(level)

        # Each iteration resolves at least one call until only cycles remain; the rest are skipped.
        made_progress = (iteration == 0) | F.array_contains(levels, iteration - 1)
        should_continue = made_progress & F.array_contains(levels, _UNRESOLVED_LEVEL)
        return F.when(
            should_continue, F.zip_with(levels, dependencies, update_level)
        ).otherwise(levels)

    n_calls = F.size(dependencies)
    return F.aggregate(
        F.sequence(F.lit(0), n_calls),
        F.array_repeat(F.lit(_UNRESOLVED_LEVEL), n_calls),
        resolve_level,
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call in isolation, replacing its arguments with ``item`` and ``errors``."""
    parameter_schema = F.coalesce(F.min("parameters"), F.lit("{}")).alias("schema")
    schemas = tools.groupBy("name").agg(parameter_schema)
    schemas = schemas.withColumn("schema", parse_json_strict(F.col("schema")))
    parsed, schema = F.col("parsed"), F.col("schema")
    flags = _true_flag_names(
        no_call_id=F.col("call_id").isNull(),
        unknown_tool=schema.isNull(),
        malformed_arguments=parsed.isNull(),
        cyclic_dependency=F.col("is_cyclic"),
    )
    violations = F.when(
        parsed.isNotNull() & schema.isNotNull(), schema_errors(parsed, schema)
    )
    item = canonical_object(
        type=F.lit("tool_call"),
        id=F.col("call_id"),
        name=F.col("name"),
        arguments=F.coalesce(parsed, F.col("arguments").cast("variant")),
    )
    return (
        lookup_join(calls, schemas, ["name"], "left")
        .withColumn("parsed", parse_json_strict(F.col("arguments")))
        .withColumns(
            {"item": item, "errors": F.concat(flags, F.coalesce(violations, F.array()))}
        )
        .drop("arguments", "parsed", "schema", "is_cyclic")
    )


def _build_message_items(messages: DataFrame) -> DataFrame:
    errors = _true_flag_names(
        no_conversation=F.col("conv_id").isNull(),
        no_turn=F.col("turn").isNull(),
        unknown_role=~F.col("role").isin(*ROLES) | F.col("role").isNull(),
    )
    item = canonical_object(
        type=F.lit("message"), role=F.col("role"), content=F.col("text")
    )
    messages_with_step = messages.withColumns(
        {"step": F.lit(0), "call_id": F.lit(None).cast("string")}
    )
    return _select_item_columns(messages_with_step, "message", item, errors)


def _build_call_items(calls: DataFrame, call_lookup: DataFrame) -> DataFrame:
    dependent_key = F.struct("turn", "step", "call_id").alias("asking")
    dependencies = calls.select(
        "conv_id", dependent_key, F.explode("awaits").alias("call_id")
    )
    calls_with_unmet_deps = (
        _hash_join(dependencies, call_lookup)
        .filter(~(F.col("first.turn") < F.col("asking.turn")).eqNullSafe(True))
        .select("conv_id", "asking", F.lit(True).alias("is_unmet"))
        .distinct()
    )
    linked_calls = _hash_join(calls, call_lookup).withColumn("asking", dependent_key)
    flags = _true_flag_names(
        duplicate_call_id=F.col("n_calls") > 1,
        unknown_dependency=F.col("is_unmet"),
        missing_result=F.col("n_results").isNull(),
    )
    linked_calls = lookup_join(
        linked_calls, calls_with_unmet_deps, ["conv_id", "asking"], "left"
    )
    return _select_item_columns(
        linked_calls, "tool_call", F.col("item"), F.concat("errors", flags)
    )


def _build_result_items(results: DataFrame, call_lookup: DataFrame) -> DataFrame:
    errors = _true_flag_names(
        orphan_result=F.col("first").isNull(),
        duplicate_result=F.col("n_results") > 1,
        result_before_call=F.col("turn") < F.col("first.turn"),
    )
    linked_results = _hash_join(results, call_lookup).withColumns(
        {
            "errors": errors,
            "turn": F.when(F.col("first").isNull(), F.col("turn")).otherwise(
                F.col("first.turn")
            ),
            "step": F.coalesce(F.col("first.step") + 1, F.lit(0)),
        }
    )
    item = canonical_object(
        type=F.lit("tool_result"),
        id=F.col("call_id"),
        name=F.col("first.name"),
        content=F.col("text"),
    )
    return _select_item_columns(linked_results, "tool_result", item, F.col("errors"))


def _hash_join(df: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Left join a per-call lookup table using a shuffle hash join.

    The lookup is narrow and unique on the join key, so duplicate ids cannot skew its partitions.
    """
    return lookup_join(df, call_lookup.hint("shuffle_hash"), _CALL_KEY_COLUMNS, "left")


def _select_item_columns(
    df: DataFrame, kind: str, item: Column, errors: Column
) -> DataFrame:
    item_columns = [
        F.lit(kind).alias("kind"),
        "call_id",
        item.alias("item"),
        errors.alias("errors"),
    ]
    return df.select("conv_id", "turn", "step", *item_columns)


def _true_flag_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
