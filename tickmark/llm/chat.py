"""Convert conversation logs with tool calls into ordered, validated, canonical JSON.

A message has `conv_id`, `turn`, `role`, `text`, `tool_calls` and `tool_call_id`. `tool_calls` is an
array of `id`, `name`, `arguments` (JSON text) and `depends_on` (ids of the calls whose results it
needs). A message with role `tool` is the result of the call referenced by its `tool_call_id`,
wherever it appears in the conversation. Tools have a `name` and `parameters` (JSON Schema text).

Only built-in expressions are used. Messages are linked and ordered on metadata alone, so their text
is shuffled only once, by conversation. Skewed conversations are spread across multiple tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.llm.canonical_json import canonical_json
from tickmark.llm.json_schema import compile_schema_rules, find_violations
from tickmark.llm.rows import let, text_or_empty
from tickmark.plans.frames import union_all
from tickmark.plans.ordering import add_window_measures, running_total
from tickmark.plans.skew import find_hot_keys, skew_aware_join
from tickmark.plans.staging import (
    materialize_with_cleanup,
    materialize,
    eager_shuffle_cleanup,
)

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TURNS_PER_PART = 256

_CALL_KEY = ["conv_id", "id"]
_MESSAGE_KEY = ["conv_id", "digest"]
_DIGEST_BYTES = 16


def link_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each message's `position` in its conversation, its `json` and its `problems`.

    Messages are ordered by turn (nulls last, ties broken by digest). A message's calls are sorted
    topologically by dependency, and their results directly follow the message in the same order.
    A message and its results share a zero-based `exchange` number. The JSON, including arguments,
    is formatted as by `canonical_json`; null text becomes empty and other null fields are omitted.
    Duplicate rows are removed, and rows with a null `conv_id` form one conversation. Text is never
    truncated, empty input gives empty output, and other input columns are ignored.

    Invalid messages are kept. Each problem has the form `<call id>: <code>`, where the code is
    `unknown_tool`, `broken_schema` (a null schema accepts anything), `malformed_arguments` (kept as
    a string), a violation from `find_violations` such as `type:$.limit`, `missing_result`,
    `duplicate_call` or `duplicate_result` (the first use of an id takes precedence),
    `orphan_result`, `unknown_dependency` (not called in this or an earlier message) or
    `cyclic_dependency` (such calls sort last). Also returns `conv_id`, `turn`, `role` and
    `n_calls`.
    """
    return _merge_message_rows(_facts(messages, tools))


def format_conversations(
    messages: DataFrame, tools: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Serialize the output of `link_messages` as one `{"messages":[...]}` per conversation.

    A conversation with more than `turns_per_part` exchanges is split into multiple rows with a
    zero-based `part` number. A call and its result are always in the same part. Returns `conv_id`,
    `part`, `n_messages`, `n_calls`, `problems` and `json`.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    message_rows = _facts(messages, tools)
    hot_keys = find_hot_keys(messages, ["conv_id"])
    is_hot = hot_keys.test if hot_keys else F.lit(False)
    # Both aggregations reuse one shuffle, except that hot keys shuffle by message and then by part.
    splits = message_rows.filter(~is_hot).repartition("conv_id"), message_rows.filter(
        is_hot
    )
    return union_all(
        _aggregate_parts(_merge_message_rows(df), turns_per_part) for df in splits
    )


def _facts(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return separate rows for each message's body, position and problems, keyed by `digest`."""
    prepared = _prepare_messages(messages)
    with eager_shuffle_cleanup(messages.sparkSession):
        metadata = materialize_with_cleanup(
            messages.sparkSession, lambda: _build_message_metadata(prepared, tools)
        )
    body = F.struct(
        "turn", "role", F.size("calls").alias("n_calls"), _message_json().alias("json")
    )
    return union_all(
        [prepared.select("conv_id", "place.digest", body.alias("body")), metadata]
    )


def _merge_message_rows(message_rows: DataFrame) -> DataFrame:
    """Merge each message's rows into one. `any_value` is safe as duplicates have equal bodies."""
    aggregates = (
        F.any_value(name, True).alias(name) for name in ("body", "at", "problems")
    )
    problems = F.ifnull("problems", F.array()).alias("problems")
    columns = ("at.*", "body.turn", "body.role", "body.n_calls", problems, "body.json")
    return (
        message_rows.groupBy(*_MESSAGE_KEY).agg(*aggregates).select("conv_id", *columns)
    )


def _aggregate_parts(linked: DataFrame, turns_per_part: int) -> DataFrame:
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "problems", "json"))
    )
    messages_json = F.array_join("messages.json", ",")
    return (
        linked.groupBy(
            "conv_id", F.expr(f"exchange div {turns_per_part:d}").alias("part")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            sorted_messages.alias("messages"),
        )
        .withColumn("problems", F.flatten("messages.problems"))
        .withColumn(
            "json", F.concat(F.lit('{"messages":['), messages_json, F.lit("]}"))
        )
        .drop("messages")
    )


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Add the sort key `place`, which only duplicate messages share, and sort the tool calls."""
    fields = ("id", "name", "arguments", "depends_on")
    calls = F.transform(
        "tool_calls", lambda call: F.struct(*(call[name] for name in fields))
    )
    is_result = F.equal_null(F.col("role"), F.lit("tool"))
    normalized = messages.select(
        "conv_id",
        "turn",
        "role",
        text_or_empty().alias("text"),
        F.coalesce(F.when(~is_result, calls.cast(TOOL_CALLS_TYPE)), F.array()).alias(
            "calls"
        ),
        F.col("tool_call_id").cast("string").alias("id"),
    )
    digest = F.substring(
        F.unhex(F.sha2(F.to_json(F.struct("*")), 256)), 1, _DIGEST_BYTES
    )
    sort_key = F.struct(
        F.isnull("turn").alias("undated"), "turn", digest.alias("digest")
    )
    return normalized.withColumns(
        {
            "place": sort_key,
            "is_result": is_result,
            "logged_calls": F.col("calls"),
            "calls": _topological_sort_calls(F.col("calls")),
        }
    )


def _build_message_metadata(prepared: DataFrame, tools: DataFrame) -> DataFrame:
    """Return a position row and any `problems` row per message, without shuffling message text."""
    pruned_calls = F.transform(
        "calls", lambda call: call.dropFields("name", "arguments")
    )
    headers = materialize(
        prepared.select(
            "conv_id", "place", "is_result", "id", pruned_calls.alias("calls")
        ).distinct()
    )
    calls = headers.select(
        "conv_id", "place", F.posexplode("calls").alias("rank", "call")
    ).select("conv_id", "place", F.struct("place", "rank").alias("slot"), "call.*")
    links = materialize(_join_calls_to_results(calls, headers.filter("is_result")))
    is_linked = F.equal_null(F.col("answer"), F.col("place"))
    results = materialize(_lookup_links(headers.filter("is_result"), links))
    result_problem = F.when(F.isnull("owner"), "orphan_result").when(
        ~is_linked, "duplicate_result"
    )
    problems = union_all(
        [
            _explode_problems(results, F.array(result_problem)),
            _validate_links(calls, links),
            _validate_arguments(prepared, tools),
        ]
    )
    problem_list = F.sort_array(F.collect_set("problem")).alias("problems")

    default_slot = F.struct("place", F.lit(-1).alias("rank"))
    slots = union_all([results, headers.filter("NOT is_result")]).select(
        "conv_id",
        "place.digest",
        F.when(is_linked, F.col("owner")).otherwise(default_slot).alias("slot"),
    )
    counts = {
        "serial": running_total(F.lit(1)),
        "own": running_total(F.expr("int(slot.rank < 0)")),
    }
    positions = add_window_measures(slots, ["conv_id"], ["slot"], **counts).selectExpr(
        *_MESSAGE_KEY, "struct(serial - 1 AS position, own - 1 AS exchange) AS at"
    )
    return union_all([positions, problems.groupBy(*_MESSAGE_KEY).agg(problem_list)])


def _topological_sort_calls(calls: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm, flagging those blocked by a cycle."""

    def resolve_dependencies(ids: Column) -> Column:
        def to_indices(dep_ids: Column) -> Column:
            indices = F.transform(
                dep_ids, lambda dep_id: F.array_position(ids, dep_id).cast("int") - 1
            )
            return F.coalesce(F.filter(indices, lambda index: index >= 0), F.array())

        return F.transform(calls["depends_on"], to_indices)

    def flag_calls(indices: Column, cyclic: bool) -> Column:
        return F.transform(
            indices, lambda index: calls[index].withField("cyclic", F.lit(cyclic))
        )

    def reorder_calls(order: Column) -> Column:
        blocked = F.array_except(F.transform(calls, lambda _, index: index), order)
        return F.concat(flag_calls(order, False), flag_calls(blocked, True))

    return let(
        let(let(calls["id"], resolve_dependencies), _topological_order), reorder_calls
    )


def _topological_order(needs: Column) -> Column:
    """Return node indices level by level, so that each node follows its dependencies in `needs`.

    Each step checks only the dependents of the previous level, looked up in the sorted edge list.
    """

    def build_edges(deps: Column, node: Column) -> Column:
        return F.transform(
            deps, lambda dep: F.struct(dep.alias("first"), node.alias("then"))
        )

    def traverse_levels(edges: Column) -> Column:
        def get_dependents(node: Column) -> Column:
            start = F.array_position(edges["first"], node)
            count = (
                F.size(edges["then"])
                + 2
                - start
                - F.array_position(edges["reversed"], node)
            )
            return F.when(start > 0, F.slice(edges["then"], start, count)).otherwise(
                F.array()
            )

        def advance(state: Column, _: Column) -> Column:
            def is_ready(node: Column) -> Column:
                return F.forall(
                    needs[node], lambda dep: F.array_contains(state["done"], dep)
                )

            dependents = F.array_distinct(
                F.flatten(F.transform(state["wave"], get_dependents))
            )
            level = F.sort_array(F.filter(dependents, is_ready))
            return F.when(F.size(state["wave"]) == 0, state).otherwise(
                append_level(state["done"], level)
            )

        roots = F.transform(needs, lambda deps, node: F.when(F.size(deps) == 0, node))
        return F.aggregate(
            needs, append_level(F.array(), F.array_compact(roots)), advance
        )["done"]

    def append_level(visited: Column, level: Column) -> Column:
        state_type = "struct<done: array<int>, wave: array<int>>"
        return let(
            level,
            lambda nodes: F.struct(F.concat(visited, nodes), nodes).cast(state_type),
        )

    def to_columnar(edges: Column) -> Column:
        sources, targets = (edges[name].alias(name) for name in ("first", "then"))
        return F.struct(sources, targets, F.reverse(edges["first"]).alias("reversed"))

    return let(
        let(F.sort_array(F.flatten(F.transform(needs, build_edges))), to_columnar),
        traverse_levels,
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join the first call with each id (`owner`) to its first result (`answer`)."""
    first_calls = (
        calls.dropna(subset="id").groupBy(*_CALL_KEY).agg(F.min("slot").alias("owner"))
    )
    first_results = results.groupBy(F.struct(*_CALL_KEY).alias("key")).agg(
        F.min("place").alias("answer")
    )
    join_condition = F.struct(*_CALL_KEY) == F.col("key")
    return first_calls.join(
        first_results.hint("shuffle_hash"), join_condition, "left"
    ).drop("key")


def _lookup_links(df: DataFrame, links: DataFrame) -> DataFrame:
    return skew_aware_join(df, links, _CALL_KEY, spread_by="place", match_nulls=True)


def _validate_links(calls: DataFrame, links: DataFrame) -> DataFrame:
    link_problem = F.when(F.col("owner") != F.col("slot"), "duplicate_call").when(
        F.isnull("answer"), "missing_result"
    )
    call_problems = F.array(F.when(F.col("cyclic"), "cyclic_dependency"), link_problem)
    dependencies = calls.select(
        "conv_id",
        "place",
        F.col("id").alias("caller"),
        F.explode("depends_on").alias("id"),
    )
    unresolved = _lookup_links(dependencies, links).filter(
        "owner IS NULL OR owner.place > place"
    )
    return _explode_problems(_lookup_links(calls, links), call_problems).union(
        _explode_problems(
            unresolved.withColumn("id", F.col("caller")), F.lit(["unknown_dependency"])
        )
    )


def _validate_arguments(prepared: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call against its tool's schema, using the max schema text on conflicts."""
    unique_tools = tools.groupBy("name").agg(F.max("parameters").alias("text"))
    unique_tools = unique_tools.withColumn(
        "schema", F.try_parse_json(canonical_json(F.col("text")))
    )
    rules = compile_schema_rules(F.col("schema")).alias("rules")
    is_broken = F.isnotnull("text") & F.isnull("schema")
    schemas = materialize(
        unique_tools.select("name", rules, is_broken.alias("is_broken"))
    )

    def find_problems(arguments: Column) -> Column:
        unknown_tool = F.when(F.isnull("rules"), "unknown_tool")
        tool_problem = unknown_tool.when(F.col("is_broken"), "broken_schema")
        parse_problem = F.when(arguments.isNull(), "malformed_arguments")
        return F.concat(
            F.array(tool_problem, parse_problem),
            find_violations(arguments, F.col("rules")),
        )

    calls = prepared.select("conv_id", "place", F.inline("logged_calls"))
    problems = let(F.try_parse_json(canonical_json(F.col("arguments"))), find_problems)
    return _explode_problems(
        skew_aware_join(calls, schemas, ["name"], spread_by="place"), problems
    )


def _explode_problems(df: DataFrame, problems: Column) -> DataFrame:
    """Return one row per problem, prefixed with the call id and keyed by the message `digest`."""
    formatted = F.transform(
        F.array_compact(problems), lambda code: F.concat_ws(": ", "id", code)
    )
    return df.select("conv_id", "place.digest", F.explode(formatted).alias("problem"))


def _message_json() -> Column:
    def serialize_fields(*fields: Column | str) -> Column:
        object_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
        return let(
            object_json, lambda text: F.when(text != "{}", F.btrim(text, F.lit("{}")))
        )

    def build_object(*parts: Column) -> Column:
        return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))

    def serialize_call(call: Column) -> Column:
        raw_arguments = F.to_json(call["arguments"].cast("variant"))
        arguments = F.coalesce(canonical_json(call["arguments"]), raw_arguments)
        dependencies = F.sort_array(
            F.array_distinct(F.array_compact(call["depends_on"]))
        )
        return build_object(
            F.concat(F.lit('"arguments":'), arguments),
            serialize_fields(
                F.when(F.size(dependencies) > 0, dependencies).alias("depends_on"),
                call["id"].alias("id"),
                call["name"].alias("name"),
            ),
        )

    calls_json = F.array_join(F.transform("calls", serialize_call), ",")
    return build_object(
        serialize_fields(
            F.col("text").alias("content"), "role", F.col("id").alias("tool_call_id")
        ),
        F.when(
            F.size("calls") > 0,
            F.concat(F.lit('"tool_calls":['), calls_json, F.lit("]")),
        ),
    )
