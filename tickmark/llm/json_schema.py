"""Validate a column of JSON values against a column of JSON Schemas using built-in expressions.

Each schema is compiled once into a typed rule per JSON Pointer, regardless of how many values it
validates. Values are traversed breadth-first, pairing each node with the rules that apply to it.
Every branch of an `anyOf`, `oneOf` or `not` collects its violations in a separate *scope*; these
combinators are then resolved bottom-up.

No constraint is silently skipped: unsupported or malformed assertion keywords, and external or
circular `$ref`s, are reported as `unchecked_<keyword>`. Numeric bounds are compared as doubles, and
`pattern` uses Java regular expression syntax.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmark.llm.rows import let

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_ROOT_POINTER = "#"
_ROOT_SCOPE = 0

# Supported keywords, grouped by value: a simple value, a single subschema, an array of subschemas
# or a map of subschemas.
_SIMPLE_KEYWORD_TYPES = {
    "required": "array<string>",
    "uniqueItems": "boolean",
    **dict.fromkeys(
        "minimum maximum exclusiveMinimum exclusiveMaximum".split(), "double"
    ),
    "multipleOf": "decimal(38,15)",
    **dict.fromkeys("minLength maxLength minItems maxItems".split(), "long"),
    **dict.fromkeys(("minProperties", "maxProperties"), "long"),
}
_SUBSCHEMA_KEYWORDS = ("additionalProperties", "items", "not")
_SUBSCHEMA_ARRAY_KEYWORDS = ("allOf", "anyOf", "oneOf", "prefixItems")
_SUBSCHEMA_MAP_KEYWORDS = ("$defs", "definitions", "properties")
# The remaining standard keywords that can cause validation to fail.
_UNSUPPORTED_KEYWORDS = (
    """$dynamicRef $recursiveRef additionalItems contains dependencies dependentRequired
    dependentSchemas if patternProperties propertyNames unevaluatedItems
    unevaluatedProperties""".split()
)

# Maps the prefix of a variant's Spark type name to its JSON type. Anything else is a number.
_JSON_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
}

_SCHEMA = "struct<address: string, value: variant>"
_VISIT_TYPE = "struct<address: string, value: variant, path: string, scope: long, trail: array<string>>"
_ERRORS_TYPE = "array<struct<scope: long, text: string>>"


def compile_schema_rules(schema: Column) -> Column:
    """Compile a variant schema into a map from each subschema's JSON Pointer to its rule."""
    schemas = _flatten_tree(
        F.struct(F.lit(_ROOT_POINTER), schema),
        _SCHEMA,
        _depth_upper_bound(schema),
        _get_subschemas,
    )
    return F.map_from_entries(
        F.transform(schemas, lambda s: F.struct(s["address"], _compile_rule(s)))
    )


def find_violations(value: Column, rules: Column) -> Column:
    """Validate a variant against rules from `compile_schema_rules`.

    Violations are formatted as `<keyword>:<path>`. None are reported if either argument is null.
    """
    root_value = F.when(F.map_contains_key(rules, _ROOT_POINTER), value)
    root = F.struct(
        F.lit(_ROOT_POINTER), root_value, F.lit("$"), F.lit(_ROOT_SCOPE), F.array()
    )
    max_depth = _depth_upper_bound(value) * F.zeroifnull(
        F.array_size(F.map_keys(rules))
    )

    def with_rule(
        func: Callable[[Column, Column, Column], Column],
    ) -> Callable[[Column], Column]:
        return lambda visit: let(
            rules[visit["address"]], lambda rule: func(visit, rule, rules)
        )

    def collect_errors(visits: Column) -> Column:
        local_errors = F.flatten(F.transform(visits, with_rule(_local_errors))).cast(
            _ERRORS_TYPE
        )
        combinators = F.flatten(
            F.transform(F.reverse(visits), with_rule(_pending_combinators))
        )
        errors = F.aggregate(combinators, local_errors, _resolve_combinator)
        return F.filter(errors, lambda error: error["scope"] == _ROOT_SCOPE)["text"]

    return F.array_distinct(
        let(
            _flatten_tree(root, _VISIT_TYPE, max_depth, with_rule(_next_visits)),
            collect_errors,
        )
    )


def _depth_upper_bound(value: Column) -> Column:
    """Return an upper bound on a variant's nesting depth by counting its opening brackets."""
    return F.zeroifnull(F.regexp_count(F.to_json(value), F.lit(r"[\[{]"))) + 1


def _flatten_tree(
    root: Column,
    node_type: str,
    max_depth: Column,
    get_children: Callable[[Column], Column],
) -> Column:
    """Flatten up to `max_depth` levels of a tree breadth-first, skipping null-`value` nodes."""

    def drop_nulls(nodes: Column) -> Column:
        return F.filter(
            nodes.cast(f"array<{node_type}>"), lambda node: node["value"].isNotNull()
        )

    def expand_level(state: Column, _: Column) -> Column:
        level = state["level"]
        next_level = drop_nulls(F.flatten(F.transform(level, get_children))).alias(
            "level"
        )
        next_state = F.struct(
            next_level, F.concat(state["above"], level).alias("above")
        )
        return F.when(F.size(level) == 0, state).otherwise(next_state)

    state_type = f"struct<level: array<{node_type}>, above: array<{node_type}>>"
    initial_state = F.struct(drop_nulls(F.array(root)), F.array()).cast(state_type)
    return F.aggregate(
        F.array_repeat(F.lit(0), max_depth),
        initial_state,
        expand_level,
        lambda acc: acc["above"],
    )


def _concat_arrays(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _child_pointer(node: Column, *tokens: Column | str) -> Column:
    return F.concat_ws("/", node["address"], *map(F.lit, tokens))


def _escape_pointer_token(key: Column) -> Column:
    return F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _get_keyword(schema: Column, name: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(schema["value"], f"$['{name}']", data_type)


def _get_subschemas(schema: Column) -> Column:
    def make_node(value: Column, *tokens: Column | str) -> Column:
        return F.struct(_child_pointer(schema, *tokens), value).cast(_SCHEMA)

    def array_subschemas(name: str) -> Column:
        return F.transform(
            _get_keyword(schema, name, _ARRAY), lambda item, i: make_node(item, name, i)
        )

    def map_subschemas(name: str) -> Column:
        entries = F.map_entries(_get_keyword(schema, name, _OBJECT))
        return F.transform(
            entries,
            lambda entry: make_node(
                entry["value"], name, _escape_pointer_token(entry["key"])
            ),
        )

    single_subschemas = F.array(
        *(make_node(_get_keyword(schema, name), name) for name in _SUBSCHEMA_KEYWORDS)
    )
    return _concat_arrays(
        single_subschemas,
        *map(array_subschemas, _SUBSCHEMA_ARRAY_KEYWORDS),
        *map(map_subschemas, _SUBSCHEMA_MAP_KEYWORDS),
    )


def _compile_rule(schema: Column) -> Column:
    def branch_pointers(name: str) -> Column:
        return F.transform(
            _get_keyword(schema, name, _ARRAY),
            lambda _, i: _child_pointer(schema, name, i),
        )

    single_type = _get_keyword(schema, "type", "string")
    pattern = _get_keyword(schema, "pattern", "string")
    compiled_pattern = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    reference = F.replace(
        _get_keyword(schema, "$ref", "string"), F.lit("+"), F.lit("%2B")
    )
    rule_fields = {
        **{
            name: _get_keyword(schema, name, data_type)
            for name, data_type in _SIMPLE_KEYWORD_TYPES.items()
        },
        **{name: branch_pointers(name) for name in _SUBSCHEMA_ARRAY_KEYWORDS},
        "type": F.coalesce(
            _get_keyword(schema, "type", "array<string>"),
            F.when(single_type != "", F.array(single_type)),
        ),
        "enum": F.transform(
            _get_keyword(schema, "enum", _ARRAY), lambda item: F.to_json(item)
        ),
        "const": F.to_json(_get_keyword(schema, "const")),
        "pattern": F.when(compiled_pattern.isNotNull(), pattern),
        "properties": F.map_keys(_get_keyword(schema, "properties", _OBJECT)),
        "not": F.when(
            _get_keyword(schema, "not").isNotNull(),
            F.array(_child_pointer(schema, "not")),
        ),
        "$ref": F.try_url_decode(reference),
    }

    def add_derived_fields(rule: Column) -> Column:
        unparsed_keywords = F.array(
            *(F.when(rule[name].isNull(), name) for name in rule_fields)
        )
        declared_keywords = F.map_keys(schema["value"].try_cast(_OBJECT))
        is_boolean = F.schema_of_variant(schema["value"]) == "BOOLEAN"
        unchecked = F.coalesce(
            F.array_intersect(
                declared_keywords,
                F.concat(unparsed_keywords, F.lit(_UNSUPPORTED_KEYWORDS)),
            ),
            F.when(~is_boolean, F.lit(["schema"])),
        )
        is_false_schema = F.to_json(schema["value"]) == "false"
        return rule.withField("unchecked", unchecked).withField(
            "forbids", is_false_schema
        )

    return let(
        F.struct(*(value.alias(name) for name, value in rule_fields.items())),
        add_derived_fields,
    )


def _branch_scope(visit: Column, branch: Column) -> Column:
    return F.xxhash64(visit["scope"], visit["path"], branch)


def _should_follow(visit: Column, target: Column, rules: Column) -> Column:
    """Return whether the target rule exists and following it would not cycle on this value."""
    is_unvisited = (target != visit["address"]) & ~F.array_contains(
        visit["trail"], target
    )
    return F.isnotnull(rules[target]) & is_unvisited


def _next_visits(visit: Column, rule: Column, rules: Column) -> Column:
    """Return visits for the subschemas that apply to this value and to its properties or items."""
    value = visit["value"]
    path = visit["path"]
    scope = visit["scope"]

    def visit_in_place(pointer: Column, target_scope: Column) -> Column:
        visited = F.array_append(visit["trail"], visit["address"])
        return F.struct(pointer, value, path, target_scope, visited).cast(_VISIT_TYPE)

    def visit_child(
        child: Column, path_suffix: Column, child_pointer: Column, fallback_keyword: str
    ) -> Column:
        pointer = F.when(F.isnotnull(rules[child_pointer]), child_pointer).otherwise(
            _child_pointer(visit, fallback_keyword)
        )
        return F.struct(
            pointer, child, F.concat(path, path_suffix), scope, F.array()
        ).cast(_VISIT_TYPE)

    def visit_property(entry: Column) -> Column:
        pointer = _child_pointer(
            visit, "properties", _escape_pointer_token(entry["key"])
        )
        separator = F.lit(".")
        return visit_child(
            entry["value"],
            F.concat(separator, entry["key"]),
            pointer,
            "additionalProperties",
        )

    def visit_item(item: Column, index: Column) -> Column:
        path_suffix = F.concat(F.lit("["), index, F.lit("]"))
        return visit_child(
            item, path_suffix, _child_pointer(visit, "prefixItems", index), "items"
        )

    ref_targets = F.when(
        _should_follow(visit, rule["$ref"], rules), F.array(rule["$ref"])
    )
    branches = _concat_arrays(rule["anyOf"], rule["oneOf"], rule["not"])
    visits = _concat_arrays(
        F.transform(
            _concat_arrays(ref_targets, rule["allOf"]),
            lambda pointer: visit_in_place(pointer, scope),
        ),
        F.transform(
            branches,
            lambda pointer: visit_in_place(pointer, _branch_scope(visit, pointer)),
        ),
        F.transform(F.map_entries(value.try_cast(_OBJECT)), visit_property),
        F.transform(value.try_cast(_ARRAY), visit_item),
    )
    return F.filter(visits, lambda candidate: F.isnotnull(rules[candidate["address"]]))


def _local_errors(visit: Column, rule: Column, rules: Column) -> Column:
    value, path = visit["value"], visit["path"]
    keys = F.map_keys(value.try_cast(_OBJECT))
    items = value.try_cast(_ARRAY)

    def failed_keywords(json_type: Column) -> Column:
        number = F.when(json_type == "number", value.try_cast("double"))
        decimal = F.when(
            json_type == "number", value.try_cast(_SIMPLE_KEYWORD_TYPES["multipleOf"])
        )
        text = F.when(json_type == "string", value.try_cast("string"))
        is_integer = (json_type == "number") & F.equal_null(number, F.rint(number))
        types, divisor = rule["type"], rule["multipleOf"]
        n_distinct = F.array_size(
            F.array_distinct(F.transform(items, lambda v: F.to_json(v)))
        )
        sizes = {
            "imum": number,
            "Length": F.length(text),
            "Items": F.array_size(items),
            "Properties": F.array_size(keys),
        }
        # Keep the rule as the left operand so the value is only converted if the keyword is set.
        failure_conditions = {
            "not_allowed": rule["forbids"],
            "type": ~(
                F.array_contains(types, json_type)
                | F.array_contains(types, "integer") & is_integer
            ),
            "enum": ~F.array_contains(rule["enum"], F.to_json(value)),
            "const": rule["const"] != F.to_json(value),
            **{
                f"min{suffix}": rule[f"min{suffix}"] > size
                for suffix, size in sizes.items()
            },
            **{
                f"max{suffix}": rule[f"max{suffix}"] < size
                for suffix, size in sizes.items()
            },
            "exclusiveMinimum": rule["exclusiveMinimum"] >= number,
            "exclusiveMaximum": rule["exclusiveMaximum"] <= number,
            "multipleOf": divisor.isNotNull() & (F.try_mod(decimal, divisor) != 0),
            "unchecked_multipleOf": divisor.isNotNull()
            & number.isNotNull()
            & decimal.isNull(),
            "pattern": rule["pattern"].isNotNull() & ~F.rlike(text, rule["pattern"]),
            "uniqueItems": F.when(
                rule["uniqueItems"], n_distinct < F.array_size(items)
            ),
            "unchecked_$ref": rule["$ref"].isNotNull()
            & ~_should_follow(visit, rule["$ref"], rules),
        }
        return F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )

    messages = _concat_arrays(
        F.transform(
            let(_json_type(value), failed_keywords), lambda k: F.concat_ws(":", k, path)
        ),
        F.transform(
            rule["unchecked"],
            lambda name: F.format_string("unchecked_%s:%s", name, path),
        ),
        F.transform(
            F.array_except(rule["required"], keys),
            lambda key: F.format_string("required:%s.%s", path, key),
        ),
    )

    def with_scope(message: Column) -> Column:
        """Attach a scope. Unchecked keywords use the root, so they surface but fail no branch."""
        scope = F.when(message.startswith("unchecked_"), _ROOT_SCOPE).otherwise(
            visit["scope"]
        )
        return F.struct(scope, message)

    return F.transform(messages, with_scope)


def _pending_combinators(visit: Column, rule: Column, _: Column) -> Column:
    def build_combinator(keyword: str) -> Column:
        scopes = F.transform(rule[keyword], lambda branch: _branch_scope(visit, branch))
        error = F.array(
            F.struct(visit["scope"], F.concat(F.lit(f"{keyword}:"), visit["path"]))
        )
        fields = {
            "keyword": F.lit(keyword),
            "scopes": scopes,
            "fault": error.cast(_ERRORS_TYPE),
        }
        combinator = F.struct(*(field.alias(name) for name, field in fields.items()))
        return F.when(rule[keyword].isNotNull(), combinator)

    return F.array_compact(F.array(*map(build_combinator, ("anyOf", "oneOf", "not"))))


def _resolve_combinator(faults: Column, choice: Column) -> Column:
    """Append the combinator's error unless the required number of its branches pass."""
    n_passed = F.size(F.array_except(choice["scopes"], faults["scope"]))
    keyword = choice["keyword"]
    is_valid = F.when(keyword == "anyOf", n_passed > 0).when(
        keyword == "oneOf", n_passed == 1
    )
    is_valid = is_valid.otherwise(n_passed == 0)
    return F.when(is_valid, faults).otherwise(F.concat(faults, choice["fault"]))


def _json_type(value: Column) -> Column:
    types = F.create_map(
        *(F.lit(part) for pair in _JSON_TYPES.items() for part in pair)
    )
    return F.coalesce(
        types[F.left(F.schema_of_variant(value), F.lit(2))], F.lit("number")
    )
