"""Pure-Python reference implementations of the chat formatter and JSON Schema validator."""

import json
import operator
import re
from decimal import Decimal
from itertools import batched, groupby

_MALFORMED = object()


def parse(text: str):
    """Parse JSON with numbers as exact Decimals, returning `_MALFORMED` for invalid input."""
    try:
        return json.loads(text, parse_int=Decimal, parse_float=Decimal)
    except ValueError:
        return _MALFORMED


def plain_json(value) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and normalized numbers."""
    if isinstance(value, dict):
        return "{%s}" % ",".join(
            f"{plain_json(k)}:{plain_json(value[k])}" for k in sorted(value)
        )
    if isinstance(value, list):
        return "[%s]" % ",".join(map(plain_json, value))
    if not isinstance(value, Decimal):
        return json.dumps(value, ensure_ascii=False)
    if not value:
        return "0"
    sign, digits, exponent = value.as_tuple()
    while digits[-1] == 0:
        digits, exponent = digits[:-1], exponent + 1
    return format(
        Decimal((sign, digits, exponent)), "fe"[exponent > 20 or value.adjusted() < -6]
    )


def reference_violations(value, schema, root=None, path: str = "$") -> set[str]:
    """Recursively validate a value against a JSON Schema and return the violations."""
    if isinstance(schema, bool):
        return set() if schema else {f"not_allowed:{path}"}
    root = schema if root is None else root

    def validate(subschema, instance=value, path_suffix: str = "") -> set[str]:
        return reference_violations(instance, subschema, root, path + path_suffix)

    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        Decimal: "number",
    }
    json_type = type_names.get(type(value), "null")
    types = (
        {json_type, "integer"}
        if json_type == "number" and value == int(value)
        else {json_type}
    )
    checks = {
        "type": lambda allowed_types: types & set(allowed_types),
        "enum": lambda choices: plain_json(value) in map(plain_json, choices),
        "const": lambda expected: plain_json(value) == plain_json(expected),
        "anyOf": lambda branches: not all(map(validate, branches)),
        "oneOf": lambda branches: sum(not validate(branch) for branch in branches) == 1,
        "not": validate,
    }
    errors = set().union(*map(validate, schema.get("allOf", ())))
    if "$ref" in schema:
        errors |= validate(root if schema["$ref"] == "#" else root["$defs"]["shared"])
    if size_suffix := {
        "string": "Length",
        "array": "Items",
        "object": "Properties",
    }.get(json_type):
        checks[f"min{size_suffix}"] = lambda min_size: len(value) >= min_size
        checks[f"max{size_suffix}"] = lambda max_size: len(value) <= max_size
    match json_type:
        case "number":
            checks |= {"minimum": value.__ge__, "exclusiveMinimum": value.__gt__}
            checks |= {"maximum": value.__le__, "exclusiveMaximum": value.__lt__}
            checks["multipleOf"] = lambda factor: value % factor == 0
        case "string":
            checks["pattern"] = lambda pattern: re.search(pattern, value)
        case "array":
            checks["uniqueItems"] = lambda _: len(set(map(plain_json, value))) == len(
                value
            )
            prefix_items = dict(enumerate(schema.get("prefixItems", ())))
            for i, item in enumerate(value):
                errors |= validate(
                    prefix_items.get(i, schema.get("items", True)), item, f"[{i}]"
                )
        case "object":
            additional = schema.get("additionalProperties", True)
            errors |= {
                f"required:{path}.{key}"
                for key in schema.get("required", ()) - value.keys()
            }
            for key, member in value.items():
                errors |= validate(
                    schema.get("properties", {}).get(key, additional), member, f".{key}"
                )
    return errors | {
        f"{k}:{path}" for k in schema.keys() & checks.keys() if not checks[k](schema[k])
    }


def reference_conversation_parts(
    rows: list[tuple], tools: dict[str, str], turns_per_part: int
) -> list[tuple]:
    """Format messages into conversation parts. Assumes no duplicate rows or tied turn numbers."""
    parts = []
    for conv_id, conv_rows in groupby(sorted(rows), operator.itemgetter(0)):
        for part, exchanges in enumerate(
            batched(_group_exchanges(list(conv_rows), tools), turns_per_part)
        ):
            messages = [message for exchange in exchanges for message, _ in exchange]
            problems = [
                p
                for exchange in exchanges
                for _, errors in exchange
                for p in sorted(errors)
            ]
            n_calls = sum(len(message.get("tool_calls", ())) for message in messages)
            text = plain_json({"messages": messages})
            parts.append((conv_id, part, len(messages), n_calls, problems, text))
    return parts


def _group_exchanges(
    rows: list[tuple], tools: dict[str, str]
) -> list[list[tuple[dict, set]]]:
    results_by_id = {row[5]: row for row in reversed(rows) if row[2] == "tool"}
    first_call_turn = {
        call[0]: row[1] for row in reversed(rows) for call in row[4] or ()
    }
    exchanges, seen_ids = [], set()
    for row in rows:
        _, turn, role, _, calls, tool_call_id = row
        if role == "tool":
            if tool_call_id not in first_call_turn:
                exchanges.append(
                    [(_format_message(row), {f"{tool_call_id}: orphan_result"})]
                )
            elif results_by_id[tool_call_id] is not row:
                exchanges.append(
                    [(_format_message(row), {f"{tool_call_id}: duplicate_result"})]
                )
            continue
        exchanges.append([(message := _format_message(row), problems := set())])
        for (call_id, name, arguments, deps), is_cyclic in _topological_sort_calls(
            calls or []
        ):
            errors = _validate_arguments(parse(arguments), tools.get(name))
            if is_cyclic:
                errors.add("cyclic_dependency")
            if any(first_call_turn.get(dep, turn + 1) > turn for dep in deps):
                errors.add("unknown_dependency")
            if call_id in seen_ids or call_id not in results_by_id:
                errors.add(
                    "duplicate_call" if call_id in seen_ids else "missing_result"
                )
            else:
                exchanges[-1].append((_format_message(results_by_id[call_id]), set()))
            seen_ids.add(call_id)
            problems.update(f"{call_id}: {error}" for error in errors)
            value = arguments if parse(arguments) is _MALFORMED else parse(arguments)
            formatted_call = {"id": call_id, "name": name, "arguments": value}
            formatted_call |= {"depends_on": sorted(deps)} if deps else {}
            message.setdefault("tool_calls", []).append(formatted_call)
    return exchanges


def _format_message(row: tuple) -> dict:
    return {"role": row[2], "content": row[3] or ""} | (
        {"tool_call_id": row[5]} if row[5] else {}
    )


def _topological_sort_calls(calls: list[tuple]) -> list[tuple[tuple, bool]]:
    ids, ordered, pending = [call[0] for call in calls], [], list(range(len(calls)))
    deps = [{ids.index(dep) for dep in call[3] if dep in ids} for call in calls]
    while ready := [i for i in pending if deps[i] <= set(ordered)]:
        ordered, pending = ordered + ready, [i for i in pending if i not in ready]
    return [(calls[i], i in pending) for i in ordered + pending]


def _validate_arguments(value, schema: str | None) -> set[str]:
    errors = {"malformed_arguments"} if value is _MALFORMED else set()
    if schema is None or parse(schema) is _MALFORMED:
        return errors | {"broken_schema" if schema else "unknown_tool"}
    return errors or reference_violations(value, parse(schema))
