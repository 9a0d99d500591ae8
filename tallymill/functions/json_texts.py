"""Text-based fallback parser for the few JSON bodies that exceed Spark's parser limits.

Spark rejects valid JSON with a string of over 20 million characters, a key of over 50,000, a
number of over 1,000 digits or over 1,000 levels of nesting.
These functions have no such limits because they only split the text at brackets and separators.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from typing import Any, NoReturn

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{},:]', re.DOTALL)
_TYPES_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_EMPTY_CONTAINERS = {"object": "{}", "array": "[]"}


def parse_json_fallback(body: Column) -> Column:
    """Parse `body` into a struct describing its structure and items, or null if it is invalid JSON.

    `member_texts` holds each item's members as raw JSON strings. `outlines` holds the same members, but
    with object values and any containers inside array values emptied.
    """
    result_type = DataType.fromDDL(
        """shape string, top_keys array<string>, list_key string, n_items int, first_item_fields array<string>,
        total bigint, item_texts array<string>, member_texts array<map<string, string>>,
        outlines array<map<string, string>>"""
    )
    arrow_type = to_arrow_type(result_type)

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array([_parse_body(text.as_py()) for text in bodies], arrow_type)

    return F.arrow_udf(parse_batch, result_type)(body)


def _parse_body(body: str) -> dict[str, Any] | None:
    if not _is_valid_json(body):
        return None
    body = body.strip()
    members = _parse_members(body)
    list_key = next(
        (name for name, value in members.items() if _parse_elements(value)), None
    )
    elements = _parse_elements(body if list_key is None else members[list_key])
    total = members.get("total", "null")
    items = members.get("items", "null")
    item_texts = _parse_elements(items) if _type_name(items) == "array" else None
    records = item_texts and [
        _parse_members(item) if _type_name(item) == "object" else None
        for item in item_texts
    ]
    return {
        "shape": (
            _type_name(body) if _type_name(body) in _EMPTY_CONTAINERS else "scalar"
        ),
        "top_keys": list(members),
        "list_key": list_key,
        "n_items": len(elements),
        "first_item_fields": list(_parse_members(elements[0])) if elements else [],
        "total": int(total) if _type_name(total) == "integer" else None,
        "item_texts": item_texts,
        "member_texts": records,
        "outlines": records
        and [record and _strip_nested_values(record) for record in records],
    }


def _strip_nested_values(record: dict[str, str]) -> dict[str, str]:
    def clear_container(value: str) -> str:
        return _EMPTY_CONTAINERS.get(_type_name(value), value)

    def strip_nested(value: str) -> str:
        return (
            f"[{','.join(map(clear_container, _parse_elements(value)))}]"
            if _type_name(value) == "array"
            else clear_container(value)
        )

    return {name: strip_nested(value) for name, value in record.items()}


def _is_valid_json(text: str) -> bool:
    def reject_constant(constant: str) -> NoReturn:
        raise ValueError(f"{constant} is not JSON")

    validate = json.JSONDecoder(parse_constant=reject_constant, parse_int=str).decode
    try:
        try:
            validate(text)
        except RecursionError:
            _validate_by_level(text, validate)
    except ValueError:
        return False
    return True


def _validate_by_level(text: str, validate: Callable[[str], Any]) -> None:
    """Validate each array and object separately, replacing its nested containers with `[]` placeholders."""
    stack, start = [[]], 0
    for token in _TOKEN.finditer(text):
        char = text[token.start()]
        if char in "[{":
            stack[-1].append(f"{text[start : token.start()]}[]")
            stack.append([])
            start = token.start()
        elif char in "]}" and len(stack) > 1:
            validate("".join(stack.pop()) + text[start : token.end()])
            start = token.end()
    validate("".join(stack.pop()) + text[start:])


def _type_name(value: str) -> str:
    return _TYPES_BY_FIRST_CHARACTER.get(value[0]) or (
        "integer" if value.lstrip("-").isdigit() else "float"
    )


def _decode_string(value: str) -> str:
    """Decode a JSON string, replacing unpaired surrogates with a question mark as Spark does."""
    return json.loads(value).encode(errors="replace").decode()


def _parse_members(value: str) -> dict[str, str]:
    parts = _split_top_level(value) if _type_name(value) == "object" else []
    return dict(zip(map(_decode_string, parts[::2]), parts[1::2], strict=True))


def _parse_elements(value: str) -> list[str]:
    return _split_top_level(value) if _type_name(value) == "array" else []


def _split_top_level(container: str) -> list[str]:
    """Split a valid JSON array or object at its top-level separators."""
    parts, depth, start = [], 0, 1
    for token in _TOKEN.finditer(container):
        char = container[token.start()]
        if depth == 1 and char in ",:]}":
            parts.append(container[start : token.start()].strip())
            start = token.end()
        depth += (char in "[{") - (char in "]}")
    return [part for part in parts if part]
