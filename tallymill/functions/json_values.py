"""Strictly typed access to JSON values stored as variants.

Spark's casts coerce "1" to 1 and 1 to true. These accessors do not: a value whose JSON type
differs from the requested type is treated as missing.
"""

import uuid

from tallymill.functions.expressions import quoted

# Randomly generated per process to avoid collisions with input data.
_MARKER = f"m{uuid.uuid4().hex}"


def _greater_than_pattern(limit: int) -> str:
    """Build a regex that matches integers greater than `limit`."""
    digits = str(limit)
    same_length_patterns = (
        f"{digits[:i]}[{int(digit) + 1}-9][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return f"(?=[0-9]{{{len(digits)}}})(?:[1-9][0-9]{{{len(digits)},}}+|{'|'.join(same_length_patterns)})"


_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_FLOAT = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LONG_OVERFLOW = f"{_greater_than_pattern(2**63 - 1)}|-{_greater_than_pattern(2**63)}"
_NO_LENGTH_LIMITS = f"map('maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}')"
_TYPES_BY_SCHEMA_PREFIX = {
    "STRI": "string",
    "BIGI": "integer",
    "VOID": "null",
    "BOOL": "boolean",
    "DECI": "float",
    "DOUB": "float",
    "ARRA": "array",
    "OBJE": "object",
}


def parse_whole(text: str) -> str:
    """Parse `text` as the first element of an array whose second element is an end marker.

    Spark's parser stops after the first complete value and ignores trailing content. Finding the
    marker directly after that value (see `is_complete_json`) proves there was none.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_MARKER}"]'))"""


def is_complete_json(parsed: str) -> str:
    """Check whether a `parse_whole` result came from exactly one valid JSON value."""
    return f"(try_variant_get({parsed}, '$[1]', 'string') <=> '{_MARKER}')"


def looks_like_complete_json(text: str) -> str:
    """Check that `text` starts like JSON and has matching bracket counts, to rule out truncated bodies."""
    start_pattern = r'^\s*+([-0-9"\[{]|true|false|null)'
    non_bracket_pattern = rf'{_STRING}?|[^"\[\]{{}}]++'
    brackets = f"regexp_replace({text}, {quoted(non_bracket_pattern)}, '')"
    return f"({text} RLIKE {quoted(start_pattern)} AND 2 * length(translate({brackets}, ']}}', '')) = length({brackets}))"


def get_at_path(parsed: str, path: str, data_type: str) -> str:
    """Return the value at `path` (such as '.items') in a `parse_whole` result, or null if it is missing."""
    return f"if({is_complete_json(parsed)}, try_variant_get({parsed}, '$[0]{path}', '{data_type}'), NULL)"


def parse_large_json(text: str) -> str:
    """Parse valid JSON without string or number length limits. Return null if it does not fit in a variant."""
    return f"variant_get(from_json(concat('[', {text}, ']'), 'variant', {_NO_LENGTH_LIMITS}), '$[0]')"


def preserve_number_literals(text: str) -> str:
    """Wrap numbers that Spark would round or reformat in marker-delimited strings. See `text_of`."""
    return _replace_numbers(
        text,
        rf"(?:{_FLOAT}|{_LONG_OVERFLOW})(?=\s*+[,\]}}])",
        f'"{_MARKER}<$2>{_MARKER}"',
    )


def mark_oversized_integers(text: str) -> str:
    """Replace integer member values that overflow 64 bits with a marker that `type_name` recognizes."""
    member_end_pattern = rf"(?=\s*+(?:}}|,\s*+{_STRING}\s*+:))"
    marked = _replace_numbers(
        text, f"(?:{_LONG_OVERFLOW}){member_end_pattern}", f'{{"{_MARKER}":0}}'
    )
    return f"if({text} RLIKE {quoted(r':\s*+-?[0-9]{19}')}, {marked}, {text})"


def _replace_numbers(text: str, number: str, replacement: str) -> str:
    """Replace matches of `number` outside JSON strings. Each match also consumes the preceding text, which is kept."""
    pattern = rf'\G((?:[^"0-9-]++|{_STRING}|(?!{number}){_NUMBER})*+)({number})'
    return f"regexp_replace({text}, {quoted(pattern)}, {quoted(f'$1{replacement}')})"


def _strip_markers(text: str) -> str:
    return f"""replace(replace({text}, '"{_MARKER}<'), '>{_MARKER}"')"""


def text_of(value: str) -> str:
    """Serialize a `value` parsed with `preserve_number_literals` as compact JSON with sorted keys."""
    return _strip_markers(f"to_json({value})")


def tidied(text: str) -> str:
    """Normalize valid JSON to the `text_of` format. Leave it unchanged if its depth or keys exceed parser limits."""
    parsed = f"from_json({preserve_number_literals(f"concat('[', {text}, ']')")}, 'variant', {_NO_LENGTH_LIMITS})"
    return f"coalesce({text_of(f"variant_get({parsed}, '$[0]')")}, {text})"


def decode_string(text: str) -> str:
    """Decode a JSON string literal of any length."""
    return (
        f"from_json(concat('[', {text}, ']'), 'array<string>', {_NO_LENGTH_LIMITS})[0]"
    )


def element_texts(text: str, member: str) -> str:
    """Return each object in the array field `member` of `text` as a JSON string, preserving number literals."""
    elements = f"from_json({preserve_number_literals(text)}, '{member} array<string>').{member}"
    return f"transform({elements}, element -> {_strip_markers('element')})"


def json_equals(text: str, other: str) -> str:
    """Check whether two `text_of` results are equal, ignoring number formatting; false if either is null.

    Numbers are compared by significant digits and exponent to avoid rounding.
    """
    mantissa = "regexp_extract(token, '[0-9.]+', 0)"
    digits = f"ltrim('0', replace({mantissa}, '.'))"
    raw_exponent = (
        "try_cast(coalesce(regexp_substr(token, '(?<=[eE]).+'), '0') AS decimal(30, 0))"
    )
    exponent = f"{raw_exponent} + length({digits}) - length(regexp_extract(token, '[.]([0-9]+)'))"
    number = f"if({digits} = '', '0', if(token LIKE '-%', '-', '') || rtrim('0', {digits}) || 'e' || ({exponent}))"
    normalize_token = (
        f"token -> if(token RLIKE '^[-0-9]', coalesce({number}, token), token)"
    )
    token_pattern = quoted(f'{_STRING}|{_NUMBER}|[^"0-9-]++')
    left, right = (
        f"transform(regexp_extract_all({side}, {token_pattern}, 0), {normalize_token})"
        for side in (text, other)
    )
    return f"coalesce({text} = {other} OR {left} = {right}, false)"


def type_name(value: str) -> str:
    """Return the JSON type of `value`. An integer is a number with no fraction or exponent."""
    # Use a map lookup: inside a lambda, CASE would recompute the value's schema for every branch.
    map_entries = ", ".join(
        f"'{prefix}', '{name}'" for prefix, name in _TYPES_BY_SCHEMA_PREFIX.items()
    )
    return f"map({map_entries})[left(replace(schema_of_variant({value}), 'OBJECT<{_MARKER}: '), 4)]"


def integer(value: str) -> str:
    """Return `value` if it is a JSON integer, otherwise null."""
    return (
        f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def string(value: str) -> str:
    """Return `value` if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def is_true(value: str) -> str:
    """Check whether `value` is the JSON literal true."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), false)"


def is_present(value: str) -> str:
    """Check whether the member exists and is not JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def is_non_empty_string(value: str) -> str:
    """Check whether `value` is a non-empty string."""
    return f"coalesce({string(value)} != '', false)"


def is_non_empty_array(value: str) -> str:
    """Check whether `value` is a non-empty array."""
    return f"coalesce(array_size(try_cast({value} AS array<variant>)) > 0, false)"


def extract_keywords(value: str) -> str:
    """Return an array's distinct non-empty strings, trimmed and lowercased. Non-arrays yield an empty array."""
    cleaned = f"transform(try_cast({value} AS array<variant>), e -> lower(trim({string('e')})))"
    return f"coalesce(array_distinct(filter({cleaned}, word -> word != '')), array())"
