"""Strict parsing of CSV lines and files.

`from_csv` silently repairs stray and unclosed quotes, but manually entered lines with these errors must be rejected.
"""

from tallymill.functions.expressions import quoted

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WHOLE_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

# In a file, only a leading quote opens a quoted field, and quoted fields may contain line breaks.
_FILE_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+'
_RECORD = rf"((?:{_FILE_FIELD})(?:,(?:{_FILE_FIELD}))*+)\r?\n"
_BYTE_ORDER_MARK = "\ufeff"

_UNQUOTED = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""


def parse_fields(line: str) -> str:
    """Split `line` into unquoted, untrimmed fields, with empty fields as null. Return null if quoting is malformed."""
    fields = f"transform({_extract_raw_fields(line, _FIELD)}, field -> nullif({_UNQUOTED}, ''))"
    return f"if({line} RLIKE {quoted(_WHOLE_LINE)}, {fields}, NULL)"


def parse_records(content: str) -> str:
    """Parse a whole file into records, each an array of unquoted fields. Return null if a quote is unclosed.

    A byte order mark and empty lines are dropped.
    """
    normalized = f"if(startswith({content}, {quoted(_BYTE_ORDER_MARK)}), substr({content}, 2), {content}) || '\\n'"
    lines = f"array_remove(regexp_extract_all({normalized}, {quoted(_RECORD)}, 1), '')"
    records = f"transform({lines}, line -> transform({_extract_raw_fields('line', _FILE_FIELD)}, field -> {_UNQUOTED}))"
    return f"if({normalized} RLIKE {quoted(rf'\A(?:{_RECORD})*+\z')}, {records}, NULL)"


def _extract_raw_fields(line: str, field_pattern: str) -> str:
    return f"regexp_extract_all({line} || ',', {quoted(f'({field_pattern}),')}, 1)"
