"""Normalization of decoded report text."""

from tallymill.functions.expressions import quoted

# Maps typographic quotes and dashes to the ASCII equivalents used in the patterns.
TYPOGRAPHY = {"\u2018": "'", "\u2019": "'", "\u2013": "-", "\u2014": "-"}

# The reports' typesetting splits this compound term after the slash.
SPLIT_COMPOUND = "pay/benefits"

_WHITE_SPACE = r"(?U)\s+"


def normalize_text(text: str) -> str:
    """Convert quotes and dashes to ASCII, collapse and trim whitespace, and rejoin `SPLIT_COMPOUND`. Null becomes ''."""
    replaced = replace_chars(f"coalesce({text}, '')", TYPOGRAPHY)
    collapsed = f"regexp_replace({replaced}, {quoted(_WHITE_SPACE)}, ' ')"
    split_pattern = "(?iu)" + SPLIT_COMPOUND.replace("/", "/ ")
    return f"trim(regexp_replace({collapsed}, {quoted(split_pattern)}, {quoted(SPLIT_COMPOUND)}))"


def replace_chars(text: str, replacements: dict[str, str]) -> str:
    """Replace characters with nested `replace` calls, which are much faster than `translate` for a few characters."""
    for old, new in replacements.items():
        text = f"replace({text}, {quoted(old)}, {quoted(new)})"
    return text
