"""Unicode-aware, case-insensitive regex search with the catalogue's patterns.

Most patterns do not match most texts, and a regex takes ten times as long as a substring check to
rule out a match. Each search therefore prefilters a lowercase copy of the text on the pattern's
required literal, a substring that every match must contain.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from tallymill.functions.expressions import quoted
from tallymill.functions.text import replace_chars

# Use Unicode rules for case-insensitive matching and for character classes such as \w and \s.
IGNORE_CASE = "(?iU)"

# Letters that match an ASCII letter case-insensitively but do not lowercase to it.
_ASCII_LOOKALIKES = {"\u0130": "i", "\u0131": "i", "\u017f": "s"}

# Regex syntax elements: escape sequence, character class and capturing group.
_ESCAPE = r"\\."
_CLASS = r"\[(?:\\.|[^\]\\])*\]"
_CAPTURING_GROUP = r"\((?!\?)(?:\\.|[^()\\]|\(\?[^()]*\))*\)"

_ATOM_AND_REPEAT = re.compile(
    rf"({_ESCAPE}|{_CLASS}|.)((?:[?*+]|\{{[0-9,]+\}})*)", re.DOTALL
)
_ESCAPE_CLASS_OR_GROUP = re.compile(f"{_ESCAPE}|{_CLASS}|(?P<group>{_CAPTURING_GROUP})")
# A literal ASCII character, either bare or backslash-escaped.
_PLAIN_ATOM = re.compile(r"(?![\\.^$|?*+()\[\]{}])[ -~]|\\(?![0-9A-Za-z])[ -~]")
# Inline flags, multi-character escapes and nested classes change how the rest of a pattern is parsed.
_UNUSUAL_SYNTAX = re.compile(
    r"\(\?[^:=!<]|\\(?![bBdDsSwW])[0-9A-Za-z]|\[\^?\]|\[(?:\\.|[^\]\\])*\["
)


def lowercase_search_columns(*text_columns: str) -> dict[str, str]:
    """Return the lowercase column expressions that `RegexSearch` requires, keyed by column name."""
    return {
        f"{column}_folded": f"lower({replace_chars(column, _ASCII_LOOKALIKES)})"
        for column in text_columns
    }


def longest_required_literal(pattern: str) -> str:
    """Return the longest ASCII literal that every match of `pattern` contains, lowercased, or '' if undetermined."""
    if _UNUSUAL_SYNTAX.search(pattern):
        return ""
    literals, depth = [""], 0
    for atom, quantifier in _ATOM_AND_REPEAT.findall(pattern):
        depth += (atom == "(") - (atom == ")")
        if depth == 0 and atom == "|":
            return ""
        if depth == 0 and not quantifier and _PLAIN_ATOM.fullmatch(atom):
            literals[-1] += atom[-1]
        else:
            literals.append("")
    return max(literals, key=len).lower()


@dataclass(frozen=True)
class RegexSearch:
    """SQL expression builder for the first match of `pattern` in a column prepared with `lowercase_search_columns`.

    The pattern is embedded as a literal, so each task compiles it once.
    """

    text_column: str
    pattern: str

    def if_found(self, result_expr: str) -> str:
        """Evaluate `result_expr` with the matched text bound to `matched`, or return null if there is no match."""
        return self._only_element(
            f"transform({self._captured(self.pattern, 0)}, matched -> {result_expr})"
        )

    @property
    def whole_match(self) -> str:
        """The matched text, or null if there is no match."""
        return self._only_element(self._captured(self.pattern, 0))

    @property
    def number(self) -> str:
        """The first capturing group as a double, or null if there is no match."""
        return (
            f"try_cast({self._only_element(self._captured(self.pattern, 1))} AS double)"
        )

    @property
    def number_is_cut(self) -> str:
        """Whether the match captured only the suffix of a number, such as the 5 in '12.5%'.

        The capturing group is duplicated as an alternation whose first branch has a lookbehind for a digit.
        The overall match is unchanged, and the first branch captures if and only if the number was truncated.
        """
        group = next(
            (
                match
                for match in _ESCAPE_CLASS_OR_GROUP.finditer(self.pattern)
                if match["group"]
            ),
            None,
        )
        if group is None:
            raise ValueError(
                f"The pattern {self.pattern!r} has no group that captures a number."
            )
        prefix = self.pattern[: group.start()]
        suffix = self.pattern[group.end() :]
        truncation_pattern = rf"{prefix}(?:(?<=[0-9]\.?){group[0]}|{group[0]}){suffix}"
        return f"(size({self._captured(truncation_pattern, 1)}) > 0)"

    def _captured(self, pattern: str, group: int) -> str:
        """Return the text of `group` as an array of at most one element; `nullif` would evaluate the regex twice."""
        return f"array_remove(array(regexp_extract({self.text_column}, {quoted(IGNORE_CASE + pattern)}, {group})), '')"

    def _only_element(self, matches: str) -> str:
        """Return the single element of `matches`, evaluating it only if the text contains the required literal."""
        return f"if(contains({self.text_column}_folded, {quoted(longest_required_literal(self.pattern))}), get({matches}, 0), NULL)"
