"""Schema checks on `file_columns`, the header of a delivered file."""

from __future__ import annotations

from collections.abc import Sequence

from tallymill.functions.expressions import quoted, string_array

_NAMES = "coalesce(file_columns.name, array())"


def missing_columns(required: Sequence[str]) -> str:
    """Return the `required` columns missing from the header, preserving their order."""
    return f"array_except({string_array(required)}, {_NAMES})"


def extra_columns(required: Sequence[str]) -> str:
    """Return the header columns that are not in `required`, deduplicated and sorted."""
    return (
        f"sort_array(array_except(array_compact({_NAMES}), {string_array(required)}))"
    )


def all_float(names: Sequence[str]) -> str:
    """Check whether the header lists each of `names` as a floating-point column."""
    conditions = (
        f"exists(file_columns, c -> c.name = {quoted(name)} AND c.dtype = 'float')"
        for name in names
    )
    return f"coalesce({' AND '.join(conditions)}, false)"
