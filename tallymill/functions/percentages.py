"""Missing-value, range and outlier checks for percentages, and conversion to their storage type.

A missing value is either *not reported* (the extraction note says the report omits it) or an
*unexplained null* (the reason is unknown). These predicates never evaluate to null.
"""

NOT_REPORTED = "not in RM"
OUTLIER_POINTS = 25

IS_NOT_REPORTED = f"coalesce(startswith(extraction_note, '{NOT_REPORTED}'), false)"
IS_UNEXPLAINED_NULL = f"(value_pct IS NULL AND NOT {IS_NOT_REPORTED})"
IS_OUTLIER = f"coalesce(abs(value_pct - global_avg_pct) > {OUTLIER_POINTS}, false)"
DIRECTION = "if(value_pct > global_avg_pct, 'up', 'down')"


def out_of_range(value: str = "value_pct") -> str:
    """Check whether `value` is outside 0..100. Null counts as missing, not out of range."""
    return f"coalesce({value} < 0 OR {value} > 100, false)"


def to_stored_decimal(value: str) -> str:
    """Cast `value` to the store's decimal(5,2), rounding half away from zero. Return null on overflow."""
    return f"try_cast({value} AS decimal(5,2))"


def exact_mean(stored_value: str) -> str:
    """Aggregate values with two decimal places into the double nearest to their exact mean.

    Hundredths are summed as integers and divided once, so the result does not depend on row
    order and equal means compare equal.
    """
    return f"try_divide(CAST(sum({stored_value}) * 100 AS bigint), 100 * count({stored_value}))"
