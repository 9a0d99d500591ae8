"""Means of finite doubles that compare with exact decimal semantics, regardless of row order.

Each value's shortest decimal representation is split into four six-digit limbs. The least significant limb
has weight 10^(6 * `magnitude`). Limbs of the same magnitude are summed as longs, which is safe for up to
9 * 10^12 rows. A mean is stored as a list of these sums, one per distinct magnitude, so at most about 100 entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import array_of, named_columns, struct_of

_DIGITS = 6
_BASE = 10**_DIGITS
_LIMBS = tuple(f"limb_{i}" for i in range(4))
_MERGE_AGGREGATES = dict.fromkeys(("n_terms", *_LIMBS), "sum") | {
    "lowest": "min",
    "highest": "max",
}
_WIDE_DECIMAL = "decimal(38, 0)"


def with_mean_components(df: DataFrame, value: str) -> DataFrame:
    """Add `magnitude` and the other mean component columns for the nullable SQL expression `value`."""
    scaled = f"rint(term * {_BASE})"
    # Nearly all values can be split arithmetically. The rest use scientific notation, e.g. 1.25000000000000e+07.
    fits_fixed_point = f"abs(term) < {_BASE} AND {scaled} / {_BASE} = term"
    repr_15, repr_16, repr_17 = (
        f"format_string('%.{decimals}e', abs(term))" for decimals in (14, 15, 16)
    )
    scientific_repr = f"""CASE WHEN term IS NULL OR {fits_fixed_point} THEN NULL WHEN double({repr_15}) = abs(term) THEN {repr_15}
        WHEN double({repr_16}) = abs(term) THEN {repr_16} ELSE {repr_17} END"""
    exponent = "(try_cast(substring_index(spelling, 'e', -1) AS int) - instr(spelling, 'e') + 3)"
    digits = f"replace(substring_index(spelling, 'e', 1), '.') || repeat('0', pmod({exponent}, {_DIGITS}))"
    padded = f"lpad({digits}, {_DIGITS * len(_LIMBS)}, '0')"

    def extract_limb(index: int) -> str:
        parsed_limb = f"bigint(sign(term)) * bigint(substr({padded}, {-_DIGITS * (index + 1)}, {_DIGITS}))"
        return f"if(spelling IS NULL, bigint({scaled}) div {_BASE**index} % {_BASE}, {parsed_limb})"

    components = named_columns(
        magnitude=f"if(spelling IS NULL, -1, int(floor({exponent} / {_DIGITS})))",
        n_terms="int(term IS NOT NULL)",
        **{name: extract_limb(i) for i, name in enumerate(_LIMBS)},
        lowest="term",
        highest="term",
    )
    return (
        df.select("*", *named_columns(term=value))
        .select("*", *named_columns(spelling=scientific_repr))
        .select(*df.columns, *components)
    )


def aggregate_mean_components(condition: str) -> str:
    """Aggregate the mean components of rows matching `condition` into a struct. `magnitude` must be a grouping key."""
    aggregates = {
        name: f"{agg_func}({name}) FILTER (WHERE {condition})"
        for name, agg_func in _MERGE_AGGREGATES.items()
    }
    return struct_of("magnitude", **aggregates)


def aggregate_means(*columns: str) -> dict[str, str]:
    """Aggregate each `aggregate_mean_components` column into a mean struct for `value` and `compare_means`.

    The aggregates share one `collect_list`, since that is the expensive part.
    """

    def build_mean(column: str) -> str:
        stats = {
            name: f"{_MERGE_AGGREGATES[name]}({column}.{name})"
            for name in ("n_terms", "lowest", "highest")
        }
        return struct_of(**stats, sums=f"collect_list({struct_of(*columns)}).{column}")

    return {column: build_mean(column) for column in columns}


def value(mean: str) -> str:
    """Return the mean as a double, or null if it has no terms."""
    n_digits = "length(string(abs(total.amount)))"
    leading_digits = "CAST(rpad(string(abs(total.amount)), 31, '0') AS decimal(31, 0))"
    quotient = f"double({leading_digits} / {mean}.n_terms || 'e' || ({_DIGITS} * total.magnitude + {n_digits} - 31))"
    exact_mean = _sum_terms(_terms(mean, "1"), f"sign(total.amount) * {quotient}")
    return f"if({mean}.lowest < {mean}.highest, {exact_mean}, {mean}.lowest)"


def compare_means(left: str, right: str) -> str:
    """Return -1, 0 or 1 if `left` is less than, equal to or greater than `right`, without division or rounding."""
    cross_products = f"concat({_terms(left, f'{right}.n_terms')}, {_terms(right, f'-{left}.n_terms')})"
    exact_sign = _sum_terms(cross_products, "int(sign(total.amount))")
    return f"""CASE WHEN {left}.highest < {right}.lowest THEN -1 WHEN {left}.lowest > {right}.highest THEN 1
        WHEN {left}.n_terms > 0 AND {right}.n_terms > 0 THEN {exact_sign} END"""


def _terms(mean: str, factor: str) -> str:
    """Return an array with each limb's `magnitude` and its `amount` multiplied by `factor`."""
    terms = (
        struct_of(
            magnitude=f"limbs.magnitude + {i}",
            amount=f"CAST(limbs.{name} AS {_WIDE_DECIMAL}) * {factor}",
        )
        for i, name in enumerate(_LIMBS)
    )
    non_empty_sums = f"filter({mean}.sums, limbs -> limbs.n_terms > 0)"
    return f"flatten(transform({non_empty_sums}, limbs -> array({', '.join(terms)})))"


def _sum_terms(terms: str, result_expr: str) -> str:
    """Sum `terms` and evaluate `result_expr`, which can reference the sum as `total`.

    Terms are added in descending order of magnitude. Once the total would exceed 36 digits, the remaining
    terms combined cannot change its sign or its value as a double.
    """
    powers = array_of(_WIDE_DECIMAL, (f"{_BASE**power}BD" for power in range(7)))
    shifted = f"try_multiply(total.amount, {powers}[least(total.magnitude - term.magnitude, 6)])"
    next_total = struct_of(
        magnitude="term.magnitude", amount=f"{shifted} + term.amount"
    )
    initial_total = (
        f"CAST(struct(1000, 0) AS struct<magnitude int, amount {_WIDE_DECIMAL}>)"
    )
    merge = f"(total, term) -> if(abs({shifted}) < {_BASE**6}BD, {next_total}, total)"
    return f"aggregate(sort_array({terms}, false), {initial_total}, {merge}, total -> {result_expr})"
