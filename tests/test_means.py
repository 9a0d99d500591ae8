"""Tests for exact means of arbitrary finite doubles, using Fraction arithmetic as the reference."""

import random
import sys
from fractions import Fraction

import pyarrow as pa
import pytest

from tallymill.functions import means
from tallymill.functions.expressions import named_columns
from tests.support import collect_sorted_rows

LARGEST = sys.float_info.max
SMALLEST = sys.float_info.min

HAND_COMPUTED_CASES = [
    ([1000000.1, 1000000.2], [1000000.15]),
    ([1e23, 3e23], [2e23]),
    ([1e300, 3.0, -1e300], [1.0]),
    ([1e300, 1e-300], [1e300, 0.0]),
    ([1e6, -999999.999999], [5e-7]),
    ([LARGEST, LARGEST, -LARGEST], [LARGEST, SMALLEST, -SMALLEST]),
    ([-0.0, 0.0], [-1.5, 1.5]),
    ([0.1 + 0.2], [0.1, 0.5]),
]


def generate_sample_pair(rng):
    """Generate two samples whose means are equal or differ by a term far smaller than the others."""
    exponent = rng.choice([rng.randint(-290, 290), rng.randint(-9, 3)])
    midpoint = rng.randint(-(10**14), 10**14) // 10 ** rng.randint(0, 13)
    samples = []
    for _ in range(2):
        spread = rng.randint(0, 10 ** rng.randint(0, 14))
        cancelling_term = rng.random() * 10.0 ** rng.randint(-300, 300)
        perturbation = rng.choice([0.0, 0.0, 1e-300, -rng.random()])
        symmetric_values = [
            float(f"{midpoint + offset}e{exponent}") for offset in (spread, -spread)
        ]
        samples.append(
            [*symmetric_values, cancelling_term, -cancelling_term, perturbation]
            * rng.randint(1, 3)
        )
    return samples


def exact_mean(values):
    return sum(Fraction(repr(value)) for value in values) / len(values)


def test_mean_comparisons_and_values_match_exact_decimal_arithmetic(spark):
    rng = random.Random(0)
    cases = [*HAND_COMPUTED_CASES, *(generate_sample_pair(rng) for _ in range(1500))]
    records = [
        {"case": case, "side": side, "pct": value}
        for case, samples in enumerate(cases)
        for side, values in enumerate(samples)
        for value in values
    ]
    input_df = spark.createDataFrame(
        pa.Table.from_pylist(rng.sample(records, len(records)))
    ).repartition(3)
    actual = collect_sorted_rows(
        means.with_mean_components(input_df, "pct")
        .groupBy("case", "magnitude")
        .agg(
            *named_columns(
                a=means.aggregate_mean_components("side = 0"),
                b=means.aggregate_mean_components("side = 1"),
            )
        )
        .groupBy("case")
        .agg(*named_columns(**means.aggregate_means("a", "b")))
        .select(
            "case",
            *named_columns(sign=means.compare_means("a", "b"), left=means.value("a")),
        )
    )
    expected = [tuple(map(exact_mean, samples)) for samples in cases]
    assert [sign for _, sign, _ in actual] == [
        (left > right) - (left < right) for left, right in expected
    ]
    assert [left for *_, left in actual] == pytest.approx(
        [float(left) for left, _ in expected], rel=1e-15, abs=0
    )
    assert {sign for _, sign, _ in actual[len(HAND_COMPUTED_CASES) :]} == {-1, 0, 1}
