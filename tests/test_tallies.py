"""Tests that partial counts over groups of markets match direct per-cell counts."""

import random
from collections import Counter

import pytest

from tallymill.operators.tallies import PartialCounts
from tallymill.sources.catalogue import Market
from tallymill.sources.tables import TableReader
from tests.support import make_market_rows, collect_sorted_rows


def make_markets(n_markets):
    return [Market(f"M{number}", f"Land {number}") for number in range(n_markets)]


@pytest.mark.parametrize("n_markets", [0, 32, 70])
def test_partial_counts_match_per_cell_counts(spark, data, n_markets):
    rng = random.Random(n_markets)
    markets = make_markets(n_markets)
    unknown_codes = ["", "m1", "M1 "]
    country_codes = [None, *unknown_codes, *(market.country_code for market in markets)]

    def make_random_row():
        return (
            rng.choice(country_codes),
            rng.choice(["a", "b", None]),
            rng.choice([40.0, 60.0, None]),
        )

    rows_by_delivery = {
        delivery_id: [make_random_row() for _ in range(n_rows)]
        for delivery_id, n_rows in ((1, 600), (2, 40))
    }
    input_dir = data(
        market_rows=[
            row
            for delivery_id, rows in rows_by_delivery.items()
            for row in make_market_rows(delivery_id, *rows)
        ]
    )
    partial_counts = PartialCounts.of(
        TableReader(spark, input_dir).read("market_rows").repartition(3), markets
    )

    input_rows = [
        (delivery_id, *row)
        for delivery_id, rows in rows_by_delivery.items()
        for row in rows
    ]
    cell_counts = Counter(row[:3] for row in input_rows)
    indicator_counts = Counter(
        (delivery_id, indicator) for delivery_id, _, indicator, _ in input_rows
    )
    for actual_df, expected in (
        (
            partial_counts.repeated_cells(),
            {(*cell, n) for cell, n in cell_counts.items() if n > 1},
        ),
        (
            partial_counts.null_cells(),
            {row[:3] for row in input_rows if row[3] is None},
        ),
        (partial_counts.found_countries(), {cell[:2] for cell in cell_counts}),
        (
            partial_counts.unknown_countries(),
            {cell[:2] for cell in cell_counts if cell[1] in unknown_codes},
        ),
        (
            partial_counts.by_indicator().select(
                "delivery_id", "indicator_code", "n_rows"
            ),
            {(*key, n) for key, n in indicator_counts.items()},
        ),
    ):
        assert Counter(collect_sorted_rows(actual_df)) == Counter(expected)


def test_duplicate_cells_aggregate_to_one_row_per_indicator(spark, data):
    markets = make_markets(20)
    unique_rows = [
        (market.country_code, indicator, 50.0)
        for market in markets
        for indicator in "abc"
    ]
    input_dir = data(
        market_rows=make_market_rows(1, *unique_rows, *[("M19", "b", 50.0)] * 30_000)
    )
    partial_counts = PartialCounts.of(
        TableReader(spark, input_dir).read("market_rows"), markets
    )
    assert partial_counts.strips.count() == 3
    assert collect_sorted_rows(partial_counts.repeated_cells()) == [
        (1, "M19", "b", 30_001)
    ]
