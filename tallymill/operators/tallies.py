"""Pre-aggregated row counts of market files, used by all completeness and duplicate checks.

A file has about as many cells as rows, so grouping by cell would shuffle nearly every row. Instead, an indicator's
cells are grouped into buckets of expected markets, with a counter and a bitmask bit for each market's offset (`place`).
Map-side aggregation reduces a bucket to one row. Each unexpected country code, including null, gets its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, string_array
from tallymill.functions.percentages import (
    IS_OUTLIER,
    IS_UNEXPLAINED_NULL,
    out_of_range,
)
from tallymill.operators.completeness import COVERAGE_PREDICATES
from tallymill.operators.plausibility import CELL_KEY
from tallymill.sources.catalogue import Market
from tallymill.workspace import materialize

# Reported over all rows of a file, whereas `COVERAGE_PREDICATES` are reported only for expected indicators.
FILE_PREDICATES = {
    "n_rows": "true",
    "n_out_of_range": out_of_range("value_pct"),
    "n_bad_benchmarks": out_of_range("global_avg_pct"),
    "n_outliers": IS_OUTLIER,
}

_PREDICATES = FILE_PREDICATES | COVERAGE_PREDICATES
# Keeps the aggregate narrow enough for whole-stage code generation.
_MARKETS_PER_BUCKET = 32


@dataclass(frozen=True)
class PartialCounts:
    """Counts of the rows matching each predicate, per file, indicator and market bucket.

    `strips` holds one row per bucket, and `countries` lists the expected country codes in index order.
    """

    strips: DataFrame
    countries: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, markets: Sequence[Market]) -> PartialCounts:
        """Aggregate market `rows` in one scan and one shuffle, and materialize the counts."""
        countries = [market.country_code for market in markets]
        market_index = (
            f"int(array_position({string_array(countries)}, country_code)) - 1"
        )
        bucket_columns = named_columns(
            first_market=f"if(market_no >= 0, market_no - market_no % {_MARKETS_PER_BUCKET}, NULL)",
            other_country="if(market_no < 0, country_code, NULL)",
            place=f"greatest(market_no, 0) % {_MARKETS_PER_BUCKET}",
        )
        count_exprs = (
            f"count_if(place = {offset})"
            for offset in range(_get_bucket_size(countries))
        )
        aggregates = named_columns(
            **{
                name: f"count_if({predicate})"
                for name, predicate in _PREDICATES.items()
            },
            n_by_place=f"array({', '.join(count_exprs)})",
            found_places="bit_or(shiftleft(1L, place))",
            null_places=f"bit_or(if({IS_UNEXPLAINED_NULL}, shiftleft(1L, place), 0))",
        )
        bucketed_rows = rows.select("*", *named_columns(market_no=market_index)).select(
            "*", *bucket_columns
        )
        buckets = bucketed_rows.groupBy(
            "delivery_id", "indicator_code", "first_market", "other_country"
        ).agg(*aggregates)
        return cls(materialize(buckets, "tallies"), countries)

    def by_indicator(self) -> DataFrame:
        """Sum the counts per file and `indicator_code`."""
        sums = named_columns(**{name: f"sum({name})" for name in _PREDICATES})
        return self.strips.groupBy("delivery_id", "indicator_code").agg(*sums)

    def found_countries(self) -> DataFrame:
        """Return each file's distinct `country_code` values, including null."""
        grouped_buckets = self.strips.groupBy(
            "delivery_id", "first_market", "other_country"
        )
        merged_buckets = grouped_buckets.agg(
            *named_columns(found_places="bit_or(found_places)")
        )
        return self._places(merged_buckets, "found_places").select(
            "delivery_id", "country_code"
        )

    def unknown_countries(self) -> DataFrame:
        """Return each file's distinct unexpected `country_code` values, excluding null."""
        unknown_buckets = self.strips.filter("other_country IS NOT NULL")
        return unknown_buckets.select(
            "delivery_id", *named_columns(country_code="other_country")
        ).distinct()

    def null_cells(self) -> DataFrame:
        """Return the cells that contain an unexplained null."""
        return self._places(
            self.strips.filter("null_places > 0"), "null_places"
        ).select(*CELL_KEY)

    def repeated_cells(self) -> DataFrame:
        """Return duplicated cells with their row count as `n_copies`. Null codes are treated as equal."""
        cells = self._places(
            self.strips.filter("n_rows > bit_count(found_places)"), "found_places"
        )
        return cells.select(
            *CELL_KEY, *named_columns(n_copies="n_by_place[place]")
        ).filter("n_copies > 1")

    def _places(self, buckets: DataFrame, bitmask_column: str) -> DataFrame:
        """Explode `buckets` into one row per set bit in `bitmask_column`, adding `place` and `country_code`."""
        country_code = f"coalesce(get({string_array(self.countries)}, first_market + place), other_country)"
        return (
            buckets.select(
                "*",
                *named_columns(
                    place=f"explode(sequence(0, {_get_bucket_size(self.countries) - 1}))"
                ),
            )
            .filter(f"getbit({bitmask_column}, place) = 1")
            .select("*", *named_columns(country_code=country_code))
        )


def _get_bucket_size(countries: Sequence[str]) -> int:
    return min(max(len(countries), 1), _MARKETS_PER_BUCKET)
