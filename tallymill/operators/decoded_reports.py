"""Transform decoded PDF pages into the page and word tables used for extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, quoted, string_array
from tallymill.sources.catalogue import Market

# Page ids are derived from the delivery id and page number, so they are stable when a file is decoded again.
_PAGE_ID = f"delivery_id * {2**31} + page_number"

_LINE_BREAK = r"(?U)\h*\R\s*"


def to_report_pages(decoded: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Build `report_pages` rows. Each page is assigned the first market whose name appears alone on a line."""
    country_names = string_array(market.country_name for market in markets)
    heading_expr = f"get(array_intersect(split(trim(page_text), {quoted(_LINE_BREAK)}), {country_names}), 0)"
    return decoded.filter("error IS NULL").select(
        *named_columns(page_id=_PAGE_ID),
        "delivery_id",
        "page_number",
        *named_columns(country_name=heading_expr),
        "page_text",
        *named_columns(landed_at="current_timestamp()"),
    )


def to_page_words(decoded: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build `page_words` rows. `source_code` is null for a file with no matching row in `deliveries`."""
    return (
        decoded.filter("error IS NULL")
        .join(deliveries.select("delivery_id", "source_code"), "delivery_id", "left")
        .selectExpr(
            f"{_PAGE_ID} AS page_id",
            "source_code",
            "posexplode(words) AS (position, placed)",
        )
        .selectExpr("page_id", "source_code", "position + 1 AS seq", "placed.*")
    )
