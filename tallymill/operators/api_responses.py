"""API response profiling: status classes, envelope shapes and crawl completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions import json_values
from tallymill.functions.expressions import is_in, look_up, named_columns, share_pct
from tallymill.operators.api_bodies import IS_SUCCESSFUL, is_second_pass, parse_bodies
from tallymill.operators.api_records import COLLECTIONS, RESPONSE_ORDER, parse_envelopes
from tallymill.operators.ordered_groups import OrderedGroups, has_skewed_group, lag

STATUS_CLASS = """CASE WHEN status_code IS NULL THEN 'error' WHEN status_code = 200 THEN 'ok'
    WHEN status_code = 401 THEN 'unauthorized' WHEN status_code = 403 THEN 'forbidden'
    WHEN status_code = 404 THEN 'not_found' ELSE 'other' END"""

# Body preview length by status class. The remaining classes are self-explanatory and need no preview.
PREVIEW_LENGTHS = {"ok": 200, "other": 100}

_CRAWL_KEY = ("account_id", "crawl_id", "endpoint")


def endpoint_answers(responses: DataFrame) -> DataFrame:
    """Return response counts and a preview of the latest body per endpoint and status class."""
    previews = responses.select(
        "response_id",
        "account_id",
        "endpoint",
        "requested_at",
        *named_columns(
            status_class=STATUS_CLASS,
            preview=f"left(body, {look_up(STATUS_CLASS, PREVIEW_LENGTHS)})",
        ),
    )
    return (
        previews.distinct()
        .groupBy("endpoint", "status_class")
        .agg(
            *named_columns(
                n_responses="count(*)",
                n_accounts="count(DISTINCT account_id)",
                last=f"max_by(struct(response_id, preview), {RESPONSE_ORDER})",
            )
        )
        .select(
            "endpoint",
            "status_class",
            "n_responses",
            *named_columns(
                pct=share_pct(
                    "n_responses", "sum(n_responses) OVER (PARTITION BY endpoint)"
                )
            ),
            "n_accounts",
            *named_columns(last_response_id="last.response_id", preview="last.preview"),
        )
    )


def compute_crawl_totals(responses: DataFrame) -> DataFrame:
    """Reconcile the API-reported total with the distinct records fetched, per crawl and collection."""
    ids = f"transform(array_compact(items), item -> {json_values.integer('item.id')})"
    response_columns = (*_CRAWL_KEY, "response_id", "requested_at")

    def extract_ids(parsed: DataFrame) -> DataFrame:
        return parse_envelopes(parsed, "struct<id variant>").select(
            *response_columns, "total", *named_columns(ids=ids), "refused"
        )

    # Deduplicate after reducing each body to its ids, so bodies are never shuffled.
    return (
        parse_bodies(
            responses.filter(is_in("endpoint", COLLECTIONS)).select(
                *response_columns, "status_code", "body"
            ),
            extract_ids,
        )
        .distinct()
        .selectExpr("*", "ids IS NULL AS is_unusable")
        .selectExpr("*", "posexplode_outer(ids) AS (position, id)")
        .groupBy(*_CRAWL_KEY)
        .agg(
            *named_columns(
                n_responses="count_if(coalesce(position, 0) = 0)",
                n_unusable="count_if(is_unusable)",
                total=f"max_by(total, if(total IS NULL, NULL, {RESPONSE_ORDER}))",
                n_items="count(position)",
                n_ids="count(DISTINCT id)",
            )
        )
        .select("*", *named_columns(n_missing="total - n_ids"))
    )


def find_page_gaps(responses: DataFrame) -> DataFrame:
    """Find ranges of consecutive pages with no usable response, per crawl and collection.

    Pages are expected from 1 to the highest page that was requested or is implied by a reported total.
    """
    expected_page_count = (
        "if(page_limit > 0 AND total > 0, (total - 1) DIV page_limit + 1, NULL)"
    )
    page_columns = named_columns(
        landed="items IS NOT NULL",
        last_page=f"greatest(page_no, {expected_page_count})",
    )
    paginated = responses.filter(
        f"page_no > 0 AND {is_in('endpoint', COLLECTIONS)}"
    ).drop("requested_at", "landed_at")
    pages = (
        parse_bodies(
            paginated,
            lambda parsed: parse_envelopes(parsed, "struct<>").select(
                *_CRAWL_KEY, "page_no", *page_columns, "refused"
            ),
        )
        .groupBy(*_CRAWL_KEY, "page_no")
        .agg(*named_columns(landed="any(landed)", last_page="max(last_page)"))
    )
    # A gap can only end immediately before a landed page or at the final page.
    before_landed = pages.filter("landed").select(
        *_CRAWL_KEY, *named_columns(last_page="page_no - 1L")
    )
    gap_ends = before_landed.union(
        pages.groupBy(*_CRAWL_KEY).agg(*named_columns(last_page="max(last_page)"))
    )
    crawl_groups = OrderedGroups(_CRAWL_KEY, ("last_page",))
    gap_ends = crawl_groups.sliced(gap_ends, when=has_skewed_group(pages, *_CRAWL_KEY))
    return (
        crawl_groups.annotate(gap_ends, end_before=lag("last_page"))
        .select(
            *_CRAWL_KEY,
            *named_columns(first_page="coalesce(end_before + 2, 1)"),
            "last_page",
        )
        .filter("first_page <= last_page")
    )


def compute_response_totals(snapshots: DataFrame) -> DataFrame:
    """Return total, failed and unreadable response counts and the latest reported total per account and endpoint."""
    response_metadata = snapshots.filter("coalesce(item_no, 1) = 1").selectExpr(
        "response_id",
        "account_id",
        "endpoint",
        "requested_at",
        "status_code",
        "total",
        "NOT is_usable AS is_skipped",
    )
    return (
        response_metadata.distinct()
        .groupBy("account_id", "endpoint")
        .agg(
            *named_columns(
                n_responses="count(*)",
                n_failed="count_if(NOT status_code <=> 200)",
                n_unreadable=f"count_if({IS_SUCCESSFUL} AND is_skipped)",
                announced_total=f"max_by(total, {RESPONSE_ORDER}) FILTER (WHERE total IS NOT NULL)",
            )
        )
    )


def profile_envelope_shapes(responses: DataFrame) -> DataFrame:
    """Return each successful response's JSON shape, the key holding its list, and the first element's fields."""
    successful = responses.filter(IS_SUCCESSFUL).select(
        "response_id", "endpoint", "status_code", "body"
    )
    return parse_bodies(
        successful,
        lambda parsed: (
            _infer_second_pass_shapes(parsed)
            if is_second_pass(parsed)
            else _infer_shapes(parsed)
        ),
    ).distinct()


def _infer_second_pass_shapes(parsed: DataFrame) -> DataFrame:
    invalid_defaults = dict(
        shape="'invalid'",
        top_keys="array()",
        list_key="NULL",
        n_items="0",
        first_item_fields="array()",
    )
    shape_exprs = {
        name: f"coalesce(reread.{name}, {default})"
        for name, default in invalid_defaults.items()
    }
    return parsed.select(
        "response_id", "endpoint", *named_columns(**shape_exprs), "refused"
    )


def _infer_shapes(parsed: DataFrame) -> DataFrame:
    """Infer the JSON shape of each body.

    Types and sizes come from the variant. Variants sort their keys, so key names are read from the
    raw text to preserve document order.
    """

    def cast_body(data_type: str) -> str:
        return json_values.get_at_path("parsed", "", data_type)

    # Casting list elements to empty structs only checks whether they are objects.
    list_type = "array<struct<>>"
    shape = """CASE WHEN NOT is_json THEN 'invalid'
        WHEN members IS NOT NULL THEN 'object' WHEN bare_list IS NOT NULL THEN 'array' ELSE 'scalar' END"""
    list_text = (
        "if(list_key IS NULL, body, from_json(body, 'map<string, string>')[list_key])"
    )
    first_item_fields = f"if(get(list, 0) IS NULL, array(), json_object_keys(get_json_object({list_text}, '$[0]')))"
    shape_exprs = {
        "shape": shape,
        "top_keys": "top_keys",
        "list_key": "list_key",
        "n_items": "size(list)",
        "first_item_fields": first_item_fields,
    }
    return (
        parsed.select(
            "*",
            *named_columns(
                members=cast_body(f"map<string, {list_type}>"),
                bare_list=cast_body(list_type),
            ),
        )
        .select(
            "*",
            *named_columns(
                top_keys="if(members IS NULL, array(), json_object_keys(body))"
            ),
        )
        .select(
            "*",
            *named_columns(
                list_key="get(filter(top_keys, key -> array_size(members[key]) > 0), 0)"
            ),
        )
        .select(
            "*", *named_columns(list="coalesce(bare_list, members[list_key], array())")
        )
        .select("response_id", "endpoint", *named_columns(**shape_exprs), "refused")
    )
