"""Track validation findings across consecutive market files from the same source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, struct_of
from tallymill.functions.statuses import WARNING
from tallymill.operators.deliveries import DELIVERY_ORDER_COLUMNS
from tallymill.operators.ordered_groups import (
    ROW_NUMBER,
    OrderedGroups,
    has_skewed_group,
)
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize

FINDING_KEY = ("check_nr", "status", "country", "indicator", "code")


def track_findings(files: DataFrame, findings: DataFrame) -> DataFrame:
    """Classify the distinct `findings` of each file, and of its source's previous file, as 'new', 'open' or 'gone'.

    `since_delivery_id` and `n_deliveries` describe the run of consecutive files with the finding up to this
    one, or for 'gone' the run that has just ended. A finding that reappears is 'new' again.
    """
    has_skewed_source = has_skewed_group(files, "source_code")
    source_window = OrderedGroups(("source_code",), DELIVERY_ORDER_COLUMNS)
    files = source_window.sliced(
        files.select("source_code", *DELIVERY_ORDER_COLUMNS), when=has_skewed_source
    )
    numbered_files = source_window.annotate(files, file_no=ROW_NUMBER).select(
        "source_code", "delivery_id", "file_no"
    )
    numbered_files = materialize(numbered_files, "numbered-files")

    # Gaps and islands: the file number minus the occurrence number is constant within a consecutive run.
    finding_window = OrderedGroups(("source_code", "finding"), ("file_no",))
    file_findings = findings.select(
        "delivery_id", *named_columns(finding=struct_of(*FINDING_KEY))
    ).join(numbered_files, "delivery_id")
    occurrences = finding_window.annotate(
        finding_window.sliced(file_findings, when=has_skewed_source),
        occurrence=ROW_NUMBER,
    )
    with_run_ids = materialize(
        occurrences.select(
            *file_findings.columns, *named_columns(run="file_no - occurrence")
        ),
        "finding-runs",
    )

    run_keys = ["source_code", "finding", "run"]
    runs = with_run_ids.groupBy(*run_keys).agg(
        *named_columns(
            first_no="min(file_no)",
            last_no="max(file_no)",
            since_delivery_id="min_by(delivery_id, file_no)",
        )
    )
    active = join_summary(with_run_ids, runs, run_keys, "inner")
    resolved = runs.select("*", *named_columns(file_no="last_no + 1")).join(
        numbered_files, ["source_code", "file_no"]
    )
    return _with_state(active, "if(file_no = first_no, 'new', 'open')").union(
        _with_state(resolved, "'gone'")
    )


def unexpected_countries(findings: DataFrame) -> DataFrame:
    """Return the sorted unknown `country_codes` of each file that has any."""
    unknown_countries = findings.filter(f"code IS NOT NULL AND status = '{WARNING}'")
    return unknown_countries.groupBy("delivery_id").agg(
        *named_columns(country_codes="sort_array(collect_list(code))")
    )


def _with_state(rows: DataFrame, state_expr: str) -> DataFrame:
    run_length = named_columns(n_deliveries="least(file_no, last_no) - first_no + 1")
    return rows.select(
        "delivery_id",
        "source_code",
        "finding.*",
        *named_columns(state=state_expr),
        "since_delivery_id",
        *run_length,
    )
