"""A resumable run that extracts, validates and loads reports. Completed stages are skipped on restart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators import extraction, validation
from tallymill.operators.loading import Loader, NewSourcePolicy
from tallymill.operators.skew import prefilter_by_keys
from tallymill.plans.validation.jobs import write_validation
from tallymill.sources.outputs import Outputs
from tallymill.sources.schemas import MARKET_FIELDS, SCHEMAS, to_ddl
from tallymill.sources.tables import TableReader
from tallymill.task_sizes import repartition_by_delivery
from tallymill.workspace import materialize, run_concurrently


class ReportRun:
    """The store's next run. Its directory is named after the run number, which advances when a load completes."""

    def __init__(self, tables: TableReader, outputs: Outputs, loader: Loader) -> None:
        self._tables = tables
        self._loader = loader
        self._stages = Outputs(
            tables.spark, outputs.path(f"report_runs/{loader.next_run_no}")
        )

    def has_begun(self) -> bool:
        """Return whether an interrupted attempt already checkpointed this run's report list."""
        return self._stages.is_complete("reports")

    def begin(self) -> bool:
        """Checkpoint the pending reports as this run's input. Return False if there are none."""
        pending_reports = self._loader.pending(
            self._tables.deliveries("report"), NewSourcePolicy.CREATE
        )
        if pending_reports.isEmpty():
            return False
        self._stages.write_table("reports", pending_reports)
        return True

    def finish(self) -> None:
        """Extract, validate and load, skipping completed stages."""
        reports = self._stages.read_table("reports", SCHEMAS["deliveries"])
        extracted_rows, _ = run_concurrently(
            self._tables.spark, lambda: self._extract(reports), self._loader.seed
        )
        self._validate(reports, extracted_rows)
        self._loader.load_reports(reports, extracted_rows)

    def _extract(self, reports: DataFrame) -> DataFrame:
        tables = self._tables
        if not self._stages.is_complete("extract"):
            pages = tables.read("report_pages").join(
                reports, "delivery_id", "left_semi"
            )
            words = prefilter_by_keys(tables.read("page_words"), pages, "page_id")
            rows = extraction.extract_indicators(
                pages, words, tables.markets, tables.rules, keep=["delivery_id"]
            )
            self._stages.write_csv("extract", rows)
        # Materialize the extract: validation scans individual columns repeatedly, which is too slow on CSV.
        return materialize(
            self._stages.read_csv(
                "extract", f"delivery_id bigint, {to_ddl(MARKET_FIELDS)}"
            ),
            "extract",
        )

    def _validate(self, reports: DataFrame, extracted_rows: DataFrame) -> None:
        if self._stages.is_complete("validation") and self._stages.is_complete(
            "verdicts"
        ):
            return
        files = reports.withColumn(
            "file_columns", F.expr(extraction.build_extract_header())
        )
        # The extract is partitioned by page, so partial aggregation would barely reduce it without a repartition.
        rows = repartition_by_delivery(
            extracted_rows, position="page_number"
        ).selectExpr("*", "CAST(NULL AS int) AS line_no")
        report = validation.materialize_report(
            files, rows, self._tables.markets, self._tables.rules
        )
        write_validation(self._stages, report)
