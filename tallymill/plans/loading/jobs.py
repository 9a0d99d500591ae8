"""Load jobs. They share the store at `<output_dir>/store`, which is seeded from the exported tables.

Every job can be interrupted and rerun safely: the store's ledger tracks what has been processed.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import (
    breakdowns,
    file_intake,
    gates,
    reconciliation,
    source_table,
    verification,
)
from tallymill.operators.loading import Loader, NewSourcePolicy
from tallymill.plans.loading.report_run import ReportRun
from tallymill.sources.outputs import Outputs
from tallymill.sources.schemas import MARKET_COLUMNS, MARKET_FIELDS, SCHEMAS
from tallymill.sources.store_tables import INDICATORS, LEDGER, SOURCE_COUNTS, SOURCES
from tallymill.sources.tables import TableReader
from tallymill.workspace import materialize, run_concurrently

__all__ = [
    "market_file_intake",
    "file_column_types",
    "market_load",
    "market_load_resume",
    "replace_by_source",
    "report_to_store",
    "global_load",
    "store_refresh",
    "breakdown_load",
    "source_upsert",
    "load_gates",
    "reload_diff",
    "value_history",
    "market_csv_roundtrip",
]

FIRST_RUN_UNTIL = datetime(2026, 4, 1, tzinfo=UTC)

logger = logging.getLogger(__name__)


def market_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw market CSV files into market rows, matching columns by name, and return each line's outcome.

    Writes the parsed rows to `intake/rows`, each file's actual header to `intake/headers`, unreadable files
    and the reason to `intake/unreadable_files`, and unparseable numbers to `intake/bad_numbers` for repair.
    """
    files = (
        TableReader(spark, data_dir).read("delivered_files").filter("kind = 'market'")
    )
    lines = materialize(
        file_intake.cast_lines(file_intake.split_files(files), MARKET_FIELDS),
        "file-lines",
    )
    file_cols = ("file_id", "source_code", "delivered_at")
    line_cols = ("file_id", "line_no")
    output_dfs = {
        "rows": lines.filter("line_no > 1").select(*line_cols, *MARKET_COLUMNS),
        "headers": lines.filter("outcome = 'header'").select(*file_cols, "header"),
        "unreadable_files": lines.filter("outcome = 'unreadable'").select(
            *file_cols, "reason"
        ),
        "bad_numbers": lines.filter("outcome = 'bad_number'").selectExpr(
            *line_cols, "explode(bad_numbers) AS (field, text)"
        ),
    }
    write_table = Outputs(spark, output_dir).write_table
    run_concurrently(
        spark,
        *(
            partial(write_table, f"intake/{name}", df)
            for name, df in output_dfs.items()
        ),
    )
    return lines.select(*line_cols, "outcome", "header", *MARKET_COLUMNS)


def file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types, and report the first cell that forces a numeric column to text."""
    return file_intake.infer_column_types(
        file_intake.split_files(TableReader(spark, data_dir).read("delivered_files"))
    )


def market_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate market files, upsert their sources, replace each source's rows, and return stored row counts.

    A file can only create a new source if it provides a name, edition and year.
    Logs a warning if real nulls remain in the store. They come from the export, since the load gate rejects them.
    """
    tables = TableReader(spark, data_dir)
    loader = create_market_loader(tables, Outputs(spark, output_dir))
    loader.load_market_files(tables.deliveries("market"), tables.read("market_rows"))
    if not loader.store.read(SOURCE_COUNTS).filter("n_real_nulls > 0").isEmpty():
        logger.warning(
            "Real nulls remain in the store at %s; see n_real_nulls.",
            loader.store.folder,
        )
    return verification.count_market_rows(loader.store)


def market_load_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = FIRST_RUN_UNTIL,
) -> DataFrame:
    """Process a backlog of market files in two runs, and return the ledger.

    The first run loads the files delivered before `stop_at`. The second receives the full backlog and
    relies only on the persisted store to skip files that are already processed.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    backlog = tables.deliveries("market")
    for run_no, files in enumerate(
        [backlog.filter(F.col("delivered_at") < stop_at), backlog], 1
    ):
        loader = create_market_loader(tables, outputs)
        loader.load_market_files(
            files, tables.read("market_rows"), NewSourcePolicy.CREATE, run_no
        )
    ledger = loader.store.read(LEDGER).filter("kind = 'market'")
    return ledger.select(
        "delivery_id", "source_code", "run_no", "outcome", "n_deleted", "n_inserted"
    )


def replace_by_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload existing sources, put files for unknown sources on hold, and return all stored market rows."""
    tables = TableReader(spark, data_dir)
    loader = create_market_loader(tables, Outputs(spark, output_dir))
    loader.load_market_files(
        tables.deliveries("market"), tables.read("market_rows"), NewSourcePolicy.HOLD
    )
    return loader.store.read(INDICATORS).select(
        "source_id", "source_code", *MARKET_COLUMNS, "deviation_pp"
    )


def report_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, validate and load each unprocessed report, and return all outcomes.

    Each run checkpoints its report list, CSV extract and validation files under
    `report_runs/<run number>`. A restart resumes that run after its last completed stage, and then
    processes any reports that have arrived since.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    loader = create_market_loader(tables, outputs)
    if (interrupted_run := ReportRun(tables, outputs, loader)).has_begun():
        interrupted_run.finish()
    if (new_run := ReportRun(tables, outputs, loader)).begin():
        new_run.finish()
    return verification.summarize_report_outcomes(loader.store)


def global_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate global files, replace the global rows of their existing sources, and return counts per theme."""
    tables = TableReader(spark, data_dir)
    loader = _create_source_loader(tables, Outputs(spark, output_dir))
    loader.load_global_files(tables.deliveries("global"), tables.read("global_rows"))
    return verification.count_global_rows(loader.store)


def store_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load market files and then global files, so that global files can reference newly created sources."""
    tables = TableReader(spark, data_dir)
    loader = create_market_loader(tables, Outputs(spark, output_dir))
    loader.load_market_files(tables.deliveries("market"), tables.read("market_rows"))
    loader.load_global_files(tables.deliveries("global"), tables.read("global_rows"))
    return verification.summarize_refresh(loader.store, tables.read("stored_sources"))


def breakdown_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse generation and sector lines, load the accepted ones, and return each line's outcome.

    All other lines are written to `breakdown_quarantine` with their raw text.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files = tables.deliveries(*breakdowns.KINDS)
    validated_lines = breakdowns.validate_lines(files, tables.read("breakdown_lines"))
    lines = materialize(validated_lines, "breakdown-lines")
    loader = _create_source_loader(tables, outputs)
    run_concurrently(
        spark,
        lambda: loader.load_breakdown_files(
            files, lines.filter("outcome = 'accepted'")
        ),
        lambda: outputs.write_table(
            "breakdown_quarantine", lines.filter("outcome != 'accepted'")
        ),
    )
    return lines.drop("line_text")


def source_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert source metadata from market files into the source table, whether or not their rows are valid.

    Deliveries missing a name, edition or year are quarantined in `undescribed_deliveries`.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files = tables.deliveries("market")
    updates = files.filter(source_table.IS_DESCRIBED)
    missing_metadata = files.filter(f"NOT ({source_table.IS_DESCRIBED})")
    loader = _create_source_loader(tables, outputs)
    run_concurrently(
        spark,
        loader.seed,
        lambda: outputs.write_table("undescribed_deliveries", missing_metadata),
    )
    store = loader.store
    with store.transaction() as transaction:
        transaction.replace(
            SOURCES,
            updates,
            source_table.build_source_upserts(
                store.read(SOURCES, around=updates), updates
            ),
        )
    return source_table.classify_merge_actions(
        store.read(SOURCES), tables.read("stored_sources"), updates
    )


def load_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the loader would accept each market and global file, with counts per error type."""
    tables = TableReader(spark, data_dir)
    return gates.summarize_gates(
        gates.validate_market_files(
            tables.deliveries("market"), tables.read("market_rows")
        ),
        gates.validate_global_files(
            tables.deliveries("global"), tables.read("global_rows")
        ),
        tables.read("stored_sources"),
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a reload: return the cells that each source's latest market file would add, remove or change."""
    tables = TableReader(spark, data_dir)
    files = tables.deliveries("market")
    return reconciliation.detect_reload_changes(
        files, tables.read("market_rows"), tables.read("stored_indicators")
    )


def value_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each value's versions and validity periods to `value_history`, since reloads overwrite old values."""
    tables = TableReader(spark, data_dir)
    versions = reconciliation.build_value_history(
        tables.deliveries("market"), tables.read("market_rows")
    )
    return Outputs(spark, output_dir).write_table("value_history", versions)


def market_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write market rows as CSV to `market_rows_csv`, and read them back as a downstream job would."""
    outputs = Outputs(spark, output_dir)
    outputs.write_csv(
        "market_rows_csv", TableReader(spark, data_dir).read("market_rows")
    )
    return outputs.read_csv("market_rows_csv", SCHEMAS["market_rows"])


def create_market_loader(tables: TableReader, outputs: Outputs) -> Loader:
    """Create a loader that seeds the job's store from the exported source and indicator tables."""
    return Loader(
        outputs.store(), tables.read("stored_sources"), tables.read("stored_indicators")
    )


def _create_source_loader(tables: TableReader, outputs: Outputs) -> Loader:
    return Loader(outputs.store(), tables.read("stored_sources"))
