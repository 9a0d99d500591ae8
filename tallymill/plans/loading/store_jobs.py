"""Jobs that read an entire store without modifying it.

The review and export jobs use the store at `store_dir` if given. Otherwise they first load the deliveries
into their own store. The repair job operates on exported tables.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.expressions import constant_table, named_columns
from tallymill.operators import breakdowns, key_repair, store_contents, verification
from tallymill.operators.table_profile import count_rows
from tallymill.plans.loading.jobs import create_market_loader
from tallymill.sources import filesystem
from tallymill.sources.outputs import Outputs
from tallymill.sources.store import Store, StoreTable
from tallymill.sources.store_tables import DATA_TABLES, INDICATORS, SOURCES
from tallymill.sources.tables import TableReader
from tallymill.workspace import materialize, run_concurrently

__all__ = ["store_review", "store_export", "store_repair"]

_MANIFEST_SCHEMA = "table_name string, store_version bigint"
_REPAIR_MANIFEST_SCHEMA = "table_name string, n_rows bigint"

logger = logging.getLogger(__name__)


class KeyViolationError(RuntimeError):
    """Raised when the written output of a repair still violates the store's key constraints."""


def store_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Audit each source for real nulls, unexpected countries and missing codes, and write `store_review`.

    Logs a warning if any source is flagged for real nulls.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    store = (
        _open_existing_store(spark, store_dir)
        if store_dir
        else _load_market_files(tables, outputs)
    )
    source_counts = verification.count_market_rows(store)
    indicators = store.read(INDICATORS)
    findings = store_contents.audit_sources(
        source_counts, indicators, tables.markets, tables.rules
    )
    review = outputs.write_table("store_review", findings)
    if not review.filter("flagged").isEmpty():
        logger.warning(
            "Real nulls remain in the store; see %s", outputs.path("store_review")
        )
    return review


def store_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Export a snapshot of the store's five tables to `export/<name>.parquet`, and return the exported rows.

    The export is complete once `export/manifest` is non-empty. The manifest records the exported store version.
    """
    outputs = Outputs(spark, output_dir)
    store = (
        _open_existing_store(spark, store_dir)
        if store_dir
        else _load_all_files(TableReader(spark, data_dir), outputs)
    )
    return store_contents.union_tables(_export_store(store, outputs))


def store_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair key violations in an exported market store, and return each row's outcome.

    Restores denormalized source codes, quarantines orphaned rows, and deduplicates to one row per cell.
    `repaired` contains both stored tables, so it can seed a store, plus `rows_set_aside` and `restored_codes`
    (old and new codes). The output is complete and verified once `repaired/manifest` is non-empty.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if filesystem.is_same_location(spark, tables.data_dir, outputs.path("repaired")):
        raise ValueError(
            "The repair would overwrite its own input; choose another output folder."
        )
    sources = tables.read("stored_sources")
    indicators = tables.read("stored_indicators")
    classified_rows = materialize(
        key_repair.judge_rows(sources, indicators), "judged-rows"
    )
    output_dfs = {
        "stored_sources": sources,
        "stored_indicators": classified_rows.filter("outcome = 'kept'").select(
            indicators.columns
        ),
        "rows_set_aside": classified_rows.filter("outcome != 'kept'").drop("old_code"),
        "restored_codes": classified_rows.filter("code_mended").select(
            "id", "old_code", "source_code"
        ),
    }
    outputs.write_table(
        "repaired/manifest", constant_table(spark, [], _REPAIR_MANIFEST_SCHEMA)
    )
    writes = (
        partial(outputs.write_table, f"repaired/{name}.parquet", df)
        for name, df in output_dfs.items()
    )
    written_dfs = sources, valid_rows, quarantined_rows, restored_codes = (
        run_concurrently(spark, *writes)
    )
    if violations := key_repair.count_key_violations(sources, valid_rows):
        raise KeyViolationError(
            f"Rows in {outputs.path('repaired')} still break its keys: {violations}"
        )
    outputs.write_table(
        "repaired/manifest",
        count_rows(dict(zip(output_dfs, written_dfs, strict=True))).repartition(1),
    )

    output_cols = (
        "id",
        "source_id",
        "source_code",
        "country_code",
        "indicator_code",
        "value_pct",
    )
    valid_rows = valid_rows.join(
        restored_codes.selectExpr("id", "true AS restored"), "id", "left"
    )
    valid_rows = valid_rows.select(
        *output_cols,
        *named_columns(
            code_mended="restored IS NOT NULL", outcome="'kept'", kept_id="id"
        ),
    )
    return valid_rows.union(quarantined_rows.select(valid_rows.columns))


def _export_store(store: Store, outputs: Outputs) -> dict[StoreTable, DataFrame]:
    snapshot = {table: store.read(table) for table in DATA_TABLES}
    snapshot[SOURCES] = store_contents.deduplicate_sources(snapshot[SOURCES])
    manifest = [
        {"table_name": table.name, "store_version": store.version} for table in snapshot
    ]

    outputs.write_table(
        "export/manifest", constant_table(store.spark, [], _MANIFEST_SCHEMA)
    )
    writes = (
        partial(outputs.write_table, f"export/{table.name}.parquet", df)
        for table, df in snapshot.items()
    )
    exported_dfs = run_concurrently(store.spark, *writes)
    outputs.write_table(
        "export/manifest", constant_table(store.spark, manifest, _MANIFEST_SCHEMA)
    )
    return dict(zip(snapshot, exported_dfs, strict=True))


def _open_existing_store(spark: SparkSession, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    if not store.version:
        raise FileNotFoundError(f"There is no store at {store.folder}.")
    return store


def _load_market_files(tables: TableReader, outputs: Outputs) -> Store:
    loader = create_market_loader(tables, outputs)
    loader.load_market_files(tables.deliveries("market"), tables.read("market_rows"))
    return loader.store


def _load_all_files(tables: TableReader, outputs: Outputs) -> Store:
    """Load all files. Global files may use sources created by market files; breakdowns only pre-existing ones."""
    files = tables.deliveries(*breakdowns.KINDS).join(
        tables.read("stored_sources"), "source_code", "left_semi"
    )
    accepted_lines = breakdowns.validate_lines(
        files, tables.read("breakdown_lines")
    ).filter("outcome = 'accepted'")
    accepted_lines, _ = run_concurrently(
        tables.spark,
        partial(materialize, accepted_lines, "breakdown-lines"),
        partial(_load_market_files, tables, outputs),
    )
    loader = create_market_loader(tables, outputs)
    loader.load_global_files(tables.deliveries("global"), tables.read("global_rows"))
    loader.load_breakdown_files(files, accepted_lines)
    return loader.store
