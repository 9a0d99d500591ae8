"""Load delivered files into the store, replacing each source's rows with its latest valid file.

Each load is a single transaction over the source table, the target tables and the ledger. It reads
and writes only the data files that contain its sources. The ledger makes reruns idempotent by
recording one of these outcomes for every processed delivery:

- loaded: it replaced its source's rows, even if a later file in the same load superseded it;
- refused: it failed validation, or lacked the metadata required to create its source;
- outdated: it passed validation, but arrived after a more recently sent file had been loaded;
- held: its source is unknown; it is retried once the source exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import look_up, named_columns, quoted
from tallymill.operators import gates
from tallymill.operators.deliveries import (
    DELIVERY_ORDER,
    DELIVERY_ORDER_COLUMNS,
    get_latest_deliveries,
)
from tallymill.operators.ordered_groups import OrderedGroups, has_skewed_group, lag
from tallymill.operators.skew import join_summary, prefilter_by_keys
from tallymill.operators.source_counts import count_by_source
from tallymill.operators.source_table import (
    IS_DESCRIBED,
    build_source_upserts,
    get_source_ids,
)
from tallymill.operators.store_forms import STORE_TRANSFORMS, with_deviation
from tallymill.sources.store import Store, StoreTable, Transaction
from tallymill.sources.store_tables import (
    GENERATIONS,
    GLOBALS,
    INDICATORS,
    LEDGER,
    REPORT_COUNTS,
    SECTORS,
    SOURCE_COUNTS,
    SOURCES,
    TARGETS,
)
from tallymill.workspace import materialize, run_concurrently

UNDESCRIBED_SOURCE = "its source was created without a name, edition or year"
NEEDS_DESCRIPTION = "a new source needs a name, edition and year"

_LAST_RUN = "last_run"

_TARGET_TABLE = look_up(
    "kind", {kind: quoted(table.name) for kind, table in TARGETS.items()}
)


class NewSourcePolicy(Enum):
    """How to handle a valid file whose source is not in the store."""

    HOLD = auto()
    CREATE = auto()
    CREATE_IF_DESCRIBED = auto()


class Loader:
    """Loads files into `store`, which is seeded from the exported `sources` and optional `indicators`."""

    def __init__(
        self, store: Store, sources: DataFrame, indicators: DataFrame | None = None
    ) -> None:
        self.store = store
        self._exports = {SOURCES: sources}
        if indicators is not None:
            self._exports[INDICATORS] = with_deviation(indicators)

    @property
    def next_run_no(self) -> int:
        """The ledger run number for the next load that has files to process."""
        return self.store.counters.get(_LAST_RUN, 0) + 1

    def seed(self) -> None:
        """Initialise missing store tables from the exports. The first load does this automatically."""
        missing_exports = {
            table: rows
            for table, rows in self._exports.items()
            if not self.store.has(table)
        }
        if missing_exports:
            with self.store.transaction() as transaction:
                run_concurrently(
                    self.store.spark,
                    *(
                        partial(transaction.append, *export)
                        for export in missing_exports.items()
                    ),
                )
                if INDICATORS in missing_exports:
                    counts = count_by_source(transaction.read(INDICATORS))
                    transaction.append(
                        SOURCE_COUNTS, materialize(counts, "source-counts")
                    )

    def pending(
        self, files: DataFrame, new_sources: NewSourcePolicy = NewSourcePolicy.HOLD
    ) -> DataFrame:
        """Return the `files` not yet in the ledger, plus held files whose source exists or may be created."""
        if not self.store.has(LEDGER):
            return files
        ledger = self.store.read(LEDGER, around=files)
        files_to_skip = ledger.filter("outcome != 'held'")
        if new_sources is NewSourcePolicy.HOLD:
            still_held = ledger.filter("outcome = 'held'").join(
                self._sources(files), "source_code", "left_anti"
            )
            files_to_skip = files_to_skip.unionByName(still_held)
        return materialize(
            files.join(files_to_skip, "delivery_id", "left_anti"), "pending-files"
        )

    def load_market_files(
        self,
        files: DataFrame,
        rows: DataFrame,
        new_sources: NewSourcePolicy = NewSourcePolicy.CREATE_IF_DESCRIBED,
        run_no: int | None = None,
    ) -> None:
        """Validate and load market files, upserting their sources unless `new_sources` is `HOLD`."""
        files = self.pending(files, new_sources)
        validated_files = gates.validate_market_files(
            files, prefilter_by_keys(rows, files, "delivery_id")
        )
        self._load(files, validated_files, rows, [INDICATORS], new_sources, run_no)

    def load_reports(self, reports: DataFrame, extracted_rows: DataFrame) -> None:
        """Validate and load rows extracted from reports, and persist the validation counts."""
        reports = self.pending(reports, NewSourcePolicy.CREATE)
        validated_files = gates.validate_report_extracts(reports, extracted_rows)
        self._load(
            reports,
            validated_files,
            extracted_rows,
            [INDICATORS],
            NewSourcePolicy.CREATE,
            keep_counts_in=REPORT_COUNTS,
        )

    def load_global_files(self, files: DataFrame, rows: DataFrame) -> None:
        """Gate and load global files, holding back those of unknown sources."""
        files = self.pending(files)
        validated_files = gates.validate_global_files(
            files, prefilter_by_keys(rows, files, "delivery_id")
        )
        self._load(files, validated_files, rows, [GLOBALS], NewSourcePolicy.HOLD)

    def load_breakdown_files(self, files: DataFrame, accepted_rows: DataFrame) -> None:
        """Load the accepted rows of generation and sector files. Invalid rows do not block their file."""
        files = self.pending(files)
        files_with_counts = files.join(
            accepted_rows.groupBy("delivery_id").count(), "delivery_id", "left"
        )
        validated_files = files_with_counts.select(
            "*",
            *named_columns(n_rows="coalesce(count, 0)", reason="CAST(NULL AS string)"),
        )
        self._load(
            files,
            validated_files,
            accepted_rows,
            [GENERATIONS, SECTORS],
            NewSourcePolicy.HOLD,
        )

    def _load(
        self,
        files: DataFrame,
        validated_files: DataFrame,
        rows: DataFrame,
        targets: Sequence[StoreTable],
        new_sources: NewSourcePolicy,
        run_no: int | None = None,
        keep_counts_in: StoreTable | None = None,
    ) -> None:
        """Apply the valid `files` as if sequentially in delivery order, but write only the latest per source."""
        store, spark = self.store, self.store.spark
        resolve_outcomes = partial(
            _resolve_outcomes,
            self._with_outcome(files, validated_files, new_sources),
            new_sources,
        )
        file_outcomes, _ = run_concurrently(spark, resolve_outcomes, self.seed)
        if file_outcomes is None:
            return
        run_no = run_no or self.next_run_no
        loaded = file_outcomes.filter("outcome = 'loaded'")

        with store.transaction() as transaction:

            def write_tables() -> None:
                sources = self._sources(loaded)
                if new_sources is not NewSourcePolicy.HOLD:
                    sources = transaction.replace(
                        SOURCES, loaded, build_source_upserts(sources, loaded)
                    )
                replace_rows = partial(
                    _replace_sources, transaction, loaded, sources, rows
                )
                run_concurrently(
                    spark, *(partial(replace_rows, target) for target in targets)
                )

            def write_audit_records() -> None:
                source_counts = (
                    store.read(SOURCE_COUNTS, around=loaded)
                    if INDICATORS in targets
                    else None
                )
                transaction.replace(
                    LEDGER,
                    file_outcomes,
                    materialize(
                        _build_ledger_entries(file_outcomes, source_counts, run_no),
                        "entries",
                    ),
                )
                if keep_counts_in:
                    transaction.append(keep_counts_in, file_outcomes)

            run_concurrently(spark, write_tables, write_audit_records)
            transaction.counters[_LAST_RUN] = max(run_no, self.next_run_no)

    def _with_outcome(
        self,
        pending_files: DataFrame,
        validated_files: DataFrame,
        new_sources: NewSourcePolicy,
    ) -> DataFrame:
        files = validated_files.drop("file_columns").select(
            "*", *named_columns(target=_TARGET_TABLE)
        )
        files = join_summary(
            files,
            get_active_files(self.store.read(LEDGER, around=pending_files)),
            ["target", "source_code"],
        )
        files = join_summary(
            files, get_source_ids(self._sources(pending_files)), ["source_code"]
        )
        is_held = (
            "source_id IS NULL" if new_sources is NewSourcePolicy.HOLD else "false"
        )
        outcome = f"""CASE WHEN reason IS NOT NULL THEN 'refused' WHEN {is_held} THEN 'held'
            WHEN {DELIVERY_ORDER} < in_force THEN 'outdated' ELSE 'loaded' END"""
        reason = f"coalesce(reason, if({is_held}, 'unknown source', NULL))"
        return files.withColumns({"outcome": F.expr(outcome), "reason": F.expr(reason)})

    def _sources(self, files: DataFrame) -> DataFrame:
        """Return stored sources, including those of `files`. Falls back to the export before seeding."""
        return (
            self.store.read(SOURCES, around=files)
            if self.store.has(SOURCES)
            else self._exports[SOURCES]
        )


def get_active_files(ledger: DataFrame) -> DataFrame:
    """Return the latest loaded file per target table and source, and the row count deleted by the first."""
    return (
        ledger.filter("outcome = 'loaded'")
        .groupBy("target", "source_code")
        .agg(
            *named_columns(
                in_force=f"max({DELIVERY_ORDER})",
                n_in_force=f"max_by(n_inserted, {DELIVERY_ORDER})",
                n_original=f"min_by(n_deleted, {DELIVERY_ORDER})",
            )
        )
    )


def _resolve_outcomes(
    files: DataFrame, new_sources: NewSourcePolicy
) -> DataFrame | None:
    """Return `files` materialized with their final outcomes, or None if there are no files.

    Under `CREATE_IF_DESCRIBED`, a new source's files are refused until a valid one supplies its metadata.
    """
    files = materialize(files, "judged-files")
    is_new_source = "outcome = 'loaded' AND source_id IS NULL"
    n_files, n_missing_metadata = files.selectExpr(
        "count(*)", f"count_if({is_new_source} AND NOT ({IS_DESCRIBED}))"
    ).first()
    if not n_missing_metadata or new_sources is not NewSourcePolicy.CREATE_IF_DESCRIBED:
        return files if n_files else None
    described_by_source = files.filter(f"{is_new_source} AND {IS_DESCRIBED}").groupBy(
        "source_code"
    )
    files = join_summary(
        files,
        described_by_source.agg(*named_columns(founder=f"min({DELIVERY_ORDER})")),
        ["source_code"],
    )
    precedes_metadata = (
        f"{is_new_source} AND NOT coalesce(founder <= {DELIVERY_ORDER}, false)"
    )
    refusal_values = {"outcome": "refused", "reason": NEEDS_DESCRIPTION}
    column_updates = {
        column: F.expr(f"if({precedes_metadata}, {quoted(value)}, {column})")
        for column, value in refusal_values.items()
    }
    return materialize(
        files.withColumns(column_updates).drop("founder"), "judged-files"
    )


def _replace_sources(
    transaction: Transaction,
    loaded: DataFrame,
    sources: DataFrame,
    rows: DataFrame,
    target: StoreTable,
) -> None:
    """Overwrite each loaded source's rows in `target` with those of its latest file, adding the source ID."""
    latest_files = get_latest_deliveries(
        loaded.filter(f"target = '{target.name}'"), "source_code", keep=["n_rows"]
    )
    latest_files = materialize(
        latest_files.join(get_source_ids(sources), "source_code"), "newest-files"
    )
    n_sources, n_rows = latest_files.selectExpr(
        "count(*)", "coalesce(sum(n_rows), 0)"
    ).first()
    new_rows = prefilter_by_keys(rows, latest_files, "delivery_id").join(
        latest_files.drop("n_rows"), "delivery_id"
    )
    written_rows = transaction.replace(
        target, latest_files, STORE_TRANSFORMS[target](new_rows), as_many_as=n_rows
    )
    if target == INDICATORS:
        counts = count_by_source(written_rows).join(
            latest_files, "source_code", "left_semi"
        )
        transaction.replace(SOURCE_COUNTS, latest_files, counts, as_many_as=n_sources)


def _build_ledger_entries(
    file_outcomes: DataFrame, source_counts: DataFrame | None, run_no: int
) -> DataFrame:
    """Build ledger entries with each file's inserted and deleted row counts.

    A loaded file deletes the rows inserted by the previous one. For a source's first file, the deleted
    count comes from `source_counts`.
    """
    delivery_window = OrderedGroups(
        ("target", "source_code", "outcome"), DELIVERY_ORDER_COLUMNS
    )
    files = delivery_window.sliced(
        file_outcomes, when=has_skewed_group(file_outcomes, "source_code")
    )
    files = delivery_window.annotate(files, n_previous_file=lag("n_rows"))
    prior_count_columns = ["n_previous_file", "n_in_force"]
    if source_counts is not None:
        files = join_summary(
            files,
            source_counts.selectExpr("source_code", "n_rows AS n_stored"),
            ["source_code"],
        )
        prior_count_columns.append("n_stored")
    creates_source = (
        "outcome = 'loaded' AND source_id IS NULL AND n_previous_file IS NULL"
    )
    return files.select(
        "*",
        *named_columns(
            run_no=str(run_no),
            n_deleted=f"if(outcome = 'loaded', coalesce({', '.join(prior_count_columns)}, 0), 0)",
            n_inserted="if(outcome = 'loaded', n_rows, 0)",
            remark=f"if({creates_source} AND NOT ({IS_DESCRIBED}), {quoted(UNDESCRIBED_SOURCE)}, NULL)",
        ),
    )
