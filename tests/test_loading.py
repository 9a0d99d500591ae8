"""Tests for store state after load jobs, including interrupted runs, reruns and late-arriving files."""

import re
from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallymill.operators import extraction
from tallymill.operators.loading import NEEDS_DESCRIPTION, UNDESCRIBED_SOURCE
from tallymill.plans.loading import jobs, store_jobs
from tallymill.settings import STORE_FILE_ROWS, TASK_ROWS
from tallymill.sources.outputs import Outputs
from tallymill.sources.sorted_files import MIN_FILE_ROWS
from tallymill.sources.store import Store, Transaction
from tallymill.sources.store_tables import (
    DATA_TABLES,
    GENERATIONS,
    GLOBALS,
    INDICATORS,
    LEDGER,
    SECTORS,
    SOURCE_COUNTS,
    SOURCES,
)
from tallymill.sources.tables import TableReader
from tests.support import (
    START_TIME,
    RecordedPlan,
    timestamp_at,
    delivery,
    files_only_in,
    get_scanned_files,
    make_global_rows,
    make_market,
    make_market_rows,
    make_page,
    get_plan_text,
    read_csv,
    recorded_plans,
    collect_sorted_rows,
    make_rule,
    settings,
    make_source,
    make_stored_rows,
)

EXPORTED_TABLES = {
    "stored_sources": [make_source(5, "S", notes="old"), make_source(8, "T")],
    "stored_indicators": make_stored_rows(
        (5, "S", "NA", "a", 1.0),
        (5, "S", "NA", "b", 2.0),
        (8, "T", "NA", "a", 3.0, 1.0),
    ),
}
BACKLOG_TABLES = {
    "deliveries": [
        delivery(1, notes="new"),
        delivery(2),
        delivery(3, "NEW", n_talent=7),
        delivery(4, "NEW", notes="n"),
    ],
    "market_rows": [
        *make_market_rows(1, ("NA", "a", 10.005, {"global_avg_pct": 4.994})),
        *make_market_rows(2, ("NA", "a", None), ("NA", "a", 101.0)),
        *make_market_rows(3, ("NA", "a", 30.0), ("NA", "b", 31.0)),
        *make_market_rows(4, ("NA", "a", 40.0, {"global_avg_pct": 1000.0})),
    ],
}
EXPECTED_LOADED_ROWS = [
    ("NEW", Decimal("40.00")),
    ("S", Decimal("10.01")),
    ("T", Decimal("3.00")),
]


@pytest.fixture
def store(spark, out):
    return lambda: Store(spark, out / "store")


def inject_failure_before_insert(monkeypatch, table):
    """Make a load fail after it deletes the existing rows for its sources."""
    original_replace = Transaction.replace

    def failing_replace(transaction, target, keys, new_rows, **options):
        if target != table:
            return original_replace(transaction, target, keys, new_rows, **options)
        original_replace(transaction, target, keys, new_rows.limit(0))
        raise InterruptedError

    monkeypatch.setattr(Transaction, "replace", failing_replace)


def test_market_load_upserts_sources_replaces_rows_and_updates_ledger(
    spark, data, out, store
):
    data_dir = data(**EXPORTED_TABLES, **BACKLOG_TABLES)
    first_run_rows = collect_sorted_rows(jobs.market_load(spark, data_dir, out))
    sources_df = store().read(SOURCES)
    indicators_df = store().read(INDICATORS)

    assert collect_sorted_rows(
        sources_df, "source_code", "edition", "n_talent", "notes"
    ) == [
        ("NEW", "1", 7, "n"),
        ("S", "0", None, "new"),
        ("T", "0", None, None),
    ]
    assert [
        loaded_at > START_TIME
        for _, loaded_at in collect_sorted_rows(sources_df, "source_code", "loaded_at")
    ] == [True, True, False]
    assert collect_sorted_rows(
        indicators_df, "source_code", "source_id"
    ) == collect_sorted_rows(sources_df, "source_code", "id")
    assert dict(collect_sorted_rows(sources_df, "source_code", "id"))["NEW"] > 8
    assert (
        collect_sorted_rows(indicators_df, "source_code", "value_pct")
        == EXPECTED_LOADED_ROWS
    )
    assert collect_sorted_rows(indicators_df, "deviation_pp") == [
        (None,),
        (Decimal("2.00"),),
        (Decimal("5.02"),),
    ]
    ids = [row_id for (row_id,) in collect_sorted_rows(indicators_df, "id")]
    assert ids[0] == 3 and len(set(ids)) == 3
    assert collect_sorted_rows(
        store().read(LEDGER).filter("outcome = 'refused'"), "delivery_id", "reason"
    ) == [(2, "unmarked nulls: 1; values outside 0..100: 1; repeated rows: 2")]

    version = store().version
    assert collect_sorted_rows(jobs.market_load(spark, data_dir, out)) == first_run_rows
    assert store().version == version


def test_loading_one_source_reads_and_rewrites_only_its_file(spark, data, out, store):
    codes = {source_id: f"S{source_id}" for source_id in range(40)}
    tables = {
        "stored_sources": [
            make_source(source_id, code) for source_id, code in codes.items()
        ],
        "stored_indicators": make_stored_rows(
            *((source_id, code, "NA", "a", 1.0) for source_id, code in codes.items())
        ),
        "market_rows": [
            row
            for delivery_id in range(41)
            for row in make_market_rows(delivery_id, ("NA", "a", float(delivery_id)))
        ],
    }
    initial_deliveries = [
        delivery(delivery_id, code) for delivery_id, code in codes.items()
    ]
    with settings(spark, {STORE_FILE_ROWS.key: "5"}):
        jobs.market_load(spark, data(**tables, deliveries=initial_deliveries), out)
    store_before = store()
    with recorded_plans() as plans:
        jobs.market_load(spark, data(**tables, deliveries=[delivery(40, "S7")]), out)

    for table in (INDICATORS, SOURCES, LEDGER):
        assert len(store_before.files(table)) == 8
        assert len(get_scanned_files(plans, store_before, table)) == 1
        assert files_only_in(store_before, store(), table) == get_scanned_files(
            plans, store_before, table
        )
    (recount_plan,) = (
        plan.text
        for plan in plans
        if "n_countries" in plan.text and "stored_indicators" in str(plan.files)
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*country_code", recount_plan
    )
    assert "EqualTo(source_code,S7)" in pushed_filters
    other_rows_before, other_rows_after = (
        collect_sorted_rows(snapshot.read(INDICATORS).filter("source_id != 7"))
        for snapshot in (store_before, store())
    )
    assert other_rows_after == other_rows_before and len(other_rows_after) == 39
    assert collect_sorted_rows(
        store().read(INDICATORS).filter("source_id = 7"), "value_pct"
    ) == [(Decimal("40.00"),)]


@pytest.mark.parametrize("n_rows", [60_000, 600_000])
def test_rows_rewritten_per_load_or_upsert_do_not_grow_with_store_size(
    spark, data, out, store, n_rows
):
    """Check the bound with default settings, for a key adjacent to a skewed source holding a third of all rows."""
    data_dir = data(
        deliveries=[delivery(1, "S1")],
        market_rows=make_market_rows(1, ("NA", "a", 1.0)),
    )
    ids_df = spark.range(n_rows).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 600) AS source_id"
    )
    seed_tables = {
        "stored_sources": ids_df.selectExpr("id", "'S' || id AS source_code"),
        "stored_indicators": ids_df.selectExpr("*", "'S' || source_id AS source_code"),
    }
    for name, seed_df in seed_tables.items():
        seed_df.write.mode("append").parquet(f"{data_dir}/{name}.parquet")
    jobs.create_market_loader(TableReader(spark, data_dir), Outputs(spark, out)).seed()

    for job, table in ((jobs.market_load, INDICATORS), (jobs.source_upsert, SOURCES)):
        store_before = store()
        job(spark, data_dir, out)
        assert len(store_before.files(table)) >= n_rows // MIN_FILE_ROWS
        assert (
            0
            < sum(file.n_rows for file in files_only_in(store(), store_before, table))
            < 3 * MIN_FILE_ROWS
        )
    assert len(files_only_in(store_before, store(), SOURCES)) == 1
    assert store().read(INDICATORS).count() == n_rows - 400 + 1


def test_new_rows_are_shuffled_once_and_not_recounted(
    spark, data, out, store, monkeypatch
):
    counted_files = []
    original_count = type(spark.range(0)).count

    def recording_count(df):
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(type(spark.range(0)), "count", recording_count)
    data_dir = data(
        deliveries=[delivery(1), delivery(2), delivery(3, kind="global")],
        market_rows=make_market_rows(1, ("NA", "a", 1.0))
        + make_market_rows(2, *(("NA", str(n), 2.0) for n in range(12))),
        global_rows=make_global_rows(3, *((str(n), 3.0) for n in range(8))),
    )
    with settings(spark, {STORE_FILE_ROWS.key: "4"}), recorded_plans() as plans:
        assert collect_sorted_rows(jobs.store_refresh(spark, data_dir, out)) == [
            ("S", "new", 2, 3, 12, 8, 0)
        ]

    write_plans = [
        plan.text
        for plan in plans
        if "_rows.parquet" in str(plan.files) and "rangepartitioning" in plan.text
    ]
    assert [re.findall(r"(\w+)partitioning\(", text) for text in write_plans] == [
        ["range"],
        ["range"],
    ]
    assert [len(store().files(table)) for table in (INDICATORS, GLOBALS)] == [3, 2]
    assert not any("_rows.parquet" in file for file in counted_files)


def test_load_handles_null_keys_duplicate_deliveries_and_empty_files(
    spark, data, out, store
):
    data_dir = data(
        stored_sources=[make_source(5, "S"), make_source(8, "T"), make_source(9, "T")],
        stored_indicators=make_stored_rows(
            (5, "S", "NA", "a", 1.0),
            (8, "T", "NA", "a", 2.0),
            (7, None, "NA", "a", 3.0),
        ),
        deliveries=[
            delivery(1),
            delivery(2, "T"),
            delivery(2, "T"),
            delivery(3, kind="global"),
        ],
        market_rows=make_market_rows(2, (None, None, 4.0), ("NA", None, 5.0)),
    )
    assert collect_sorted_rows(jobs.store_refresh(spark, data_dir, out)) == [
        ("S", "stored", 1, 3, 0, 0, 0),
        ("T", "stored", 2, None, 2, 0, 0),
    ]
    assert collect_sorted_rows(
        store().read(INDICATORS),
        "source_id",
        "source_code",
        "country_code",
        "value_pct",
    ) == [
        (7, None, "NA", Decimal("3.00")),
        (8, "T", None, Decimal("4.00")),
        (8, "T", "NA", Decimal("5.00")),
    ]


def test_load_warns_about_unexplained_nulls(spark, data, out, caplog):
    jobs.market_load(
        spark, data(stored_indicators=make_stored_rows((8, "T", "NA", "a", None))), out
    )
    assert "Real nulls remain" in caplog.text


def test_backlog_load_creates_unnamed_source_with_ledger_remark(
    spark, data, out, store
):
    deliveries = [
        delivery(1, "NEW", source_name=None),
        delivery(2, "NEW", edition=None),
        delivery(3, "S", source_name=None),
    ]
    jobs.market_load_resume(
        spark, data(stored_sources=[make_source(5, "S")], deliveries=deliveries), out
    )
    assert collect_sorted_rows(store().read(LEDGER), "delivery_id", "remark") == [
        (1, UNDESCRIBED_SOURCE),
        (2, None),
        (3, None),
    ]


def test_new_source_is_rejected_until_valid_delivery_provides_metadata(
    spark, data, out, store
):
    deliveries = [
        delivery(1, "NEW", source_name=None),
        delivery(2, "NEW", file_columns=[]),
        delivery(3, "NEW", survey_year=None),
        delivery(4, "NEW", edition="founding"),
        delivery(5, "NEW", edition=None),
        delivery(6, "S", source_name=None),
        delivery(7, "NEVER", edition=None),
    ]
    loaded_df = jobs.market_load(
        spark, data(stored_sources=[make_source(5, "S")], deliveries=deliveries), out
    )
    assert collect_sorted_rows(loaded_df, "source_code", "delivery_id") == [
        ("NEW", 5),
        ("S", 6),
    ]
    assert collect_sorted_rows(store().read(SOURCES), "source_code", "edition") == [
        ("NEW", "founding"),
        ("S", "0"),
    ]
    reasons = dict(
        collect_sorted_rows(
            store().read(LEDGER).filter("outcome = 'refused'"), "delivery_id", "reason"
        )
    )
    assert reasons == dict.fromkeys((1, 3, 7), NEEDS_DESCRIPTION) | {
        2: "missing columns: 9"
    }


def test_store_review_reports_all_codes_with_quality_issues(
    spark, data, out, store, caplog
):
    existing_rows = [
        (8, "T", "na", "b", None),
        (8, "T", "XX", "z", None),
        (8, "T", "NA", "b", None),
        (9, None, "NA", "a", 1.0),
    ]
    data_dir = data(
        markets=[make_market("NA"), make_market("AD")],
        indicator_rules=[make_rule("a"), make_rule("b")],
        stored_sources=[make_source(5, "S"), make_source(6, "IDLE")],
        stored_indicators=make_stored_rows((5, "S", "NA", "a", None), *existing_rows),
        deliveries=[delivery(1)],
        market_rows=make_market_rows(
            1, ("AD", "a", None, {"extraction_note": "not in RM"}), (None, "b", 1.0)
        ),
    )
    expected = [
        (None, None, False, [], [], ["AD"], ["b"]),
        ("IDLE", None, False, [], [], ["AD", "NA"], ["a", "b"]),
        ("S", 1, False, [], [], ["NA"], []),
        ("T", None, True, ["b", "z"], ["XX", "na"], ["AD"], ["a"]),
    ]
    assert (
        collect_sorted_rows(store_jobs.store_review(spark, data_dir, out)) == expected
    )
    assert "Real nulls remain" in caplog.text

    version = store().version
    assert (
        collect_sorted_rows(
            store_jobs.store_review(
                spark, data_dir, out / "again", store_dir=out / "store"
            )
        )
        == expected
    )
    assert store().version == version


def test_export_lists_all_tables_and_leaves_manifest_empty_if_interrupted(
    spark, data, out, store, monkeypatch
):
    global_row = {
        "line_no": 1,
        "theme": "t",
        "indicator_code": "global_a",
        "value_pct": 50.005,
        "year_prev_pct": 60.0,
    }
    later_deliveries = [
        delivery(5, "NEW", "global"),
        delivery(6, "T", "sector"),
        delivery(7, "NEW", "sector"),
    ]
    data_dir = data(
        **EXPORTED_TABLES
        | {"stored_sources": [*EXPORTED_TABLES["stored_sources"], make_source(9, "T")]},
        **BACKLOG_TABLES
        | {"deliveries": BACKLOG_TABLES["deliveries"] + later_deliveries},
        global_rows=[global_row | {"delivery_id": 5}],
        breakdown_lines=[
            {"delivery_id": delivery_id, "line_no": 2, "line_text": "Ports,a,Label,7"}
            for delivery_id in (6, 7)
        ],
    )
    listing_df = store_jobs.store_export(spark, data_dir, out)
    assert collect_sorted_rows(
        listing_df.selectExpr(
            "table_name",
            "source_code",
            "segment",
            "string(value_pct)",
            "string(difference_pp)",
        )
    ) == [
        ("stored_globals", "NEW", "t", "50.01", "-9.99"),
        ("stored_indicators", "NEW", "NA", "40.00", None),
        ("stored_indicators", "S", "NA", "10.01", "5.02"),
        ("stored_indicators", "T", "NA", "3.00", "2.00"),
        ("stored_sectors", "T", "Ports", "7.00", None),
        *(("stored_sources", code, None, None, None) for code in ("NEW", "S", "T")),
    ]
    exported_df = TableReader(spark, out / "export").read("stored_indicators")
    assert collect_sorted_rows(exported_df, "id", "loaded_at") == collect_sorted_rows(
        store().read(INDICATORS), "id", "loaded_at"
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(out / "export" / "manifest")), "store_version"
        )
        == [(store().version,)] * 5
    )
    assert spark.read.parquet(
        str(out / "export" / "stored_generations.parquet")
    ).isEmpty()

    original_write = Outputs.write_table

    def failing_write(writer, name, table):
        if "stored_globals" in name:
            raise InterruptedError
        return original_write(writer, name, table)

    monkeypatch.setattr(Outputs, "write_table", failing_write)
    with pytest.raises(InterruptedError):
        store_jobs.store_export(spark, data_dir, out, store_dir=out / "store")
    assert spark.read.parquet(str(out / "export" / "manifest")).isEmpty()


def test_load_scans_written_rows_once_for_file_stats_and_once_for_counts(
    spark, data, out, store, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    action_plans = []

    def with_plan_recording(action):
        def record_and_run(df):
            action_plans.append(RecordedPlan(get_plan_text(df), df.inputFiles()))
            return action(df)

        return record_and_run

    records = [
        (5, code, "NA", str(number), 1.0)
        for code in (None, "", "S", "é")
        for number in range(6)
    ]
    data_dir = data(
        stored_sources=[make_source(5, "S")],
        stored_indicators=make_stored_rows(*records),
    )
    conf_overrides = {TASK_ROWS.key: "10", STORE_FILE_ROWS.key: "4"}
    with monkeypatch.context() as patch, settings(
        spark, conf_overrides
    ), recorded_plans() as write_plans:
        for name in ("count", "collect"):
            patch.setattr(
                dataframe_cls, name, with_plan_recording(getattr(dataframe_cls, name))
            )
        listing_df = store_jobs.store_export(spark, data_dir, out)

    scan_plans = [
        plan
        for plan in action_plans + write_plans
        if get_scanned_files([plan], store(), INDICATORS)
    ]
    # The third scan comes from the export itself.
    assert [plan.text.count(") Scan parquet") for plan in scan_plans] == [1, 1, 1]
    assert listing_df.filter("table_name = 'stored_indicators'").count() == 24
    assert collect_sorted_rows(
        store().read(SOURCE_COUNTS), "source_code", "n_rows"
    ) == [("", 6), ("S", 6), ("é", 6)]
    assert store().counters["stored_indicators.highest_id"] == 24
    assert any(file.lowest is None for file in store().files(INDICATORS))
    for file in store().files(INDICATORS):
        codes = pq.read_table(out / "store" / file.folder / file.name)[
            "source_code"
        ].to_pylist()
        keys = [[code] for code in codes if code is not None]
        assert file[2:] == (
            len(codes),
            min(keys, default=None),
            max(keys, default=None),
        )


def test_failure_between_delete_and_insert_does_not_lose_or_duplicate_rows(
    spark, data, out, store, monkeypatch
):
    data_dir = data(**EXPORTED_TABLES, **BACKLOG_TABLES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_insert(patch, INDICATORS)
        jobs.market_load_resume(spark, data_dir, out, stop_at=timestamp_at(days=4))
    assert collect_sorted_rows(store().read(INDICATORS), "id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(store().read(SOURCES), "source_code", "notes") == [
        ("S", "old"),
        ("T", None),
    ]
    assert not store().has(LEDGER)

    expected_ledger = [
        (1, "S", 1, "loaded", 2, 1),
        (2, "S", 1, "refused", 0, 0),
        (3, "NEW", 1, "loaded", 0, 2),
        (4, "NEW", 2, "loaded", 2, 1),
    ]
    assert (
        collect_sorted_rows(
            jobs.market_load_resume(spark, data_dir, out, stop_at=timestamp_at(days=4))
        )
        == expected_ledger
    )
    assert (
        collect_sorted_rows(store().read(INDICATORS), "source_code", "value_pct")
        == EXPECTED_LOADED_ROWS
    )

    version = store().version
    assert (
        collect_sorted_rows(
            jobs.market_load_resume(spark, data_dir, out, stop_at=timestamp_at(days=4))
        )
        == expected_ledger
    )
    assert store().version == version


def test_late_arriving_file_does_not_overwrite_newer_data(spark, data, out, store):
    market_rows = make_market_rows(1, ("NA", "a", 10.0)) + make_market_rows(
        2, ("NA", "a", 20.0)
    )
    newer = delivery(1, notes="newer")
    older = delivery(2, delivered_at=timestamp_at(days=-1), notes="older")
    jobs.market_load(spark, data(deliveries=[newer], market_rows=market_rows), out)
    jobs.market_load(
        spark, data(deliveries=[newer, older], market_rows=market_rows), out
    )
    assert collect_sorted_rows(store().read(INDICATORS), "value_pct") == [
        (Decimal("10.00"),)
    ]
    assert collect_sorted_rows(store().read(SOURCES), "notes") == [("newer",)]
    assert collect_sorted_rows(store().read(LEDGER), "delivery_id", "outcome") == [
        (1, "loaded"),
        (2, "outdated"),
    ]


def test_global_file_is_deferred_until_its_source_exists(spark, data, out, store):
    global_row = {
        "delivery_id": 1,
        "line_no": 1,
        "indicator_code": "global_a",
        "value_pct": 50.005,
        "year_prev_pct": 60.0,
    }
    data_dir = data(
        deliveries=[delivery(1, "NEW", "global"), delivery(2, "NEW")],
        global_rows=[global_row],
    )
    assert collect_sorted_rows(jobs.global_load(spark, data_dir, out)) == []
    assert collect_sorted_rows(store().read(LEDGER), "outcome", "reason") == [
        ("held", "unknown source")
    ]
    version = store().version
    jobs.global_load(spark, data_dir, out)
    assert store().version == version

    assert collect_sorted_rows(jobs.store_refresh(spark, data_dir, out)) == [
        ("NEW", "new", 2, 1, 0, 1, 0)
    ]
    ((source_id,),) = collect_sorted_rows(store().read(SOURCES), "id")
    assert collect_sorted_rows(store().read(GLOBALS), "source_id", "change_pp") == [
        (source_id, Decimal("-9.99"))
    ]


def test_full_load_processes_market_files_deferred_by_reload(spark, data, out, store):
    data_dir = data(**EXPORTED_TABLES, **BACKLOG_TABLES)
    assert (
        collect_sorted_rows(
            jobs.replace_by_source(spark, data_dir, out), "source_code", "value_pct"
        )
        == EXPECTED_LOADED_ROWS[1:]
    )
    jobs.market_load(spark, data_dir, out)
    assert (
        collect_sorted_rows(store().read(INDICATORS), "source_code", "value_pct")
        == EXPECTED_LOADED_ROWS
    )


def test_report_run_resumes_after_last_completed_stage(spark, data, out, monkeypatch):
    tables = EXPORTED_TABLES | {
        "markets": [make_market("NA", "Navarel")],
        "indicator_rules": [make_rule("a", "([0-9]{1,3})% agree")],
    }
    reports = [delivery(1, kind="report"), delivery(2, kind="report")]
    pages = [
        make_page(1, "Navarel", "10% agree", delivery_id=1),
        make_page(2, "Navarel", "20% agree", delivery_id=2),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_insert(patch, INDICATORS)
        jobs.report_to_store(
            spark, data(**tables, deliveries=reports[:1], report_pages=pages[:1]), out
        )

    extract_spy = Mock(wraps=extraction.extract_indicators)
    monkeypatch.setattr(extraction, "extract_indicators", extract_spy)
    outcomes_df = jobs.report_to_store(
        spark, data(**tables, deliveries=reports, report_pages=pages), out
    )

    assert collect_sorted_rows(outcomes_df, "delivery_id", "outcome", "n_stored") == [
        (1, "superseded", 1),
        (2, "loaded", 1),
    ]
    assert extract_spy.call_count == 1
    assert [
        record["value_pct"]
        for record in read_csv(out / "report_runs" / "2" / "extract")
    ] == ["20.0"]
    assert {
        record["status"]
        for record in read_csv(out / "report_runs" / "1" / "validation" / "file=report")
    } == {"OK"}


def test_breakdown_load_uses_latest_file_per_source(spark, data, out, store):
    files = {
        1: ("S", "generation", ["Gen Z,18-27,a,Old,1"]),
        2: (
            "S",
            "generation",
            [
                'Gen X,44-59,a,"Say ""yes""",61.005',
                "Gen X,44-59,a,Again,2",
                "Gen Y,,a,,3",
            ],
        ),
        3: ("S", "sector", ['"Ports, rail",a,Label,', 'Clinics,a,"open,4']),
        4: ("UNKNOWN", "sector", ["Clinics,a,Label,5"]),
    }
    data_dir = data(
        **EXPORTED_TABLES,
        deliveries=[
            delivery(delivery_id, code, kind)
            for delivery_id, (code, kind, _) in files.items()
        ],
        breakdown_lines=[
            {"delivery_id": delivery_id, "line_no": line_no, "line_text": text}
            for delivery_id, (_, _, lines) in files.items()
            for line_no, text in enumerate(["header", *lines], 1)
        ],
    )
    jobs.breakdown_load(spark, data_dir, out)
    assert collect_sorted_rows(store().read(GENERATIONS).drop("id")) == [
        (5, "Gen X", "44-59", "a", 'Say "yes"', Decimal("61.01"))
    ]
    assert collect_sorted_rows(store().read(SECTORS).drop("id")) == [
        (5, "Ports, rail", "a", "Label", None)
    ]
    assert collect_sorted_rows(
        store().read(LEDGER).filter("outcome = 'held'"), "delivery_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "breakdown_quarantine")), "outcome", "line_text"
    ) == [
        ("malformed", 'Clinics,a,"open,4'),
        ("repeated", "Gen X,44-59,a,Again,2"),
        ("unknown_generation", "Gen Y,,a,,3"),
    ]


def test_source_upsert_rerun_changes_only_loaded_at(spark, data, out, store):
    deliveries = [
        delivery(1),
        delivery(2, "X"),
        delivery(3, "Y"),
        delivery(4, "NAMELESS", source_name=None),
    ]
    data_dir = data(**EXPORTED_TABLES, deliveries=deliveries)
    first_run_df = jobs.source_upsert(spark, data_dir, out)
    first_load_times = dict(
        collect_sorted_rows(store().read(SOURCES), "source_code", "loaded_at")
    )
    new_ids = {
        source_id
        for (source_id,) in collect_sorted_rows(
            first_run_df.filter("action = 'inserted'"), "id"
        )
    }
    assert len(new_ids) == 2 and min(new_ids) > 8
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "undescribed_deliveries")), "delivery_id"
    ) == [(4,)]

    assert collect_sorted_rows(
        jobs.source_upsert(spark, data_dir, out)
    ) == collect_sorted_rows(first_run_df)
    rerun_load_times = collect_sorted_rows(
        store().read(SOURCES), "source_code", "loaded_at"
    )
    assert [
        code
        for code, loaded_at in rerun_load_times
        if loaded_at > first_load_times[code]
    ] == ["S", "X", "Y"]


def test_store_table_columns_match_data_dictionary(spark, small_dir, store):
    data_dictionary = TableReader(spark, small_dir).dictionary
    for table in DATA_TABLES:
        expected_columns = [
            entry.column_name
            for entry in data_dictionary
            if entry.table_name == table.name
        ]
        assert store().read(table).columns == expected_columns
