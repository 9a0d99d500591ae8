"""Tests for repairing key violations in an exported store."""

import pytest

from tallymill.operators import key_repair
from tallymill.plans.loading.store_jobs import KeyViolationError, store_repair
from tallymill.sources.tables import TableReader
from tests.support import (
    timestamp_at,
    collect_sorted_rows,
    make_source,
    make_stored_rows,
)

STORED_ROWS = [
    row | {"loaded_at": timestamp_at(days=row["id"])}
    for row in make_stored_rows(
        (5, "S", "NA", "a", None),
        (5, None, "NA", "a", 1.0),
        (5, "s", "NA", "a", 1.0),
        (5, "S", "NA", "a", 2.0),
        (5, "S", "na", "a", None),
        (5, "S", "na", "a", None),
        (9, "GONE", "NA", "a", 3.0),
        (9, None, "NA", "a", 3.0),
    )
]


@pytest.fixture
def folder(data):
    return data(stored_sources=[make_source(5, "S")], stored_indicators=STORED_ROWS)


def read_repaired_table(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / "repaired" / name))


def test_repair_keeps_or_quarantines_each_row_and_is_idempotent(spark, folder, out):
    assert collect_sorted_rows(
        store_repair(spark, folder, out),
        "id",
        "source_code",
        "code_mended",
        "outcome",
        "kept_id",
    ) == [
        (1, "S", False, "conflict", 2),
        (2, "S", True, "kept", 2),
        (3, "S", True, "copy", 2),
        (4, "S", False, "conflict", 2),
        (5, "S", False, "kept", 5),
        (6, "S", False, "copy", 5),
        (7, "GONE", False, "orphan", None),
        (8, None, False, "orphan", None),
    ]
    expected = collect_sorted_rows(
        TableReader(spark, folder)
        .read("stored_indicators")
        .filter("id IN (2, 5)")
        .fillna("S", ["source_code"])
    )
    assert (
        collect_sorted_rows(
            read_repaired_table(spark, out, "stored_indicators.parquet")
        )
        == expected
    )
    assert collect_sorted_rows(
        read_repaired_table(spark, out, "restored_codes.parquet")
    ) == [(2, None, "S"), (3, "s", "S")]
    assert (
        dict(collect_sorted_rows(read_repaired_table(spark, out, "manifest")))[
            "rows_set_aside"
        ]
        == 6
    )

    rerun_df = store_repair(spark, out / "repaired", out / "again")
    assert collect_sorted_rows(rerun_df, "id", "code_mended", "outcome") == [
        (2, False, "kept"),
        (5, False, "kept"),
    ]
    assert (
        collect_sorted_rows(
            read_repaired_table(spark, out / "again", "stored_indicators.parquet")
        )
        == expected
    )
    with pytest.raises(ValueError, match="its own input"):
        store_repair(spark, f"file:{out}/repaired/", out)


def test_rerun_that_fails_verification_leaves_manifest_empty(
    spark, folder, out, monkeypatch
):
    store_repair(spark, folder, out)
    original_judge_rows = key_repair.judge_rows

    def keep_all_rows(sources, indicators):
        return original_judge_rows(sources, indicators).selectExpr(
            "* EXCEPT (outcome)", "'kept' AS outcome"
        )

    monkeypatch.setattr(key_repair, "judge_rows", keep_all_rows)
    with pytest.raises(KeyViolationError, match="'without a source': 2"):
        store_repair(spark, folder, out)
    assert read_repaired_table(spark, out, "manifest").isEmpty()


def test_key_violations_are_counted_by_type(spark, folder):
    reader = TableReader(spark, folder)
    violations = key_repair.count_key_violations(
        reader.read("stored_sources"), reader.read("stored_indicators")
    )
    assert violations == {"without a source": 2, "wrong code": 2, "repeated cell": 8}
