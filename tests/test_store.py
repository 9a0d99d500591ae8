"""Tests for store transactions."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tallymill.functions.expressions import constant_table
from tallymill.settings import MAX_LISTED_KEYS, STORE_FILE_ROWS, TASK_ROWS
from tallymill.sources.sorted_files import file_facts, get_target_rows_per_file
from tallymill.sources.store import Store, StoreTable
from tests.support import (
    files_only_in,
    get_plan_text,
    recorded_plans,
    collect_sorted_rows,
    settings,
)

ITEMS = StoreTable(
    "items", "id bigint, owner string, amount int", key=("owner",), numbered=True
)
NOTES = StoreTable("notes", "owner string, amount int", key=("owner",))


@pytest.fixture
def frame(spark):
    def make_df(*pairs):
        records = (
            {"owner": owner, "amount": amount, "extra": 1} for owner, amount in pairs
        )
        return constant_table(spark, records, "extra int, amount int, owner string")

    return make_df


def test_writes_replace_only_matching_keys(spark, out, frame):
    store = Store(spark, out)
    assert collect_sorted_rows(store.read(ITEMS)) == []
    with store.transaction() as transaction:
        transaction.append(
            ITEMS, frame(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5))
        )
    before_df = store.read(ITEMS)
    with store.transaction() as transaction:
        transaction.upsert(ITEMS, frame(("a", 6)))
        transaction.replace(ITEMS, frame(("b", 0), (None, 0)), frame())
        transaction.append(ITEMS, frame())

    after_df = Store(spark, out).read(ITEMS)
    assert after_df.columns == ["id", "owner", "amount"]
    *unchanged_rows, upserted_row = collect_sorted_rows(after_df)
    assert (
        unchanged_rows
        == [row for row in collect_sorted_rows(before_df) if row[1] in ("c", None)]
        and len(unchanged_rows) == 2
    )
    assert (
        upserted_row[1:] == ("a", 6)
        and upserted_row[0] > max(collect_sorted_rows(before_df))[0]
    )
    assert before_df.select("id").distinct().count() == 5


def test_failed_transaction_rolls_back_all_changes(spark, out, frame):
    store = Store(spark, out)
    with store.transaction() as transaction:
        transaction.append(ITEMS, frame(("a", 1)))
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.replace(ITEMS, frame(("a", 0)), frame())
        transaction.append(NOTES, frame(("a", 2)))
        transaction.counters["batch"] = 9
        raise InterruptedError

    for snapshot in (store, Store(spark, out)):
        assert collect_sorted_rows(snapshot.read(ITEMS)) == [(1, "a", 1)]
        assert not snapshot.has(NOTES)
        assert "batch" not in snapshot.counters


def test_conflicting_commit_is_rejected(spark, out, frame):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    with first_writer.transaction() as transaction:
        transaction.append(NOTES, frame(("a", 1)))
    with pytest.raises(FileExistsError), second_writer.transaction() as transaction:
        transaction.append(NOTES, frame(("b", 2)))
    assert collect_sorted_rows(Store(spark, out).read(NOTES)) == [("a", 1)]


def test_read_after_many_writes_uses_single_scan_without_joins(
    spark, out, frame, capsys
):
    store, expected = Store(spark, out), []
    writes = [
        "append a",
        "append b",
        "upsert a",
        "append c",
        "delete b",
        "delete d",
        "append b",
        "append b",
        "upsert c",
    ]
    for amount, write in enumerate(writes):
        operation, owner = write.split()
        with store.transaction() as transaction:
            if operation == "delete":
                transaction.replace(NOTES, frame((owner, amount)), frame())
            else:
                getattr(transaction, operation)(NOTES, frame((owner, amount)))
        if operation != "append":
            expected = [row for row in expected if row[0] != owner]
        if operation != "delete":
            expected.append((owner, amount))
        store = Store(spark, out)
        assert collect_sorted_rows(store.read(NOTES)) == sorted(expected)

    store.read(NOTES).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize("max_listed", ["1", "5000"])
def test_random_writes_to_small_files_match_in_memory_reference(
    spark, out, frame, max_listed
):
    rng, store, expected = random.Random(int(max_listed)), Store(spark, out), []
    owners = [
        None,
        "",
        "a",
        "A",
        "a ",
        "it's",
        "${x}",
        "\\",
        "é",
        "\uffee",
        "😀",
        *map(str, range(12)),
    ]
    with settings(spark, {STORE_FILE_ROWS.key: "4", MAX_LISTED_KEYS.key: max_listed}):
        for step in range(7):
            keys = rng.sample(owners, 5)
            new_rows = [
                (owner, step)
                for owner in rng.choices(keys if step % 3 else owners, k=14)
            ]
            with store.transaction() as transaction:
                if step % 3:
                    transaction.replace(
                        NOTES, frame(*((owner, 0) for owner in keys)), frame(*new_rows)
                    )
                    expected = [
                        row for row in expected if row[0] is None or row[0] not in keys
                    ]
                else:
                    transaction.append(NOTES, frame(*new_rows))
            expected += new_rows
            store = Store(spark, out)
    assert collect_sorted_rows(store.read(NOTES)) == collect_sorted_rows(
        frame(*expected), "owner", "amount"
    )
    assert max(file.n_rows for file in store.files(NOTES)) <= 8


def test_append_does_not_read_or_rewrite_existing_files(spark, out, frame):
    with Store(spark, out).transaction() as transaction:
        transaction.append(ITEMS, frame(("a", 1), ("b", 2)))
    store_before = Store(spark, out)
    (data_file,) = out.glob("items/*/*.parquet")
    original_bytes = data_file.read_bytes()
    data_file.write_bytes(b"made unreadable for the test")
    with recorded_plans() as plans, Store(spark, out).transaction() as transaction:
        transaction.append(ITEMS, frame(("a", 3)))
    data_file.write_bytes(original_bytes)

    assert [plan.files for plan in plans] == [[]] and files_only_in(
        store_before, Store(spark, out), ITEMS
    ) == []
    assert collect_sorted_rows(Store(spark, out).read(ITEMS)) == [
        (1, "a", 1),
        (2, "b", 2),
        (3, "a", 3),
    ]


def test_files_are_sorted_and_key_lookup_uses_predicate_pushdown(spark, out, frame):
    with settings(spark, {STORE_FILE_ROWS.key: "100"}), Store(
        spark, out
    ).transaction() as transaction:
        transaction.append(
            NOTES,
            spark.range(1000).selectExpr(
                "string(id * 7 % 1000) AS owner", "id AS amount"
            ),
        )
    for file in out.glob("notes/*/*.parquet"):
        owners = pq.read_table(file)["owner"].to_pylist()
        assert owners == sorted(owners)
    matched_df = Store(spark, out).read(
        NOTES, around=frame(("14", 0), ("700", 0), (None, 0))
    )
    assert re.search(
        r"PushedFilters: \[In\(owner, \[14,700\]\)\]", get_plan_text(matched_df)
    )
    assert (
        collect_sorted_rows(matched_df) == [("14", 2), ("700", 100)]
        and len(matched_df.inputFiles()) == 2
    )


def test_upsert_rewrites_only_file_containing_key_when_ranges_overlap(
    spark, out, frame
):
    with Store(spark, out).transaction() as transaction:
        for owner in "klm":
            transaction.append(NOTES, frame(("a", 0), (owner, 0), ("z", 0)))
    store_before = Store(spark, out)
    with Store(spark, out).transaction() as transaction:
        transaction.upsert(NOTES, frame(("l", 1)))
    assert (
        files_only_in(store_before, Store(spark, out), NOTES)
        == store_before.files(NOTES)[1:2]
    )


def test_file_size_and_count_grow_sublinearly_with_table_size(spark):
    assert [get_target_rows_per_file(spark, 10**power) for power in (0, 6, 12)] == [
        16_384,
        16_384,
        8_000_000,
    ]


def test_wrong_row_count_estimate_does_not_drop_rows(spark, out, frame):
    with Store(spark, out).transaction() as transaction:
        transaction.append(NOTES, frame(("a", 1)), as_many_as=frame())
    assert collect_sorted_rows(Store(spark, out).read(NOTES)) == [("a", 1)]


def test_replace_appends_rows_outside_replaced_keys(spark, out, frame):
    with Store(spark, out).transaction() as transaction:
        transaction.append(NOTES, frame(("a", 1)))
        transaction.replace(NOTES, frame(), frame(("a", 2)))
    assert collect_sorted_rows(Store(spark, out).read(NOTES)) == [("a", 1), ("a", 2)]


def test_latest_version_is_read_when_older_version_is_missing(spark, out, frame):
    for amount in (1, 2, 3):
        with Store(spark, out).transaction() as transaction:
            transaction.upsert(NOTES, frame(("a", amount)))
    min((out / "versions").glob("*.json")).unlink()
    assert (
        Store(spark, out).version,
        collect_sorted_rows(Store(spark, out).read(NOTES)),
    ) == (3, [("a", 3)])


def test_write_caps_partition_count_and_respects_file_row_limit(spark, out, frame):
    store = Store(spark, out)
    notes = [(f"{number:03d}", number) for number in range(420)]
    with settings(
        spark, {STORE_FILE_ROWS.key: "2"}
    ), recorded_plans() as write_plans, store.transaction() as transaction:
        transaction.append(NOTES, frame(*notes))
    assert re.findall(
        r"rangepartitioning\(.*, (\d+)\), REPARTITION", write_plans[0].text
    ) == ["200"]
    assert max(file.n_rows for file in store.files(NOTES)) == 2
    assert collect_sorted_rows(store.read(NOTES)) == notes


@pytest.mark.parametrize("key", [("name",), ("place", "name"), ("name", "seen_at")])
def test_large_write_computes_file_stats_without_extra_sort(
    spark, out, monkeypatch, key
):
    table = StoreTable(
        "visits",
        "id bigint, name string, place int, seen_at timestamp",
        key=key,
        numbered=True,
    )
    visits_df = spark.range(300).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE 'é' || id * 37 % 101 END AS name",
        "nullif(id % 7, 3) AS place",
        "timestamp_micros(nullif(id % 11, 5)) AS seen_at",
    )
    file_stats_dfs = []

    def capture_file_stats(*args, **kwargs):
        file_stats_dfs.append(file_facts(*args, **kwargs))
        return file_stats_dfs[-1]

    monkeypatch.setattr("tallymill.sources.store.file_facts", capture_file_stats)
    store = Store(spark, out)
    with settings(
        spark, {TASK_ROWS.key: "100", STORE_FILE_ROWS.key: "20"}
    ), store.transaction() as transaction:
        transaction.append(table, visits_df)

    for file in store.files(table):
        arrow_table = pq.read_table(
            out / file.folder / file.name, coerce_int96_timestamp_unit="us"
        )
        arrow_table = arrow_table.set_column(
            arrow_table.column_names.index("seen_at"),
            "seen_at",
            arrow_table["seen_at"].cast("int64"),
        )
        keys = [
            key_values
            for key_values in collect_sorted_rows(arrow_table, *key)
            if None not in key_values
        ]
        assert file[2:] == (
            len(arrow_table),
            min(keys, default=None),
            max(keys, default=None),
        )
    assert sum(file.n_rows for file in store.files(table)) == 300
    assert any(file.lowest is None for file in store.files(table))
    assert (store.counters["visits.highest_id"],) == max(
        collect_sorted_rows(store.read(table), "id")
    )
    plan_tree = get_plan_text(*file_stats_dfs).partition("\n\n")[0]
    assert "Sort" not in plan_tree.rpartition("Join")[2]
