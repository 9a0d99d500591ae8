"""Tests for CSV and PDF file I/O. The edge-case strings and malformed files are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.plans.audits.jobs import UnreadableTablesError, table_row_counts
from tallymill.plans.exchange import jobs as exchange
from tallymill.plans.extraction.jobs import market_extract
from tallymill.plans.loading.jobs import market_csv_roundtrip
from tallymill.settings import MAX_CATALOGUE_ROWS
from tallymill.sources import catalogue
from tallymill.sources.database import append_to_database
from tallymill.sources.outputs import Outputs
from tallymill.sources.schemas import MARKET_COLUMNS
from tallymill.sources.tables import TableReader
from tests.support import (
    delivery,
    make_market,
    make_market_rows,
    collect_sorted_rows,
    settings,
    write_part,
)


def read_output_table(spark, out, name):
    return spark.read.parquet(str(out / "tables" / f"{name}.parquet"))


def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, data, out):
    rng = random.Random(5)
    fragments = ['"', '""', ",", "\\", '\\"', "\n", "\r", "\r\n", " ", "\t"]
    fragments += ["é😀", "NA", "null", "None", "#", "\ufeff", "\0"]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(1000)),
    ]
    numbers = [None, 0.1 + 0.2, -0.0, 1e-300, 1.7976931348623157e308, 99.995]
    records = [
        (text, rng.choice(texts), rng.choice(numbers), {"extraction_note": text})
        for text in texts
    ]
    data_dir = data(market_rows=make_market_rows(1, *records))

    market_csv_roundtrip(spark, data_dir, out)
    input_df = TableReader(spark, data_dir).read("market_rows")
    assert collect_sorted_rows(
        market_csv_roundtrip(spark, data_dir, out)
    ) == collect_sorted_rows(input_df.replace("", None))


def test_read_csv_rejects_mismatched_header(spark, out):
    writer = Outputs(spark, out)
    writer.write_csv("numbers", spark.range(1).selectExpr("1 AS b", "2 AS a"))
    with pytest.raises(Exception, match="header does not conform"):
        writer.read_csv("numbers", "a int, b int").collect()


def test_market_extract_output_can_be_reingested(spark, small_dir, out):
    extracted_df = market_extract(spark, small_dir, out)
    write_part(out, "deliveries", [])
    exchange.market_folder_intake(spark, out, out)
    columns = ("delivery_id", *MARKET_COLUMNS)
    assert collect_sorted_rows(
        read_output_table(spark, out, "market_rows"), *columns
    ) == collect_sorted_rows(extracted_df.replace("", None), *columns)


def test_intake_matches_columns_by_name_and_records_header(spark, data, out):
    data_dir = data(deliveries=[delivery(1), delivery(2), delivery(3, kind="report")])
    files = {
        "delivery_id=1/a.csv": '\ufeffvalue_pct,remark,country_code\r\n61.5,"two\nlines",NA\r\n,x,AD\r\n',
        "delivery_id=1/b.csv": "value_pct,remark,country_code\n7,y,BV\n",
        "delivery_id=2/a.csv": "country_code,value_pct,page_number\nNA,61%,4\n",
        "delivery_id=2/cut.csv": 'country_code\n"NA',
        "delivery_id=4/wide.csv": f"{'x,' * 500}value_pct\n{',' * 500}9\n",
    }
    for name, text in files.items():
        path = Path(data_dir) / "market_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())

    row_counts = collect_sorted_rows(
        exchange.market_folder_intake(spark, data_dir, out)
    )
    assert row_counts == [
        ("deliveries", 3),
        ("market_rows", 5),
        ("unreadable_market_files", 1),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, out, "unreadable_market_files")
    ) == [(2, "cut.csv", "unclosed quote")]
    assert collect_sorted_rows(
        read_output_table(spark, out, "market_rows"),
        "delivery_id",
        "line_no",
        "country_code",
        "value_pct",
    ) == [
        (1, 1, "NA", 61.5),
        (1, 2, "AD", None),
        (1, 3, "BV", 7.0),
        (2, 1, "NA", None),
        (4, 1, None, 9.0),
    ]
    headers_df = read_output_table(spark, out, "deliveries").select(
        "delivery_id", "file_columns.name", "file_columns.dtype"
    )
    assert collect_sorted_rows(headers_df) == [
        (1, ["value_pct", "remark", "country_code"], ["float", "text", "text"]),
        (2, ["country_code", "value_pct", "page_number"], ["text", "text", "integer"]),
        (3, None, None),
    ]


def test_pdf_decode_quarantines_entire_report_when_unreadable(spark, data, out):
    def fake_pdf_decoder(content):
        """Decode form-feed-separated text as pages, in place of a real PDF library."""
        for page_bytes in content.split(b"\f"):
            text = page_bytes.decode()
            yield text, [
                {"word": word, "x0": 10.0 * index, "top": 5.0}
                for index, word in enumerate(text.split())
            ]

    data_dir = data(
        markets=[make_market("NA", "Navarel")], deliveries=[delivery(7, kind="report")]
    )
    (Path(data_dir) / "report_files").mkdir()
    for name, content in {
        "7": b"About Navarel\fNavarel\n61%",
        "8": b"fine\f\xff",
        "draft": b"x",
    }.items():
        (Path(data_dir) / "report_files" / f"{name}.pdf").write_bytes(content)

    exchange.report_pdf_decode(spark, data_dir, out, decoder=fake_pdf_decoder)
    pages_df = read_output_table(spark, out, "report_pages")
    first_page_id = 7 * 2**31 + 1
    second_page_id = 7 * 2**31 + 2
    assert collect_sorted_rows(pages_df, "page_id", "page_number", "country_name") == [
        (first_page_id, 1, None),
        (second_page_id, 2, "Navarel"),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, out, "page_words").filter(
            f"page_id = {second_page_id}"
        )
    ) == [
        (second_page_id, "S", 1, "Navarel", 0.0, 5.0),
        (second_page_id, "S", 2, "61%", 10.0, 5.0),
    ]
    unreadable_reports = collect_sorted_rows(
        read_output_table(spark, out, "unreadable_reports"), "delivery_id", "error"
    )
    assert [
        (delivery_id, error.split(":")[0]) for delivery_id, error in unreadable_reports
    ] == [
        (None, "not a delivery id"),
        (8, "UnicodeDecodeError"),
    ]


def test_database_rows_are_appended_in_batches(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, *args, **kwargs: calls.append((args, kwargs))
    )
    append_to_database(
        spark.range(1), "jdbc:example", "staging", {"ssl": "true"}, connections=2
    )
    properties = {"batchsize": "500", "numPartitions": "2", "ssl": "true"}
    assert calls == [
        (("jdbc:example", "staging"), {"mode": "append", "properties": properties})
    ]


def test_error_lists_all_unreadable_tables(spark, small_dir, tmp_path):
    for table_path in Path(small_dir).glob("*.parquet"):
        if table_path.stem not in ("markets", "page_words"):
            (tmp_path / table_path.name).symlink_to(table_path)
    (tmp_path / "page_words.parquet").write_text("not a Parquet file")
    with pytest.raises(UnreadableTablesError) as exc_info:
        table_row_counts(spark, tmp_path)
    assert list(exc_info.value.problems) == ["markets", "page_words"]


def test_catalogue_exceeding_row_limit_is_rejected(spark, small_dir):
    with settings(spark, {MAX_CATALOGUE_ROWS.key: "3"}), pytest.raises(
        ValueError, match="more than 3 rows"
    ):
        catalogue.read_markets(TableReader(spark, small_dir).read("markets"))
