"""Tests for raw CSV ingestion. All files, including the malformed ones, are synthetic."""

import csv
import io

from tallymill.operators.file_intake import split_files
from tallymill.plans.loading import jobs
from tallymill.sources.tables import TableReader
from tests.support import START_TIME, collect_sorted_rows


def files(*contents, kind="market"):
    return [
        {
            "file_id": file_id,
            "source_code": "S",
            "kind": kind,
            "delivered_at": START_TIME,
            "content": content,
        }
        for file_id, content in enumerate(contents, 1)
    ]


def test_split_files_matches_strict_csv_reader_on_sample_data(spark, medium_dir):
    delivered_df = TableReader(spark, medium_dir).read("delivered_files")
    expected = []
    for file_id, content in collect_sorted_rows(delivered_df, "file_id", "content"):
        try:
            buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
            records = list(filter(None, csv.reader(buffer, strict=True)))
        except csv.Error:
            records = []
        is_readable = records and max(map(len, records)) == len(records[0])
        expected += [
            (file_id, line_no, cells)
            for line_no, cells in enumerate(records if is_readable else [None], 1)
        ]
    assert (
        collect_sorted_rows(split_files(delivered_df), "file_id", "line_no", "cells")
        == expected
    )


def test_columns_are_matched_by_name_and_malformed_files_are_quarantined(
    spark, data, out
):
    irregular_csv = '\ufeffvalue_pct,,country_code,value_pct\r\n\r\n 61 ,x,"N""A,\r\n\n",9\r\n"",5" tall,NA\n61%'
    data_dir = data(
        delivered_files=files(
            irregular_csv, None, "\n\r\n", 'a\n"open""', "a\n1,2", "a;b"
        )
    )
    jobs.market_file_intake(spark, data_dir, out)
    lines_df = jobs.market_file_intake(spark, data_dir, out)
    assert collect_sorted_rows(
        lines_df, "file_id", "line_no", "outcome", "header", "country_code", "value_pct"
    ) == [
        (1, 1, "header", ["value_pct", "", "country_code", "value_pct"], None, None),
        (1, 2, "read", None, 'N"A,\r\n\n', 61.0),
        (1, 3, "read", None, "NA", None),
        (1, 4, "bad_number", None, None, None),
        *((file_id, 1, "unreadable", None, None, None) for file_id in (2, 3, 4, 5)),
        (6, 1, "header", ["a;b"], None, None),
    ]
    output_dfs = {
        table_dir.name: spark.read.parquet(str(table_dir))
        for table_dir in (out / "intake").iterdir()
    }
    assert (output_dfs["rows"].count(), output_dfs["headers"].count()) == (3, 2)
    assert collect_sorted_rows(output_dfs["bad_numbers"]) == [
        (1, 4, "value_pct", "61%")
    ]
    assert collect_sorted_rows(output_dfs["unreadable_files"], "file_id", "reason") == [
        (2, "no content"),
        (3, "no record"),
        (4, "unclosed quote"),
        (5, "more fields than the header"),
    ]


def test_only_finite_decimal_literals_parse_as_numbers(spark, data):
    valid_cases = {
        "5.": (5.0, 5),
        ".5": (0.5, None),
        "+61e-1": (6.1, None),
        "12.0": (12.0, 12),
        "3e9": (3e9, None),
    }
    invalid_cases = dict.fromkeys(
        ["61d", "NaN", "NA", "1e999", " ", ".", "0x10", "٣", "\t1"], (None, None)
    )
    content = "value_pct,page_number\n" + "".join(
        f"{text},{text}\n" for text in valid_cases | invalid_cases
    )
    lines_df = jobs.market_file_intake(
        spark, data(delivered_files=files(content))
    ).filter("line_no > 1")
    assert [
        line[1:]
        for line in collect_sorted_rows(lines_df, "line_no", "value_pct", "page_number")
    ] == [*(valid_cases | invalid_cases).values()]


def test_column_types_are_inferred_from_cell_values(spark, data):
    data_dir = data(
        delivered_files=files(
            'a,a,,d,e\n1,1e1,2,"",3\n -2 ,2,NA,\n3,3,x', "only", '"open', kind="global"
        )
    )
    assert collect_sorted_rows(jobs.file_column_types(spark, data_dir)) == [
        (1, 1, "a", "integer", 0, 3, 0, None),
        (1, 2, "a", "float", 0, 3, 0, None),
        (1, 3, "", "text", 0, 1, 2, 3),
        (1, 4, "d", "float", 3, 0, 0, None),
        (1, 5, "e", "float", 2, 1, 0, None),
        (2, 1, "only", "text", 0, 0, 0, None),
    ]
