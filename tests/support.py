"""Helpers for building small input tables and comparing results."""

import csv
import json
import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallymill.plans.duckdb_sql import load_duckdb_sql
from tallymill.sources.schemas import GLOBAL_FIELDS, MARKET_FIELDS, SCHEMAS

START_TIME = datetime(2026, 3, 1, tzinfo=UTC)

_DTYPES = {"string": "text", "double": "float", "int": "integer"}
HEADERS = {
    kind: [
        {"name": name, "dtype": _DTYPES[data_type]}
        for name, data_type in fields.items()
    ]
    for kind, fields in (("market", MARKET_FIELDS), ("global", GLOBAL_FIELDS))
}


class RecordedPlan(NamedTuple):
    text: str
    files: list[str]


def timestamp_at(**offset):
    return START_TIME + timedelta(**offset)


def make_market(code, name=None):
    return {"country_code": code, "country_name": name or f"Land {code}"}


def make_rule(code, *patterns, **fields):
    defaults = {
        "indicator_label": code.title(),
        "respondent_type": "talent",
        "comparisons": [],
    }
    return {"indicator_code": code, "patterns": list(patterns), **defaults, **fields}


def delivery(delivery_id, source_code="S", kind="market", **fields):
    return {
        "delivery_id": delivery_id,
        "source_code": source_code,
        "kind": kind,
        "delivered_at": timestamp_at(days=delivery_id),
        "file_columns": HEADERS.get(kind),
        "source_name": "Series",
        "edition": "1",
        "survey_year": 2026,
        **fields,
    }


def make_market_rows(delivery_id, *records):
    """Build market rows from (country, indicator, value) tuples, each optionally ending in a dict of column overrides."""
    return [
        {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "country_name": f"Land {country}",
            "country_code": country,
            "indicator_code": indicator,
            "respondent_type": "talent",
            "value_pct": value,
            **(overrides[0] if overrides else {}),
        }
        for line_no, (country, indicator, value, *overrides) in enumerate(records, 1)
    ]


def make_global_rows(delivery_id, *records):
    """Build global rows from (indicator, value) tuples, each optionally ending in a dict of column overrides."""
    return [
        {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "indicator_code": code,
            "value_pct": value,
            **dict(*overrides),
        }
        for line_no, (code, value, *overrides) in enumerate(records, 1)
    ]


def make_breakdown_rows(delivery_id, *lines):
    return [
        {"delivery_id": delivery_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *lines], 1)
    ]


def make_source(source_id, code, **fields):
    defaults = {
        "source_name": "Series",
        "edition": "0",
        "survey_year": 2025,
        "loaded_at": START_TIME,
    }
    return {"id": source_id, "source_code": code, **defaults, **fields}


def make_stored_rows(*records):
    """Build stored indicator rows from (source id, source code, country, indicator, value[, benchmark]) tuples."""
    columns = (
        "source_id",
        "source_code",
        "country_code",
        "indicator_code",
        "value_pct",
        "global_avg_pct",
    )
    return [
        {
            "id": row_id,
            "country_name": "Land",
            "respondent_type": "talent",
            **dict(zip(columns, record)),
        }
        for row_id, record in enumerate(records, 1)
    ]


def make_page(page_id, country_name, text=None, delivery_id=1, **fields):
    defaults = {"page_number": page_id, "landed_at": timestamp_at(minutes=page_id)}
    return {
        "page_id": page_id,
        "delivery_id": delivery_id,
        "country_name": country_name,
        "page_text": text,
    } | (defaults | fields)


def make_positioned_words(page_id, *column_texts, source_code="S"):
    """Build word rows with coordinates, laying out each text in its own page column at six words per line."""
    positioned_words = [
        {
            "word": word,
            "x0": 480.0 * column + 40 + 60 * (index % 6),
            "top": 50.0 + 15 * (index // 6),
        }
        for column, text in enumerate(column_texts)
        for index, word in enumerate(filter(None, text.split(" ")))
    ]
    return [
        {"page_id": page_id, "source_code": source_code, "seq": seq, **word}
        for seq, word in enumerate(positioned_words, 1)
    ]


def make_response(response_id, endpoint, items=None, **fields):
    return {
        "response_id": response_id,
        "account_id": 1,
        "crawl_id": 1,
        "endpoint": endpoint,
        "requested_at": timestamp_at(seconds=response_id),
        "landed_at": timestamp_at(seconds=response_id),
        "status_code": 200,
        "body": (
            None if items is None else json.dumps({"total": len(items), "items": items})
        ),
        **fields,
    }


def write_tables(data_dir, **tables):
    for name in SCHEMAS:
        write_part(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_part(data_dir, name, rows, part=0):
    """Write `rows`, a list of dicts, as one Parquet part file of the table `name`."""
    schema = _arrow_schema(name)
    # Decimals are given as floats and cast afterwards.
    input_schema = pa.schema(
        field.with_type(pa.float64()) if pa.types.is_decimal(field.type) else field
        for field in schema
    )
    path = Path(data_dir) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, input_schema).cast(schema),
        path / f"part-{part}.parquet",
    )


def run_sql(name, data_dir):
    """Run the DuckDB query `name` against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(load_duckdb_sql(name)).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    values = (table[column].to_pylist() for column in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def assert_df_equal(df, expected):
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    assert df.columns == expected.column_names
    actual_rows = collect_sorted_rows(df)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_csv(csv_dir):
    """Read records from the CSV files directly under `csv_dir` in filename order, without Spark."""
    records = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@contextmanager
def recorded_plans():
    """Capture the physical plan and input files of every DataFrame written to Parquet or CSV inside the block."""
    plans = []

    def wrap_write(write_method):
        def record_and_write(writer, *args, **kwargs):
            plans.append(
                RecordedPlan(get_plan_text(writer._df), writer._df.inputFiles())
            )
            return write_method(writer, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield plans


def get_plan_text(df):
    """Return the output of `df.explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_partition_counts(plan_text, partition_key):
    """Return the partition count of each explicit hash repartition whose first key is `partition_key`."""
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({partition_key}#.*, (\d+)\), REPARTITION_BY_NUM",
            plan_text,
        )
    ]


def get_scanned_files(plans, store, table):
    """Return the files of `table` in this store version that are read by `plans` (from `recorded_plans`)."""
    scanned_names = {Path(file).name for plan in plans for file in plan.files}
    return [file for file in store.files(table) if file.name in scanned_names]


def files_only_in(store, other_store, table):
    """Return the files of `table` that are in this store version but not in `other_store`."""
    other_names = {file.name for file in other_store.files(table)}
    return [file for file in store.files(table) if file.name not in other_names]


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


@cache
def _arrow_schema(name):
    """Convert a table's declared schema to Arrow via DuckDB, so that tables can be built without Spark."""
    ddl = (
        SCHEMAS[name]
        .replace("array<string>", "string[]")
        .replace("timestamp", "timestamptz")
    )
    ddl = ddl.replace("array<struct<", "struct(").replace(">>", ")[]")
    with duckdb.connect() as conn:
        conn.execute(f"SET TimeZone = 'UTC'; CREATE TABLE empty ({ddl})")
        return conn.table("empty").to_arrow_table().schema
