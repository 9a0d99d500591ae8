"""File ingestion jobs. Each writes `<output_dir>/tables/<name>.parquet` for downstream jobs to read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import decoded_reports, file_intake, table_profile
from tallymill.sources.outputs import Outputs
from tallymill.sources.pdf import PageDecoder, decode_reports, pdfplumber_pages
from tallymill.sources.schemas import GLOBAL_FIELDS, MARKET_FIELDS
from tallymill.sources.tables import TableReader
from tallymill.workspace import materialize, run_concurrently

__all__ = ["report_pdf_decode", "market_folder_intake", "global_folder_intake"]


def report_pdf_decode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decoder: PageDecoder = pdfplumber_pages,
) -> DataFrame:
    """Decode `report_files/<delivery_id>.pdf` into the tables `report_pages` and `page_words`.

    Unreadable files are listed in `unreadable_reports`. Returns the row count of each table.
    """
    tables = TableReader(spark, data_dir)
    decoded = materialize(
        decode_reports(spark, f"{tables.data_dir}/report_files", decoder),
        "decoded-reports",
    )
    return _write_tables(
        Outputs(spark, output_dir),
        report_pages=decoded_reports.to_report_pages(decoded, tables.markets),
        page_words=decoded_reports.to_page_words(decoded, tables.read("deliveries")),
        unreadable_reports=decoded.filter("error IS NOT NULL").select(
            "delivery_id", "path", "error"
        ),
    )


def market_folder_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest `market_files/delivery_id=<n>/*.csv` into `market_rows`, and their headers into `deliveries`.

    This is the layout that `market_extract` writes, so an extract can be edited and re-ingested. Files
    are parsed as in `market_file_intake`, and unreadable files are listed in `unreadable_market_files`.
    """
    return _ingest_files(
        TableReader(spark, data_dir),
        Outputs(spark, output_dir),
        "market",
        MARKET_FIELDS,
    )


def global_folder_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest `global_files/delivery_id=<n>/*.csv` into `global_rows`, and their headers into `deliveries`."""
    return _ingest_files(
        TableReader(spark, data_dir),
        Outputs(spark, output_dir),
        "global",
        GLOBAL_FIELDS,
    )


def _ingest_files(
    tables: TableReader, outputs: Outputs, kind: str, fields: dict[str, str]
) -> DataFrame:
    lines = materialize(
        file_intake.split_files(tables.csv_files(f"{kind}_files")), "file-lines"
    )
    deliveries = tables.read("deliveries")
    headers = file_intake.merge_delivery_headers(file_intake.infer_column_types(lines))
    updated_deliveries = deliveries.join(headers, "delivery_id", "left").selectExpr(
        *(
            f"coalesce(header, {name}) AS {name}" if name == "file_columns" else name
            for name in deliveries.columns
        )
    )
    ingested_tables = {
        f"{kind}_rows": file_intake.build_delivery_rows(
            file_intake.cast_lines(lines, fields), fields
        ),
        f"unreadable_{kind}_files": lines.filter("reason IS NOT NULL").select(
            "file_id.*", "reason"
        ),
    }
    return _write_tables(outputs, **ingested_tables, deliveries=updated_deliveries)


def _write_tables(outputs: Outputs, **tables: DataFrame) -> DataFrame:
    write_tasks = (
        partial(outputs.write_table, f"tables/{name}.parquet", df)
        for name, df in tables.items()
    )
    return table_profile.count_rows(
        dict(zip(tables, run_concurrently(outputs.spark, *write_tasks), strict=True))
    )
