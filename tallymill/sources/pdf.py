"""Decode report PDFs in parallel. Parsing is delegated to the optional `pdfplumber` dependency."""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module's functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a file's bytes and yields (text, words) per page. Each word is a dict with `word`, `x0` and `top`.
PageDecoder = Callable[[bytes], Iterator[tuple[str | None, list[dict]]]]

_DECODED_PAGE_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "path": pa.string(),
        "page_number": pa.int32(),
        "page_text": pa.string(),
        "words": pa.list_(
            pa.struct({"word": pa.string(), "x0": pa.float64(), "top": pa.float64()})
        ),
        "error": pa.string(),
    }
)


def pdfplumber_pages(content: bytes) -> Iterator[tuple[str | None, list[dict]]]:
    """Yield each page's text and words. This default `PageDecoder` requires `pdfplumber` on the executors."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(content)) as document:
        for page in document.pages:
            words = [
                {"word": word["text"], "x0": word["x0"], "top": word["top"]}
                for word in page.extract_words()
            ]
            yield page.extract_text(), words
            page.close()


def decode_reports(
    spark: SparkSession, input_dir: str, decoder: PageDecoder = pdfplumber_pages
) -> DataFrame:
    """Decode each `<input_dir>/<delivery_id>.pdf` into one row per page, or one `error` row if it is unreadable."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for delivery_id, path, content in zip(*batch.columns, strict=True):
                file_metadata = {
                    "delivery_id": delivery_id.as_py(),
                    "path": path.as_py(),
                }
                pages = (
                    _decode_pages(content.as_py(), decoder)
                    if delivery_id.is_valid
                    else [{"error": "not a delivery id"}]
                )
                yield pa.RecordBatch.from_pylist(
                    [file_metadata | page for page in pages], _DECODED_PAGE_SCHEMA
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.pdf")
        .load(input_dir)
    )
    delivery_id_expr = (
        "try_cast(regexp_extract(path, '/([0-9]+)[.]pdf$', 1) AS bigint) AS delivery_id"
    )
    return files.selectExpr(delivery_id_expr, "path", "content").mapInArrow(
        decode_batches, from_arrow_schema(_DECODED_PAGE_SCHEMA)
    )


def _decode_pages(content: bytes, decoder: PageDecoder) -> list[dict]:
    """Return all pages of a file, or one error record. Executor errors (imports, memory) fail the task instead."""
    try:
        pages = enumerate(decoder(content), 1)
        return [
            {"page_number": page_number, "page_text": text, "words": words}
            for page_number, (text, words) in pages
        ]
    except (ImportError, MemoryError):
        raise
    except Exception as error:
        return [{"error": f"{type(error).__name__}: {error}"}]
