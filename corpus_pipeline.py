"""Turn raw documents into packed training sequences: `python corpus_pipeline.py --input data --output out`.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is materialized as Parquet, so losing an executor never recomputes more than one stage.
All stages but the last preserve their input columns. See each stage's operator for how it handles
nulls, empty and long texts, ties, duplicate rows, empty tables and extra columns.

Three stages keep Python workers on the executors, and together they need `SMALL_ARROW_BATCH_CONF` to fit
in 3 GB. The first stage therefore applies those settings unless the session already sets them.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import exact_copies, jobs, language, mixing, near_copies, packing
from tallymill.llm.tokens import Vocabulary
from tallymill.session import SMALL_ARROW_BATCH_CONF, build_session
from tallymill.sources.outputs import Outputs
from tallymill.workspace import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose best score among the labelled languages misses the 0.5 threshold."""
    for key, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return language.filter_by_language_score(docs, language.fit(docs), min_score=0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return near_copies.drop_near_duplicates(
        docs, near_copies.SimilarityConfig(shingle_words=5, min_percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mixing.mix_documents(
        docs,
        mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        jobs.MIX_SHARE,
        jobs.MAX_COPIES,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeated documents, and return one row per training sequence."""
    return packing.pack_sequences(docs, Vocabulary.word_bpe(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet` and return the training sequences."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the result to `<output>/sequences`."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table `sequences`"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many local threads instead of a cluster"
    )
    args = parser.parse_args()
    spark = build_session(args.cores)
    Outputs(spark, args.output).write_table("sequences", run(spark, args.input))


if __name__ == "__main__":
    main()
