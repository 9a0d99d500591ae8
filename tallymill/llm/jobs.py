"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.expressions import named_columns
from tallymill.llm import (
    chat,
    exact_copies,
    language,
    licences,
    mixing,
    near_copies,
    packing,
    search,
    secret_scan,
)
from tallymill.llm.divergence import audit_sources
from tallymill.llm.pigeonring import PigeonringConfig
from tallymill.llm.prefix_trie import prefix_trie, with_last_turns
from tallymill.llm.repeated_lines import remove_repeated_lines
from tallymill.llm.simhash import cluster_near_duplicates
from tallymill.llm.tokens import Vocabulary
from tallymill.sources.tables import TableReader

__all__ = [
    "document_languages",
    "exact_copy_groups",
    "near_copy_groups",
    "fingerprint_groups",
    "texts_without_repeated_lines",
    "secret_spans",
    "document_licences",
    "source_mix",
    "sequence_layout",
    "formatted_conversations",
    "shared_conversation_prefixes",
    "nearest_embeddings",
    "source_divergences",
]

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "tree_files": "file_id long, tree_id long, path string, content string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
SEQUENCE_TOKENS = 2048

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table at `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        TableReader(spark, data_dir).path(name)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the labels for evaluation."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "*", *named_columns(held_out=_HELD_OUT)
    )
    model = language.fit(docs_df.filter("NOT held_out"))
    predictions_df = docs_df.select(
        "doc_id", "held_out", model.predict("text").alias("prediction")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "prediction.lang AS lang_pred",
        "prediction.score AS score",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and mark the one to keep in each group."""
    return exact_copies.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 80% of their four-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_copies.mark_near_duplicates(
        docs_df, near_copies.SimilarityConfig(shingle_words=4, min_percent=80)
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose SimHashes of three-word shingles are within Hamming distance 3."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words=3,
        ring=PigeonringConfig(max_distance=3),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line within edit distance 2 of an earlier line in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"), max_edits=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of credentials detected in each document, as `kind:start:end`.

    The counts and `base_sha256` cover only fixed-pattern matches, so they are independent of the model.
    A pattern's span covers its full match; for an assignment, it runs from the name to the end of the value.
    """
    docs_df = read_table(spark, data_dir, "documents")
    secrets_df = secret_scan.find_secrets(
        docs_df,
        secret_scan.fit(secret_scan.generate_labelled_samples(docs_df)),
        whole_matches=True,
    )

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = (rule.kind for rule in secret_scan.RULES)
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in kinds
    }
    pattern_spans = format_spans(
        f"filter(spans, span -> span.kind != '{secret_scan.RANDOM_TOKEN_RULE.kind}')"
    )
    return secrets_df.select(
        "doc_id",
        *named_columns(
            **count_exprs,
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=format_spans("spans"),
        ),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's licence from its header or the nearest licence file up its directory tree."""
    files_df = read_table(spark, data_dir, "tree_files")
    docs_df = files_df.select(
        "tree_id",
        "path",
        *named_columns(doc_id="struct(file_id, tree_id)", text="content"),
    )
    return licences.scan_licences(docs_df, tree="tree_id").selectExpr(
        "doc_id.*", "* EXCEPT (doc_id)"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most two copies."""
    docs_df = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs_df,
        mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_COPIES,
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few 2048-token sequences as possible, splitting only those that are too long."""
    docs_df = read_table(spark, data_dir, "documents")
    return packing.pack_layout(
        docs_df, Vocabulary.word_bpe(tokenizer_dir), SEQUENCE_TOKENS
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with a loss mask covering the assistant's turns."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def shared_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix trie of conversations that stores each shared turn once, and report the words saved."""
    turns_df = read_table(spark, data_dir, "conversations")
    return with_last_turns(prefix_trie(turns_df).nodes, turns_df)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product after quantization."""
    vectors_df = search.quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    return search.top_k(
        vectors_df.filter("id % 50 = 0"), vectors_df, k=5, skip_own_id=True
    ).withColumnRenamed("id", "vec_id")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source in a language, rank the other sources by divergence and list its 200 most overrepresented terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )
