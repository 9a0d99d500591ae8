"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.plans.duckdb_sql import load_duckdb_sql

# Column names that the operators use internally.
CLASHING_NAMES = """
    row key digest precedence bloom_key bloom_word bloom_bits document size copies rate target stratum col node
    row_hash row_no n_shingles kept label score spans place line lines file match licence piece start length ids shard
    part turns secrets base hash block count component component_id fingerprint depth content words owner estimate lot
    term n item value rank total panel holes context
""".split()


def create_df(spark, schema, records, partitions=3):
    """Create a DataFrame from tuples and a DDL `schema` string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def create_documents_df(spark, records):
    return create_df(spark, "doc_id long, text string", records)


def add_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns, plus one with a dot in its name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CLASHING_NAMES, "a.b"])
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(query_name, data_dir):
    """Run the named DuckDB query against the corpus tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(load_duckdb_sql(query_name)).to_arrow_table()
