"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoplens.llm.definitions import get_sql_definition

SYLLABLES = {
    "north": ["kal", "sko", "vin", "tor", "bjø", "hus", "fje", "gri", "dal", "ska"],
    "south": ["ma", "lo", "que", "ri", "ña", "pe", "cia", "mo", "za", "bu"],
    "east": ["до", "ма", "ри", "ко", "жи", "ла", "пу", "ст", "ве", "ны"],
}

# Column names that the operators use internally, added to test inputs to expose name collisions.
COLLIDING_COLUMN_NAMES = (
    "doc_key doc_order row count start stop score rank found new old value kinds label root "
    "fingerprint tokens spans vector host path rule verdict window gram item_id words copy "
    "lines line hash position keep n_lines form cuts prefix phrase key bound"
).split()


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    """Generate random words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(f"{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns named like the operators' internal ones."""
    df = spark.createDataFrame(spark.createDataFrame(list(rows), schema).toArrow())
    extra_cols = {
        name: lit("extra") for name in COLLIDING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(extra_cols).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string")


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def run_reference_sql(query_name: str, documents_path: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the given Parquet documents."""
    with duckdb.connect() as connection:
        columns = "doc_id, text, lang"
        connection.execute(
            f"CREATE VIEW documents AS SELECT {columns} FROM '{documents_path}'"
        )
        return connection.sql(get_sql_definition(query_name)).to_arrow_table()
