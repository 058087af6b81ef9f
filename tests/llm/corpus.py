"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Callable
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÄÖÜ İ ß 漢字 😀 é ́x non breaking wide\x85next\x1cfield",
    "nul\x00byte nul\x00 nul <|endoftext|> it's 12,5%",
    "x" * 5000,
    "x" * 4999 + "y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size count copy copies text_hash weight offset language _salt _bucket".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words with a heavily skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema_ddl
    ).coalesce(2)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return table(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns)


def assert_agrees_with_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result on the query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(
            collect_rows(result_df, *expected.columns), expected.fetchall()
        )


def uses_python_worker(build_df: Callable[[], DataFrame]) -> bool:
    """Return whether the result or any intermediate Parquet write requires a Python worker."""
    dfs, original_write = [], DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        dfs.append(build_df())
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in dfs]
    return any(re.search("Arrow|Pandas|Python|ExistingRDD", plan) for plan in plans)
