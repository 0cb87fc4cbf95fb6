"""Small test corpora and helpers for comparing query results with their reference SQL."""

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.llm.statements import get_sql_statement
from tallyloom.llm.tables import SCHEMAS
from tallyloom.sources.tables import create_local_df
from tests.support import assert_same_rows

# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "score SPANS labels notices n_words fingerprint lang_pred predicted digest text_key node size group rank row end "
    "start length ids block slot stream weight range count word draw place values target bytes a.b"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate reproducible synthetic text from random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


# Exceeds the kernel batch size.
LONG_TEXT = generate_text(0, 400_000)

EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n", None, "b", 4),
    (4, "One", "de", None, 3),
    (5, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (6, "the same text in three rows, two of them equal", "fr", "b", 46),
    (6, "the same text in three rows, two of them equal", "fr", "b", 46),
    (7, "the same text in three rows, two of them equal", "en", "a", 46),
    (8, "one id with two texts", "en", "a", 21),
    (8, "Ünïcödé \U0001f600 \x00 İstanbul 語", "tr", "c", 21),
    (None, "a text without an id", "en", "a", 20),
    (None, None, None, None, None),
    (-(2**62), "x" * 100_000, "en", "a", 100_000),
    (2**63 - 1, "12345 !!!", "en", "a", 9),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` as a DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return create_local_df(spark, EDGE_CASE_ROWS, SCHEMAS["documents"]).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def empty_documents(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], SCHEMAS["documents"])


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[dict]:
    return df.select("doc_id", *columns).toArrow().sort_by("doc_id").to_pylist()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def assert_matches_statement(df: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the reference SQL run in DuckDB, comparing only the columns the SQL returns."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(get_sql_statement(statement_name))
        assert_same_rows(df.select(*expected.columns), expected.fetchall())
