"""Small synthetic corpora and shared assertions that every operator must pass."""

import random
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardlens import sqlspec
from tests.helpers import frame

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "size score shard slot value first spans hash count group weight form a.b "
    "_document _bucket _left_part _range _rank _place _plan _mix _digest _toxicity _source"
).split()


def generate_text(seed: int, num_words: int, words_per_sentence: int = 8) -> str:
    """Generate sentences of random words determined by the seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % words_per_sentence == 0) for i, word in enumerate(words, 1)
    )


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "en", None),
    (4, LONG_TEXT, "en", "b"),
    *[(5, generate_text(5, 80), "de", "b")] * 3,
    (6, generate_text(6, 80), "de", None),
    (6, generate_text(7, 80), "en", "a"),
    (7, generate_text(6, 80), "de", "É"),
    (8, "\N{BYTE ORDER MARK}Ünï 🏠 code\x00 words\r\n", "fr", "É"),
    *[(None, generate_text(9, 80), "fr", "a")] * 2,
    (None, None, None, None),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return frame(spark, "doc_id bigint, text string", list(enumerate(texts)))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with an extra column for each of ``CLASHING_NAMES``."""
    docs = frame(
        spark, "doc_id bigint, text string, lang string, source string", EDGE_CASE_ROWS
    )
    return docs.select("*", *[F.lit(name).alias(name) for name in CLASHING_NAMES])


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def assert_preserves_input(
    operator: Callable[[DataFrame], DataFrame], docs: DataFrame, output_column: str
) -> list[Row]:
    """Assert that the operator preserves input rows and columns, and return the output rows.

    Also check that empty input produces an empty result with the same column names and types.
    """
    result = operator(docs.withColumn(output_column, F.lit("to be replaced")))
    assert sorted(result.columns) == sorted([*docs.columns, output_column])
    rows = result.collect()
    row_counts = Counter(tuple(row[name] for name in docs.columns) for row in rows)
    assert row_counts == Counter(map(tuple, docs.collect()))
    empty_result = operator(docs.limit(0))
    assert dict(empty_result.dtypes) == dict(result.dtypes)
    assert empty_result.collect() == []
    return rows


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query in DuckDB against the documents and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        return connection.sql(sqlspec.get_statement(query_name)).to_arrow_table()
