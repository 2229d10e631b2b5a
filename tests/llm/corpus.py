"""Small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *"kept Row digest content salt size spans quality carried new_text ids rank _rank".split(),
    "a.b c",
)


def generate_prose(seed: int, words: int = 120, words_per_line: int = 20) -> str:
    """Generate clean sentences of synthetic words. Texts from different seeds share no long n-grams."""
    rng = Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(
            rng.choice("bdgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return (
            rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.3 else pseudoword
        )

    line_lengths = [
        min(words_per_line, words - offset)
        for offset in range(0, words, words_per_line)
    ]
    return "\n".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in line_lengths
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "Émile\xa0émile \u2003 🏠\x00 ▁ <s> 你好\x85 \x1f\n\n  x's"),
    (7, generate_prose(1)),
    (7, generate_prose(1)),
    (8, generate_prose(1)),
    (8, generate_prose(2)),
    (None, generate_prose(2)),
    (None, generate_prose(3)),
    (None, None),
    (-9, generate_prose(4, words=60_000)),
    (2**62, "x" * 30_000 + " " * 20_000 + "ab" * 5_000),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("other"), lit(1)))
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS).repartition(3)
    )


def as_dicts(column_names: str, rows) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
