"""Builders for small test corpora. All words and languages are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "sk vi nor hel gr um ej tv år ström".split(),
    "south": "la mi co ra ño te su cia ón do".split(),
    "east": "ка ми то ра не шу во зи ля бо".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! 123 ???",
    "a",
    "é😀\x00 ​ ß İ",
    "one two\r\nthree",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size part shard slot key row score digest tile queue ids position item_id origin value draw".split()


def words(seed: object, n_words: int, language: str = "south") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int, language: str = "south") -> str:
    """Generate text with eight words per sentence and three sentences per line."""
    tokens = words(seed, n_words, language)
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edited(text: str, seed: object, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, unless `doc_id` is given."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    columns = defaults | columns
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [dict(zip(columns, values)) for values in zip(*columns.values())],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the corpus tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(statement))
