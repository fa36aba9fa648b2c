"""Small test corpora and text helpers. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ru", "ze", "pa", "vé", "nü", "to", "shi", "gor", "wen"]
FUNCTION_WORDS = ["the", "of", "and", "to", "in"]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row identity hash size draw score found matches copies shard first node origin".split()


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return split_words((text or "").translate(lowercase_table))


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "web"),
    (4, "One", "books"),
    (5, generate_prose(5, 60), "books"),
    (5, generate_prose(5, 60), "books"),
    (6, generate_prose(6, 80), "web"),
    (6, generate_prose(7, 80), None),
    (None, generate_prose(8, 70), "web"),
    (None, generate_prose(9, 70), "Ärger"),
    (None, None, None),
    (-(2**63), "日本語の文章です。 \U0001f600 a b \x00 İß", "web"),
    (2**63 - 1, generate_prose(10, 200_000), "web"),
]


def make_arrow_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(list(rows))).repartition(
        num_partitions
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    }
    return docs_df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("key"), F.lit(1))}
    )


def read_texts_by_id(input_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
