"""Helpers for reading inputs and checking results independently of the code under test."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tablefit.sources import parsing_sql


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet files in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def collect_records(
    table: DataFrame | pa.Table | Path, *sort_columns: str
) -> list[dict]:
    """Return the rows of a DataFrame, Arrow table or Parquet directory as dicts."""
    if isinstance(table, Path):
        table = pq.read_table(table)
    elif isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats approximately."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(collect_records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_close(
            list(left.values()), list(right.values())
        ), f"{left} != {right}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        str(v)
        for v in row.values()
        if v is not None and not isinstance(v, (float, list))
    ]
    return exact_values, [round(v, 6) for v in row.values() if isinstance(v, float)]


def _values_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def page_rows(data_dir: str) -> list[dict]:
    return collect_records(
        run_duckdb_query(data_dir, f"WITH {parsing_sql.EXAMPLES_CTES} FROM examples"),
        "line_id",
    )


def feed_rows(data_dir: str) -> list[dict]:
    return collect_records(
        run_duckdb_query(data_dir, f"WITH {parsing_sql.NEW_PAGES_CTES} FROM new_pages"),
        "line_id",
    )


def stored_rating_rows(data_dir: str) -> list[dict]:
    return collect_records(
        run_duckdb_query(data_dir, f"WITH {parsing_sql.STORED_RATINGS_CTE} FROM stored")
    )


def delivered_rating_rows(data_dir: str) -> list[dict]:
    return collect_records(
        run_duckdb_query(
            data_dir, f"WITH {parsing_sql.DELIVERED_RATINGS_CTES} FROM delivered"
        )
    )


def vector_rows(data_dir: str) -> list[dict]:
    return collect_records(
        run_duckdb_query(data_dir, f"WITH {parsing_sql.VECTORS_CTE} FROM vectors"),
        "vec_id",
    )


def titles_by_movie_id(data_dir: str) -> dict[int, str]:
    movies = collect_records(
        run_duckdb_query(data_dir, f"WITH {parsing_sql.MOVIES_CTES} FROM movies")
    )
    return {movie["movie_id"]: movie["title"] for movie in movies}


def make_vector_df(spark, vectors, ids=None, labels=None) -> DataFrame:
    """Build a three-partition DataFrame with `id`, `features` and an optional `label` column."""
    columns = {
        "id": range(len(vectors)) if ids is None else ids,
        "features": pa.array(
            np.asarray(vectors, float).tolist(), pa.list_(pa.float64())
        ),
    }
    if labels is not None:
        columns["label"] = pa.array(labels, pa.int32())
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
