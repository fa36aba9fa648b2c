import pytest
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.sources.outputs import Output
from tablefit.sources.tables import (
    AppendTable,
    UpsertTable,
    VersionedTable,
    load_or_compute_table,
)
from tests.helpers import collect_records


@pytest.fixture
def out(spark, tmp_path):
    return Output(spark, str(tmp_path))


def test_append_is_idempotent(spark, out):
    table = AppendTable(out, "rows", "id bigint")
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.append(spark.range(3 * batch_id, 3 * batch_id + 3), batch_id)
    assert sorted(row.id for row in spark.read.parquet(out.path("rows")).collect()) == [
        *range(6)
    ]


def test_failed_append_leaves_no_partial_output(spark, out):
    table = AppendTable(out, "rows", "id bigint")
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, 0)
    table.append(spark.range(2), 0)
    assert spark.read.parquet(out.path("rows")).count() == 2


def test_replayed_batch_reads_previous_version(spark, out):
    table = VersionedTable(out, "model", "id bigint")
    for batch_id in (0, 2, 10):
        table.store(spark.range(batch_id, batch_id + 1), batch_id)
    versions = [
        collect_records(table.read(before_batch)) for before_batch in (0, 10, None)
    ]
    assert versions == [[], [{"id": 2}], [{"id": 10}]]


def test_stored_table_is_computed_only_once(spark, out):
    for size in (2, 5):
        assert (
            load_or_compute_table(
                out, "once", "id bigint", lambda n=size: spark.range(n)
            ).count()
            == 2
        )


def make_sums_table(out) -> UpsertTable:
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return UpsertTable(out, "sums", "id bigint, n bigint", ["id"], sum_by_id)


def make_unit_counts(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id", "1L AS n")


def read_sums_from_parquet(out) -> list[int]:
    return [
        row["n"]
        for row in collect_records(out.spark.read.parquet(out.path("sums")), "id")
    ]


def test_parquet_read_returns_current_rows_after_replays_and_restarts(spark, out):
    make_sums_table(out).upsert(make_unit_counts(spark, 1), 0)
    table = make_sums_table(out)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6, 6, 7):
        table.upsert(make_unit_counts(spark, batch_id + 1), batch_id)
    table.upsert(make_unit_counts(spark, 0), 8)
    assert [row["n"] for row in collect_records(table.read(), "id")] == [
        8,
        7,
        6,
        5,
        4,
        3,
        2,
        1,
    ]
    assert (
        read_sums_from_parquet(out) == [8, 7, 6, 5, 4, 3, 2, 1]
        and table.next_batch() == 9
    )


def test_upsert_rewrites_only_affected_buckets_and_retains_previous_run_files(
    spark, out, tmp_path
):
    make_sums_table(out).upsert(make_unit_counts(spark, 200), 0)
    original_files = set(tmp_path.glob("sums/bucket=*/*.parquet"))
    table = make_sums_table(out)
    for batch_id in (1, 2, 3):
        table.upsert(make_unit_counts(spark, 1), batch_id)
    replaced_files = original_files - set(tmp_path.glob("sums/bucket=*/*.parquet"))
    assert len({file.parent for file in replaced_files}) == 1
    archived_files = tmp_path.glob("sums/_batch-*/*/*.parquet")
    assert {file.name for file in archived_files} == {
        file.name for file in replaced_files
    }


@pytest.mark.parametrize("renames", [0, 1, 2, 9])
def test_interrupted_upsert_is_applied_exactly_once_on_retry(
    spark, out, monkeypatch, renames
):
    make_sums_table(out).upsert(make_unit_counts(spark, 200), 0)
    remaining_renames = [storage.rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(storage, "rename", lambda *args: remaining_renames.pop()(*args))
        make_sums_table(out).upsert(make_unit_counts(spark, 200), 1)
    make_sums_table(out).upsert(make_unit_counts(spark, 200), 1)
    assert read_sums_from_parquet(out) == [2] * 200
