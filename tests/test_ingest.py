from collections import Counter

import pytest

from tablefit.plans import ingest
from tablefit.sources.files import read_lines
from tablefit.sources.inputs import read_input
from tablefit.sources.pages import WIDTH_CONF_KEY, parse_pages
from tablefit.sources.ratings import read_stored_ratings
from tablefit.sources.records import MalformedInputError
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    run_duckdb_query,
    collect_records,
)
from tests.odd_inputs import (
    timestamp_at_hour,
    number_lines,
    make_page_line,
    write_inputs,
)


def test_parses_page_line_with_configured_feature_count(spark):
    line = "\t".join(
        f'"{field}"' for field in ["u", 1, "body", "news", 0.5, "?", -2, 1]
    )
    session = spark.newSession()
    session.conf.set(WIDTH_CONF_KEY, 3)
    page = parse_pages(
        session.createDataFrame([(1, line)], "line_id long, line string")
    ).first()
    assert (page.status, page.category, page.label) == ("ok", "news", 1)
    assert page.features == [0.5, 0, -2]


def test_filtering_does_not_duplicate_split_expressions(spark, small):
    parsed_df = parse_pages(read_input(spark, small, "page_lines"))
    plan = get_executed_plan(parsed_df.filter("status = 'ok' AND label = 1"))
    assert (
        plan.count("split(regexp_extract(line") == plan.count("split(replace(tail") == 1
    )


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}\rsame line" if i % 11 else "" for i in range(900)]
    (tmp_path / "b.txt").write_bytes("\r\n".join(lines[500:]).encode())
    (tmp_path / "a.txt").write_bytes(
        "".join(f"{line}\n" for line in lines[:500]).encode()
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    for session in (spark, small_split_session):
        actual = collect_records(read_lines(session, str(tmp_path)), "line_id")
        assert [(row["line_id"], row["line"]) for row in actual] == number_lines(lines)


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (ingest.load_page_examples, ["page_lines"]),
        (ingest.load_rating_lines, ["rating_lines"]),
        (ingest.decode_genres, ["movie_lines", "genre_lines"]),
    ],
)
def test_text_files_give_the_same_rows_as_tables(spark, medium, tmp_path, job, names):
    for name in names:
        lines = run_duckdb_query(medium, f"SELECT line FROM {name} ORDER BY line_id")[
            "line"
        ].to_pylist()
        (tmp_path / name).write_bytes(
            "".join(f"{line or ''}\n" for line in lines).encode()
        )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, medium))


def test_reads_stored_ratings_from_text_file(spark, tmp_path):
    (tmp_path / "ratings").write_text("user\tmovie\trating\n7\t8\t4.5\t1704067200\n")
    assert collect_records(read_stored_ratings(spark, str(tmp_path))) == [
        {"user_id": 7, "movie_id": 8, "rating": 4.5, "rated_at": timestamp_at_hour(0)}
    ]


def test_malformed_lines_are_quarantined_with_raw_text(spark, odd, tmp_path):
    statuses = collect_records(ingest.load_page_examples(spark, odd, str(tmp_path)))
    lines = {
        row["line_id"]: row["line"]
        for row in collect_records(run_duckdb_query(odd, "FROM page_lines"))
    }
    quarantined = collect_records(tmp_path / "quarantine" / "page_lines")
    assert Counter(row["status"] for row in quarantined) == {
        "blank": 3,
        "field_count": 4,
        "bad_value": 14,
    }
    assert all(row["line"] == lines[row["line_id"]] for row in quarantined)
    assert (
        len(quarantined) + len(collect_records(tmp_path / "examples"))
        == len(statuses)
        == len(lines)
    )


def test_existing_tables_are_never_overwritten(spark, odd, tmp_path):
    original_rows = collect_records(
        ingest.load_movie_catalogue(spark, odd, str(tmp_path)), "movie_id"
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        ingest.load_movie_catalogue(spark, odd, str(tmp_path))
    assert collect_records(tmp_path / "movies", "movie_id") == original_rows


def test_decode_genres_uses_latest_lines_and_reports_unknown_flags(
    spark, odd, tmp_path
):
    movies = {
        m["movie_id"]: m
        for m in collect_records(ingest.decode_genres(spark, odd, str(tmp_path)))
    }
    assert movies[1] == {
        "movie_id": 1,
        "title": " é padded ",
        "genres": ["Comedy", "Drama"],
    }
    assert [movies[movie_id]["genres"] for movie_id in (3, 4, 8)] == [[], None, []]
    assert collect_records(tmp_path / "unknown_flags") == [
        {"movie_id": 4, "title": '"Quoted"', "unknown_positions": [3]}
    ]


def test_strict_validation_tolerates_only_empty_genre_lines(spark, odd, tmp_path):
    valid_source = write_inputs(
        tmp_path,
        page_lines=[(1, make_page_line([1], 0))],
        page_feed=[(1, None, make_page_line([1], "?"))],
        rating_lines=[(1, timestamp_at_hour(0), "1\t2\t3")],
        movie_lines=[(1, "1|Title")],
        genre_lines=number_lines(["Drama|0", ""]),
    )
    assert ingest.validate_inputs(spark, valid_source, strict=True).count() == 6
    with pytest.raises(MalformedInputError, match="page_lines: 14 x bad_value"):
        ingest.validate_inputs(spark, odd, strict=True)


def test_merge_ratings_is_idempotent(spark, odd, tmp_path):
    first_df = ingest.merge_ratings(spark, odd, str(tmp_path))
    second_df = ingest.merge_ratings(spark, odd, str(tmp_path))
    assert {row["action"] for row in collect_records(first_df)} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row["action"] for row in collect_records(second_df)} == {"kept"}
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    stored_df = spark.read.parquet(f"{tmp_path}/latest_ratings")
    assert_same_rows(stored_df.drop("bucket"), first_df.drop("action"))


def test_list_image_files_expands_globs_and_includes_empty_files(spark, tmp_path):
    sizes = {
        "a/p é+1/x.png": 3,
        "a/p é+1/empty.png": 0,
        "a/q%20/y.txt": 5,
        "b/r/z.jpg": 7,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    source = {"face_files": f"{tmp_path}/a/*", "face_uploads": f"{tmp_path}/b"}
    folders = collect_records(
        ingest.list_image_files(spark, source, str(tmp_path / "out")), "folder"
    )
    assert [
        (f["folder"].split("/")[-1], f["n_files"], f["n_bytes"]) for f in folders
    ] == [
        ("p é+1", 2, 3),
        ("q%20", 1, 5),
        ("r", 1, 7),
    ]
    assert collect_records(tmp_path / "out" / "summary") == [
        {"n_folders": 3, "n_files": 4, "n_bytes": 15}
    ]
