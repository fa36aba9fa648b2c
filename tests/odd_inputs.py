"""Small synthetic inputs with edge cases and deliberately malformed records."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tablefit.sources.inputs import SCHEMAS
from tests.picture_files import encode_png

LARGE_ID = 2**53 + 1
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float32()),
}


def make_input_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_inputs(directory: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def timestamp_at_hour(offset_hours: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=offset_hours)


def number_lines(lines: list) -> list[tuple]:
    return list(enumerate(lines, 1))


def make_page_line(features, label, category: str = "news") -> str:
    values = [*features, *["0"] * (20 - len(features))]
    return "\t".join(
        f'"{field}"' for field in ["page", 7, '{""a"":1}', category, *values, label]
    )


def write_edge_case_inputs(directory: Path) -> str:
    rng = np.random.default_rng(5)
    feed_lines = (
        _make_page_lines(rng, 60, ["news", "?", "unseen"])
        + [make_page_line([1], "?")] * 3
    )
    feed_rows = [
        (i, timestamp_at_hour(i * 7 % 72) if i % 9 else None, line)
        for i, line in number_lines(feed_lines)
    ]
    categories = ["news", "News", "news ", "?", "", "é", "\U0001f600", "\uff5a"]
    request_pairs = [
        (1, 567),
        (1, 567),
        (LARGE_ID, 3),
        (None, 3),
        (2, None),
        (777, 3),
        (2, 888),
        (90, 90),
    ]
    return write_inputs(
        directory,
        page_lines=number_lines(_make_page_lines(rng, 150, categories)),
        page_feed=feed_rows + feed_rows[:20],
        ratings=_make_ratings(rng),
        rating_lines=[
            (i, timestamp_at_hour(i), line)
            for i, line in number_lines(_make_rating_lines(rng))
        ],
        rating_requests=[
            (i, *pair, timestamp_at_hour(-i)) for i, pair in number_lines(request_pairs)
        ],
        movie_lines=number_lines(_MOVIE_LINES),
        genre_lines=number_lines(_GENRE_LINES),
        face_files=[
            (path, timestamp_at_hour(1), content)
            for path, content in _make_face_files(rng).items()
        ],
        face_uploads=[
            ("up/a/cut.jpg", timestamp_at_hour(1), b"\xff\xd8\xff"),
            ("no_folder", timestamp_at_hour(1), None),
        ],
        embeddings=_make_embeddings(rng),
    )


def _make_page_lines(rng, count: int, categories: list[str]) -> list[str | None]:
    lines = []
    for i in range(count):
        label = int(rng.integers(2))
        values = (
            (rng.normal(label * 0.6, 1, 19) * np.geomspace(0.1, 50, 19))
            .round(2)
            .tolist()
        )
        values[7], values[i % 5] = 0.1, "?"
        lines.append(make_page_line(values, label, categories[i % len(categories)]))
    invalid_numbers = [
        "NaN",
        "1e999",
        "-1e999",
        "1,5",
        " 1",
        "1d",
        "0x1p3",
        ".",
        "",
        "٣",
        "1\n",
    ]
    return [
        *lines,
        *lines[:5],
        f" \t{lines[6]}\t\r",
        lines[7].replace('"', ""),
        make_page_line([".5", "2.", "1.5E-02", "+3", "-0", '1"2'], 1),
        *(make_page_line([number], 1) for number in invalid_numbers),
        *(make_page_line([1], label) for label in ("2", "1.0", "")),
        *(None, "", " \t ", '""', "url\tid", lines[8] + '\t"1"', lines[9][:40]),
    ]


def _synthetic_rating(user_id: int, movie_id: int) -> float:
    return 3 + (user_id % 3 - 1) * (movie_id % 2 * 2 - 1) * 1.5


def _make_ratings(rng) -> list[tuple]:
    user_ids = [1] * 12 + list(range(2, 24)) + [LARGE_ID, LARGE_ID - 1, -4]
    movie_ids = [*range(24), 567]
    pairs = [
        (user_ids[rng.integers(len(user_ids))], int(rng.choice(movie_ids)))
        for _ in range(500)
    ]
    rows = [
        (*pair, _synthetic_rating(*pair), timestamp_at_hour(-int(rng.integers(4))))
        for pair in pairs
    ]
    invalid_rows = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (1, 1, None),
        (1, 1, np.nan),
        (1, 1, np.inf),
    ]
    return [
        *rows,
        *rows[:30],
        *((*row, timestamp_at_hour(0)) for row in invalid_rows),
        *[
            (2, 40, 4.0, None),
            (2, 40, 2.0, timestamp_at_hour(-9)),
            (3, 41, 1.0, None),
            (90, 90, 0.0, timestamp_at_hour(0)),
        ],
        (4, 42, -2.0, timestamp_at_hour(0)),
    ]


def _make_rating_lines(rng) -> list[str | None]:
    pairs = rng.integers(1, 27, (60, 2)).tolist()
    lines = [
        f"{u}\t{m}\t{_synthetic_rating(u, m)}\t{1704067200 + 3600 * (m % 7 - 4)}"
        for u, m in pairs
    ]
    return [
        *lines,
        *[lines[0]] * 12,
        *(
            f"{LARGE_ID}\t+003\t2.",
            "3\t41\t1\t5",
            "2\t40\t5\t1704067200000",
            " \t-4\t2\t.5\tx\ty\r",
        ),
        "90\t90\t0\t1704067200",
        *(
            None,
            "",
            "\t\t",
            "1,2,3",
            "1\t2",
            "1\t2\t",
            "u\tm\tr",
            "1\t2.0\t3",
            "1\t2\tNaN",
        ),
        *("1\t\t2\t3", "1234567890123456789\t2\t3", "1\t2\t1e400", "1 \t2\t3"),
    ]


_MOVIE_LINES = [
    "id|title|date",
    "1|Old title|d||u|1|0|0",
    "2|Twin|d||u|0|1|1|",
    "3|Twin|d||u|0|0|0",
    "01| é padded |d||u|1||1",
    '4|"Quoted"|d||u|0|0|0|1',
    "5||d",
    "6|",
    "7|Bar|in title|d||u|1|0",
    "8|Odd flags|d||u|01| 1|2",
    "567|Only a title",
    " 9|Padded id",
    "|||",
    "",
    None,
]
_GENRE_LINES = [
    "name|position",
    "Drma|2",
    "Comedy|0",
    "",
    "Drama|+2",
    "|1|x",
    "Lone",
    "Bad|",
    None,
]


def _make_face_files(rng) -> dict[str, bytes | None]:
    shapes = [
        (50, 50, 1),
        (1, 1, 3),
        (7, 90, 3),
        (64, 64, 4),
        (64, 64, 3),
        (120, 33, 1),
        (9, 9, 3),
    ]
    files = {
        f"faces/p{i % 3}/{i}.png": encode_png(rng.integers(0, 256, shape, np.uint8))
        for i, shape in enumerate(shapes)
    }
    valid_png = files["faces/p0/0.png"]
    return files | {
        "faces/é/copy.txt": valid_png,
        "faces/p0/cut.png": valid_png[: len(valid_png) // 2],
        "faces/p1/empty.png": b"",
        "faces/p1/null.png": None,
        "notes.txt": b"not a picture",
    }


def _make_embeddings(rng) -> list[tuple]:
    vectors = rng.normal(size=(40, 64)).tolist()
    invalid_vectors = [
        None,
        [],
        vectors[0][:63],
        [np.nan] * 64,
        [np.inf] * 64,
        [None, *vectors[0][1:]],
    ]
    vectors = [vectors[0]] * 14 + vectors[1:] + [[0.0] * 64] + invalid_vectors
    return [
        (3 * i, vector, None if i % 7 == 0 else i % 4)
        for i, vector in enumerate(vectors)
    ]
