"""DuckDB reference implementations of this package's parsers, for verifying jobs independently.

Each constant is a list of common table expressions (CTEs) over views named after the inputs.
"""

_TRIMMED_LINE = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}') THEN {expr}::BIGINT END"


def _parse_number(expr: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _validation_cte(table: str, fields: str, has_fields: str, has_values: str) -> str:
    return f"""
        {table}_checked AS MATERIALIZED (
            SELECT *, CASE WHEN coalesce({_TRIMMED_LINE}, '') = '' THEN 'blank'
                           WHEN NOT ({has_fields}) THEN 'field_count'
                           WHEN {has_values} THEN 'ok'
                           ELSE 'bad_value' END AS status
            FROM (SELECT *, {fields} AS f FROM {table}))"""


def _page_ctes(table: str, cte_name: str, allowed_labels: str) -> str:
    fields = f"""string_split(replace({_TRIMMED_LINE}, '"', ''), chr(9))"""
    has_valid_features = (
        f"list_bool_and([x = '?' OR {_parse_number('x')} IS NOT NULL FOR x IN f[5:24]])"
    )
    return f"""
        {_validation_cte(table, fields, "len(f) = 25", f"f[25] IN ({allowed_labels}) AND {has_valid_features}")},
        {cte_name} AS MATERIALIZED (
            SELECT DISTINCT * EXCLUDE (line, f, status), f[4] AS category,
                   try_cast(f[25] AS INTEGER) AS label,
                   [try_cast(x AS DOUBLE) FOR x IN f[5:24]] AS observed,
                   [coalesce(x, 0) FOR x IN observed] AS features
            FROM {table}_checked WHERE status = 'ok')"""


EXAMPLES_CTES = _page_ctes("page_lines", "examples", "'0', '1'")
NEW_PAGES_CTES = _page_ctes("page_feed", "new_pages", "'0', '1', '?'")

STORED_RATINGS_CTE = """
    stored AS (
        SELECT user_id, movie_id, rating, rated_at FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

_RATING_VALUES = (_parse_integer("f[1]"), _parse_integer("f[2]"), _parse_number("f[3]"))
_RATING_LINES_CTE = _validation_cte(
    "rating_lines",
    f"string_split({_TRIMMED_LINE}, chr(9))",
    "len(f) >= 3",
    " AND ".join(f"{value} IS NOT NULL" for value in _RATING_VALUES),
)
DELIVERED_RATINGS_CTES = f"""
    {_RATING_LINES_CTE},
    delivered AS (
        SELECT line_id, received_at, f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id,
               f[3]::DOUBLE AS rating,
               CASE WHEN regexp_full_match(f[4], '[0-9]{{1,10}}') THEN to_timestamp(f[4]::BIGINT)
                    ELSE received_at END AS rated_at
        FROM rating_lines_checked WHERE status = 'ok')"""

_MOVIE_LINES_CTE = _validation_cte(
    "movie_lines",
    "string_split(rtrim(line, '|'), '|')",
    "len(f) >= 2",
    f"{_parse_integer('f[1]')} IS NOT NULL",
)
MOVIES_CTES = f"""
    {_MOVIE_LINES_CTE},
    movies AS (
        SELECT f[1]::BIGINT AS movie_id, arg_max(f[2], line_id) AS title,
               arg_max(f[6:], line_id) AS flags, count(*) AS n_lines
        FROM movie_lines_checked WHERE status = 'ok' GROUP BY 1)"""

_GENRE_LINES_CTE = _validation_cte(
    "genre_lines",
    "string_split(line, '|')",
    "len(f) >= 2",
    f"{_parse_integer('f[2]')} IS NOT NULL",
)
GENRES_CTES = f"""
    {_GENRE_LINES_CTE},
    genres AS (
        SELECT f[2]::BIGINT AS position, arg_max(f[1], line_id) AS genre
        FROM genre_lines_checked WHERE status = 'ok' GROUP BY 1)"""

VECTORS_CTE = """
    vectors AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS features FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)"""
