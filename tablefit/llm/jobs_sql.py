"""Brute-force DuckDB reference queries that return the same rows as the corpus jobs."""

from tablefit.llm.quality import STOP_WORDS

QUALITY_REPORT = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text
        || ' ' || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS five
    FROM placed WINDOW text AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM windows QUALIFY count(five) OVER (PARTITION BY row, five) > 1
), covered AS (
    SELECT row, count(DISTINCT place + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY row
), counts AS (
    SELECT doc_id, lines, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
        len(list_filter(words, lambda w: list_contains({STOP_WORDS}, lower(w)))) AS stop_words,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]'))) AS bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\s\v]*$'))) AS ellipses
    FROM texts LEFT JOIN covered USING (row)
), judged AS (
    SELECT *, list_filter([
        if(n_words < 10, 'too_short', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
        if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
        if(100 * capitals > 40 * word_chars, 'capitals', NULL),
        if(n_words >= 50 AND 100 * stop_words < 3 * n_words, 'stop_words', NULL),
        if(100 * n_dup_lines > 30 * len(lines), 'repeated_lines', NULL),
        if(100 * bullets > 90 * len(lines), 'bullet_lines', NULL),
        if(100 * ellipses > 30 * len(lines), 'ellipsis_lines', NULL)
    ], lambda name: name IS NOT NULL) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM texts, unnest(generate_series(1, greatest(1, len(words) - 3))) AS starts(place)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS origin, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (origin)
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached GROUP BY doc_id
"""
