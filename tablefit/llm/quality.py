"""Rule-based quality filtering, in built-in expressions alone.

A table of thresholds is compiled into a projection. Nothing is shuffled and no Python runs on the
executors.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.corpus import WORD_PATTERN, document_id, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from or have not an but
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de du un une et en que qui dans pour est pas sur au par ce il
    el los las y del se por con no una su para es al lo como
""".split()


class QualityRule(NamedTuple):
    """A text passes if `low <= measure / per <= high`, or if it has under `from_words` words.

    `measure` and `per` name counts of `text_counts`. Without `per`, the count itself is bounded.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", high=0.2),
    QualityRule("word_length", "word_chars", "n_words", low=2, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", high=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.03, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Give each row its `doc_id`, the `text_counts`, the `failed_rules` and whether it is `kept`.

    Every row is judged on its own whole text, so null and repeated ids get a row each. A null text
    counts as empty: all its counts are 0, and it passes the rules on ratios.
    """
    verdicts = [F.when(~_passes_rule(rule), rule.name) for rule in rules]
    failed = F.array_compact(F.array(*verdicts).cast("array<string>"))
    return (
        docs.select(
            document_id(), F.inline(F.array(text_counts(text_or_empty(), stop_words)))
        )
        .withColumn("failed_rules", failed)
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of the counts that rules can bound. Only lines with a word count as lines."""

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in named.items()]
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(F.struct(words.alias("words"), lines.alias("lines")), counts)


def _passes_rule(rule: QualityRule) -> Column:
    # Decimal products make a ratio that is exactly on its threshold pass, and need no division.
    def scaled(threshold: float) -> Column:
        return F.lit(threshold).cast("decimal(17,6)") * (
            F.col(rule.per) if rule.per else 1
        )

    within = F.lit(True)
    if rule.low is not None:
        within &= F.col(rule.measure) >= scaled(rule.low)
    if rule.high is not None:
        within &= F.col(rule.measure) <= scaled(rule.high)
    return within | (F.col("n_words") < rule.from_words)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once in the text."""

    def window(at: Column) -> Column:
        text = F.concat_ws(
            " ", *[F.get(words, at + step) for step in range(REPEAT_WINDOW)]
        )
        return F.struct(text.alias("text"), at.alias("at"))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), window)
    starts = _evaluate_once(F.sort_array(windows), _find_repeat_starts)
    # Most texts repeat nothing, which hashes prove at a fraction of the cost of sorting windows.
    may_repeat = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), _has_duplicate_windows
    )
    has_windows = F.size(words) > REPEAT_WINDOW
    return F.when(
        has_windows & may_repeat, _evaluate_once(starts, _count_covered_words)
    ).otherwise(0)


def _has_duplicate_windows(hashes: Column) -> Column:
    def window(first: Column, at: Column) -> Column:
        return F.xxhash64(
            first, *[F.get(hashes, at + step) for step in range(1, REPEAT_WINDOW)]
        )

    return F.size(F.array_distinct(F.transform(hashes, window))) < F.size(hashes)


def _find_repeat_starts(ordered: Column) -> Column:
    def equals_a_neighbour(window: Column, rank: Column) -> Column:
        before = F.get(ordered, rank - 1)
        after = F.get(ordered, rank + 1)
        return (window["text"] == before["text"]) | (window["text"] == after["text"])

    return F.sort_array(F.filter(ordered, equals_a_neighbour)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, and the last adds all of its own."""
    added = F.transform(
        starts,
        lambda at, rank: F.least(F.get(starts, rank + 1) - at, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once. Inside a lambda it would be once per element."""
    return F.transform(F.array(value), body)[0]
