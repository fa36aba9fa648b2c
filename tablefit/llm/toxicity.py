"""Score texts for toxicity with a weighted lexicon.

Texts are normalized to undo obfuscated spellings, and a single Aho-Corasick pass finds all terms
and exception phrases. `lexicon_training` learns terms and weights from labels.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.corpus import document_id, apply_text_udf
from tablefit.llm.folding import normalize_texts

# Common English insults. Terms that also have a harmless meaning get lower weights.
TOXIC_TERM_WEIGHTS = {
    **dict.fromkeys(["kill yourself", "go to hell", "piece of shit", "fuck you"], 6.0),
    **dict.fromkeys(
        ["asshole*", "bastard*", "bitch*", "cretin*", "dumbass*", "idiot*"], 4.0
    ),
    **dict.fromkeys(["imbecile*", "moron*", "scum", "scumbag*"], 4.0),
    **dict.fromkeys(
        ["dumb", "jerk", "loser", "losers", "pathetic", "shut up", "stupid"], 3.0
    ),
    **dict.fromkeys(
        ["clown", "disgusting", "fool", "garbage", "trash", "ugly", "worthless"], 2.0
    ),
}

# Harmless phrases that contain one of the insults.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "fool proof",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "ugly duckling",
)

# Hits keep most of their weight up to about this word count and are down-weighted in longer texts.
PIVOT_WORDS = 200

HITS_SCHEMA = (
    "n_words bigint, weight double, hits map<string, bigint>, strengths array<double>"
)
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "weight": pa.float64(),
        "hits": pa.map_(pa.string(), pa.int64()),
        "strengths": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing `*` is a wildcard for any suffix of the last word.

    Matches contained in one of the `exceptions` are ignored. `bias` is the log-odds that a text
    without hits is toxic.
    """

    weights: Mapping[str, float] = field(default_factory=TOXIC_TERM_WEIGHTS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    bias: float = -3.0

    def match(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, total weight, and per-term hit counts and strengths.

        A word that occurs n times adds sqrt(n) to its term's strength, so repeating one harmless
        word scores lower than the same number of distinct insults.
        """
        rows = []
        for text in normalize_texts(texts):
            hits, strengths = Counter(), Counter()
            for (term, _), count in sorted(self._hits(text).items()):
                hits[term] += count
                strengths[term] += math.sqrt(count)
            weight = math.fsum(
                self.weights[term] * strength for term, strength in strengths.items()
            )
            rows.append(
                (
                    text.count(" ") - 1,
                    weight,
                    list(hits.items()),
                    list(strengths.values()),
                )
            )
        return pa.array(rows, _HITS_ARROW_TYPE)

    def _hits(self, text: str) -> Counter:
        """Count matches by (term, suffix), excluding those inside exception phrases."""
        matches, exempt_positions = [], set()
        for end, (length, terms) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            span = range(end - length + 1, end + 1)
            if terms:
                matches += [
                    ((term, text[end : text.index(" ", end)]), span) for term in terms
                ]
            else:
                exempt_positions.update(span)
        return Counter(
            hit for hit, span in matches if not exempt_positions.issuperset(span)
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, pattern in _build_patterns(list(self.weights)):
            _, existing_terms = automaton.get(pattern, (0, ()))
            automaton.add_word(pattern, (len(pattern), (*existing_terms, term)))
        for _, pattern in _build_patterns(list(self.exceptions)):
            automaton.add_word(pattern, (len(pattern), ()))
        automaton.make_automaton()
        return automaton


def _build_patterns(terms: list[str]) -> list[tuple[str, str]]:
    """Return normalized (term, pattern) pairs, with an l-to-i variant since 1 normalizes to i."""
    return [
        (term, variant.rstrip() if term.endswith("*") else variant)
        for term, normalized in zip(
            terms, normalize_texts(pa.array(terms, pa.string()))
        )
        for variant in sorted({normalized, normalized.replace("l", "i")})
        if variant.strip()
    ]


def length_divisor(n_words: Column) -> Column:
    """Return the length normalizer, a square root so that abuse in long texts stays detectable."""
    return F.sqrt(1 + n_words / PIVOT_WORDS)


def lexicon_hits(spark: SparkSession, lexicon: Lexicon) -> Column:
    """Apply `Lexicon.match` to the `text` column."""
    return apply_text_udf(spark, lexicon.match, HITS_SCHEMA)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and matched `terms`.

    The score depends only on the full text, so rows with null or duplicate ids are each scored.
    Null and empty texts get the same score as a text without hits.
    """
    return _with_toxicity_score(docs, document_id(), lexicon).select(
        "doc_id", "score", F.map_keys("found.hits").alias("terms")
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose `score_toxicity` score is below `threshold`."""
    scored = _with_toxicity_score(docs, F.struct("*").alias("row"), lexicon)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _with_toxicity_score(
    docs: DataFrame, passthrough_col: Column, lexicon: Lexicon
) -> DataFrame:
    hits = docs.select(
        passthrough_col, lexicon_hits(docs.sparkSession, lexicon).alias("found")
    )
    log_odds = lexicon.bias + F.col("found.weight") / length_divisor(
        F.col("found.n_words")
    )
    return hits.withColumn("score", 1 / (1 + F.exp(-log_odds)))
