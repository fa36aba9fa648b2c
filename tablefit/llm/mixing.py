"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.3 times its size, every document is included once. The remaining 0.3 is
sampled without replacement: documents are selected in order of the ratio of random odds to
inclusion odds. Like the targets, the sample size is measured in words, so a source misses its
target by at most half the size of the document at the cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.corpus import (
    WORD_PATTERN,
    document_id,
    checkpoint_and_cleanup,
    text_or_empty,
    nest_columns,
)
from tablefit.operators.joins import join_dimension
from tablefit.operators.ranking import with_running_totals


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget` times the corpus word count across `source` values.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    assigned round-robin to the sources in code point order, with null last. Each source is capped
    at `max_copies` times its size, and any excess is redistributed to the others by weight.

    Within a source, the sampling probability is proportional to the `preference` column, such
    as a quality score. It defaults to the logarithm of the size, which favors full texts over
    stubs. Documents with a null or non-positive preference are never sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_copies: int = 2
    preference: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's `size` in words, its source's size and `target`, and its share of the mix.

    `copies` is how many times the document appears and `taken` is the resulting word count.
    `inclusion` is its probability of getting a sampled copy. A null source is treated like any
    other. Null and empty texts have size 0 and get only whole copies. Random draws hash the id and
    text, so results are deterministic and rows with the same id and text are sampled together.
    """
    sizes_df = checkpoint_and_cleanup(
        docs.select(
            document_id(), F.col("source").cast("string"), *_sampling_columns(config)
        )
    )
    return _with_copies(sizes_df, sizes_df, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
        _inclusion_probability().alias("inclusion"),
    )


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row of `docs` by the number of copies that `plan_mix` assigns to it."""
    sizes_df = checkpoint_and_cleanup(docs.select(*_sampling_columns(config)))
    copies_df = _with_copies(
        nest_columns(docs, *_sampling_columns(config)), sizes_df, config
    )
    return copies_df.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _sampling_columns(config: MixConfig) -> list[Column]:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    preference = (
        F.col(config.preference).cast("double")
        if config.preference
        else F.log1p(word_count)
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), document_id(), text_or_empty()), 12
    )
    return [
        F.struct(F.col("source").cast("string").alias("name")).alias("origin"),
        word_count.alias("size"),
        F.greatest(F.nanvl(preference, F.lit(0.0)), F.lit(0.0)).alias("preference"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    ]


def _inclusion_probability() -> Column:
    return F.least(F.col("chance_per_preference") * F.col("preference"), F.lit(1.0))


def _pareto_rank() -> Column:
    """Return random odds / inclusion odds: 0 if inclusion is certain, null if it is impossible."""
    draw = F.col("draw")
    probability = _inclusion_probability()
    return F.try_divide(draw * (1 - probability), (1 - draw) * probability)


def _with_copies(df: DataFrame, sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    sources_df = _allocate_budget(sizes_df, config)
    sources_df = sources_df.join(
        _find_sampling_cutoffs(sizes_df, sources_df), "origin", "left"
    )
    rank = _pareto_rank()
    is_sampled = rank.isNotNull() & (
        F.struct(rank.alias("rank"), "draw") <= F.col("cut")
    )
    copies = F.col("whole_copies") + F.when(is_sampled, 1).otherwise(0)
    return join_dimension(df, sources_df, "origin").withColumn(
        "copies", copies.cast("int")
    )


def _allocate_budget(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target and split it into whole copies and a `quota` of words to sample."""
    totals_df = sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        # A decimal sum is exact, which keeps the ranks independent of row order.
        F.sum((F.col("size") * F.col("preference")).cast("decimal(38,12)")).alias(
            "preferred"
        ),
    )
    sources_df = checkpoint_and_cleanup(
        _with_weights(checkpoint_and_cleanup(totals_df), config.weights)
    )
    cap = F.col("source_size") * float(config.max_copies)
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources_df, cap, config.budget)
    )
    whole_copies = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size"))))
    quota = target - whole_copies * F.col("source_size")
    probability_scale = F.zeroifnull(
        F.try_divide(quota, F.col("preferred").cast("double"))
    )
    return sources_df.select(
        "origin",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        quota.alias("quota"),
        probability_scale.alias("chance_per_preference"),
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    source_name = F.col("origin.name")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(source_name.eqNullSafe(key), float(weight))
            for key, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    numbered_df = with_running_totals(
        sources_df.withColumn("n", F.lit(1)), [], [source_name.asc_nulls_last()], ["n"]
    )
    weight_idx = ((F.col("running_n") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_idx]
    )


def _solve_words_per_weight(sources_df: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit of weight, redistributing excess until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        )
        next_estimate = next_estimate.first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_sampling_cutoffs(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the last (rank, draw) per source whose document brings the sample closer to its quota."""
    ranked_df = checkpoint_and_cleanup(
        join_dimension(sizes_df, sources_df, "origin")
        .withColumn("rank", _pareto_rank())
        .filter(F.col("rank").isNotNull())
        .groupBy("origin", "rank", "draw")
        .agg(F.sum("size").alias("size"), F.max("quota").alias("quota"))
    )
    return (
        with_running_totals(
            ranked_df, ["origin"], [F.col("rank"), F.col("draw")], ["size"]
        )
        .filter(F.col("running_size") - F.col("size") / 2 <= F.col("quota"))
        .groupBy("origin")
        .agg(F.max(F.struct("rank", "draw")).alias("cut"))
    )
