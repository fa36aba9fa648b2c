"""Alternating least squares (ALS) over blocks of ratings.

Ratings keep the partitioning assigned by `layout`. In each half-step, a block receives the vectors
it references and solves for the vectors of its own ids. For an id split across blocks, each block
emits a partial normal equation instead, and the partials are summed by id. Vectors are never
broadcast or collected.

With a mounted shared directory, a half-step writes each vector once and blocks look them up there.
With any other storage, a cogroup sends each block its own copy of the vectors it references.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablefit import storage
from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.factorization.equations import (
    FactorSettings,
    Terms,
    build_partial_equation,
    solve_normal_equations,
    solve_from_partials,
)
from tablefit.operators.factorization.layout import (
    MAX_BLOCK_PAIRS,
    SIDES,
    BlockLayout,
    RatingBlock,
    arrange,
)
from tablefit.operators.factorization.model import FactorModel
from tablefit.operators.factorization.vector_files import (
    VectorFiles,
    can_map_files,
    home_partition_column,
)
from tablefit.operators.hashing import uniform_vectors_by_id
from tablefit.runtime import checkpoint, run_concurrently
from tablefit.tasks import Batches, map_batches, to_arrow, to_list_array, to_matrix

# Limits recomputation after an executor failure to about this many half-steps.
CHECKPOINT_INTERVAL = 7

# Vectors are solved in double precision, then cast to single precision to halve the shuffle size.
# The cast is skipped if the ratings sum to more than this, since it could overflow.
MAX_SINGLE_PRECISION_TOTAL = 1e20

# `targets` lists the opposite-side blocks that need the vector. A split id initially has no
# `features`; it has one row per block, with a partial normal equation in `share`.
_SOLUTION_SCHEMA = "id bigint, support bigint, features array<{}>, share array<double>, targets array<int>"

# Blocks report two kinds of rows: a vector `file`, with its Gram matrix (sum of yy') in `share` for
# implicit feedback, or a split `id`, with a null `file` and its partial normal equation in `share`.
_WRITE_REPORT_SCHEMA = pa.schema(
    {
        "home": pa.int32(),
        "file": pa.string(),
        "id": pa.int64(),
        "support": pa.int64(),
        "share": pa.list_(pa.float64()),
    }
)

# Casts solved values to the task's output precision.
PrecisionCast = Callable[[np.ndarray], np.ndarray]


def fit_factors(
    observations: DataFrame,
    settings: FactorSettings = FactorSettings(),
    block_pairs: int = MAX_BLOCK_PAIRS,
) -> FactorModel:
    """Fit user and movie factors to `user_id, movie_id, rating`. Duplicate ratings all count.

    The job fails if ratings are large enough to cause numeric overflow (above 1e150).
    """
    return fit_factor_models(observations, [settings], block_pairs)[0]


def fit_factor_models(
    observations: DataFrame,
    candidates: Sequence[FactorSettings],
    block_pairs: int = MAX_BLOCK_PAIRS,
) -> list[FactorModel]:
    """Fit several models concurrently, reusing one block layout of the ratings."""
    use_files = can_map_files(observations.sparkSession)
    run_als = _run_als_in_files if use_files else _run_als
    with arrange(observations, block_pairs, routed=not use_files) as layout:
        fit_jobs = (partial(run_als, layout, settings) for settings in candidates)
        return run_concurrently(observations.sparkSession, *fit_jobs)


def fold_in(
    observations: DataFrame,
    model: FactorModel,
    reg: float = FactorSettings.reg,
    block_pairs: int = MAX_BLOCK_PAIRS,
) -> FactorModel:
    """Fit factors for the users in `observations`, holding the movie factors of `model` fixed.

    Every observed movie must have a vector. This is a single half-step, so users are solved
    independently: ratings that cause numeric overflow corrupt only their own user's vector.
    """
    spark = observations.sparkSession
    settings = FactorSettings(max(1, model.rank), reg=reg)
    use_files = can_map_files(spark)
    with arrange(observations, block_pairs, routed=not use_files) as layout:
        if use_files:
            movie_files = VectorFiles.of(
                model.vectors("movie"), settings.rank, layout.n_blocks
            )
            solved, _ = _half_step_in_files(
                layout, "user", movie_files, settings, travels_on=False
            )
            users_df = _read_factors(layout, "user", solved, travels_on=False)
            files = {"user": solved, "movie": movie_files}
        else:
            movies_df = _get_target_blocks(layout, "movie").join(
                model.vectors("movie").hint("merge"), "id"
            )
            solved = half_step(layout, "user", movies_df, settings, travels_on=False)
            users_df, files = checkpoint(_as_factors("user", solved)), {}
    factors_df = users_df.union(model.factors.where(F.col("side") == "movie"))
    n_ids = model.n_ids | {"user": layout.census["user"].n_ids}
    return FactorModel(factors_df, model.rank, n_ids, files)


def initialize_factors(
    ids: np.ndarray, settings: FactorSettings, typical_rating: float
) -> np.ndarray:
    """Return random initial vectors that depend only on the id and seed, for reproducibility.

    The vectors are positive and scaled to the expected final norm. Otherwise the first iterations
    would be spent learning the mean rating and balancing the norms of the two sides.
    """
    target_norm = 1.0 if settings.implicit else math.sqrt(typical_rating or 1.0)
    vectors = uniform_vectors_by_id(ids, settings.rank, settings.seed)
    return target_norm * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def half_step(
    layout: BlockLayout,
    side: str,
    opposite_df: DataFrame,
    settings: FactorSettings,
    travels_on: bool = True,
) -> DataFrame:
    """Solve for the vectors of `side`, given the `id, features, targets` of the opposite side.

    `travels_on` means the result feeds into other ids' equations, in which case it may be downcast
    to single precision and must be finite.
    """
    gram = None
    if settings.implicit:
        partitions = None if layout.split_sides else layout.n_blocks
        opposite_blocks = VectorBlocks.of(
            opposite_df, settings.rank, partitions=partitions
        )
        gram = opposite_blocks.reduce(lambda block: block.vectors.T @ block.vectors)

    sql_type, finish = _select_precision(layout, side, travels_on)
    schema = _SOLUTION_SCHEMA.format(sql_type)

    def solve_block(ratings: pa.Table, vectors: pa.Table) -> pa.Table:
        block = RatingBlock.from_row(ratings)
        matrix = to_matrix(vectors["features"].combine_chunks(), settings.rank)
        row_indices = np.argsort(vectors["id"].to_numpy())
        solved = _solve_block(block, matrix, row_indices, settings, gram, finish)
        return solved.append_column(
            "targets", to_list_array(block.n_targets, block.targets)
        )

    def solve_split(shares: pa.Table) -> pa.Table:
        targets = pc.unique(pc.list_flatten(shares["targets"]))
        solved = _solve_split_id(shares, settings.rank, gram, finish)
        return solved.append_column("targets", to_list_array([len(targets)], targets))

    routed = opposite_df.selectExpr("explode(targets) AS block", "id", "features")
    routed = routed.repartitionById(layout.n_blocks, "block").groupBy("block")
    solved = (
        layout.blocks[side]
        .groupBy("block")
        .cogroup(routed)
        .applyInArrow(solve_block, schema)
    )
    if side not in layout.split_sides:
        return solved
    solved = checkpoint(solved, release_shuffles=True)
    is_partial = F.size("share") > 0
    split_df = solved.where(is_partial).groupBy("id").applyInArrow(solve_split, schema)
    return solved.where(~is_partial).union(split_df)


def _select_precision(
    layout: BlockLayout, side: str, travels_on: bool
) -> tuple[str, PrecisionCast]:
    """Return the SQL type for a side's solved values and the function that casts to it."""
    stats = layout.census[side]
    fits_float32 = stats.typical_rating * stats.n_ratings < MAX_SINGLE_PRECISION_TOTAL
    dtype, sql_type = (
        (np.float32, "float") if fits_float32 and travels_on else (np.float64, "double")
    )
    return sql_type, partial(_ensure_finite, kind=dtype) if travels_on else np.asarray


def _run_als_in_files(layout: BlockLayout, settings: FactorSettings) -> FactorModel:
    """Run file-based ALS, keeping only each side's latest files. The final files back the model."""
    vectors, gram = _initialize_users_in_files(layout, settings)
    latest_files = {"user": vectors}
    for iteration, side in product(range(1, settings.iterations + 1), SIDES[::-1]):
        if side in latest_files:
            storage.remove(layout.blocks[side].sparkSession, latest_files[side].address)
        is_final = iteration == settings.iterations
        vectors, gram = _half_step_in_files(
            layout, side, vectors, settings, gram, is_final
        )
        latest_files[side] = vectors
    users_df, movies_df = (
        _read_factors(layout, side, latest_files[side]) for side in SIDES
    )
    n_ids = {side: layout.census[side].n_ids for side in SIDES}
    return FactorModel(users_df.union(movies_df), settings.rank, n_ids, latest_files)


def _initialize_users_in_files(
    layout: BlockLayout, settings: FactorSettings
) -> tuple[VectorFiles, np.ndarray | None]:
    typical_rating = layout.census["user"].typical_rating

    def init_vectors(ids: np.ndarray) -> pa.Table:
        vectors = to_arrow(initialize_factors(ids, settings, typical_rating))
        zeros = np.zeros_like(ids)
        shares = to_list_array(zeros, np.empty(0))
        return pa.table(
            {"id": ids, "support": zeros, "features": vectors, "share": shares}
        )

    def init_split(shares: pa.Table) -> pa.Table:
        return init_vectors(shares["id"][:1].to_numpy())

    return _write_side(
        layout, "user", settings, lambda block: init_vectors(block.ids), init_split
    )


def _half_step_in_files(
    layout: BlockLayout,
    side: str,
    opposite_files: VectorFiles,
    settings: FactorSettings,
    gram: np.ndarray | None = None,
    is_final: bool = True,
    travels_on: bool = True,
) -> tuple[VectorFiles, np.ndarray | None]:
    """Run a file-based `half_step`. For implicit feedback, `gram` sums yy' over `opposite_files`."""
    _, finish = _select_precision(layout, side, travels_on)

    def solve_block(block: RatingBlock) -> pa.Table:
        matrix, row_indices = opposite_files.take(block.partner_ids)
        if (row_indices < 0).any():
            raise ValueError("some ratings refer to an id without a vector")
        return _solve_block(block, matrix, row_indices, settings, gram, finish)

    solve_split = partial(_solve_split_id, rank=settings.rank, gram=gram, finish=finish)
    return _write_side(layout, side, settings, solve_block, solve_split, is_final)


def _write_side(
    layout: BlockLayout,
    side: str,
    settings: FactorSettings,
    solve_block: Callable[[RatingBlock], pa.Table],
    solve_split: Callable[[pa.Table], pa.Table],
    is_final: bool = False,
) -> tuple[VectorFiles, np.ndarray | None]:
    """Solve and write all vectors of `side`. For implicit feedback, also compute their Gram matrix.

    `support` is written only for the final vectors, since half-steps never read it.
    """
    blocks_df = layout.blocks[side]
    unused_columns = ["share"] if is_final else ["share", "support"]
    target = VectorFiles.empty(blocks_df.sparkSession, settings.rank, layout.n_blocks)

    def write_vectors(partition_id: int, solved: pa.Table) -> dict:
        report = {
            "home": partition_id,
            "file": target.write(solved.drop(unused_columns)),
        }
        if settings.implicit:
            vectors = to_matrix(
                solved["features"].combine_chunks(), settings.rank
            ).astype(float)
            report["share"] = (vectors.T @ vectors).ravel()
        return report

    def write_blocks(batches: Batches) -> Batches:
        for row in batches:
            block = RatingBlock.from_row(row)
            solved = solve_block(block)
            report = write_vectors(
                row["block"][0].as_py(), solved.filter(~block.is_split)
            )
            shares = solved.filter(block.is_split).to_pylist()
            yield pa.RecordBatch.from_pylist([report, *shares], _WRITE_REPORT_SCHEMA)

    def write_split(shares: pa.Table) -> pa.Table:
        report = write_vectors(shares["home"][0].as_py(), solve_split(shares))
        return pa.Table.from_pylist([report], _WRITE_REPORT_SCHEMA)

    reports_df = map_batches(
        blocks_df, write_blocks, from_arrow_schema(_WRITE_REPORT_SCHEMA)
    )
    if side in layout.split_sides:
        reports_df = checkpoint(reports_df)
        shares = reports_df.where(F.isnull("file")).withColumn(
            "home", home_partition_column("id", target.n_homes)
        )
        split_df = shares.groupBy("id").applyInArrow(write_split, reports_df.schema)
        reports_df = reports_df.where(F.isnotnull("file")).union(split_df)
    manifest = reports_df.toArrow().sort_by(
        [("home", "ascending"), ("id", "ascending")]
    )
    gram = None
    if settings.implicit:
        partial_grams = pc.list_flatten(manifest["share"]).to_numpy()
        gram = partial_grams.reshape(-1, settings.rank, settings.rank).sum(axis=0)
    return target.holding(manifest), gram


def _read_factors(
    layout: BlockLayout, side: str, vectors: VectorFiles, travels_on: bool = True
) -> DataFrame:
    """Return one side's factors as a DataFrame that reads the vector files on each evaluation."""
    sql_type, _ = _select_precision(layout, side, travels_on)
    schema = f"id bigint, support bigint, features array<{sql_type}>"
    return _as_factors(side, vectors.table(layout.blocks[side].sparkSession, schema))


def _as_factors(side: str, vectors_df: DataFrame) -> DataFrame:
    features = F.col("features").cast("array<double>")
    return vectors_df.select(F.lit(side).alias("side"), "id", "support", features)


def _run_als(layout: BlockLayout, settings: FactorSettings) -> FactorModel:
    vectors_df = _initialize_users(layout, settings)
    n_steps = 2 * settings.iterations
    factors = {}
    for step in range(1, n_steps + 1):
        side = SIDES[step % 2]
        vectors_df = half_step(layout, side, vectors_df, settings)
        is_final = step >= n_steps - 1
        # Checkpoint vectors that are read twice: final ones, and inputs to the implicit Gram matrix.
        if is_final or settings.implicit or step % CHECKPOINT_INTERVAL == 0:
            vectors_df = checkpoint(vectors_df, release_shuffles=True)
        if is_final:
            factors[side] = _as_factors(side, vectors_df)
    n_ids = {side: layout.census[side].n_ids for side in SIDES}
    return FactorModel(factors["user"].union(factors["movie"]), settings.rank, n_ids)


def _initialize_users(layout: BlockLayout, settings: FactorSettings) -> DataFrame:
    """Return the initial user vectors with their `targets`."""
    typical_rating = layout.census["user"].typical_rating

    def init_blocks(batches: Batches) -> Batches:
        for block in map(RatingBlock.from_row, batches):
            vectors = to_arrow(initialize_factors(block.ids, settings, typical_rating))
            targets = to_list_array(block.n_targets, block.targets)
            yield pa.record_batch(
                {"id": block.ids, "features": vectors, "targets": targets}
            )

    schema = "id bigint, features array<double>, targets array<int>"
    initial_df = map_batches(layout.blocks["user"], init_blocks, schema)
    if "user" not in layout.split_sides:
        return initial_df
    features = F.first("features").alias("features")
    return checkpoint(initial_df.groupBy("id").agg(features, _merge_target_blocks()))


def _get_target_blocks(layout: BlockLayout, side: str) -> DataFrame:
    """Return each `id` of `side` with `targets`, the opposite-side blocks that need its vector."""

    def extract_targets(batches: Batches) -> Batches:
        for block in map(RatingBlock.from_row, batches):
            targets = to_list_array(block.n_targets, block.targets)
            yield pa.record_batch({"id": block.ids, "targets": targets})

    targets_df = map_batches(
        layout.blocks[side], extract_targets, "id bigint, targets array<int>"
    )
    return targets_df.groupBy("id").agg(_merge_target_blocks())


def _merge_target_blocks() -> Column:
    """Return an aggregate that merges and deduplicates a split id's `targets` across blocks."""
    return F.array_distinct(F.flatten(F.collect_set("targets"))).alias("targets")


def _solve_block(
    block: RatingBlock,
    opposite: np.ndarray,
    rows_by_id: np.ndarray,
    settings: FactorSettings,
    gram: np.ndarray | None,
    finish: PrecisionCast,
) -> pa.Table:
    row_indices = rows_by_id[block.partners]
    terms = Terms.of(block.counts, block.totals, settings)
    n_unsplit = np.count_nonzero(~block.is_split)
    solved = solve_normal_equations(
        opposite, row_indices, terms, block.bounds[: n_unsplit + 1], gram
    )
    split_slices = map(slice, block.bounds[n_unsplit:-1], block.bounds[n_unsplit + 1 :])
    partials = np.array(
        [
            build_partial_equation(opposite[row_indices[pairs]], terms, pairs)
            for pairs in split_slices
        ]
    )
    return pa.table(
        {
            "id": block.ids,
            "support": np.add.reduceat(terms.support, block.bounds[:-1]),
            "features": to_list_array(
                ~block.is_split * settings.rank, finish(solved.ravel())
            ),
            "share": to_list_array(
                block.is_split * partials.shape[-1], partials.ravel()
            ),
        }
    )


def _solve_split_id(
    shares: pa.Table, rank: int, gram: np.ndarray | None, finish: PrecisionCast
) -> pa.Table:
    equations = pc.list_flatten(shares["share"]).to_numpy().reshape(len(shares), -1)
    return pa.table(
        {
            "id": shares["id"][:1],
            "support": [pc.sum(shares["support"])],
            "features": to_list_array(
                [rank], finish(solve_from_partials(equations, rank, gram))
            ),
            "share": to_list_array([0], np.empty(0)),
        }
    )


def _ensure_finite(values: np.ndarray, kind: type) -> np.ndarray:
    values = values.astype(kind)
    if not np.isfinite(values).all():
        raise OverflowError("some ratings are too large to factorise")
    return values
