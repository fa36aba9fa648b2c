"""Similarity search jobs for movies, embeddings and portraits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.vectors import vector_literal, cosine, is_nonzero
from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.joins import join_dimension
from tablefit.operators.search import Space, approximate_neighbours, nearest, ranked
from tablefit.operators.statistics import compute_moments
from tablefit.plans.components import fit_portrait_pca
from tablefit.plans.recommender import rating_model
from tablefit.runtime import checkpoint, ensure_parallelism
from tablefit.sources import pictures
from tablefit.sources.embeddings import embedding_width, read_embeddings
from tablefit.sources.inputs import Source
from tablefit.sources.movies import movie_titles
from tablefit.sources.pictures import VECTOR_WIDTH
from tablefit.sources.ratings import read_requested_ids
from tablefit.sources.records import filter_valid


def movie_cosine(
    spark: SparkSession,
    source: Source,
    *,
    movie_id: int = 567,
    model: str | None = None,
) -> DataFrame:
    """Compute the cosine similarity between each movie's factors and those of `movie_id`."""
    factors = rating_model(spark, source, model)
    movies = factors.vectors("movie")
    query_rows = factors.one_vector("movie", movie_id).collect()
    similarity = cosine(
        F.col("features"), vector_literal(query_rows[0].features if query_rows else [])
    )
    return movies.filter(F.lit(bool(query_rows))).select(
        F.lit(movie_id).cast("bigint").alias("query_id"),
        F.col("id").alias("movie_id"),
        similarity.alias("similarity"),
    )


def similar_movies(
    spark: SparkSession, source: Source, *, k: int = 10, model: str | None = None
) -> DataFrame:
    """Return the `k` most similar movies, with titles, for each requested movie."""
    factors = rating_model(spark, source, model)
    nonzero = is_nonzero(F.col("features"))
    queries = factors.vectors_of(
        "movie", read_requested_ids(spark, source, "movie_id")
    ).filter(nonzero)
    movies = factors.vectors("movie").filter(nonzero)
    neighbours = nearest(
        queries, movies, Space(factors.rank, "cosine"), k, exclude_self=True
    )
    # Joining a large catalogue reads the matches twice, so checkpoint to avoid repeating the search.
    ranked_df = ranked(checkpoint(neighbours))
    matches = ranked_df.selectExpr(
        "id AS query_id", "rank", "match AS movie_id", "score AS similarity"
    )
    return join_dimension(matches, movie_titles(spark, source), "movie_id").select(
        *matches.columns, "title"
    )


def similar_vectors(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Find the exact `k` nearest neighbours of each embedding by cosine similarity."""
    vectors = ensure_parallelism(
        read_embeddings(spark, source).select("id", "features"), "id"
    )
    vectors = vectors.filter(is_nonzero(F.col("features")))
    neighbours = nearest(
        vectors, vectors, Space(embedding_width(spark), "cosine"), k, exclude_self=True
    )
    return ranked(neighbours).selectExpr(
        "id AS query_id", "rank", "match AS item_id", "score AS similarity"
    )


def recommend_from_factors(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the exact top `k` items for each user from pretrained factors.

    Each embedding holds user factors in its first half and item factors in its second half.
    """
    rank = embedding_width(spark) // 2
    vectors = ensure_parallelism(
        read_embeddings(spark, source).select("id", "features"), "id"
    )
    users, items = (
        vectors.withColumn("features", F.slice("features", start, rank))
        for start in (1, rank + 1)
    )
    recommendations = ranked(nearest(users, items, Space(rank, "dot"), k))
    return recommendations.selectExpr(
        "id AS user_id", "rank", "match AS item_id", "score"
    )


def similar_images_approx(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 10,
    recall: float = 0.97,
    trial_queries: int = 400,
    probes: int | None = None,
    codec: str = "png",
) -> DataFrame:
    """Find each portrait's approximate nearest neighbours by mean-centred cosine similarity.

    The archive is clustered into cells of similar images, and each query searches `probes` cells.
    By default, `probes` is tuned on a sample of `trial_queries` portraits to reach the target
    `recall`: the fraction of returned images that are true nearest neighbours.
    """
    portraits = checkpoint(
        pictures.read_portraits(spark, source, codec=codec).toDF("id", "features")
    )
    mean = compute_moments(VectorBlocks.of(portraits, VECTOR_WIDTH)).mean
    if (mean == mean.round()).all():
        # An image equal to the mean face centres to zero, so its cosine similarity is undefined.
        portraits = portraits.filter(
            F.col("features") != F.lit(mean.astype("uint8").tobytes())
        )
    space = Space(VECTOR_WIDTH, "cosine", mean)
    neighbours = approximate_neighbours(
        portraits, space, k, recall, trial_queries, probes
    )
    return ranked(neighbours).selectExpr(
        "id AS path", "rank", "match AS match_path", "score AS similarity"
    )


def match_uploads(
    spark: SparkSession, source: Source, *, codec: str = "png"
) -> DataFrame:
    """Find the nearest archived portrait for each upload in the archive's PCA space."""
    archive = checkpoint(
        pictures.read_portraits(spark, source, codec=codec).toDF("id", "features")
    )
    uploads = filter_valid(pictures.read_uploads(spark, source)).selectExpr(
        "path AS id", "features"
    )
    pca = fit_portrait_pca(archive)
    space = Space(len(pca.singular_values), "euclidean")
    neighbours = nearest(pca.transform(uploads), pca.transform(archive), space, 1)
    return ranked(neighbours).selectExpr(
        "id AS path", "match AS match_path", "sqrt(abs(score)) AS distance"
    )
