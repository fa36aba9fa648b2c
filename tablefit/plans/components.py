"""Dimensionality reduction jobs (PCA and truncated SVD) for portraits, pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.vectors import vector_literal
from tablefit.operators.blocks import VectorBlocks, cached_blocks
from tablefit.operators.decomposition import (
    LOOSE_TOLERANCE,
    PrincipalComponents,
    fit_pca,
    fit_svd,
)
from tablefit.operators.encoding import Scaler
from tablefit.plans.pictures import mean_to_dataframe
from tablefit.runtime import checkpoint, run_concurrently, create_dataframe
from tablefit.sources import pages, pictures
from tablefit.sources.embeddings import (
    embedding_width,
    is_valid_embedding,
    read_embeddings,
)
from tablefit.sources.inputs import Source, read_input
from tablefit.sources.outputs import Output
from tablefit.sources.pages import page_feature_count
from tablefit.sources.pictures import THUMBNAIL_SIDE, VECTOR_SIDE, VECTOR_WIDTH
from tablefit.sources.records import filter_valid

DEFAULT_NUM_COMPONENTS = 10


def fit_portrait_pca(
    portraits: DataFrame, k: int = DEFAULT_NUM_COMPONENTS, pixels: int = VECTOR_WIDTH
) -> PrincipalComponents:
    with cached_blocks(portraits, pixels) as blocks:
        return fit_pca(blocks, k)


def eigen_images(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = DEFAULT_NUM_COMPONENTS,
    codec: str = "png",
    width: int = VECTOR_SIDE,
    height: int = VECTOR_SIDE,
    strict: bool = False,
) -> DataFrame:
    """Compute the SVD A = U s V' of the centred portraits and project each onto the components.

    For centred vectors the columns of V are the principal components, so one fit gives both the
    SVD and the PCA. Writes `components` (s and V), `projections` (with U), `mean_face`, `summary`
    (counts and shapes) and `quarantine/face_files`.
    """
    writer = Output(spark, output, strict)
    files = writer.sift(
        "face_files", pictures.read_archive(spark, source, width, height, codec)
    )
    portraits = filter_valid(files).select("path", "features")
    components = fit_portrait_pca(portraits, k, width * height)
    singular_value = vector_literal(components.singular_values)[F.col("at")]
    projections = (
        components.transform(portraits)
        .select("path", F.posexplode("features").alias("at", "projection"))
        .select(
            "path",
            (F.col("at") + 1).alias("component"),
            "projection",
            singular_value.alias("singular_value"),
            (F.col("projection") / singular_value).alias("u"),
        )
    )
    n_rows, (n_pixels, n_components) = components.count, components.loadings.shape
    shapes = {
        "a": [n_rows, n_pixels],
        "u": [n_rows, n_components],
        "s": [n_components],
        "v": [n_pixels, n_components],
    }
    summary = files.agg(
        F.count("*").alias("n_files"),
        *[F.lit(shape).alias(f"{name}_shape") for name, shape in shapes.items()],
    )
    return run_concurrently(
        spark,
        lambda: writer.write("projections", projections),
        lambda: writer.report("components", components.to_table(spark)),
        lambda: writer.report("mean_face", mean_to_dataframe(spark, components.mean)),
        lambda: writer.report("summary", summary),
    )[0]


def pca_fit(
    spark: SparkSession,
    source: Source,
    *,
    k: int = DEFAULT_NUM_COMPONENTS,
    codec: str = "png",
    width: int = VECTOR_SIDE,
    height: int = VECTOR_SIDE,
) -> DataFrame:
    """Return the portraits' principal components and the explained variance of each."""
    portraits = pictures.read_portraits(spark, source, width, height, codec)
    components = fit_portrait_pca(portraits, k, width * height)
    rows = (
        (
            component,
            variance,
            variance / components.total_variance,
            components.loadings[:, component - 1],
        )
        for component, variance in enumerate(components.variances, 1)
    )
    schema = (
        "component int, variance double, variance_share double, loadings array<double>"
    )
    return create_dataframe(spark, rows, schema)


def reconstruction_error(
    spark: SparkSession,
    source: Source,
    *,
    k: int = DEFAULT_NUM_COMPONENTS,
    codec: str = "png",
) -> DataFrame:
    """Compute each portrait's PCA reconstruction error."""
    portraits = checkpoint(pictures.read_portraits(spark, source, codec=codec))
    return fit_portrait_pca(portraits, k).reconstruction_errors(portraits)


def truncated_svd_approx(
    spark: SparkSession,
    source: Source,
    *,
    k: int = DEFAULT_NUM_COMPONENTS,
    side: int = THUMBNAIL_SIDE,
    codec: str = "png",
) -> DataFrame:
    """Approximate the top `k` components of larger portraits to within 1%, in a few passes."""
    with cached_blocks(
        pictures.read_portraits(spark, source, side, side, codec), side * side
    ) as blocks:
        components = fit_pca(blocks, k, LOOSE_TOLERANCE)
    n_rows = F.lit(components.count).cast("bigint").alias("n_rows")
    return components.to_table(spark).select(
        "component", n_rows, "singular_value", "loadings"
    )


def project_new_pages(
    spark: SparkSession, source: Source, *, k: int = DEFAULT_NUM_COMPONENTS
) -> DataFrame:
    """Project crawled pages onto the principal components of the standardized training pages."""
    with cached_blocks(
        pages.read_examples(spark, source), page_feature_count(spark)
    ) as blocks:
        scaler = Scaler.fit(blocks)
        # Standardized features are already centred, so SVD is equivalent to PCA.
        components = fit_svd(blocks.map(scaler.apply), k)
    new_pages = scaler.transform(pages.read_new_pages(spark, source)).select(
        "line_id", "label", "features"
    )
    return components.transform(new_pages).withColumnRenamed("features", "projection")


def truncated_svd(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = DEFAULT_NUM_COMPONENTS,
) -> DataFrame:
    """Compute the truncated SVD of the uncentred embeddings and return factors `u`, `s` and `v`.

    Writes `result`, plus a `summary` with the matrix shape and the number of invalid rows skipped.
    """
    width = embedding_width(spark)
    vectors = read_embeddings(spark, source).select("id", "features")
    components = fit_svd(VectorBlocks.of(vectors, width), k)
    is_valid = is_valid_embedding(F.col("embedding"), width)
    summary = read_input(spark, source, "embeddings").agg(
        F.count_if(is_valid).alias("n_rows"),
        F.lit(width).alias("n_cols"),
        F.count_if(~is_valid).alias("n_left_out"),
    )
    writer = Output(spark, output)
    writer.report("summary", summary)
    rows = [("v", *row) for row in enumerate(components.loadings)]
    rows.append(("s", 0, components.singular_values))
    sv_factors = create_dataframe(
        spark, rows, "factor string, id bigint, entries array<double>"
    )
    u_factor = components.left_vectors(vectors).select(F.lit("u"), "id", "features")
    return writer.result(sv_factors.union(u_factor))
