"""Jobs that decode portrait images and convert them to pixel vectors.

`codec` is the archive's image format; see `tablefit.sources.pictures` for supported values.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.vectors import format_preview
from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.statistics import compute_moments, shape
from tablefit.runtime import checkpoint, create_dataframe
from tablefit.sources import pictures
from tablefit.sources.inputs import Source
from tablefit.sources.outputs import Output
from tablefit.sources.pictures import THUMBNAIL_SIDE, VECTOR_SIDE, as_doubles
from tablefit.sources.records import STATUS_OK, filter_valid

PREVIEW_EXTRA_ROWS = 10


def decode_images(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    codec: str = "png",
) -> DataFrame:
    """Decode each archived image to raw pixels, or flag it as unreadable.

    Writes `result` and `quarantine/face_files`.
    """
    out = Output(spark, output)
    files = pictures.read_image_files(spark, source, "face_files", codec)
    decoded = out.sift("face_files", pictures.decode(files, codec))
    is_readable = (F.col("status") == STATUS_OK).alias("readable")
    return out.result(
        decoded.select("path", is_readable, "width", "height", "channels", "pixels")
    )


def image_gray_resize(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    width: int = THUMBNAIL_SIDE,
    height: int = THUMBNAIL_SIDE,
    codec: str = "png",
) -> DataFrame:
    """Create a grayscale thumbnail of each archived portrait.

    Writes `result` and `quarantine/face_files`.
    """
    out = Output(spark, output)
    grayscale = out.sift(
        "face_files", pictures.read_archive(spark, source, width, height, codec)
    )
    columns = [
        "path",
        "width AS source_width",
        "height AS source_height",
        "features AS pixels",
    ]
    return out.result(filter_valid(grayscale).selectExpr(*columns))


def image_pixel_vectors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    codec: str = "png",
    width: int = VECTOR_SIDE,
    height: int = VECTOR_SIDE,
) -> DataFrame:
    """Convert each archived portrait to a row-major vector of `width` by `height` grayscale pixels.

    Writes `result` and `quarantine/face_files`.
    """
    out = Output(spark, output)
    grayscale = out.sift(
        "face_files", pictures.read_archive(spark, source, width, height, codec)
    )
    return out.result(
        as_doubles(filter_valid(grayscale).select("path", "features"), width * height)
    )


def jpeg_pixel_vectors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Convert each uploaded JPEG portrait to the pixel vector format used for archived images.

    Writes `result` and `quarantine/face_uploads`.
    """
    out = Output(spark, output)
    grayscale = out.sift("face_uploads", pictures.read_uploads(spark, source))
    return out.result(
        as_doubles(
            filter_valid(grayscale).select("path", "width", "height", "features")
        )
    )


def preview_vectors(
    spark: SparkSession,
    source: Source,
    *,
    rows: int = 10,
    values: int = 10,
    codec: str = "png",
) -> DataFrame:
    """Preview the first `values` elements of the first `rows` pixel vectors, ordered by path."""
    files = pictures.read_image_files(spark, source, "face_files", codec)

    def collect_previews(image_files: DataFrame) -> list[Row]:
        grayscale = filter_valid(
            pictures.decode_gray(image_files, codec, VECTOR_SIDE, VECTOR_SIDE)
        )
        vectors = as_doubles(
            grayscale.select("path", "features").orderBy("path").limit(rows)
        )
        return sorted(
            vectors.select("path", format_preview(F.col("features"), values)).collect()
        )

    # The first few files almost always include enough readable images to avoid decoding the rest.
    paths = files.select("path").orderBy("path").take(PREVIEW_EXTRA_ROWS * rows)
    previews = (
        collect_previews(files.filter(F.col("path") <= paths[-1].path)) if paths else []
    )
    if len(previews) < rows:
        previews = collect_previews(files)
    ranked_rows = ((rank, *row) for rank, row in enumerate(previews, 1))
    return create_dataframe(spark, ranked_rows, "rank int, path string, head string")


def matrix_shape(
    spark: SparkSession, source: Source, *, codec: str = "png"
) -> DataFrame:
    """Return the row and column counts of the feature matrix built from the readable portraits."""
    return shape(pictures.read_portraits(spark, source, codec=codec))


def mean_center(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    codec: str = "png",
    width: int = VECTOR_SIDE,
    height: int = VECTOR_SIDE,
) -> DataFrame:
    """Subtract the mean face from each portrait's pixel vector.

    Writes `result` and `mean_face`, so that other images can be centred the same way.
    """
    portraits = checkpoint(pictures.read_portraits(spark, source, width, height, codec))
    mean = compute_moments(VectorBlocks.of(portraits, width * height)).mean
    out = Output(spark, output)
    out.report("mean_face", mean_to_dataframe(spark, mean))
    return out.result(as_doubles(portraits, width * height, origin=mean))


def mean_to_dataframe(spark: SparkSession, mean: np.ndarray) -> DataFrame:
    return create_dataframe(spark, enumerate(mean), "pixel int, mean double")
